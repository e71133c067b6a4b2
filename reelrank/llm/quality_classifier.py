"""Document quality from its text and from the site that it comes from.

A logistic model of character and word statistics gives each text's own evidence. Averaged
over all documents of a host, and of a path within the host, it says how good that
site is. A site with few documents says little, so its mean is shrunk towards its
host's, and the host's towards the mean of all, as strongly as the spread between
sites of the corpus itself suggests (empirical Bayes). The document's odds are then
moved by the odds of its site.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import new_run_dir
from .samples import labelled_texts
from .tokenization import in_slices

SAMPLE_ROWS = 20_000  # labelled documents that the text model is fitted on
LEAST_SCORE = 0.5

_KINDS = {"lower": range(97, 123), "upper": range(65, 91), "digit": range(48, 58),
          "space": (9, 10, 11, 12, 13, 32), "stop": b".,", "mark": b"!?;:'\"()-",
          "symbol": b"#*$%&|<>", "beyond": range(128, 256)}
_KIND_OF = np.full(256, len(_KINDS), dtype=np.uint8)
for _i, _bytes in enumerate(_KINDS.values()):
    _KIND_OF[list(_bytes)] = _i
N_FEATURES = 2 * (len(_KINDS) + 1) + 4


def features(texts: list[str | None]) -> np.ndarray:
    """Shares of character kinds, their square roots, word length, repeated words, size and a 1.

    Text that only repeats ordinary words has ordinary characters, so the share of
    words that occurred earlier in the text tells it apart.
    """
    out = np.zeros((len(texts), N_FEATURES))
    for i, text in enumerate(texts):
        raw = (text or "").encode("utf-8", "replace")
        data, words = np.frombuffer(raw, dtype=np.uint8), raw.lower().split()
        kinds = np.bincount(_KIND_OF[data], minlength=len(_KINDS) + 1)
        share = kinds / max(1, len(data))
        out[i] = [*share, *np.sqrt(share), 1 / (1 + 10 * share[3]),
                  1 - len(set(words)) / max(1, len(words)), np.log1p(len(data)) / 10, 1]
    return out


def fit_evidence(x: np.ndarray, good: np.ndarray, steps: int = 60) -> np.ndarray:
    """Weights of a ridge-penalised logistic model of ``features``, by Newton's method."""
    weights, penalty = np.zeros(N_FEATURES), 0.1 * np.eye(N_FEATURES)
    if not len(x):
        return weights
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty,
                               x.T @ (good - p) - penalty @ weights)
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def _features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in batches:
        texts = batch.to_pylist()
        rows = [features(texts[a:b]) for a, b in in_slices(texts)]
        yield pa.array(list(np.concatenate([np.zeros((0, N_FEATURES)), *rows])), pa.list_(pa.float64()))


def _evidence(weights: np.ndarray):
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            texts = batch.to_pylist()
            yield pa.array(np.concatenate([np.zeros(0)] + [
                features(texts[a:b]) @ weights for a, b in in_slices(texts)]))
    return F.arrow_udf(run, "double").asNondeterministic()("text")


def _logit(p: Column) -> Column:
    kept = F.least(F.greatest(p, F.lit(1e-6)), F.lit(1 - 1e-6))
    return F.log(kept / (1 - kept))


def _strength(groups: DataFrame, rate: str, prior: str) -> float:
    """How many documents the prior mean is worth, from the spread of group means.

    ``groups`` has n documents with mean ``rate`` each; what they differ from
    ``prior`` beyond chance is the real spread between groups.
    """
    off = F.col("n") * (F.col(rate) - F.col(prior)) ** 2
    chance = F.col(prior) * (1 - F.col(prior))
    row = groups.agg(F.sum(off), F.sum(chance), F.sum("n"), F.sum(F.col("n") * chance)).first()
    if not row[2]:
        return 1.0
    spread = max(0.0, row[0] - row[1]) / row[2]
    return float(np.clip(row[3] / row[2] / max(spread, 1e-9), 1.0, 1e6))


def site_rates(scored: DataFrame) -> DataFrame:
    """Shrunken quality of every (host, path) of ``scored`` (host, path, evidence)."""
    good = 1 / (1 + F.exp(-F.col("evidence")))
    paths = (scored.groupBy("host", "path").agg(F.count("*").alias("n"), F.sum(good).alias("good"))
             .withColumn("rate", F.col("good") / F.col("n")).checkpoint())
    mean = paths.agg(F.sum("good") / F.sum("n")).first()[0] or 0.5
    hosts = (paths.groupBy("host").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
             .withColumn("rate", F.col("good") / F.col("n")).withColumn("mean", F.lit(mean)))
    k = _strength(hosts, "rate", "mean")
    hosts = hosts.select("host", ((F.col("good") + k * mean) / (F.col("n") + k)).alias("host_rate"))
    paths = paths.join(hosts, "host").checkpoint()
    k = _strength(paths, "rate", "host_rate")
    # As files, the planner knows their size and moves the documents only if it is large.
    spark, folder = scored.sparkSession, new_run_dir(scored.sparkSession, "sites")
    paths.select("host", "path", "host_rate", F.lit(mean).alias("mean_rate"), (
        (F.col("good") + k * F.col("host_rate")) / (F.col("n") + k)).alias("path_rate")
        ).write.parquet(folder)
    return spark.read.schema("host string, path string, host_rate double, mean_rate double, "
                             "path_rate double").parquet(folder)


def classify(docs: DataFrame, labels: DataFrame, host: str, path: str,
             sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Add the struct column ``quality`` to ``docs`` (doc_id, text, ``host``, ``path``).

    ``labels`` has doc_id and quality (1 good, 0 bad). ``quality`` holds evidence
    (log odds from the text), host_rate, path_rate, score (0 to 1) and kept. Rows
    without a host or path form a site of their own. A null text counts as empty.
    Without any label every text has even odds and is kept. Repeated rows get equal
    results. A column named ``quality`` is replaced; all others stay. Needs a
    checkpoint folder.
    """
    sample = (labelled_texts(docs, labels, "quality", sample_rows)
              .select(F.arrow_udf(_features, "array<double>")("text").alias("x"), "label").toArrow())
    x = sample["x"].combine_chunks().flatten().to_numpy().reshape(-1, N_FEATURES)
    weights = fit_evidence(x, sample["label"].to_numpy().astype(float))
    # Never null, so that rows without a site join like any other.
    site = F.struct(*(F.coalesce(F.concat(F.lit("="), F.col(c).cast("string")), F.lit("")).alias(to)
                      for c, to in ((host, "host"), (path, "path"))))
    rates = site_rates(docs.select(site.alias("site"), _evidence(weights).alias("evidence"))
                       .select("site.*", "evidence"))
    rates = rates.select(F.struct("host", "path").alias("_site"), F.struct(
        "host_rate", "path_rate", "mean_rate").alias("_rates"))
    score = 1 / (1 + F.exp(-(F.col("quality.evidence") + _logit(F.col("quality.path_rate"))
                             - _logit(F.col("quality.mean_rate")))))
    judged = (docs.withColumn("quality", F.struct(_evidence(weights).alias("evidence")))
              .withColumn("_site", site).join(rates, "_site")
              .withColumn("quality", F.struct("quality.evidence", "_rates.*"))
              .drop("_site", "_rates"))
    return (judged.withColumn("quality", F.col("quality").withField("score", score))
            .withColumn("quality", F.col("quality").withField(
                "kept", F.col("quality.score") >= LEAST_SCORE)))
