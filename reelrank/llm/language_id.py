"""Language identification by a convolutional network over bytes.

A text is cut into windows of ``WINDOW`` bytes. Filters of several widths slide over
each window; the largest response of each, wherever it lies, feeds a softmax over the
languages. A text's probabilities are the mean over all its windows.

A filter's response to a byte at one of its places is a number in a table, so the
convolution is a sum of table rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .tokenization import in_slices

UNKNOWN = "und"
WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 16  # of each width
SAMPLE_TEXTS = 1500  # per language, each a passage of at most SAMPLE_CHARS
SAMPLE_CHARS = 400
_BLOCK = 64  # windows convolved at once, so that responses stay in the CPU's cache


def windows(texts: list[str | None], size: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """All texts cut into windows, the last of each padded with spaces, and each text's number."""
    parts, numbers = [], []
    for text in texts:
        data = (text or "").encode("utf-8", "replace")
        n = -(-len(data) // size)
        parts.append(data.ljust(n * size))
        numbers.append(n)
    return np.frombuffer(b"".join(parts), dtype=np.uint8).reshape(-1, size), np.array(numbers, dtype=int)


@dataclass
class ByteNetwork:
    """Tables (width, 256, filters) of every width, and the softmax layer above."""

    languages: list[str]
    tables: list[np.ndarray] = field(default_factory=list)
    weights: np.ndarray | None = None
    bias: np.ndarray | None = None

    def _pairs(self) -> list[list[np.ndarray]]:
        """Tables for two neighbouring bytes at once, and one for an odd last byte."""
        return [[(t[i][:, None] + t[i + 1][None]).reshape(1 << 16, -1) if i + 1 < len(t) else t[i]
                 for i in range(0, len(t), 2)] for t in self.tables]

    def responses(self, data: np.ndarray, tables) -> list[np.ndarray]:
        """Of every filter at every place of the windows in ``data``."""
        pairs = data[:, :-1].astype(np.uint16) << 8 | data[:, 1:]
        out = []
        for width, parts in zip(WIDTHS, tables):
            places, total = data.shape[1] - width + 1, None
            for i, table in enumerate(parts):
                source = pairs if len(table) > 256 else data
                part = table[source[:, 2 * i:2 * i + places]]
                total = part if total is None else np.add(total, part, out=total)
            out.append(total)
        return out

    def probabilities(self, data: np.ndarray) -> np.ndarray:
        tables, out = self._pairs(), []
        for i in range(0, len(data), _BLOCK):
            pooled = np.concatenate([r.max(axis=1) for r in self.responses(data[i:i + _BLOCK], tables)],
                                    axis=1)
            out.append(_softmax(np.maximum(pooled, 0) @ self.weights + self.bias))
        return np.concatenate(out) if out else np.zeros((0, len(self.languages)))


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def train(texts: list[str], languages: list[str], epochs: int = 6, rate: float = 0.01) -> ByteNetwork:
    """Fit a network on labelled passages with Adam."""
    names = sorted(set(languages))
    rng = np.random.default_rng(0)
    net = ByteNetwork(names, [rng.normal(0, 0.1, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS],
                      rng.normal(0, 0.1, (len(WIDTHS) * FILTERS, len(names))).astype(np.float32),
                      np.zeros(len(names), np.float32))
    if len(names) < 2:
        return net
    data, numbers = windows(texts)
    target = np.repeat(np.searchsorted(names, languages), numbers)
    params = [*net.tables, net.weights, net.bias]
    means, squares = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    turn = 0
    for _ in range(epochs):
        for rows in np.array_split(rng.permutation(len(data)), -(-len(data) // _BLOCK)):
            turn, x, n = turn + 1, data[rows], len(rows)
            found = net.responses(x, net._pairs())
            at = [r.argmax(axis=1) for r in found]
            pooled = np.concatenate([np.take_along_axis(r, a[:, None], 1)[:, 0]
                                     for r, a in zip(found, at)], axis=1)
            hidden = np.maximum(pooled, 0)
            off = _softmax(hidden @ net.weights + net.bias)
            off[np.arange(n), target[rows]] -= 1
            off /= n
            back = (off @ net.weights.T) * (pooled > 0)
            gradients = []
            for i, (width, table, place) in enumerate(zip(WIDTHS, net.tables, at)):
                g, own = np.zeros_like(table), back[:, i * FILTERS:(i + 1) * FILTERS]
                for k in range(width):
                    np.add.at(g[k], (x[np.arange(n)[:, None], place + k], np.arange(FILTERS)), own)
                gradients.append(g)
            gradients += [hidden.T @ off, off.sum(axis=0)]
            for p, g, m, v in zip(params, gradients, means, squares):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                p -= rate * (m / (1 - 0.9 ** turn)) / (np.sqrt(v / (1 - 0.99 ** turn)) + 1e-6)
    return net


def _predict(net: ByteNetwork, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
    data, numbers = windows(texts)
    upto = np.concatenate([np.zeros((1, len(net.languages))),
                           np.cumsum(net.probabilities(data), axis=0, dtype=np.float64)])
    ends = np.cumsum(numbers)
    mean = (upto[ends] - upto[ends - numbers]) / np.maximum(numbers, 1)[:, None]
    known = np.array([bool(t) and any(map(str.isalpha, t)) for t in texts], dtype=bool)
    best = mean.argmax(axis=1)
    return ([net.languages[i] if k else UNKNOWN for i, k in zip(best, known)],
            np.where(known, np.clip(mean[np.arange(len(texts)), best], 0, 1), 0.0))


def sample_passages(docs: DataFrame, per_language: int = SAMPLE_TEXTS) -> DataFrame:
    """About ``per_language`` passages of every language of ``docs`` (text, lang).

    A passage starts anywhere in its text. The draw is by hash and stays the same.
    Equal texts of a language count as one, so copies don't crowd out the others.
    """
    turn = F.xxhash64("text")
    counts = docs.select("lang", turn.alias("turn")).distinct().groupBy("lang").count()
    room = F.greatest(F.length("text") - SAMPLE_CHARS, F.lit(0)) + 1
    drawn = (docs.join(F.broadcast(counts), "lang")  # one row per language
             .where(F.pmod(turn, F.lit(1 << 30)) < F.lit(float(per_language << 30)) / F.col("count")))
    start = (F.pmod(F.shiftright(turn, 32), room) + 1).cast("int")
    return (drawn.select(F.substring("text", start, F.lit(SAMPLE_CHARS)).alias("text"), "lang",
                         turn.alias("turn"))
            .dropDuplicates(["lang", "turn"]).select("text", "lang"))


def identify(docs: DataFrame, learn_from: Column) -> DataFrame:
    """Add the struct column ``language`` (name, score) to ``docs`` (text, lang).

    The network learns from the rows where ``learn_from`` holds and lang isn't null;
    predictions use the text alone. The score is the probability, 0 to 1. A text that
    is null or has no letter is ``und`` with score 0, as is every text if there is
    nothing to learn from. Repeated rows get equal results. A column named
    ``language`` is replaced; all others stay.
    """
    known = docs.where(learn_from & F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    sample = sample_passages(known.select("text", "lang")).toPandas()
    net = train(sample["text"].tolist(), sample["lang"].tolist())

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            texts, names, scores = batch.to_pylist(), [], [np.zeros(0)]
            for a, b in in_slices(texts):
                if net.languages:
                    name, score = _predict(net, texts[a:b])
                else:
                    name, score = [UNKNOWN] * (b - a), np.zeros(b - a)
                names += name
                scores.append(score)
            yield pa.StructArray.from_arrays(
                [pa.array(names, pa.string()), pa.array(np.concatenate(scores))], ["name", "score"])
    return docs.withColumn("language", F.arrow_udf(run, "struct<name:string, score:double>")
                           .asNondeterministic()("text"))
