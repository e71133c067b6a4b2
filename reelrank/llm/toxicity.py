"""Toxicity of texts by a factorization machine over hashed words.

A linear model adds up words one by one. Here each word also has a small vector, and
the product of two words' vectors is added when both occur, so a pair can weigh more,
or less, than its parts: an insult beside the mention of a group, for example.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .samples import labelled_texts
from .tokenization import in_slices

SAMPLE_ROWS = 16_000  # labelled documents that the model is fitted on
HASH_BITS = 20
LEAST_GAIN = 8  # chi-square of a telling word; below lies what chance gives some of many words
N_FACTORS = 4

# Lower-cases ASCII letters and turns all other ASCII characters into spaces.
_LETTERS = bytes(b | 32 if chr(b).isalpha() else 32 for b in range(128)) + bytes(range(128, 256))


def hashed_words(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (text, hashed word), each once."""
    split = [t.encode("utf-8", "replace").translate(_LETTERS).split() if t else [] for t in texts]
    sizes = np.fromiter(map(len, split), np.int64, len(split))
    coded = pa.array(chain.from_iterable(split), pa.large_binary()).dictionary_encode()
    hashes = np.array([zlib.crc32(w) >> (32 - HASH_BITS) for w in coded.dictionary.to_pylist()],
                      dtype=np.int64)
    at = coded.indices.to_numpy(zero_copy_only=False)
    pairs = np.unique((np.repeat(np.arange(len(texts)), sizes) << HASH_BITS)
                      + (hashes[at] if len(at) else at))
    return pairs >> HASH_BITS, pairs & ((1 << HASH_BITS) - 1)


def _word_lists(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Distinct hashed words of each text."""
    for batch in batches:
        texts, lists = batch.to_pylist(), [pa.array([], pa.list_(pa.int32()))]
        for a, b in in_slices(texts):
            row, word = hashed_words(texts[a:b])
            offsets = np.searchsorted(row, np.arange(b - a + 1))
            lists.append(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(word, pa.int32())))
        yield pa.concat_arrays(lists)


@dataclass
class FactorizationMachine:
    """Log odds b + sum w_i + sum over pairs v_i v_j of the terms that occur."""

    place: np.ndarray  # of each hashed word among the terms, or -1
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def presence(self, row: np.ndarray, word: np.ndarray, n_rows: int) -> np.ndarray:
        x = np.zeros((n_rows, len(self.weights)), dtype=bool)
        known = self.place[word] >= 0
        x[row[known], self.place[word[known]]] = True
        return x

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        pairs = ((x @ self.factors) ** 2).sum(axis=1) - x @ (self.factors ** 2).sum(axis=1)
        return self.bias + x @ self.weights + pairs / 2

    def score(self, texts: list[str | None]) -> np.ndarray:
        x = self.presence(*hashed_words(texts), len(texts)).astype(np.float32)
        odds = self.log_odds(x).astype(np.float64)
        return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def choose_terms(row: np.ndarray, word: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Place of each hashed word among the telling ones by chi-square, or -1."""
    buckets = 1 << HASH_BITS
    share = toxic.mean() if len(toxic) else 0
    seen = np.bincount(word, minlength=buckets)
    hits = np.bincount(word[toxic[row] > 0], minlength=buckets)
    spread = seen * share * (1 - share) * (1 - seen / max(1, len(toxic)))
    gain = np.where((seen >= 3) & (spread > 0),
                    (hits - seen * share) ** 2 / np.maximum(spread, 1e-9), 0)
    best = np.flatnonzero(gain > LEAST_GAIN)
    place = np.full(buckets, -1, dtype=np.int32)
    place[best] = np.arange(len(best))
    return place


def fit(row: np.ndarray, word: np.ndarray, toxic: np.ndarray, epochs: int = 40) -> FactorizationMachine:
    """Fit on labelled texts, given as pairs of text and hashed word, with Adam.

    Without both labels, the score is constant.
    """
    place = choose_terms(row, word, toxic)
    n, rng = int(place.max()) + 1, np.random.default_rng(0)
    share = (toxic.sum() + 0.5) / (len(toxic) + 1)
    model = FactorizationMachine(place, float(np.log(share / (1 - share))),
                                 np.zeros(n, np.float32),
                                 rng.normal(0, 0.01, (n, N_FACTORS)).astype(np.float32))
    if not n:
        return model
    x = model.presence(row, word, len(toxic))
    moments = [(0.0, 0.0)] * 3
    turn = 0
    for _ in range(epochs):
        for rows in np.array_split(rng.permutation(len(x)), -(-len(x) // 512)):
            turn, part = turn + 1, x[rows].astype(np.float32)
            off = (1 / (1 + np.exp(-np.clip(model.log_odds(part), -30, 30))) - toxic[rows]
                   ).astype(np.float32) / len(rows)
            gradients = (off.sum(), part.T @ off + 1e-4 * model.weights,
                         part.T @ (off[:, None] * (part @ model.factors))
                         - (part.T @ off)[:, None] * model.factors + 1e-4 * model.factors)
            steps = []
            for i, g in enumerate(gradients):
                m, v = 0.9 * moments[i][0] + 0.1 * g, 0.99 * moments[i][1] + 0.01 * g * g
                moments[i] = m, v
                steps.append(0.02 * (m / (1 - 0.9 ** turn)) / (np.sqrt(v / (1 - 0.99 ** turn)) + 1e-8))
            model.bias -= float(steps[0])
            model.weights -= steps[1]
            model.factors -= steps[2]
    return model


def score_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Add ``toxicity`` (0 to 1, higher: more likely toxic) to ``docs`` (doc_id, text).

    ``labels`` has doc_id and toxic (0 or 1) of the documents to learn from; other
    columns play no part. A null or empty text has the score of a text without any
    telling word. Without labels all scores are one half. Repeated rows get equal
    scores. A column named ``toxicity`` is replaced; all others stay.
    """
    sample = (labelled_texts(docs, labels, "toxic", sample_rows).distinct()
              .select(F.arrow_udf(_word_lists, "array<int>")("text").alias("words"), "label").toArrow())
    words = sample["words"].combine_chunks()
    model = fit(np.repeat(np.arange(len(words)), words.value_lengths().to_numpy()),
                words.flatten().to_numpy(), sample["label"].to_numpy())

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            texts = batch.to_pylist()
            yield pa.array(np.concatenate([np.zeros(0)] + [
                model.score(texts[a:b]) for a, b in in_slices(texts)]))
    return docs.withColumn("toxicity", F.arrow_udf(run, "double").asNondeterministic()("text"))
