"""Scoring texts with a class-based bigram language model.

Words are put into classes by the exchange algorithm: each moves to the class in
which the class bigrams of the corpus become most likely, until none gains. A text's
probability is the product, word by word, of the step from the last word's class to
this one's and of the word within its class.

The exchange sees bigrams of types, a bounded number: frequent words have a type of
their own, all others share types by their last letters. Every other word of the
training texts then takes the class that its own neighbours make likeliest. Only words
never seen in training keep the class of their last letters. Counts and classes of
single words grow with the corpus and stay distributed. They are keyed by 64-bit hashes.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import new_run_dir
from .tokenization import in_slices

CLASSES = 32
SWEEPS = 6
OWN_TYPES = 1024  # frequent words with a type of their own
ENDINGS = 1023  # types of the other words
LOCAL_WORDS = 1 << 17  # words whose counts and classes every task holds
END = OWN_TYPES + ENDINGS  # type of a text's end
TYPES = END + 1
SIDES = CLASSES + 1  # classes that a neighbour can have, with that of a text's end
OPEN = 64  # added to the class of a token whose word isn't in the local table
_PAIRS = "pair long, n long"
_WORDS = "word long, n long"
_AROUND = "word long, around long, n long"
_CLASSED = "word long, n long, class long"
_CODED = ("row long, doc_id long, out boolean, n_known long, counts double, classes binary, "
          "rare array<long>")


def _words(texts: list[str | None]):
    """Distinct words' hashes and endings, each text's words, and where texts start."""
    split = [t.encode("utf-8", "replace").lower().split() if t else [] for t in texts]
    bounds = np.concatenate([[0], np.cumsum(np.fromiter(map(len, split), np.int64, len(split)))])
    coded = pa.array(chain.from_iterable(split), pa.large_binary()).dictionary_encode()
    distinct = coded.dictionary.to_pylist()
    hashes = np.array([xxhash.xxh64_intdigest(w) for w in distinct], dtype=np.uint64).view(np.int64)
    endings = np.array([zlib.crc32(w[-3:]) % ENDINGS for w in distinct], dtype=np.int64)
    return hashes, endings, coded.indices.to_numpy(zero_copy_only=False).astype(np.int64), bounds


def _with_ends(values: np.ndarray, bounds: np.ndarray, end) -> np.ndarray:
    """Each text's values followed by ``end``."""
    return np.insert(values, bounds[1:], end)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column("text").to_pylist()
        for a, b in in_slices(texts):
            hashes, _, at, _ = _words(texts[a:b])
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes), pa.array(np.bincount(at, minlength=len(hashes)))], ["word", "n"])


@dataclass
class LocalWords:
    """Words that every task knows, sorted by hash, with their counts and types or classes."""

    hashes: np.ndarray
    counts: np.ndarray
    groups: np.ndarray

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Place of each word here, or -1."""
        if not len(self.hashes):
            return np.full(len(hashes), -1)
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[at] == hashes, at, -1)

    def groups_of(self, hashes: np.ndarray, others: np.ndarray) -> np.ndarray:
        """Group of each word, that in ``others`` for a word not held here."""
        at = self.find(hashes)
        return np.where(at >= 0, np.append(self.groups, -1)[at], others)


def _pair_batch(pairs: np.ndarray) -> pa.RecordBatch:
    some = np.flatnonzero(pairs)
    return pa.RecordBatch.from_arrays([pa.array(some), pa.array(pairs[some])], ["pair", "n"])


def _pair_counts(found: DataFrame, size: int) -> np.ndarray:
    """Matrix of how often one of ``size`` groups follows another."""
    table = found.groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    pairs = np.zeros(size * size)
    pairs[table["pair"].to_numpy()] = table["n"].to_numpy()
    return pairs.reshape(size, size)


def _count_pairs(frequent: LocalWords):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = np.zeros(TYPES * TYPES, dtype=np.int64)
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for a, b in in_slices(texts):
                hashes, endings, at, bounds = _words(texts[a:b])
                types = _with_ends(frequent.groups_of(hashes, OWN_TYPES + endings)[at], bounds, END)
                before = np.concatenate([[END], types[:-1]])  # a text starts after an end
                pairs += np.bincount(before * TYPES + types, minlength=len(pairs))
        yield _pair_batch(pairs)
    return run


def _count_neighbours(frequent: LocalWords, class_of: np.ndarray):
    """How often each word without a type of its own stands between which two classes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for a, b in in_slices(texts):
                hashes, endings, at, bounds = _words(texts[a:b])
                types = frequent.groups_of(hashes, OWN_TYPES + endings)
                classes = _with_ends(class_of[types][at], bounds, CLASSES)
                around = np.concatenate([[CLASSES], classes[:-2]]) * SIDES + classes[1:]
                word = _with_ends(at, bounds, -1)[:-1]
                shared = np.append(types >= OWN_TYPES, False)[word]
                found, n = np.unique(word[shared] * SIDES ** 2 + around[shared], return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes[found // SIDES ** 2]), pa.array(found % SIDES ** 2), pa.array(n)],
                    ["word", "around", "n"])
    return run


def _choose_classes(steps: np.ndarray):
    """The class that makes a word's neighbours likeliest, from class bigram counts."""
    sizes = steps.sum(axis=0)
    follow = np.log((steps + (sizes + 1) / (sizes + 1).sum()) / (steps.sum(axis=1, keepdims=True) + 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen, n = batch.column("seen"), batch.column("n").to_numpy()
            word = np.repeat(np.arange(len(n)), seen.value_lengths().to_numpy()) * SIDES
            times, around = np.divmod(seen.flatten().to_numpy(), SIDES ** 2)
            before, after = (np.bincount(word + side, times, len(n) * SIDES).reshape(-1, SIDES)
                             for side in np.divmod(around, SIDES))
            gain = (before @ follow[:, :CLASSES] + after @ follow[:CLASSES].T
                    - n[:, None] * np.log(sizes[:CLASSES] + 1))
            yield pa.RecordBatch.from_arrays(
                [batch.column("word"), batch.column("n"), pa.array(gain.argmax(axis=1))],
                ["word", "n", "class"])
    return run


def exchange_classes(pairs: np.ndarray, classes: int = CLASSES, sweeps: int = SWEEPS) -> np.ndarray:
    """Class of each type, from the matrix of bigram counts between types.

    Class ``classes`` is kept for the end of a text, the last type.
    """
    def f(x):
        return x * np.log(np.maximum(x, 1))

    n, end = len(pairs), classes
    weight = pairs.sum(axis=0)
    by_weight = np.argsort(-weight[:-1], kind="stable")
    of = np.full(n, end)
    of[by_weight] = np.arange(n - 1) % classes
    member = np.eye(classes + 1)[of]
    after, before = pairs @ member, pairs.T @ member  # of each type: counts by class
    counts = member.T @ after
    for _ in range(sweeps):
        moved = 0
        for w in by_weight[weight[by_weight] > 0]:
            old, own = of[w], pairs[w, w]
            out, into = after[w].copy(), before[w].copy()
            out[old] -= own
            into[old] -= own
            counts[old] -= out
            counts[:, old] -= into
            counts[old, old] -= own
            rows, columns = counts.sum(axis=1), counts.sum(axis=0)
            # What the likelihood gains with w in each class: its row, its column
            # and, where they cross, both.
            cross = np.diag(counts)
            gain = ((f(counts + out) - f(counts)).sum(axis=1)
                    + (f(counts + into[:, None]) - f(counts)).sum(axis=0)
                    - f(cross + out) - f(cross + into) + f(cross) + f(cross + out + into + own)
                    - f(rows + out.sum() + own) + f(rows)
                    - f(columns + into.sum() + own) + f(columns))
            new = int(np.argmax(gain[:end]))
            if gain[new] <= gain[old] + 1e-9:
                new = old
            counts[new] += out
            counts[:, new] += into
            counts[new, new] += own
            if new != old:
                moved += 1
                of[w] = new
                after[:, old] -= pairs[:, w]
                after[:, new] += pairs[:, w]
                before[:, old] -= pairs[w]
                before[:, new] += pairs[w]
        if not moved:
            break
    return of


def _binaries(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Bytes end to end as one binary value per text."""
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [
        None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data.astype(np.uint8))])


def _joined(values: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The reverse of ``_binaries``."""
    bounds = np.concatenate([[0], np.cumsum(np.fromiter(map(len, values), np.int64, len(values)))])
    return np.frombuffer(b"".join(values), dtype=np.uint8), bounds


def _code(known: LocalWords, by_ending: np.ndarray):
    """Each text as the classes of its tokens, with the words still to be looked up."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 33
        logs = np.append(np.log10(known.counts + 1.0), 0.0)
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for a, b in in_slices(texts):
                hashes, endings, at, bounds = _words(texts[a:b])
                place = known.find(hashes)
                classes = known.groups_of(hashes, by_ending[endings] + OPEN)
                held = np.concatenate([[0], np.cumsum((place >= 0)[at])])[bounds]
                upto = np.concatenate([[0.0], np.cumsum(logs[place][at])])[bounds]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row + np.arange(b - a)), batch.column("doc_id").slice(a, b - a),
                     batch.column("out").slice(a, b - a), pa.array(np.diff(held)),
                     pa.array(np.diff(upto)),
                     _binaries(_with_ends(classes[at], bounds, CLASSES), bounds + np.arange(b - a + 1)),
                     pa.ListArray.from_arrays(pa.array(bounds - held, pa.int32()),
                                              pa.array(hashes[at[(place < 0)[at]]]))],
                    ["row", "doc_id", "out", "n_known", "counts", "classes", "rare"])
                row += b - a
    return run


def _fill(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """Put the classes found for words that were looked up in their places."""
    for coded, found in batches:
        data, bounds = _joined(coded.to_pylist())
        still_open = np.flatnonzero(data >= OPEN)
        first = np.searchsorted(still_open, bounds[:-1])
        sizes = found.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        nth, classes = np.divmod(found.flatten().to_numpy(), OPEN)
        data = data % OPEN
        data[still_open[np.repeat(first, sizes) + nth]] = classes
        yield _binaries(data, bounds)


def _count_steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pairs = np.zeros(SIDES * SIDES, dtype=np.int64)
    for batch in batches:
        texts = batch.column("classes").to_pylist()
        for a, b in in_slices(texts):
            classes = _joined(texts[a:b])[0].astype(np.int64)
            before = np.concatenate([[CLASSES], classes[:-1]])
            pairs += np.bincount(before * SIDES + classes, minlength=len(pairs))
    yield _pair_batch(pairs)


def _score(step: np.ndarray):
    """``step``: log10 of a class after another, and of 1 / (its size)."""
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            texts, scores = batch.to_pylist(), [np.zeros(0)]
            for a, b in in_slices(texts):
                classes, bounds = _joined(texts[a:b])
                before = np.concatenate([[CLASSES], classes[:-1]])
                scores.append(np.add.reduceat(step[before, classes], bounds[:-1]))
            yield pa.array(np.concatenate(scores))
    return F.arrow_udf(run, "double")("classes")


def score_texts(docs: DataFrame, held_out: Column, local_words: int = LOCAL_WORDS) -> DataFrame:
    """Log10 probability of every text of ``docs`` (doc_id, text).

    The model learns from the rows where ``held_out`` is false or null. Tokens are
    runs of characters other than ASCII white space, with ASCII letters in lower
    case, and one end per text; a null or empty text is its end alone. Returns
    doc_id, n_tokens, n_known (tokens that occur in training), train_tokens,
    base_score (a unigram model, each count and one unknown word raised by 1) and
    score. Within a class, words are smoothed the same way, so the two differ by what
    classes tell. Repeated rows get equal scores; other columns are ignored. With
    nothing to learn from, all words are unknown. ``local_words`` bounds the table of
    words that each task holds and doesn't change results. Needs a checkpoint folder.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long"), "text", F.coalesce(held_out, F.lit(False)).alias("out"))
    training = texts.where("not out").select("text")
    n_ends = training.count()

    own = (training.mapInArrow(_count_words, _WORDS).groupBy("word").agg(F.sum("n").alias("n"))
           .orderBy(F.desc("n"), "word").limit(OWN_TYPES).toArrow())
    own = own.append_column("type", pa.array(np.arange(len(own)))).sort_by("word")
    frequent = LocalWords(*(own[c].to_numpy() for c in ("word", "n", "type")))
    pairs = _pair_counts(training.mapInArrow(_count_pairs(frequent), _PAIRS), TYPES)
    class_of = exchange_classes(pairs)

    # All other training words, each with the class that suits its neighbours.
    member = np.eye(SIDES)[class_of]
    words = (training.mapInArrow(_count_neighbours(frequent, class_of), _AROUND)
             .groupBy("word", "around").agg(F.sum("n").alias("n"))
             .groupBy("word").agg(F.sum("n").alias("n"), F.collect_list(
                 F.col("n") * SIDES ** 2 + F.col("around")).alias("seen"))
             .mapInArrow(_choose_classes(member.T @ pairs @ member), _CLASSED).checkpoint())
    top = words.orderBy(F.desc("n"), "word").limit(local_words).toArrow()
    hashes, counts, classes = (np.concatenate([x, top[c].to_numpy()]) for x, c in (
        (frequent.hashes, "word"), (frequent.counts, "n"), (class_of[frequent.groups], "class")))
    order = np.argsort(hashes)
    known = LocalWords(hashes[order], counts[order], classes[order])

    coded, whole = new_run_dir(spark, "coded"), new_run_dir(spark, "classes")
    (texts.mapInArrow(_code(known, class_of[OWN_TYPES:END]), _CODED)
     .write.option("compression", "zstd").parquet(coded))
    coded = spark.read.schema(_CODED).parquet(coded)
    # Words outside the local table are looked up in a shuffle; none of them is frequent.
    rare = (coded.select("row", F.posexplode("rare").alias("nth", "word")).join(words, "word")
            .groupBy("row").agg(F.count("*").alias("more"), F.sum(F.log10(F.col("n") + 1)).alias("logs"),
                                F.collect_list(F.col("nth") * F.lit(OPEN).cast("long") + F.col("class"))
                                .alias("found")))
    filled = coded.drop("rare").join(rare, "row", "left").select(
        "doc_id", "out", (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        (F.col("counts") + F.coalesce("logs", F.lit(0.0))).alias("counts"),
        F.arrow_udf(_fill, "binary")("classes", "found").alias("classes"))
    filled.write.option("compression", "zstd").parquet(whole)
    filled = spark.read.schema(filled.schema).parquet(whole)

    # Different words of each class.
    distinct = np.bincount(class_of[frequent.groups], minlength=SIDES)
    for r in words.groupBy("class").agg(F.count("*").alias("n")).collect():
        distinct[r["class"]] += r.n
    distinct[CLASSES] = min(1, n_ends)
    steps = _pair_counts(filled.where("not out").select("classes").mapInArrow(_count_steps, _PAIRS), SIDES)
    sizes, n_tokens, n_distinct = steps.sum(axis=0), int(steps.sum()), int(distinct.sum())
    share = (sizes + 1) / (sizes + 1).sum()
    step = np.log10((steps + share) / (steps.sum(axis=1, keepdims=True) + 1))
    # The end is the only word of its class, so nothing there is unknown.
    within = -np.log10(sizes + distinct + 1)
    within[CLASSES] = 0.0

    end = float(np.log10(n_ends + 1))
    tokens = F.octet_length("classes").cast("long")
    return filled.select(
        "doc_id", tokens.alias("n_tokens"), (F.col("n_known") + min(1, n_ends)).alias("n_known"),
        F.lit(n_tokens).cast("long").alias("train_tokens"),
        (F.col("counts") + end - tokens * float(np.log10(n_tokens + n_distinct + 1)))
        .alias("base_score"), (_score(step + within) + F.col("counts")).alias("score"))
