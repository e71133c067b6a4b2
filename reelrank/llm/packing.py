"""Packing documents into training sequences of a fixed length.

Documents are tokenised and cut into pieces no longer than a sequence. Which
piece goes where depends on lengths alone, so the plan is made on the histogram
of lengths, at most ``max_tokens`` counts whatever the size of the corpus:
lengths are placed longest first, each into the emptiest sequences so far. The
plan says where the n-th piece of each length goes, and joins back on that rank.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import new_run_dir
from .tokenization import in_slices, tokenizer

_PIECES = ("doc_id long, start long, length int, doc_tokens long, ids binary, "
           "task int, nth long")


def plan_packs(histogram: dict[int, int], max_tokens: int) -> list[tuple[int, int, int, int, int]]:
    """Place ``histogram`` (length -> pieces) into sequences of ``max_tokens``.

    Returns runs (length, first rank, pieces, first sequence, offset): pieces of
    that length with consecutive ranks lie in consecutive sequences, all at the
    same offset.
    """
    runs: list[tuple[int, int, int, int, int]] = []
    packs: list[tuple[int, int, int]] = []  # tokens so far, first sequence, how many alike
    n_sequences = 0
    for length in sorted(histogram, reverse=True):
        rank, left = 0, histogram[length]
        while left:
            if packs and packs[0][0] + length <= max_tokens:
                filled, first, alike = heapq.heappop(packs)
                n = min(alike, left)
                if alike > n:
                    heapq.heappush(packs, (filled, first + n, alike - n))
            else:
                filled, first, n = 0, n_sequences, left
                n_sequences += n
            runs.append((length, rank, n, first, filled))
            heapq.heappush(packs, (filled + length, first, n))
            rank, left = rank + n, left - n
    return runs


def _cut(tokenizer_file: str, end_id: int, max_tokens: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tok, task = tokenizer(tokenizer_file), TaskContext.get().partitionId()
        seen: Counter[int] = Counter()
        for batch in batches:
            doc_ids, texts = batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()
            for a, b in in_slices(texts):
                ids, bounds = tok.encode(texts[a:b])
                rows = []
                for doc_id, x, y in zip(doc_ids[a:b], bounds, bounds[1:]):
                    own = np.append(ids[x:y], np.uint32(end_id)).astype("<u4")
                    for start in range(0, len(own), max_tokens):
                        piece = own[start:start + max_tokens]
                        rows.append((doc_id, start, len(piece), len(own), piece.tobytes(),
                                     task, seen[len(piece)]))
                        seen[len(piece)] += 1
                kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.binary(),
                         pa.int32(), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                    names=["doc_id", "start", "length", "doc_tokens", "ids", "task", "nth"])
    return run


def cut_pieces(docs: DataFrame, tokenizer_file: str, end_id: int, max_tokens: int) -> DataFrame:
    """Tokenise ``docs`` (doc_id, text) and cut each into pieces of ``max_tokens``.

    Each document is its ids and ``end_id``; a null or empty text is the end id
    alone. Repeated rows are separate documents. The pieces are written once to
    the session's shared folder, so that ``task`` and ``nth`` (how many pieces of
    the same length the writing task made before) stay as they are.
    """
    spark, folder = docs.sparkSession, new_run_dir(docs.sparkSession, "pieces")
    (docs.select(F.col("doc_id").cast("long"), "text")
     .mapInArrow(_cut(tokenizer_file, end_id, max_tokens), _PIECES)
     .write.option("compression", "zstd").parquet(folder))
    return spark.read.schema(_PIECES).parquet(folder)


def pack_pieces(pieces: DataFrame, max_tokens: int) -> DataFrame:
    """Give each row of ``pieces`` (length, task, nth, ...) a sequence and offset.

    Adds sequence_id (long, from 0) and offset (long); columns of those names are
    replaced, all others stay. An empty table gives an empty result.
    """
    spark = pieces.sparkSession
    # Ranks: pieces of a length in earlier tasks, then those before in the task.
    counts = pieces.groupBy("task", "length").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(
        Window.unboundedPreceding, -1)
    counts = counts.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))).checkpoint()
    histogram = {r.length: r.n for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    runs = spark.createDataFrame(
        plan_packs(histogram, max_tokens) or [(0, 0, 0, 0, 0)],
        "length int, rank long, pieces long, first long, filled long")
    located = (pieces.drop("sequence_id", "offset")
               .join(counts.select("task", "length", "before"), ["task", "length"])
               .withColumn("before", F.col("before") + F.col("nth")).alias("p"))
    # The plan's size depends on the number of different lengths, not on the corpus.
    return (located.join(F.broadcast(runs.alias("r")),
                         (F.col("p.length") == F.col("r.length"))
                         & (F.col("p.before") >= F.col("r.rank"))
                         & (F.col("p.before") < F.col("r.rank") + F.col("r.pieces")))
            .select("p.*", (F.col("r.first") + F.col("p.before") - F.col("r.rank")).alias("sequence_id"),
                    F.col("r.filled").alias("offset"))
            .drop("before", "task", "nth"))


def sequences(packed: DataFrame) -> DataFrame:
    """The packed sequences: sequence_id, n_tokens and their ids end to end.

    A sequence holds a bounded number of tokens, so gathering its pieces is too.
    """
    return (packed.groupBy("sequence_id")
            .agg(F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces"),
                 F.sum("length").alias("n_tokens"))
            .select("sequence_id", "n_tokens",
                    F.aggregate("pieces", F.lit(b""), lambda a, p: F.concat(a, p["ids"])).alias("ids")))
