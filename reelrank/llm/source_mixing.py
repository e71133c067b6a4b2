"""Mixing sources to target weights along a curriculum.

Every source has a weight and a schedule: how strongly it is drawn on at the start
and at the end of training. Weights settle how many words each source gives in all;
its schedule, integrated over training, settles when. A document's words lie
somewhere in its source's supply, and inverting the cumulative demand at that place
gives its position in training, 0 to 1.

Everything is DataFrame operations. Running totals within a source are taken per
cell, one of ``CELLS`` hashed parts of it, so that no source meets in one task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.indexing import global_index

WORD = r"[^\x20\x09-\x0D]+"
CELLS = 4096


@dataclass(frozen=True)
class Share:
    """Weight of a source, and its relative strength as training starts and ends."""

    weight: float
    start: float = 1.0
    end: float = 1.0


def _targets(sources: DataFrame, share_of_words: float, max_repeats: int) -> DataFrame:
    """Add ``target``: the words each source gives.

    Words are dealt by weight. A source stops at ``max_repeats`` times its size, and
    the excess is dealt again to the others until none is above.
    """
    total = (sources.agg(F.sum("source_size")).first()[0] or 0) * share_of_words
    limit, weight = F.col("source_size") * float(max_repeats), F.col("weight")
    per_weight = 0.0
    while True:
        full = weight * per_weight >= limit
        capped, open_weight = sources.agg(F.coalesce(F.sum(F.when(full, limit)), F.lit(0.0)),
                                          F.sum(F.when(~full, weight))).first()
        level = (total - capped) / open_weight if open_weight else per_weight
        if level <= per_weight:
            return sources.withColumn("target", F.least(limit, weight * per_weight))
        per_weight = level


def _position(done: Column) -> Column:
    """Time at which a share ``done`` of a source's demand has been met.

    With strength a at the start and b at the end, scaled to a mean of 1, demand up
    to time t is a t + (b - a) t^2 / 2.
    """
    a = 2 * F.col("s.start") / (F.col("s.start") + F.col("s.end"))
    root = F.sqrt(F.greatest(F.lit(0.0), a * a + 4 * (1 - a) * done))
    return F.least(F.lit(1.0), F.coalesce(F.try_divide(2 * done, a + root), F.lit(0.0)))


def mix_sources(docs: DataFrame, shares: tuple[Share, ...], share_of_words: float,
                max_repeats: int, keep: list[str] | None = None) -> DataFrame:
    """Decide how often and when training sees each document.

    ``docs`` has doc_id, text and source; the sources take ``shares`` in turn, in
    code-point order with null last. Returns the struct ``doc`` (the columns ``keep`` of
    the row, by default all), size (words), source_size, target (words the source gives), taken (words
    the mix takes of this document) and copies, an array of (words, position) in
    order. The last copy that a source gives may be cut short, so each source gives
    its target to the word. A document with a null or empty text has size 0 and no
    copies. Repeated rows are separate documents. Reruns agree. An empty table gives
    an empty result. Needs a checkpoint folder.
    """
    spread = F.xxhash64("doc_id", "text")
    sized = docs.select(
        F.struct(*(docs[f"`{c}`"] for c in keep or docs.columns)).alias("doc"),
        # Never null, so that rows without a source join and group like any other.
        F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("key"),
        F.pmod(spread, F.lit(CELLS)).alias("cell"), spread.alias("turn"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
    cells = sized.groupBy("key", "cell").agg(F.sum("size").alias("cell_size")).checkpoint()

    strengths = F.array(*(F.struct(*(F.lit(float(v)).alias(k) for k, v in vars(s).items()))
                          for s in shares))
    sources = global_index(cells.groupBy("key").agg(F.sum("cell_size").alias("source_size")),
                           [F.col("key") == "", "key"], "nth")
    sources = (sources.withColumn("s", F.get(strengths, F.pmod("nth", F.lit(len(shares))).cast("int")))
               .withColumn("weight", F.col("s.weight")).checkpoint())
    sources = _targets(sources, share_of_words, max_repeats)

    # Words of the source in earlier cells, then those before the row in its own.
    so_far = Window.partitionBy("key").orderBy("cell").rowsBetween(Window.unboundedPreceding, 0)
    placed = (cells.withColumn("before", F.sum("cell_size").over(so_far) - F.col("cell_size"))
              .join(sources, "key").drop("cell_size", "nth", "weight").checkpoint())
    in_cell = (Window.partitionBy("key", "cell").orderBy("turn", "size")
               .rowsBetween(Window.unboundedPreceding, 0))
    located = (sized.withColumn("upto", F.sum("size").over(in_cell))
               .join(placed, ["key", "cell"])
               .withColumn("first", F.col("before") + F.col("upto") - F.col("size")))

    def copy(turn: int) -> Column:
        at = F.col("first") + turn * F.col("source_size")
        words = F.greatest(F.lit(0), F.least("size", F.round("target").cast("long") - at))
        return F.struct(words.alias("words"),
                        _position(F.try_divide(at + words / 2, "target")).alias("position"))

    copies = F.filter(F.array(*(copy(i) for i in range(max_repeats))), lambda c: c["words"] > 0)
    return located.withColumn("copies", copies).select(
        "doc", "size", "source_size", "target",
        F.aggregate("copies", F.lit(0).cast("long"), lambda n, c: n + c["words"]).alias("taken"),
        "copies")


def by_position(mixed: DataFrame) -> DataFrame:
    """Sort documents by where training first meets them; those not taken come last."""
    order = [F.coalesce(F.get("copies", 0)["position"], F.lit(2.0)), F.col("doc.doc_id")]
    return mixed.repartitionByRange(*order).sortWithinPartitions(*order)


def training_documents(mixed: DataFrame) -> DataFrame:
    """The mix as documents, one row per copy, in training order.

    Copies are whole. The one at which a source reaches its target stays if the mix
    takes half of it or more, so the source ends as near its target as it can.
    """
    order = ["copy.position", "doc.doc_id"]
    return (mixed.select("doc", "size", F.explode("copies").alias("copy"))
            .where(2 * F.col("copy.words") >= F.col("size"))
            .repartitionByRange(*order).sortWithinPartitions(*order).select("doc.*"))
