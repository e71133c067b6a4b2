"""Near-duplicate texts by SimHash fingerprints and BK-trees.

Texts whose 64-bit fingerprints differ in few bits are linked, and linked texts
form a component. Two fingerprints within ``max_bits`` agree on at least one of
``max_bits + 1`` bands of bits, so only fingerprints that share a band are compared.
Each such shard is indexed as a BK-tree, in which a node's children are keyed by
their Hamming distance to it, and a search follows only the edges that can lead to
a fingerprint within the radius. Trees meet their queries by a shuffle, not a
broadcast, because they grow with the corpus; a shard too large for one task is
dealt out as pairs of parts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .components import connected_components, merge_labels
from .tokenization import in_slices

BITS = 64
HASH_SEED = 42
PART_SIZE = 1 << 15  # fingerprints of one shard that a task indexes at once
SLAB_ROWS = 1 << 18  # rows that a task works on together
_FRONTIER = 1 << 20


def fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of a text's word shingles, repeats included, without letter case.

    A bit is set if over half the shingles' hashes have it. A text with fewer words
    than a shingle is one shingle; one without words has fingerprint 0.
    """
    words = text.encode("utf-8", "replace").lower().split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    last = ends[min(shingle_words, len(words)) - 1:]
    first = np.concatenate([[0], ends[:len(last) - 1] + 1])
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], HASH_SEED) for a, b in
                          zip(first.tolist(), last.tolist())), np.uint64, len(last))
    ones = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1,
                         bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(last), bitorder="little").tobytes(), "little")


def fingerprints(text: Column | str, shingle_words: int) -> Column:
    """Fingerprint of a text column as a signed 64-bit integer."""
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(np.array([fingerprint(t, shingle_words) for t in batch.to_pylist()],
                                    dtype=np.uint64).view(np.int64))
    return F.arrow_udf(run, "long").asNondeterministic()(text)


class BKForest:
    """BK-trees of several shards, built and searched all at once."""

    def __init__(self, prints: np.ndarray, shard: np.ndarray):
        """``shard``: of each fingerprint, in ascending order."""
        self.prints = prints
        self.shards, roots = np.unique(shard, return_index=True)
        self.roots = roots
        parent = np.repeat(roots, np.diff(roots, append=len(prints)))
        waiting = np.setdiff1d(np.arange(len(prints)), roots, assume_unique=True)
        nodes, edges = [], []
        while len(waiting):
            above = parent[waiting]
            edge = above * (BITS + 1) + np.bitwise_count(prints[waiting] ^ prints[above])
            _, first, group = np.unique(edge, return_index=True, return_inverse=True)
            nodes.append(waiting[first])  # takes the free place; the others go on below it
            edges.append(edge[first])
            parent[waiting] = waiting[first][group]
            waiting = np.delete(waiting, first)
        nodes = np.concatenate(nodes) if nodes else np.zeros(0, np.int64)
        edges = np.concatenate(edges) if edges else np.zeros(0, np.int64)
        by = np.argsort(edges)
        self.nodes, self.edges = nodes[by], edges[by]

    def search(self, prints: np.ndarray, shard: np.ndarray, radius: int):
        """Yield arrays (query, node) of fingerprints of a shard within ``radius``."""
        at = np.searchsorted(self.shards, shard)
        known = at < len(self.shards)
        known[known] = self.shards[at[known]] == shard[known]
        stack = [(np.flatnonzero(known), self.roots[at[known]])]
        while stack:
            query, node = stack.pop()
            if len(query) > _FRONTIER:
                half = len(query) // 2
                stack += [(query[:half], node[:half]), (query[half:], node[half:])]
                continue
            apart = np.bitwise_count(prints[query] ^ self.prints[node]).astype(np.int64)
            near = apart <= radius
            yield query[near], node[near]
            base = node * (BITS + 1)
            low = np.searchsorted(self.edges, base + np.maximum(apart - radius, 0))
            high = np.searchsorted(self.edges, base + np.minimum(apart + radius, BITS), "right")
            n = high - low
            if total := int(n.sum()):
                ends = np.cumsum(n)
                stack.append((np.repeat(query, n), self.nodes[
                    np.repeat(low - ends + n, n) + np.arange(total)]))


def _link_slab(shard: np.ndarray, prints: np.ndarray, in_tree: np.ndarray, asks: np.ndarray,
               radius: int) -> pa.RecordBatch:
    tree, query = np.flatnonzero(in_tree), np.flatnonzero(asks)
    forest = BKForest(prints[tree], shard[tree])
    labels = np.arange(len(prints))
    for a, b in forest.search(prints[query], shard[query], radius):
        labels = merge_labels(labels, query[a], tree[b])
    linked = np.flatnonzero(labels != np.arange(len(prints)))
    return pa.RecordBatch.from_arrays([pa.array(prints[linked].view(np.int64)),
                                       pa.array(prints[labels[linked]].view(np.int64))], ["a", "b"])


def _links(radius: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def columns():
            table = pa.Table.from_batches(held)
            cells = table.select(["band", "value", "part", "with"])
            keys = np.stack([c.to_numpy() for c in cells.columns])
            new = np.any(np.diff(keys, axis=1, prepend=keys[:, :1] - 1) != 0, axis=0)
            return (np.cumsum(new), table["print"].to_numpy().view(np.uint64),
                    table["in_tree"].to_numpy(), table["asks"].to_numpy())

        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) >= SLAB_ROWS:
                data = columns()
                # The last shard may go on in the next batch.
                whole = int(np.searchsorted(data[0], data[0][-1]))
                if whole:
                    yield _link_slab(*(c[:whole] for c in data), radius)
                held = pa.Table.from_batches(held).slice(whole).combine_chunks().to_batches()
        if held:
            yield _link_slab(*columns(), radius)
    return run


def link_fingerprints(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) that connect the distinct ``print`` values within ``max_bits``."""
    edges = [round(i * BITS / (max_bits + 1)) for i in range(max_bits + 2)]
    bands = F.array(*(F.struct(F.lit(i).alias("band"),
                               F.shiftrightunsigned("print", low)
                               .bitwiseAND(F.lit((1 << (high - low)) - 1)).alias("value"))
                      for i, (low, high) in enumerate(zip(edges, edges[1:]))))
    banded = prints.select("print", F.explode(bands).alias("at")).select("print", "at.*")
    large = (banded.groupBy("band", "value").count().where(F.col("count") > PART_SIZE)
             .select("band", "value", F.ceil(F.col("count") / PART_SIZE).alias("parts")).checkpoint())
    own = F.pmod(F.xxhash64("print"), F.coalesce("parts", F.lit(1)))
    # Part i's tree answers part j's fingerprints for every i <= j.
    cells = (banded.join(large, ["band", "value"], "left").withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"),
                                                       F.coalesce("parts", F.lit(1)) - 1)))
             .select("band", "value", F.least("own", "other").alias("part"),
                     F.greatest("own", "other").alias("with"), "print",
                     (F.col("own") <= F.col("other")).alias("in_tree"),
                     (F.col("own") >= F.col("other")).alias("asks")))
    key = ["band", "value", "part", "with"]
    return (cells.repartition(*key).sortWithinPartitions(*key)
            .mapInArrow(_links(max_bits), "a long, b long"))


def _components(printed: DataFrame, max_bits: int) -> DataFrame:
    """``print`` and ``root`` of its component, for ``printed`` (doc_id, print)."""
    prints = printed.groupBy("print").agg(F.min("doc_id").alias("first")).checkpoint()
    roots = connected_components(link_fingerprints(prints, max_bits))
    return (prints.join(roots.withColumnRenamed("node", "print"), "print", "left")
            .withColumn("root", F.coalesce("root", "print")))


def near_duplicates(docs: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """Link texts whose fingerprints differ in at most ``max_bits`` bits.

    ``docs`` has doc_id (long) and text. Returns doc_id, fingerprint (16 hexadecimal
    digits) and component_id, the smallest doc_id that can be reached over links,
    its own included. Repeated rows appear as often as they came. Texts without words,
    null ones too, have fingerprint 0 and are linked like any other. Rows without a
    doc_id link others but never name a component, unless it has no other rows: then
    component_id is null. Other columns are ignored. An empty table gives an empty
    result. Needs a checkpoint folder.
    """
    printed = docs.select(F.col("doc_id").cast("long"), fingerprints("text", shingle_words).alias("print")).checkpoint()
    rooted = _components(printed, max_bits)
    named = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    # Written first, so that a fingerprint with a large share of the rows can be split.
    named = rooted.select("print", "root").join(named, "root").select("print", "component_id").checkpoint()
    return printed.join(named, "print").select(
        "doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def keep_one(docs: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """One row of every component that ``near_duplicates`` finds, with all its columns.

    It is the row with the smallest doc_id; one without an id stays only if no row of
    the component has one. Of repeated rows one stays.
    """
    printed = docs.select(F.col("doc_id").cast("long"), fingerprints("text", shingle_words).alias("print")).checkpoint()
    first = F.struct(F.col("first").isNull(), "first", "print")
    stay = (_components(printed, max_bits).groupBy("root").agg(F.min(first).alias("row"))
            .select(F.struct(F.col("row.print"), F.col("row.first").alias("doc_id")).alias("_row")))
    marked = docs.withColumn("_row", F.struct(fingerprints("text", shingle_words).alias("print"),
                                              F.col("doc_id").cast("long").alias("doc_id")))
    return marked.join(stay, "_row").dropDuplicates(["_row"]).drop("_row")
