"""Near-duplicate vectors by an exact range join in metric space.

Unit vectors whose cosine is at least ``c`` lie within r = sqrt(2 (1 - c)) of each
other. Pivots cut the space into cells; a vector's home is the cell of its nearest
pivot. By the triangle inequality a vector can only have partners in cells whose pivot
is at most 2 r farther than its own, and it is copied to those, so each cell finds all
partners of its home vectors without looking at another.

Equal vectors are joined as one. A cell whose vectors don't fit into one task is dealt
out as pairs of blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .components import connected_components, merge_labels

PIVOTS = 8
BLOCK = 1 << 13  # home vectors, and candidates, that a task compares at once
_ROWS = 256
_ROUNDING = 1e-5  # of 32-bit products; closer calls are made again in double precision
_LINKS = "node long, root long, links long"


def _unit(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors scaled to length 1 in double precision, zero-padded to the longest."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays(column.chunks)
    sizes = np.asarray(column.value_lengths()).astype(np.int64)
    out = np.zeros((len(column), int(sizes.max(initial=1))))
    ends = np.cumsum(sizes)
    out[np.repeat(np.arange(len(column)), sizes),
        np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - sizes, sizes)] = column.flatten()
    out /= np.abs(out).max(axis=1, keepdims=True)  # keeps the squares of any number in range
    return out / np.sqrt((out * out).sum(axis=1, keepdims=True))


def _to_width(x: np.ndarray, width: int) -> np.ndarray:
    return np.pad(x, ((0, 0), (0, max(0, width - x.shape[1]))))


def _cells(pivots: np.ndarray, radius: float):
    """Add each vector's home cell and all cells that may hold a partner's home."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _unit(batch.column("embedding"))
            width = max(x.shape[1], pivots.shape[1])
            products = _to_width(x, width) @ _to_width(pivots, width).T
            apart = np.sqrt(np.maximum(2 - 2 * products, 0))
            home = apart.argmin(axis=1)
            near = apart <= apart.min(axis=1, keepdims=True) + 2 * radius + 1e-9
            offsets = np.concatenate([[0], np.cumsum(near.sum(axis=1))])
            cells = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()),
                                             pa.array(np.nonzero(near)[1], pa.int32()))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(home, pa.int32()), cells],
                                             [*batch.schema.names, "home", "cells"])
    return run


def _compare(least: float):
    """Link the home vectors of a block with its candidates."""
    def run(block: pa.Table) -> pa.Table:
        x, node, copies = _unit(block["embedding"]), block["node"].to_numpy(), block["copies"].to_numpy()
        is_home = block["is_home"].to_numpy()
        home, other = np.flatnonzero(is_home), np.flatnonzero(~is_home)
        x32 = x.astype(np.float32)
        distinct, place = np.unique(node, return_inverse=True)
        labels, links = np.arange(len(distinct)), np.zeros(len(distinct), dtype=np.int64)
        for i in range(0, len(home), _ROWS):
            rows = home[i:i + _ROWS]
            cosine = x32[rows] @ x32[other].T
            linked = cosine >= least
            a, b = np.nonzero(np.abs(cosine - least) < _ROUNDING)
            linked[a, b] = (x[rows[a]] * x[other[b]]).sum(axis=1) >= least
            linked &= node[rows][:, None] != node[other]
            a, b = np.nonzero(linked)
            links[place[rows]] += np.bincount(a, weights=copies[other[b]], minlength=len(rows)).astype(int)
            labels = merge_labels(labels, place[rows[a]], place[other[b]])
        some = np.flatnonzero((links > 0) | (labels != np.arange(len(labels))))
        return pa.table({"node": distinct[some], "root": distinct[labels[some]], "links": links[some]})
    return run


def near_duplicates(vectors: DataFrame, least_cosine: float) -> DataFrame:
    """Link vectors with a cosine of at least ``least_cosine``.

    ``vectors`` has vec_id (long) and embedding (array of float or double). Returns
    vec_id, n_links (other rows linked directly), component_id (the smallest vec_id that
    can be reached over links, its own included) and kept (vec_id is component_id). A
    vector that is null, empty or zero, or that holds null or non-finite components, has
    no links. Vectors of different lengths compare as if padded with zeros. Repeated rows
    link with each other. Other columns are ignored. Needs a checkpoint folder.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), "embedding")

    def broken(v: Column) -> Column:
        return v.isNull() | F.isnan(v) | (F.abs(v) == float("inf"))
    sound = rows.where((F.size("embedding") > 0) & ~F.exists("embedding", broken)
                       & F.exists("embedding", lambda v: v != 0))
    # Numbered once the table is written, so the numbers stay.
    distinct = (sound.groupBy("embedding")
                .agg(F.min("vec_id").alias("first"), F.count("*").alias("copies")).checkpoint()
                .withColumn("node", F.monotonically_increasing_id()))
    drawn = distinct.select("embedding").orderBy(F.xxhash64("embedding")).limit(PIVOTS).toArrow()
    pivots = _unit(drawn["embedding"]) if len(drawn) else np.zeros((1, 1))
    radius = float(np.sqrt(max(0.0, 2 - 2 * least_cosine)))
    kind = distinct.schema["embedding"].dataType.simpleString()
    placed = distinct.select("node", "copies", "embedding").mapInArrow(
        _cells(pivots, radius),
        f"node long, copies long, embedding {kind}, home int, cells array<int>").checkpoint()

    def blocks(cell: Column) -> Column:
        """How many blocks the vectors of each cell make."""
        n = dict(placed.select(cell.alias("cell")).groupBy("cell").count().collect())  # a row per pivot
        return F.array(*(F.lit(-(-n.get(i, 0) // BLOCK)) for i in range(len(pivots))))
    home_blocks, other_blocks = blocks(F.col("home")), blocks(F.explode("cells"))

    def dealt(cell: Column, is_home: bool) -> DataFrame:
        own, opposite = (home_blocks, other_blocks) if is_home else (other_blocks, home_blocks)
        return (placed.select("node", "copies", "embedding", cell.alias("cell"))
                .withColumn("own", F.pmod(F.xxhash64("node"), F.get(own, "cell")).cast("int"))
                .withColumn("opposite", F.explode(F.slice(F.sequence(F.lit(0), F.greatest(
                    F.get(opposite, "cell"), F.lit(1)) - 1), F.lit(1), F.get(opposite, "cell"))))
                .select("node", "copies", "embedding", "cell", F.lit(is_home).alias("is_home"),
                        F.col("own" if is_home else "opposite").alias("a"),
                        F.col("opposite" if is_home else "own").alias("b")))

    found = (dealt(F.col("home"), True).union(dealt(F.explode("cells"), False))
             .groupBy("cell", "a", "b").applyInArrow(_compare(least_cosine), _LINKS).checkpoint())
    roots = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    labelled = (distinct.join(roots, "node", "left").join(links, "node", "left")
                .withColumn("root", F.coalesce("root", "node")))
    named = labelled.groupBy("root").agg(F.min("first").alias("component_id"))
    # Written first, so that a vector with a large share of the rows can be split.
    result = labelled.join(named, "root").select(
        "embedding", "component_id",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")).checkpoint()
    component = F.coalesce("component_id", "vec_id")
    return rows.join(result, "embedding", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), F.col("vec_id").eqNullSafe(component).alias("kept"))
