"""Token ids in bit-packed files with random access.

``write_tokens`` stores a corpus as one long sequence of token ids, in ascending
document order, each id in the fewest bits that hold the vocabulary. The files
are two Parquet tables, so they can lie on any storage Spark writes to and a
retried task never leaves a half-written file:

``blocks``  shard, first (ids before the block in its shard), bits, ids (the
            packed bits), doc_ids and sizes (the documents that lie in the block)
``shards``  shard, start (ids before the shard in the whole corpus)

Id ``i`` of a block occupies bits ``i * bits`` to ``(i + 1) * bits``, lowest bit
first, so numpy unpacks any range of a block without touching the rest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .tokenization import in_slices, tokenizer

BLOCK_IDS = 1 << 18  # a block is closed at the first document that reaches this many ids

_BLOCKS = ("shard int, first long, bits int, ids binary, doc_ids array<long>, "
           "sizes array<long>")
_TOKENS = "doc_id long, start long, n_tokens long, ids binary"


def pack_bits(ids: np.ndarray, bits: int) -> bytes:
    """Pack ids of at most ``bits`` (up to 32) bits each."""
    rows = -(-len(ids) // 8)  # eight ids fill a whole number of bytes
    eights = np.zeros((rows, 8), dtype="<u8")
    eights.reshape(-1)[:len(ids)] = ids
    out = np.zeros((rows, bits + 8), dtype=np.uint8)
    for i in range(8):
        byte, shift = divmod(i * bits, 8)
        wide = (eights[:, i] << np.uint64(shift)).view(np.uint8).reshape(rows, 8)
        used = (bits + shift + 7) // 8
        out[:, byte:byte + used] |= wide[:, :used]
    return out[:, :bits].tobytes()


def unpack_bits(packed: bytes, bits: int, start: int, end: int) -> np.ndarray:
    """Ids ``start`` to ``end`` of a packed block as unsigned 32-bit integers."""
    if end <= start:
        return np.zeros(0, dtype=np.uint32)
    from_byte = start * bits // 8
    window = packed[from_byte:(end * bits + 7) // 8] + bytes(8)
    # Overlapping 64-bit words, one from every byte on.
    words = np.ndarray(len(window) - 7, dtype="<u8", buffer=window, strides=(1,))
    at = np.arange(start, end, dtype=np.int64) * bits - from_byte * 8
    return ((words[at >> 3] >> (at & 7).astype(np.uint64))
            & np.uint64((1 << bits) - 1)).astype(np.uint32)


def _to_blocks(tokenizer_file: str, end_id: int, block_ids: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tok = tokenizer(tokenizer_file)
        bits = max(1, int(max(tok.vocab_size - 1, end_id)).bit_length())
        shard, first = TaskContext.get().partitionId(), 0
        held, docs, sizes, n = [], [], [], 0

        def block():
            return pa.RecordBatch.from_pydict({
                "shard": pa.array([shard], pa.int32()), "first": pa.array([first], pa.int64()),
                "bits": pa.array([bits], pa.int32()),
                "ids": pa.array([pack_bits(np.concatenate(held), bits)], pa.binary()),
                "doc_ids": pa.array([docs], pa.list_(pa.int64())),
                "sizes": pa.array([sizes], pa.list_(pa.int64()))})

        end = np.array([end_id], dtype=np.uint32)
        for batch in batches:
            doc_ids, texts = batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()
            for a, b in in_slices(texts):
                ids, bounds = tok.encode(texts[a:b])
                for doc_id, x, y in zip(doc_ids[a:b], bounds, bounds[1:]):
                    held += [ids[x:y], end]
                    docs.append(doc_id)
                    sizes.append(int(y - x) + 1)
                    n += sizes[-1]
                    if n >= block_ids:
                        yield block()
                        first, n = first + n, 0
                        held, docs, sizes = [], [], []
        if docs:
            yield block()
    return run


def write_tokens(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = 0,
                 block_ids: int = BLOCK_IDS) -> None:
    """Write ``docs`` (doc_id, text) as token files under the new folder ``folder``.

    Documents lie in ascending doc_id order, null ids first; rows with one id lie
    in the order of their texts' hashes. Each ends with ``end_id``. A null or empty
    text is that id alone, other columns are ignored, and an empty table gives
    files without blocks.
    """
    order = ["doc_id", F.xxhash64("text")]
    ranged = (docs.select(F.col("doc_id").cast("long"), "text")
              .repartitionByRange(*order).sortWithinPartitions(*order))
    blocks = ranged.mapInArrow(_to_blocks(tokenizer_file, end_id, block_ids), _BLOCKS)
    blocks.write.parquet(f"{folder}/blocks")
    # One row per task that wrote blocks, so the unpartitioned window is small.
    sizes = (docs.sparkSession.read.schema(_BLOCKS).parquet(f"{folder}/blocks").groupBy("shard")
             .agg(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b)).alias("n")))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    (sizes.select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
     .write.parquet(f"{folder}/shards"))


def _from_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            block = {c: batch.column(c)[row].as_py() for c in batch.schema.names}
            sizes = np.array(block["sizes"], dtype=np.int64)
            ends = np.cumsum(sizes)
            raw = unpack_bits(block["ids"], block["bits"], 0, int(ends[-1])).astype("<u4").tobytes()
            yield pa.RecordBatch.from_pydict({
                "doc_id": pa.array(block["doc_ids"], pa.int64()),
                "start": pa.array(block["start"] + ends - sizes, pa.int64()),
                "n_tokens": pa.array(sizes, pa.int64()),
                "ids": pa.array([raw[4 * (e - s):4 * e] for s, e in zip(sizes, ends)], pa.binary())})


def _placed_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """Blocks with the position of their first id in the whole corpus."""
    blocks = spark.read.schema(_BLOCKS).parquet(f"{folder}/blocks")
    shards = spark.read.schema("shard int, start long").parquet(f"{folder}/shards")
    return (blocks.join(F.broadcast(shards), "shard")  # one row per writing task
            .withColumn("start", F.col("start") + F.col("first")))


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """One row per stored document: doc_id, start (ids of all documents before
    it), n_tokens with the end id, and ids as little-endian 32-bit integers."""
    return (_placed_blocks(spark, folder).select("start", "bits", "ids", "doc_ids", "sizes")
            .mapInArrow(_from_blocks, _TOKENS))


def read_range(spark: SparkSession, folder: str, start: int, end: int) -> np.ndarray:
    """Ids ``start`` to ``end`` of the corpus, reading only the blocks that hold them."""
    size = F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b)
    rows = (_placed_blocks(spark, folder)
            .where((F.col("start") < end) & (F.col("start") + size > start))
            .select("start", "bits", "ids", size.alias("n")).orderBy("start").collect())
    parts = [unpack_bits(bytes(r.ids), r.bits, max(0, start - r.start), min(r.n, end - r.start))
             for r in rows]
    return np.concatenate(parts) if parts else np.zeros(0, dtype=np.uint32)
