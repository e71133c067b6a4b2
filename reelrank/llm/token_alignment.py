"""Alignment of two tokenizers over a corpus.

Both tokenizers cut the same bytes, so each gives a text a sorted list of token ends.
The shorter list is looked up in the longer one by galloping: from a guessed place,
steps double until they enclose the end, and a binary search finishes. Ends found in
both lists cut the text into groups that hold the same bytes, and the difference between
the places of two neighbouring ends says which tokens of the longer list overlap the
token between them.

Links are all pairs of overlapping tokens. How often a pair of ids is linked in the whole
corpus tells lasting correspondences from chance ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_dir, written
from .tokenization import CachedPieces, in_slices, split_words, tokenizer

PAIRS_AT_ONCE = 2_000_000  # id pairs sent to every task at a time, about 40 MB
CHARS_AT_ONCE = 1_000_000

_ALIGNED = ("n_a long, n_b long, n_groups long, n_links long, groups string, "
            "pairs array<long>, times array<long>")


def byte_level_alphabet() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable Latin-1 characters stand for themselves; the other bytes, in ascending
    order, have the characters from U+0100 on.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


class TokenPair:
    """Both tokenizers of a worker process, with the bytes of every token."""

    def __init__(self, byte_level_file: str, piece_file: str):
        self.a = tokenizer(byte_level_file, specials_as_text=True)
        self.b = CachedPieces(piece_file)
        alphabet = byte_level_alphabet()
        entries = {i: token for token, i in self.a.tokenizer.get_vocab().items()}
        self.a_bytes = [bytes(map(alphabet.get, entries.get(i, ""))) for i in range(max(entries) + 1)]
        self.b_bytes = [bytes([int(piece[3:5], 16)]) if self.b.model.is_byte(i)
                        else piece.replace("▁", " ").encode() for i, piece in enumerate(self.b.pieces)]
        self.a_size = np.array([*map(len, self.a_bytes)], dtype=np.int64)
        self.b_size = np.array([*map(len, self.b_bytes)], dtype=np.int64)
        # Each id as text, followed by what separates it from the next one.
        self.written = [f"{i}{mark}" for n, marks in ((len(self.a_bytes), ",|"), (len(self.b_bytes), ",;"))
                        for mark in marks for i in range(n)]

    def encode(self, texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray] | None]:
        """Ids of each text by both tokenizers, or None where they don't give its bytes."""
        split = split_words(texts, after_space=True)
        a_ids, a_bounds = self.a.encode(texts, True, split)
        b_ids, b_bounds = self.b.encode(texts, True, split)
        for i, text in enumerate(texts):
            a = a_ids[a_bounds[i]:a_bounds[i + 1]].astype(np.int64)
            b = b_ids[b_bounds[i]:b_bounds[i + 1]].astype(np.int64)
            raw = b" " + text.encode() if text else None
            same = (raw == b"".join(map(self.a_bytes.__getitem__, a.tolist()))
                    and raw == b"".join(map(self.b_bytes.__getitem__, b.tolist())))
            yield (a, b) if same else None

    def group_codes(self, a: np.ndarray, b: np.ndarray, a_cuts: np.ndarray, b_cuts: np.ndarray) -> np.ndarray:
        """Places in ``written`` of all ids, group by group; cuts are the groups' last tokens."""
        n_a, n_b = len(self.a_bytes), len(self.b_bytes)
        a_codes, b_codes = a.copy(), b + 2 * n_a
        a_codes[a_cuts] += n_a
        b_codes[b_cuts] += n_b
        # A's ids of a group stand before B's: a mask says which tokenizer each place has.
        sizes = np.empty(2 * len(a_cuts), dtype=np.int64)
        sizes[::2], sizes[1::2] = np.diff(a_cuts, prepend=-1), np.diff(b_cuts, prepend=-1)
        of_a = np.repeat(np.arange(len(sizes)) % 2 == 0, sizes)
        codes = np.empty(len(of_a), dtype=np.int64)
        codes[of_a], codes[~of_a] = a_codes, b_codes
        return codes


@lru_cache(maxsize=1)
def _token_pair(byte_level_file: str, piece_file: str) -> TokenPair:
    return TokenPair(byte_level_file, piece_file)


def gallop(wanted: np.ndarray, among: np.ndarray, start: np.ndarray | None = None) -> np.ndarray:
    """How many entries of ``among`` are below each entry of ``wanted``; both ascend.

    Every search begins at its guess in ``start``, by default the proportional place, and
    doubles its steps away from it, so its cost grows with the logarithm of the distance,
    not of the list.
    """
    n = len(among)
    low = np.arange(len(wanted)) * n // max(1, len(wanted)) if start is None else start.copy()
    high = low.copy()
    up = np.flatnonzero(among[low] < wanted)
    down = np.flatnonzero(among[low] >= wanted)
    step = 1
    while len(up) or len(down):
        low[up] = high[up] + 1  # the entry at ``high`` is below the wanted one
        high[up] = np.minimum(high[up] + step, n)
        up = up[high[up] < n]
        up = up[among[high[up]] < wanted[up]]
        high[down] = low[down]  # the entry at ``low`` isn't below it
        low[down] = np.maximum(low[down] - step, 0)
        down = down[among[low[down]] >= wanted[down]]
        down = down[low[down] > 0]
        step *= 2
    searching = np.flatnonzero(low < high)
    while len(searching):
        middle = (low[searching] + high[searching]) // 2
        below = among[middle] < wanted[searching]
        low[searching[below]] = middle[below] + 1
        high[searching[~below]] = middle[~below]
        searching = searching[low[searching] < high[searching]]
    return low


def align(a_ends: np.ndarray, b_ends: np.ndarray, a_bounds: np.ndarray | None = None,
          b_bounds: np.ndarray | None = None) -> tuple[np.ndarray, ...]:
    """Places of the common ends in both lists, then the places of all overlapping
    tokens in both. Both lists end at the same byte.

    Many texts can be aligned as one; bounds then say where each one's tokens begin and
    end, so that a search starts in the right text.
    """
    swapped = len(a_ends) > len(b_ends)
    short, long = (b_ends, a_ends) if swapped else (a_ends, b_ends)
    start = None
    if a_bounds is not None:
        own, other = (b_bounds, a_bounds) if swapped else (a_bounds, b_bounds)
        sizes = np.diff(own)
        shift, slope = other[:-1] - own[:-1] * np.diff(other) / sizes, np.diff(other) / sizes
        start = np.repeat(shift, sizes) + np.arange(len(short)) * np.repeat(slope, sizes)
        start = np.clip(start.astype(np.int64), 0, len(long) - 1)
    last = gallop(short, long, start)  # the longer list's token that holds each end's byte
    common = long[last] == short
    first = np.concatenate([[0], (last + common)[:-1]])
    overlaps = last - first + 1
    before = np.cumsum(overlaps) - overlaps
    of_short = np.repeat(np.arange(len(short)), overlaps)
    of_long = np.arange(len(of_short)) + np.repeat(first - before, overlaps)
    cuts = np.flatnonzero(common)
    if swapped:
        return last[cuts], cuts, of_long, of_short
    return cuts, last[cuts], of_short, of_long


def _aligned_rows(pair: TokenPair, texts: list[str | None]) -> Iterator[tuple]:
    """The columns of ``_ALIGNED`` for each text."""
    ids = list(pair.encode(texts))
    some = [found for found in ids if found is not None]
    if some:
        a, b = (np.concatenate(side) for side in zip(*some))
        a_at, b_at = (np.concatenate([[0], np.cumsum([*map(len, side)])]) for side in zip(*some))
        a_cuts, b_cuts, a_linked, b_linked = align(
            np.cumsum(pair.a_size[a]), np.cumsum(pair.b_size[b]), a_at, b_at)
        codes = pair.group_codes(a, b, a_cuts, b_cuts)
        linked = (b[b_linked] << 32) + a[a_linked]
        cut_at, link_at = np.searchsorted(a_cuts, a_at), np.searchsorted(a_linked, a_at)
    i = 0
    for found in ids:
        if found is None:
            yield 0, 0, 0, 0, "", [], []
            continue
        groups = codes[a_at[i] + b_at[i]:a_at[i + 1] + b_at[i + 1]].tolist()
        pairs, times = np.unique(linked[link_at[i]:link_at[i + 1]], return_counts=True)
        yield (len(found[0]), len(found[1]), cut_at[i + 1] - cut_at[i], link_at[i + 1] - link_at[i],
               "".join(map(pair.written.__getitem__, groups))[:-1], pairs, times)
        i += 1


def align_texts(docs: DataFrame, byte_level_file: str, piece_file: str) -> DataFrame:
    """Align the tokens of every text of ``docs`` (doc_id, text).

    Tokenizer A is a byte-level vocabulary that sees each text after a space, B a
    SentencePiece model, which adds that space itself. Names of special tokens are
    ordinary text. Returns doc_id, n_a and n_b (tokens), n_groups, n_links, groups
    (``a1,a2|b1;a3|b2,b3``, ids in order) and the distinct linked ids: pairs (B's id
    times 2^32 plus A's) and times. A text that is null, empty or not given back byte
    for byte by both tokenizers has no tokens. Repeated rows are aligned alike. Texts
    are aligned whole, however long; one needs about 100 bytes a token in its task.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = _token_pair(byte_level_file, piece_file)
        fields = pa.schema([("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()),
                            ("n_links", pa.int64()), ("groups", pa.string()),
                            ("pairs", pa.list_(pa.int64())), ("times", pa.list_(pa.int64()))])
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for start, end in in_slices(texts, CHARS_AT_ONCE):
                rows = _aligned_rows(pair, texts[start:end])
                columns = [pa.array(c, f.type) for c, f in zip(zip(*rows), fields)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(start, end - start), *columns],
                    ["doc_id", *fields.names])
    return (docs.select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(run, "doc_id long, " + _ALIGNED))


def count_pairs(aligned: DataFrame) -> DataFrame:
    """pair, n (links that hold it in the whole corpus) and best (no other pair with its
    B id has more). A B id is paired with A's vocabulary at most."""
    linked = aligned.select(F.explode(F.arrays_zip("pairs", "times")).alias("l"))
    counted = linked.groupBy(F.col("l.pairs").alias("pair")).agg(F.sum("l.times").alias("n"))
    rivals = Window.partitionBy(F.shiftright("pair", 32))
    return counted.withColumn("best", F.col("n") == F.max("n").over(rivals))


def _add_counts(rows: DataFrame, pairs: DataFrame) -> DataFrame:
    """Add to count_sum and n_best what the links of ``pairs``, a bounded number, give."""
    table = pairs.toArrow()
    known = np.argsort(table["pair"].to_numpy())
    sent = rows.sparkSession.sparkContext.broadcast(
        (table["pair"].to_numpy()[known], table["n"].to_numpy()[known],
         table["best"].to_numpy()[known].astype(np.int64)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, n, best = sent.value
        for batch in batches:
            linked = batch.column("pairs")
            ids, times = linked.flatten().to_numpy(), batch.column("times").flatten().to_numpy()
            at = np.minimum(np.searchsorted(pair, ids), len(pair) - 1)
            times = np.where(pair[at] == ids, times, 0)
            ends = np.concatenate([[0], np.cumsum(linked.value_lengths().to_numpy())])
            for name, part in (("count_sum", n[at] * times), ("n_best", best[at] * times)):
                upto = np.concatenate([[0], np.cumsum(part)])[ends]
                place = batch.schema.get_field_index(name)
                batch = batch.set_column(place, name, pa.array(
                    batch.column(place).to_numpy() + np.diff(upto)))
            yield batch
    return rows.mapInArrow(run, rows.schema)


def with_pair_counts(aligned: DataFrame, pairs_at_once: int = PAIRS_AT_ONCE) -> DataFrame:
    """Replace pairs and times of :func:`align_texts` by n_best (links whose pair is the
    most frequent one of its B id, ties included) and count_sum (over all links, how
    often their pair is linked in the whole corpus).

    Every task gets the counts of at most about ``pairs_at_once`` pairs; if there are
    more, the documents are gone through once for each part of them.
    """
    checkpoint_dir(aligned.sparkSession)
    rows = written(aligned, "aligned_tokens")
    counts = written(count_pairs(rows), "pair_counts")
    parts = -(-counts.count() // pairs_at_once)
    zero = F.lit(0).cast("long")
    rows = rows.withColumn("n_best", zero).withColumn("count_sum", zero)
    for part in range(parts):
        rows = _add_counts(rows if part == 0 else written(rows, "aligned_tokens"),
                           counts.where(F.pmod(F.xxhash64("pair"), F.lit(parts)) == part))
    return rows.drop("pairs", "times")
