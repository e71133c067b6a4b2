"""Quality rules on how much of a text repeats itself.

A suffix array over the words of each text gives, for every position, the longest
run of words from there on that occurs again elsewhere in the text. The runs that
can't be extended are the text's maximal repeats; the union of their spans is its
repeated part. A text is rejected when that part or the longest repeat is too large.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tokenization import in_slices

WINDOW = 5  # words: shorter repeats are ordinary language
MIN_WORDS = 10
MAX_REPEATED_SHARE = 0.2  # of a text's words
LONG_REPEAT = 50  # words: a repeat this long is a copied passage, not a phrase ...
MAX_LONGEST_SHARE = 0.05  # ... and is too much beyond this share of the text ...
MAX_LONGEST = 200  # ... or beyond this many words, however long the text

SYMBOLS = "#*$%&|<>"

_RULES = ("struct<n_words:long, word_chars:long, n_symbols:long, n_dup_lines:long, "
          "n_repeat_words:long, longest_repeat:long, spans:array<struct<start:int, end:int>>, "
          "base_failed:boolean, kept:boolean>")


def longest_repeats(words: np.ndarray, bounds: np.ndarray, least: int = WINDOW) -> np.ndarray:
    """For each word, the length of the longest run from it that its text repeats.

    ``words`` holds the word codes of all texts end to end, ``bounds`` where each
    text starts and the last one ends. Runs under ``least`` words count as 0.
    """
    n = len(words)
    repeat = np.zeros(n, dtype=np.int64)
    if not n:
        return repeat
    sizes = np.diff(bounds)
    end = np.repeat(bounds[1:], sizes)  # of the text that a word is in
    text = np.repeat(np.arange(len(sizes)), sizes)
    # Suffixes sorted by their first 1, 2, 4, ... words. A suffix's rank is the place
    # of the first suffix that is equal so far; only suffixes that share it go on.
    key = text * (int(words.max()) + 1) + words
    order = np.argsort(key, kind="stable")
    suffixes = order.copy()
    rank = np.empty(n + 1, dtype=np.int64)
    rank[n] = -1
    head = np.flatnonzero(np.diff(key[order], prepend=-1))
    rank[order] = np.repeat(head, np.diff(head, append=n))
    levels, step = [rank.copy()], 1
    place = np.arange(n)
    while True:
        own = rank[suffixes[place]]
        shared = np.flatnonzero((np.diff(own, prepend=-2) == 0) | (np.diff(own, append=-2) == 0))
        if not len(shared):
            break
        place, own = place[shared], own[shared]
        at = suffixes[place]
        after = np.where(at + step < end[at], rank[np.minimum(at + step, n)], -1)
        pair = own * (n + 2) + after + 1
        by = np.argsort(pair, kind="stable")
        at, pair = at[by], pair[by]
        suffixes[place] = at
        new = np.diff(pair, prepend=-1) != 0
        rank[at] = place[np.maximum.accumulate(np.where(new, np.arange(len(at)), 0))]
        levels.append(rank.astype(np.int32))
        step *= 2
    # The longest common prefix of neighbours in the sorted order, by halving steps.
    known = max(i for i in range(len(levels)) if 1 << i <= least)
    near = np.flatnonzero(levels[known][suffixes[1:]] == levels[known][suffixes[:-1]])
    left, right = suffixes[near], suffixes[near + 1]
    common = np.zeros(len(near), dtype=np.int64)
    for i in reversed(range(len(levels))):
        same = levels[i][left + common] == levels[i][right + common]
        common[same] += 1 << i
    common[common < least] = 0
    np.maximum.at(repeat, left, common)
    np.maximum.at(repeat, right, common)
    return repeat


def _duplicate_lines(text: str) -> int:
    lines = [line for line in text.split("\n") if line.strip(" \t\n\r\x0b\x0c")]
    return len(lines) - len(set(lines))


def _measure(texts: list[str | None]) -> pa.StructArray:
    split = [t.encode("utf-8", "replace").split() if t else [] for t in texts]
    n_words = np.fromiter(map(len, split), np.int64, len(split))
    bounds = np.concatenate([[0], np.cumsum(n_words)])
    codes = pa.array(chain.from_iterable(split), pa.large_binary()).dictionary_encode().indices
    repeat = longest_repeats(codes.to_numpy(zero_copy_only=False).astype(np.int64), bounds)

    starts = np.flatnonzero(repeat)
    cover = np.zeros(len(repeat) + 1, dtype=np.int64)
    np.add.at(cover, starts, 1)
    np.add.at(cover, starts + repeat[starts], -1)
    covered = np.concatenate([[0], np.cumsum(np.cumsum(cover[:-1]) > 0)])
    n_repeat = covered[bounds[1:]] - covered[bounds[:-1]]
    # Spans are cut where one text ends and the next begins.
    inside = np.diff(covered) > 0
    first = inside & ~np.concatenate([[False], inside[:-1]])[:len(inside)]
    edge = bounds[(bounds > 0) & (bounds < len(inside))]
    first[edge] |= inside[edge]
    span_at = np.flatnonzero(first)
    span_text = np.searchsorted(bounds, span_at, side="right") - 1
    stop = np.concatenate([np.minimum(span_at[1:], bounds[span_text[:-1] + 1]), bounds[-1:]])[
        :len(span_at)]
    span_end = span_at + covered[stop] - covered[span_at]
    longest = np.array([int(repeat[a:b].max()) if c else 0
                        for a, b, c in zip(bounds, bounds[1:], n_repeat)], dtype=np.int64)

    base_failed = (n_words < MIN_WORDS) | (n_repeat > MAX_REPEATED_SHARE * n_words)
    passage = (longest > LONG_REPEAT) & (longest > np.minimum(MAX_LONGEST_SHARE * n_words, MAX_LONGEST))
    # All white space of the pattern is ASCII, so words keep their code points.
    white = [sum(map(t.count, " \t\n\r\x0b\x0c")) if t else 0 for t in texts]
    chars = [len(t) - w if t else 0 for t, w in zip(texts, white)]
    span_struct = pa.StructArray.from_arrays(
        [pa.array(span_at - bounds[span_text], pa.int32()),
         pa.array(span_end - bounds[span_text], pa.int32())], ["start", "end"])
    offsets = np.searchsorted(span_text, np.arange(len(texts) + 1))
    return pa.StructArray.from_arrays(
        [pa.array(n_words), pa.array(chars, pa.int64()),
         pa.array([sum(map(t.count, SYMBOLS)) if t else 0 for t in texts], pa.int64()),
         pa.array([_duplicate_lines(t) if t else 0 for t in texts], pa.int64()),
         pa.array(n_repeat), pa.array(longest),
         pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), span_struct),
         pa.array(base_failed), pa.array(~base_failed & ~passage)],
        ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
         "longest_repeat", "spans", "base_failed", "kept"])


def _rules(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in batches:
        texts = batch.to_pylist()
        parts = [_measure(texts[a:b]) for a, b in in_slices(texts)]
        yield pa.concat_arrays(parts) if parts else _measure([])


def apply_rules(docs: DataFrame) -> DataFrame:
    """Add the struct column ``rules`` to ``docs`` (text, ...).

    Words are runs of characters other than ASCII white space. ``rules`` holds
    n_words, word_chars (code points in words), n_symbols, n_dup_lines (non-blank
    lines equal to an earlier one), n_repeat_words (words in repeats of five words
    or more), longest_repeat (words), spans (the repeated parts, as word positions),
    base_failed (too few words or too many of them repeated) and kept.

    A null or empty text has no words and is rejected. Rows are judged one by one,
    so repeated rows get equal results. A column named ``rules`` is replaced; all
    others stay.
    """
    # Marked so that a filter on the result doesn't compute it a second time.
    rules = F.arrow_udf(_rules, _RULES).asNondeterministic()
    return docs.withColumn("rules", rules("text"))
