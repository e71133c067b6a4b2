"""Exact subword tokenisation at corpus speed.

Words repeat far more often than texts do, so a worker process encodes each
distinct space-separated word once and afterwards only looks it up. A split at
a space is exact for tokenizers that cut texts at white space before merging,
as long as the space has no other white space beside it; texts with such runs
are encoded whole.
"""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MAX_CACHED_WORDS = 1_000_000  # about 200 MB in a worker; the cache then starts afresh
WORDS_AT_ONCE = 64  # new words encoded as one text, a mark after each
MARK = " \u0001"


def split_words(texts: list[str | None], after_space: bool) -> tuple[np.ndarray, list[str], np.ndarray]:
    """Cut texts at spaces: where each text's words end, the distinct words, and which of
    them stands at each place. A line break marks a text's first word that has no space
    before it."""
    first = "" if after_space else "\n"
    split = pc.split_pattern(pa.array([first + t if t else None for t in texts], pa.large_string()), " ")
    coded = split.values.dictionary_encode()
    return np.asarray(split.offsets).astype(np.int64), coded.dictionary.to_pylist(), coded.indices.to_numpy()


class CachedTokenizer:
    """Token ids of whole texts, equal to the tokenizer's own ``encode``.

    A special token's name inside a text gives that token, as the tokenizer does by
    default, or with ``specials_as_text`` the tokens of ordinary text.
    """

    def __init__(self, path: str, specials_as_text: bool = False):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = specials_as_text
        self.mark_ids = self.tokenizer.encode(MARK, add_special_tokens=False).ids
        self._reset()

    def _reset(self) -> None:
        self.codes: dict[str, int] = {}
        self.ids = np.zeros(0, dtype=np.uint32)
        self.starts = np.zeros(1, dtype=np.int64)
        self.white_start = np.zeros(0, dtype=bool)
        self.ragged = np.zeros(0, dtype=bool)

    @property
    def vocab_size(self) -> int:
        return self.tokenizer.get_vocab_size()

    def _encoded(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _batch(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Concatenated ids of the texts, and how many each has."""
        found = self._encoded(texts)
        sizes = np.fromiter(map(len, found), dtype=np.int64, count=len(found))
        return np.fromiter(chain.from_iterable(found), np.uint32, int(sizes.sum())), sizes

    def _words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """As ``_batch``, for words that each follow a space.

        Many short texts cost more than a few longer ones, so words are joined
        with marks between them. Where a word holds the mark's own last id, the
        marks don't add up and all words are encoded one by one.
        """
        joined = ["".join([f" {w}{MARK}" for w in words[i:i + WORDS_AT_ONCE]])
                  for i in range(0, len(words), WORDS_AT_ONCE)]
        ids, _ = self._batch(joined)
        marks = np.flatnonzero(ids == self.mark_ids[-1]) if self.mark_ids else []
        if len(marks) != len(words):
            return self._batch([" " + w for w in words])
        sizes = np.diff(marks, prepend=-1) - len(self.mark_ids)
        keep = np.ones(len(ids), dtype=bool)
        for back in range(len(self.mark_ids)):
            keep[marks - back] = False
        return ids[keep], sizes

    def _lookup(self, words: list[str]) -> np.ndarray:
        """Codes of distinct words, after encoding those not seen before.

        A word stands for itself with a space before it. One that starts with a
        line break is a text's first word, which has no space before it.
        """
        fresh = [w for w in words if w not in self.codes]
        if fresh:
            # Words with white space at either end, and empty ones, are rare.
            edged = [w for w in fresh if not w or w != w.strip()]
            plain = [w for w in fresh if w and w == w.strip()]
            self._add(plain, *self._words(plain), [False] * len(plain), [False] * len(plain))
            rest = [w.removeprefix("\n") for w in edged]
            self._add(edged, *self._batch([w[1:] if w[:1] == "\n" else " " + w for w in edged]),
                      [w[:1].isspace() or not w for w in edged],
                      [w[:1].isspace() or w[-1:].isspace() or not w for w in rest])
        return np.fromiter(map(self.codes.__getitem__, words), np.int64, len(words))

    def _add(self, words: list[str], ids: np.ndarray, sizes: np.ndarray,
             white_start: list[bool], ragged: list[bool]) -> None:
        self.codes.update(zip(words, range(len(self.codes), len(self.codes) + len(words))))
        self.ids = np.concatenate([self.ids, ids])
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(sizes)])
        self.white_start = np.concatenate([self.white_start, np.array(white_start, dtype=bool)])
        self.ragged = np.concatenate([self.ragged, np.array(ragged, dtype=bool)])

    def encode(self, texts: list[str | None], after_space: bool = False,
               split: tuple | None = None) -> tuple[np.ndarray, np.ndarray]:
        """All ids as unsigned 32-bit integers, and where each text's ids start.

        The second array has one entry more than there are texts. Null and
        empty texts have no ids. With ``after_space`` each other text is encoded
        with a space before it. ``split`` is what :func:`split_words` gives for the texts,
        if it is known.
        """
        if len(self.codes) > MAX_CACHED_WORDS:
            self._reset()
        ends, words, places = split or split_words(texts, after_space)
        if ends[-1] == ends[0]:
            return np.zeros(0, np.uint32), np.zeros(len(texts) + 1, np.int64)
        codes = self._lookup(words)[places]
        some = np.flatnonzero(np.diff(ends))  # texts that aren't null or empty
        inner = self.white_start[codes]
        if not after_space:
            inner[ends[some]] = False
        odd = some[np.logical_or.reduceat(self.ragged[codes] | inner, ends[some])]

        first = self.starts[codes]
        sizes = self.starts[codes + 1] - first
        upto = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.ids[np.repeat(first - upto[:-1], sizes) + np.arange(upto[-1])]
        bounds = upto[ends]
        if not len(odd):
            return ids, bounds
        parts = [ids[a:b] for a, b in zip(bounds, bounds[1:])]
        for i in odd:
            parts[i] = self._batch([" " + texts[i] if after_space else texts[i]])[0]
        return np.concatenate(parts), np.concatenate([[0], np.cumsum([len(p) for p in parts])])


class CachedPieces(CachedTokenizer):
    """The same for SentencePiece models that put a space before every text.

    ``encode`` must be called with ``after_space``.
    """

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor
        self.model = SentencePieceProcessor(model_file=path)
        self.pieces = [self.model.id_to_piece(i) for i in range(len(self.model))]
        # Words are independent as long as a piece has spaces at its start alone.
        self.by_word = not any("▁" in piece.lstrip("▁") for piece in self.pieces)
        self.mark_ids = self.model.encode(MARK[1:])
        self._reset()

    def _encoded(self, texts: list[str]) -> list[list[int]]:
        return self.model.encode([t[1:] for t in texts], num_threads=1)

    def encode(self, texts: list[str | None], after_space: bool = True,
               split: tuple | None = None) -> tuple[np.ndarray, np.ndarray]:
        if self.by_word:
            return super().encode(texts, after_space, split)
        ids, sizes = self._batch([" " + t if t else "" for t in texts])
        return ids, np.concatenate([[0], np.cumsum(sizes)])


@lru_cache(maxsize=2)
def tokenizer(path: str, specials_as_text: bool = False) -> CachedTokenizer:
    """One tokenizer per file and worker process."""
    return CachedTokenizer(path, specials_as_text)


def in_slices(texts, max_chars: int = 4_000_000):
    """Cut a column of texts into (start, end) row ranges of bounded text size."""
    start, held = 0, 0
    for i, text in enumerate(texts):
        size = len(text) if text else 0
        if held and held + size > max_chars:
            yield start, i
            start, held = i, 0
        held += size
    if start < len(texts):
        yield start, len(texts)
