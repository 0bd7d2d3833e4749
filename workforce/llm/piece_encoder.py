"""Token ids of many texts from a public tokenizer file, encoding each distinct piece once.

The tokenizers handled here split a text before they merge, and never keep a space
with the character before it, nor a full stop with the letter before it. A text cut
there gives the same ids piece by piece as it does whole.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np

from workforce.llm.text_block import IS_SPACE, SpanHasher, TextBlock, ragged

#: Distinct pieces remembered by a worker before it starts afresh.
CACHE_PIECES = 1_500_000


_LETTER = np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = True
_MARK = np.zeros(256, bool)
_MARK[list(b".,;:!?")] = True


def tokenizer_path(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def piece_starts(block: TextBlock) -> np.ndarray:
    """Positions where a text starts, an ASCII space follows another character, or a mark an ASCII letter.

    Bytes that may end a non-ASCII space make no cut, which is safe.
    """
    data = block.data
    space = IS_SPACE[data]
    cut = np.zeros(len(data), bool)
    cut[1:] = space[1:] & ~space[:-1]
    wide = np.flatnonzero(cut[1:] & (data[:-1] >= 0x80)) + 1
    last, second, third = data[wide - 1], data[np.maximum(wide - 2, 0)], data[np.maximum(wide - 3, 0)]
    may_be_space = (((second == 0xC2) & ((last == 0x85) | (last == 0xA0)))
                    | ((third == 0xE2) & (second <= 0x81)) | ((third == 0xE1) & (second == 0x9A))
                    | ((third == 0xE3) & (second == 0x80)))
    cut[wide[may_be_space]] = False
    cut[1:] |= _MARK[data[1:]] & _LETTER[data[:-1]]
    starts = block.offsets[:-1]
    cut[starts[starts < block.offsets[1:]]] = True
    return np.flatnonzero(cut)


class PieceEncoder:
    """Encodes spans of text blocks, remembering the ids of distinct spans by their hash."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self._forget()

    def _forget(self) -> None:
        self._keys = np.zeros(0, np.uint64)
        self._first = np.zeros(0, np.int64)
        self._count = np.zeros(0, np.int64)
        self._ids = np.zeros(0, np.int32)

    def _learn(self, data: np.ndarray, keys: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        text = data.tobytes()
        pieces = [text[a:b].decode("utf-8", "replace") for a, b in zip(starts.tolist(), ends.tolist())]
        found = self.tokenizer.encode(pieces, is_pretokenized=True, add_special_tokens=False)
        count = np.bincount(np.array(found.word_ids, np.int64), minlength=len(pieces))
        first = len(self._ids) + np.cumsum(count) - count
        self._ids = np.concatenate([self._ids, np.array(found.ids, np.int32)])
        keys, first, count = (np.concatenate(x) for x in ((self._keys, keys), (self._first, first), (self._count, count)))
        order = np.argsort(keys, kind="stable")
        self._keys, self._first, self._count = keys[order], first[order], count[order]

    def spans(self, block: TextBlock, starts: np.ndarray, ends: np.ndarray,
              hasher: SpanHasher) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``ids, first, count``: span ``i`` has the ids ``ids[first[i]:first[i] + count[i]]``."""
        keys, where, spans = np.unique(hasher(starts, ends), return_index=True, return_inverse=True)
        if len(self._keys) > CACHE_PIECES:
            self._forget()
        at = np.searchsorted(self._keys, keys)
        new = np.ones(len(keys), bool)
        inside = at < len(self._keys)
        new[inside] = self._keys[at[inside]] != keys[inside]
        if new.any():
            self._learn(block.data, keys[new], starts[where[new]], ends[where[new]])
            at = np.searchsorted(self._keys, keys)
        at = at[spans]
        return self._ids, self._first[at], self._count[at]

    def encode(self, block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and where each text's ids start (one more at the end)."""
        starts = piece_starts(block)
        ends = np.append(starts[1:], len(block.data))
        ids, first, count = self.spans(block, starts, ends, SpanHasher(block.data))
        return ids[ragged(first, count)], text_offsets(block, starts, count)


def text_offsets(block: TextBlock, starts: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Where each text's ids start, given its pieces' starts and numbers of ids."""
    total = np.concatenate([[0], np.cumsum(count)])
    return total[np.searchsorted(starts, block.offsets)]


@lru_cache(maxsize=2)
def piece_encoder(path: str) -> PieceEncoder:
    """The worker process's encoder for a tokenizer file."""
    return PieceEncoder(path)
