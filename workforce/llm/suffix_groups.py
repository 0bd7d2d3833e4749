"""Repeated byte strings, found in suffix arrays built by linear grouping.

Stretches of text with a minimiser that other texts share meet in one bucket (see
:mod:`workforce.llm.superkmers`). Where they differ, their suffixes are sorted: suffixes are
first grouped by their Lyndon prefix, from the greatest group down, each group lengthening
the prefixes of the suffixes that its previous-smaller pointers lead to; then one pass from
the smallest suffix up puts each group in order. No suffix is renamed or sorted again.
"""

from __future__ import annotations

from bisect import insort
from collections.abc import Callable
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from workforce.llm.superkmers import Symbols, Windows, repeated_windows
from workforce.llm.text_block import SpanHasher, TextBlock, mix, ragged

#: Ends each text; smaller than every other character.
END = "\0"


def suffix_array(text: str) -> list[int]:
    """Places of all suffixes in ascending order, leaving out those that start with :data:`END`.

    Several texts may stand in ``text``, each with an ``END`` after it. Suffixes compare up to
    the first ``END``; equal ones keep the order of their texts.
    """
    prefix, groups = list(text), {}
    for i, letter in enumerate(text):
        if letter != END:
            groups.setdefault(letter, []).append(i)
    waiting, done = sorted(groups), bytearray(len(text))
    smaller = [-1] * len(text)
    size = []
    while waiting:
        word = waiting.pop()
        members = [i for i in groups[word] if prefix[i] == word]
        if len(members) > 1:
            members.sort()
        elif not members:
            continue
        size.append((word, len(members)))
        longer: dict[int, int] = {}
        for i in members:
            j = i - 1
            while j >= 0 and (done[j] or prefix[j] == word):
                j = smaller[j]
            if j >= 0 and text[j] != END:
                smaller[i] = j
                longer[j] = longer.get(j, 0) + 1
        for i in members:
            done[i] = 1
        for j, times in longer.items():
            prefix[j] = new = prefix[j] + word * times
            if new in groups:
                groups[new].append(j)
            else:
                groups[new] = [j]
                insort(waiting, new)
    free, total = {}, 0
    for word, count in reversed(size):
        free[word], total = total, total + count
    order = [0] * total
    ends = [i for i, letter in enumerate(text) if letter == END] + [len(text)]
    for place in chain(ends, order):
        i = place - 1
        while i >= 0 and i + len(prefix[i]) == place and text[i] != END:
            order[free[prefix[i]]] = i
            free[prefix[i]] += 1
            i = smaller[i]
    return order


_NEXT = {i: i + 1 for i in range(256)}  # keeps END out of the texts


def _first_texts(length: int) -> Callable:
    def firsts(packed: list[bytes], origins: list[tuple[int, int]]) -> list[list[tuple[int, int]]]:
        texts = [x.decode("latin-1").translate(_NEXT) for x in packed]
        text = END.join(texts)
        found = [[(0, 0)] * (len(x) - length + 1) for x in texts]
        owner = [(n, i) if i <= len(x) - length else None for n, x in enumerate(texts) for i in range(len(x) + 1)]
        window, equal = None, []

        def close() -> None:
            first = min(origins[n] for n, _ in equal)
            for n, i in equal:
                found[n][i] = first

        for place in suffix_array(text):
            if owner[place]:
                own = text[place:place + length]
                if own != window and equal:
                    close()
                    equal = []
                window = own
                equal.append(owner[place])
        close()
        return found
    return firsts


def _narrow(length: int) -> Callable:
    """Where strings hold bytes that another one of the same minimiser, or they themselves, may have too."""
    def narrow(data: np.ndarray, size: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        count = size - length + 1
        window = ragged(np.cumsum(size) - size, count)
        owner = np.repeat(np.arange(len(size)), count)
        value = mix(SpanHasher(data).every(length)[window] + group[owner].astype(np.uint64))
        order = np.argsort(value)
        same = value[order][1:] == value[order][:-1]
        copied = np.zeros(len(value), bool)
        copied[order[1:][same]] = copied[order[:-1][same]] = True
        hit = np.flatnonzero(copied)
        place = hit - (np.cumsum(count) - count)[owner[hit]]
        first, last = np.zeros(len(size), np.int64), np.full(len(size), -1)
        first[owner[hit][::-1]] = place[::-1]
        last[owner[hit]] = place
        return first, last
    return narrow


def byte_symbols(block: TextBlock) -> Symbols:
    places = np.arange(len(block.data) + 1)
    return Symbols(block.data, block.offsets, places[:-1], places[1:])


def remove_repeated_bytes(docs: DataFrame, window_bytes: int = 50, minimiser_bytes: int = 20, blocks: int | None = None,
                          id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every byte in a string of ``window_bytes`` bytes that a text with a smaller id has too.

    Returns ``doc_id, n_bytes, n_removed, n_spans, kept_sha256`` for every row: the bytes of the
    text in UTF-8, those removed, the runs they form, and the digest of the rest. Strings are
    judged on the input, not on what is left, and never cross texts. A null text is empty. Ids
    are integers; a null id ranks first, and rows that share an id remove nothing from each
    other. Other columns are ignored.
    """
    def finish(block: TextBlock, own: Symbols, a: int, b: int, removed: np.ndarray) -> dict:
        return {"n_bytes": b - a, "n_removed": int(removed.sum()),
                "n_spans": int(np.count_nonzero(removed[1:] & ~removed[:-1])) + int(removed[:1].sum()),
                "kept_sha256": sha256(block.data[a:b][~removed].tobytes()).hexdigest()}

    windows = Windows(byte_symbols, bytes, window_bytes, minimiser_bytes, True, _first_texts(window_bytes),
                      _narrow(window_bytes))
    return repeated_windows(docs, windows, finish,
                            {"n_bytes": pa.int64(), "n_removed": pa.int64(), "n_spans": pa.int64(),
                             "kept_sha256": pa.string()}, blocks, id_col, text_col)
