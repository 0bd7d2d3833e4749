"""Repeated windows of whole texts, found by super-k-mer partitioning.

A window is a number of consecutive symbols (words or bytes) of one text. Its minimiser is
the run of a few symbols with the smallest hash inside it; equal windows have equal
minimisers, and consecutive windows mostly share one. Such windows travel together as one
packed string to the bucket of their minimiser, where sorting finds equal windows exactly.

Texts are dealt into blocks by a hash of their ids, and the work goes back and forth between
blocks and buckets:

1. Each block tells the buckets its minimisers, packed in arrays; the buckets answer with
   those that occur more than once. Windows of all others are unique.
2. Each block sends one packed string for each different stretch of windows with a repeated
   minimiser. The buckets sort them and answer where the first copy of a window is.
3. Each block removes what the answers cover.

Copies within a block travel once, whatever their number. The windows of a very common
minimiser, such as the edge of a passage found in a third of all texts, are dealt by their
own hash instead, so that no bucket gets them all.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, fields
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from workforce.llm.text_block import SpanHasher, TextBlock, ragged, text_blocks

#: Occurrences from which a minimiser's windows are dealt by their own hash.
COMMON = 256
#: Bytes of text in a block; the work on it takes up to some 50 times as much memory.
TEXT_BYTES = 10_000_000
NO_ID = np.iinfo(np.int64).min


@dataclass
class Symbols:
    """The symbols of a block's texts: text ``i`` has ``values[first[i]:first[i + 1]]``.

    ``starts`` and ``ends`` are the symbols' places among the block's bytes.
    """

    values: np.ndarray
    first: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def word_symbols(block: TextBlock) -> Symbols:
    starts, ends, first = block.words()
    return Symbols(SpanHasher(block.data)(starts, ends), first, starts, ends)


@dataclass(frozen=True)
class Windows:
    """What a window is, and which of its copies stay.

    With ``by_text`` all windows of the text with the smallest id stay, otherwise only the
    first in that text. ``firsts`` gets the distinct packed strings of one minimiser with their
    origins and returns, for each, the origin of the first copy of each of its windows. If
    ``narrow`` is given, it gets many such strings one after the other, their sizes and the
    numbers of their minimisers, and returns for each the first and last place of a window that
    may have a copy; ``firsts`` then sees no more than that.
    """

    symbols: Callable[[TextBlock], Symbols]
    pack: Callable[[bytes], bytes]
    length: int
    minimiser: int
    by_text: bool
    firsts: Callable[[list[bytes], list[tuple[int, int]]], list[list[tuple[int, int]]]]
    narrow: Callable[[np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]] | None = None


@dataclass
class Stretches:
    """Stretches of windows: text, place and number of windows, minimiser, and a hash of all symbols."""

    text: np.ndarray
    place: np.ndarray
    count: np.ndarray
    key: np.ndarray
    hash: np.ndarray
    start: np.ndarray
    end: np.ndarray


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` consecutive values."""
    size = 1
    while size * 2 <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[: len(values) - (width - size)], values[width - size:]) if size < width else values


def contains(listed: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Which values a sorted array lists."""
    if not len(listed):
        return np.zeros(len(values), bool)
    return listed[np.minimum(np.searchsorted(listed, values), len(listed) - 1)] == values


def stretches(block: TextBlock, windows: Windows) -> Stretches:
    """All windows of a block, in stretches with one minimiser."""
    own = windows.symbols(block)
    sizes = np.maximum(np.diff(own.first) - windows.length + 1, 0)
    window = ragged(own.first[:-1], sizes)
    if not len(window):
        return Stretches(*[np.zeros(0, np.int64)] * 3, *[np.zeros(0, np.uint64)] * 2, *[np.zeros(0, np.int64)] * 2)
    hasher = SpanHasher(own.values)
    grams = hasher.every(windows.minimiser)
    places = np.uint64((1 << int(len(grams)).bit_length()) - 1)
    ranked = grams & ~places | np.arange(len(grams), dtype=np.uint64)
    at = _least(ranked, windows.length - windows.minimiser + 1)[window]
    new = np.ones(len(window), bool)
    np.not_equal(at[1:], at[:-1], out=new[1:])
    new[(np.cumsum(sizes) - sizes)[sizes > 0]] = True
    first = np.flatnonzero(new)
    count = np.diff(np.append(first, len(window)))
    start, key = window[first], grams[(at[first] & places).astype(np.int64)]
    text = np.searchsorted(own.first, start, side="right") - 1
    end = start + count + windows.length - 1
    return Stretches(text, start - own.first[text], count, key, hasher(start, end), own.starts[start], own.ends[end - 1])


def single_windows(block: TextBlock, windows: Windows, found: Stretches, split: np.ndarray) -> Stretches:
    """The stretches with some of them split into their windows, whose own hash is then their key."""
    if not split.any():
        return found
    own = windows.symbols(block)
    count = found.count[split]
    text = np.repeat(found.text[split], count)
    place = ragged(found.place[split], count)
    start = own.first[text] + place
    end = start + windows.length
    digest = SpanHasher(own.values)(start, end)
    alone = Stretches(text, place, np.ones(len(text), np.int64), digest, digest, own.starts[start], own.ends[end - 1])
    return Stretches(*(np.concatenate([getattr(found, f.name)[~split], getattr(alone, f.name)]) for f in fields(Stretches)))


def _ids(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    return column.cast(pa.int64()).fill_null(int(NO_ID)).to_numpy()


def _firsts_in_block(found: list[Stretches], ids: list[np.ndarray]) -> tuple[np.ndarray, ...]:
    """Text ids and places of all stretches, the first of each different one, and which that is."""
    hashes = np.concatenate([x.hash for x in found])
    text = np.concatenate([i[x.text] for x, i in zip(found, ids)])
    place = np.concatenate([x.place for x in found])
    order = np.lexsort((place, text, hashes))
    new = np.ones(len(order), bool)
    new[1:] = hashes[order][1:] != hashes[order][:-1]
    group = np.empty(len(order), np.int64)
    group[order] = np.cumsum(new) - 1
    return text, place, order[new], group


def _shared_minimisers(rows: DataFrame, windows: Windows, buckets: int) -> DataFrame:
    """``block, keys, common``: of each block's minimisers those that occur again, and the common ones."""
    def tell(table: pa.Table) -> pa.Table:
        keys = [np.zeros(0, np.uint64)]
        for chunk in table.column("text").chunks:
            keys += [stretches(b, windows).key for b in text_blocks(chunk)]
        keys, counts = np.unique(np.concatenate(keys), return_counts=True)
        bucket, counts = keys % np.uint64(buckets), np.minimum(counts, 255).astype(np.uint8)
        order = np.argsort(bucket, kind="stable")
        ends = np.searchsorted(bucket[order], np.arange(buckets + 1, dtype=np.uint64))
        parts = [order[a:b] for a, b in zip(ends[:-1], ends[1:])]
        block = table.column("block")[0].as_py()
        # 40 bits beside the bucket's tell keys apart; a rare mix-up only sends more.
        packed = [(keys[p] >> np.uint64(24)).astype("<u8").view(np.uint8).reshape(-1, 8)[:, :5].tobytes() for p in parts]
        return pa.table({"bucket": pa.array(range(buckets), pa.int32()), "block": pa.array([block] * buckets, pa.int32()),
                         "keys": pa.array(packed, pa.binary()),
                         "counts": pa.array([counts[p].tobytes() for p in parts], pa.binary())})

    def answer(table: pa.Table) -> pa.Table:
        keys = [_unpacked(x) for x in table.column("keys").to_pylist()]
        counts = [np.frombuffer(x, np.uint8) for x in table.column("counts").to_pylist()]
        known, which = np.unique(np.concatenate(keys), return_inverse=True)
        total = np.bincount(which, np.concatenate(counts), len(known))
        ends = np.cumsum([len(k) for k in keys])[:-1]
        again, common = ([k[m] for k, m in zip(keys, np.split(mask[which], ends))] for mask in (total > 1, total >= COMMON))
        return pa.table({"block": table.column("block"), "bucket": table.column("bucket"),
                         "keys": pa.array([k.tobytes() for k in again], pa.binary()),
                         "common": pa.array([k.tobytes() for k in common], pa.binary())})

    told = rows.groupBy("block").applyInArrow(tell, "bucket int, block int, keys binary, counts binary")
    return told.groupBy("bucket").applyInArrow(answer, "block int, bucket int, keys binary, common binary")


def _unpacked(keys: bytes) -> np.ndarray:
    wide = np.zeros((len(keys) // 5, 8), np.uint8)
    wide[:, :5] = np.frombuffer(keys, np.uint8).reshape(-1, 5)
    return wide.view("<u8").reshape(-1)


def _listed(keys: np.ndarray, column: str, shared: pa.Table, buckets: int) -> np.ndarray:
    """Which of ``keys`` the buckets' answers list in a column."""
    found = np.zeros(len(keys), bool)
    bucket, short = keys % np.uint64(buckets), keys >> np.uint64(24)
    order = np.argsort(bucket, kind="stable")
    ends = np.searchsorted(bucket[order], np.arange(buckets + 1, dtype=np.uint64))
    for b, listed in zip(shared.column("bucket").to_pylist(), shared.column(column).to_pylist()):
        own = order[ends[b]:ends[b + 1]]
        found[own] = contains(np.frombuffer(listed, np.uint64), short[own])
    return found


def _block_stretches(table: pa.Table, shared: pa.Table, windows: Windows, buckets: int
                     ) -> tuple[list[TextBlock], list[np.ndarray], list[Stretches]]:
    blocks, ids = [], []
    for chunk, own in zip(table.column("text").chunks, table.column("id").chunks):
        for b in text_blocks(chunk):
            blocks.append(b)
            ids.append(_ids(own.slice(b.first, len(b))))
    found = [stretches(b, windows) for b in blocks]
    return blocks, ids, [single_windows(b, windows, x, _listed(x.key, "common", shared, buckets))
                         for b, x in zip(blocks, found)]


def block_count(docs: DataFrame, text_col: str = "text") -> int:
    """How many blocks keep each near :data:`TEXT_BYTES`, and at least the session's shuffle partitions."""
    size = docs.agg(F.sum(F.octet_length(F.col(text_col).cast("string")))).first()[0] or 0
    return max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-size // TEXT_BYTES))


def repeated_windows(docs: DataFrame, windows: Windows, finish: Callable[..., dict], columns: dict[str, pa.DataType],
                     blocks: int | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find every window that has an earlier copy and let ``finish`` remove what they cover.

    ``finish(block, symbols, first, last, removed)`` gets a text's range of symbols and which of
    them go, and returns its row of ``columns``, which follow ``doc_id``. ``blocks`` is the number
    of blocks and of buckets, by default :func:`block_count`; a block has to fit a task's memory.
    """
    output = pa.schema([("doc_id", pa.int64()), *columns.items()])
    buckets = blocks or block_count(docs, text_col)
    rows = docs.select(F.pmod(F.xxhash64(F.col(id_col)), F.lit(buckets)).cast("int").alias("block"),
                       F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("string").alias("text"))
    shared = _shared_minimisers(rows, windows, buckets)

    def send(key: tuple, table: pa.Table, shared: pa.Table) -> pa.Table:
        texts, ids, found = _block_stretches(table, shared, windows, buckets)
        rows = []
        if found:
            text, place, firsts, _ = _firsts_in_block(found, ids)
            keys, hashes, counts = (np.concatenate([getattr(x, n) for x in found]) for n in ("key", "hash", "count"))
            # Windows dealt by their own hash are listed under none, so they always travel.
            single = (counts == 1) & (keys == hashes)
            firsts = firsts[single[firsts] | _listed(keys[firsts], "keys", shared, buckets)]
            bucket = keys[firsts] % np.uint64(buckets)
            order = np.argsort(bucket, kind="stable")
            firsts, edges = firsts[order], np.searchsorted(bucket[order], np.arange(buckets + 1, dtype=np.uint64))
            data = np.concatenate([b.data for b in texts])
            before = np.cumsum([0] + [len(b.data) for b in texts])
            start = np.concatenate([x.start + n for x, n in zip(found, before)])
            size = np.concatenate([x.end - x.start for x in found])
            for b in range(buckets):
                own = firsts[edges[b]:edges[b + 1]]
                if len(own):
                    raw = data[ragged(start[own], size[own])].tobytes()
                    rows.append({"bucket": b, "block": key[0].as_py(), "n_bytes": len(raw),
                                 "packed": pa.compress(raw, "zstd", asbytes=True), "size": size[own].astype("<i4").tobytes(),
                                 "key": (keys[own] >> np.uint64(32)).astype("<u4").tobytes(), "hash": hashes[own].tobytes(),
                                 "text": text[own].tobytes(), "place": place[own].astype("<i8").tobytes()})
        return pa.Table.from_pylist(rows, strings)

    def settle(table: pa.Table) -> pa.Table:
        """For each block, which of its sent windows have their first copy elsewhere."""
        sent = table.to_pylist()
        read = lambda name, kind: np.concatenate([np.frombuffer(x[name], kind) for x in sent])
        key, digest, text, place, size = (read(n, k) for n, k in (
            ("key", "<u4"), ("hash", "<u8"), ("text", "<i8"), ("place", "<i8"), ("size", "<i4")))
        sender = np.repeat(np.arange(len(sent)), [len(x["size"]) // 4 for x in sent])
        data = b"".join(pa.decompress(x["packed"], x["n_bytes"], "zstd", asbytes=True) for x in sent)
        end = np.cumsum(size, dtype=np.int64)
        order = np.lexsort((place, text, digest, key))
        key, digest, text, place, sender = (x[order] for x in (key, digest, text, place, sender))
        start, end = (end - size)[order], end[order]
        new_key, new_string = np.ones(len(order), bool), np.ones(len(order), bool)
        new_key[1:] = key[1:] != key[:-1]
        new_string[1:] = new_key[1:] | (digest[1:] != digest[:-1])
        head = np.flatnonzero(new_string)
        lead = head[np.cumsum(new_string) - 1]
        for i in np.flatnonzero(~new_string).tolist():
            if windows.pack(data[start[i]:end[i]]) != windows.pack(data[start[i - 1]:end[i - 1]]):
                raise ValueError("two different strings have the same hash")
        # A later copy of a whole string; the first ones may still hold windows of other strings.
        whole = text != text[lead] if windows.by_text else lead != np.arange(len(lead))
        partly, flags = [], []
        first_head = np.searchsorted(head, np.append(np.flatnonzero(new_key), len(key)))
        several = np.flatnonzero(np.diff(first_head) > 1)
        low, high = np.zeros(len(head), np.int64), np.full(len(head), -1)
        if windows.narrow and len(several):
            strings_of = np.diff(first_head)[several]
            mine = ragged(first_head[several], strings_of)
            size = (end - start)[head[mine]]
            low[mine], high[mine] = windows.narrow(np.frombuffer(data, np.uint8)[ragged(start[head[mine]], size)], size,
                                                   np.repeat(several, strings_of))
        for n in several.tolist():
            own = np.arange(first_head[n], first_head[n + 1])
            if windows.narrow:
                own = own[high[own] >= 0]
            heads, skipped = head[own].tolist(), low[own].tolist()
            origins = [(int(text[i]), int(place[i]) + skip) for i, skip in zip(heads, skipped)]
            packed = [windows.pack(data[start[i] + skip:end[i] if last < 0 else start[i] + last + windows.length])
                      for i, skip, last in zip(heads, skipped, high[own].tolist())]
            firsts = windows.firsts(packed, origins) if len(heads) > 1 else []
            for i, skip, (doc, where), first in zip(heads, skipped, origins, firsts):
                later = bytes([f[0] < doc for f in first] if windows.by_text else
                              [f != (doc, where + n) for n, f in enumerate(first)])
                if windows.narrow:
                    later = bytes(skip) + later + bytes(int(end[i] - start[i]) - windows.length + 1 - skip - len(later))
                if all(later):
                    whole[i] = True
                elif any(later):
                    partly.append(i)
                    flags.append(later)
        if windows.by_text:  # copies in the first one's text share its fate
            whole |= whole[lead]
        def by_sender(rows: np.ndarray) -> list[np.ndarray]:
            """Places in ``rows`` of what each sender sent."""
            order = np.argsort(sender[rows], kind="stable")
            return np.split(order, np.searchsorted(sender[rows][order], np.arange(1, len(sent))))

        rows = []
        partly, flags, whole = np.array(partly, np.int64), np.array(flags, object), np.flatnonzero(whole)
        for x, all_of, part_of in zip(sent, by_sender(whole), by_sender(partly)):
            rows.append({"block": x["block"], "whole": digest[whole[all_of]].tobytes(),
                         "partly": digest[partly[part_of]].tobytes(), "flags": flags[part_of].tolist()})
        return pa.Table.from_pylist(rows, settled_schema)

    binary = pa.binary()
    strings = pa.schema([("bucket", pa.int32()), ("block", pa.int32()), ("n_bytes", pa.int64()), ("packed", binary),
                         ("size", binary), ("key", binary), ("hash", binary), ("text", binary), ("place", binary)])
    settled_schema = pa.schema([("block", pa.int32()), ("whole", binary), ("partly", binary), ("flags", pa.list_(binary))])
    sent = rows.groupBy("block").cogroup(shared.groupBy("block")).applyInArrow(send, from_arrow_schema(strings))
    settled = sent.groupBy("bucket").applyInArrow(settle, from_arrow_schema(settled_schema))
    answers = settled.unionByName(shared.filter(F.length("common") > 0).select("block", "bucket", "common"),
                                  allowMissingColumns=True)

    def apply(table: pa.Table, answers: pa.Table) -> pa.Table:
        is_common = answers.column("bucket").is_valid()
        texts, ids, found = _block_stretches(table, answers.filter(is_common), windows, buckets)
        answers = answers.filter(answers.column("bucket").is_null())
        results = []
        if found:
            own, place, firsts, group = _firsts_in_block(found, ids)
            lead = firsts[group]
            copy = own != own[lead] if windows.by_text else (own != own[lead]) | (place != place[lead])
            hashes = np.concatenate([x.hash for x in found])
            told = answers.to_pylist()
            gone = np.unique(np.concatenate([np.zeros(0, np.uint64), *[np.frombuffer(x["whole"], np.uint64) for x in told]]))
            copy |= contains(gone, hashes)
            keys = np.concatenate([np.zeros(0, np.uint64), *[np.frombuffer(x["partly"], np.uint64) for x in told]])
            flags = [f for x in told for f in x["flags"]]
            order = np.argsort(keys)
            partly = np.full(len(hashes), -1)
            if len(keys):
                at = order[np.minimum(np.searchsorted(keys[order], hashes), len(keys) - 1)]
                partly = np.where(~copy & (keys[at] == hashes), at, -1)
            before = 0
            for b, i, x in zip(texts, ids, found):
                mine = slice(before, before + len(x.hash))
                before += len(x.hash)
                results += _finished(b, i, x, copy[mine], partly[mine], flags)
        return pa.Table.from_pylist(results, output)

    def _finished(block: TextBlock, ids: np.ndarray, found: Stretches, whole: np.ndarray, partly: np.ndarray,
                  flags: list[bytes]) -> Iterator[dict]:
        own = windows.symbols(block)
        covered = np.zeros(len(own.values) + 1, np.int64)

        def cover(first: np.ndarray, last: np.ndarray) -> None:
            np.add.at(covered, first, 1)
            np.add.at(covered, last, -1)

        start = own.first[found.text] + found.place
        for i in np.flatnonzero(partly >= 0).tolist():
            hit = start[i] + np.flatnonzero(np.frombuffer(flags[partly[i]], np.uint8))
            cover(hit, hit + windows.length)
        cover(start[whole], start[whole] + found.count[whole] + windows.length - 1)
        removed = np.cumsum(covered)[:-1] > 0
        for i in range(len(block)):
            a, b = own.first[i], own.first[i + 1]
            yield {"doc_id": None if ids[i] == NO_ID else int(ids[i]),
                   **finish(block, own, int(a), int(b), removed[a:b])}

    return rows.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        apply, from_arrow_schema(output))


def _first_words(length: int) -> Callable:
    def firsts(packed: list[bytes], origins: list[tuple[int, int]]) -> list[list[tuple[int, int]]]:
        rows = []
        for n, (text, (doc, place)) in enumerate(zip(packed, origins)):
            words = text.split(b" ")
            rows += [(words[i:i + length], doc, place + i, n, i) for i in range(len(words) - length + 1)]
        rows.sort()
        found = [[(0, 0)] * (text.count(b" ") + 2 - length) for text in packed]
        window, first = None, (0, 0)
        for words, doc, place, n, i in rows:
            if words != window:
                window, first = words, (doc, place)
            found[n][i] = first
        return found
    return firsts


def remove_repeated_words(docs: DataFrame, window_words: int = 20, minimiser_words: int = 6, blocks: int | None = None,
                          id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every word in a window of ``window_words`` words that also starts earlier.

    Earlier means in a text with a smaller id, or before in the same text. Returns ``doc_id,
    n_words, n_removed, kept_sha256`` for every row, the digest being of the words left, joined by
    one space. Windows are judged on the input, not on what is left. A null text has no words.
    Ids are integers; a null id ranks first, and rows that share id and text are one text and
    remove nothing from each other. Other columns are ignored.
    """
    def finish(block: TextBlock, own: Symbols, a: int, b: int, removed: np.ndarray) -> dict:
        data = block.data
        kept = np.flatnonzero(~removed) + a
        starts, ends = own.starts[kept], own.ends[kept]
        # Each word with the byte after it, which becomes the space between words.
        text = np.append(data, np.uint8(32))[ragged(starts, ends - starts + 1)] if len(kept) else np.zeros(0, np.uint8)
        text[np.cumsum(ends - starts + 1) - 1] = 32
        return {"n_words": b - a, "n_removed": int(removed.sum()), "kept_sha256": sha256(text[:-1].tobytes()).hexdigest()}

    windows = Windows(word_symbols, lambda text: b" ".join(text.split()), window_words, minimiser_words, False,
                      _first_words(window_words))
    return repeated_windows(docs, windows, finish,
                            {"n_words": pa.int64(), "n_removed": pa.int64(), "kept_sha256": pa.string()},
                            blocks, id_col, text_col)
