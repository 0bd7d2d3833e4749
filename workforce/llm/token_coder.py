"""Adaptive context-mixing range coder for blocks of token ids.

The id distribution is a mixture of three predictions: the id last seen after the
previous two ids, the id last seen after the previous one, and the frequencies of
all ids so far. How much the first two get depends on how often predictions of the
same confidence came true. The mixture drives a range coder.

A block starts with an empty model, so blocks decode independently of each other.
Within a block the ids are dealt to up to 4096 lanes of consecutive ids that share
the model and move in step, which lets numpy code one id of every lane at a time.

Format, little-endian: magic ``CMX2``, then as unsigned 32-bit numbers the count of
ids, the CRC-32 of the ids as unsigned 32-bit numbers, the vocabulary size and the
number of lanes; per lane its number of 32-bit words; then the words lane by lane.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

MAGIC = b"CMX2"
MAX_LANES = 4096
MIN_STEPS = 64

_TOTAL_BITS = 28      # of the mixed distribution
_IDS_BITS = 20        # of the share that id frequencies get, times a weight out of 256
_TABLE_BITS = 18
_REFRESH = 16         # most steps between updates of frequencies and weights
_WORD, _LEAST_WIDTH = np.uint64(32), np.uint64(1 << 32)
#: What a prediction's trust (0 to 7) changes by after a miss, then after a hit.
_TRUST_STEP = np.array([(t >> 1) - t for t in range(8)] + [1] * 7 + [0], np.int32)


class _Model:
    """Predictions that coder and decoder update alike.

    A prediction is kept as eight times the id plus its trust.
    """

    def __init__(self, vocabulary: int, lanes: int):
        self.last, self.before = np.zeros(lanes, np.int32), np.zeros(lanes, np.int32)
        self.after_two, self.after_one = np.zeros(1 << _TABLE_BITS, np.int32), np.zeros(vocabulary, np.int32)
        self.seen = np.zeros(vocabulary, np.int64)
        self.recent: list[np.ndarray] = []
        self.outcomes: list[np.ndarray] = []
        self.steps, self.next_refresh = 0, 1
        # By trust in both predictions: tries, and how often each came true.
        self.tries, self.right = np.full(64, 4.0), np.full((2, 64), 1.0)
        self._refresh()

    def _refresh(self) -> None:
        if self.recent:
            self.seen += np.bincount(np.concatenate(self.recent), minlength=len(self.seen))
            found = np.bincount(np.concatenate(self.outcomes), minlength=512).reshape(2, 64, 4).sum(axis=0)
            self.tries += found.sum(axis=1)
            self.right += found[:, 3] + 2 * found[:, [2, 1]].T
        self.recent, self.outcomes = [], []
        spare = (1 << _IDS_BITS) - len(self.seen)
        share = 1 + self.seen * spare // max(1, int(self.seen.sum()))
        self.share, self.below = share.astype(np.int32), (np.cumsum(share) - share).astype(np.int32)
        two, one = (250 * self.right / (self.tries * 2)).astype(np.int32)
        # The second half is for predictions that agree.
        self.weights_two = np.concatenate([two, two + one])
        self.weights_one = np.concatenate([one, np.zeros(64, np.int32)])

    def predict(self) -> None:
        self.row = (self.last * np.int32(0x1E3779B1) + self.before * np.int32(0x05EBCA77)) >> 7 & (1 << _TABLE_BITS) - 1
        self.said_two, self.said_one = self.after_two[self.row], self.after_one[self.last]
        self.trust_two, self.trust_one = self.said_two & 7, self.said_one & 7
        self.two, self.one = self.said_two >> 3, self.said_one >> 3
        self.state = self.trust_two * 8 + self.trust_one + (self.two == self.one) * np.int32(64)
        weight_two, weight_one = self.weights_two[self.state], self.weights_one[self.state]
        self.weight = 256 - weight_two - weight_one
        self.room_two, self.room_one = weight_two << _IDS_BITS, weight_one << _IDS_BITS

    def interval(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and width of each lane's id in the mixed distribution."""
        start = self.weight * self.below[ids] + self.room_two * (self.two < ids) + self.room_one * (self.one < ids)
        width = self.weight * self.share[ids] + self.room_two * (self.two == ids) + self.room_one * (self.one == ids)
        return start.astype(np.uint64), width.astype(np.uint64)

    def find(self, value: np.ndarray) -> np.ndarray:
        """The id whose interval holds each lane's value."""
        first_is_one = self.one < self.two
        low, high = np.minimum(self.one, self.two), np.maximum(self.one, self.two)
        low_room = np.where(first_is_one, self.room_one, self.room_two)
        high_room = self.room_one + self.room_two - low_room
        low_start = self.weight * self.below[low]
        low_end = low_start + self.weight * self.share[low] + low_room
        high_start = self.weight * self.below[high] + low_room
        high_end = high_start + self.weight * self.share[high] + high_room
        in_low, in_high = (value >= low_start) & (value < low_end), (value >= high_start) & (value < high_end)
        ids = np.where(in_low, low, high)
        open_lanes = np.flatnonzero(~(in_low | in_high))
        value, weight = value[open_lanes], self.weight[open_lanes]
        value = (value - low_room[open_lanes] * (value >= low_end[open_lanes])
                 - high_room[open_lanes] * (value >= high_end[open_lanes]))
        ids[open_lanes] = np.searchsorted(self.below, value // weight, side="right") - 1
        return ids

    def update(self, ids: np.ndarray) -> None:
        hit_two, hit_one = self.two == ids, self.one == ids
        self.outcomes.append(self.state * 4 + hit_two * np.int32(2) + hit_one)
        fresh = ids << 3
        for table, row, said, trust, hit in ((self.after_two, self.row, self.said_two, self.trust_two, hit_two),
                                             (self.after_one, self.last, self.said_one, self.trust_one, hit_one)):
            table[row] = np.where(hit | (trust > 1), said + _TRUST_STEP[trust + hit * np.int32(8)], fresh)
        self.before, self.last = self.last, ids
        self.recent.append(ids)
        self.steps += 1
        if self.steps == self.next_refresh:
            self.next_refresh += min(self.steps, _REFRESH)
            self._refresh()


def _checksum(ids: np.ndarray) -> int:
    return zlib.crc32(ids.astype("<u4").tobytes())


def encode_block(ids: np.ndarray, vocabulary: int) -> bytes:
    """Code ids in ``range(vocabulary)``; a vocabulary may have up to half a million ids."""
    lanes = max(1, min(MAX_LANES, len(ids) // MIN_STEPS))
    steps = -(-len(ids) // lanes)
    grid = np.zeros(lanes * steps, np.int32)
    grid[: len(ids)] = ids
    grid = np.ascontiguousarray(grid.reshape(lanes, steps).T)
    model = _Model(vocabulary, lanes)
    low, width = np.zeros(lanes, np.uint64), np.full(lanes, (1 << 64) - 1, np.uint64)
    words, sizes = np.zeros((steps + 1, lanes), np.uint64), np.zeros(lanes, np.int64)

    def advance(by: np.ndarray) -> np.ndarray:
        after = low + by
        over = np.flatnonzero(after < low)
        words[sizes[over] - 1, over] += np.uint64(1)
        return after

    for now in grid:
        model.predict()
        start, share = model.interval(now)
        unit = width >> np.uint64(_TOTAL_BITS)
        low, width = advance(unit * start), unit * share
        ready = np.flatnonzero(width < _LEAST_WIDTH)
        words[sizes[ready], ready] = low[ready] >> _WORD
        sizes[ready] += 1
        low[ready] <<= _WORD
        width[ready] <<= _WORD
        model.update(now)
    # One more word settles the rest, as every lane's width exceeds it.
    low = advance(np.full(lanes, _LEAST_WIDTH - np.uint64(1)))
    words[sizes, np.arange(lanes)] = low >> _WORD
    sizes += 1
    for i in range(steps, 0, -1):
        words[i - 1] += words[i] >> _WORD
    used = np.arange(steps + 1) < sizes[:, None]
    head = struct.pack("<4s4I", MAGIC, len(ids), _checksum(ids), vocabulary, lanes)
    return head + sizes.astype("<u4").tobytes() + words.T[used].astype("<u4").tobytes()


def decode_block(block: bytes) -> np.ndarray:
    """The ids of a block; raises ``ValueError`` if it is damaged."""
    head = struct.calcsize("<4s4I")
    if len(block) < head or block[:4] != MAGIC:
        raise ValueError("not a block of coded ids")
    _, count, checksum, vocabulary, lanes = struct.unpack("<4s4I", block[:head])
    if len(block) < head + 4 * lanes or lanes < 1 or vocabulary > 1 << _IDS_BITS - 1:
        raise ValueError("damaged block of coded ids")
    sizes = np.frombuffer(block, "<u4", lanes, head).astype(np.int64)
    words = np.frombuffer(block[head + 4 * lanes:], "<u4").astype(np.uint64)
    if len(words) != sizes.sum():
        raise ValueError("damaged block of coded ids")
    words = np.append(words, np.uint64(0))
    end = np.cumsum(sizes)
    at = end - sizes

    def next_words(which: np.ndarray) -> np.ndarray:
        inside = at[which] < end[which]
        taken = words[np.where(inside, at[which], len(words) - 1)]
        at[which] += 1
        return taken

    every = np.arange(lanes)
    rest = next_words(every) << _WORD | next_words(every)  # distance from the interval's start
    model = _Model(vocabulary, lanes)
    width = np.full(lanes, (1 << 64) - 1, np.uint64)
    grid = np.zeros((-(-count // lanes), lanes), np.int32)
    for step in range(len(grid)):
        model.predict()
        unit = width >> np.uint64(_TOTAL_BITS)
        value = np.minimum(rest // unit, np.uint64((1 << _TOTAL_BITS) - 1))
        now = model.find(value.astype(np.int32))
        start, share = model.interval(now)
        rest, width = rest - unit * start, unit * share
        ready = np.flatnonzero(width < _LEAST_WIDTH)
        rest[ready] = rest[ready] << _WORD | next_words(ready)
        width[ready] <<= _WORD
        model.update(now)
        grid[step] = now
    ids = grid.T.reshape(-1)[:count]
    if _checksum(ids) != checksum:
        raise ValueError("damaged block of coded ids")
    return ids
