"""Vectors as one byte for each of their parts.

Vectors are cut into parts, and every part position has a codebook, fitted by k-means.
Instead of comparing each part with each entry, every task puts its parts into metric
trees once: an anchors hierarchy, built from the middle out, whose balls know the sum and
the number of their parts. To assign a tree, entries start as candidates of its top ball.
A ball keeps those that may be nearest to any of its parts and hands them down; once
one is left, it owns the whole ball, whose cached sum counts at once.

All arithmetic that decides a result is exact, in whole numbers.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workforce.llm.scratch import stored
from workforce.llm.task_sums import array_cells, summed_cells

#: Parts in the smallest balls.
LEAF = 48


@dataclass(frozen=True)
class Ball:
    """Parts ``start`` to ``end`` of a tree's order, all within ``radius`` of ``centre``."""

    start: int
    end: int
    centre: np.ndarray
    radius: float
    total: np.ndarray
    inner: tuple["Ball", ...]


def _ball(points: np.ndarray, start: int, end: int, inner: tuple[Ball, ...] = ()) -> Ball:
    own = points[start:end]
    total = own.sum(0) if not inner else inner[0].total + inner[1].total
    centre = total / (end - start)
    gap = own - centre
    return Ball(start, end, centre, float(np.sqrt(np.einsum("ij,ij->i", gap, gap).max())), total, inner)


def _anchors(points: np.ndarray) -> np.ndarray:
    """The anchor that each point belongs to; each new anchor is the farthest point of the widest one."""
    count = max(2, int(np.sqrt(len(points))))
    owner = np.zeros(len(points), np.int64)
    gap = points - points[0]
    distance = np.sqrt(np.einsum("ij,ij->i", gap, gap))
    anchors = [points[0]]
    while len(anchors) < count and distance.max() > 0:
        new = points[distance.argmax()]
        gap = np.array(anchors) - new
        # Points nearer to their anchor than half its distance from the new one cannot change sides.
        half = np.sqrt(np.einsum("ij,ij->i", gap, gap)) / 2
        may = np.flatnonzero(distance > half[owner] * (1 - 1e-9))
        gap = points[may] - new
        reach = np.sqrt(np.einsum("ij,ij->i", gap, gap))
        closer = reach < distance[may]
        owner[may[closer]], distance[may[closer]] = len(anchors), reach[closer]
        anchors.append(new)
    return owner


def _grow(points: np.ndarray, order: np.ndarray, start: int, end: int) -> Ball:
    """The tree over ``points[start:end]``, which it puts in order, ``order`` alike."""
    if end - start <= LEAF:
        return _ball(points, start, end)
    owner = _anchors(points[start:end])
    if not owner.any():  # all parts are equal
        return _ball(points, start, end)
    groups = [np.flatnonzero(owner == a) for a in np.unique(owner)]
    centres = np.stack([points[start + g].mean(0) for g in groups])
    # From the middle up: the two groups whose joint ball is least wide join first.
    trees: list = list(range(len(groups)))
    sizes, alive = np.array([len(g) for g in groups], float), np.ones(len(groups), bool)
    width = np.sqrt(((centres[:, None] - centres) ** 2).sum(2))
    np.fill_diagonal(width, np.inf)
    for _ in range(len(groups) - 1):
        a, b = np.unravel_index(width.argmin(), width.shape)
        centres[a] = (centres[a] * sizes[a] + centres[b] * sizes[b]) / (sizes[a] + sizes[b])
        trees[a], sizes[a], alive[b] = (trees[a], trees[b]), sizes[a] + sizes[b], False
        width[b], width[:, b] = np.inf, np.inf
        apart = np.where(alive, np.sqrt(((centres - centres[a]) ** 2).sum(1)), np.inf)
        apart[a] = np.inf
        width[a], width[:, a] = apart, apart
    joined = trees[int(np.flatnonzero(alive)[0])]

    def leaves(tree) -> list[int]:
        return [tree] if isinstance(tree, int) else leaves(tree[0]) + leaves(tree[1])

    arranged = start + np.concatenate([groups[g] for g in leaves(joined)])
    points[start:end], order[start:end] = points[arranged], order[arranged]

    def build(tree, at: int) -> Ball:
        if isinstance(tree, int):  # from the middle down
            return _grow(points, order, at, at + len(groups[tree]))
        left = build(tree[0], at)
        right = build(tree[1], left.end)
        return _ball(points, at, right.end, (left, right))

    return build(joined, start)


class MetricTree:
    """The parts that some vectors have at one position."""

    def __init__(self, parts: np.ndarray):
        self.points = parts.astype(np.int64)
        self.order = np.arange(len(parts))
        self.top = _grow(self.points, self.order, 0, len(parts))

    def owned(self, codebook: np.ndarray) -> Iterator[tuple[Ball, int | np.ndarray]]:
        """Balls that cover all parts, each with its nearest entry, or with one for each of its parts.

        Of equally near entries, the first wins.
        """
        _, first = np.unique(codebook, axis=0, return_index=True)
        entries = codebook.astype(float)
        norms = np.einsum("ij,ij->i", entries, entries)
        todo = [(self.top, np.sort(first))]
        while todo:
            ball, candidates = todo.pop()
            own = entries[candidates]
            gap = own - ball.centre
            far = np.einsum("ij,ij->i", gap, gap)
            best = far.argmin()
            gap = own - own[best]
            # An entry is out if the whole ball lies on the best one's side of the plane between them.
            lead = 2 * ball.radius * np.sqrt(np.einsum("ij,ij->i", gap, gap))
            candidates = candidates[far - far[best] <= lead + 1e-9 * (norms[candidates] + norms[candidates[best]] + 1)]
            if len(candidates) == 1:
                yield ball, int(candidates[0])
            elif ball.inner:
                todo += [(inner, candidates) for inner in ball.inner]
            else:
                yield ball, candidates[_nearest(self.points[ball.start:ball.end], codebook[candidates])]

    def sums(self, codebook: np.ndarray) -> np.ndarray:
        """Per entry, how many parts are nearest to it, and their sum."""
        found = np.zeros((len(codebook), 1 + codebook.shape[1]), np.int64)
        for ball, entry in self.owned(codebook):
            if isinstance(entry, int):
                found[entry, 0] += ball.end - ball.start
                found[entry, 1:] += ball.total
            else:
                np.add.at(found[:, 0], entry, 1)
                np.add.at(found[:, 1:], entry, self.points[ball.start:ball.end])
        return found

    def codes(self, codebook: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per part, in the order it was given, its nearest entry and the squared distance from it."""
        codes = np.zeros(len(self.order), np.int64)
        for ball, entry in self.owned(codebook):
            codes[self.order[ball.start:ball.end]] = entry
        gap = np.empty_like(self.points)
        gap[self.order] = self.points
        gap -= codebook[codes]
        return codes, np.einsum("ij,ij->i", gap, gap)


def _nearest(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """The first nearest entry of each point; products of doubles are exact below 2^53."""
    size = max(int(abs(points).max()), int(abs(entries).max()), 1)
    kind = np.float64 if 4 * size * size * points.shape[1] < 1 << 53 else np.int64
    points, entries = points.astype(kind), entries.astype(kind)
    return (np.einsum("ij,ij->i", entries, entries) - 2 * (points @ entries.T)).argmin(1)


def _whole(vectors: pa.Array, scale: int, width: int) -> np.ndarray:
    """Vectors as rows of whole numbers; refuses those that have another width or lead to inexact distances."""
    if (vectors.value_lengths().to_numpy() != width).any():
        raise ValueError(f"all vectors must have {width} components")
    found = np.floor(vectors.flatten().to_numpy().astype(float) * scale).reshape(-1, width)
    if abs(found).max(initial=0) >= np.sqrt((1 << 63) / width) / 2:
        raise ValueError("components are too large for distances of 64 bits")
    return found.astype(np.int64)


def compress_vectors(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4, scale: int = 1024,
                     id_col: str = "vec_id", vector_col: str = "embedding") -> tuple[DataFrame, np.ndarray]:
    """The rows of ``vectors`` with their ``code`` and ``error``, and the codebooks, an array by part, entry and place.

    Components count as ``floor(scale * x)``. Codebooks start as the parts of the ``entries``
    smallest ids; in each of the ``rounds`` an entry moves to the mean, rounded down, of the parts
    nearest to it, of equally near ones the first. ``code`` is binary, a byte for each part, and ``error`` the
    squared distance from the entries. All other columns but the vector are kept.

    Vectors that are null or empty, or hold a null, NaN or infinite component, are left out; without
    any other no rows come back. The rest must have the same number of components, a multiple
    of ``parts``, and sizes whose squared distances fit 64 bits, or the job stops with an error. Rows without id
    get a code, but never start a codebook.
    """
    if not 1 <= entries <= 256:
        raise ValueError("a code has one byte for each part, so there are 1 to 256 entries")
    x = F.col(vector_col)
    finite = ((F.array_max(x) < float("inf")) & (F.array_min(x) > float("-inf")) & ~F.exists(x, lambda c: c.isNull()))
    usable = vectors.filter(finite)
    seeds = (usable.filter(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), x.alias("vector"))
             .orderBy("id", "vector").limit(entries).toArrow()["vector"].combine_chunks())
    width = seeds.value_lengths()[0].as_py() if len(seeds) else parts
    if width % parts:
        raise ValueError(f"vectors of {width} components have no {parts} equal parts")
    codebooks = _whole(seeds, scale, width).reshape(-1, parts, width // parts).swapaxes(0, 1)

    others = [c for c in vectors.columns if c not in (vector_col, "code", "error")]
    rows = usable.select(F.struct(*others).alias("row"), x.alias("vector"))
    kind = rows.schema["row"].dataType.simpleString()

    def plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                trees = [MetricTree(p) for p in np.split(_whole(batch.column(1), scale, width), parts, axis=1)]
                own = pa.ListArray.from_arrays(pa.array([0, len(batch)], pa.int32()), batch.column(0))
                yield pa.RecordBatch.from_arrays([own, pa.array([pickle.dumps(trees)], pa.binary())], ["rows", "trees"])

    planted = stored(rows.mapInArrow(plant, f"rows array<{kind}>, trees binary"), "metric-trees")

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((*codebooks.shape[:2], 1 + codebooks.shape[2]), np.int64)
        for batch in batches:
            for trees in batch.column(0):
                total += np.stack([t.sums(c) for t, c in zip(pickle.loads(trees.as_py()), codebooks)])
        yield array_cells(total)

    for _ in range(rounds if len(seeds) else 0):
        shape = (*codebooks.shape[:2], 1 + codebooks.shape[2])
        total = summed_cells(planted.select("trees").mapInArrow(add_up, "cell int, value bigint"), shape, np.int64)
        count = total[:, :, :1]
        codebooks = np.where(count > 0, total[:, :, 1:] // np.maximum(count, 1), codebooks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for own, trees in zip(batch.column(0), batch.column(1)):
                found = [t.codes(c) for t, c in zip(pickle.loads(trees.as_py()), codebooks)]
                codes = np.stack([codes for codes, _ in found], axis=1).astype(np.uint8)
                yield pa.RecordBatch.from_arrays(
                    [own.values, pa.array([c.tobytes() for c in codes], pa.binary()),
                     pa.array(sum(error for _, error in found))], ["row", "code", "error"])

    codes = planted.mapInArrow(encode, f"row {kind}, code binary, error bigint")
    return codes.select("row.*", "code", "error"), codebooks
