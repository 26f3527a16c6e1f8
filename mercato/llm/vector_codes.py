"""Compress vectors to one small code per part, with codebooks fitted by Lloyd's rounds.

Vectors are cut into equal parts, and each part position has a codebook. Every chunk of
vectors gets a cover tree per part, built once and stored. A round sends the codebooks to
the trees: a ball that lies nearer to one entry than to all others goes to it whole, with
sums taken from running totals, and only the points of undecided leaves are compared one by
one. A round returns one sum per codebook number, whatever the number of vectors.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.llm.stages import staged
from mercato.llm.vectors import matrix

CHUNK_VECTORS = 4096
LEAF_POINTS = 16
STORED = (
    "ids array<long>, labels array<long>, vectors binary, trees array<struct<order: binary, nodes: binary, radii: binary>>"
)
SLACK = 1e-9


@dataclass
class CoverTree:
    """Balls in balls over a set of points.

    ``order`` puts the points of every ball side by side, its centre first. ``nodes`` has a
    row (begin, end, first child, children) per ball; ``radii`` are exact, not the levels'.
    """

    order: np.ndarray
    nodes: np.ndarray
    radii: np.ndarray

    @classmethod
    def build(cls, points: np.ndarray) -> CoverTree:
        """Halve the radius from level to level; centres of a level lie further apart than it."""
        order = np.arange(len(points))
        nodes, radii = [[0, len(points), 0, 0]], []
        at = 0
        while at < len(nodes):
            begin, end = nodes[at][:2]
            inside = points[order[begin:end]]
            away = np.sqrt(((inside - inside[0]) ** 2).sum(axis=1))
            radii.append(away.max())
            if end - begin > LEAF_POINTS and radii[at] > 0:
                owner = _cover(inside, away, radii[at] / 2)
                order[begin:end] = order[begin:end][np.argsort(owner, kind="stable")]
                bounds = begin + np.concatenate([[0], np.cumsum(np.bincount(owner))])
                nodes[at][2:] = len(nodes), len(bounds) - 1
                nodes += [[b, e, 0, 0] for b, e in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)]
            at += 1
        return cls(order, np.array(nodes), np.array(radii))

    @classmethod
    def load(cls, stored: dict) -> CoverTree:
        nodes = np.frombuffer(stored["nodes"], np.int64).reshape(-1, 4)
        return cls(np.frombuffer(stored["order"], np.int64), nodes, np.frombuffer(stored["radii"]))

    def stored(self) -> dict:
        return {n: np.ascontiguousarray(getattr(self, n)).tobytes() for n in ("order", "nodes", "radii")}

    def assign(self, points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ranges (begin, end, entry) of ``points`` in tree order that go to an entry whole, and
        the places of all other points."""
        whole, single = [], []
        front = np.array([0])
        while len(front):
            begin, end, child, children = self.nodes[front].T
            away = np.sqrt(_squares(points[begin], entries).astype(np.float64))
            nearest = away.argmin(axis=1)
            rows = np.arange(len(front))
            least = away[rows, nearest]
            away[rows, nearest] = np.inf
            # The triangle inequality, with room for rounding: no point of the ball is as near to another entry.
            sure = (least + 2 * self.radii[front]) * (1 + SLACK) < away.min(axis=1)
            whole.append(np.stack([begin, end, nearest], axis=1)[sure])
            leaf = ~sure & (children == 0)
            single.append(_ranges(begin[leaf], end[leaf] - begin[leaf]))
            front = _ranges(child[~sure], children[~sure])
        return np.concatenate(whole), np.concatenate(single)


def _cover(points: np.ndarray, away: np.ndarray, radius: float) -> np.ndarray:
    """Number of a centre within ``radius`` for each point; the first is the first centre."""
    owner = np.where(away <= radius, 0, -1)
    left = np.flatnonzero(owner < 0)
    centre = 0
    while len(left):
        centre += 1
        near = ((points[left] - points[left[0]]) ** 2).sum(axis=1) <= radius**2
        owner[left[near]] = centre
        left = left[~near]
    return owner


def _ranges(begin: np.ndarray, length: np.ndarray) -> np.ndarray:
    """begin, begin + 1, ... for each pair, one after another."""
    before = np.cumsum(length) - length
    return np.arange(length.sum()) + np.repeat(begin - before, length)


def _squares(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distances of all points to all entries, exact."""
    return ((points[:, None, :] - entries[None, :, :]) ** 2).sum(axis=2)


def _plant(parts: int, width: int):
    """Store each chunk of vectors with a cover tree for each part."""

    def run(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, CHUNK_VECTORS):
                chunk = batch.slice(at, CHUNK_VECTORS)
                vectors = matrix(chunk.column("vector"), width)
                trees = [CoverTree.build(p).stored() for p in np.split(vectors, parts, axis=1)]
                ids, labels = chunk.column("vec_id").to_pylist(), chunk.column("label").to_pylist()
                yield pa.RecordBatch.from_pylist(
                    [{"ids": ids, "labels": labels, "vectors": vectors.tobytes(), "trees": trees}], schema=schema
                )

    binary = pa.struct([(n, pa.binary()) for n in ("order", "nodes", "radii")])
    schema = pa.schema(
        [("ids", pa.list_(pa.int64())), ("labels", pa.list_(pa.int64())), ("vectors", pa.binary()), ("trees", pa.list_(binary))]
    )
    return run


def _chunks(batches):
    """Stored chunks, of which only one at a time becomes Python objects."""
    for batch in batches:
        for at in range(batch.num_rows):
            yield batch.slice(at, 1).to_pylist()[0]


def _assigned(row: dict, codebooks: list[np.ndarray]):
    """For each part of a stored chunk: its tree, its points in tree order and their entries."""
    vectors = np.frombuffer(row["vectors"], np.int64).reshape(len(row["ids"]), -1)
    for stored, points, entries in zip(row["trees"], np.split(vectors, len(codebooks), axis=1), codebooks, strict=True):
        tree = CoverTree.load(stored)
        points = points[tree.order]
        yield tree, points, entries, *tree.assign(points, entries)


def _sum(codebooks: list[np.ndarray]):
    """Sums of the parts that go to each entry, and their number as one more component."""

    def run(batches):
        totals = [np.zeros((len(c), c.shape[1] + 1), np.int64) for c in codebooks]
        for row in _chunks(batches):
            for total, (_, points, entries, whole, single) in zip(totals, _assigned(row, codebooks), strict=True):
                counted = np.concatenate([points, np.ones((len(points), 1), np.int64)], axis=1)
                running = np.concatenate([np.zeros((1, counted.shape[1]), np.int64), counted.cumsum(axis=0)])
                np.add.at(total, whole[:, 2], running[whole[:, 1]] - running[whole[:, 0]])
                np.add.at(total, _squares(points[single], entries).argmin(axis=1), counted[single])
        for part, total in enumerate(totals):
            entry, place = np.indices(total.shape).reshape(2, -1)
            columns = [np.full(total.size, part), entry, place, total.ravel()]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["part", "entry", "place", "total"])

    return run


def _encode(codebooks: list[np.ndarray]):
    def run(batches):
        for row in _chunks(batches):
            codes = np.empty((len(row["ids"]), len(codebooks)), np.int64)
            error = np.zeros(len(row["ids"]), np.int64)
            for part, (tree, points, entries, whole, single) in enumerate(_assigned(row, codebooks)):
                begin, end, entry = whole.T
                found = np.empty(len(points), np.int64)
                found[_ranges(begin, end - begin)] = np.repeat(entry, end - begin)
                found[single] = _squares(points[single], entries).argmin(axis=1)
                codes[tree.order, part] = found
                error[tree.order] += ((points - entries[found]) ** 2).sum(axis=1)
            columns = [pa.array(row["ids"], pa.int64()), pa.array(row["labels"], pa.int64())]
            columns += [pa.array(codes.tolist(), pa.list_(pa.int64())), pa.array(error)]
            yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "label", "code", "error"])

    return run


def compress(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6) -> tuple[DataFrame, list[np.ndarray]]:
    """Codes of all vectors, and the codebook of each part.

    ``vectors`` has vec_id (long, unique), vector (array of long, no nulls) and label (a
    whole number or null, passed on). Shorter vectors count as followed by zeros up to the
    longest, and all up to a multiple of ``parts``. Codebooks start as the vectors of the
    smallest ids (fewer, if there are fewer). Each round assigns every part to its nearest
    entry, ties to the lower number, and moves used entries to the floor of their parts'
    mean. Returns (vec_id, label, code, error): an entry number per part, and the squared
    distance to the entries. Squared distances and sums must fit a long. An empty table
    gives an empty table and empty codebooks.
    """
    vectors = staged(vectors.select("vec_id", "vector", F.col("label").cast("long").alias("label")), "vectors")
    longest = vectors.agg(F.max(F.size("vector"))).first()[0] or 1
    width = -(-longest // parts) * parts
    first = np.zeros((0, width), np.int64)
    for row in vectors.orderBy("vec_id").limit(entries).collect():
        first = np.vstack([first, np.pad(row.vector, (0, width - len(row.vector))).astype(np.int64)])
    codebooks = np.split(first, parts, axis=1)

    trees = staged(vectors.mapInArrow(_plant(parts, width), STORED), "cover-trees")
    for _ in range(rounds):
        sums = trees.mapInArrow(_sum(codebooks), "part long, entry long, place long, total long")
        totals = [np.zeros((len(c), c.shape[1] + 1), np.int64) for c in codebooks]
        # As many rows as the codebooks have numbers.
        for row in sums.groupBy("part", "entry", "place").agg(F.sum("total").alias("total")).collect():
            totals[row.part][row.entry, row.place] = row.total
        codebooks = [np.where(t[:, -1:] > 0, t[:, :-1] // np.maximum(t[:, -1:], 1), c) for t, c in zip(totals, codebooks, strict=True)]
    return trees.mapInArrow(_encode(codebooks), "vec_id long, label long, code array<long>, error long"), codebooks


def codebook_digest(codebooks: list[np.ndarray]) -> str:
    """SHA-256 of all numbers by part, entry and place, joined by commas."""
    numbers = ",".join(str(n) for c in codebooks for n in c.ravel().tolist())
    return hashlib.sha256(numbers.encode()).hexdigest()
