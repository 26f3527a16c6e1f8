"""Similarity join of documents on their word n-grams.

Texts whose n-gram sets are equal are one class from the start. Classes meet in groups: a
class goes to the group of the smallest class under each of its keys. A small set's keys are
its first n-grams in the order of their hashes, as many as it takes for two sets that reach
the bound to share one for certain. A set of 48 n-grams or more takes the smallest hash in
each of 48 ranges and joins neighbouring ranges to 24 keys; two such sets that reach a
Jaccard similarity of 0.8 share a key but for a chance of about 1e-10. Inside a group the join is exact: an inverted index counts how many n-grams a
set shares with every other set; its lists are stored in blocks by the position of a set
in size order, and blocks whose sizes rule out a match are skipped; and a set's counts
are derived from those of the set before it, which is highly similar in sorted order, by
going through the lists of the differing n-grams only.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.llm.components import connected_components
from mercato.llm.stages import staged
from mercato.llm.words import WordReader, mix, portions, window_hashes

RANGES = 48
GROUP_SETS = 3000
BLOCK_SETS = 256


def shingle_set(words: np.ndarray, width: int) -> np.ndarray:
    """Sorted distinct n-gram hashes; fewer words than ``width`` count as one n-gram."""
    if not len(words):
        return words
    return np.unique(window_hashes(words, min(width, len(words))))


def range_keys(members: np.ndarray) -> np.ndarray:
    """24 keys: smallest hashes of neighbouring ranges; an empty range takes the next one's.

    ``members`` are mixed and sorted.
    """
    at = np.searchsorted(members, np.arange(RANGES, dtype=np.uint64) * np.uint64((1 << 64) // RANGES))
    least = members[at % len(members)]
    order = np.arange(RANGES // 2, dtype=np.uint64)
    return mix(least[::2] * np.uint64(0x9E3779B97F4A7C15) + least[1::2] + order)


def group_keys(members: np.ndarray, percent: int) -> np.ndarray:
    """Keys of which two sets share at least one if they reach the bound.

    Sets under 48 n-grams and all that can be similar to one of them have exact keys: of two
    sets that reach the bound, each holds ``percent`` of the other's n-grams, so one of the
    shared ones is among the first of both.
    """
    members, keys = np.sort(mix(members)), []
    if len(members) >= RANGES:
        keys.append(range_keys(members))
    if percent * len(members) < 100 * RANGES:
        keys.append(members[: len(members) - -(-percent * len(members) // 100) + 1])
    return np.concatenate(keys).view(np.int64)


def _sketches(width: int, percent: int):
    def run(batches):
        reader = WordReader(lower=True)
        for batch in portions(batches):
            words = reader.read(batch.column("text"))
            rows = []
            for i in range(batch.num_rows):
                s = shingle_set(words.of(i), width)
                digest = xxhash.xxh3_128_intdigest(s.tobytes())
                hi, lo = (digest >> 64) - (1 << 63), (digest & ((1 << 64) - 1)) - (1 << 63)
                rows.append((len(s), hi, lo, group_keys(s, percent) if len(s) else None))
            n, hi, lo, keys = zip(*rows, strict=True) if rows else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(x, pa.int64()) for x in (n, hi, lo)), pa.array(keys, pa.list_(pa.int64()))],
                names=["doc_id", "n_shingles", "hi", "lo", "keys"],
            )

    return run


def _members(width: int):
    def run(batches):
        reader = WordReader(lower=True)
        for batch in portions(batches):
            words = reader.read(batch.column("text"))
            sets = [shingle_set(words.of(i), width).tobytes() for i in range(batch.num_rows)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("places"), pa.array(sets, pa.binary())],
                names=["doc_id", "places", "members"],
            )

    return run


class _Index:
    """Inverted lists over a group's sets in size order, stored by blocks of positions."""

    def __init__(self, sets: list[np.ndarray]):
        tokens = np.concatenate(sets)
        owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
        self.vocabulary, ids = np.unique(tokens, return_inverse=True)
        self.sets = np.split(ids, np.cumsum([len(s) for s in sets])[:-1])
        self.blocks = []
        for at in range(0, len(sets), BLOCK_SETS):
            mine = (owner >= at) & (owner < at + BLOCK_SETS)
            order = np.argsort(ids[mine], kind="stable")
            counts = np.bincount(ids[mine], minlength=len(self.vocabulary))
            self.blocks.append((np.concatenate([[0], np.cumsum(counts)]), owner[mine][order] - at))

    def count(self, block: int, tokens: np.ndarray, size: int) -> np.ndarray:
        """How many of ``tokens`` each set of a block holds."""
        bounds, owners = self.blocks[block]
        start, length = bounds[tokens], bounds[tokens + 1] - bounds[tokens]
        total = int(length.sum())
        if not total:
            return np.zeros(size, np.int64)
        at = np.arange(total) + np.repeat(start - np.concatenate([[0], np.cumsum(length)[:-1]]), length)
        return np.bincount(owners[at], minlength=size)


def join_group(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Component number of each set, linking those with Jaccard >= ``percent`` / 100.

    ``sets`` holds sorted distinct hashes. Exact; the numbers are positions of members.
    """
    by_size = sorted(range(len(sets)), key=lambda i: len(sets[i]))
    index = _Index([sets[i] for i in by_size])
    sizes = np.array([len(sets[i]) for i in by_size])
    root = np.arange(len(sets))
    # Near copies share their smallest hashes, so this order puts them side by side.
    visit = sorted(range(len(sets)), key=lambda i: tuple(sets[by_size[i]][:4]))
    n_blocks = len(index.blocks)
    held: list = [None] * n_blocks
    for x in visit:
        mine = index.sets[x]
        lo = np.searchsorted(sizes, -(-percent * sizes[x] // 100))
        hi = np.searchsorted(sizes, sizes[x] * 100 // percent, side="right")
        for b in range(lo // BLOCK_SETS, (hi - 1) // BLOCK_SETS + 1):
            at = b * BLOCK_SETS
            width = min(BLOCK_SETS, len(sets) - at)
            known = held[b]
            if known is not None:
                gone = np.setdiff1d(known[0], mine, assume_unique=True)
                came = np.setdiff1d(mine, known[0], assume_unique=True)
            if known is not None and len(gone) + len(came) < len(mine):
                shared = known[1] - index.count(b, gone, width) + index.count(b, came, width)
            else:
                shared = index.count(b, mine, width)
            held[b] = (mine, shared)
            there = sizes[at : at + width]
            linked = np.flatnonzero(100 * shared >= percent * (sizes[x] + there - shared)) + at
            roots = np.unique(root[linked])
            if len(roots) > 1 or (len(roots) and roots[0] != root[x]):
                roots = np.union1d(roots, root[x])
                root[np.isin(root, roots)] = roots[0]
    out = np.empty(len(sets), np.int64)
    out[by_size] = np.array(by_size)[root]
    return out


def _join(percent: int):
    def run(table: pa.Table) -> pa.Table:
        ids = table.column("doc_id").to_numpy()
        sets = [np.frombuffer(x, np.uint64) for x in table.column("members").to_pylist()]
        root = join_group(sets, percent)
        return pa.table({"a": ids, "b": ids[root]})

    return run


def similar_documents(docs: DataFrame, width: int = 4, percent: int = 85) -> DataFrame:
    """Link documents whose word n-gram sets have a Jaccard similarity of ``percent`` / 100.

    ``docs`` needs doc_id (long, unique) and text; other columns are ignored. Returns
    (doc_id, n_shingles, component_id): the set's size and the smallest doc_id reachable
    by links. Null and empty texts have size 0 and stand alone. Copies are compared once.
    A group beyond ``GROUP_SETS`` sets is split, and every pair of its parts is joined.
    """
    docs = docs.select("doc_id", "text")
    sketches = staged(
        docs.mapInArrow(_sketches(width, percent), "doc_id long, n_shingles long, hi long, lo long, keys array<long>"),
        "sketches",
    )
    classes = sketches.where("n_shingles > 0").groupBy("hi", "lo").agg(F.min("doc_id").alias("first"))
    copies = sketches.join(classes, ["hi", "lo"], "left")
    copies = staged(copies.select("doc_id", "n_shingles", "first", F.when(F.col("first") == F.col("doc_id"), F.col("keys")).alias("keys")), "classes")
    keyed = copies.select("doc_id", F.explode("keys").alias("key"))
    hubs = keyed.groupBy("key").agg(F.min("doc_id").alias("hub"), F.max("doc_id").alias("last")).where("hub < last")
    seats = staged(keyed.join(hubs, "key").select("doc_id", "hub").distinct(), "seats")
    groups = seats.groupBy("hub").agg(F.count("*").alias("n")).where("n > 1")
    # One part: the group itself. More: a set goes to the pairs of parts that hold its own.
    parts = F.ceil(F.col("n") * 2 / GROUP_SETS)
    one = F.col("n") <= GROUP_SETS
    part = F.pmod(F.xxhash64("doc_id", "hub"), parts)
    pairs = F.transform(
        F.sequence(F.lit(0).cast("long"), parts - 1),
        lambda other: F.struct(F.col("hub"), F.least(part, other).alias("i"), F.greatest(part, other).alias("j")),
    )
    zero = F.lit(0).cast("long")
    placed = seats.join(groups, "hub").withColumn(
        "place", F.when(one, F.array(F.struct(F.col("hub"), zero.alias("i"), zero.alias("j")))).otherwise(pairs)
    )
    placed = placed.groupBy("doc_id").agg(F.flatten(F.collect_list("place")).alias("places"))
    members = (
        # The groups' share of the documents grows with the table, so it is never broadcast.
        docs.join(placed.hint("merge"), "doc_id")
        .mapInArrow(_members(width), "doc_id long, places array<struct<hub:long,i:long,j:long>>, members binary")
        .select("doc_id", "members", F.explode("places").alias("place"))
    )
    links = members.groupBy("place").applyInArrow(_join(percent), "a long, b long")
    roots = connected_components(links)
    found = copies.join(roots, copies["first"] == roots["node"], "left")
    return found.select("doc_id", "n_shingles", F.coalesce("root", "first", "doc_id").alias("component_id"))
