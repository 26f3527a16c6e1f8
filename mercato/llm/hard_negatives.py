"""Mine hard negatives: rows of another label that score just below an anchor's positives.

Both searches are threshold joins. Vectors lie in shards of bounded size, and each task
indexes one shard by blocks of dimensions, for a threshold. A vector's first blocks stay out
of the index while its length over them is too short to reach the threshold. An anchor
adds up partial scores from the last block to the first and gives up vectors whose lengths
over the rest cannot make up the difference. Where an anchor's windows are not full, the
threshold is lowered and the shard indexed anew. Each anchor first searches one shard; the
scores found there are its thresholds in all others.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from mercato.llm.stages import staged
from mercato.llm.vectors import matrix

SHARD_VECTORS = 8192
GROUP_ANCHORS = 4096
BLOCK = 8
BATCH = 128
# Thresholds to try, as shares of the highest score that lengths allow; then all.
LEVELS = (0.6, 0.4, 0.2, 0.0, -np.inf)
LOWEST, HIGHEST = -(2**62), 2**62
HITS = "anchor_id long, window long, vec_id long, score long"


class ThresholdIndex:
    """The vectors that can reach ``threshold`` with an anchor of length ``longest``."""

    def __init__(self, vectors: np.ndarray, threshold: float, longest: float):
        self.starts = range(0, vectors.shape[1], BLOCK)
        squares = (vectors.astype(np.float64) ** 2).cumsum(axis=1)
        ends = np.minimum(np.array(self.starts) + BLOCK, vectors.shape[1]) - 1
        # Length over the blocks up to each one, and over none.
        length = np.sqrt(np.concatenate([np.zeros((len(vectors), 1)), squares[:, ends]], axis=1))
        unlisted = (length[:, 1:] * longest * (1 + 1e-9) + 0.5 < threshold).sum(axis=1)
        self.rows = np.argsort(unlisted, kind="stable")
        # Sorted by their first listed block, the vectors listed for a block come first.
        self.listed = np.searchsorted(unlisted[self.rows], np.arange(len(self.starts)), side="right")
        self.vectors, self.length = vectors[self.rows], length[self.rows]

    def join(self, anchors: np.ndarray, thresholds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All pairs (anchor, vector, score) that reach the anchor's threshold, exact."""
        found = []
        for at in range(0, len(anchors), BATCH):
            some, least = anchors[at : at + BATCH], thresholds[at : at + BATCH, None]
            rest = np.sqrt(np.concatenate([np.zeros((len(some), 1)), (some.astype(np.float64) ** 2).cumsum(axis=1)], axis=1))
            alive = np.arange(self.listed[-1])
            partial = np.zeros((len(some), len(alive)), anchors.dtype)
            for block in reversed(range(len(self.starts))):
                start = self.starts[block]
                n = np.searchsorted(alive, self.listed[block])
                partial[:, :n] += some[:, start : start + BLOCK] @ self.vectors[alive[:n], start : start + BLOCK].T
                most = partial[:, :n] + rest[:, [start]] * self.length[alive[:n], block] * (1 + 1e-9) + 0.5
                keep = np.ones(len(alive), bool)
                keep[:n] = (most >= least).any(axis=0)
                if not keep.all():
                    alive, partial = alive[keep], partial[:, keep]
            # The blocks that were left out of the index, for the vectors that are left.
            for start, listed in zip(self.starts, self.listed, strict=True):
                n = np.searchsorted(alive, listed)
                partial[:, n:] += some[:, start : start + BLOCK] @ self.vectors[alive[n:], start : start + BLOCK].T
            who, which = np.nonzero(partial >= least)
            found.append((who + at, self.rows[alive[which]], partial[who, which].astype(np.int64)))
        return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def fill_windows(
    anchors: np.ndarray, allowed, lows: np.ndarray, highs: np.ndarray, vectors: np.ndarray, ids: np.ndarray, size: int
) -> np.ndarray:
    """The best ``size`` vectors of each window (anchor, window, vector, score).

    A window takes scores from its low to its high; unused ones have a low above their high.
    ``allowed(anchor, vector)`` tells which pairs count. Ties go to the smaller id.
    """
    limit = float(np.abs(anchors).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * vectors.shape[1]
    # Products of whole numbers are exact as doubles below 2 ** 53, and much faster.
    kind = np.float64 if limit < 2**53 else np.int64
    anchors, vectors = anchors.astype(kind), vectors.astype(kind)
    length = np.sqrt((anchors.astype(np.float64) ** 2).sum(axis=1))
    longest = np.sqrt((vectors.astype(np.float64) ** 2).sum(axis=1)).max()
    least = np.where(lows <= highs, lows, HIGHEST).min(axis=1)
    active = np.flatnonzero(least < HIGHEST)
    out = [np.zeros((0, 4), np.int64)]
    for level in LEVELS:
        if not len(active):
            break
        thresholds = np.maximum(least[active], level * length[active] * longest if level > -np.inf else -np.inf)
        index = ThresholdIndex(vectors, thresholds.min(), length[active].max())
        who, which, scores = index.join(anchors[active], thresholds)
        fits = allowed(active[who], which)
        who, which, scores = who[fits], which[fits], scores[fits]
        order = np.lexsort((ids[which], -scores, who))
        who, which, scores = who[order], which[order], scores[order]
        full = thresholds <= least[active]
        filled, hits = np.ones(len(active), bool), []
        for window in range(lows.shape[1]):
            low, high = lows[active, window], highs[active, window]
            inside = np.flatnonzero((scores >= low[who]) & (scores <= high[who]))
            first = np.searchsorted(who[inside], who[inside])
            best = inside[np.arange(len(inside)) - first < size]
            filled &= (low > high) | (np.bincount(who[best], minlength=len(active)) >= size)
            hits.append(np.stack([who[best], np.full(len(best), window), which[best], scores[best]], axis=1))
        done = full | filled
        hits = np.concatenate(hits)
        hits = hits[done[hits[:, 0]]]
        hits[:, 0] = active[hits[:, 0]]
        out.append(hits)
        active = active[~done]
    return np.concatenate(out)


def _search_shard(same_label: bool, size: int):
    def run(anchors: pa.Table, held: pa.Table) -> pa.Table:
        schema = pa.schema([(n, pa.int64()) for n in ("anchor_id", "window", "vec_id", "score")])
        if not anchors.num_rows or not held.num_rows:
            return schema.empty_table()
        width = max(1, *(max(len(v) for v in t.column("vector")) for t in (anchors, held)))
        windows = max(len(w) for w in anchors.column("lows"))
        names, labels, ids, held_labels = (
            t.column(c).to_numpy() for t, c in ((anchors, "anchor_id"), (anchors, "label"), (held, "vec_id"), (held, "held_label"))
        )
        lows, highs = np.full((len(names), windows), HIGHEST), np.full((len(names), windows), LOWEST)
        for bounds, column in ((lows, "lows"), (highs, "highs")):
            for row, values in zip(bounds, anchors.column(column).to_pylist(), strict=True):
                row[: len(values)] = values

        def allowed(anchor: np.ndarray, vector: np.ndarray) -> np.ndarray:
            return ((labels[anchor] == held_labels[vector]) == same_label) & (names[anchor] != ids[vector])

        found = fill_windows(
            matrix(anchors.column("vector"), width), allowed, lows, highs, matrix(held.column("vector"), width), ids, size
        )
        return pa.table([names[found[:, 0]], found[:, 1], ids[found[:, 2]], found[:, 3]], schema=schema)

    return run


def _join(anchors: DataFrame, vectors: DataFrame, shards: int, groups: int, same_label: bool, size: int) -> DataFrame:
    """The best ``size`` rows of each of an anchor's windows, with their rank.

    ``anchors`` has anchor_id, vector, label, lows and highs.
    """
    group = F.pmod(F.xxhash64(F.lit(1), "anchor_id"), F.lit(groups)).alias("pile")
    piles = F.explode(F.sequence(F.lit(0), F.lit(groups - 1)).cast("array<long>")).alias("pile")
    # Columns of their own, as the anchors come from the same table.
    renamed = [F.col(c).alias(n) for c, n in (("vec_id", "vec_id"), ("vector", "vector"), ("label", "held_label"))]
    stored = vectors.select(*renamed, F.pmod(F.xxhash64("vec_id"), F.lit(shards)).alias("shard"), piles)
    home = F.pmod(F.col("pile"), F.lit(shards))

    def meet(asking: DataFrame, held: DataFrame) -> DataFrame:
        sides = asking.groupBy("shard", "pile").cogroup(held.groupBy("shard", "pile"))
        return sides.applyInArrow(_search_shard(same_label, size), HITS)

    asked = anchors.select("*", group)
    first = staged(meet(asked.select("*", home.alias("shard")), stored.where(F.col("shard") == home)), "first-shard")
    # A window that is full after one shard needs no score below its last one there.
    reached = first.groupBy("anchor_id", "window").agg(F.count("*").alias("n"), F.min("score").alias("low")).where(F.col("n") == size)
    reached = reached.groupBy("anchor_id").agg(F.map_from_entries(F.collect_list(F.struct("window", "low"))).alias("reached"))
    raised = F.transform("lows", lambda low, window: F.coalesce(F.try_element_at("reached", window.cast("long")), low))
    others = asked.join(reached, "anchor_id", "left").withColumn("lows", F.when(F.col("reached").isNull(), F.col("lows")).otherwise(raised))
    shard = F.explode(F.sequence(F.lit(0), F.lit(shards - 1)).cast("array<long>")).alias("shard")
    found = first.union(meet(others.drop("reached").select("*", shard).where(F.col("shard") != home), stored.where(F.col("shard") != home)))
    best = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= size)


def mine_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95
) -> DataFrame:
    """Hard negatives for every anchor and each of its nearest rows of the same label.

    ``vectors`` has vec_id (long, unique), vector (array of long, no nulls) and label (long);
    rows with a null label take no part. An anchor's positives are its first ``positives``
    other rows of its label; a positive's negatives are the first ``negatives`` rows of
    other labels that score ``low`` to ``high`` percent of the positive's score. First means
    a higher inner product, then a smaller vec_id. Returns (anchor_id, positive_id, rank,
    negative_id, positive_score, negative_score). Positives that score below 0 have no
    negatives. Shorter vectors count as followed by zeros. Scores must fit 2 ** 53.
    """
    vectors = staged(vectors.where("label IS NOT NULL").select("vec_id", "vector", F.col("label").cast("long").alias("label")), "vectors")
    anchors = vectors.where(is_anchor).select(F.col("vec_id").alias("anchor_id"), "vector", "label")
    shards = max(1, -(-vectors.count() // SHARD_VECTORS))
    groups = max(1, -(-anchors.count() // GROUP_ANCHORS))

    everything = [F.array(F.lit(bound).cast("long")).alias(name) for bound, name in ((LOWEST, "lows"), (HIGHEST, "highs"))]
    near = _join(anchors.select("*", *everything), vectors, shards, groups, True, positives).where("score >= 0")
    near = staged(near.select("anchor_id", F.col("rank").alias("place"), F.col("vec_id").alias("positive_id"), "score"), "positives")

    bounds = near.groupBy("anchor_id").agg(F.array_sort(F.collect_list(F.struct("place", "score"))).alias("near"))
    lows = F.transform("near", lambda p: F.ceil(p["score"] * low / 100))
    highs = F.transform("near", lambda p: F.floor(p["score"] * high / 100))
    windows = anchors.join(bounds.select("anchor_id", lows.alias("lows"), highs.alias("highs")), "anchor_id")
    hard = _join(windows, vectors, shards, groups, False, negatives)
    hard = hard.select("anchor_id", (F.col("window") + 1).alias("place"), "rank", F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score"))
    return near.join(hard, ["anchor_id", "place"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", F.col("score").alias("positive_score"), "negative_score"
    )
