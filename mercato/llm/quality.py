"""Quality classifier: a factorisation machine over hashed words, text statistics and the
length that a document's metadata state.

Each pair of features interacts through the product of two short vectors. The sum over
all pairs is half of (sum of vectors) squared less the sum of squared vectors, so scoring
takes time in proportion to the features a text has.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.llm.words import WordReader, Words, portions

BUCKETS = 1 << 13
FACTORS = 8
EPOCHS = 12
BATCH = 128
ACCEPT = 0.7

_CLASSES = np.zeros((5, 256), np.uint8)
for _row, _bytes in enumerate(
    (range(65, 91), range(48, 58), [b for b in range(33, 127) if not chr(b).isalnum()], [10], range(128, 256))
):
    _CLASSES[_row, list(_bytes)] = 1
STATISTICS = len(_CLASSES) + 7


class Features:
    """Sparse features of a batch: text ``i`` has entries ``bounds[i]`` to ``bounds[i + 1]``."""

    def __init__(self, words: Words, stated_chars: np.ndarray):
        n = len(words.bounds) - 1
        count = np.diff(words.bounds)
        owner = np.repeat(np.arange(n), count)
        keys, times = np.unique(owner * BUCKETS + (words.hashes >> np.uint64(51)).astype(np.int64), return_counts=True)
        self.bounds = np.searchsorted(keys, np.arange(n + 1) * BUCKETS)
        self.index = keys % BUCKETS
        weight = 1 + np.log(times)
        self.value = weight / np.sqrt(np.maximum(_sums(weight**2, self.bounds), 1e-9))[keys // BUCKETS]
        size, some = np.diff(words.offsets), np.maximum(count, 1)
        shares = []
        for table in _CLASSES:
            at = np.concatenate([[0], np.cumsum(table[words.data[words.offsets[0] : words.offsets[-1]]], dtype=np.int64)])
            shares.append(np.diff(at[words.offsets - words.offsets[0]]) / np.maximum(size, 1))
        distinct = np.diff(self.bounds)
        most = np.zeros(n)
        np.maximum.at(most, keys // BUCKETS, times)
        same = np.zeros(len(words.hashes))
        same[1:] = (words.hashes[1:] == words.hashes[:-1]) & (owner[1:] == owner[:-1])
        self.statistics = np.stack(
            [
                *shares,
                np.log1p(size),
                np.log1p(count),
                size / some,
                distinct / some,
                most / some,
                _sums(same, words.bounds) / some,
                np.log1p(stated_chars),
            ],
            axis=1,
        )


def _with_stated_chars(docs: DataFrame) -> DataFrame:
    """``docs`` with one column more at the end: n_chars, or the text's length where that is missing."""
    chars = [F.col("n_chars").try_cast("long")] if "n_chars" in docs.columns else []
    stated = F.coalesce(*chars, F.char_length("text").cast("long"), F.lit(0).cast("long"))
    return docs.select("*", F.greatest(stated, F.lit(0)).alias("_stated_chars"))


def _features(reader: WordReader, batch: pa.RecordBatch) -> Features:
    return Features(reader.read(batch.column("text")), batch.columns[-1].to_numpy(zero_copy_only=False))


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of each stretch between two bounds, along the first axis."""
    total = np.concatenate([np.zeros((1, *values.shape[1:])), np.cumsum(values, axis=0, dtype=np.float64)])
    return total[bounds[1:]] - total[bounds[:-1]]


class FactorisationMachine:
    """Weights for BUCKETS hashed words and, after them, the standardised statistics."""

    def __init__(self, mean: np.ndarray, deviation: np.ndarray):
        rng = np.random.default_rng(7)
        self.mean, self.deviation = mean, np.maximum(deviation, 1e-6)
        # Column 0 holds the linear weights, the others the factors.
        self.weights = rng.normal(0, 0.05, (BUCKETS + STATISTICS, 1 + FACTORS))
        self.weights[:, 0] = 0
        self.bias = 0.0

    def scaled(self, statistics: np.ndarray) -> np.ndarray:
        return np.clip((statistics - self.mean) / self.deviation, -4, 4)

    def margin(self, index, value, bounds, scaled) -> tuple[np.ndarray, np.ndarray]:
        """Log-odds of each text, and its sums of weighted vectors."""
        terms = self.weights[index] * value[:, None]
        dense = self.weights[BUCKETS:]
        sums = _sums(terms, bounds) + scaled @ dense
        squares = _sums(terms[:, 1:] ** 2, bounds).sum(axis=1) + (scaled**2) @ (dense[:, 1:] ** 2).sum(axis=1)
        return self.bias + sums[:, 0] + 0.5 * ((sums[:, 1:] ** 2).sum(axis=1) - squares), sums

    def fit(self, index, value, bounds, statistics, labels) -> None:
        """Minimise the log loss by Adam on small batches."""
        scaled, rng = self.scaled(statistics), np.random.default_rng(11)
        first, second, step = np.zeros_like(self.weights), np.zeros_like(self.weights), 0
        for _ in range(EPOCHS):
            order = rng.permutation(len(labels))
            for at in range(0, len(order), BATCH):
                rows = order[at : at + BATCH]
                sizes = bounds[rows + 1] - bounds[rows]
                own = np.concatenate([[0], np.cumsum(sizes)])
                entries = np.arange(own[-1]) + np.repeat(bounds[rows] - own[:-1], sizes)
                i, x, z = index[entries], value[entries][:, None], scaled[rows]
                margin, sums = self.margin(i, x[:, 0], own, z)
                error = (1 / (1 + np.exp(-margin)) - labels[rows]) / len(rows)
                sums[:, 0] = 1
                pull = np.repeat(error[:, None] * sums, sizes, axis=0) * x
                pull[:, 1:] -= np.repeat(error, sizes)[:, None] * x**2 * self.weights[i, 1:]
                slope = np.stack([np.bincount(i, pull[:, c], BUCKETS + STATISTICS) for c in range(1 + FACTORS)], axis=1)
                slope[BUCKETS:] += z.T @ (error[:, None] * sums)
                slope[BUCKETS:, 1:] -= (error @ z**2)[:, None] * self.weights[BUCKETS:, 1:]
                slope += 1e-5 * self.weights
                step += 1
                first += 0.1 * (slope - first)
                second += 0.001 * (slope**2 - second)
                self.weights -= 0.01 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
                self.bias -= 0.05 * error.sum()


def _encoded(batches):
    """Features of labelled texts as one row each, for training."""
    reader = WordReader(lower=False)
    for batch in portions(batches):
        f = _features(reader, batch)
        cut = list(zip(f.bounds[:-1], f.bounds[1:], strict=True))
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("label"),
                pa.array([f.index[a:b].astype(np.uint16).tobytes() for a, b in cut], pa.binary()),
                pa.array([f.value[a:b].astype(np.float32).tobytes() for a, b in cut], pa.binary()),
                pa.array([s.tobytes() for s in f.statistics], pa.binary()),
            ],
            names=["label", "index", "value", "statistics"],
        )


def _scores(model: FactorisationMachine, batches):
    """Small batches with the scores of their texts."""
    reader = WordReader(lower=False)
    for batch in portions(batches):
        f = _features(reader, batch)
        margin, _ = model.margin(f.index, f.value, f.bounds, model.scaled(f.statistics))
        yield batch, 1 / (1 + np.exp(-np.clip(margin, -50, 50)))


def _scored(model: FactorisationMachine):
    def run(batches):
        for part, score in _scores(model, batches):
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(score)], names=["doc_id", "score"])

    return run


def _accepted(model: FactorisationMachine):
    def run(batches):
        for part, score in _scores(model, batches):
            kept = part.filter(pa.array(score >= ACCEPT))
            yield pa.RecordBatch.from_arrays(kept.columns[:-1], names=kept.schema.names[:-1])

    return run


def train(docs: DataFrame, labels: DataFrame, sample_rows: int = 12_000) -> FactorisationMachine:
    """Fit the classifier on at most ``sample_rows`` labelled documents.

    ``labels`` has doc_id and label (0 or 1); rows with other labels are left out. The
    sample is taken by a hash of doc_id, so it is the same in every run. Without any
    labelled text, every score is 0.5.
    """
    chosen = labels.where("label in (0, 1)").select("doc_id", F.col("label").cast("int").alias("label"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    texts = _with_stated_chars(docs).select("doc_id", "text", "_stated_chars").join(F.broadcast(chosen), "doc_id")
    texts = texts.select("label", "text", "_stated_chars")
    rows = texts.mapInArrow(_encoded, "label int, index binary, value binary, statistics binary").toArrow()
    if not rows.num_rows:
        return FactorisationMachine(np.zeros(STATISTICS), np.ones(STATISTICS))
    index = [np.frombuffer(x, np.uint16) for x in rows.column("index").to_pylist()]
    value = np.frombuffer(b"".join(rows.column("value").to_pylist()), np.float32)
    statistics = np.frombuffer(b"".join(rows.column("statistics").to_pylist())).reshape(-1, STATISTICS)
    model = FactorisationMachine(statistics.mean(axis=0), statistics.std(axis=0))
    bounds = np.concatenate([[0], np.cumsum([len(i) for i in index])])
    model.fit(np.concatenate(index).astype(np.int64), value, bounds, statistics, rows.column("label").to_numpy())
    return model


def held_out(doc_id: Column) -> Column:
    """Documents whose labels no model may see: a quarter, by a checksum of the id."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(4)) == 2


def _trained(docs: DataFrame, labels: DataFrame, sample_rows: int) -> FactorisationMachine:
    known = labels.where(~held_out(F.col("doc_id"))).select("doc_id", F.col("quality").alias("label"))
    return train(docs, known, sample_rows)


def accepted_documents(docs: DataFrame, labels: DataFrame, sample_rows: int = 12_000) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose texts score 0.7 or more."""
    return _with_stated_chars(docs).mapInArrow(_accepted(_trained(docs, labels, sample_rows)), docs.schema)


def with_scores(docs: DataFrame, model: FactorisationMachine) -> DataFrame:
    """The score of every text: (doc_id, score)."""
    texts = _with_stated_chars(docs).select("doc_id", "text", "_stated_chars")
    return texts.mapInArrow(_scored(model), "doc_id long, score double")


def score_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = 12_000) -> DataFrame:
    """Score every text from 0 to 1; higher means that label 1 is likelier.

    ``docs`` needs doc_id and text, ``labels`` doc_id and quality. Only the text and,
    where there is one, its n_chars are looked at. Returns (doc_id, held_out, score, predicted): predicted is 1 from a score of 0.7.
    Null texts are scored as empty ones.
    """
    scored = with_scores(docs, _trained(docs, labels, sample_rows))
    return scored.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= ACCEPT).cast("int").alias("predicted")
    )
