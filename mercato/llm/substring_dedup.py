"""Removal of long passages that an earlier document already holds.

A run of ``window`` words goes if the same run starts in a document with a smaller
doc_id. Every run holds a least 8-word hash, its anchor; equal runs have equal anchors.
Runs whose anchor stands in one text only cannot repeat and are left out. The others are
cut out as passages (neighbouring runs with one anchor), sent to the shard of their
anchor, indexed there in an FM-index, and streamed through it; see ``fm_index``.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.llm.fm_index import earliest_owner
from mercato.llm.stages import staged
from mercato.llm.words import WordReader, portions, sliding_min, window_hashes

ANCHOR_WORDS = 8
SHARD_PASSAGES = 8000
# Passages of one anchor that a shard takes; the runs of commoner anchors are grouped by hash.
ANCHOR_PASSAGES = 16000
PASSAGE_RUNS = 128


def _anchors(words: np.ndarray, window: int) -> np.ndarray:
    """The anchor of each run of ``window`` words, as a signed number."""
    width = min(ANCHOR_WORDS, window)
    return sliding_min(window_hashes(words, width), window - width + 1).view(np.int64)


def _heads(anchors: np.ndarray) -> np.ndarray:
    """Where each passage, a stretch of runs with one anchor, begins."""
    return np.flatnonzero(np.concatenate([[True], anchors[1:] != anchors[:-1]]))[: len(anchors)]


def _marks(window: int):
    """(doc_id, n_words, hi, lo, anchors): size, digest of the words, an anchor a passage."""

    def run(batches):
        reader = WordReader()
        for batch in portions(batches):
            words = reader.read(batch.column("text"))
            n, hi, lo, anchors = [], [], [], []
            for i in range(batch.num_rows):
                mine = words.of(i)
                digest = xxhash.xxh3_128_intdigest(mine.tobytes())
                n.append(len(mine))
                hi.append((digest >> 64) - (1 << 63))
                lo.append((digest & ((1 << 64) - 1)) - (1 << 63))
                anchors.append(_anchors(mine, window) if len(mine) >= window else None)
                if anchors[-1] is not None:
                    anchors[-1] = anchors[-1][_heads(anchors[-1])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(x, pa.int64()) for x in (n, hi, lo)), pa.array(anchors, pa.list_(pa.int64()))],
                names=["doc_id", "n_words", "hi", "lo", "anchors"],
            )

    return run


def _passages(window: int):
    """Cut out the runs with a shared anchor; of common anchors, give each run's digest."""

    def run(batches):
        reader = WordReader()
        for batch in portions(batches):
            words = reader.read(batch.column("text"))
            shared, common = batch.column("shared").to_pylist(), batch.column("common").to_pylist()
            rows = []
            for i, doc in enumerate(batch.column("doc_id").to_pylist()):
                mine = words.of(i)
                anchors = _anchors(mine, window)
                heads = _heads(anchors)
                tails = np.append(heads[1:], len(anchors))
                for kind, wanted in ((0, shared[i]), (1, common[i])):
                    keep = np.isin(anchors[heads], np.array(wanted, np.int64))
                    for head, tail in zip(heads[keep].tolist(), tails[keep].tolist(), strict=True):
                        if kind:
                            for at in range(head, tail):
                                digest = xxhash.xxh3_128_digest(mine[at : at + window].tobytes())
                                rows.append((None, doc, at, digest))
                            continue
                        for at in range(head, tail, PASSAGE_RUNS):
                            end = min(at + PASSAGE_RUNS, tail) + window - 1
                            rows.append((int(anchors[head]), doc, at, words.slice_bytes(i, at, end)))
                if len(rows) > 20_000:
                    yield _passage_batch(rows)
                    rows = []
            yield _passage_batch(rows)

    return run


def _passage_batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [()] * 4
    kinds = (pa.int64(), pa.int64(), pa.int32(), pa.binary())
    return pa.RecordBatch.from_arrays(
        [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=["anchor", "doc_id", "start", "words"]
    )


def _ranges(mask: np.ndarray) -> list[tuple[int, int]]:
    """Begin and end of each stretch of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], mask.astype(np.int8), [0]])))
    return list(zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True))


def _search(window: int):
    def run(table: pa.Table) -> pa.Table:
        column = table.column("words").combine_chunks()
        words = WordReader().read(column)
        numbers = np.unique(words.hashes, return_inverse=True)[1] + 1
        passages = np.split(numbers, words.bounds[1:-1])
        owners = table.column("doc_id").to_numpy()
        starts = table.column("start").to_numpy()
        least = earliest_owner(passages, owners, int(numbers.max()) + 1, window)
        out = [
            (owner, start + a, start + b + window - 1)
            for owner, start, found in zip(owners.tolist(), starts.tolist(), least, strict=True)
            for a, b in _ranges(found < owner)
        ]
        columns = zip(*out, strict=True) if out else [()] * 3
        return pa.table([pa.array(c, pa.int64()) for c in columns], names=["doc_id", "begin", "end"])

    return run


def _keep(batches):
    """Drop the words in each text's ranges and join the others by one space."""
    for batch in portions(batches):
        texts, ranges = batch.column("text").to_pylist(), batch.column("ranges").to_pylist()
        n_words, n_removed, kept = [], [], []
        for text, spans in zip(texts, ranges, strict=True):
            words = (text or "").encode().split()
            n_words.append(len(words))
            if spans:
                rest, at = [], 0
                for span in sorted(spans, key=lambda s: s["begin"]):
                    rest += words[at : span["begin"]]
                    at = max(at, span["end"])
                words = rest + words[at:]
            n_removed.append(n_words[-1] - len(words))
            kept.append(b" ".join(words).decode())
        yield pa.RecordBatch.from_arrays(
            [batch.column("row"), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.string())],
            names=["row", "n_words", "n_removed", "kept_text"],
        )


def repeated_ranges(docs: DataFrame, window: int = 50) -> DataFrame:
    """Word ranges (doc_id, begin, end) of each document that an earlier one holds.

    Ranges of one document may overlap. Needs doc_id (long, unique) and text.
    """
    docs = docs.select("doc_id", "text")
    marks = staged(
        docs.mapInArrow(_marks(window), "doc_id long, n_words long, hi long, lo long, anchors array<long>")
        .where(F.col("n_words") >= window),
        "marks",
    )
    # Of texts with the same words, only the first is searched; the others repeat it.
    firsts = marks.groupBy("hi", "lo").agg(F.min("doc_id").alias("first"))
    marked = marks.join(firsts, ["hi", "lo"])
    copies = marked.where("doc_id > first").select("doc_id", F.lit(0).cast("long").alias("begin"), F.col("n_words").alias("end"))
    anchors = marked.where("doc_id = first").select("doc_id", F.explode("anchors").alias("anchor"))
    repeated = (
        anchors.groupBy("anchor")
        .agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b"), F.count("*").alias("n"))
        .where("a < b")
    )
    wanted = anchors.join(repeated, "anchor").groupBy("doc_id").agg(
        F.collect_set(F.when(F.col("n") <= ANCHOR_PASSAGES, F.col("anchor"))).alias("shared"),
        F.collect_set(F.when(F.col("n") > ANCHOR_PASSAGES, F.col("anchor"))).alias("common"),
    )
    passages = staged(
        docs.join(wanted, "doc_id").select("doc_id", "text", "shared", "common")
        .mapInArrow(_passages(window), "anchor long, doc_id long, start int, words binary"),
        "passages",
    )
    rare = passages.where("anchor is not null")
    shards = max(1, -(-rare.count() // SHARD_PASSAGES))
    found = (
        rare.withColumn("shard", F.pmod(F.xxhash64("anchor"), F.lit(shards)))
        .groupBy("shard")
        .applyInArrow(_search(window), "doc_id long, begin long, end long")
    )
    runs = passages.where("anchor is null").select("doc_id", "start", F.hex("words").alias("run"))
    earliest = runs.groupBy("run").agg(F.min("doc_id").alias("first"))
    begin = F.col("start").cast("long")
    rest = runs.join(earliest, "run").where("first < doc_id").select("doc_id", begin.alias("begin"), (begin + window).alias("end"))
    return found.union(rest).union(copies)


def _removed(docs: DataFrame, row: Column, window: int) -> DataFrame:
    """(row, n_words, n_removed, kept_text), where ``row`` is any struct of columns."""
    ranges = repeated_ranges(docs, window).groupBy("doc_id").agg(F.collect_list(F.struct("begin", "end")).alias("ranges"))
    texts = docs.select("doc_id", "text", row.alias("row")).join(ranges, "doc_id", "left").select("row", "text", "ranges")
    kind = texts.schema["row"].dataType.simpleString()
    return texts.mapInArrow(_keep, f"row {kind}, n_words long, n_removed long, kept_text string")


def remove_repeats(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove from each text the words of runs that an earlier document also holds.

    Words are runs of bytes other than ASCII white space, compared unchanged. ``docs``
    needs doc_id (long, unique) and text. Returns (doc_id, n_words, n_removed, kept_text),
    the kept words joined by one space. Null and empty texts have no words. Repeats inside
    one document stay.
    """
    found = _removed(docs, F.struct("doc_id"), window)
    return found.select("row.doc_id", "n_words", "n_removed", "kept_text")


def without_repeats(docs: DataFrame, window: int = 50) -> DataFrame:
    """The rows of ``docs`` with repeated passages cut from their texts.

    Texts that lose nothing stay as they are; rows that lose all their words go. Other
    columns are kept.
    """
    others = [c for c in docs.columns if c != "text"]
    found = _removed(docs, F.struct(*others, "text"), window).where("n_removed = 0 or n_removed < n_words")
    text = F.when(F.col("n_removed") == 0, F.col("row.text")).otherwise(F.col("kept_text"))
    return found.select(*[text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])
