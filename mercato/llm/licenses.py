"""Scan texts for licence notices with ordered signature rules."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.llm.license_rules import BASE, Rule, rules
from mercato.llm.words import portions

_SEPARATORS = bytes(32 if b < 128 and not chr(b).isalnum() else b + 32 * (65 <= b < 91) for b in range(256))
DETECTION = "array<struct<label:string,priority:int,first_word:long,last_word:long>>"


def normalised(text: str) -> tuple[str, int]:
    """The text's words, A-Z folded, each between single spaces; and their number."""
    words = text.encode().translate(_SEPARATORS).split(b" ")
    words = [w for w in words if w]
    return f" {b' '.join(words).decode()} ", len(words)


def phrase_places(text: str, phrase: str) -> list[int]:
    """Character positions before each place where the phrase's words stand together."""
    found, wanted = [], f" {phrase} "
    at = text.find(wanted)
    while at >= 0:
        found.append(at)
        at = text.find(wanted, at + 1)
    return found


def detections(text: str, ordered: list[Rule]) -> list[tuple[int, int, str, int]]:
    """(start, end, label, priority) of the rules that hold in a normalised text.

    A rule is tried only if its keyword occurs. A detection inside one of a rule with
    higher priority, or inside a longer one of equal priority, is suppressed.
    """
    hits, present = [], {}
    for rule in ordered:
        if rule.keyword not in present:
            present[rule.keyword] = rule.keyword in text
        if present[rule.keyword]:
            hits += [(m.start(), m.end(), rule.label, rule.priority) for m in rule.pattern.finditer(text)]
    return unsuppressed(hits)


def unsuppressed(hits: list[tuple[int, int, str, int]]) -> list[tuple[int, int, str, int]]:
    """The detections that lie in none of higher priority and in no longer one of the same."""
    kept: list[tuple[int, int, str, int]] = []
    # Places of kept detections, without those inside others: both ends grow along the lists.
    starts: list[int] = []
    ends: list[int] = []
    for hit in sorted(set(hits), key=lambda h: (-h[3], h[0] - h[1], h[0], h[2])):
        start, end = hit[:2]
        before = bisect_right(starts, start)
        if before and ends[before - 1] >= end:
            continue
        kept.append(hit)
        first, last = bisect_left(starts, start), bisect_right(ends, end)
        starts[first:last], ends[first:last] = [start], [end]
    return sorted(kept)


def _scan(batches):
    ordered = rules()
    for batch in portions(batches):
        counts, base, found = [], [], []
        for raw in batch.column("text").to_pylist():
            text, n = normalised(raw or "")
            counts.append(n)
            own = [(label, 100, at, at + len(phrase)) for label, phrase in BASE for at in phrase_places(text, phrase)]
            more = [(label, priority, a - 1, b) for a, b, label, priority in detections(text, ordered)]
            # Words are counted from one place to the next, so the text is passed once.
            marks = sorted({x for h in own + more for x in h[2:]})
            word, at, seen = {}, 0, 0
            for mark in marks:
                seen += text.count(" ", at, mark)
                at, word[mark] = mark, seen
            for rows, hits in ((base, own), (found, more)):
                rows.append(
                    [{"label": h[0], "priority": h[1], "first_word": word[h[2]], "last_word": word[h[3]] - 1} for h in hits]
                )
        kind = pa.list_(
            pa.struct([("label", pa.string()), ("priority", pa.int32()), ("first_word", pa.int64()), ("last_word", pa.int64())])
        )
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(base, kind), pa.array(found, kind)],
            names=["doc_id", "n_words", "base", "found"],
        )


def license_notices(docs: DataFrame) -> DataFrame:
    """Licence notices of every text: (doc_id, n_words, base, found).

    ``docs`` needs doc_id and text. ``base`` lists every place of the base phrases, ``found``
    the detections of the signature rules after suppression; both with label, priority and
    word range. Null and empty texts have none.
    """
    return docs.select("doc_id", "text").mapInArrow(_scan, f"doc_id long, n_words long, base {DETECTION}, found {DETECTION}")


def license_summary(docs: DataFrame) -> DataFrame:
    """One row per document with its licence labels and the strength of the evidence.

    score is the highest priority among all detections, from 0 (none) to 1.
    """
    notices = license_notices(docs)
    labels = F.transform("base", lambda h: h["label"])
    every = F.concat(labels, F.transform("found", lambda h: h["label"]))
    starts = F.transform("base", lambda h: h["first_word"])
    strongest = F.array_max(F.transform(F.concat("base", "found"), lambda h: h["priority"]))
    return notices.select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(labels)), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_distinct(every)), ",").alias("labels"),
        (F.coalesce(strongest, F.lit(0)) / 100).alias("score"),
    )
