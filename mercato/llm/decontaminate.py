"""Find training documents that hold benchmark items, also paraphrased or edited.

Documents are aligned with items by the Smith-Waterman algorithm on words, which allows
changed, missing and added words. A search for seeds decides where, and misses no alignment
that reaches the bound: such an alignment leaves at most a known number of the item's words
unmatched, so of any larger choice of its words it matches the surplus. An item's seeds are
that many of its words and a few more, the rarest in the documents. The item is aligned
wherever enough of them stand together.
Documents never move: the benchmark goes to them, in blocks of bounded size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.llm.words import WordReader, Words, portions

LEAST_WORDS = 5
BLOCK_CHARACTERS = 16_000_000
# Seed hits that are looked through at once, besides those of one text.
HITS = 1_000_000
MATCH, MISMATCH, GAP = 1.0, 0.5, 0.5
PUNCTUATION = bytes(b for b in range(128) if not chr(b).isalnum())


class Lookup:
    """Finds the words of a sorted list among many others."""

    def __init__(self, wanted: np.ndarray):
        self.wanted = wanted
        self.maybe = np.zeros(1 << 22, bool)
        self.maybe[wanted >> np.uint64(42)] = True

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Positions in ``hashes`` that hold a wanted word."""
        at = np.flatnonzero(self.maybe[hashes >> np.uint64(42)])
        near = np.minimum(np.searchsorted(self.wanted, hashes[at]), len(self.wanted) - 1)
        return at[self.wanted[near] == hashes[at]]


def align(item: np.ndarray, text: np.ndarray) -> tuple[float, int]:
    """Best local alignment score of ``item`` in ``text`` and the first place where it ends."""
    slope = GAP * np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1)
    best = row
    for word in item:
        new = np.maximum(row - GAP, 0)
        new[1:] = np.maximum(new[1:], row[:-1] + np.where(text == word, MATCH, -MISMATCH))
        row = np.maximum.accumulate(new + slope) - slope
        best = np.maximum(best, row)
    end = int(np.argmax(best))
    return float(best[end]), end


def _in_any_order(item: np.ndarray, text: np.ndarray) -> float:
    """A score that no alignment of ``item`` in ``text`` exceeds."""
    sums = np.cumsum(np.concatenate([[0], np.where(np.isin(text, item), MATCH, -min(MISMATCH, GAP))]))
    return float(np.max(sums - np.minimum.accumulate(sums)))


def places(item: np.ndarray, text: np.ndarray, bound: float, span: int) -> list[tuple[float, int, int]]:
    """(score, begin, end) of alignments that reach ``bound`` and do not overlap.

    None that reaches it is longer than ``span``, so long texts are searched in parts.
    """
    found, todo = [], [(0, len(text))]
    while todo:
        low, high = todo.pop()
        stop = min(high, low + 4 * span)
        score, end = 0.0, 0
        if _in_any_order(item, text[low:stop]) >= bound:
            score, end = align(item, text[low:stop])
        if score < bound:
            if stop < high:
                todo.append((stop - span, high))
            continue
        while stop < min(high, low + end + span):
            # The part may cut off the end of this alignment or of a better one.
            stop = min(high, low + end + span)
            score, end = align(item, text[low:stop])
        end += low
        begin = end - align(item[::-1], text[low:end][::-1])[1]
        found.append((score, begin, end))
        todo += [(low, begin), (end, high)]
    return found


class Aligner:
    """Aligns the texts of a column with the items that may be in them.

    ``known`` has the number of times that each word occurs in the documents. It decides
    how fast the search is, not what it finds.
    """

    def __init__(self, ids: list[int], items: list[np.ndarray], known: dict[int, int], least: float):
        self.ids, self.items = ids, items
        sizes = np.array([len(item) for item in items])
        self.bounds = least * sizes
        # With m matches and e errors, m - e / 2 reaches the bound. So at most size - bound
        # words are unmatched, and the m + e words of the text are at most 3 * size - 2 * bound.
        unmatched = np.floor(sizes - self.bounds + 1e-6).astype(np.int64)
        self.spans = np.floor(3 * sizes - 2 * self.bounds + 1e-6).astype(np.int64)
        self.surplus = np.maximum(1, np.minimum(3 + sizes // 20, sizes - unmatched))
        seeds = []
        for item, n in zip(items, (unmatched + self.surplus).tolist(), strict=True):
            times = [known.get(word, 0) for word in item.view(np.int64).tolist()]
            seeds.append(np.unique(item[np.argsort(times, kind="stable")[:n]]))
        words, owner = np.concatenate(seeds), np.repeat(np.arange(len(items)), [len(s) for s in seeds])
        order = np.argsort(words, kind="stable")
        self.owner = owner[order]
        wanted, self.first, self.times = np.unique(words[order], return_index=True, return_counts=True)
        self.lookup = Lookup(wanted)

    def regions(self, words: Words):
        """(text, item, begin, end) of the word ranges that hold enough seeds of an item."""
        at = self.lookup.find(words.hashes)
        seed = np.searchsorted(self.lookup.wanted, words.hashes[at])
        text = np.searchsorted(words.bounds, at, side="right") - 1
        # Texts go through together until their hits exceed the limit.
        load = np.concatenate([[0], np.cumsum(self.times[seed])])[np.searchsorted(text, np.arange(len(words.bounds)))]
        cuts = np.flatnonzero(np.diff(load[:-1] // HITS)) + 1
        edges = np.searchsorted(text, [0, *cuts.tolist(), len(words.bounds)])
        for a, b in zip(edges, edges[1:], strict=False):
            if a < b:
                yield from self._together(words, at[a:b], seed[a:b])

    def _together(self, words: Words, at: np.ndarray, seed: np.ndarray):
        times = self.times[seed]
        entry = np.arange(times.sum()) + np.repeat(self.first[seed] - np.cumsum(times) + times, times)
        # Item and position in one number; items are further apart than any span.
        stride = len(words.hashes) + int(self.spans.max())
        hits = np.sort(self.owner[entry] * stride + np.repeat(at, times))
        item, start = np.divmod(hits, stride)
        last = np.arange(len(hits)) + self.surplus[item] - 1
        near = last < len(hits)
        near[near] = hits[last[near]] - hits[near] < self.spans[item[near]]
        item, start, stop = item[near], start[near], hits[last[near]] % stride
        text = np.searchsorted(words.bounds, start, side="right") - 1
        whole = stop < words.bounds[text + 1]
        item, start, stop, text = item[whole], start[whole], stop[whole], text[whole]
        low = np.maximum(words.bounds[text], stop - self.spans[item] + 1)
        high = np.minimum(words.bounds[text + 1], start + self.spans[item])
        fresh = np.ones(len(item) + 1, bool)
        fresh[1:-1] = (item[1:] != item[:-1]) | (low[1:] >= high[:-1])
        heads = np.flatnonzero(fresh)
        tails, heads = heads[1:] - 1, heads[:-1]
        yield from zip(*(x.tolist() for x in (text[heads], item[heads], low[heads], high[tails])), strict=True)

    def rows(self, column: pa.Array) -> list[tuple[int, int, float, int, int]]:
        """(text, item id, score, begin, end) of each place that reaches the bound."""
        words, found = WordReader(PUNCTUATION, lower=True).read(column), []
        for text, one, low, high in self.regions(words):
            item, shift = self.items[one], low - int(words.bounds[text])
            for score, begin, end in places(item, words.hashes[low:high], self.bounds[one], int(self.spans[one])):
                found.append((text, self.ids[one], score / len(item), shift + begin, shift + end))
        return found


def _count_words(lookup: Lookup):
    """How often each wanted word occurs: (word, n), summed within a batch."""

    def run(batches):
        reader = WordReader(PUNCTUATION, lower=True)
        for batch in portions(batches):
            hashes = reader.read(batch.column("text")).hashes
            found, n = np.unique(hashes[lookup.find(hashes)], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n, pa.int64())], names=["word", "n"])

    return run


def _reported(aligner: Aligner):
    def run(batches):
        for batch in portions(batches):
            rows = aligner.rows(batch.column("text"))
            docs = batch.column("doc_id").take(pa.array([r[0] for r in rows], pa.int64()))
            kinds = (pa.int64(), pa.float64(), pa.int64(), pa.int64())
            rest = [pa.array([r[i + 1] for r in rows], k) for i, k in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays([docs, *rest], names=["doc_id", "item_id", "score", "begin", "end"])

    return run


def _dropped(aligner: Aligner):
    def run(batches):
        for batch in portions(batches):
            keep = np.ones(batch.num_rows, bool)
            keep[[r[0] for r in aligner.rows(batch.column("text"))]] = False
            yield batch.filter(pa.array(keep))

    return run


def _blocks(benchmark: DataFrame):
    """The benchmark's items in blocks that hold about BLOCK_CHARACTERS each."""
    size = benchmark.agg(F.sum(F.char_length("text"))).first()[0] or 0
    blocks = -(-size // BLOCK_CHARACTERS)
    for b in range(blocks):
        rows = benchmark.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == b).select("item_id", "text").collect()
        words = WordReader(PUNCTUATION, lower=True).read(pa.array([r.text for r in rows], pa.string()))
        kept = [(r.item_id, words.of(i)) for i, r in enumerate(rows) if len(words.of(i)) >= LEAST_WORDS]
        if kept:
            yield [k[0] for k in kept], [k[1] for k in kept]


def _aligners(docs: DataFrame, benchmark: DataFrame, least: float):
    """An aligner for each block of the benchmark, with the words that are rare in ``docs``."""
    docs = docs.select("text")
    for ids, items in _blocks(benchmark):
        lookup = Lookup(np.unique(np.concatenate(items)))
        counts = docs.mapInArrow(_count_words(lookup), "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
        yield Aligner(ids, items, {r.word: r.n for r in counts.collect()}, least)


def contaminated_passages(docs: DataFrame, benchmark: DataFrame, least: float = 0.6) -> DataFrame:
    """Places in documents that align with a benchmark item.

    ``docs`` needs doc_id (long) and text, ``benchmark`` item_id (long) and text. Words are
    runs of letters and digits, A-Z folded. Returns (doc_id, item_id, score, begin, end):
    the alignment score over the item's words (1 is a full copy), at least ``least``, and
    the word range in the document. Null and empty texts hold nothing. Items under five
    words are left out: they can't be told from chance.
    """
    docs = docs.select("doc_id", "text")
    schema = "doc_id long, item_id long, score double, begin long, end long"
    found = docs.sparkSession.createDataFrame([], schema)
    for aligner in _aligners(docs, benchmark, least):
        found = found.union(docs.mapInArrow(_reported(aligner), schema))
    return found


def without_contaminated(docs: DataFrame, benchmark: DataFrame, least: float = 0.6) -> DataFrame:
    """The rows of ``docs``, with all their columns, that hold no benchmark item."""
    kept = docs
    for aligner in _aligners(docs, benchmark, least):
        kept = kept.mapInArrow(_dropped(aligner), docs.schema)
    return kept
