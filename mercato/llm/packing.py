"""Packing of documents into training sequences of related texts.

Documents are spread over shards of about equal size by what they say: a tree of planes,
grown on a sample, parts the documents' BM25 vectors so that similar ones stay together.
Each shard has a BM25 inverted index over the token ids of its whole texts, weighted by how
common each id is in all documents. A seed document opens a sequence, and the unused
documents that the index ranks best for it fill the rest. The one that no longer fits is
cut, and what is left of it seeds the next sequence. So every sequence is full, save the
last of a shard.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.llm.stages import staged
from mercato.llm.tokens import TextTokenizer
from mercato.llm.words import mix, portions

SHARD_DOCUMENTS = 2048
SHARD_SAMPLE = 32
DIMENSIONS = 128
# Further dimensions, filled from doc_id, by which large groups of equal texts are parted.
SPREAD = 8
QUERY_TERMS = 16
NEIGHBOURS = 16
K1, B = 1.2, 0.75
END_ID = 0


def _planes(ids: bytes) -> bytes:
    """32-bit numbers in fewer bytes: all first bytes, all second ones, up to the last in use."""
    planes = np.frombuffer(ids, np.uint8).reshape(-1, 4).T
    used = max(1, int(np.frombuffer(ids, "<u4").max()).bit_length() + 7 >> 3)
    return bytes([used]) + planes[:used].tobytes()


def _numbers(planes: bytes) -> np.ndarray:
    """The numbers that ``_planes`` took apart."""
    used = planes[0]
    out = np.zeros(((len(planes) - 1) // used, 4), np.uint8)
    out[:, :used] = np.frombuffer(planes, np.uint8, offset=1).reshape(used, -1).T
    return out.view("<u4")[:, 0]


def _distinct(doc: np.ndarray, scratch: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different ids of a document and their counts; ``scratch`` has a slot for each id."""
    order = np.arange(len(doc))
    scratch[doc] = order
    slots = scratch[doc]
    kept = slots == order
    return doc[kept], np.bincount(slots, minlength=len(doc))[kept]


class TermCounts:
    """How many documents hold each id, and how often it stands in all."""

    def __init__(self):
        self.documents = self.tokens = np.zeros(0, np.int64)

    def add(self, docs: list[np.ndarray]) -> None:
        every = np.concatenate(docs)
        size = max(len(self.tokens), int(every.max()) + 1)
        scratch = np.empty(size, np.int64)
        once = np.concatenate([_distinct(d, scratch)[0] for d in docs])
        more = np.bincount(once, minlength=size), np.bincount(every, minlength=size)
        self.documents, self.tokens = (
            m + np.pad(t, (0, size - len(t))) for m, t in zip(more, (self.documents, self.tokens), strict=True)
        )

    def rows(self) -> list[dict]:
        term = np.flatnonzero(self.tokens)
        columns = (x.tolist() for x in (term, self.documents[term], self.tokens[term]))
        return [dict(zip(("term", "documents", "tokens"), row, strict=True)) for row in zip(*columns, strict=True)]


def _tokenized(path: str):
    """Token ids of each document, and after them a row with the task's term counts."""
    count = pa.struct([(n, pa.int64()) for n in ("term", "documents", "tokens")])
    schema = pa.schema([("doc_id", pa.int64()), ("ids", pa.binary()), ("counts", pa.list_(count))])

    def run(batches):
        tokenizer, end, counts = TextTokenizer(path), np.array([END_ID], "<u4").tobytes(), TermCounts()
        for batch in portions(batches, 256):
            ids = [tokenizer.encode(t or "") + end for t in batch.column("text").to_pylist()]
            counts.add([np.frombuffer(i, "<u4") for i in ids])
            columns = [batch.column("doc_id").cast(pa.int64()), pa.array(map(_planes, ids), pa.binary()), pa.nulls(len(ids), schema[2].type)]
            yield pa.RecordBatch.from_arrays(columns, schema=schema)
        yield pa.RecordBatch.from_pylist([{"counts": counts.rows()}], schema=schema)

    return run


class Statistics:
    """How common each term is in all documents, and their mean length."""

    def __init__(self, terms, documents, tokens):
        df = np.zeros(max(terms, default=END_ID) + 1, np.int64)
        df[terms] = documents
        # Every document ends with END_ID.
        self.documents = int(df[END_ID])
        self.mean_length = sum(tokens) / max(1, self.documents)
        self.idf = np.log(1 + (self.documents - df + 0.5) / (df + 0.5))
        self.shared = df > 1

    def weights(self, terms: np.ndarray, counts: np.ndarray, lengths) -> np.ndarray:
        """BM25 weights of terms that stand ``counts`` times in documents of these lengths."""
        norm = K1 * (1 - B + B * lengths / self.mean_length)
        return self.idf[terms] * counts * (K1 + 1) / (counts + norm)


class Vectors:
    """Short vectors of documents: each term adds its BM25 weight, with a random sign, to a
    random dimension, which keeps inner products on average."""

    def __init__(self, statistics: Statistics):
        self.statistics = statistics
        rng = np.random.default_rng(1)
        self.axes = rng.integers(0, DIMENSIONS, len(statistics.idf))
        self.signs = rng.choice([-1.0, 1.0], len(statistics.idf)) * statistics.shared
        self.scratch = np.empty(len(statistics.idf), np.int64)

    def of(self, batch: pa.RecordBatch) -> np.ndarray:
        out = np.zeros((batch.num_rows, DIMENSIONS + SPREAD), np.float32)
        for row, data in zip(out, batch.column("ids").to_pylist(), strict=True):
            doc = _numbers(data)
            terms, counts = _distinct(doc, self.scratch)
            weights = self.statistics.weights(terms, counts, len(doc)) * self.signs[terms]
            vector = np.bincount(self.axes[terms], weights, DIMENSIONS)
            row[:DIMENSIONS] = vector / max(float(np.linalg.norm(vector)), 1e-9)
        names = batch.column("doc_id").fill_null(0).to_numpy().astype(np.int64).view(np.uint64)
        spread = mix(mix(names[:, None] * np.uint64(SPREAD) + np.arange(1, SPREAD + 1, dtype=np.uint64)))
        out[:, DIMENSIONS:] = (spread >> np.uint64(40)).astype(np.float32) / (1 << 24) / 100
        return out


class Planes:
    """A tree of planes that parts vectors into ``shards`` about equal, coherent shares."""

    def __init__(self, sample: np.ndarray, shards: int):
        self.normals, self.bounds, self.below = [], [], []
        self.root = self._grow(sample, 0, shards, np.random.default_rng(2))
        self.normals = np.array(self.normals, np.float32).reshape(-1, sample.shape[1])
        self.bounds, self.below = np.array(self.bounds, np.float32), np.array(self.below, np.int64).reshape(-1, 2)

    def _grow(self, sample: np.ndarray, first: int, shards: int, rng) -> int:
        """The node for shards from ``first`` on; a single shard n is the node -1 - n."""
        if shards == 1:
            return -1 - first
        left = shards // 2
        normal, bound = np.zeros(sample.shape[1], np.float32), 0.0
        if len(sample) > 1:
            a, b = sample[rng.choice(len(sample), 2, replace=False)]
            for _ in range(8):
                normal = a - b
                along = sample @ normal
                bound = np.quantile(along, left / shards)
                low = along <= bound
                if low.all():
                    break
                a, b = sample[~low].mean(axis=0), sample[low].mean(axis=0)
        low = sample @ normal <= bound
        node = len(self.bounds)
        self.normals.append(normal)
        self.bounds.append(bound)
        self.below.append((0, 0))
        self.below[node] = (
            self._grow(sample[low], first, left, rng),
            self._grow(sample[~low], first + left, shards - left, rng),
        )
        return node

    def shards(self, vectors: np.ndarray) -> np.ndarray:
        node = np.full(len(vectors), self.root)
        while len(at := np.flatnonzero(node >= 0)):
            here = node[at]
            high = np.einsum("ij,ij->i", vectors[at], self.normals[here]) > self.bounds[here]
            node[at] = self.below[here, high.astype(np.int64)]
        return -1 - node


def _sampled(statistics: Statistics):
    def run(batches):
        vectors = Vectors(statistics)
        for batch in portions(batches, 256):
            found = pa.array([v.tobytes() for v in vectors.of(batch)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), found], names=["doc_id", "vector"])

    return run


def _sharded(statistics: Statistics, planes: Planes):
    def run(batches):
        vectors = Vectors(statistics)
        for batch in portions(batches, 256):
            yield batch.append_column("shard", pa.array(planes.shards(vectors.of(batch)), pa.int64()))

    return run


class BM25:
    """An inverted index over documents given as arrays of token ids."""

    def __init__(self, docs: list[np.ndarray], statistics: Statistics):
        lengths = np.array([len(d) for d in docs])
        scratch = np.empty(len(statistics.idf), np.int64)
        held, counts = zip(*(_distinct(d, scratch) for d in docs), strict=True)
        owner = np.repeat(np.arange(len(docs)), [len(h) for h in held])
        held, counts = np.concatenate(held), np.concatenate(counts)
        # Numbers of 16 bits are sorted much faster.
        order = np.argsort(held.astype(np.uint16) if len(scratch) <= 1 << 16 else held, kind="stable")
        held, self.owner = held[order], owner[order]
        first = np.concatenate([[True], held[1:] != held[:-1]])
        term = np.cumsum(first) - 1
        self.bounds = np.append(np.flatnonzero(first), len(held))
        df = np.diff(self.bounds)
        self.weight = statistics.weights(held, counts[order], lengths[self.owner])
        self.size = len(docs)
        # A document's query: its heaviest terms that some other document holds.
        shared = np.flatnonzero(df[term] > 1)
        order = shared[np.lexsort((-self.weight[shared], self.owner[shared]))]
        first = np.searchsorted(self.owner[order], np.arange(len(docs) + 1))
        self.queries = [term[order[a : min(b, a + QUERY_TERMS)]] for a, b in zip(first, first[1:], strict=False)]

    def neighbours(self, doc: int, free: np.ndarray) -> np.ndarray:
        """The best documents for ``doc`` among those marked in ``free``, best first."""
        spans = [slice(self.bounds[t], self.bounds[t + 1]) for t in self.queries[doc]]
        if not spans:
            return np.empty(0, np.int64)
        owner = np.concatenate([self.owner[s] for s in spans])
        scores = np.bincount(owner, np.concatenate([self.weight[s] for s in spans]), self.size) * free
        best = np.argpartition(-scores, min(NEIGHBOURS, self.size - 1))[:NEIGHBOURS]
        best = best[scores[best] > 0]
        return best[np.lexsort((best, -scores[best]))]


def pack(lengths: list[int], related, size: int) -> list[tuple[int, int, int, int, int]]:
    """Lay documents into sequences: (document, start, length, sequence, offset) a piece.

    ``related(doc, free)`` ranks unused documents for a seed, and is asked again when those
    are used up. If it has none, the next unused one follows and becomes the seed.
    """
    free = np.ones(len(lengths), bool)
    pieces, following = [], 0
    sequence, filled, queue, seed = 0, 0, [], 0
    while True:
        doc = next((d for d in queue if free[d]), None)
        if doc is None and filled:
            queue = related(seed, free).tolist()
            doc = queue[0] if queue else None
        if doc is None:
            while following < len(lengths) and not free[following]:
                following += 1
            if following == len(lengths):
                return pieces
            doc = seed = following
        free[doc] = False
        start = 0
        while start < lengths[doc]:
            length = min(size - filled, lengths[doc] - start)
            pieces.append((doc, start, length, sequence, filled))
            start, filled = start + length, filled + length
            if filled == size:
                sequence, filled, queue, seed = sequence + 1, 0, [], doc


def _pack_shard(size: int, statistics: Statistics):
    names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("doc_id")
        docs, names_in = [_numbers(d) for d in table.column("ids").to_pylist()], table.column("doc_id").to_pylist()
        index = BM25(docs, statistics)
        pieces = pack([len(d) for d in docs], index.neighbours, size)
        shard = table.column("shard")[0].as_py() << 32
        rows = [
            (names_in[d], start, n, docs[d][start : start + n].tobytes(), len(docs[d]), shard + sequence, offset)
            for d, start, n, sequence, offset in pieces
        ]
        kinds = [pa.binary() if n == "ids" else pa.int64() for n in names]
        return pa.table([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names=names)

    return run


def packed_sequences(docs: DataFrame, tokenizer: str, size: int = 1024) -> DataFrame:
    """Pack all documents into sequences of ``size`` token ids.

    ``docs`` needs doc_id (long) and text; ``tokenizer`` is the path of a byte-level BPE
    file on every executor. Each text's ids end with id 0; null and empty texts have only
    that. Returns a row for each piece: (doc_id, start, length, ids, doc_tokens,
    sequence_id, offset), ids as little-endian 32-bit numbers. A shard's last sequence may
    be shorter than ``size``.
    """
    kinds = "doc_id long, ids binary, counts array<struct<term: long, documents: long, tokens: long>>"
    tokenized = staged(docs.select("doc_id", "text").mapInArrow(_tokenized(tokenizer), kinds), "token-ids")
    terms = tokenized.where("counts IS NOT NULL").select(F.inline("counts")).groupBy("term")
    counts = terms.agg(F.sum("documents"), F.sum("tokens")).collect()
    ids = tokenized.where("ids IS NOT NULL").select("doc_id", "ids")
    statistics = Statistics(*([r[i] for r in counts] for i in range(3)))
    shards = -(-statistics.documents // SHARD_DOCUMENTS)
    if shards > 1:
        one_in = max(1, SHARD_DOCUMENTS // SHARD_SAMPLE)
        some = ids.where(F.pmod(F.xxhash64("doc_id"), F.lit(one_in)) == 0)
        sample = some.mapInArrow(_sampled(statistics), "doc_id long, vector binary").orderBy("doc_id", "vector").collect()
        vectors = np.frombuffer(b"".join(r.vector for r in sample), np.float32).reshape(-1, DIMENSIONS + SPREAD)
        ids = ids.mapInArrow(_sharded(statistics, Planes(vectors, shards)), "doc_id long, ids binary, shard long")
    else:
        ids = ids.withColumn("shard", F.lit(0).cast("long"))
    return ids.groupBy("shard").applyInArrow(
        _pack_shard(size, statistics),
        "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long",
    )
