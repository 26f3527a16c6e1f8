"""Every stage of the corpus pipeline with odd rows, and the links of short texts.

All texts are made up for the tests.
"""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

import corpus_pipeline
from mercato.llm import jaccard_join

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
ITEM = "Which of these twelve made up words would a careful reader expect to meet in this small test question"


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(n))


SHARED = prose(0, 70)
TEXTS = {
    "plain": prose(1, 90),
    "near": prose(1, 90) + " more",
    "first": f"{prose(2, 40)} {SHARED} {prose(3, 40)}",
    "second": f"{prose(4, 40)} {SHARED} {prose(5, 40)}",
    "leak": f"{prose(6, 30)} {ITEM} {prose(7, 30)}",
    "long": prose(8, 30_000),
    "empty": "",
    "null": None,
}


@pytest.fixture
def docs(spark):
    """A null id, one id for two texts, and a fully repeated row."""
    ids = {"plain": None, "near": 3, "first": 4, "second": None, "leak": 7, "long": 4, "empty": 9, "null": None}
    rows = [(ids[n], t, "xx", n, len(t or "")) for n, t in TEXTS.items()]
    return spark.createDataFrame([*rows, rows[5], rows[0]], DOCS).repartition(3)


def sources(df) -> list[str]:
    assert df.columns == [c.split()[0] for c in DOCS.split(", ")]
    return sorted(r.source for r in df.collect())


def test_one_of_each_group_of_copies_stays(spark, docs):
    kept = sources(corpus_pipeline.keep_first_copies(spark, docs, ""))
    assert len({"plain", "near"} & set(kept)) == 1
    assert [s for s in kept if s not in ("plain", "near")] == ["empty", "first", "leak", "long", "null", "second"]
    assert sources(corpus_pipeline.keep_first_copies(spark, docs.limit(0), "")) == []


def test_a_shared_passage_stays_in_one_document(spark, docs):
    odd = docs.where("source NOT IN ('plain', 'near')").dropDuplicates()
    found = corpus_pipeline.cut_repeats(spark, odd, "")
    assert sources(found) == ["empty", "first", "leak", "long", "null", "second"]
    texts = {r.source: r.text for r in found.collect()}
    assert sum(SHARED in (t or "") for t in texts.values()) == 1
    assert all(texts[s] == TEXTS[s] for s in ("leak", "long", "empty", "null"))
    assert all(prose(seed, 40) in texts[s] for s, seed in (("first", 2), ("first", 3), ("second", 4), ("second", 5)))
    assert sources(corpus_pipeline.cut_repeats(spark, odd.limit(0), "")) == []


def test_documents_with_benchmark_items_go(spark, docs, tmp_path):
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = sources(corpus_pipeline.drop_benchmark_copies(spark, docs, str(tmp_path)))
    assert kept == sorted([s for s in TEXTS if s != "leak"] + ["long", "plain"])
    assert sources(corpus_pipeline.drop_benchmark_copies(spark, docs.limit(0), str(tmp_path))) == []


def test_rejected_documents_go_and_odd_rows_do_no_harm(spark, docs):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    real = spark.read.parquet(f"{root}/documents.parquet").select(*docs.columns)
    kept = corpus_pipeline.keep_good(spark, real.union(real.selectExpr("CAST(NULL AS long)", *docs.columns[1:])).union(docs), root)
    known = kept.where("doc_id IS NOT NULL").groupBy("text").count().withColumnRenamed("count", "n")
    unknown = kept.where("doc_id IS NULL").groupBy("text").count().withColumnRenamed("count", "m")
    some = real.select("text").distinct()
    # A text is judged alike with and without an id.
    both = some.join(known, "text", "left").join(unknown, "text", "left").where("text IS NOT NULL AND text <> ''")
    assert both.where("NOT n <=> m").count() == 0 < both.where("n > 0").count() < both.count()


def test_packing_keeps_every_row(spark, docs):
    pieces = corpus_pipeline.pack(spark, docs, "").collect()
    assert sum(p.start == 0 for p in pieces) == len(TEXTS) + 2
    assert corpus_pipeline.pack(spark, docs.limit(0), "").count() == 0


@pytest.mark.parametrize("percent", [80, 85])
def test_short_sets_at_the_bound_always_share_a_key(percent):
    rng = np.random.default_rng(percent)
    seen = 0
    for _ in range(60_000):
        size = int(rng.integers(1, 70))
        other = int(rng.integers(-(-percent * size // 100), size + 1))
        # The fewest shared members that reach the bound.
        shared = -(-percent * (size + other) // (100 + percent))
        if shared > other:
            continue
        members = rng.integers(1, 1 << 63, size + other - shared, dtype=np.uint64)
        keys = [set(jaccard_join.group_keys(s, percent).tolist()) for s in (members[:size], members[size - shared :])]
        assert keys[0] & keys[1]
        seen += 1
    assert seen > 30_000
