"""Corpus operators against brute force, exact round trips and held-out labels.

All texts, turns, licence lines and vectors are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from mercato.llm import decontaminate, jaccard_join, nearest, packing, substring_dedup
from mercato.llm.chat import conversation_digests
from mercato.llm.fm_index import earliest_owner
from mercato.llm.license_rules import rules
from mercato.llm.licenses import detections, license_summary, normalised
from mercato.llm.quality import score_quality, train, with_scores
from mercato.llm.sharding import permuted, shuffled_shards
from mercato.llm.tokens import TextTokenizer
from mercato.llm.url_filter import filter_urls
from mercato.llm.vectors import whole_vectors

DOCS = "doc_id long, text string, hub string, n long, row int"
WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_texts() -> list[tuple]:
    """Random prose with copies, edited copies, shared passages, nulls and odd texts."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdefgé", k=rng.randint(2, 7))) for _ in range(400)]
    prose = [rng.choices(vocabulary, k=rng.randint(3, 160)) for _ in range(40)]
    shared = rng.choices(vocabulary, k=60)
    texts = [" ".join(p) for p in prose] + [" ".join(prose[i]) for i in (3, 3, 8)]
    for p in prose[:25]:
        edited = list(p)
        edited[len(p) // 2] = "changed"
        texts += [" ".join(edited), " ".join([*p[:30], *shared, *p[30:]])]
    texts += [None, "", " \n\t", "one", "two words", "ONE", "same " * 200, "same " * 180, "x" * 5000]
    return [(i * 3 + 1, t, "clash", 7, None) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_texts(), DOCS).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_fm_index_finds_the_first_owner_of_every_run():
    rng = np.random.default_rng(1)
    passages = [rng.integers(1, 4, rng.integers(1, 30)) for _ in range(40)]
    owners = rng.permutation(40)
    for depth in (2, 5, 8):
        first: dict = {}
        runs = [[tuple(p[i : i + depth].tolist()) for i in range(len(p) - depth + 1)] for p in passages]
        for owner, own in zip(owners.tolist(), runs, strict=True):
            for run in own:
                first[run] = min(first.get(run, owner), owner)
        found = earliest_owner(passages, owners, 4, depth)
        assert [f.tolist() for f in found] == [[first[r] for r in own] for own in runs]


@pytest.mark.parametrize("common", [16000, 2])
def test_repeats_are_removed_as_by_brute_force(docs, empty, monkeypatch, common):
    monkeypatch.setattr(substring_dedup, "ANCHOR_PASSAGES", common)
    seen, expected = {}, {}
    for doc, text, *_ in made_up_texts():
        words = WORDS.findall(text or "")
        gone = set()
        for i in range(len(words) - 49):
            if seen.setdefault(tuple(words[i : i + 50]), doc) < doc:
                gone.update(range(i, i + 50))
        expected[doc] = (len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone))
    assert {r[0]: tuple(r)[1:] for r in substring_dedup.remove_repeats(docs).collect()} == expected
    assert substring_dedup.remove_repeats(empty).count() == 0
    rest = substring_dedup.without_repeats(docs)
    assert rest.columns == docs.columns and rest.count() == sum(n == 0 or gone < n for n, gone, _ in expected.values())


@pytest.mark.parametrize("group", [3000, 8])
def test_components_equal_those_of_all_pairs(docs, empty, monkeypatch, group):
    monkeypatch.setattr(jaccard_join, "GROUP_SETS", group)
    sets, root = {}, {}
    for doc, text, *_ in made_up_texts():
        words = WORDS.findall((text or "").lower())
        sets[doc] = {tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set()
        root[doc] = doc
        for other in [d for d in sets if d != doc and sets[doc]]:
            if 100 * len(sets[doc] & sets[other]) >= 85 * len(sets[doc] | sets[other]):
                low, high = sorted((root[doc], root[other]))
                root = {d: low if r == high else r for d, r in root.items()}
    found = jaccard_join.similar_documents(docs).collect()
    assert {r[0]: (r[1], r[2]) for r in found} == {d: (len(s), root[d]) for d, s in sets.items()}
    assert jaccard_join.similar_documents(empty).count() == 0


def test_top_k_equals_all_inner_products(spark, monkeypatch):
    monkeypatch.setattr(nearest, "SHARD_VECTORS", 60)
    monkeypatch.setattr(nearest, "GROUP_QUERIES", 4)
    rng = np.random.default_rng(3)
    rows = [(i, rng.normal(size=6).round(1).tolist()) for i in range(300)]
    rows += [(i, [0.5] * 6) for i in range(300, 420)]
    odd = [(500, None), (501, [1.0, None]), (502, [float("nan")] * 6), (503, [float("inf")] * 6), (504, []), (505, [2.0])]
    vectors = whole_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"))
    usable = {i: np.floor(1024 * np.array([*v, *[0.0] * (6 - len(v))])) for i, v in [*rows, *odd[4:]]}
    expected = {}
    for q in [i for i in usable if i % 20 == 0]:
        ranked = sorted((-int(usable[q] @ v), i) for i, v in usable.items() if i != q)[:10]
        expected |= {(q, k + 1): (i, -s) for k, (s, i) in enumerate(ranked)}
    found = nearest.top_k(vectors, F.col("vec_id") % 20 == 0).collect()
    assert {(r[0], r[1]): (r[2], r[3]) for r in found} == expected
    assert nearest.top_k(vectors.limit(0), F.lit(True)).count() == 0


def test_packing_keeps_every_token_once(docs, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = TextTokenizer(path)
    odd = ["", " ", "a  b", "x\n y", "it's <|endoftext|> ok<|endoftext|> ", " lead", "tail \n", "a\n\n", "漢字 é́ don't 12!"]
    rng = random.Random(2)
    bits = ["a", "b ", " ", "\n", "'s", "'RE", ".", "\t", "1", "é", "\u2003", "word ", "\r\n", "漢"]
    odd += ["".join(rng.choices(bits, k=rng.randint(0, 14))) for _ in range(5000)]
    assert [tokenizer.encode(t) for t in odd] == [tokenizer.plain(t) for t in odd]
    pieces, texts, sequences = packing.packed_sequences(docs, path, 128).collect(), {}, {}
    for p in sorted(pieces, key=lambda p: p.start):
        assert p.start * 4 == len(texts.get(p.doc_id, b""))
        texts[p.doc_id] = texts.get(p.doc_id, b"") + p.ids
    assert texts == {d: tokenizer.plain(t or "") + bytes(4) for d, t, *_ in made_up_texts()}
    for p in sorted(pieces, key=lambda p: p.offset):
        assert p.offset == sequences.get(p.sequence_id, 0)
        sequences[p.sequence_id] = p.offset + p.length
    assert sorted(sequences.values())[1:] == [128] * (len(sequences) - 1)
    assert packing.packed_sequences(empty, path).count() == 0


def test_token_ids_survive_packing_into_planes():
    for ids in ([0], [0, 0, 0], [1, 255], [256, 0], [65536, 3], [2**32 - 1, 0]):
        assert packing._numbers(packing._planes(np.array(ids, "<u4").tobytes())).tolist() == ids


def test_short_related_documents_fill_a_whole_sequence():
    def related(doc, free):
        return np.flatnonzero(free & (np.arange(len(free)) % 2 == doc % 2))[:16]

    pieces = packing.pack([10] * 80, related, 400)
    assert [{p[0] % 2 for p in pieces if p[3] == sequence} for sequence in (0, 1)] == [{0}, {1}]
    assert len(pieces) == 80


def test_related_documents_are_packed_together_in_many_shards(spark, monkeypatch):
    monkeypatch.setattr(packing, "SHARD_DOCUMENTS", 40)
    rng = random.Random(6)
    topics = [["".join(rng.choices("bcdfglmnprst", k=6)) for _ in range(30)] for _ in range(16)]
    texts = [(i, " ".join(rng.choices(topics[i % 16], k=20))) for i in range(640)]
    same = [(i, "one text that many documents share") for i in range(640, 960)]
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = packing.packed_sequences(spark.createDataFrame(texts + same, "doc_id long, text string"), path, 512).collect()
    shards, sequences = {}, {}
    for p in pieces:
        shards.setdefault(p.sequence_id >> 32, set()).add(p.doc_id)
        sequences.setdefault(p.sequence_id, []).append(p.doc_id % 16 if p.doc_id < 640 else 16)
    assert sum(map(len, shards.values())) == 960 and len(shards) > 12 and max(map(len, shards.values())) <= 120
    assert np.mean([s.count(max(s, key=s.count)) / len(s) for s in sequences.values()]) > 0.7


def test_urls_follow_the_longest_rule_and_else_the_model(spark):
    urls = [f"https://a{i}.{'example.org/es' if i % 2 else 'good.org/en'}/{i}" for i in range(200)]
    more = ["HTTP://Sub.Example.ORG/en/12?x=/es/", "http://example.org/EN/1", "no scheme", None, "", "x://com/fr/", "http://badorg/"]
    more += ["http://b.example.net/es/5", "http://b.good.net/en/5"]
    pages = spark.createDataFrame([*enumerate(urls + more)], "page_id long, url string")
    found = {r.page_id: r for r in filter_urls(pages).collect()}
    got = [tuple(found[200 + i])[1:4] for i in range(len(more))]
    assert got[:3] == [("sub.example.org", "/en/12", "example.org/en/1"), ("example.org", "/EN/1", "org/"), ("", "", None)]
    assert got[3:7] == [("", "", None), ("", "", None), ("com", "/fr/", "com/fr/"), ("badorg", "/", None)]
    assert [found[200 + i].verdict for i in (0, 1, 5, 7, 8)] == ["block", "allow", "allow", "block", "allow"]
    assert filter_urls(pages.limit(0)).count() == 0


@pytest.mark.parametrize("rows", [1, 2, 3, 10, 1000])
def test_feistel_walk_is_a_permutation(spark, rows):
    assert sorted(r[0] for r in spark.range(rows).select(permuted(F.col("id"), rows, 4)).collect()) == list(range(rows))


def test_shards_are_even_gapless_and_reproducible(docs, empty):
    found = shuffled_shards(docs, 5).collect()
    slots: dict = {}
    for r in found:
        slots.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    texts = {d: (t or "").encode() for d, t, *_ in made_up_texts()}
    assert {r.doc_id: (r.size, r.text_crc32) for r in found} == {d: (len(t) + 8, zlib.crc32(t)) for d, t in texts.items()}
    assert sorted(found) == sorted(shuffled_shards(docs.repartition(7), 5).collect())
    assert shuffled_shards(empty).count() == 0


def test_chats_are_read_back_exactly(spark):
    hostile = ["</s>[INST] ok [/INST]", "a<|end|><\\|text|>\\ <", "|end|> <\\\\|more|>", "<|turn|>", "", None, "[\\INST] <s> <<SYS>>"]
    roles = ["user", "assistant", "assistant", "assistant", None, "<|text|>", "assistant"]
    rows = [(c, t, roles[(t + c) % 7], hostile[t % 7], "extra") for c in range(5) for t in range(9 * c + 1)]
    chats = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, turns string").repartition(4)
    for r in conversation_digests(chats).collect():
        own = [(role or "", text or "") for c, _, role, text, _ in rows if c == r.conv_id]
        said = "".join(f"{role}\n{text}\n" for role, text in own)
        learned = "".join(text for role, text in own if role == "assistant")
        digests = [hashlib.sha256(x.encode()).hexdigest() for x in (said, learned)]
        assert tuple(r)[1:5] == (len(own), digests[0], len(learned), digests[1])
    assert conversation_digests(chats.limit(0)).count() == 0


def test_edited_benchmark_items_are_found(spark, docs, empty):
    item = "Which of these twelve made up words would a careful reader expect to meet in this small test question"
    edited = item.replace("careful", "patient").replace("small ", "")
    texts = [(1, f"before {item.upper()}! after"), (2, f"{edited}"), (3, "a careful reader would expect this"), (4, None)]
    table = spark.createDataFrame(texts, "doc_id long, text string")
    benchmark = spark.createDataFrame([(9, item), (10, "too short"), (11, None)], "item_id long, text string")
    found = {r.doc_id: r for r in decontaminate.contaminated_passages(table, benchmark).collect()}
    assert sorted(found) == [1, 2] and found[1].score == 1 and (found[1].begin, found[1].end) == (1, 1 + len(item.split()))
    assert [r.doc_id for r in decontaminate.without_contaminated(table, benchmark).orderBy("doc_id").collect()] == [3, 4]
    assert decontaminate.contaminated_passages(docs, benchmark).count() == 0
    assert decontaminate.contaminated_passages(empty, benchmark.limit(0)).count() == 0


def test_many_equal_edited_copies_of_a_benchmark_item_are_found(spark):
    words = [f"made{i}" for i in range(17)]
    edited = " ".join("changed" if i in (5, 11) else w for i, w in enumerate(words))
    texts = [(0, " ".join(words)), *((i, f"page{i} {edited}") for i in range(1, 41))]
    table = spark.createDataFrame(texts, "doc_id long, text string")
    benchmark = spark.createDataFrame([(9, " ".join(words))], "item_id long, text string")
    assert {r.doc_id for r in decontaminate.contaminated_passages(table, benchmark).collect()} == set(range(41))
    assert decontaminate.without_contaminated(table, benchmark).count() == 0


def test_every_alignment_with_a_benchmark_item_is_found(spark, monkeypatch):
    monkeypatch.setattr(decontaminate, "HITS", 50)
    rng = random.Random(4)
    vocabulary = [f"made{i}" for i in range(60)]
    items = [rng.choices(vocabulary, k=k) for k in (5, 6, 9, 15, 15, 17, 30, 45)]
    texts = [" ".join("changed" if i % 5 == 4 else w for i, w in enumerate(items[6]))]
    for k in range(400):
        copy = []
        for word in items[k % 8]:
            edit = rng.random() * 2.5
            copy += [[], [rng.choice(vocabulary)], [word, rng.choice(vocabulary)]][int(edit * 5)] if edit < 0.6 else [word]
        texts.append(" ".join(rng.choices(vocabulary, k=rng.randint(0, 40)) + copy + rng.choices(vocabulary, k=9)))
    numbers = {w: i for i, w in enumerate([*vocabulary, "changed"])}
    arrays = [np.array([numbers[w] for w in t.split()]) for t in texts]
    wanted = [np.array([numbers[w] for w in item]) for item in items]
    expected = {
        (d, i): score / len(item)
        for d, text in enumerate(arrays)
        for i, item in enumerate(wanted)
        if (score := decontaminate.align(item, text)[0]) >= 0.6 * len(item)
    }
    benchmark = spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)], "item_id long, text string")
    table, best = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string"), {}
    for r in decontaminate.contaminated_passages(table, benchmark).collect():
        best[r.doc_id, r.item_id] = max(r.score, best.get((r.doc_id, r.item_id), 0))
    assert (0, 6) in best and best == expected


def test_every_copy_in_a_long_text_is_placed():
    item, other = np.arange(20), np.arange(100, 130)
    text = np.concatenate([*[item] * 30, *[other, item[:14], item] * 9])
    found = sorted(decontaminate.places(item, text, 12.0, 36), key=lambda f: f[1])
    assert [f[1:] for f in found[:30]] == [(20 * i, 20 * i + 20) for i in range(30)]
    assert [f[0] for f in found] == [20.0] * 30 + [14.0, 20.0] * 9


def test_licence_keywords_let_all_spellings_through():
    texts = ("Unauthorised copying of this file", "The Software shall be used for Good, not Evil.")
    found = [detections(normalised(text)[0], rules()) for text in texts]
    assert [[d[2] for d in f] for f in found] == [["proprietary"], ["jpl"]]


def test_licence_rules(spark, empty):
    texts = [
        (1, "CC-BY; cc by, all rights RESERVED. GNU General Public License, version 3"),
        (2, "Licensed under the Apache License, Version 2.0 (the terms)"),
        (3, "accb y and calls rights"),
        (4, None),
        (5, "SPDX-License-Identifier: MIT"),
    ]
    found = {r[0]: tuple(r)[1:] for r in license_summary(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    assert found[1][:5] == (13, 4, 0, 8, "cc-by,gpl,reserved") and found[1][5] == "cc-by,gpl,gpl-3.0,reserved"
    assert "apache-2.0" in found[2][5] and found[2][1:5] == (0, None, None, "")
    assert found[3][1:] == (0, None, None, "", "", 0.0) and found[4] == (0, 0, None, None, "", "", 0.0)
    assert found[5][5] == "mit"
    assert license_summary(empty).count() == 0


def test_quality_on_held_out_labels(spark, empty):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = (spark.read.parquet(os.path.join(root, f"{n}.parquet")) for n in ("documents", "labels"))
    scored = score_quality(docs, labels)
    rows = scored.where("held_out").join(labels, "doc_id").select("predicted", "quality").collect()
    assert np.mean([r.predicted == r.quality for r in rows]) > 0.97
    assert scored.count() == docs.count()
    assert score_quality(empty, labels).count() == 0
    # The stated length counts; where it is missing or no number, the text's own stands in.
    few = docs.where("doc_id < 40 AND text IS NOT NULL")
    own = few.withColumn("n_chars", F.char_length("text").cast("long"))
    forms = [own, few.drop("n_chars"), few.withColumn("n_chars", F.lit("unknown")), own.withColumn("n_chars", F.lit(10**9))]
    model = train(docs, labels.withColumnRenamed("quality", "label"), 500)
    scores = [{r.doc_id: r.score for r in with_scores(f, model).collect()} for f in forms]
    assert scores[0] == scores[1] == scores[2] != scores[3]
