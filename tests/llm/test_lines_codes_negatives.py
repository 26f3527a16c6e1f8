"""Frequent lines, vector codes and hard negatives against brute force.

All texts and vectors are made up for the tests.
"""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from mercato.llm import hard_negatives, line_dedup, vector_codes
from mercato.llm.vectors import whole_vectors

VECTORS = "vec_id long, embedding array<double>, label int, vector string"
ODD_VECTORS = [None, [1.0, None], [float("nan")] * 7, [float("-inf")] * 7]


def made_up_lines() -> list[tuple]:
    rng = random.Random(8)
    menu = ["Home | About", "  ALL RIGHTS reserved\t", "É dit", "x", "\x0b Share\r", "two  spaces"]
    texts = [None, "", "\n", "\n\n \n", "home | about", " \x85Home | About\x85", "x\n" * 3000]
    for i in range(120):
        lines = [f"own line {i} {j}" for j in range(rng.randint(0, 5))] + rng.choices(menu, k=rng.randint(0, 4))
        lines += ["rare"] * (i < 4) * 5 + [""] * rng.randint(0, 2)
        rng.shuffle(lines)
        texts.append("\n".join(line.upper() if rng.random() < 0.2 and line.isascii() else line for line in lines))
    rows = [(i, t) for i, t in enumerate(texts)]
    return [*rows, *rows[30:33], (None, texts[40]), (None, texts[40]), (None, None)]


def without_common_lines(texts: list, least: int, shortest: int) -> list[tuple]:
    def key(line: str) -> str:
        return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))

    split = [(t or "").split("\n") for t in texts]
    counts = Counter(k for lines in split for k in {key(line) for line in lines})
    out = []
    for lines in split:
        kept = [line for line in lines if counts[key(line)] < least or len(key(line)) < shortest]
        out.append((len(lines), len(lines) - len(kept), "\n".join(kept)))
    return out


@pytest.mark.parametrize(("broadcast", "least", "shortest"), [(10_000, 10, 1), (1, 5, 2)])
def test_frequent_lines_are_dropped_as_by_brute_force(spark, monkeypatch, broadcast, least, shortest):
    monkeypatch.setattr(line_dedup, "BROADCAST_KEYS", broadcast)
    rows = made_up_lines()
    docs = spark.createDataFrame([(*r, "clash", 1, 2) for r in rows], "doc_id long, text string, line string, row int, hi int")
    expected = [(r[0], *e) for r, e in zip(rows, without_common_lines([r[1] for r in rows], least, shortest), strict=True)]
    found = line_dedup.drop_frequent_lines(docs.repartition(5), least, shortest)
    assert Counter(tuple(r) for r in found.collect()) == Counter(expected)
    assert sum(e[2] for e in expected) > 100
    assert line_dedup.drop_frequent_lines(docs.limit(0)).count() == 0


def lloyd(vectors: np.ndarray, parts: int, entries: int, rounds: int) -> tuple:
    """Codes, errors and codebooks by comparing every part with every entry."""
    codes, errors, books = [], 0, []
    for points in np.split(vectors, parts, axis=1):
        book = points[:entries].copy()
        for step in range(rounds + 1):
            squares = ((points[:, None] - book[None]) ** 2).sum(axis=2)
            nearest = squares.argmin(axis=1)
            if step < rounds:
                for entry in np.unique(nearest):
                    book[entry] = points[nearest == entry].sum(axis=0) // (nearest == entry).sum()
        codes.append(nearest)
        errors = errors + squares.min(axis=1)
        books.append(book)
    return np.stack(codes, axis=1).tolist(), errors.tolist(), books


def made_up_vectors(n: int, width: int) -> list[tuple]:
    """Clusters, many equal vectors, short ones and unusable ones."""
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(12, width))
    rows = [(i, (centres[i % 12] + rng.normal(size=width) * 0.3).round(2).tolist(), i % 12 % 5) for i in range(n)]
    rows += [(n + i, [0.5] * width, i % 3 if i % 4 else None) for i in range(n // 3)]
    rows += [(3 * n, [], 1), (3 * n + 1, [2.0], 2), (3 * n + 2, [0.0] * width, None)]
    return [*rows, *((4 * n + i, v, 1) for i, v in enumerate(ODD_VECTORS))]


@pytest.mark.parametrize(("n", "width", "parts"), [(600, 12, 4), (9, 7, 2)])
def test_codes_equal_those_of_plain_lloyd_rounds(spark, monkeypatch, n, width, parts):
    monkeypatch.setattr(vector_codes, "CHUNK_VECTORS", 250)
    monkeypatch.setattr(vector_codes, "LEAF_POINTS", 4)
    rows = made_up_vectors(n, width)
    usable = [(i, [*v, *[0.0] * (-(-width // parts) * parts - len(v))], label) for i, v, label in rows if v not in ODD_VECTORS]
    whole = np.floor(np.array([v for _, v, _ in usable]) * 64).astype(np.int64)
    codes, errors, books = lloyd(whole, parts, 16, 6)
    table = spark.createDataFrame([(*r, "clash") for r in rows], VECTORS).repartition(3)
    found, codebooks = vector_codes.compress(whole_vectors(table, 64, keep=("label",)), parts)
    assert [b.tolist() for b in codebooks] == [b.tolist() for b in books]
    expected = [(u[0], u[2], c, e) for u, c, e in zip(usable, codes, errors, strict=True)]
    assert sorted(tuple(r) for r in found.collect()) == sorted(expected, key=lambda e: e[0])
    empty, none = vector_codes.compress(whole_vectors(table.limit(0), keep=("label",)))
    assert empty.count() == 0 and sum(len(b) for b in none) == 0


def test_trees_give_whole_balls_to_an_entry():
    rng = np.random.default_rng(2)
    points = (rng.normal(size=(20, 1, 6)) * 1000 + rng.normal(size=(20, 100, 6))).reshape(-1, 6).astype(np.int64)
    tree = vector_codes.CoverTree.build(points)
    whole, single = tree.assign(points[tree.order], points[::100])
    assert len(single) < 100 and (whole[:, 1] - whole[:, 0]).max() >= 50
    assert sorted(tree.order.tolist()) == list(range(2000))


@pytest.mark.parametrize(("shard", "group"), [(8192, 4096), (70, 9)])
def test_hard_negatives_equal_those_of_all_pairs(spark, monkeypatch, shard, group):
    monkeypatch.setattr(hard_negatives, "SHARD_VECTORS", shard)
    monkeypatch.setattr(hard_negatives, "GROUP_ANCHORS", group)
    rows = made_up_vectors(300, 19)
    usable = {i: (np.floor(np.array([*v, *[0.0] * (19 - len(v))]) * 32), label) for i, v, label in rows if v not in ODD_VECTORS and label is not None}
    expected = set()
    for a in [i for i in usable if i % 10 == 0]:
        vector, label = usable[a]
        ranked = sorted((-int(vector @ v), i, own) for i, (v, own) in usable.items() if i != a)
        for p, positive, _ in [r for r in ranked if r[2] == label][:5]:
            fits = [r for r in ranked if r[2] != label and 50 * -p <= 100 * -r[0] <= 95 * -p][:3]
            expected |= {(a, positive, rank + 1, i, -p, -s) for rank, (s, i, _) in enumerate(fits)}
    table = spark.createDataFrame([(*r, "clash") for r in rows], VECTORS).repartition(3)
    vectors = whole_vectors(table, 32, keep=("label",))
    found = hard_negatives.mine_negatives(vectors, F.col("vec_id") % 10 == 0).collect()
    assert {tuple(r) for r in found} == expected and len(found) == len(expected) > 100
    assert hard_negatives.mine_negatives(vectors.limit(0), F.lit(True)).count() == 0


def test_threshold_index_finds_every_pair_that_reaches_it():
    rng = np.random.default_rng(6)
    vectors = np.floor(rng.normal(size=(500, 30)) * np.linspace(1, 20, 30))
    anchors, scores = vectors[::25], vectors[::25] @ vectors.T
    for share in (0.9, 0.5, 0.0, -1.0):
        thresholds = share * scores.max(axis=1)
        longest = np.sqrt((anchors**2).sum(axis=1)).max()
        index = hard_negatives.ThresholdIndex(vectors, thresholds.min(), longest)
        who, which, found = index.join(anchors, thresholds)
        expected = {(a, v, scores[a, v]) for a, v in zip(*np.nonzero(scores >= thresholds[:, None]), strict=True)}
        assert set(zip(who, which, found, strict=True)) == expected
