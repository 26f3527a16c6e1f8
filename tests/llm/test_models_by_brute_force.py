"""Scores of the URL model, the quality classifier and the packing index, and the licence
detections that count, worked out plainly.

All texts and URLs are made up for the tests.
"""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest

from mercato.llm import packing, url_filter
from mercato.llm.license_rules import rules
from mercato.llm.licenses import detections, normalised, unsuppressed
from mercato.llm.quality import BUCKETS, STATISTICS, FactorisationMachine


def test_url_scores_equal_those_of_two_plain_character_models(spark, monkeypatch):
    monkeypatch.setattr(url_filter, "BROADCAST_GRAMS", 5)
    rng = random.Random(3)
    urls = [(i, "http://" + "".join(rng.choices("ab/é.", k=rng.randint(0, 9))), i % 3 == 0, i % 3 == 1) for i in range(60)]
    urls += [(60, "", True, False), (61, None, False, True)]
    order, pad = url_filter.ORDER, url_filter.PAD
    grams = {i: [(pad * order + u)[j : j + order + 1] for j in range(len(u))] for i, u, *_ in urls if u}

    def chance(gram: str, counts: Counter) -> float:
        p = 1 / url_filter.ALPHABET
        for k in range(order + 1):
            tail = gram[order - k :]
            seen = sum(n for g, n in counts.items() if g.endswith(tail))
            around = sum(n for g, n in counts.items() if g[:-1].endswith(tail[:-1]))
            p = (seen + url_filter.BACKOFF * p) / (around + url_filter.BACKOFF)
        return p

    sides = [Counter(g for i, _, *own in urls if own[side] for g in grams.get(i, [])) for side in (0, 1)]
    expected = {i: np.mean([math.log(chance(g, sides[0]) / chance(g, sides[1])) for g in own]) for i, own in grams.items()}
    pages = spark.createDataFrame([(i, u, int(a), int(b)) for i, u, a, b in urls], "page_id long, url string, allow int, block int")
    found = url_filter.mean_ratios(url_filter._grams(pages, "page_id"), url_filter.gram_scores(pages)).collect()
    assert {r.page_id: pytest.approx(r["mean"]) for r in found} == expected


def test_neighbours_rank_as_by_the_bm25_formula():
    rng = np.random.default_rng(5)
    docs = [np.append(rng.zipf(1.4, rng.integers(3, 60)) % 90 + 1, 0).astype("<u4") for _ in range(70)]
    held = [Counter(d.tolist()) for d in docs]
    df, mean = Counter(t for h in held for t in h), np.mean([len(d) for d in docs])
    counts = packing.TermCounts()
    counts.add(docs[:30])
    counts.add(docs[30:])
    rows = counts.rows()
    index = packing.BM25(docs, packing.Statistics(*([r[n] for r in rows] for n in ("term", "documents", "tokens"))))

    def weight(term: int, d: int) -> float:
        n, norm = held[d][term], packing.K1 * (1 - packing.B + packing.B * len(docs[d]) / mean)
        return math.log(1 + (len(docs) - df[term] + 0.5) / (df[term] + 0.5)) * n * (packing.K1 + 1) / (n + norm)

    for d in range(0, 70, 7):
        free = np.arange(70) % 5 != d % 5
        shared = sorted((-weight(t, d) for t in held[d] if df[t] > 1))[: packing.QUERY_TERMS]
        query = [t for t in held[d] if df[t] > 1 and -weight(t, d) <= shared[-1]]
        if len(query) > packing.QUERY_TERMS:
            continue  # Terms of equal weight: either may be left out.
        scores = {o: sum(weight(t, o) for t in query if t in held[o]) for o in np.flatnonzero(free)}
        best = sorted((s for s in scores.values() if s > 0), reverse=True)[: packing.NEIGHBOURS]
        found = index.neighbours(d, free)
        assert [scores[o] for o in found] == pytest.approx(best)


def test_margins_equal_the_sum_over_all_pairs():
    rng = np.random.default_rng(9)
    machine = FactorisationMachine(np.zeros(STATISTICS), np.ones(STATISTICS))
    machine.weights, machine.bias = rng.normal(size=machine.weights.shape), 0.3
    bounds = np.array([0, 4, 4, 11])
    index = np.concatenate([rng.choice(BUCKETS, n, replace=False) for n in (4, 0, 7)])
    value, scaled = rng.normal(size=11), rng.normal(size=(3, STATISTICS))
    found, _ = machine.margin(index, value, bounds, scaled)
    for text, margin in enumerate(found):
        own = slice(bounds[text], bounds[text + 1])
        features = [*zip(index[own], value[own], strict=True), *((BUCKETS + i, x) for i, x in enumerate(scaled[text]))]
        expected = machine.bias + sum(machine.weights[i, 0] * x for i, x in features)
        for at, (i, x) in enumerate(features):
            expected += sum(machine.weights[i, 1:] @ machine.weights[j, 1:] * x * y for j, y in features[:at])
        assert margin == pytest.approx(expected)


def test_suppression_equals_comparing_all_detections():
    rng = random.Random(4)
    for _ in range(300):
        hits = []
        for label in rng.choices("abc", k=rng.randint(0, 25)):
            start = rng.randrange(30)
            hits.append((start, start + rng.randint(1, 12), label, rng.choice((10, 20, 30))))
        kept: list[tuple] = []
        for h in sorted(set(hits), key=lambda h: (-h[3], h[0] - h[1], h[0], h[2])):
            if all(h[0] < k[0] or k[1] < h[1] for k in kept):
                kept.append(h)
        assert unsuppressed(hits) == sorted(kept)


# Notices in the words of their licences, each with the label that it must get.
NOTICES = {
    "Apple Public Source License Version 2.0": "apsl-2.0",
    "Community Data License Agreement - Permissive - Version 2.0": "cdla-permissive-2.0",
    "CERN Open Hardware Licence Version 2 - Strongly Reciprocal": "cern-ohl-s-2.0",
    "Copying and distribution of this file, with or without modification, are permitted in any medium without royalty": "fsfap",
    "The OpenLDAP Public License Version 2.8": "openldap-2.8",
    "CreativeML Open RAIL-M": "openrail",
    "Licence Ouverte / Open Licence version 2.0 Etalab": "etalab-2.0",
    "Licence Libre du Québec – Réciprocité": "liliq",
    "GCC Runtime Library Exception, version 3.1": "gcc-exception-3.1",
    "Meta Llama 3 Community License Agreement": "llama-community",
    "Creative Commons Attribution 3.0 IGO": "cc-by-igo-3.0",
    "wxWindows Library Licence, Version 3.1": "wxwindows",
}


@pytest.mark.parametrize("notice", NOTICES)
def test_notices_get_their_most_exact_label(notice):
    assert [d[2] for d in detections(normalised(f"Made up: {notice}.")[0], rules())] == [NOTICES[notice]]
