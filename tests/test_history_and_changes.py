"""Address history and build comparison against brute force. All rows are made up."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest

from mercato.operators.build_diff import changed_keys
from mercato.plans.address_history import merge_notices, read_address_history
from mercato.schemas import raw_schema


@pytest.mark.parametrize("seed", [1, 2])
def test_history_is_the_same_for_any_order_of_notices(spark, tmp_path, seed):
    rng = random.Random(seed)
    start, rows = dt.datetime(2022, 1, 1), []
    for seller in range(12):
        for day in rng.sample(range(300), rng.randint(1, 8)):
            rows.append((f"s{seller}", start + dt.timedelta(days=day), rng.choice(["1", "2", None]), rng.choice(["Bonn", "bonn"]), rng.choice("XY")))
    expected = set()
    for seller in {r[0] for r in rows}:
        own = sorted(r for r in rows if r[0] == seller)
        opening = [r for i, r in enumerate(own) if i == 0 or (r[2], r[4]) != (own[i - 1][2], own[i - 1][4])]
        for r, after in zip(opening, [*opening[1:], None], strict=True):
            expected.add((seller, r[1], after and after[1], *r[2:]))
    rows += rows[:9]
    rng.shuffle(rows)
    for batch, repeats in ((0, 1), (1, 2), (2, 1)):
        for _ in range(repeats):
            merge_notices(spark, str(tmp_path), spark.createDataFrame(rows[batch::3], raw_schema("merchant_addresses")), batch)
    found = [tuple(r) for r in read_address_history(spark, str(tmp_path)).collect()]
    assert set(found) == expected and len(found) == len(expected)


def test_changed_keys_equal_those_of_a_row_by_row_comparison(spark):
    rng = random.Random(3)

    def rows(n):
        return [(rng.choice([None, *range(40)]), rng.choice([None, "a"]), rng.choice([None, "a"]), rng.choice([None, 0.5, 2.0])) for _ in range(n)]

    old, schema = rows(90), "key int, left string, right string, mean double"
    new = [(k, a, b, m and m * (1 + 1e-12)) for k, a, b, m in old[:70]] + rows(15) + [(99, "a", None, 1.0)]
    counts = [{k: Counter((a, b, m and round(m, 6)) for key, a, b, m in side if key == k) for k in {r[0] for r in old + new}} for side in (old, new)]
    expected = {
        (None if k is None else str(k), "added" if not before else "changed" if counts[1][k] else "removed", before.total(), counts[1][k].total())
        for k, before in counts[0].items()
        if before != counts[1][k]
    }
    frames = [spark.createDataFrame(side, schema) for side in (old, new)]
    found = {tuple(r)[1:] for r in changed_keys(*frames, "t").collect()}
    assert found == expected and len({r[1] for r in found}) == 3
    assert changed_keys(frames[1], frames[1].repartition(5), "t").count() == 0
    turned = {"added": "removed", "removed": "added", "changed": "changed"}
    assert {tuple(r)[1:] for r in changed_keys(*frames[::-1], "t").collect()} == {(k, turned[c], b, a) for k, c, a, b in expected}
