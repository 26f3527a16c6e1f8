"""Property tests against brute force in plain Python, on small random inputs with
nulls, ties and repeats."""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from mercato.functions.columns import round_ratio_half_away
from mercato.operators import star

SETTINGS = settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

review = st.tuples(
    st.sampled_from(["o1", "o2", "o3"]),
    st.integers(min_value=1, max_value=5),
    st.one_of(st.none(), st.sampled_from([dt.datetime(2022, 1, d) for d in (1, 2, 3)])),
)


def brute_latest(rows):
    best = {}
    for order, score, date in rows:
        key = (date is not None, date or dt.datetime.min, score)
        if order not in best or key > best[order][0]:
            best[order] = (key, (order, score, date))
    return sorted(v[1] for v in best.values())


@SETTINGS
@given(st.lists(review, min_size=0, max_size=12))
def test_latest_review_matches_brute_force(spark, rows):
    df = spark.createDataFrame(
        [(f"r{i}", o, s, d) for i, (o, s, d) in enumerate(rows)],
        "review_id string, order_id string, review_score int, review_creation_date timestamp_ntz",
    )
    got = sorted(tuple(r) for r in star.fact_reviews(df).collect())
    assert got == brute_latest(rows)


@SETTINGS
@given(
    st.lists(
        st.tuples(st.integers(-(10**9), 10**9), st.integers(0, 10**6)),
        min_size=1,
        max_size=20,
    ),
    st.sampled_from([0, 2, 4]),
)
def test_exact_rounding_matches_decimal(spark, pairs, scale):
    df = spark.createDataFrame(pairs, "n long, d long")
    got = [r[0] for r in df.select(round_ratio_half_away("n", "d", scale)).collect()]
    q = Decimal(1).scaleb(-scale)
    want = [None if d == 0 else (Decimal(n) / Decimal(d)).quantize(q, rounding=ROUND_HALF_UP) for n, d in pairs]
    assert got == want
