"""Laws of the concentration measures on generated non-negative inputs: shares are
ordered and bounded, the coefficient lies between 1 and the owner count and never falls
as the threshold rises, and results do not depend on row order or partitioning."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from chainlens.plans import concentration as C
from chainlens.plans import nakamoto as N

ROW = st.tuples(st.integers(0, 40), st.integers(0, 12),
                st.one_of(st.none(), st.floats(0, 1e6, allow_nan=False)))
SCHEMA = "date DATE, owner_id STRING, rewards DOUBLE"
START = dt.date(2024, 1, 1)


def frame(spark, rows):
    data = [(START + dt.timedelta(days=d), None if o == 0 else f"o{o:02d}", w)
            for d, o, w in rows]
    df = spark.createDataFrame(data, SCHEMA)
    return df.groupBy("date", "owner_id").agg({"rewards": "sum"}).withColumnRenamed(
        "sum(rewards)", "rewards")


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=st.lists(ROW, min_size=1, max_size=80))
def test_share_and_coefficient_laws(spark, rows):
    owner_day = frame(spark, rows)
    eps = 1e-9
    for r in C.top_n_share_daily(owner_day).collect():
        vals = [v for v in (r.top1, r.top5, r.top10) if v is not None]
        assert all(a <= b + eps for a, b in zip(vals, vals[1:]))
        assert all(v <= 100 + eps for v in vals)
    monthly = owner_day.select(N.month_start("date").alias("month"), "owner_id", "rewards")
    sweep = N.threshold_sweep(monthly).collect()
    by_month = {}
    for r in sweep:
        by_month.setdefault(r.month, []).append((r.threshold, r.nk, r.owners))
    for entries in by_month.values():
        entries.sort()
        nks = [nk for _, nk, _ in entries]
        for nk, (_, _, owners) in zip(nks, entries):
            assert nk is None or 1 <= nk <= owners
        known = [nk for nk in nks if nk is not None]
        assert known == sorted(known)
        # once a threshold is unreachable, every higher one is too
        assert all(nks[i + 1] is None for i, nk in enumerate(nks[:-1]) if nk is None)


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=st.lists(ROW, min_size=1, max_size=60), parts=st.integers(1, 7))
def test_results_ignore_partitioning(spark, rows, parts):
    owner_day = frame(spark, rows)
    shuffled = owner_day.repartition(parts).sortWithinPartitions("rewards")
    a = sorted(tuple(r) for r in C.top_n_share_daily(owner_day).collect())
    b = sorted(tuple(r) for r in C.top_n_share_daily(shuffled).collect())
    assert len(a) == len(b)
    for x, y in zip(a, b):
        assert x[0] == y[0] and x[4] == y[4]
        for u, v in zip(x[1:4], y[1:4]):
            assert (u is None and v is None) or abs(u - v) <= 1e-9 * max(1.0, abs(u))
