"""Sketch-based queries against exact brute-force counts, within their error budgets."""

from __future__ import annotations

import math

import duckdb
import pytest

from chainlens import jobs

SCALES = ["sf0.01", "odd"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ("provider_daily", "providers", "won_blocks"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("scale", SCALES)
def test_distinct_winners_within_five_percent(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    exact = dict(duck(folder).sql("""
        SELECT CAST(timezone('UTC', block_time) AS DATE), COUNT(DISTINCT storage_provider_id)
        FROM won_blocks GROUP BY 1""").fetchall())
    got = {r.date: r.est_providers for r in jobs.approx_distinct_winners_daily(spark, folder).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


@pytest.mark.parametrize("scale", SCALES)
def test_distinct_positive_owners_within_five_percent(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    exact = dict(duck(folder).sql("""
        SELECT strftime(month, '%Y-%m'), COUNT(*) FROM (
          SELECT date_trunc('month', d.date) AS month, s.owner_id, SUM(d.block_rewards_fil) AS r
          FROM provider_daily d JOIN providers s USING (storage_provider_id) GROUP BY 1, 2)
        WHERE r > 0 GROUP BY 1""").fetchall())
    got = {r.month: r.est_owners for r in jobs.approx_distinct_owners_monthly(spark, folder).collect()}
    for m, n in exact.items():
        assert abs(got[m] - n) <= 0.05 * n
    assert all(v == 0 for m, v in got.items() if m not in exact)


@pytest.mark.parametrize("scale", SCALES)
def test_reward_quantiles_by_rank(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    values = {}
    rows = duck(folder).sql("""
        WITH valid AS (
          SELECT * FROM provider_daily
          WHERE date IS NOT NULL AND trim(storage_provider_id) <> ''
            AND block_rewards_fil IS NOT NULL AND isfinite(block_rewards_fil)
            AND block_rewards_fil >= 0),
        cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY date, storage_provider_id
                  ORDER BY loaded_at DESC, block_rewards_fil DESC) AS rn FROM valid) WHERE rn = 1)
        SELECT strftime(date_trunc('month', date), '%Y-%m'), SUM(block_rewards_fil)
        FROM cur GROUP BY storage_provider_id, 1""").fetchall()
    for m, v in rows:
        if v is not None:
            values.setdefault(m, []).append(v)
    got = {r.month: r for r in jobs.approx_reward_quantiles_monthly(spark, folder).collect()}
    assert set(got) == set(values)
    for m, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[m].n == n
        for q, est in ((0.5, got[m].p50), (0.9, got[m].p90), (0.99, got[m].p99)):
            lo, hi = math.floor(q * n - 0.01 * n), math.ceil(q * n + 0.01 * n)
            # the two engines sum a provider's month in different orders
            ranks = [i + 1 for i, v in enumerate(vs) if abs(v - est) <= 1e-9 * max(1.0, abs(v))]
            assert ranks and any(max(lo, 1) <= r <= max(hi, 1) for r in ranks), (m, q)


@pytest.mark.parametrize("scale", SCALES)
def test_heavy_hitters(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    exact = dict(duck(folder).sql("""
        WITH b AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY block_cid
                   ORDER BY received_at) AS rn FROM won_blocks) WHERE rn = 1),
        p AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY storage_provider_id
                   ORDER BY updated_at DESC NULLS LAST, owner_id IS NULL, owner_id) AS rn
                   FROM providers) WHERE rn = 1),
        w AS (SELECT p.owner_id, SUM(b.win_count) AS wins FROM b JOIN p USING (storage_provider_id)
              GROUP BY 1)
        SELECT owner_id, 100.0 * wins / SUM(wins) OVER () FROM w""").fetchall())
    got = {r.owner_id: r.est_share for r in jobs.approx_heavy_hitter_owners(spark, folder).collect()}
    assert {o for o, s in exact.items() if s >= 1} <= set(got)
    assert all(exact[o] >= 0.9 and abs(got[o] - exact[o]) <= 0.1 for o in got)
