"""Queries without reference SQL, against brute-force versions built in Python from
their own inputs."""

from __future__ import annotations

import json
import statistics

import pytest

from chainlens import jobs
from chainlens.functions.expressions import attack_factor
from chainlens.plans.security import SECTORS_PER_EIB, daily_pledge_per_sector

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_series_export_round_trip(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    got = {r.series: r for r in jobs.series_export(spark, root).collect()}
    conc = sorted(jobs.reward_concentration(spark, root).collect(), key=lambda r: r.date)
    nk = sorted(jobs.nakamoto_monthly(spark, root).collect(), key=lambda r: r.month)
    sec = jobs.security_series(spark, root).collect()
    sec = [sec[i] for i in sorted(range(len(sec)), key=lambda i: sec[i].date)]
    expected = {}
    for name in ("top1", "top5", "top10", "owners_daily", "owners_30d"):
        expected[name] = ([f"{r.date:%Y-%m-%d}" for r in conc], [r[name] for r in conc])
    for name in ("nk33", "owners"):
        expected[name] = ([r.month for r in nk], [r[name] for r in nk])
    for name in ("cost_m", "tvl_m", "roi"):
        expected[name] = ([f"{r.date:%Y-%m-%d}" for r in sec], [r[name] for r in sec])
    assert set(got) == set(expected)
    for name, (labels, values) in expected.items():
        row = got[name]
        assert json.loads(row.labels_json) == labels
        assert json.loads(row.values_json) == [None if v is None else float(v) for v in values]
        assert row.n_points == len(labels)


def test_expanding_median_cost(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    rows = sorted(jobs.expanding_median_attack_cost(spark, root).collect(), key=lambda r: r.date)
    net = {r.date: r for r in jobs.network_daily_load(spark, root).collect()}
    reports = jobs.provider_daily_load(spark, root)
    daily = {r.date: r.daily_pledge_per_sector for r in daily_pledge_per_sector(reports).collect()}
    all_days = sorted(daily)
    for r in rows:
        assert r.daily_pledge_per_sector == daily[r.date]
        seen = [daily[d] for d in all_days if d <= r.date]
        assert r.median_pledge_per_sector == pytest.approx(statistics.median(seen), rel=1e-12)
        sectors = net[r.date].quality_adj_power_eib * SECTORS_PER_EIB * attack_factor(33)
        assert r.attack_sectors == pytest.approx(sectors, rel=1e-12)
        assert r.cost_m == pytest.approx(sectors * r.median_pledge_per_sector / 1e6, rel=1e-12)
