"""Queries about how figures and ownership changed over time, on small hand-worked tables and
against plain recomputation on the test data. All small tables are made up for the tests."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from chainlens import jobs
from chainlens.plans import concentration, nightly, ownership_history, publication, security
from chainlens.sources.tables import Tables
from tests.compare import same_rows

D, T = dt.date, dt.datetime


def test_rewards_follow_the_owner_of_the_day(spark):
    providers = spark.createDataFrame(
        [("p", "B", T(2024, 1, 10, 9)), ("p", "C", T(2024, 1, 10, 20)), ("p", "A", T(2024, 1, 5)),
         ("p", None, T(2024, 1, 5)), ("q", None, None), ("q", "A", T(2024, 2, 1))],
        "storage_provider_id STRING, owner_id STRING, updated_at TIMESTAMP")
    periods = ownership_history.ownership_periods(providers).where("storage_provider_id = 'p'").orderBy("ends")
    assert [(r.owner_id, r.starts, r.ends) for r in periods.collect()] == [
        ("C", D(2024, 1, 10), None), ("A", None, D(2024, 1, 10)), ("B", D(2024, 1, 10), D(2024, 1, 10))]
    reports = spark.createDataFrame(
        [(D(2023, 12, 31), "p", 1.0), (D(2024, 1, 9), "p", 2.0), (D(2024, 1, 10), "p", 4.0), (D(2024, 1, 31), "q", 8.0),
         (D(2024, 2, 1), "q", 16.0), (D(2024, 2, 1), "other", 99.0)],
        "date DATE, storage_provider_id STRING, block_rewards_fil DOUBLE")
    found = {tuple(r) for r in ownership_history.owner_rewards_at_time_monthly(reports, providers).collect()}
    assert found == {("2023-12", "A", 1.0, 0.0), ("2023-12", "C", 0.0, 1.0), ("2024-01", "A", 2.0, 8.0),
                     ("2024-01", "C", 4.0, 6.0), ("2024-01", None, 8.0, 0.0), ("2024-02", "A", 16.0, 16.0)}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_first_figures_equal_a_report_on_the_rows_of_that_morning(spark, data_dir, scale):
    tables = Tables(spark, f"{data_dir}/{scale}")
    daily = tables.provider_daily("date", "storage_provider_id", "block_rewards_fil", "loaded_at")
    joined = concentration.owner_provider_join(
        daily, tables.providers("storage_provider_id", "owner_id"), extra=["loaded_at"]).cache()
    rows = {r.date: r for r in publication.first_vs_final(joined).collect()}
    weekly = concentration.smoothed(concentration.top_n_share_daily(concentration.owner_day_rewards(joined)))
    assert rows.keys() == {r.date for r in weekly.collect()}
    changed = [d for d, r in rows.items() if r.first_top1 != pytest.approx(r.final_top1)]
    for date in [*sorted(rows)[:2], *changed[::60], max(rows)]:
        row = rows[date]
        first = joined.where(F.col("date") == date).agg(F.min("loaded_at")).first()[0]
        morning = T(first.year, first.month, first.day, 6)
        assert row.first_run == morning + dt.timedelta(first > morning)
        for kind, seen in (("first", joined.where(F.col("loaded_at") <= row.first_run)), ("final", joined)):
            tops = concentration.top_n_share_daily(concentration.owner_day_rewards(seen.where(F.col("date") <= date)))
            last = tops.orderBy(F.desc("date")).limit(30)
            expected = last.agg(F.avg("top1"), F.avg("top5"), F.avg("top10"), F.max_by("owners", "date")).first()
            assert [row[f"{kind}_{m}"] for m in ("top1", "top5", "top10", "owners")] == pytest.approx(list(expected))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_rebuilt_cost_equals_plain_medians(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    reports = jobs.provider_daily_load(spark, folder).toPandas()
    fine = reports[np.isfinite(reports.initial_pledge_fil) & np.isfinite(reports.quality_adj_power_pib)
                   & (reports.quality_adj_power_pib > 0)]
    daily = (fine.initial_pledge_fil / (fine.quality_adj_power_pib * 32768)).groupby(fine.date).median()
    power = jobs.network_daily_load(spark, folder).toPandas().set_index("date").quality_adj_power_eib
    expected = []
    for row in security.cost_sheet_clean(jobs.cost_sheet_scan(spark, folder), weekday=None).collect():
        if row.date in power.index:
            seen = daily[daily.index <= row.date]
            median = float(seen.median()) if len(seen) else None
            sectors = None if np.isnan(power[row.date]) else power[row.date] * 2 ** 25 * (33 / 67)
            cost = None if None in (sectors, median) else sectors * median / 1e6
            expected.append((row.date, row.cost_m, sectors, median, cost, row.cost_m / cost if cost else None))
    found = [tuple(r) for r in jobs.cost_sheet_vs_expanding_median(spark, folder).collect()]
    assert len(found) > 500
    ok, why = same_rows(found, expected)
    assert ok, why


def test_nightly_load_goes_on_after_a_stop(spark, data_dir, scratch, monkeypatch):
    folder = f"{data_dir}/odd"
    tables = Tables(spark, folder)
    write, calls = nightly.write_table, 0

    class Stop(Exception):
        pass

    def stopping(*args, **options):
        nonlocal calls
        calls += 1
        if calls in (2, 5, 9, 13):
            raise Stop
        write(*args, **options)

    monkeypatch.setattr(nightly, "write_table", stopping)
    for _ in range(4):
        with pytest.raises(Stop):
            nightly.refresh(tables, scratch, "2026-07-01")
    result = sorted(tuple(r) for r in nightly.refresh(tables, scratch, "2026-07-01").collect())
    again = sorted(tuple(r) for r in nightly.refresh(tables, scratch, "2026-07-01").collect())
    assert result == again and len(result) == 5
    for name, job in (("provider_daily", jobs.provider_daily_load), ("providers", jobs.providers_load),
                      ("network_daily", jobs.network_daily_load), ("cost_sheet", jobs.cost_sheet_clean),
                      ("won_blocks", jobs.won_blocks_load), ("provider_daily_rejects", jobs.provider_daily_quarantine),
                      ("cost_sheet_rejects", jobs.cost_sheet_rejects)):
        ok, why = same_rows([tuple(r) for r in nightly.curated(spark, scratch, name).collect()],
                            [tuple(r) for r in job(spark, folder).collect()])
        assert ok, (name, why)
    for name, read, rejected, superseded, written, _ in result:
        assert read == tables.read(name).count() == rejected + superseded + written and superseded >= 0


def test_nightly_load_of_empty_tables(spark, data_dir, scratch):
    for name in nightly.loads():
        Tables(spark, f"{data_dir}/odd").read(name).limit(0).write.parquet(f"{scratch}/in/{name}.parquet")
    result = nightly.refresh(Tables(spark, f"{scratch}/in"), f"{scratch}/out", "first")
    assert {tuple(r)[1:] for r in result.collect()} == {(0, 0, 0, 0, None)}


def test_coverage_equals_the_series(spark, data_dir):
    folder = f"{data_dir}/odd"
    found = {r.series: tuple(r)[1:] for r in jobs.series_coverage(spark, folder).collect()}
    weeks = sorted(str(r.date) for r in jobs.reward_concentration(spark, folder).collect())
    months = sorted(r.month for r in jobs.nakamoto_monthly(spark, folder).collect())
    dates = sorted(str(r.date) for r in jobs.security_series(spark, folder).collect())
    assert found == {name: (labels[0], labels[-1], len(labels)) for name, labels in (
        ("concentration", weeks), ("nakamoto", months), ("security", dates))}


def test_repeated_dates_keep_their_order_in_the_report(spark, data_dir, scratch):
    import json

    from chainlens.plans import report
    costs = ["300,000,000", "100,000,000", "200,000,000"]
    sheet = [("2024-01-11", c, "10", "") for c in costs] + [("2024-01-04", "50,000,000", "10", "")]
    spark.createDataFrame(sheet, "state_time STRING, attack_cost_fil STRING, total_locked_mfil STRING, "
                                 "attack_roi STRING").coalesce(1).write.parquet(f"{scratch}/sheet")
    report.run(spark, Tables(spark, f"{data_dir}/sf0.001", {"cost_sheet": f"{scratch}/sheet"}), f"{scratch}/out")
    export = spark.read.json(f"{scratch}/out/series_export").where("series = 'cost_m'").first()
    assert json.loads(export.values_json)[:4] == [50.0, 300.0, 100.0, 200.0]
