"""Physical-plan checks: scans read only the used columns, no job runs Python UDFs,
literal date bounds reach the Parquet reader, and the dimension join stays a plain
equi-join the planner may broadcast."""

from __future__ import annotations

import contextlib
import inspect
import io

import pytest

from chainlens import jobs

SKIP = {"health_report_run", "concentration_incremental_refresh", "owner_entity_clusters",
        "nakamoto_by_entity_monthly", "owner_reward_totals_all_time"}
BATCH_JOBS = sorted(n for n, f in inspect.getmembers(jobs, inspect.isfunction)
                    if not n.startswith("_") and f.__module__ == jobs.__name__
                    and not n.startswith("stream_") and n not in SKIP)


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_python_in_plan(spark, data_dir, name):
    text = plan_text(getattr(jobs, name)(spark, f"{data_dir}/sf0.01"))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas",
                   "MapInPandas", "PythonUDF"):
        assert marker not in text, f"{name} runs Python: {marker}"


def test_scan_is_pruned_and_filtered(spark, data_dir):
    df = jobs.attack_cost_approx(spark, f"{data_dir}/sf0.01")
    text = plan_text(df)
    assert "ReadSchema: struct<date:date,locked_fil:double,pledge_collateral_fil:double>" in text
    assert "GreaterThanOrEqual(date,2020-10-01)" in text
    conc = plan_text(jobs.reward_concentration(spark, f"{data_dir}/sf0.01"))
    assert ("ReadSchema: struct<date:date,storage_provider_id:string,block_rewards_fil:double>"
            in conc)
    assert "ReadSchema: struct<storage_provider_id:string,owner_id:string>" in conc


@pytest.mark.parametrize("name", ["blocks_daily_provider_rollup", "late_block_arrivals_daily",
                                  "empty_epochs_daily", "owner_block_rewards_monthly",
                                  "nakamoto_by_wins_monthly", "approx_distinct_winners_daily"])
def test_day_boundaries_ignore_session_time_zone(spark, data_dir, name):
    from tests.compare import same_rows
    root = f"{data_dir}/sf0.01"
    job = getattr(jobs, name)
    utc = [tuple(r) for r in job(spark, root).collect()]
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        other = [tuple(r) for r in job(spark, root).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    ok, why = same_rows(other, utc)
    assert ok, why


@pytest.mark.parametrize("name, shuffles", [
    ("reward_concentration", 3),      # (date, owner), date, the day-grain series
    ("nakamoto_monthly", 2),          # (month, owner), month
    ("owners_30_calendar_days", 4),   # (date, owner), owner, day, the day-grain series
    ("won_blocks_load", 1),           # block id
    ("provider_daily_load", 1),       # (date, provider)
])
def test_shuffle_count(spark, data_dir, name, shuffles):
    text = plan_text(getattr(jobs, name)(spark, f"{data_dir}/sf0.01"))
    exchanges = [line for line in text.splitlines()
                 if line.startswith("Arguments:") and ("hashpartitioning" in line
                                                     or "SinglePartition" in line
                                                     or "rangepartitioning" in line)]
    assert len(exchanges) == shuffles, exchanges
