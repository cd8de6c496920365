"""Writing runs: the daily report and the incremental concentration refresh, including
a stop and restart in the middle."""

from __future__ import annotations

import datetime as dt

import pytest

from chainlens import jobs
from chainlens.plans import incremental, report
from chainlens.sources.tables import Tables
from tests.compare import same_rows


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_report_writes_every_result_and_reruns_whole(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.01"
    tables = Tables(spark, root)
    now = dt.datetime(2026, 7, 1, 6, 0, tzinfo=dt.timezone.utc)
    out = f"{scratch}/report"
    for _ in range(2):
        meta = report.run(spark, tables, out, now=now).collect()
    assert len(meta) == 1
    m = meta[0]
    assert m.generated_at == "2026-07-01 06:00 UTC"
    assert m.atk_method == "csv"
    conc = jobs.reward_concentration(spark, root)
    first, last = conc.agg({"date": "min"}).first()[0], conc.agg({"date": "max"}).first()[0]
    assert m.dec_range == f"{first:%Y-%m-%d} \u2013 {last:%Y-%m-%d}"
    expected = {
        "concentration": conc,
        "nakamoto": jobs.nakamoto_monthly(spark, root),
        "security": jobs.security_series(spark, root),
        "decentralization_summary": jobs.decentralization_summary(spark, root),
        "security_summary": jobs.security_summary(spark, root),
    }
    for name, df in expected.items():
        written = spark.read.parquet(f"{out}/{name}").select(*df.columns)
        ok, why = same_rows(rows(written), rows(df))
        assert ok, f"{name}: {why}"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_incremental_refresh_resumes_after_stop(spark, data_dir, scratch, scale):
    root = f"{data_dir}/{scale}"
    tables = Tables(spark, root)
    state = f"{scratch}/refresh"
    span = dt.timedelta(days=500)
    incremental.refresh(spark, tables, state, batch_span=span, max_batches=2)
    last = incremental.last_commit(spark, state)
    assert last.batch == 2
    # a stop after the next batch wrote its sums but before it committed; the restart is
    # given a shorter span
    spark.createDataFrame([(3, last.upto + span)], incremental.PLAN_SCHEMA).write.mode(
        "append").parquet(f"{state}/planned")
    incremental.store_sums(tables, state, 3, last.upto, last.upto + span)
    final = incremental.refresh(spark, tables, state, batch_span=span / 2)
    ok, why = same_rows(rows(final), rows(jobs.reward_concentration(spark, root)))
    assert ok, why
    # a rerun with nothing new changes nothing
    again = incremental.refresh(spark, tables, state, batch_span=span)
    ok, why = same_rows(rows(again), rows(final))
    assert ok, why


def test_command_line_report_and_exports(spark, data_dir, scratch):
    import glob
    import json

    from chainlens.__main__ import main
    out = f"{scratch}/cli-report"
    main(["report", "--input", f"{data_dir}/sf0.01", "--output", out])
    docs = glob.glob(f"{out}/series_export/series=*/*.json")
    series = {p.split("series=")[1].split("/")[0] for p in docs}
    assert series == {"top1", "top5", "top10", "owners_daily", "owners_30d", "nk33", "owners",
                      "cost_m", "tvl_m", "roi"}
    for p in docs:
        with open(p) as f:
            lines = [json.loads(line) for line in f if line.strip()]
        for doc in lines:
            labels, values = json.loads(doc["labels_json"]), json.loads(doc["values_json"])
            assert len(labels) == len(values) == doc["n_points"]
            assert labels == sorted(labels)
    written = [r.date for r in spark.read.parquet(f"{out}/concentration").collect()]
    assert written == sorted(written)


def test_command_line_loads_are_idempotent(spark, data_dir, scratch):
    from chainlens.__main__ import main
    from chainlens.plans import curation as K
    from chainlens.plans.loads import curated_provider_daily
    out = f"{scratch}/curated"
    for _ in range(2):
        main(["load-reports", "--input", f"{data_dir}/odd", "--output", out, "--batch", "1"])
    raw = Tables(spark, f"{data_dir}/odd").provider_daily()
    ok, why = same_rows(rows(curated_provider_daily(spark, out).select(*raw.columns)),
                        rows(K.provider_daily_current(raw)))
    assert ok, why
    state = f"{scratch}/ledger"
    for _ in range(2):
        main(["load-blocks", "--input", f"{data_dir}/odd", "--state", state, "--batch", "1",
              "--granularity", "month"])
    blocks = spark.read.parquet(f"{state}/blocks").select(
        "block_cid", "deliveries", "received_at")
    expected = K.won_blocks_current(Tables(spark, f"{data_dir}/odd").won_blocks()).select(
        "block_cid", "deliveries", "received_at")
    ok, why = same_rows(rows(blocks), rows(expected))
    assert ok, why


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_report_without_sheet_uses_the_approximation(spark, data_dir, scratch, scale):
    root = f"{data_dir}/{scale}"
    out = f"{scratch}/report-approx"
    meta = report.run(spark, Tables(spark, root), out, with_sheet=False).first()
    assert meta.atk_method == "approx"
    written = spark.read.parquet(f"{out}/security")
    expected = jobs.attack_cost_approx(spark, root)
    ok, why = same_rows(rows(written.select(*expected.columns)), rows(expected))
    assert ok, why


def test_recommended_settings_keep_existing_values(spark):
    from chainlens.session import apply_recommended
    before = spark.conf.get("spark.sql.session.timeZone")
    apply_recommended(spark)
    assert spark.conf.get("spark.sql.session.timeZone") == before


def test_command_line_block_rollup_by_month(spark, data_dir, scratch):
    from chainlens.__main__ import main
    out = f"{scratch}/rollup"
    main(["rollup-blocks", "--input", f"{data_dir}/sf0.01", "--output", out])
    written = spark.read.parquet(out)
    assert "month" in written.columns
    expected = jobs.blocks_daily_provider_rollup(spark, f"{data_dir}/sf0.01")
    ok, why = same_rows(rows(written.select(*expected.columns)), rows(expected))
    assert ok, why


def test_command_line_dimensions(spark, data_dir, scratch):
    from chainlens.__main__ import main
    out = f"{scratch}/dims"
    main(["load-dimensions", "--input", f"{data_dir}/odd", "--output", out])
    providers = spark.read.parquet(f"{out}/providers")
    assert providers.count() == providers.select("storage_provider_id").distinct().count()
    expected = jobs.network_daily_load(spark, f"{data_dir}/odd")
    ok, why = same_rows(rows(spark.read.parquet(f"{out}/network_daily").select(*expected.columns)),
                        rows(expected))
    assert ok, why


def test_refresh_follows_a_change_of_owner(spark, scratch):
    # made-up rewards: two providers of one owner, then one is sold
    rewards = [(dt.date(2024, 1, 1), p, v, dt.datetime(2024, 1, 2)) for p, v in (("p1", 50.0), ("p2", 25.0), ("p3", 25.0))]
    spark.createDataFrame(rewards, "date DATE, storage_provider_id STRING, block_rewards_fil DOUBLE, "
                                   "loaded_at TIMESTAMP").write.parquet(f"{scratch}/provider_daily.parquet")
    for version, owner, top1 in (("old", "A", 75.0), ("new", "B", 50.0)):
        spark.createDataFrame([("p1", "A"), ("p2", owner), ("p3", "B")],
                              "storage_provider_id STRING, owner_id STRING").write.parquet(f"{scratch}/{version}")
        tables = Tables(spark, scratch, {"providers": f"{scratch}/{version}"})
        table = incremental.refresh(spark, tables, f"{scratch}/state")
        assert [r.top1 for r in table.collect()] == [top1]


def test_network_days_merge_and_stay(spark, scratch):
    from chainlens.plans.loads import load_network_daily
    schema = "date DATE, locked_fil DOUBLE, updated_at TIMESTAMP"
    day, time = dt.date(2024, 1, 1), dt.datetime(2024, 1, 2)
    old = spark.createDataFrame([(day, 1.0, time), (day, 1.0, time)], schema)
    new = spark.createDataFrame([(day, 2.0, time + dt.timedelta(1)), (dt.date(2024, 2, 1), 3.0, time)], schema)
    for rows_, expected in ((old, {(day, 1.0, 2)}), (new, {(day, 2.0, 3), (dt.date(2024, 2, 1), 3.0, 1)}),
                            (new, {(day, 2.0, 3), (dt.date(2024, 2, 1), 3.0, 1)})):
        got = load_network_daily(spark, rows_, f"{scratch}/network").collect()
        assert {(r.date, r.locked_fil, r.records) for r in got} == expected
