"""Streaming jobs against brute-force batch versions written in DuckDB SQL.

The feed is the sf0.01 block table split by ``received_at`` into several files (made up
for the test from the real table), so the queries see several micro-batches, a stop and
a restart, and a replayed batch."""

from __future__ import annotations

import datetime as dt
import glob
import os
import shutil

import duckdb
import pytest
from pyspark.sql import functions as F

from chainlens.plans import curation as K
from chainlens.plans.loads import curated_provider_daily, quarantined_provider_daily
from chainlens.sources.tables import Tables
from chainlens.streaming.hourly import HourlyUpsert, run_hourly
from chainlens.streaming.ledger import BlockLedger, run_ledger
from chainlens.streaming.reports import ReportUpsert, run_reports
from chainlens.sources.tables import WON_BLOCKS
from chainlens.streaming.sources import block_feed, report_feed
from tests.compare import same_rows

PIECES = 4


def rows(df):
    return [tuple(r) for r in df.collect()]


def split_by(spark, src: str, order: str, dest: str, pieces: int) -> list[str]:
    """Write ``src`` ordered by ``order`` as ``pieces`` single Parquet files in ``dest``,
    named so that file order is arrival order; returns their paths."""
    df = spark.read.parquet(src)
    keyed = df.withColumn("_k", F.unix_micros(order))
    cuts = keyed.approxQuantile("_k", [i / pieces for i in range(1, pieces)], 0.0)
    edges = [None, *cuts, None]
    os.makedirs(dest, exist_ok=True)
    paths = []
    for i in range(pieces):
        part = keyed
        if edges[i] is not None:
            part = part.where(F.col("_k") > F.lit(int(edges[i])))
        if edges[i + 1] is not None:
            part = part.where(F.col("_k") <= F.lit(int(edges[i + 1])))
        tmp = f"{dest}/_staging-{i:03d}"
        part.drop("_k").coalesce(1).write.parquet(tmp)
        produced = glob.glob(f"{tmp}/part-*.parquet")
        assert len(produced) == 1
        path = f"{dest}/piece-{i:03d}.parquet"
        shutil.move(produced[0], path)
        paths.append(path)
    return paths


def land(paths: list[str], feed_dir: str, start: int) -> None:
    """Copy files into the feed folder with strictly increasing modification times, the
    order a file stream source takes them in."""
    for i, p in enumerate(paths):
        target = f"{feed_dir}/{os.path.basename(p)}"
        shutil.copy(p, target)
        os.utime(target, (1_700_000_000 + start + i, 1_700_000_000 + start + i))


@pytest.fixture(scope="module")
def duck_blocks(data_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    root = f"{data_dir}/sf0.01"
    con.execute(f"CREATE VIEW won_blocks AS SELECT * FROM read_parquet('{root}/won_blocks.parquet')")
    con.execute(f"CREATE VIEW providers AS SELECT * FROM read_parquet('{root}/providers.parquet')")
    con.execute("""CREATE VIEW first_delivery AS
        SELECT block_cid, arg_min(block_time, received_at) AS block_time,
               arg_min(storage_provider_id, received_at) AS storage_provider_id,
               arg_min(win_count, received_at) AS win_count,
               arg_min(reward_fil, received_at) AS reward_fil,
               min(received_at) AS received_at, count(*) AS deliveries
        FROM won_blocks GROUP BY block_cid""")
    con.execute("""CREATE VIEW owners AS
        SELECT storage_provider_id, owner_id FROM (
          SELECT *, row_number() OVER (PARTITION BY storage_provider_id
                   ORDER BY updated_at DESC NULLS LAST, owner_id IS NULL, owner_id) AS rn
          FROM providers) WHERE rn = 1""")
    return con


def test_block_ledger_matches_batch_versions(spark, data_dir, scratch, duck_blocks):
    feed_dir = f"{scratch}/feed"
    staged = split_by(spark, f"{data_dir}/sf0.01/won_blocks.parquet", "received_at",
                      f"{scratch}/staged", PIECES)
    os.makedirs(feed_dir)
    owners = K.providers_current(Tables(spark, f"{data_dir}/sf0.01").providers())
    ledger = BlockLedger(spark, f"{scratch}/ledger", providers_current=owners,
                         granularity="month")
    # first run sees half of the files, then stops
    land(staged[:PIECES // 2], feed_dir, 0)
    feed = block_feed(spark, feed_dir, max_files_per_trigger=1)
    run_ledger(spark, feed, ledger, f"{scratch}/ledger/checkpoint", until_exhausted=False) \
        .processAllAvailable()
    spark.streams.active[0].stop()
    # a replayed batch changes nothing
    before = rows(ledger.blocks())
    replay = spark.read.parquet(staged[0])
    ledger.apply(replay, 0)
    assert same_rows(rows(ledger.blocks()), before)[0]
    # restart: the rest of the feed arrives
    land(staged[PIECES // 2:], feed_dir, PIECES)
    run_ledger(spark, block_feed(spark, feed_dir, max_files_per_trigger=1), ledger,
               f"{scratch}/ledger/checkpoint")

    blocks = duck_blocks.sql("""SELECT block_cid, deliveries, received_at FROM first_delivery""")
    ok, why = same_rows(rows(ledger.blocks().select("block_cid", "deliveries", "received_at")),
                        blocks.fetchall())
    assert ok, why

    cutoff = "CAST(timezone('UTC', block_time) AS DATE) + INTERVAL 3 DAY"
    rollup = duck_blocks.sql(f"""
        SELECT CAST(timezone('UTC', block_time) AS DATE) AS date, storage_provider_id,
               count(*) AS blocks, sum(win_count) AS wins, sum(reward_fil) AS rewards
        FROM first_delivery WHERE timezone('UTC', received_at) < {cutoff}
        GROUP BY 1, 2""")
    ok, why = same_rows(rows(ledger.daily_rollup()), rollup.fetchall())
    assert ok, why

    late = duck_blocks.sql(f"""
        SELECT block_cid FROM first_delivery WHERE timezone('UTC', received_at) >= {cutoff}""")
    ok, why = same_rows(rows(ledger.late_blocks().select("block_cid")), late.fetchall())
    assert ok, why

    tops = duck_blocks.sql(f"""
        WITH w AS (
          SELECT CAST(timezone('UTC', b.block_time) AS DATE) AS date, o.owner_id,
                 sum(b.win_count) AS wins
          FROM first_delivery b JOIN owners o USING (storage_provider_id)
          WHERE timezone('UTC', b.received_at) < {cutoff} GROUP BY 1, 2),
        r AS (SELECT *, row_number() OVER (PARTITION BY date ORDER BY wins DESC,
                      owner_id ASC NULLS LAST) AS rn,
                    100.0 * wins / sum(wins) OVER (PARTITION BY date) AS pct FROM w)
        SELECT date, sum(CASE WHEN rn <= 1 THEN pct ELSE 0 END),
               sum(CASE WHEN rn <= 5 THEN pct ELSE 0 END),
               sum(CASE WHEN rn <= 10 THEN pct ELSE 0 END), count(*)
        FROM r GROUP BY date""")
    ok, why = same_rows(rows(ledger.daily_win_concentration()), tops.fetchall())
    assert ok, why


def test_owner_wins_hourly_matches_batch_version(spark, data_dir, scratch, duck_blocks):
    feed_dir = f"{scratch}/feed"
    os.makedirs(feed_dir)
    staged = split_by(spark, f"{data_dir}/sf0.01/won_blocks.parquet", "received_at",
                      f"{scratch}/staged", PIECES)
    owners = K.providers_current(Tables(spark, f"{data_dir}/sf0.01").providers())
    sink = HourlyUpsert(spark, f"{scratch}/hourly", granularity="month")
    # the first run sees half of the feed and stops; the restart resumes from the checkpoint
    land(staged[:PIECES // 2], feed_dir, 0)
    run_hourly(block_feed(spark, feed_dir, max_files_per_trigger=1), owners, sink,
               f"{scratch}/hourly_ckpt")
    land(staged[PIECES // 2:], feed_dir, PIECES)
    run_hourly(block_feed(spark, feed_dir, max_files_per_trigger=1), owners, sink,
               f"{scratch}/hourly_ckpt")
    expected = duck_blocks.sql("""
        SELECT time_bucket(INTERVAL 1 HOUR, b.block_time) AS window_start, o.owner_id,
               sum(b.win_count) AS wins, count(*) AS blocks
        FROM first_delivery b JOIN owners o USING (storage_provider_id)
        WHERE b.received_at < time_bucket(INTERVAL 1 HOUR, b.block_time) + INTERVAL 7 HOUR
        GROUP BY 1, 2""")
    got = [(r[0].replace(tzinfo=dt.timezone.utc), *r[1:]) for r in rows(sink.table())]
    want = [(r[0].astimezone(dt.timezone.utc), *r[1:]) for r in expected.fetchall()]
    ok, why = same_rows(got, want)
    assert ok, why


def test_report_upsert_matches_batch_load(spark, data_dir, scratch):
    feed_dir = f"{scratch}/reports"
    os.makedirs(feed_dir)
    land(split_by(spark, f"{data_dir}/odd/provider_daily.parquet", "loaded_at",
                  f"{scratch}/staged", PIECES), feed_dir, 0)
    out = f"{scratch}/curated"
    sink = ReportUpsert(spark, out)
    run_reports(report_feed(spark, feed_dir, max_files_per_trigger=1), sink,
                f"{scratch}/reports_ckpt")
    # replaying the first batch changes nothing
    sink(spark.read.parquet(f"{feed_dir}/piece-000.parquet"), 0)
    raw = Tables(spark, f"{data_dir}/odd").provider_daily()
    ok, why = same_rows(rows(curated_provider_daily(spark, out).select(*raw.columns)),
                        rows(K.provider_daily_current(raw)))
    assert ok, why
    ok, why = same_rows(rows(quarantined_provider_daily(spark, out)),
                        rows(K.provider_daily_quarantine(raw)))
    assert ok, why


# made-up deliveries: (block, day of the block, days until it reached us)
def deliveries(spark, *blocks):
    import datetime as dt
    rows_ = [(cid, 0, dt.datetime(2024, 1, day, 12), "p1", 1, 1.0, 0,
              dt.datetime(2024, 1, day, 12) + dt.timedelta(days=wait)) for cid, day, wait in blocks]
    return spark.createDataFrame(rows_, WON_BLOCKS)


def test_ledger_keeps_new_rows_under_an_old_batch_number(spark, scratch):
    ledger = BlockLedger(spark, f"{scratch}/ledger")
    ledger.apply(deliveries(spark, ("a", 1, 0)), 5)
    ledger.apply(deliveries(spark, ("b", 1, 0), ("late", 1, 9)), 0)
    ledger.close_all()
    # a later run brings a block that arrived in time
    ledger.apply(deliveries(spark, ("c", 1, 1)), 1)
    ledger.close_all()
    assert {r.block_cid for r in ledger.blocks().collect()} == {"a", "b", "c", "late"}
    assert [r.block_cid for r in ledger.late_blocks().collect()] == ["late"]
    assert [r.blocks for r in ledger.daily_rollup().collect()] == [3]


@pytest.mark.parametrize("missing", ["blocks", "late_blocks", "marks"])
def test_ledger_replay_after_a_stop_between_writes(spark, scratch, monkeypatch, missing):
    from chainlens.streaming import ledger as module
    write = module.overwrite_partitions

    def stopping(df, path, by):
        if path.endswith(f"/{missing}"):
            raise InterruptedError
        write(df, path, by)
    ledger, batch = BlockLedger(spark, f"{scratch}/ledger"), deliveries(spark, ("a", 1, 0), ("late", 1, 9))
    monkeypatch.setattr(module, "overwrite_partitions", stopping)
    with pytest.raises(InterruptedError):
        ledger.apply(batch, 0)
    monkeypatch.undo()
    ledger.apply(batch, 0)
    assert {(r.block_cid, r.deliveries) for r in ledger.blocks().collect()} == {("a", 1), ("late", 1)}
    assert [r.block_cid for r in ledger.late_blocks().collect()] == ["late"]


def test_feeds_read_table_folders_and_single_files(spark, data_dir, scratch):
    source = f"{data_dir}/sf0.001/won_blocks.parquet"
    spark.read.parquet(source).repartition(3).write.parquet(f"{scratch}/won_blocks.parquet")
    for i, path in enumerate((source, f"{scratch}/won_blocks.parquet")):
        query = (block_feed(spark, path).writeStream.format("memory").queryName(f"feed{i}")
                 .trigger(availableNow=True).start())
        query.awaitTermination()
        assert spark.table(f"feed{i}").count() == spark.read.parquet(source).count()
    with pytest.raises(FileNotFoundError):
        block_feed(spark, f"{scratch}/nothing.parquet")
