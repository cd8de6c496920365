"""Takeover alerts from the block feed. The small feed is made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from chainlens import jobs
from chainlens.sources.tables import WON_BLOCKS, Tables
from chainlens.streaming.sources import block_feed
from chainlens.streaming.takeovers import TakeoverAlerts, run_takeovers
from tests.compare import same_rows

START = dt.datetime(2024, 1, 1)
HOUR = dt.timedelta(hours=1)


def block(name: str, hour: float, provider: str, wins: int, delay: float = 0.1) -> tuple:
    time = START + hour * HOUR
    return name, 0, time, provider, wins, 1.0, 1, time + delay * HOUR


FEED = [
    block("a1", 1, "p1", 1), block("b1", 2, "p2", 1), block("c1", 3, "p3", 1),      # a third each
    block("a2", 7, "p1", 2), block("b2", 8, "p2", 8), block("a2", 7, "p1", 2, 3),    # a2 again, counted once
    block("b3", 13, "p2", 3), block("c3", 14, "p3", 7),
    block("b3late", 13, "p2", 3, 10.5), block("b4", 25, "p2", 9),                    # 18 to 24 h are empty
    block("late", 14, "p2", 90, 30), block("x", 26, "p9", 90),                       # too late; no record
    block("n5", 31, "p4", 5), block("b5", 32, "p2", 1)]
OWNERS = [("p1", "A"), ("p2", "B"), ("p3", "C"), ("p4", None)]
ALERTS = {("A", 0, 6, 1, 33.3), ("B", 0, 18, 3, 80.0), ("C", 0, 6, 1, 33.3), ("C", 12, 18, 1, 53.8),
          ("B", 24, 30, 1, 100.0), (None, 30, 36, 1, 83.3)}


def found(sink: TakeoverAlerts) -> set[tuple]:
    return {(r.owner_id, (r.alert_start - START) / HOUR, (r.alert_end - START) / HOUR, r.windows,
             round(r.peak_share, 1)) for r in sink.alerts().collect()}


@pytest.mark.parametrize("files", [1, 5, len(FEED)])
def test_one_alert_per_episode_for_any_batches(spark, scratch, files):
    rows = sorted(FEED, key=lambda r: r[-1])
    size = -(-len(rows) // files)
    for i in range(0, len(rows), size):
        spark.createDataFrame(rows[i:i + size], WON_BLOCKS).coalesce(1).write.mode("append").parquet(f"{scratch}/feed")
    owners = spark.createDataFrame(OWNERS, "storage_provider_id STRING, owner_id STRING")
    sink = TakeoverAlerts(spark, f"{scratch}/state")
    run_takeovers(block_feed(spark, f"{scratch}/feed", 1), owners, sink, f"{scratch}/checkpoint")
    assert found(sink) == ALERTS


@pytest.mark.parametrize("broken", ["upsert", "overwrite_partitions"])
def test_a_stop_between_writes_neither_loses_nor_doubles_alerts(spark, scratch, monkeypatch, broken):
    from chainlens.streaming import takeovers
    owners = spark.createDataFrame(OWNERS, "storage_provider_id STRING, owner_id STRING")
    whole, calls = getattr(takeovers, broken), 0

    def stopping(*args, **options):
        nonlocal calls
        calls += 1
        if calls % 3 == 2:
            raise RuntimeError("stopped")
        whole(*args, **options)

    monkeypatch.setattr(takeovers, broken, stopping)
    sink = TakeoverAlerts(spark, f"{scratch}/state")
    rows = sorted(FEED, key=lambda r: r[-1])
    for i in range(0, len(rows), 4):
        # every few deliveries come in a run of their own
        spark.createDataFrame(rows[i:i + 4], WON_BLOCKS).coalesce(1).write.mode("append").parquet(f"{scratch}/feed")
        for _ in range(3):
            try:
                run_takeovers(block_feed(spark, f"{scratch}/feed", 1), owners, sink, f"{scratch}/checkpoint")
                break
            except Exception as error:
                assert "stopped" in str(error)
    assert found(sink) == ALERTS


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_alerts_equal_a_batch_computation(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    blocks = jobs.won_blocks_load(spark, folder).toPandas()
    owner = {r.storage_provider_id: r.owner_id for r in jobs.providers_load(spark, folder).collect()}
    blocks["window"] = blocks.block_time.dt.floor("6h")
    six = 6 * HOUR
    blocks = blocks[(blocks.received_at < blocks.window + 2 * six) & blocks.storage_provider_id.isin(owner.keys())]
    blocks["owner"] = blocks.storage_provider_id.map(owner)
    wins = blocks.groupby(["window", "owner"], dropna=False).win_count.sum()
    shares = (100 * wins / wins.groupby("window").transform("sum")).reset_index()
    episodes: dict = {}
    for row in shares[shares.win_count >= 33].sort_values("window").itertuples():
        runs = episodes.setdefault(row.owner if isinstance(row.owner, str) else None, [])
        if runs and runs[-1][1] == row.window:
            runs[-1] = (runs[-1][0], row.window + six, runs[-1][2] + 1, max(runs[-1][3], row.win_count))
        else:
            runs.append((row.window, row.window + six, 1, row.win_count))
    expected = [(name, a.to_pydatetime(), b.to_pydatetime(), n, p) for name, runs in episodes.items() for a, b, n, p in runs]
    ok, why = same_rows([tuple(r) for r in jobs.stream_takeover_alerts(spark, folder).collect()], expected)
    assert ok, why
    assert Tables(spark, folder).won_blocks("win_count").count() > len(expected) > 0
