"""Alerts for owners that hold a dangerous share of election wins in the live block feed.

Wins are summed per window and owner by the same stateful stream as the hourly wins. Once a
window closes, owners at or above the share raise an alert, or extend theirs if it reached up
to that window. One alert thus stands for one unbroken episode.

Every step of the stream that closes windows stores the episodes it ended and those still open
under its own number, and last how far it came. A step depends only on the steps before it, so
one that was stopped is repeated with the same result."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chainlens.functions.expressions import month_start, percent_of, utc_date
from chainlens.plans.loads import upsert
from chainlens.sources.sinks import overwrite_partitions, read_if_exists
from chainlens.streaming.hourly import owner_wins

ALERTS = "owner_id STRING, alert_start TIMESTAMP, alert_end TIMESTAMP, windows BIGINT, peak_share DOUBLE"
EPISODE = [column.split()[0] for column in ALERTS.split(", ")]
SHARE = 33.0
WINDOW = dt.timedelta(hours=6)
LATENESS = dt.timedelta(hours=6)


def micros(span: dt.timedelta) -> int:
    return span // dt.timedelta(microseconds=1)


class TakeoverAlerts:
    """foreachBatch sink for the sums of :func:`owner_wins`."""

    def __init__(self, spark: SparkSession, state: str, share: float = SHARE, window: dt.timedelta = WINDOW,
                 lateness: dt.timedelta = LATENESS):
        self.spark, self.state = spark, state.rstrip("/")
        self.share, self.window, self.lateness = share, window, lateness

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(F.col("w.start").alias("window_start"), "owner_id", "wins", "last_received",
                            month_start(utc_date("w.start")).alias("part"))
        upsert(self.spark, rows, f"{self.state}/wins", ["window_start", "owner_id"], "part")
        self.close_windows(batch_id)

    def progress(self, before: int | None = None) -> tuple[int, int] | None:
        """The last finished step (before a given one) and the microsecond it closed up to."""
        steps = read_if_exists(self.spark, f"{self.state}/steps")
        if steps is None:
            return None
        if before is not None:
            steps = steps.where(F.col("step") < before)
        last = steps.agg(F.max(F.struct("step", "closed_us")).alias("last")).first().last
        return last and (last.step, last.closed_us)

    def close_windows(self, step: int) -> None:
        wins = read_if_exists(self.spark, f"{self.state}/wins")
        latest = None if wins is None else wins.agg(F.max(F.unix_micros("last_received"))).first()[0]
        if latest is None:
            return
        # a window takes blocks until its lateness is over
        size = micros(self.window)
        closed_us = (latest - micros(self.lateness)) // size * size
        before = self.progress(before=step)
        if before and before[1] >= closed_us:
            return
        episodes = self.episodes(before, closed_us).select(
            *EPISODE, (F.unix_micros("alert_end") == closed_us).alias("open"), F.lit(step).cast("long").alias("step"))
        overwrite_partitions(episodes, f"{self.state}/episodes", ["step"])
        mark = self.spark.createDataFrame([(closed_us, step)], "closed_us LONG, step LONG")
        overwrite_partitions(mark, f"{self.state}/steps", ["step"])

    def stored(self) -> DataFrame:
        """The episodes of all steps; there are none until the first alert."""
        schema = f"{ALERTS}, open BOOLEAN, step BIGINT"
        found = read_if_exists(self.spark, f"{self.state}/episodes", schema)
        return self.spark.createDataFrame([], schema) if found is None else found

    def episodes(self, before: tuple[int, int] | None, closed_us: int | None = None) -> DataFrame:
        """Episodes that were open after step ``before``, carried on through the windows since,
        up to ``closed_us`` or to the end of what has arrived."""
        size = micros(self.window)
        start = F.unix_micros("window_start")
        wins = self.spark.read.parquet(f"{self.state}/wins")
        if before:
            since = F.timestamp_micros(F.lit(before[1]))
            wins = wins.where((F.col("part") >= month_start(utc_date(since))) & (start >= before[1]))
        if closed_us is not None:
            wins = wins.where(start + size <= closed_us)
        totals = wins.groupBy("window_start").agg(F.sum("wins").alias("all_wins"))
        found = wins.join(totals, "window_start").select(
            "owner_id", F.col("window_start").alias("alert_start"),
            F.timestamp_micros(start + size).alias("alert_end"), F.lit(1).cast("long").alias("windows"),
            percent_of("wins", "all_wins").alias("peak_share")).where(F.col("peak_share") >= self.share)
        if before:
            current = self.stored().where((F.col("step") == before[0]) & F.col("open"))
            found = found.unionByName(current.select(*EPISODE))
        by_owner = Window.partitionBy("owner_id").orderBy("alert_start")
        breaks = F.coalesce(F.col("alert_start") != F.lag("alert_end").over(by_owner), F.lit(True)).cast("int")
        return (found.withColumn("breaks", breaks).withColumn("episode", F.sum("breaks").over(by_owner))
                .groupBy("owner_id", "episode").agg(
                    F.min("alert_start").alias("alert_start"), F.max("alert_end").alias("alert_end"),
                    F.sum("windows").alias("windows"), F.max("peak_share").alias("peak_share"))
                .select(*EPISODE))

    def alerts(self, with_open_windows: bool = True) -> DataFrame:
        """All alerts: those of closed windows and, unless told otherwise, of windows still open."""
        if read_if_exists(self.spark, f"{self.state}/wins") is None:
            return self.spark.createDataFrame([], ALERTS)
        last = self.progress()
        if last is None:
            found = self.episodes(None)
            return found if with_open_windows else found.limit(0)
        stored = self.stored().where(F.col("step") <= last[0])
        ended = stored.where(~F.col("open")).select(*EPISODE)
        current = stored.where(F.col("open") & (F.col("step") == last[0])).select(*EPISODE)
        return ended.unionByName(self.episodes(last) if with_open_windows else current)


def run_takeovers(feed: DataFrame, providers_current: DataFrame, sink: TakeoverAlerts, checkpoint: str,
                  until_exhausted: bool = True):
    """Watch the feed; with ``until_exhausted`` only what has arrived so far."""
    sums = owner_wins(feed, providers_current, sink.window, sink.lateness)
    writer = sums.writeStream.outputMode("update").foreachBatch(sink).option("checkpointLocation", checkpoint)
    if not until_exhausted:
        return writer.start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query
