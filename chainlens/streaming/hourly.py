"""Streaming hourly election wins per owner.

Event time is ``block_time``. A block counts if its earliest delivery arrives before its
UTC hour's end plus ``allowed_lateness``; the counted deliveries are de-duplicated by block
id inside the watermark, joined to the static ownership dimension, and summed per hour
window and owner. Because the feed arrives in ``received_at`` order and every counted
delivery is at most one hour plus the lateness after its block time, a watermark delay of
that size never drops a counted block, and state for a window is released once the
watermark passes it.

Results are emitted in update mode and upserted by (window_start, owner) into a table
partitioned by UTC day, so replays and restarts converge to the same table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlens.functions.expressions import month_start, utc_date
from chainlens.operators.ownership import attach
from chainlens.plans.loads import upsert
from chainlens.sources.sinks import read_if_exists


def owner_wins(feed: DataFrame, providers_current: DataFrame, window: dt.timedelta,
               allowed_lateness: dt.timedelta) -> DataFrame:
    """Election wins per owner and window of UTC time, and when the last of them arrived."""
    size, late = (span // dt.timedelta(microseconds=1) for span in (window, allowed_lateness))
    delay = window + allowed_lateness
    block_us = F.unix_micros("block_time")
    cutoff = F.timestamp_micros(block_us - F.pmod(block_us, F.lit(size)) + F.lit(size + late))
    counted = (feed.withWatermark("block_time", f"{int(delay.total_seconds())} seconds")
               .where(F.col("received_at") < cutoff)
               .dropDuplicatesWithinWatermark(["block_cid"]))
    owned = attach(counted.select("block_cid", "block_time", "storage_provider_id", "win_count", "received_at"),
                   providers_current, ["owner_id"])
    every = f"{int(window.total_seconds())} seconds"
    return owned.groupBy(F.window("block_time", every).alias("w"), "owner_id").agg(
        F.sum("win_count").alias("wins"), F.count(F.lit(1)).alias("blocks"),
        F.max("received_at").alias("last_received"))


def owner_wins_hourly(feed: DataFrame, providers_current: DataFrame,
                      allowed_lateness: dt.timedelta = dt.timedelta(hours=6)) -> DataFrame:
    return owner_wins(feed, providers_current, dt.timedelta(hours=1), allowed_lateness)


class HourlyUpsert:
    """foreachBatch sink: upsert updated (window, owner) aggregates by key."""

    def __init__(self, spark: SparkSession, path: str, granularity: str = "day"):
        """``granularity`` (``day`` or ``month``) sizes the table's partitions."""
        self.spark = spark
        self.path = path
        self.granularity = granularity

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        day = utc_date("w.start")
        part = day if self.granularity == "day" else month_start(day)
        rows = batch.select(F.col("w.start").alias("window_start"), "owner_id", "wins",
                            "blocks", part.alias("part"))
        upsert(self.spark, rows, self.path, ["window_start", "owner_id"], "part")

    def table(self) -> DataFrame:
        table = read_if_exists(self.spark, self.path)
        if table is None:
            return self.spark.createDataFrame(
                [], "window_start TIMESTAMP, owner_id STRING, wins BIGINT, blocks BIGINT")
        return table.select("window_start", "owner_id", "wins", "blocks")


def run_hourly(feed: DataFrame, providers_current: DataFrame, sink: HourlyUpsert,
               checkpoint: str, until_exhausted: bool = True):
    query = (owner_wins_hourly(feed, providers_current).writeStream.outputMode("update")
             .foreachBatch(sink).option("checkpointLocation", checkpoint))
    if until_exhausted:
        q = query.trigger(availableNow=True).start()
        q.awaitTermination()
        return q
    return query.start()
