"""The block ledger: a streaming sink that stores each block once and closes days.

For every micro-batch it

* reduces the batch to one row per block (earliest delivery, delivery count) and stores
  that in ``deliveries/`` under the UTC block day, the batch number and a checksum of the
  batch's rows. A replayed batch replaces its own rows; other rows under the same number,
  as after a fresh stream checkpoint, are kept beside them;
* derives ``blocks/`` (earliest delivery of each block, deliveries added up) and
  ``late_blocks/`` (blocks whose earliest delivery came at or after their day's end plus
  ``close_after``) for the touched days from everything delivered, so a stop between any
  two writes is mended by the replay;
* records the batch's latest ``received_at`` in ``marks/`` and closes every day whose end
  plus ``close_after`` is at or before the greatest mark: the day's provider rollup
  (``daily_rollup/``) and, given the ownership dimension, its top-N owner win shares
  (``daily_win_concentration/``) are written from the blocks that arrived in time, and
  written again if a later batch brings one more.

When a bounded replay of the feed ends, :meth:`BlockLedger.close_all` closes the days
that are still open, without recording them as closed: a later run may bring blocks for them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlens.functions.expressions import month_start, utc_date, utc_day_end
from chainlens.operators.latest import earliest_per_key
from chainlens.operators.ownership import attach
from chainlens.operators.ranking import top_n_shares
from chainlens.sources.sinks import ensure_checkpoint_dir, overwrite_partitions, read_if_exists
from chainlens.sources.tables import WON_BLOCKS

BLOCK_COLUMNS = [f.name for f in WON_BLOCKS.fields]


EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


class BlockLedger:
    def __init__(self, spark: SparkSession, state: str,
                 close_after: dt.timedelta = dt.timedelta(days=2),
                 providers_current: DataFrame | None = None, granularity: str = "day"):
        """``granularity`` sizes the stored partitions: ``day`` for a live feed, whose
        micro-batches touch the latest days only, ``month`` for a backfill that replays
        years of history in a few batches."""
        self.spark = spark
        ensure_checkpoint_dir(spark)
        self.state = state.rstrip("/")
        self.close_after = close_after
        self.providers = providers_current
        if granularity not in ("day", "month"):
            raise ValueError("granularity must be 'day' or 'month'")
        self.granularity = granularity

    def part_of(self, day: Column) -> Column:
        return day if self.granularity == "day" else month_start(day)

    def _part_value(self, day: dt.date) -> dt.date:
        return day if self.granularity == "day" else day.replace(day=1)

    # ------------------------------------------------------------ paths
    def path(self, name: str) -> str:
        return f"{self.state}/{name}"

    def _cutoff(self) -> Column:
        """End of the block's UTC day plus ``close_after``."""
        micros = int(self.close_after / dt.timedelta(microseconds=1))
        return F.timestamp_micros(F.unix_micros(utc_day_end("block_time")) + F.lit(micros))

    # ------------------------------------------------------------ micro-batch
    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.apply(batch, batch_id)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        spark = self.spark
        batch = batch.select(*BLOCK_COLUMNS)
        check = batch.agg(F.sum(F.xxhash64(*BLOCK_COLUMNS).cast("decimal(38,0)")).alias("s"),
                          F.max(F.unix_micros("received_at")).alias("mark_us")).first()
        if check.s is None:
            return
        incoming = earliest_per_key(batch, ["block_cid"], ["received_at"], count_as="deliveries")
        incoming = (incoming.withColumn("part", self.part_of(utc_date("block_time")))
                    .withColumn("batch", F.lit(f"{batch_id}_{check.s}")))
        overwrite_partitions(incoming, self.path("deliveries"), ["part", "batch"])

        # only the partitions this batch touches are read
        touched = batch.select(self.part_of(utc_date("block_time")).alias("part")).distinct().checkpoint()
        stored = spark.read.parquet(self.path("deliveries")).join(touched, "part", "left_semi")
        first = F.min(F.struct("received_at", *[c for c in BLOCK_COLUMNS if c != "received_at"]))
        merged = stored.groupBy("block_cid", "part").agg(
            first.alias("f"), F.sum("deliveries").alias("deliveries"))
        merged = merged.select(
            *[F.col(f"f.{c}").alias(c) if c != "block_cid" else F.col(c) for c in BLOCK_COLUMNS],
            "deliveries", "part").hint("rebalance", "part").checkpoint()
        overwrite_partitions(merged, self.path("blocks"), ["part"])

        late = merged.where(F.col("received_at") >= self._cutoff()).select(
            "block_cid", "storage_provider_id", "block_time", "received_at",
            ((F.unix_micros("received_at") - F.unix_micros("block_time")) / F.lit(3.6e9))
            .alias("delay_h"), "part")
        overwrite_partitions(late, self.path("late_blocks"), ["part"])

        mark = spark.createDataFrame([(check.mark_us, f"{batch_id}_{check.s}")], "mark_us BIGINT, batch STRING")
        overwrite_partitions(mark, self.path("marks"), ["batch"])
        self.close_days(touched=touched)

    # ------------------------------------------------------------ closing days
    def _last_closed(self) -> dt.date | None:
        closed = read_if_exists(self.spark, self.path("closed"))
        return None if closed is None else closed.agg(F.max("upto")).first()[0]

    def close_days(self, everything: bool = False, touched: DataFrame | None = None) -> None:
        spark = self.spark
        blocks = read_if_exists(spark, self.path("blocks"))
        if blocks is None:
            return
        if everything:
            upto = blocks.agg(F.max(utc_date("block_time"))).first()[0]
        else:
            marks = read_if_exists(spark, self.path("marks"))
            mark_us = None if marks is None else marks.agg(F.max("mark_us")).first()[0]
            if mark_us is None:
                return
            mark = EPOCH + dt.timedelta(microseconds=int(mark_us))
            # day d is closed once d's end + close_after <= mark
            upto = (mark - self.close_after).date() - dt.timedelta(days=1)
        last = self._last_closed()
        if upto is None:
            return
        # Every closed day of the partitions being (re)written is recomputed, so a partition
        # is always replaced whole; counting only in-time deliveries makes this repeatable.
        window = blocks.where(F.col("part") <= F.lit(self._part_value(upto)))
        if last is not None:
            fresh = window.where(F.col("part") >= F.lit(self._part_value(last)))
            if touched is not None:
                older = window.where(F.col("part") < F.lit(self._part_value(last)))
                fresh = fresh.unionByName(older.join(touched, "part", "left_semi"))
            window = fresh
        day = utc_date("block_time")
        counted = window.where((day <= F.lit(upto)) & (F.col("received_at") < self._cutoff()))
        counted = counted.withColumn("date", day)
        rollup = counted.groupBy("part", "date", "storage_provider_id").agg(
            F.count(F.lit(1)).alias("blocks"), F.sum("win_count").alias("wins"),
            F.sum("reward_fil").alias("rewards"))
        overwrite_partitions(rollup.hint("rebalance", "part"), self.path("daily_rollup"), ["part"])
        if self.providers is not None:
            owned = attach(counted.select("part", "date", "storage_provider_id", "win_count"),
                           self.providers, ["owner_id"])
            wins = owned.groupBy("part", "date", "owner_id").agg(
                F.sum("win_count").alias("wins"))
            tops = top_n_shares(wins, ["part", "date"], "wins", "owner_id").select(
                "part", "date", "top1", "top5", "top10",
                F.col("members").cast("long").alias("owners"))
            overwrite_partitions(tops.hint("rebalance", "part"), self.path("daily_win_concentration"),
                                 ["part"])
        if not everything and (last is None or upto > last):
            closed = spark.createDataFrame([(upto,)], "upto DATE")
            closed.write.mode("append").parquet(self.path("closed"))

    def close_all(self) -> None:
        self.close_days(everything=True)

    # ------------------------------------------------------------ results
    def blocks(self) -> DataFrame:
        return self.spark.read.parquet(self.path("blocks")).select(*BLOCK_COLUMNS, "deliveries")

    def late_blocks(self) -> DataFrame:
        table = read_if_exists(self.spark, self.path("late_blocks"))
        if table is None:
            return self.spark.createDataFrame(
                [], "block_cid STRING, storage_provider_id STRING, block_time TIMESTAMP, "
                    "received_at TIMESTAMP, delay_h DOUBLE")
        return table.drop("part")

    def daily_rollup(self) -> DataFrame:
        return self.spark.read.parquet(self.path("daily_rollup")).select(
            "date", "storage_provider_id", "blocks", "wins", "rewards")

    def daily_win_concentration(self) -> DataFrame:
        return self.spark.read.parquet(self.path("daily_win_concentration")).select(
            "date", "top1", "top5", "top10", "owners")


def run_ledger(spark: SparkSession, feed: DataFrame, ledger: BlockLedger, checkpoint: str,
               until_exhausted: bool = True):
    """Run the feed into the ledger. With ``until_exhausted`` the query processes what is
    available and stops (``availableNow``), then closes the remaining days."""
    writer = feed.writeStream.foreachBatch(ledger).option("checkpointLocation", checkpoint)
    if until_exhausted:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        ledger.close_all()
        return query
    return writer.start()
