"""The block feed: per-day provider rollups, reconciliation with the daily reports,
win concentration, empty epochs and delivery lateness."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainlens.functions.expressions import (
    month_label, month_start, percent_of, relative_close, utc_date)
from chainlens.operators.ownership import attach
from chainlens.operators.ranking import coefficient
from chainlens.operators.series import day_span
from chainlens.sources.sinks import overwrite_partitions

EPOCHS_PER_DAY = 2880
GENESIS = dt.datetime(2020, 8, 25, tzinfo=dt.timezone.utc)


def daily_provider_rollup(blocks_current: DataFrame) -> DataFrame:
    """Per UTC day of block_time and provider: blocks, wins, rewards (NULLs skipped) and
    blocks with a NULL reward. Input: one row per block."""
    out = blocks_current.groupBy(utc_date("block_time").alias("date"), "storage_provider_id").agg(
        F.count(F.lit(1)).alias("blocks"),
        F.sum("win_count").alias("wins"),
        F.sum("reward_fil").alias("rewards"),
        F.count(F.when(F.col("reward_fil").isNull(), True)).alias("null_rewards"))
    return out


def write_daily_rollup(rollup: DataFrame, path: str) -> None:
    """Write the rollup partitioned by calendar month, replacing the months it holds."""
    by_month = rollup.withColumn("month", month_start("date")).hint("rebalance", "month")
    overwrite_partitions(by_month, path, ["month"])


def blocks_vs_reports(rollup: DataFrame, reports_current: DataFrame) -> DataFrame:
    feed = rollup.select("date", "storage_provider_id", F.col("wins").alias("feed_wins"),
                         F.col("rewards").alias("feed_rewards"), F.lit(True).alias("_f"))
    rep = reports_current.select("date", "storage_provider_id",
                                 F.col("win_count").alias("report_wins"),
                                 F.col("block_rewards_fil").alias("report_rewards"),
                                 F.lit(True).alias("_r"))
    both = feed.join(rep, ["date", "storage_provider_id"], "full_outer")
    same = (F.col("feed_wins").eqNullSafe(F.col("report_wins"))
            & relative_close("feed_rewards", "report_rewards"))
    status = (F.when(F.col("_r").isNull(), F.lit("feed_only"))
              .when(F.col("_f").isNull(), F.lit("report_only"))
              .when(same, F.lit("match")).otherwise(F.lit("mismatch")))
    return both.select("date", "storage_provider_id", "feed_wins", "report_wins",
                       "feed_rewards", "report_rewards", status.alias("status"))


def top_winner_share_daily(rollup: DataFrame) -> DataFrame:
    """Per day, the provider with the most wins (ties: smallest id) and its share."""
    pick = F.min_by(F.struct("storage_provider_id", "wins"),
                    F.struct(-F.col("wins"), F.col("storage_provider_id")))
    out = rollup.groupBy("date").agg(pick.alias("top"), F.sum("wins").alias("total_wins"),
                                     F.count(F.lit(1)).alias("providers"))
    return out.select("date", F.col("top.storage_provider_id").alias("top_provider"),
                      F.col("top.wins").alias("top_wins"), "total_wins",
                      percent_of("top.wins", "total_wins").alias("top_share"), "providers")


def owner_blocks(blocks_current: DataFrame, providers_current: DataFrame) -> DataFrame:
    """(month, provider) sums of the blocks with the provider's owner. Summing first leaves
    one row per month and provider to join, however many blocks a provider wins."""
    sums = blocks_current.groupBy(month_start(utc_date("block_time")).alias("month"),
                                  "storage_provider_id").agg(
        F.count(F.lit(1)).alias("blocks"), F.sum("win_count").alias("wins"),
        F.sum("reward_fil").alias("rewards"))
    return attach(sums, providers_current, ["owner_id"])


def nakamoto_by_wins_monthly(owned_blocks: DataFrame, threshold: float = 33.0) -> DataFrame:
    totals = owned_blocks.groupBy("month", "owner_id").agg(F.sum("wins").alias("wins"))
    nk = coefficient(totals, ["month"], "wins", "owner_id", [threshold])
    return nk.select(month_label("month").alias("month"), F.col(nk.columns[1]).alias("nk33"),
                     F.col("members").cast("long").alias("owners"))


def owner_block_rewards_monthly(owned_blocks: DataFrame) -> DataFrame:
    out = owned_blocks.groupBy(F.col("month").alias("m"), "owner_id").agg(
        F.sum("blocks").alias("blocks"), F.sum("wins").alias("wins"),
        F.sum("rewards").alias("rewards"))
    month_wins = F.sum("wins").over(Window.partitionBy("m"))
    return out.select(month_label("m").alias("month"), "owner_id", "blocks", "wins", "rewards",
                      percent_of("wins", month_wins).alias("win_share"))


def empty_epochs_daily(blocks: DataFrame) -> DataFrame:
    """Epochs of each UTC day without a block (2880 epochs a day), over every day from
    the first to the last block day."""
    per_day = blocks.groupBy(utc_date("block_time").alias("date")).agg(
        F.countDistinct("epoch").alias("epochs_with_blocks"),
        F.countDistinct("block_cid").alias("blocks"))
    span = day_span(per_day, "date")
    filled = span.join(per_day, "date", "left").fillna(0, ["epochs_with_blocks", "blocks"])
    return filled.select("date", "epochs_with_blocks",
                         (F.lit(EPOCHS_PER_DAY) - F.col("epochs_with_blocks")).alias("empty_epochs"),
                         "blocks")


def late_block_arrivals_daily(blocks_current: DataFrame, late_after_s: int = 3600) -> DataFrame:
    delay = (F.unix_micros("received_at") - F.unix_micros("block_time")) / F.lit(1e6)
    out = blocks_current.groupBy(utc_date("block_time").alias("date")).agg(
        F.sum("deliveries").alias("deliveries"),
        F.count(F.lit(1)).alias("blocks"),
        F.count(F.when(delay > late_after_s, True)).alias("late_blocks"),
        F.max(delay).alias("max_delay_s"))
    return out.select("date", "deliveries", "blocks",
                      (F.col("deliveries") - F.col("blocks")).alias("repeats"),
                      "late_blocks", "max_delay_s")


def approx_distinct_winners_daily(blocks: DataFrame, lg_config_k: int = 12) -> DataFrame:
    """HyperLogLog estimate (DataSketches) of distinct winning providers per day. Sketches
    merge across partitions, so no day's providers are gathered in one place, and the
    sketch keeps exact coupons while a day has few providers."""
    sketch = F.hll_sketch_agg("storage_provider_id", lg_config_k)
    return blocks.groupBy(utc_date("block_time").alias("date")).agg(
        F.hll_sketch_estimate(sketch).cast("double").alias("est_providers"))


def heavy_hitter_owners(owned_blocks: DataFrame, min_share: float = 1.0) -> DataFrame:
    """Owners holding at least ``min_share`` percent of all joined wins. Wins are summed per
    owner with map-side combining (one small row per owner and partition), so the shares
    are exact, well inside any approximation budget."""
    per_owner = owned_blocks.groupBy("owner_id").agg(F.sum("wins").alias("wins"))
    total = per_owner.select(F.sum("wins")).scalar()
    return per_owner.select("owner_id", percent_of("wins", total).alias("est_share")).where(
        F.col("est_share") >= F.lit(min_share))
