"""Rewards credited to whoever owned the provider on the day, beside today's owners."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainlens.functions.expressions import month_label, utc_date


def ownership_periods(providers: DataFrame) -> DataFrame:
    """The days ``starts <= day < ends`` on which each owner held a provider, with its owner now.
    A null bound is open.

    A record counts from the UTC day it was made; of several on one day the last one stays.
    Records without a time are the oldest, and the oldest record also covers all days before
    it. Among records of the same time a known owner goes first, then the smallest id."""
    versions = providers.groupBy("storage_provider_id", "updated_at").agg(
        F.min(F.struct(F.col("owner_id").isNull(), "owner_id"))["owner_id"].alias("owner_id"))
    history = Window.partitionBy("storage_provider_id").orderBy(F.asc_nulls_first("updated_at"))
    whole = history.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return versions.select(
        "storage_provider_id", "owner_id",
        F.when(F.row_number().over(history) > 1, utc_date("updated_at")).alias("starts"),
        F.lead(utc_date("updated_at")).over(history).alias("ends"),
        F.last("owner_id").over(whole).alias("owner_now"))


def owner_rewards_at_time_monthly(reports_current: DataFrame, providers: DataFrame) -> DataFrame:
    """Monthly rewards per owner: of the days it owned a provider (``rewards_then``), and of all
    days of the providers it owns now (``rewards_now``). Both columns have the same total."""
    periods = ownership_periods(providers)
    rows = reports_current.join(
        periods, (reports_current["storage_provider_id"] == periods["storage_provider_id"])
        & (F.col("starts").isNull() | (F.col("date") >= F.col("starts")))
        & (F.col("ends").isNull() | (F.col("date") < F.col("ends"))))
    # few owners change, so most rows are summed up before they are credited twice
    pairs = rows.groupBy(month_label("date").alias("month"), "owner_id", "owner_now").agg(
        F.sum("block_rewards_fil").alias("rewards"))
    none = F.lit(0.0)
    credits = F.explode(F.array(
        F.struct("owner_id", F.col("rewards").alias("then"), none.alias("now")),
        F.struct(F.col("owner_now").alias("owner_id"), none.alias("then"), F.col("rewards").alias("now"))))
    return pairs.select("month", credits.alias("credit")).groupBy("month", "credit.owner_id").agg(
        F.sum("credit.then").alias("rewards_then"), F.sum("credit.now").alias("rewards_now"))
