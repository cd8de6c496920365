"""Curation of the raw inputs: validation with reasons, one current version per key,
and audits of repeated or conflicting records.

Version selection is an aggregation (``max``/``min`` over an ordering struct), so repeated
versions of a key combine before the shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainlens.functions.expressions import is_finite, strip_space
from chainlens.operators.latest import earliest_per_key, latest_per_key
from chainlens.operators.series import day_span, runs_of_days

PROVIDER_DAY_KEY = ["date", "storage_provider_id"]
LATEST_MICROS = 9_223_372_036_854_775_807  # ranks a NULL time after every real one


# ---------------------------------------------------------------- provider_daily

def provider_day_reason() -> Column:
    """First validation rule a provider-day row breaks, NULL for a valid row."""
    reward = F.col("block_rewards_fil")
    provider = F.col("storage_provider_id")
    return (F.when(F.col("date").isNull(), F.lit("missing_date"))
            .when(provider.isNull() | (strip_space(provider) == ""), F.lit("missing_provider"))
            .when(reward.isNull(), F.lit("missing_reward"))
            .when(~is_finite(reward), F.lit("non_finite_reward"))
            .when(reward < 0, F.lit("negative_reward")))


def provider_daily_quarantine(daily: DataFrame) -> DataFrame:
    return daily.select("date", "storage_provider_id", "block_rewards_fil", "loaded_at",
                        provider_day_reason().alias("reason")).where(
        F.col("reason").isNotNull())


def provider_daily_current(daily: DataFrame) -> DataFrame:
    """One row per (date, provider): the valid version with the greatest loaded_at, ties
    by the greater reward; exact repeats collapse."""
    valid = daily.where(provider_day_reason().isNull())
    current = latest_per_key(valid, PROVIDER_DAY_KEY, ["loaded_at", "block_rewards_fil"])
    return current.select(*daily.columns)


def provider_daily_restatements(daily: DataFrame) -> DataFrame:
    """Provider-days whose reward took at least two distinct values (NULL is a value)."""
    reward = F.col("block_rewards_fil")
    out = daily.groupBy(*PROVIDER_DAY_KEY).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.countDistinct(F.struct(reward)).alias("versions"),
        F.min(F.struct("loaded_at", reward)).alias("first"),
        F.max(F.struct("loaded_at", reward)).alias("last"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"))
    return out.where(F.col("versions") >= 2).select(
        *PROVIDER_DAY_KEY, "row_count", "versions",
        F.col("first.block_rewards_fil").alias("first_reward"),
        F.col("last.block_rewards_fil").alias("last_reward"),
        "first_loaded_at", "last_loaded_at")


# ---------------------------------------------------------------- providers

def providers_current(providers: DataFrame) -> DataFrame:
    """One record per provider id: greatest updated_at (NULL oldest), then a non-NULL
    owner, then the smallest owner id; ``records`` counts the provider's rows."""
    newest_first = F.coalesce(-F.unix_micros("updated_at"), F.lit(LATEST_MICROS))
    order = [newest_first, F.col("owner_id").isNull(), F.col("owner_id")]
    current = earliest_per_key(providers, ["storage_provider_id"], order, count_as="records")
    return current.select(*providers.columns, "records")


def provider_owner_conflicts(providers: DataFrame) -> DataFrame:
    out = providers.groupBy("storage_provider_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.countDistinct("owner_id").alias("owners"),
        F.max(F.col("owner_id").isNull()).alias("null_owner"))
    return out.where((F.col("records") > 1) | F.col("null_owner"))


# ---------------------------------------------------------------- network_daily

def network_daily_current(network: DataFrame) -> DataFrame:
    """One row per date: greatest updated_at (NULL oldest), ties by greater locked_fil
    (NULL lowest); ``records`` counts the date's rows."""
    current = latest_per_key(network, ["date"], ["updated_at", "locked_fil"], count_as="records")
    return current.select(*network.columns, "records")


def network_daily_gaps(network: DataFrame) -> DataFrame:
    """Calendar days missing between the first and last network day, with their run."""
    span = day_span(network, "date")
    missing = span.join(network.select("date").distinct(), "date", "left_anti")
    return runs_of_days(missing).select(
        "date", F.col("run_start").alias("gap_start"), F.col("run_days").alias("gap_days"))


# ---------------------------------------------------------------- won_blocks

def won_blocks_current(blocks: DataFrame) -> DataFrame:
    """One row per block id with the values of its earliest delivery and the number of
    deliveries (copies included)."""
    first = earliest_per_key(blocks, ["block_cid"], ["received_at"], count_as="deliveries")
    return first.select(*blocks.columns, "deliveries")
