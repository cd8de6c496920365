"""Merging loads into curated Parquet tables.

Tables are partitioned (by month or day). A merge reads only the partitions its new rows
touch, combines old and new rows with an idempotent rule (keep the greatest version, or
replace by key), cuts lineage with a reliable checkpoint in the shared checkpoint folder
and replaces exactly those partitions (dynamic partition overwrite). Replaying the same
input therefore leaves the same table, and a failed job leaves the old partitions in
place."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlens.functions.expressions import month_start
from chainlens.operators.latest import latest_per_key
from chainlens.plans import curation as K
from chainlens.sources.sinks import ensure_checkpoint_dir, overwrite_partitions, read_if_exists


def _without_keys(stored: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Stored rows whose key (compared NULL-safe) is not among the updates."""
    right = updates.select([F.col(k).alias(f"_u_{k}") for k in keys])
    cond: Column | None = None
    for k in keys:
        c = stored[k].eqNullSafe(right[f"_u_{k}"])
        cond = c if cond is None else cond & c
    return stored.join(right, cond, "left_anti")


def merge_latest(spark: SparkSession, updates: DataFrame, path: str, keys: Sequence[str],
                 order: Sequence[str], partition: str) -> None:
    """Keep, per key, the row with the greatest ``order`` tuple among stored and new rows.
    ``updates`` must carry the ``partition`` column."""
    ensure_checkpoint_dir(spark)
    stored = read_if_exists(spark, path)
    merged = updates
    if stored is not None:
        touched = updates.select(partition).distinct()
        merged = stored.join(touched, partition, "left_semi").select(*updates.columns) \
            .unionByName(updates)
    merged = latest_per_key(merged, keys, list(order))
    merged = merged.select(*updates.columns).hint("rebalance", partition).checkpoint()
    overwrite_partitions(merged, path, [partition])


def upsert(spark: SparkSession, updates: DataFrame, path: str, keys: Sequence[str],
           partition: str) -> None:
    """Replace stored rows by key (NULL-safe) with ``updates``; other rows of the touched
    partitions are kept."""
    ensure_checkpoint_dir(spark)
    stored = read_if_exists(spark, path)
    merged = updates
    if stored is not None:
        touched = updates.select(partition).distinct()
        kept = stored.join(touched, partition, "left_semi").select(*updates.columns)
        merged = _without_keys(kept, updates, keys).unionByName(updates)
    overwrite_partitions(merged.hint("rebalance", partition).checkpoint(), path, [partition])


# ---------------------------------------------------------------- provider_daily

def load_provider_daily(spark: SparkSession, rows: DataFrame, out: str, batch: int) -> None:
    """Quarantine invalid rows under ``quarantine/batch=<batch>`` and merge valid rows into
    ``curated/`` (partitioned by month): a newer loaded_at, or an equal one with a greater
    reward, replaces the stored row. Replaying a batch changes nothing."""
    out = out.rstrip("/")
    bad = K.provider_daily_quarantine(rows).withColumn("batch", F.lit(batch).cast("long"))
    overwrite_partitions(bad, f"{out}/quarantine", ["batch"])
    current = K.provider_daily_current(rows).withColumn("month", month_start("date"))
    merge_latest(spark, current, f"{out}/curated", K.PROVIDER_DAY_KEY,
                 ["loaded_at", "block_rewards_fil"], "month")


def load_network_daily(spark: SparkSession, rows: DataFrame, out: str) -> DataFrame:
    """Merge network totals into ``network_versions/`` and return the current days.

    Every different row is kept with the greatest number of copies that one load held, so
    days that a load lacks stay, and loading the same rows again changes nothing."""
    ensure_checkpoint_dir(spark)
    path, columns = f"{out.rstrip('/')}/network_versions", rows.columns
    versions = (rows.groupBy(*columns).agg(F.count(F.lit(1)).alias("copies"))
                .withColumn("month", month_start("date")))
    stored = read_if_exists(spark, path)
    if stored is not None:
        touched = versions.select("month").distinct()
        versions = versions.unionByName(stored.join(touched, "month", "left_semi"))
    merged = versions.groupBy(*columns, "month").agg(F.max("copies").alias("copies")).checkpoint()
    overwrite_partitions(merged, path, ["month"])
    every = spark.read.parquet(path)
    counts = every.groupBy("date").agg(F.sum("copies").alias("records"))
    return K.network_daily_current(every.select(*columns)).drop("records").join(counts, "date")


def curated_provider_daily(spark: SparkSession, out: str) -> DataFrame | None:
    table = read_if_exists(spark, f"{out.rstrip('/')}/curated")
    return None if table is None else table.drop("month")


def quarantined_provider_daily(spark: SparkSession, out: str) -> DataFrame | None:
    table = read_if_exists(spark, f"{out.rstrip('/')}/quarantine")
    return None if table is None else table.drop("batch")
