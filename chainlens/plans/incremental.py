"""Incremental upkeep of the weekly concentration table.

New reward rows are taken in batches by ``loaded_at``. Each batch

0. is recorded in ``planned/`` with its bounds, so that a restart replays the same rows
   whatever span it is given;
1. writes its sums per (date, provider) into ``provider_day/month=M/batch=B`` (dynamic
   partition overwrite: replaying a batch replaces its own sums and nothing else);
2. attaches the owners and recomputes the daily top-N shares of the months it touched into
   ``daily/``; if the ownership table has changed since the last commit, of all months;
3. recomputes the 30-row moving averages from the daily table (one row per day) and
   rewrites, in place, the Mondays from the earliest touched month onward in
   ``concentration/`` (partitioned by month);
4. appends its upper ``loaded_at`` bound and a checksum of the owners to ``commits/``.

A stop anywhere before step 4 leaves the batch uncommitted; the restart replays it and
every write above is idempotent. The resume point is the greatest committed bound."""

from __future__ import annotations

import datetime as dt
import decimal

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from chainlens.functions.expressions import month_start
from chainlens.operators.ownership import attach
from chainlens.plans import concentration as C
from chainlens.sources.sinks import overwrite_partitions, read_if_exists, write_table
from chainlens.sources.tables import Tables

COMMIT_SCHEMA = "batch BIGINT, upto TIMESTAMP, owners DECIMAL(38,0)"
PLAN_SCHEMA = "batch BIGINT, upto TIMESTAMP"


def last_commit(spark: SparkSession, state: str) -> Row:
    commits = read_if_exists(spark, f"{state}/commits")
    row = None if commits is None else commits.agg(
        F.max(F.struct("batch", "upto", "owners")).alias("c")).first()
    return Row(batch=0, upto=None, owners=None) if row is None or row.c is None else row.c


def owners_checksum(providers: DataFrame) -> decimal.Decimal:
    """Changes with any row of the ownership table, whatever their order."""
    each = F.xxhash64("storage_provider_id", F.coalesce("owner_id", F.lit(""))).cast("decimal(38,0)")
    return providers.agg(F.coalesce(F.sum(each), F.lit(0)).cast("decimal(38,0)")).first()[0]


def store_sums(tables: Tables, state: str, batch: int, lo: dt.datetime | None, hi: dt.datetime) -> None:
    """Provider-day sums of the reward rows with lo < loaded_at <= hi."""
    daily = tables.provider_daily("date", "storage_provider_id", "block_rewards_fil", "loaded_at")
    rows = daily.where(F.col("loaded_at") <= F.lit(hi))
    if lo is not None:
        rows = rows.where(F.col("loaded_at") > F.lit(lo))
    sums = (rows.groupBy("date", "storage_provider_id").agg(F.sum("block_rewards_fil").alias("rewards"))
            .withColumn("month", month_start("date")).withColumn("batch", F.lit(batch).cast("long")))
    overwrite_partitions(sums, f"{state}/provider_day", ["month", "batch"])


def recompute(spark: SparkSession, tables: Tables, state: str, batch: int | None) -> None:
    """Rewrite the months that ``batch`` touched, or all months if it is None."""
    stored = read_if_exists(spark, f"{state}/provider_day")
    if stored is None:
        return
    mine = stored if batch is None else stored.where(F.col("batch") == F.lit(batch))
    first_month = mine.select(F.min("month")).first()[0]
    if first_month is None:
        return
    if batch is not None:
        stored = stored.join(mine.select("month").distinct(), "month", "left_semi")
    owned = attach(stored.select("date", "storage_provider_id", "rewards"),
                   tables.providers("storage_provider_id", "owner_id"), ["owner_id"])
    owner_day = owned.groupBy("date", "owner_id").agg(F.sum("rewards").alias("rewards"))
    tops = C.top_n_share_daily(owner_day).withColumn("month", month_start("date"))
    overwrite_partitions(tops, f"{state}/daily", ["month"])

    series = spark.read.parquet(f"{state}/daily").drop("month")
    weekly = C.smoothed(series).where(F.col("date") >= F.lit(first_month))
    overwrite_partitions(weekly.withColumn("month", month_start("date")),
                         f"{state}/concentration", ["month"])


def refresh(spark: SparkSession, tables: Tables, state: str,
            batch_span: dt.timedelta = dt.timedelta(days=365),
            max_batches: int | None = None) -> DataFrame:
    """Process every batch of rows loaded after the last committed bound and return the
    concentration table. ``max_batches`` stops early (as a scheduler would between runs)."""
    state = state.rstrip("/")
    last = last_commit(spark, state)
    bounds = tables.provider_daily("loaded_at").agg(
        F.min("loaded_at").alias("lo"), F.max("loaded_at").alias("hi")).first()
    if bounds.hi is None:
        return concentration_table(spark, state)
    owners = owners_checksum(tables.providers("storage_provider_id", "owner_id"))

    def commit(batch: int, upto: dt.datetime) -> None:
        write_table(spark.createDataFrame([(batch, upto, owners)], COMMIT_SCHEMA),
                    f"{state}/commits", mode="append")

    batch, start = last.batch, last.upto or bounds.lo - dt.timedelta(microseconds=1)
    if last.upto is not None and last.owners != owners:
        recompute(spark, tables, state, None)
        batch += 1
        commit(batch, start)
    done = 0
    while start < bounds.hi and (max_batches is None or done < max_batches):
        planned = read_if_exists(spark, f"{state}/planned")
        begun = None if planned is None else planned.where(F.col("upto") > F.lit(start)).orderBy("batch").first()
        if begun is None:
            batch, hi = batch + 1, min(start + batch_span, bounds.hi)
            write_table(spark.createDataFrame([(batch, hi)], PLAN_SCHEMA), f"{state}/planned", mode="append")
        else:
            batch, hi = begun.batch, begun.upto
        store_sums(tables, state, batch, start, hi)
        recompute(spark, tables, state, batch)
        commit(batch, hi)
        start, done = hi, done + 1
    return concentration_table(spark, state)


def concentration_table(spark: SparkSession, state: str) -> DataFrame:
    table = read_if_exists(spark, f"{state}/concentration")
    if table is None:
        return spark.createDataFrame([], "date DATE, top1 DOUBLE, top5 DOUBLE, top10 DOUBLE, "
                                         "owners_daily BIGINT, owners_30d DOUBLE")
    return table.select("date", "top1", "top5", "top10", "owners_daily", "owners_30d")
