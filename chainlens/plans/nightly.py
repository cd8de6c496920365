"""The nightly load: all raw tables into their curated tables, with a manifest.

A run has a name, such as its date, and writes into a folder of its own. After each table is
written, one manifest row says what was read, rejected, superseded and written. A run that was
stopped goes on under its name: tables with a manifest row are left as they are, a table that
was cut off is written anew. Readers follow the latest run whose manifest is complete, so they
never see a half-finished one."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlens.functions.expressions import utc_date
from chainlens.plans import curation, security
from chainlens.sources import cost_sheet
from chainlens.sources.sinks import read_if_exists, write_table
from chainlens.sources.tables import Tables

MANIFEST = ("table_name STRING, rows_read BIGINT, rows_rejected BIGINT, rows_superseded BIGINT, "
            "rows_written BIGINT, last_date DATE")


class Load(NamedTuple):
    """How a raw table becomes a curated one, which rows it rejects, and its latest day."""

    curate: Callable[[DataFrame], DataFrame]
    last_date: Column
    rejects: Callable[[DataFrame], DataFrame] | None = None


def loads() -> dict[str, Load]:
    date = F.col("date")
    return {
        "provider_daily": Load(curation.provider_daily_current, date, curation.provider_daily_quarantine),
        "providers": Load(lambda raw: curation.providers_current(raw).select(
            "storage_provider_id", "owner_id", "worker_id", "updated_at", "records"), utc_date("updated_at")),
        "network_daily": Load(curation.network_daily_current, date),
        "cost_sheet": Load(lambda raw: security.cost_sheet_clean(cost_sheet.scan(raw)), date,
                           lambda raw: security.cost_sheet_rejects(cost_sheet.scan(raw))),
        "won_blocks": Load(curation.won_blocks_current, utc_date("block_time")),
    }


def load_table(tables: Tables, name: str, folder: str) -> None:
    """Write one curated table, its rejects if it has rules, and last its manifest row."""
    spark, load = tables.spark, loads()[name]
    raw = tables.read(name)
    write_table(load.curate(raw), f"{folder}/{name}")
    rejected = 0
    if load.rejects:
        write_table(load.rejects(raw), f"{folder}/{name}_rejects")
        rejected = spark.read.parquet(f"{folder}/{name}_rejects").count()
    written = spark.read.parquet(f"{folder}/{name}").agg(
        F.count(F.lit(1)).alias("rows"), F.max(load.last_date).alias("last")).first()
    read = raw.count()
    row = (name, read, rejected, read - rejected - written.rows, written.rows, written.last)
    write_table(spark.createDataFrame([row], MANIFEST).coalesce(1), f"{folder}/manifest/{name}")


def manifest(spark: SparkSession, folder: str) -> DataFrame | None:
    """One row per table of a complete run, or None."""
    parts = [read_if_exists(spark, f"{folder}/manifest/{name}") for name in loads()]
    if any(part is None for part in parts):
        return None
    whole = parts[0]
    for part in parts[1:]:
        whole = whole.unionByName(part)
    return whole


def refresh(tables: Tables, out: str, run: str) -> DataFrame:
    """Load every table that run ``run`` has not loaded yet and return its manifest."""
    spark, folder = tables.spark, f"{out.rstrip('/')}/{run}"
    for name in loads():
        if read_if_exists(spark, f"{folder}/manifest/{name}") is None:
            load_table(tables, name, folder)
    write_table(spark.createDataFrame([(run,)], "run STRING"), f"{out.rstrip('/')}/finished/{run}")
    return manifest(spark, folder)


def curated(spark: SparkSession, out: str, name: str) -> DataFrame:
    """A curated table, or one of the ``_rejects``, of the finished run with the greatest name."""
    run = spark.read.parquet(f"{out.rstrip('/')}/finished/*").agg(F.max("run")).first()[0]
    return spark.read.parquet(f"{out.rstrip('/')}/{run}/{name}")
