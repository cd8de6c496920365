"""The daily report run: compute every result from the input tables, write each as a
whole table, and return the run's metadata row.

Owner-day totals are computed once and checkpointed to the cluster's shared checkpoint
folder; the weekly concentration series and the monthly owner totals are both rolled up
from them, so the fact table is scanned and joined once. Every output is written with
``overwrite``, so a rerun after a stop replaces each table whole."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlens.functions.expressions import day_label, month_start
from chainlens.plans import concentration as C
from chainlens.plans import nakamoto as N
from chainlens.plans import security as S
from chainlens.plans import summary as Y
from chainlens.sources import cost_sheet as sheet
from chainlens.sources.sinks import ensure_checkpoint_dir, write_documents, write_table
from chainlens.sources.tables import Tables

RESULTS = ("concentration", "nakamoto", "security", "decentralization_summary",
           "security_summary", "series_export", "metadata")
EN_DASH_SEP = " \u2013 "  # space, en dash, space


def _range(df: DataFrame) -> DataFrame:
    return df.agg(F.concat(day_label(F.min("date")), F.lit(EN_DASH_SEP),
                           day_label(F.max("date"))).alias("r"))


def run(spark: SparkSession, tables: Tables, out_dir: str,
        now: dt.datetime | None = None, with_sheet: bool = True) -> DataFrame:
    """Write concentration, nakamoto, security, both summaries and metadata under
    ``out_dir`` (one Parquet table each), the chart export as one JSON document per
    series, and return the metadata row."""
    now = (now or dt.datetime.now(dt.timezone.utc)).astimezone(dt.timezone.utc)
    out = out_dir.rstrip("/")
    ensure_checkpoint_dir(spark)

    daily = tables.provider_daily("date", "storage_provider_id", "block_rewards_fil")
    providers = tables.providers("storage_provider_id", "owner_id")
    owner_day = C.owner_day_rewards(C.owner_provider_join(daily, providers)).checkpoint()

    concentration = C.smoothed(C.top_n_share_daily(owner_day))
    monthly = owner_day.groupBy(month_start("date").alias("month"), "owner_id").agg(
        F.sum("rewards").alias("rewards"))
    network = tables.network_daily("date", "locked_fil", "pledge_collateral_fil")
    clean = (S.cost_sheet_clean(sheet.scan(sheet.read_sheet(spark, tables.path("cost_sheet"))))
             if with_sheet else None)

    # the series are one row per week or month: each is written in date order
    write_table(concentration.orderBy("date"), f"{out}/concentration")
    write_table(N.nakamoto_monthly(monthly).orderBy("month"), f"{out}/nakamoto")
    # repeated dates keep the order of the sheet
    security = S.security_series(network, clean)
    in_order = security.withColumn("place", F.monotonically_increasing_id()).orderBy("date", "place").drop("place")
    write_table(in_order, f"{out}/security")

    conc_w = spark.read.parquet(f"{out}/concentration")
    nk_w = spark.read.parquet(f"{out}/nakamoto")
    sec_w = spark.read.parquet(f"{out}/security")
    write_table(Y.decentralization_summary(conc_w, nk_w), f"{out}/decentralization_summary")
    write_table(Y.security_summary(sec_w), f"{out}/security_summary")
    write_documents(Y.series_export(conc_w, nk_w, security), f"{out}/series_export", "series")

    metadata = spark.range(1).select(
        F.lit(now.strftime("%Y-%m-%d %H:%M UTC")).alias("generated_at"),
        _range(conc_w).scalar().alias("dec_range"),
        _range(sec_w).scalar().alias("atk_range"),
        F.lit("csv" if with_sheet else "approx").alias("atk_method"))
    write_table(metadata, f"{out}/metadata")
    return spark.read.parquet(f"{out}/metadata")
