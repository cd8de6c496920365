"""Consensus security: approximate attack cost from network totals, the cleaned
spreadsheet series, its extension with newer network data, and companion views."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainlens.operators.medians import group_median, running_median
from chainlens.operators.series import as_of
from chainlens.functions.expressions import (
    THURSDAY, attack_factor, is_finite, month_label, month_start, on_weekday, parse_iso_date,
    parse_number, round_half_even)

# First Thursday considered by the approximate security series.
SECURITY_START = dt.date(2020, 10, 1)
ATTACK_SHARE = 33.0
SHARE_CURVE = (20, 33, 50, 67)
MILLION = 1e6
SHEET_ERROR = "#DIV/0!"


# ---------------------------------------------------------------- approximation

def approx_columns(locked: Column, pledge: Column, share: float = ATTACK_SHARE,
                   rounded: bool = True) -> list[Column]:
    """cost_m = pledge * s/(100-s) / 1e6, tvl_m = locked / 1e6,
    roi = locked / (pledge * s/(100-s)) from unrounded values, NULL for a 0 or NULL pledge."""
    factor = F.lit(attack_factor(share))
    cost = pledge * factor / F.lit(MILLION)
    tvl = locked / F.lit(MILLION)
    roi = F.try_divide(locked, pledge * factor)
    r = round_half_even if rounded else (lambda c: c)
    return [r(cost).alias("cost_m"), r(tvl).alias("tvl_m"), r(roi).alias("roi")]


def attack_cost_approx(network: DataFrame, share: float = ATTACK_SHARE,
                       weekday: int = THURSDAY, start: dt.date = SECURITY_START) -> DataFrame:
    """Weekly approximate security series; every network row on the weekday counts, so
    repeated dates repeat. The literal start date reaches the Parquet scan as a pushed
    filter."""
    rows = network.where((F.col("date") >= F.lit(start)) & on_weekday("date", weekday))
    return rows.select("date", *approx_columns(F.col("locked_fil"),
                                               F.col("pledge_collateral_fil"), share=share),
                       F.lit("approx").alias("method"))


def attack_cost_daily(network_current: DataFrame, start: dt.date = SECURITY_START,
                      rounded: bool = True) -> DataFrame:
    rows = network_current.where(F.col("date") >= F.lit(start))
    return rows.select("date", *approx_columns(F.col("locked_fil"),
                                               F.col("pledge_collateral_fil"),
                                               rounded=rounded))


def attack_cost_share_curve(network: DataFrame, shares: Sequence[int] = SHARE_CURVE,
                            weekday: int = THURSDAY,
                            start: dt.date = SECURITY_START) -> DataFrame:
    rows = network.where((F.col("date") >= F.lit(start)) & on_weekday("date", weekday))
    per_share = [F.struct(F.lit(int(s)).alias("share"),
                          *approx_columns(F.col("locked_fil"), F.col("pledge_collateral_fil"),
                                          share=float(s))) for s in shares]
    return rows.select("date", F.explode(F.array(*per_share)).alias("c")).select(
        "date", "c.share", "c.cost_m", "c.tvl_m", "c.roi")


def security_monthly_means(daily_unrounded: DataFrame) -> DataFrame:
    out = daily_unrounded.groupBy(month_start("date").alias("m")).agg(
        F.avg("cost_m").alias("cost_m"), F.avg("tvl_m").alias("tvl_m"),
        F.avg("roi").alias("roi"), F.count(F.lit(1)).alias("days"))
    return out.select(month_label("m").alias("month"),
                      *[round_half_even(c).alias(c) for c in ("cost_m", "tvl_m", "roi")],
                      "days")


def roi_week_over_week(daily_rounded: DataFrame, weekday: int = THURSDAY) -> DataFrame:
    """Change of ratio and cost between consecutive weekday rows (a weekly series)."""
    weekly = daily_rounded.where(on_weekday("date", weekday))
    w = Window.orderBy("date")
    prev_cost = F.lag("cost_m").over(w)
    return weekly.select(
        "date", F.lag("date").over(w).alias("prev_date"), "roi",
        (F.col("roi") - F.lag("roi").over(w)).alias("roi_change"),
        F.try_divide(F.lit(100.0) * (F.col("cost_m") - prev_cost), prev_cost)
        .alias("cost_change_pct"))


def locked_share_of_supply(network_current: DataFrame) -> DataFrame:
    return network_current.select(
        "date",
        F.try_divide(F.lit(100.0) * F.col("locked_fil"), F.col("circulating_supply_fil"))
        .alias("locked_pct"),
        F.try_divide(F.lit(100.0) * F.col("pledge_collateral_fil"), F.col("locked_fil"))
        .alias("pledge_pct"))


def tvl_moving_average(network_current: DataFrame, rows: int = 30) -> DataFrame:
    w = Window.orderBy("date").rowsBetween(-(rows - 1), Window.currentRow)
    return network_current.select(
        "date", F.avg("locked_fil").over(w).alias("locked_30"),
        F.avg("pledge_collateral_fil").over(w).alias("pledge_30"),
        F.count(F.lit(1)).over(w).alias("rows_in_window"))


# ---------------------------------------------------------------- spreadsheet

def _rejection(scan: DataFrame, weekday: int | None) -> tuple[DataFrame, Column]:
    """Parsed sheet fields and the first rule each row fails (NULL when it is kept). Without a
    weekday every day is kept."""
    parsed = scan.select(
        "state_time", "cost_raw", "tvl_raw", "roi_raw",
        parse_number("cost_raw").alias("cost"),
        parse_number("tvl_raw").alias("tvl"),
        F.when((F.col("roi_raw") == "") | (F.col("roi_raw") == SHEET_ERROR), F.lit(None)
               .cast("double")).otherwise(parse_number("roi_raw")).alias("roi"),
        parse_iso_date("state_time").alias("date"))
    roi_given = (F.col("roi_raw") != "") & (F.col("roi_raw") != SHEET_ERROR)
    reason = (F.when(F.col("state_time") == "", F.lit("blank_date"))
              .when(F.col("cost_raw") == "", F.lit("blank_cost"))
              .when(F.col("cost_raw") == SHEET_ERROR, F.lit("error_cost"))
              .when(F.col("cost").isNull() | ~is_finite("cost"), F.lit("bad_cost"))
              .when(F.col("tvl").isNull() | ~is_finite("tvl"), F.lit("bad_tvl"))
              .when(roi_given & (F.col("roi").isNull() | ~is_finite("roi")), F.lit("bad_roi"))
              .when(F.col("date").isNull(), F.lit("bad_date")))
    if weekday is not None:
        reason = reason.when(~on_weekday("date", weekday), F.lit("not_thursday"))
    return parsed, reason


def cost_sheet_clean(scan: DataFrame, weekday: int | None = THURSDAY) -> DataFrame:
    """Typed weekly series from the sheet: cost in millions, absolute TVL (already in
    millions), ROI as given; each rounded half-even to 2 decimals; method 'csv'."""
    parsed, reason = _rejection(scan, weekday)
    kept = parsed.where(reason.isNull())
    return kept.select(
        "date",
        round_half_even(F.col("cost") / F.lit(MILLION)).alias("cost_m"),
        round_half_even(F.abs("tvl")).alias("tvl_m"),
        round_half_even("roi").alias("roi"),
        F.lit("csv").alias("method"))


def cost_sheet_rejects(scan: DataFrame, weekday: int = THURSDAY) -> DataFrame:
    parsed, reason = _rejection(scan, weekday)
    return parsed.select("state_time", "cost_raw", "tvl_raw", "roi_raw",
                         reason.alias("reason")).where(F.col("reason").isNotNull())


def cost_sheet_duplicate_days(clean: DataFrame) -> DataFrame:
    out = clean.groupBy("date").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.countDistinct(F.struct("cost_m", "tvl_m", "roi")).alias("distinct_values"))
    return out.where(F.col("row_count") > 1).withColumn(
        "agree", F.col("distinct_values") == 1)


def cost_series_extended(clean: DataFrame, network: DataFrame,
                         weekday: int = THURSDAY) -> DataFrame:
    """Sheet rows unchanged, then one row per later network weekday row, scaling the
    anchor cost (the sheet row with the greatest date; ties by cost, then TVL) by TVL's
    change since the anchor.

    The anchor is a global aggregate, so it is exactly one row (NULL fields for an empty
    sheet); it is broadcast and joined on ``date > anchor date``, which also gives an
    empty extension when the sheet is empty."""
    anchor = clean.agg(F.max(F.struct("date", "cost_m", "tvl_m")).alias("a")).select(
        F.col("a.date").alias("d0"), F.col("a.cost_m").alias("c0"), F.col("a.tvl_m").alias("t0"))
    weekly = network.where(on_weekday("date", weekday)).select(
        "date", round_half_even(F.col("locked_fil") / F.lit(MILLION)).alias("tvl_m"))
    later = weekly.join(F.broadcast(anchor), F.col("date") > F.col("d0"))
    cost = F.when(F.col("tvl_m").isNull(), F.lit(None).cast("double")).when(
        F.col("t0") == 0, F.col("c0")).otherwise(
        round_half_even(F.col("c0") * (F.col("tvl_m") / F.col("t0"))))
    extended = later.select("date", cost.alias("cost_m"), "tvl_m").select(
        "date", "cost_m", "tvl_m",
        F.when(F.col("cost_m") > 0, round_half_even(F.col("tvl_m") / F.col("cost_m")))
        .alias("roi"), F.lit("csv").alias("method"))
    return clean.select("date", "cost_m", "tvl_m", "roi", "method").unionByName(extended)


def security_series(network: DataFrame, clean_sheet: DataFrame | None) -> DataFrame:
    """Spreadsheet-based series when a sheet is supplied, else the approximation."""
    if clean_sheet is None:
        return attack_cost_approx(network)
    return cost_series_extended(clean_sheet, network)


def cost_sheet_vs_approx(clean: DataFrame, approx: DataFrame) -> DataFrame:
    s = clean.select("date", F.col("cost_m").alias("sheet_cost_m"),
                     F.col("tvl_m").alias("sheet_tvl_m"))
    a = approx.select("date", F.col("cost_m").alias("approx_cost_m"),
                      F.col("tvl_m").alias("approx_tvl_m"))
    return s.join(a, "date").select(
        "date", "sheet_cost_m", "approx_cost_m", "sheet_tvl_m", "approx_tvl_m",
        F.try_divide(F.col("sheet_cost_m"), F.col("approx_cost_m")).alias("cost_ratio"))


def calibration_fit(clean: DataFrame, network_current: DataFrame) -> DataFrame:
    """Least-squares line of sheet cost (millions) on network pledge (millions), with
    intercept, from Spark's regression aggregates: one row, NULLs if x is constant."""
    train = clean.join(network_current.select("date", "pledge_collateral_fil"), "date").where(
        F.col("cost_m").isNotNull() & F.col("pledge_collateral_fil").isNotNull())
    x = F.col("pledge_collateral_fil") / F.lit(MILLION)
    y = F.col("cost_m")
    return train.agg(F.regr_slope(y, x).alias("slope"),
                     F.regr_intercept(y, x).alias("intercept"),
                     F.regr_r2(y, x).alias("r2"),
                     F.count(F.lit(1)).alias("n"))


# ---------------------------------------------------------------- spreadsheet's method

SECTORS_PER_PIB = 2 ** 50 / 2 ** 35   # 32 GiB sectors in one PiB
SECTORS_PER_EIB = 2 ** 60 / 2 ** 35   # 32 GiB sectors in one EiB


def daily_pledge_per_sector(reports_current: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per day, the median initial pledge per 32 GiB sector of quality-adjusted power over
    reporting providers with positive power, from a mergeable quantile sketch."""
    per_sector = reports_current.where(
        (F.col("quality_adj_power_pib") > 0) & F.col("initial_pledge_fil").isNotNull()
    ).select("date", (F.col("initial_pledge_fil")
                      / (F.col("quality_adj_power_pib") * F.lit(SECTORS_PER_PIB)))
             .alias("pledge_per_sector"))
    return per_sector.groupBy("date").agg(
        F.percentile_approx("pledge_per_sector", 0.5, accuracy).alias("daily_pledge_per_sector"))


def expanding_median_attack_cost(reports_current: DataFrame, network_current: DataFrame,
                                 clean_scan: DataFrame | None = None,
                                 share: float = ATTACK_SHARE,
                                 accuracy: int = 10_000) -> DataFrame:
    """Attack cost the way the spreadsheet builds it: the 32 GiB sectors an attacker must
    add to hold ``share`` percent of quality-adjusted power, times the expanding median of
    the initial pledge per 32 GiB sector.

    * Per day, the pledge per sector of every reporting provider with positive power is
      summarized by a mergeable quantile sketch (``percentile_approx``), so no day's
      providers are gathered in one place.
    * The expanding median runs over those daily values in date order (one row per day).
    * Sectors needed = share / (100 - share) x network quality-adjusted power in sectors.

    The sheet's own cost (millions) is joined on date for comparison when given."""
    daily = daily_pledge_per_sector(reports_current, accuracy)
    expanding = daily.withColumn("median_pledge_per_sector", running_median("daily_pledge_per_sector", "date"))
    sectors = network_current.select(
        "date", (F.col("quality_adj_power_eib") * F.lit(SECTORS_PER_EIB)
                 * F.lit(attack_factor(share))).alias("attack_sectors"))
    out = sectors.join(expanding, "date").select(
        "date", "attack_sectors", "daily_pledge_per_sector", "median_pledge_per_sector",
        (F.col("attack_sectors") * F.col("median_pledge_per_sector") / F.lit(MILLION))
        .alias("cost_m"))
    if clean_scan is not None:
        sheet_cost = clean_scan.select(
            parse_iso_date("state_time").alias("date"),
            (parse_number("cost_raw") / F.lit(MILLION)).alias("sheet_cost_m")
        ).where(F.col("date").isNotNull() & F.col("sheet_cost_m").isNotNull())
        sheet_cost = sheet_cost.groupBy("date").agg(F.max("sheet_cost_m").alias("sheet_cost_m"))
        out = out.join(sheet_cost, "date", "left")
    return out


def cost_sheet_vs_expanding_median(clean_days: DataFrame, reports_current: DataFrame,
                                   network_current: DataFrame) -> DataFrame:
    """The sheet's attack cost beside the same method rebuilt from reports, per sheet row.

    A day's median is the exact median pledge per 32 GiB sector over the reports with finite
    pledge and power above zero. The rebuilt cost takes the median of all daily medians up to
    the row's day, times the sectors that an attacker has to add."""
    pledge, power = F.col("initial_pledge_fil"), F.col("quality_adj_power_pib")
    per_sector = reports_current.where(is_finite(pledge) & is_finite(power) & (power > 0)).select(
        "date", "storage_provider_id", (pledge / (power * F.lit(SECTORS_PER_PIB))).alias("median_pledge_fil"))
    daily = group_median(per_sector, ["date"], "median_pledge_fil", "storage_provider_id")
    expanding = daily.select("date", running_median("median_pledge_fil", "date").alias("median_pledge_fil"))
    rows = clean_days.select("date", F.col("cost_m").alias("sheet_cost_m")).join(
        network_current.select("date", (F.col("quality_adj_power_eib") * F.lit(SECTORS_PER_EIB)
                                        * F.lit(attack_factor(ATTACK_SHARE))).alias("attack_sectors")), "date")
    rebuilt = F.col("attack_sectors") * F.col("median_pledge_fil") / F.lit(MILLION)
    return as_of(rows, expanding, "date", ["median_pledge_fil"]).select(
        "date", "sheet_cost_m", "attack_sectors", "median_pledge_fil", rebuilt.alias("rebuilt_cost_m"),
        F.try_divide(F.col("sheet_cost_m"), rebuilt).alias("cost_ratio"))
