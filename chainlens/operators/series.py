"""Time-series operators over day- or month-grain series.

These run on series with one row per period (per series key), i.e. on aggregates whose
size follows the calendar, not the fact tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def trailing_mean(df: DataFrame, order: str, columns: Sequence[str], rows: int = 30,
                  by: Sequence[str] = (), suffix: str = "", count_as: str | None = None
                  ) -> DataFrame:
    """Mean over the current row and the ``rows - 1`` rows before it (rows, not days;
    fewer at the start; NULLs skipped). ``by`` keys give independent series."""
    w = Window.partitionBy(*by).orderBy(order).rowsBetween(-(rows - 1), Window.currentRow)
    out = df
    for c in columns:
        out = out.withColumn(c + suffix, F.avg(c).over(w))
    if count_as:
        out = out.withColumn(count_as, F.count(F.lit(1)).over(w))
    return out


def day_span(df: DataFrame, date_col: str, out: str = "date") -> DataFrame:
    """Every calendar day from the least to the greatest ``date_col``, one row each."""
    bounds = df.agg(F.min(date_col).alias("lo"), F.max(date_col).alias("hi"))
    return bounds.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias(out))


def month_span(df: DataFrame, month_col: str, out: str = "month") -> DataFrame:
    """Every calendar month (first days) from the least to the greatest ``month_col``."""
    bounds = df.agg(F.min(month_col).alias("lo"), F.max(month_col).alias("hi"))
    return bounds.select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias(out))


def runs_of_days(days: DataFrame, date_col: str = "date") -> DataFrame:
    """Group consecutive days into runs: adds ``run_start`` and ``run_days``.

    Consecutive days share ``date - row_number``; the window runs over the listed days
    only (a calendar-sized series)."""
    ordered = Window.orderBy(date_col)
    keyed = days.withColumn(
        "_run", F.date_sub(F.col(date_col), F.row_number().over(ordered)))
    run = Window.partitionBy("_run")
    return (keyed.withColumn("run_start", F.min(date_col).over(run))
            .withColumn("run_days", F.count(F.lit(1)).over(run).cast("long"))
            .drop("_run"))


def as_of(left: DataFrame, right: DataFrame, on: str, right_columns: Sequence[str],
          by: Sequence[str] = (), right_on_as: str | None = None) -> DataFrame:
    """As-of lookup: each left row gets the right row with the greatest ``on`` value at or
    before its own (NULLs when there is none).

    Both sides are unioned and a single ordered pass carries the last right row forward
    (``last(..., ignorenulls)``); no pairwise join is formed. A right row at the same
    ``on`` value sorts before the left row so "at or before" holds.
    """
    right_on_as = right_on_as or f"{on}_matched"
    packed = F.struct(*[F.col(c) for c in right_columns], F.col(on).alias(right_on_as))
    lcols = [c for c in left.columns]
    l = left.select(*[F.col(c) for c in lcols], F.lit(1).alias("_side"),
                    F.lit(None).cast(right.select(packed.alias("p")).schema["p"].dataType)
                    .alias("_r"))
    r_extra = [F.lit(None).cast(left.schema[c].dataType).alias(c)
               for c in lcols if c != on and c not in by]
    r = right.select(*[F.col(k) for k in by], F.col(on), *r_extra,
                     F.lit(0).alias("_side"), packed.alias("_r")).select(*lcols, "_side", "_r")
    w = (Window.partitionBy(*by).orderBy(F.col(on), F.col("_side"))
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    carried = l.unionByName(r).withColumn("_m", F.last("_r", ignorenulls=True).over(w))
    out_cols = [F.col(c) for c in lcols] + [F.col(f"_m.{c}").alias(c) for c in right_columns]
    return carried.where(F.col("_side") == 1).select(*out_cols, F.col(f"_m.{right_on_as}")
                                                     .alias(right_on_as))
