"""Exact medians: per group over any number of rows, and running over a series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainlens.operators.ranking import rank_with_running_total


def group_median(df: DataFrame, by: Sequence[str], value: str, entity: str) -> DataFrame:
    """The middle ``value`` of each group, or the mean of the middle two; values are not null.

    Values are ranked and only the middle ones kept, so no group is held in memory; ``entity``
    tells equal values apart. A group can be spread over tasks as in every ranking."""
    ranked = rank_with_running_total(df.select(*by, value, entity), by, value, entity)
    middle = (F.abs(2 * F.col("rank") - F.col("members") - 1) <= 1)
    return ranked.where(middle).groupBy(*by).agg(F.avg(value).alias(value))


def running_median(value: str, order: str) -> Column:
    """Median of all values up to each row of a calendar-sized series."""
    return F.percentile(value, F.lit(0.5)).over(
        Window.orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow))
