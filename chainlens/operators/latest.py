"""Pick one version per key, as an aggregation.

``max(struct(order..., payload...))`` keeps the row with the greatest ordering tuple; the
aggregate is computed partially before the shuffle, so repeated versions of a hot key
collapse on the map side instead of travelling to one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
                   count_as: str | None = None) -> DataFrame:
    """One row per key: the row whose ``order`` tuple is greatest (struct ordering, a NULL
    field below any value); remaining columns break exact ties. Optionally counts rows."""
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    payload = [c for c in df.columns if c not in keys]
    ordered = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order_cols)],
                       *[F.col(c) for c in payload])
    aggs = [F.max(ordered).alias("_pick")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    out = df.groupBy(*keys).agg(*aggs)
    cols = [F.col(k) for k in keys] + [F.col(f"_pick.{c}").alias(c) for c in payload]
    if count_as:
        cols.append(F.col(count_as))
    return out.select(cols)


def earliest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
                     count_as: str | None = None) -> DataFrame:
    """Like :func:`latest_per_key` but keeps the smallest ``order`` tuple."""
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    payload = [c for c in df.columns if c not in keys]
    ordered = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order_cols)],
                       *[F.col(c) for c in payload])
    aggs = [F.min(ordered).alias("_pick")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    out = df.groupBy(*keys).agg(*aggs)
    cols = [F.col(k) for k in keys] + [F.col(f"_pick.{c}").alias(c) for c in payload]
    if count_as:
        cols.append(F.col(count_as))
    return out.select(cols)
