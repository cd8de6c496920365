"""Ranking inside a period with running totals, and the measures built on it.

Input rows are already aggregated to one row per (period, entity), so a period's window
holds that period's entities (owners, providers), never raw fact rows. By default the
window partitions by the period keys: one shuffle, then every period sorts independently.

Setting ``spark.chainlens.rankSlices`` to N switches every ranking to the range-sliced
form, which spreads even a single huge period over N tasks (see
:func:`sliced_rank_with_running_total`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RANK_SLICES_CONF = "spark.chainlens.rankSlices"


def configured_slices(df: DataFrame) -> int | None:
    value = df.sparkSession.conf.get(RANK_SLICES_CONF, None)
    return int(value) if value else None

from chainlens.functions.expressions import percent_of
from chainlens.sources.sinks import ensure_checkpoint_dir


def rank_order(value: str, entity: str) -> list[Column]:
    """Value descending with NULLs last; ties by entity ascending with a NULL entity last."""
    return [F.col(value).desc_nulls_last(), F.col(entity).asc_nulls_last()]


def rank_with_running_total(df: DataFrame, by: Sequence[str], value: str, entity: str,
                            rank: str = "rank", running: str = "running",
                            total: str = "total", members: str = "members",
                            slices: int | None = None) -> DataFrame:
    """Add the entity's rank (1..n, no gaps), the running sum of ``value`` through that
    rank (NULLs skipped), the period total and the number of entities in the period.

    With ``slices`` (or the session setting ``spark.chainlens.rankSlices``) the ranking is
    spread over that many tasks even when one period holds all rows (see
    :func:`sliced_rank_with_running_total`)."""
    slices = slices or configured_slices(df)
    if slices:
        return sliced_rank_with_running_total(df, by, value, entity, slices, rank, running,
                                              total, members)
    ordered = Window.partitionBy(*by).orderBy(*rank_order(value, entity))
    whole = Window.partitionBy(*by)
    return (df
            .withColumn(rank, F.row_number().over(ordered).cast("long"))
            .withColumn(running, F.sum(value).over(
                ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
            .withColumn(total, F.sum(value).over(whole))
            .withColumn(members, F.count(F.lit(1)).over(whole)))


def sliced_rank_with_running_total(df: DataFrame, by: Sequence[str], value: str, entity: str,
                                   slices: int, rank: str = "rank", running: str = "running",
                                   total: str = "total", members: str = "members"
                                   ) -> DataFrame:
    """Rank and running total without putting a whole period in one task.

    1. Range-partition by (period, value desc, entity) into ``slices`` partitions: the
       partitioner samples the full sort key, so even a value shared by many entities is
       split by entity, and partition ids follow the sort order.
    2. Rank and sum locally inside each (period, slice).
    3. Per (period, slice) counts and sums form a table of at most ``slices`` + periods
       rows; a window over it gives each slice the count and sum of the slices before it.
    4. Broadcast that bounded table back and add the offsets.

    The range partitioner draws its sample anew on every evaluation, so the sliced rows are
    written once with a reliable checkpoint and both branches read the same slices.
    """
    ensure_checkpoint_dir(df.sparkSession)
    order = rank_order(value, entity)
    ranged = (df.repartitionByRange(slices, *[F.col(b) for b in by], *order)
              .withColumn("_slice", F.spark_partition_id())
              .checkpoint())
    local = Window.partitionBy(*by, "_slice").orderBy(*order)
    ranked = (ranged
              .withColumn("_lrank", F.row_number().over(local).cast("long"))
              .withColumn("_lsum", F.sum(value).over(
                  local.rowsBetween(Window.unboundedPreceding, Window.currentRow))))
    stats = ranked.groupBy(*by, "_slice").agg(F.count(F.lit(1)).alias("_n"),
                                               F.sum(value).alias("_s"))
    before = Window.partitionBy(*by).orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1)
    period = Window.partitionBy(*by)
    offsets = stats.select(
        *by, "_slice",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off_n"),
        F.sum("_s").over(before).alias("_off_s"),
        F.sum("_s").over(period).alias(total),
        F.sum("_n").over(period).alias(members))
    joined = ranked.join(F.broadcast(offsets), [*by, "_slice"])
    run = F.when(F.col("_off_s").isNull() & F.col("_lsum").isNull(), F.lit(None)).otherwise(
        F.coalesce(F.col("_off_s"), F.lit(0)) + F.coalesce(F.col("_lsum"), F.lit(0)))
    return joined.select(*df.columns,
                         (F.col("_off_n") + F.col("_lrank")).alias(rank),
                         run.cast(df.schema[value].dataType).alias(running),
                         F.col(total), F.col(members))


def cumulative_share(df: DataFrame, by: Sequence[str], value: str, entity: str,
                     slices: int | None = None) -> DataFrame:
    """Adds ``rank``, ``cum_pct`` (100 * running / total, NULL for a 0 or NULL total),
    ``share`` (this entity's percent) and ``members``."""
    ranked = rank_with_running_total(df, by, value, entity, slices=slices)
    return (ranked
            .withColumn("cum_pct", percent_of("running", "total"))
            .withColumn("share", percent_of(value, "total")))


def crossing_rank(rank: str, cum_pct: str, threshold: float) -> Column:
    """Aggregate: the smallest rank whose cumulative percent reaches ``threshold`` (>=)."""
    return F.min(F.when(F.col(cum_pct) >= F.lit(float(threshold)), F.col(rank)))


def coefficient(df: DataFrame, by: Sequence[str], value: str, entity: str,
                thresholds: Sequence[float] = (33.0,)) -> DataFrame:
    """Nakamoto coefficient per period: one column ``nk_<t>`` per threshold plus
    ``members``. The aggregation reuses the window's partitioning, so it adds no shuffle."""
    shares = cumulative_share(df, by, value, entity)
    aggs = [crossing_rank("rank", "cum_pct", t).alias(f"nk_{_tag(t)}") for t in thresholds]
    return shares.groupBy(*by).agg(*aggs, F.max("members").alias("members"))


def top_n_shares(df: DataFrame, by: Sequence[str], value: str, entity: str,
                 ns: Sequence[int] = (1, 5, 10)) -> DataFrame:
    """Per period, ``top<N>`` = sum of the shares of ranks 1..N, ranks beyond N adding 0
    (so NULL only when every term is NULL), and ``members``."""
    shares = cumulative_share(df, by, value, entity)
    aggs = [F.sum(F.when(F.col("rank") <= F.lit(n), F.col("share")).otherwise(F.lit(0.0)))
            .alias(f"top{n}") for n in ns]
    return shares.groupBy(*by).agg(*aggs, F.count(F.lit(1)).alias("members"))


def _tag(t: float) -> str:
    return str(int(t)) if float(t).is_integer() else str(t).replace(".", "_")
