"""Monthly owner rankings: owner-month totals, cumulative shares, the Nakamoto
coefficient and its variants, and whole-distribution concentration indices."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlens.functions.expressions import month_label, month_start
from chainlens.operators.ranking import coefficient, cumulative_share, rank_with_running_total

THRESHOLD = 33.0
SWEEP = (33, 50, 51, 67)


def owner_totals_monthly(joined: DataFrame) -> DataFrame:
    """Rewards per (calendar month, owner); ``month`` is the month's first day."""
    return joined.groupBy(month_start("date").alias("month"), "owner_id").agg(
        F.sum("block_rewards_fil").alias("rewards"))


def totals_by(df: DataFrame, period: str, entity: str, value: str) -> DataFrame:
    """Sum ``value`` per (period, entity) where period is 'date' or 'month'."""
    p = F.col("date") if period == "date" else month_start("date")
    return df.groupBy(p.alias(period), entity).agg(F.sum(value).alias("value"))


def cumulative_share_monthly(monthly: DataFrame) -> DataFrame:
    ranked = cumulative_share(monthly, ["month"], "rewards", "owner_id")
    return ranked.select(month_label("month").alias("month"), "owner_id", "rewards",
                         F.col("rank").alias("owner_rank"), "cum_pct",
                         F.col("members").cast("long").alias("owners"))


def owner_share_rank_monthly(monthly: DataFrame) -> DataFrame:
    """Each owner's percent of the month's rewards and its rank within the month
    (rewards descending, NULLs last, ties by owner id, NULL owner last)."""
    ranked = cumulative_share(monthly, ["month"], "rewards", "owner_id")
    return ranked.select(month_label("month").alias("month"), "owner_id", "rewards", "share",
                         F.col("rank").alias("owner_rank"))


def nakamoto(totals: DataFrame, period: str, entity: str, value: str,
             threshold: float = THRESHOLD, count_as: str = "owners") -> DataFrame:
    """Smallest number of entities whose ``value`` reaches ``threshold`` percent of the
    period total (NULL if none), and the period's entity count."""
    nk = coefficient(totals, [period], value, entity, [threshold])
    label = month_label(period) if period == "month" else F.col(period)
    return nk.select(label.alias(period), F.col(nk.columns[1]).alias("nk33"),
                     F.col("members").cast("long").alias(count_as))


def nakamoto_monthly(monthly: DataFrame) -> DataFrame:
    return nakamoto(monthly, "month", "owner_id", "rewards")


def threshold_sweep(monthly: DataFrame, thresholds: Sequence[int] = SWEEP) -> DataFrame:
    nk = coefficient(monthly, ["month"], "rewards", "owner_id", [float(t) for t in thresholds])
    pairs = F.array(*[F.struct(F.lit(int(t)).alias("threshold"),
                               F.col(f"nk_{int(t)}").alias("nk")) for t in thresholds])
    return nk.select(month_label("month").alias("month"), F.explode(pairs).alias("p"),
                     F.col("members").cast("long").alias("owners")).select(
        "month", "p.threshold", "p.nk", "owners")


def top_n_share_monthly(monthly: DataFrame, ns: Sequence[int] = (1, 5, 10)) -> DataFrame:
    """Top-N owners' share of the month: cum_pct at rank min(N, owners)."""
    ranked = cumulative_share(monthly, ["month"], "rewards", "owner_id")
    aggs = [F.max(F.when(F.col("rank") == F.least(F.lit(n), F.col("members")),
                         F.col("cum_pct"))).alias(f"top{n}") for n in ns]
    out = ranked.groupBy("month").agg(*aggs, F.max("members").cast("long").alias("owners"))
    return out.select(month_label("month").alias("month"), *[f"top{n}" for n in ns], "owners")


def owner_hhi_monthly(monthly: DataFrame) -> DataFrame:
    """Herfindahl-Hirschman index (0..10000) of owner shares over non-NULL rewards:
    sum of (100 r / T)^2 = 10000 * sum(r^2) / T^2, a plain aggregation per month."""
    known = monthly.where(F.col("rewards").isNotNull())
    out = known.groupBy("month").agg(
        F.sum(F.col("rewards") * F.col("rewards")).alias("s2"), F.sum("rewards").alias("t"),
        F.count(F.lit(1)).alias("owners"))
    hhi = F.try_divide(F.lit(10000.0) * F.col("s2"), F.col("t") * F.col("t"))
    return out.select(month_label("month").alias("month"),
                      F.when(F.col("t") != 0, hhi).alias("hhi"), "owners")


def owner_gini_monthly(monthly: DataFrame) -> DataFrame:
    """Gini coefficient of owner rewards from the sorted form: with j the rank by
    descending rewards, sum over ordered pairs of |x_i - x_j| = 2 * sum_j (n + 1 - 2j) x_j,
    so gini = sum_j (n + 1 - 2j) x_j / (n * sum x) without forming any pair."""
    known = monthly.where(F.col("rewards").isNotNull())
    ranked = rank_with_running_total(known, ["month"], "rewards", "owner_id")
    n = F.col("members").cast("double")
    weight = n + F.lit(1.0) - F.lit(2.0) * F.col("rank").cast("double")
    agg = ranked.groupBy("month").agg(
        F.count(F.lit(1)).alias("n"), F.sum("rewards").alias("sx"),
        F.sum(weight * F.col("rewards")).alias("wx"))
    gini = F.when((F.col("n") > 0) & (F.col("sx") > 0),
                  F.col("wx") / (F.col("n").cast("double") * F.col("sx")))
    return agg.select(month_label("month").alias("month"), gini.alias("gini"),
                      F.col("n").alias("owners"))


def top_owners_latest_month(monthly: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` largest owners of the most recent month with shares and running share."""
    latest = monthly.select(F.max("month")).scalar()
    last = monthly.where(F.col("month") == latest)
    ranked = cumulative_share(last, ["month"], "rewards", "owner_id")
    return ranked.where(F.col("rank") <= n).select(
        month_label("month").alias("month"), F.col("rank").alias("owner_rank"), "owner_id",
        "rewards", "share", F.col("cum_pct").alias("cum_share"))


def top10_membership_changes(monthly: DataFrame, n: int = 10) -> DataFrame:
    """Owners entering or leaving the monthly top ``n``, against the previous calendar
    month (an absent month has an empty top list)."""
    ranked = cumulative_share(monthly, ["month"], "rewards", "owner_id")
    top = ranked.where(F.col("rank") <= n).select("month", "owner_id", "rank")
    first = monthly.select(F.min("month")).scalar()
    last = monthly.select(F.max("month")).scalar()
    cur = top.select("month", F.col("owner_id").alias("cur_owner"),
                     F.col("rank").alias("cur_rank"))
    prev = top.select(F.add_months("month", 1).alias("pmonth"),
                      F.col("owner_id").alias("prev_owner"), F.col("rank").alias("prev_rank"))
    both = cur.join(prev, (cur["month"] == prev["pmonth"])
                    & cur["cur_owner"].eqNullSafe(prev["prev_owner"]), "full_outer")
    month = F.coalesce("month", "pmonth")
    changes = both.select(
        month.alias("m"),
        F.when(F.col("prev_rank").isNull(), F.col("cur_owner"))
         .otherwise(F.col("prev_owner")).alias("owner_id"),
        F.when(F.col("prev_rank").isNull(), F.lit("entered"))
         .when(F.col("cur_rank").isNull(), F.lit("left")).alias("change"),
        F.coalesce(F.when(F.col("prev_rank").isNull(), F.col("cur_rank")),
                   F.when(F.col("cur_rank").isNull(), F.col("prev_rank"))).alias("owner_rank"))
    kept = changes.where(F.col("change").isNotNull()
                         & (F.col("m") > first) & (F.col("m") <= last))
    return kept.select(month_label("m").alias("month"), "owner_id", "change", "owner_rank")


def nakamoto_with_top(totals: DataFrame, period: str, entity: str, value: str,
                      threshold: float = THRESHOLD) -> DataFrame:
    """Coefficient plus the largest entity's percent of the period (``top1``)."""
    shares = cumulative_share(totals, [period], value, entity)
    out = shares.groupBy(period).agg(
        F.min(F.when(F.col("cum_pct") >= F.lit(float(threshold)), F.col("rank"))).alias("nk33"),
        F.max(F.when(F.col("rank") == 1, F.col("share"))).alias("top1"),
        F.max("members").cast("long").alias("owners"))
    return out.select(period, "nk33", "top1", "owners")
