"""Reward concentration among owners: the owner join, owner-day totals, daily top-N
shares and the report's 30-row moving averages sampled on Mondays."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainlens.functions.expressions import MONDAY, on_weekday, round_half_even
from chainlens.operators.ownership import attach
from chainlens.operators.ranking import cumulative_share, top_n_shares
from chainlens.operators.series import trailing_mean

# First Monday the weekly concentration series reports.
REPORT_START = dt.date(2020, 8, 24)
TOP_NS = (1, 5, 10)


def owner_provider_join(daily: DataFrame, providers: DataFrame,
                        extra: Sequence[str] = ()) -> DataFrame:
    """Reward rows with their provider's owner: every matching pair of rows, so repeated
    provider records multiply a reward row and providers without a record drop out."""
    facts = daily.select("date", "storage_provider_id", "block_rewards_fil", *extra)
    return attach(facts, providers, ["owner_id"]).select(
        "date", "storage_provider_id", "owner_id", "block_rewards_fil", *extra)


def owner_totals_daily(joined: DataFrame) -> DataFrame:
    """Rewards per (date, owner); a NULL owner is one group. Also the distinct providers
    and the joined rows behind each total."""
    return joined.groupBy("date", "owner_id").agg(
        F.sum("block_rewards_fil").alias("rewards"),
        F.countDistinct("storage_provider_id").alias("providers"),
        F.count(F.lit(1)).alias("row_count"))


def owner_day_rewards(joined: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return joined.groupBy(*by, "date", "owner_id").agg(
        F.sum("block_rewards_fil").alias("rewards"))


def owner_share_rank_daily(owner_day: DataFrame) -> DataFrame:
    """Each owner's percent of the day's rewards and its rank (rewards descending, NULLs
    last, ties by owner id, NULL owner last)."""
    ranked = cumulative_share(owner_day.select("date", "owner_id", "rewards"),
                              ["date"], "rewards", "owner_id")
    return ranked.select("date", "owner_id", "rewards", "share",
                         F.col("rank").alias("owner_rank"))


def top_n_share_daily(owner_day: DataFrame, by: Sequence[str] = (),
                      value: str = "rewards", top_ns: Sequence[int] = TOP_NS) -> DataFrame:
    """Unsmoothed top-N owner shares of ``value`` (``top<N>`` for each N in ``top_ns``) and
    the owner count of every date."""
    tops = top_n_shares(owner_day, [*by, "date"], value, "owner_id", top_ns)
    return tops.select(*by, "date", *[f"top{n}" for n in top_ns],
                       F.col("members").cast("long").alias("owners"))


def smoothed(daily_tops: DataFrame, by: Sequence[str] = (), rows: int = 30,
             weekday: int | None = MONDAY, start: dt.date | None = REPORT_START,
             top_ns: Sequence[int] = TOP_NS) -> DataFrame:
    """Trailing ``rows``-row means of the daily shares and owner counts per series; the
    weekday and start filters apply after the window, so earlier days still feed it."""
    cols = [f"top{n}" for n in top_ns] + ["owners"]
    avg = trailing_mean(daily_tops, "date", cols, rows=rows, by=by, suffix="_avg")
    if weekday is not None:
        avg = avg.where(on_weekday("date", weekday))
    if start is not None:
        avg = avg.where(F.col("date") >= F.lit(start))
    return avg.select(
        *by, "date",
        *[round_half_even(f"top{n}_avg").alias(f"top{n}") for n in top_ns],
        F.col("owners").cast("long").alias("owners_daily"),
        round_half_even("owners_avg").alias("owners_30d"))


def reward_concentration(daily: DataFrame, providers: DataFrame, rows: int = 30,
                         weekday: int | None = MONDAY,
                         start: dt.date | None = REPORT_START,
                         top_ns: Sequence[int] = TOP_NS) -> DataFrame:
    """The report's weekly concentration series: percent of each day's rewards won by the
    top N owners for N in ``top_ns``, and owner counts, as ``rows``-row moving averages
    sampled on ``weekday`` from ``start``."""
    joined = owner_provider_join(daily, providers)
    return smoothed(top_n_share_daily(owner_day_rewards(joined), top_ns=top_ns), rows=rows,
                    weekday=weekday, start=start, top_ns=top_ns)


def power_concentration(daily: DataFrame, providers: DataFrame, rows: int = 30,
                        weekday: int | None = MONDAY,
                        start: dt.date | None = REPORT_START) -> DataFrame:
    """The weekly concentration series computed over quality-adjusted power held instead
    of rewards won: same join, owner grouping, ranking, 30-row averages and sampling."""
    joined = owner_provider_join(daily, providers, extra=["quality_adj_power_pib"])
    owner_day = joined.groupBy("date", "owner_id").agg(
        F.sum("quality_adj_power_pib").alias("power"))
    return smoothed(top_n_share_daily(owner_day, value="power"), rows=rows, weekday=weekday,
                    start=start)


def concentration_by(daily: DataFrame, providers: DataFrame, key: str, rows: int = 30,
                     weekday: int | None = MONDAY,
                     start: dt.date | None = REPORT_START) -> DataFrame:
    """The concentration series computed independently for each value of a provider
    attribute (a NULL value is its own series); all series run in one job."""
    facts = daily.select("date", "storage_provider_id", "block_rewards_fil")
    joined = attach(facts, providers, ["owner_id", key])
    tops = top_n_share_daily(owner_day_rewards(joined, by=[key]), by=[key])
    return smoothed(tops, by=[key], rows=rows, weekday=weekday, start=start)


def rewarded_owner_count_daily(owner_day: DataFrame) -> DataFrame:
    """Owners with rewards > 0 versus all owner groups the report counts, per date."""
    rewarded = F.col("rewards") > 0
    out = owner_day.groupBy("date").agg(
        F.count(F.lit(1)).alias("owners"),
        F.count(F.when(rewarded, True)).alias("rewarded_owners"))
    return out.select("date", "owners", "rewarded_owners",
                      (F.col("owners") - F.col("rewarded_owners")).alias("idle_owners"))


def owners_calendar_window(joined: DataFrame, days: int = 30) -> DataFrame:
    """Distinct owners with a joined row in the ``days`` calendar days ending at each
    date present, and those whose rewards summed over that range are positive.

    A sweep line, linear in the owner-day rows, with one pass per owner:

    * an owner's counts can only change on the days of its rows and ``days`` later; on each
      of them a range frame over the owner's rows gives the number of rows and the rewards
      in the window ending that day;
    * the owner-day rows are routed to one task per owner; each owner's change days are
      ordered once, and every stretch where such a sum is positive becomes a +1 event
      at its first day and a -1 event at the next change day;
    * events are summed per day (combined map-side) and a running sum over the day-grain
      table gives both counts; days that carry a row of their own are kept.
    """
    owner_day = owner_day_rewards(joined)
    amount = F.coalesce("rewards", F.lit(0.0))
    changes = owner_day.select(
        "owner_id", F.explode(F.array(
            F.struct(F.col("date").alias("day"), F.lit(1).alias("rows"),
                     amount.alias("amount"), F.lit(1).alias("present")),
            F.struct(F.date_add("date", days).alias("day"), F.lit(0).alias("rows"),
                     F.lit(0.0).alias("amount"), F.lit(0).alias("present"))))
        .alias("c")).select("owner_id", "c.*")
    # one task per owner: the per-(owner, day) sums and the owner's ordered pass below
    # both reuse this partitioning
    steps = (changes.repartition("owner_id")
             .groupBy("owner_id", "day").agg(F.sum("rows").alias("rows"),
                                            F.sum("amount").alias("amount"),
                                            F.max("present").alias("present")))
    per_owner = Window.partitionBy("owner_id").orderBy("day")
    in_days = (Window.partitionBy("owner_id").orderBy(F.unix_date("day"))
               .rangeBetween(1 - days, Window.currentRow))
    levels = steps.select(
        "day", "present", F.lead("day").over(per_owner).alias("next_day"),
        F.sum("rows").over(in_days).alias("in_range"),
        F.sum("amount").over(in_days).alias("in_range_rewards"))

    # every change day emits, in one pass: +1/-1 for the "has rows in range" stretch,
    # +1/-1 for the "positive rewards in range" stretch, and its own present mark
    active = F.when(F.col("in_range") > 0, F.lit(1)).otherwise(F.lit(0))
    rewarded = F.when(F.col("in_range_rewards") > 0, F.lit(1)).otherwise(F.lit(0))
    stop = F.coalesce("next_day", "day")
    events = levels.select(F.explode(F.array(
        F.struct(F.col("day").alias("day"), active.alias("a"), rewarded.alias("r"),
                 F.col("present").alias("p")),
        F.struct(stop.alias("day"), (-active).alias("a"), (-rewarded).alias("r"),
                 F.lit(0).alias("p")))).alias("e")).select("e.*")
    daily = events.groupBy("day").agg(F.sum("a").alias("active"),
                                      F.sum("r").alias("rewarded"),
                                      F.max("p").alias("present"))
    upto_day = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counts = daily.select(
        F.col("day").alias("date"), "present",
        F.sum("active").over(upto_day).cast("long").alias("owners_30d"),
        F.sum("rewarded").over(upto_day).cast("long").alias("rewarded_30d"))
    return counts.where(F.col("present") == 1).select("date", "owners_30d", "rewarded_30d")
