"""How far each weekly concentration figure moved after it was first published.

The report runs every morning on the rows loaded by then. Rows that arrive late or restate a
day change the figures of later runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainlens.functions.expressions import MICROS_PER_DAY, MICROS_PER_HOUR, MONDAY, on_weekday
from chainlens.operators.series import trailing_mean
from chainlens.plans.concentration import REPORT_START, TOP_NS, owner_day_rewards, top_n_share_daily

RUN_HOUR = 6
ROWS = 30
MEASURES = [f"top{n}" for n in TOP_NS]


def next_run(loaded_at: str) -> Column:
    """The first daily run at or after a time."""
    offset = F.lit(RUN_HOUR * MICROS_PER_HOUR)
    days = F.ceil((F.unix_micros(loaded_at) - offset) / F.lit(MICROS_PER_DAY))
    return F.timestamp_micros(days * F.lit(MICROS_PER_DAY) + offset)


def published_days(arrivals: DataFrame) -> DataFrame:
    """The days behind each week's first figures: the last ``ROWS`` days with rows at that run.

    ``arrivals`` has one row per day with its earliest ``loaded_at``. All weeks are paired with
    all days before them, which are as many as the calendar holds, whatever the rewards."""
    weeks = arrivals.where(on_weekday("date", MONDAY) & (F.col("date") >= F.lit(REPORT_START))).select(
        F.col("date").alias("week"), next_run("loaded_at").alias("first_run"))
    seen = arrivals.join(F.broadcast(weeks), (F.col("date") <= F.col("week"))
                         & (F.col("loaded_at") <= F.col("first_run")))
    latest = Window.partitionBy("week").orderBy(F.desc("date"))
    return seen.withColumn("nth", F.row_number().over(latest)).where(F.col("nth") <= ROWS).select(
        "week", "first_run", "date")


def first_vs_final(joined: DataFrame) -> DataFrame:
    """Per week the top shares and owner counts of its first run, and those from all rows.

    ``joined`` has reward rows with their owners and ``loaded_at``. Every day counts in a few
    weeks only. A row's wave says from which of their runs on it was there, so rows are summed
    by owner, day and wave first, and only these sums are repeated for the weeks they count in."""
    arrivals = joined.groupBy("date").agg(F.min("loaded_at").alias("loaded_at"))
    days = published_days(arrivals)
    runs = days.groupBy("date").agg(F.sort_array(F.collect_list(F.struct("first_run", "week"))).alias("runs"))
    missed = F.size(F.filter("runs", lambda r: r["first_run"] < F.col("loaded_at")))
    waves = (joined.join(F.broadcast(runs), "date").withColumn("missed", missed)
             .where(F.col("missed") < F.size("runs"))
             .groupBy("date", "owner_id", "missed").agg(
                 F.sum("block_rewards_fil").alias("block_rewards_fil")))
    present = waves.join(F.broadcast(runs), "date").select(
        "date", "owner_id", "block_rewards_fil",
        F.explode(F.slice("runs", F.col("missed") + 1, F.size("runs"))).alias("run")).select(
        "date", "owner_id", "block_rewards_fil", F.col("run.week").alias("week"))
    first_days = top_n_share_daily(owner_day_rewards(present, by=["week"]), by=["week"])
    first = first_days.groupBy("week").agg(
        *[F.avg(m).alias(f"first_{m}") for m in MEASURES],
        F.max(F.when(F.col("date") == F.col("week"), F.col("owners"))).alias("first_owners"))

    final = trailing_mean(top_n_share_daily(owner_day_rewards(joined)), "date", MEASURES, rows=ROWS, suffix="_mean")
    final = final.select(F.col("date").alias("week"), *[F.col(f"{m}_mean").alias(f"final_{m}") for m in MEASURES],
                         F.col("owners").alias("final_owners"))
    weeks = days.select("week", "first_run").distinct()
    both = [f"{kind}_{m}" for m in [*MEASURES, "owners"] for kind in ("first", "final")]
    return weeks.join(first, "week").join(final, "week").select(F.col("week").alias("date"), "first_run", *both)
