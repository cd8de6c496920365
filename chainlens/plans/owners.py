"""Owner and provider activity over time, reconciliations, distribution sketches and
entity clustering through shared accounts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainlens.functions.expressions import month_label, month_start, percent_of
from chainlens.operators.graph import components
from chainlens.operators.ownership import attach
from chainlens.operators.ranking import coefficient, cumulative_share
from chainlens.operators.series import month_span


def owner_lifespan(owner_day: DataFrame) -> DataFrame:
    return owner_day.groupBy("owner_id").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("active_days"),
        F.count(F.when(F.col("rewards") > 0, True)).alias("rewarded_days"),
        F.sum("rewards").alias("total_rewards"))


def activity_turnover(active: DataFrame, entity: str, names: tuple[str, str, str],
                      gone_means_last: bool) -> DataFrame:
    """Per calendar month from the first to the last active month: active entities, those
    active for the first time, and those active the month before but not this month
    (``gone_means_last``: only if that was their last active month).

    ``active`` holds distinct (month, entity) pairs. Each entity's months are ordered in a
    window per entity (at most one row per month), so nothing global is sorted."""
    w = Window.partitionBy(entity).orderBy("month")
    marked = (active.withColumn("_first", F.min("month").over(Window.partitionBy(entity)))
              .withColumn("_next", F.lead("month").over(w)))
    if gone_means_last:
        leaves = F.col("_next").isNull()
    else:
        leaves = F.col("_next").isNull() | (F.col("_next") != F.add_months("month", 1))
    counts = marked.groupBy("month").agg(
        F.count(F.lit(1)).alias(names[0]),
        F.count(F.when(F.col("_first") == F.col("month"), True)).alias(names[1]))
    gone = (marked.where(leaves).groupBy(F.add_months("month", 1).alias("month"))
            .agg(F.count(F.lit(1)).alias(names[2])))
    span = month_span(active, "month")
    out = span.join(counts, "month", "left").join(gone, "month", "left").fillna(0, list(names))
    return out.select(month_label("month").alias("month"), *names)


def owner_turnover_monthly(monthly: DataFrame) -> DataFrame:
    active = monthly.select("month", "owner_id")
    return activity_turnover(active, "owner_id",
                             ("active_owners", "new_owners", "gone_owners"), True)


def provider_churn_monthly(daily: DataFrame) -> DataFrame:
    active = daily.select(month_start("date").alias("month"), "storage_provider_id").distinct()
    return activity_turnover(active, "storage_provider_id",
                             ("active_providers", "joined_providers", "left_providers"), False)


def owner_reward_totals(joined: DataFrame, slices: int | None = None) -> DataFrame:
    """All-time rewards, share and rank of every owner. All owners form one ranking, so it
    is range-sliced over ``slices`` tasks (default: the session's shuffle partitions)."""
    per_owner = joined.groupBy("owner_id").agg(
        F.sum("block_rewards_fil").alias("rewards"),
        F.countDistinct("storage_provider_id").alias("providers"))
    slices = slices or int(joined.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranked = cumulative_share(per_owner, [], "rewards", "owner_id", slices=slices)
    return ranked.select("owner_id", "rewards", "share", F.col("rank").alias("owner_rank"),
                         "providers")


def continent_reward_share_monthly(daily: DataFrame, providers_current: DataFrame) -> DataFrame:
    facts = daily.select("date", "storage_provider_id", "block_rewards_fil")
    joined = attach(facts, providers_current, ["continent"])
    out = joined.groupBy(month_start("date").alias("m"), "continent").agg(
        F.sum("block_rewards_fil").alias("rewards"),
        F.countDistinct("storage_provider_id").alias("providers"))
    month_total = F.sum("rewards").over(Window.partitionBy("m"))
    return out.select(month_label("m").alias("month"), "continent", "rewards",
                      percent_of("rewards", month_total).alias("share"), "providers")


def owner_power_and_rewards_monthly(reports_current: DataFrame,
                                    providers_current: DataFrame) -> DataFrame:
    facts = reports_current.select("date", "storage_provider_id", "block_rewards_fil",
                                   "quality_adj_power_pib")
    joined = attach(facts, providers_current, ["owner_id"])
    out = joined.groupBy(month_start("date").alias("m"), "owner_id").agg(
        F.sum("block_rewards_fil").alias("rewards"),
        F.sum("quality_adj_power_pib").alias("power_days"),
        F.countDistinct("date").alias("days"))
    return out.select(month_label("m").alias("month"), "owner_id", "rewards",
                      (F.col("power_days") / F.col("days")).alias("avg_power"),
                      F.try_divide(F.col("rewards"), F.col("power_days"))
                      .alias("rewards_per_pib_day"))


def unmatched_provider_rewards(daily: DataFrame, providers: DataFrame) -> DataFrame:
    orphans = daily.join(providers.select("storage_provider_id"), "storage_provider_id",
                         "left_anti")
    return orphans.groupBy("storage_provider_id").agg(
        F.count(F.lit(1)).alias("row_count"), F.sum("block_rewards_fil").alias("rewards"),
        F.min("date").alias("first_date"), F.max("date").alias("last_date"))


def provider_reward_spikes(reports_current: DataFrame, lookback: int = 30,
                           min_history: int = 10, factor: float = 5.0) -> DataFrame:
    """Provider-days whose reward exceeds ``factor`` times the mean of the provider's
    ``lookback`` preceding reports (at least ``min_history`` of them)."""
    w = Window.partitionBy("storage_provider_id").orderBy("date").rowsBetween(-lookback, -1)
    r = reports_current.select(
        "date", "storage_provider_id", "block_rewards_fil",
        F.avg("block_rewards_fil").over(w).alias("baseline"),
        F.count(F.lit(1)).over(w).alias("history"))
    flagged = r.where((F.col("history") >= min_history) & (F.col("baseline") > 0)
                      & (F.col("block_rewards_fil") > F.lit(factor) * F.col("baseline")))
    return flagged.select("date", "storage_provider_id", "block_rewards_fil", "baseline",
                          (F.col("block_rewards_fil") / F.col("baseline")).alias("ratio"))


def network_reward_reconciliation(reports_current: DataFrame,
                                  network_current: DataFrame) -> DataFrame:
    prov = reports_current.groupBy("date").agg(
        F.sum("block_rewards_fil").alias("provider_rewards"))
    net = network_current.select("date", F.col("block_rewards_fil").alias("network_rewards"))
    both = prov.join(net, "date", "full_outer")
    return both.select("date", "provider_rewards", "network_rewards",
                       (F.col("provider_rewards") - F.col("network_rewards")).alias("diff"),
                       F.try_divide(F.col("provider_rewards"), F.col("network_rewards"))
                       .alias("ratio"))


def approx_distinct_owners_monthly(monthly: DataFrame, lg_config_k: int = 12) -> DataFrame:
    """HyperLogLog estimate (DataSketches) of owners with positive monthly rewards. Ids are
    tagged so a NULL owner is one value of its own: "\\x00" for NULL, "\\x01" + id otherwise."""
    positive = monthly.where(F.col("rewards") > 0)
    key = F.when(F.col("owner_id").isNull(), F.lit("\x00")).otherwise(
        F.concat(F.lit("\x01"), F.col("owner_id")))
    out = positive.groupBy("month").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(key, lg_config_k)).cast("double")
        .alias("est_owners"))
    return out.select(month_label("month").alias("month"), "est_owners")


def approx_reward_quantiles_monthly(reports_current: DataFrame,
                                    accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of provider monthly rewards by Spark's
    mergeable quantile sketch (rank error at most n / accuracy)."""
    per_provider = reports_current.groupBy(month_start("date").alias("m"),
                                           "storage_provider_id").agg(
        F.sum("block_rewards_fil").alias("rewards")).where(F.col("rewards").isNotNull())
    q = F.percentile_approx("rewards", [0.5, 0.9, 0.99], accuracy)
    out = per_provider.groupBy("m").agg(q.alias("q"), F.count(F.lit(1)).alias("n"))
    return out.select(month_label("m").alias("month"), F.col("q")[0].alias("p50"),
                      F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"), "n")


def owner_entity_clusters(providers: DataFrame) -> DataFrame:
    """Providers linked through any shared non-NULL owner or worker account form one
    entity; entity_id is the least provider id of the component."""
    nodes = providers.select(F.col("storage_provider_id").alias("node")).distinct()
    owner_links = providers.where(F.col("owner_id").isNotNull()).select(
        F.col("storage_provider_id").alias("node"),
        F.concat(F.lit("o:"), F.col("owner_id")).alias("account"))
    worker_links = providers.where(F.col("worker_id").isNotNull()).select(
        F.col("storage_provider_id").alias("node"),
        F.concat(F.lit("w:"), F.col("worker_id")).alias("account"))
    comp = components(nodes, owner_links.unionByName(worker_links))
    comp = comp.select(F.col("node").alias("storage_provider_id"),
                       F.col("component").alias("entity_id"))
    records = providers.select("storage_provider_id", "owner_id").join(
        comp, "storage_provider_id")
    stats = records.groupBy("entity_id").agg(
        F.countDistinct("storage_provider_id").alias("entity_size"),
        F.countDistinct("owner_id").alias("owners"))
    return comp.join(stats, "entity_id").select("storage_provider_id", "entity_id",
                                                "entity_size", "owners")


def nakamoto_by_entity_monthly(daily: DataFrame, clusters: DataFrame,
                               threshold: float = 33.0) -> DataFrame:
    facts = daily.select("date", "storage_provider_id", "block_rewards_fil")
    joined = attach(facts, clusters, ["entity_id"])
    totals = joined.groupBy(month_start("date").alias("month"), "entity_id").agg(
        F.sum("block_rewards_fil").alias("rewards"))
    nk = coefficient(totals, ["month"], "rewards", "entity_id", [threshold])
    return nk.select(month_label("month").alias("month"), F.col(nk.columns[1]).alias("nk33"),
                     F.col("members").cast("long").alias("entities"))


def sector_faults_daily(reports_current: DataFrame) -> DataFrame:
    """Per day, providers reporting, providers reporting faulty sectors, total faulty
    sectors and the percent of reporting providers with faults (NULL faults count as none
    reported)."""
    faulty = F.col("sector_faults") > 0
    out = reports_current.groupBy("date").agg(
        F.count(F.lit(1)).alias("providers"),
        F.count(F.when(faulty, True)).alias("faulty_providers"),
        F.sum("sector_faults").alias("faulty_sectors"))
    return out.select("date", "providers", "faulty_providers", "faulty_sectors",
                      percent_of("faulty_providers", "providers").alias("faulty_pct"))


def network_power_growth_monthly(network_current: DataFrame) -> DataFrame:
    """Monthly mean raw and quality-adjusted network power and the percent change of each
    from the previous calendar month (NULL when that month has no value or a zero mean)."""
    monthly = network_current.groupBy(month_start("date").alias("m")).agg(
        F.avg("raw_power_eib").alias("raw_power_eib"),
        F.avg("quality_adj_power_eib").alias("quality_adj_power_eib"),
        F.count(F.lit(1)).alias("days"))
    prev = monthly.select(F.add_months("m", 1).alias("m"),
                          F.col("raw_power_eib").alias("prev_raw"),
                          F.col("quality_adj_power_eib").alias("prev_qa"))
    both = monthly.join(prev, "m", "left")

    def growth(cur: str, before: str) -> Column:
        return F.try_divide(F.lit(100.0) * (F.col(cur) - F.col(before)), F.col(before))

    return both.select(month_label("m").alias("month"), "raw_power_eib", "quality_adj_power_eib",
                       growth("raw_power_eib", "prev_raw").alias("raw_growth_pct"),
                       growth("quality_adj_power_eib", "prev_qa").alias("qa_growth_pct"), "days")
