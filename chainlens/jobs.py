"""Jobs bound to a data folder: each function takes a SparkSession and the folder holding
``provider_daily``, ``providers``, ``network_daily``, ``cost_sheet`` and ``won_blocks`` (as
``<name>.parquet``) and returns the result as a DataFrame.

Batch jobs return unevaluated plans. The writing runs (the daily report, the incremental
refresh) and the stream replays do their work when called, in a folder under the shared
``spark.checkpoint.dir``, and return a DataFrame over what they wrote."""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlens.functions.expressions import month_start

from chainlens.plans import blocks as B
from chainlens.plans import concentration as C
from chainlens.plans import curation as K
from chainlens.plans import incremental, nightly, ownership_history, publication, report
from chainlens.plans import nakamoto as N
from chainlens.plans import owners as O
from chainlens.plans import security as S
from chainlens.plans import summary as Y
from chainlens.plans.loads import curated_provider_daily
from chainlens.sources import cost_sheet as sheet
from chainlens.sources.sinks import shared_dir
from chainlens.sources.tables import Tables
from chainlens.streaming.hourly import HourlyUpsert, run_hourly
from chainlens.streaming.ledger import BlockLedger, run_ledger
from chainlens.streaming.reports import ReportUpsert, run_reports
from chainlens.streaming.sources import block_feed, report_feed
from chainlens.streaming.takeovers import TakeoverAlerts, run_takeovers


def _tables(spark: SparkSession, root: str) -> Tables:
    return Tables(spark, root)


# ------------------------------------------------------------------ shared inputs

def _joined(t: Tables) -> DataFrame:
    return C.owner_provider_join(t.provider_daily("date", "storage_provider_id",
                                                  "block_rewards_fil"),
                                 t.providers("storage_provider_id", "owner_id"))


def _owner_day(t: Tables) -> DataFrame:
    return C.owner_day_rewards(_joined(t))


def _monthly(t: Tables) -> DataFrame:
    return N.owner_totals_monthly(_joined(t))


def _reports_current(t: Tables, *columns: str) -> DataFrame:
    """Current reports with the named columns beside the key, the reward and the load time.
    Only these are read: a column packed into the version choice cannot be pruned later."""
    return K.provider_daily_current(t.provider_daily(
        "date", "storage_provider_id", "block_rewards_fil", *columns, "loaded_at"))


def _providers_current(t: Tables) -> DataFrame:
    return K.providers_current(t.providers())


def _network_current(t: Tables) -> DataFrame:
    return K.network_daily_current(t.network_daily())


def _blocks_current(t: Tables, *columns: str) -> DataFrame:
    """Current blocks with the named columns beside id, block time and arrival."""
    return K.won_blocks_current(t.won_blocks("block_cid", "block_time", *columns, "received_at"))


def _sheet_scan(t: Tables) -> DataFrame:
    return sheet.scan(sheet.read_sheet(t.spark, t.path("cost_sheet")))


def _sheet_clean(t: Tables) -> DataFrame:
    return S.cost_sheet_clean(_sheet_scan(t))


def _network_rows(t: Tables) -> DataFrame:
    return t.network_daily("date", "locked_fil", "pledge_collateral_fil")


def _security(t: Tables) -> DataFrame:
    return S.security_series(_network_rows(t), _sheet_clean(t))


def _concentration(t: Tables) -> DataFrame:
    return C.reward_concentration(t.provider_daily("date", "storage_provider_id",
                                                   "block_rewards_fil"),
                                  t.providers("storage_provider_id", "owner_id"))


def _nakamoto(t: Tables) -> DataFrame:
    return N.nakamoto_monthly(_monthly(t))


def _report_series(t: Tables) -> tuple[DataFrame, DataFrame]:
    """Weekly concentration and monthly coefficient from one owner-day aggregate, so the
    scan, join and first shuffle are shared by both series."""
    owner_day = _owner_day(t)
    monthly = owner_day.groupBy(month_start("date").alias("month"), "owner_id").agg(
        F.sum("rewards").alias("rewards"))
    return C.smoothed(C.top_n_share_daily(owner_day)), N.nakamoto_monthly(monthly)


def _owned_blocks(t: Tables) -> DataFrame:
    return B.owner_blocks(_blocks_current(t, "storage_provider_id", "win_count", "reward_fil"),
                          _providers_current(t))


# ------------------------------------------------------------------ concentration

def owner_provider_join(spark: SparkSession, root: str) -> DataFrame:
    return _joined(_tables(spark, root))


def owner_totals_daily(spark: SparkSession, root: str) -> DataFrame:
    return C.owner_totals_daily(_joined(_tables(spark, root)))


def owner_share_rank_daily(spark: SparkSession, root: str) -> DataFrame:
    return C.owner_share_rank_daily(_owner_day(_tables(spark, root)))


def top_n_share_daily(spark: SparkSession, root: str) -> DataFrame:
    return C.top_n_share_daily(_owner_day(_tables(spark, root)))


def reward_concentration(spark: SparkSession, root: str) -> DataFrame:
    return _concentration(_tables(spark, root))


def concentration_all_days(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return C.smoothed(C.top_n_share_daily(_owner_day(t)), weekday=None, start=None)


def concentration_by_continent_weekly(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return C.concentration_by(t.provider_daily("date", "storage_provider_id",
                                               "block_rewards_fil"),
                              t.providers("storage_provider_id", "owner_id", "continent"),
                              "continent")


def rewarded_owner_count_daily(spark: SparkSession, root: str) -> DataFrame:
    return C.rewarded_owner_count_daily(_owner_day(_tables(spark, root)))


def owners_30_calendar_days(spark: SparkSession, root: str) -> DataFrame:
    return C.owners_calendar_window(_joined(_tables(spark, root)))


# ------------------------------------------------------------------ monthly rankings

def owner_totals_monthly(spark: SparkSession, root: str) -> DataFrame:
    return _monthly(_tables(spark, root))


def cumulative_share_monthly(spark: SparkSession, root: str) -> DataFrame:
    return N.cumulative_share_monthly(_monthly(_tables(spark, root)))


def nakamoto_monthly(spark: SparkSession, root: str) -> DataFrame:
    return _nakamoto(_tables(spark, root))


def nakamoto_threshold_sweep(spark: SparkSession, root: str) -> DataFrame:
    return N.threshold_sweep(_monthly(_tables(spark, root)))


def nakamoto_daily(spark: SparkSession, root: str) -> DataFrame:
    owner_day = _owner_day(_tables(spark, root))
    return N.nakamoto(owner_day, "date", "owner_id", "rewards")


def nakamoto_by_provider_monthly(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    totals = N.totals_by(t.provider_daily("date", "storage_provider_id", "block_rewards_fil"),
                         "month", "storage_provider_id", "block_rewards_fil")
    return N.nakamoto(totals, "month", "storage_provider_id", "value", count_as="providers")


def nakamoto_by_power_daily(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    joined = C.owner_provider_join(
        t.provider_daily("date", "storage_provider_id", "block_rewards_fil",
                         "quality_adj_power_pib"),
        t.providers("storage_provider_id", "owner_id"), extra=["quality_adj_power_pib"])
    totals = N.totals_by(joined, "date", "owner_id", "quality_adj_power_pib")
    return N.nakamoto_with_top(totals, "date", "owner_id", "value")


def owner_share_rank_monthly(spark: SparkSession, root: str) -> DataFrame:
    return N.owner_share_rank_monthly(_monthly(_tables(spark, root)))


def power_concentration_weekly(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return C.power_concentration(
        t.provider_daily("date", "storage_provider_id", "block_rewards_fil",
                         "quality_adj_power_pib"),
        t.providers("storage_provider_id", "owner_id"))


def top_n_share_monthly(spark: SparkSession, root: str) -> DataFrame:
    return N.top_n_share_monthly(_monthly(_tables(spark, root)))


def owner_hhi_monthly(spark: SparkSession, root: str) -> DataFrame:
    return N.owner_hhi_monthly(_monthly(_tables(spark, root)))


def owner_gini_monthly(spark: SparkSession, root: str) -> DataFrame:
    return N.owner_gini_monthly(_monthly(_tables(spark, root)))


def top_owners_latest_month(spark: SparkSession, root: str) -> DataFrame:
    return N.top_owners_latest_month(_monthly(_tables(spark, root)))


def top10_membership_changes(spark: SparkSession, root: str) -> DataFrame:
    return N.top10_membership_changes(_monthly(_tables(spark, root)))


# ------------------------------------------------------------------ owners and providers

def owner_lifespan(spark: SparkSession, root: str) -> DataFrame:
    return O.owner_lifespan(_owner_day(_tables(spark, root)))


def owner_turnover_monthly(spark: SparkSession, root: str) -> DataFrame:
    return O.owner_turnover_monthly(_monthly(_tables(spark, root)))


def provider_churn_monthly(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return O.provider_churn_monthly(t.provider_daily("date", "storage_provider_id"))


def owner_reward_totals_all_time(spark: SparkSession, root: str) -> DataFrame:
    return O.owner_reward_totals(_joined(_tables(spark, root)))


def continent_reward_share_monthly(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return O.continent_reward_share_monthly(
        t.provider_daily("date", "storage_provider_id", "block_rewards_fil"),
        _providers_current(t))


def owner_power_and_rewards_monthly(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return O.owner_power_and_rewards_monthly(
        _reports_current(t, "quality_adj_power_pib"), _providers_current(t))


def unmatched_provider_rewards(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return O.unmatched_provider_rewards(
        t.provider_daily("date", "storage_provider_id", "block_rewards_fil"),
        t.providers("storage_provider_id"))


def provider_reward_spikes(spark: SparkSession, root: str) -> DataFrame:
    return O.provider_reward_spikes(_reports_current(_tables(spark, root)))


def network_reward_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return O.network_reward_reconciliation(_reports_current(t), _network_current(t))


def approx_distinct_owners_monthly(spark: SparkSession, root: str) -> DataFrame:
    return O.approx_distinct_owners_monthly(_monthly(_tables(spark, root)))


def approx_reward_quantiles_monthly(spark: SparkSession, root: str) -> DataFrame:
    return O.approx_reward_quantiles_monthly(_reports_current(_tables(spark, root)))


def owner_entity_clusters(spark: SparkSession, root: str) -> DataFrame:
    return O.owner_entity_clusters(_tables(spark, root).providers(
        "storage_provider_id", "owner_id", "worker_id"))


def nakamoto_by_entity_monthly(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    clusters = O.owner_entity_clusters(t.providers("storage_provider_id", "owner_id",
                                                   "worker_id"))
    return O.nakamoto_by_entity_monthly(
        t.provider_daily("date", "storage_provider_id", "block_rewards_fil"), clusters)


# ------------------------------------------------------------------ curation

def provider_daily_load(spark: SparkSession, root: str) -> DataFrame:
    return K.provider_daily_current(_tables(spark, root).provider_daily())


def provider_daily_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return K.provider_daily_quarantine(_tables(spark, root).provider_daily())


def provider_daily_restatements(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return K.provider_daily_restatements(
        t.provider_daily("date", "storage_provider_id", "block_rewards_fil", "loaded_at"))


def providers_load(spark: SparkSession, root: str) -> DataFrame:
    return _providers_current(_tables(spark, root)).select(
        "storage_provider_id", "owner_id", "worker_id", "updated_at", "records")


def provider_owner_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return K.provider_owner_conflicts(_tables(spark, root).providers(
        "storage_provider_id", "owner_id"))


def network_daily_load(spark: SparkSession, root: str) -> DataFrame:
    return _network_current(_tables(spark, root))


def network_daily_gaps(spark: SparkSession, root: str) -> DataFrame:
    return K.network_daily_gaps(_tables(spark, root).network_daily("date"))


def won_blocks_load(spark: SparkSession, root: str) -> DataFrame:
    return K.won_blocks_current(_tables(spark, root).won_blocks())


# ------------------------------------------------------------------ security

def attack_cost_approx(spark: SparkSession, root: str) -> DataFrame:
    return S.attack_cost_approx(_network_rows(_tables(spark, root)))


def attack_cost_daily(spark: SparkSession, root: str) -> DataFrame:
    return S.attack_cost_daily(_network_current(_tables(spark, root)))


def attack_cost_share_curve(spark: SparkSession, root: str) -> DataFrame:
    return S.attack_cost_share_curve(_network_rows(_tables(spark, root)))


def security_monthly_means(spark: SparkSession, root: str) -> DataFrame:
    daily = S.attack_cost_daily(_network_current(_tables(spark, root)), rounded=False)
    return S.security_monthly_means(daily)


def roi_week_over_week(spark: SparkSession, root: str) -> DataFrame:
    return S.roi_week_over_week(S.attack_cost_daily(_network_current(_tables(spark, root))))


def locked_share_of_supply_daily(spark: SparkSession, root: str) -> DataFrame:
    return S.locked_share_of_supply(_network_current(_tables(spark, root)))


def tvl_moving_average_30_rows(spark: SparkSession, root: str) -> DataFrame:
    return S.tvl_moving_average(_network_current(_tables(spark, root)))


def cost_sheet_scan(spark: SparkSession, root: str) -> DataFrame:
    return _sheet_scan(_tables(spark, root))


def cost_sheet_clean(spark: SparkSession, root: str) -> DataFrame:
    return _sheet_clean(_tables(spark, root))


def cost_sheet_rejects(spark: SparkSession, root: str) -> DataFrame:
    return S.cost_sheet_rejects(_sheet_scan(_tables(spark, root)))


def cost_sheet_duplicate_days(spark: SparkSession, root: str) -> DataFrame:
    return S.cost_sheet_duplicate_days(_sheet_clean(_tables(spark, root)))


def cost_series_extended(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return S.cost_series_extended(_sheet_clean(t), _network_rows(t))


def security_series(spark: SparkSession, root: str) -> DataFrame:
    return _security(_tables(spark, root))


def cost_sheet_vs_approx(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return S.cost_sheet_vs_approx(_sheet_clean(t), S.attack_cost_approx(_network_rows(t)))


def attack_cost_calibration_fit(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return S.calibration_fit(_sheet_clean(t), _network_current(t))


# ------------------------------------------------------------------ summaries

def decentralization_summary(spark: SparkSession, root: str) -> DataFrame:
    return Y.decentralization_summary(*_report_series(_tables(spark, root)))


def security_summary(spark: SparkSession, root: str) -> DataFrame:
    return Y.security_summary(_security(_tables(spark, root)))


def series_coverage(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return Y.series_coverage(_joined(t).select("date").distinct(), _security(t))


def stat_card_labels(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    dec = Y.decentralization_summary(*_report_series(t))
    return Y.stat_card_labels(dec, Y.security_summary(_security(t)))


def series_export(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return Y.series_export(*_report_series(t), _security(t))


def security_vs_concentration(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    conc, nk = _report_series(t)
    return Y.security_vs_concentration(_security(t), conc, nk)


# ------------------------------------------------------------------ block feed

def blocks_daily_provider_rollup(spark: SparkSession, root: str) -> DataFrame:
    return B.daily_provider_rollup(_blocks_current(
        _tables(spark, root), "storage_provider_id", "win_count", "reward_fil"))


def blocks_vs_provider_daily(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return B.blocks_vs_reports(
        B.daily_provider_rollup(_blocks_current(t, "storage_provider_id", "win_count", "reward_fil")),
        _reports_current(t, "win_count"))


def top_winner_share_daily(spark: SparkSession, root: str) -> DataFrame:
    return B.top_winner_share_daily(B.daily_provider_rollup(_blocks_current(
        _tables(spark, root), "storage_provider_id", "win_count", "reward_fil")))


def nakamoto_by_wins_monthly(spark: SparkSession, root: str) -> DataFrame:
    return B.nakamoto_by_wins_monthly(_owned_blocks(_tables(spark, root)))


def owner_block_rewards_monthly(spark: SparkSession, root: str) -> DataFrame:
    return B.owner_block_rewards_monthly(_owned_blocks(_tables(spark, root)))


def empty_epochs_daily(spark: SparkSession, root: str) -> DataFrame:
    return B.empty_epochs_daily(_tables(spark, root).won_blocks("block_cid", "epoch",
                                                                "block_time"))


def late_block_arrivals_daily(spark: SparkSession, root: str) -> DataFrame:
    return B.late_block_arrivals_daily(_blocks_current(_tables(spark, root)))


def approx_distinct_winners_daily(spark: SparkSession, root: str) -> DataFrame:
    return B.approx_distinct_winners_daily(_tables(spark, root).won_blocks(
        "block_time", "storage_provider_id"))


def approx_heavy_hitter_owners(spark: SparkSession, root: str) -> DataFrame:
    return B.heavy_hitter_owners(_owned_blocks(_tables(spark, root)))


# ------------------------------------------------------------------ writing runs

def health_report_run(spark: SparkSession, root: str) -> DataFrame:
    """Run the daily report into a folder of the shared checkpoint location (one per
    input folder, so a rerun replaces the previous results) and return its metadata."""
    out = shared_dir(spark, "chainlens", "health_report",
                     hashlib.sha1(root.encode()).hexdigest()[:16])
    return report.run(spark, _tables(spark, root), out)


def concentration_incremental_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Build the weekly concentration table batch by batch (one year of loaded_at per
    batch) in a fresh state folder and return the final table."""
    state = shared_dir(spark, "chainlens", "concentration_refresh", uuid.uuid4().hex)
    return incremental.refresh(spark, _tables(spark, root), state,
                               batch_span=dt.timedelta(days=365))


# ------------------------------------------------------------------ streams

def _stream_state(spark: SparkSession, name: str) -> str:
    return shared_dir(spark, "chainlens", name, uuid.uuid4().hex)


def _ledger_run(spark: SparkSession, root: str, name: str, with_owners: bool = False):
    state = _stream_state(spark, name)
    owners = _providers_current(_tables(spark, root)) if with_owners else None
    ledger = BlockLedger(spark, state, providers_current=owners, granularity="month")
    run_ledger(spark, block_feed(spark, _tables(spark, root).path("won_blocks")), ledger, f"{state}/checkpoint")
    return ledger


def stream_block_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Replay the block feed as a stream into the block ledger; the stored blocks."""
    return _ledger_run(spark, root, "stream_block_dedup").blocks()


def stream_provider_daily_rollup(spark: SparkSession, root: str) -> DataFrame:
    return _ledger_run(spark, root, "stream_provider_daily_rollup").daily_rollup()


def stream_late_blocks(spark: SparkSession, root: str) -> DataFrame:
    return _ledger_run(spark, root, "stream_late_blocks").late_blocks()


def stream_daily_win_concentration(spark: SparkSession, root: str) -> DataFrame:
    return _ledger_run(spark, root, "stream_daily_win_concentration",
                       with_owners=True).daily_win_concentration()


def stream_owner_wins_hourly(spark: SparkSession, root: str) -> DataFrame:
    state = _stream_state(spark, "stream_owner_wins_hourly")
    sink = HourlyUpsert(spark, f"{state}/owner_wins_hourly", granularity="month")
    run_hourly(block_feed(spark, _tables(spark, root).path("won_blocks")), _providers_current(_tables(spark, root)), sink,
               f"{state}/checkpoint")
    return sink.table()


def stream_takeover_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Replay the block feed; episodes of owners with a third of the wins in six-hour windows."""
    t, state = _tables(spark, root), _stream_state(spark, "stream_takeover_alerts")
    sink = TakeoverAlerts(spark, state)
    run_takeovers(block_feed(spark, t.path("won_blocks")), _providers_current(t), sink, f"{state}/checkpoint")
    return sink.alerts()


def stream_provider_daily_upsert(spark: SparkSession, root: str) -> DataFrame:
    state = _stream_state(spark, "stream_provider_daily_upsert")
    run_reports(report_feed(spark, _tables(spark, root).path("provider_daily")), ReportUpsert(spark, state), f"{state}/checkpoint")
    return curated_provider_daily(spark, state)


def expanding_median_attack_cost(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return S.expanding_median_attack_cost(
        _reports_current(t, "quality_adj_power_pib", "initial_pledge_fil"), _network_current(t),
                                          _sheet_scan(t))


def sector_faults_daily(spark: SparkSession, root: str) -> DataFrame:
    return O.sector_faults_daily(_reports_current(_tables(spark, root), "sector_faults"))


def network_power_growth_monthly(spark: SparkSession, root: str) -> DataFrame:
    return O.network_power_growth_monthly(_network_current(_tables(spark, root)))


def cost_sheet_vs_expanding_median(spark: SparkSession, root: str) -> DataFrame:
    """The sheet's attack cost beside the cost rebuilt from pledge and power reports."""
    t = _tables(spark, root)
    return S.cost_sheet_vs_expanding_median(
        S.cost_sheet_clean(_sheet_scan(t), weekday=None),
        _reports_current(t, "quality_adj_power_pib", "initial_pledge_fil"), _network_current(t))


def owner_rewards_at_time_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Monthly rewards by the owner on the day and by the owner now."""
    t = _tables(spark, root)
    return ownership_history.owner_rewards_at_time_monthly(
        _reports_current(t), t.providers("storage_provider_id", "owner_id", "updated_at"))


def concentration_first_vs_final(spark: SparkSession, root: str) -> DataFrame:
    """Weekly concentration as first published and as it stands now."""
    t = _tables(spark, root)
    return publication.first_vs_final(C.owner_provider_join(
        t.provider_daily("date", "storage_provider_id", "block_rewards_fil", "loaded_at"),
        t.providers("storage_provider_id", "owner_id"), extra=["loaded_at"]))


def curated_refresh_run(spark: SparkSession, root: str) -> DataFrame:
    """Load all raw tables into a fresh folder of curated tables and return the manifest."""
    return nightly.refresh(_tables(spark, root), shared_dir(spark, "chainlens", "curated", uuid.uuid4().hex), "load")
