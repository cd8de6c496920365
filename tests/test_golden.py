"""Small hand-built inputs with hand-worked expected results: the owner join and
rollups, ties and thresholds, the row-count window, the approximation, a dirty
spreadsheet export read from CSV, the extension and the summaries."""

from __future__ import annotations

import datetime as dt

import pytest

from chainlens.operators.series import trailing_mean
from chainlens.plans import concentration as C
from chainlens.plans import nakamoto as N
from chainlens.plans import security as S
from chainlens.sources import cost_sheet as sheet

D = dt.date
DAILY = "date DATE, storage_provider_id STRING, block_rewards_fil DOUBLE"
PROVIDERS = "storage_provider_id STRING, owner_id STRING"
NETWORK = "date DATE, locked_fil DOUBLE, pledge_collateral_fil DOUBLE"


@pytest.fixture()
def fx1(spark):
    # made-up providers and rewards: p9 has no ownership record, p5 has a NULL owner
    providers = spark.createDataFrame(
        [("p1", "A"), ("p2", "A"), ("p3", "B"), ("p4", "C"), ("p5", None)], PROVIDERS)
    rows = []
    for day, values in [(D(2024, 1, 1), {"p1": 30, "p2": 20, "p3": 30, "p4": 20, "p9": 900}),
                        (D(2024, 1, 2), {"p1": 10, "p3": 80, "p4": 0, "p5": 10}),
                        (D(2024, 1, 8), {"p1": 25, "p3": 25, "p4": 25, "p5": 25})]:
        rows += [(day, p, float(v)) for p, v in values.items()]
    return spark.createDataFrame(rows, DAILY), providers


def test_concentration_weekly_sampling_after_window(fx1):
    daily, providers = fx1
    got = C.reward_concentration(daily, providers, start=D(2024, 1, 1)).orderBy("date").collect()
    assert [tuple(r) for r in got] == [
        (D(2024, 1, 1), 50.0, 100.0, 100.0, 3, 3.0),
        (D(2024, 1, 8), 51.67, 100.0, 100.0, 4, 3.67)]


def test_nakamoto_month_with_null_owner_and_unmatched_provider(fx1):
    daily, providers = fx1
    monthly = N.owner_totals_monthly(C.owner_provider_join(daily, providers))
    assert [tuple(r) for r in N.nakamoto_monthly(monthly).collect()] == [("2024-01", 1, 4)]
    assert monthly.where("owner_id = 'B'").first().rewards == 135.0


@pytest.mark.parametrize("weights, tops, nk", [
    ([10.0] * 12, (8.33, 41.67, 83.33), 4),
    ([33.0, 33.0, 33.0, 1.0], (33.0, 100.0, 100.0), 1),
    ([32.0, 32.0, 32.0, 4.0], (32.0, 100.0, 100.0), 2),
    ([0.0, 0.0], (0.0, None, None), None),
])
def test_ties_thresholds_and_zero_totals(spark, weights, tops, nk):
    day = D(2024, 3, 5)
    owner_day = spark.createDataFrame(
        [(day, f"o{i:02d}", w) for i, w in enumerate(weights)],
        "date DATE, owner_id STRING, rewards DOUBLE")
    daily = C.top_n_share_daily(owner_day).first()
    got = tuple(None if v is None else round(v, 2) for v in (daily.top1, daily.top5, daily.top10))
    assert got == tops
    monthly = owner_day.select(N.month_start("date").alias("month"), "owner_id", "rewards")
    assert N.nakamoto_monthly(monthly).first().nk33 == nk


def test_moving_average_counts_rows_not_days(spark):
    series = spark.createDataFrame(
        [(D(2024, 1, 1) + dt.timedelta(days=2 * i), float(i + 1)) for i in range(31)],
        "date DATE, v DOUBLE")
    got = [r.v_avg for r in trailing_mean(series, "date", ["v"], suffix="_avg")
           .orderBy("date").collect()]
    assert (got[0], got[29], got[30]) == (1.0, 15.5, 16.5)


@pytest.fixture()
def fx4(spark):
    # made-up network days: before the start date, a Friday, a zero pledge
    return spark.createDataFrame([
        (D(2020, 9, 24), 10e6, 10e6), (D(2024, 1, 4), 132e6, 67e6), (D(2024, 1, 5), 999e6, 67e6),
        (D(2024, 1, 11), 120e6, 0.0), (D(2024, 1, 18), 150e6, 134e6),
        (D(2024, 1, 25), 90e6, 100.5e6)], NETWORK)


def test_attack_cost_approximation(fx4):
    got = S.attack_cost_approx(fx4).orderBy("date").collect()
    assert [tuple(r)[:4] for r in got] == [
        (D(2024, 1, 4), 33.0, 132.0, 4.0), (D(2024, 1, 11), 0.0, 120.0, None),
        (D(2024, 1, 18), 66.0, 150.0, 2.27), (D(2024, 1, 25), 49.5, 90.0, 1.82)]
    assert {r.method for r in got} == {"approx"}


# A made-up spreadsheet export with the dirt the cleaning rules are for, written with a
# UTF-8 byte-order mark.
DIRTY_SHEET = (
    "stateTime,Cost of the 33% attack (FIL),Total FIL Locked (M FIL),33% attack ROI (TVL/Cost)\n"
    ',"10,000,000",50,5\n'
    "2023-12-07,#DIV/0!,50,5\n"
    '2023-12-14,"10,000,000",,5\n'
    '2023-12-21,"10,000,000",50,n/a\n'
    '2023-12-28,"20,000,000",-80.5,#DIV/0!\n'
    '2024-01-10,"30,000,000",90,3\n'
    '2024-01-11," 25,000,000 ",100,4.5\n')


@pytest.fixture()
def fx5(spark, scratch):
    path = f"{scratch}/sheet.csv"
    with open(path, "w", encoding="utf-8-sig", newline="") as f:
        f.write(DIRTY_SHEET)
    return sheet.scan(sheet.read_sheet(spark, path))


def test_dirty_sheet_from_csv(fx5):
    got = S.cost_sheet_clean(fx5).orderBy("date").collect()
    assert [tuple(r)[:4] for r in got] == [
        (D(2023, 12, 28), 20.0, 80.5, None), (D(2024, 1, 11), 25.0, 100.0, 4.5)]
    reasons = [r.reason for r in S.cost_sheet_rejects(fx5).collect()]
    assert sorted(reasons) == sorted(
        ["blank_date", "error_cost", "bad_tvl", "bad_roi", "not_thursday"])


def test_calendar_window_with_cancelling_rewards_and_gaps(spark):
    rows = [(D(2024, 1, 1), "p1", 5.0), (D(2024, 1, 10), "p1", -5.0),
            (D(2024, 1, 10), "p2", 0.1), (D(2024, 1, 10), "p2", 0.2),
            (D(2024, 3, 1), "p1", None), (D(2024, 3, 15), "p2", 1.0)]
    daily = spark.createDataFrame(rows, DAILY)
    providers = spark.createDataFrame([("p1", "A"), ("p2", None)], PROVIDERS)
    got = {r.date: (r.owners_30d, r.rewarded_30d) for r in
           C.owners_calendar_window(C.owner_provider_join(daily, providers)).collect()}
    assert got == {
        D(2024, 1, 1): (1, 1),    # A has +5
        D(2024, 1, 10): (2, 1),   # A's +5 and -5 cancel; the NULL owner has 0.3
        D(2024, 3, 1): (1, 0),    # A's only row in range has a NULL reward
        D(2024, 3, 15): (2, 1),   # A still in range from 03-01; NULL owner has 1.0
    }


def test_concentration_with_other_top_ns(fx1):
    daily, providers = fx1
    got = C.reward_concentration(daily, providers, start=D(2024, 1, 1), top_ns=(2,))
    assert got.columns == ["date", "top2", "owners_daily", "owners_30d"]
    # top two per day: 80, then B 80 + A 10 = 90, then 50; means over the rows so far
    assert [r.top2 for r in got.orderBy("date").collect()] == [80.0, 73.33]


def test_sheet_scan_by_header_name_with_missing_column(spark, scratch):
    # made-up export: columns in another order, the ratio column absent, cells padded
    # with a tab, a space and a no-break space
    path = f"{scratch}/partial.csv"
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write("notes,total_locked_mfil,state_time,attack_cost_fil\n"
                'x,\t12.5 ,2024-01-11,"\u00a01,000,000"\n'
                ",,,\n")
    got = [tuple(r) for r in sheet.scan(sheet.read_sheet(spark, path)).collect()]
    assert got == [("2024-01-11", "1,000,000", "12.5", ""), ("", "", "", "")]
    clean = S.cost_sheet_clean(sheet.scan(sheet.read_sheet(spark, path))).collect()
    assert [tuple(r) for r in clean] == [(D(2024, 1, 11), 1.0, 12.5, None, "csv")]


def test_entity_clusters_on_a_long_chain(spark):
    from chainlens.plans.owners import owner_entity_clusters
    # made-up chain: provider i shares its owner with i+1 (even i) or its worker (odd i)
    n = 64
    rows = []
    for i in range(n):
        owner = f"o{(i + 1) // 2}"
        worker = f"w{i // 2}"
        rows.append((f"p{i:03d}", owner, worker))
    rows.append(("q000", "solo", None))
    providers = spark.createDataFrame(rows, "storage_provider_id STRING, owner_id STRING, "
                                            "worker_id STRING")
    got = {r.storage_provider_id: (r.entity_id, r.entity_size)
           for r in owner_entity_clusters(providers).collect()}
    assert all(got[f"p{i:03d}"] == ("p000", n) for i in range(n))
    assert got["q000"] == ("q000", 1)
