"""The spreadsheet cleaning rules against a plain-Python statement of them, on generated
dirty rows (all made up for the test): thousands commas, padding with tabs and no-break
spaces, error markers, junk, malformed or impossible dates, non-Thursdays."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from chainlens.plans import security as S
from chainlens.sources import cost_sheet as sheet

PAD = st.sampled_from(["", " ", "\t", "\u00a0", "  \t"])
NUMBER = st.one_of(
    st.floats(-1e9, 1e9, allow_nan=False).map(lambda x: f"{x:,.2f}"),
    st.integers(0, 10 ** 9).map(lambda x: f"{x:,}"),
    st.sampled_from(["", "#DIV/0!", "#REF!", "n/a", "1e5", "1.5d", "0x10", "--3", ".5", "7."]))
DATE = st.one_of(
    st.dates(dt.date(2020, 10, 1), dt.date(2025, 12, 31)).map(lambda d: d.isoformat()),
    st.dates(dt.date(2020, 10, 1), dt.date(2025, 12, 31)).map(
        lambda d: f"{d.month}/{d.day}/{d.year}"),
    st.sampled_from(["", "2024-02-30", "2024-1-4", "Total", "2023-13-01"]))
ROW = st.tuples(st.tuples(PAD, DATE, PAD), st.tuples(PAD, NUMBER, PAD),
                st.tuples(PAD, NUMBER, PAD), st.tuples(PAD, NUMBER, PAD))
SPACE = "[\\s\u0085\u00a0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
DECIMAL = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")


def strip(text: str) -> str:
    return re.sub(f"^{SPACE}+|{SPACE}+$", "", text)


def number(text: str):
    t = text.replace(",", "")
    if not DECIMAL.fullmatch(t):
        return None
    v = float(t)
    return v if v not in (float("inf"), float("-inf")) else None


def round2(x):
    return None if x is None else round(x, 2)


def expected(raw):
    date_s, cost_s, tvl_s, roi_s = (strip(a + b + c) for a, b, c in raw)
    if date_s == "":
        return "blank_date", None
    if cost_s == "":
        return "blank_cost", None
    if cost_s == "#DIV/0!":
        return "error_cost", None
    cost, tvl = number(cost_s), number(tvl_s)
    if cost is None:
        return "bad_cost", None
    if tvl is None:
        return "bad_tvl", None
    roi = None
    if roi_s not in ("", "#DIV/0!"):
        roi = number(roi_s)
        if roi is None:
            return "bad_roi", None
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", date_s):
        return "bad_date", None
    try:
        day = dt.date.fromisoformat(date_s)
    except ValueError:
        return "bad_date", None
    if day.weekday() != 3:
        return "not_thursday", None
    return None, (day, round2(cost / 1e6), round2(abs(tvl)), round2(roi))


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=st.lists(ROW, min_size=1, max_size=40))
def test_cleaning_rules(spark, rows):
    data = [tuple(a + b + c for a, b, c in r) for r in rows]
    raw = spark.createDataFrame(data, "state_time STRING, attack_cost_fil STRING, "
                                      "total_locked_mfil STRING, attack_roi STRING")
    scanned = sheet.scan(raw)
    want = [expected(r) for r in rows]
    kept = sorted(tuple(r)[:4] for r in S.cost_sheet_clean(scanned).collect())
    assert kept == sorted(v for reason, v in want if reason is None)
    reasons = sorted(r.reason for r in S.cost_sheet_rejects(scanned).collect())
    assert reasons == sorted(reason for reason, _ in want if reason is not None)
