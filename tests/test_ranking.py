"""The range-sliced ranking agrees with a single ordered window on inputs full of ties,
NULL values, NULL entities and one dominant period."""

from __future__ import annotations

import random

import pytest

from chainlens.operators.ranking import rank_with_running_total
from tests.compare import same_rows


def make_rows(seed: int):
    rnd = random.Random(seed)
    rows = []
    for i in range(3000):
        period = "big" if rnd.random() < 0.7 else rnd.choice(["a", "b", "c"])
        value = rnd.choice([None, 0.0, 0.0, 0.0, 5.0, float(rnd.randint(1, 50))])
        entity = None if i % 997 == 0 else f"e{i:05d}"
        rows.append((period, entity, value))
    return rows


@pytest.mark.parametrize("seed", [1, 2])
@pytest.mark.parametrize("by", [["period"], []])
def test_sliced_rank_matches_window(spark, seed, by):
    rows = make_rows(seed)
    if not by:
        # one row per entity, a single NULL entity included
        rows = [r for r in rows if r[1] is not None] + [("all", None, 7.0)]
    df = spark.createDataFrame(rows, "period STRING, entity STRING, value DOUBLE")
    plain = rank_with_running_total(df, by, "value", "entity")
    sliced = rank_with_running_total(df, by, "value", "entity", slices=7)
    cols = [*df.columns, "rank", "running", "total", "members"]
    ok, why = same_rows([tuple(r) for r in sliced.select(cols).collect()],
                        [tuple(r) for r in plain.select(cols).collect()])
    assert ok, why


def test_session_setting_switches_to_slices(spark, data_dir):
    from chainlens import jobs
    from chainlens.operators.ranking import RANK_SLICES_CONF
    root = f"{data_dir}/sf0.01"
    plain = [tuple(r) for r in jobs.cumulative_share_monthly(spark, root).collect()]
    spark.conf.set(RANK_SLICES_CONF, "5")
    try:
        sliced = [tuple(r) for r in jobs.cumulative_share_monthly(spark, root).collect()]
    finally:
        spark.conf.unset(RANK_SLICES_CONF)
    ok, why = same_rows(sliced, plain)
    assert ok, why
