"""Each query that ships a reference SQL file is checked against it: the SQL runs in
DuckDB over the same Parquet tables and the rows must agree as multisets."""

from __future__ import annotations

import pathlib

import duckdb
import pytest

from chainlens import jobs
from tests.compare import same_rows

PLANS = pathlib.Path(jobs.__file__).parent / "plans"
SQL_FILES = sorted(PLANS.glob("*.sql"))
TABLES = ("provider_daily", "providers", "network_daily", "cost_sheet", "won_blocks")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("sql_file", SQL_FILES, ids=[p.stem for p in SQL_FILES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_query_matches_reference_sql(spark, data_dir, sql_file, scale):
    folder = f"{data_dir}/{scale}"
    if not pathlib.Path(folder).exists():
        pytest.skip(f"no {scale} tables")
    job = getattr(jobs, sql_file.stem)
    df = job(spark, folder)
    actual = [tuple(r) for r in df.collect()]
    con = duck(folder)
    rel = con.sql(sql_file.read_text())
    expected = rel.fetchall()
    assert [c.lower() for c in df.columns] == [c.lower() for c in rel.columns]
    ok, why = same_rows(actual, expected)
    assert ok, why


CORE = ["attack_cost_approx", "cost_series_extended",
        "owners_30_calendar_days", "provider_daily_load", "won_blocks_load",
        "blocks_daily_provider_rollup", "security_summary"]
