"""Attach owners (or any provider attribute) to provider-keyed facts."""

from __future__ import annotations

from pyspark.sql import DataFrame

PROVIDER_KEY = "storage_provider_id"


def attach(facts: DataFrame, providers: DataFrame, columns: list[str],
           key: str = PROVIDER_KEY) -> DataFrame:
    """Inner equi-join on the provider id, exact comparison.

    Every matching pair is kept: a fact row matching two provider records appears twice,
    facts without a record drop out. No broadcast hint is given on purpose: the dimension
    grows with the data, so the planner broadcasts it only while its measured size is under
    ``spark.sql.autoBroadcastJoinThreshold`` (re-checked at run time by adaptive execution)
    and otherwise falls back to a sort-merge join, whose hot provider keys adaptive skew
    handling splits.
    """
    return facts.join(providers.select(key, *columns), on=key, how="inner")
