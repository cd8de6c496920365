"""Input tables: declared schemas, a column check, and a small catalog over one folder.

Each table is read as Parquet and projected to the columns a job asks for, so the scan's
``ReadSchema`` only carries those columns and filters reach the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType, DateType, DoubleType, LongType, StringType, StructField, StructType, TimestampType)

_TYPES: dict[str, DataType] = {
    "DATE": DateType(), "STRING": StringType(), "DOUBLE": DoubleType(),
    "BIGINT": LongType(), "TIMESTAMP": TimestampType(),
}


def schema_of(ddl: str) -> StructType:
    """``"name TYPE, ..."`` to a nullable StructType, without needing a session."""
    fields = []
    for part in ddl.split(","):
        name, kind = part.split()
        fields.append(StructField(name, _TYPES[kind], True))
    return StructType(fields)

PROVIDER_DAILY = schema_of(
    "date DATE, storage_provider_id STRING, block_rewards_fil DOUBLE, blocks_mined BIGINT, "
    "win_count BIGINT, raw_power_pib DOUBLE, quality_adj_power_pib DOUBLE, "
    "initial_pledge_fil DOUBLE, sector_faults BIGINT, loaded_at TIMESTAMP"
)
PROVIDERS = schema_of(
    "storage_provider_id STRING, owner_id STRING, worker_id STRING, peer_id STRING, "
    "sector_size_gib BIGINT, continent STRING, country_code STRING, updated_at TIMESTAMP"
)
NETWORK_DAILY = schema_of(
    "date DATE, locked_fil DOUBLE, pledge_collateral_fil DOUBLE, circulating_supply_fil DOUBLE, "
    "block_rewards_fil DOUBLE, raw_power_eib DOUBLE, quality_adj_power_eib DOUBLE, "
    "updated_at TIMESTAMP"
)
COST_SHEET = schema_of(
    "state_time STRING, attack_cost_fil STRING, total_locked_mfil STRING, attack_roi STRING, "
    "attack_sectors STRING, median_pledge_fil STRING, notes STRING"
)
WON_BLOCKS = schema_of(
    "block_cid STRING, epoch BIGINT, block_time TIMESTAMP, storage_provider_id STRING, "
    "win_count BIGINT, reward_fil DOUBLE, message_count BIGINT, received_at TIMESTAMP"
)

SCHEMAS: dict[str, StructType] = {
    "provider_daily": PROVIDER_DAILY,
    "providers": PROVIDERS,
    "network_daily": NETWORK_DAILY,
    "cost_sheet": COST_SHEET,
    "won_blocks": WON_BLOCKS,
}


class MissingColumnsError(ValueError):
    pass


def conform(df: DataFrame, schema: StructType, columns: list[str] | None = None,
            source: str = "input") -> DataFrame:
    """Check that the used columns exist and cast them to the declared types."""
    wanted = columns or [f.name for f in schema.fields]
    present = set(df.columns)
    missing = [c for c in wanted if c not in present]
    if missing:
        raise MissingColumnsError(f"{source} lacks column(s): {', '.join(missing)}")
    types = {f.name: f.dataType for f in schema.fields}
    return df.select([F.col(c).cast(types[c]).alias(c) if c in types else F.col(c) for c in wanted])


def read_table(spark: SparkSession, path: str, schema: StructType,
               columns: list[str] | None = None) -> DataFrame:
    """Parquet scan of ``path`` projected to ``columns`` (all declared columns by default)."""
    return conform(spark.read.parquet(path), schema, columns, source=path)


class Tables:
    """The input tables of one data folder: ``<root>/<name>.parquet`` unless a path is given."""

    def __init__(self, spark: SparkSession, root: str, paths: dict[str, str] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.paths = dict(paths or {})

    def path(self, name: str) -> str:
        return self.paths.get(name, f"{self.root}/{name}.parquet")

    def read(self, name: str, *columns: str) -> DataFrame:
        return read_table(self.spark, self.path(name), SCHEMAS[name], list(columns) or None)

    def provider_daily(self, *columns: str) -> DataFrame:
        return self.read("provider_daily", *columns)

    def providers(self, *columns: str) -> DataFrame:
        return self.read("providers", *columns)

    def network_daily(self, *columns: str) -> DataFrame:
        return self.read("network_daily", *columns)

    def cost_sheet(self, *columns: str) -> DataFrame:
        return self.read("cost_sheet", *columns)

    def won_blocks(self, *columns: str) -> DataFrame:
        return self.read("won_blocks", *columns)
