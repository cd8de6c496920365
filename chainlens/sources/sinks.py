"""Table sinks: whole-table replacement and partition-wise merge targets."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the cluster's shared checkpoint location (``spark.checkpoint.dir``)."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        raise RuntimeError("spark.checkpoint.dir must name a folder every executor can reach")
    return "/".join([base.rstrip("/"), *parts])


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The reliable-checkpoint folder: the context's, else ``spark.checkpoint.dir``."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        raise RuntimeError("spark.checkpoint.dir must name a folder every executor can reach")
    spark.sparkContext.setCheckpointDir(base)
    return base


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                mode: str = "overwrite") -> None:
    """Write Parquet, replacing the whole table (or appending with ``mode='append'``)."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace only the partitions present in ``df`` (dynamic partition overwrite).

    Callers cluster rows by the partition column with the ``rebalance`` hint, so adaptive
    execution writes few files per partition yet splits an oversized (hot) partition
    over several tasks instead of one."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(*partition_by).parquet(path))


def read_if_exists(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing has been written there yet."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    try:
        df = reader.parquet(path)
        df.schema  # resolves the path now, so a missing table surfaces here
        return df
    except AnalysisException:
        return None


def write_documents(df: DataFrame, path: str, key: str) -> None:
    """One JSON document per ``key`` value, written under ``<path>/<key>=<value>/`` and
    replacing the whole export; rows are clustered by key with the ``rebalance`` hint."""
    df.hint("rebalance", key).write.mode("overwrite").partitionBy(key).json(path)
