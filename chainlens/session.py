"""Recommended Spark settings for the jobs.

The jobs are plain DataFrame plans; these settings let adaptive execution size shuffles
from measured map output, split skewed join keys, and keep day boundaries in UTC. Values
already set on the cluster are left alone."""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED: dict[str, str] = {
    # adaptive execution: coalesce small shuffle partitions, split skewed ones, switch a
    # sort-merge join to a broadcast join when a side turns out small at run time
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    # scan splits of about one HDFS/object-store block
    "spark.sql.files.maxPartitionBytes": "128m",
    # dimension tables below this size are broadcast; larger ones are sort-merge joined
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    # MIN/MAX/COUNT without grouping (batch bounds of the refresh) read Parquet footers
    "spark.sql.parquet.aggregatePushdown": "true",
    # all calendar logic is UTC
    "spark.sql.session.timeZone": "UTC",
}


def apply_recommended(spark: SparkSession) -> SparkSession:
    """Set the recommended values that the cluster configuration does not set explicitly
    (``spark-defaults.conf``, ``--conf`` or the session builder)."""
    explicit = spark.sparkContext.getConf()
    for key, value in RECOMMENDED.items():
        if not explicit.contains(key):
            spark.conf.set(key, value)
    if spark.sparkContext.getCheckpointDir() is None:
        base = spark.conf.get("spark.checkpoint.dir", None)
        if base:
            spark.sparkContext.setCheckpointDir(base)
    return spark
