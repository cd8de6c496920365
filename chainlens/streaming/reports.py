"""Streaming upsert of provider-day reports into the curated table.

Each micro-batch quarantines its invalid rows under its batch number and merges its valid
rows into the month-partitioned curated table, a later ``loaded_at`` (or an equal one
with a greater reward) replacing the stored row. Both writes are idempotent, so a batch
replayed after a restart changes nothing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chainlens.plans.loads import load_provider_daily


class ReportUpsert:
    def __init__(self, spark: SparkSession, out: str):
        self.spark = spark
        self.out = out

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        load_provider_daily(self.spark, batch, self.out, batch_id)


def run_reports(feed: DataFrame, sink: ReportUpsert, checkpoint: str,
                until_exhausted: bool = True):
    writer = feed.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    if until_exhausted:
        q = writer.trigger(availableNow=True).start()
        q.awaitTermination()
        return q
    return writer.start()
