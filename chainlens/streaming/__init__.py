"""Structured Streaming jobs over the block feed and the provider-day reports.

Sources are file streams (new Parquet files landing in a folder); sinks are idempotent
``foreachBatch`` merges into partitioned Parquet tables, so a restarted query that replays
its last micro-batch from the checkpoint leaves the tables unchanged."""
