"""chainlens: concentration and consensus-security metrics for a reward-paying storage network.

Every job is a Spark DataFrame plan: it reads the provider, ownership, network,
spreadsheet and block-feed tables, and lets Catalyst plan joins, aggregations and
windows so the same code runs on a laptop or a large cluster.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming", "jobs"]
