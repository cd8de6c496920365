"""The hand-kept attack-cost spreadsheet export.

The export is read by header name. Two header vocabularies are accepted: the curated
table's (``state_time``, ``attack_cost_fil``, ``total_locked_mfil``, ``attack_roi``) and the
spreadsheet's own column titles. A missing column or a NULL cell reads as blank text and
every value is stripped of surrounding Unicode white space.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlens.functions.expressions import strip_space

# Sheet field -> accepted header titles (curated name first, then the spreadsheet's titles).
HEADER_ALIASES: dict[str, tuple[str, ...]] = {
    "state_time": ("state_time", "stateTime"),
    "cost_raw": ("attack_cost_fil", "Cost of the 33% attack (FIL)"),
    "tvl_raw": ("total_locked_mfil", "Total FIL Locked (M FIL)"),
    "roi_raw": ("attack_roi", "33% attack ROI (TVL/Cost)"),
}


def read_sheet(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """Read the export as all-text columns.

    CSV files are read with their header, quoted cells (commas inside quotes stay in the
    cell), cells spanning lines, and an optional UTF-8 byte-order mark; anything else is
    read as Parquet.
    """
    fmt = fmt or ("csv" if path.lower().endswith(".csv") else "parquet")
    if fmt == "csv":
        df = (spark.read.option("header", True).option("inferSchema", False)
              .option("quote", '"').option("escape", '"').option("multiLine", True)
              .option("encoding", "UTF-8").csv(path))
        # A byte-order mark or padding left on a header title must not hide the column.
        return df.toDF(*[strip_title(c) for c in df.columns])
    return spark.read.parquet(path)


def strip_title(title: str) -> str:
    """A header title without a leading byte-order mark or surrounding spaces."""
    return title.lstrip("\ufeff").strip()


def scan(raw: DataFrame) -> DataFrame:
    """Trimmed text fields ``state_time, cost_raw, tvl_raw, roi_raw``, one row per sheet row."""
    present = set(raw.columns)
    fields = []
    for name, titles in HEADER_ALIASES.items():
        title = next((t for t in titles if t in present), None)
        value = F.coalesce(F.col(f"`{title}`").cast("string"), F.lit("")) if title else F.lit("")
        fields.append(strip_space(value).alias(name))
    return raw.select(fields)
