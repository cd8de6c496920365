"""Removal of boilerplate lines, judged by how common a line is within its own site.

For every site, the share of pages that contain a line is compared with a limit, and lines
above it are dropped from the site's pages. Copies of one page count once, so a page that
was crawled many times is not mistaken for boilerplate. A site can have only so many lines
above the limit (lines per page / limit), so the lines to drop are a short list per site.
Everything is a built-in column expression."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainlens.llm.tables import let, store

#: Lines on more than this share of a site's pages are boilerplate,
MAX_SHARE = 0.05
#: if they are on at least so many different pages: two may share a line by chance.
MIN_PAGES = 3


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _line_keys(text: Column) -> Column:
    """Hashes of the distinct lines that hold more than white space."""
    return F.array_distinct(F.transform(
        F.filter(_lines(text), lambda line: line.rlike(r"[^\x20\x09-\x0D]")),
        lambda line: F.xxhash64(line)))


def boilerplate(pages: DataFrame, site: str = "source", max_share: float = MAX_SHARE,
                min_pages: int = MIN_PAGES) -> DataFrame:
    """(``__site``, ``__drop``): the hashes of each site's boilerplate lines.

    Pages without a site form one site of their own."""
    keyed = pages.select(F.struct(F.col(site)).alias("__site"), F.xxhash64("text").alias("page"),
                         "text")
    totals = store(keyed.groupBy("__site").agg(F.countDistinct("page").alias("pages")), "site-pages")
    common = (keyed.select("__site", "page", F.explode(_line_keys(F.col("text"))).alias("line"))
              .groupBy("__site", "line").agg(F.countDistinct("page").alias("on"))
              .where(F.col("on") >= min_pages))
    return (common.join(totals, "__site").where(F.col("on") > max_share * F.col("pages"))
            .groupBy("__site").agg(F.collect_list("line").alias("__drop")))


def drop_boilerplate(pages: DataFrame, site: str = "source", max_share: float = MAX_SHARE,
                     min_pages: int = MIN_PAGES) -> DataFrame:
    """``pages`` with all columns, boilerplate lines removed from ``text``.

    Null texts stay null, lines of white space stay, a page of nothing but boilerplate
    becomes empty, and repeated rows are treated alike."""
    dropped = store(boilerplate(pages, site, max_share, min_pages), "boilerplate-lines")
    found = pages.withColumn("__site", F.struct(F.col(site))).join(dropped, "__site", "left")
    kept = F.array_join(F.filter(_lines(F.col("text")), lambda line:
                                 ~F.array_contains(F.col("__drop"), F.xxhash64(line))), "\n")
    cleaned = F.when(F.col("text").isNull() | F.col("__drop").isNull(), F.col("text")).otherwise(kept)
    return found.select(*[cleaned.alias(c) if c == "text" else F.col(f"`{c}`") for c in pages.columns])
