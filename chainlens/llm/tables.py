"""Document tables and intermediate tables shared by the corpus operators.

Words are maximal runs of characters other than the space and the ASCII controls tab to
carriage return. Operators read only the columns they name and keep their own columns
behind a double underscore, so extra columns of a table never clash with them."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlens.sources.sinks import shared_dir

#: Most 64-bit numbers in a filter; with over six million keys it lets more other rows through.
SIEVE_SIZE = 1 << 20


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def scratch(spark: SparkSession, name: str) -> str:
    """A new path under the cluster's shared checkpoint folder."""
    return shared_dir(spark, f"corpus-{uuid.uuid4().hex}", name)


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under the cluster's shared checkpoint folder and read it back.

    This cuts lineage (a lost executor reads the files instead of repeating the work) and
    tells the planner the true size, so that only small tables are broadcast. The folder
    is cleared like any other checkpoint, once no job uses it."""
    path = scratch(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def words(text: Column) -> Column:
    """The words of a text in order; none for null."""
    # plain replacements and a one-character split cost less than a pattern match per word
    spaced = F.coalesce(text, F.lit(""))
    for blank in "\t\n\v\f\r":
        spaced = F.replace(spaced, F.lit(blank), F.lit(" "))
    return F.array_remove(F.split(spaced, " "), "")


def beside(left: Column, right: Column, step: int) -> Column:
    """Hashes of each element of ``left`` with the one of ``right`` ``step`` places on
    (alone where there is none)."""
    shifted = F.slice(right, step + 1, F.greatest(F.size(right) - step, F.lit(0)))
    return F.zip_with(left, shifted, lambda x, y: F.xxhash64(x, y))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def sieve(keys: DataFrame) -> Callable[[Column], Column]:
    """A test that all values of the only column of ``keys`` pass, and few others.

    It is a Bloom filter in one array of bounded size, used before a join to leave behind most
    rows that will find no partner, so that their texts need not be shuffled."""
    size = min(SIEVE_SIZE, 1 << (keys.count() // 4).bit_length())

    def places(value: Column) -> list[Column]:
        return [F.pmod(F.xxhash64(value, F.lit(turn)), F.lit(size * 64)) for turn in range(2)]

    def bit(place: Column) -> Column:
        return F.call_function("shiftleft", F.lit(1).cast("long"), (place % 64).cast("int"))

    marks = keys.select(F.explode(F.array(*places(F.col(keys.columns[0])))).alias("place")).groupBy(
        F.floor(F.col("place") / 64).alias("id")).agg(F.bit_or(bit(F.col("place"))).alias("bits"))
    every = keys.sparkSession.range(size).join(store(marks, "filter"), "id", "left").na.fill(0)
    bits = every.agg(F.array_sort(F.collect_list(F.struct("id", "bits"))).alias("all")).select("all.bits").scalar()

    def passes(value: Column) -> Column:
        first, second = (F.get(bits, F.floor(p / 64).cast("int")).bitwiseAND(bit(p)) != 0 for p in places(value))
        return first & second
    return passes
