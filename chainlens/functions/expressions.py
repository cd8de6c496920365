"""Scalar column expressions.

All helpers return ``pyspark.sql.Column`` objects built from Spark's own functions, so
they stay inside whole-stage code generation; none of them is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space characters beyond Java's \s ([ \t\n\x0B\f\r]): next line,
# no-break space, ogham space mark, en quad .. hair space, line and paragraph
# separators, narrow no-break space, medium mathematical space, ideographic space.
UNICODE_SPACE_CLASS = (
    r"[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
)

# A plain decimal number: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Exactly four-digit year, two-digit month and two-digit day.
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

MICROS_PER_DAY = 86_400_000_000

# Spark's weekday(): Monday is 0 ... Sunday is 6.
MONDAY = 0
THURSDAY = 3


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: str | Column) -> Column:
    """Remove all leading and trailing Unicode white space; inner text is kept."""
    return F.regexp_replace(
        col(c), f"^{UNICODE_SPACE_CLASS}+|{UNICODE_SPACE_CLASS}+$", ""
    )


def is_finite(c: str | Column) -> Column:
    c = col(c)
    return ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def parse_number(c: str | Column) -> Column:
    """Text with optional thousands commas to double; NULL unless it is a decimal number."""
    text = F.regexp_replace(col(c), ",", "")
    return F.when(text.rlike(DECIMAL_NUMBER), text.cast("double"))


def parse_iso_date(c: str | Column) -> Column:
    """Strict ``yyyy-MM-dd`` text to date; NULL for any other shape or an invalid day."""
    c = col(c)
    return F.when(c.rlike(ISO_DATE), F.try_to_date(c, "yyyy-MM-dd"))


def round_half_even(c: str | Column, digits: int = 2) -> Column:
    """Round half-to-even on the exact binary value, as Python's ``round`` does.

    ``round``/``bround`` first convert the double to a decimal through its shortest text
    form, which turns 2.675 (really 2.67499...) into a tie. ``format_number`` with a
    pattern formats the exact binary value with HALF_EVEN, so 2.675 -> 2.67 and
    0.125 -> 0.12. Non-finite values pass through unchanged.
    """
    c = col(c)
    pattern = "0." + "0" * digits if digits > 0 else "0"
    text = F.call_function("format_number", c, F.lit(pattern))
    return F.when(is_finite(c), text.cast("double")).otherwise(c)


def utc_date(ts: str | Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_micros(col(ts)) / F.lit(MICROS_PER_DAY)).cast("int")
    )


def month_start(d: str | Column) -> Column:
    return F.trunc(col(d), "month")


def month_label(d: str | Column) -> Column:
    return F.date_format(col(d), "yyyy-MM")


def day_label(d: str | Column) -> Column:
    return F.date_format(col(d), "yyyy-MM-dd")


def on_weekday(d: str | Column, weekday: int) -> Column:
    return F.weekday(col(d)) == F.lit(weekday)


def percent_of(part: str | Column, whole: str | Column) -> Column:
    """100 * part / whole, NULL when whole is 0 or NULL."""
    return F.try_divide(col(part) * F.lit(100.0), col(whole))


def attack_factor(share: float) -> float:
    """Extra pledge, as a fraction of the current total, needed to hold ``share`` percent
    of the enlarged total: share / (100 - share). 33 gives 33/67."""
    return float(share) / (100.0 - float(share))


def relative_close(a: str | Column, b: str | Column, tolerance: float = 1e-6) -> Column:
    """True when both are NULL, or both are set and differ by at most ``tolerance``
    relative to the larger magnitude."""
    a, b = col(a), col(b)
    both = a.isNotNull() & b.isNotNull()
    close = F.abs(a - b) <= F.lit(tolerance) * F.greatest(F.abs(a), F.abs(b))
    return F.when(a.isNull() & b.isNull(), F.lit(True)).when(both, close).otherwise(F.lit(False))


MICROS_PER_HOUR = 3_600_000_000


def utc_day_end(ts: str | Column) -> Column:
    """Midnight (UTC) after the timestamp's UTC day, as a timestamp."""
    micros = F.unix_micros(col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_DAY))
                              + F.lit(MICROS_PER_DAY))
