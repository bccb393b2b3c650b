"""Strict conversions of decoded JSON text.

Every payload leaf is decoded as a string.  These expressions return the typed
value, or NULL when the text is not acceptable, so that callers can both test
validity (``isNull``) and name the first failing field without raising inside a
task.  Accepted: JSON numbers and numeric text.  Rejected: missing, null,
non-numeric text, NaN and infinities.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

COMPACT_TS_FORMAT = "yyyyMMdd'T'HHmmss"


# Decimal text as JSON numbers have it, also with spaces, a plus sign or no digit before or after the point.
NUMBER = r"\A\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*\z"
# The first day of the year 1 and the last of the year 9999, in days since 1970.
FIRST_DAY, LAST_DAY = -719_162, 2_932_896


def strict_double(text: Column) -> Column:
    value = F.when(text.rlike(NUMBER), text.try_cast("double"))
    return F.when(~F.isnan(value) & (F.abs(value) < F.lit(float("inf"))), value)


def strict_long(text: Column) -> Column:
    """Integer text or JSON number; a fraction is truncated toward zero (``12.9`` and ``1.29e1`` give 12)."""
    plain = F.regexp_replace(text, r"\A(\s*[+-]?\d+)\.\d*\s*\z", "$1").try_cast("decimal(38,0)")
    # The digits and where the exponent puts the point: what stands behind it is cut off, since a cast would round.
    part = lambda group: F.regexp_extract(text, r"\A\s*([+-]?)(\d*)\.?(\d*)(?:[eE]([+-]?\d+))?\s*\z", group)
    digits, power = F.ltrim(F.concat(part(2), part(3)), F.lit("0")), F.coalesce(part(4).try_cast("int"), F.lit(0))
    size = F.length(digits) + power - F.length(part(3))
    whole = F.when((size <= 0) | (digits == ""), "0").when(size <= 38, F.rpad(digits, size, "0"))
    scaled = F.concat(part(1), whole).try_cast("decimal(38,0)")
    return F.when(text.rlike(NUMBER), F.when(text.rlike("[eE]"), scaled).otherwise(plain)).try_cast("bigint")


def iso_date(text: Column) -> Column:
    """``yyyy-MM-dd`` text to a date; NULL for any other shape or an impossible day."""
    return F.to_date(F.try_to_timestamp(text, F.lit("yyyy-MM-dd")))


def compact_timestamp(text: Column) -> Column:
    """``yyyyMMddTHHmmss`` text to a timestamp; NULL when shortened, empty or impossible."""
    return F.try_to_timestamp(text, F.lit(COMPACT_TS_FORMAT))


def epoch_seconds_to_date(seconds: Column) -> Column:
    """Epoch seconds to their UTC calendar day, independent of the session time zone; NULL outside the years 1 to 9999."""
    day = F.floor(seconds / F.lit(86400))
    return F.date_from_unix_date(F.when(day.between(FIRST_DAY, LAST_DAY), day).cast("int"))
