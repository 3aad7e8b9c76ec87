"""Numeric conversions with the producers' integer and rounding rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rillet.functions.text import col_of

INT_MIN = -2147483648
INT_MAX = 2147483647


def truncate_to_int(c: Column | str) -> Column:
    """Double to 32-bit int as a narrowing cast does it: toward zero, saturating, NaN to 0.

    A plain cast raises under ANSI mode when out of range, so clamp first.
    Null stays null.
    """
    x = col_of(c).cast("double")
    clamped = F.least(F.greatest(x, F.lit(float(INT_MIN))), F.lit(float(INT_MAX)))
    return (F.when(x.isNull(), F.lit(None))
            .when(F.isnan(x), F.lit(0))
            .otherwise(clamped.cast("int"))
            .cast("int"))


def round_two_decimals(c: Column | str) -> Column:
    """Round a double to two decimals, half to even on its exact binary value.

    ``format_number`` with a pattern formats with the JDK's decimal formatter,
    which rounds the exact binary value half to even: 2.675 (stored just
    below) gives 2.67 and 10.125 (exact) gives 10.12. The text is read back
    as a double.
    """
    return F.call_function("format_number", col_of(c), F.lit("#0.00")).cast("double")


def json_int(raw: Column) -> Column:
    """A JSON number or quoted number read as a 32-bit int; null if absent.

    Integral values written with a fraction (``2.0``) are accepted; anything
    else is not an int and yields null (the caller flags it).
    """
    as_double = raw.try_cast("double")
    ok = (as_double == F.floor(as_double)) & as_double.between(INT_MIN, INT_MAX)
    return F.when(ok, as_double.cast("int"))


def json_double(raw: Column) -> Column:
    """A JSON number or quoted number read as a double; null if absent or not a number."""
    return raw.try_cast("double")


def json_instant(raw: Column) -> Column:
    """A JSON object of ``seconds`` since 1970 and ``nanos`` read as a timestamp; null if absent or neither.

    An absent part counts as 0.
    """
    parts = F.from_json(raw, "seconds string, nanos string")
    seconds = F.coalesce(parts.seconds, F.lit("0")).try_cast("double")
    nanos = F.coalesce(parts.nanos, F.lit("0")).try_cast("double")
    # The years 1 to 9999.
    valid = raw.startswith("{") & seconds.between(-62135596800, 253402300799) & nanos.between(0, 999999999)
    return F.when(valid, F.timestamp_micros((F.floor(seconds) * 1_000_000 + F.floor(nanos / 1000)).cast("bigint")))


def json_bool(raw: Column) -> Column:
    """A JSON boolean or quoted boolean: true only for the text ``true`` in any case."""
    return F.when(raw.isNull(), F.lit(None)).otherwise(F.lower(raw) == F.lit("true"))
