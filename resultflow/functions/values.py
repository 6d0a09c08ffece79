"""Typed views of raw cell text: numbers, integers and time offsets."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from resultflow.functions.text import ends_in_digit

# A decimal number with optional sign, '.' as separator and optional exponent.
DECIMAL_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
# Infinity, in any case, with optional sign.
INFINITY_PATTERN = r"(?i)^\s*[+-]?inf(inity)?\s*$"
# An integer literal with optional sign.
INTEGER_PATTERN = r"^\s*[+-]?\d+\s*$"
# Either of the two above, in one pass.
NUMBER_PATTERN = r"^\s*[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:inf(inity)?))\s*$"


def coerce_double(raw: Column) -> Column:
    """Read cell text as a double; anything that is not a number gives null.

    Decimal commas, words and missing tokens are null, and NaN never appears,
    because only decimal literals and infinities pass.  Most cells are plain numbers: of texts
    that start with a visible character and end in a digit, the cast takes just these and
    hexadecimal numbers, so they need no pattern.
    """
    plain = (raw >= "!") & ends_in_digit(raw) & ~raw.contains("x") & ~raw.contains("X") & ~raw.contains(",")
    return F.when(plain | raw.rlike(NUMBER_PATTERN), F.trim(raw).try_cast("double"))


def normalized_double(value: Column) -> Column:
    """The value with -0.0 folded into 0.0, so that both hash alike."""
    return F.when(value == 0, F.lit(0.0)).otherwise(value)


def is_integer_literal(raw: Column) -> Column:
    return F.coalesce(raw.rlike(INTEGER_PATTERN), F.lit(False))


def is_decimal_literal(raw: Column) -> Column:
    return F.coalesce(raw.rlike(DECIMAL_PATTERN), F.lit(False))


def seconds_to_timestamp(raw: Column, start: str) -> Column:
    """``start`` plus the number of seconds in ``raw``, exact to the microsecond.

    Fractions finer than a microsecond are cut towards the earlier instant;
    negative and fractional offsets are kept.  Null when the cell is missing or
    not a decimal number, and when the instant lies outside the years 1 to 9999
    that a timestamp can hold.
    """
    seconds = F.trim(raw).try_cast("decimal(38,9)")
    micros = F.floor(seconds * F.lit(1_000_000)).try_cast("bigint")
    origin = F.lit(start).cast("timestamp_ntz")
    began, step = datetime.fromisoformat(start), timedelta(microseconds=1)
    representable = micros.between((datetime.min - began) // step, (datetime.max - began) // step)
    return F.when(is_decimal_literal(raw) & representable, F.timestamp_add("MICROSECOND", micros, origin))


def whole_hour(time: Column) -> Column:
    """The start of a zone-free timestamp's hour, whatever the session's time zone."""
    past = F.minute(time).cast("bigint") * 60_000_000 + F.extract(F.lit("SECOND"), time) * 1_000_000
    return F.timestamp_add("MICROSECOND", -past.cast("bigint"), time)


def hours_between(start: Column, end: Column) -> Column:
    """Whole hours from one zone-free timestamp to a later one."""
    span = end - start
    return (F.extract(F.lit("DAY"), span).cast("bigint") * 24 + F.extract(F.lit("HOUR"), span)).cast("bigint")
