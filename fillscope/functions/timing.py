"""Column expressions for trade and quote timestamps.

Every expression here is a built-in Spark expression, so it stays inside
whole-stage code generation and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

SECONDS_PER_DAY = 86_400
NANOS_PER_SECOND = 1_000_000_000
NANOS_PER_MICRO = 1_000
HALF_SECOND_NANOS = NANOS_PER_SECOND // 2
ISO_TIME = r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?)?$"
_EPOCH = "1970-01-01 00:00:00"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_to_second(c: Column | str) -> Column:
    """Round a timestamp to the nearest whole second, exact halves to the even second.

    ``…:01.500000`` and ``…:02.500000`` both become ``…:02``; ``23:59:59.5`` moves into
    the next day. The rounding works on the seconds field (with its microseconds),
    which is the same parity as the epoch second because a minute has an even number
    of seconds, and it never passes through a time zone, so it gives the same answer
    for every session time zone and keeps ``timestamp_ntz`` as ``timestamp_ntz``.
    """
    c = _col(c)
    seconds = F.extract(F.lit("SECOND"), c)
    return c + F.make_dt_interval(secs=F.bround(seconds, 0) - seconds)


def shift_seconds(c: Column | str, n: int) -> Column:
    """The timestamp ``n`` whole seconds later (earlier for negative ``n``)."""
    return _col(c) + F.make_dt_interval(secs=F.lit(n))


def calendar_date(c: Column | str) -> Column:
    """Calendar date of a timestamp as stored, before any rounding."""
    return F.to_date(_col(c))


def epoch_second(c: Column | str) -> Column:
    """Whole seconds since 1970-01-01 of a wall-clock timestamp, read without a zone.

    Built from the date and clock fields so that a ``timestamp_ntz`` never meets the
    session time zone.
    """
    c = _col(c)
    return (
        F.unix_date(F.to_date(c)).cast("long") * SECONDS_PER_DAY
        + F.hour(c) * 3600
        + F.minute(c) * 60
        + F.floor(F.second(c))
    )


def _floor_div(c: Column, n: int) -> Column:
    """Exact floor division of a long by a positive constant (``div`` truncates)."""
    return F.call_function("div", c - F.pmod(c, F.lit(n)), F.lit(n))


def _from_epoch(seconds: Column, micros: Column | None = None) -> Column:
    """Wall-clock timestamp ``seconds`` (+ ``micros``) after 1970-01-01, without a zone."""
    secs = F.pmod(seconds, F.lit(SECONDS_PER_DAY)).cast("decimal(18,6)")
    if micros is not None:
        secs = secs + (micros.cast("decimal(18,6)") / F.lit(1_000_000)).cast("decimal(18,6)")
    return F.lit(_EPOCH).cast("timestamp_ntz") + F.make_dt_interval(
        days=_floor_div(seconds, SECONDS_PER_DAY).cast("int"), secs=secs
    )


def nanos_to_wall_clock(c: Column | str) -> Column:
    """Epoch nanoseconds (as Spark reads INT64 nanosecond Parquet timestamps with
    ``spark.sql.legacy.parquet.nanosAsLong``) as a ``timestamp_ntz``, cut to the
    microsecond toward the past, so the calendar date is the nanosecond value's date."""
    c = _col(c)
    seconds = _floor_div(c, NANOS_PER_SECOND)
    micros = F.call_function("div", F.pmod(c, F.lit(NANOS_PER_SECOND)), F.lit(NANOS_PER_MICRO))
    return _from_epoch(seconds, micros)


def round_nanos_to_second(c: Column | str) -> Column:
    """Round epoch nanoseconds to the nearest second, exact halves to the even second.

    Works on the full nanosecond value in integer arithmetic, so ``:02.500000001``
    rounds up; narrowing to microseconds first would turn it into a tie.
    """
    c = _col(c)
    seconds = _floor_div(c, NANOS_PER_SECOND)
    rest = F.pmod(c, F.lit(NANOS_PER_SECOND))
    up = (rest > HALF_SECOND_NANOS) | (
        (rest == HALF_SECOND_NANOS) & (F.pmod(seconds, F.lit(2)) == 1)
    )
    return _from_epoch(seconds + F.when(up, F.lit(1)).otherwise(F.lit(0)))


def text_to_wall_clock(c: Column | str, time_format: str) -> Column:
    """Text in ``time_format`` (a Spark datetime pattern) as a ``timestamp_ntz``.

    Digits beyond the microsecond are cut off. Null stays null; text that does not match
    the format in full, fraction digits included, fails the query.
    """
    c, digits = _col(c), _fraction_digits(time_format)
    found = F.to_timestamp_ntz(c, F.lit(time_format))
    whole = c.rlike(rf"(?<!\d)\d{{{digits}}}\z") if digits else F.lit(True)
    bad = F.raise_error(F.concat(F.lit(f"not a time of the form {time_format}: "), c)).cast("timestamp_ntz")
    return F.when(c.isNull(), F.lit(None)).when(whole, F.coalesce(found, bad)).otherwise(bad)


def round_text_to_second(c: Column | str, time_format: str) -> Column:
    """The second that text in ``time_format`` rounds to, judged by all its fraction digits."""
    wall, beyond = text_to_wall_clock(c, time_format), max(0, _fraction_digits(time_format) - 6)
    if beyond:
        # Only just above an exact half do the digits past the microsecond matter.
        above = (F.extract(F.lit("SECOND"), wall) % 1 == 0.5) & ~_col(c).endswith("0" * beyond)
        wall = wall + F.make_dt_interval(secs=F.when(above, 0.000001).otherwise(0.0))
    return round_to_second(wall)


def _fraction_digits(time_format: str) -> int:
    head = time_format.rstrip("S")
    if "S" in head:
        raise ValueError(f"fraction digits must end the time format, not as in {time_format!r}")
    return len(time_format) - len(head)


def as_wall_clock(df_type: T.DataType, c: Column | str) -> Column:
    """Coerce a time column to ``timestamp_ntz``.

    Text is parsed as ISO-8601 and fails the query if it is anything else, has a UTC
    offset, or has more than six fraction digits (its second could be rounded wrongly); a long is read as epoch nanoseconds (:func:`nanos_to_wall_clock`); a
    ``timestamp_ntz`` passes through; any other timestamp type is kept as it is, so
    that a later type check can reject a mix of zoned and wall-clock times.
    """
    c = _col(c)
    if isinstance(df_type, T.StringType):
        bad = F.raise_error(F.concat(F.lit("not an offset-free time to the microsecond: "), c))
        return F.when(c.isNull() | c.rlike(ISO_TIME), F.to_timestamp_ntz(c)).otherwise(
            bad.cast("timestamp_ntz")
        )
    if isinstance(df_type, T.LongType):
        return nanos_to_wall_clock(c)
    return c


def rounded_second(df_type: T.DataType, c: Column | str) -> Column:
    """The second a time column rounds to, as ``timestamp_ntz`` (see :func:`as_wall_clock`
    for the accepted types); epoch nanoseconds are rounded before any narrowing."""
    if isinstance(df_type, T.LongType):
        return round_nanos_to_second(c)
    return round_to_second(as_wall_clock(df_type, c))
