"""Column expressions shared by the star, KPI and report jobs.

All are built-in Spark expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ntz_literal(value) -> Column:
    """A zoneless timestamp literal. Built from text, so the session and the Python
    time zones cannot shift it."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def wall_micros(ts) -> Column:
    """Microseconds from 1970 to a zoneless timestamp, whatever the session's time zone."""
    t = _col(ts)
    minutes = (F.unix_date(F.to_date(t)) * F.lit(24).cast("long") + F.hour(t)) * 60 + F.minute(t)
    return minutes * 60_000_000 + (F.date_part(F.lit("SECOND"), t) * 1_000_000).cast("long")


def wall_time(micros) -> Column:
    """The zoneless timestamp of :func:`wall_micros`."""
    return F.timestamp_add("MICROSECOND", _col(micros), F.lit("1970-01-01").cast("timestamp_ntz"))


def event_time(ts) -> Column:
    """A zoneless timestamp as an event time for watermarks, which need a zoned one. It
    reads the wall clock as UTC, so no hour is repeated or skipped."""
    return F.timestamp_micros(wall_micros(ts))


def calendar_days(start, end) -> Column:
    """Signed calendar days from ``start`` to ``end`` (dates of the timestamps).

    Counts date boundaries, not elapsed 24-hour spans: 23:00 to 01:00 the next day is 1.
    Null if either side is null.
    """
    return F.datediff(F.to_date(_col(end)), F.to_date(_col(start)))


def on_time_flag(delivered, estimated) -> Column:
    """Null when undelivered; true when delivered at or before the estimate (full
    timestamps); otherwise false, which includes a delivery with no estimate."""
    d, e = _col(delivered), _col(estimated)
    return F.when(d.isNull(), F.lit(None).cast("boolean")).when(d <= e, F.lit(True)).otherwise(F.lit(False))


def indicator(flag) -> Column:
    """1 when the flag is true, else 0; a null flag counts as 0 (late)."""
    return F.when(_col(flag), F.lit(1)).otherwise(F.lit(0))


def day_of_week_sunday0(d) -> Column:
    """Weekday with Sunday = 0 and Saturday = 6."""
    return F.dayofweek(_col(d)) - 1


def month_start(d) -> Column:
    """First day of the month of a date."""
    return F.trunc(_col(d), "month")


def plain_text(c) -> Column:
    """Text without surrounding white space, in lower case."""
    return F.lower(F.regexp_replace(_col(c), r"^\s+|\s+$", ""))


def normalized_status(c) -> Column:
    """Order status with surrounding white space removed and lower-cased."""
    return plain_text(c)


def ratio(num, den) -> Column:
    """``num / den`` as a double; null when ``den`` is 0 or null."""
    n, d = _col(num), _col(den)
    return F.when(d != 0, n.cast("double") / d.cast("double"))


def round_ratio_half_away(num, den, scale: int) -> Column:
    """Exact ``num / den`` rounded half away from zero to ``scale`` decimals.

    ``num`` and ``den`` are integer columns, so the rounding works on the exact rational
    value, not on a floating-point approximation: ``sign(n) * ((2|n|10^s + d) div 2d) / 10^s``.
    Integer overflow raises under ANSI mode instead of giving a wrong value.
    Result is ``decimal(38, scale)``; null when ``den`` is 0 or null.
    """
    n = _col(num).cast("long")
    d = _col(den).cast("long")
    mag = (F.lit(2) * F.abs(n) * F.lit(10**scale) + d).cast("decimal(19,0)")
    # decimal(19,0) / decimal(19,0) keeps 19 fraction digits, enough for an exact floor.
    q = F.floor(mag / (F.lit(2) * d).cast("decimal(19,0)"))
    signed = F.when(n < 0, -q).otherwise(q).cast("decimal(38,0)")
    return F.when(d != 0, (signed / F.lit(10**scale).cast("decimal(38,0)")).cast(f"decimal(38,{scale})"))
