"""Reusable column expressions.

All of these are built from ``pyspark.sql.functions`` so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def ts_lit(ts: datetime) -> Column:
    """A timestamp literal that does not depend on the session time zone."""
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=timezone.utc)
    delta = ts - _EPOCH
    micros = (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds
    return F.timestamp_micros(F.lit(micros))


def date_lit(d: date | str) -> Column:
    """A date literal."""
    if isinstance(d, str):
        d = date.fromisoformat(d)
    return F.make_date(F.lit(d.year), F.lit(d.month), F.lit(d.day))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp; jobs pin the session zone to UTC."""
    return F.to_date(ts if isinstance(ts, Column) else F.col(ts))


def date_key(d: Column | str) -> Column:
    """Integer ``yyyyMMdd`` key of a date (arithmetic, not string formatting)."""
    d = d if isinstance(d, Column) else F.col(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def date_from_key(key: Column | str) -> Column:
    """Inverse of :func:`date_key`."""
    k = key if isinstance(key, Column) else F.col(key)
    return F.make_date((k / 10000).cast("int"), (k / 100).cast("int") % 100, k % 100)


def week_of_year(d: Column | str) -> Column:
    """Sunday-start week number with 1 January in week 1 (range 1..54).

    floor((day of year + weekday of 1 January - 2) / 7) + 1, weekday Sunday=1.
    """
    d = d if isinstance(d, Column) else F.col(d)
    jan1_weekday = F.dayofweek(F.trunc(d, "year"))
    return (F.floor((F.dayofyear(d) + jan1_weekday - 2) / 7) + 1).cast("int")


def safe_div(num: Column, den: Column) -> Column:
    """``num / den`` as a double; null when either side is null or den is 0."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def blank_to_unknown(c: Column | str) -> Column:
    """'Unknown' for null, empty or whitespace-only text; other text unchanged."""
    c = c if isinstance(c, Column) else F.col(c)
    return F.when(c.isNull() | (F.btrim(c, F.lit(" \t\n\r\f\v")) == ""), F.lit("Unknown")).otherwise(c)


def attr_hash(*cols: Column | str) -> Column:
    """Lower-case hex SHA-256 of the values joined by '||' (type 2 change key)."""
    parts = [c if isinstance(c, Column) else F.col(c) for c in cols]
    return F.sha2(F.concat_ws("||", *parts), 256)


def growth(current: Column, prior: Column) -> Column:
    """(current - prior) / prior with a missing current taken as 0.

    Null when the prior value is null or zero.
    """
    return F.when(prior.isNull() | (prior == 0), F.lit(None).cast("double")).otherwise(
        (F.coalesce(current, F.lit(0)) - prior).cast("double") / prior.cast("double"))


def null_if_zero(c: Column) -> Column:
    """Blank (null) instead of 0 for counts and sums over no matching rows."""
    return F.when(c == 0, F.lit(None)).otherwise(c)
