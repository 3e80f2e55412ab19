"""Scalar column helpers.

They are thin, named compositions of built-in functions so that the plans stay in
whole-stage code generation; none of them is a Python UDF.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def day_number(d: Column | str) -> Column:
    """``d_17`` -> 17; NULL unless the text is ``d_`` followed by digits only."""
    d = F.col(d) if isinstance(d, str) else d
    return F.when(d.rlike(r"\Ad_[0-9]+\z"), F.substr(d, F.lit(3)).try_cast("int"))


def moment(value: dt.datetime) -> Column:
    """A point in time without a zone, as written; neither machine nor session shifts it."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def date_key(date: Column | str) -> Column:
    """Integer key such as 20160619."""
    date = F.col(date) if isinstance(date, str) else date
    return F.year(date) * 10000 + F.month(date) * 100 + F.dayofmonth(date)


def fiscal_week_parts(wm_yr_wk: Column | str) -> tuple[Column, Column]:
    """Split the retail week code 1YYWW into fiscal year and week of year."""
    w = F.col(wm_yr_wk) if isinstance(wm_yr_wk, str) else wm_yr_wk
    return (F.floor(w / 100) + 1900).cast("int"), (w % 100).cast("int")


def wday_of(date: Column | str) -> Column:
    """Retail weekday number: 1 = Saturday .. 7 = Friday."""
    date = F.col(date) if isinstance(date, str) else date
    return (F.pmod(F.dayofweek(date), F.lit(7)) + 1).cast("int")


def is_month_day(date: Column | str, days: tuple[tuple[int, int], ...]) -> Column:
    """True when the date falls on one of the given (month, day) pairs."""
    date = F.col(date) if isinstance(date, str) else date
    cond = F.lit(False)
    for month, day in days:
        cond = cond | ((F.month(date) == month) & (F.dayofmonth(date) == day))
    return cond


def full_match(col: Column | str, pattern: str) -> Column:
    """Whole-string regular expression test (Spark's ``rlike`` is unanchored)."""
    col = F.col(col) if isinstance(col, str) else col
    return col.rlike(rf"\A(?:{pattern})\z")


def pct(affected: Column | str, evaluated: Column | str) -> Column:
    """round(100 * affected / evaluated, 2), half up, computed exactly in integers.

    NULL when nothing was evaluated.
    """
    a = (F.col(affected) if isinstance(affected, str) else affected).cast("long")
    b = (F.col(evaluated) if isinstance(evaluated, str) else evaluated).cast("long")
    hundredths = F.floor((a * 20000 + b) / (b * 2))
    return F.when(b > 0, hundredths / F.lit(100.0)).cast("double")


def period_bucket(ts: Column | str, anchor: Column, days: int = 7, last: int | None = None) -> Column:
    """Whole periods of ``days`` elapsed since ``anchor``; -1 before it; capped at ``last``."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    seconds = F.unix_timestamp(ts.cast("timestamp")) - F.unix_timestamp(anchor.cast("timestamp"))
    bucket = F.floor(seconds / F.lit(days * 86400)).cast("int")
    if last is not None:
        bucket = F.least(bucket, F.lit(last))
    return F.when(ts < anchor, F.lit(-1)).otherwise(bucket).cast("int")
