"""What moves demand: SNAP days, events, and growth over the same days of last year.

Days are compared without a self-join: every row is also counted for the days that it is
compared with, so one grouping by series and day brings both sides together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.config import DEFAULT_CONFIG, RetailConfig
from tillroll.operators.panel import usable


def _change(new: str, old: str) -> Column:
    """Relative change, NULL when either side is missing or the old one is 0."""
    return F.try_divide(F.col(new), F.col(old)) - 1


def _compared_with(daily: DataFrame, keys: list[str], shifts: tuple[int, ...]) -> DataFrame:
    """Usable rows once for their own day (``shift`` 0) and once for the day ``shift`` days later."""
    at = F.array(*(F.struct((F.col("d_num") + s).alias("at"), F.lit(s).alias("shift")) for s in (0, *shifts)))
    return usable(daily).select(*keys, "sales", "d_num", F.inline(at))


def snap_uplift(daily: DataFrame) -> DataFrame:
    """Units per SNAP day against other days, by state and category."""
    per_date = usable(daily).where("is_snap is not null").groupBy("state_id", "cat_id", "is_snap", "date").agg(F.sum("sales").alias("units"))
    snap = F.col("is_snap")
    found = per_date.groupBy("state_id", "cat_id").agg(
        F.count_if(snap).alias("snap_days"), F.count_if(~snap).alias("other_days"),
        F.avg(F.when(snap, F.col("units"))).alias("units_per_snap_day"), F.avg(F.when(~snap, F.col("units"))).alias("units_per_other_day"))
    return found.withColumn("uplift", _change("units_per_snap_day", "units_per_other_day"))


def event_uplift(daily: DataFrame, dates: DataFrame) -> DataFrame:
    """Units on event days against the same series a week before and after, by event type and category.

    A week whose day has an event itself doesn't count; a series without sales rows in either
    week isn't scored.  A date with two events of one type counts once.
    """
    named = F.filter(F.array(*(F.struct(F.col(f"event_name_{k}").alias("event"), F.col(f"event_type_{k}").alias("event_type")) for k in (1, 2))),
                     lambda e: e.event.isNotNull())
    events = dates.select("d_num", F.array_distinct(named.getField("event_type")).alias("types")).where(F.size(named) > 0)
    keys = ["item_id", "store_id", "cat_id"]
    rows = _compared_with(daily, keys, (7, -7)).join(events.withColumnRenamed("d_num", "at"), "at")
    plain = rows.where("shift != 0").join(events.select("d_num"), "d_num", "left_anti")
    rows = rows.where("shift = 0").select(*keys, "at", "types", "shift", "sales").unionByName(plain.select(*keys, "at", "types", "shift", "sales"))
    own = F.col("shift") == 0
    days = rows.groupBy(*keys, "at", "types").agg(
        F.sum(F.when(own, F.col("sales"))).alias("units"), F.sum(F.when(~own, F.col("sales"))).alias("around"),
        F.count_distinct(F.when(~own, F.col("shift"))).alias("weeks")).where("units is not null and weeks > 0")
    found = days.select("cat_id", "at", "units", (F.col("around") / F.col("weeks")).alias("expected"), F.explode("types").alias("event_type"))
    return found.groupBy("event_type", "cat_id").agg(
        F.count_distinct("at").alias("event_days"), F.sum("units").alias("units"), F.sum("expected").alias("expected_units")).withColumn(
        "uplift", _change("units", "expected_units"))


def like_for_like_growth(daily: DataFrame, dates: DataFrame, cfg: RetailConfig = DEFAULT_CONFIG) -> DataFrame:
    """Units per store and fiscal year against the same days a year earlier, in total and for products sold in both."""
    lag = cfg.last_year_lag
    rows = _compared_with(daily, ["item_id", "store_id"], (lag,)).where(F.col("at").between(lag + 1, cfg.last_day))
    days = rows.groupBy("item_id", "store_id", "at").agg(
        F.sum(F.when(F.col("shift") == 0, F.col("sales"))).alias("now"), F.sum(F.when(F.col("shift") != 0, F.col("sales"))).alias("then"))
    both = F.col("now").isNotNull() & F.col("then").isNotNull()
    sums = {"units": F.col("now"), "units_ly": F.col("then"), "comparable_units": F.when(both, F.col("now")), "comparable_units_ly": F.when(both, F.col("then"))}
    years = dates.select(F.col("d_num").alias("at"), "wm_fiscal_year")
    found = days.join(years, "at").groupBy("store_id", "wm_fiscal_year").agg(
        *(F.coalesce(F.sum(value), F.lit(0)).cast("long").alias(name) for name, value in sums.items()))
    return found.select("store_id", "wm_fiscal_year", "units", "units_ly", _change("units", "units_ly").alias("growth"), "comparable_units",
                        "comparable_units_ly", _change("comparable_units", "comparable_units_ly").alias("comparable_growth"))
