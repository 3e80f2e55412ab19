"""Calendar models: the typed calendar, the date dimension and SNAP by date and state.

The calendar has one row per day (a fixed ~2,000 rows), so it is the one table that
is broadcast unconditionally and whose single-partition windows are harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.config import DEFAULT_CONFIG, RetailConfig
from tillroll.functions.columns import date_key, day_number, fiscal_week_parts, is_month_day

LINEAGE = ("_source_file", "_batch_id", "_loaded_at")


def stg_calendar(calendar: DataFrame, cfg: RetailConfig = DEFAULT_CONFIG) -> DataFrame:
    """Typed calendar with the day number and date-only flags."""
    d_num = day_number("d")
    return calendar.select(
        "d",
        d_num.alias("d_num"),
        "date", "wm_yr_wk", "weekday", "wday", "month", "year",
        "event_name_1", "event_type_1", "event_name_2", "event_type_2",
        F.col("event_name_1").isNotNull().alias("is_event_day"),
        *[(F.col(f"snap_{s.lower()}") == 1).alias(f"is_snap_{s.lower()}") for s in cfg.states],
        is_month_day("date", cfg.closed_days).alias("is_christmas_closed"),
        (d_num > cfg.last_day).alias("is_forecast_horizon"),
        *[F.col(c) for c in LINEAGE],
    )


def week_sequence(calendar: DataFrame) -> DataFrame:
    """Consecutive 1-based ordinal of each retail week code (codes are compared, never subtracted)."""
    codes = calendar.select("wm_yr_wk").where(F.col("wm_yr_wk").isNotNull()).distinct()
    return codes.withColumn("week_seq", F.dense_rank().over(Window.orderBy("wm_yr_wk")).cast("int"))


def dim_date(stg_cal: DataFrame, cfg: RetailConfig = DEFAULT_CONFIG) -> DataFrame:
    """Date dimension for every calendar day including the forecast horizon, without SNAP."""
    fy, wk = fiscal_week_parts("wm_yr_wk")
    ly = F.date_sub("date", cfg.last_year_lag)
    weeks = F.broadcast(week_sequence(stg_cal))
    return stg_cal.join(weeks, "wm_yr_wk", "left").select(
        date_key("date").alias("date_key"),
        "date", "d", "d_num", "wm_yr_wk",
        fy.alias("wm_fiscal_year"), wk.alias("wm_week_of_year"),
        "week_seq", "weekday", "wday",
        F.col("wday").isin(1, 2).alias("is_weekend"),
        F.dayofmonth("date").alias("day_of_month"),
        "month",
        F.quarter("date").alias("quarter"),
        "year", "event_name_1", "event_type_1", "event_name_2", "event_type_2", "is_event_day",
        (F.col("event_name_1").isNotNull().cast("int") + F.col("event_name_2").isNotNull().cast("int"))
        .alias("n_events"),
        "is_christmas_closed", "is_forecast_horizon",
        ly.alias("date_ly_364"),
        F.when(F.col("d_num") > cfg.last_year_lag, date_key(ly)).alias("date_key_ly_364"),
    )


def dim_date_state(stg_cal: DataFrame, cfg: RetailConfig = DEFAULT_CONFIG) -> DataFrame:
    """SNAP flag per date and state; a NULL SNAP value keeps its row with a NULL flag."""
    pairs = F.array(*[F.struct(F.lit(s).alias("state_id"), F.col(f"is_snap_{s.lower()}").alias("is_snap"))
                      for s in cfg.states])
    return stg_cal.select(date_key("date").alias("date_key"), F.inline(pairs))
