"""Price models and diagnostics.

Prices are keyed by series and retail week; they grow with the number of series,
so they are never broadcast.  Launch week and per-series medians are computed on a
layout hash-partitioned by series, which later joins and windows reuse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.config import DEFAULT_CONFIG, RetailConfig
from tillroll.operators.calendar import week_sequence


def stg_sell_prices(prices: DataFrame, cfg: RetailConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every price row, repeats and outliers kept, with the series' launch week on each row.

    The launch week is the smallest week among all the series' price rows, NULL
    prices included.
    """
    k = list(cfg.series_keys)
    launch = F.min("wm_yr_wk").over(Window.partitionBy(*k))
    return prices.select("store_id", "item_id", "wm_yr_wk", "sell_price",
                         launch.alias("launch_wm_yr_wk"), "_source_file")


def weekly_price(prices: DataFrame) -> DataFrame:
    """One price per series and week: exact repeats count once, the greatest distinct price wins."""
    return prices.groupBy("item_id", "store_id", "wm_yr_wk").agg(F.max("sell_price").alias("sell_price"))


def launch_weeks(prices: DataFrame) -> DataFrame:
    """First priced week per series (from all price rows)."""
    return prices.groupBy("item_id", "store_id").agg(F.min("wm_yr_wk").alias("launch_wm_yr_wk"))


def price_span(prices: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per priced series: launch date, first/last week ordinal, weeks priced and gaps.

    Week codes absent from the calendar are ignored.
    """
    weeks = week_sequence(calendar).join(
        calendar.groupBy("wm_yr_wk").agg(F.min("date").alias("week_start")), "wm_yr_wk")
    keyed = prices.select("store_id", "item_id", "wm_yr_wk").join(F.broadcast(weeks), "wm_yr_wk", "left")
    agg = keyed.groupBy("store_id", "item_id").agg(
        F.min_by("week_start", "week_seq").alias("launch_date"),
        F.min("week_seq").alias("first_seq"),
        F.max("week_seq").alias("last_seq"),
        F.count_distinct("week_seq").alias("n_weeks"),
    )
    return agg.select(
        "store_id", "item_id", "launch_date",
        F.col("first_seq").cast("int").alias("first_seq"), F.col("last_seq").cast("int").alias("last_seq"),
        F.col("n_weeks").cast("long").alias("n_weeks"),
        (F.col("last_seq") - F.col("first_seq") + 1 - F.col("n_weeks")).cast("long").alias("gap_weeks"),
    )


def price_outliers(prices: DataFrame, cfg: RetailConfig = DEFAULT_CONFIG) -> DataFrame:
    """Price rows far from their series median, one-cent prices and odd cent endings.

    Comparisons are exact: prices are compared in integer cents and the median of
    cents (a whole or half cent) is compared by multiplying, never dividing.
    """
    cents = (F.col("sell_price") * 100).cast("long")
    med_cents = F.median(cents).over(Window.partitionBy("store_id", "item_id"))
    f = cfg.price_outlier_factor
    flagged = prices.select("store_id", "item_id", "wm_yr_wk", "sell_price",
                            cents.alias("_cents"), med_cents.alias("_med_cents"))
    last_digit = F.col("_cents") % 10
    out = flagged.select(
        "store_id", "item_id", "wm_yr_wk", "sell_price",
        (F.col("_med_cents") / 100.0).alias("series_median"),
        ((F.col("_cents") * f < F.col("_med_cents")) | (F.col("_cents") > F.col("_med_cents") * f)).alias("is_outlier"),
        (F.col("_cents") == 1).alias("is_penny"),
        last_digit.isin(*cfg.odd_cent_digits).alias("is_odd_cent"),
    )
    return out.where(F.col("is_outlier") | F.col("is_penny") | F.col("is_odd_cent"))


def price_flags(prices: DataFrame, cfg: RetailConfig = DEFAULT_CONFIG) -> DataFrame:
    """All price rows with a non-NULL price and their outlier / penny / odd-cent flags."""
    cents = (F.col("sell_price") * 100).cast("long")
    med_cents = F.median(cents).over(Window.partitionBy("store_id", "item_id"))
    f = cfg.price_outlier_factor
    base = prices.where(F.col("sell_price").isNotNull()).select(cents.alias("_cents"), med_cents.alias("_med"))
    return base.select(
        ((F.col("_cents") * f < F.col("_med")) | (F.col("_cents") > F.col("_med") * f)).alias("is_outlier"),
        (F.col("_cents") == 1).alias("is_penny"),
        (F.col("_cents") % 10).isin(*cfg.odd_cent_digits).alias("is_odd_cent"),
    )
