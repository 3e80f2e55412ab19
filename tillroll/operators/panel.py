"""The daily sales panel: long sales enriched with calendar, price, SNAP and flags.

Rows are marked, never deleted: the panel has exactly one row per long sales row
whose day exists in the calendar.

Plan: the calendar (fixed size) and the closure list (a curated handful of rows) are
broadcast.  Delivered lines, each with its days in an array, are hash-partitioned by
series; prices and the median of selling days are folded into one row per series and joined
to the lines by hashing.  Only then a line becomes one row per day, so days are never moved,
sorted or stored: whoever reads the panel computes the columns it needs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.config import DEFAULT_CONFIG, RetailConfig
from tillroll.operators.prices import weekly_price
from tillroll.session import deal_by, materialize_by

PANEL_COLUMNS = ("item_id", "dept_id", "cat_id", "store_id", "state_id", "d", "d_num", "date", "wm_yr_wk",
                 "sales", "sell_price", "revenue", "is_snap", "is_event_day", "event_name_1", "event_type_1",
                 "is_pre_launch", "is_christmas_closed", "is_store_closed", "is_sales_spike", "week_idx")

LINE_COLUMNS = ("item_id", "dept_id", "cat_id", "store_id", "state_id", "week_idx", "_loaded_at")


def unpivot_cells(raw: DataFrame, cfg: RetailConfig = DEFAULT_CONFIG) -> DataFrame:
    """Wide raw deliveries to long sales: one row per non-NULL cell; zeros and negatives kept."""
    keep = [*cfg.id_columns, "week_idx", "feed", "_source_file", "_batch_id", "_loaded_at"]
    long = raw.select(*keep, F.explode("cells").alias("d", "sales")).where(F.col("sales").isNotNull())
    return long.select(*cfg.id_columns, F.lower("d").alias("d"), F.col("sales").cast("long").alias("sales"),
                       "week_idx", "feed", "_source_file", "_batch_id", "_loaded_at")


def pick_by_state(state: str, flags: dict[str, str]):
    """The flag column of the row's state; NULL for an unknown state."""
    expr = None
    for s, col in flags.items():
        expr = F.when(F.col(state) == s, F.col(col)) if expr is None else expr.when(F.col(state) == s, F.col(col))
    return expr


def revenue(units, price):
    """Units x price as DECIMAL(28,2); NULL when there is no price, even for 0 units."""
    return (units.cast("decimal(18,0)") * price).cast("decimal(28,2)")


def lines_of_raw(raw: DataFrame) -> DataFrame:
    """Raw rows with their day -> units map as an array of days and sales, without empty cells."""
    cells = F.transform(F.map_entries("cells"), lambda c: F.struct(F.lower(c.key).alias("d"), c.value.cast("long").alias("sales")))
    return raw.withColumn("cells", F.filter(cells, lambda c: c.sales.isNotNull()))


def daily_panel(lines: DataFrame, stg_cal: DataFrame, prices: DataFrame, closures: DataFrame,
                cfg: RetailConfig = DEFAULT_CONFIG) -> DataFrame:
    """Daily panel with date, price, revenue, SNAP, events and quality flags.

    ``lines`` have an array ``cells`` of days and their sales; ``prices`` is the raw or staged
    price table.  Lines and the facts of their series are written by series, days are made
    when the panel is read.
    """
    k = cfg.series_keys
    lines = materialize_by(series_lines(lines, cfg), "series_lines", *k)
    facts = materialize_by(series_facts(lines, stg_cal, prices, cfg), "series_facts", *k)
    return panel_days(lines, facts, stg_cal, closures, cfg)


def series_lines(lines: DataFrame, cfg: RetailConfig = DEFAULT_CONFIG) -> DataFrame:
    """What the panel needs of delivered lines, those of a series in one partition and in order.

    Later sorts by series and day find their rows in order, which takes them one pass.
    """
    k = cfg.series_keys
    # The lines of a file share their days; as an array apart from the sales these compress far better.
    apart = lines.select(*LINE_COLUMNS, F.col("cells.d").alias("d"), F.col("cells.sales").alias("sales"))
    dealt = deal_by(apart, *k).sortWithinPartitions(*k, "week_idx")
    return dealt.select(*LINE_COLUMNS, F.arrays_zip("d", "sales").alias("cells"))


def series_facts(lines: DataFrame, stg_cal: DataFrame, prices: DataFrame, cfg: RetailConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per series of ``series_lines``: median of selling days, week -> price map and launch week."""
    k = list(cfg.series_keys)
    # The map is bounded by the calendar's weeks.
    weekly = weekly_price(deal_by(prices.select("item_id", "store_id", "wm_yr_wk", "sell_price"), *k))
    priced = weekly.groupBy(*k).agg(
        F.map_from_entries(F.collect_list(F.struct("wm_yr_wk", "sell_price"))).alias("_prices"),
        F.min("wm_yr_wk").alias("launch_wm_yr_wk"))
    # Few distinct counts stand for all selling days of a series.
    selling = lines.select(*k, F.inline("cells")).where(F.col("sales") > 0) \
        .join(F.broadcast(stg_cal.select("d")), "d").groupBy(*k, "sales").agg(F.count(F.lit(1)).alias("n"))
    medians = selling.groupBy(*k).agg(F.percentile("sales", 0.5, F.col("n")).alias("_median"))
    return lines.select(*k).distinct().join(medians, k, "left").join(priced, k, "left")


def panel_days(lines: DataFrame, facts: DataFrame, stg_cal: DataFrame, closures: DataFrame,
               cfg: RetailConfig = DEFAULT_CONFIG) -> DataFrame:
    """The panel's rows from ``series_lines`` and their ``series_facts``; keeps the layout by series."""
    k = list(cfg.series_keys)
    closed = closures.coalesce(1).groupBy("date").agg(F.collect_set("store_id").alias("_closed_stores"))
    cal = F.broadcast(stg_cal.join(F.broadcast(closed), "date", "left").select(
        "d", "d_num", "date", "wm_yr_wk", "event_name_1", "event_type_1", "is_event_day",
        *[f"is_snap_{s.lower()}" for s in cfg.states], "is_christmas_closed", "_closed_stores"))
    daily = (lines.join(facts.hint("shuffle_hash"), k, "left")
             .select(*LINE_COLUMNS, "_median", "_prices", "launch_wm_yr_wk", F.inline("cells"))
             .join(cal, "d")
             .withColumn("sell_price", F.try_element_at(F.col("_prices"), F.col("wm_yr_wk"))))

    snap = pick_by_state("state_id", {s: f"is_snap_{s.lower()}" for s in cfg.states})
    spike = ((F.col("sales") > F.col("_median") * cfg.spike_factor) & (F.col("sales") >= cfg.spike_min_units))
    return (daily
            .select(
                "item_id", "dept_id", "cat_id", "store_id", "state_id", "d", "d_num", "date", "wm_yr_wk",
                F.col("sales").cast("long").alias("sales"),
                F.col("sell_price").cast("decimal(10,2)").alias("sell_price"),
                revenue(F.col("sales"), F.col("sell_price")).alias("revenue"),
                snap.alias("is_snap"),
                "is_event_day", "event_name_1", "event_type_1",
                F.coalesce(F.col("wm_yr_wk") < F.col("launch_wm_yr_wk"), F.lit(True)).alias("is_pre_launch"),
                "is_christmas_closed",
                F.coalesce(F.array_contains("_closed_stores", F.col("store_id")), F.lit(False)).alias("is_store_closed"),
                F.coalesce(spike, F.lit(False)).alias("is_sales_spike"),
                "week_idx", "_loaded_at",
            ))


def is_usable() -> Column:
    return ~F.col("is_pre_launch") & ~F.col("is_christmas_closed") & ~F.col("is_store_closed")


def usable(daily: DataFrame) -> DataFrame:
    """Trading days: not pre-launch, not Christmas, not a store closure (spikes are kept)."""
    return daily.where(is_usable())
