"""Volume, series and catalog diagnostics on the panel and the staged tables.

Evidence for every quality check: daily totals, centred rolling medians, per-series
statistics, hierarchy conflicts, orphans and duplicate keys.  Everything aggregates
first (partial aggregation before any shuffle) and only then windows or joins the
small aggregated result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.config import DEFAULT_CONFIG, RetailConfig
from tillroll.functions.columns import is_month_day


def store_day_totals(daily: DataFrame) -> DataFrame:
    """Units per (store, date) and, with a NULL store, per chain date."""
    per_store = daily.groupBy("store_id", "date").agg(F.sum("sales").cast("long").alias("units"))
    per_chain = per_store.groupBy("date").agg(F.sum("units").cast("long").alias("units")) \
        .select(F.lit(None).cast("string").alias("store_id"), "date", "units")
    return per_store.unionByName(per_chain)


def rolling_median(df: DataFrame, partition: list[str], radius: int) -> DataFrame:
    """Median of ``units`` over dates within +/- radius calendar days (missing dates absent)."""
    w = Window.partitionBy(*partition).orderBy(F.unix_date("date")).rangeBetween(-radius, radius)
    return df.withColumn("rolling_median", F.percentile("units", 0.5).over(w).cast("double"))


def store_day_rolling_median(daily: DataFrame, cfg: RetailConfig = DEFAULT_CONFIG) -> DataFrame:
    """Units per store and day with the centred rolling median of that store's daily totals."""
    per_store = daily.groupBy("store_id", "date").agg(F.sum("sales").cast("long").alias("units"))
    med = rolling_median(per_store, ["store_id"], cfg.rolling_radius)
    return med.withColumn("ratio", F.when(F.col("rolling_median") != 0,
                                          F.col("units") / F.col("rolling_median")).cast("double"))


def chain_day_rolling_median(daily: DataFrame, cfg: RetailConfig = DEFAULT_CONFIG) -> DataFrame:
    """Chain units per date with their centred rolling median (one row per date: calendar-sized)."""
    per_day = daily.groupBy("date").agg(F.sum("sales").cast("long").alias("units"))
    return rolling_median(per_day, [], cfg.rolling_radius)


def chain_low_days(daily: DataFrame, cfg: RetailConfig = DEFAULT_CONFIG) -> DataFrame:
    """Chain days under ``low_day_ratio`` of their rolling median."""
    med = chain_day_rolling_median(daily, cfg)
    return med.where(F.col("units") < F.col("rolling_median") * cfg.low_day_ratio).select(
        "date", "units", "rolling_median", is_month_day("date", cfg.closed_days).alias("is_christmas"))


def store_closure_candidates(daily: DataFrame, closures: DataFrame,
                             cfg: RetailConfig = DEFAULT_CONFIG) -> DataFrame:
    """Store-days far below the store's rolling median, not on a closed holiday."""
    med = store_day_rolling_median(daily, cfg)
    seeded = F.broadcast(closures.select("store_id", "date").distinct().withColumn("is_seeded", F.lit(True)))
    low = med.where((F.col("units") < F.col("rolling_median") * cfg.low_day_ratio)
                    & ~is_month_day("date", cfg.closed_days))
    return low.join(seeded, ["store_id", "date"], "left").select(
        "store_id", "date", "units", "rolling_median",
        F.coalesce("is_seeded", F.lit(False)).alias("is_seeded")).orderBy("date", "store_id")


def series_stats(daily: DataFrame, cfg: RetailConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per series: rows, units, maximum, exact median of selling days, spike days, spike flag."""
    k = list(cfg.series_keys)
    agg = daily.groupBy(*k).agg(
        F.count(F.lit(1)).cast("long").alias("n_rows"),
        F.sum("sales").cast("long").alias("units"),
        F.max("sales").cast("long").alias("max_sales"),
        F.median(F.when(F.col("sales") > 0, F.col("sales"))).cast("double").alias("median_selling"),
        F.count_if("is_sales_spike").cast("long").alias("spike_days"),
    )
    spike = ((F.col("max_sales") > F.col("median_selling") * cfg.spike_factor)
             & (F.col("max_sales") >= cfg.spike_min_units))
    return agg.withColumn("has_spike", F.coalesce(spike, F.lit(False)))


def id_tuples(stg_sales: DataFrame, cfg: RetailConfig = DEFAULT_CONFIG) -> DataFrame:
    """Distinct id tuples of the long sales (the rows consistency checks evaluate)."""
    return stg_sales.select(*cfg.id_columns).distinct()


def hierarchy_conflicts(stg_sales: DataFrame, cfg: RetailConfig = DEFAULT_CONFIG) -> DataFrame:
    """Children reported under more than one parent, with the sorted parent list."""
    tuples = id_tuples(stg_sales, cfg)
    levels = [("item", "item_id", "dept_id"), ("dept", "dept_id", "cat_id"), ("store", "store_id", "state_id")]
    parts = []
    for level, child, parent in levels:
        pairs = tuples.select(F.col(child).alias("child"), F.col(parent).alias("parent")) \
            .where(F.col("child").isNotNull() & F.col("parent").isNotNull()).distinct()
        agg = pairs.groupBy("child").agg(F.count(F.lit(1)).cast("long").alias("n_parents"),
                                         F.array_join(F.array_sort(F.collect_list("parent")), ", ").alias("parents"))
        parts.append(agg.where(F.col("n_parents") > 1).select(F.lit(level).alias("level"), "child", "n_parents",
                                                               "parents"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def orphan_series(stg_sales: DataFrame, prices: DataFrame, cfg: RetailConfig = DEFAULT_CONFIG) -> DataFrame:
    """Series with sales but no prices, and price pairs with no sales (exact matching)."""
    k = list(cfg.series_keys)
    s = stg_sales.select(*k).distinct()
    p = prices.select(*k).distinct()
    return (s.join(p, k, "left_anti").select(F.lit("no_prices").alias("side"), *k)
            .unionByName(p.join(s, k, "left_anti").select(F.lit("no_sales").alias("side"), *k)))


def duplicate_grain(stg_sales: DataFrame, prices: DataFrame) -> DataFrame:
    """Price keys and daily series keys that occur more than once, as 'a|b|c' texts."""
    def dups(df: DataFrame, name: str, keys: list[str]) -> DataFrame:
        agg = df.groupBy(*keys).agg(F.count(F.lit(1)).cast("long").alias("n")).where(F.col("n") > 1)
        return agg.select(F.lit(name).alias("table_name"),
                          F.concat_ws("|", *[F.col(c).cast("string") for c in keys]).alias("key_text"), "n")
    return dups(prices, "sell_prices", ["store_id", "item_id", "wm_yr_wk"]).unionByName(
        dups(stg_sales, "stg_sales", ["item_id", "store_id", "d"]))


def delivery_profile(raw: DataFrame, stg_sales: DataFrame, cfg: RetailConfig = DEFAULT_CONFIG) -> DataFrame:
    """Rows and distinct days per feed and delivery week of the current raw sales."""
    raw_agg = raw.groupBy("feed", "week_idx").agg(
        F.max("_source_file").alias("source_file"),
        F.count(F.lit(1)).cast("long").alias("raw_rows"),
        F.count_distinct("item_id", "store_id").cast("long").alias("series"),
    )
    long_agg = stg_sales.groupBy("feed", "week_idx").agg(
        F.count(F.lit(1)).cast("long").alias("long_rows"),
        F.count_distinct("d").cast("long").alias("distinct_days"),
    )
    expected = F.least(F.lit(cfg.days_per_week), F.lit(cfg.last_day) - F.col("week_idx") * cfg.days_per_week)
    return raw_agg.join(long_agg, ["feed", "week_idx"], "left").select(
        "feed", F.col("week_idx").cast("int"), "source_file", "raw_rows",
        F.coalesce("long_rows", F.lit(0)).cast("long").alias("long_rows"),
        F.coalesce("distinct_days", F.lit(0)).cast("long").alias("distinct_days"),
        expected.cast("int").alias("expected_days"), "series")


def latest_successful_load(log: DataFrame, table_name: str = "SALES_RAW") -> DataFrame:
    """For each loaded file, its last successful log row (ties: greater batch id)."""
    ok = log.where((F.col("table_name") == table_name) & (F.col("status") == "SUCCESS"))
    w = Window.partitionBy("source_file").orderBy(F.col("loaded_at").desc(), F.col("batch_id").desc())
    return ok.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).select(
        "source_file", F.col("week_idx").cast("int"), "batch_id", F.col("rows_loaded").cast("long"),
        F.col("loaded_at").cast("timestamp_ntz"))
