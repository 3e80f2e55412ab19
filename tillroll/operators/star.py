"""Star schema and the wide table.

The fact keeps the panel's grain (series x day); dimensions are distinct tuples.
Calendar-sized dimensions are broadcast by hint; item and store dimensions are left
to Catalyst and adaptive execution, which broadcast them only once their real size
is known to be under the broadcast threshold (a materialized dimension is sized from
its files at planning time), and otherwise fall back to a shuffle join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.config import DEFAULT_CONFIG, RetailConfig
from tillroll.functions.columns import date_key

FACT_COLUMNS = ("date_key", "item_id", "store_id", "state_id", "units", "sell_price", "revenue", "is_pre_launch",
                "is_store_closed", "is_sales_spike", "is_suspected_stockout_conservative",
                "is_suspected_stockout_nb", "week_idx", "_loaded_at")

OBT_COLUMNS = ("date_key", "date", "d", "d_num", "item_id", "dept_id", "cat_id", "store_id", "state_id", "units",
               "sell_price", "revenue", "wm_yr_wk", "wm_fiscal_year", "wm_week_of_year", "week_seq", "weekday",
               "wday", "is_weekend", "day_of_month", "month", "quarter", "year", "event_name_1", "event_type_1",
               "event_name_2", "event_type_2", "is_event_day", "n_events", "is_christmas_closed", "date_ly_364",
               "date_key_ly_364", "is_snap", "is_pre_launch", "is_store_closed", "is_sales_spike",
               "is_suspected_stockout_conservative", "is_suspected_stockout_nb", "week_idx", "_loaded_at")


def dim_item(stg_sales: DataFrame) -> DataFrame:
    """Distinct (item, dept, cat) tuples; conflicting parents are kept for the contracts to report."""
    return stg_sales.select("item_id", "dept_id", "cat_id").distinct()


def dim_store(stg_sales: DataFrame) -> DataFrame:
    """Distinct (store, state) pairs."""
    return stg_sales.select("store_id", "state_id").distinct()


def fact_sales(daily: DataFrame, flags: DataFrame, cfg: RetailConfig = DEFAULT_CONFIG) -> DataFrame:
    """Keys, measures and the five quality flags per series and day (Christmas flag not carried)."""
    k = list(cfg.series_keys)
    # One row per series with its flagged days, so the panel keeps its layout by series.
    names = ["is_suspected_stockout_conservative", "is_suspected_stockout_nb"]
    flagged = flags.where(F.col("date").isNotNull()).groupBy(*k).agg(
        F.map_from_entries(F.collect_list(F.struct("date", F.struct(*names)))).alias("_flagged"))
    joined = daily.join(flagged.hint("shuffle_hash"), k, "left").withColumn("_flags", F.when(F.col("sales") == 0, F.try_element_at("_flagged", "date")))
    return joined.select(
        date_key("date").alias("date_key"), "item_id", "store_id", "state_id",
        F.col("sales").alias("units"), "sell_price", "revenue", "is_pre_launch", "is_store_closed",
        "is_sales_spike",
        F.coalesce("_flags.is_suspected_stockout_conservative", F.lit(False)).alias("is_suspected_stockout_conservative"),
        F.coalesce("_flags.is_suspected_stockout_nb", F.lit(False)).alias("is_suspected_stockout_nb"),
        "week_idx", F.col("_loaded_at").cast("timestamp_ntz").alias("_loaded_at"),
    )


def obt_joined(fact: DataFrame, ddate: DataFrame, ditem: DataFrame, dstore: DataFrame,
               ddate_state: DataFrame) -> DataFrame:
    """The fact left-joined to its four dimensions; a duplicated dimension key multiplies rows.

    Keeps the store dimension's state as ``_store_state`` for validation.
    """
    date_cols = [c for c in ddate.columns if c != "is_forecast_horizon"]
    return (fact
            .join(F.broadcast(ddate.select(*date_cols)), "date_key", "left")
            .join(ditem.select("item_id", "dept_id", "cat_id"), "item_id", "left")
            .join(dstore.select("store_id", F.col("state_id").alias("_store_state")), "store_id", "left")
            .join(F.broadcast(ddate_state.select("date_key", "state_id", "is_snap")),
                  ["date_key", "state_id"], "left"))


def obt_sales(joined: DataFrame) -> DataFrame:
    """The published wide table: fact columns and dimension attributes, horizon flag omitted."""
    return joined.select(*OBT_COLUMNS)
