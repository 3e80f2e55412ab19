"""The data contracts of the built tables.

Row rules are SQL conditions that every row must meet (NULL passes); those of one table are
counted in one scan.  Keys and references need a shuffle each.  ``default_suite`` returns
(table_name, check_name, failures, passed); the weekly refresh publishes the wide table only
when every check passes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.config import DEFAULT_CONFIG, RetailConfig
from tillroll.operators import contracts as c
from tillroll.operators.common import union_all

#: Columns without NULLs.
REQUIRED = {
    "sales_raw": "item_id store_id week_idx",
    "stg_calendar": "d d_num date wm_yr_wk wday is_event_day is_snap_ca is_snap_tx is_snap_wi is_christmas_closed is_forecast_horizon",
    "stg_sales": "item_id store_id d sales week_idx",
    "stg_sell_prices": "store_id item_id wm_yr_wk sell_price launch_wm_yr_wk",
    "int_sales_daily": "date wm_yr_wk sales is_snap is_pre_launch is_christmas_closed is_store_closed is_sales_spike",
    "int_stockout_flags": "item_id store_id date is_suspected_stockout_conservative is_suspected_stockout_nb local_rate",
    "dim_date": "date_key date d wm_yr_wk week_seq is_christmas_closed is_forecast_horizon",
    "dim_date_state": "date_key state_id is_snap",
    "dim_item": "item_id dept_id cat_id",
    "dim_store": "store_id state_id",
    "fact_sales": "date_key item_id store_id state_id units is_pre_launch is_store_closed is_sales_spike "
                  "is_suspected_stockout_conservative is_suspected_stockout_nb",
    "obt_sales": "date d_num dept_id cat_id wm_yr_wk week_seq weekday year is_snap",
}

#: Columns that tell the rows of a table apart.
KEYS = {
    "sales_raw": ["item_id store_id week_idx"],
    "stg_calendar": ["d", "d_num", "date"],
    "stg_sales": ["item_id store_id d"],
    "stg_sell_prices": ["store_id item_id wm_yr_wk"],
    "int_sales_daily": ["item_id store_id d"],
    "int_stockout_flags": ["item_id store_id date"],
    "dim_date": ["date_key", "date", "d"],
    "dim_date_state": ["date_key state_id"],
    "dim_item": ["item_id"],
    "dim_store": ["store_id"],
    "fact_sales": ["date_key item_id store_id"],
    "obt_sales": ["date_key item_id store_id"],
}

#: Table, column, and the table and column where every value must be found.
REFERENCES = [
    ("stg_sales", "d", "stg_calendar", "d"),
    ("stg_sell_prices", "wm_yr_wk", "stg_calendar", "wm_yr_wk"),
    ("dim_date", "date_key_ly_364", "dim_date", "date_key"),
    ("dim_date_state", "date_key", "dim_date", "date_key"),
    ("fact_sales", "date_key", "dim_date", "date_key"),
    ("fact_sales", "item_id", "dim_item", "item_id"),
    ("fact_sales", "store_id", "dim_store", "store_id"),
]

SAME_ROWS = [("int_sales_daily", "stg_sales"), ("fact_sales", "int_sales_daily"), ("obt_sales", "fact_sales")]


def row_rules(cfg: RetailConfig = DEFAULT_CONFIG) -> dict[str, dict[str, str]]:
    """Condition by name for every table, without those of ``REQUIRED``."""
    def one_of(column: str, values) -> str:
        return f"{column} IN ({', '.join(repr(v) for v in values)})"

    states = {"known_state": one_of("state_id", cfg.states)}
    return {
        "stg_calendar": {
            "wday_in_week": "wday BETWEEN 1 AND 7",
            "day_in_calendar": f"d_num BETWEEN 1 AND {cfg.last_day + cfg.horizon}",
            "date_from_day_number": f"date = date_add(DATE'{cfg.origin.isoformat()}', d_num - 1)",
            "known_event_type_1": one_of("event_type_1", cfg.event_types),
            "known_event_type_2": one_of("event_type_2", cfg.event_types)},
        "stg_sales": {"no_negative_sales": "sales >= 0", **states},
        "stg_sell_prices": {"price_above_zero": "sell_price > 0", "launch_not_after_week": "launch_wm_yr_wk <= wm_yr_wk"},
        "int_sales_daily": {
            "no_negative_sales": "sales >= 0",
            "no_sales_before_launch": "NOT is_pre_launch OR sales = 0",
            "priced_from_launch": "is_pre_launch OR sell_price IS NOT NULL"},
        "int_stockout_flags": {
            "some_flag": "is_suspected_stockout_conservative OR is_suspected_stockout_nb",
            "conservative_limits": "NOT is_suspected_stockout_conservative OR "
                                   f"(run_length >= {cfg.conservative_min_run} AND local_rate >= {cfg.conservative_min_rate})",
            "shortest_run": f"NOT is_suspected_stockout_nb OR run_length >= {cfg.nb_min_run}",
            "sold_before": "local_rate > 0",
            "day_inside_run": "date BETWEEN run_start_date AND run_end_date",
            "run_fits_its_dates": "run_length <= datediff(run_end_date, run_start_date) + 1"},
        "dim_date": {"week_in_year": "wm_week_of_year BETWEEN 1 AND 53", "wday_in_week": "wday BETWEEN 1 AND 7",
                     "two_events_at_most": "n_events BETWEEN 0 AND 2"},
        "dim_date_state": states,
        "dim_item": {"dept_starts_with_cat": "startswith(dept_id, cat_id)", "known_category": one_of("cat_id", cfg.categories)},
        "dim_store": {"store_starts_with_state": "startswith(store_id, state_id)", **states},
        "fact_sales": {"no_negative_units": "units >= 0", "price_above_zero": "sell_price > 0", **c.FACT_RULES},
    }


def _named(failures: DataFrame, table: str, check: str) -> DataFrame:
    return failures.agg(F.count("*").alias("failures")).select(F.lit(table).alias("table_name"), F.lit(check).alias("check_name"), "failures")


def default_suite(tables: dict[str, DataFrame], cfg: RetailConfig = DEFAULT_CONFIG) -> DataFrame:
    """Evaluate all contracts; ``tables`` holds every table that ``REQUIRED`` names."""
    more = row_rules(cfg)
    parts = []
    for name, columns in REQUIRED.items():
        rules = {f"{column}_not_null": f"{column} IS NOT NULL" for column in columns.split()} | more.get(name, {})
        parts.append(c.count_violations(tables[name], rules).select(
            F.lit(name).alias("table_name"), F.col("rule").alias("check_name"), F.col("violations").alias("failures")))
    for name, keys in KEYS.items():
        for key in map(str.split, keys):
            check, rows = f"{'_'.join(key)}_unique", tables[name].dropna(subset=key)
            if key[0] == "date_key":
                parts.append(c.count_repeated(rows, *key).select(F.lit(name).alias("table_name"), F.lit(check).alias("check_name"), F.col("n").alias("failures")))
            else:
                parts.append(_named(c.duplicate_keys(rows, key), name, check))
    for name, column, parent, field in REFERENCES:
        parts.append(_named(c.relationships(tables[name], column, tables[parent], field), name, f"{column}_in_{parent}"))
    for name, other in SAME_ROWS:
        parts.append(_named(c.equal_rowcount(tables[name], tables[other]), name, f"as_many_rows_as_{other}"))
    fact, dates, states, stores = (tables[t] for t in ("fact_sales", "dim_date", "dim_date_state", "dim_store"))
    parts += [
        _named(c.assert_weeks_complete(tables["sales_raw"], tables["stg_sales"], cfg), "stg_sales", "weeks_complete"),
        _named(c.assert_no_date_gaps(dates), "dim_date", "no_date_gaps"),
        _named(c.assert_date_state_complete(dates, stores, states), "dim_date_state", "every_date_and_state"),
        _named(c.assert_no_horizon_sales(fact, dates), "fact_sales", "no_sales_in_horizon"),
        _named(c.assert_composite_fk(fact, states), "fact_sales", "date_and_state_in_dim_date_state"),
        _named(c.assert_store_state(fact, stores), "fact_sales", "state_of_its_store"),
    ]
    return union_all(parts).withColumn("passed", F.col("failures") == 0)
