"""Registered queries: each takes (spark, data_dir) and returns a DataFrame.

``data_dir`` holds the input tables as ``<name>.parquet``.  Queries build on the lazy
model graph of :mod:`tillroll.plans.models`, so each plans only what it needs.  Jobs
whose purpose is to write (loads, refreshes, exports, the weekly run) write below a
fresh folder in the session's checkpoint folder and return what they wrote.

Queries share the session's model graph for a data folder (``Models.shared``), so the
layers they materialize are built once per session and input version.

Parameters that a scheduler would pass (a week, a feed, an as-of time) default to
values read from the landing metadata, so every query runs over the given tables.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.config import DEFAULT_CONFIG
from tillroll.operators import contracts, deliveries, demand, diagnostics, forecast, inventory, prices, quality, restated, runs, star, uplift
from tillroll.plans import evolving, loads, publish
from tillroll.plans.models import Models, run_stamp
from tillroll.plans.refresh import weekly_refresh as _weekly_refresh
from tillroll.plans.suite import REQUIRED, default_suite
from tillroll.session import materialize, materialize_by, new_work_dir
from tillroll.sources import landing, writers
from tillroll.sources.tables import Sources, load_store_closures as _load_store_closures


def _workspace(spark: SparkSession, label: str) -> loads.Workspace:
    return loads.Workspace(new_work_dir(spark, label))


# ---- staging and models ---------------------------------------------------------------------

def stg_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long sales of the current deliveries: one row per series line and non-empty day cell."""
    return Models.shared(spark, data_dir).stg_sales.select(
        "id", "item_id", "dept_id", "cat_id", "store_id", "state_id", "d", "sales", "week_idx", "feed",
        "_source_file", "_batch_id", "_loaded_at")


def stg_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed calendar with day number and date-only flags."""
    return Models.shared(spark, data_dir).stg_calendar


def stg_sell_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every price row with its series' launch week."""
    return Models.shared(spark, data_dir).stg_sell_prices


def int_sales_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily panel with date, price, revenue, SNAP, events and quality flags."""
    return Models.shared(spark, data_dir).int_sales_daily


def stockout_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every zero-sale run of trading days per series with its history and both verdicts."""
    return Models.shared(spark, data_dir).stockout_runs


def int_stockout_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days inside runs flagged as suspected stock-outs by either rule."""
    return Models.shared(spark, data_dir).int_stockout_flags


def stockout_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days, runs and series flagged per rule with an upper bound on lost units."""
    return runs.stockout_impact(Models.shared(spark, data_dir).stockout_runs)


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return Models.shared(spark, data_dir).dim_date


def dim_date_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return Models.shared(spark, data_dir).dim_date_state


def dim_item(spark: SparkSession, data_dir: str) -> DataFrame:
    return Models.shared(spark, data_dir).dim_item


def dim_store(spark: SparkSession, data_dir: str) -> DataFrame:
    return Models.shared(spark, data_dir).dim_store


def fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sales fact, written clustered by date, store and item, read back."""
    m = Models.shared(spark, data_dir)
    path = os.path.join(new_work_dir(spark, "fact_sales"), "fact_sales")
    writers.write_clustered(m.fact_sales, path, ["date_key", "store_id", "item_id"])
    return spark.read.parquet(path)


def obt_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide table; published as a new table version only if every validation check passes.

    Returns the published rows, or, when validation fails, the rows that were withheld (so
    that the failure can be inspected).  The row count, read back from storage, goes to a
    report table beside the wide table.
    """
    m = Models.shared(spark, data_dir)
    root = new_work_dir(spark, "obt_sales")
    table = os.path.join(root, "obt_sales")
    staged = publish.stage_obt(spark, m.fact_sales, m.join_dimensions, table)
    passes = staged.passes()
    rows = publish.publish_staged(spark, staged, table) if passes else staged.rows
    writers.append(publish.report(spark, "obt_sales", rows, passes), os.path.join(root, "publish_report"))
    return rows


def validate_obt(spark: SparkSession, data_dir: str) -> DataFrame:
    m = Models.shared(spark, data_dir)
    return contracts.validate_obt(m.fact_on_read, m.join_dimensions(m.fact_on_read))


def dept_state_year_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units and revenue per department, state, fiscal year and SNAP flag, trading days only."""
    m = Models.shared(spark, data_dir)
    return inventory.dept_state_year_units(star.obt_sales(m.join_dimensions(m.fact_on_read)))


# ---- assertions ------------------------------------------------------------------------------

def assert_weeks_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    m = Models.shared(spark, data_dir)
    return contracts.assert_weeks_complete(m.raw_lines, m.stg_sales)


def assert_no_date_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return contracts.assert_no_date_gaps(Models.shared(spark, data_dir).dim_date)


def assert_date_state_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    m = Models.shared(spark, data_dir)
    return contracts.assert_date_state_complete(m.dim_date, m.dim_store, m.dim_date_state)


def assert_no_horizon_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    m = Models.shared(spark, data_dir)
    return contracts.assert_no_horizon_sales(m.fact_on_read, m.dim_date)


def assert_composite_fk(spark: SparkSession, data_dir: str) -> DataFrame:
    m = Models.shared(spark, data_dir)
    return contracts.assert_composite_fk(m.fact_on_read, m.dim_date_state)


def assert_store_state(spark: SparkSession, data_dir: str) -> DataFrame:
    m = Models.shared(spark, data_dir)
    return contracts.assert_store_state(m.fact_on_read, m.dim_store)


def assert_fact_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return contracts.assert_fact_rules(Models.shared(spark, data_dir).fact_sales)


def run_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full contract suite over the built tables as (table_name, check_name, failures, passed)."""
    m = Models.shared(spark, data_dir)
    tables = {name: getattr(m, name) for name in REQUIRED if name != "sales_raw"}
    return default_suite(tables | {"sales_raw": m.raw_lines})


# ---- quality reports ---------------------------------------------------------------------------

def dq_completeness_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    m = Models.shared(spark, data_dir)
    return quality.dq_completeness_loads(m.raw_lines, m.stg_sales, m.src.load_log, m.src.calendar)


def dq_completeness_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    m = Models.shared(spark, data_dir)
    return quality.dq_completeness_prices(m.daily, prices.price_span(m.src.sell_prices, m.src.calendar),
                                          m.src.calendar)


def dq_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """All twelve completeness checks."""
    return dq_completeness_loads(spark, data_dir).unionByName(dq_completeness_prices(spark, data_dir))


def dq_accuracy_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    m = Models.shared(spark, data_dir)
    return quality.dq_accuracy_volume(m.daily, m.src.store_closures)


def dq_accuracy_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.dq_accuracy_prices(Sources(spark, data_dir).sell_prices)


def dq_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """All nine accuracy checks with evidence."""
    return dq_accuracy_volume(spark, data_dir).unionByName(dq_accuracy_prices(spark, data_dir))


def dq_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    m = Models.shared(spark, data_dir)
    return quality.dq_consistency(m.stg_sales, m.src.sell_prices)


def dq_validity_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    m = Models.shared(spark, data_dir)
    return quality.dq_validity_sales(m.stg_sales, m.src.sell_prices)


def dq_validity_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.dq_validity_calendar(Sources(spark, data_dir).calendar)


def dq_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    """All thirteen validity checks."""
    return dq_validity_sales(spark, data_dir).unionByName(dq_validity_calendar(spark, data_dir))


# ---- diagnostics --------------------------------------------------------------------------------

def store_day_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnostics.store_day_totals(Models.shared(spark, data_dir).daily)


def store_day_rolling_median(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnostics.store_day_rolling_median(Models.shared(spark, data_dir).daily)


def store_closure_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    m = Models.shared(spark, data_dir)
    return diagnostics.store_closure_candidates(m.daily, m.src.store_closures)


def chain_low_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnostics.chain_low_days(Models.shared(spark, data_dir).daily)


def series_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnostics.series_stats(Models.shared(spark, data_dir).daily)


def hierarchy_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnostics.hierarchy_conflicts(Models.shared(spark, data_dir).stg_sales)


def orphan_series(spark: SparkSession, data_dir: str) -> DataFrame:
    m = Models.shared(spark, data_dir)
    return diagnostics.orphan_series(m.stg_sales, m.src.sell_prices)


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    m = Models.shared(spark, data_dir)
    return diagnostics.duplicate_grain(m.stg_sales, m.src.sell_prices)


def delivery_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    m = Models.shared(spark, data_dir)
    return diagnostics.delivery_profile(m.raw_lines, m.stg_sales)


def latest_successful_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnostics.latest_successful_load(Sources(spark, data_dir).load_log)


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return prices.price_outliers(Sources(spark, data_dir).sell_prices)


def price_span(spark: SparkSession, data_dir: str) -> DataFrame:
    src = Sources(spark, data_dir)
    return prices.price_span(src.sell_prices, src.calendar)


def control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row control totals of the built panel."""
    m = Models.shared(spark, data_dir)
    k = list(DEFAULT_CONFIG.series_keys)
    fact = m.fact_sales.agg(F.count(F.lit(1)).alias("fact_rows"), F.sum("units").cast("long").alias("units"),
                            F.count_if("is_pre_launch").alias("pre_launch_rows"))
    d = m.daily
    first = F.min(F.when(F.col("sales") > 0, F.col("d_num"))).over(Window.partitionBy(*k))
    active = d.withColumn("_first", first).agg(
        F.count_if((F.col("d_num") >= F.col("_first")) & ~F.col("is_christmas_closed")
                   & ~F.col("is_store_closed")).alias("active_days"),
        F.count_distinct(F.when(F.col("is_christmas_closed"), F.col("date"))).alias("christmas_days"),
        F.count_if("is_sales_spike").alias("spike_days"),
        F.count_distinct(F.when(F.col("is_sales_spike"), F.struct(*k))).alias("spike_series"))
    closures = m.src.store_closures.agg(F.count(F.lit(1)).alias("closure_days"))
    impact = runs.stockout_impact(m.stockout_runs).groupBy().pivot("rule", ["conservative", "negative_binomial"]) \
        .agg(F.first(F.struct("days", "runs", "series")))
    imp = impact.select(F.col("conservative.days").alias("cons_days"), F.col("conservative.runs").alias("cons_runs"),
                        F.col("conservative.series").alias("cons_series"),
                        F.col("negative_binomial.days").alias("nb_days"),
                        F.col("negative_binomial.runs").alias("nb_runs"),
                        F.col("negative_binomial.series").alias("nb_series"))
    flags = prices.price_flags(m.src.sell_prices).agg(F.count_if("is_outlier").alias("outlier_prices"),
                                                      F.count_if("is_penny").alias("penny_prices"))
    cal = m.src.calendar.agg(F.count_if(F.col("event_name_1").isNull()).alias("days_without_event"))
    wide = fact.crossJoin(active).crossJoin(closures).crossJoin(imp).crossJoin(flags).crossJoin(cal)
    cols = ["fact_rows", "units", "pre_launch_rows", "christmas_days", "closure_days", "active_days", "cons_days",
            "cons_runs", "cons_series", "nb_days", "nb_runs", "nb_series", "spike_days", "spike_series",
            "outlier_prices", "penny_prices", "days_without_event"]
    return wide.select(*[F.col(c).cast("long").alias(c) for c in cols])


# ---- forecasts and backtests ---------------------------------------------------------------------

def _days_and_cuts(spark: SparkSession, data_dir: str):
    m = Models.shared(spark, data_dir)
    return m, m.series_days, forecast.cut_days(spark)


def rolling_origin_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.rolling_origin_cuts(Sources(spark, data_dir).calendar)


def forecast_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    _, days, cuts = _days_and_cuts(spark, data_dir)
    return forecast.forecast_mean(days, cuts).select(*forecast.SCORED_COLUMNS)


def forecast_seasonal_naive(spark: SparkSession, data_dir: str) -> DataFrame:
    _, days, cuts = _days_and_cuts(spark, data_dir)
    return forecast.forecast_seasonal_naive(days, cuts).select(*forecast.SCORED_COLUMNS)


def forecast_last_year(spark: SparkSession, data_dir: str) -> DataFrame:
    _, days, cuts = _days_and_cuts(spark, data_dir)
    return forecast.forecast_last_year(days, cuts).select(*forecast.SCORED_COLUMNS)


def forecast_croston_sba(spark: SparkSession, data_dir: str) -> DataFrame:
    _, days, cuts = _days_and_cuts(spark, data_dir)
    return forecast.forecast_croston_sba(days, cuts).select(*forecast.SCORED_COLUMNS)


def _scored(spark: SparkSession, data_dir: str):
    m, days, cuts = _days_and_cuts(spark, data_dir)
    return m, days, cuts, materialize_by(
        forecast.scored(forecast.all_forecasts(days, cuts), cuts), "scored", *DEFAULT_CONFIG.series_keys)


def backtest_wape(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.backtest_wape(_scored(spark, data_dir)[3])


def backtest_bias_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.backtest_bias_skill(_scored(spark, data_dir)[3])


def baseline_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.baseline_leaderboard(_scored(spark, data_dir)[3])


def backtest_wrmsse(spark: SparkSession, data_dir: str) -> DataFrame:
    _, days, _, rows = _scored(spark, data_dir)
    return forecast.backtest_wrmsse(rows, days)


def censoring_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    m, days, cuts = _days_and_cuts(spark, data_dir)
    forecasts = materialize(forecast.all_forecasts(days, cuts), "forecasts")
    return forecast.censoring_sensitivity(forecasts, cuts, m.int_stockout_flags, m.daily)


def _demand_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    m, days, _ = _days_and_cuts(spark, data_dir)
    return materialize(demand.demand_forecasts(days, demand.series_states(m.daily), m.stg_calendar, m.src.sell_prices), "demand_forecasts")


def demand_model_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecasts of one demand model, trained on all series, for every series and test day."""
    return _demand_forecasts(spark, data_dir).select(*forecast.SCORED_COLUMNS)


def _with_demand_model(spark: SparkSession, data_dir: str) -> DataFrame:
    # Both parts are written already; their union isn't written once more.
    model = forecast.scored(_demand_forecasts(spark, data_dir), forecast.cut_days(spark))
    return _scored(spark, data_dir)[3].unionByName(model)


def demand_model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """WAPE and bias of the demand model beside all baselines, ranked."""
    return forecast.baseline_leaderboard(_with_demand_model(spark, data_dir))


def demand_model_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Skill of the demand model and of every baseline against each other."""
    return forecast.backtest_bias_skill(_with_demand_model(spark, data_dir))


def abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    return inventory.abc_classes(Models.shared(spark, data_dir).daily)


def lead_time_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Safety stock and service level reached per method for several lead times."""
    m, days, _, rows = _scored(spark, data_dir)
    return inventory.lead_time_sensitivity(rows, days, m.daily)


def intermittency_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    return inventory.intermittency_classes(Models.shared(spark, data_dir).daily)


def safety_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    m, _, _, rows = _scored(spark, data_dir)
    return inventory.safety_stock(rows, m.daily, inventory.intermittency_classes(m.daily))


def service_level_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    m, _, _, rows = _scored(spark, data_dir)
    return inventory.service_level_curve(rows, m.daily, inventory.intermittency_classes(m.daily))


def snap_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units per SNAP day against other days, by state and category."""
    return uplift.snap_uplift(Models.shared(spark, data_dir).daily)


def event_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units on event days against the weeks around them, by event type and category."""
    m = Models.shared(spark, data_dir)
    return uplift.event_uplift(m.daily, m.dim_date)


def like_for_like_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Growth per store and fiscal year over the same days a year earlier."""
    m = Models.shared(spark, data_dir)
    return uplift.like_for_like_growth(m.daily, m.dim_date)


# ---- loads, refreshes and gates -------------------------------------------------------------------

def load_sales_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every landed file into a raw table partitioned by feed and week, and log each attempt."""
    batch_id, loaded_at = run_stamp()
    m = Models.shared(spark, data_dir)
    return loads.load_sales_raw_job(spark, m.src, _workspace(spark, "load_sales_raw"), batch_id, loaded_at,
                                    verdicts=m.file_verdicts)


def load_log_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit rows a load of all landed files appends, one per file."""
    m = Models.shared(spark, data_dir)
    return landing.log_entries(m.file_verdicts, m.batch_id, m.loaded_at)


def restated_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily units that a later delivery of the same feed and week changed."""
    m = Models.shared(spark, data_dir)
    pairs = materialize(restated.version_pairs(m.file_verdicts), "version_pairs")
    files = pairs.select(F.explode(F.array("old_file", "new_file")).alias("file_name")).distinct()
    split = landing.chosen_lines(m.src.landing_files, m.src.landing_lines, files, m.n_files)
    return restated.restated_sales(landing.raw_rows(split, m.batch_id, m.loaded_at), pairs)


def delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """What became of every sales file, and whether the load log agrees."""
    m = Models.shared(spark, data_dir)
    return deliveries.delivery_audit(m.file_verdicts, m.src.landing_lines, m.src.load_log)


def evolving_sales_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all landed files into a table that gains a column per new header name; its columns."""
    m = Models.shared(spark, data_dir)
    table = evolving.EvolvingTable(new_work_dir(spark, "evolving_sales"))
    evolving.append_evolving(spark, m.src.landing_lines, m.file_verdicts, table)
    return evolving.profile_columns(spark, table)


def _latest_week(src: Sources):
    """The feed and week of the most recently landed file (a scheduler's natural next load)."""
    row = src.landing_files.orderBy(F.col("landed_at").desc(), F.col("file_name").desc()).first()
    return row["feed"], int(row["week_idx"]), row["landed_at"]


def load_sales_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the most recently landed feed-week (all files landed so far are candidates)."""
    src = Sources(spark, data_dir)
    feed, week, _ = _latest_week(src)
    cutoff = src.landing_files.agg(F.max("landed_at")).first()[0]
    batch_id, loaded_at = run_stamp()
    return loads.load_sales_week_job(spark, src, _workspace(spark, "load_sales_week"), feed, week, cutoff,
                                     batch_id, loaded_at)


def refresh_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    batch_id, loaded_at = run_stamp()
    return loads.refresh_calendar_job(spark, Sources(spark, data_dir), _workspace(spark, "refresh_calendar"),
                                      batch_id, loaded_at)


def refresh_sell_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    batch_id, loaded_at = run_stamp()
    return loads.refresh_sell_prices_job(spark, Sources(spark, data_dir), _workspace(spark, "refresh_sell_prices"),
                                         batch_id, loaded_at)


def load_store_closures(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load_store_closures(Sources(spark, data_dir).table("store_closures"))


def export_week_csv(spark: SparkSession, data_dir: str, week: int = 0) -> DataFrame:
    """Export one delivery week of long sales as wide CSV lines, also written as one gzip file."""
    lines = loads.export_week_lines(Models.shared(spark, data_dir).stg_sales, week)
    writers.write_text_file(lines, os.path.join(new_work_dir(spark, "export"), f"sales_wk_{week}"))
    return lines


def _schedule(src: Sources) -> tuple[dt.datetime, dt.datetime]:
    """Default (as_of, anchor): the newest arrival, and the first arrival of week 0."""
    agg = src.landing_files.agg(F.max("landed_at").alias("as_of"),
                                F.min(F.when(F.col("week_idx") == 0, F.col("landed_at"))).alias("anchor")).first()
    return agg["as_of"], agg["anchor"] or agg["as_of"]


def load_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    m = Models.shared(spark, data_dir)
    as_of, anchor = _schedule(m.src)
    return loads.load_readiness(m.src.landing_files, m.file_verdicts, as_of, anchor)


def source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    log = Sources(spark, data_dir).load_log
    as_of = log.agg(F.max("loaded_at")).first()[0]
    return loads.source_freshness(log, as_of, DEFAULT_CONFIG.freshness_warn_days)


def incremental_stg_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two weekly runs: long sales built at T0, then updated incrementally with the files landed by T1."""
    src = Sources(spark, data_dir)
    t1, _ = _schedule(src)
    t0 = t1 - dt.timedelta(days=60)
    ws = _workspace(spark, "incremental")
    target = ws.path("silver", "stg_sales")
    early = src.landing_files.where(F.col("landed_at") <= F.lit(t0))
    late = src.landing_files.where((F.col("landed_at") > F.lit(t0)) & (F.col("landed_at") <= F.lit(t1)))
    loads.apply_deliveries(spark, early, src.landing_lines, ws, "run-t0", t0)
    loads.incremental_stg_sales(spark, loads.read_raw(spark, ws), target)
    loads.apply_deliveries(spark, late, src.landing_lines, ws, "run-t1", t1)
    return loads.incremental_stg_sales(spark, loads.read_raw(spark, ws), target).drop("_loaded_at")


def weekly_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    src = Sources(spark, data_dir)
    as_of, anchor = _schedule(src)
    # Every feed skips a week in the landing data, so the readiness gate never opens by
    # itself; the registered run is the forced refresh an operator starts after review.
    return _weekly_refresh(spark, src, _workspace(spark, "weekly_refresh"), as_of, anchor, force=True)

