"""The panel and its series stay where they are: later steps by series move no rows."""

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tillroll import jobs
from tillroll.operators import forecast, panel, runs
from tillroll.plans.models import Models


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def models(spark):
    return Models.shared(spark, data_dir("sf0.001"))


def test_panel_and_its_joins_to_dimensions_sort_and_shuffle_nothing(models):
    for found in (models.daily, models.fact_sales):
        assert "hashpartitioning" not in _plan(found)
    for found in (models.daily, models.fact_sales, models.obt_joined):
        assert "SortMergeJoin" not in _plan(found)


def test_written_panel_lines_are_in_order_by_series(models):
    rows = models.daily.select("item_id", "store_id", "week_idx", F.spark_partition_id().alias("part")).collect()
    assert all(a <= b for a, b in zip(rows, rows[1:]) if a["part"] == b["part"])


def test_baselines_join_the_days_they_need(spark, models):
    _, days, cuts = jobs._days_and_cuts(spark, data_dir("sf0.001"))
    joined = forecast.all_forecasts(days, cuts)
    scans = [x for x in _plan(joined).split("PushedFilters: ")[1:] if "d_num" in x.split("]")[0]]
    assert len(scans) >= 4


def test_backtests_do_not_shuffle_the_days_of_a_series(spark, models):
    _, days, cuts = jobs._days_and_cuts(spark, data_dir("sf0.001"))
    assert "hashpartitioning" not in _plan(forecast.croston_levels(days, cuts))


def test_trailing_history_is_not_added_up_for_every_row(models):
    assert "RowFrame, -56, -1)" not in _plan(runs.zero_run_days(models.daily))


def test_model_comparison_writes_days_and_scored_rows_once(spark, models):
    d = data_dir("sf0.001")
    assert jobs._days_and_cuts(spark, d)[1] is jobs._days_and_cuts(spark, d)[1]
    assert "Union" in _plan(jobs._with_demand_model(spark, d))


def test_zero_sale_runs_are_found_only_for_readers_of_their_flags(spark, monkeypatch):
    fresh = Models(spark, data_dir("sf0.001"))
    monkeypatch.setattr(Models, "shared", lambda *_: fresh)
    for query in (jobs.assert_composite_fk, jobs.assert_store_state, jobs.assert_no_horizon_sales, jobs.dept_state_year_units, jobs.validate_obt):
        assert "_flagged" not in _plan(query(spark, data_dir("sf0.001")))
    assert "zero_run_days" not in vars(fresh)
    assert fresh.fact_on_read.exceptAll(fresh.fact_sales).isEmpty()


def test_lines_are_shuffled_with_days_apart_from_sales(models):
    dealt = panel.series_lines(models.raw_lines)
    assert dealt.schema["cells"].dataType.elementType.names == ["d", "sales"]
    assert dealt.exceptAll(models.raw_lines.select(*dealt.columns)).isEmpty() and dealt.count() == models.raw_lines.count()
    plan = _plan(dealt)
    assert -1 < plan.find("arrays_zip") < plan.find("hashpartitioning")
