"""SNAP, event and year-on-year comparisons equal plain loops over the daily panel."""

from collections import defaultdict

import pytest

from tests.conftest import data_dir
from tillroll import jobs
from tillroll.plans.models import Models


@pytest.fixture(scope="module")
def panel(spark):
    m = Models.shared(spark, data_dir("sf0.001"))
    rows = m.daily.where("not (is_pre_launch or is_christmas_closed or is_store_closed)").select(
        "item_id", "store_id", "cat_id", "state_id", "d_num", "is_snap", "sales").collect()
    return rows, {r["d_num"]: r for r in m.dim_date.collect()}


def _same(found, expected):
    assert len(found) == len(expected) > 0
    for row in found:
        for value, other in zip(tuple(row)[2:], expected[tuple(row)[:2]], strict=True):
            assert value == other or value == pytest.approx(other, rel=1e-9), (row, expected[tuple(row)[:2]])


def _change(new, old):
    return new / old - 1 if old else None


def test_snap_days(spark, panel):
    units, days = defaultdict(int), defaultdict(set)
    for r in panel[0]:
        if r["is_snap"] is not None:
            units[r["state_id"], r["cat_id"], r["is_snap"]] += r["sales"]
            days[r["state_id"], r["cat_id"], r["is_snap"]].add(r["d_num"])
    expected = {}
    for key in {k[:2] for k in days}:
        snap, other = len(days[*key, True]), len(days[*key, False])
        a, b = units[*key, True] / snap, units[*key, False] / other
        expected[key] = (snap, other, a, b, _change(a, b))
    _same(jobs.snap_uplift(spark, data_dir("sf0.001")).collect(), expected)


def test_events(spark, panel):
    rows, dates = panel
    types = {d: {r[f"event_type_{k}"] for k in (1, 2) if r[f"event_name_{k}"] is not None} for d, r in dates.items()}
    sales = defaultdict(int)
    for r in rows:
        sales[r["item_id"], r["store_id"], r["cat_id"], r["d_num"]] += r["sales"]
    days, sums = defaultdict(set), defaultdict(lambda: [0, 0])
    for (*series, d), units in sales.items():
        around = [sales[*series, e] for e in (d - 7, d + 7) if types[d] and (*series, e) in sales and not types[e]]
        for kind in types[d] if around else ():
            days[kind, series[2]].add(d)
            sums[kind, series[2]][0] += units
            sums[kind, series[2]][1] += sum(around) / len(around)
    _same(jobs.event_uplift(spark, data_dir("sf0.001")).collect(), {k: (len(days[k]), a, b, _change(a, b)) for k, (a, b) in sums.items()})


def test_growth_over_last_year(spark, panel):
    rows, dates = panel
    sales = defaultdict(int)
    for r in rows:
        sales[r["item_id"], r["store_id"], r["d_num"]] += r["sales"]
    sums = defaultdict(lambda: [0] * 4)
    for (item, store, d), units in sales.items():
        if 365 <= d <= 1941:
            total = sums[store, dates[d]["wm_fiscal_year"]]
            total[0] += units
            if (item, store, d - 364) in sales:
                total[2] += units
                total[3] += sales[item, store, d - 364]
        if 365 <= d + 364 <= 1941:
            sums[store, dates[d + 364]["wm_fiscal_year"]][1] += units
    _same(jobs.like_for_like_growth(spark, data_dir("sf0.001")).collect(),
          {k: (a, b, _change(a, b), c, e, _change(c, e)) for k, (a, b, c, e) in sums.items()})
