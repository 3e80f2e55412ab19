"""Delivered files read from disk, and what later deliveries of a week changed."""

import csv
import datetime as dt
import gzip
import io
from collections import defaultdict

from pyspark.sql import functions as F

from tests.conftest import data_dir
from tillroll import jobs
from tillroll.plans.models import Models


def _units(lines):
    """(item, store, day) -> units of one file, each different line once."""
    rows = list(csv.reader(io.StringIO("\n".join(lines))))
    header = [name.strip().lower() for name in rows[0]]
    days = sorted(name for name in header if name.startswith("d_"))
    seen, out = set(), defaultdict(lambda: None)
    for row in rows[1:]:
        fields = dict(zip(header, row))
        line = tuple(fields.get(c) or None for c in ["id", "item_id", "dept_id", "cat_id", "store_id", "state_id", *days])
        if line in seen:
            continue
        seen.add(line)
        for day in days:
            key = fields["item_id"] or None, fields["store_id"] or None, day
            if fields.get(day):
                out[key] = (out[key] or 0) + int(fields[day])
    return out


def test_restated_sales_equal_a_comparison_file_by_file(spark):
    d = data_dir("sf0.001")
    lines = defaultdict(list)
    for row in spark.read.parquet(f"{d}/landing_lines.parquet").orderBy("file_name", "line_no").collect():
        lines[row["file_name"]].append(row["line"])
    weeks = defaultdict(list)
    for v in Models.shared(spark, d).file_verdicts.where("loads").orderBy("landed_at", "file_name").collect():
        weeks[v["feed"], v["week_idx"]].append(v["file_name"])
    expected = set()
    for (feed, week), names in weeks.items():
        for old, new in zip(names, names[1:]):
            a, b = _units(lines[old]), _units(lines[new])
            for key in set(a) | set(b):
                x, y = a.get(key), b.get(key)
                if x != y:
                    expected.add((feed, week, old, new, *key, x, y, None if x is None or y is None else y - x))
    got = jobs.restated_sales(spark, d).collect()
    assert len(got) == len(expected) > 0
    assert {tuple(r) for r in got} == expected


def test_missing_units_differ_from_zero_and_redeliveries_do_not_count(spark):
    from tillroll.operators import restated
    from tillroll.sources import landing
    at = dt.datetime(2024, 1, 1)
    head = "id,item_id,dept_id,cat_id,store_id,state_id,d_1,d_2"
    texts = {"f/a": [head, "x,X,D,C,S,T,0,", "y,,D,C,S,T,1,1"], "f/b": ["ID,store_id,item_id,dept_id,cat_id,state_id,D_2,D_1", "x,S,X,D,C,T,,", "y,S,,D,C,T,1,1", "y,S,,D,C,T,1,1"],
             "f/c": [head, "y,,D,C,S,T,1,1", "x,X,D,C,S,T,,"]}
    files = spark.createDataFrame([(name, "f", 0, at) for name in texts], "file_name string, feed string, week_idx int, landed_at timestamp_ntz")
    lines = spark.createDataFrame([(name, k + 1, line) for name, text in texts.items() for k, line in enumerate(text)],
                                  "file_name string, line_no long, line string")
    pairs = restated.version_pairs(landing.file_verdicts(files, lines))
    raw = landing.raw_rows(landing.chosen_lines(files, lines, files), "b", at)
    assert [tuple(r) for r in restated.restated_sales(raw, pairs).collect()] == [("f", 0, "f/a", "f/b", "X", "S", "d_1", 0, None, None)]
    assert restated.restated_sales(raw.limit(0), pairs.where(F.lit(False))).isEmpty()
