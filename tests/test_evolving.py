"""A raw table whose columns grow with the deliveries, and the audit of delivered files."""

import csv
import datetime as dt
import os
from collections import defaultdict

from tests.conftest import data_dir
from tillroll import jobs
from tillroll.operators.deliveries import delivery_audit
from tillroll.plans.models import Models
from tillroll.sources import landing

AT = dt.datetime(2024, 1, 1)


def _landed(spark, texts):
    """Files in order of arrival: name -> (feed, week, lines)."""
    files = [(name, feed, week, AT + dt.timedelta(days=k)) for k, (name, (feed, week, _)) in enumerate(texts.items())]
    lines = [(name, k + 1, line) for name, (_, _, text) in texts.items() for k, line in enumerate(text)]
    files = spark.createDataFrame(files, "file_name string, feed string, week_idx int, landed_at timestamp_ntz")
    lines = spark.createDataFrame(lines, "file_name string, line_no long, line string")
    return lines, landing.file_verdicts(files, lines)


def _folder_times(path):
    return {os.path.join(folder, name): os.stat(os.path.join(folder, name)).st_mtime_ns
            for folder, _, names in os.walk(path) for name in names if name.endswith(".parquet")}


def test_columns_of_all_landed_files_equal_a_plain_reader(spark):
    d = data_dir("sf0.001")
    lines = defaultdict(list)
    for row in spark.read.parquet(f"{d}/landing_lines.parquet").orderBy("file_name", "line_no").collect():
        lines[row["file_name"]].append(row["line"])
    first, current = {}, {}
    for v in Models.shared(spark, d).file_verdicts.where("loads").orderBy("landed_at", "file_name").collect():
        current[v["feed"], v["week_idx"]] = v["file_name"]
        for name in next(csv.reader(lines[v["file_name"]][:1])):
            first.setdefault(name.strip().lower(), v["file_name"])
    values = defaultdict(list)
    for name in current.values():
        header, *rows = csv.reader(lines[name])
        for row in rows:
            for column, value in zip(header, row):
                if value:
                    values[column.strip().lower()].append(value)
    expected = {(c, "bigint" if c.startswith("d_") else "string", f, len(values[c]), len(set(values[c]))) for c, f in first.items()}
    assert {tuple(r) for r in jobs.evolving_sales_table(spark, d).collect()} == expected


def test_audit_tells_what_became_of_each_file(spark):
    lines, verdicts = _landed(spark, {"f/1": ("f", 0, ["id,d_1", "a,1", "a,1"]), "f/2": ("f", 0, ["id,d_1", "a,1"]), "f/3": ("f", 0, ["id,d_1", "a,x"]),
                                      "f/4": ("f", 0, []), "g/1": ("g", 0, ["id,d_1"])})
    ok, failed = ("SUCCESS", "SALES_RAW"), ("FAILED", "SALES_RAW")
    log = [("b1", 2, *ok, "f/1"), ("b1", 2, *ok, "f/1"), ("b2", 0, *failed, "f/2"), ("b3", 5, *ok, "f/2"), ("b3", 5, *ok, "f/3"), ("b4", 9, *failed, "old"),
           ("b5", 9, *ok, None), ("b6", 9, "SUCCESS", "CALENDAR", "calendar")]
    log = spark.createDataFrame([("w", 0, AT, None, *row) for row in log], "flow_id string, week_idx int, loaded_at timestamp_ntz, error_message string, "
                                "batch_id string, rows_loaded long, status string, table_name string, source_file string")
    found = {tuple(r) for r in delivery_audit(verdicts, lines, log).collect()}
    assert found == {("f/1", "f", 0, "superseded", 2, 1, 0, 2, True), ("f/2", "f", 0, "current", 1, 2, 1, 5, False),
                     ("f/3", "f", 0, "rejected", 1, 1, 0, 5, False), ("f/4", "f", 0, "empty", 0, 0, 0, None, True),
                     ("g/1", "g", 0, "current", 0, 0, 0, None, False), ("old", None, None, "not_landed", 0, 1, 1, None, True)}
