"""Line parsing and loading of landed files, checked against Python's csv module."""

import csv
import datetime as dt
import io
import re
from collections import Counter

from pyspark.sql import functions as F

from tests.conftest import data_dir
from tillroll.functions.csv import csv_fields
from tillroll.plans.models import Models
from tillroll.sources import landing
from tillroll.sources.tables import Sources

# Made-up lines covering quoting, doubled quotes, empty fields and a long note.
LINES = [
    "a,b,c",
    'x,"he said ""hi"", ok",3',
    ",,",
    'a,"",z',
    '"q"',
    "FOODS_1_001_CA_1_evaluation,FOODS_1_001,FOODS_1,FOODS,CA_1,CA,0,,3",
    'id,"' + "note, " * 800 + '",1',
]


def _py_fields(line):
    row = next(csv.reader(io.StringIO(line)))
    return [v if v != "" else None for v in row]


def test_csv_fields_match_python(spark):
    df = spark.createDataFrame([(x,) for x in LINES], "line string")
    got = [r[0] for r in df.select(csv_fields("line")).collect()]
    assert got == [_py_fields(x) for x in LINES]


def _brute_force_long(d):
    """Independent loader: pandas + csv module, one file at a time."""
    import pandas as pd
    files = pd.read_parquet(f"{d}/landing_files.parquet")
    lines = pd.read_parquet(f"{d}/landing_lines.parquet").sort_values(["file_name", "line_no"])
    parsed = {}
    for name, grp in lines.groupby("file_name"):
        rows = list(csv.reader(io.StringIO("\n".join(grp["line"]))))
        header = [h.strip().lower() for h in rows[0]]
        ok = True
        out = []
        for line_no, row in zip(grp["line_no"].iloc[1:], rows[1:]):
            rec = dict(zip(header, row))
            for h, v in zip(header, row):
                if re.fullmatch(r"d_[0-9]+", h) and v != "":
                    if not re.fullmatch(r"[+-]?[0-9]+", v):
                        ok = False
                    else:
                        out.append((name, rec.get("item_id"), rec.get("store_id"), h, int(v)))
        parsed[name] = (ok, out)
    files = files[[parsed.get(f, (True, []))[0] for f in files["file_name"]]]
    current = files.sort_values(["landed_at", "file_name"]).groupby(["feed", "week_idx"]).tail(1)
    result = Counter()
    for f in current["file_name"]:
        result.update(parsed.get(f, (True, []))[1])
    return result


def test_long_sales_match_brute_force(spark):
    d = data_dir("sf0.001")
    m = Models(spark, d)
    got = Counter(tuple(r) for r in m.stg_sales.select("_source_file", "item_id", "store_id", "d", "sales").collect())
    assert got == _brute_force_long(d)


def test_raw_cells_explode_to_long_rows(spark):
    from tillroll.operators.panel import unpivot_cells
    m = Models(spark, data_dir("sf0.001"))
    cols = ["_source_file", "item_id", "store_id", "d", "sales"]
    a = Counter(tuple(r) for r in unpivot_cells(m.sales_raw).select(*cols).collect())
    b = Counter(tuple(r) for r in m.stg_sales.select(*cols).collect())
    assert a == b


def test_bad_file_is_rejected_whole(spark):
    src = Sources(spark, data_dir("sf0.001"))
    v = landing.file_verdicts(src.landing_files, src.landing_lines, None)
    bad = v.where(~F.col("loads")).collect()
    assert bad, "the landing data contains files with non-integer cells"
    for row in bad:
        assert row["error_message"] and len(row["error_message"]) <= 1000
    log = landing.log_entries(v, "b", dt.datetime(2024, 1, 1))
    failed = log.where(F.col("status") == "FAILED").collect()
    assert {r["source_file"] for r in failed} == {r["file_name"] for r in bad}
    assert all(r["rows_loaded"] == 0 for r in failed)


def test_headers_in_any_order_and_case(spark):
    # Made-up deliveries: the same week in two layouts must give the same long rows.
    files = spark.createDataFrame(
        [("f/a.csv.gz", "f", 0, dt.datetime(2024, 1, 1)), ("g/b.csv.gz", "g", 0, dt.datetime(2024, 1, 1))],
        "file_name string, feed string, week_idx int, landed_at timestamp_ntz")
    lines = spark.createDataFrame([
        ("f/a.csv.gz", 1, "id,item_id,dept_id,cat_id,store_id,state_id,d_1,d_2"),
        ("f/a.csv.gz", 2, "X_1_001_CA_1_evaluation,X_1_001,X_1,X,CA_1,CA,4,"),
        ("g/b.csv.gz", 1, 'STORE_ID,ITEM_ID,D_2,ID,STATE_ID,CAT_ID,DEPT_ID,D_1,NOTE'),
        ("g/b.csv.gz", 2, 'CA_1,X_1_001,,X_1_001_CA_1_evaluation,CA,X,X_1,4,"a, ""b"""'),
    ], "file_name string, line_no long, line string")
    raw = landing.load_sales_raw(files, lines, "b", dt.datetime(2024, 1, 1))
    rows = {r["feed"]: r for r in raw.collect()}
    assert rows["f"]["cells"] == rows["g"]["cells"] == {"d_1": 4, "d_2": None}
    assert rows["g"]["id"] == "X_1_001_CA_1_evaluation"


def test_short_line_loads_with_missing_cells(spark):
    # Made up: the second data line ends before the last day column.
    files = spark.createDataFrame([("f/a.csv.gz", "f", 0, dt.datetime(2024, 1, 1))],
                                  "file_name string, feed string, week_idx int, landed_at timestamp_ntz")
    lines = spark.createDataFrame([
        ("f/a.csv.gz", 1, "id,item_id,d_1,dept_id,cat_id,store_id,state_id,d_2,d_3"),
        ("f/a.csv.gz", 2, "a,A,1,X,X,CA_1,CA,2,3"), ("f/a.csv.gz", 3, "b,B,4,X,X,CA_1,CA,5"), ("f/a.csv.gz", 4, "c"),
    ], "file_name string, line_no long, line string")
    raw = landing.load_sales_raw(files, lines, "b", dt.datetime(2024, 1, 1)).collect()
    assert {r["id"]: r["cells"] for r in raw} == {
        "a": {"d_1": 1, "d_2": 2, "d_3": 3}, "b": {"d_1": 4, "d_2": 5, "d_3": None}, "c": {"d_1": None, "d_2": None, "d_3": None}}


def test_day_cells_are_read_at_once_only_if_all_are_integers(spark):
    # Made-up day cells behind one id field.
    cells = {"1,2,3": [1, 2, 3], '1,"2",3': None, "+1,-2,3": [1, -2, 3], "1,,3": None, ",2,3": None, "1,2,": None, "1,2": None,
             '1,"2,3': None, "1,3.5,3": None, "1,99999999999999999999,3": None, "1,2,3,note": [1, 2, 3]}
    rows = spark.createDataFrame([(x, ["id", *x.split(",")]) for x in cells], "text string, raw array<string>")
    found = rows.select("text", landing.plain_cells(F.col("raw"), F.array(*map(F.lit, (1, 2, 3)))).alias("cells")).collect()
    assert {r["text"]: r["cells"] for r in found} == cells
