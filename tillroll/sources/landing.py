"""Parse landed weekly sales files into the raw sales table.

The landing zone holds one row per delivered file (``landing_files``) and one row
per text line of every file (``landing_lines``; line 1 is the header).  Files differ
in column order, header case, quoting and extra columns, so every data line is
matched against its *own* file's header by name, never by position across files.

Plan shape (DataFrame operations only):

* one row per file: header names resolved to field positions (a small table);
* data lines joined to that small table (broadcast when the file count is modest, a
  shuffle join with adaptive skew splitting otherwise), split once per line with a
  regular expression, and exploded over the day positions of their own header;
* per-file acceptance from a partial/final aggregate of bad day cells, correct
  however large one file is;
* the current delivery of each (feed, week) picked by a window over the small
  per-file table; only its lines are parsed again into raw rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.config import DEFAULT_CONFIG, RetailConfig
from tillroll.functions.columns import moment
from tillroll.functions.csv import csv_fields, raw_fields, unquote

# Integer day cells: an optional sign and digits.
_INTEGER = r"^[+-]?[0-9]+$"
# Such cells side by side, none too long for a BIGINT.
_INTEGERS = r"\A[+-]?[0-9]{1,18}(?:,[+-]?[0-9]{1,18})*+\z"
_DAY_COLUMN = r"^d_[0-9]+$"
# Files below this count are broadcast to the line scan; above it the join shuffles.
BROADCAST_FILES_LIMIT = 200_000

RAW_COLUMNS = ("id", "item_id", "dept_id", "cat_id", "store_id", "state_id", "week_idx", "feed",
               "_source_file", "_source_row", "cells", "_batch_id", "_loaded_at")

RAW_SCHEMA = ("id STRING, item_id STRING, dept_id STRING, cat_id STRING, store_id STRING, state_id STRING, "
              "_source_file STRING, _source_row BIGINT, cells MAP<STRING,BIGINT>, _batch_id STRING, "
              "_loaded_at TIMESTAMP_NTZ, feed STRING, week_idx INT")

LOG_SCHEMA = ("batch_id STRING, flow_id STRING, week_idx INT, rows_loaded BIGINT, status STRING, table_name STRING, "
              "error_message STRING, loaded_at TIMESTAMP_NTZ, source_file STRING")


def as_integer(value: Column) -> Column:
    """The cell as BIGINT, NULL unless it is an optionally signed integer.

    The pattern test comes first: a failed cast is far slower than a regex test.
    """
    return F.when(value.rlike(_INTEGER), value.try_cast("bigint"))


def plain_cells(raw: Column, day_idx: Column) -> Column:
    """array<bigint> of the day cells of a line if they stand side by side and all are integers, else NULL.

    One test per line instead of one per cell; other lines are read cell by cell.
    """
    first, n = F.get(day_idx, F.lit(0)), F.size(day_idx)
    side_by_side = (n > 0) & (F.get(day_idx, n - 1) - first + 1 == n) & (F.size(raw) >= first + n)
    cells = F.when(side_by_side, F.slice(raw, first + 1, n))
    return F.when(F.array_join(cells, ",").rlike(_INTEGERS), cells.try_cast("array<bigint>"))


def _maybe_broadcast(df: DataFrame, n_rows: int | None, limit: int = BROADCAST_FILES_LIMIT) -> DataFrame:
    if n_rows is not None and n_rows <= limit:
        return F.broadcast(df)
    return df


def file_headers(files: DataFrame, lines: DataFrame, cfg: RetailConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per landed file: metadata, header names and the field position of each column.

    ``pos_<col>`` is the 0-based field index of an id column (-1 when absent);
    ``day_idx``/``day_names`` list the day columns (first occurrence of a name).
    """
    headers = (lines.where(F.col("line_no") == 1)
               .select("file_name", F.transform(csv_fields("line"), lambda n: F.lower(F.trim(n))).alias("names")))
    names = F.col("names")
    day_idx = F.filter(F.sequence(F.lit(0), F.greatest(F.size(names) - 1, F.lit(0))),
                       lambda i: F.get(names, i).rlike(_DAY_COLUMN)
                       & (F.array_position(names, F.get(names, i)) == i + 1))
    return (files.select("file_name", "feed", "week_idx", "landed_at")
            .join(headers, "file_name", "left")
            .select("*", *[(F.array_position(names, F.lit(c)) - 1).cast("int").alias(f"pos_{c}")
                           for c in cfg.id_columns],
                    F.coalesce(day_idx, F.array().cast("array<int>")).alias("day_idx"))
            .withColumn("day_names", F.transform("day_idx", lambda i: F.get(names, i))))


def split_lines(lines: DataFrame, headers: DataFrame, n_files: int | None = None,
                cfg: RetailConfig = DEFAULT_CONFIG) -> DataFrame:
    """Data lines with their file's header positions, split once into raw fields, ids resolved."""
    data = lines.where(F.col("line_no") > 1).select("file_name", "line_no", "line")
    joined = data.join(_maybe_broadcast(headers, n_files), "file_name")
    split = joined.select("file_name", "feed", "week_idx", "line_no", "day_idx", "day_names",
                          *[f"pos_{c}" for c in cfg.id_columns], raw_fields("line").alias("raw"))
    return split.select("file_name", "feed", "week_idx", "line_no", "day_idx", "day_names", "raw",
                        *[unquote(F.get("raw", F.col(f"pos_{c}"))).alias(c) for c in cfg.id_columns])


def day_cells(split: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    """One row per (line, day column): ``d``, the cell text and its integer value."""
    exploded = split.select(*keep, "raw", "day_names", F.posexplode("day_idx").alias("k", "j"))
    text = unquote(F.get("raw", F.col("j")))
    return exploded.select(*keep, F.get("day_names", F.col("k")).alias("d"), text.alias("cell")) \
        .withColumn("value", as_integer(F.col("cell")))


def parse_lines(files: DataFrame, lines: DataFrame, n_files: int | None = None,
                cfg: RetailConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per data line of every landed file, split once, with its day cells in arrays.

    ``cells`` has the day and units of every integer cell, ``bad`` the day and text of
    every other cell that isn't empty.
    """
    keep = ("file_name", "feed", "week_idx", "line_no", *cfg.id_columns)
    split = split_lines(lines, file_headers(files, lines, cfg), n_files, cfg)
    known = split.select(*keep, "raw", "day_idx", F.col("day_names").alias("d"), plain_cells(F.col("raw"), F.col("day_idx")).alias("sales"))
    texts = F.zip_with("d", F.transform("day_idx", lambda j: unquote(F.get("raw", j))),
                       lambda d, text: F.struct(d.alias("d"), as_integer(text).alias("sales"), text.alias("text")))
    read = known.select(*keep, "d", "sales", F.when(F.col("sales").isNull(), texts).alias("texts"))
    good = F.transform(F.filter("texts", lambda c: c.sales.isNotNull()), lambda c: F.struct(c.d.alias("d"), c.sales.alias("sales")))
    bad = F.transform(F.filter("texts", lambda c: c.sales.isNull() & c.text.isNotNull()), lambda c: F.struct(c.d.alias("d"), c.text.alias("text")))
    return read.select(*keep, F.when(F.col("texts").isNull(), F.arrays_zip("d", "sales")).otherwise(good).alias("cells"),
                       F.when(F.col("texts").isNull(), F.array().cast("array<struct<d:string,text:string>>")).otherwise(bad).alias("bad"))


def verdicts_from_lines(files: DataFrame, parsed: DataFrame, cfg: RetailConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per landed file: data lines, bad cells, whether it loads, and why not."""
    stats = parsed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("data_lines"),
        F.sum(F.size("bad")).alias("bad_cells"),
        F.min(F.when(F.size("bad") > 0, F.struct("line_no", F.array_min("bad").alias("cell")))).alias("first_bad"),
    )
    out = files.select("file_name", "feed", "week_idx", "landed_at").join(stats, "file_name", "left")
    bad_cells = F.coalesce(F.col("bad_cells"), F.lit(0)).cast("long")
    message = F.format_string(
        "rejected %s: %d non-integer day cell(s); first at line %d, column %s, value '%s'",
        F.col("file_name"), bad_cells, F.col("first_bad.line_no"), F.col("first_bad.cell.d"),
        F.col("first_bad.cell.text"))
    return out.select(
        "file_name", "feed", "week_idx", "landed_at",
        F.coalesce(F.col("data_lines"), F.lit(0)).cast("long").alias("data_lines"),
        bad_cells.alias("bad_cells"),
        (bad_cells == 0).alias("loads"),
        F.when(bad_cells > 0, F.substring(message, 1, cfg.log_message_limit)).alias("error_message"),
    )


def file_verdicts(files: DataFrame, lines: DataFrame, n_files: int | None = None,
                  cfg: RetailConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per landed file: data lines, bad cells, whether it loads, and why not."""
    return verdicts_from_lines(files, parse_lines(files, lines, n_files, cfg), cfg)


def current_lines(parsed: DataFrame, chosen: DataFrame, batch_id: str, loaded_at: dt.datetime,
                  cfg: RetailConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per data line of the chosen files: ids, lineage and the day and units of its ``cells``."""
    picked = parsed.join(F.broadcast(chosen.select("file_name")), "file_name", "left_semi")
    return picked.select(
        *cfg.id_columns, "cells", F.col("week_idx").cast("int").alias("week_idx"), "feed",
        F.col("file_name").alias("_source_file"), (F.col("line_no") - 1).cast("long").alias("_source_row"),
        F.lit(batch_id).alias("_batch_id"), moment(loaded_at).alias("_loaded_at"))


def long_from_lines(lines: DataFrame, cfg: RetailConfig = DEFAULT_CONFIG) -> DataFrame:
    """Long sales of current lines: one row per integer cell."""
    return lines.select(*cfg.id_columns, F.inline("cells"), "week_idx", "feed", "_source_file", "_batch_id", "_loaded_at")


def current_files(verdicts: DataFrame, cutoff: dt.datetime | None = None) -> DataFrame:
    """The valid delivery of each (feed, week): the latest-landed file that loads.

    Ties on arrival time go to the greater file name.  With ``cutoff`` only files
    landed by then are considered.
    """
    ok = verdicts.where(F.col("loads"))
    if cutoff is not None:
        ok = ok.where(F.col("landed_at") <= moment(cutoff))
    w = Window.partitionBy("feed", "week_idx").orderBy(F.col("landed_at").desc(), F.col("file_name").desc())
    return ok.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def chosen_lines(files: DataFrame, lines: DataFrame, chosen: DataFrame, n_files: int | None = None,
                 cfg: RetailConfig = DEFAULT_CONFIG) -> DataFrame:
    """Split data lines of the chosen files only."""
    picked = files.join(chosen.select("file_name"), "file_name", "left_semi")
    return split_lines(lines, file_headers(picked, lines, cfg), n_files, cfg)


def raw_rows(split: DataFrame, batch_id: str, loaded_at: dt.datetime,
             cfg: RetailConfig = DEFAULT_CONFIG) -> DataFrame:
    """Raw sales rows: ids, a day -> units map (NULL for empty cells) and lineage."""
    # The lambdas take ``raw`` as their input array, so the split is evaluated once per
    # line; ``day_idx`` is ascending, so the kept fields line up with ``day_names``.
    day_fields = F.filter("raw", lambda x, i: F.array_contains(F.col("day_idx"), i))
    # A line may end before the last column: zip_with pads the missing fields with NULL.
    cell_by_cell = F.map_from_entries(F.zip_with("day_names", day_fields,
                                          lambda name, x: F.struct(name.alias("d"), as_integer(unquote(x)).alias("units"))))
    plain = plain_cells(F.col("raw"), F.col("day_idx"))
    cells = F.when(F.col("_plain").isNull(), cell_by_cell.cast("map<string,bigint>")).otherwise(F.map_from_arrays("day_names", "_plain"))
    return split.withColumn("_plain", plain).select(
        *cfg.id_columns,
        F.col("week_idx").cast("int").alias("week_idx"),
        "feed",
        F.col("file_name").alias("_source_file"),
        (F.col("line_no") - 1).cast("long").alias("_source_row"),
        cells.cast("map<string,bigint>").alias("cells"),
        F.lit(batch_id).alias("_batch_id"),
        moment(loaded_at).alias("_loaded_at"),
    )


def long_rows(split: DataFrame, batch_id: str, loaded_at: dt.datetime,
              cfg: RetailConfig = DEFAULT_CONFIG) -> DataFrame:
    """Long sales straight from split lines: one row per non-empty day cell.

    Equal to exploding the ``cells`` map of :func:`raw_rows`, without building it.
    """
    keep = (*cfg.id_columns, "week_idx", "feed", "file_name")
    return day_cells(split, keep).where(F.col("value").isNotNull()).select(
        *cfg.id_columns,
        F.col("d"),
        F.col("value").alias("sales"),
        F.col("week_idx").cast("int").alias("week_idx"),
        "feed",
        F.col("file_name").alias("_source_file"),
        F.lit(batch_id).alias("_batch_id"),
        moment(loaded_at).alias("_loaded_at"),
    )


def load_sales_raw(files: DataFrame, lines: DataFrame, batch_id: str, loaded_at: dt.datetime,
                   n_files: int | None = None, cutoff: dt.datetime | None = None,
                   cfg: RetailConfig = DEFAULT_CONFIG) -> DataFrame:
    """Rows of the current delivery of every feed and week, by header name, with lineage."""
    chosen = current_files(file_verdicts(files, lines, n_files, cfg), cutoff)
    return raw_rows(chosen_lines(files, lines, chosen, n_files, cfg), batch_id, loaded_at, cfg)


def log_entries(verdicts: DataFrame, batch_id: str, loaded_at: dt.datetime,
                flow_id: str = "load_sales_week", table_name: str = "SALES_RAW") -> DataFrame:
    """Audit rows for file attempts: SUCCESS with the data-line count, or FAILED with 0 rows."""
    return verdicts.select(
        F.col("file_name").alias("source_file"),
        F.col("week_idx").cast("int").alias("week_idx"),
        F.when(F.col("loads"), "SUCCESS").otherwise("FAILED").alias("status"),
        F.when(F.col("loads"), F.col("data_lines")).otherwise(F.lit(0)).cast("long").alias("rows_loaded"),
        F.lit(table_name).alias("table_name"),
        F.lit(flow_id).alias("flow_id"),
        F.col("error_message"),
        F.lit(batch_id).alias("batch_id"),
        moment(loaded_at).alias("loaded_at"),
    )
