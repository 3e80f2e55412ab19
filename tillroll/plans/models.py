"""The model graph, built lazily from one data folder.

    calendar    -> stg_calendar -> dim_date, dim_date_state
    landing     -> sales_raw -> stg_sales -> dim_item, dim_store
    sell_prices -> stg_sell_prices
    stg_sales + stg_calendar + prices + store_closures -> int_sales_daily -> stock-out runs
    int_sales_daily + stock-out flags -> fact_sales -> obt_sales (+ four dimensions)

Each property is a lazy DataFrame; nothing runs until an action.  The layers that many
branches share (parsed lines, current files, the panel's lines by series, zero-sale runs) are
written as Parquet tables below the session's checkpoint folder when first used, which cuts their
lineage and runs each of them once per graph.  The weekly refresh instead writes
every layer as a published table.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.config import DEFAULT_CONFIG, RetailConfig
from tillroll.operators import calendar as cal
from tillroll.operators import forecast, panel, prices, runs, star
from tillroll.session import materialize, materialize_by
from tillroll.sources import landing
from tillroll.sources.tables import Sources


def run_stamp() -> tuple[str, dt.datetime]:
    """A batch id and load time for one run (fixed once, so recomputation is repeatable)."""
    return str(uuid.uuid4()), dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)


_SHARED: dict = {}


def _fingerprint(src: Sources) -> tuple:
    """Sizes, file counts and modification times of the input tables (changes invalidate)."""
    from tillroll.sources.tables import TABLE_NAMES
    from tillroll.sources.writers import _fs
    out = []
    for name in TABLE_NAMES:
        fs, path = _fs(src.spark, src.path(name))
        if not fs.exists(path):
            out.append((name, None))
            continue
        summary = fs.getContentSummary(path)
        out.append((name, summary.getLength(), summary.getFileCount(),
                    fs.getFileStatus(path).getModificationTime()))
    return tuple(out)


class Models:
    @classmethod
    def shared(cls, spark: SparkSession, data_dir: str, cfg: RetailConfig = DEFAULT_CONFIG) -> "Models":
        """The session's model graph for a data folder, reused across queries.

        Layers a query materializes (parsed lines, current files, the daily panel, runs)
        are then built once per session and input version, as a warehouse keeps its
        built tables for every report that reads them.  Any change to an input table's
        files starts a fresh graph.
        """
        src = Sources(spark, data_dir)
        key = (id(spark), data_dir, cfg)
        fingerprint = _fingerprint(src)
        hit = _SHARED.get(key)
        if hit is not None and hit[0] == fingerprint:
            return hit[1]
        models = cls(spark, data_dir, cfg, sources=src)
        _SHARED[key] = (fingerprint, models)
        return models

    def __init__(self, spark: SparkSession, data_dir: str, cfg: RetailConfig = DEFAULT_CONFIG,
                 batch_id: str | None = None, loaded_at: dt.datetime | None = None,
                 cutoff: dt.datetime | None = None, sources: Sources | None = None):
        self.spark = spark
        self.cfg = cfg
        self.src = sources or Sources(spark, data_dir)
        stamp = run_stamp()
        self.batch_id = batch_id or stamp[0]
        self.loaded_at = loaded_at or stamp[1]
        self.cutoff = cutoff

    # ---- landing -> raw -> long ---------------------------------------------------------------

    @cached_property
    def n_files(self) -> int:
        return self.src.landing_files.count()

    @cached_property
    def parsed_lines(self) -> DataFrame:
        """Every landed line split once, its day cells in an array (materialized; all branches read it)."""
        return materialize(landing.parse_lines(self.src.landing_files, self.src.landing_lines, self.n_files,
                                               self.cfg), "parsed_lines")

    @cached_property
    def file_verdicts(self) -> DataFrame:
        return landing.verdicts_from_lines(self.src.landing_files, self.parsed_lines, self.cfg)

    @cached_property
    def current_files(self) -> DataFrame:
        # One small row per feed-week; materialized so every branch reuses one decision.
        return materialize(landing.current_files(self.file_verdicts, self.cutoff), "current_files")

    @cached_property
    def _chosen_split(self) -> DataFrame:
        return landing.chosen_lines(self.src.landing_files, self.src.landing_lines, self.current_files,
                                    self.n_files, self.cfg)

    @cached_property
    def sales_raw(self) -> DataFrame:
        """Raw rows with the day -> units map (parses the chosen files' lines again)."""
        return landing.raw_rows(self._chosen_split, self.batch_id, self.loaded_at, self.cfg)

    @cached_property
    def raw_lines(self) -> DataFrame:
        """One row per raw data line of the current deliveries."""
        return landing.current_lines(self.parsed_lines, self.current_files, self.batch_id, self.loaded_at, self.cfg)

    @cached_property
    def stg_sales(self) -> DataFrame:
        """Long sales of the current deliveries (same rows as unpivoting sales_raw)."""
        return landing.long_from_lines(self.raw_lines, self.cfg)

    # ---- staging ------------------------------------------------------------------------------

    @cached_property
    def stg_calendar(self) -> DataFrame:
        return cal.stg_calendar(self.src.calendar, self.cfg)

    @cached_property
    def stg_sell_prices(self) -> DataFrame:
        return prices.stg_sell_prices(self.src.sell_prices, self.cfg)

    # ---- intermediate -------------------------------------------------------------------------

    @cached_property
    def daily(self) -> DataFrame:
        """The daily panel including the internal load time (for the fact)."""
        return panel.daily_panel(self.raw_lines, self.stg_calendar, self.src.sell_prices, self.src.store_closures, self.cfg)

    @cached_property
    def int_sales_daily(self) -> DataFrame:
        return self.daily.select(*panel.PANEL_COLUMNS)

    @cached_property
    def series_days(self) -> DataFrame:
        """Sales per series and day; every forecast and backtest reads them, so they are written once."""
        return materialize_by(forecast.series_days(self.daily, self.cfg), "series_days", *self.cfg.series_keys)

    @cached_property
    def zero_run_days(self) -> DataFrame:
        return materialize_by(runs.zero_run_days(self.daily, self.cfg), "zero_run_days", *self.cfg.series_keys)

    @cached_property
    def stockout_runs(self) -> DataFrame:
        return runs.stockout_runs(self.zero_run_days, self.cfg)

    @cached_property
    def int_stockout_flags(self) -> DataFrame:
        return runs.int_stockout_flags(self.zero_run_days, self.cfg)

    # ---- marts --------------------------------------------------------------------------------

    @cached_property
    def dim_date(self) -> DataFrame:
        return cal.dim_date(self.stg_calendar, self.cfg)

    @cached_property
    def dim_date_state(self) -> DataFrame:
        return cal.dim_date_state(self.stg_calendar, self.cfg)

    @cached_property
    def dim_item(self) -> DataFrame:
        # Materialized, so that joins know how small it is and don't shuffle the fact.
        return materialize(star.dim_item(self._lines_with_sales), "dim_item")

    @cached_property
    def dim_store(self) -> DataFrame:
        return materialize(star.dim_store(self._lines_with_sales), "dim_store")

    @property
    def _lines_with_sales(self) -> DataFrame:
        """Lines with a row in the long sales."""
        return self.raw_lines.where(F.size("cells") > 0)

    @cached_property
    def fact_sales(self) -> DataFrame:
        return star.fact_sales(self.daily, self.int_stockout_flags, self.cfg)

    @cached_property
    def fact_on_read(self) -> DataFrame:
        """The same fact for readers of other columns than the stock-out flags.

        Zero-sale runs are part of its plan instead of a written table, so Spark leaves them out
        when no flag is read.
        """
        flags = runs.int_stockout_flags(runs.zero_run_days(self.daily, self.cfg), self.cfg)
        return star.fact_sales(self.daily, flags, self.cfg)

    def join_dimensions(self, fact: DataFrame) -> DataFrame:
        return star.obt_joined(fact, self.dim_date, self.dim_item, self.dim_store, self.dim_date_state)

    @cached_property
    def obt_joined(self) -> DataFrame:
        return self.join_dimensions(self.fact_sales)

    @cached_property
    def obt_sales(self) -> DataFrame:
        return star.obt_sales(self.obt_joined)
