"""Data-quality reports: one row per check as (check_name, affected, evaluated, pct[, detail]).

Checks of one report are computed as conditional counts in as few scans as possible
(one aggregate per source table), then stacked into rows.  ``pct`` is exact:
round(100 x affected / evaluated, 2) half up, NULL when nothing was evaluated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.config import DEFAULT_CONFIG, RetailConfig
from tillroll.functions.columns import day_number, full_match, is_month_day, pct
from tillroll.operators import diagnostics


def stack_checks(wide: DataFrame, checks: list[tuple[str, Column | str, Column | str]],
                 detail: dict[str, Column] | None = None) -> DataFrame:
    """Turn one wide row of counts into one row per check, in the given order."""
    items = []
    for name, affected, evaluated in checks:
        a = F.col(affected) if isinstance(affected, str) else affected
        e = F.col(evaluated) if isinstance(evaluated, str) else evaluated
        fields = [F.lit(name).alias("check_name"), a.cast("long").alias("affected"), e.cast("long").alias("evaluated")]
        if detail:
            fields.append(detail.get(name, F.lit(None)).cast("string").alias("detail"))
        items.append(F.struct(*fields))
    rows = wide.select(F.inline(F.array(*items)))
    rows = rows.withColumn("pct", pct("affected", "evaluated"))
    cols = ["check_name", "affected", "evaluated", "pct"] + (["detail"] if "detail" in rows.columns else [])
    return rows.select(*cols)


def _one_row(*frames: DataFrame) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.crossJoin(f)
    return out


# ---- completeness -------------------------------------------------------------------------------

def dq_completeness_loads(raw: DataFrame, stg_sales: DataFrame, log: DataFrame, calendar: DataFrame,
                          n_series: int | None = None, cfg: RetailConfig = DEFAULT_CONFIG) -> DataFrame:
    """Missing weeks, week size, log mismatch, series missing days, calendar gaps.

    ``n_series`` is the expected series per delivery; by default the number of
    distinct series in the long sales.
    """
    weeks = raw.select("week_idx").distinct().agg(
        F.max("week_idx").alias("max_week"), F.count(F.lit(1)).alias("n_weeks"))
    e = F.least(F.lit(cfg.days_per_week), F.lit(cfg.last_day) - F.col("week_idx") * cfg.days_per_week)
    per_week = stg_sales.groupBy("week_idx").agg(F.count(F.lit(1)).alias("rows"),
                                                 F.count_distinct("d").alias("days"))
    present = raw.select("week_idx").distinct().join(per_week, "week_idx", "left")
    if n_series is None:
        series = stg_sales.select("item_id", "store_id").distinct().agg(F.count(F.lit(1)).alias("n_series"))
    else:
        series = raw.sparkSession.range(1).select(F.lit(n_series).cast("long").alias("n_series"))
    week_size = present.crossJoin(series).agg(F.count_if(
        (F.coalesce("rows", F.lit(0)) != F.col("n_series") * e) | (F.coalesce("days", F.lit(0)) != e)
    ).alias("week_size"))

    raw_files = raw.groupBy("_source_file", "week_idx").agg(F.count(F.lit(1)).alias("raw_rows"))
    latest = diagnostics.latest_successful_load(log).select(
        F.col("source_file").alias("_source_file"), "rows_loaded")
    log_check = raw_files.join(latest, "_source_file", "left").agg(
        F.count_if(F.col("rows_loaded").isNull() | (F.col("rows_loaded") != F.col("raw_rows"))).alias("log_bad"),
        F.count(F.lit(1)).alias("raw_files"))

    all_days = stg_sales.select("d").distinct().agg(F.count(F.lit(1)).alias("n_days"))
    per_series = stg_sales.groupBy("item_id", "store_id").agg(F.count(F.lit(1)).alias("n_rows"))
    series_check = per_series.crossJoin(all_days).agg(
        F.count_if(F.col("n_rows") != F.col("n_days")).alias("series_bad"), F.count(F.lit(1)).alias("n_series_seen"))

    cal = calendar.agg(F.max(day_number("d")).alias("max_d"), F.count(F.lit(1)).alias("cal_rows"))
    wide = _one_row(weeks, week_size, log_check, series_check, cal)
    max_plus = F.coalesce(F.col("max_week") + 1, F.lit(0))
    return stack_checks(wide, [
        ("missing_weeks", max_plus - F.col("n_weeks"), max_plus),
        ("week_size", "week_size", "n_weeks"),
        ("log_mismatch", "log_bad", "raw_files"),
        ("series_missing_days", "series_bad", "n_series_seen"),
        ("calendar_gaps", F.col("max_d") - F.col("cal_rows"), "max_d"),
    ])


def dq_completeness_prices(daily: DataFrame, span: DataFrame, calendar: DataFrame,
                           cfg: RetailConfig = DEFAULT_CONFIG) -> DataFrame:
    """Pre-launch days, sales before launch, unpriced days, price week gaps, days without event."""
    k = list(cfg.series_keys)
    launch = span.select(*k, "launch_date")
    p = daily.select(*k, "date", "sales", "sell_price").join(launch, k)
    pre = F.col("date") < F.col("launch_date")
    after = F.col("date") >= F.col("launch_date")
    rows = p.agg(
        F.count(F.lit(1)).alias("p_rows"),
        F.count_if(pre).alias("pre"),
        F.count_if(F.col("sales") == 0).alias("p_zero"),
        F.count_if(pre & (F.col("sales") > 0)).alias("pre_selling"),
        F.count_if(after & F.col("sell_price").isNull()).alias("unpriced"),
        F.count_if(after).alias("launched"),
        F.count_if((F.col("sales") > 0) & F.col("sell_price").isNull()).alias("selling_unpriced"),
    )
    gaps = span.agg(F.count_if(F.col("gap_weeks") != 0).alias("gap_series"), F.count(F.lit(1)).alias("priced"))
    cal = calendar.agg(F.count_if(F.col("event_name_1").isNull()).alias("no_event"),
                       F.count(F.lit(1)).alias("cal_rows"))
    wide = _one_row(rows, gaps, cal)
    return stack_checks(wide, [
        ("pre_launch_days", "pre", "p_rows"),
        ("pre_launch_share_of_zeros", "pre", "p_zero"),
        ("sales_before_launch", "pre_selling", "pre"),
        ("unpriced_after_launch", "unpriced", "launched"),
        ("sales_without_price", "selling_unpriced", "p_rows"),
        ("price_week_gaps", "gap_series", "priced"),
        ("days_without_event", "no_event", "cal_rows"),
    ])


# ---- accuracy -----------------------------------------------------------------------------------

def _evidence(df: DataFrame, order: list[str], text: Column) -> Column:
    """Comma-separated evidence in the given order (the list is bounded by calendar x stores)."""
    return F.array_join(F.transform(
        F.array_sort(F.collect_list(F.struct(*[F.col(c) for c in order], text.alias("_t")))),
        lambda s: s["_t"]), ", ")


def dq_accuracy_volume(daily: DataFrame, closures: DataFrame, cfg: RetailConfig = DEFAULT_CONFIG) -> DataFrame:
    """Low chain days, store closures, low store days, spike series and spike days, with evidence."""
    chain = diagnostics.chain_day_rolling_median(daily, cfg)
    low = chain.where(F.col("units") < F.col("rolling_median") * cfg.low_day_ratio)
    chain_agg = chain.agg(F.count(F.lit(1)).alias("chain_days"))
    low_agg = low.agg(
        F.count(F.lit(1)).alias("low"),
        F.count_if(~is_month_day("date", cfg.closed_days)).alias("low_not_xmas"),
        _evidence(low, ["date"], F.format_string("%s (%d u)", F.date_format("date", "yyyy-MM-dd"), F.col("units")))
        .alias("low_detail"))

    store = diagnostics.store_day_rolling_median(daily, cfg)
    not_xmas = ~is_month_day("date", cfg.closed_days)
    closed = store.where((F.col("units") < F.col("rolling_median") * cfg.low_day_ratio) & not_xmas)
    store_agg = store.agg(
        F.count(F.lit(1)).alias("store_days"),
        F.count_if((F.col("units") < F.col("rolling_median") * cfg.store_low_ratio) & not_xmas).alias("store_low"))
    closed_agg = closed.agg(
        F.count(F.lit(1)).alias("closed"),
        _evidence(closed, ["date", "store_id"], F.format_string(
            "%s %s (%d u)", F.col("store_id"), F.date_format("date", "yyyy-MM-dd"), F.col("units")))
        .alias("closed_detail"))

    stats = diagnostics.series_stats(daily, cfg).agg(
        F.count_if("has_spike").alias("spike_series"), F.count(F.lit(1)).alias("series"))
    rows = daily.agg(F.count_if("is_sales_spike").alias("spike_days"), F.count(F.lit(1)).alias("rows"))
    wide = _one_row(chain_agg, low_agg, store_agg, closed_agg, stats, rows)
    detail = {
        "chain_low_days": F.when(F.col("low") > 0, F.col("low_detail")),
        "store_closure_days": F.when(F.col("closed") > 0, F.col("closed_detail")),
    }
    return stack_checks(wide, [
        ("chain_low_days", "low", "chain_days"),
        ("chain_low_days_not_christmas", "low_not_xmas", "low"),
        ("store_closure_days", "closed", "store_days"),
        ("store_low_days", "store_low", "store_days"),
        ("series_with_spike", "spike_series", "series"),
        ("spike_days", "spike_days", "rows"),
    ], detail)


def dq_accuracy_prices(prices: DataFrame, cfg: RetailConfig = DEFAULT_CONFIG) -> DataFrame:
    """Outlier, one-cent and odd-cent prices over price rows with a price (repeats included)."""
    from tillroll.operators.prices import price_flags
    flags = price_flags(prices, cfg)
    wide = flags.agg(F.count_if("is_outlier").alias("outliers"), F.count_if("is_penny").alias("pennies"),
                     F.count_if("is_odd_cent").alias("odd"), F.count(F.lit(1)).alias("n"))
    none = F.lit(None).cast("string")
    return stack_checks(wide, [
        ("price_outliers", "outliers", "n"),
        ("penny_prices", "pennies", "n"),
        ("odd_cent_prices", "odd", "n"),
    ], {"price_outliers": none, "penny_prices": none, "odd_cent_prices": none})


# ---- consistency --------------------------------------------------------------------------------

def dq_consistency(stg_sales: DataFrame, prices: DataFrame, cfg: RetailConfig = DEFAULT_CONFIG) -> DataFrame:
    """Id composition, hierarchy prefixes and parents, catalog completeness, sales vs prices."""
    k = list(cfg.series_keys)
    r = diagnostics.id_tuples(stg_sales, cfg)
    composed = F.concat(F.col("item_id"), F.lit("_"), F.col("store_id"), F.lit(cfg.id_suffix))
    prefixes = (~F.col("item_id").startswith(F.concat(F.col("dept_id"), F.lit("_")))
                | ~F.col("dept_id").startswith(F.concat(F.col("cat_id"), F.lit("_")))
                | ~F.col("store_id").startswith(F.concat(F.col("state_id"), F.lit("_"))))
    r_agg = r.agg(F.count_if(F.col("id") != composed).alias("bad_id"),
                  F.count_if(prefixes).alias("bad_prefix"), F.count(F.lit(1)).alias("r"))

    def many(child: str, parent: str, label: str) -> DataFrame:
        per = r.where(F.col(child).isNotNull()).groupBy(child).agg(F.count_distinct(parent).alias("_n"))
        return per.agg(F.count_if(F.col("_n") > 1).alias(f"{label}_many"), F.count(F.lit(1)).alias(f"{label}s"))

    items = r.select("item_id").where(F.col("item_id").isNotNull()).distinct().agg(
        F.count(F.lit(1)).alias("n_items"))
    per_store = r.where(F.col("store_id").isNotNull()).groupBy("store_id").agg(
        F.count_distinct("item_id").alias("_n"))
    catalog = per_store.crossJoin(items).agg(F.count_if(F.col("_n") != F.col("n_items")).alias("incomplete"),
                                             F.count(F.lit(1)).alias("catalog_stores"))
    s = stg_sales.select(*k).distinct()
    p = prices.select(*k).distinct()
    no_prices = s.join(p, k, "left_anti").agg(F.count(F.lit(1)).alias("no_prices"))
    no_sales = p.join(s, k, "left_anti").agg(F.count(F.lit(1)).alias("no_sales"))
    n_s = s.agg(F.count(F.lit(1)).alias("sales_series"))
    n_p = p.agg(F.count(F.lit(1)).alias("price_pairs"))
    wide = _one_row(r_agg, many("item_id", "dept_id", "item"), many("dept_id", "cat_id", "dept"),
                    many("store_id", "state_id", "store"), catalog, no_prices, no_sales, n_s, n_p)
    return stack_checks(wide, [
        ("id_composition", "bad_id", "r"),
        ("hierarchy_prefixes", "bad_prefix", "r"),
        ("item_many_depts", "item_many", "items"),
        ("dept_many_cats", "dept_many", "depts"),
        ("store_many_states", "store_many", "stores"),
        ("incomplete_catalog", "incomplete", "catalog_stores"),
        ("series_without_prices", "no_prices", "sales_series"),
        ("prices_without_series", "no_sales", "price_pairs"),
    ])


# ---- validity -----------------------------------------------------------------------------------

def dq_validity_sales(stg_sales: DataFrame, prices: DataFrame, cfg: RetailConfig = DEFAULT_CONFIG) -> DataFrame:
    """Sign, NULLs, day format and range, week, hierarchy codes, price sign and week-code format."""
    dn = day_number("d")
    s = stg_sales.agg(
        F.count_if(F.col("sales") < 0).alias("neg"),
        F.count_if(F.col("sales").isNull()).alias("nulls"),
        F.count_if(F.col("d").isNotNull() & ~full_match("d", "d_[0-9]+")).alias("bad_format"),
        F.count_if((dn < 1) | (dn > cfg.last_day)).alias("bad_range"),
        F.count_if(F.col("week_idx") != F.floor((dn - 1) / cfg.days_per_week)).alias("bad_week"),
        F.count(F.lit(1)).alias("rows"),
    )
    r = diagnostics.id_tuples(stg_sales, cfg)

    def bad(col: str, test: Column) -> Column:
        return F.coalesce(F.col(col).isNotNull() & ~test, F.lit(False))

    codes = (bad("item_id", full_match("item_id", "[A-Z]+_[0-9]+_[0-9]{3}"))
             | bad("store_id", full_match("store_id", "[A-Z]{2}_[0-9]+"))
             | bad("cat_id", F.col("cat_id").isin(*cfg.categories))
             | bad("state_id", F.col("state_id").isin(*cfg.states)))
    r_agg = r.agg(F.count_if(codes).alias("bad_codes"), F.count(F.lit(1)).alias("r"))
    week_code = full_match(F.col("wm_yr_wk").cast("string"), "1[0-9]{2}(0[1-9]|[1-4][0-9]|5[0-3])")
    p = prices.agg(
        F.count_if(F.col("sell_price").isNull() | (F.col("sell_price") <= 0)).alias("bad_price"),
        F.count_if(F.col("wm_yr_wk").isNotNull() & ~week_code).alias("bad_week_code"),
        F.count(F.lit(1)).alias("price_rows"))
    wide = _one_row(s, r_agg, p)
    return stack_checks(wide, [
        ("negative_sales", "neg", "rows"),
        ("null_sales", "nulls", "rows"),
        ("day_format", "bad_format", "rows"),
        ("day_range", "bad_range", "rows"),
        ("week_mismatch", "bad_week", "rows"),
        ("hierarchy_codes", "bad_codes", "r"),
        ("price_not_positive", "bad_price", "price_rows"),
        ("week_code_format", "bad_week_code", "price_rows"),
    ])


def dq_validity_calendar(calendar: DataFrame, cfg: RetailConfig = DEFAULT_CONFIG) -> DataFrame:
    """Date, weekday, SNAP domain, event-type domain and event name/type pairing."""
    dn = day_number("d")
    expected = F.date_add(F.lit(cfg.origin), dn - 1)
    snaps = [F.col(f"snap_{s.lower()}") for s in cfg.states]
    snap_bad = F.lit(False)
    for c in snaps:
        snap_bad = snap_bad | F.coalesce(~c.isin(0, 1), F.lit(False))
    type_bad = F.lit(False)
    pair_bad = F.lit(False)
    for i in (1, 2):
        t, n = F.col(f"event_type_{i}"), F.col(f"event_name_{i}")
        type_bad = type_bad | F.coalesce(t.isNotNull() & ~t.isin(*cfg.event_types), F.lit(False))
        pair_bad = pair_bad | (n.isNull() != t.isNull())
    wide = calendar.agg(
        F.count_if(F.col("date") != expected).alias("bad_date"),
        F.count_if(F.substring("weekday", 1, 3) != F.date_format("date", "EEE")).alias("bad_weekday"),
        F.count_if(snap_bad).alias("bad_snap"),
        F.count_if(type_bad).alias("bad_type"),
        F.count_if(pair_bad).alias("bad_pair"),
        F.count(F.lit(1)).alias("rows"),
    )
    return stack_checks(wide, [
        ("date_mismatch", "bad_date", "rows"),
        ("weekday_mismatch", "bad_weekday", "rows"),
        ("snap_domain", "bad_snap", "rows"),
        ("event_type_domain", "bad_type", "rows"),
        ("event_null_pairing", "bad_pair", "rows"),
    ])
