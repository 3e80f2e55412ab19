"""Forecast baselines and backtest metrics over rolling origins.

Training and scoring use trading days only (pre-launch, Christmas and closure days
are excluded; spike days are kept).  Every baseline is a per-series aggregate or a
shifted equi-join on (series, day), so the work is partitioned by series and grows
linearly with it; the cut table (cuts x horizon days) is a fixed-size parameter
table and is broadcast.

Croston with the Syntetos-Boylan correction is computed in closed form: exponential
smoothing of sizes and intervals over the m positive days is a weighted sum with
weights (1-a)^(m-1) for the first event and a(1-a)^(m-j) for event j, so it is a
window aggregate rather than a sequential loop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.config import DEFAULT_CONFIG, RetailConfig

SCORED_COLUMNS = ("item_id", "store_id", "cut_start", "d_num", "method", "forecast", "actual")


def _cut_array(cfg: RetailConfig):
    """The (cut, test day, step) parameter rows as a literal array (cuts x horizon, fixed size)."""
    return F.array(*[F.struct(F.lit(c).alias("cut_start"), F.lit(c + h).alias("d_num"),
                              F.lit(h + 1).alias("horizon_step"))
                     for c in cfg.cut_starts for h in range(cfg.horizon)])


def rolling_origin_cuts(calendar: DataFrame, cfg: RetailConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per cut and test day present in the calendar, with its horizon step."""
    from tillroll.functions.columns import day_number
    days = calendar.select(day_number("d").alias("d_num")).where(F.col("d_num").isNotNull()).distinct()
    cuts = calendar.sparkSession.range(1).select(F.inline(_cut_array(cfg)))
    return cuts.join(F.broadcast(days), "d_num").select("cut_start", "d_num", "horizon_step")


def cut_days(spark: SparkSession, cfg: RetailConfig = DEFAULT_CONFIG) -> DataFrame:
    """The (cut, test day, step) parameter table."""
    return spark.range(1).select(F.inline(_cut_array(cfg)))


def series_days(daily: DataFrame, cfg: RetailConfig = DEFAULT_CONFIG) -> DataFrame:
    """Sales per series and day (repeated rows summed) and whether the day is usable."""
    k = list(cfg.series_keys)
    ok = ~F.col("is_pre_launch") & ~F.col("is_christmas_closed") & ~F.col("is_store_closed")
    return daily.groupBy(*k, "d_num").agg(
        F.sum("sales").cast("long").alias("sales"),
        F.bool_and(ok).alias("usable"),
        F.max("sell_price").alias("sell_price"),
    )


def on_days(rows: DataFrame, cfg: RetailConfig, first: int = 0, last: int | None = None) -> DataFrame:
    """Rows of the days ``first`` to ``last`` after any cut, so that joins sort these days only.

    By default the test days.
    """
    last = cfg.horizon - 1 if last is None else last
    return rows.where(F.col("d_num").isin(sorted({c + n for c in cfg.cut_starts for n in range(first, last + 1)})))


def _grid(days: DataFrame, cuts: DataFrame, cfg: RetailConfig) -> DataFrame:
    """Every series x cut x test day (generated per series), with the actual (NULL when absent)."""
    k = list(cfg.series_keys)
    grid = days.select(*k).distinct().select(*k, F.inline(_cut_array(cfg))).drop("horizon_step")
    actual = on_days(days, cfg).select(*k, "d_num", F.col("sales").alias("actual"), "usable")
    return grid.join(actual, [*k, "d_num"], "left")


def _with_cuts(df: DataFrame, cfg: RetailConfig) -> DataFrame:
    """Each row once per cut, as ``cut_start``."""
    return df.withColumn("cut_start", F.explode(F.array(*[F.lit(c) for c in cfg.cut_starts])))


def forecast_mean(days: DataFrame, cuts: DataFrame, cfg: RetailConfig = DEFAULT_CONFIG) -> DataFrame:
    """Zero control and flat trailing means over the usable days of the last N days before each cut."""
    k = list(cfg.series_keys)
    longest = max(cfg.mean_windows)
    windows = _with_cuts(days.where(F.col("usable")), cfg).where(
        (F.col("d_num") < F.col("cut_start")) & (F.col("d_num") >= F.col("cut_start") - longest))
    means = windows.groupBy(*k, "cut_start").agg(*[
        F.avg(F.when(F.col("d_num") >= F.col("cut_start") - n, F.col("sales"))).alias(f"mean_{n}")
        for n in cfg.mean_windows])
    grid = _grid(days, cuts, cfg).join(means, [*k, "cut_start"], "left")
    methods = [F.struct(F.lit("zero").alias("method"), F.lit(0.0).alias("forecast"))] + [
        F.struct(F.lit(f"mean_{n}").alias("method"), F.col(f"mean_{n}").cast("double").alias("forecast"))
        for n in cfg.mean_windows]
    return grid.select(*k, "cut_start", "d_num", "actual", "usable", F.inline(F.array(*methods))) \
        .select(*SCORED_COLUMNS, "usable")


def forecast_shifted(days: DataFrame, cuts: DataFrame, source_day, method: str,
                     cfg: RetailConfig = DEFAULT_CONFIG, valid=None, source: DataFrame | None = None) -> DataFrame:
    """Forecast = sales on a source day computed from (cut_start, d_num); NULL when absent.

    ``source`` may hold the rows of ``days`` on source days only.
    """
    k = list(cfg.series_keys)
    grid = _grid(days, cuts, cfg).withColumn("_src", source_day)
    src = (days if source is None else source).select(*k, F.col("d_num").alias("_src"), F.col("sales").cast("double").alias("forecast"))
    out = grid.join(src, [*k, "_src"], "left")
    forecast = F.col("forecast") if valid is None else F.when(valid, F.col("forecast"))
    return out.select(*k, "cut_start", "d_num", F.lit(method).alias("method"), forecast.alias("forecast"),
                      "actual", "usable")


def forecast_seasonal_naive(days: DataFrame, cuts: DataFrame, cfg: RetailConfig = DEFAULT_CONFIG) -> DataFrame:
    """Repeat the last observed week before the cut."""
    p = cfg.seasonal_period
    src = F.col("cut_start") - p + F.pmod(F.col("d_num") - F.col("cut_start"), F.lit(p))
    return forecast_shifted(days, cuts, src, "weekly_naive", cfg, source=on_days(days, cfg, -p, -1))


def forecast_last_year(days: DataFrame, cuts: DataFrame, cfg: RetailConfig = DEFAULT_CONFIG) -> DataFrame:
    """Sales on the same weekday 364 days earlier."""
    lag = cfg.last_year_lag
    return forecast_shifted(days, cuts, F.col("d_num") - lag, "last_year", cfg, valid=F.col("d_num") > lag,
                            source=on_days(days, cfg, -lag, cfg.horizon - 1 - lag))


def croston_levels(days: DataFrame, cuts: DataFrame, cfg: RetailConfig = DEFAULT_CONFIG) -> DataFrame:
    """Smoothed size z and interval p per series and cut (closed form of the recursion)."""
    k = list(cfg.series_keys)
    a = cfg.croston_alpha
    usable = days.where(F.col("usable") & (F.col("d_num") < max(cfg.cut_starts))).select(*k, "d_num", "sales")
    order, whole = Window.partitionBy(*k).orderBy("d_num"), Window.partitionBy(*k)
    # The events before a cut are the first ones of the series: one order serves all cuts.
    ev = (usable.withColumn("pos", F.row_number().over(order))
          .where(F.col("sales") > 0)
          .withColumn("j", F.row_number().over(order))
          .withColumn("prev_pos", F.lag("pos").over(order))
          .select("*", *[F.count_if(F.col("d_num") < c).over(whole).alias(f"m_{c}") for c in cfg.cut_starts]))
    # Interval fed to the smoother: the first event's position, then gaps between events;
    # the interval counter starts at 1 on the first event, so the second gap is one longer.
    q = (F.when(F.col("j") == 1, F.col("pos"))
         .when(F.col("j") == 2, F.col("pos") - F.col("prev_pos") + 1)
         .otherwise(F.col("pos") - F.col("prev_pos")))

    def weight(c: int) -> Column:
        m = F.col(f"m_{c}")
        return F.when(F.col("d_num") < c, F.when(F.col("j") == 1, F.pow(F.lit(1 - a), m - 1))
                      .otherwise(F.lit(a) * F.pow(F.lit(1 - a), m - F.col("j"))))

    levels = ev.select(*k, "sales", q.alias("q"), *[weight(c).alias(f"w_{c}") for c in cfg.cut_starts]).groupBy(*k).agg(
        *[F.sum(F.col(f"w_{c}") * F.col(x)).alias(f"{x}_{c}") for c in cfg.cut_starts for x in ("sales", "q")])
    return levels.select(*k, F.inline(F.array(*[
        F.struct(F.lit(c).alias("cut_start"), F.col(f"sales_{c}").alias("z"), F.col(f"q_{c}").alias("p"))
        for c in cfg.cut_starts]))).where(F.col("z").isNotNull())


def forecast_croston_sba(days: DataFrame, cuts: DataFrame, cfg: RetailConfig = DEFAULT_CONFIG) -> DataFrame:
    """Croston-SBA flat forecast (1 - a/2) z / p; 0 for a series that never sold before the cut."""
    k = list(cfg.series_keys)
    levels = croston_levels(days, cuts, cfg)
    grid = _grid(days, cuts, cfg).join(levels, [*k, "cut_start"], "left")
    f = F.coalesce((1 - cfg.croston_alpha / 2) * F.col("z") / F.col("p"), F.lit(0.0))
    return grid.select(*k, "cut_start", "d_num", F.lit("croston_sba").alias("method"),
                       f.cast("double").alias("forecast"), "actual", "usable")


def all_forecasts(days: DataFrame, cuts: DataFrame, cfg: RetailConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every baseline for every series, cut and test day, built on one grid.

    The grid (series x cut x day, with actuals) is joined once to each per-series
    feature: trailing means and Croston levels per cut, and the sales of the seasonal
    and last-year source days.  The same rows as the union of the single forecasts.
    """
    k = list(cfg.series_keys)
    p, lag = cfg.seasonal_period, cfg.last_year_lag
    longest = max(cfg.mean_windows)
    windows = _with_cuts(days.where(F.col("usable")), cfg).where(
        (F.col("d_num") < F.col("cut_start")) & (F.col("d_num") >= F.col("cut_start") - longest))
    means = windows.groupBy(*k, "cut_start").agg(*[
        F.avg(F.when(F.col("d_num") >= F.col("cut_start") - n, F.col("sales"))).alias(f"mean_{n}")
        for n in cfg.mean_windows])
    levels = croston_levels(days, cuts, cfg)
    week_before, year_before = (
        on_days(days, cfg, first, last).select(*k, "d_num", F.col("sales").cast("double").alias("_s"))
        for first, last in ((-p, -1), (-lag, cfg.horizon - 1 - lag)))
    grid = (_grid(days, cuts, cfg)
            .join(means, [*k, "cut_start"], "left")
            .join(levels, [*k, "cut_start"], "left")
            .withColumn("_naive_day", F.col("cut_start") - p + F.pmod(F.col("d_num") - F.col("cut_start"), F.lit(p)))
            .withColumn("_ly_day", F.col("d_num") - lag))
    grid = (grid
            .join(week_before.select(*k, F.col("d_num").alias("_naive_day"), F.col("_s").alias("_naive")),
                  [*k, "_naive_day"], "left")
            .join(year_before.select(*k, F.col("d_num").alias("_ly_day"), F.col("_s").alias("_ly")),
                  [*k, "_ly_day"], "left"))
    croston = F.coalesce((1 - cfg.croston_alpha / 2) * F.col("z") / F.col("p"), F.lit(0.0))
    methods = ([F.struct(F.lit("zero").alias("method"), F.lit(0.0).alias("forecast"))]
               + [F.struct(F.lit(f"mean_{n}").alias("method"), F.col(f"mean_{n}").cast("double").alias("forecast"))
                  for n in cfg.mean_windows]
               + [F.struct(F.lit("weekly_naive").alias("method"), F.col("_naive").alias("forecast")),
                  F.struct(F.lit("last_year").alias("method"),
                           F.when(F.col("d_num") > lag, F.col("_ly")).alias("forecast")),
                  F.struct(F.lit("croston_sba").alias("method"), croston.cast("double").alias("forecast"))])
    return grid.select(*k, "cut_start", "d_num", "actual", "usable", F.inline(F.array(*methods))) \
        .select(*SCORED_COLUMNS, "usable")


def scored(forecasts: DataFrame, cuts: DataFrame) -> DataFrame:
    """Rows that count in scoring: actual and forecast present and the day usable."""
    steps = F.broadcast(cuts.select("cut_start", "d_num", "horizon_step"))
    return forecasts.where(F.col("actual").isNotNull() & F.col("forecast").isNotNull()
                           & F.coalesce(F.col("usable"), F.lit(False))).join(steps, ["cut_start", "d_num"])


def _wape(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.try_divide(F.sum(F.abs(F.col("forecast") - F.col("actual"))), F.sum("actual").cast("double"))
        .alias("wape"))


def wape_by_cut(rows: DataFrame, cfg: RetailConfig = DEFAULT_CONFIG) -> DataFrame:
    """Pooled WAPE per cut and method at series-day, 7-day-block and chain-day level."""
    k = list(cfg.series_keys)
    sd = _wape(rows, ["cut_start", "method"]).withColumn("level", F.lit("series_day"))
    blocks = rows.withColumn("block", F.floor((F.col("horizon_step") - 1) / cfg.block_days)) \
        .groupBy(*k, "cut_start", "method", "block").agg(F.sum("forecast").alias("forecast"),
                                                         F.sum("actual").alias("actual"))
    b7 = _wape(blocks, ["cut_start", "method"]).withColumn("level", F.lit(f"block_{cfg.block_days}"))
    totals = rows.groupBy("cut_start", "method", "d_num").agg(F.sum("forecast").alias("forecast"),
                                                            F.sum("actual").alias("actual"))
    td = _wape(totals, ["cut_start", "method"]).withColumn("level", F.lit("total_day"))
    wz = sd.unionByName(b7).unionByName(td)
    # A cut whose actuals sum to zero has no WAPE.
    return wz.withColumn("wape", F.when(~F.isnan("wape"), F.col("wape")))


def backtest_wape(rows: DataFrame, cfg: RetailConfig = DEFAULT_CONFIG) -> DataFrame:
    by_cut = wape_by_cut(rows, cfg)
    return by_cut.groupBy("method", "level").agg(F.avg("wape").cast("double").alias("wape"))


def bias_by_method(rows: DataFrame) -> DataFrame:
    per_cut = rows.groupBy("cut_start", "method").agg(
        F.try_divide(F.sum("forecast") - F.sum("actual"), F.sum("actual").cast("double")).alias("bias"))
    return per_cut.groupBy("method").agg(F.avg("bias").cast("double").alias("bias"))


def backtest_bias_skill(rows: DataFrame, cfg: RetailConfig = DEFAULT_CONFIG) -> DataFrame:
    """Bias per method and skill of each method against each baseline (series-day WAPE)."""
    w = backtest_wape(rows, cfg).where(F.col("level") == "series_day").select("method", "wape")
    bias = bias_by_method(rows)
    pairs = w.alias("m").crossJoin(w.alias("b"))
    skill = F.when((F.col("b.wape") != 0) & F.col("b.wape").isNotNull(),
                   1 - F.col("m.wape") / F.col("b.wape"))
    out = pairs.select(F.col("m.method").alias("method"), F.col("b.method").alias("baseline"),
                       skill.cast("double").alias("skill"))
    return out.join(bias, "method", "left").select("method", "baseline", "bias", "skill")


def baseline_leaderboard(rows: DataFrame, cfg: RetailConfig = DEFAULT_CONFIG) -> DataFrame:
    """All baselines against all metrics, ranked by series-day WAPE (ties share the lower rank)."""
    w = backtest_wape(rows, cfg)
    wide = w.groupBy("method").pivot("level", ["series_day", f"block_{cfg.block_days}", "total_day"]) \
        .agg(F.first("wape"))
    wide = wide.select("method", F.col("series_day").alias("wape_series_day"),
                       F.col(f"block_{cfg.block_days}").alias("wape_block_7"),
                       F.col("total_day").alias("wape_total_day"))
    out = wide.join(bias_by_method(rows), "method", "left")
    rank = F.rank().over(Window.orderBy(F.col("wape_series_day").asc_nulls_last()))
    return out.withColumn("rank", rank.cast("int"))


def backtest_wrmsse(rows: DataFrame, days: DataFrame, cfg: RetailConfig = DEFAULT_CONFIG) -> DataFrame:
    """Revenue-weighted RMSSE per method at series level, averaged over cuts.

    Scale: mean squared day-over-day change of usable training sales from the first
    sale.  Weight: the series' share of revenue in the 28 days before the cut.
    """
    k = list(cfg.series_keys)
    train = _with_cuts(days.where(F.col("usable")), cfg).where(F.col("d_num") < F.col("cut_start"))
    w = Window.partitionBy(*k, "cut_start").orderBy("d_num")
    first = F.min(F.when(F.col("sales") > 0, F.col("d_num"))).over(Window.partitionBy(*k, "cut_start"))
    diffs = train.withColumn("_first", first).where(F.col("d_num") >= F.col("_first")) \
        .withColumn("_d", F.col("sales") - F.lag("sales").over(w))
    scale = diffs.groupBy(*k, "cut_start").agg(F.avg(F.col("_d") * F.col("_d")).alias("scale"))
    recent = train.where(F.col("d_num") >= F.col("cut_start") - cfg.horizon) \
        .groupBy(*k, "cut_start").agg(F.sum(F.col("sales") * F.col("sell_price")).alias("rev"))
    # As doubles: a decimal quotient would round the share of a small series to zero.
    weights = recent.withColumn("weight", F.try_divide(
        F.col("rev").cast("double"), F.sum("rev").over(Window.partitionBy("cut_start")).cast("double")))
    mse = rows.groupBy(*k, "cut_start", "method").agg(
        F.avg((F.col("forecast") - F.col("actual")) ** 2).alias("mse"))
    per = mse.join(scale, [*k, "cut_start"]).join(weights, [*k, "cut_start"]) \
        .where((F.col("scale") > 0) & F.col("weight").isNotNull())
    per_cut = per.groupBy("cut_start", "method").agg(
        F.sum(F.col("weight") * F.sqrt(F.col("mse") / F.col("scale"))).alias("wrmsse"))
    return per_cut.groupBy("method").agg(F.avg("wrmsse").cast("double").alias("wrmsse"),
                                         F.count(F.lit(1)).cast("long").alias("cuts"))


def censoring_sensitivity(forecasts: DataFrame, cuts: DataFrame, flags: DataFrame, daily: DataFrame,
                          cfg: RetailConfig = DEFAULT_CONFIG) -> DataFrame:
    """Series-day WAPE and bias per method with suspected stock-out days included, excluded or imputed.

    Imputed replaces the actual of a flagged day with its run's local demand rate
    (kept as is when the rate is unknown).
    """
    k = list(cfg.series_keys)
    day_nums = on_days(daily, cfg).select(*k, "date", "d_num").distinct()
    flagged = flags.join(day_nums, [*k, "date"]).groupBy(*k, "d_num").agg(F.max("local_rate").alias("rate"),
                                                                          F.lit(True).alias("_flag"))
    rows = scored(forecasts, cuts).join(flagged, [*k, "d_num"], "left")
    is_flag = F.coalesce(F.col("_flag"), F.lit(False))
    actual = F.col("actual").cast("double")
    treatments = {"included": actual, "excluded": F.when(~is_flag, actual),
                  "imputed": F.when(is_flag & F.col("rate").isNotNull(), F.col("rate")).otherwise(actual)}
    # One pass over the scored rows serves all treatments.
    treated = rows.select("cut_start", "method", "forecast", F.inline(F.array(*[
        F.struct(F.lit(name).alias("treatment"), value.alias("actual")) for name, value in treatments.items()]))) \
        .where(F.col("actual").isNotNull())
    by_cut = treated.groupBy("treatment", "cut_start", "method").agg(
        F.try_divide(F.sum(F.abs(F.col("forecast") - F.col("actual"))), F.sum("actual")).alias("wape"),
        F.try_divide(F.sum("forecast") - F.sum("actual"), F.sum("actual")).alias("bias"),
        F.count(F.lit(1)).alias("n"))
    return by_cut.groupBy("method", "treatment").agg(
        F.avg(F.when(~F.isnan("wape"), F.col("wape"))).alias("wape_series_day"), F.avg("bias").alias("bias"),
        F.sum("n").cast("long").alias("scored_rows"))
