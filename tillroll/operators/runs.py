"""Stock-out detection from runs of zero sales.

Per series, on trading days only (pre-launch, Christmas and closure days are removed
and neither break nor count toward a run), from the first positive sale on:

1. trailing (56 rows) and expanding history *before* each day, earlier zeros included;
2. maximal runs of consecutive zero-sale days (gaps and islands on the day sequence);
3. at each run's first day, a local rate and a negative-binomial shape;
4. a conservative rule (high rate, long run) and a probabilistic rule
   (P(no sale for L days) below a p-value under NB or Poisson demand).

Everything is a chain of windows partitioned by the series, so it needs one shuffle
on the series key; series length is bounded by the calendar, so no task holds more
than one series' few thousand days per key.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.config import DEFAULT_CONFIG, RetailConfig
from tillroll.operators.panel import usable


def zero_run_days(daily: DataFrame, cfg: RetailConfig = DEFAULT_CONFIG) -> DataFrame:
    """Zero-sale trading days with their run, run context and both verdicts.

    Every window shares one partitioning (the series) and one ordering (day, then
    sales as a tie-break for repeated rows), so the detection needs one shuffle, one
    sort, and one more sort of the zero days for the run ends.  Runs are consecutive day
    sequence numbers, so a run's start and end come from running frames instead of a
    second grouping and join.
    """
    k = list(cfg.series_keys)
    trading = usable(daily).select(*k, "d_num", "date", "sales")
    order = Window.partitionBy(*k).orderBy("d_num", "sales")
    whole = Window.partitionBy(*k)
    seq = trading.withColumn("seq", F.row_number().over(order))
    first_sale = F.min(F.when(F.col("sales") > 0, F.col("seq"))).over(whole)
    active = seq.withColumn("_first", first_sale).where(F.col("seq") >= F.col("_first"))

    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    sums = active.select(
        *k, "d_num", "seq", "date", "sales",
        F.sum("sales").over(earlier).alias("s1"),
        F.sum(F.col("sales") * F.col("sales")).over(earlier).alias("s2"),
        F.count("sales").over(earlier).alias("n"),
    )
    # The trailing history is a difference of running sums; a frame that slides would be
    # added up anew for every row.
    def trailing(total: str) -> Column:
        return F.col(total) - F.coalesce(F.lag(total, cfg.trailing_rows).over(order), F.lit(0))

    hist = sums.select(*k, "d_num", "seq", "date", "sales", F.struct(
        trailing("s1").alias("units_56"), trailing("n").alias("days_56"), "s1", "s2", "n").alias("h"))
    # A zero day starts a run when the previous trading day sold (or there is none) and
    # ends it when the next one sold; computed in the same ordered window as the history.
    prev_sales = F.lag("sales").over(order)
    next_sales = F.lead("sales").over(order)
    marked = hist.select(*k, "d_num", "seq", "date", "sales", "h",
                         (prev_sales.isNull() | (prev_sales != 0)).alias("is_run_start"),
                         (next_sales.isNull() | (next_sales != 0)).alias("_is_end")) \
        .where(F.col("sales") == 0)
    # Running frames only: the nearest start at or before a day, and (over the reversed
    # sequence) the nearest end at or after it.  A frame reaching to the partition's end
    # would be re-evaluated for every row.
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    back = Window.partitionBy(*k).orderBy(F.col("seq").desc()) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    runs = marked.select(
        *k, "seq", "date", "is_run_start",
        F.max(F.when(F.col("is_run_start"), F.struct("seq", "date", "h"))).over(upto).alias("_start"),
        F.min(F.when(F.col("_is_end"), F.struct("seq", "date"))).over(back).alias("_end"),
    )
    scored = runs.select(
        *k, "date", "is_run_start",
        F.col("_start.date").alias("run_start_date"),
        F.col("_end.date").alias("run_end_date"),
        (F.col("_end.seq") - F.col("_start.seq") + 1).cast("long").alias("run_length"),
        F.col("_start.h").alias("h"),
    )
    lam = F.when(F.col("h.days_56") >= cfg.min_history, F.try_divide(F.col("h.units_56"), F.col("h.days_56")))
    m = F.try_divide(F.col("h.s1"), F.col("h.n"))
    v = F.try_divide(F.col("h.s2"), F.col("h.n")) - m * m
    # Returns can cancel all sales; a mean of exactly zero leaves no shape to estimate.
    nb_k = F.when((m != 0) & (v > m * cfg.overdispersion), F.try_divide(m * m, v - m))
    scored = scored.withColumn("local_rate", lam.cast("double")).withColumn("nb_k", nb_k.cast("double"))
    ln_p0 = F.when(F.col("nb_k").isNull(), -F.col("local_rate")).otherwise(
        -F.col("nb_k") * F.log1p(F.col("local_rate") / F.col("nb_k")))
    length = F.col("run_length")
    conservative = (F.col("local_rate") >= cfg.conservative_min_rate) & (length >= cfg.conservative_min_run)
    nb = (length >= cfg.nb_min_run) & (length * ln_p0 < math.log(cfg.nb_p_value))
    return scored.select(
        *k, "date", "is_run_start", "run_start_date", "run_end_date", "run_length", "local_rate", "nb_k",
        F.coalesce(conservative, F.lit(False)).alias("is_conservative"),
        F.coalesce(nb, F.lit(False)).alias("is_nb"),
    )


def stockout_runs(zero_days: DataFrame, cfg: RetailConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per zero-sale run with its demand history and both verdicts."""
    k = list(cfg.series_keys)
    return zero_days.where(F.col("is_run_start")).select(
        *k, "run_start_date", "run_end_date", "run_length", "local_rate", "nb_k", "is_conservative", "is_nb")


def int_stockout_flags(zero_days: DataFrame, cfg: RetailConfig = DEFAULT_CONFIG) -> DataFrame:
    """Sparse flag table: days inside runs flagged by either rule, with run context.

    One row per series and date: repeated rows of one day lie in the same run and
    carry the same context, so they collapse to one flag row (partial aggregation).
    """
    k = list(cfg.series_keys)
    return zero_days.where(F.col("is_conservative") | F.col("is_nb")).select(
        *k, "date",
        F.col("is_conservative").alias("is_suspected_stockout_conservative"),
        F.col("is_nb").alias("is_suspected_stockout_nb"),
        "run_start_date", "run_end_date", "run_length", "local_rate", "nb_k").dropDuplicates([*k, "date"])


def stockout_impact(runs: DataFrame, cfg: RetailConfig = DEFAULT_CONFIG) -> DataFrame:
    """Days, runs and series flagged per rule, and an upper bound on lost units."""
    k = list(cfg.series_keys)
    rules = {"conservative": F.col("is_conservative"), "negative_binomial": F.col("is_nb"),
             "both": F.col("is_conservative") & F.col("is_nb")}
    tagged = runs.select(*k, "run_length", "local_rate", F.explode(F.array(*[
        F.when(cond, F.lit(name)) for name, cond in rules.items()])).alias("rule")).where(F.col("rule").isNotNull())
    agg = tagged.groupBy("rule").agg(
        F.sum("run_length").cast("long").alias("days"),
        F.count(F.lit(1)).cast("long").alias("runs"),
        F.count_distinct(*k).cast("long").alias("series"),
        F.sum(F.col("run_length") * F.coalesce(F.col("local_rate"), F.lit(0.0))).cast("double")
        .alias("lost_units_bound"),
    )
    names = runs.sparkSession.createDataFrame([(n,) for n in rules], "rule string")
    return names.join(agg, "rule", "left").select(
        "rule",
        F.coalesce("days", F.lit(0)).cast("long").alias("days"),
        F.coalesce("runs", F.lit(0)).cast("long").alias("runs"),
        F.coalesce("series", F.lit(0)).cast("long").alias("series"),
        F.coalesce("lost_units_bound", F.lit(0.0)).alias("lost_units_bound"),
    )
