"""Data contracts: assertions that return the violating rows.

Each assertion is an operator (a DataFrame of violations; empty means pass), so the
same code gates publishing and serves as a report.  Row rules are evaluated many per
scan as conditional counts; NULL results pass, as declared constraints do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.config import DEFAULT_CONFIG, RetailConfig


# ---- generic assertions -------------------------------------------------------------------

def not_null(df: DataFrame, col: str) -> DataFrame:
    return df.where(F.col(col).isNull())


def unique(df: DataFrame, col: str) -> DataFrame:
    return duplicate_keys(df.where(F.col(col).isNotNull()), [col])


def duplicate_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Key tuples that occur more than once, with their count (pre-aggregated map-side)."""
    return df.groupBy(*keys).count().where(F.col("count") > 1).withColumnRenamed("count", "n")


def count_repeated(df: DataFrame, number: str, *others: str) -> DataFrame:
    """One row with ``n``: how many tuples of the integer ``number`` and ``others`` occur more than once.

    As many as ``duplicate_keys`` returns.  Eight neighbouring numbers share a group with a count
    each, so far fewer groups are hashed than there are keys.
    """
    # NULL has a block of its own.
    place = F.coalesce(F.col(number).bitwiseAND(7), F.lit(0))
    groups = df.groupBy(*others, F.shiftright(number, 3).alias("_block")).agg(*[F.count_if(place == i).alias(f"n_{i}") for i in range(8)])
    repeated = sum((F.col(f"n_{i}") > 1).cast("int") for i in range(8))
    return groups.agg(F.coalesce(F.sum(repeated), F.lit(0)).cast("long").alias("n"))


def accepted_values(df: DataFrame, col: str, values: list) -> DataFrame:
    return df.where(F.col(col).isNotNull() & ~F.col(col).isin(*values))


def relationships(df: DataFrame, col: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-NULL key has no parent row."""
    keys = parent.select(F.col(field).alias(col)).distinct()
    return df.where(F.col(col).isNotNull()).join(keys, col, "left_anti")


def accepted_range(df: DataFrame, col: str, lo=None, hi=None, inclusive: bool = True) -> DataFrame:
    c = F.col(col)
    ok = F.lit(True)
    if lo is not None:
        ok = ok & ((c >= lo) if inclusive else (c > lo))
    if hi is not None:
        ok = ok & ((c <= hi) if inclusive else (c < hi))
    return df.where(c.isNotNull() & ~ok)


def expression_is_true(df: DataFrame, expr: Column | str, where: Column | str | None = None) -> DataFrame:
    """Rows of the (optional) subset where the rule is false; a NULL rule passes."""
    e = F.expr(expr) if isinstance(expr, str) else expr
    if where is not None:
        df = df.where(F.expr(where) if isinstance(where, str) else where)
    return df.where(~F.coalesce(e, F.lit(True)))


def equal_rowcount(a: DataFrame, b: DataFrame) -> DataFrame:
    counts = a.agg(F.count(F.lit(1)).alias("a_rows")).crossJoin(b.agg(F.count(F.lit(1)).alias("b_rows")))
    return counts.where(F.col("a_rows") != F.col("b_rows"))


# ---- model assertions ---------------------------------------------------------------------

def assert_no_date_gaps(ddate: DataFrame) -> DataFrame:
    """One row when the date dimension has gaps or a non-dense week sequence; empty otherwise."""
    stats = ddate.agg(
        F.count(F.lit(1)).cast("long").alias("n_rows"),
        (F.datediff(F.max("date"), F.min("date")) + 1).cast("long").alias("span_days"),
        F.max("week_seq").cast("int").alias("max_week_seq"),
        F.count_distinct("wm_yr_wk").cast("long").alias("distinct_weeks"),
    )
    return stats.where((F.col("n_rows") != F.col("span_days")) | (F.col("max_week_seq") != F.col("distinct_weeks")))


def assert_date_state_complete(ddate: DataFrame, dstore: DataFrame, ddate_state: DataFrame) -> DataFrame:
    """Expected (date, store state) pairs with no SNAP row.

    The expected set is dates x distinct states: both sides are bounded (calendar days
    and the states of the store dimension), so the product stays calendar-sized.
    """
    states = F.broadcast(dstore.select("state_id").distinct())
    expected = ddate.select("date_key").crossJoin(states)
    return expected.join(ddate_state.select("date_key", "state_id"), ["date_key", "state_id"], "left_anti")


def assert_no_horizon_sales(fact: DataFrame, ddate: DataFrame) -> DataFrame:
    horizon = F.broadcast(ddate.where(F.col("is_forecast_horizon")).select("date_key"))
    return fact.select("date_key").join(horizon, "date_key", "left_semi").distinct()


def assert_composite_fk(fact: DataFrame, ddate_state: DataFrame) -> DataFrame:
    """Distinct fact (date_key, state_id) pairs that do not resolve; NULL keys never resolve."""
    pairs = fact.select("date_key", "state_id").distinct()
    dim = F.broadcast(ddate_state.select("date_key", "state_id").distinct())
    return pairs.join(dim, ["date_key", "state_id"], "left_anti")


def assert_store_state(fact: DataFrame, dstore: DataFrame) -> DataFrame:
    pairs = fact.select("store_id", F.col("state_id").alias("fact_state_id")).distinct()
    joined = pairs.join(dstore.select("store_id", F.col("state_id").alias("dim_state_id")), "store_id")
    return joined.where(~F.col("fact_state_id").eqNullSafe(F.col("dim_state_id"))).distinct()


def assert_weeks_complete(raw: DataFrame, stg_sales: DataFrame, cfg: RetailConfig = DEFAULT_CONFIG) -> DataFrame:
    """Feed-weeks whose long rows differ from raw rows x days in the week (dropped cells)."""
    days = F.least(F.lit(cfg.days_per_week), F.lit(cfg.last_day) - F.col("week_idx") * cfg.days_per_week)
    expected = raw.groupBy("feed", "week_idx").agg(F.count(F.lit(1)).alias("raw_rows")) \
        .select("feed", "week_idx", (F.col("raw_rows") * days).cast("long").alias("expected_rows"))
    actual = stg_sales.groupBy("feed", "week_idx").agg(F.count(F.lit(1)).cast("long").alias("actual_rows"))
    out = expected.join(actual, ["feed", "week_idx"], "left")
    return out.where(F.col("actual_rows").isNull() | (F.col("actual_rows") != F.col("expected_rows"))) \
        .select("feed", F.col("week_idx").cast("int"), "expected_rows", "actual_rows")


FACT_RULES = {
    "pre_launch_no_units": "NOT is_pre_launch OR units = 0",
    "units_priced": "NOT (units > 0) OR sell_price IS NOT NULL",
    "stockout_zero_launched": "NOT (is_suspected_stockout_conservative OR is_suspected_stockout_nb) "
                              "OR (units = 0 AND NOT is_pre_launch)",
    "revenue_product": "revenue IS NULL OR units IS NULL OR sell_price IS NULL OR revenue = units * sell_price",
}


def count_violations(df: DataFrame, rules: dict[str, str]) -> DataFrame:
    """(rule, violations) for many row rules in one scan; a NULL rule result passes."""
    aggs = [F.count_if(~F.coalesce(F.expr(expr), F.lit(True))).alias(name) for name, expr in rules.items()]
    wide = df.agg(*aggs)
    pairs = F.array(*[F.struct(F.lit(n).alias("rule"), F.col(n).cast("long").alias("violations")) for n in rules])
    return wide.select(F.inline(pairs))


def assert_fact_rules(fact: DataFrame) -> DataFrame:
    return count_violations(fact, FACT_RULES)


OBT_REQUIRED = ("date", "d_num", "dept_id", "cat_id", "wm_yr_wk", "week_seq", "weekday", "year", "is_snap")
OBT_KEYS = ["date_key", "item_id", "store_id"]


def obt_counts() -> list[Column]:
    """What the checks need to know of the joined wide table, as plain aggregates of one pass.

    The joined table still carries the store dimension's state, ``_store_state``.
    """
    same_state = F.coalesce(F.col("state_id") == F.col("_store_state"), F.lit(False))
    return [F.count(F.lit(1)).alias("obt_rows"), *[F.count_if(F.col(c).isNull()).alias(f"not_null_{c}") for c in OBT_REQUIRED],
            F.count_if(~same_state).alias("equal_state")]


def obt_checks(counts: DataFrame) -> DataFrame:
    """Twelve pass/fail rows from one row with the counts, ``fact_rows`` and ``unique_grain``; an empty fact fails."""
    equal_count = F.when((F.col("fact_rows") == 0) | (F.col("obt_rows") != F.col("fact_rows")),
                         F.greatest(F.abs(F.col("obt_rows") - F.col("fact_rows")), F.lit(1))).otherwise(F.lit(0))
    names = ["unique_grain", *[f"not_null_{c}" for c in OBT_REQUIRED], "equal_state"]
    checks = [("equal_count", equal_count), *[(name, F.col(name)) for name in names]]
    pairs = F.array(*[F.struct(F.lit(n).alias("check_name"), e.cast("long").alias("failures")) for n, e in checks])
    return counts.select(F.inline(pairs)).withColumn("passed", F.col("failures") == 0)


def validate_obt(fact: DataFrame, joined: DataFrame) -> DataFrame:
    """Twelve pass/fail checks of the joined wide table against the fact, in two scans."""
    fact_rows = fact.agg(F.count(F.lit(1)).alias("fact_rows"))
    dup = count_repeated(joined, *OBT_KEYS).withColumnRenamed("n", "unique_grain")
    return obt_checks(joined.agg(*obt_counts()).crossJoin(fact_rows).crossJoin(dup))
