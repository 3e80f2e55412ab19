"""Quality rules: fixed limits on text statistics, then a robust outlier test.

The outlier test compares a document's statistics with those of its language and source.
Bad documents must not shape what they are compared with, so location and scatter come from
the three quarters of a group whose scatter has the least determinant (minimum covariance
determinant).  It starts from medians and quartile ranges; each concentration step keeps the
rows nearest to the present centre and estimates anew, which never raises the determinant.
A small constant on the diagonal keeps statistics that hardly vary from deciding alone.

Few documents say little about what is usual, so the estimate of a source is drawn towards that
of its language, and the language's towards that of all documents, the more the fewer there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.common import join_small, let, shared_table, words

WINDOW = 5
SHAPES = ["word_length", "symbols", "repeated_lines", "repeated_words"]
KEPT_SHARE = 0.75
STEPS = 4
#: Variance added to each statistic (they are logarithms, so 0.3 is a factor of 1.35).
LEAST_VARIANCE = 0.3 ** 2
#: Median of the chi-square distribution with four degrees of freedom.
CHI2_MEDIAN = 3.3567
#: How many documents the estimate of the wider group weighs.
WIDER_WEIGHT = 50


def repeated_words(tokens: Column, window: int = WINDOW) -> Column:
    """Words inside windows of ``window`` words that come twice or more, the first time included."""
    def covered(starts: Column) -> Column:
        steps = F.zip_with(starts, F.slice(starts, 2, F.size(starts)),
                           lambda a, b: F.least(F.coalesce(b - a, F.lit(window)), F.lit(window)))
        return F.aggregate(steps, F.lit(0), lambda total, n: total + n)

    def twice(hashes: Column) -> Column:
        ordered = F.array_sort(F.transform(hashes, lambda h, k: F.struct(h.alias("h"), k.alias("k"))))
        again = let(ordered, lambda o: F.filter(o, lambda x, k: F.coalesce(F.get(o, k + 1).h == x.h, F.lit(False)) |
                                                F.coalesce(F.get(o, F.greatest(k - 1, F.lit(0))).h == x.h, F.lit(False)) & (k > 0)))
        found = let(F.array_sort(F.transform(again, lambda x: x.k)), covered)
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(found)

    hashes = F.transform(F.sequence(F.lit(1), F.size(tokens) - (window - 1)), lambda k: F.xxhash64(F.slice(tokens, k, window)))
    return F.when(F.size(tokens) > window, let(hashes, twice)).otherwise(0)


def measure(docs: DataFrame, kept: Column, text: str = "text") -> DataFrame:
    """``row`` (what ``kept`` gives), ``group`` and the statistics of every text; a null text has no words."""
    whole = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counts = let(words(whole), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"), F.char_length(F.array_join(w, "")).cast("long").alias("word_chars"),
        repeated_words(w).cast("long").alias("n_repeat_words")))
    symbols = F.char_length(F.regexp_replace(whole, r"[^#*$%&|<>]+", ""))
    repeated = let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))
    # Language and source in one text; a null differs from every name.
    group = F.concat_ws("\n", *(F.coalesce(F.concat(F.lit("="), F.col(c)), F.lit("")) for c in ("lang", "source")))
    measured = docs.select(kept.alias("row"), group.alias("group"), counts.alias("c"), symbols.cast("long").alias("n_symbols"),
                           repeated.cast("long").alias("n_dup_lines"))
    return measured.select("row", "group", "c.*", "n_symbols", "n_dup_lines")


def base_failed(most_repeated: int = 20, least_words: int = 10) -> Column:
    return (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))


def _shapes() -> list[Column]:
    """Word length and shares per word, as logarithms.

    Fifty words of usual length are added to the first and a constant to the others, so that
    neither short texts nor single symbols and repeats stray far.
    """
    n = F.greatest(F.col("n_words"), F.lit(1))
    return [F.log((F.col("word_chars") + 250) / (n + 50)).alias("word_length"), F.log(F.col("n_symbols") / n + 0.05).alias("symbols"),
            F.log(F.col("n_dup_lines") / n + 0.02).alias("repeated_lines"),
            F.log(F.col("n_repeat_words") / n + 0.1).alias("repeated_words")]


def _distance() -> Column:
    """Squared Mahalanobis distance, by forward substitution in the Cholesky factor of the scatter."""
    solved: list[Column] = []
    for i, shape in enumerate(SHAPES):
        rest = F.col(shape) - F.col(f"m{i}")
        for j, y in enumerate(solved):
            rest = rest - F.col(f"l{i}{j}") * y
        solved.append(rest / F.col(f"l{i}{i}"))
    return sum((y * y for y in solved), F.lit(0.0))


def _factor(scatter: DataFrame) -> DataFrame:
    """Add the Cholesky factor ``l00``, ``l10``, ... of the covariances ``c00``, ``c10``, ..."""
    for i in range(len(SHAPES)):
        for j in range(i + 1):
            rest = F.col(f"c{i}{j}")
            for k in range(j):
                rest = rest - F.col(f"l{i}{k}") * F.col(f"l{j}{k}")
            entry = F.sqrt(F.greatest(rest, F.lit(LEAST_VARIANCE / 10))) if i == j else rest / F.col(f"l{j}{j}")
            scatter = scatter.withColumn(f"l{i}{j}", entry)
    return scatter.drop(*(f"c{i}{j}" for i in range(len(SHAPES)) for j in range(i + 1)))


def robust_scatter(rows: DataFrame) -> DataFrame:
    """Size, centre, Cholesky factor and ``scale`` of each ``group`` of ``rows``."""
    quarters = [F.percentile_approx(s, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), F.lit(1000)).alias(s) for s in SHAPES]
    start = rows.groupBy("group").agg(F.count("*").alias("members"), *quarters)
    middles = [F.get(F.col(s), F.lit(1)).alias(f"m{i}") for i, s in enumerate(SHAPES)]
    widths = [(F.pow((F.get(F.col(s), F.lit(2)) - F.get(F.col(s), F.lit(0))) / 1.349, 2) + LEAST_VARIANCE if i == j else F.lit(0.0))
              .alias(f"c{i}{j}") for i, s in enumerate(SHAPES) for j in range(i + 1)]
    now = shared_table(_factor(start.select("group", *middles, *widths)), "scatter")
    for _ in range(STEPS):
        apart = join_small(rows, now, "group").select("group", *SHAPES, _distance().alias("apart"))
        near = apart.groupBy("group").agg(F.percentile_approx("apart", F.lit(KEPT_SHARE), F.lit(1000)).alias("limit"))
        core = join_small(apart, shared_table(near, "limits"), "group").where("apart <= limit")
        means = [F.avg(s).alias(f"m{i}") for i, s in enumerate(SHAPES)]
        spread = [(F.covar_pop(SHAPES[i], SHAPES[j]) + (LEAST_VARIANCE if i == j else 0.0)).alias(f"c{i}{j}")
                  for i in range(len(SHAPES)) for j in range(i + 1)]
        now = shared_table(_factor(core.groupBy("group").agg(*means, *spread)), "scatter")
    middle = join_small(rows, now, "group").select("group", _distance().alias("apart")).groupBy("group").agg(F.count("*").alias("members"), F.greatest(
        F.percentile_approx("apart", F.lit(0.5), F.lit(1000)) / CHI2_MEDIAN, F.lit(1.0)).alias("scale"))
    return shared_table(now.join(middle, "group"), "scatter")


def _language(group: Column) -> Column:
    return F.substring_index(group, "\n", 1)


def _with_covariances(scatter: DataFrame) -> DataFrame:
    """Undo the factor: ``c00``, ``c10``, ... of ``l00``, ``l10``, ..."""
    return scatter.select("group", "members", "scale", *(f"m{i}" for i in range(len(SHAPES))), *(
        sum((F.col(f"l{i}{k}") * F.col(f"l{j}{k}") for k in range(j + 1)), F.lit(0.0)).alias(f"c{i}{j}")
        for i in range(len(SHAPES)) for j in range(i + 1)))


def usual_shapes(rows: DataFrame) -> DataFrame:
    """Centre, Cholesky factor and ``scale`` for each ``group`` of ``rows``, drawn towards those of wider groups."""
    levels = F.array(F.col("group"), _language(F.col("group")), F.lit(""))
    found = _with_covariances(robust_scatter(rows.select(F.explode(levels).alias("group"), *SHAPES)))
    numbers = [c for c in found.columns if c not in ("group", "members")]

    def drawn(own: DataFrame, wider: DataFrame, parent: Column) -> DataFrame:
        wider = wider.select(F.col("group").alias("parent"), *(F.col(c).alias(f"wider_{c}") for c in numbers))
        both = own.withColumn("parent", parent).join(wider, "parent")
        total = F.col("members") + WIDER_WEIGHT
        return both.select("group", "members", *(((F.col("members") * F.col(c) + WIDER_WEIGHT * F.col(f"wider_{c}")) / total).alias(c) for c in numbers))

    is_source = F.contains("group", F.lit("\n"))
    whole = found.where(F.col("group") == "")
    by_language = drawn(found.where(~is_source), whole, F.lit(""))
    return shared_table(_factor(drawn(found.where(is_source), by_language, _language(F.col("group")))).drop("members"), "usual-shapes")


def judge(docs: DataFrame, keep: list[str], text: str = "text", most_apart: float = 28.5) -> DataFrame:
    """``row`` with the columns ``keep`` of every document, its statistics, ``base_failed``, ``apart`` and ``kept``.

    ``docs`` has ``lang`` and ``source``; nulls form a group of their own.  ``apart`` is the
    squared distance from the group's centre in its own scale; the limit is what one usual
    document in 100,000 exceeds.  It is null where no document of the group passes the fixed
    limits, which alone decide there.  Repeated rows are judged alike.
    """
    measured = measure(docs, F.struct(*keep), text)
    rows = shared_table(measured.select("*", base_failed().alias("base_failed"), *_shapes()), "text-statistics")
    judged = join_small(rows, usual_shapes(rows.where(~F.col("base_failed"))), "group", "left")
    judged = judged.withColumn("apart", _distance() / F.col("scale"))
    kept = ~F.col("base_failed") & F.coalesce(F.col("apart") <= most_apart, F.lit(True))
    return judged.select("row", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "apart",
                         kept.alias("kept"))
