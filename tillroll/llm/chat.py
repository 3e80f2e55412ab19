r"""Chat formatting: turns into windows of bounded length with a loss mask.

A turn becomes ``<s>role<|>text</s>``.  Control strings inside roles and texts get a
backslash behind their first character, so no text can open or close a turn; taking one
backslash away gives the text back exactly.

A window holds whole turns up to a budget of words; running sums of the turns' words say which.
Every window after the first starts with the system turn, if there is one, and a few turns of
history.  These count against the budget, but were seen before, so the loss mask leaves them
out: over all windows it covers each assistant text once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.common import count_words

OPEN, HEAD_END, CLOSE = "<s>", "<|>", "</s>"
_CONTROL = r"/?s>|/?INST\]|\|"


def escape(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), rf"([<\[])(\\*)({_CONTROL})", r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*)({_CONTROL})", r"$1$2$3")


def _loss_spans(turns: Column) -> Column:
    """Start and end (exclusive, in code points) of the texts that count, in the joined window."""
    none = F.array().cast("array<struct<start:int,end:int>>")

    def step(acc: Column, turn: Column) -> Column:
        start = acc.at + F.char_length(turn.head)
        end = start + F.char_length(turn.body)
        spans = F.when(turn.counts, F.concat(acc.spans, F.array(F.struct(start.alias("start"), end.alias("end")))))
        return F.struct((end + len(CLOSE)).alias("at"), spans.otherwise(acc.spans).alias("spans"))

    return F.aggregate(turns, F.struct(F.lit(0).alias("at"), none.alias("spans")), step, lambda acc: acc.spans)


def format_chats(rows: DataFrame, budget: int = 512, history: int = 2) -> DataFrame:
    """``conv_id``, ``window``, ``text``, ``repeated`` (turns seen before) and ``loss`` (spans that count).

    ``rows`` has ``conv_id``, ``turn``, ``role`` and ``text``, a row for each turn.  Turns go
    by ``turn``, ties by role and text; repeated rows are repeated turns.  Null roles and
    texts are empty; an empty turn counts as one word.  Rows without a ``conv_id`` form one
    conversation.  Numbers of windows rise, with gaps.

    New and repeated turns share the ``budget`` of words.  Turns are never cut: one that doesn't
    fit beside the system turn has a longer window of its own.  Up to ``history`` turns are
    repeated while a quarter of the budget holds them.  A system turn of more than half the
    budget stands in the first window only.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    turns = rows.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = turns.withColumn("words", F.greatest(count_words(F.col("text")), F.lit(1))).withColumn("whole", F.struct(
        F.concat(F.lit(OPEN), escape(F.col("role")), F.lit(HEAD_END)).alias("head"), escape(F.col("text")).alias("body"),
        (F.col("role") == "assistant").alias("counts"), (F.col("role") == "system").alias("system"), "words"))
    turns = turns.select("conv_id", "words", "whole", F.row_number().over(order).alias("k"), F.sum("words").over(so_far).alias("end"),
                         F.first("whole").over(so_far).alias("opening"),
                         *(F.lag("whole", n).over(order).alias(f"back_{n}") for n in range(1, max(history, 1) + 1)))

    system = F.when(F.col("opening.system") & (F.col("opening.words") <= budget // 2), F.col("opening.words")).otherwise(0)
    turns = turns.withColumn("system", system).withColumn("room", budget - budget // 4 - F.col("system"))

    def window(start: Column, end: Column) -> Column:
        """The stretch of ``room`` words that holds a turn; turns across its end stand alone."""
        first, last = F.floor(start / F.col("room")), F.floor((end - 1) / F.col("room"))
        return 2 * first + (last > first).cast("long")

    start = F.col("end") - F.col("words")
    turns = turns.withColumns({"window": window(start, F.col("end")), "before": window(start - F.col("back_1.words"), start)})
    opens = (F.col("k") == 1) | (F.col("window") != F.col("before"))
    spare = F.least(F.lit(budget // 4), budget - F.col("system") - F.col("words"))
    seen, words = [], F.lit(0)
    for n in range(1, history + 1):
        words = words + F.col(f"back_{n}.words")
        fits = (words <= spare) & ((F.col("k") > n + 1) | (F.col("system") == 0))
        seen.insert(0, F.when(fits, F.col(f"back_{n}")))
    seen.insert(0, F.when((F.col("system") > 0) & (F.col("k") > 1), F.col("opening")))
    windows = turns.select("conv_id", "window", F.struct("k", "whole").alias("turn"), F.when(opens, F.array_compact(F.array(*seen))).alias("seen"))
    windows = windows.groupBy("conv_id", "window").agg(F.sort_array(F.collect_list("turn")).alias("turns"), F.first("seen", ignorenulls=True).alias("seen"))
    repeated = F.transform("seen", lambda t: t.withField("counts", F.lit(False)))
    return windows.select("conv_id", "window", F.size("seen").alias("repeated"), F.concat(repeated, F.col("turns.whole")).alias("turns")).select(
        "conv_id", "window", F.array_join(F.transform("turns", lambda t: F.concat(t.head, t.body, F.lit(CLOSE))), "").alias("text"),
        "repeated", _loss_spans(F.col("turns")).alias("loss"))


def read_back(formatted: DataFrame) -> DataFrame:
    """``conv_id``, ``turns`` (role and text of each turn once), ``loss_text`` and ``formatted_chars``."""
    pieces = F.split("text", F.lit(CLOSE))
    new = F.slice(pieces, F.col("repeated") + 1, F.size(pieces) - 1 - F.col("repeated"))
    turns = F.transform(new, lambda p: F.struct(
        unescape(F.substr(F.substring_index(p, HEAD_END, 1), F.lit(len(OPEN) + 1))).alias("role"),
        unescape(F.substr(p, F.instr(p, HEAD_END) + len(HEAD_END))).alias("text")))
    loss = F.array_join(F.transform("loss", lambda s: unescape(F.substr("text", s.start + 1, s.end - s.start))), "")
    parts = formatted.select("conv_id", F.struct("window", turns.alias("turns"), loss.alias("loss"),
                                                 F.char_length("text").cast("long").alias("chars")).alias("part"))
    chats = parts.groupBy("conv_id").agg(F.sort_array(F.collect_list("part")).alias("parts"))
    return chats.select("conv_id", F.flatten("parts.turns").alias("turns"), F.array_join("parts.loss", "").alias("loss_text"),
                        F.aggregate("parts.chars", F.lit(0).cast("long"), lambda a, b: a + b).alias("formatted_chars"))
