"""Mix sources to target weights, in blocks of a fixed number of words.

The words of a source form one stream, cut into blocks.  A source's target gives its number
of slots.  All slots together are shuffled into output shards by a pseudorandom permutation
of their numbers, so the counts of the sources in a shard are a multinomial draw whose totals
are met exactly.  A second permutation for each source says which block a slot takes: every
block comes once before any comes again.

Permutations are computed for each number by itself (swap-or-not shuffle), so nothing is
sorted or gathered, and a rerun gives the same mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.common import count_words, join_small, let, over_all_tasks, shared_table

WEIGHTS = (5, 2, 1)
#: A document is taken at most so many times.
MOST_REPEATS = 3
#: Parts in which a source's stream is numbered.
PARTS = 1024
ROUNDS = 24
#: Slots that one row stands for until they are spread over tasks.
SLOT_RUN = 4096


def permute(number: Column, size: Column, seed: Column) -> Column:
    """The place of ``number`` (0 .. size - 1) in a pseudorandom permutation of as many numbers."""
    def swap(now: Column, turn: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(seed, turn), size) + size - now, size)
        return let(partner, lambda p: F.when(F.xxhash64(seed, turn, F.greatest(now, p)).bitwiseAND(F.lit(1)) == 1, p).otherwise(now))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), number, swap)


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """``source``, ``source_size`` and ``target`` from rows with ``source`` and ``size``.

    Sources in code point order, null last, take the weights in turn.  A target stops at three
    times its source's size; the excess goes to the others by weight.  With sources sorted by
    how soon they fill up, the level that all others reach is the greatest of the levels that
    result from filling the first, the first two and so on.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.partitionBy(F.lit(0)).orderBy(F.asc_nulls_last("source"))
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    totals = totals.withColumn("weight", F.get(F.array(*map(F.lit, weights)), turn).cast("double"))
    most = F.col("source_size") * float(MOST_REPEATS)
    everyone = Window.partitionBy(F.lit(0))
    filling = everyone.orderBy(most / F.col("weight"), F.asc_nulls_last("source"))
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everyone) - F.coalesce(F.sum(most).over(before), F.lit(0.0))
    sharing = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    return totals.withColumn("level", left / sharing).select(
        "source", "source_size", F.least(most, F.col("weight") * F.max("level").over(everyone)).alias("target"))


def _with_places(sized: DataFrame) -> DataFrame:
    """Add ``start``, the number of words before a row in its source's stream."""
    parted = sized.withColumn("part", F.pmod(F.xxhash64("doc_id", "size"), F.lit(PARTS)))
    parts = parted.groupBy("source", "part").agg(F.sum("size").alias("part_size"))
    before = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(F.col("source").alias("s"), F.col("part").alias("p"),
                         F.coalesce(F.sum("part_size").over(before), F.lit(0)).alias("before"))
    inside = Window.partitionBy("source", "part").orderBy("doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    placed = parted.withColumn("start", F.sum("size").over(inside) - F.col("size"))
    return placed.join(parts, F.col("source").eqNullSafe(F.col("s")) & (F.col("part") == F.col("p"))) \
        .withColumn("start", F.col("start") + F.col("before")).drop("s", "p", "part", "before")


def _slots(targets: DataFrame, block: int, shard: int, seed: int) -> DataFrame:
    """A row for every slot: ``source``, ``block``, ``pass``, ``words``, ``shard`` and ``place``."""
    goal = F.round("target").cast("long")
    blocks = F.ceil(F.col("source_size") / block)
    passes = F.floor(goal / F.col("source_size"))
    rest = goal - passes * F.col("source_size")
    planned = targets.where("source_size > 0").select(
        "source", blocks.alias("blocks"), rest.alias("rest"), (passes * blocks).alias("whole"), (passes * blocks + F.ceil(rest / block)).alias("slots"))
    everyone = Window.partitionBy(F.lit(0))
    earlier = everyone.orderBy(F.asc_nulls_last("source")).rowsBetween(Window.unboundedPreceding, -1)
    planned = planned.withColumns({"first": F.coalesce(F.sum("slots").over(earlier), F.lit(0)), "all": F.sum("slots").over(everyone)})
    runs = planned.where("slots > 0").withColumn("run", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("slots") - 1) / SLOT_RUN))))
    numbers = F.sequence(F.col("run") * SLOT_RUN, F.least(F.col("slots"), (F.col("run") + 1) * SLOT_RUN) - 1)
    slots = over_all_tasks(runs, "source", "run").withColumn("k", F.explode(numbers))
    last = (F.col("k") == F.col("slots") - 1) & (F.col("rest") % block > 0)
    where = permute(F.col("first") + F.col("k"), F.col("all"), F.lit(seed))
    return slots.select("source", permute(F.col("k") % F.col("blocks"), F.col("blocks"), F.xxhash64("source", F.lit(seed))).alias("block"),
                        F.floor(F.col("k") / F.col("blocks")).alias("pass"), F.when(last, F.col("rest") % block).otherwise(block).alias("words"), where.alias("slot")) \
        .select("source", "block", "pass", "words", F.floor(F.col("slot") / shard).alias("shard"), (F.col("slot") % shard).alias("place"))


def mix(sized: DataFrame, block: int = 128, shard: int = 4096, seed: int = 7) -> tuple[DataFrame, DataFrame]:
    """Plan a mix of rows with ``doc_id``, ``source`` and ``size`` (in words).

    Returns the rows with ``start``, ``source_size`` and ``target``; and the segments of the
    mix: ``shard`` and ``place`` of the slot, and the words ``first`` to ``last`` (exclusive) of
    the row, which ``source`` and ``start`` name, that the slot takes in one ``pass``.
    Rows without words give no segment.  A source's taken words differ from its target by less
    than one block.
    """
    targets = shared_table(source_targets(sized), "mix-targets")
    placed = shared_table(_with_places(sized), "mix-places")
    end = F.col("start") + F.col("size")
    held = placed.where("size > 0").select("doc_id", "source", "start", "size", F.explode(
        F.sequence(F.floor(F.col("start") / block), F.floor((end - 1) / block))).alias("block"))
    # Written, so that the join goes by the slots' real size.
    slots = shared_table(_slots(targets, block, shard, seed), "mix-slots").withColumnsRenamed({"source": "s", "block": "b"})
    joined = held.join(slots, F.col("source").eqNullSafe(F.col("s")) & (F.col("block") == F.col("b")))
    first = F.greatest(F.col("block") * block - F.col("start"), F.lit(0))
    last = F.least(F.col("block") * block + F.col("words") - F.col("start"), F.col("size"))
    segments = joined.select("doc_id", "source", "start", "size", "shard", "place", "pass", first.alias("first"), last.alias("last"))
    totals = targets.withColumnRenamed("source", "s")
    return join_small(placed, totals, F.col("source").eqNullSafe(F.col("s"))).drop("s"), segments.where("last > first")


def mixed_texts(docs: DataFrame, text: str = "text", **plan) -> DataFrame:
    """The mix as rows with the columns of ``docs``: one row for each pass over a document.

    A row holds the words taken in that pass with the white space behind them; a pass that
    takes all words gives the text as it is.  Documents the mix doesn't take are left out.
    ``doc_id`` should tell rows apart; rows that share it and their size count once and are
    taken alike.  Texts without words are never taken.
    """
    size = count_words(F.col(text))
    _, segments = mix(shared_table(docs.select("doc_id", "source", size.alias("size")).distinct(), "mix-sizes"), **plan)
    taken = segments.groupBy("doc_id", "source", "size", "pass").agg(F.array_sort(F.collect_list(F.struct("first", "last"))).alias("taken"))
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col(text).alias("whole"), "doc_id", "source", size.alias("size"))
    taken = taken.withColumnsRenamed({"doc_id": "d", "source": "s", "size": "n"})
    pieces = F.regexp_extract_all("whole", F.lit(r"[^\x20\x09-\x0D]++[\x20\x09-\x0D]*+"), F.lit(0))
    count = F.aggregate("taken", F.lit(0).cast("long"), lambda n, s: n + s.last - s.first)
    part = let(pieces, lambda p: F.array_join(F.flatten(F.transform(
        "taken", lambda s: F.slice(p, s.first.cast("int") + 1, (s.last - s.first).cast("int")))), ""))
    same = F.col("doc_id").eqNullSafe(F.col("d")) & F.col("source").eqNullSafe(F.col("s")) & (F.col("size") == F.col("n"))
    mixed = rows.join(taken, same).withColumn("row", F.col("row").withField(text, F.when(count == F.col("n"), F.col("whole")).otherwise(part)))
    return mixed.select("row.*")
