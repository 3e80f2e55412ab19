r"""Conversation structure repair: the cheapest edits that make a conversation well-formed.

A well-formed conversation is empty, or an optional system turn followed by pairs of a user and
an assistant turn.  Turns are kept (``K``, free), given another role (``R``, 2), deleted (``D``,
3) or inserted without text (``I``, 2).  Blank and repeated turns must go; keeping a truncated
one costs 1 more.  Among equally cheap ways the one whose letters come first in ASCII holds.

Dynamic programming keeps the best edits for each state of the conversation's structure.  Edit
sequences are linked nodes that share their beginnings.  Every node knows its ancestors at powers
of two and a hash of its whole sequence, so two sequences are compared by a search for their
longest common prefix; equal hashes are confirmed letter by letter.

Long conversations are planned in parts on many tasks: a part gives the best edits from every
state to every state, and these are joined afterwards.  Only one letter per turn meets in one
place, and texts pass through in order, one at a time.
"""

from __future__ import annotations

import os.path
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.common import bound_arrow_batches, shared_table

SPACES = " \t\n\v\f\r"
#: Turns of one conversation in a part are at most two to this power.
PART_BITS = 12
#: Structure so far: nothing, a system turn, an open user turn, a whole pair.
EMPTY, SYSTEM, OPEN, PAIRED = range(4)
#: The state that a role's first letter leads to.
NEXT = {(EMPTY, "s"): SYSTEM, (EMPTY, "u"): OPEN, (SYSTEM, "u"): OPEN, (OPEN, "a"): PAIRED, (PAIRED, "u"): OPEN}
LEGAL_PAIRS = {"su", "ua", "au"}

_PRIME, _BASE = (1 << 61) - 1, 1_000_003


class Edits:
    """A sequence of edits: its last letter and, as ``up[k]``, the sequence without its last 2^k letters."""

    __slots__ = ("letter", "length", "digest", "up")

    def __init__(self, before: Edits | None = None, letter: str = ""):
        self.letter = letter
        self.length = before.length + 1 if before else 0
        self.digest = (before.digest * _BASE + ord(letter)) % _PRIME if before else 0
        up = [before] if before else []
        while up and len(up[-1].up) >= len(up):
            up.append(up[-1].up[len(up) - 1])
        self.up = tuple(up)

    def first(self, length: int) -> Edits:
        """The first ``length`` letters."""
        node = self
        while node.length > length:
            node = node.up[(node.length - length).bit_length() - 1]
        return node

    def same(self, other: Edits) -> bool:
        a, b = self, other
        if a is not b and (a.length, a.digest) != (b.length, b.digest):
            return False
        while a is not b and a.length:
            if a.letter != b.letter:
                return False
            a, b = a.up[0], b.up[0]
        return True

    def precedes(self, other: Edits) -> bool:
        """Whether the letters come before those of ``other``."""
        shortest = min(self.length, other.length)
        a, b = self.first(shortest), other.first(shortest)
        if a.same(b):
            return self.length < other.length
        for k in reversed(range(len(a.up))):
            if k < len(a.up) and not a.up[k].same(b.up[k]):
                a, b = a.up[k], b.up[k]
        return a.letter < b.letter

    def spelled(self) -> str:
        letters, node = [], self
        while node.length:
            letters.append(node.letter)
            node = node.up[0]
        return "".join(reversed(letters))


Best = dict[int, tuple[int, Edits]]


def _offer(best: Best, state: int, cost: int, before: Edits, letter: str) -> bool:
    """Take a way to ``state`` if it is the best so far."""
    known = best.get(state)
    if known and known[0] < cost:
        return False
    edits = Edits(before, letter)
    if known and known[0] == cost and not edits.precedes(known[1]):
        return False
    best[state] = cost, edits
    return True


def _with_inserts(best: Best) -> Best:
    changed = list(best)
    while changed:
        state = changed.pop()
        cost, edits = best[state]
        then = PAIRED if state == OPEN else OPEN
        if _offer(best, then, cost + 2, edits, "I"):
            changed.append(then)
    return best


@lru_cache(maxsize=50_000)
def plan_part(turns: str, start: int) -> dict[int, tuple[int, str]]:
    """Cost and letters of the best edits from state ``start`` to every state that can be reached.

    ``turns`` has two characters for each turn: the first letter of its role (``?`` if it is
    none of s, u and a) and its fault (b: blank, d: repeated, t: truncated, -: none).
    """
    best = _with_inserts({start: (0, Edits())})
    for role, fault in zip(turns[::2], turns[1::2]):
        after: Best = {}
        for state, (cost, edits) in best.items():
            _offer(after, state, cost + 3, edits, "D")
            if fault in "bd":
                continue
            kept = cost + (fault == "t")
            if (state, role) in NEXT:
                _offer(after, NEXT[state, role], kept, edits, "K")
            _offer(after, PAIRED if state == OPEN else OPEN, kept + 2, edits, "R")
        best = _with_inserts(after)
    return {state: (cost, edits.spelled()) for state, (cost, edits) in best.items()}


def join_parts(parts: list[dict[int, dict[int, tuple[int, str]]]]) -> tuple[int, str]:
    """Cost and letters of the best edits over consecutive parts, each a plan for every first state."""
    settled: list[str] = []
    best = {EMPTY: (0, "")}
    for part in parts:
        after: dict[int, tuple[int, str]] = {}
        for state, (cost, letters) in best.items():
            for then, (more, added) in part.get(state, {}).items():
                way = cost + more, letters + added
                after[then] = min(after.get(then, way), way)
        # What all ways begin with is settled, so only their ends are compared.
        common = os.path.commonprefix([letters for _, letters in after.values()])
        settled.append(common)
        best = {state: (cost, letters[len(common):]) for state, (cost, letters) in after.items()}
    cost, letters = min(best[state] for state in (EMPTY, PAIRED) if state in best)
    return cost, "".join(settled) + letters


_PLANS = pa.list_(pa.struct([("start", pa.int32()), ("then", pa.int32()), ("cost", pa.int64()), ("letters", pa.string())]))


def _wrong_pairs(roles: str) -> int:
    return sum(a + b not in LEGAL_PAIRS for a, b in zip(roles, roles[1:]))


def _plan_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        turns = batch.column("turns").to_pylist()
        plans = [[{"start": start, "then": then, "cost": cost, "letters": letters} for start in ([EMPTY] if is_first else range(4))
                  for then, (cost, letters) in plan_part(part, start).items()]
                 for part, is_first in zip(turns, batch.column("is_first").to_pylist())]
        yield pa.RecordBatch.from_arrays(
            [batch.column("conv_id"), batch.column("part"), pa.array([part[0] + part[-2] for part in turns], pa.string()),
             pa.array([_wrong_pairs(part[::2]) for part in turns], pa.int64()), pa.array(plans, _PLANS)],
            names=["conv_id", "part", "ends", "illegal", "plans"])


def _choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        illegal, costs, audits = [], [], []
        for parts in batch.column("parts").to_pylist():
            tables = []
            for part in parts:
                table: dict[int, dict[int, tuple[int, str]]] = {}
                for plan in part["plans"]:
                    table.setdefault(plan["start"], {})[plan["then"]] = plan["cost"], plan["letters"]
                tables.append(table)
            cost, audit = join_parts(tables)
            between = sum(a["ends"][1] + b["ends"][0] not in LEGAL_PAIRS for a, b in zip(parts, parts[1:]))
            illegal.append(between + sum(part["illegal"] for part in parts))
            costs.append(cost)
            audits.append(audit)
        yield pa.RecordBatch.from_arrays([batch.column("conv_id"), pa.array(illegal, pa.int64()), pa.array(costs, pa.int64()),
                                          pa.array(audits, pa.string())], names=["conv_id", "illegal", "cost", "audit"])


def _whole(rows: DataFrame) -> DataFrame:
    return rows.select("conv_id", "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))


def _checked_turns(rows: DataFrame) -> DataFrame:
    """Number, role and fault of every turn, in the order of conversations, without the texts."""
    order = ["conv_id", "turn", "role", "text"]
    ordered = _whole(rows).repartitionByRange(*order).sortWithinPartitions(*order)
    end = F.rtrim("text", F.lit(SPACES))
    initial = F.substring("role", 1, 1)
    turns = shared_table(ordered.select(
        "conv_id", F.monotonically_increasing_id().alias("k"), "turn", F.when(initial.isin("s", "u", "a"), initial).otherwise("?").alias("role"),
        (end == "").alias("blank"), (~F.right(end, F.lit(1)).isin(".", "!", "?")).alias("truncated"),
        F.unhex(F.sha2(F.concat_ws("\n", F.length("role"), "role", "text"), 256)).alias("said")), "turns")
    first = turns.groupBy("conv_id", "said").agg(F.min("k").alias("k")).select("k", F.lit(True).alias("is_new"))
    fault = F.when(F.col("blank"), "b").when(F.col("is_new").isNull(), "d").when(F.col("truncated"), "t").otherwise("-")
    return turns.join(first, "k", "left").select("conv_id", "k", "turn", "role", fault.alias("fault"))


def find_repairs(rows: DataFrame) -> DataFrame:
    """Faults of every conversation and its cheapest repair.

    ``rows`` has ``conv_id``, ``turn``, ``role`` and ``text``, a row for each turn, in the order
    of ``turn`` (nulls first), ties by role and text.  Null roles and texts are empty; rows
    without a ``conv_id`` form one conversation.  The first fault of a turn counts: ``blank``,
    ``duplicate`` (role and text came before) or ``truncated`` (no end of sentence).  ``gaps`` are
    numbers missing between the first and the last turn, ``illegal`` neighbours whose roles can't
    follow each other.  ``cost`` and ``audit`` are the cost and the letters of the edits.
    """
    turns = shared_table(_checked_turns(rows), "checked-turns")
    listed = F.sort_array(F.collect_list(F.struct("k", F.concat("role", "fault").alias("as_text"))))
    parts = turns.groupBy("conv_id", F.shiftright("k", PART_BITS).alias("part")).agg(F.array_join(F.transform(listed, lambda t: t.as_text), "").alias("turns"))
    first = turns.groupBy("conv_id").agg(F.shiftright(F.min("k"), PART_BITS).alias("part")).withColumn("is_first", F.lit(True))
    same = F.col("p.conv_id").eqNullSafe(F.col("f.conv_id")) & (F.col("p.part") == F.col("f.part"))
    parts = parts.alias("p").join(first.alias("f"), same, "left").select("p.*", F.coalesce("is_first", F.lit(False)).alias("is_first"))
    id_type = rows.schema["conv_id"].dataType.simpleString()
    plans = parts.mapInArrow(_plan_parts, f"conv_id {id_type}, part long, ends string, illegal long, "
                                          "plans array<struct<start:int,then:int,cost:long,letters:string>>")
    chosen = plans.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("part", "ends", "illegal", "plans"))).alias("parts")).mapInArrow(
        _choose, f"conv_id {id_type}, illegal long, cost long, audit string")
    numbers = turns.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"),
        *(F.count_if(F.col("fault") == name[0]).alias(name) for name in ("blank", "duplicate", "truncated")))
    return numbers.alias("n").join(chosen.alias("c"), F.col("n.conv_id").eqNullSafe(F.col("c.conv_id"))).select("n.*", "illegal", "cost", "audit")


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The turns that the edits leave; the edits of a conversation come before its turns."""
    conversation, edits, state, at = object(), "", EMPTY, 0
    for batch in batches:
        out: list[tuple] = []

        def add(role: str, text: str) -> None:
            nonlocal state
            state = NEXT[state, role[0]]
            out.append((conversation, role, text))

        def insert() -> None:
            nonlocal at
            while edits[at:at + 1] == "I":
                add("assistant" if state == OPEN else "user", "")
                at += 1

        for conv_id, audit, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "audit", "role", "text"))):
            if audit is not None:
                conversation, edits, state, at = conv_id, audit, EMPTY, 0
                insert()
                continue
            letter = edits[at]
            at += 1
            if letter == "K":
                add(role, text)
            elif letter == "R":
                add("assistant" if state == OPEN else "user", text)
            insert()
        yield pa.RecordBatch.from_arrays([pa.array([row[0] for row in out], batch.schema.field("conv_id").type),
                                          pa.array([row[1] for row in out], pa.string()), pa.array([row[2] for row in out], pa.string())],
                                         names=["conv_id", "role", "text"])


def repaired(rows: DataFrame, repairs: DataFrame) -> DataFrame:
    """``conv_id``, ``role`` and ``text`` of the turns after the repairs that :func:`find_repairs` gave for ``rows``.

    The turns of a conversation lie in one partition, together and in order.
    """
    bound_arrow_batches(rows.sparkSession)
    audits = repairs.select("conv_id", "audit", F.lit(None).cast(rows.schema["turn"].dataType).alias("turn"), F.lit("").alias("role"), F.lit("").alias("text"))
    turns = _whole(rows).select("conv_id", F.lit(None).cast("string").alias("audit"), "turn", "role", "text")
    order = ["conv_id", F.desc_nulls_last("audit"), "turn", "role", "text"]
    together = audits.unionByName(turns).repartition("conv_id").sortWithinPartitions(*order)
    return together.mapInArrow(_edited, f"conv_id {rows.schema['conv_id'].dataType.simpleString()}, role string, text string")
