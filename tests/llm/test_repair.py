import heapq
import random

from tillroll.llm import repair
from tillroll.llm.jobs import repair_digests

SCHEMA = "conv_id long, turn long, role string, text string"


def _cheapest(turns):
    """Cost and letters of the best edits by a shortest-path search over whole edit sequences."""
    heap, seen = [(0, "", 0, repair.EMPTY)], set()
    while True:
        cost, letters, done, state = heapq.heappop(heap)
        if done == len(turns) and state in (repair.EMPTY, repair.PAIRED):
            return cost, letters
        if (done, state) in seen:
            continue
        seen.add((done, state))
        steps = [(2, "I", 0, role) for role in "ua"]
        if done < len(turns):
            role, fault = turns[done]
            heapq.heappush(heap, (cost + 3, letters + "D", done + 1, state))
            if fault not in "bd":
                steps += [(fault == "t", "K", 1, role)] + [(2 + (fault == "t"), "R", 1, new) for new in "ua"]
        for more, letter, step, role in steps:
            if (state, role) in repair.NEXT:
                heapq.heappush(heap, (cost + more, letters + letter, done + step, repair.NEXT[state, role]))


def test_plans_equal_shortest_paths_however_they_are_parted():
    draw = random.Random(5)
    for _ in range(1500):
        turns = [(draw.choice("suuaaa?"), draw.choice("--t-bd")) for _ in range(draw.randrange(1, 11))]
        parts, at = [], 0
        while at < len(turns):
            end = at + draw.randrange(1, 6)
            text = "".join(role + fault for role, fault in turns[at:end])
            parts.append({start: repair.plan_part(text, start) for start in range(4)})
            at = end
        assert repair.join_parts(parts) == _cheapest(turns)


def _edits(letters):
    node = repair.Edits()
    for letter in letters:
        node = repair.Edits(node, letter)
    return node


def test_edit_sequences_compare_like_texts_even_if_all_hashes_collide(monkeypatch):
    draw = random.Random(6)
    for base in (repair._BASE, 0):
        monkeypatch.setattr(repair, "_BASE", base)
        for _ in range(300):
            a, b = ("".join(draw.choice("DK") for _ in range(draw.randrange(9))) for _ in range(2))
            assert _edits(a).precedes(_edits(b)) == (a < b)
            assert _edits(a).same(_edits(b)) == (a == b)


def test_faults_and_repaired_turns(spark):
    # Made-up turns: a gap, a repeated turn, an empty one, an unknown role, nulls and a cut-off sentence.
    rows = [(1, 0, "system", "Be brief."), (1, 1, "user", "Hello!"), (1, 1, "user", "Hello!"), (1, 4, "assistant", "I am"),
            (2, None, None, None), (2, 3, "tool", "Done."), (3, 0, "assistant", " \n")]
    frame = spark.createDataFrame(rows, SCHEMA)
    found = repair.find_repairs(frame)
    assert sorted(tuple(r) for r in found.collect()) == [
        (1, 2, 0, 1, 1, 1, 4, "KKDK"), (2, 0, 1, 0, 0, 1, 6, "DD"), (3, 0, 1, 0, 0, 0, 3, "D")]
    turns = repair.repaired(frame, found).collect()
    assert [tuple(t) for t in turns] == [(1, "system", "Be brief."), (1, "user", "Hello!"), (1, "assistant", "I am")]


def test_long_conversation_in_many_parts_equals_one_part(spark, monkeypatch):
    draw = random.Random(7)
    rows = [(c, t, draw.choice(["user", "assistant", "system", "x"]), draw.choice(["Yes.", "no", "", f"{t}!"]))
            for c in (1, 2) for t in range(120)]
    frame = spark.createDataFrame(rows, SCHEMA).repartition(3)
    whole = sorted(map(tuple, repair_digests(frame, frame).collect()))
    monkeypatch.setattr(repair, "PART_BITS", 3)
    assert sorted(map(tuple, repair_digests(frame, frame).collect())) == whole
    assert all(len(row[7]) >= 120 for row in whole)


def test_conversations_without_turns(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert repair_digests(none, none).count() == 0
    ids = spark.createDataFrame([(9,)], "conv_id long")
    row = repair_digests(none, ids).first()
    assert tuple(row)[:8] == (9, 0, 0, 0, 0, 0, 0, "")
