"""Near-duplicates and repeated passages against plain comparisons of all small texts."""

import random

import pytest
import xxhash

from tillroll.llm import components, repeats, simhash


def test_links_miss_no_pair(spark):
    rng = random.Random(1)
    prints = [rng.getrandbits(64) for _ in range(60)]
    prints += [p ^ sum(1 << b for b in rng.sample(range(64), k)) for p in prints for k in (1, 2, 3, 4)] + [0, (1 << 64) - 1]
    signed = sorted({p - (1 << 64) if p >> 63 else p for p in prints})
    df = spark.createDataFrame([(p,) for p in signed], "fingerprint long")
    found = {tuple(r) for r in simhash.links(df).distinct().collect()}
    near = {(a, b) for k, a in enumerate(signed) for b in signed[k + 1:] if ((a ^ b) & ((1 << 64) - 1)).bit_count() <= 3}
    assert found == near and len(near) >= 180


def test_components_follow_long_chains(spark):
    links = [(k, k + 1) for k in range(1, 40)] + [(100, 101), (101, 100), (7, 7), (None, 3)]
    found = {r.node: r.root for r in components.components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(1, 41), 1), 100: 100, 101: 100}
    assert components.components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_fingerprints_of_odd_texts(spark):
    texts = {1: None, 2: "", 3: " \n", 4: "One", 5: "ONE", 6: "a b c d", 7: "a b c d"}
    rows = [(k, t) for k, t in texts.items()] + [(None, "One"), (4, "One")]
    found = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    by_id = {r.doc_id: r for r in found}
    assert len(found) == 9
    assert by_id[1].fingerprint == by_id[2].fingerprint == by_id[3].fingerprint == 0
    assert by_id[5].fingerprint & ((1 << 64) - 1) == xxhash.xxh64_intdigest(b"one", 42)
    assert [by_id[k].component_id for k in (1, 2, 3, 4, 5, 6, 7, None)] == [1, 1, 1, 4, 4, 6, 6, 4]


def brute_force(docs, length):
    first = {}
    for k in sorted(docs):
        for at in range(len(docs[k]) - length + 1):
            first.setdefault(docs[k][at:at + length], k)
    kept = {}
    for k, text in docs.items():
        gone = {b for at in range(len(text) - length + 1) if first[text[at:at + length]] < k for b in range(at, at + length)}
        kept[k] = bytes(c for at, c in enumerate(text) if at not in gone)
    return kept


@pytest.mark.parametrize("most_together", [repeats.MOST_TOGETHER, 8, 1])
def test_repeated_passages_go_byte_by_byte(spark, most_together):
    rng = random.Random(4)
    passages = ["".join(rng.choices("abcdé ", k=rng.randint(30, 200))) for _ in range(12)]
    texts = {k: "".join(rng.choices(passages + ["x", "zz", ""], k=rng.randint(0, 5))) for k in range(60)}
    texts |= {60: "a" * 49, 61: "a" * 400, 62: "a" * 120, 63: ""}
    rows = [*texts.items(), (64, None), (None, texts[5])]
    found = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"), most_together=most_together).collect()
    kept = brute_force({k: t.encode() for k, t in texts.items()}, 50)
    assert len(found) == len(rows)
    for row in found:
        if row.doc_id in kept:
            assert bytes(row.kept) == kept[row.doc_id]
            assert row.n_bytes - row.n_removed == len(row.kept)
    assert repeats.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_phrases_that_come_once_are_not_moved_beyond_the_largest_filter(spark, monkeypatch):
    monkeypatch.setattr(repeats, "MOST_WORDS", 1 << 10)
    rng = random.Random(3)
    passages = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=60_000)) for _ in range(4)]
    rows = [(1, passages[0]), (2, passages[0]), (3, passages[1]), (4, passages[2]), (5, passages[3])]
    moved, phrase_rows = [], repeats._phrase_rows

    def watched(*args):
        found = phrase_rows(*args)
        moved.extend(row.doc for row in found.select("doc").collect())
        return found

    monkeypatch.setattr(repeats, "_phrase_rows", watched)
    found = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.n_removed for r in found} == {1: 0, 2: 60_000, 3: 0, 4: 0, 5: 0}
    assert sum(doc > 2 for doc in moved) < len(moved) / 10
