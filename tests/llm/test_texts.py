"""Quality rules, personal data, revisions and mixing on small made-up texts with odd rows."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tillroll.llm import mixing, privacy, quality, revisions

WORD = re.compile(r"[^ \t-\r]+")


def test_statistics_equal_plain_counts(spark):
    rng = random.Random(3)
    texts = [None, "", " \n ", "a b c d e", "a b c d e a b c d e", "x\nx\n \n \nx y"]
    texts += ["".join(rng.choices(["a ", "b ", "c\n", "# ", "$é "], k=rng.randint(0, 60))) for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumns({"lang": F.lit(None).cast("string"), "source": F.lit("s")})
    for row in quality.judge(docs.withColumn("n_words", F.lit("clash")), ["doc_id", "n_words"]).collect():
        text = texts[row.row.doc_id] or ""
        words = WORD.findall(text)
        windows = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
        covered = {p for k, w in enumerate(windows) if Counter(windows)[w] > 1 for p in range(k, k + 5)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), len(covered))
        assert (row.n_symbols, row.n_dup_lines) == (sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)))
        assert row.base_failed == (len(words) < 10 or 100 * len(covered) > 20 * len(words))


def test_outliers_go_and_usual_texts_stay(spark):
    rng = random.Random(8)

    def text(symbol):
        return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 9))) + symbol for _ in range(rng.randint(40, 400)))

    rows = [(k, text("###" if k % 10 == 0 else ""), "en", "s") for k in range(300)]
    judged = quality.judge(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"), ["doc_id"])
    assert {r.row.doc_id for r in judged.where("not kept").collect()} == set(range(0, 300, 10))


def test_small_groups_are_judged_by_the_same_rule(spark):
    rng = random.Random(8)

    def text(symbol):
        return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 9))) + symbol for _ in range(rng.randint(40, 400)))

    # Sources of 1, 7, 49 and 51 documents; the last document of each is full of symbols.
    rows = [(size, k, text("###" if k == size - 1 else ""), "en", f"s{size}") for size in (1, 7, 49, 51) for k in range(size)]
    judged = quality.judge(spark.createDataFrame(rows, "size int, k int, text string, lang string, source string"), ["size", "k"])
    assert {(r.row["size"], r.row.k) for r in judged.where("not kept").collect()} == {(size, size - 1) for size in (1, 7, 49, 51)}
    assert judged.where("apart is null").isEmpty()


PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def luhn(digits):
    doubled = [int(c) * (1 + k % 2) for k, c in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def plain_spans(text):
    for rank, (kind, pattern) in enumerate(PLAIN.items()):
        for match in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", match[0])
            if {"email": True, "ip": all(int(p) <= 255 for p in match[0].split(".")) if kind == "ip" else False,
                    "card": 14 <= len(digits) <= 19 and luhn(digits), "phone": 10 <= len(digits) <= 15}[kind]:
                yield match.start(), rank, match.end(), kind


def test_patterns_equal_the_plain_ones(spark):
    rng = random.Random(6)
    # Made-up addresses and numbers.
    pieces = [*"0123456789" * 2, ".", "-", " ", "+", "@", "a", "_", "(", "é", "😀", "a@b.c", "1.2.3.4", "+1 234 567 8901", "4111 1111 1111 1111", "256.1.1.1"]
    texts = [None, "", "1" * 5000, "a" * 5000] + ["".join(rng.choices(pieces, k=rng.randint(0, 40))) for _ in range(3000)]
    df = spark.createDataFrame(list(enumerate(texts)), "k long, text string")
    for k, spans in df.select("k", privacy.pattern_spans(F.col("text"))).collect():
        assert [(s.start, s.rank, s.end, s.kind) for s in spans] == sorted(plain_spans(texts[k] or "")), texts[k]


def test_revealing_words_are_found_and_taken_out(spark):
    # A made-up address that always stands near the same rare name.
    fillers = "one two three four five six seven eight nine ten eleven twelve".split()
    rows = [(k, f"{fillers[k]} Zorblax wrote {fillers[k + 1]} me@mail.test {fillers[k + 2]}") for k in range(6)]
    rows += [(10 + k, f"wrote {w} and {w}") for k, w in enumerate(fillers * 5)]
    docs = spark.createDataFrame([*rows, (99, None)], "doc_id long, text string")
    found = {r.row.doc_id: r for r in privacy.find_personal_data(docs, ["doc_id", "text"]).withColumn(
        "clean", privacy.redact(F.col("row.text"), privacy.all_spans(F.col("base"), F.col("terms")))).collect()}
    assert [t.value for t in found[0].terms] == ["zorblax"]
    assert found[0].clean == "one  wrote two <EMAIL> three"
    assert not any(found[k].terms or found[k].base for k in found if k >= 10)


def test_names_of_two_letters_can_reveal(spark):
    # A made-up address that always stands with the same short name.
    fillers = "one two three four five six seven eight nine ten eleven twelve".split()
    rows = [(k, f"{fillers[k]} Bo wrote a {fillers[k + 1]} me@mail.test") for k in range(6)]
    rows += [(10 + k, f"wrote a {w} and {w}") for k, w in enumerate(fillers * 5)]
    found = privacy.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string"), ["doc_id"]).collect()
    assert all([t.value for t in r.terms] == (["bo"] if r.row.doc_id < 10 else []) for r in found)


def test_copies_do_not_hide_revealing_words(spark):
    # A made-up address and name; one of their texts is copied many times.
    fillers = "one two three four five six seven eight nine ten eleven twelve".split()
    rows = [(k, f"{fillers[k]} Zorblax wrote {fillers[k + 1]} me@mail.test") for k in [*range(5), *[5] * 100]]
    rows += [(10 + k, f"wrote {fillers[k % 12]} and {fillers[k % 7]}") for k in range(900)]
    found = privacy.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string"), ["doc_id"]).collect()
    assert all([t.value for t in r.terms] == (["zorblax"] if r.row.doc_id < 10 else []) for r in found)


def test_copies_alone_do_not_reveal(spark):
    # A made-up address in copies of one text.
    rows = [(k, "Zorblax wrote me@mail.test") for k in range(20)] + [(30 + k, f"other {k}") for k in range(50)]
    found = privacy.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string"), ["doc_id"])
    assert not any(r.terms for r in found.collect())


def test_revealing_words_are_marked_all_over_the_document(spark):
    # A made-up name far from the made-up address in the signature, also as a part of the address.
    fillers = "one two three four five six seven eight nine ten eleven twelve".split()
    rows = [(k, f"Dear ZORBLAX,\n{' '.join(fillers[k:k + 6] * 10)}\nzorblax, Zorblaxian\nzorblax@mail.test") for k in range(6)]
    rows += [(10 + k, f"dear {' '.join(fillers)}") for k in range(100)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for r in privacy.find_personal_data(docs, ["doc_id", "text"]).where("row.doc_id < 10").collect():
        assert [r.row.text[t.start:t.end] for t in r.terms] == ["ZORBLAX", "zorblax", "Zorblaxian"]
        assert r.terms[0].start == 5 and r.terms[-1].end < r.base[0].start


def test_likeness_is_the_share_of_common_paragraphs(spark):
    rng = random.Random(9)
    lines = [f"line {k}" for k in range(400)]
    pairs = [(None, ""), ("a", None), ("a\nb", "b\na")] + [
        ("\n".join(rng.sample(lines, n)), "\n".join(rng.sample(lines, m))) for n, m in [(1, 1), (5, 6), (40, 40), (390, 395), (300, 2)]]
    df = spark.createDataFrame(pairs, "text string, edited string").withColumn("doc_id", F.lit(1))
    found = revisions.compare_versions(df.withColumn("other", revisions.paragraph_digests(F.col("text")))).collect()
    for (a, b), row in zip(pairs, found):
        a, b = ({line for line in (t or "").split("\n") if line} for t in (a, b))
        assert row.near_edited == pytest.approx(len(a & b) / len(a | b) if a | b else 1)
        assert row.near_next == 1
    assert found[2].fingerprint == found[2].edited_fingerprint


def test_insertions_into_a_long_paragraph_change_little(spark):
    rng = random.Random(2)
    long = " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 9))) for _ in range(2000))
    edits = ["x" + long, long + "x", f"{long[:6000]} more words {long[6000:]}"]
    df = spark.createDataFrame([(k, long, edited) for k, edited in enumerate(edits)], "doc_id long, text string, edited string")
    found = revisions.compare_versions(df.withColumn("other", revisions.paragraph_digests(F.lit("unlike")))).collect()
    assert all(r.near_edited > 0.9 and r.near_next == 0 for r in found)


def test_mix_meets_targets_and_limits(spark):
    rng = random.Random(7)
    names = ["a", "b", "c", "d", None]
    rows = [(k, names[k % 5 if k % 3 else 0], rng.choice([0, 1, 50, 3000])) for k in range(400)] + [(None, "a", 7), (1, names[1], 50)]
    placed, segments = mixing.mix(spark.createDataFrame(rows, "doc_id long, source string, size long"), block=64)
    targets = {r.source: (r.source_size, r.target) for r in placed.select("source", "source_size", "target").distinct().collect()}
    assert sum(t for _, t in targets.values()) == pytest.approx(sum(r[2] for r in rows))
    taken = segments.groupBy("source").agg(F.sum(F.col("last") - F.col("first")).alias("n")).collect()
    assert all(abs(r.n - targets[r.source][1]) <= 64 and targets[r.source][1] <= 3 * targets[r.source][0] for r in taken)
    each = segments.groupBy("source", "start", "size").agg(F.sum(F.col("last") - F.col("first")).alias("n"))
    assert each.where("n > 3 * size").count() == 0
    number = spark.range(777).select(mixing.permute(F.col("id"), F.lit(777).cast("long"), F.lit(1)).alias("p"))
    assert sorted(r.p for r in number.collect()) == list(range(777))


def test_mixed_texts_keep_columns_and_whole_words(spark):
    rows = [(k, " ".join(f"w{k}_{n}" for n in range(100)), "ab"[k % 2], "kept") for k in range(40)] + [(98, None, "a", ""), (99, " ", None, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, taken string")
    mixed = mixing.mixed_texts(docs, block=16).collect()
    assert mixed and mixed[0].asDict().keys() == set(docs.columns)
    assert all(word.startswith(f"w{r.doc_id}_") for r in mixed for word in r.text.split())
