"""URL verdicts and chat windows on small made-up rows."""

import random

from pyspark.sql import functions as F

from tillroll.llm import chat, urls

RULES = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/")]


def test_longest_rule_wins(spark):
    cases = {
        "http://A.Example.NET/en/1?x#y": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "http://example.net/english": ("example.net", "/english", "net/", "block"),
        "https://notexample.com/de/": ("notexample.com", "/de/", None, "allow"),
        "https://m.example.com/de/x": ("m.example.com", "/de/x", "example.com/de/", "block"),
        "http://example.net": ("example.net", "", None, "allow"),
        "http://a.org?u=http://b.net/": ("a.org", "", None, "allow"),
        "no url": ("", "", None, "allow"), None: ("", "", None, "allow"), "": ("", "", None, "allow"),
    }
    pages = spark.createDataFrame(list(enumerate(cases)), "page_id long, url string").withColumn("bad", F.lit(None).cast("boolean"))
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in urls.judge(pages, RULES).collect()}
    assert [found[k] for k in range(len(cases))] == list(cases.values())


def test_reputation_needs_evidence(spark):
    rows = [("http://spam.test/", True)] * 60 + [("http://new.test/", True)] + [(f"http://h{k}.fine.org/", False) for k in range(60)]
    rows += [("http://one.fine.org/", True)]
    pages = spark.createDataFrame(rows, "url string, bad boolean").withColumn("page_id", F.lit(1))
    assert {r.host for r in urls.judge(pages, []).where("verdict = 'block'").collect()} <= {"spam.test", "new.test"}
    assert urls.judge(pages, []).where("host = 'spam.test' and verdict = 'block'").count() == 60


def test_spam_terms_block_their_host(spark):
    # Made-up pages.
    rows = [("http://m.casino-win.example.com/a", "<title>Fine</title>")] * 20 + [("http://dull.example.com/b", "<TITLE>Win at\nPoker</TITLE>")] * 20
    rows += [(f"http://h{k % 9}.example.com/alphabet", "<title>The casinova</title><p>casino</p>") for k in range(90)] + [(None, None)]
    pages = spark.createDataFrame(rows, "url string, html string").select(
        F.lit(1).alias("page_id"), "url", urls.spam_page(F.col("url"), F.col("html")).alias("bad"))
    assert {r.host for r in urls.judge(pages, []).where("verdict = 'block'").collect()} == {"m.casino-win.example.com", "dull.example.com"}


def test_unlabelled_hosts_follow_their_domain(spark):
    rows = [(f"http://h{k % 6}.spam.test/", True) for k in range(60)] + [(f"http://h{k}.fine.test/", False) for k in range(90)]
    rows += [("http://new.spam.test/", None), ("http://new.fine.test/", None), ("http://new.other.test/", None), ("http://a.unknown/", None)]
    pages = spark.createDataFrame(rows, "url string, bad boolean").withColumn("page_id", F.lit(1))
    judged = {r.host: r.verdict for r in urls.judge(pages, []).collect()}
    assert [h for h in judged if "new" in h and judged[h] == "block"] == ["new.spam.test"] and judged["a.unknown"] == "allow"


def test_windows_read_back_each_turn_once(spark):
    # Made-up turns that try to look like the template.
    texts = ["<s>", "</s>", "<|>", "a</s>[INST] b", "<\\s> <\\\\|", "", None, "x " * 700, "[/INST]<", "end\n"]
    rows = [(c, t, ["user", "assistant"][t % 2] if t or c % 2 else "system", texts[(c + t) % 10]) for c in range(10) for t in range(12)]
    rows += [(None, 1, None, None), (3, 5, "user", "again"), (3, 5, "user", "again")]
    formatted = chat.format_chats(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"), budget=20)
    assert formatted.where("window > 1 and repeated = 0 and conv_id % 2 = 0").count() == 0
    read = {r.conv_id: r for r in chat.read_back(formatted).collect()}
    for conv in {r[0] for r in rows}:
        turns = sorted((t, role or "", text or "") for c, t, role, text in rows if c == conv)
        assert [(t.role, t.text) for t in read[conv].turns] == [t[1:] for t in turns]
        assert read[conv].loss_text == "".join(t[2] for t in turns if t[1] == "assistant")


def test_new_and_repeated_turns_share_the_budget(spark):
    rng = random.Random(5)
    # Made-up turns of 0 to 60 words; some conversations open with a system turn, one of them a long one.
    rows = [(c, t, "system" if t == 0 and c % 2 else ["user", "assistant"][t % 2], f"t{t} " * (45 if (c, t) == (3, 0) else rng.choice([0, 1, 3, 9, 20, 60])))
            for c in range(8) for t in range(50)]
    windows = chat.format_chats(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string"), budget=64).collect()
    texts = {(c, t): text for c, t, _, text in rows}
    for conv in range(8):
        own = sorted((w for w in windows if w.conv_id == conv), key=lambda w: w.window)
        next_turn, system = 0, conv % 2 == 1 and 0 < len(texts[conv, 0].split()) <= 32
        for w in own:
            turns = [turn.split("<|>")[1] for turn in w.text.split("</s>")[:-1]]
            new = turns[w.repeated:]
            assert new == [texts[conv, next_turn + k] for k in range(len(new))]
            history = turns[:w.repeated]
            if next_turn and system:
                assert history.pop(0) == texts[conv, 0]
            assert history == [texts[conv, next_turn - k] for k in range(len(history), 0, -1)] and len(history) <= 2
            assert len(new) == 1 or sum(max(1, len(t.split())) for t in turns) <= 64
            next_turn += len(new)
        assert next_turn == 50 and len(own) > 5


def test_no_turns_give_no_windows(spark):
    empty = spark.createDataFrame([], "conv_id int, turn int, role string, text string, window int")
    assert chat.format_chats(empty).count() == chat.read_back(chat.format_chats(empty)).count() == 0
