import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tillroll.llm import divergence

SCHEMA = "text string, lang string, source string, extra int"


def _expected(rows, least, top):
    """The same comparison in plain loops over every document."""
    held, used, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in [[value or "" for value in row[:3]] for row in rows]:
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower)
        held[lang].update(set(terms))
        used[lang, source].update(terms)
        groups[lang].add(source)
    out = []
    for lang, sources in groups.items():
        kept = [t for t, n in held[lang].items() if n >= least]

        def shares(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 2) // (total + 2 * len(kept)) for t in kept}

        own = {s: shares(used[lang, s]) for s in sources}
        whole = shares(sum((used[lang, s] for s in sources), Counter()))

        def apart(p, q):
            return (p - q) ** 2 // (p + q)

        for s in sources:
            pairs = [(o, sum(apart(own[s][t], own[o][t]) for t in kept)) for o in sources - {s}]
            terms = [(t, apart(own[s][t], whole[t])) for t in kept if used[lang, s][t] and own[s][t] > whole[t]]
            for part, items, most in (("pair", pairs, None), ("term", terms, top)):
                ranked = sorted(items, key=lambda x: (-x[1], x[0].encode()))[:most]
                out += [(lang, s, part, item, value, rank) for rank, (item, value) in enumerate(ranked, 1)]
    return sorted(out)


@pytest.mark.parametrize("held", [1, divergence.HELD_BYTES])
def test_comparison_equals_plain_loops(spark, monkeypatch, held):
    # ``held`` of one byte makes every batch a table of its own, so runs of equal keys cross tables.
    monkeypatch.setattr(divergence, "HELD_BYTES", held)
    words = ["the", "The,", "the-the", "été", "ÉTÉ!", "a1b", "x y", "42", "rare", "(rare)", "rare."]
    rows = [(" ".join(words[(i * k) % len(words)] for k in range(i % 7 + 1)), ["en", "fr", None][i % 3], f"s{i % 5}", i) for i in range(90)]
    rows += [rows[0]] * 4 + [(None, "en", None, 0), ("", "xx", "only", 0), ("\n \t", "en", "s1", 0), ("the " * 3000, "en", "s2", 0)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    for least in (3, 10):
        found = divergence.compare_sources(docs, least_docs=least, most_terms=4)
        assert sorted(map(tuple, found.collect())) == _expected(rows, least, 4)


def test_equal_keys_are_summed_over_tables(monkeypatch):
    """A partition that doesn't fit into one table gives the same sums."""
    monkeypatch.setattr(divergence, "HELD_BYTES", 1)
    # Spark sends the language first and names the parts of its lists "element".
    docs, sources, times = (pa.list_(pa.field("element", kind)) for kind in (pa.int64(), pa.int32(), pa.int64()))
    schema = pa.schema([("lang", pa.string()), ("chunk", pa.string()), ("often", pa.bool_()), ("docs", docs), ("sources", sources), ("times", times)])
    rows = [("en", "a", False, [n], [n % 2], [1]) for n in range(5)] + [("en", "b", False, [7], [0], [2])]
    batches = [pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, schema)], schema=schema) for row in rows]
    found = [row for table in divergence._whole_runs(iter(batches), ("chunk", "lang"), 4) for row in table.to_pylist()]
    assert found == [{"lang": "en", "chunk": "a", "often": True, "docs": [], "sources": [0, 1], "times": [3, 2]},
                     {"lang": "en", "chunk": "b", "often": False, "docs": [7], "sources": [0], "times": [2]}]


def test_no_documents(spark):
    assert divergence.compare_sources(spark.createDataFrame([], SCHEMA)).count() == 0


def test_language_without_kept_terms_has_pairs_of_zero(spark):
    docs = spark.createDataFrame([("one", "en", "a", 0), ("two", "en", "b", 0)], SCHEMA)
    found = divergence.compare_sources(docs).where(F.col("part") == "pair")
    assert sorted((r.source, r.item, r.value, r["rank"]) for r in found.collect()) == [("a", "b", 0, 1), ("b", "a", 0, 1)]
