"""The corpus jobs over whole small tables, against plain loops."""

import hashlib
import random
import re

import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from tillroll.llm import jobs

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
WORD = re.compile(r"[^ \t-\r]+")


def made_up_documents():
    rng = random.Random(12)
    vocabulary = ["".join(rng.choices("abcdefghié", k=rng.randint(2, 9))) for _ in range(300)]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(30, 120))) for _ in range(60)]
    texts += [texts[3], re.sub("[a-z]+", lambda m: m[0].upper(), texts[3]), texts[5] + " " + texts[6], texts[7] + " end", None, "", " \n", "one", "a b"]
    sources = ["web", "books", "code", "", None]
    return [(k, text, ["en", "de", None][k % 3], sources[min(rng.randrange(12), 4)], len(text or "")) for k, text in enumerate(texts)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(made_up_documents(), COLUMNS).write.parquet(f"{path}/documents.parquet")
    return path


def test_mix_follows_the_weights(spark, folder):
    docs = made_up_documents()
    sizes = {source: 0 for source in sorted({d[3] for d in docs if d[3] is not None})} | {None: 0}
    for _, text, _, source, _ in docs:
        sizes[source] += len(WORD.findall(text or ""))
    weights = {source: (5, 2, 1)[k % 3] for k, source in enumerate(sizes)}
    targets, left, still_open = {}, sum(sizes.values()), set(sizes)
    while still_open:
        shares = {s: left * weights[s] / sum(weights[o] for o in still_open) for s in still_open}
        full = {s: 3 * sizes[s] for s in still_open if shares[s] > 3 * sizes[s]}
        targets |= full or shares
        left -= sum(full.values())
        still_open = still_open - set(full) if full else set()
    found = jobs.mix_documents(spark, folder).collect()
    assert len(found) == len(docs)
    for row in found:
        assert row["size"] == len(WORD.findall(docs[row.doc_id][1] or "")) and row.taken <= 3 * row["size"]
        assert row.source_size == sizes[docs[row.doc_id][3]] and row.target == pytest.approx(targets[docs[row.doc_id][3]])


def fingerprint(text):
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    shingles = [" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_groups_equal_a_plain_loop(spark, folder):
    prints = {d[0]: fingerprint(d[1]) for d in made_up_documents()}
    group = dict(zip(prints, prints))
    for _ in prints:
        group = {a: min(group[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 3) for a in prints}
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in jobs.near_duplicate_documents(spark, folder).collect()}
    assert found == {k: (f"{prints[k]:016x}", group[k]) for k in prints}


def test_repeated_passages_leave_the_right_bytes(spark, folder):
    docs = {d[0]: (d[1] or "").encode() for d in made_up_documents()}
    first, expected = {}, {}
    for k, data in docs.items():
        starts = [at for at in range(len(data) - 49) if first.setdefault(data[at:at + 50], k) < k]
        gone = {b for at in starts for b in range(at, at + 50)}
        kept = bytes(c for at, c in enumerate(data) if at not in gone)
        expected[k] = (len(data), len(gone), sum(b - 1 not in gone for b in gone), hashlib.sha256(kept).hexdigest())
    assert {r[0]: tuple(r[1:]) for r in jobs.remove_repeated_passages(spark, folder).collect()} == expected


def test_chat_digests_equal_plain_ones(spark):
    # Made-up turns.
    rows = [(c, t, ["user", "assistant"][t % 2], [f"turn {t} " * t * 9, None, "</s><s>user<|>", "\\"][(c + t) % 4]) for c in range(5) for t in range(14)]
    found = {r.conv_id: r for r in jobs.chat_digests(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()}
    for conv in range(5):
        turns = "".join(f"{role}\n{text or ''}\n" for c, _, role, text in rows if c == conv)
        loss = "".join(text or "" for c, _, role, text in rows if c == conv and role == "assistant")
        row = found[conv]
        assert (row.n_turns, row.turns_sha256) == (14, hashlib.sha256(turns.encode()).hexdigest())
        assert (row.loss_chars, row.loss_sha256) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_take_odd_rows_and_empty_tables(spark, folder, name, stage):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    docs = docs.union(docs.where("doc_id in (1, 64)")).union(docs.where("doc_id = 2").withColumn("doc_id", F.lit(None).cast("long")))
    assert stage(spark, docs.limit(0), folder).count() == 0
    out = stage(spark, docs, folder)
    rows = out.collect()
    if name != "byte-level BPE":
        assert out.columns == docs.columns
    if name in ("personal data", "byte-level BPE"):
        assert len(rows) == docs.count()
    if name == "near-duplicates":
        ids = [r.doc_id for r in rows if r.doc_id is not None]
        assert len(ids) == len(set(ids)) and {0, 1, 3, 64} <= set(ids) and not {60, 61, 65, 66} & set(ids)
    if name == "quality rules":
        assert {r.doc_id for r in rows} > {0, 1, 2} and not {64, 65, 66, 67, 68} & {r.doc_id for r in rows}
