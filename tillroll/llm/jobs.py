"""One function per registered job: ``(spark, data_dir) -> DataFrame``.

``data_dir`` holds ``documents.parquet``, ``pages.parquet`` and ``conversations.parquet``.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import bpe, chat, divergence, languages, mixing, privacy, quality, repair, repeats, simhash, token_counts, urls
from tillroll.llm.common import count_words, shared_table

RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def rank_file() -> str:
    """The rank file in the folder that TOKENIZER_DIR names, as a path on this machine."""
    return "file://" + os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes of every document."""
    ranks = bpe.read_ranks(spark, rank_file())
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    decoded = bpe.decode(bpe.encode(docs, ranks).select("doc_id", "ids"), ranks)
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the smallest id it is linked to."""
    found = simhash.near_duplicates(_table(spark, data_dir, "documents"), length=3, most=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


URL_RULES = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/")]


def judge_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, fitting rule and verdict of every page; pages with spam terms count against their host."""
    pages = _table(spark, data_dir, "pages").select("page_id", "url", urls.spam_page(F.col("url"), F.col("html")).alias("bad"))
    return urls.judge(pages, URL_RULES).drop("low")


def chat_digests(rows: DataFrame) -> DataFrame:
    """Format conversations and return, read back from the windows, digests of turns and of loss texts."""
    read = chat.read_back(chat.format_chats(rows))
    lines = F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n")))
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.char_length("loss_text").cast("long").alias("loss_chars"), F.sha2("loss_text", 256).alias("loss_sha256"),
        "formatted_chars")


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = privacy.find_personal_data(_table(spark, data_dir, "documents"), ["doc_id"])

    def count(kind):
        return F.size(F.filter("base", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    return found.select("row.doc_id", *map(count, privacy.KINDS), F.sha2(listed(F.col("base")), 256).alias("base_sha256"),
                        listed(privacy.all_spans(F.col("base"), F.col("terms"))).alias("spans"))


def judge_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics and verdict of every document."""
    judged = quality.judge(_table(spark, data_dir, "documents"), ["doc_id"])
    return judged.select("row.doc_id", *(c for c in judged.columns if c != "row"))


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all sources to their target weights takes of every document."""
    sized = _table(spark, data_dir, "documents").select("doc_id", "source", count_words(F.col("text")).alias("size"))
    rows, segments = mixing.mix(shared_table(sized, "mix-sizes"))
    taken = segments.groupBy("source", "start").agg(F.sum(F.col("last") - F.col("first")).alias("taken"))
    taken = taken.withColumnsRenamed({"source": "s", "start": "b"})
    same = F.col("source").eqNullSafe(F.col("s")) & (F.col("start") == F.col("b")) & (F.col("size") > 0)
    return rows.join(taken, same, "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"), "source")


def count_document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document under a unigram model over the rank file's vocabulary."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return token_counts.with_token_counts(docs, bpe.read_ranks(spark, rank_file()))


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes of every document that repeat 50 bytes or more of an earlier one, and a digest of the rest."""
    found = repeats.remove_repeats(_table(spark, data_dir, "documents"), length=50)
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def compare_document_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divergence of every two sources of a language, and the terms that set each source apart."""
    return divergence.compare_sources(_table(spark, data_dir, "documents"))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each conversation's ``role:text`` lines, which come together and in order."""
    current, digest = None, None
    for batch in batches:
        done = []
        for conv_id, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
            line = f"{role}:{text}".encode()
            if digest is not None and conv_id == current:
                digest.update(b"\n" + line)
                continue
            if digest is not None:
                done.append((current, digest.hexdigest()))
            current, digest = conv_id, hashlib.sha256(line)
        kind = batch.schema.field("conv_id").type
        yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], kind), pa.array([d[1] for d in done], pa.string())], names=["conv_id", "sha256"])
    if digest is not None:
        yield pa.RecordBatch.from_arrays([pa.array([current], kind), pa.array([digest.hexdigest()], pa.string())], names=["conv_id", "sha256"])


def repair_digests(rows: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, cheapest repair and digest of the repaired turns of every id in ``conversations``; ids without rows have no faults."""
    repairs = shared_table(repair.find_repairs(rows), "repairs")
    digests = repair.repaired(rows, repairs).mapInArrow(_digests, f"conv_id {rows.schema['conv_id'].dataType.simpleString()}, sha256 string")
    found = conversations.select("conv_id").distinct().join(repairs, "conv_id", "left").join(digests, "conv_id", "left")
    numbers = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return found.select("conv_id", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in numbers), F.coalesce("audit", F.lit("")).alias("audit"),
                        F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))


def identify_document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from two thirds of them; ``held_out`` marks the others."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", "lang", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    model = languages.train(docs.where(~F.col("held_out")).select("text", "lang"))
    found = languages.identify(docs.select("doc_id", "held_out", "text"), model, ["doc_id", "held_out"])
    return found.select("row.*", "lang_pred", "score")
