"""From raw documents to token ids: filter, deduplicate, redact, mix and encode.

``STAGES`` lists the steps in order.  Each takes the documents that the step before it kept,
as a written table, and returns documents with the same columns; the last returns token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm import bpe, mixing, privacy, quality, simhash
from tillroll.llm.common import shared_table
from tillroll.llm.jobs import rank_file


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.judge(docs, docs.columns).where("kept").select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest id.

    Repeated rows of one id count once; documents without an id stay.
    """
    found = simhash.near_duplicates(docs, length=3, most=3)
    copies = found.where(F.col("component_id") < F.col("doc_id")).select("doc_id").distinct()
    same_id = Window.partitionBy("doc_id").orderBy("doc_id")
    rest = docs.select("doc_id", F.struct(*docs.columns).alias("row")).join(copies, "doc_id", "left_anti")
    first = F.col("doc_id").isNull() | (F.row_number().over(same_id) == 1)
    return rest.select("row", first.alias("first")).where("first").select("row.*")


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind and revealing words taken out."""
    found = privacy.find_personal_data(docs, docs.columns)
    text = privacy.redact(F.col("row.text"), privacy.all_spans(F.col("base"), F.col("terms")))
    return _measured(found.select(F.col("row").withField("text", text).alias("row")).select("row.*"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often, and as much of them, as the target weights of their sources ask for."""
    return _measured(mixing.mixed_texts(docs))


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every text."""
    encoded = bpe.encode(docs, bpe.read_ranks(spark, rank_file()))
    return encoded.select("doc_id", "lang", "source", "ids", F.size("ids").alias("n_tokens"))


def _measured(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


STAGES = [
    ("quality rules", drop_poor_documents),
    ("near-duplicates", drop_near_duplicates),
    ("personal data", redact_personal_data),
    ("mixing", mix_sources),
    ("byte-level BPE", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents below ``sf_dir``; each result is written before the next stage reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = shared_table(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
