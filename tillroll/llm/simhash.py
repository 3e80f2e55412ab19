"""Near-duplicates by SimHash fingerprints, found around the anchor points of a covering code.

A fingerprint has 64 bits.  Two that differ in at most three bits differ in at most one bit
in one of their halves.  The first 31 bits of a half are a point of the space that the
Hamming code with 2^26 code words covers perfectly: each point is within one bit of exactly
one code word, its home anchor.  A second point within one bit of the first is within two
bits of that anchor.  So each distinct fingerprint goes to every anchor within two bits
(sixteen at most in each half) and is compared there with those at home.  No link is missed,
and no fingerprint meets more than a tiny share of the others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.common import bound_arrow_batches, let, lower_ascii, over_all_tasks, shared_table, words
from tillroll.llm.components import components

POINT_BITS = 31


def shingle_hashes(text: Column, length: int) -> Column:
    """XXH64 (seed 42) of every run of ``length`` words, repeats included; of all words if there are fewer."""
    def hashes(tokens: Column) -> Column:
        last = F.greatest(F.size(tokens) - F.lit(length), F.lit(0))
        each = F.transform(F.sequence(F.lit(0), last),
                           lambda k: F.xxhash64(F.array_join(F.slice(tokens, k + 1, F.lit(length)), " ")))
        return F.when(F.size(tokens) > 0, each).otherwise(F.array().cast("array<bigint>"))
    return let(words(lower_ascii(text)), hashes)


def _majority(hashes: np.ndarray) -> int:
    """The bits set in over half of the hashes."""
    counts = np.zeros(64, np.int64)
    for k in range(0, len(hashes), 1 << 16):
        part = np.ascontiguousarray(hashes[k:k + (1 << 16)]).view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, length: int = 3, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and ``fingerprint`` (a long) of every row; a text without words has fingerprint zero."""
    bound_arrow_batches(docs.sparkSession)
    hashed = docs.select(F.col(doc_id).alias("doc_id"), shingle_hashes(F.col(text), length).alias("hashes"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("hashes")
            flat, ends = lists.values.to_numpy(), lists.offsets.to_numpy()
            found = [_majority(flat[a:b]) for a, b in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.int64())],
                                             ["doc_id", "fingerprint"])

    kind = hashed.schema["doc_id"].dataType.simpleString()
    return hashed.mapInArrow(run, f"doc_id {kind}, fingerprint bigint")


def _syndrome(point: Column) -> Column:
    """Exclusive or of the positions (from 1) of the set bits: zero for a code word, else the bit to flip."""
    total = F.lit(0)
    for k in range(5):
        mask = sum(1 << (p - 1) for p in range(1, POINT_BITS + 1) if p >> k & 1)
        total = total + (F.bit_count(point.bitwiseAND(F.lit(mask))) % 2) * (1 << k)
    return total


def _flip(position: Column) -> Column:
    """The bit at ``position`` (from 1) as a number; none at position zero."""
    return F.when(position > 0, F.call_function("shiftleft", F.lit(1).cast("long"), position - 1)).otherwise(F.lit(0))


def _points(prints: DataFrame) -> DataFrame:
    """The point of each half, with its half in the bit above it."""
    mask = F.lit((1 << POINT_BITS) - 1)
    low = F.col("fingerprint").bitwiseAND(mask)
    high = F.shiftright("fingerprint", 32).bitwiseAND(mask).bitwiseOR(F.lit(1 << POINT_BITS))
    points = prints.select("fingerprint", F.explode(F.array(low, high)).alias("point"))
    return points.withColumn("wrong", _syndrome(F.col("point")))


def links(prints: DataFrame, most: int = 3) -> DataFrame:
    """Pairs ``a`` < ``b`` of distinct fingerprints that differ in at most ``most`` (up to three) bits."""
    if not 0 <= most <= 3:
        raise ValueError("two halves find fingerprints that differ in three bits at most")
    points = _points(over_all_tasks(prints.select("fingerprint").distinct(), "fingerprint"))
    home = points.select(F.col("fingerprint").alias("a"), F.col("point").bitwiseXOR(_flip(F.col("wrong"))).alias("anchor"))
    # The code words within two bits: one bit away the home, two bits away one for each pair
    # of positions whose exclusive or is the syndrome.
    other = F.filter(F.transform(F.sequence(F.lit(0), F.lit(POINT_BITS)),
                                 lambda p: F.struct(p.alias("p"), p.bitwiseXOR(F.col("wrong")).alias("q"))),
                     lambda x: x.p < x.q)
    near = F.when(F.col("wrong") == 0, F.array(F.col("point"))).otherwise(
        F.transform(other, lambda x: F.col("point").bitwiseXOR(_flip(x.p)).bitwiseXOR(_flip(x.q))))
    copies = points.select(F.col("fingerprint").alias("b"), F.explode(near).alias("anchor"))
    differ = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    return home.join(copies, "anchor").where((F.col("a") < F.col("b")) & (differ <= most)).select("a", "b")


def near_duplicates(docs: DataFrame, length: int = 3, most: int = 3, doc_id: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of every row.

    ``component_id`` is the smallest id that links of at most ``most`` differing bits reach,
    the row's own included.  Equal fingerprints are one node, however many rows share them.
    Rows without an id keep their place in a component and give it no id; a component of such
    rows only has a null id.  Repeated rows are returned as often as they come.
    """
    prints = shared_table(fingerprints(docs, length, doc_id, text), "fingerprints")
    classes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    linked = components(links(prints, most)).withColumnRenamed("node", "fingerprint")
    least = linked.join(classes, "fingerprint").groupBy("root").agg(F.min("first_id").alias("least_id"))
    linked = linked.join(least, "root").select("fingerprint", "least_id")
    classes = classes.join(linked, "fingerprint", "left")
    classes = classes.select("fingerprint", F.coalesce("least_id", "first_id").alias("component_id"))
    return prints.join(classes, "fingerprint").select("doc_id", "fingerprint", "component_id")
