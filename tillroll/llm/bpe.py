"""Byte-level BPE encoding and decoding of whole texts.

Texts are cut into pre-tokens by ``pretokens``; each distinct pre-token is merged once per
Python worker and remembered.  ``encode`` keeps, beside the ids, the index at which every
pre-token begins, so that any run of pre-tokens can be decoded by itself.

Null and empty texts have no ids and decode to no bytes.  Other columns are kept; columns
that carry the names of the new ones are replaced.
"""

from __future__ import annotations

import base64
import uuid
from array import array
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm.common import bound_arrow_batches
from tillroll.llm.pretokens import in_groups, split_texts

#: Pre-tokens that one Python worker remembers before it starts afresh.
REMEMBERED = 1_000_000


def read_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """The vocabulary of a rank file: a token in base64 and its rank on each line.

    A vocabulary has a fixed size (some 50,000 tokens), so it is read on Spark's driver.
    """
    lines = spark.read.text(path).where(F.length("value") > 0).collect()
    return {base64.b64decode(token): int(rank) for token, rank in (line.value.split() for line in lines)}


def merge(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The ids of one pre-token: the adjacent pair of lowest rank is joined first, leftmost on ties."""
    if piece in ranks:
        return [ranks[piece]]
    end = len(piece)
    after = list(range(1, end + 1))
    before = list(range(-1, end - 1))
    pairs = [(ranks[pair], k, k + 2) for k in range(end - 1) if (pair := piece[k:k + 2]) in ranks]
    heapify(pairs)
    while pairs:
        _, start, stop = heappop(pairs)
        middle = after[start]
        if middle < 0 or middle == end or after[middle] != stop:
            continue  # one of the two has been joined to another meanwhile
        after[start], after[middle] = stop, -1
        if stop < end:
            before[stop] = start
            if (rank := ranks.get(piece[start:after[stop]])) is not None:
                heappush(pairs, (rank, start, after[stop]))
        left = before[start]
        if left >= 0 and (rank := ranks.get(piece[left:stop])) is not None:
            heappush(pairs, (rank, left, stop))
    ids, k = [], 0
    while k < end:
        ids.append(ranks[piece[k:after[k]]])
        k = after[k]
    return ids


class Encoder(dict):
    """Maps a pre-token to its place among the remembered ids, and merges it when it is new."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks = ranks
        self.forget()

    def forget(self) -> None:
        self.clear()
        self.ids, self.ends = array("i"), array("q", [0])

    def __missing__(self, piece: str) -> int:
        self.ids.extend(merge(piece.encode("utf-8", "surrogatepass"), self.ranks))
        self.ends.append(len(self.ids))
        self[piece] = place = len(self)
        return place

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """All ids, the ids of each text, the start of each pre-token in its text's ids, the pre-tokens of each text."""
        if len(self) > REMEMBERED:
            self.forget()
        joined, starts, ends, counts = split_texts(texts)
        places = np.fromiter((self[joined[a:b]] for a, b in zip(starts.tolist(), ends.tolist())), np.int64, len(starts))
        bounds = np.array(self.ends)
        lengths = np.diff(bounds)[places]
        so_far = np.append(0, np.cumsum(lengths))
        ids = np.array(self.ids, np.int32)[_runs(bounds[places], lengths)]
        firsts = np.append(0, np.cumsum(counts))
        return ids, np.diff(so_far[firsts]), so_far[:-1] - np.repeat(so_far[firsts[:-1]], counts), counts


def _runs(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indexes start, start + 1, ... of every run, one run after the other."""
    so_far = np.cumsum(lengths)
    return np.repeat(starts - so_far + lengths, lengths) + np.arange(so_far[-1] if len(so_far) else 0)


def _lists(values: list[np.ndarray], counts: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    ends = np.append(0, np.cumsum(np.concatenate(counts))) if counts else np.zeros(1)
    flat = np.concatenate(values) if values else np.zeros(0)
    return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(flat.astype(np.int32), kind))


def _with_columns(df: DataFrame, names: list[str], kind: T.DataType) -> T.StructType:
    kept = [f for f in df.schema.fields if f.name.lower() not in names]
    return T.StructType([*kept, *(T.StructField(n, kind) for n in names)])


def _replaced(batch: pa.RecordBatch, schema: T.StructType, new: dict[str, pa.Array]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({n: new[n] if n in new else batch.column(n) for n in schema.names})


#: One encoder for each Python worker and vocabulary, so that later tasks find what earlier ones merged.
_ENCODERS: dict[str, Encoder] = {}


def encode(docs: DataFrame, ranks: dict[bytes, int], text: str = "text") -> DataFrame:
    """Add ``ids`` and ``piece_starts`` (the index in ``ids`` at which each pre-token begins)."""
    bound_arrow_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    vocabulary = uuid.uuid4().hex
    schema = _with_columns(docs, ["ids", "piece_starts"], T.ArrayType(T.IntegerType()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if vocabulary not in _ENCODERS:
            _ENCODERS.clear()
        encoder = _ENCODERS.setdefault(vocabulary, Encoder(shared.value))
        for batch in batches:
            parts = [encoder.encode(g) for g in in_groups([t or "" for t in batch.column(text).to_pylist()])]
            ids, sizes, starts, counts = ([p[k] for p in parts] for k in range(4))
            yield _replaced(batch, schema, {"ids": _lists(ids, sizes, pa.int32()),
                                            "piece_starts": _lists(starts, counts, pa.int32())})

    return docs.mapInArrow(run, schema)


def decode(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Add ``decoded``, the bytes that ``ids`` stand for."""
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)
    schema = _with_columns(encoded, ["decoded"], T.BinaryType())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = sorted(shared.value, key=shared.value.get)
        known = np.array([shared.value[t] for t in tokens])
        pool = np.frombuffer(b"".join(tokens), np.uint8)
        lengths = np.zeros(known[-1] + 1, np.int64)
        lengths[known] = [len(t) for t in tokens]
        starts = np.cumsum(lengths) - lengths
        for batch in batches:
            ids = batch.column("ids")
            found = []
            for k in range(len(ids)):
                own = ids[k].values.to_numpy() if ids[k].is_valid else np.zeros(0, np.int32)
                found.append(pool[_runs(starts[own], lengths[own])].tobytes())
            yield _replaced(batch, schema, {"decoded": pa.array(found, pa.binary())})

    return encoded.mapInArrow(run, schema)
