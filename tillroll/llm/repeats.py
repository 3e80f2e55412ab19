"""Remove passages that an earlier document already has, byte by byte and exactly.

A byte goes if a string of 50 bytes that covers it also starts in a document with a smaller
id.  Sorting every suffix of the corpus would answer that, at many times the size of the
text.  Prefix-free parsing shrinks the work: a rolling hash picks triggers that depend on the
text around them only, so equal passages are cut into equal phrases.  Every string of 50
bytes holds a trigger, its least one, and equal strings hold it at the same place.

First the triggers are counted.  Only phrases whose trigger comes in several documents can
repeat (about a sixth); they travel with the bytes around them to the task of their trigger.
There the distinct phrases form a dictionary, and the documents a parse: numbers of phrases.
A string of 50 bytes is the end of a phrase, up to its trigger, and what follows in the text.
The ends of the dictionary's phrases are put in order, and so is what follows them, as far as
a string reaches.  Both orders together are the order of the corpus, in which equal strings
are neighbours, compared byte by byte.

A passage that very many documents hold would bring all of them to one task.  So phrases of
common triggers are taken apart into their strings, whose first documents Spark aggregates
before any shuffle, by a hash of 64 bits for each string.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.common import bound_arrow_batches, shared_table

TRIGGER = 20
#: Words of 64 bits in the largest filter that is sent to every task (128 MB).  Smaller filters have a word
#: for four triggers; a fuller one lets more phrases pass that don't repeat, a sixth of them at 17 triggers a word.
MOST_WORDS = 1 << 24
#: Triggers in more documents than this are common.  Their strings take many times the disk of their phrases,
#: which are about 16 MB for so many documents.
MOST_TOGETHER = 200_000
#: Bytes of phrases that a task puts in order at once.
PORTION = 1 << 22
_FACTOR, _SPREAD = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


def _bytes_of(data: bytes) -> np.ndarray:
    return np.frombuffer(data, np.uint8)


def _mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    x = a * _FACTOR + b
    x ^= x >> np.uint64(32)
    x *= _SPREAD
    x ^= x >> np.uint64(32)
    return x


def rolling_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` bytes from each position on, by doubling."""
    power, size, done, found = data.astype(np.uint64) + np.uint64(1), 1, 0, None
    while True:
        if length & size:
            if found is None:
                found = power
            else:
                n = min(len(found), len(power) - done)
                found = _mixed(found[:n], power[done:done + n])
            done += size
        if done == length:
            return found
        power = _mixed(power[:-size], power[size:])
        size *= 2


def _slide(values: np.ndarray, width: int, least: Callable) -> np.ndarray:
    """The least (or greatest) of ``width`` values from each position on."""
    size = 1
    while size * 2 <= width:
        values, size = least(values[:-size], values[size:]), size * 2
    return least(values[:len(values) - (width - size)], values[width - size:]) if size < width else values


def phrases(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The trigger of each phrase, and the first and the last start of strings that belong to it.

    A string of ``length`` bytes belongs to the least trigger in it, the first one on ties.
    Texts shorter than ``length`` have no phrases.
    """
    if len(data) < length:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    hashes = rolling_hashes(data, TRIGGER)
    width = length - TRIGGER + 1
    least = _slide(hashes, width, np.minimum)
    change = np.flatnonzero(np.append(True, least[1:] != least[:-1]))
    return least[change].view(np.int64), change, np.append(change[1:], len(least)) - 1


def _texts(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    whole = F.coalesce(F.col(text), F.lit(""))
    # Rows without an id come last.
    order = F.coalesce(F.col(doc_id).cast("long"), F.lit((1 << 63) - 1))
    return docs.select(order.alias("doc"), F.hash(whole).alias("version"), whole.cast("binary").alias("data"))


def _triggers(texts: DataFrame, length: int) -> DataFrame:
    """Every distinct trigger of every text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            found = [np.unique(phrases(_bytes_of(data), length)[0]) for data in batch.column("data").to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found))], ["trigger"])

    return texts.select("data").mapInArrow(run, "trigger bigint")


def _marks(triggers: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The word of each trigger in a Bloom filter, and its three bits there."""
    x = _mixed(triggers.view(np.uint64), np.uint64(1)) * _FACTOR
    one, low = np.uint64(1), np.uint64(63)
    bits = one << (x >> np.uint64(58)) | one << (x >> np.uint64(52) & low) | one << (x >> np.uint64(46) & low)
    return (x >> np.uint64(20) & np.uint64(words - 1)).astype(np.int64), bits


def _filter(triggers: DataFrame, words: int) -> np.ndarray:
    """A Bloom filter of all triggers, put together by word before its words reach Spark's driver."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            word, bits = _marks(batch.column("trigger").to_numpy(), words)
            yield pa.RecordBatch.from_arrays([pa.array(word), pa.array(bits.view(np.int64))], ["word", "bits"])

    found = triggers.mapInArrow(run, "word bigint, bits bigint").groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
    filled = np.zeros(words, np.uint64)
    filled[found["word"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return filled


def _holds(marked: np.ndarray, triggers: np.ndarray) -> np.ndarray:
    """Which triggers a Bloom filter holds, and a few more: the same ones in every text."""
    word, bits = _marks(triggers, len(marked))
    return marked[word] & bits == bits


def _common_repeats(texts: DataFrame, length: int, common: Broadcast) -> DataFrame:
    """Strings of common triggers that start in an earlier document too, each as a span."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            parts = []
            for data in map(_bytes_of, batch.column("data").to_pylist()):
                triggers, first, last = phrases(data, length)
                own = _holds(common.value, triggers)
                edges = np.zeros(len(data) + 1, np.int8)
                edges[first[own]] += 1
                edges[last[own] + 1] -= 1
                starts = np.flatnonzero(np.cumsum(edges))
                parts.append((rolling_hashes(data, length)[starts].view(np.int64) if len(starts) else starts, starts))
            row = pa.array(np.repeat(np.arange(len(parts)), [len(starts) for _, starts in parts]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([strings for strings, _ in parts])), batch.column("doc").take(row), batch.column("version").take(row),
                 pa.array(np.concatenate([starts for _, starts in parts]).astype(np.int32))], ["string", "doc", "version", "start"])

    strings = shared_table(texts.mapInArrow(run, "string bigint, doc bigint, version int, start int"), "common-strings")
    earliest = strings.groupBy("string").agg(F.min("doc").alias("earliest"), F.max("doc").alias("latest")).where("earliest < latest")
    return strings.join(earliest, "string").where("earliest < doc").select("doc", "version", "start", (F.col("start") + length).alias("end"))


def _phrase_rows(texts: DataFrame, length: int, repeated: np.ndarray, common: Broadcast) -> DataFrame:
    """Phrases with the place of their first string and the bytes of all their strings.

    Those of ``common`` triggers are left out, and by the filter ``repeated`` those whose
    trigger comes once, all but a few.
    """
    shared = texts.sparkSession.sparkContext.broadcast(repeated)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            parts, own = [], []
            for data in batch.column("data").to_pylist():
                triggers, first, last = phrases(_bytes_of(data), length)
                chosen = _holds(shared.value, triggers) & ~_holds(common.value, triggers)
                triggers, first, last = triggers[chosen], first[chosen], last[chosen]
                own += [data[a:b + length] for a, b in zip(first.tolist(), last.tolist())]
                parts.append((triggers, first))
            row = np.repeat(np.arange(len(parts)), [len(first) for _, first in parts])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([triggers for triggers, _ in parts])), batch.column("doc").take(pa.array(row)),
                 batch.column("version").take(pa.array(row)), pa.array(np.concatenate([first for _, first in parts]).astype(np.int32)),
                 pa.array(own, pa.binary())], ["trigger", "doc", "version", "start", "bytes"])

    return texts.mapInArrow(run, "trigger bigint, doc bigint, version int, start int, bytes binary")


def _in_order(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of rows of bytes, and how many bytes each of them, in that order, shares with the one before."""
    words = np.zeros((len(rows), -(-rows.shape[1] // 8) * 8), np.uint8)
    words[:, :rows.shape[1]] = rows
    order = np.lexsort(words.view(">u8").astype(np.uint64).T[::-1])
    ordered = rows[order]
    differ = ordered[1:] != ordered[:-1]
    return order, np.append(0, np.where(differ.any(axis=1), differ.argmax(axis=1), rows.shape[1]))


def _first_documents(data: np.ndarray, offsets: np.ndarray, triggers: np.ndarray, docs: np.ndarray, length: int) -> np.ndarray:
    """The first document of every string in the dictionary's phrases, phrase by phrase.

    ``docs`` has the first document of each phrase.  A string is the end of a phrase up to its
    first trigger, then what follows.  The ends are put in order, and so is what follows; equal
    strings have equal ranks in both orders.
    """
    begin, end = offsets[:-1], offsets[1:]
    strings = end - begin - length + 1
    place = np.cumsum(strings) - strings - begin
    hashes = rolling_hashes(data, TRIGGER).view(np.int64)
    own = np.repeat(np.arange(len(begin)), end - begin)[:len(hashes)]
    hits = np.flatnonzero(hashes == triggers[own])
    hits = hits[hits + TRIGGER <= end[own[hits]]]
    own = own[hits]
    # The strings from one trigger to the next belong to the next.
    low = np.maximum(np.append(0, hits[:-1] + 1), begin[own])
    high = np.minimum(hits, end[own] - length)
    used = low <= high
    hits, own, low, high = hits[used], own[used], low[used], high[used]

    reach = length - TRIGGER
    margin = np.zeros(reach, np.uint8)
    around = np.concatenate([margin, data, margin])
    # Bytes beyond a phrase may get into these rows, but no string of the phrase reaches them.
    order, shared = _in_order(sliding_window_view(around, length)[hits][:, ::-1])
    hits, own, low, high = hits[order], own[order], low[order], high[order]
    after, shared_after = _in_order(sliding_window_view(around, reach)[hits + length])
    rank_after = np.empty(len(hits), np.int64)
    rank_after[after] = np.arange(len(hits))
    first = np.empty(int(strings.sum()), np.int64)
    for back in range(reach + 1):
        start = hits - back
        held = np.flatnonzero((low <= start) & (start <= high))
        if not len(held):
            continue
        ends = np.cumsum(shared < back + TRIGGER)[held]
        rests = np.cumsum(shared_after < reach - back)[rank_after[held]]
        both = ends * (len(hits) + 1) + rests
        sort = np.argsort(both)
        groups = np.flatnonzero(np.append(True, np.diff(both[sort]) != 0))
        least = np.minimum.reduceat(docs[own[held[sort]]], groups)
        at = held[sort]
        first[place[own[at]] + start[at]] = np.repeat(least, np.diff(np.append(groups, len(held))))
    return first


def _repeats_in(rows: pa.Table, length: int) -> pa.RecordBatch:
    """The runs of strings of some triggers that start in an earlier document too."""
    docs, versions, starts = (rows[c].to_numpy() for c in ("doc", "version", "start"))
    parse = rows["bytes"].combine_chunks().dictionary_encode()
    phrase, dictionary = parse.indices.to_numpy(), parse.dictionary
    offsets = np.frombuffer(dictionary.buffers()[1], np.int32)[dictionary.offset:dictionary.offset + len(dictionary) + 1].astype(np.int64)
    triggers, earliest = np.empty(len(dictionary), np.int64), np.full(len(dictionary), np.iinfo(np.int64).max)
    triggers[phrase] = rows["trigger"].to_numpy()
    np.minimum.at(earliest, phrase, docs)
    first = _first_documents(np.frombuffer(dictionary.buffers()[2], np.uint8)[:offsets[-1]], offsets, triggers, earliest, length)

    strings = np.diff(offsets) - length + 1
    counts = strings[phrase]
    row = np.repeat(np.arange(len(rows)), counts)
    inside = np.arange(len(row)) - (np.cumsum(counts) - counts)[row]
    repeats = first[(np.cumsum(strings) - strings)[phrase][row] + inside] < docs[row]
    opens = repeats & ~(np.append(False, repeats[:-1]) & (inside > 0))
    closes = repeats & ~(np.append(repeats[1:], False) & np.append(inside[1:] > 0, False))
    at, end = np.flatnonzero(opens), np.flatnonzero(closes)
    own = row[at]
    return pa.RecordBatch.from_arrays(
        [pa.array(docs[own]), pa.array(versions[own]), pa.array((starts[own] + inside[at]).astype(np.int32)),
         pa.array((starts[own] + inside[end] + length).astype(np.int32))], ["doc", "version", "start", "end"])


def _repeated(rows: DataFrame, length: int) -> DataFrame:
    """Runs of strings that start in an earlier document too; all rows of a trigger are in one partition."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [batch for batch in batches if len(batch)]
        if not held:
            return
        table = pa.Table.from_batches(held)
        del held
        # Equal strings have equal triggers, so portions of the triggers can be looked at one after the other.
        portions = -(-table["bytes"].nbytes // PORTION)
        portion = (table["trigger"].to_numpy().view(np.uint64) * _FACTOR >> np.uint64(40)) % np.uint64(portions)
        for k in range(portions):
            if len(own := np.flatnonzero(portion == k)):
                yield _repeats_in(table.take(pa.array(own)), length)

    return rows.mapInArrow(run, "doc bigint, version int, start int, end int")


def remove_repeats(docs: DataFrame, length: int = 50, doc_id: str = "doc_id", text: str = "text",
                   most_together: int = MOST_TOGETHER) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept`` (the bytes left) of every row.

    Strings are judged on the input, not on what is left, and never cross documents.  Null
    texts are empty.  ``length`` is over 20.  Rows that share an id don't remove each other's bytes; rows without an
    id come after all others.  Offsets are in bytes of UTF-8.  ``most_together`` only says how
    many documents one task compares at once; the result is the same.
    """
    bound_arrow_batches(docs.sparkSession)
    texts = _texts(docs, doc_id, text)
    often = shared_table(_triggers(texts, length).groupBy("trigger").count().where("count > 1"), "triggers")
    counts = often.agg(F.count("*").alias("all"), F.count_if(F.col("count") > most_together).alias("common")).first()
    words, common_words = (min(MOST_WORDS, 1 << max(10, (n // 4).bit_length())) for n in (counts["all"], counts.common))
    # A filter that is too full holds further triggers, which are then treated as common everywhere.
    common = texts.sparkSession.sparkContext.broadcast(
        _filter(often.where(F.col("count") > most_together).select("trigger"), common_words))
    shared = _phrase_rows(texts, length, _filter(often.select("trigger"), words), common)
    spans = _repeated(shared.repartition("trigger"), length)
    if counts.common:
        spans = spans.union(_common_repeats(texts, length, common))
    found = spans.groupBy("doc", "version").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    found = found.withColumnsRenamed({"doc": "d", "version": "v"})
    joined = texts.join(found, (F.col("doc") == F.col("d")) & (F.col("version") == F.col("v")), "left")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc, data, spans in zip(*(batch.column(c).to_pylist() for c in ("doc", "data", "spans"))):
                edges = np.zeros(len(data) + 1, np.int32)
                np.add.at(edges, [s["start"] for s in spans or ()], 1)
                np.add.at(edges, [s["end"] for s in spans or ()], -1)
                gone = np.cumsum(edges[:-1]) > 0
                n_spans = int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1))
                out.append((None if doc == (1 << 63) - 1 else doc, len(data), int(gone.sum()), n_spans,
                            np.frombuffer(data, np.uint8)[~gone].tobytes() if n_spans else data))
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in out], kind) for k, kind in enumerate(kinds)], names)

    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
    names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]
    return joined.select("doc", "data", "spans").mapInArrow(run, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")
