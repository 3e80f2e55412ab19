r"""Source divergence: which sources of a language use other words than the rest, and which words.

Most words of a corpus come again and again with the same punctuation, so texts are not
tokenized one by one.  Tasks count the chunks between white space of each document and add the
counts up; each distinct chunk of the whole corpus is then tokenized once, and its counts go to
its terms.

A term is kept if enough documents of its language hold it.  A document can hold a term in
several chunks, so document counts of chunks don't add up.  A chunk that enough documents hold
settles its terms; with rarer chunks travel the numbers of their documents, which are few.

A term is a run of the letters A-Z and a-z and of characters beyond ASCII, A-Z in lower case.

All arithmetic is on whole numbers, so results don't depend on the order of rows.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.common import bound_arrow_batches, join_small, shared_table

#: A probability of one.
WHOLE = 1_000_000_000
#: Bytes of texts whose counts a task adds up before it passes them on.
HELD_BYTES = 1 << 25

_COUNTS = "lang string, {} string, often boolean, docs array<long>, sources array<int>, times array<long>"
_SUM_SCHEMA = pa.schema([("lang", pa.string()), ("i", pa.int32()), ("j", pa.int32()), ("value", pa.int64())])


def _starts(*keys: np.ndarray) -> np.ndarray:
    """Where a run of equal keys begins."""
    new = np.ones(len(keys[0]), bool)
    new[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(new)


def _lists(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.append(starts, len(values)), pa.int32()), pa.array(values))


def _counted(texts: pa.Table, least_docs: int) -> Iterator[pa.RecordBatch]:
    """One row for each language and chunk of ``texts``, with its counts by source."""
    # In the order of language and source the numbers of documents are in that order too.
    texts = texts.sort_by([("lang", "ascending"), ("k", "ascending")]).combine_chunks()
    langs = texts.column("lang").combine_chunks().dictionary_encode()
    chunks = pc.ascii_split_whitespace(texts.column("text").combine_chunks())
    doc = np.repeat(np.arange(len(texts)), pc.list_value_length(chunks).to_numpy(zero_copy_only=False))
    coded = chunks.flatten().dictionary_encode()
    key = coded.indices.to_numpy().astype(np.int64) * len(texts) + doc
    key, times = np.unique(key[pc.not_equal(coded, "").to_numpy(zero_copy_only=False)], return_counts=True)
    if not len(key):
        return
    code, doc = key // len(texts), key % len(texts)
    lang = langs.indices.to_numpy()[doc]
    source = texts.column("k").to_numpy()[doc]
    rows, parts = _starts(code, lang), _starts(code, lang, source)
    held = np.diff(np.append(rows, len(code)))
    rare = np.repeat(held < least_docs, held)
    yield pa.RecordBatch.from_arrays([
        langs.dictionary.take(pa.array(lang[rows])), coded.dictionary.take(pa.array(code[rows])), pa.array(held >= least_docs),
        _lists(texts.column("row_no").to_numpy()[doc][rare], np.append(0, np.cumsum(np.where(held < least_docs, held, 0))[:-1])),
        _lists(source[parts].astype(np.int32), np.searchsorted(parts, rows)),
        _lists(np.add.reduceat(times, parts), np.searchsorted(parts, rows))],
        names=["lang", "chunk", "often", "docs", "sources", "times"])


def _gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The same rows in tables of about ``HELD_BYTES``."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.nbytes for b in held) > HELD_BYTES:
            yield pa.Table.from_batches(held)
            held = []
    if held:
        yield pa.Table.from_batches(held)


def _merged(rows: pa.Table, keys: tuple[str, str], least_docs: int) -> pa.Table:
    """One row for each run of equal ``keys``; documents are listed only while they are fewer than ``least_docs``."""
    rows = rows.combine_chunks()
    first = _starts(*(rows.column(key).combine_chunks().dictionary_encode().indices.to_numpy() for key in keys))
    run_of = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(rows))))

    def flat(name: str) -> tuple[np.ndarray, np.ndarray]:
        lists = rows.column(name).combine_chunks()
        return np.repeat(run_of, pc.list_value_length(lists).to_numpy()), lists.flatten().to_numpy()

    run, doc = flat("docs")
    order = np.lexsort((doc, run))
    run, doc = run[order], doc[order]
    if len(run):
        distinct = _starts(run, doc)
        run, doc = run[distinct], doc[distinct]
    held = np.bincount(run, minlength=len(first))
    often = np.logical_or.reduceat(rows.column("often").to_numpy(), first) | (held >= least_docs)
    doc, held = doc[~often[run]], np.where(often, 0, held)

    run, source = flat("sources")
    order = np.lexsort((source, run))
    run, source, times = run[order], source[order], flat("times")[1][order]
    parts = _starts(run, source)
    begin = np.searchsorted(run[parts], np.arange(len(first)))
    return pa.table({**{key: rows.column(key).take(pa.array(first)) for key in keys}, "often": often, "docs": _lists(doc, np.cumsum(held) - held),
                     "sources": _lists(source[parts], begin), "times": _lists(np.add.reduceat(times, parts), begin)}).select(rows.column_names)


def _whole_runs(batches: Iterator[pa.RecordBatch], keys: tuple[str, str], least_docs: int) -> Iterator[pa.Table]:
    """Merged rows of a partition sorted by ``keys``.  However long a run is, only its sums are held."""
    last = None
    for rows in _gathered(batches):
        merged = _merged(rows if last is None else pa.concat_tables([last, rows]), keys, least_docs)
        last = merged.slice(len(merged) - 1)
        yield merged.slice(0, len(merged) - 1)
    if last is not None:
        yield last


def _tokenized(chunks: pa.Table) -> pa.Table:
    """A row for each term of each chunk, with the chunk's counts."""
    coded = chunks.column("chunk").combine_chunks().dictionary_encode()
    # Bytes beyond ASCII only occur in characters beyond ASCII.
    terms = [re.findall(rb"[a-z\x80-\xff]+", chunk.lower()) for chunk in coded.dictionary.cast(pa.binary()).to_pylist()]
    lists = pa.array(terms, pa.list_(pa.binary())).take(coded.indices)
    rows = chunks.take(pc.list_parent_indices(lists)).drop_columns("chunk")
    return rows.append_column("term", lists.flatten().cast(pa.string()))


def _kept_terms(docs: DataFrame, groups: DataFrame, least_docs: int) -> DataFrame:
    """``lang``, ``term``, ``k`` (number of a source) and ``n`` (occurrences) of the terms in enough documents."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in _gathered(batches):
            yield from _counted(texts, least_docs)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunks in _whole_runs(batches, ("chunk", "lang"), least_docs):
            yield from _tokenized(chunks).select(["lang", "term", "often", "docs", "sources", "times"]).to_batches(10_000)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for terms in _whole_runs(batches, ("term", "lang"), least_docs):
            yield from terms.filter(terms.column("often")).select(["lang", "term", "sources", "times"]).to_batches(10_000)

    bound_arrow_batches(docs.sparkSession)
    numbered = join_small(docs, groups, ["lang", "source"]).select("lang", "k", F.monotonically_increasing_id().alias("row_no"), "text")
    counts = numbered.mapInArrow(count, _COUNTS.format("chunk"))
    terms = counts.repartition("chunk").sortWithinPartitions("chunk", "lang").mapInArrow(tokenize, _COUNTS.format("term"))
    kept = terms.repartition("term").sortWithinPartitions("term", "lang").mapInArrow(
        keep, "lang string, term string, sources array<int>, times array<long>")
    return kept.select("lang", "term", F.inline(F.arrays_zip("sources", "times"))).withColumnsRenamed({"sources": "k", "times": "n"})


def _share(n: str, total: str, terms: str) -> Column:
    """The smoothed share of a term in ``WHOLE`` parts."""
    return F.expr(f"1 + (CAST({n} + 2 AS DECIMAL(28, 0)) * {WHOLE}) DIV CAST({total} + 2 * {terms} AS DECIMAL(28, 0))").cast("long")


def _apart(p: str, q: str) -> Column:
    return F.expr(f"(({p} - {q}) * ({p} - {q})) DIV ({p} + {q})")


def _sum_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Divergence of every two sources of a language, summed over the terms of a task."""
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        langs = np.array(batch.column("lang").to_pylist(), object)
        for lang in set(langs):
            rows = batch.filter(pa.array(langs == lang))
            shares = rows.column("absent").flatten().to_numpy().reshape(rows.num_rows, -1).copy()
            places = rows.column("present")
            row = np.repeat(np.arange(rows.num_rows), places.value_lengths().to_numpy())
            present = places.flatten()
            shares[row, present.field("k").to_numpy()] = present.field("p").to_numpy()
            total = sums.setdefault(lang, np.zeros((shares.shape[1],) * 2, np.int64))
            for i in range(shares.shape[1] - 1):
                p, q = shares[:, i:i + 1], shares[:, i + 1:]
                total[i, i + 1:] += ((p - q) ** 2 // (p + q)).sum(axis=0)
    for lang, total in sums.items():
        i, j = np.triu_indices(len(total), 1)
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(i), pa.string()), pa.array(i, pa.int32()), pa.array(j, pa.int32()),
                                          pa.array(total[i, j], pa.int64())], schema=_SUM_SCHEMA)


def compare_sources(docs: DataFrame, least_docs: int = 10, most_terms: int = 10) -> DataFrame:
    """How far the sources of each language differ, and by which terms.

    ``docs`` has ``text``, ``lang`` and ``source``; nulls count as empty, and every row is a
    document of its own.  Per language the terms in at least ``least_docs`` documents count.
    Part ``pair`` has the divergence of a source from each other source of its language, also
    where no term is kept (0); part ``term`` the ``most_terms`` terms that a source uses more
    than its language does.  Ranks go by ``value``, ties by ``item``.  No documents give no rows.
    """
    docs = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("text", "lang", "source")))
    order = Window.partitionBy("lang").orderBy("source")
    groups = shared_table(docs.select("lang", "source").distinct().select("lang", "source", F.row_number().over(order).alias("k")).withColumn(
        "k", F.col("k") - 1), "sources")
    used = shared_table(_kept_terms(docs, groups, least_docs), "kept-terms")

    sums = used.groupBy("lang", "k").agg(F.sum("n").alias("total"))
    sizes = used.groupBy("lang").agg(F.count_distinct("term").alias("terms"))
    groups = groups.join(sums, ["lang", "k"], "left").join(sizes, "lang", "left").na.fill(0, ["total", "terms"])
    groups = shared_table(groups.withColumn("whole", F.sum("total").over(Window.partitionBy("lang"))), "source-sizes")

    shares = join_small(used, groups, ["lang", "k"]).withColumn("p", _share("n", "total", "terms"))
    absent = groups.where("terms > 0").withColumn("p", _share("0", "total", "terms")).groupBy("lang").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("k", "p"))), lambda x: x.p).alias("absent"))
    whole = shares.groupBy("lang", "term").agg(F.sum("n").alias("n"), F.first("whole").alias("whole"), F.first("terms").alias("terms"),
                                               F.collect_list(F.struct("k", "source", "p")).alias("present"))
    whole = shared_table(whole.withColumn("q", _share("n", "whole", "terms")).select("lang", "term", "q", "present"), "term-shares")

    pairs = join_small(whole.select("lang", F.transform("present", lambda x: F.struct(x.k.alias("k"), x.p.alias("p"))).alias("present")),
                       shared_table(absent, "absent-shares"), "lang")
    apart = pairs.mapInArrow(_sum_pairs, "lang string, i int, j int, value long").groupBy("lang", "i", "j").agg(F.sum("value").alias("value"))
    both = apart.select("lang", F.inline(F.array(F.struct(F.col("i").alias("k"), F.col("j").alias("other"), "value"),
                                                 F.struct(F.col("j").alias("k"), F.col("i").alias("other"), "value"))))
    others = groups.select("lang", F.col("k").alias("other"), F.col("source").alias("item"))
    found = groups.select("lang", "source", "k").join(others, "lang").where("k != other").join(both, ["lang", "k", "other"], "left").select(
        "lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))
    more = whole.select("lang", F.col("term").alias("item"), "q", F.inline("present")).where("p > q").select(
        "lang", "source", F.lit("term").alias("part"), "item", _apart("p", "q").alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item"))
    top = more.withColumn("rank", rank).where(F.col("rank") <= most_terms)
    return found.withColumn("rank", rank).unionByName(top)
