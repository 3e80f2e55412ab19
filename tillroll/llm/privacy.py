r"""Personal data: patterns, and the words that give protected entities away.

Patterns find e-mail addresses, IP addresses, card and phone numbers.  Then the corpus shows
which words of the documents that hold such an entity reveal it: pointwise mutual information
of word and entity, as a share of the entity's own information content, is the part of the
entity that a reader of the word learns.  Words above a disclosure threshold are marked as well,
wherever they stand in these documents.  All documents count, copies too, but only words that
share several different texts with an entity can reveal it, so copies of one text don't make
its words revealing.

The regular expressions equal the plain ones in ``KINDS`` but look at each run of characters
once (possessive repeats, no start inside a run), so long runs cost linear time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.common import join_small, let, lower_ascii, shared_table

#: Kind and pattern, in the order in which kinds are listed:
#: email [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+
#: ip    [0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+), parts at most 255
#: card  [0-9]([\x20-]?[0-9])+, 14 to 19 digits that pass the Luhn check
#: phone \+[0-9][\x20().0-9-]+[0-9], 10 to 15 digits
KINDS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){13,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: What a text must contain for a pattern to match at all.
_NEEDS = {"email": "@", "ip": ".", "phone": "+"}
_PARTS_TO_255 = r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$"
TERM = "term"
_WORD = r"\p{L}++"

_SPAN = "struct<start:int,end:int,value:string>"


def _luhn(digits: Column) -> Column:
    places = F.sequence(F.lit(1), F.length(digits))

    def add(total: Column, k: Column) -> Column:
        digit = F.substr(F.reverse(digits), k, F.lit(1)).cast("int")
        double = digit * 2
        return total + F.when(k % 2 == 1, digit).when(double > 9, double - 9).otherwise(double)

    return F.aggregate(places, F.lit(0), add) % 10 == 0


def _passes(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(_PARTS_TO_255)
    if kind == "card":
        return _luhn(digits)
    if kind == "phone":
        return F.length(digits).between(10, 15)
    return F.lit(True)


def locate(text: Column, pattern: str) -> Column:
    """Start, end (exclusive, in code points) and value of every match of ``pattern``, in order."""
    none = F.array().cast(f"array<{_SPAN}>")

    def spans(values: Column) -> Column:
        parts = F.zip_with(values, F.slice(F.split(text, pattern), 1, F.size(values)),
                           lambda v, gap: F.struct(F.char_length(gap).alias("gap"), v.alias("v")))

        def step(acc: Column, part: Column) -> Column:
            start = acc.at + part.gap
            end = start + F.char_length(part.v)
            span = F.struct(start.alias("start"), end.alias("end"), part.v.alias("value"))
            return F.struct(end.alias("at"), F.concat(acc.out, F.array(span)).alias("out"))

        found = F.aggregate(parts, F.struct(F.lit(0).alias("at"), none.alias("out")), step, lambda acc: acc.out)
        return F.when(F.size(values) > 0, found).otherwise(none)

    return let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), spans)


def _spans_of(kind: str, rank: int, text: Column) -> Column:
    none = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string,value:string>>")
    valid = F.filter(locate(text, KINDS[kind]), lambda s: _passes(kind, s.value))
    spans = F.transform(valid, lambda s: F.struct(s.start.alias("start"), F.lit(rank).alias("rank"), s.end.alias("end"),
                                                  F.lit(kind).alias("kind"), s.value.alias("value")))
    return F.when(F.contains(text, F.lit(_NEEDS[kind])), spans).otherwise(none) if kind in _NEEDS else spans


def pattern_spans(text: Column) -> Column:
    """All valid spans as ``start``, ``rank`` (of the kind), ``end``, ``kind``, ``value``, sorted."""
    return let(F.coalesce(text, F.lit("")), lambda whole: F.array_sort(
        F.concat(*(_spans_of(kind, rank, whole) for rank, kind in enumerate(KINDS)))))


def _distinct_words(text: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(lower_ascii(text), F.lit(_WORD), F.lit(0)))


def _places(text: Column, words: Column, base: Column) -> Column:
    """Every place of the given words in a text, outside the spans ``base``."""
    pattern = F.concat(F.lit(r"(?<!\p{L})(?i:"), F.array_join(words, "|"), F.lit(r")(?!\p{L})"))
    outside = F.filter(locate(text, pattern), lambda w: ~F.exists(base, lambda s: (w.start < s.end) & (s.start < w.end)))
    return F.transform(outside, lambda w: w.withField("value", lower_ascii(w.value)))


def find_personal_data(docs: DataFrame, keep: list[str], text: str = "text", threshold: float = 0.8, support: int = 3) -> DataFrame:
    """``row`` with the columns ``keep`` of every document, and its spans ``base`` and ``terms``.

    ``base`` holds the pattern matches, ``terms`` every place of a word that reveals one of the
    document's entities, both sorted by start.  ``threshold`` is the share of an entity's
    information that a word may disclose, ``support`` the number of different texts that must
    hold word and entity together.  A null or empty text has no spans; repeated rows have the
    same ones.
    """
    spans = docs.select(F.struct(*keep).alias("row"), F.monotonically_increasing_id().alias("row_no"),
                        F.coalesce(F.col(text), F.lit("")).alias("whole"), pattern_spans(F.col(text)).alias("base"))
    found = shared_table(spans.select("row", "row_no", "base", F.when(F.size("base") > 0, F.col("whole")).alias("whole")), "personal-data")
    rows = found.count()

    keys = F.array_distinct(F.transform("base", lambda s: F.sha2(F.concat_ws(":", s.kind, F.lower(s.value)), 256)))
    holders = found.where(F.size("base") > 0).select("row_no", F.explode(keys).alias("entity"), F.xxhash64(_distinct_words(F.col("whole"))).alias("wording"))
    often = holders.groupBy("entity").agg(F.count("*").alias("held"), F.count_distinct("wording").alias("wordings")) \
        .where((F.col("wordings") >= support) & (F.col("held") < rows)).select("entity", "held")
    held = holders.join(often, "entity").groupBy("row_no", "wording").agg(F.collect_list(F.struct("entity", "held")).alias("entities"))
    texts = shared_table(held.join(found.select("row_no", "whole"), "row_no").select(
        "row_no", "wording", "entities", _distinct_words(F.col("whole")).alias("words")), "entity-texts")
    pairs = texts.select("row_no", "wording", F.explode("entities").alias("e"), "words").select(
        "row_no", "wording", "e.entity", "e.held", F.explode("words").alias("word"))
    together = shared_table(pairs.groupBy("entity", "held", "word").agg(
        F.count("*").alias("both"), F.count_distinct("wording").alias("wordings")).where(F.col("wordings") >= support), "word-pairs")
    none = F.array().cast(f"array<{_SPAN}>")
    if together.isEmpty():
        return found.select("row", "base", none.alias("terms"))

    known = docs.select(F.explode(_distinct_words(F.coalesce(F.col(text), F.lit("")))).alias("word")).groupBy("word").agg(
        F.count("*").alias("texts"))
    told = F.log(F.col("both") * F.lit(float(rows)) / (F.col("held") * F.col("texts"))) / F.log(F.lit(float(rows)) / F.col("held"))
    revealing = shared_table(together.join(known, "word").where(told >= threshold).select("entity", "word"), "revealing-words")
    words = join_small(pairs.select("row_no", "entity", "word"), revealing, ["entity", "word"]).groupBy("row_no").agg(
        F.collect_set("word").alias("words"))
    terms = F.when(F.size("words") > 0, _places(F.col("whole"), F.col("words"), F.col("base"))).otherwise(none)
    return found.join(words, "row_no", "left").select("row", "base", terms.alias("terms"))


def all_spans(base: Column, terms: Column) -> Column:
    """Both kinds of spans in one list, sorted by start."""
    as_base = F.transform(terms, lambda t: F.struct(t.start.alias("start"), F.lit(len(KINDS)).alias("rank"), t.end.alias("end"),
                                                    F.lit(TERM).alias("kind"), t.value.alias("value")))
    return F.array_sort(F.concat(base, as_base))


def redact(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in angle brackets; revealing words are taken out."""
    def step(acc: Column, span: Column) -> Column:
        mark = F.when(span.kind == TERM, F.lit("")).otherwise(F.concat(F.lit("<"), F.upper(span.kind), F.lit(">")))
        before = F.substr(text, acc.at + 1, span.start - acc.at)
        return F.when(span.start < acc.at, acc.withField("at", F.greatest(acc.at, span.end))).otherwise(
            F.struct(span.end.alias("at"), F.concat(acc.parts, F.array(before, mark)).alias("parts")))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    redacted = F.aggregate(spans, start, step, lambda acc: F.concat(F.array_join(acc.parts, ""), F.substr(text, acc.at + 1)))
    return F.when(F.size(spans) > 0, redacted).otherwise(text)
