"""Document fingerprints that tell how much two versions share.

The paragraphs of a text are hashed into an invertible Bloom lookup table: each digest is
XORed into one cell in each of three parts.  Two tables subtract cell by cell, which cancels
what both versions hold.  A cell left with a single digest shows it by its check bits; taking
that digest out of its other cells uncovers further ones, until the tables are empty.

The fingerprint is a small table of fixed size, enough for versions that differ in a few
paragraphs.  Where peeling gets stuck, larger tables follow: the digests are dealt over
sections of a few digests each, and a section that gets stuck again is given more cells.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.common import let

PARTS = 3
#: Cells in each part: of the fingerprint and of a section at first, then of a section that got stuck.
CELLS = 8
MORE_CELLS = (64, 1024, 8192)
SECTION = 6
CHECK_BITS = 24
#: A paragraph is also cut where a hash of so many words before picks the place, one in ``WORDS_TO_A_CUT``.
CUT_CONTEXT = 4
WORDS_TO_A_CUT = 32


def _sealed(value: Column) -> Column:
    """39 bits of a hash followed by check bits that only they give."""
    high = F.call_function("shiftrightunsigned", value, F.lit(64 - 39))
    return F.call_function("shiftleft", high, F.lit(CHECK_BITS)).bitwiseOR(F.xxhash64(high).bitwiseAND(F.lit((1 << CHECK_BITS) - 1)))


def _is_single(cell: Column) -> Column:
    check = F.xxhash64(F.shiftright(cell, CHECK_BITS)).bitwiseAND(F.lit((1 << CHECK_BITS) - 1))
    return (cell != 0) & (cell.bitwiseAND(F.lit((1 << CHECK_BITS) - 1)) == check)


def _cut(paragraph: Column) -> Column:
    """The parts of a paragraph; fewer words than the context are never cut."""
    def ends(spoken: Column, k: Column) -> Column:
        context = F.slice(spoken, F.greatest(k - CUT_CONTEXT + 2, F.lit(1)), CUT_CONTEXT)
        return (k >= CUT_CONTEXT - 1) & (F.pmod(F.xxhash64(context), F.lit(WORDS_TO_A_CUT)) == 0)

    marked = let(F.split(paragraph, " "), lambda spoken: F.array_join(
        F.transform(spoken, lambda w, k: F.when(ends(spoken, k), F.concat(w, F.lit("\n"))).otherwise(w)), " "))
    return F.split(marked, "\n")


def paragraph_digests(text: Column) -> Column:
    """Distinct digests of the paragraphs of a text, white space at their ends left out; none if it is null.

    Long paragraphs are cut by what they say, not by length, so an insertion changes the part that it stands in
    and moves no other cut.
    """
    parts = F.flatten(F.transform(F.split(F.coalesce(text, F.lit("")), "\n"), _cut))
    return F.array_distinct(F.transform(F.filter(parts, lambda p: F.trim(p) != ""), lambda p: _sealed(F.xxhash64(F.trim(p)))))


def _place(digest: Column, part: int, cells: Column) -> Column:
    """The cell of a digest in one part of a table, counted over all parts."""
    return F.shiftright(digest, CHECK_BITS + 13 * part).bitwiseAND(F.lit(8191)) % cells + cells * part


def table(digests: Column, cells: Column) -> Column:
    """The cells of a table with ``cells`` (at most 8192) cells in each part."""
    def places(digest: Column) -> Column:
        return F.struct(digest.alias("d"), *(_place(digest, part, cells).alias(f"p{part}") for part in range(PARTS)))

    def cell(placed: Column, k: Column) -> Column:
        return F.aggregate(placed, F.lit(0).cast("long"), lambda total, x: F.when(
            (x.p0 == k) | (x.p1 == k) | (x.p2 == k), total.bitwiseXOR(x.d)).otherwise(total))

    return let(F.transform(digests, places), lambda placed: F.transform(
        F.sequence(F.lit(0).cast("long"), cells * PARTS - 1), lambda k: cell(placed, k)))


def peel(difference: Column, cells: Column) -> Column:
    """The digests in a table; null if it gets stuck."""
    start = F.struct(difference.alias("cells"), F.array().cast("array<bigint>").alias("found"), F.lit(False).alias("stuck"))

    def without(acc: Column, digest: Column) -> Column:
        def taken(x: Column, k: Column) -> Column:
            hit = (k == _place(digest, 0, cells)) | (k == _place(digest, 1, cells)) | (k == _place(digest, 2, cells))
            return F.when(hit, x.bitwiseXOR(digest)).otherwise(x)
        return F.struct(F.transform(acc.cells, taken).alias("cells"), F.concat(acc.found, F.array(digest)).alias("found"),
                        F.lit(False).alias("stuck"))

    def step(acc: Column, _: Column) -> Column:
        single = F.get(F.filter(acc.cells, _is_single), F.lit(0))
        return F.when(acc.stuck, acc).otherwise(let(single, lambda d: F.when(d.isNotNull(), without(acc, d)).otherwise(
            acc.withField("stuck", F.lit(True)))))

    return F.aggregate(F.sequence(F.lit(0).cast("long"), cells * PARTS), start, step,
                       lambda acc: F.when(F.forall(acc.cells, lambda x: x == 0), acc.found))


def fingerprint(digests: Column) -> Column:
    """The small table of a text."""
    return table(digests, F.lit(CELLS).cast("long"))


def differing(a: Column, b: Column, table_a: Column, table_b: Column) -> Column:
    """The paragraph digests that only one of two versions has, from their digests and fingerprints."""
    few = F.lit(CELLS).cast("long")
    small = peel(F.zip_with(table_a, table_b, lambda x, y: x.bitwiseXOR(y)), few)

    def section(both: Column) -> Column:
        found = peel(table(both, few), few)
        for cells in MORE_CELLS:
            found = F.coalesce(found, peel(table(both, F.lit(cells).cast("long")), F.lit(cells).cast("long")))
        return found

    def sections(both: Column) -> Column:
        count = F.ceil(F.size(both) / SECTION)
        return F.flatten(F.transform(F.sequence(F.lit(0).cast("long"), count - 1), lambda k: let(
            F.filter(both, lambda d: F.pmod(F.xxhash64(d), count) == k), section)))

    return F.coalesce(small, let(F.concat(a, b), sections))


def likeness(a: Column, b: Column, table_a: Column, table_b: Column) -> Column:
    """Shared paragraphs as a share of all paragraphs of two versions; one if neither has any."""
    def share(only_one: Column) -> Column:
        both = (F.size(a) + F.size(b) - only_one) / 2
        return F.when(both + only_one == 0, 1.0).otherwise(both / (both + only_one))
    return let(F.size(differing(a, b, table_a, table_b)), share)


def as_text(cells: Column) -> Column:
    return F.array_join(F.transform(cells, lambda x: F.lower(F.hex(x))), "-")


def compare_versions(versions: DataFrame) -> DataFrame:
    """Fingerprints of texts and of their edited versions, and how alike they are.

    ``versions`` has ``doc_id``, ``text``, ``edited`` and ``other``, the paragraph digests of
    another text to compare with.  Equal texts have equal fingerprints; null counts as empty.
    """
    kept = versions.select("doc_id", F.char_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_chars"),
                           F.sha2(F.coalesce("edited", F.lit("")), 256).alias("edited_sha256"), F.struct(
        paragraph_digests(F.col("text")).alias("text"), paragraph_digests(F.col("edited")).alias("edited"), F.col("other").alias("other")).alias("d"))
    tables = kept.withColumn("t", F.struct(*(fingerprint(F.col(f"d.{c}")).alias(c) for c in ("text", "edited", "other"))))

    def near(c: str) -> Column:
        return let(F.struct("d", "t"), lambda x: likeness(x.d.text, x.d[c], x.t.text, x.t[c]))

    return tables.select("doc_id", "n_chars", "edited_sha256", as_text(F.col("t.text")).alias("fingerprint"),
                         as_text(F.col("t.edited")).alias("edited_fingerprint"), near("edited").alias("near_edited"),
                         near("other").alias("near_next"))
