"""CSV field splitting as column expressions.

A delivery line is split into fields on commas.  A field may be enclosed in double
quotes, inside which commas are literal and a doubled quote stands for one quote.
An empty field is NULL.  Splitting runs in the JVM with one regular expression per
line, so a file of any size is parsed in parallel line by line.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field preceded by its comma: a quoted field, or any run of non-commas.  The
# quoted branch is written as an unrolled loop with possessive quantifiers so that the
# JVM matcher needs no stack per character of a long quoted field.
_FIELD = r',("[^"]*+(?:""[^"]*+)*+"|[^,]*+)'


def raw_fields(line: Column | str) -> Column:
    """array<string> of the fields of a CSV line, still quoted as written."""
    line = F.col(line) if isinstance(line, str) else line
    # Most lines have no quote, and a plain split is several times faster.
    return F.when(~F.contains(line, F.lit('"')), F.split(line, ",")) \
        .otherwise(F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), F.lit(1)))


def unquote(field: Column) -> Column:
    """Field text without its enclosing quotes and with doubled quotes undone; '' -> NULL.

    Written so that each branch reads the raw field directly (no nested CASE that the
    code generator would evaluate twice), with plain string replacement.
    """
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.replace(F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
    return (F.when((field == "") | (field == '""'), F.lit(None).cast("string"))
            .when(quoted, inner)
            .otherwise(field))


def csv_fields(line: Column | str) -> Column:
    """array<string> of the unquoted fields of a CSV line; empty fields become NULL."""
    return F.transform(raw_fields(line), unquote)
