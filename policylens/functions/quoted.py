"""Quote-aware field split of one record, as a JVM regular expression.

Rules: commas inside quotes do not split; a field that starts with '"' ends
at the next single '"', a doubled '""' inside it is one '"', any text after
the closing quote up to the next comma is appended, and an unterminated
quote runs to the end of the record. A field that does not start with '"'
is taken as it is, quotes and all.

Each match of ``FIELD_PATTERN`` is one field; it starts at the beginning of
the text or right after a comma. Possessive quantifiers keep the Java regex
engine iterative on very long notes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from policylens.schema import POLICY_COLUMNS

FIELD_PATTERN = r'(?:^|(?<=,))(?:"[^"]*+(?:""[^"]*+)*+"?[^,]*+|[^,]*+)'

# Parts of one quoted field: the quoted text (quotes doubled), and what follows the closing quote.
_QUOTED_PART = r'^"([^"]*+(?:""[^"]*+)*+)'
_AFTER_QUOTE = r'(?s)^"[^"]*+(?:""[^"]*+)*+"(.*)\z'


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _unquote(raw: Column) -> Column:
    inner = F.replace(F.regexp_extract(raw, _QUOTED_PART, 1), F.lit('""'), F.lit('"'))
    return F.when(raw.startswith('"'), F.concat(inner, F.regexp_extract(raw, _AFTER_QUOTE, 1))).otherwise(raw)


def quoted_fields(record: Column | str) -> Column:
    """ARRAY<STRING> of the record's fields under the quote rules above.

    One pass of the field pattern cuts the record into raw fields; only the
    fields that start with a quote are then unquoted.
    """
    raw = F.regexp_extract_all(_c(record), F.lit(FIELD_PATTERN), 0)
    return F.transform(raw, _unquote)


def padded(fields: Column, count: int = len(POLICY_COLUMNS)) -> Column:
    """The first ``count`` fields of an array, '' past its end."""
    zipped = F.arrays_zip(fields.alias("value"), F.array_repeat(F.lit(""), count).alias("empty"))
    return F.transform(F.slice(zipped, 1, count), lambda z: F.coalesce(z["value"], z["empty"]))


def first_difference(left: Column, right: Column, count: int = len(POLICY_COLUMNS)) -> Column:
    """0-based position of the first of ``count`` fields that differs between two arrays, else null.

    Fields past an array's end read as ''. Each array is referenced once,
    outside any lambda, so Spark builds it once per row.
    """
    zipped = F.slice(F.arrays_zip(left.alias("a"), right.alias("b")), 1, count)
    differs = F.transform(
        zipped, lambda z: F.coalesce(z["a"], F.lit("")) != F.coalesce(z["b"], F.lit(""))
    )
    pos = F.array_position(differs, True)
    return F.when(pos > 0, (pos - 1).cast("int"))
