"""Column expressions for text: trimming, splitting and byte decoding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(value: Column | str) -> Column:
    """Accept a column or a column name."""
    return value if isinstance(value, Column) else F.col(value)


def trim_spaces(text: Column | str) -> Column:
    """Remove leading and trailing ASCII spaces only.

    Tabs, newlines, no-break and other Unicode spaces stay, as do inner
    spaces and case.  NULL stays NULL and all-space text gives ``''``.
    """
    return F.trim(as_column(text))


def split_delimited(text: Column | str, delimiter: str = ",") -> Column:
    """Split text at every occurrence of a literal delimiter.

    Empty pieces are kept (a trailing delimiter gives a final ``''``) and a
    NULL input gives NULL, which an explode turns into no rows.
    """
    import re

    return F.split(as_column(text), re.escape(delimiter), -1)


def split_names(text: Column | str, delimiter: str = ",") -> Column:
    """Split a credit into names with surrounding spaces removed; empty names stay."""
    return F.transform(split_delimited(text, delimiter), lambda piece: F.trim(piece))


def distinct_names(text: Column | str, delimiter: str = ",") -> Column:
    """Names of a credit, trimmed, without empty names and without repeats."""
    names = F.filter(split_names(text, delimiter), lambda name: name != F.lit(""))
    return F.array_distinct(names)


def decode_utf8(data: Column | str) -> Column:
    """Decode bytes as UTF-8 text; each invalid byte sequence becomes U+FFFD.

    A byte-order mark, white space and newlines are kept; NULL stays NULL.
    """
    return F.make_valid_utf8(as_column(data).cast("string"))


# The characters with Unicode's White_Space property.
UNICODE_SPACE = r"[\t-\r \x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000]"


def fold_spelling(text: Column | str) -> Column:
    """Lower-case text with each run of Unicode white space as one space, and none at the ends."""
    return F.trim(F.regexp_replace(F.lower(as_column(text)), f"{UNICODE_SPACE}+", " "))
