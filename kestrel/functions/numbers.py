"""Column expressions that turn hand-formatted number text into numbers.

Catalogue exports carry counts such as ``1,234``, ``12.3M`` or ``850K`` and
ranks such as `` 12 `` or ``n/a``.  Every parser here is a composition of
built-in Spark expressions, so it runs inside whole-stage code generation and
works the same on batch and streaming DataFrames.  None of them raises on bad
input: a value that does not read becomes NULL (or the stated default).

Arithmetic on scaled numbers is done in ``decimal(38, 9)`` so that ``8.2M`` is
exactly 8200000 and never 8199999.999...
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kestrel.functions.text import as_column

# Characters kept by the lenient cleaner: ASCII letters, digits and the dot.
NUMBER_NOISE = r"[^0-9A-Za-z.]"
# A decimal number without sign or exponent: optional digits, optional dot, digits.
DECIMAL_NUMBER = r"([0-9]*\.?[0-9]+)"
# Upper-case magnitude suffixes; lower case is deliberately not a suffix.
SCALE_SUFFIX = r"([KMB])"
# Multipliers of the magnitude suffixes.
SCALE_FACTORS = {"K": 1_000, "M": 1_000_000, "B": 1_000_000_000}
# The anchored parser only removes commas and ASCII spaces before matching.
ANCHORED_NOISE = r"[, ]"
ANCHORED_NUMBER = r"^([0-9]*\.?[0-9]+)([KMB]?)"
# A whole cell holding one integer: surrounding ASCII white space, optional sign, ASCII digits.
PLAIN_INTEGER = r"^\s*([+-]?[0-9]+)\s*\z"

# Exact type used for scaled numbers: up to 18 whole digits and 9 decimals.
SCALED_DECIMAL = "decimal(27,9)"
# Rank given to lines that did not chart.
UNCHARTED_RANK = 1000


def strip_number_noise(text: Column | str) -> Column:
    """Delete every character other than ASCII letters, digits and ``.``.

    ``' 1,234 '`` gives ``'1234'`` and ``'n/a'`` gives ``'na'``; NULL stays NULL.
    """
    return F.regexp_replace(as_column(text), NUMBER_NOISE, "")


def number_part(cleaned: Column | str) -> Column:
    """First decimal number in already cleaned text, or ``''`` when there is none."""
    return F.regexp_extract(as_column(cleaned), DECIMAL_NUMBER, 1)


def suffix_part(cleaned: Column | str) -> Column:
    """First upper-case ``K``, ``M`` or ``B`` anywhere in the text, or ``''``."""
    return F.regexp_extract(as_column(cleaned), SCALE_SUFFIX, 1)


def _scale_factor(suffix: Column) -> Column:
    factor = F.lit(1).cast("decimal(10,0)")
    for letter, value in reversed(list(SCALE_FACTORS.items())):
        factor = F.when(suffix == letter, F.lit(value).cast("decimal(10,0)")).otherwise(factor)
    return factor


def scaled_decimal(text: Column | str) -> Column:
    """Lenient parse of a formatted count as an exact decimal.

    Cleans the text with :func:`strip_number_noise`, takes the first decimal
    number and multiplies it by the first upper-case K, M or B found anywhere.
    Signs are removed by the cleaner, so ``-5`` reads as 5, and junk such as
    ``BPM120Key`` reads as 120 billion; use :func:`parse_scaled_number_anchored`
    for untrusted text.  NULL when no number is found or it has more than 18
    whole digits.
    """
    cleaned = strip_number_noise(text)
    number = number_part(cleaned).try_cast(SCALED_DECIMAL)
    return number * _scale_factor(suffix_part(cleaned))


def parse_scaled_number(text: Column | str) -> Column:
    """Lenient parse of a formatted count, as a double (see :func:`scaled_decimal`)."""
    return scaled_decimal(text).cast("double")


def anchored_decimal(text: Column | str) -> Column:
    """Anchored parse as an exact decimal, before truncation.

    Commas and spaces are removed; the text must then start with a decimal
    number, optionally followed at once by K, M or B.  Anything after that is
    ignored.  NULL when the text does not start with a number.
    """
    squeezed = F.regexp_replace(as_column(text), ANCHORED_NOISE, "")
    number = F.regexp_extract(squeezed, ANCHORED_NUMBER, 1).try_cast(SCALED_DECIMAL)
    suffix = F.regexp_extract(squeezed, ANCHORED_NUMBER, 2)
    return number * _scale_factor(suffix)


def parse_scaled_number_anchored(text: Column | str) -> Column:
    """Anchored parse truncated toward zero to a bigint; NULL when out of range."""
    return anchored_decimal(text).try_cast("bigint")


def read_integer(text: Column | str, data_type: str = "bigint") -> Column:
    """Read a whole cell as an integer of ``data_type``, else NULL.

    The cell may have surrounding white space and a sign; anything else
    (``1,204``, ``12.0``, ``85%``, ``n/a``, ``''``) and values outside the
    type's range give NULL.  This is stricter than Spark's own cast, which
    accepts ``12.0`` style text only in some modes.
    """
    return F.regexp_extract(as_column(text), PLAIN_INTEGER, 1).try_cast(data_type)


def integer_or_default(text: Column | str, default: int = 0) -> Column:
    """:func:`read_integer` as bigint, with ``default`` for NULL or unreadable text."""
    return F.coalesce(read_integer(text), F.lit(default).cast("bigint"))


def read_double(text: Column | str) -> Column:
    """Read a whole cell as a double: a decimal number, optionally with exponent."""
    pattern = r"^\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*\z"
    return F.regexp_extract(as_column(text), pattern, 1).try_cast("double")


def penalize_unranked(rank: Column | str, penalty: int = UNCHARTED_RANK) -> Column:
    """Turn rank 0 (not charted) and NULL into ``penalty``; keep every other rank."""
    return F.coalesce(F.nullif(as_column(rank), F.lit(0)), F.lit(penalty).cast("bigint"))


def composite_rank(*ranks: Column | str) -> Column:
    """Sum of several ranks, lower being better (a sum, not an average)."""
    columns = [as_column(r) for r in ranks]
    total = columns[0]
    for column in columns[1:]:
        total = total + column
    return total


def exact_sum_as_double(value: Column | str) -> Column:
    """Aggregate: sum decimals exactly, then convert to double.

    Falls back to a floating-point sum for a group whose exact sum would not
    fit in ``decimal(38, 9)``, so a huge group never fails the job.
    """
    column = as_column(value)
    return F.coalesce(F.try_sum(column).cast("double"), F.sum(column.cast("double")))
