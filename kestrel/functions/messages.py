"""Column expressions for topic messages that carry JSON order payloads.

An order message value is a JSON object such as
``{"order_id": 12, "amount": 7, "customer_id": 7}``.  Payloads arrive dirty:
single quotes, quoted or fractional numbers, nested values, missing fields,
plain text, truncation or invalid UTF-8.  The payload is parsed once into a
``map<string,string>`` and each field is read from that map, so one JSON
parse serves every field and unreadable payloads give NULL instead of
failing the job.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from kestrel.functions.numbers import read_integer
from kestrel.functions.text import as_column, decode_utf8

# The fields of an order message and the type each is read as.
ORDER_FIELDS = {"order_id": "bigint", "amount": "bigint", "customer_id": "bigint"}
# Message keys name the order: 'order-' followed by the order id.
ORDER_KEY_PREFIX = "order-"
# A key that names an order id: the prefix, then ASCII digits (zero padding allowed).
ORDER_KEY_PATTERN = r"^order-0*([0-9]+)\z"

PAYLOAD_MAP_TYPE = "map<string,string>"
# Follows the payload in an array; it is the second element only when the payload was one whole value.
_END_MARK = "kestrel end of payload"


def json_to_map(value: Column | str) -> Column:
    """Parse a JSON object payload (bytes or text) into a string map.

    The bytes are decoded as UTF-8 first, invalid sequences becoming U+FFFD,
    so a bad byte inside free text does not lose the order.  Leading white
    space and single quotes are accepted.  Anything that is not
    one JSON object (NULL, plain text, an array, truncated text, text or a
    second object after the first, a leading byte-order mark) gives NULL.  Strings are unquoted and unescaped, integers
    keep their decimal text, other numbers become the shortest text of their
    double value, nested objects become compact JSON and JSON null becomes
    NULL.  A repeated name keeps its first value on lookup.
    """
    wrapped = F.concat(F.lit("["), decode_utf8(value), F.lit(f',{{"{_END_MARK}":"1"}}]'))
    parsed = F.from_json(wrapped, f"array<{PAYLOAD_MAP_TYPE}>", {"allowSingleQuotes": "true"})
    # Testing the elements inside a one-element array keeps it to one parse.
    whole = F.filter(F.array(parsed), lambda found: (F.size(found) == 2) & (F.get(found, F.lit(1))[_END_MARK] == "1"))
    return F.get(F.get(whole, F.lit(0)), F.lit(0))


def first_wins(fields: Column | str) -> Column:
    """The same map without the later entries of a repeated name.

    Lookups in Spark already return the first entry, but a map handed to
    Python becomes a dict, where the last entry would win; dropping the
    repeats first keeps both views in agreement.  Only a map that repeats a
    name is built anew.  Pass a column that holds the map rather than the
    parsing expression itself: the lambdas below refer to the map once per
    entry.
    """
    entries = F.map_entries(as_column(fields))
    keys = F.map_keys(as_column(fields))
    unique = F.filter(entries, lambda entry, i: ~F.array_contains(F.slice(keys, 1, i), entry["key"]))
    repeats = F.size(F.array_distinct(keys)) < F.size(keys)
    return F.when(repeats, F.map_from_entries(unique)).otherwise(as_column(fields))


def map_lookup(fields: Column | str, key: str) -> Column:
    """One entry of a parsed payload; NULL when the map or the entry is missing."""
    return as_column(fields)[key]


def field_as(fields: Column | str, key: str, data_type: str = "bigint") -> Column:
    """Read a payload field as an integer type.

    A JSON integer, or a string holding one (sign and surrounding spaces
    allowed), reads; fractions, exponents, nested values, null and missing
    fields give NULL.
    """
    return read_integer(map_lookup(fields, key), data_type)


def order_columns(fields: Column | str, types: Mapping[str, str] = ORDER_FIELDS) -> list[Column]:
    """The typed order fields of a parsed payload, named after the fields."""
    return [field_as(fields, name, data_type).alias(name) for name, data_type in types.items()]


def order_key(order_id: Column | str) -> Column:
    """Message key bytes: UTF-8 of ``order-<id>`` with the id in plain decimal."""
    text = F.concat(F.lit(ORDER_KEY_PREFIX), as_column(order_id).cast("string"))
    return text.cast("binary")


def order_value(*fields: str) -> Column:
    """Message value bytes: a compact JSON object of the named integer fields."""
    names = fields or tuple(ORDER_FIELDS)
    return F.to_json(F.struct(*[F.col(name) for name in names])).cast("binary")


def key_order_id(key_text: Column | str) -> Column:
    """Order id named by a message key, or NULL when the key does not name one."""
    digits = F.regexp_extract(as_column(key_text), ORDER_KEY_PATTERN, 1)
    return digits.try_cast("bigint")
