"""Column-to-column building blocks: number parsing, text and message payloads."""

from kestrel.functions.messages import (
    ORDER_FIELDS,
    field_as,
    first_wins,
    json_to_map,
    key_order_id,
    map_lookup,
    order_columns,
    order_key,
    order_value,
)
from kestrel.functions.numbers import (
    anchored_decimal,
    composite_rank,
    exact_sum_as_double,
    integer_or_default,
    number_part,
    parse_scaled_number,
    parse_scaled_number_anchored,
    penalize_unranked,
    read_double,
    read_integer,
    scaled_decimal,
    strip_number_noise,
    suffix_part,
)
from kestrel.functions.text import (
    as_column,
    decode_utf8,
    distinct_names,
    split_delimited,
    split_names,
    trim_spaces,
)

__all__ = [
    "ORDER_FIELDS",
    "anchored_decimal",
    "as_column",
    "composite_rank",
    "decode_utf8",
    "distinct_names",
    "exact_sum_as_double",
    "field_as",
    "first_wins",
    "integer_or_default",
    "json_to_map",
    "key_order_id",
    "map_lookup",
    "number_part",
    "order_columns",
    "order_key",
    "order_value",
    "parse_scaled_number",
    "parse_scaled_number_anchored",
    "penalize_unranked",
    "read_double",
    "read_integer",
    "scaled_decimal",
    "split_delimited",
    "split_names",
    "strip_number_noise",
    "suffix_part",
    "trim_spaces",
]
