"""Decoding and order parsing on the real message tables, against plain Python."""

from __future__ import annotations

import os

import pytest

from kestrel.functions import decode_utf8
from kestrel.operators import orders
from payloads import python_fields

@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_parse_and_decode_match_python(spark, data_root, scale):
    messages = spark.read.parquet(os.path.join(data_root, scale, "order_messages.parquet"))
    both = orders.parse_orders(messages, keep=("key", "value")).select(
        "*", decode_utf8("key").alias("key_text"), decode_utf8("value").alias("value_text")
    )
    rows = both.collect()
    checked = 0
    for row in rows:
        want_key = None if row.key is None else bytes(row.key).decode("utf-8", "replace")
        want_value = None if row.value is None else bytes(row.value).decode("utf-8", "replace")
        assert (row.key_text, row.value_text) == (want_key, want_value)
        want = python_fields(None if row.value is None else bytes(row.value))
        if want == "skip":
            continue
        checked += 1
        assert (row.order_id, row.amount, row.customer_id) == want, bytes(row.value)[:120]
    assert checked > 0.99 * len(rows)
