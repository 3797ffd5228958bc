"""Column functions on small rows built here, including awkward ones."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from kestrel.functions import (
    composite_rank,
    decode_utf8,
    first_wins,
    integer_or_default,
    json_to_map,
    key_order_id,
    number_part,
    order_columns,
    order_key,
    order_value,
    parse_scaled_number,
    parse_scaled_number_anchored,
    penalize_unranked,
    read_double,
    read_integer,
    split_delimited,
    split_names,
    strip_number_noise,
    suffix_part,
    trim_spaces,
)

# Formatted counts and what each parser gives: lenient, anchored, integer-or-0.
STREAM_CASES = [
    ("123", 123.0, 123, 123),
    ("1,234", 1234.0, 1234, 0),
    ("1.5K", 1500.0, 1500, 0),
    ("2 B", 2_000_000_000.0, 2_000_000_000, 0),
    (".5M", 500_000.0, 500_000, 0),
    ("12.7", 12.7, 12, 0),
    ("1.2m", 1.2, 1, 0),
    ("-5", 5.0, None, -5),
    ("$40", 40.0, None, 0),
    ("1e3", 1.0, 1, 0),
    ("5xK", 5000.0, 5, 0),
    ("BPM110Key", 110_000_000_000.0, None, 0),
    ("n/a", None, None, 0),
    (None, None, None, 0),
    ("8.2M", 8_200_000.0, 8_200_000, 0),
    ("1_000", 1000.0, 1, 0),
    ("  850K ", 850_000.0, 850_000, 0),
    ("", None, None, 0),
    (" 7 ", 7.0, 7, 7),
    ("1.25 M", 1_250_000.0, 1_250_000, 0),
    ("$1,234", 1234.0, None, 0),
    ("9" * 19, None, None, 0),
    ("99999999999999999999", None, None, 0),
]


@pytest.fixture(scope="module")
def streams(spark):
    rows = [(i, case[0]) for i, case in enumerate(STREAM_CASES)]
    return spark.createDataFrame(rows, "i int, s string")


def test_stream_parsers_follow_their_rules(streams):
    got = {
        r.i: (r.lenient, r.anchored, r.plain)
        for r in streams.select(
            "i",
            parse_scaled_number("s").alias("lenient"),
            parse_scaled_number_anchored("s").alias("anchored"),
            integer_or_default("s").alias("plain"),
        ).collect()
    }
    for i, (text, lenient, anchored, plain) in enumerate(STREAM_CASES):
        assert got[i] == (lenient, anchored, plain), text


def test_scaled_parse_is_exact_not_floating(spark):
    row = spark.createDataFrame([("8.2M",), ("0.1B",), ("1.000000001K",)], "s string").select(
        F.collect_list(parse_scaled_number_anchored("s")).alias("v")
    ).first()
    assert sorted(row.v) == [1000, 8_200_000, 100_000_000]


def test_cleaning_and_parts(spark):
    df = spark.createDataFrame(
        [(" 1,234 ",), ("$1,234",), ("1.25 M",), ("n/a",), (None,), ("BPM120Key",), ("١٢٣",)], "s string"
    )
    rows = df.select(
        strip_number_noise("s").alias("c"),
        number_part(strip_number_noise("s")).alias("n"),
        suffix_part(strip_number_noise("s")).alias("k"),
    ).collect()
    assert [tuple(r) for r in rows] == [
        ("1234", "1234", ""),
        ("1234", "1234", ""),
        ("1.25M", "1.25", "M"),
        ("na", "", ""),
        (None, None, None),
        ("BPM120Key", "120", "B"),
        ("", "", ""),
    ]


def test_read_integer_accepts_only_whole_integers(spark):
    cells = [" 12 ", "+5", "-3", "1,204", "12.0", "85%", "n/a", "", None, "\t7\n", "9223372036854775807",
             "9223372036854775808", "0007"]
    df = spark.createDataFrame([(c,) for c in cells], "s string")
    got = [r[0] for r in df.select(read_integer("s")).collect()]
    assert got == [12, 5, -3, None, None, None, None, None, None, 7, 9223372036854775807, None, 7]
    ints = [r[0] for r in df.select(read_integer("s", "int")).collect()]
    assert ints[10] is None and ints[0] == 12


def test_read_double(spark):
    df = spark.createDataFrame([("12.5",), ("1e3",), (" 7 ",), ("85%",), ("",), ("n/a",), (".5",)], "s string")
    assert [r[0] for r in df.select(read_double("s")).collect()] == [12.5, 1000.0, 7.0, None, None, None, 0.5]


def test_ranks_penalty_and_sum(spark):
    df = spark.createDataFrame([("1", "0", "n/a"), ("1000", "1001", "-3"), (None, " 2 ", "1,204")], "a string, b string, c string")
    rows = df.select(
        *[penalize_unranked(read_integer(c)).alias(c) for c in "abc"],
    ).withColumn("total", composite_rank("a", "b", "c")).collect()
    assert [tuple(r) for r in rows] == [(1, 1000, 1000, 2001), (1000, 1001, -3, 1998), (1000, 2, 1000, 2002)]


def test_trim_removes_only_ascii_spaces(spark):
    df = spark.createDataFrame([("  a b  ",), ("\tx\t",), (" y ",), ("   ",), (None,), ("z\n",)], "s string")
    assert [r[0] for r in df.select(trim_spaces("s")).collect()] == ["a b", "\tx\t", " y", "", None, "z\n"]


def test_split_keeps_empty_pieces_and_splits_every_comma(spark):
    df = spark.createDataFrame([("A, B",), ("A,",), ("Solo",), (None,), (" A ,A",)], "s string")
    assert [r[0] for r in df.select(split_delimited("s")).collect()] == [
        ["A", " B"], ["A", ""], ["Solo"], None, [" A ", "A"]
    ]
    assert [r[0] for r in df.select(split_names("s")).collect()] == [
        ["A", "B"], ["A", ""], ["Solo"], None, ["A", "A"]
    ]


# Payloads as they may arrive on the topic; all made up for the test.
PAYLOADS = [
    (b'{"order_id": 1, "amount": 5, "customer_id": 7}', {"order_id": "1", "amount": "5", "customer_id": "7"}),
    (b"{'amount': 5}", {"amount": "5"}),
    (b'{"amount": "12"}', {"amount": "12"}),
    (b'{"amount": 12.50}', {"amount": "12.5"}),
    (b'{"amount": 1e3}', {"amount": "1000.0"}),
    (b'{"amount": {"b": 1}}', {"amount": '{"b":1}'}),
    (b'{"amount": null}', {"amount": None}),
    (b"  {\"amount\": 3}\n", {"amount": "3"}),
    (b"\xef\xbb\xbf{\"amount\": 3}", None),
    (b"Hello!", None),
    (b"[1]", None),
    (b'{"amount": 3', None),
    (b"", None),
    (None, None),
    (b'{"note": "caf\\u00e9\\n", "amount": 4}', {"note": "café\n", "amount": "4"}),
]


def test_json_to_map(spark):
    df = spark.createDataFrame([(i, p) for i, (p, _) in enumerate(PAYLOADS)], "i int, v binary")
    got = {r.i: r.m for r in df.select("i", json_to_map("v").alias("m")).collect()}
    for i, (_, want) in enumerate(PAYLOADS):
        assert got[i] == want, PAYLOADS[i][0]


def test_repeated_name_keeps_first_value(spark):
    df = spark.createDataFrame([(b'{"amount": 1, "amount": 2, "b": 3, "amount": 4}',), (None,)], "v binary")
    assert df.select(json_to_map("v")["amount"]).first()[0] == "1"
    unique = [r[0] for r in df.select(first_wins(json_to_map("v"))).collect()]
    assert unique == [{"amount": "1", "b": "3"}, None]
    from kestrel.functions.udfs import map_entry_udf

    assert df.select(map_entry_udf(first_wins(json_to_map("v")), "amount")).first()[0] == "1"


def test_order_fields(spark):
    values = [
        b'{"order_id": 12, "amount": 7, "customer_id": 9}',
        b'{"order_id": "12", "amount": " -7 ", "customer_id": 9.0}',
        b'{"order_id": 12, "amount": 1e3}',
        b'{"order_id": 99999999999999999999, "amount": {"v": 7}}',
        b"plain text",
    ]
    df = spark.createDataFrame([(v,) for v in values], "value binary")
    rows = [tuple(r) for r in df.select(*order_columns(json_to_map("value"))).collect()]
    assert rows == [(12, 7, 9), (12, -7, None), (12, None, None), (None, None, None), (None, None, None)]


def test_encode_then_parse_gives_the_same_fields(spark):
    orders = spark.createDataFrame(
        [(1, 2, 3), (9223372036854775807, 30, -1), (0, 0, 0)], "order_id bigint, amount bigint, customer_id bigint"
    )
    encoded = orders.select("*", order_key("order_id").alias("key"), order_value().alias("value"))
    back = encoded.select("key", "order_id", "amount", "customer_id", *[
        c.alias(f"p_{n}") for c, n in zip(order_columns(json_to_map("value")), ["order_id", "amount", "customer_id"])
    ]).collect()
    for r in back:
        assert (r.p_order_id, r.p_amount, r.p_customer_id) == (r.order_id, r.amount, r.customer_id)
        assert bytes(r.key) == f"order-{r.order_id}".encode()


def test_key_names_order(spark):
    keys = ["order-12", "order-0000012", "order-12 ", "Order-12", "hello", None, "order-", "order-0"]
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    assert [r[0] for r in df.select(key_order_id("k")).collect()] == [12, 12, None, None, None, None, None, 0]


def test_decode_replaces_invalid_bytes(spark):
    df = spark.createDataFrame([(b"ok",), (b"\xff\xfeab",), (b"\xef\xbb\xbfx",), (None,)], "b binary")
    got = [r[0] for r in df.select(decode_utf8("b")).collect()]
    assert got[0] == "ok" and got[3] is None
    assert got[1].endswith("ab") and "�" in got[1]
    assert got[2] == "﻿x"


def test_scaled_decimal_sum_precision(spark):
    df = spark.createDataFrame([("0.1",), ("0.2",)], "s string")
    from kestrel.functions.numbers import exact_sum_as_double, scaled_decimal

    total = df.agg(exact_sum_as_double(scaled_decimal("s"))).first()[0]
    assert total == float(Decimal("0.3"))


@pytest.mark.parametrize("tail", [" trailing", '{"amount":2}', "]", ",", ' "amount":3', ', "x": 1', ', "payload": {"amount":9}', ',{"amount":2}'])
def test_payload_with_more_after_the_object_is_unreadable(spark, tail):
    df = spark.createDataFrame([('{"amount":1}',), ('{"amount":1}' + tail,), (' {"amount":1}\n',)], "value string")
    assert [row[0] for row in df.select(json_to_map("value")["amount"]).collect()] == ["1", None, "1"]


def test_a_number_before_a_line_separator_is_unreadable(spark):
    from kestrel.functions.numbers import read_double, read_integer

    df = spark.createDataFrame([("12\u2028",), ("12\u0085",), ("\u00a012",), (" 12\n",)], "s string")
    assert [tuple(row) for row in df.select(read_integer("s"), read_double("s")).collect()] == [(None, None)] * 3 + [(12, 12.0)]


def test_map_entry_is_looked_up_in_whole_batches(spark):
    from kestrel.functions.udfs import apply_udf, map_entry_udf

    maps = [{"a": "1", "b": None}, {"b": "2"}, {}, None, {"a": "caf\u00e9\n"}]
    df = spark.createDataFrame([(m,) for m in maps], "m map<string,string>").coalesce(1)
    assert [row[0] for row in df.select(map_entry_udf("m", "a")).collect()] == ["1", None, None, None, "caf\u00e9\n"]
    assert [row[0] for row in df.select(map_entry_udf("m", "b")).collect()] == [None, "2", None, None, None]
    assert df.limit(0).select(map_entry_udf("m", "a")).collect() == []

    def together(values):
        return values.is_null().cast("string")

    # Only an Arrow array can tell all its nulls at once.
    assert [row[0] for row in df.select(apply_udf(together, "m", batches=True)).collect()] == ["false"] * 3 + ["true", "false"]


def test_only_maps_that_repeat_a_name_are_built_anew(spark):
    values = ['{"a": null, "b": 1, "a": 2}', '{"a": 1, "b": null}', "{}", None]
    fields = spark.createDataFrame([(v,) for v in values], "value string").select(json_to_map("value").alias("m"))
    unique = fields.select(first_wins("m").alias("m"))
    assert [row.m for row in unique.collect()] == [{"a": None, "b": "1"}, {"a": "1", "b": None}, {}, None]
    plan = unique._jdf.queryExecution().optimizedPlan().toString()
    assert "(size(array_distinct(map_keys(m" in plan
