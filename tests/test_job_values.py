"""Jobs over the small tables, value by value against plain Python."""

from __future__ import annotations

import json
import re

import pytest

from kestrel.plans import streams, tracks, udfs


@pytest.fixture(scope="module")
def lines(spark, small_dir):
    return {row.track_id: row.asDict() for row in spark.read.parquet(f"{small_dir}/track_catalog.parquet").collect()}


def test_derived_columns(spark, small_dir, lines):
    derived = tracks.derive_columns(spark, small_dir)
    assert derived.columns == [*next(iter(lines.values())), "streams_str"]
    for row in derived.collect():
        want = dict(lines[row.track_id])
        want["track_name"] = None if want["track_name"] is None else want["track_name"].strip(" ")
        want["streams_str"] = None if want["streams"] is None else re.sub(r"[^A-Za-z0-9.]", "", want["streams"])
        assert row.asDict() == want


def test_dropped_columns(spark, small_dir, lines):
    rows = tracks.drop_columns(spark, small_dir).collect()
    dropped = {f"{name}_pct" for name in ("valence", "energy", "acousticness", "instrumentalness", "liveness", "speechiness")}
    assert len(rows) == len(lines)
    for row in rows:
        assert set(lines[row.track_id]) - set(row.asDict()) == dropped
        assert row.asDict() == {name: lines[row.track_id][name] for name in row.asDict()}


def test_typed_user_function(spark, small_dir, lines):
    rows = udfs.udf_typed(spark, small_dir).collect()
    assert len(rows) == len(lines) and any(row.streams_int for row in rows)
    for row in rows:
        text = (lines[row.track_id]["streams"] or "").strip()
        assert row.streams_int == (int(text) if re.fullmatch(r"[+-]?\d+(_\d+)*", text) else 0)


def test_orders_in_the_named_view(spark, small_dir):
    found = sorted(map(tuple, streams.memory_sink(spark, small_dir, view="values_view").dropna().collect()))
    assert found == sorted(map(tuple, spark.table("values_view").dropna().collect()))
    plain = []
    for row in spark.read.parquet(f"{small_dir}/order_messages.parquet").collect():
        try:
            fields = json.loads(bytes(row.value or b"").decode())
        except ValueError:
            continue
        values = tuple(fields.get(name) for name in ("order_id", "amount", "customer_id"))
        if all(type(value) is int for value in values):
            plain.append(values)
    # Python's reader takes fewer spellings (no single quotes, no quoted numbers), so it may find fewer.
    assert len(plain) > len(found) * 0.8
    missing = set(plain) - set(found)
    assert not missing
