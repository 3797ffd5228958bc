"""Properties: parsers against a plain-Python statement of their rules, and results that
do not depend on how the input is partitioned."""

from __future__ import annotations

import re
from decimal import ROUND_HALF_UP, Decimal
from itertools import accumulate

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kestrel.functions import parse_scaled_number, parse_scaled_number_anchored, read_integer
from kestrel.operators import orders
from kestrel.operators.ordering import running_totals
from records import ENVELOPE, random_records

SCALE = {"K": 1000, "M": 1_000_000, "B": 1_000_000_000}


def lenient(text):
    """The lenient rule, stated directly in Python."""
    if text is None:
        return None
    cleaned = re.sub(r"[^0-9A-Za-z.]", "", text)
    number = re.search(r"[0-9]*\.?[0-9]+", cleaned)
    if number is None:
        return None
    value = Decimal(number.group(0))
    if value >= Decimal(10) ** 18:
        return None
    value = value.quantize(Decimal("1e-9"), rounding=ROUND_HALF_UP)
    suffix = re.search(r"[KMB]", cleaned)
    return float(value * (SCALE[suffix.group(0)] if suffix else 1))


def anchored(text):
    """The anchored rule, stated directly in Python."""
    if text is None:
        return None
    squeezed = text.replace(",", "").replace(" ", "")
    match = re.match(r"([0-9]*\.?[0-9]+)([KMB]?)", squeezed)
    if match is None:
        return None
    value = Decimal(match.group(1))
    if value >= Decimal(10) ** 18:
        return None
    value = value.quantize(Decimal("1e-9"), rounding=ROUND_HALF_UP)
    result = int(value * SCALE.get(match.group(2), 1))
    return result if result < 2**63 else None


cells = st.one_of(
    st.none(),
    st.text(alphabet="0123456789.,KMBkmb $-+e ", max_size=14),
    st.builds(lambda n, s: f"{n:,}{s}", st.integers(0, 10**12), st.sampled_from(["", "K", "M", " B", "m"])),
    st.builds(lambda x, s: f"{x}{s}", st.decimals(0, 10**6, places=3, allow_nan=False), st.sampled_from(["", "K", "M"])),
)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(cells, min_size=1, max_size=40))
def test_parsers_follow_their_rules(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, s string")
    got = {
        r.i: (r.a, r.b)
        for r in df.select("i", parse_scaled_number("s").alias("a"), parse_scaled_number_anchored("s").alias("b")).collect()
    }
    for i, text in enumerate(texts):
        assert got[i] == (lenient(text), anchored(text)), text


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.integers(-(2**63), 2**63 - 1), min_size=1, max_size=20), st.sampled_from(["", " ", "\t"]))
def test_integers_read_back(spark, values, pad):
    df = spark.createDataFrame([(f"{pad}{v}{pad}",) for v in values], "s string")
    assert [r[0] for r in df.select(read_integer("s")).collect()] == values


def test_running_totals_do_not_depend_on_partitioning(spark):
    rows = random_records(23, 400, partitions=5)
    messages = spark.createDataFrame(rows, ENVELOPE)
    results = []
    for ranges, parts in ((1, 1), (3, 7), (11, 2)):
        records = orders.order_records(messages.repartition(parts))
        stats = orders.running_order_stats(records, ranges=ranges)
        results.append(sorted(tuple(r) for r in stats.collect()))
    assert results[0] == results[1] == results[2]


def test_positions_are_consecutive_with_ties(spark):
    df = spark.createDataFrame([(i, i % 4) for i in range(50)], "id bigint, score bigint")
    ranked = running_totals(df, [F.desc("score"), F.asc("id")], position="pos", ranges=6).collect()
    ordered = sorted(ranked, key=lambda r: r.pos)
    assert [r.pos for r in ordered] == list(range(1, 51))
    assert [(r.score, r.id) for r in ordered] == sorted(((r.score, r.id) for r in ranked), key=lambda t: (-t[0], t[1]))


def test_hot_timestamp_is_split_across_ranges(spark):
    from kestrel.operators.ordering import ranged

    # A third of the rows share one timestamp; ties are broken by partition and offset.
    rows = [(0 if i % 3 == 0 else i, i % 4, i) for i in range(600)]
    df = spark.createDataFrame(rows, "ts bigint, partition int, offset bigint")
    tagged = ranged(df, ["ts", "partition", "offset"], ranges=6)
    sizes = [r["count"] for r in tagged.groupBy("_range").count().collect()]
    assert len(sizes) == 6 and max(sizes) < 200
    ranked = running_totals(df, ["ts", "partition", "offset"], position="pos", ranges=6)
    got = [(r.ts, r.partition, r.offset) for r in ranked.orderBy("pos").collect()]
    assert got == sorted(rows)
    assert ranked.agg(F.max("pos")).first()[0] == 600


def test_previous_in_group_matches_a_sequential_pass(spark):
    import random

    from kestrel.operators.ordering import previous_in_group

    rng = random.Random(5)
    # One group holds most rows, so it spans many ranges; small groups sit between them.
    rows = [("hot" if rng.random() < 0.7 else f"g{rng.randrange(8)}", t, rng.randrange(100)) for t in range(400)]
    df = spark.createDataFrame(rows, "grp string, t bigint, v bigint")
    got = {(r.grp, r.t): r.previous_v for r in previous_in_group(df, ["grp"], ["t"], ["v"], ranges=7).collect()}
    want, last = {}, {}
    for grp, t, v in sorted(rows):
        want[(grp, t)] = last.get(grp)
        last[grp] = v
    assert got == want


def test_more_rows_give_more_ranges(spark, monkeypatch):
    from kestrel.operators.ordering import ranged

    monkeypatch.setattr("kestrel.operators.ordering.ROWS_PER_RANGE", 50)
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    few = ranged(spark.range(120), ["id"]).select("_range").distinct().count()
    many = ranged(spark.range(100 * partitions), ["id"]).select("_range").distinct().count()
    assert few <= 3 and many > partitions
    totals = running_totals(spark.range(1000), ["id"], sums=["id"]).collect()
    assert all(row.position == row.id + 1 and row.running_id == row.id * (row.id + 1) // 2 for row in totals)


def test_an_order_by_time_is_cut_without_moving_rows(spark, monkeypatch):
    from kestrel.operators.ordering import ranged

    monkeypatch.setattr("kestrel.operators.ordering.ROWS_PER_RANGE", 50)
    # Some rows have no time, and some share one.
    rows = [(None if i % 100 == 7 else i * 37 % 600 // 2, i) for i in range(600)]
    plain = spark.createDataFrame(rows, "second bigint, id bigint").repartition(3)
    df = plain.select(F.timestamp_seconds("second").alias("time"), "second", "id")
    tagged = ranged(df, ["time", "id"])
    sizes = [row["count"] for row in tagged.groupBy("_range").count().collect()]
    assert len(sizes) == 13 and max(sizes) < 100
    assert tagged.rdd.getNumPartitions() == 3

    ordered = sorted(rows, key=lambda row: (row[0] is not None, row[0] or 0, row[1]))
    placed = running_totals(df, ["time", "id"], sums=["id"]).orderBy("position").collect()
    assert [(row.second, row.id) for row in placed] == ordered
    assert [row.running_id for row in placed] == list(accumulate(row[1] for row in ordered))


def test_a_time_of_many_rows_is_split(spark, monkeypatch):
    from kestrel.operators.ordering import ranged

    monkeypatch.setattr("kestrel.operators.ordering.ROWS_PER_RANGE", 50)
    df = spark.range(600).select(F.timestamp_seconds(F.when(F.col("id") % 3 > 0, F.col("id")).otherwise(0)).alias("time"), "id")
    assert max(row["count"] for row in ranged(df, ["time", "id"]).groupBy("_range").count().collect()) < 100
    placed = running_totals(df, ["time", "id"]).orderBy("position").collect()
    assert [row.id for row in placed] == sorted(range(600), key=lambda i: (i if i % 3 else 0, i))
