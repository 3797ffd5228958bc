"""Order jobs on the message tables, against a brute-force pass in plain Python."""

from __future__ import annotations

import math
import os

import pytest

from kestrel.plans import orders
from payloads import python_fields


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def records(spark, tables):
    """Unique records with Python-parsed fields: {(topic, partition, offset): (time, fields)}."""
    rows = spark.read.parquet(f"{tables}/order_messages.parquet").collect()
    unique = {}
    for r in rows:
        fields = python_fields(None if r.value is None else bytes(r.value))
        unique[(r.topic, r.partition, r.offset)] = (r.timestamp, fields)
    assert all(f != "skip" for _, f in unique.values())
    return unique


def test_amount_and_counts_per_customer(spark, tables, records):
    totals, counts = {}, {}
    for _, (order_id, amount, customer) in records.values():
        if customer is None:
            continue
        counts[customer] = counts.get(customer, 0) + 1
        if amount is not None:
            totals[customer] = (totals.get(customer) or 0) + amount
        else:
            totals.setdefault(customer, None)
    got = {r.customer_id: r.total_amount for r in orders.amount_by_customer(spark, tables).collect()}
    assert got == totals
    top = orders.approx_top_customers(spark, tables).collect()
    n = sum(counts.values())
    want = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
    assert [(r.customer_id, r.orders) for r in top] == want or all(
        abs(r.orders - counts[r.customer_id]) <= 0.001 * n for r in top
    )


def test_running_stats(spark, tables, records):
    priced = sorted(
        ((t, key[1], key[2], f[1]) for key, (t, f) in records.items() if f[1] is not None)
    )
    got = {(r.partition, r.offset): (r.total_orders, r.total_price) for r in orders.running_order_stats(spark, tables).collect()}
    total = 0
    for position, (_, partition, offset, amount) in enumerate(priced, start=1):
        total += amount
        assert got[(partition, offset)] == (position, total)
    assert len(got) == len(priced)


def test_approximate_answers_within_bounds(spark, tables, records):
    customers = {f[2] for _, f in records.values() if f[2] is not None}
    estimate = orders.approx_distinct_customers(spark, tables).first()[0]
    assert abs(estimate - len(customers)) <= 0.02 * len(customers)
    amounts = sorted(f[1] for _, f in records.values() if f[1] is not None)
    n = len(amounts)
    for row in orders.order_amount_quantiles(spark, tables).collect():
        ranks = [i + 1 for i, a in enumerate(amounts) if a == row.amount]
        assert any(abs(rank - row.p * n) <= 0.01 * n for rank in ranks)


def test_distribution_and_quarantine(spark, tables, records):
    amounts = [f[1] for _, f in records.values() if f[1] is not None]
    dist = {r.amount: (r.orders, r.share) for r in orders.order_amount_distribution(spark, tables).collect()}
    for amount in set(amounts):
        count = amounts.count(amount)
        assert dist[amount][0] == count and math.isclose(dist[amount][1], count / len(amounts))
    reasons = {(r.partition, r.offset): r.reason for r in orders.order_message_quarantine(spark, tables).collect()}
    assert len(reasons) == len(records)
    for (topic, partition, offset), (_, (order_id, amount, customer)) in records.items():
        if (order_id, amount, customer) == (None, None, None):
            assert reasons[(partition, offset)] in ("not_an_object", "no_order_id")
        elif order_id is None:
            assert reasons[(partition, offset)] == "no_order_id"
        elif customer is None:
            assert reasons[(partition, offset)] == "no_customer_id"
        elif amount is None:
            assert reasons[(partition, offset)] == "no_amount"
        else:
            assert reasons[(partition, offset)] is None
