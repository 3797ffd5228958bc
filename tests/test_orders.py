"""Order-record operators on hand-built topic records, checked by brute force."""

from __future__ import annotations

import datetime as dt

import pytest

from kestrel.operators import offsets, orders

from records import ENVELOPE, T0, random_records, record


@pytest.fixture(scope="module")
def raw_rows():
    return random_records(7, 600)


@pytest.fixture(scope="module")
def messages(spark, raw_rows):
    return spark.createDataFrame(raw_rows, ENVELOPE).repartition(4)


def unique_rows(raw_rows):
    seen = {}
    for r in raw_rows:
        seen[(r[2], r[3], r[4])] = r
    return list(seen.values())


def parsed(r):
    import json

    try:
        payload = json.loads(r[1])
    except ValueError:
        return None, None, None
    return payload.get("order_id"), payload.get("amount"), payload.get("customer_id")


def test_order_records_remove_copies(messages, raw_rows):
    assert orders.order_records(messages).count() == len(unique_rows(raw_rows))
    assert orders.distinct_envelopes(messages).count() == len(unique_rows(raw_rows))


def test_running_stats_match_a_sequential_pass(spark, messages, raw_rows):
    records = orders.order_records(messages)
    got = {(r.partition, r.offset): r for r in orders.running_order_stats(records, ranges=5).collect()}
    priced = sorted(
        (r for r in unique_rows(raw_rows) if parsed(r)[1] is not None), key=lambda r: (r[5], r[3], r[4])
    )
    count = total = 0
    assert len(got) == len(priced)
    for r in priced:
        count += 1
        total += parsed(r)[1]
        row = got[(r[3], r[4])]
        assert (row.total_orders, row.total_price) == (count, total)
        assert row.mean == total / count


def test_late_records_match_brute_force(messages, raw_rows):
    got = {(r.partition, r.offset): r.lateness_us for r in orders.late_records(messages, 60, block=16).collect()}
    want = {}
    by_partition = {}
    for r in unique_rows(raw_rows):
        by_partition.setdefault(r[3], []).append(r)
    for p, rows in by_partition.items():
        rows.sort(key=lambda r: r[4])
        latest = None
        for r in rows:
            if latest is not None:
                lag = int((latest - r[5]).total_seconds() * 1_000_000)
                if lag >= 60_000_000:
                    want[(p, r[4])] = lag
            latest = r[5] if latest is None else max(latest, r[5])
    assert got == want and want


def test_customer_summaries(messages, raw_rows):
    records = orders.order_records(messages)
    want = {}
    for r in unique_rows(raw_rows):
        _, amount, customer = parsed(r)
        if customer is None:
            continue
        entry = want.setdefault(customer, [0, 0, None])
        entry[0] += 1
        if amount is not None:
            entry[1] += 1
            entry[2] = (entry[2] or 0) + amount
    summary = {r.customer_id: (r.orders, r.priced_orders, r.total_amount) for r in orders.customer_order_summary(records).collect()}
    assert summary == {k: tuple(v) for k, v in want.items()}
    totals = {r.customer_id: r.total_amount for r in orders.amount_by_customer(records).collect()}
    assert totals == {k: v[2] for k, v in want.items()}
    top = orders.top_customers(records, k=3).collect()
    ranked = sorted(want.items(), key=lambda kv: (-kv[1][0], kv[0]))[:3]
    assert [(r.customer_id, r.orders) for r in top] == [(k, v[0]) for k, v in ranked]


def test_amount_distribution_and_quantiles(messages, raw_rows):
    records = orders.order_records(messages)
    dist = orders.order_amount_distribution(records).collect()
    assert abs(sum(r.share for r in dist) - 1.0) < 1e-9
    amounts = sorted(parsed(r)[1] for r in unique_rows(raw_rows) if parsed(r)[1] is not None)
    n = len(amounts)
    for row in orders.amount_quantiles(records).collect():
        ranks = [i + 1 for i, a in enumerate(amounts) if a == row.amount]
        assert any(abs(rank - row.p * n) <= 0.01 * n for rank in ranks), row


def test_quantiles_of_nothing_are_null(spark):
    empty = spark.createDataFrame([], "amount bigint")
    rows = orders.amount_quantiles(empty).collect()
    assert [r.p for r in rows] == [0.25, 0.5, 0.75, 0.9, 0.99]
    assert all(r.amount is None for r in rows)


def test_quarantine_reasons(spark):
    rows = [
        record(0, 1, 0, order_id=1, amount=5, customer=7),
        record(0, 2, 0, key="hello", raw=b"Hello!"),
        record(0, 3, 0, amount=5, customer=7, key="order-3"),
        record(0, 4, 0, order_id=4, amount=5),
        record(0, 5, 0, order_id=5, customer=7),
        record(0, 5, 0, order_id=5, customer=7),
    ]
    tagged = orders.tag_order_records(spark.createDataFrame(rows, ENVELOPE))
    got = {r.offset: r.reason for r in tagged.collect()}
    assert got == {1: None, 2: "not_an_object", 3: "no_order_id", 4: "no_customer_id", 5: "no_amount"}


def test_key_mismatch_and_reused_ids(spark):
    rows = [
        record(0, 1, 0, order_id=12, amount=5, customer=7, key="order-0012"),
        record(0, 2, 10, order_id=12, amount=5, customer=8, key="order-13"),
        record(1, 1, 20, order_id=12, amount=5, customer=8, key=None),
        record(1, 2, 30, order_id=3, amount=5, customer=8),
    ]
    messages = spark.createDataFrame(rows + rows[1:2], ENVELOPE)
    records = orders.order_records(messages, with_key=True)
    mismatched = sorted((r.partition, r.offset) for r in orders.key_payload_mismatch(messages).collect())
    assert mismatched == [(0, 2), (1, 1)]
    reused = orders.reused_order_ids(records).collect()
    assert [(r.order_id, r.records, r.customers) for r in reused] == [(12, 3, 2)]


def test_partition_summary_and_group_positions(spark):
    rows = [record(0, o, o) for o in (10, 11, 13, 13)] + [record(1, 5, 1)]
    messages = spark.createDataFrame(rows, ENVELOPE)
    summary = {r.partition: r for r in orders.partition_offset_summary(messages).collect()}
    assert (summary[0].records, summary[0].gaps, summary[0].redelivered) == (3, 1, 1)
    assert (summary[1].records, summary[1].gaps, summary[1].redelivered) == (1, 0, 0)
    commits = spark.createDataFrame(
        [
            ("g", "orders", 0, 12, T0 + dt.timedelta(hours=1), None),
            ("g", "orders", 0, 11, T0 + dt.timedelta(hours=2), None),
            ("g", "orders", 0, 11, T0 + dt.timedelta(hours=2), None),
            ("h", "orders", 1, 5, T0, None),
        ],
        "group_id string, topic string, partition int, committed_offset bigint, commit_time timestamp, metadata string",
    )
    lag = {(r.group_id, r.partition): (r.committed_offset, r.end_offset, r.lag) for r in offsets.consumer_group_lag(commits, messages).collect()}
    assert lag == {("g", 0): (11, 14, 3), ("h", 1): (5, 6, 1)}
    resumed = offsets.records_from_positions(orders.distinct_envelopes(messages), offsets.resume_positions(commits, "g"))
    assert sorted((r.partition, r.offset) for r in resumed.collect()) == [(0, 11), (0, 13), (1, 5)]


def test_message_lines_show_null(spark):
    rows = [record(0, 1, 0, key=None, raw=None)]
    rows[0] = (None, None) + rows[0][2:]
    lines = orders.message_lines(spark.createDataFrame(rows, ENVELOPE)).collect()
    assert lines[0].line == "Message: key=null, value=null"


def test_distinct_customer_estimate(messages, raw_rows):
    exact = len({parsed(r)[2] for r in raw_rows if parsed(r)[2] is not None})
    estimate = orders.approx_distinct_customers(messages).first()[0]
    assert abs(estimate - exact) <= 0.02 * exact


def test_spend_percentiles_within_rank_bounds(messages, raw_rows):
    records = orders.order_records(messages)
    amounts = {}
    for r in unique_rows(raw_rows):
        _, amount, customer = parsed(r)
        if customer is not None and amount is not None:
            amounts.setdefault(customer, []).append(amount)
    got = {r.customer_id: r for r in orders.customer_spend_percentiles(records).collect()}
    assert set(got) == set(amounts)
    for customer, values in amounts.items():
        values.sort()
        n = len(values)
        row = got[customer]
        assert row.orders == n
        for p, value in ((0.5, row.median_amount), (0.9, row.p90_amount)):
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert any(abs(rank - p * n) <= max(1, 0.01 * n) for rank in ranks), (customer, p, value)


def test_distinct_customer_sketch_within_bound(messages, raw_rows):
    exact = len({parsed(r)[2] for r in raw_rows if parsed(r)[2] is not None})
    estimate = orders.approx_distinct_customers(messages, relative_error=0.0075).first()[0]
    assert abs(estimate - exact) <= 0.02 * exact
    assert orders.approx_distinct_customers(messages).first()[0] == exact


def test_customer_retention_by_hand(spark):
    day = 86_400
    # The first record's time is Monday 2 March 2026; customer 3 starts a week later.
    visits = [(1, 0), (1, 6 * day + day - 1), (1, 7 * day), (2, 3 * day), (2, 15 * day), (3, 8 * day), (None, 0)]
    rows = [record(0, n, seconds, order_id=n, amount=2, customer=who) for n, (who, seconds) in enumerate(visits)]
    got = orders.customer_retention(spark.createDataFrame(rows + rows[:2], ENVELOPE))
    assert dict(got.dtypes) == {"first_week": "date", "weeks_later": "int", "customers": "bigint", "share": "double"}
    assert sorted((str(r.first_week), r.weeks_later, r.customers, r.share) for r in got.collect()) == [
        ("2026-03-02", 0, 2, 1.0), ("2026-03-02", 1, 1, 0.5), ("2026-03-02", 2, 1, 0.5), ("2026-03-09", 0, 1, 1.0),
    ]


def test_customer_totals_catch_up_starts_from_its_own_commits(spark):
    from kestrel.plans.orders import customer_totals_catch_up
    from kestrel.storage import job_folder

    rows = [
        record(0, 1, 0, order_id=1, amount=5, customer=7),
        record(0, 2, 1, order_id=2, amount=6, customer=7),
        record(0, 2, 1, order_id=2, amount=6, customer=7),
        record(0, 0, 0, order_id=3, amount=9, customer=8),
        record(1, 0, 2, order_id=4, customer=9),
    ]
    tables = job_folder(spark, "catch_up_test")
    spark.createDataFrame(rows, ENVELOPE).write.parquet(f"{tables}/order_messages.parquet")
    commits = [("g", "orders", 0, 2, T0, None), ("other", "orders", 0, 0, T0, None)]
    spark.createDataFrame(commits, offsets.COMMIT_SCHEMA).write.parquet(f"{tables}/consumer_offsets.parquet")

    def run():
        return sorted(map(tuple, customer_totals_catch_up(spark, tables, "g", f"{tables}/log").collect()))

    assert run() == [(7, 1, 6, 11), (9, 1, None, None)]
    assert run() == []


@pytest.mark.parametrize("block", [7, 1 << 20])
def test_producer_runs_match_a_sequential_pass(messages, raw_rows, block):
    wanted, last = [], {}
    for r in sorted(unique_rows(raw_rows), key=lambda r: (r[3], r[4])):
        order_id = parsed(r)[0]
        if order_id is None:
            continue
        run = last.get(r[3])
        if run is None or order_id <= run[6]:
            run = last[r[3]] = [r[2], r[3], run[2] + 1 if run else 1, r[4], r[4], order_id, order_id, 0]
            wanted.append(run)
        run[4], run[6], run[7] = r[4], order_id, run[7] + 1
    got = orders.producer_runs(orders.order_records(messages), block=block)
    assert sorted(map(list, got.collect())) == sorted(wanted)
