"""Order analytics over topic records in the Kafka envelope.

A *record* is identified by ``(topic, partition, offset)``; a record
delivered twice appears as two identical rows and counts once.  Order ids
restart whenever a producer restarts, so they are never used to deduplicate:
a reused id is another order.

Payloads are parsed once into a map and the typed fields read from it (see
:mod:`kestrel.functions.messages`).  Records are deduplicated *after* the
payload has been reduced to a handful of fixed-width columns, so the shuffle
that removes copies moves a few numbers per record rather than the payload,
and Spark combines copies map-side before that shuffle, so a record copied
a million times still costs one row per task.

Every function here works on a batch DataFrame; those without a global sort
or window also work on a streaming one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.functions.messages import (
    ORDER_FIELDS,
    first_wins,
    json_to_map,
    key_order_id,
    order_columns,
    order_key,
    order_value,
)
from kestrel.functions.text import decode_utf8
from kestrel.operators.columns import project_once
from kestrel.operators.ordering import running_totals
from kestrel.sources.topics import ENVELOPE_COLUMNS, RECORD_ID

# Quarantine reasons, in the order they are checked.
NOT_AN_OBJECT = "not_an_object"
MISSING_FIELD_REASONS = {
    "order_id": "no_order_id",
    "customer_id": "no_customer_id",
    "amount": "no_amount",
}
# Probabilities reported by the amount quantile job.
QUANTILE_PROBABILITIES = (0.25, 0.5, 0.75, 0.9, 0.99)
# Default lateness threshold of the late-record report, in seconds.
LATE_THRESHOLD_SECONDS = 60
# Records per offset block in the late-record report (see late_records).
OFFSET_BLOCK = 1 << 20


def decode_messages(messages: DataFrame) -> DataFrame:
    """Key and value bytes decoded as UTF-8 text, one row per input row."""
    return messages.select(
        "partition",
        "offset",
        decode_utf8("key").alias("key_text"),
        decode_utf8("value").alias("value_text"),
    )


def payload_maps(messages: DataFrame) -> DataFrame:
    """Each message's payload parsed into a string map (NULL when not an object).

    A name repeated in the payload keeps only its first value, so the map
    reads the same wherever it goes, Python dicts included.
    """
    parsed = messages.select("partition", "offset", json_to_map("value").alias("fields"))
    # A separate projection, so the lambdas inside first_wins read the parsed
    # column instead of parsing the payload again for every entry.
    return parsed.withColumn("fields", first_wins("fields"))


def parse_orders(messages: DataFrame, keep: Sequence[str] = ("partition", "offset")) -> DataFrame:
    """Typed ``order_id, amount, customer_id`` for every message, NULL where unreadable.

    Stateless and row-for-row, so it serves batch and streaming alike.
    """
    fields = json_to_map("value")
    return messages.select(*keep, *order_columns(fields))


def order_records(messages: DataFrame, with_key: bool = False) -> DataFrame:
    """One row per record: identity, time and typed order fields, copies removed.

    With ``with_key`` the decoded message key is kept as ``key_text``.
    """
    keep = [*RECORD_ID, "timestamp"]
    if with_key:
        keep.append(decode_utf8("key").alias("key_text"))
    parsed = messages.select(*keep, *order_columns(json_to_map("value")))
    # With only fixed-width columns besides the id, keeping the first of each id
    # is a hash aggregation; with the key text, copies (identical rows) are
    # removed as exact repeats, which keeps it one.
    return parsed.distinct() if with_key else parsed.dropDuplicates(RECORD_ID)


def distinct_envelopes(messages: DataFrame) -> DataFrame:
    """One row per record with all envelope columns unchanged.

    Copies of a record are identical rows, so removing exact repeats removes
    redeliveries; records with equal keys or values but other offsets stay.
    """
    return messages.select(*ENVELOPE_COLUMNS).distinct()


def amount_by_customer(records: DataFrame) -> DataFrame:
    """All-time total of order amounts per customer (NULL when none is priced)."""
    return (
        records.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.sum("amount").alias("total_amount"))
    )


def orders_by_customer(records: DataFrame) -> DataFrame:
    """All-time number of orders per customer, priced or not."""
    return (
        records.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("total_orders"))
    )


def order_stats(records: DataFrame) -> DataFrame:
    """Overall count, sum and mean of order amounts, over priced orders only."""
    priced = records.filter(F.col("amount").isNotNull())
    stats = priced.agg(F.count(F.lit(1)).alias("total_orders"), F.sum("amount").alias("total_price"))
    mean = F.when(F.col("total_orders") > 0, F.col("total_price") / F.col("total_orders"))
    return stats.select("total_orders", "total_price", mean.cast("double").alias("mean"))


def customer_order_summary(records: DataFrame) -> DataFrame:
    """Per customer: orders, priced orders, amount total, range and mean, first and last time."""
    summary = (
        records.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.count("amount").alias("priced_orders"),
            F.sum("amount").alias("total_amount"),
            F.min("amount").alias("min_amount"),
            F.max("amount").alias("max_amount"),
            F.min("timestamp").alias("first_time"),
            F.max("timestamp").alias("last_time"),
        )
    )
    mean = F.when(F.col("priced_orders") > 0, F.col("total_amount") / F.col("priced_orders"))
    return summary.select(
        "customer_id",
        "orders",
        "priced_orders",
        "total_amount",
        "min_amount",
        "max_amount",
        mean.cast("double").alias("mean_amount"),
        "first_time",
        "last_time",
    )


def order_amount_distribution(records: DataFrame) -> DataFrame:
    """Orders per amount value and each value's share of all priced orders.

    The grand total is a scalar subquery, computed by its own distributed
    aggregation, so no window or join gathers the groups into one task.
    """
    priced = records.filter(F.col("amount").isNotNull())
    counts = priced.groupBy("amount").agg(F.count(F.lit(1)).alias("orders"))
    total = priced.agg(F.count(F.lit(1))).scalar()
    return counts.select("amount", "orders", (F.col("orders") / total).cast("double").alias("share"))


def reused_order_ids(records: DataFrame) -> DataFrame:
    """Order ids carried by two or more records, with their customers and time span."""
    return (
        records.filter(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_distinct("customer_id").alias("customers"),
            F.min("timestamp").alias("first_time"),
            F.max("timestamp").alias("last_time"),
        )
        .filter(F.col("records") >= 2)
    )


def key_payload_mismatch(messages: DataFrame) -> DataFrame:
    """Records whose key does not name the order id of their payload.

    A key matches when it is ``order-`` followed by digits (zero padding
    allowed) whose value equals the payload's ``order_id``.  Copies of a
    record are identical, so the test runs row by row first and only the
    few mismatching rows are deduplicated, which spares a shuffle of every
    record.
    """
    order_id = order_columns(json_to_map("value"), {"order_id": "bigint"})[0]
    identity = [F.col(c) for c in RECORD_ID]
    tested = project_once(messages, *identity, decode_utf8("key").alias("key_text"), order_id)
    named = key_order_id("key_text")
    mismatch = F.col("order_id").isNotNull() & (named.isNull() | (named != F.col("order_id")))
    mismatched = tested.filter(mismatch).distinct()
    return mismatched.select("partition", "offset", "key_text", "order_id")


def quarantine_reason(fields_present: DataFrame) -> DataFrame:
    """Add ``reason``: NULL for a valid order, else why the record was rejected.

    Expects the typed order fields and ``is_object``, whether the payload
    parsed as a JSON object.
    """
    reason = F.when(~F.col("is_object"), F.lit(NOT_AN_OBJECT))
    for field, label in MISSING_FIELD_REASONS.items():
        reason = reason.when(F.col(field).isNull(), F.lit(label))
    return fields_present.withColumn("reason", reason)


def parsed_envelopes(messages: DataFrame) -> DataFrame:
    """Every message with its raw bytes, its typed order fields and ``is_object``."""
    fields = json_to_map("value")
    return messages.select(*ENVELOPE_COLUMNS, fields.isNotNull().alias("is_object"), *order_columns(fields))


def tag_order_records(messages: DataFrame) -> DataFrame:
    """Every record, copies removed, with raw bytes, typed fields and a quarantine reason."""
    # Copies are identical rows, so dropping exact repeats removes them.  Grouping
    # on every column keeps Spark's hash aggregation; keeping the first payload
    # per record id would need a sort-based aggregation for the byte columns.
    return quarantine_reason(parsed_envelopes(messages).distinct())


def quarantine_table(tagged: DataFrame) -> DataFrame:
    """Tagged records with ``status``, ``valid`` or ``rejected``; only rejected ones keep their raw bytes."""
    rejected = F.col("reason").isNotNull()
    return tagged.select(
        *[F.when(rejected, F.col(c)).alias(c) if c in ("key", "value") else c for c in ENVELOPE_COLUMNS],
        *ORDER_FIELDS,
        "reason",
        F.when(rejected, "rejected").otherwise("valid").alias("status"),
    )


def late_records(
    messages: DataFrame,
    threshold_seconds: int = LATE_THRESHOLD_SECONDS,
    block: int = OFFSET_BLOCK,
    seen_before: DataFrame | None = None,
) -> DataFrame:
    """Records whose timestamp lags the latest earlier timestamp of their partition.

    Lateness is the largest timestamp among records with smaller offsets in
    the same topic partition, minus the record's own timestamp; copies of a
    record count once.  One topic partition can hold a large share of all
    records, so the running maximum is not a window over a whole partition:
    offsets are cut into blocks of at most ``block`` records, each block's
    maximum is taken (straight from the input, as copies cannot change a
    maximum, so only one side pays for removing copies), the maximum of all
    earlier blocks is carried in from that small per-block table, and the
    window runs only inside a block.

    ``seen_before`` (``topic, partition, seen_max``) gives, per partition,
    the latest timestamp of records read before these, as a stream does
    from one batch to the next.
    """
    keyed = messages.select(*RECORD_ID, "timestamp").withColumn("_block", F.expr(f"offset div {int(block)}"))
    part = ["topic", "partition"]
    per_block = keyed.groupBy(*part, "_block").agg(F.max("timestamp").alias("_block_max"))
    earlier_blocks = Window.partitionBy(*part).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_block.select(*part, "_block", F.max("_block_max").over(earlier_blocks).alias("_carried"))
    if seen_before is not None:
        carried = carried.join(F.broadcast(seen_before), part, "left").select(
            *part, "_block", F.greatest("_carried", "seen_max").alias("_carried")
        )
    inside = Window.partitionBy(*part, "_block").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    records = keyed.dropDuplicates(RECORD_ID)
    joined = records.join(carried, [*part, "_block"])
    latest_before = F.greatest(F.col("_carried"), F.max("timestamp").over(inside))
    lateness = F.unix_micros(latest_before) - F.unix_micros(F.col("timestamp"))
    return (
        joined.select("partition", "offset", "timestamp", lateness.alias("lateness_us"))
        .filter(F.col("lateness_us") >= threshold_seconds * 1_000_000)
    )


def partition_offset_summary(messages: DataFrame) -> DataFrame:
    """Per topic partition: records, offset range, gaps, redeliveries and time range.

    Copies are first counted per offset, then the offsets per partition; both
    steps combine map-side, so a hot partition never lands whole in one task.
    """
    per_offset = messages.groupBy("topic", "partition", "offset").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.min("timestamp").alias("_t0"),
        F.max("timestamp").alias("_t1"),
    )
    summary = per_offset.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.sum("_rows").alias("_rows"),
        F.min("_t0").alias("first_time"),
        F.max("_t1").alias("last_time"),
    )
    return summary.select(
        "topic",
        "partition",
        "records",
        "first_offset",
        "last_offset",
        (F.col("last_offset") - F.col("first_offset") + 1 - F.col("records")).alias("gaps"),
        (F.col("_rows") - F.col("records")).alias("redelivered"),
        "first_time",
        "last_time",
    )


def running_order_stats(records: DataFrame, ranges: int | None = None) -> DataFrame:
    """Each priced order with the count, sum and mean of all amounts up to it.

    Orders are taken by ``(timestamp, partition, offset)``.  The running
    figures are computed range by range (see :mod:`kestrel.operators.ordering`)
    so no task ever holds more than one range of the table.
    """
    priced = records.filter(F.col("amount").isNotNull()).select(
        "timestamp", "partition", "offset", "order_id", "amount"
    )
    running = running_totals(
        priced, ["timestamp", "partition", "offset"], sums=["amount"], position="total_orders", ranges=ranges
    )
    return running.select(
        "partition",
        "offset",
        "order_id",
        "amount",
        "total_orders",
        F.col("running_amount").alias("total_price"),
        (F.col("running_amount") / F.col("total_orders")).cast("double").alias("mean"),
    )


def approx_distinct_customers(messages: DataFrame, relative_error: float | None = None) -> DataFrame:
    """Number of distinct customers, exact by default or from a HyperLogLog++ sketch.

    Copies and reused ids cannot change a distinct count, so neither way
    needs a deduplication shuffle.  By default the count is exact: each task
    keeps its distinct customer ids (combined map-side, so a hot customer is
    one row per task) and only those are shuffled, which meets any error
    bound.  Spark's sketch costs grow with its register count on every input
    row: for a 2% bound held with overwhelming probability it needs 2^15
    registers, measured here at about eight times the time of the exact
    count on the same rows.  Pass ``relative_error`` to use the sketch, whose
    memory is fixed however many customers there are.
    """
    customer = order_columns(json_to_map("value"), {"customer_id": "bigint"})[0]
    # No filter on the parsed id: Spark would push it below the projection and
    # parse every payload twice.  Both counts below skip NULL by themselves.
    ids = messages.select(customer)
    if relative_error is not None:
        estimate = F.approx_count_distinct("customer_id", rsd=relative_error)
        return ids.agg(estimate.cast("double").alias("distinct_customers"))
    distinct = ids.distinct()
    return distinct.agg(F.count("customer_id").cast("double").alias("distinct_customers"))


def customer_retention(messages: DataFrame) -> DataFrame:
    """How many of each week's new customers order again in the weeks after.

    A customer is new in the week (from Monday, UTC) of its earliest record.  Per
    ``first_week`` and ``weeks_later``: the new ``customers`` with a record then,
    and their ``share`` of all that were new.  Records are first reduced to one
    row per customer and week, which copies cannot change.
    """
    customer = order_columns(json_to_map("value"), {"customer_id": "bigint"})[0]
    # Weeks since the Monday before 1970-01-01, which was a Thursday.
    week = F.floor((F.unix_micros("timestamp") / 86_400_000_000 + 3) / 7).cast("int").alias("week")
    active = messages.select(customer, week).distinct().filter("customer_id is not null and week is not null")
    since = active.withColumn("first", F.min("week").over(Window.partitionBy("customer_id")))
    counted = since.groupBy("first", (F.col("week") - F.col("first")).alias("weeks_later")).agg(
        F.count(F.lit(1)).alias("customers")
    )
    # All new customers have a record in their first week.
    new = F.max("customers").over(Window.partitionBy("first"))
    return counted.select(
        F.date_from_unix_date(F.col("first") * 7 - 3).alias("first_week"),
        "weeks_later",
        "customers",
        (F.col("customers") / new).alias("share"),
    )


def amount_quantiles(
    records: DataFrame, probabilities: Sequence[float] = QUANTILE_PROBABILITIES, accuracy: int = 10_000
) -> DataFrame:
    """Approximate quantiles of order amounts, one row per probability.

    Spark's percentile sketch guarantees a rank error of at most n/accuracy;
    the default 10,000 keeps it a hundred times inside a 1% bound.  Every
    probability gets a row, with a NULL amount when there are no amounts.
    """
    priced = records.filter(F.col("amount").isNotNull())
    probs = F.array(*[F.lit(float(p)) for p in probabilities])
    found = priced.agg(F.percentile_approx("amount", probs, accuracy).alias("q"))
    pairs = F.transform(probs, lambda p, i: F.struct(p.alias("p"), F.col("q")[i].alias("amount")))
    return found.select(F.inline(pairs))


def top_customers(records: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` customers with the most orders, most first, ties by customer id.

    Counts are exact: partial aggregation combines each task's orders per
    customer before the shuffle, so even a customer holding a third of all
    orders costs one row per task.
    """
    return (
        orders_by_customer(records)
        .select("customer_id", F.col("total_orders").alias("orders"))
        .orderBy(F.desc("orders"), F.asc("customer_id"))
        .limit(k)
    )


def _with_run(rows: DataFrame, group: Sequence[str], order: str, first_id: str, last_id: str) -> DataFrame:
    """Number the runs of rising ids within ``group``: one starts where an id isn't above the one before."""
    rows = rows.withColumn("_before", F.lag(last_id).over(Window.partitionBy(*group).orderBy(order)))
    starts = F.when(F.col("_before").isNull() | (F.col(first_id) <= F.col("_before")), 1).otherwise(0)
    upto = Window.partitionBy(*group).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return rows.withColumn("run", F.sum(starts).over(upto)).drop("_before")


def producer_runs(records: DataFrame, block: int = OFFSET_BLOCK) -> DataFrame:
    """Runs of the order producer: per topic partition, stretches in which order ids rise.

    A producer that restarts counts its order ids from the beginning, so a
    new run starts at every record whose id isn't above the one before it.
    Records without an order id take no part.

    One topic partition can hold a large share of all records, so runs are
    first found within blocks of at most ``block`` offsets.  These pieces, a row
    each, are then joined where a run goes on across the border of a block.
    """
    part = ["topic", "partition"]
    ids = records.filter("order_id is not null").select(
        *part, "offset", "order_id", F.expr(f"offset div {int(block)}").alias("_block")
    )
    ends = F.struct("offset", "order_id")
    pieces = _with_run(ids, [*part, "_block"], "offset", "order_id", "order_id")
    pieces = pieces.groupBy(*part, "_block", "run").agg(
        F.min(ends).alias("first"), F.max(ends).alias("last"), F.count(F.lit(1)).alias("orders")
    )
    pieces = pieces.drop("run")
    runs = _with_run(pieces, part, "first.offset", "first.order_id", "last.order_id").groupBy(*part, "run")
    runs = runs.agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("orders").alias("orders"))
    return runs.select(
        *part,
        "run",
        F.col("first.offset").alias("first_offset"),
        F.col("last.offset").alias("last_offset"),
        F.col("first.order_id").alias("first_order_id"),
        F.col("last.order_id").alias("last_order_id"),
        "orders",
    )


def encode_orders(orders: DataFrame, keep: Sequence[str] = ("partition", "offset")) -> DataFrame:
    """Message key and JSON value bytes for typed order rows.

    The key is ``order-<order_id>`` and the value a compact JSON object of
    the three integer fields; parsing the value back gives the same fields.
    """
    return orders.select(*keep, order_key("order_id").alias("key"), order_value(*ORDER_FIELDS).alias("value"))


def message_lines(messages: DataFrame) -> DataFrame:
    """One printable line per record: ``Message: key=<key>, value=<value>``.

    Key and value are decoded as UTF-8; NULL shows as ``null``.  Nothing is
    trimmed or escaped.
    """
    shown = [F.coalesce(decode_utf8(c), F.lit("null")) for c in ("key", "value")]
    line = F.concat(F.lit("Message: key="), shown[0], F.lit(", value="), shown[1])
    return messages.select("partition", "offset", line.alias("line"))


def customer_spend_percentiles(records: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per customer: priced orders and approximate median and 90th percentile of amounts.

    Each customer's percentiles come from a mergeable sketch built per task
    and merged after the shuffle, so a customer with a large share of all
    orders never has its amounts gathered in one place.
    """
    priced = records.filter(F.col("customer_id").isNotNull() & F.col("amount").isNotNull())
    sketch = F.percentile_approx("amount", F.array(F.lit(0.5), F.lit(0.9)), accuracy)
    per_customer = priced.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"), sketch.alias("_q")
    )
    return per_customer.select(
        "customer_id",
        "orders",
        F.col("_q")[0].alias("median_amount"),
        F.col("_q")[1].alias("p90_amount"),
    )
