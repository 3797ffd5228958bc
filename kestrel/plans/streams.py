"""Streaming jobs replayed over the order topic table: each takes ``(spark, tables_dir)``.

The ``order_messages`` table is read as a stream from its earliest record
(Spark's file source over the table), the job runs until it has caught up
(``availableNow``), and the function returns the job's final output as a
DataFrame.  Output and checkpoint go to a new folder under the shared
checkpoint folder for every run.

Every job also takes a :class:`StreamRun`.  With a run name, the next run of
that name goes on where the last one stopped.  With Kafka options and a
processing-time trigger, the job follows the live topic until it is stopped.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kestrel.operators import orders
from kestrel.operators.ordering import global_positions
from kestrel.sources.tables import ORDER_MESSAGES, table_path
from kestrel.sources.topics import ENVELOPE_COLUMNS, ENVELOPE_SCHEMA, read_topic_stream
from kestrel.storage import job_folder
from kestrel.streaming import orders as streams
from kestrel.streaming.sinks import (
    latest_snapshot,
    read_batches,
    run_until_caught_up,
    state_partitions,
)

# Name of the temp view holding the running order counts per customer.
ORDER_COUNTS_VIEW = "order_counts"
# Name of the temp view holding the stream of parsed orders.
PARSED_ORDERS_VIEW = "parsed_orders"
# Rows of each batch that the console job prints.
CONSOLE_ROWS = 20


@dataclass(frozen=True)
class StreamRun:
    """Where a stream job reads, how long it runs and whether it can be resumed.

    ``name`` gives the job a stable folder, so that a later run of the same name
    resumes from its checkpoint.  ``kafka`` holds the options of a live topic,
    read in place of the table.  ``trigger`` is Spark's trigger as a mapping, such
    as ``{"processingTime": "30 seconds"}``; by default a job stops once it has
    caught up.  A stream keeps its number of state partitions for good; it is
    ``partitions``, or else the session's ``spark.sql.shuffle.partitions``.
    """

    name: str | None = None
    kafka: Mapping[str, str] | None = None
    trigger: Mapping[str, object] | None = None
    max_files_per_trigger: int | None = None
    partitions: int | None = None


REPLAY = StreamRun()


def table_glob(tables_dir: str, name: str) -> str:
    """A glob matching one table file, as Spark's file source wants a folder or glob."""
    path = table_path(tables_dir, name)
    return f"{path[:-1]}[{path[-1]}]"


def order_stream(spark: SparkSession, tables_dir: str | None, run: StreamRun = REPLAY) -> DataFrame:
    """The topic as a stream: live from Kafka, or the topic table from its earliest record."""
    if run.kafka is not None:
        return read_topic_stream(spark, kafka=run.kafka)
    return read_topic_stream(
        spark, table_glob(tables_dir, ORDER_MESSAGES), max_files_per_trigger=run.max_files_per_trigger
    )


def run_job(
    spark: SparkSession, tables_dir: str | None, job: str, start: Callable[..., StreamingQuery], run: StreamRun
) -> str:
    """Run a stream until it ends; returns the folder of its output.

    ``start`` takes the source, the folder and ``trigger``.
    """
    folder = job_folder(spark, job, run.name)
    with state_partitions(spark, run.partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))):
        query = start(order_stream(spark, tables_dir, run), folder, trigger=run.trigger)
    run_until_caught_up(query)
    return folder


def stream_parsed_orders(spark: SparkSession, tables_dir: str, run: StreamRun = REPLAY) -> DataFrame:
    """Every record as a typed order row, appended to a Parquet table."""
    folder = run_job(spark, tables_dir, "stream_parsed_orders", streams.start_parsed_orders, run)
    return spark.read.parquet(f"{folder}/table")


def stream_message_lines(spark: SparkSession, tables_dir: str, run: StreamRun = REPLAY) -> DataFrame:
    """Every record rendered as one line of text."""
    folder = run_job(spark, tables_dir, "stream_message_lines", streams.start_message_lines, run)
    return spark.read.parquet(f"{folder}/table")


def topic_replay(spark: SparkSession, tables_dir: str, run: StreamRun = REPLAY) -> DataFrame:
    """Every record of the topic once, from the earliest, in the envelope."""
    folder = run_job(spark, tables_dir, "topic_replay", streams.start_topic_replay, run)
    return spark.read.parquet(f"{folder}/table").select(*ENVELOPE_COLUMNS)


def order_topic_load(spark: SparkSession, tables_dir: str, run: StreamRun = REPLAY) -> DataFrame:
    """Load the topic into a typed order table, setting records that aren't orders aside.

    Returns the order table.  The rejected records lie beside it, in the
    partitions ``status=rejected`` of the run's folder, with their raw key and
    value and the reason.
    """
    folder = run_job(spark, tables_dir, "order_topic_load", streams.start_order_load, run)
    schema = f"{ENVELOPE_SCHEMA}, order_id bigint, amount bigint, customer_id bigint, reason string, status string"
    loaded = read_batches(spark, f"{folder}/batches", schema).filter("status = 'valid'")
    order_time = F.col("timestamp").alias("order_time")
    return loaded.select("topic", "partition", "offset", order_time, "order_id", "amount", "customer_id")


def stream_amount_by_customer(spark: SparkSession, tables_dir: str, run: StreamRun = REPLAY) -> DataFrame:
    """Final all-time amount per customer, rebuilt from the update-mode changes."""
    folder = run_job(spark, tables_dir, "stream_amount_by_customer", streams.start_amount_by_customer, run)
    return streams.customer_amounts(folder).current(spark)


def stream_orders_by_customer(spark: SparkSession, tables_dir: str, run: StreamRun = REPLAY) -> DataFrame:
    """Final all-time order count per customer, from the newest complete output."""
    folder = run_job(spark, tables_dir, "stream_orders_by_customer", streams.start_orders_by_customer, run)
    snapshots = read_batches(spark, f"{folder}/batches", streams.CUSTOMER_COUNTS)
    return latest_snapshot(snapshots)


def stream_order_stats(spark: SparkSession, tables_dir: str, run: StreamRun = REPLAY) -> DataFrame:
    """Final overall count, sum and mean of order amounts."""
    folder = run_job(spark, tables_dir, "stream_order_stats", streams.start_order_stats, run)
    snapshots = read_batches(spark, f"{folder}/batches", streams.ORDER_STATS)
    return latest_snapshot(snapshots)


def order_totals_per_hour(spark: SparkSession, tables_dir: str, run: StreamRun = REPLAY) -> DataFrame:
    """Final records and amounts per hour of producer time."""
    folder = run_job(spark, tables_dir, "order_totals_per_hour", streams.start_hourly_totals, run)
    return streams.amounts_per_hour(folder).current(spark)


def stream_running_order_stats(spark: SparkSession, tables_dir: str, run: StreamRun = REPLAY) -> DataFrame:
    """Overall count, sum and mean after every priced order, as emitted batch by batch."""
    folder = run_job(spark, tables_dir, "stream_running_order_stats", streams.start_running_order_stats, run)
    rows = spark.read.parquet(f"{folder}/rows")
    return rows.select("partition", "offset", "order_id", "amount", "total_orders", "total_price", "mean")


def stream_leaderboard(
    spark: SparkSession, tables_dir: str, run: StreamRun = REPLAY, view: str = ORDER_COUNTS_VIEW
) -> DataFrame:
    """Customers ranked by running order count, read from the live counts view.

    The counting stream keeps temp view ``view`` pointed at its newest
    result; the ranking is a query over that view, so it can run at any
    time while the stream runs (empty before the first batch).
    """
    start = partial(streams.start_named_counts, view=view)
    run_job(spark, tables_dir, "stream_leaderboard", start, run)
    return leaderboard(spark, view)


def leaderboard(spark: SparkSession, view: str = ORDER_COUNTS_VIEW) -> DataFrame:
    """Consecutive positions by order count (most first), ties by customer id."""
    counts = spark.table(view).select("customer_id", "total_orders")
    ranked = global_positions(counts, [F.desc("total_orders"), F.asc("customer_id")])
    return ranked.select("position", "customer_id", "total_orders")


def memory_sink(
    spark: SparkSession, tables_dir: str, run: StreamRun = REPLAY, view: str = PARSED_ORDERS_VIEW
) -> DataFrame:
    """Parsed orders exposed as temp view ``view`` while the stream appends to it."""
    start = partial(streams.start_named_orders, view=view)
    run_job(spark, tables_dir, "memory_sink", start, run)
    return spark.table(view)


def console_sink(
    spark: SparkSession, tables_dir: str, run: StreamRun = REPLAY, rows: int = CONSOLE_ROWS
) -> DataFrame:
    """Print the first ``rows`` parsed orders of each batch; returns each batch's input row count."""

    def start(source: DataFrame, folder: str, trigger: Mapping | None) -> StreamingQuery:
        return streams.start_console(orders.parse_orders(source), folder, rows, trigger)

    folder = run_job(spark, tables_dir, "console_sink", start, run)
    return read_batches(spark, f"{folder}/batches", "input_rows bigint").select("batch_id", "input_rows")


def stream_late_records(spark: SparkSession, tables_dir: str, run: StreamRun = REPLAY) -> DataFrame:
    """Records at least a minute older than an earlier record of their partition, found as they arrive."""
    folder = run_job(spark, tables_dir, "stream_late_records", streams.start_late_records, run)
    late = spark.read.schema("partition int, offset bigint, timestamp timestamp, lateness_us bigint, batch_id bigint")
    return late.parquet(f"{folder}/late").drop("batch_id")
