"""Structured Streaming jobs over order records.

Each ``start_*`` function takes a streaming DataFrame of topic records (see
:func:`kestrel.sources.topics.read_topic_stream`), a folder for its output
and checkpoint, and a trigger, and returns the running
:class:`~pyspark.sql.streaming.StreamingQuery`.  Progress and state live in
``<folder>/checkpoint``: stopping a query and starting it again with the
same folder resumes where it stopped, losing and repeating no record.

The transforms are the batch operators of :mod:`kestrel.operators.orders`,
applied to a stream.  Totals are all-time, so no watermark limits them and
late records are simply added.  Redelivered copies of a record are left out by
the runs of offsets already read, and totals are kept as small tables beside
the output (:mod:`kestrel.streaming.state`), so a stream's memory doesn't grow
with the records of a topic without gaps.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from kestrel.functions.messages import json_to_map, order_columns
from kestrel.operators import offsets, orders
from kestrel.operators.ordering import running_totals
from kestrel.sources.topics import RECORD_ID
from kestrel.storage import ensure_checkpoint_dir
from kestrel.streaming.sinks import NamedTable, batch_folder, batch_writer
from kestrel.streaming.state import AllTotals, ChangedTotals, ChangeLog, OncePerRecord

AVAILABLE_NOW = {"availableNow": True}
CUSTOMER_COUNTS = "customer_id bigint, total_orders bigint"
ORDER_STATS = "total_orders bigint, total_price bigint, mean double"


def _with_trigger(writer: DataStreamWriter, trigger: Mapping | None, name: str | None) -> DataStreamWriter:
    writer = writer.trigger(**(trigger or AVAILABLE_NOW))
    return writer.queryName(name) if name else writer


def typed_records(source: DataFrame) -> DataFrame:
    """Order records with their payload read into a few numbers, as a stream."""
    return source.select(*RECORD_ID, "timestamp", *order_columns(json_to_map("value")))


def hourly_totals(records: DataFrame) -> DataFrame:
    """Records, priced orders and amount total per UTC hour of producer time."""
    hourly = records.groupBy(F.window("timestamp", "1 hour")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count("amount").alias("orders"),
        F.sum("amount").alias("total_amount"),
    )
    return hourly.select(F.col("window.start").alias("window_start"), "records", "orders", "total_amount")


def _append_to_folder(df: DataFrame, folder: str, trigger: Mapping | None, name: str | None) -> StreamingQuery:
    writer = (
        df.writeStream.format("parquet")
        .outputMode("append")
        .option("path", f"{folder}/table")
        .option("checkpointLocation", f"{folder}/checkpoint")
    )
    return _with_trigger(writer, trigger, name).start()


def _batches_to_folder(
    df: DataFrame, folder: str, mode: str, trigger: Mapping | None, name: str | None, sink=None
) -> StreamingQuery:
    writer = (
        df.writeStream.outputMode(mode)
        .foreachBatch(sink or batch_writer(f"{folder}/batches"))
        .option("checkpointLocation", f"{folder}/checkpoint")
    )
    return _with_trigger(writer, trigger, name).start()


def _records_to_folder(
    records: DataFrame, folder: str, trigger: Mapping | None, name: str | None, sink: Callable[[DataFrame, int], None]
) -> StreamingQuery:
    """Hand each record of the topic to ``sink`` once, batch by batch."""
    return _batches_to_folder(records, folder, "append", trigger, name, sink=OncePerRecord(folder, sink))


def start_parsed_orders(source: DataFrame, folder: str, trigger: Mapping | None = None, name: str | None = None) -> StreamingQuery:
    """Append one typed order row per record, copies and unreadable payloads included."""
    return _append_to_folder(orders.parse_orders(source), folder, trigger, name)


def start_message_lines(source: DataFrame, folder: str, trigger: Mapping | None = None, name: str | None = None) -> StreamingQuery:
    """Append one printable line per record."""
    return _append_to_folder(orders.message_lines(source), folder, trigger, name)


def start_topic_replay(
    source: DataFrame,
    folder: str,
    trigger: Mapping | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Copy every record of the topic once into a Parquet table, from the earliest record."""
    return _records_to_folder(source, folder, trigger, name, batch_writer(f"{folder}/table"))


def start_order_load(
    source: DataFrame,
    folder: str,
    trigger: Mapping | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Load each record once: valid orders typed, rejected ones with their raw bytes and the reason.

    Both go out in one write per batch, partitioned by ``status``.
    """
    table = orders.quarantine_table(orders.quarantine_reason(orders.parsed_envelopes(source)))
    return _records_to_folder(table, folder, trigger, name, batch_writer(f"{folder}/batches", partition_by=["status"]))


def customer_amounts(folder: str) -> ChangeLog:
    """The totals that :func:`start_amount_by_customer` keeps in its folder."""
    return ChangeLog(folder, "customer_id bigint, total_amount bigint", ["customer_id"])


def amounts_per_hour(folder: str) -> ChangeLog:
    """The totals that :func:`start_hourly_totals` keeps in its folder."""
    schema = "window_start timestamp, records bigint, orders bigint, total_amount bigint"
    return ChangeLog(folder, schema, ["window_start"])


def start_amount_by_customer(
    source: DataFrame,
    folder: str,
    trigger: Mapping | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """All-time amount per customer; each batch writes only the customers it changed."""
    sink = ChangedTotals(customer_amounts(folder), orders.amount_by_customer)
    return _records_to_folder(typed_records(source), folder, trigger, name, sink)


def _customer_counts(folder: str, sink: Callable[[DataFrame, int], None]) -> AllTotals:
    def add(counts: DataFrame) -> DataFrame:
        return counts.groupBy("customer_id").agg(F.sum("total_orders").alias("total_orders"))

    return AllTotals(f"{folder}/batches", CUSTOMER_COUNTS, orders.orders_by_customer, add, sink)


def start_orders_by_customer(
    source: DataFrame,
    folder: str,
    trigger: Mapping | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """All-time order count per customer; each batch writes the whole table."""
    sink = _customer_counts(folder, batch_writer(f"{folder}/batches"))
    return _records_to_folder(typed_records(source), folder, trigger, name, sink)


def start_order_stats(
    source: DataFrame,
    folder: str,
    trigger: Mapping | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Overall running count, sum and mean of amounts; one row per batch."""

    def add(stats: DataFrame) -> DataFrame:
        total = stats.agg(F.sum("total_orders").alias("total_orders"), F.sum("total_price").alias("total_price"))
        return total.withColumn("mean", F.try_divide("total_price", "total_orders").cast("double"))

    batches = f"{folder}/batches"
    sink = AllTotals(batches, ORDER_STATS, orders.order_stats, add, batch_writer(batches))
    return _records_to_folder(typed_records(source), folder, trigger, name, sink)


def start_hourly_totals(
    source: DataFrame,
    folder: str,
    trigger: Mapping | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Records and amounts per hour of producer time; late records update their hour."""
    sink = ChangedTotals(amounts_per_hour(folder), hourly_totals)
    return _records_to_folder(typed_records(source), folder, trigger, name, sink)


def start_named_counts(
    source: DataFrame,
    folder: str,
    view: str,
    trigger: Mapping | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Order counts per customer, readable as temp view ``view`` while the stream runs."""
    table = NamedTable(source.sparkSession, view, f"{folder}/batches", CUSTOMER_COUNTS, complete=True)
    return _records_to_folder(typed_records(source), folder, trigger, name, _customer_counts(folder, table))


def start_named_orders(
    source: DataFrame, folder: str, view: str, trigger: Mapping | None = None, name: str | None = None
) -> StreamingQuery:
    """Typed orders appended batch by batch to a table readable as temp view ``view``."""
    parsed = orders.parse_orders(source, keep=())
    table = NamedTable(
        source.sparkSession, view, f"{folder}/batches", "order_id bigint, amount bigint, customer_id bigint", complete=False
    )
    return _batches_to_folder(parsed, folder, "append", trigger, name, sink=table)


def start_memory_table(source: DataFrame, view: str, trigger: Mapping | None = None) -> StreamingQuery:
    """Typed orders in Spark's memory sink under ``view``.

    The memory sink keeps every row on the driver and cannot resume after a
    restart; it suits previews and tests.  Use :func:`start_named_orders`
    for real volumes.
    """
    parsed = orders.parse_orders(source, keep=())
    writer = parsed.writeStream.format("memory").queryName(view).outputMode("append")
    return writer.trigger(**(trigger or AVAILABLE_NOW)).start()


class ConsoleWriter:
    """``foreachBatch`` function printing a batch's first rows and recording how many it has."""

    def __init__(self, folder: str, rows: int):
        self.folder = folder.rstrip("/")
        self.rows = rows

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        batch.show(self.rows, truncate=False)
        counted = batch.agg(F.count(F.lit(1)).alias("input_rows"))
        counted.write.mode("overwrite").parquet(batch_folder(f"{self.folder}/batches", batch_id))
        batch.unpersist()


def start_console(stream: DataFrame, folder: str, rows: int, trigger: Mapping | None = None) -> StreamingQuery:
    """Print the first ``rows`` rows of each micro-batch, and keep each batch's row count."""
    return _batches_to_folder(stream, folder, "append", trigger, None, sink=ConsoleWriter(folder, rows))


class RunningStatsWriter:
    """``foreachBatch`` function emitting overall count, sum and mean after every order.

    Within a batch, orders are taken by ``(timestamp, partition, offset)``;
    batches follow each other.  Each batch stores its rows, and the totals of
    all orders up to its end, under its batch id, overwritten on a retry.  It
    starts from the totals of the batch before it and reads no other, so a
    restart neither skips nor double-counts.
    """

    def __init__(self, folder: str):
        self.folder = folder.rstrip("/")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # Two actions read the batch; keep it so the micro-batch is computed once.
        batch.persist()
        priced = batch.filter(F.col("amount").isNotNull()).select(
            "timestamp", "partition", "offset", "order_id", "amount"
        )
        earlier = self._earlier_totals(spark, batch_id)
        running = running_totals(priced, ["timestamp", "partition", "offset"], sums=["amount"], position="_pos")
        rows = running.select(
            "partition",
            "offset",
            "order_id",
            "amount",
            (F.col("_pos") + F.lit(earlier[0])).alias("total_orders"),
            (F.col("running_amount") + F.lit(earlier[1])).alias("total_price"),
        ).withColumn("mean", (F.col("total_price") / F.col("total_orders")).cast("double"))
        rows.write.mode("overwrite").parquet(batch_folder(f"{self.folder}/rows", batch_id))
        totals = priced.agg(
            (F.count(F.lit(1)) + earlier[0]).alias("orders"), (F.coalesce(F.sum("amount"), F.lit(0)) + earlier[1]).alias("amount")
        )
        totals.write.mode("overwrite").parquet(batch_folder(f"{self.folder}/totals", batch_id))
        batch.unpersist()

    def _earlier_totals(self, spark: SparkSession, batch_id: int) -> tuple[int, int]:
        if batch_id == 0:
            return 0, 0
        before = batch_folder(f"{self.folder}/totals", batch_id - 1)
        return tuple(spark.read.schema("orders bigint, amount bigint").parquet(before).first())


def start_running_order_stats(
    source: DataFrame,
    folder: str,
    trigger: Mapping | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Emit the overall count, sum and mean after every order, batch by batch."""
    return _records_to_folder(typed_records(source), folder, trigger, name, RunningStatsWriter(folder))


class GroupReader:
    """``foreachBatch`` function for a consumer group reading the topic.

    Each batch's records go to ``<folder>/records/batch_id=<n>`` and the
    group's new positions (one past the largest offset read per partition)
    to the commit log, in a folder of this reader and batch; both are
    overwritten if Spark retries the batch.
    """

    def __init__(self, folder: str, group_id: str, commit_log: str | None = None):
        self.folder = folder.rstrip("/")
        self.group_id = group_id
        self.commit_log = commit_log

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(batch_folder(f"{self.folder}/records", batch_id))
        written = batch.sparkSession.read.parquet(batch_folder(f"{self.folder}/records", batch_id))
        commits = offsets.next_commits(written, self.group_id, F.current_timestamp())
        if self.commit_log:
            write_commits(commits, self.commit_log, self.folder, batch_id)
        else:
            commits.write.mode("overwrite").parquet(batch_folder(f"{self.folder}/commits", batch_id))


def write_commits(commits: DataFrame, commit_log: str, reader_folder: str, batch_id: int = 0) -> None:
    """Add a reader's new positions to a log folder; a retried batch overwrites its own."""
    reader = reader_folder.rstrip("/").rsplit("/", 1)[-1]
    commits.write.mode("overwrite").parquet(batch_folder(f"{commit_log.rstrip('/')}/reader={reader}", batch_id))


def read_commit_log(spark: SparkSession, commit_log: str) -> DataFrame:
    """The commits that group readers left in a log folder; none before the first."""
    try:
        return spark.read.schema(offsets.COMMIT_SCHEMA).parquet(commit_log).select(*offsets.COMMIT_COLUMNS)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], offsets.COMMIT_SCHEMA)


def start_group_reader(
    source: DataFrame,
    folder: str,
    commits: DataFrame,
    group_id: str,
    trigger: Mapping | None = None,
    name: str | None = None,
    commit_log: str | None = None,
) -> StreamingQuery:
    """Read the topic from a consumer group's committed positions, committing as it goes.

    The group's resume positions are read once from the commit log and kept
    in the checkpoint folder; records before them are skipped, each record is
    read once, and every batch appends the group's new positions.  Over
    Kafka, start the source itself at those positions instead, with
    ``startingOffsets`` from :func:`kestrel.operators.offsets.kafka_starting_offsets`,
    so earlier records are never fetched.
    """
    ensure_checkpoint_dir(source.sparkSession)
    positions = offsets.resume_positions(commits, group_id).checkpoint(eager=True)
    unread = offsets.records_from_positions(source, positions)
    return _records_to_folder(unread, folder, trigger, name, GroupReader(folder, group_id, commit_log))


class LateRecordsWriter:
    """``foreachBatch`` function reporting late records batch by batch.

    Each batch is checked with the batch operator
    (:func:`kestrel.operators.orders.late_records`), starting from every
    partition's latest timestamp in earlier batches.  Those maxima are one
    row per topic partition; each batch writes the updated set under its
    batch id, so a retried batch reads the same starting point and
    overwrites its own output.  Offsets of a partition are taken to arrive
    in increasing order from batch to batch, as a Kafka partition delivers
    them.
    """

    def __init__(self, folder: str, threshold_seconds: int = orders.LATE_THRESHOLD_SECONDS):
        self.folder = folder.rstrip("/")
        self.threshold_seconds = threshold_seconds

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # The batch is read by two actions and twice within the first; compute it once.
        batch.persist()
        seen = self._seen_before(spark, batch_id)
        late = orders.late_records(batch, self.threshold_seconds, seen_before=seen)
        late.write.mode("overwrite").parquet(batch_folder(f"{self.folder}/late", batch_id))
        maxima = batch.groupBy("topic", "partition").agg(F.max("timestamp").alias("seen_max"))
        if seen is not None:
            maxima = maxima.unionByName(seen).groupBy("topic", "partition").agg(F.max("seen_max").alias("seen_max"))
        maxima.write.mode("overwrite").parquet(batch_folder(f"{self.folder}/maxima", batch_id))
        batch.unpersist()

    def _seen_before(self, spark, batch_id: int) -> DataFrame | None:
        if batch_id == 0:
            return None
        before = batch_folder(f"{self.folder}/maxima", batch_id - 1)
        return spark.read.schema("topic string, partition int, seen_max timestamp").parquet(before)


def start_late_records(
    source: DataFrame,
    folder: str,
    trigger: Mapping | None = None,
    name: str | None = None,
    threshold_seconds: int = orders.LATE_THRESHOLD_SECONDS,
) -> StreamingQuery:
    """Report records that lag an earlier record of their partition, as they arrive."""
    records = source.select(*RECORD_ID, "timestamp")
    return _records_to_folder(records, folder, trigger, name, LateRecordsWriter(folder, threshold_seconds))
