"""Order jobs over a folder of tables: each takes ``(spark, tables_dir)``.

``order_messages`` holds topic records in the Kafka envelope and
``consumer_offsets`` the commit log of the consumer groups reading them.
Jobs that write tables put them under the session's shared checkpoint
folder (see :mod:`kestrel.storage`).

The ``*_SQL`` constants state results that need no JSON parsing in plain
SQL over views named after the tables; the test suite runs them in DuckDB.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import offsets, orders
from kestrel.functions.messages import json_to_map as parse_payload
from kestrel.functions.messages import map_lookup as lookup
from kestrel.plans.streams import REPLAY, StreamRun, run_job
from kestrel.sources.tables import CONSUMER_OFFSETS, ORDER_MESSAGES, read_table
from kestrel.sources.topics import ENVELOPE_COLUMNS, ENVELOPE_SCHEMA
from kestrel.storage import job_folder
from kestrel.streaming.orders import read_commit_log, start_group_reader, write_commits

# Consumer group whose committed positions the resume job follows by default.
DEFAULT_GROUP = "dashboard-feed"


def load_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The topic table."""
    return read_table(spark, tables_dir, ORDER_MESSAGES)


def load_commits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, CONSUMER_OFFSETS)


def records(spark: SparkSession, tables_dir: str, with_key: bool = False) -> DataFrame:
    """Parsed order records with copies removed."""
    return orders.order_records(load_messages(spark, tables_dir), with_key=with_key)


def decode_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key and value of every message decoded as UTF-8 text."""
    return orders.decode_messages(load_messages(spark, tables_dir))


def json_to_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message's payload as a map from field name to text."""
    return orders.payload_maps(load_messages(spark, tables_dir))


def map_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``amount`` entry of every parsed payload, as text."""
    amount = lookup(parse_payload("value"), "amount")
    return load_messages(spark, tables_dir).select("partition", "offset", amount.alias("amount_text"))


def parse_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed order fields of every message, NULL where they cannot be read."""
    return orders.parse_orders(load_messages(spark, tables_dir))


def amount_by_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time amount total per customer, as a batch over the topic table."""
    return orders.amount_by_customer(records(spark, tables_dir))


def customer_order_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer: order count, amounts, mean and first and last order time."""
    return orders.customer_order_summary(records(spark, tables_dir))


def order_amount_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders per amount value with each value's share of priced orders."""
    return orders.order_amount_distribution(records(spark, tables_dir))


def reused_order_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order ids that more than one record carries."""
    return orders.reused_order_ids(records(spark, tables_dir))


def producer_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where the order producer restarted and began its order ids again."""
    return orders.producer_runs(records(spark, tables_dir))


def key_payload_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records whose key does not name the order id in their payload."""
    return orders.key_payload_mismatch(load_messages(spark, tables_dir))


def running_order_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every priced order with the running count, sum and mean up to it."""
    return orders.running_order_stats(records(spark, tables_dir))


def approx_distinct_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct customers."""
    return orders.approx_distinct_customers(load_messages(spark, tables_dir))


def customer_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each week's new customers who order again, by weeks since."""
    return orders.customer_retention(load_messages(spark, tables_dir))


def order_amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quartiles and upper percentiles of order amounts."""
    return orders.amount_quantiles(records(spark, tables_dir))


def approx_top_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten customers with the most orders."""
    return orders.top_customers(records(spark, tables_dir), k=10)


def order_message_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split records into valid orders and rejects with a reason, writing both tables.

    One tagged pass is written partitioned by status: ``status=valid`` holds
    the typed orders and ``status=rejected`` the raw key and value bytes with
    the reason, for inspection.  Returns every record with its reason.
    """
    table = orders.quarantine_table(orders.tag_order_records(load_messages(spark, tables_dir)))
    folder = job_folder(spark, "order_message_quarantine")
    table.write.mode("overwrite").partitionBy("status").parquet(folder)
    back = spark.read.schema(table.schema).parquet(folder)
    return back.select("partition", "offset", "order_id", "amount", "customer_id", "reason")


def late_message_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records at least a minute older than an earlier record of their partition."""
    return orders.late_records(load_messages(spark, tables_dir))


LATE_MESSAGE_REPORT_SQL = """
WITH r AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM order_messages),
w AS (SELECT "partition", "offset", "timestamp",
        max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max
      FROM r)
SELECT "partition", "offset", "timestamp", epoch_us(prev_max) - epoch_us("timestamp") AS lateness_us
FROM w WHERE epoch_us(prev_max) - epoch_us("timestamp") >= 60000000
"""


def partition_offset_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per partition: records, offset range, gaps and redeliveries."""
    return orders.partition_offset_summary(load_messages(spark, tables_dir))


PARTITION_OFFSET_SUMMARY_SQL = """
SELECT topic, "partition", COUNT(DISTINCT "offset") AS records, min("offset") AS first_offset,
       max("offset") AS last_offset,
       max("offset") - min("offset") + 1 - COUNT(DISTINCT "offset") AS gaps,
       COUNT(*) - COUNT(DISTINCT "offset") AS redelivered,
       min("timestamp") AS first_time, max("timestamp") AS last_time
FROM order_messages GROUP BY topic, "partition"
"""


def dedup_replayed_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the topic records once each, copies removed, and read the table back.

    The output folder is fixed per input folder and overwritten, so rerunning
    over the same input leaves the same records exactly once.
    """
    unique = orders.distinct_envelopes(load_messages(spark, tables_dir))
    folder = job_folder(spark, "dedup_replayed_messages", run=_folder_tag(tables_dir))
    unique.write.mode("overwrite").parquet(folder)
    return spark.read.parquet(folder).select(*ENVELOPE_COLUMNS)


DEDUP_REPLAYED_MESSAGES_SQL = "SELECT DISTINCT * FROM order_messages"


def consumer_group_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per group and partition: committed position, partition end and lag."""
    messages = load_messages(spark, tables_dir)
    return offsets.consumer_group_lag(load_commits(spark, tables_dir), messages)


CONSUMER_GROUP_LAG_SQL = """
WITH c AS (
  SELECT group_id, topic, "partition", committed_offset, commit_time,
         row_number() OVER (PARTITION BY group_id, topic, "partition"
                            ORDER BY commit_time DESC, committed_offset DESC) AS rn
  FROM consumer_offsets),
e AS (SELECT topic, "partition", max("offset") + 1 AS end_offset FROM order_messages GROUP BY 1, 2)
SELECT c.group_id, c."partition", c.committed_offset, c.commit_time, e.end_offset,
       e.end_offset - c.committed_offset AS lag
FROM c LEFT JOIN e ON c.topic = e.topic AND c."partition" = e."partition" WHERE c.rn = 1
"""


def _group_commits(spark: SparkSession, tables_dir: str, commit_log: str | None) -> DataFrame:
    """The commits of the ``consumer_offsets`` table and those of a log folder, where one is named."""
    commits = load_commits(spark, tables_dir).select(*offsets.COMMIT_COLUMNS)
    return commits.unionByName(read_commit_log(spark, commit_log)) if commit_log else commits


def customer_totals_catch_up(
    spark: SparkSession, tables_dir: str, group_id: str = DEFAULT_GROUP, commit_log: str | None = None
) -> DataFrame:
    """Customers that a stopped group's unread orders touch, with their new totals.

    The totals are written first.  Only then are the group's new positions
    committed; a run that fails in between is repeated.  They go to the folder
    ``commit_log``, and the next run with that folder starts from them.  Without
    one they stay with this run.
    """
    messages = load_messages(spark, tables_dir)
    positions = offsets.resume_positions(_group_commits(spark, tables_dir, commit_log), group_id)
    totals = offsets.customer_totals_catch_up(orders.order_records(messages), positions)
    folder = job_folder(spark, "customer_totals_catch_up")
    totals.write.parquet(f"{folder}/totals")
    commits = offsets.next_commits(messages, group_id, F.current_timestamp())
    write_commits(commits, commit_log or f"{folder}/commits", folder)
    return spark.read.schema(totals.schema).parquet(f"{folder}/totals")


def resume_from_committed_offsets(
    spark: SparkSession,
    tables_dir: str,
    run: StreamRun = REPLAY,
    group_id: str = DEFAULT_GROUP,
    commit_log: str | None = None,
) -> DataFrame:
    """Records a consumer group reads when it resumes from its last commits.

    Streams the topic table from the group's committed positions, writing
    the records it reads and committing the group's new positions after
    every batch; returns the records read.

    The new positions go to the folder ``commit_log`` and later readers that
    name the same folder start from there.  Without one they stay with this
    run, and the next run reads the same records again.
    """
    commits = _group_commits(spark, tables_dir, commit_log)
    start = partial(start_group_reader, commits=commits, group_id=group_id, commit_log=commit_log)
    folder = run_job(spark, tables_dir, "resume_from_committed_offsets", start, run)
    return spark.read.schema(ENVELOPE_SCHEMA).parquet(f"{folder}/records").select(*ENVELOPE_COLUMNS)


RESUME_FROM_COMMITTED_OFFSETS_SQL = """
WITH c AS (
  SELECT topic, "partition", committed_offset,
         row_number() OVER (PARTITION BY topic, "partition"
                            ORDER BY commit_time DESC, committed_offset DESC) AS rn
  FROM consumer_offsets WHERE group_id = 'dashboard-feed'),
r AS (SELECT DISTINCT * FROM order_messages)
SELECT r.* FROM r LEFT JOIN (SELECT * FROM c WHERE rn = 1) p
  ON r.topic = p.topic AND r."partition" = p."partition"
WHERE p.committed_offset IS NULL OR r."offset" >= p.committed_offset
"""


def _folder_tag(tables_dir: str) -> str:
    import hashlib

    return hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:16]


def customer_spend_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer: approximate median and 90th percentile of order amounts."""
    return orders.customer_spend_percentiles(records(spark, tables_dir))


def consumer_group_rewinds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Commits that move a consumer group's position backwards, with the offsets read again."""
    return offsets.commit_rewinds(load_commits(spark, tables_dir))


CONSUMER_GROUP_REWINDS_SQL = """
WITH c AS (SELECT DISTINCT group_id, topic, "partition", commit_time, committed_offset FROM consumer_offsets),
p AS (
  SELECT *, LAG(committed_offset) OVER w AS previous_committed_offset,
            LAG(commit_time) OVER w AS previous_commit_time
  FROM c WINDOW w AS (PARTITION BY group_id, topic, "partition" ORDER BY commit_time, committed_offset))
SELECT group_id, "partition", commit_time, committed_offset, previous_commit_time, previous_committed_offset,
       previous_committed_offset - committed_offset AS reread
FROM p WHERE committed_offset < previous_committed_offset
"""
