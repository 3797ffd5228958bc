"""Consumer-group positions on a topic: resume points and lag.

A consumer group's commit log holds, per partition, the next offset the
group will read.  Commits can be written twice and can go backwards after a
rebalance; the latest commit by time (ties: the larger offset) is the
group's resume position, rewound or not.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.sources.topics import RECORD_ID

COMMIT_SCHEMA = (
    "group_id string, topic string, partition int, committed_offset bigint, commit_time timestamp, metadata string"
)
COMMIT_COLUMNS = ["group_id", "topic", "partition", "committed_offset", "commit_time", "metadata"]

def latest_commits(commits: DataFrame) -> DataFrame:
    """Per group, topic and partition: the latest committed offset and its time.

    The latest commit is the largest ``(commit_time, committed_offset)``
    pair, found by a partial aggregation, so duplicate commits collapse.
    """
    latest = commits.groupBy("group_id", "topic", "partition").agg(
        F.max(F.struct("commit_time", "committed_offset")).alias("_latest")
    )
    return latest.select(
        "group_id",
        "topic",
        "partition",
        F.col("_latest.committed_offset").alias("committed_offset"),
        F.col("_latest.commit_time").alias("commit_time"),
    )


def partition_ends(messages: DataFrame) -> DataFrame:
    """Per topic partition: one past the largest offset present."""
    return messages.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("end_offset"))


def consumer_group_lag(commits: DataFrame, messages: DataFrame) -> DataFrame:
    """Per group and partition: resume position, partition end and the lag between them.

    Both sides are aggregated to one row per partition before the join, so
    the join is small whatever the size of the topic.
    """
    positions = latest_commits(commits)
    ends = partition_ends(messages)
    joined = positions.join(ends, ["topic", "partition"], "left")
    return joined.select(
        "group_id",
        "partition",
        "committed_offset",
        "commit_time",
        "end_offset",
        (F.col("end_offset") - F.col("committed_offset")).alias("lag"),
    )


def resume_positions(commits: DataFrame, group_id: str) -> DataFrame:
    """Per topic partition: where ``group_id`` resumes reading."""
    mine = commits.filter(F.col("group_id") == group_id)
    return latest_commits(mine).select("topic", "partition", F.col("committed_offset").alias("resume_offset"))


def records_from_positions(records: DataFrame, positions: DataFrame) -> DataFrame:
    """Records at or after their partition's resume position.

    Partitions the group never committed start at their first offset.  The
    positions table holds one row per topic partition, a number fixed by
    the topic's layout rather than by its volume, so it is broadcast.
    """
    joined = records.join(F.broadcast(positions), ["topic", "partition"], "left")
    keep = F.col("resume_offset").isNull() | (F.col("offset") >= F.col("resume_offset"))
    return joined.filter(keep).drop("resume_offset")


def customer_totals_catch_up(records: DataFrame, positions: DataFrame) -> DataFrame:
    """New totals of the customers whose orders a stopped group has yet to read.

    ``records`` are parsed orders, each once, and ``positions`` the group's resume
    positions.  Per customer with unread records: ``unread_orders``, the amounts
    of those (``unread_amount``) and of all records (``total_amount``).
    """
    joined = records.join(F.broadcast(positions), ["topic", "partition"], "left")
    unread = F.col("resume_offset").isNull() | (F.col("offset") >= F.col("resume_offset"))
    totals = joined.groupBy("customer_id").agg(
        F.count(F.when(unread, 1)).alias("unread_orders"),
        F.sum(F.when(unread, F.col("amount"))).alias("unread_amount"),
        F.sum("amount").alias("total_amount"),
    )
    return totals.filter("customer_id is not null and unread_orders > 0")


def next_commits(batch: DataFrame, group_id: str, commit_time) -> DataFrame:
    """Commit rows after reading ``batch``: one past the largest offset read per partition."""
    return batch.groupBy(*RECORD_ID[:2]).agg((F.max("offset") + 1).alias("committed_offset")).select(
        F.lit(group_id).alias("group_id"),
        "topic",
        "partition",
        "committed_offset",
        F.lit(commit_time).cast("timestamp").alias("commit_time"),
        F.lit(None).cast("string").alias("metadata"),
    )


def kafka_starting_offsets(commits: DataFrame, group_id: str, partition_counts: Mapping[str, int]) -> str:
    """Kafka ``startingOffsets`` JSON that resumes ``group_id`` from its latest commits.

    The positions are one row per topic partition, so collecting them to
    build the option is bounded by the topic's layout, not its volume.
    ``partition_counts`` gives the number of partitions of each topic read, as
    Kafka wants every one of them named.  Partitions the group never
    committed start from their earliest record (``-2`` in Kafka's notation).
    """
    import json

    positions = resume_positions(commits, group_id).collect()
    starts = {topic: {str(n): -2 for n in range(count)} for topic, count in partition_counts.items()}
    for row in positions:
        if row["topic"] in starts:
            starts[row["topic"]][str(row["partition"])] = int(row["resume_offset"])
    return json.dumps(starts, sort_keys=True)


def commit_rewinds(commits: DataFrame, ranges: int | None = None) -> DataFrame:
    """Commits that move a group's position backwards, and by how much.

    Per group, topic and partition, commits are taken in time order (ties by
    offset) with repeated commits counted once; a commit is a rewind when its
    offset is below the one committed just before it, and ``reread`` is the
    number of offsets the group will read again.  The previous commit is found
    without gathering a group's whole history in one task
    (:func:`kestrel.operators.ordering.previous_in_group`).
    """
    from kestrel.operators.ordering import previous_in_group

    unique = commits.select("group_id", "topic", "partition", "commit_time", "committed_offset").distinct()
    with_previous = previous_in_group(
        unique,
        ["group_id", "topic", "partition"],
        ["commit_time", "committed_offset"],
        ["committed_offset", "commit_time"],
        ranges=ranges,
    )
    rewinds = with_previous.filter(F.col("committed_offset") < F.col("previous_committed_offset"))
    return rewinds.select(
        "group_id",
        "partition",
        "commit_time",
        "committed_offset",
        F.col("previous_commit_time"),
        F.col("previous_committed_offset"),
        (F.col("previous_committed_offset") - F.col("committed_offset")).alias("reread"),
    )
