"""Streams over a landing folder: several batches, stops and restarts, same answer as batch."""

from __future__ import annotations

import os
import time
from collections import Counter

import pytest
from pyspark.sql import functions as F

from kestrel.operators import orders
from kestrel.plans import streams as stream_jobs
from kestrel.sources.topics import read_topic_stream, read_topic_stream_latest
from kestrel.storage import job_folder
from kestrel.streaming import orders as streams
from kestrel.streaming.sinks import NamedTable, latest_per_key, latest_snapshot, read_batches, run_until_caught_up
from records import ENVELOPE, random_records

PIECES = 3


@pytest.fixture(scope="module")
def landed(spark):
    """Records cut into time-ordered pieces, each ready to land as one file."""
    rows = sorted(random_records(11, 900, partitions=4), key=lambda r: r[5])
    size = len(rows) // PIECES + 1
    pieces = [rows[i * size:(i + 1) * size] for i in range(PIECES)]
    every = spark.createDataFrame(rows, ENVELOPE)
    return pieces, every


def land(spark, folder, pieces, upto):
    """Write pieces ``[0, upto)`` into the landing folder, oldest first, one file each."""
    for i in range(upto):
        target = f"{folder}/landing/piece-{i}"
        if os.path.exists(target):
            continue
        spark.createDataFrame(pieces[i], ENVELOPE).coalesce(1).write.parquet(target)
        stamp = time.time() - 100 + i
        for name in os.listdir(target):
            os.utime(os.path.join(target, name), (stamp, stamp))


def source(spark, folder):
    return read_topic_stream(spark, f"{folder}/landing/*", max_files_per_trigger=1)


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


def test_totals_survive_a_restart(spark, landed):
    pieces, every = landed
    folder = job_folder(spark, "stream_restart_test")
    land(spark, folder, pieces, 2)
    run_until_caught_up(streams.start_amount_by_customer(source(spark, folder), f"{folder}/job"), 120)
    land(spark, folder, pieces, 3)
    run_until_caught_up(streams.start_amount_by_customer(source(spark, folder), f"{folder}/job"), 120)
    changes = read_batches(spark, f"{folder}/job/batches", "customer_id bigint, total_amount bigint")
    assert changes.select("batch_id").distinct().count() == PIECES
    final = latest_per_key(changes, ["customer_id"])
    assert rows_of(final) == rows_of(orders.amount_by_customer(orders.order_records(every)))


def test_complete_counts_and_stats_match_batch(spark, landed):
    pieces, every = landed
    folder = job_folder(spark, "stream_counts_test")
    land(spark, folder, pieces, PIECES)
    run_until_caught_up(streams.start_orders_by_customer(source(spark, folder), f"{folder}/counts"), 120)
    run_until_caught_up(streams.start_order_stats(source(spark, folder), f"{folder}/stats"), 120)
    run_until_caught_up(streams.start_hourly_totals(source(spark, folder), f"{folder}/hourly"), 120)
    records = orders.order_records(every)
    counts = latest_snapshot(read_batches(spark, f"{folder}/counts/batches", "customer_id bigint, total_orders bigint"))
    assert rows_of(counts) == rows_of(orders.orders_by_customer(records))
    stats = latest_snapshot(read_batches(spark, f"{folder}/stats/batches", "total_orders bigint, total_price bigint, mean double"))
    assert rows_of(stats) == rows_of(orders.order_stats(records))
    hourly = latest_per_key(
        read_batches(spark, f"{folder}/hourly/batches", "window_start timestamp, records bigint, orders bigint, total_amount bigint"),
        ["window_start"],
    )
    assert rows_of(hourly) == rows_of(streams.hourly_totals(records))


def test_replay_writes_each_record_once_across_restarts(spark, landed):
    pieces, every = landed
    folder = job_folder(spark, "stream_replay_test")
    land(spark, folder, pieces, 1)
    run_until_caught_up(streams.start_topic_replay(source(spark, folder), f"{folder}/job"), 120)
    land(spark, folder, pieces, PIECES)
    run_until_caught_up(streams.start_topic_replay(source(spark, folder), f"{folder}/job"), 120)
    out = spark.read.parquet(f"{folder}/job/table")
    assert out.count() == orders.distinct_envelopes(every).count()
    assert out.groupBy("topic", "partition", "offset").count().filter("count > 1").count() == 0


def test_running_stats_continue_across_batches(spark, landed):
    pieces, every = landed
    folder = job_folder(spark, "stream_running_test")
    land(spark, folder, pieces, PIECES)
    run_until_caught_up(streams.start_running_order_stats(source(spark, folder), f"{folder}/job"), 180)
    streamed = spark.read.parquet(f"{folder}/job/rows").select(
        "partition", "offset", "total_orders", "total_price"
    )
    # Pieces are cut by time, so batch order agrees with time order here.
    batch = orders.running_order_stats(orders.order_records(every)).select(
        "partition", "offset", "total_orders", "total_price"
    )
    assert rows_of(streamed) == rows_of(batch)


def test_named_view_is_empty_first_then_live(spark, landed):
    pieces, _ = landed
    folder = job_folder(spark, "stream_view_test")
    land(spark, folder, pieces, PIECES)
    NamedTable(spark, "counts_view_test", f"{folder}/job/batches", "customer_id bigint, total_orders bigint", True)
    assert spark.table("counts_view_test").count() == 0
    run_until_caught_up(streams.start_named_counts(source(spark, folder), f"{folder}/job", "counts_view_test"), 120)
    assert spark.table("counts_view_test").count() > 0
    board = stream_jobs.leaderboard(spark, "counts_view_test").orderBy("position").collect()
    assert [r.position for r in board] == list(range(1, len(board) + 1))
    assert all(
        (a.total_orders, -a.customer_id) >= (b.total_orders, -b.customer_id) for a, b in zip(board, board[1:])
    )


def test_stateless_streams_keep_every_row(spark, landed):
    pieces, every = landed
    folder = job_folder(spark, "stream_lines_test")
    land(spark, folder, pieces, PIECES)
    run_until_caught_up(streams.start_message_lines(source(spark, folder), f"{folder}/lines"), 120)
    run_until_caught_up(streams.start_parsed_orders(source(spark, folder), f"{folder}/parsed"), 120)
    assert spark.read.parquet(f"{folder}/lines/table").count() == every.count()
    parsed = spark.read.parquet(f"{folder}/parsed/table")
    assert rows_of(parsed) == rows_of(orders.parse_orders(every))
    assert parsed.filter(F.col("order_id").isNull()).count() > 0


def test_group_reader_resumes_and_commits(spark, landed):
    pieces, every = landed
    folder = job_folder(spark, "stream_group_test")
    land(spark, folder, pieces, PIECES)
    ends = every.groupBy("topic", "partition").agg(F.min("offset").alias("first"), F.max("offset").alias("last"))
    middle = ends.select(
        F.lit("g").alias("group_id"), "topic", "partition",
        ((F.col("first") + F.col("last")) / 2).cast("bigint").alias("committed_offset"),
        F.current_timestamp().alias("commit_time"), F.lit(None).cast("string").alias("metadata"),
    )
    run_until_caught_up(streams.start_group_reader(source(spark, folder), f"{folder}/job", middle, "g"), 120)
    read = spark.read.parquet(f"{folder}/job/records")
    want = orders.distinct_envelopes(every).join(middle.select("topic", "partition", "committed_offset"), ["topic", "partition"])
    want = want.filter(F.col("offset") >= F.col("committed_offset"))
    assert read.count() == want.count() and read.count() > 0
    commits = spark.read.parquet(f"{folder}/job/commits")
    newest = commits.groupBy("partition").agg(F.max("committed_offset").alias("c"))
    assert rows_of(newest) == rows_of(ends.select("partition", (F.col("last") + 1).alias("c")))


def test_a_named_load_goes_on_and_sets_bad_records_aside(spark, landed):
    pieces, every = landed
    run = stream_jobs.StreamRun(name=os.path.basename(job_folder(spark, "names")))
    folder = job_folder(spark, "topic_load_tables")
    stream_jobs.order_topic_load(spark, tables_with(spark, folder, pieces[:1]), run)
    loaded = stream_jobs.order_topic_load(spark, tables_with(spark, folder, pieces), run)
    fields = ["topic", "partition", "offset", "timestamp", "order_id", "amount", "customer_id"]
    tagged = orders.tag_order_records(every)
    assert rows_of(loaded) == rows_of(tagged.filter("reason is null").select(*fields))
    rejected = spark.read.parquet(job_folder(spark, "order_topic_load", run.name) + "/batches").filter("status = 'rejected'")
    kept = ["partition", "offset", "value", "reason"]
    assert rows_of(rejected.select(*kept)) == rows_of(tagged.filter("reason is not null").select(*kept))


def test_late_records_found_across_batches(spark):
    from kestrel.operators.orders import late_records
    from records import record

    # Offsets rise batch by batch; record (0, 5) lags a record read in an earlier batch.
    pieces = [
        [record(0, 1, 100, key="a", raw=b"{}"), record(0, 2, 500, key="b", raw=b"{}"), record(1, 1, 50, key="c", raw=b"{}")],
        [record(0, 3, 510, key="d", raw=b"{}"), record(0, 4, 300, key="e", raw=b"{}"), record(1, 2, -20, key="f", raw=b"{}")],
        [record(0, 5, 200, key="g", raw=b"{}"), record(0, 5, 200, key="g", raw=b"{}"), record(1, 3, 60, key="h", raw=b"{}")],
    ]
    folder = job_folder(spark, "stream_late_test")
    land(spark, folder, pieces, 3)
    run_until_caught_up(streams.start_late_records(source(spark, folder), f"{folder}/job"), 120)
    streamed = spark.read.parquet(f"{folder}/job/late").select("partition", "offset", "lateness_us")
    every = spark.createDataFrame([r for p in pieces for r in p], ENVELOPE)
    batch = late_records(every).select("partition", "offset", "lateness_us")
    assert rows_of(streamed) == rows_of(batch)
    assert sorted((r[0], r[1]) for r in rows_of(streamed)) == [(0, 4), (0, 5), (1, 2)]


def test_state_partitions_apply_to_the_stream_only(spark, landed):
    from kestrel.streaming.sinks import state_partitions

    pieces, _ = landed
    folder = job_folder(spark, "stream_partitions_test")
    land(spark, folder, pieces, 1)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    counts = orders.orders_by_customer(orders.parse_orders(source(spark, folder)))
    writer = counts.writeStream.outputMode("complete").format("noop").option("checkpointLocation", f"{folder}/job")
    with state_partitions(spark, 3):
        query = writer.trigger(availableNow=True).start()
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    run_until_caught_up(query, 120)
    operators = query.lastProgress.stateOperators
    assert operators and all(op.numShufflePartitions == 3 for op in operators)


def test_latest_subscription_reads_what_landed_while_stopped(spark, landed):
    pieces, _ = landed
    folder = job_folder(spark, "latest_restart_test")
    land(spark, folder, pieces, 1)

    def run():
        stream = read_topic_stream_latest(spark, path=f"{folder}/landing/*", starts=f"{folder}/starts")
        run_until_caught_up(streams.start_message_lines(stream, f"{folder}/job"), 120)
        return spark.read.parquet(f"{folder}/job/table").count()

    assert run() == 0
    seen = {}
    for row in pieces[0]:
        seen[row[3]] = max(seen.get(row[3], -1), row[4])
    land(spark, folder, pieces, 2)
    assert run() == sum(row[4] > seen.get(row[3], -1) for row in pieces[1])


@pytest.mark.parametrize("start", [streams.start_named_counts, streams.start_named_orders])
def test_named_view_stays_when_a_stream_starts_again(spark, landed, start):
    pieces, _ = landed
    folder = job_folder(spark, "named_restart_test")
    land(spark, folder, pieces, 1)
    run_until_caught_up(start(source(spark, folder), f"{folder}/job", "restarted_view"), 120)
    before = Counter(spark.table("restarted_view").collect())
    run_until_caught_up(start(source(spark, folder), f"{folder}/job", "restarted_view"), 120)
    assert before and Counter(spark.table("restarted_view").collect()) == before


def test_console_job_counts_every_batch(spark, landed):
    pieces, _ = landed
    folder = job_folder(spark, "console_test")
    land(spark, folder, pieces, PIECES)
    run_until_caught_up(streams.start_console(orders.parse_orders(source(spark, folder)), f"{folder}/job", rows=2), 120)
    counts = read_batches(spark, f"{folder}/job/batches", "input_rows bigint").orderBy("batch_id")
    assert [row.input_rows for row in counts.collect()] == [len(piece) for piece in pieces]


def tables_with(spark, folder, pieces):
    """A tables folder whose topic table is a folder of the pieces landed so far."""
    for i, piece in enumerate(pieces):
        target = f"{folder}/order_messages.parquet/piece-{i}.parquet"
        if not os.path.exists(target):
            spark.createDataFrame(piece, ENVELOPE).toPandas().to_parquet(_made(target), coerce_timestamps="us")
    return folder


def _made(path):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    return path


def test_a_named_run_is_resumed(spark, landed):
    pieces, every = landed
    run = stream_jobs.StreamRun(name=os.path.basename(job_folder(spark, "names")))
    folder = job_folder(spark, "named_run_tables")
    stream_jobs.stream_orders_by_customer(spark, tables_with(spark, folder, pieces[:2]), run)
    counts = stream_jobs.stream_orders_by_customer(spark, tables_with(spark, folder, pieces), run)
    assert counts.inputFiles() and all(run.name in path for path in counts.inputFiles())
    assert rows_of(counts) == rows_of(orders.orders_by_customer(orders.order_records(every)))
    again = stream_jobs.stream_orders_by_customer(spark, folder, run)
    assert rows_of(again) == rows_of(counts)


def test_a_group_starts_where_its_last_reader_stopped(spark, landed):
    from kestrel.plans.orders import resume_from_committed_offsets
    from kestrel.operators.offsets import COMMIT_SCHEMA

    pieces, every = landed
    folder = job_folder(spark, "group_log_tables")
    spark.createDataFrame([], COMMIT_SCHEMA).write.parquet(f"{folder}/consumer_offsets.parquet")
    by_offset = sorted((row for piece in pieces for row in piece), key=lambda row: row[4] % 1000)
    half = by_offset[len(by_offset) // 2][4] % 1000
    early = [row for row in by_offset if row[4] % 1000 < half]
    late = [row for row in by_offset if row[4] % 1000 >= half]

    def read(landed_pieces):
        tables = tables_with(spark, folder, landed_pieces)
        rows = resume_from_committed_offsets(spark, tables, group_id="g", commit_log=f"{folder}/log")
        return rows_of(rows.select("partition", "offset"))

    assert read([early]) == sorted({row[3:5] for row in early})
    assert read([early, late]) == sorted({row[3:5] for row in late})
    assert read([early, late]) == []
