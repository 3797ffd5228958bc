"""The memory of streams, batch by batch: offset runs, change logs, and batches that are tried again."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from kestrel.storage import job_folder
from kestrel.streaming.state import RUN_BLOCK, ChangedTotals, ChangeLog, OffsetRuns, OncePerRecord

RECORDS = "topic string, partition int, offset bigint, amount bigint"


def records(spark, offsets, partition=0):
    return spark.createDataFrame([("orders", partition, offset, offset % 7) for offset in offsets], RECORDS)


def offsets(df):
    return sorted((row.partition, row.offset) for row in df.collect())


def runs_of(log, spark):
    rows = log.log.current(spark).select("partition", F.inline("runs")).collect()
    return sorted(tuple(row) for row in rows)


def test_a_gapless_partition_is_one_run(spark):
    runs = OffsetRuns(job_folder(spark, "runs_test"), every=3)
    for batch in range(8):
        # Each batch delivers the last record of the one before again.
        piece = records(spark, [*range(max(100 * batch - 1, 0), 100 * batch + 100), 100 * batch + 50])
        fresh = runs.unread(piece, batch)
        assert offsets(fresh) == [(0, offset) for offset in range(100 * batch, 100 * batch + 100)]
        runs.add(fresh, batch)
    assert runs_of(runs, spark) == [(0, 0, 799)]


def test_late_records_fill_gaps_and_are_read_once(spark):
    draw = random.Random(5)
    wanted = [(p, offset) for p in (0, 1) for offset in range(RUN_BLOCK - 40, RUN_BLOCK + 40)]
    deliveries = wanted * 2
    draw.shuffle(deliveries)
    runs, seen = OffsetRuns(job_folder(spark, "runs_test"), every=2), []
    for batch in range(5):
        rows = [("orders", p, offset, 1) for p, offset in deliveries[batch::5]]
        fresh = runs.unread(spark.createDataFrame(rows, RECORDS), batch)
        seen += offsets(fresh)
        runs.add(fresh, batch)
        # The same batch, tried again, finds the same records.
        assert offsets(runs.unread(spark.createDataFrame(rows, RECORDS), batch)) == offsets(fresh)
    assert sorted(seen) == wanted
    ends = [(RUN_BLOCK - 40, RUN_BLOCK - 1), (RUN_BLOCK, RUN_BLOCK + 39)]
    assert runs_of(runs, spark) == [(p, *run) for p in (0, 1) for run in ends]


def test_records_are_not_read_again_for_each_earlier_batch(spark, monkeypatch):
    runs, scans = OffsetRuns(job_folder(spark, "runs_test")), []
    write = runs.log.write

    def counting(changes, batch_id):
        scans.append(changes._jdf.queryExecution().optimizedPlan().toString().count("Range ("))
        write(changes, batch_id)

    monkeypatch.setattr(runs.log, "write", counting)
    for batch in range(4):
        ids = spark.range(100 * batch, 100 * batch + 100)
        runs.add(ids.selectExpr("'orders' as topic", "int(id % 2) as partition", "id div 2 as offset"), batch)
    assert scans == [1, 2, 2, 2]
    assert runs_of(runs, spark) == [(0, 0, 199), (1, 0, 199)]


def test_a_broken_off_batch_counts_once(spark):
    folder = job_folder(spark, "once_test")
    log = ChangeLog(folder, "partition int, amount bigint", ["partition"], every=2)
    totals = ChangedTotals(log, lambda df: df.groupBy("partition").agg(F.sum("amount").alias("amount")))

    def break_off(batch, batch_id):
        totals(batch, batch_id)
        raise RuntimeError("lost")

    pieces = [range(0, 30), range(20, 60), range(10, 90), range(85, 100)]
    for batch_id, piece in enumerate(pieces):
        with pytest.raises(RuntimeError, match="lost"):
            OncePerRecord(folder, break_off)(records(spark, piece), batch_id)
        OncePerRecord(folder, totals)(records(spark, piece), batch_id)
    assert [row.amount for row in log.current(spark).collect()] == [sum(offset % 7 for offset in range(100))]


def test_a_read_takes_one_snapshot_and_the_batches_since(spark):
    log = ChangeLog(job_folder(spark, "log_test"), "name int, value bigint", ["name"], every=10)
    state = {}
    for batch in range(53):
        changes = {batch % 7: batch, 100 + batch: 1}
        state |= changes
        log.write(spark.createDataFrame(list(changes.items()), "name int, value bigint").coalesce(1), batch)
    current = log.current(spark)
    assert {row.name: row.value for row in current.collect()} == state
    read = {re.search(r"(\w+)/batch_id=(\d+)", path).groups() for path in current.inputFiles()}
    assert read == {("snapshots", "49"), ("batches", "50"), ("batches", "51"), ("batches", "52")}


def test_an_unwritten_log_is_empty(spark):
    log = ChangeLog(job_folder(spark, "log_test"), "name int, value bigint", ["name"])
    assert log.current(spark).count() == 0 and log.before(spark, 0) is None
