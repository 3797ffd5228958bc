"""What a stream remembers from batch to batch, as small Parquet tables.

A stream that must not count a record twice, or that keeps totals for good,
needs a memory.  Spark's own stream state holds one entry per record or key in
every executor that works on it.  The tables here hold less and can be read by
anyone:

* :class:`ChangeLog` keeps the current row of every key.  A batch adds only the
  rows that it changed, and every few batches all current rows are written
  together, so a read takes one such snapshot and the few batches since.
* :class:`OffsetRuns` keeps which records have been read, as unbroken runs of
  offsets.  A topic partition without gaps is one run for each million records.

Everything a batch writes lies in a folder of its number and depends only on
earlier batches.  A batch that is broken off and tried again therefore finds
what it found before, and overwrites what it left.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.sources.topics import RECORD_ID
from kestrel.streaming.sinks import BATCH, batch_folder, latest_per_key

SNAPSHOT_BATCHES = 10
# Runs of offsets end at multiples of this number, so that all runs of a block fit one task.
RUN_BLOCK = 1 << 20


class ChangeLog:
    """The current row of every key, from the rows that each batch changed.

    ``batches/batch_id=<n>`` under ``folder`` holds the changes of batch ``n`` and
    ``snapshots/batch_id=<n>`` all rows as they were after it.  A snapshot belongs
    to the batch that completes it: the next batch only begins once it is there.
    """

    def __init__(self, folder: str, schema: str, keys: Sequence[str], every: int = SNAPSHOT_BATCHES):
        self.folder = folder.rstrip("/")
        self.schema = schema
        self.keys = list(keys)
        self.every = every

    def _parts(self, batch_id: int, snapshot: int) -> list[str]:
        """Folders that together hold all rows before ``batch_id``, with the snapshot before batch ``snapshot``."""
        changes = [batch_folder(f"{self.folder}/batches", n) for n in range(snapshot, batch_id)]
        return changes + ([batch_folder(f"{self.folder}/snapshots", snapshot - 1)] if snapshot else [])

    def _read(self, spark: SparkSession, batch_id: int, snapshot: int) -> DataFrame | None:
        reader = spark.read.schema(self.schema)
        found = None
        for part in self._parts(batch_id, snapshot):
            number = int(part.rpartition("=")[2])
            rows = reader.parquet(part).withColumn(BATCH, F.lit(number))
            found = rows if found is None else found.unionByName(rows)
        return None if found is None else latest_per_key(found, self.keys)

    def before(self, spark: SparkSession, batch_id: int) -> DataFrame | None:
        """All current rows as batch ``batch_id`` finds them; none before the first batch."""
        return self._read(spark, batch_id, batch_id // self.every * self.every)

    def write(self, changes: DataFrame, batch_id: int) -> None:
        """Save the rows that a batch changed, and a snapshot when one is due."""
        changes.write.mode("overwrite").parquet(batch_folder(f"{self.folder}/batches", batch_id))
        if (batch_id + 1) % self.every == 0:
            rows = self._read(changes.sparkSession, batch_id + 1, batch_id + 1 - self.every)
            rows.write.mode("overwrite").parquet(batch_folder(f"{self.folder}/snapshots", batch_id))

    def current(self, spark: SparkSession) -> DataFrame:
        """All current rows after the last batch."""
        try:
            files = spark.read.schema(self.schema).parquet(f"{self.folder}/batches").inputFiles()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            files = []
        if not files:
            return spark.createDataFrame([], self.schema)
        last = max(int(re.search(rf"/{BATCH}=(\d+)/", path)[1]) for path in files)
        # The last batch may still be at work on its own snapshot.
        return self._read(spark, last + 1, last // self.every * self.every)


class OffsetRuns:
    """Which records of a topic have been read, as unbroken runs of offsets."""

    KEYS = ("topic", "partition", "block")
    SCHEMA = "topic string, partition int, block bigint, runs array<struct<first:bigint,last:bigint>>"

    def __init__(self, folder: str, every: int = SNAPSHOT_BATCHES):
        self.log = ChangeLog(folder, self.SCHEMA, self.KEYS, every)

    def unread(self, records: DataFrame, batch_id: int) -> DataFrame:
        """The records of a batch that no earlier batch has read, each once.

        Copies of a record are identical rows.
        """
        records = records.distinct()
        runs = self.log.before(records.sparkSession, batch_id)
        if runs is None:
            return records
        placed = records.withColumn("block", F.floor(F.col("offset") / RUN_BLOCK))
        inside = F.exists("runs", lambda run: F.col("offset").between(run["first"], run["last"]))
        fresh = placed.join(runs, list(self.KEYS), "left").filter(~F.coalesce(inside, F.lit(False)))
        return fresh.select(records.columns)

    def add(self, records: DataFrame, batch_id: int) -> None:
        """Remember the unread records of a batch, joining them to the runs beside them."""
        keys = list(self.KEYS)
        block = F.floor(F.col("offset") / RUN_BLOCK).alias("block")
        runs = records.select("topic", "partition", block, F.col("offset").alias("first"), F.col("offset").alias("last"))
        known = self.log.before(records.sparkSession, batch_id)
        if known is not None:
            # Not a semi join: Spark would push that down to each earlier batch and read the records again for it.
            touched = known.join(runs.select(keys).distinct(), keys)
            runs = runs.unionByName(touched.select(*keys, F.inline("runs")))
        in_order = Window.partitionBy(*keys).orderBy("first")
        opens = F.coalesce(F.col("first") > F.lag("last").over(in_order) + 1, F.lit(True)).cast("int")
        numbered = runs.withColumn("opens", opens).withColumn("number", F.sum("opens").over(in_order))
        joined = numbered.groupBy(*keys, "number").agg(F.min("first").alias("first"), F.max("last").alias("last"))
        blocks = joined.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("first", "last"))).alias("runs"))
        self.log.write(blocks, batch_id)


class OncePerRecord:
    """``foreachBatch`` function that hands every record of a topic to ``sink`` once.

    Records that were delivered again, in the same batch or a later one, are left
    out, however late they come.
    """

    def __init__(self, folder: str, sink: Callable[[DataFrame, int], None]):
        self.runs = OffsetRuns(f"{folder.rstrip('/')}/read")
        self.sink = sink

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        # Both the runs and the sink read the records; compute them once.
        fresh = self.runs.unread(batch, batch_id).persist()
        self.runs.add(fresh.select(*RECORD_ID), batch_id)
        self.sink(fresh, batch_id)
        fresh.unpersist()


class ChangedTotals:
    """``foreachBatch`` function that adds a batch to totals per key and saves those that it changed.

    ``total`` makes totals of records, and every column of them besides the keys
    is a sum.
    """

    def __init__(self, log: ChangeLog, total: Callable[[DataFrame], DataFrame]):
        self.log = log
        self.total = total

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        totals, keys = self.total(batch), self.log.keys
        before = self.log.before(batch.sparkSession, batch_id)
        if before is not None:
            touched = before.join(totals.select(keys), keys, "left_semi")
            sums = [F.sum(name).alias(name) for name in totals.columns if name not in keys]
            totals = totals.unionByName(touched).groupBy(*keys).agg(*sums)
        self.log.write(totals, batch_id)


class AllTotals:
    """``foreachBatch`` function that adds a batch to the totals before it and hands on all of them.

    ``total`` makes totals of records, and ``add`` one total of several.  ``folder``
    is where ``sink`` leaves each batch's totals, of which only the last are read.
    """

    def __init__(
        self,
        folder: str,
        schema: str,
        total: Callable[[DataFrame], DataFrame],
        add: Callable[[DataFrame], DataFrame],
        sink: Callable[[DataFrame, int], None],
    ):
        self.folder = folder
        self.schema = schema
        self.total = total
        self.add = add
        self.sink = sink

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        totals = self.total(batch)
        if batch_id:
            before = batch.sparkSession.read.schema(self.schema).parquet(batch_folder(self.folder, batch_id - 1))
            totals = self.add(totals.unionByName(before))
        self.sink(totals, batch_id)
