"""Stream sinks that survive restarts and retries, and helpers to run a query.

Spark's file sink is exactly-once for append output.  Update and complete
output go through ``foreachBatch`` here: each micro-batch is written to its
own ``batch_id=<n>`` folder, overwritten if Spark retries the batch, so a
restart from the checkpoint never adds a copy.  From those folders:

* :func:`latest_per_key` rebuilds the current state of an update-mode
  aggregate (each key's row from the latest batch that changed it);
* :func:`latest_snapshot` reads the newest complete-mode result;
* :class:`NamedTable` keeps a temp view pointing at the newest result, so
  SQL can read a running query's output without collecting it to the
  driver the way the memory sink does.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

BATCH = "batch_id"


@contextmanager
def state_partitions(spark: SparkSession, partitions: int) -> Iterator[None]:
    """Start the streams begun inside this block with ``partitions`` shuffle partitions.

    A stream fixes the partition count of its shuffles and of its state from
    ``spark.sql.shuffle.partitions`` when it first starts (and keeps it in
    its checkpoint); adaptive execution does not resize streaming shuffles.
    The session's own setting is restored when the block ends.
    """
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(partitions))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def batch_folder(folder: str, batch_id: int) -> str:
    return f"{folder.rstrip('/')}/{BATCH}={batch_id}"


def batch_writer(folder: str, partition_by: Sequence[str] = ()) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each batch to its own, idempotent folder."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").partitionBy(*partition_by).parquet(batch_folder(folder, batch_id))

    return write


def read_batches(spark: SparkSession, folder: str, schema: str | None = None) -> DataFrame:
    """All batches written by :func:`batch_writer`, with their ``batch_id``."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(f"{schema}, {BATCH} bigint")
    return reader.parquet(folder)


def latest_per_key(batches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Current state of an update-mode aggregate: per key, its row from the latest batch.

    A partial aggregation keeps one (batch, row) pair per key and task, so
    the shuffle carries at most one row per key per task.
    """
    values = [c for c in batches.columns if c not in (*keys, BATCH)]
    latest = batches.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH)).alias("_row"))
    return latest.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in values])


def latest_snapshot(batches: DataFrame) -> DataFrame:
    """The newest complete-mode result: the rows of the latest batch."""
    return batches.filter(F.col(BATCH) == batches.agg(F.max(BATCH)).scalar()).drop(BATCH)


class NamedTable:
    """A temp view that always shows the newest output of a running query.

    Used as a ``foreachBatch`` function: each batch is written to its own
    folder and the view is re-pointed at the result, all batches for append
    output or the newest batch for complete output.  A query started again
    shows what it had written before; the view of a new query is empty.
    """

    def __init__(self, spark: SparkSession, name: str, folder: str, schema: str, complete: bool):
        self.spark = spark
        self.name = name
        self.folder = folder
        self.schema = schema
        self.complete = complete
        self._written().createOrReplaceTempView(name)

    def _written(self) -> DataFrame:
        """What earlier runs of the query left in the folder."""
        try:
            batches = read_batches(self.spark, self.folder, self.schema)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], self.schema)
        return latest_snapshot(batches) if self.complete else batches.drop(BATCH)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(batch_folder(self.folder, batch_id))
        if self.complete:
            current = self.spark.read.schema(self.schema).parquet(batch_folder(self.folder, batch_id))
        else:
            current = read_batches(self.spark, self.folder, self.schema).drop(BATCH)
        current.createOrReplaceTempView(self.name)


def run_until_caught_up(query: StreamingQuery, timeout_seconds: float | None = None) -> StreamingQuery:
    """Wait for a query started with ``availableNow`` to finish; re-raise its failure."""
    finished = query.awaitTermination(timeout_seconds) if timeout_seconds else query.awaitTermination()
    if finished is False:
        query.stop()
        raise TimeoutError(f"stream {query.name or query.id} did not finish in {timeout_seconds}s")
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"stream {query.name or query.id} failed: {error}")
    return query
