"""Topic records in the envelope Spark's Kafka source presents.

Every stream transform in this library is written against the envelope
``key, value, topic, partition, offset, timestamp, timestampType``, so it
runs unchanged over two transports:

* **Kafka**: ``format("kafka")``, for a live topic.  Needs the
  ``spark-sql-kafka-0-10`` connector matching the Spark version on the
  classpath; security settings (``kafka.security.protocol``,
  ``kafka.sasl.mechanism``, ``kafka.sasl.jaas.config`` ...) pass straight
  through as options.
* **Folder**: a folder (or a single file) of Parquet files holding envelope
  rows, as an archive of the topic or a landing zone a connector writes
  into.  Spark's file source streams it; new files are picked up as they
  land, and the checkpoint records which files were read.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ENVELOPE_SCHEMA = (
    "key binary, value binary, topic string, partition int, offset bigint, "
    "timestamp timestamp, timestampType int"
)
ENVELOPE_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp", "timestampType"]
# A topic record is identified by these columns; copies of a record are identical rows.
RECORD_ID = ["topic", "partition", "offset"]


def kafka_options(
    servers: str,
    topic: str,
    starting_offsets: str = "earliest",
    security: Mapping[str, str] | None = None,
) -> dict[str, str]:
    """Options for Spark's Kafka source; ``security`` entries pass through unchanged."""
    options = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
    }
    options.update(security or {})
    return options


def read_topic_stream(
    spark: SparkSession,
    path: str | None = None,
    kafka: Mapping[str, str] | None = None,
    max_files_per_trigger: int | None = None,
    min_partitions: int | None = None,
) -> DataFrame:
    """Stream topic records from Kafka or from a folder of envelope Parquet files.

    With the folder transport every file present is read from the start, in
    the order the files were written, ``max_files_per_trigger`` at a time.
    With Kafka, ``min_partitions`` splits each batch's offset ranges over at
    least that many tasks, so a topic with few partitions still keeps a
    large cluster busy without a shuffle.
    """
    if kafka is not None:
        reader = spark.readStream.format("kafka").options(**kafka)
        if min_partitions:
            reader = reader.option("minPartitions", str(min_partitions))
        return reader.load()
    if path is None:
        raise ValueError("give a folder path or Kafka options")
    reader = spark.readStream.schema(ENVELOPE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def read_topic(
    spark: SparkSession,
    path: str | None = None,
    kafka: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read all topic records as a batch, from Kafka or from envelope Parquet files."""
    if kafka is not None:
        options = dict(kafka)
        options.setdefault("endingOffsets", "latest")
        return spark.read.format("kafka").options(**options).load()
    if path is None:
        raise ValueError("give a folder path or Kafka options")
    return spark.read.schema(ENVELOPE_SCHEMA).parquet(path)


def origin_headers(*columns: str) -> Column:
    """Record headers holding the named columns as text, so readers can tell which row a record came from."""
    pairs = [F.struct(F.lit(c).alias("key"), F.encode(F.col(c).cast("string"), "UTF-8").alias("value")) for c in columns]
    return F.array(*pairs).alias("headers")


def header(name: str) -> Column:
    """The text of a record's first header of that name, NULL without one."""
    named = F.filter("headers", lambda pair: pair["key"] == name)
    return F.decode(F.get(named, F.lit(0))["value"], "UTF-8")


def write_topic(
    df: DataFrame,
    topic: str,
    path: str | None = None,
    kafka: Mapping[str, str] | None = None,
) -> None:
    """Publish rows of ``key`` and ``value`` bytes to a topic and wait for delivery.

    A ``headers`` column, as :func:`origin_headers` makes it, goes with the records.

    Over Kafka the write returns once every partition's producer has flushed;
    pass ``kafka.enable.idempotence=true`` among the options so producer
    retries do not add copies.  Over the folder transport the records are
    written as one Parquet folder, overwritten on a retry, so a retried write
    never duplicates records.
    """
    headers = ["headers"] if "headers" in df.columns else []
    records = df.select(F.col("key").cast("binary"), F.col("value").cast("binary"), *headers)
    if kafka is not None:
        options = {k: v for k, v in kafka.items() if k not in ("subscribe", "startingOffsets")}
        records.write.format("kafka").options(**options).option("topic", topic).save()
        return
    if path is None:
        raise ValueError("give a folder path or Kafka options")
    landed = records.withColumn("topic", F.lit(topic))
    landed.write.mode("overwrite").parquet(path)


def read_topic_stream_latest(
    spark: SparkSession,
    path: str | None = None,
    kafka: Mapping[str, str] | None = None,
    max_files_per_trigger: int | None = None,
    starts: str | None = None,
) -> DataFrame:
    """Stream only records that arrive after the first call, from Kafka or a folder.

    Kafka does this itself (``startingOffsets=latest``).  For a folder, the
    end of every partition present at the first call is saved in the folder
    ``starts``, which belongs beside the query's checkpoint, and records at or
    before those ends are skipped.  A query started again finds the same
    ends, so records that landed while it was stopped are read.  Partitions
    that appear later are read from their first record.
    """
    if kafka is not None:
        options = dict(kafka)
        options["startingOffsets"] = "latest"
        return read_topic_stream(spark, kafka=options)
    if starts is None:
        raise ValueError("name a folder to remember where the subscription begins")
    schema = "topic string, partition int, _seen_until bigint"
    try:
        ends = spark.read.schema(schema).parquet(starts)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        present = read_topic(spark, path=path)
        present.groupBy("topic", "partition").agg(F.max("offset").alias("_seen_until")).write.parquet(starts)
        ends = spark.read.schema(schema).parquet(starts)
    stream = read_topic_stream(spark, path=path, max_files_per_trigger=max_files_per_trigger)
    joined = stream.join(F.broadcast(ends), ["topic", "partition"], "left")
    fresh = F.col("_seen_until").isNull() | (F.col("offset") > F.col("_seen_until"))
    return joined.filter(fresh).select(*ENVELOPE_COLUMNS)
