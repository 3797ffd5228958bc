"""Topic transports: Kafka options are built and passed through; folders round-trip."""

from __future__ import annotations

import pytest

from kestrel.sources.topics import ENVELOPE_SCHEMA, kafka_options, read_topic, read_topic_stream, write_topic
from kestrel.storage import job_folder

# Settings made up for the test; no broker is contacted.
SECURITY = {
    "kafka.security.protocol": "SASL_SSL",
    "kafka.sasl.mechanism": "PLAIN",
    "kafka.sasl.jaas.config": "example-login-module required;",
}


def test_kafka_options_pass_security_through():
    options = kafka_options("broker:9092", "orders", "earliest", security=SECURITY)
    assert options["kafka.bootstrap.servers"] == "broker:9092"
    assert options["subscribe"] == "orders" and options["startingOffsets"] == "earliest"
    for key, value in SECURITY.items():
        assert options[key] == value


def test_kafka_source_needs_the_connector(spark):
    # The Kafka connector is not bundled; without it Spark names the missing source.
    with pytest.raises(Exception, match="(?i)kafka"):
        read_topic_stream(spark, kafka=kafka_options("broker:9092", "orders")).schema


def test_folder_topic_round_trip(spark):
    rows = [(b"order-1", b'{"order_id": 1}'), (None, b"Hello!"), (b"k", None)]
    df = spark.createDataFrame(rows, "key binary, value binary")
    folder = job_folder(spark, "topic_round_trip_test")
    write_topic(df, "orders", path=folder)
    write_topic(df, "orders", path=folder)
    back = {(r.key, r.value) for r in spark.read.parquet(folder).collect()}
    # Writing twice leaves each record once: a retried write does not add copies.
    assert spark.read.parquet(folder).count() == len(rows)
    assert back == set(rows)


def test_envelope_schema_reads_tables(spark, small_dir):
    df = read_topic(spark, path=f"{small_dir}/order_messages.parquet")
    assert [f.name for f in df.schema.fields] == [c.split()[0] for c in ENVELOPE_SCHEMA.split(", ")]


def test_kafka_starting_offsets_from_commits(spark):
    import datetime as dt
    import json

    from kestrel.operators.offsets import kafka_starting_offsets

    t0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    commits = spark.createDataFrame(
        [
            ("g", "orders", 0, 40, t0, None),
            ("g", "orders", 0, 35, t0 + dt.timedelta(hours=1), None),
            ("g", "orders", 1, 7, t0, None),
            ("other", "orders", 2, 99, t0, None),
        ],
        "group_id string, topic string, partition int, committed_offset bigint, commit_time timestamp, metadata string",
    )
    assert json.loads(kafka_starting_offsets(commits, "g", {"orders": 3})) == {"orders": {"0": 35, "1": 7, "2": -2}}
