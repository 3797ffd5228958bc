"""Jobs applying user Python functions to the given tables: ``(spark, tables_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kestrel.functions.messages import first_wins, json_to_map
from kestrel.functions.udfs import map_entry_udf, python_int_udf
from kestrel.sources.tables import ORDER_MESSAGES, TRACK_CATALOG, read_table


def udf_default_string(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each message's ``customer_id`` entry, looked up by a Python function."""
    messages = read_table(spark, tables_dir, ORDER_MESSAGES)
    parsed = messages.select("partition", "offset", json_to_map("value").alias("fields"))
    parsed = parsed.withColumn("fields", first_wins("fields"))
    return parsed.select("partition", "offset", map_entry_udf("fields", "customer_id").alias("customer_id"))


def udf_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each line's streams read with Python's integer rules, 0 when unreadable."""
    catalog = read_table(spark, tables_dir, TRACK_CATALOG)
    return catalog.select("track_id", python_int_udf("streams").alias("streams_int"))
