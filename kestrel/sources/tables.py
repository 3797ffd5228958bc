"""Named Parquet tables in a folder, one ``<name>.parquet`` per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The tables of the catalogue and order domains.
TRACK_CATALOG = "track_catalog"
PEOPLE = "people"
ORDER_MESSAGES = "order_messages"
CONSUMER_OFFSETS = "consumer_offsets"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one named Parquet table; column pruning and filters reach the scan."""
    return spark.read.parquet(table_path(tables_dir, name))
