"""Tables made from Python values."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession


def table_from_rows(
    spark: SparkSession,
    rows: Iterable[tuple] | RDD,
    names: Sequence[str],
    types: Sequence[str] | None = None,
) -> DataFrame:
    """A table from value tuples and column names.

    ``rows`` may be a local list (sent to the executors once) or an RDD of
    tuples, which stays distributed.  With ``types`` the schema is declared
    (``["string", "bigint", ...]``); without, Spark infers it from the values,
    which needs a non-NULL value in each column among the first rows.
    """
    if types is not None:
        schema = ", ".join(f"`{n}` {t}" for n, t in zip(names, types, strict=True))
        return spark.createDataFrame(rows, schema)
    return spark.createDataFrame(rows, list(names))
