"""Joining the repeated spans that an operator finds within each document."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def joined_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping and touching ``[start, end)`` spans of each ``doc_id``.

    Further columns are added up, so they must be numbers.
    """
    others = [name for name in spans.columns if name not in ("doc_id", "start", "end")]
    earlier = Window.partitionBy("doc_id").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    until_now = Window.partitionBy("doc_id").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, 0)
    reached = spans.withColumn("reached", F.max("end").over(earlier))
    opens = F.when(F.col("reached").isNull() | (F.col("start") > F.col("reached")), 1).otherwise(0)
    numbered = reached.withColumn("opens", opens).withColumn("number", F.sum("opens").over(until_now))
    return (
        numbered.groupBy("doc_id", "number")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"), *[F.sum(name).alias(name) for name in others])
        .drop("number")
    )
