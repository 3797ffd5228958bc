"""Connected components of a link table, without gathering it anywhere.

The union-find rules "hook the larger root under the smaller" and "shorten
the path to the root" are applied to all links at once, as two star-shaped
steps per pass, until no link changes.  Each pass is a few aggregations and
joins on node ids; minima are combined before the shuffle, so a node that
holds a large share of the links costs one row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.storage import ensure_checkpoint_dir


def _to_smallest(links: DataFrame, keep_self: bool) -> DataFrame:
    """Point the second end of each ``(a, b)`` link at the smallest neighbour of its first end."""
    lowest = links.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
    moved = links.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    if keep_self:
        moved = moved.unionByName(lowest.select("a", F.col("low").alias("b")))
    return moved.filter("a > b")


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links(a, b)`` that isn't its component's smallest.

    ``root`` is the smallest id of the component.  Links to itself and
    repeated links change nothing; links with a NULL end are ignored.
    """
    ensure_checkpoint_dir(links.sparkSession)
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = links.filter("a > b").distinct().checkpoint()
    state = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        stars = _to_smallest(both, keep_self=False).distinct()
        links = _to_smallest(stars, keep_self=True).distinct().checkpoint()
        # Equal counts and hash sums of two passes mean that no link moved.
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = now
