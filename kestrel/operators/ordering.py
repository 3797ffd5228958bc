"""Positions, running totals and previous rows over a total order of the whole table.

A window with an ``ORDER BY`` but no ``PARTITION BY`` makes Spark move every
row into a single task, and a ``PARTITION BY`` on a hot key moves that key's
rows into one task.  These helpers keep the work spread out:

1. cut the order into ranges of similar size: at times when the order begins
   with one, else by range-partitioning the rows on the ordering keys (Spark
   samples the keys, so ranges hold similar numbers of rows even when one key
   value is hot, as ties are split by the later keys);
2. save the rows to the session's checkpoint folder, so both passes below see
   exactly the same ranges and the lineage is cut;
3. summarise each range in one small row (its totals, or its last row) and
   carry those rows forward over the few ranges;
4. run the window inside each range and add what was carried in.

The per-range table has one row for about a million rows of the table, so it
is small enough to be joined back by broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from kestrel.storage import ensure_checkpoint_dir

RANGE = "_range"
# Rows that one range, and so one task of a window, is meant to hold.
ROWS_PER_RANGE = 1_000_000


def _sort_column(column: Column | str) -> Column:
    return column if isinstance(column, Column) else F.asc(column)


def _ranged_by_time(df: DataFrame, time: str, ranges: int) -> DataFrame | None:
    """Rows tagged with their range on a time column alone; None when single times fill whole ranges.

    The rows aren't moved for it.  ``df`` must give the same rows each time it is read.
    """
    from pyspark.ml.feature import Bucketizer

    # Like Spark's sort, this puts rows without a time first.
    timed = df.withColumn("_seconds", F.coalesce(F.col(time).cast("double"), F.lit(float("-inf"))))
    shares = [n / ranges for n in range(1, ranges)]
    cuts = timed.agg(F.percentile_approx("_seconds", shares, max(10_000, 20 * ranges))).first()[0]
    splits = [float("-inf"), *cuts, float("inf")]
    if len(set(splits)) < ranges + 1:
        return None
    placed = Bucketizer(splits=splits, inputCol="_seconds", outputCol=RANGE).transform(timed)
    return placed.withColumn(RANGE, F.col(RANGE).cast("int")).drop("_seconds")


def ranged(df: DataFrame, order: Sequence[Column | str], ranges: int | None = None) -> DataFrame:
    """Rows tagged with their range on ``order``, checkpointed.

    Without ``ranges`` there is one range for every ``ROWS_PER_RANGE`` rows, so
    ranges keep their size as the table grows.  The rows are saved first:
    counting them and sampling their keys then doesn't compute them again.

    An order that begins with a time is then cut at times, and the rows stay
    where they are.  Other orders, and tables where one time fills whole ranges,
    are range-partitioned.
    """
    ensure_checkpoint_dir(df.sparkSession)
    if ranges is None:
        df = df.checkpoint()
        ranges = df.count() // ROWS_PER_RANGE + 1
        first = order[0]
        if ranges > 1 and isinstance(first, str) and df.schema[first].dataType == TimestampType():
            tagged = _ranged_by_time(df, first, ranges)
            if tagged is not None:
                return tagged
    spread = df.repartitionByRange(ranges, *[_sort_column(c) for c in order])
    return spread.withColumn(RANGE, F.spark_partition_id()).checkpoint()


def running_totals(
    df: DataFrame,
    order: Sequence[Column | str],
    sums: Sequence[str] = (),
    position: str = "position",
    ranges: int | None = None,
) -> DataFrame:
    """Add a 1-based ``position`` and a running sum of each ``sums`` column.

    Running sums include the current row; NULL values add nothing.  ``order``
    must be a total order (end it in a unique key) for the result to be
    repeatable.
    """
    sort = [_sort_column(c) for c in order]
    tagged = ranged(df, order, ranges)
    totals = tagged.groupBy(RANGE).agg(
        F.count(F.lit(1)).alias("_count"), *[F.sum(c).alias(f"_s_{c}") for c in sums]
    )
    before = Window.orderBy(RANGE).rowsBetween(Window.unboundedPreceding, -1)
    base = totals.select(
        RANGE,
        F.coalesce(F.sum("_count").over(before), F.lit(0)).alias("_before"),
        *[F.coalesce(F.sum(f"_s_{c}").over(before), F.lit(0)).alias(f"_base_{c}") for c in sums],
    )
    within = Window.partitionBy(RANGE).orderBy(*sort)
    upto = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    joined = tagged.join(F.broadcast(base), RANGE)
    result = joined.withColumn(position, F.col("_before") + F.row_number().over(within))
    for c in sums:
        running = F.coalesce(F.sum(c).over(upto), F.lit(0))
        result = result.withColumn(f"running_{c}", F.col(f"_base_{c}") + running)
    drop = [RANGE, "_before"] + [f"_base_{c}" for c in sums]
    return result.drop(*drop)


def global_positions(
    df: DataFrame, order: Sequence[Column | str], position: str = "position", ranges: int | None = None
) -> DataFrame:
    """Consecutive 1-based positions in ``order`` without a single-task window."""
    return running_totals(df, order, (), position=position, ranges=ranges)


def previous_in_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    values: Sequence[str],
    ranges: int | None = None,
) -> DataFrame:
    """Add ``previous_<v>`` for each of ``values``: the value of the row before, within ``group``.

    Rows are ordered by ``group`` then ``order`` (a total order).  A plain
    ``lag`` over ``partitionBy(group)`` would put a whole group in one task,
    and one group may hold a large share of the rows; here the rows are
    range-partitioned on the full ordering instead, each range's last row is
    carried to the next range through a table of one row per range, and
    ``lag`` runs inside each range.  The first row of a group has NULLs.
    """
    keys = [*group, *order]
    tagged = ranged(df, keys, ranges)
    extra = [v for v in values if v not in keys]
    last_of_range = tagged.groupBy(RANGE).agg(F.max(F.struct(*keys, *extra)).alias("_last"))
    before = Window.orderBy(RANGE)
    carried = last_of_range.select(RANGE, F.lag("_last").over(before).alias("_carried"))
    within = Window.partitionBy(RANGE).orderBy(*keys)
    joined = tagged.join(F.broadcast(carried), RANGE)
    first_in_range = F.row_number().over(within) == 1
    row_before_same = F.lit(True)
    carried_same = F.lit(True)
    for g in group:
        row_before_same = row_before_same & F.lag(g).over(within).eqNullSafe(F.col(g))
        carried_same = carried_same & F.col(f"_carried.{g}").eqNullSafe(F.col(g))
    result = joined
    for v in values:
        from_row_before = F.when(row_before_same, F.lag(v).over(within))
        from_carried = F.when(carried_same, F.col(f"_carried.{v}"))
        previous = F.when(first_in_range, from_carried).otherwise(from_row_before)
        result = result.withColumn(f"previous_{v}", previous)
    return result.drop(RANGE, "_carried")
