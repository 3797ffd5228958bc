"""Mixing sources to target weights by fair scheduling.

Every source's documents are cut into blocks, and one block is read per time
slot.  A source with weight ``w`` is owed ``w`` blocks per slot, so its block
number ``i`` is released at slot ``i / w`` and due by slot ``(i + 1) / w``.
Taking the released block with the earliest deadline in each slot meets all
deadlines, so after any number of slots every source is within one block of
its target, for as long as it has blocks left.

The slots are cut into stretches that are worked out side by side.  Which
blocks are done when a stretch begins depends only on the slots just before
it: ``1 / w`` slots after any start, with ``w`` the smallest weight, all
blocks that were waiting at that start have become due, and the schedule is
the same whichever of them came first.  So each stretch begins that much
earlier, from any fair state, and keeps only its own slots.

Documents get their number within their source from windows over bounded
parts of it, so a source with most of the rows is spread over many tasks.
Everything is built-in Spark functions.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.storage import ensure_checkpoint_dir

BLOCK_ROWS = 64
STRETCH_SLOTS = 1000
# Rows per part of the table; a window numbers the rows that a source has in one part.
PART_ROWS = 10_000
# Weights are whole multiples of one part in this many.
WEIGHT_UNITS = 1_000_000_000


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def _ceil_div(a: Column, b: Column) -> Column:
    return F.call_function("div", a + b - 1, b)


def _stretch(shares: Column, units: Column, begin: Column, first: Column, end: Column) -> Column:
    """The source and block read in each slot from ``first`` to ``end``, worked out from slot ``begin``."""

    def next_slot(state: Column, slot: Column) -> Column:
        def due(share: Column, source: Column) -> Column:
            done = state["done"][source]
            released = F.call_function("div", done * units, share) <= slot
            return F.when(released, F.struct(_ceil_div((done + 1) * units, share), source.alias("source")))

        def take(picked: Column) -> Column:
            source = picked["source"]
            done = F.transform(state["done"], lambda n, i: n + F.when(i == source, 1).otherwise(0))
            block = F.struct(source.alias("source"), state["done"][source].alias("block"))
            order = F.when(slot >= first, F.concat(state["order"], F.array(block))).otherwise(state["order"])
            return F.struct(done.alias("done"), order.alias("order"))

        return _let(F.array_min(F.transform(shares, due)), take)

    # Rounding running totals gives each source its target, up or down, and ``begin`` blocks in all.
    def fair(share: Column, source: Column) -> Column:
        before = F.aggregate(F.slice(shares, 1, source), F.lit(0).cast("bigint"), lambda total, x: total + x)
        return F.call_function("div", (before + share) * begin, units) - F.call_function("div", before * begin, units)

    start = F.struct(
        F.transform(shares, fair).alias("done"),
        F.array().cast("array<struct<source:int,block:bigint>>").alias("order"),
    )
    return F.aggregate(F.sequence(begin, end - 1), start, next_slot, lambda state: state["order"])


def mixing_schedule(
    sizes: DataFrame, weights: Mapping[str, float] | None = None, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """The slot of every block of the sources in ``sizes(source, n_rows)``.

    Returns ``source``, ``block`` (number within the source) and ``slot``.  Sources
    that are used up keep their slots here, so that the others' don't move.  The
    work per slot grows with the number of sources.
    """
    if weights:
        given = F.create_map(*[F.lit(x) for pair in weights.items() for x in (pair[0], float(pair[1]))])
        weight = F.coalesce(F.try_element_at(given, F.col("source")), F.lit(float(min(weights.values()))))
    else:
        weight = F.sqrt("n_rows")
    blocks = F.ceil(F.col("n_rows") / block_rows).cast("bigint")
    listed = sizes.select("source", weight.alias("weight"), blocks.alias("blocks"))
    listed = listed.agg(F.array_sort(F.collect_list(F.struct("source", "weight", "blocks"))).alias("sources"))
    total = F.aggregate("sources", F.lit(0.0), lambda sum_, x: sum_ + x["weight"])
    share = F.transform(
        "sources", lambda x: F.greatest(F.lit(1), F.round(x["weight"] / total * WEIGHT_UNITS)).cast("bigint")
    )
    plan = listed.filter(F.size("sources") > 0).select("sources", share.alias("shares"))
    plan = plan.withColumn("units", F.aggregate("shares", F.lit(0).cast("bigint"), lambda sum_, x: sum_ + x))
    needed = F.transform("sources", lambda x, i: _ceil_div(x["blocks"] * F.col("units"), F.col("shares")[i]))
    plan = plan.withColumn("slots", F.array_max(needed))
    plan = plan.withColumn("settled", _ceil_div(F.col("units"), F.array_min("shares")) + 2)
    plan = plan.withColumn("length", F.greatest(F.lit(STRETCH_SLOTS), "settled"))
    firsts = F.sequence(F.lit(0).cast("bigint"), F.col("slots") - 1, F.col("length"))
    tasks = sizes.sparkSession.sparkContext.defaultParallelism
    stretches = plan.withColumn("first", F.explode(firsts)).repartition(tasks, "first")
    order = _stretch(
        F.col("shares"),
        F.col("units"),
        F.greatest(F.lit(0), F.col("first") - F.col("settled")),
        F.col("first"),
        F.least(F.col("first") + F.col("length"), "slots"),
    )
    placed = stretches.select("sources", "first", F.posexplode(order).alias("nth", "read"))
    return placed.select(
        F.col("sources")[F.col("read.source")]["source"].alias("source"),
        F.col("read.block").alias("block"),
        (F.col("first") + F.col("nth")).alias("slot"),
    )


def mix_sources(
    docs: DataFrame, weights: Mapping[str, float] | None = None, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Put all documents in an order that reads their sources at target weights.

    ``weights`` maps sources to relative weights above 0; a source that it doesn't
    name gets the smallest of them.  Without it, weights are the square roots of the
    sources' row counts, which raises small sources and lowers large ones.

    Returns the columns of ``docs`` and a struct ``mix`` with ``slot`` (when the
    row's block is read), ``block`` (number of the block within its source) and
    ``place`` (row within the block), sorted by slot and place.  Every row comes
    exactly once; when a source is used up, its slots fall away.  The order of
    a source's rows is random, but the same in every run, also for rows without
    ``doc_id`` and rows that share one.  A NULL source counts as the empty string;
    repeated rows and rows with NULLs are mixed like any others.  A column of
    ``docs`` named ``mix`` is replaced.
    """
    columns = [F.col(name) for name in docs.columns if name != "mix"]
    ensure_checkpoint_dir(docs.sparkSession)
    document = F.struct(*columns)
    source = F.coalesce(F.col("source").cast("string"), F.lit("")).alias("source")
    sizes = docs.select(source).groupBy("source").agg(F.count("*").alias("n_rows")).coalesce(1).checkpoint()
    n_rows = sizes.agg(F.sum("n_rows")).first()[0] or 0

    draw = F.when(F.col("doc_id").isNull(), F.xxhash64(F.to_json(document))).otherwise(F.xxhash64("doc_id", F.lit("mix")))
    part = F.pmod(draw, F.lit(n_rows // PART_ROWS + 1))
    key = [source, part.alias("part")]
    counted = docs.select(*key).groupBy("source", "part").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = counted.withColumn("start", F.coalesce(F.sum("n").over(earlier), F.lit(0)))

    # Each part takes the slots of its own blocks along, so the documents needn't move to find theirs.
    first_block, last_block = F.expr(f"start div {block_rows}"), F.expr(f"(start + n - 1) div {block_rows}")
    wanted = parts.select("source", "part", "start", F.explode(F.sequence(first_block, last_block)).alias("block"))
    slots = wanted.join(mixing_schedule(sizes, weights, block_rows), ["source", "block"])
    slots = slots.groupBy("source", "part", "start").agg(F.array_sort(F.collect_list("slot")).alias("slots"))

    within = F.row_number().over(Window.partitionBy("source", "part").orderBy("draw", "document"))
    rows = docs.select(*key, draw.alias("draw"), document.alias("document"))
    numbered = rows.withColumn("within", within).join(slots, ["source", "part"])
    numbered = numbered.withColumn("number", F.col("start") + F.col("within") - 1)
    block = F.expr(f"number div {block_rows}")
    slot = F.col("slots")[(block - first_block).cast("int")]
    mix = F.struct(slot.alias("slot"), block.alias("block"), F.expr(f"number % {block_rows}").alias("place"))
    return numbered.select("document.*", mix.alias("mix")).orderBy("mix.slot", "mix.place")
