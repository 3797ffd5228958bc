"""A Merkle tree over documents, with a proof for every one of them.

Each document is a leaf.  The leaves of a group (a language) stand in the
order of their ids and are hashed together in pairs, level by level, until
one digest is left; the groups' digests are hashed together the same way into
the root.  Whoever holds the root can check one document with its leaf and
the few digests beside its way up, and no other document.

Where a leaf stands is found without sorting the leaves.  Every group has a
bitmap of its ids, cut into buckets, and a directory with the number of leaves
before each bucket; the rank of an id is that number plus the bits set before
it in its bucket.  From then on, a digest is addressed by group and rank: 256
neighbours share one slot array, which is reduced to one digest by itself, and
the arrays' digests are the leaves of the next, smaller round.

No step holds more than one slot array of a group, so a group may hold any
share of the documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.llm.columns import DOC_ID
from kestrel.operators.ordering import global_positions, running_totals
from kestrel.storage import ensure_checkpoint_dir

LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
# A bucket of the bitmaps holds 2 ** 12 ids, a slot array 2 ** 8 digests.
BUCKET_BITS = 12
SLOT_BITS = 8
SLOTS = 1 << SLOT_BITS
# The bucket of rows without an id; it comes before all others.
NO_BUCKET = -(1 << 62)


def digest(*parts: Column) -> Column:
    """The lowercase hex SHA-256 of texts put together."""
    return F.sha2(F.concat(*parts), 256)


def leaf_digest(**changed: Column) -> Column:
    """The digest of a document's columns, each as its length in bytes, ``:`` and its value, or ``-`` for NULL.

    ``changed`` gives other values for some of the columns.
    """

    def part(name: str) -> Column:
        value = changed.get(name, F.col(name)).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return digest(*map(part, LEAF_COLUMNS))


def _ranked(leaves: DataFrame) -> DataFrame:
    """Add ``n`` (leaves of the group) and ``rank`` (from 0, by ``doc_id`` within the group)."""
    leaves = leaves.withColumn("bucket", F.coalesce(F.shiftright(DOC_ID, BUCKET_BITS), F.lit(NO_BUCKET)))
    bit = F.col(DOC_ID).bitwiseAND((1 << BUCKET_BITS) - 1)
    buckets = leaves.groupBy("group", "bucket").agg(
        F.count("*").alias("rows"),
        # Spark's bitmaps are longer than a bucket; the rest of the bytes are zero.
        F.substring(F.bitmap_construct_agg(bit), 1, (1 << BUCKET_BITS) // 8).alias("ids"),
    )
    # Only a bucket with repeated or missing ids has more rows than bits.
    repeats = F.when(F.bitmap_count("ids") < F.col("rows"), F.col("rows")).otherwise(0)
    buckets = buckets.withColumn("repeats", repeats).checkpoint()
    sizes = buckets.groupBy("group").agg(F.sum("rows").alias("n"), F.sum("repeats").alias("repeated"))
    sizes = running_totals(sizes, ["group"], sums=["n"]).checkpoint()
    directory = running_totals(buckets.drop("ids"), ["group", "bucket"], sums=["rows", "repeats"])
    group_start = F.col("running_n") - F.col("n")
    directory = directory.join(sizes, "group").select(
        "group",
        "bucket",
        "n",
        (F.col("running_rows") - F.col("rows") - group_start).alias("start"),
        (F.col("running_repeats") - F.col("repeats")).alias("repeats_start"),
    )
    directory = directory.join(buckets.select("group", "bucket", "ids", "repeats"), ["group", "bucket"])
    placed = leaves.join(directory, ["group", "bucket"])

    whole_bytes, rest = F.shiftright(bit, 3), bit.bitwiseAND(7)
    # Bits are set from the lowest one of each byte on.
    last_byte = F.conv(F.hex(F.substring("ids", whole_bytes.cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    below = last_byte.bitwiseAND(F.expr("shiftleft(1, cast(doc_id & 7 as int))") - 1)
    before = F.bitmap_count(F.substring("ids", F.lit(1), whole_bytes.cast("int"))) + F.bit_count(below)
    columns = [*[c for c in leaves.columns if c != "bucket"], "n"]
    ranked = placed.filter("repeats = 0").select(*columns, (F.col("start") + before).alias("rank"))
    if not sizes.agg(F.sum("repeated")).first()[0]:
        return ranked
    # Rows with the same id stand in the order of their digests, and equal ones in any order.
    crowded = placed.filter("repeats > 0").withColumn("tie", F.monotonically_increasing_id())
    order = ["group", "bucket", DOC_ID, "leaf", "tie"]
    crowded = global_positions(crowded.drop("ids"), order)
    rank = F.col("start") + F.col("position") - 1 - F.col("repeats_start")
    return ranked.unionByName(crowded.select(*columns, rank.alias("rank")))


def _slot_arrays(nodes: DataFrame) -> DataFrame:
    """Gather ``nodes(group, n, rank, leaf, ...)`` into arrays of neighbours and reduce each to one digest.

    ``levels`` holds an array's digests and all that come of them.  While a
    group has more than one array, each is reduced by the same number of
    levels, so that the next round goes on at one height.
    """
    others = [F.col(name) for name in nodes.columns if name not in ("group", "n", "rank")]
    slot = F.struct(F.col("rank").bitwiseAND(SLOTS - 1).cast("int").alias("slot"), *others)
    arrays = nodes.groupBy("group", "n", F.shiftright("rank", SLOT_BITS).alias("block"))
    arrays = arrays.agg(F.array_sort(F.collect_list(slot)).alias("slots"))
    height = F.when(F.col("n") > SLOTS, SLOT_BITS).otherwise(F.ceil(F.log2("n")).cast("int"))

    def next_level(levels: Column, _: Column) -> Column:
        last = F.element_at(levels, -1)

        def pair(at: Column) -> Column:
            return digest(last[2 * at], F.coalesce(F.get(last, 2 * at + 1), F.lit("")))

        pairs = F.sequence(F.lit(0), F.shiftright(F.size(last) - 1, 1))
        return F.concat(levels, F.array(F.transform(pairs, pair)))

    steps = F.slice(F.sequence(F.lit(0), F.lit(SLOT_BITS)), 1, height)
    return arrays.withColumn("levels", F.aggregate(steps, F.array("slots.leaf"), next_level))


def _steps(levels: Column, slot: Column) -> Column:
    """The way up from a slot: the digest beside it at every level, and whether that comes first."""

    def step(nodes: Column, level: Column) -> Column:
        at = F.floor(slot / F.pow(F.lit(2), level)).cast("int")
        left = at % 2 == 1
        beside = F.get(nodes, F.when(left, at - 1).otherwise(at + 1))
        return F.struct(beside.alias("digest"), left.alias("first"))

    return F.transform(F.slice(levels, 1, F.size(levels) - 1), step)


def _proven(nodes: DataFrame, above: bool) -> DataFrame:
    """Add ``path`` and ``root`` to ``nodes``; with ``above``, on through a tree over the groups' own roots."""
    nodes = nodes.checkpoint()
    largest = nodes.agg(F.max("n")).first()[0] or 0
    rounds = []
    while not rounds or largest > 1:
        rounds.append(_slot_arrays(nodes).checkpoint())
        largest = -(-largest // SLOTS)
        nodes = rounds[-1].select(
            "group",
            F.ceil(F.col("n") / SLOTS).cast("bigint").alias("n"),
            F.col("block").alias("rank"),
            F.element_at("levels", -1)[0].alias("leaf"),
        )
    # One node a group is left, its root.
    if above:
        groups = global_positions(nodes.select(F.col("group").alias("name"), "leaf"), ["name"]).checkpoint()
        n = F.lit(groups.count()).cast("bigint").alias("n")
        groups = groups.select(F.lit("").alias("group"), n, (F.col("position") - 1).alias("rank"), "leaf", "name")
        tops = _proven(groups, above=False)
        known = tops.select(F.col("name").alias("group"), F.lit(0).alias("rank"), "path", F.col("leaf").alias("subroot"), "root")
    else:
        path = F.array().cast("array<struct<digest:string,first:boolean>>")
        known = nodes.select("group", "rank", path.alias("path"), F.col("leaf").alias("subroot"), F.col("leaf").alias("root"))
    for arrays in reversed(rounds):
        known = known.withColumnsRenamed({"rank": "block", "path": "rest"})
        slots = arrays.join(known, ["group", "block"]).select("*", F.explode("slots").alias("node"))
        path = F.concat(_steps(F.col("levels"), F.col("node.slot")), "rest").alias("path")
        rank = (F.col("block") * SLOTS + F.col("node.slot")).alias("rank")
        known = slots.select("group", rank, "node", path, "subroot", "root")
        if arrays is not rounds[0]:
            known = known.drop("node")
    return known.select("node.*", "path", "subroot", "root").drop("slot")


def merkle_proofs(leaves: DataFrame) -> DataFrame:
    """The Merkle tree over ``leaves(doc_id, lang, leaf)``, seen from every leaf.

    Returns the columns of ``leaves`` (further ones are carried along) and
    ``path``, ``subroot`` (of the leaf's ``lang``) and ``root``.  ``path`` has one
    entry per level, with the ``digest`` beside the way up and whether it comes
    ``first`` when the two are hashed; a node that was hashed alone has a NULL
    digest there.

    A NULL ``lang`` is a group of its own and comes first.  Rows without
    ``doc_id`` come first within their group; rows with equal ids stand in the
    order of their leaves, and each is a leaf of its own.  An empty table gives
    no rows.
    """
    ensure_checkpoint_dir(leaves.sparkSession)
    # A mark before each name keeps NULL apart from the empty name, and first.
    group = F.coalesce(F.concat(F.lit("="), F.col("lang")), F.lit("")).alias("group")
    others = [name for name in leaves.columns if name not in (DOC_ID, "lang", "leaf")]
    carried = F.struct(F.col("lang"), *others).alias("carried")
    ranked = _ranked(leaves.select(group, F.col(DOC_ID).cast("bigint").alias(DOC_ID), "leaf", carried).checkpoint())
    found = _proven(ranked, above=True)
    return found.select(DOC_ID, "leaf", "carried.*", "path", "subroot", "root").select(
        *leaves.columns, "path", "subroot", "root"
    )


def folded_root(leaf: Column, path: Column) -> Column:
    """The root that a leaf and the digests beside its way lead to."""

    def up(node: Column, step: Column) -> Column:
        beside = F.coalesce(step["digest"], F.lit(""))
        return F.when(step["first"], digest(beside, node)).otherwise(digest(node, beside))

    return F.aggregate(path, leaf, up)


def path_digest(path: Column) -> Column:
    """One digest for a whole path: that of its digests, from the leaf to the root."""
    return digest(F.array_join(F.transform(path, lambda step: step["digest"]), ""))


def document_manifest(docs: DataFrame, tampered: Column, change: dict[str, Column]) -> DataFrame:
    """Prove every document, and show that a changed one no longer leads to the root.

    Takes the columns ``doc_id``, ``source``, ``lang``, ``n_chars`` and ``text``;
    others are ignored.  Where ``tampered`` holds, the document is checked with the
    values of ``change`` in place of its own.

    Returns, per row, ``doc_id``, ``leaf``, ``subroot``, ``root``, ``proof_sha256``
    (digest of the path), ``folded_root`` (where the checked document leads) and
    ``verified`` (that is the root).  See :func:`merkle_proofs` for odd rows.
    """
    checked = F.when(tampered, leaf_digest(**change)).alias("checked")
    proofs = merkle_proofs(docs.select(DOC_ID, "lang", leaf_digest().alias("leaf"), checked))
    folded = folded_root(F.coalesce("checked", "leaf"), F.col("path"))
    result = proofs.select(
        DOC_ID, "leaf", "subroot", "root", path_digest(F.col("path")).alias("proof_sha256"), folded.alias("folded_root")
    )
    return result.withColumn("verified", F.col("folded_root") == F.col("root"))
