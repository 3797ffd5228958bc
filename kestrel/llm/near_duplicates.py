"""Near-duplicate documents: SuperMinHash signatures, banding, exact verification, grouping.

Two documents are linked when their sets of five-word shingles have a
Jaccard similarity at or above a threshold; linked documents form groups.

1. Every document gets its shingle count, a digest of its shingle set and
   one hash per signature band.  Documents with equal sets form one class,
   and only the class's smallest ``doc_id`` goes on, so a text copied a
   million times is compared once.
2. Classes that share a band value are candidates.  Instead of all pairs, a
   bucket offers each member two partners: the bucket's hub, which is the
   member with the most bucket mates over all bands (the text that the
   others were derived from has the most), and the member just before it in
   that order.  That is at most two pairs per member and band.
3. Each candidate pair is confirmed on the full shingle sets.
4. Union-find over the confirmed links gives the groups.

With 24 bands of 5 values, a pair at similarity 0.85 shares no band with a
probability below one in a million, and at 0.8 below one in ten thousand.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.llm.columns import as_bytes, id_and_text, map_texts
from kestrel.llm.components import connected_components
from kestrel.llm.sieve import sift
from kestrel.llm.words import mix, shingle_set
from kestrel.storage import ensure_checkpoint_dir

BANDS = 24
BAND_VALUES = 5
# Members of one bucket that are ordered together; larger buckets are split.
BUCKET_PART = 10_000
# Buckets of this size or less have every pair offered.
COVERED = 3
# Shingles are counted in this many slots to tell rare ones from common ones.
COUNT_SLOTS = 1 << 20

_LOW = np.uint64(0xFFFFFFFF)
_SHIFT = np.uint64(32)
_SEEDS = mix(np.arange(1, BANDS * BAND_VALUES + 1, dtype=np.uint64) * np.uint64(0xA0761D6478BD642F))
_BAND_FACTORS = _SEEDS[:BAND_VALUES] | np.uint64(1)


def super_minhash(elements: np.ndarray, size: int = BANDS * BAND_VALUES) -> np.ndarray:
    """The SuperMinHash signature of a set of 64-bit hashes.

    Each element draws a random permutation of the slots and puts the value
    ``rank + random fraction`` into the slot of each rank; a slot keeps its
    smallest value.  Ranks are drawn for all elements together, and drawing
    stops once every slot holds a value that no later rank can beat, which
    for a long text is after the first rank or two.
    """
    slots = np.full(size, np.iinfo(np.uint64).max, dtype=np.uint64)
    order = None
    rows = np.arange(len(elements))
    for rank in range(size if len(elements) else 0):
        drawn = mix(elements ^ _SEEDS[rank])
        pick = (rank + ((drawn & _LOW) * np.uint64(size - rank) >> _SHIFT)).astype(np.int64)
        if rank == 0:
            slot, first_pick = pick, pick
        else:
            if order is None:
                order = np.tile(np.arange(size, dtype=np.uint8 if size <= 256 else np.int32), (len(elements), 1))
                order[rows, first_pick] = 0
                order[:, 0] = first_pick
            slot = order[rows, pick].astype(np.int64)
            order[rows, pick] = order[:, rank]
            order[:, rank] = slot
        np.minimum.at(slots, slot, np.uint64(rank << 32) | (drawn >> _SHIFT))
        if slots.max() < np.uint64((rank + 1) << 32):
            break
    return slots


def _sketch(batch: pa.RecordBatch) -> dict[str, list]:
    sizes, digests, bands = [], [], []
    for text in as_bytes(batch, "text"):
        found = shingle_set(text)
        sizes.append(len(found))
        digests.append(hashlib.blake2b(found.tobytes(), digest_size=16).digest())
        if len(found):
            values = super_minhash(found).reshape(BANDS, BAND_VALUES)
            keys = mix((mix(values) * _BAND_FACTORS).sum(axis=1, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64))
            bands.append(keys.view(np.int64).tolist())
        else:
            bands.append([])
    return {
        "doc_id": batch.column(batch.schema.get_field_index("doc_id")),
        "n_shingles": pa.array(sizes, pa.int64()),
        "content": digests,
        "bands": pa.array(bands, pa.list_(pa.int64())),
    }


def _sets(batch: pa.RecordBatch) -> dict[str, list]:
    return {
        "doc_id": batch.column(batch.schema.get_field_index("doc_id")),
        "shingles": [shingle_set(text).tobytes() for text in as_bytes(batch, "text")],
    }


def _bucket_members(classes: DataFrame) -> DataFrame:
    """The classes in each band bucket that has more than one: ``doc_id``, ``n_shingles``, ``band`` and ``mates``."""
    members = classes.select("doc_id", "n_shingles", F.explode("bands").alias("band"))
    shared = members.groupBy("band").agg(F.count("*").alias("mates")).filter("mates > 1")
    return members.join(shared, "band")


def _candidates(members: DataFrame) -> DataFrame:
    """Pairs ``(a, b)`` of class ids that share a band, at most two per member and band."""
    popular = members.groupBy("doc_id").agg(F.sum("mates").alias("popularity"))
    members = members.join(popular, "doc_id").withColumn(
        "rank", F.struct(F.col("popularity"), (-F.col("doc_id")).alias("order"), "n_shingles")
    )
    hubs = members.groupBy("band").agg(F.max("rank").alias("hub"))
    part = F.pmod(F.xxhash64("doc_id"), F.ceil(F.col("mates") / BUCKET_PART))
    before = F.lag("rank").over(Window.partitionBy("band", part).orderBy(F.desc("rank")))
    ranked = members.withColumn("before", before).join(hubs, "band")
    pairs = ranked.select("doc_id", "n_shingles", F.explode(F.array("hub", "before")).alias("other"))
    return pairs.select(
        F.col("doc_id").alias("a"),
        (-F.col("other.order")).alias("b"),
        F.col("n_shingles").alias("size_a"),
        F.col("other.n_shingles").alias("size_b"),
    ).filter("a != b")


def _confirm(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = batch.to_pydict()
        keep = []
        for left, right in zip(rows["left"], rows["right"], strict=True):
            left, right = np.frombuffer(left, dtype=np.uint64), np.frombuffer(right, dtype=np.uint64)
            common = len(np.intersect1d(left, right, assume_unique=True))
            keep.append(100 * common >= percent * (len(left) + len(right) - common))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _confirmed(texts: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs ``(a, b)`` whose full shingle sets are similar enough."""
    pairs = pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("doc_id"))
    # The texts stay where they are; a set too many finds no pair below.
    sets = map_texts(sift(texts, wanted).filter("listed"), _sets, "doc_id bigint, shingles binary")
    sets = sets.checkpoint()
    compared = pairs.join(sets.toDF("a", "left"), "a").join(sets.toDF("b", "right"), "b")
    return compared.select("a", "b", "left", "right").mapInArrow(
        lambda batches: _confirm(batches, percent), "a bigint, b bigint"
    )


def _unsettled(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Members of larger buckets that the links so far leave in several groups, with their ``component``."""
    crowded = members.filter(F.col("mates") > COVERED)
    placed = crowded.join(groups, F.col("doc_id") == F.col("node"), "left")
    placed = placed.select("doc_id", "band", F.coalesce("root", "doc_id").alias("component"))
    torn = placed.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    return placed.join(torn.filter("low < high"), "band", "left_semi").select("doc_id", "component").distinct()


def _slot_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many texts of a task have a shingle of each slot."""
    counts = np.zeros(COUNT_SLOTS, dtype=np.int64)
    for batch in batches:
        for text in as_bytes(batch, "text"):
            counts += np.bincount((shingle_set(text) % np.uint64(COUNT_SLOTS)).astype(np.int64), minlength=COUNT_SLOTS)
    slots = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(counts[slots])], names=["slot", "n"])


def _hidden_pairs(texts: DataFrame, unsettled: DataFrame, percent: int) -> DataFrame:
    """All pairs of unsettled classes in different groups that may be similar enough.

    Sets of sizes ``x >= y`` are only similar enough with at least
    ``percent / (100 + percent) * (x + y)`` shingles in common.  In an order that
    all sets follow, the first common one then has at least so many places
    from it to the end of both sets.
    """
    texts = sift(texts, unsettled).filter("listed").select("doc_id", "text")
    # One number per slot, however many texts there are.
    found = texts.mapInArrow(_slot_counts, "slot bigint, n bigint").groupBy("slot").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(COUNT_SLOTS, dtype=np.int64)
    counts[found["slot"].to_numpy(dtype=np.int64)] = found["n"]
    shared = texts.sparkSession.sparkContext.broadcast(counts)

    def rarest(batch: pa.RecordBatch) -> dict[str, list]:
        ids, sizes, places, kept = [], [], [], []
        for doc_id, text in zip(batch.column(0).to_pylist(), as_bytes(batch, "text"), strict=True):
            found = shingle_set(text)
            size = len(found)
            order = np.argsort(shared.value[(found % np.uint64(COUNT_SLOTS)).astype(np.int64)], kind="stable")
            first = found[order[: size - -(-percent * size // 100) + 1]]
            ids.append(np.full(len(first), doc_id))
            sizes.append(np.full(len(first), size))
            places.append(np.arange(len(first)))
            kept.append(first.view(np.int64))
        columns = {"doc_id": ids, "size": sizes, "place": places, "shingle": kept}
        return {name: np.concatenate([np.zeros(0, np.int64), *parts]) for name, parts in columns.items()}

    rare = map_texts(texts, rarest, "doc_id bigint, size bigint, place bigint, shingle bigint")
    rare = rare.join(unsettled, "doc_id").withColumn("left", F.col("size") - F.col("place"))
    rare = rare.select("shingle", F.struct("size", "doc_id", "left", "component").alias("x"))
    # The smaller set of a pair has its first common shingle even earlier.
    early = rare.filter(F.expr(f"x.left * {100 + percent} >= {2 * percent} * x.size")).withColumnRenamed("x", "y")
    enough = f"least(x.left, y.left) * {100 + percent} >= {percent} * (x.size + y.size)"
    smaller = "(y.size < x.size or y.size = x.size and y.doc_id < x.doc_id)"
    pairs = rare.join(early, "shingle").filter(f"x.component != y.component and {smaller} and {enough}")
    return pairs.select(F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b"))


def _groups(texts: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """``(node, root)`` of all classes that are linked with a smaller id."""
    members = _bucket_members(classes).checkpoint()
    # Sets whose sizes differ too much can't be similar enough.
    possible = F.least("size_a", "size_b") * 100 >= F.greatest("size_a", "size_b") * percent
    groups = connected_components(_confirmed(texts, _candidates(members).filter(possible), percent))
    unsettled = _unsettled(members, groups).checkpoint()
    if unsettled.isEmpty():
        return groups
    hidden = _confirmed(texts, _hidden_pairs(texts, unsettled, percent), percent)
    return connected_components(groups.toDF("a", "b").unionByName(hidden))


def near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """Group documents whose shingle sets are at least ``percent`` per cent similar.

    Takes ``doc_id`` and ``text``; other columns are ignored.  Returns, per row of
    ``docs``, ``doc_id``, ``n_shingles`` (distinct five-word shingles in lower
    case; a shorter text is one shingle), ``component_id`` (the smallest
    ``doc_id`` reachable over links) and ``kept`` (this row's document is that
    smallest one).

    Texts that are NULL, empty or blank have no shingles and are linked with
    nothing.  Rows without ``doc_id`` are left out.  A repeated row is answered
    as often as it occurs.  An empty table gives an empty result.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = id_and_text(docs)
    sketches = map_texts(texts, _sketch, "doc_id bigint, n_shingles bigint, content binary, bands array<bigint>")
    sketches = sketches.checkpoint()
    filled = sketches.filter("n_shingles > 0")
    first = filled.groupBy("content").agg(F.min("doc_id").alias("first_id"))
    classes = filled.join(first, (filled.content == first.content) & (filled.doc_id == first.first_id), "left_semi")
    groups = _groups(texts, classes.dropDuplicates(["doc_id", "content"]), percent)
    roots = first.join(groups, F.col("first_id") == F.col("node"), "left").select(
        "content", F.coalesce("root", "first_id").alias("component")
    )
    component = F.coalesce("component", "doc_id")
    return (
        sketches.drop("bands")
        .join(roots, "content", "left")
        .select("doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept"))
    )


def without_near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, all columns kept.

    The group's smallest ``doc_id`` stays, once if its row is repeated.  Rows
    without ``doc_id`` can't be told apart and stay as they are.
    """
    copies = near_duplicates(docs, percent).filter("not kept").select("doc_id").distinct().checkpoint()
    columns = [F.col(name) for name in docs.columns]
    rows = docs.select(F.struct(*columns).alias("document"), "doc_id")
    known = rows.filter("doc_id is not null")
    repeated = known.groupBy("doc_id").count().filter("count > 1").select("doc_id")
    # Most documents are neither copies nor repeated, and don't have to be moved to find that out.
    sifted = sift(known, copies.unionByName(repeated))
    looked_up = sifted.filter("listed").join(copies, "doc_id", "left_anti").dropDuplicates(["doc_id"])
    parts = [sifted.filter("not listed"), looked_up, rows.filter("doc_id is null")]
    first, *others = [part.select("document.*") for part in parts]
    for other in others:
        first = first.unionByName(other)
    return first
