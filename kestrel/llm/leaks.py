"""Benchmark items inside documents: size-partitioned MinHash containment search.

A short test item inside a long document has a tiny Jaccard similarity with
the whole document, so signatures of whole documents can't find it.  Here the
items are partitioned by size, and for each size class a document is read in
overlapping windows twice that size, so that an item and the window around
it are always of comparable size.  An item is a candidate for a document when
any of the hash functions has the same minimum over the item and over one of
the windows; a candidate is then confirmed on the exact shingle sets.

An item contained to 80 % has a Jaccard similarity of at least 0.19 with some
window of its class, so all 64 functions miss it with a probability of about
one in a million.

The items are gathered in blocks of a fixed number of bytes and each block is
sent to all tasks, so a large benchmark takes more passes, not more memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.columns import DOC_ID, TEXT, as_bytes, id_and_text, text_column
from kestrel.llm.words import mix, shingle_set, shingles

MIN_CONTAINMENT = 0.8
FUNCTIONS = 64
ITEM_BLOCK_BYTES = 8_000_000
# Shingles of a text that are hashed together; bounds memory on very long texts.
SPAN = 1 << 15
_FILTER_BITS = 22

_FACTORS = (mix(np.arange(1, FUNCTIONS + 1, dtype=np.uint64) * np.uint64(0x2545F4914F6CDD1D)) | np.uint64(1))[:, None]


class ItemIndex:
    """The minima of a block of items, by size class, and their exact shingle sets."""

    def __init__(self, items: list[tuple[int, bytes]]):
        sets = [(item_id, shingle_set(text)) for item_id, text in items]
        self.items = [(item_id, found) for item_id, found in sets if len(found)]
        by_width: dict[int, list[int]] = {}
        for at, (_, found) in enumerate(self.items):
            by_width.setdefault(1 << (len(found) - 1).bit_length(), []).append(at)
        self.classes = []
        for width, members in sorted(by_width.items()):
            minima = np.concatenate([(self.items[at][1] * _FACTORS).min(axis=1) for at in members])
            order = np.argsort(minima)
            seen = np.zeros(1 << _FILTER_BITS, dtype=bool)
            seen[minima >> np.uint64(64 - _FILTER_BITS)] = True
            self.classes.append((width, minima[order], np.repeat(members, FUNCTIONS)[order], seen))

    def _candidates(self, hashes: np.ndarray) -> set[int]:
        """Items that share a minimum with a window of the text."""
        found: set[int] = set()
        widest = self.classes[-1][0] if self.classes else 0
        for start in range(0, len(hashes), SPAN):
            # Spans overlap by one window, so none is cut.
            values = hashes[start : start + SPAN + 2 * widest] * _FACTORS
            for width, minima, items, seen in self.classes:
                blocks = np.minimum.reduceat(values, np.arange(0, values.shape[1], width), axis=1)
                pairs = np.minimum(blocks[:, :-1], blocks[:, 1:]) if blocks.shape[1] > 1 else blocks
                likely = pairs[seen[pairs >> np.uint64(64 - _FILTER_BITS)]]
                if len(likely):
                    low, high = np.searchsorted(minima, likely), np.searchsorted(minima, likely, side="right")
                    for a, b in zip(low.tolist(), high.tolist(), strict=True):
                        found.update(items[a:b].tolist())
        return found

    def search(self, text: bytes, least: float) -> list[tuple[int, float]]:
        """``(item_id, containment)`` of the items of which ``text`` holds at least that share."""
        hashes = shingles(text)
        found = []
        for at in self._candidates(hashes):
            item_id, wanted = self.items[at]
            share = float(np.isin(wanted, hashes).mean())
            if share >= least:
                found.append((item_id, share))
        return sorted(found)


def _item_blocks(items: DataFrame) -> Iterator[ItemIndex]:
    """Indexes that together hold every item, each built from about ``ITEM_BLOCK_BYTES`` of text."""
    items = items.select(F.col("item_id").cast("bigint").alias("item_id"), text_column())
    items = items.filter("item_id is not null and text != ''")
    total = items.agg(F.sum(F.octet_length(TEXT))).first()[0] or 0
    blocks = total // ITEM_BLOCK_BYTES + 1
    for block in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("item_id", TEXT), F.lit(blocks)) == block).collect()
        yield ItemIndex([(row["item_id"], row[TEXT].encode()) for row in rows])


def benchmark_leaks(docs: DataFrame, items: DataFrame, least: float = MIN_CONTAINMENT) -> DataFrame:
    """Find the test items that documents contain.

    Takes ``doc_id`` and ``text`` of ``docs`` and ``item_id`` and ``text`` of
    ``items``; returns ``doc_id``, ``item_id`` and ``containment``, the share of
    the item's distinct five-word shingles (in lower case) that the document
    holds, where that is at least ``least``.

    Empty and NULL texts contain nothing and are contained in nothing; an item
    of fewer than five words is one shingle, which only an equal text has.
    Rows without an id are left out, repeated rows are answered as often as
    they occur, and an empty table on either side gives no rows.
    """

    def search(index) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids = batch.column(batch.schema.get_field_index(DOC_ID)).to_pylist()
                rows = [
                    (doc_id, *leak)
                    for doc_id, text in zip(ids, as_bytes(batch, TEXT), strict=True)
                    for leak in index.value.search(text, least)
                ]
                columns = list(zip(*rows, strict=True)) or [[], [], []]
                types = (pa.int64(), pa.int64(), pa.float64())
                arrays = [pa.array(column, kind) for column, kind in zip(columns, types, strict=True)]
                yield pa.RecordBatch.from_arrays(arrays, names=["doc_id", "item_id", "containment"])

        return id_and_text(docs).mapInArrow(run, "doc_id bigint, item_id bigint, containment double")

    context = docs.sparkSession.sparkContext
    found, *more = [search(context.broadcast(index)) for index in _item_blocks(items)]
    for other in more:
        found = found.unionByName(other)
    return found


def without_leaks(docs: DataFrame, items: DataFrame, least: float = MIN_CONTAINMENT) -> DataFrame:
    """The rows of ``docs`` whose text contains no test item, with all their columns."""
    context = docs.sparkSession.sparkContext
    for index in _item_blocks(items):
        docs = _drop_leaking(docs, context.broadcast(index), least)
    return docs


def _drop_leaking(docs: DataFrame, index, least: float) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            clean = [not index.value.search(text, least) for text in as_bytes(batch, TEXT)]
            yield batch.filter(pa.array(clean, pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
