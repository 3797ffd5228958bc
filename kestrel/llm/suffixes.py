"""Repeated passages by a sparse suffix array.

Sorting every suffix of a corpus puts equal passages next to each other, but
costs one row per word.  Here only the suffixes that start at minimisers are
kept: positions whose short word sequence has the smallest hash within some
window of positions.  The choice depends on nearby words alone, so two copies
of a passage keep the same positions in it.

With windows of 30 positions, any passage of 50 words has a kept suffix that
begins within its first 30 words and shares at least 21 words to the right.
Each kept suffix is a row: a digest of those 21 words, then the words that
follow and, read backwards, the words before it.  The rows are sorted by all
of that, neighbours are compared, and each match is extended to the right and
to the left; it counts when it reaches 50 words in all.

The sort is spread over ranges that split even one very common passage, and
neighbours on both sides of a range's border are compared in a second, small
step with two rows per range.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.columns import DOC_ID, TEXT, as_bytes, id_and_text, map_texts
from kestrel.llm.spans import joined_spans
from kestrel.llm.words import windows, word_hashes
from kestrel.storage import ensure_checkpoint_dir

MIN_WORDS = 50
SEED_WORDS = 5
WINDOW = 30
SHARED = MIN_WORDS - WINDOW + 1
# Words around the shared ones that a match may need to reach MIN_WORDS.
REACH = WINDOW - 1

_SUFFIX = "doc_id bigint, at bigint, shared bigint, right binary, left binary"


def minimisers(words: np.ndarray) -> np.ndarray:
    """Positions of the smallest seed hash within each window of positions."""
    seeds = windows(words, SEED_WORDS)
    if len(seeds) < WINDOW:
        return np.zeros(0, dtype=np.int64)
    views = np.lib.stride_tricks.sliding_window_view(seeds, WINDOW)
    return np.unique(views.argmin(axis=1) + np.arange(len(views)))


def _joined(parts: list[np.ndarray]) -> np.ndarray:
    return np.concatenate(parts) if parts else np.zeros(0, dtype=np.int64)


def _suffixes(batch: pa.RecordBatch) -> dict[str, list]:
    ids, places, shared, right, left = [], [], [], [], []
    for doc_id, text in zip(batch.column(batch.schema.get_field_index(DOC_ID)).to_pylist(), as_bytes(batch, TEXT)):
        words = word_hashes(text)
        kept = minimisers(words)
        kept = kept[kept + SHARED <= len(words)]
        if not len(kept):
            continue
        # Two bytes per word; 0 stands for "no word here" and equals nothing.
        short = np.zeros(len(words) + 2 * REACH, dtype=">u2")
        short[REACH:-REACH] = words % np.uint64(65535) + np.uint64(1)
        around = np.lib.stride_tricks.sliding_window_view(short, REACH)
        ids.append(np.full(len(kept), doc_id))
        places.append(kept)
        shared.append(windows(words, SHARED)[kept].view(np.int64))
        right += [row.tobytes() for row in around[kept + REACH + SHARED]]
        left += [row.tobytes() for row in around[kept][:, ::-1]]
    return {
        "doc_id": pa.array(_joined(ids), pa.int64()),
        "at": pa.array(_joined(places), pa.int64()),
        "shared": pa.array(_joined(shared), pa.int64()),
        "right": pa.array(right, pa.binary()),
        "left": pa.array(left, pa.binary()),
    }


def _common(words: np.ndarray) -> np.ndarray:
    """For each two neighbouring rows, how many leading words they have in common."""
    differ = (words[1:] != words[:-1]) | (words[1:] == 0)
    return np.where(differ.any(axis=1), differ.argmax(axis=1), REACH)


def _compare(batches: Iterator[pa.RecordBatch], keep_borders: bool) -> Iterator[pa.RecordBatch]:
    """Spans of sorted suffixes that match a neighbour, and on request the first and last suffix."""
    columns = [part.split(" ")[0] for part in _SUFFIX.split(", ")]

    def output(suffixes: pa.Table, starts, ends) -> pa.RecordBatch:
        table = suffixes.append_column("start", starts).append_column("end", ends).combine_chunks()
        return table.to_batches()[0] if len(table) else None

    last = None
    for batch in batches:
        rows = pa.Table.from_batches([batch]).select(columns)
        if not len(rows):
            continue
        if last is None and keep_borders:
            yield output(rows.slice(0, 1), pa.array([None], pa.int64()), pa.array([None], pa.int64()))
        if last is not None:
            rows = pa.concat_tables([last, rows])
        last = rows.slice(len(rows) - 1, 1)
        if len(rows) < 2:
            continue
        shared, at = rows["shared"].to_numpy(), rows["at"].to_numpy()
        right, left = (
            np.frombuffer(b"".join(rows[name].to_pylist()), dtype=np.uint16).reshape(-1, REACH) for name in ("right", "left")
        )
        after, before = _common(right), _common(left)
        match = (shared[1:] == shared[:-1]) & (SHARED + after + before >= MIN_WORDS)
        # A suffix takes the longer reach of its matches with the rows above and below it.
        after, before = np.where(match, after, -1), np.where(match, before, -1)
        after = np.maximum(np.append(after, -1), np.insert(after, 0, -1))
        before = np.maximum(np.append(before, -1), np.insert(before, 0, -1))
        found = np.flatnonzero(after >= 0)
        if len(found):
            spans = rows.select(["doc_id", "at", "shared"]).take(found)
            blank = pa.nulls(len(found), pa.binary())
            spans = spans.append_column("right", blank).append_column("left", blank)
            yield output(spans, pa.array(at[found] - before[found]), pa.array(at[found] + SHARED + after[found]))
    if last is not None and keep_borders:
        yield output(last, pa.array([None], pa.int64()), pa.array([None], pa.int64()))


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Find the passages of 50 words and more that occur more than once.

    Returns ``doc_id``, ``start`` and ``end`` (word offsets, end exclusive) and
    ``n_words`` of each repeated stretch of a document; overlapping matches are
    joined.  Case is ignored.  Documents without such passages don't appear.

    NULL and short texts have none, rows without ``doc_id`` take no part, and a
    repeated row repeats its own text.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    order = ["shared", "right", "left", "doc_id", "at"]
    schema = f"{_SUFFIX}, start bigint, end bigint"
    suffixes = map_texts(id_and_text(docs), _suffixes, _SUFFIX)
    compared = suffixes.orderBy(*order).mapInArrow(lambda rows: _compare(rows, True), schema).checkpoint()
    borders = compared.filter("start is null").select(*[name.split(" ")[0] for name in _SUFFIX.split(", ")])
    across = borders.coalesce(1).sortWithinPartitions(*order).mapInArrow(lambda rows: _compare(rows, False), schema)
    spans = compared.filter("start is not null").unionByName(across).select("doc_id", "start", "end").distinct()
    return joined_spans(spans).withColumn("n_words", F.col("end") - F.col("start"))
