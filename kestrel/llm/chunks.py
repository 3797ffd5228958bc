"""Repeated substrings by content-defined chunking.

A gear hash rolls over the bytes of each text and cuts it wherever the hash
has a run of zero bits, so the cuts depend only on the bytes just before
them.  Text inserted into one copy of a passage moves that copy's later
chunks, but doesn't change them.  Chunks are compared by digest; neighbouring
chunks that occur elsewhere too are joined into one repeated span.

Chunks are small against a passage worth reporting, so that a passage holds
several whole ones wherever it begins.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.columns import DOC_ID, TEXT, as_bytes, id_and_text, map_texts
from kestrel.llm.spans import joined_spans
from kestrel.llm.words import mix

# The 32-bit hash remembers 32 bytes, so a chunk of at least that size never looks beyond its text.
MIN_CHUNK_BYTES = 32
MAX_CHUNK_BYTES = 1024
CUT_BITS = 5
MIN_SPAN_BYTES = 120

_GEAR = (mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)).astype(np.uint32)


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """The gear hash after each byte: ``hash = 2 * hash + gear[byte]`` modulo ``2 ** 32``.

    Hashes of 1, 2, 4, ... bytes are combined into those of twice as many.
    """
    hashes = _GEAR[data]
    for width in (1, 2, 4, 8, 16):
        hashes[width:] = hashes[width:] + (hashes[:-width] << np.uint32(width))
    return hashes


def chunk_ends(text: bytes) -> list[int]:
    """Where each chunk of a text ends; the last end is the text's length."""
    if not text:
        return []
    hashes = gear_hashes(np.frombuffer(text, dtype=np.uint8))
    ends, last = [], 0
    for cut in [*(np.flatnonzero(hashes >> np.uint32(32 - CUT_BITS) == 0) + 1).tolist(), len(text)]:
        while cut - last > MAX_CHUNK_BYTES:
            last += MAX_CHUNK_BYTES
            ends.append(last)
        if cut - last >= MIN_CHUNK_BYTES:
            ends.append(cut)
            last = cut
    if last < len(text):
        ends.append(len(text))
    return ends


def _chunks(batch: pa.RecordBatch) -> dict[str, list]:
    ids, starts, sizes, digests = [], [], [], []
    for doc_id, text in zip(batch.column(batch.schema.get_field_index(DOC_ID)).to_pylist(), as_bytes(batch, TEXT)):
        start = 0
        for end in chunk_ends(text):
            ids.append(doc_id)
            starts.append(start)
            sizes.append(end - start)
            digests.append(hashlib.blake2b(text[start:end], digest_size=8).digest())
            start = end
    return {
        "doc_id": pa.array(ids, pa.int64()),
        "start": pa.array(starts, pa.int64()),
        "size": pa.array(sizes, pa.int32()),
        "digest": pa.array(np.frombuffer(b"".join(digests), dtype=np.int64)),
    }


def repeated_substrings(docs: DataFrame, min_bytes: int = MIN_SPAN_BYTES) -> DataFrame:
    """Find the spans of texts that consist of chunks found elsewhere too.

    Returns ``doc_id``, ``start`` and ``end`` (byte offsets in the UTF-8 text, end
    exclusive), ``n_chunks`` and ``n_copies``, the number of those chunks whose
    first occurrence (by ``doc_id`` and offset) is elsewhere: a span with
    ``n_copies = 0`` is the one to keep.  Spans under ``min_bytes`` are left out, as
    are documents without repeated spans.

    NULL and empty texts and rows without ``doc_id`` take no part.  Repeated rows
    of one document are one document.
    """
    chunks = map_texts(
        id_and_text(docs), _chunks, "doc_id bigint, start bigint, size int, digest bigint"
    )
    # First positions and distinct positions are combined before the shuffle, however common a chunk is.
    place = F.struct("doc_id", "start")
    known = chunks.groupBy("digest").agg(F.min(place).alias("first"), F.max(place).alias("last"))
    known = known.filter("first != last").select("digest", "first")
    copies = chunks.join(known, "digest").select(
        "doc_id",
        "start",
        (F.col("start") + F.col("size")).alias("end"),
        F.when(place == F.col("first"), 0).otherwise(1).alias("n_copies"),
    )
    spans = joined_spans(copies.distinct().withColumn("n_chunks", F.lit(1)))
    long_enough = F.col("end") - F.col("start") >= min_bytes
    return spans.filter(long_enough).select("doc_id", "start", "end", "n_chunks", "n_copies")
