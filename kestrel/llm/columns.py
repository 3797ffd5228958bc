"""Small helpers shared by the operators: Arrow columns in and out, and typed inputs."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# What an operator knows about a document: everything else stays with the caller.
DOC_ID = "doc_id"
TEXT = "text"


def text_column(name: str = TEXT) -> Column:
    """A text column as a string, NULL read as empty."""
    return F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)


def id_and_text(docs: DataFrame) -> DataFrame:
    """Only ``doc_id`` and ``text`` of the identified documents, so no other column can clash."""
    return docs.select(F.col(DOC_ID).cast("bigint").alias(DOC_ID), text_column()).filter(F.col(DOC_ID).isNotNull())


def as_bytes(batch: pa.RecordBatch, name: str) -> list[bytes]:
    """A text column of an Arrow batch as UTF-8 bytes, NULL as empty."""
    column = batch.column(batch.schema.get_field_index(name))
    kind = pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()
    return [value or b"" for value in column.cast(kind).to_pylist()]


def as_strings(batch: pa.RecordBatch, name: str) -> list[str]:
    """A text column of an Arrow batch as strings, NULL as empty."""
    return [value or "" for value in batch.column(batch.schema.get_field_index(name)).to_pylist()]


def map_texts(df: DataFrame, rows_of: Callable[[pa.RecordBatch], dict[str, list]], schema: str) -> DataFrame:
    """Apply a function from an Arrow batch to named columns, batch by batch.

    Only one batch is held at a time, and a task that is run again gives the
    same rows, so a lost executor costs no more than its own tasks.
    """
    names = [part.strip().split(" ")[0] for part in schema.split(",")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = rows_of(batch)
            yield pa.RecordBatch.from_arrays([pa.array(columns[name]) for name in names], names=names)

    return df.mapInArrow(run, schema)
