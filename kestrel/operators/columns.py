"""Column housekeeping that Spark leaves to the caller."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class ColumnClashError(ValueError):
    """A rename would give two columns the same name."""


def rename_strict(df: DataFrame, renames: Mapping[str, str]) -> DataFrame:
    """Rename columns, refusing a rename whose target name is already taken.

    Spark's own rename happily produces two columns of one name, after which
    every reference to that name is ambiguous; this fails before that.  A
    missing source column is also an error.  Order and values are unchanged.
    """
    existing = list(df.columns)
    missing = [old for old in renames if old not in existing]
    if missing:
        raise ValueError(f"cannot rename missing columns: {missing}")
    result = [renames.get(name, name) for name in existing]
    clashes = sorted({name for name in result if result.count(name) > 1})
    if clashes:
        raise ColumnClashError(f"rename would duplicate columns: {clashes}")
    return df.withColumnsRenamed(dict(renames))


def project_once(df: DataFrame, *columns: Column) -> DataFrame:
    """Project ``columns`` so that a later filter cannot evaluate them a second time.

    Catalyst pushes a filter below the projection it refers to by pasting
    the projected expressions into the condition, so an expensive one (a
    JSON parse) would run once in the filter and again in the projection.
    Producing the row through ``inline`` makes the columns generator output,
    which no filter can be pushed beneath: each expression runs once.
    """
    return df.select(F.inline(F.array(F.struct(*columns))))
