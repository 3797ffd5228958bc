"""Applying a user's own Python functions to columns.

Built-in expressions are always preferred: a Python function moves every
row from the JVM to a Python worker and back.  When a user's function is
needed, these wrappers run it Arrow-batched, which avoids per-row pickling.
The two functions below are the worked examples: a map lookup returning the
default text type, and a typed integer reader with Python's literal rules.
"""

from __future__ import annotations

import sys
from collections.abc import Callable

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, LongType, StringType

from kestrel.functions.text import as_column

LONG_MIN = -(1 << 63)
LONG_MAX = (1 << 63) - 1

# The functions of this module travel to the Python workers by value, so the
# example functions run even where kestrel itself is not installed on the
# executors.  The rest of the library runs in the JVM and needs no shipping.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def apply_udf(
    fn: Callable, *args: Column | str, return_type: DataType | str | None = None, batches: bool = False
) -> Column:
    """Apply ``fn`` over Arrow batches; the result type defaults to string.

    ``fn`` takes the values of one row.  With ``batches`` it takes an Arrow array
    for each argument and returns one, which spares making Python objects of
    every row; for maps those cost far more than the function itself.
    """
    if batches:
        udf = F.arrow_udf(fn, return_type or StringType())
    else:
        udf = F.udf(fn, return_type or StringType(), useArrow=True)
    return udf(*[as_column(a) for a in args])


def get_key(mappings: pa.Array, keys: pa.Array) -> pa.Array:
    """The entry of each map under a key, the same for all; null when the map or the entry is missing."""
    import pyarrow.compute as pc

    # As in a dict, the last entry of a repeated key counts.
    return pc.map_lookup(mappings, keys[0], "last")


def python_int_or_zero(text):
    """Python's integer literal rules, with 0 for anything else or out of bigint range.

    Accepts surrounding white space, a sign, decimal digits of any script and
    single underscores between digits.
    """
    if text is None:
        return 0
    try:
        value = int(text)
    except (TypeError, ValueError):
        return 0
    return value if LONG_MIN <= value <= LONG_MAX else 0


def map_entry_udf(fields: Column | str, key: str) -> Column:
    """A map entry looked up by a Python function, returned as text."""
    return apply_udf(get_key, fields, F.lit(key), batches=True)


def python_int_udf(text: Column | str) -> Column:
    """A cell read by :func:`python_int_or_zero`, declared as bigint."""
    return apply_udf(python_int_or_zero, text, return_type=LongType())


def _compose(text: pa.Array) -> pa.Array:
    import pyarrow.compute as pc

    return pc.utf8_normalize(text, form="NFC")


def composed(text: Column | str) -> Column:
    """Text in Unicode normalisation form C, where an accent and its letter are one character.

    Spark has no such function, so Arrow's is applied to whole batches.  ASCII
    text is in that form already and isn't sent to Python.
    """
    column = as_column(text)
    return F.coalesce(F.arrow_udf(_compose, "string")(F.when(column.rlike(r"[^\x00-\x7F]"), column)), column)


def map_batches(df, fn: Callable, schema: str):
    """Apply a user's function to every Arrow record batch of ``df``.

    ``fn`` takes and returns a ``pyarrow.RecordBatch``; it runs once per
    batch on the executors, never row by row, and the result has ``schema``.
    For arithmetic a column expression such as ``col * col`` is faster still.
    """

    def run(batches):
        for batch in batches:
            yield fn(batch)

    return df.mapInArrow(run, schema)


def square_values(batch):
    """Square every value of the batch's first column, keeping its name (an example function)."""
    import pyarrow as pa
    import pyarrow.compute as pc

    column = batch.column(0)
    return pa.RecordBatch.from_arrays([pc.multiply(column, column)], names=[batch.schema.names[0]])
