"""Reading and writing CSV exports whose cells hold commas, quotes and newlines.

Catalogue exports quote fields with ``"`` and double a quote inside a field
(``""``).  Fields may span lines, so the reader must run with ``multiLine``;
Spark then reads each file whole in one task.  That suits exports of many files
(the writer here writes one file per partition); a few large files are better
read with :func:`read_large_quoted_csv`, which gives every byte range to its own
task.  By default every column is read as text and typed later with
the tolerant parsers of :mod:`kestrel.functions`, because schema inference
costs a full extra pass and guesses wrong on dirty cells.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Options shared by the writer and reader: header row, '"' as quote and escape.
QUOTED_CSV_OPTIONS = {"header": "true", "sep": ",", "quote": '"', "escape": '"'}


def write_quoted_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a table as a folder of quoted CSV files with a header.

    Cells are written byte for byte: Spark's writer trims surrounding white
    space by default, which this turns off.  NULL is written as an empty cell
    and an empty string as ``""``; both read back as NULL.
    """
    (
        df.write.mode(mode)
        .options(**QUOTED_CSV_OPTIONS)
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("encoding", "UTF-8")
        .csv(path)
    )


def read_quoted_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    multi_line: bool = True,
) -> DataFrame:
    """Read a quoted CSV export with every column as a string.

    Header names are kept as written.  Pass ``schema`` (all string columns) to
    skip the pass that reads the header, and ``multi_line=False`` only for
    files known to have no line breaks inside fields, which lets Spark split
    a large file across tasks.
    """
    reader = (
        spark.read.options(**QUOTED_CSV_OPTIONS)
        .option("multiLine", "true" if multi_line else "false")
        .option("inferSchema", "false")
        .option("encoding", "UTF-8")
        .option("mode", "PERMISSIVE")
    )
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def _csv_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of quoted CSV files as ``text``, without the files' header records.

    A line begins a record when the quotes before it in its file are even in
    number.  Spark hands out the lines by byte range.  Each range's quotes are
    counted first, and a running sum over the ranges (a row for each) tells
    whether a range begins inside a field.  Within a range, lines are then put
    together to records; only the record across each border is left over, and
    joined in a last small step.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("start"),
        # Rises along the lines of a range, as one task reads them in order.
        F.monotonically_increasing_id().alias("line"),
        "value",
        F.regexp_count("value", F.lit('"')).alias("quotes"),
    )
    earlier = Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    ranges = lines.groupBy("file", "start").agg(F.sum("quotes").alias("in_range"))
    ranges = ranges.select("file", "start", F.coalesce(F.sum("in_range").over(earlier), F.lit(0)).alias("before"))

    in_order = Window.partitionBy("file", "start").orderBy("line")
    read = F.coalesce(F.sum("quotes").over(in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    opens = ((F.col("before") + read) % 2 == 0).cast("int")
    placed = lines.join(F.broadcast(ranges), ["file", "start"]).withColumn("opens", opens)
    placed = placed.withColumn("number", F.sum("opens").over(in_order))
    in_record = F.array_sort(F.collect_list(F.struct("line", "value")))
    pieces = placed.groupBy("file", "start", "number").agg(
        F.array_join(F.transform(in_record, lambda line: line["value"]), "\n").alias("text"), F.sum("quotes").alias("quotes")
    )
    # Number 0 is what a range holds of a record that an earlier one began.
    whole = (F.col("number") > 0) & (F.col("quotes") % 2 == 0)
    header = (F.col("start") == 0) & (F.col("number") == 1)

    along = Window.partitionBy("file").orderBy("start", "number")
    across = pieces.filter(~whole).withColumn("record", F.sum((F.col("number") > 0).cast("int")).over(along))
    in_record = F.array_sort(F.collect_list(F.struct("start", "number", "text")))
    across = across.groupBy("file", "record").agg(
        F.array_join(F.transform(in_record, lambda piece: piece["text"]), "\n").alias("text")
    )
    return pieces.filter(whole & ~header).select("text").unionByName(across.select("text"))


def read_large_quoted_csv(spark: SparkSession, path: str, names: Sequence[str] | None = None) -> DataFrame:
    """Read quoted CSV files of any size in many tasks each, with every column as a string.

    Gives the rows of :func:`read_quoted_csv`, in no particular order.  Every field
    that holds a quote must itself be quoted, as :func:`write_quoted_csv` and other
    standard writers do, and lines end with a line feed.  ``names`` are the
    columns; without them, the header is read first.
    """
    names = names or read_quoted_csv(spark, path).columns
    schema = ", ".join(f"`{name.replace('`', '``')}` string" for name in names)
    options = {**QUOTED_CSV_OPTIONS, "header": "false", "multiLine": "true"}
    records = _csv_records(spark, path).filter("text != ''")
    return records.select(F.from_csv("text", schema, options).alias("row")).select("row.*")


def read_csv_inferred(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Read a CSV file with a header, inferring each column's type from its values.

    Inference reads the whole input once more before the real read, so prefer
    an explicit schema for large or recurring inputs.
    """
    return (
        spark.read.options(**QUOTED_CSV_OPTIONS)
        .option("multiLine", "true" if multi_line else "false")
        .option("inferSchema", "true")
        .option("encoding", "UTF-8")
        .csv(path)
    )
