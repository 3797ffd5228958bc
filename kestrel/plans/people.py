"""DataFrame and SQL basics over the ``people`` table: each job takes ``(spark, tables_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.sources.tables import PEOPLE, read_table

# Age threshold of the filter examples.
AGE_THRESHOLD = 25
# Rows shown by a preview.
PREVIEW_ROWS = 20


def load_people(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, PEOPLE)


def sql_over_view(
    spark: SparkSession, tables_dir: str, view: str = "people", threshold: int = AGE_THRESHOLD
) -> DataFrame:
    """Register the table as a view, replacing any earlier one, and filter it in SQL.

    The threshold is bound as a named parameter rather than pasted into the
    text, so the statement is parsed once and cannot be injected into.
    """
    load_people(spark, tables_dir).createOrReplaceTempView(view)
    return spark.sql(
        f"SELECT person_id, first_name, last_name, age FROM {view} WHERE age > :threshold",
        args={"threshold": threshold},
    )


SQL_OVER_VIEW_SQL = "SELECT person_id, first_name, last_name, age FROM people WHERE age > 25"


def select_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First name and age of every person; only those columns are read."""
    return load_people(spark, tables_dir).select("first_name", "age")


SELECT_COLUMNS_SQL = "SELECT first_name, age FROM people"


def filter_threshold(spark: SparkSession, tables_dir: str, threshold: int = AGE_THRESHOLD) -> DataFrame:
    """People strictly older than the threshold; NULL ages fail the test."""
    return load_people(spark, tables_dir).filter(F.col("age") > threshold)


FILTER_THRESHOLD_SQL = "SELECT * FROM people WHERE age > 25"


def count_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per age, NULL ages forming one group."""
    return load_people(spark, tables_dir).groupBy("age").count()


COUNT_BY_KEY_SQL = "SELECT age, COUNT(*) AS count FROM people GROUP BY age"


def first_rows(spark: SparkSession, tables_dir: str, n: int = PREVIEW_ROWS) -> DataFrame:
    """The ``n`` people with the smallest ids (a top-k, not a full sort)."""
    return load_people(spark, tables_dir).orderBy("person_id").limit(n)


FIRST_ROWS_SQL = "SELECT * FROM people ORDER BY person_id LIMIT 20"


def map_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every person's age squared by a user function applied to whole Arrow batches."""
    from kestrel.functions.udfs import map_batches, square_values

    ages = load_people(spark, tables_dir).select("age")
    return map_batches(ages, square_values, "age bigint")


MAP_VALUES_SQL = "SELECT age * age AS age FROM people"
