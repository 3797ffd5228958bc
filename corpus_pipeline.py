"""Turn raw documents into a training mix: five stages, each written before the next one reads it.

Every stage is ``(name, function)`` with ``function(spark, docs, tables_dir)``.  Stages
return the columns of ``documents``; the last one adds where each document
stands in the mix.  ``run`` writes each stage's result as Parquet under the
session's shared checkpoint folder, so a lost executor never costs more than
the stage at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.leaks import without_leaks
from kestrel.llm.mixing import mix_sources
from kestrel.llm.near_duplicates import without_near_duplicates
from kestrel.llm.quality import good_documents
from kestrel.llm.secrets import without_secrets
from kestrel.sources.tables import read_table
from kestrel.storage import job_folder


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return good_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return without_near_duplicates(docs)


def benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that contain items of the ``benchmark`` table."""
    return without_leaks(docs, read_table(spark, tables_dir, "benchmark"))


def secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mark, and count the characters anew."""
    return without_secrets(docs).withColumn("n_chars", F.length("text").cast("bigint"))


def source_mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Order the documents so that their sources are read at target weights."""
    return mix_sources(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("benchmark leaks", benchmark_leaks),
    ("secrets", secrets),
    ("source mix", source_mix),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the mixed result."""
    folder = job_folder(spark, "corpus")
    docs = read_table(spark, tables_dir, "documents")
    for number, (name, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}_{name.replace(' ', '_')}"
        result = stage(spark, docs, tables_dir)
        result.write.parquet(path)
        docs = spark.read.schema(result.schema).parquet(path)
    return docs
