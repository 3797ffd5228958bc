"""The operators as jobs over a folder of tables, each a function of ``(spark, tables_dir)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm import (
    chats,
    chunks,
    leaks,
    manifest,
    mixing,
    near_duplicates,
    phrases,
    quality,
    scoring,
    secrets,
    suffixes,
    tokens,
    toxicity,
)
from kestrel.sources.tables import read_table


def every_nth_id(n: int) -> Column:
    """Every ``n``-th document or so, picked by its id alone."""
    return F.crc32(F.col("doc_id").cast("string")) % n == 0


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's group of near duplicates, and whether it is the one to keep."""
    return near_duplicates.near_duplicates(read_table(spark, tables_dir, "documents"))


def secret_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The secrets in each document, as counts and spans."""
    return secrets.secret_spans(read_table(spark, tables_dir, "documents"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in an order that reads the sources at target weights."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source")
    return mixing.mix_sources(docs).select("doc_id", "source", "mix.slot", "mix.block", "mix.place")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of a document and a benchmark item that it contains."""
    documents, items = (read_table(spark, tables_dir, name) for name in ("documents", "benchmark"))
    return leaks.benchmark_leaks(documents, items)


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics and the quality verdict of each document."""
    return quality.quality_verdicts(read_table(spark, tables_dir, "documents"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of 50 words and more that occur more than once, by document."""
    return suffixes.repeated_passages(read_table(spark, tables_dir, "documents"))


def repeated_substrings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spans of documents made of chunks that occur elsewhere too."""
    return chunks.repeated_substrings(read_table(spark, tables_dir, "documents"))


def speaker_perspectives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every conversation as a training text for each of its speakers."""
    return chats.speaker_perspectives(read_table(spark, tables_dir, "conversations"))


def pseudo_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well a model trained on all documents predicts each of them."""
    return scoring.pseudo_likelihoods(read_table(spark, tables_dir, "documents"))


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The number of tokens of each document."""
    return tokens.token_counts(read_table(spark, tables_dir, "documents"))


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of each language whose words hold together best."""
    return phrases.collocations(read_table(spark, tables_dir, "documents"))


def document_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A Merkle proof for each document; a seventh is checked with a wrong length, which must not pass."""
    changed = {"n_chars": F.col("n_chars") + 1}
    return manifest.document_manifest(read_table(spark, tables_dir, "documents"), every_nth_id(7), changed)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How toxic each document is; a fifth of the labels is held out to measure that by."""
    documents, labels = (read_table(spark, tables_dir, name) for name in ("documents", "labels"))
    return toxicity.toxicity_scores(documents, labels, every_nth_id(5))
