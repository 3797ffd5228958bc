"""One CSV file read in many byte ranges, against Spark's own reader of whole files."""

from __future__ import annotations

import os
import random
from collections import Counter

import pytest

from kestrel.sources.csv import read_large_quoted_csv, read_quoted_csv, write_quoted_csv


@pytest.fixture
def small_ranges(spark):
    """Cut files into ranges of about 2 KB."""
    settings = {"spark.sql.files.maxPartitionBytes": "2000", "spark.sql.files.openCostInBytes": "1"}
    before = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        spark.conf.set(key, value)


def test_quoted_newlines_across_ranges(spark, tmp_path, small_ranges):
    # Made-up cells: quotes, newlines and separators everywhere, and one cell longer than several ranges.
    draw = random.Random(7)
    parts = ["a", "é", "\r\n", "\r", '"', '""', "\n", "\n\n", ",", " ", "\t", "x,y", '\n"', "\\"]
    rows = [("".join(draw.choices(parts, k=draw.randint(0, 30))), str(n), draw.choice([None, "", "z"])) for n in range(1500)]
    rows[700] = ('long "one"\n' * 900, "700", "\n")
    table = spark.createDataFrame(rows, "`first name` string, n string, `odd``name` string")
    write_quoted_csv(table.coalesce(1), str(tmp_path / "export"))
    write_quoted_csv(table.limit(3).coalesce(1), str(tmp_path / "export"), mode="append")
    whole = read_quoted_csv(spark, str(tmp_path / "export"))
    parallel = read_large_quoted_csv(spark, str(tmp_path / "export"))
    assert parallel.columns == whole.columns
    assert Counter(parallel.collect()) == Counter(whole.collect())
    assert spark.read.text(str(tmp_path / "export")).rdd.getNumPartitions() > 20


def test_catalogue_reads_the_same(spark, small_dir, tmp_path, small_ranges):
    catalogue = spark.read.parquet(os.path.join(small_dir, "track_catalog.parquet"))
    write_quoted_csv(catalogue.coalesce(1), str(tmp_path / "export"))
    whole = read_quoted_csv(spark, str(tmp_path / "export"))
    parallel = read_large_quoted_csv(spark, str(tmp_path / "export"), names=whole.columns)
    assert Counter(parallel.collect()) == Counter(whole.collect())


def test_a_header_alone_has_no_rows(spark, tmp_path):
    (tmp_path / "empty.csv").write_text("a,b\n")
    assert read_large_quoted_csv(spark, str(tmp_path / "empty.csv")).collect() == []
