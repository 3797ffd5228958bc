"""The corpus pipeline and each of its stages, on small tables with odd rows.

All texts and credentials here are made up for the tests.
"""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, mix string, n_words long"
SYLLABLES = "ka lo mi ne ru ta so vi pe do gu ha".split()


def words(count: int, seed: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choices(SYLLABLES, k=draw.randint(1, 4))) for _ in range(count)]


@pytest.fixture(scope="module")
def rows():
    item = words(30, 1)
    edited = words(300, 2)
    edited[150] = "changed"
    texts = {
        1: " ".join(words(300, 2)),
        2: " ".join(edited),
        3: " ".join(words(100, 3) + item + words(100, 4)),
        4: " ".join(words(120, 5)) + " password = hunter22hunter",
        5: "too short",
        6: None,
        7: "",
        8: " ".join(words(5000, 6)),
        None: " ".join(words(100, 7)),
    }
    found = [(doc_id, text, "en", f"source {len(text or '') % 2}", len(text or ""), "x", 1) for doc_id, text in texts.items()]
    # A repeated row, and one with a NULL in every column but its id and text.
    return [*found, found[0], (9, " ".join(words(80, 8)), None, None, None, None, None)]


def save(spark, folder, rows, items):
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_good_documents_come_through_once(spark, tmp_path, rows):
    tables = save(spark, tmp_path, rows, [(1, " ".join(words(30, 1))), (2, None), (None, "x")])
    mixed = {row.doc_id: row for row in corpus_pipeline.run(spark, tables).collect()}
    assert set(mixed) == {1, 4, 8, 9, None}
    assert mixed[4].text.endswith("[secret]") and mixed[4].n_chars == len(mixed[4].text)
    assert mixed[8].text == rows[7][1]
    assert len({(row.mix.slot, row.mix.place) for row in mixed.values()}) == len(mixed)


def test_each_stage_takes_raw_documents_and_keeps_their_columns(spark, tmp_path, rows):
    tables = save(spark, tmp_path, rows, [(1, " ".join(words(30, 1)))])
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    gone = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, tables)
        assert left.columns == docs.columns
        gone[name] = {row[0] for row in rows} - {row.doc_id for row in left.collect()}
    assert gone == {"quality rules": {5, 6, 7}, "near duplicates": {2}, "benchmark leaks": {3}, "secrets": set()}


def test_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(spark, save(spark, tmp_path, [], [])).count() == 0
