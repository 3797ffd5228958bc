"""Toxicity scores by their accuracy on documents whose labels weren't learned from.

All texts and insults here are made up for the tests.
"""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from kestrel.llm import toxicity

DOCS = "doc_id long, text string, lang string, toxic int, score double, features string"
SYLLABLES = "ka lo mi ne ru ta so vi pe do gu ha".split()
INSULTS = ["Blorkhead", "grumfel,", "zwackling!"]


@pytest.fixture(scope="module")
def corpus():
    draw = random.Random(11)
    rows, labels = [], []
    for doc_id in range(1200):
        words = ["".join(draw.choices(SYLLABLES, k=draw.randint(1, 6))) for _ in range(draw.randint(5, 120))]
        toxic = draw.random() < 0.15
        for _ in range(draw.randint(1, 3) if toxic else 0):
            words.insert(draw.randrange(len(words)), draw.choice(INSULTS))
        rows.append((doc_id, " ".join(words)))
        # Most toxic documents have never been judged.
        labels.append((doc_id, int(toxic) if draw.random() < 0.4 else None, int(toxic)))
    return rows, labels


def frame(spark, rows):
    return spark.createDataFrame([(*row, "en", 1, 2.0, "x") for row in rows], DOCS)


def test_held_out_documents_are_told_apart(spark, corpus):
    rows, labels = corpus
    odd = [(2000, None), (2001, ""), (None, "ka lo"), (2002, "ka lo mi " * 200_000 + "BLORKHEAD"), (2003, "blorkhead"), rows[5]]
    table = spark.createDataFrame([row[:2] for row in labels] + [(None, 1), labels[0][:2]], "doc_id long, toxic int")
    scored = toxicity.toxicity_scores(frame(spark, rows + odd), table, F.col("doc_id") % 4 == 0).collect()
    assert len(scored) == len(rows) + len(odd)
    truth = {doc_id: toxic for doc_id, _, toxic in labels} | {2000: 0, 2001: 0, 2002: 1, 2003: 1, None: 0}
    assert all(0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in scored)
    assert all(row.held_out == (row.doc_id is not None and row.doc_id % 4 == 0) for row in scored)
    right = [row.predicted == truth[row.doc_id] for row in scored if row.held_out]
    assert sum(right) >= 0.97 * len(right)
    assert {row.doc_id for row in scored if row.doc_id in (2002, 2003) and row.predicted} == {2002, 2003}


def test_without_confirmed_texts_or_rows(spark, corpus):
    rows, labels = corpus
    none = spark.createDataFrame([(doc_id, None) for doc_id, *_ in labels[:9]], "doc_id long, toxic int")
    scores = {row.score for row in toxicity.toxicity_scores(frame(spark, rows[:20]), none).collect()}
    assert len(scores) == 1 and max(scores) < 0.5
    assert toxicity.toxicity_scores(frame(spark, rows).limit(0), none.limit(0)).count() == 0
