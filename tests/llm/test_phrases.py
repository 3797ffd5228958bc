"""Phrases against counting every run of words in plain Python.  All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from kestrel.llm import phrases

DOCS = "lang string, text string, doc_id long, phrase string, n long, code string"


def expected(rows, least, most):
    counts, totals, found = defaultdict(Counter), Counter(), []
    for lang, text in rows:
        lang = "und" if lang is None else lang
        folded = (text or "").translate({c: c + 32 for c in range(65, 91)})
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", folded):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, 6):
                counts[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    for lang, seen in counts.items():
        frequent = {phrase: a for phrase, a in seen.items() if a >= least and len(phrase) > 1}
        covered = set()
        for phrase, a in frequent.items():
            inner = {phrase[i:j] for i in range(len(phrase)) for j in range(i + 2, len(phrase) + 1)} - {phrase}
            covered |= {part for part in inner if a >= seen[part]}
        scored = []
        for phrase in frequent.keys() - covered:
            a, n = seen[phrase], totals[lang]
            cuts = [(1000 * a * n // (seen[phrase[:k]] * seen[phrase[k:]]), k) for k in range(1, len(phrase))]
            score, k = min(cuts)
            scored.append((-score, -a, " ".join(phrase).encode(), seen[phrase[:k]], seen[phrase[k:]], n))
        for rank, (score, a, phrase, first, rest, n) in enumerate(sorted(scored)[:most], 1):
            found.append((lang, rank, phrase.decode(), -a, first, rest, n, -score))
    return sorted(found)


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(3)
    vocabulary = ["the", "of", "Über", "été", "x1", "NEW", "york", "stock", "exchange", "a'b", "no—break", " "]
    rows = []
    for number in range(300):
        words = [draw.choice(vocabulary[: draw.choice([3, 12])]) + draw.choice(["", "", "", ",", ".\n", " \t"]) for _ in range(60)]
        rows.append((["en", "de", None, ""][number % 4], " ".join(words)))
    rows += [("en", None), (None, ""), ("fr", " \t\n"), ("en", "New York Stock Exchange " * 30_000)]
    return rows + [("de", "the of the of")] * 50


@pytest.mark.parametrize(("least", "most"), [(20, 2000), (40, 5)])
def test_phrases_equal_counting_every_run(spark, rows, least, most):
    docs = spark.createDataFrame([(*row, 1, "x", 2, "y") for row in rows], DOCS)
    found = phrases.collocations(docs, min_count=least, most=most).collect()
    assert sorted(map(tuple, found)) == expected(rows, least, most) != []


def test_no_frequent_phrase_gives_no_rows(spark, rows):
    docs = spark.createDataFrame([(*row, 1, "x", 2, "y") for row in rows[:2]], DOCS)
    assert phrases.collocations(docs).count() == 0
    assert phrases.collocations(docs.limit(0)).count() == 0


def test_scores_are_exact_beyond_64_bits(spark):
    """Counts as large as a huge corpus has them, in the step that scores phrases."""
    a, first, rest, n = 3_000_000_019, 4_000_000_007, 5_000_000_029, 70_000_000_000_001
    row = (1, "en", "x y", a, [first, a], [rest, a], n)
    table = spark.createDataFrame([row], "code long, lang string, phrase string, a long, starts array<long>, ends array<long>, n long")
    assert phrases.with_scores(table).first()["score"] == 1000 * a * n // (first * rest)


def test_dense_tiles_and_coordinates_count_alike():
    draw = np.random.default_rng(1)
    codes = draw.integers(1, 1 << 63, 3000).astype(np.uint64)
    # Mostly pairs of the first codes, so that their tile is dense, and some that have no rank.
    left = codes[np.minimum(draw.zipf(1.2, 400_000), 3000) - 1]
    right = codes[np.minimum(draw.zipf(1.2, 400_000), 3000) - 1]
    counted = phrases.PairCounter(codes[:2500]).count(left, right)
    found = {(int(a), int(b)): int(n) for a, b, n in zip(*counted, strict=True)}
    assert len(found) == len(counted[0])
    assert found == Counter(zip(left.tolist(), right.tolist(), strict=True))


def test_rare_pairs_of_frequent_words_are_not_sent_on(spark):
    draw = random.Random(5)
    texts = [" ".join(f"w{draw.randrange(300)}" for _ in range(1000)) for _ in range(40)] + ["New York."] * 60
    docs = spark.createDataFrame([("en", text) for text in texts], "lang string, text string").repartition(4)
    every_word = phrases.FrequentCodes(np.full(1 << (phrases.FILTER_BITS - 3), 255, dtype=np.uint8))
    frequent = (spark.sparkContext.broadcast(every_word),)
    rows = phrases.likely_pairs(docs, phrases._frequent_in_texts, frequent, np.zeros(0, dtype=np.uint64), 50).collect()
    # "New York" once for each task; the 30,000 other pairs occur a few times each.
    assert len(rows) <= 4 and sum(row.n for row in rows) == 60


def test_a_frequent_pair_is_not_sent_on_by_each_part_of_the_texts(spark):
    cores = spark.sparkContext.defaultParallelism
    docs = spark.createDataFrame([("en", "New York.")] * (40 * cores), "lang string, text string").repartition(4 * cores)
    every_word = phrases.FrequentCodes(np.full(1 << (phrases.FILTER_BITS - 3), 255, dtype=np.uint8))
    frequent = (spark.sparkContext.broadcast(every_word),)
    rows = phrases.likely_pairs(docs, phrases._frequent_in_texts, frequent, np.zeros(0, dtype=np.uint64), 20).collect()
    assert len(rows) <= cores and sum(row.n for row in rows) == 40 * cores


@pytest.mark.parametrize(("words", "batches"), [(5, 1), (60, None)])
def test_a_task_adds_up_its_counts_as_far_as_they_fit(monkeypatch, words, batches):
    """Few pairs leave the task once; many leave it in between, and none is lost."""
    monkeypatch.setattr(phrases, "PAIRS_KEPT", 1000)
    draw = random.Random(7)
    texts = [[f"w{draw.randrange(words)}" for _ in range(400)] for _ in range(200)]
    parts = [pa.RecordBatch.from_pydict({"lang": ["en"], "text": [" ".join(text)]}) for text in texts]
    every = SimpleNamespace(value=phrases.FrequentCodes(np.full(1 << (phrases.FILTER_BITS - 3), 255, dtype=np.uint8)))
    heads = SimpleNamespace(value=np.zeros(0, dtype=np.uint64))
    found = list(phrases._count_pairs(iter(parts), phrases._frequent_in_texts, (every,), every, heads))
    assert len(found) == batches if batches else len(found) > 1
    sums = Counter()
    for batch in found:
        for row in batch.to_pylist():
            sums[row["left"], row["right"]] += row["n"]
    counts = Counter(pair for text in texts for pair in zip(text, text[1:], strict=False))
    assert sorted(sums.values()) == sorted(counts.values())
