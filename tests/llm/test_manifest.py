"""Merkle proofs against a tree built in plain Python.  All texts are made up for the tests."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from kestrel.llm import manifest

DOCS = "doc_id long, source string, lang string, n_chars long, text string, leaf string, n long"


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row, more=0):
    doc_id, source, lang, n_chars, text = row
    values = (doc_id, source, lang, None if n_chars is None else n_chars + more, text)
    return sha(*["-" if value is None else f"{len(str(value).encode())}:{value}" for value in values])


def tree(nodes):
    """The root, and for each node the digests beside its way up."""
    places, beside = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        for way, at in zip(beside, places, strict=True):
            way.append((nodes[at ^ 1] if at ^ 1 < len(nodes) else "", at % 2 == 1))
        nodes = [sha(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
        places = [at // 2 for at in places]
    return nodes[0], beside


def expected(rows):
    groups = defaultdict(list)
    for row in rows:
        groups[row[2]].append(row)
    langs = sorted(groups, key=lambda lang: (lang is not None, (lang or "").encode()))
    for group in groups.values():
        group.sort(key=lambda row: (row[0] is not None, row[0] or 0, leaf_of(row)))
    trees = [tree([leaf_of(row) for row in groups[lang]]) for lang in langs]
    root, above = tree([subroot for subroot, _ in trees])
    found = []
    for lang, (subroot, beside), upper in zip(langs, trees, above, strict=True):
        for row, way in zip(groups[lang], beside, strict=True):
            node = leaf_of(row, more=1 if (row[0] or 0) % 3 == 1 else 0)
            for other, first in [*way, *upper]:
                node = sha(other, node) if first else sha(node, other)
            proof = sha(*[other for other, _ in [*way, *upper]])
            found.append((row[0], leaf_of(row), subroot, root, proof, node, node == root))
    return sorted(found, key=str)


def found(spark, rows):
    docs = spark.createDataFrame([(*row, "x", 5) for row in rows], DOCS)
    proofs = manifest.document_manifest(docs, F.pmod("doc_id", F.lit(3)) == 1, {"n_chars": F.col("n_chars") + 1})
    return sorted(map(tuple, proofs.collect()), key=str)


def documents(count, lang, step=1):
    return [(number * step, f"s{number % 3}", lang, number, f"text {number} é") for number in range(count)]


@pytest.mark.parametrize(
    "rows",
    [
        documents(1, "en"),
        documents(257, "en") + documents(2, "de") + documents(1, None),
        # More than two levels of arrays, ids far apart, and five groups.
        documents(700, "en", 5003) + documents(3, "") + documents(5, "é") + documents(6, "zz") + documents(256, "fr"),
    ],
)
def test_proofs_equal_a_plain_tree(spark, rows):
    assert found(spark, rows) == expected(rows)


def test_repeated_missing_and_negative_ids_and_nulls(spark):
    rows = documents(40, "en") + documents(40, "en")[:9] + [(3, None, "en", None, None)] * 3
    rows += [(None, "a", "en", 1, ""), (None, "b", "en", 1, ""), (None, "a", "en", 1, "")]
    rows += [(-7, "a", "en", 1, "long " * 300_000), (-(1 << 63), "a", "en", 1, "x"), ((1 << 63) - 1, "a", "en", 1, "x")]
    rows += [(4, None, None, None, None)]
    assert found(spark, rows) == expected(rows)


def test_an_empty_table_has_no_proofs(spark):
    assert found(spark, []) == []
