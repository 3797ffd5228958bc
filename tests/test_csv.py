"""Quoted CSV exports survive a write and read back cell for cell."""

from __future__ import annotations

import unicodedata

from kestrel.sources.csv import read_csv_inferred, read_quoted_csv, write_quoted_csv
from kestrel.storage import job_folder

# Made-up cells with the characters that break naive CSV handling.
CELLS = [
    (1, "plain", "A"),
    (2, ' spaced, with "quotes" ', "B, C"),
    (3, "two\nlines", "D,"),
    (4, "carriage\r\nreturn", " E "),
    (5, "tab\t", None),
    (6, unicodedata.normalize("NFD", "Café"), "夜空"),
    (7, "x" * 5000, '""'),
    (8, None, "F"),
]


def test_round_trip_keeps_every_cell(spark):
    df = spark.createDataFrame(CELLS, "id bigint, name string, credit string").repartition(3)
    folder = job_folder(spark, "csv_round_trip_test")
    write_quoted_csv(df, folder)
    back = {r.id: (r.name, r.credit) for r in read_quoted_csv(spark, folder).collect()}
    assert set(back) == {str(c[0]) for c in CELLS}
    for cell_id, name, credit in CELLS:
        assert back[str(cell_id)] == (name, credit)


def test_empty_string_reads_back_as_null(spark):
    df = spark.createDataFrame([(1, ""), (2, None), (3, " ")], "id bigint, s string")
    folder = job_folder(spark, "csv_empty_test")
    write_quoted_csv(df, folder)
    back = {r.id: r.s for r in read_quoted_csv(spark, folder).collect()}
    assert back == {"1": None, "2": None, "3": " "}


def test_inferred_types(spark):
    df = spark.createDataFrame(
        [(7000000000, " Ann", "lee", 34), (7000000001, "ÉVA", None, None), (7000000002, None, "O'Neil, Jr", 999)],
        "person_id bigint, first_name string, last_name string, age bigint",
    )
    folder = job_folder(spark, "csv_inferred_test")
    write_quoted_csv(df, folder)
    back = read_csv_inferred(spark, folder)
    assert dict(back.dtypes) == {"person_id": "bigint", "first_name": "string", "last_name": "string", "age": "int"}
    rows = {r.person_id: tuple(r) for r in back.collect()}
    assert rows[7000000000] == (7000000000, " Ann", "lee", 34)
    assert rows[7000000002] == (7000000002, None, "O'Neil, Jr", 999)
