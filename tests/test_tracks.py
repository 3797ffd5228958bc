"""Catalogue operators on hand-built lines, checked against plain Python."""

from __future__ import annotations

import math
import statistics

import pytest
from pyspark.sql import Row

from kestrel.operators import columns, tracks

COLUMNS = [
    "track_id", "track_name", "artist_names", "artist_count", "released_year", "released_month",
    "released_day", "in_spotify_playlists", "in_spotify_charts", "streams", "in_apple_playlists",
    "in_apple_charts", "in_deezer_playlists", "in_deezer_charts", "in_shazam_charts", "bpm", "key",
    "mode", "danceability_pct", "valence_pct", "energy_pct", "acousticness_pct",
    "instrumentalness_pct", "liveness_pct", "speechiness_pct",
]


def line(track_id, name=None, credit=None, streams=None, spotify=None, apple=None, deezer=None,
         bpm=None, dance=None, shazam=None):
    values = dict.fromkeys(COLUMNS)
    values.update(
        track_id=track_id, track_name=name, artist_names=credit, streams=streams,
        in_spotify_charts=spotify, in_apple_charts=apple, in_deezer_charts=deezer, bpm=bpm,
        danceability_pct=dance, in_shazam_charts=shazam,
    )
    return tuple(values[c] for c in COLUMNS)


SCHEMA = ", ".join(["track_id bigint"] + [f"{c} string" for c in COLUMNS[1:]])

# Made-up catalogue lines covering the awkward cases.
LINES = [
    line(1, " Song ", "A, B", "1,000", "3", "0", "n/a", "120", "80"),
    line(2, "Song", "A, B", "2K", "0", "5", "1", "99", "79"),
    line(3, "Song\t", "A,B", "BPM120Key", "1001", "", "2", "200", "85%"),
    line(4, None, None, "n/a", "1000", "7", "0", "120.0", "90"),
    line(5, "Other", "B, B,", "5", "1", None, None, " 130 ", " 81 "),
    line(6, "Other", "B, B,", "5", "1", None, None, " 130 ", " 81 "),
    line(7, "Café", "Ć", "12.7", "-3", "2", "3", None, "100"),
    line(8, "Café", "C", "$40", "2", "1", "1", "88", "80"),
]


@pytest.fixture(scope="module")
def catalog(spark):
    return spark.createDataFrame(LINES, SCHEMA)


def test_top_tracks_ties_and_null_groups(catalog):
    rows = [tuple(r) for r in tracks.top_tracks_by_streams(catalog, k=10).collect()]
    assert rows[0] == ("Song\t", "A,B", 1.2e11)
    assert ("Song", "A, B", 3000.0) in rows
    assert ("Other", "B, B,", 10.0) in rows
    assert all(r[0] is not None or r[2] is not None for r in rows)
    # NULL names sort after every name among equal totals; n/a streams are dropped.
    assert (None, None, None) not in rows


def test_anchored_totals_truncate(catalog):
    rows = {(r[0], r[1]): r[2] for r in tracks.stream_totals(catalog, anchored=True).collect()}
    assert rows[("Café", "Ć")] == 12
    assert ("Café", "C") not in rows
    assert rows[("Song", "A, B")] == 3000


def test_chart_appearances_count_pieces(catalog):
    got = {r.artist: r.chart_appearances for r in tracks.artist_chart_appearances(catalog).collect()}
    # Lines 1, 4 (NULL credit), 5, 6 and 8 are charted.
    assert got == {"A": 1, "B": 5, "": 2, "C": 1}
    penalized = {r.artist: r.chart_appearances for r in tracks.artist_chart_appearances(catalog, penalized=True).collect()}
    assert penalized["A"] == 2 and "Ć" not in penalized


def test_artist_stream_totals_count_names_once_per_line(catalog):
    got = {r.artist: (r.tracks, r.total_streams) for r in tracks.artist_stream_totals(catalog).collect()}
    assert got["B"] == (5, 1000 + 2000 + 1.2e11 + 5 + 5)
    assert got["A"] == (3, 1000 + 2000 + 1.2e11)
    assert "" not in got


def test_best_rating_and_danceable(catalog):
    best = tracks.best_chart_rating(catalog, k=3).collect()
    assert [r.track_id for r in best] == [7, 8, 2]
    assert best[0].overall_chart_rating == -3 + 2 + 3
    dance = [r.track_id for r in tracks.danceable_tracks(catalog).collect()]
    # '120.0' is not an integer, so line 4 has no bpm and sorts with the NULLs, by id.
    assert dance == [5, 6, 1, 8, 4, 7]


def test_dedup_lines_keeps_smallest_id(catalog):
    rows = {r.track_id: r.copies for r in tracks.dedup_lines(catalog).collect()}
    assert rows[5] == 2 and 6 not in rows and len(rows) == 7


def test_quality_report(catalog):
    report = {r.column_name: (r.lines, r.empty, r.unreadable) for r in tracks.quality_report(catalog).collect()}
    assert report["streams"] == (8, 0, 1)
    assert report["in_apple_charts"] == (8, 3, 0)
    assert report["bpm"] == (8, 1, 1)
    assert report["danceability_pct"] == (8, 0, 1)


def test_correlation_and_regression_match_plain_python(catalog):
    pairs = [(120, 80), (99, 79), (130, 81), (130, 81), (88, 80)]
    xs, ys = zip(*pairs)
    corr = tracks.bpm_danceability_correlation(catalog).first()
    assert corr.pairs == 5
    assert math.isclose(corr.correlation, statistics.correlation(xs, ys), rel_tol=1e-9)
    fit = tracks.danceability_bpm_regression(catalog).first()
    slope, intercept = statistics.linear_regression(xs, ys)
    assert math.isclose(fit.slope, slope, rel_tol=1e-9)
    assert math.isclose(fit.intercept, intercept, rel_tol=1e-9)
    residual = sum((y - (intercept + slope * x)) ** 2 for x, y in pairs)
    total = sum((y - statistics.fmean(ys)) ** 2 for y in ys)
    assert math.isclose(fit.r2, 1 - residual / total, rel_tol=1e-9)


def test_equal_values_over_many_tasks_have_no_slope(spark):
    lines = spark.range(0, 44, 1, 4).selectExpr("id AS track_id", "'60' AS bpm", "string(id % 7) AS danceability_pct")
    assert tracks.bpm_danceability_correlation(lines).first().correlation is None
    assert tracks.danceability_bpm_regression(lines).first().slope is None


def test_zero_variance_gives_null(spark):
    flat = spark.createDataFrame([line(1, bpm="100", dance="5"), line(2, bpm="100", dance="6")], SCHEMA)
    assert tracks.bpm_danceability_correlation(flat).first().correlation is None
    fit = tracks.danceability_bpm_regression(flat).first()
    assert fit.rows == 2 and fit.slope is None and fit.intercept is None


def test_rename_refuses_clash(catalog):
    renamed = columns.rename_strict(catalog, {"artist_names": "artists"})
    assert renamed.columns[2] == "artists"
    with pytest.raises(columns.ColumnClashError):
        columns.rename_strict(catalog, {"artist_names": "track_name"})
    with pytest.raises(ValueError):
        columns.rename_strict(catalog, {"nope": "x"})


def test_split_parse_failures_is_complete(catalog):
    valid, rejected = tracks.split_parse_failures(catalog)
    assert valid.count() + rejected.count() == len(LINES)
    assert [r.track_id for r in rejected.collect()] == [4]


def test_explode_positions(catalog):
    rows = [tuple(r) for r in tracks.explode_credits(catalog).filter("track_id in (1, 5)").orderBy("track_id", "position").collect()]
    assert rows == [(1, 0, "A"), (1, 1, " B"), (5, 0, "B"), (5, 1, " B"), (5, 2, "")]


def test_typed_catalog(catalog):
    typed = {r.track_id: r for r in tracks.typed_catalog(catalog).collect()}
    assert 4 not in typed
    assert typed[1] == Row(track_id=1, track_name="Song", artists="A, B", streams=1000.0,
                           in_spotify_charts=3, in_apple_charts=0, in_deezer_charts=None, bpm=120, danceability=80)
