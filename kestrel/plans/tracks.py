"""Catalogue jobs over a folder of tables: each takes ``(spark, tables_dir)``.

The raw catalogue is ``track_catalog``: every column but ``track_id`` is the
text of the export.  Jobs that write tables put them under the session's
shared checkpoint folder (see :mod:`kestrel.storage`).

The ``*_SQL`` constants state the same results in plain SQL over a view named
``track_catalog``; the test suite runs them in DuckDB and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.numbers import (
    integer_or_default,
    parse_scaled_number,
    parse_scaled_number_anchored,
    read_double,
    read_integer,
    strip_number_noise,
)
from kestrel.functions.text import trim_spaces
from kestrel.operators import columns, tracks
from kestrel.sources.tables import TRACK_CATALOG, read_table
from kestrel.storage import job_folder


def load_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, TRACK_CATALOG)


# Shared SQL fragments: the lenient stream value and strict integer reads.
_CLEAN = "regexp_replace(streams, '[^0-9A-Za-z.]', '', 'g')"
_LENIENT = (
    "TRY_CAST(NULLIF(regexp_extract({c}, '([0-9]*\\.?[0-9]+)', 1), '') AS DECIMAL(27,9))"
    " * CASE regexp_extract({c}, '([KMB])', 1) WHEN 'K' THEN 1000 WHEN 'M' THEN 1000000"
    " WHEN 'B' THEN 1000000000 ELSE 1 END"
)
LENIENT_VALUE_SQL = _LENIENT.format(c=_CLEAN)


def _int_sql(column: str, data_type: str = "BIGINT") -> str:
    return (
        f"CASE WHEN regexp_full_match({column}, '\\s*[+-]?[0-9]+\\s*') "
        f"THEN TRY_CAST(trim({column}, ' \t\n\r\f') AS {data_type}) END"
    )


def _penalized_sql(column: str) -> str:
    return f"coalesce(nullif({_int_sql(column)}, 0), 1000)"


def top_tracks_by_streams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagship: the five track and credit pairs with the most parsed streams."""
    return tracks.top_tracks_by_streams(load_catalog(spark, tables_dir))


TOP_TRACKS_BY_STREAMS_SQL = f"""
WITH v AS (
  SELECT trim(track_name, ' ') AS track_name, artist_names AS artists, {LENIENT_VALUE_SQL} AS v
  FROM track_catalog)
SELECT track_name, artists, CAST(SUM(v) AS DOUBLE) AS total_streams
FROM v WHERE v IS NOT NULL GROUP BY track_name, artists
ORDER BY total_streams DESC, track_name ASC NULLS LAST, artists ASC NULLS LAST LIMIT 5
"""


def top_tracks_by_streams_anchored(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same top five with the anchored parser, totals as bigint."""
    return tracks.top_tracks_by_streams(load_catalog(spark, tables_dir), anchored=True)


_ANCHORED_TEXT = "regexp_replace(streams, '[, ]', '', 'g')"
ANCHORED_VALUE_SQL = (
    f"TRY_CAST(TRY_CAST(NULLIF(regexp_extract({_ANCHORED_TEXT}, '^([0-9]*\\.?[0-9]+)([KMB]?)', 1), '')"
    f" AS DECIMAL(27,9)) * CASE regexp_extract({_ANCHORED_TEXT}, '^([0-9]*\\.?[0-9]+)([KMB]?)', 2)"
    " WHEN 'K' THEN 1000 WHEN 'M' THEN 1000000 WHEN 'B' THEN 1000000000 ELSE 1 END"
    " AS DECIMAL(38,9))"
)

TOP_TRACKS_BY_STREAMS_ANCHORED_SQL = f"""
WITH v AS (
  SELECT trim(track_name, ' ') AS track_name, artist_names AS artists,
         CAST(trunc({ANCHORED_VALUE_SQL}) AS BIGINT) AS v
  FROM track_catalog)
SELECT track_name, artists, CAST(SUM(v) AS BIGINT) AS total_streams
FROM v WHERE v IS NOT NULL GROUP BY track_name, artists
ORDER BY total_streams DESC, track_name ASC NULLS LAST, artists ASC NULLS LAST LIMIT 5
"""


def strip_number_noise_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per line: the stream text with all but ASCII letters, digits and dots removed."""
    return load_catalog(spark, tables_dir).select(
        "track_id", strip_number_noise("streams").alias("streams_str")
    )


STRIP_NUMBER_NOISE_SQL = f"SELECT track_id, {_CLEAN} AS streams_str FROM track_catalog"


def extract_number_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per line: first decimal number and first K/M/B suffix of the cleaned text."""
    return tracks.streams_parts(load_catalog(spark, tables_dir))


EXTRACT_NUMBER_PARTS_SQL = f"""
SELECT track_id, regexp_extract({_CLEAN}, '([0-9]*\\.?[0-9]+)', 1) AS num_part,
       regexp_extract({_CLEAN}, '([KMB])', 1) AS suffix
FROM track_catalog
"""


def parse_scaled_number_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per line: streams parsed with the lenient rule, as a double."""
    return load_catalog(spark, tables_dir).select(
        "track_id", parse_scaled_number("streams").alias("streams_value")
    )


PARSE_SCALED_NUMBER_SQL = (
    f"SELECT track_id, CAST({LENIENT_VALUE_SQL} AS DOUBLE) AS streams_value FROM track_catalog"
)


def parse_scaled_number_anchored_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per line: streams parsed with the anchored rule, truncated to a bigint."""
    return load_catalog(spark, tables_dir).select(
        "track_id", parse_scaled_number_anchored("streams").alias("streams_value")
    )


PARSE_SCALED_NUMBER_ANCHORED_SQL = (
    f"SELECT track_id, TRY_CAST(trunc({ANCHORED_VALUE_SQL}) AS BIGINT) AS streams_value "
    "FROM track_catalog"
)


def split_parse_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid and rejected lines from one read, written as two partitions of one table.

    The tagged lines are written once, partitioned by ``rejected``, so the
    valid table (``rejected=false``) and the quarantine (``rejected=true``)
    come out of a single pass.  Returns every line with its flag.
    """
    tagged = tracks.tag_stream_parse(load_catalog(spark, tables_dir))
    folder = job_folder(spark, "split_parse_failures")
    tagged.write.mode("overwrite").partitionBy("rejected").parquet(folder)
    back = spark.read.schema(tagged.schema).parquet(folder)
    return back.select("track_id", "streams", "streams_str", "streams_value", "rejected")


SPLIT_PARSE_FAILURES_SQL = f"""
SELECT track_id, streams, {_CLEAN} AS streams_str, CAST({LENIENT_VALUE_SQL} AS DOUBLE) AS streams_value,
       ({LENIENT_VALUE_SQL}) IS NULL AS rejected
FROM track_catalog
"""


def sum_by_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed streams summed per trimmed track name and raw credit, all groups."""
    return tracks.stream_totals(load_catalog(spark, tables_dir))


SUM_BY_KEYS_SQL = f"""
WITH v AS (
  SELECT trim(track_name, ' ') AS track_name, artist_names AS artists, {LENIENT_VALUE_SQL} AS v
  FROM track_catalog)
SELECT track_name, artists, CAST(SUM(v) AS DOUBLE) AS total_streams
FROM v WHERE v IS NOT NULL GROUP BY track_name, artists
"""


def derive_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every column, with track names trimmed and cleaned stream text added last."""
    return tracks.with_clean_streams(load_catalog(spark, tables_dir))


def rename_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rename the awkward raw headers, failing rather than creating a clash."""
    return columns.rename_strict(
        load_catalog(spark, tables_dir),
        {"artist_names": "artists", "danceability_pct": "danceability"},
    )


# Helper columns dropped before analysis.
HELPER_COLUMNS = (
    "valence_pct",
    "energy_pct",
    "acousticness_pct",
    "instrumentalness_pct",
    "liveness_pct",
    "speechiness_pct",
)


def drop_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The catalogue without the audio-feature helper columns."""
    return load_catalog(spark, tables_dir).drop(*HELPER_COLUMNS)


# SQL expressions reading the three chart ranks as bigints: the whole cell must be
# an optional sign and digits with optional surrounding white space.
CHART_RANK_EXPRESSIONS = [
    rf"try_cast(regexp_extract({c}, '^\\s*([+-]?[0-9]+)\\s*$', 1) AS BIGINT) AS {c}"
    for c in tracks.CHART_COLUMNS
]


def select_expressions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three chart ranks read as bigints through SQL expression strings."""
    return load_catalog(spark, tables_dir).selectExpr("track_id", *CHART_RANK_EXPRESSIONS)


SELECT_EXPRESSIONS_SQL = (
    "SELECT track_id, "
    + ", ".join(f"{_int_sql(c)} AS {c}" for c in tracks.CHART_COLUMNS)
    + " FROM track_catalog"
)


def filter_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines whose first-platform chart rank lies from 1 to 1000, both ends included."""
    catalog = load_catalog(spark, tables_dir)
    ranked = catalog.select("track_id", read_integer(tracks.FIRST_CHART).alias("rank"))
    return ranked.filter(F.col("rank").between(1, 1000))


FILTER_RANGE_SQL = f"""
SELECT track_id, rank FROM (SELECT track_id, {_int_sql('in_spotify_charts')} AS rank FROM track_catalog)
WHERE rank BETWEEN 1 AND 1000
"""


def cast_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank, bpm, danceability and energy read as numbers, NULL where unreadable."""
    return load_catalog(spark, tables_dir).select(
        "track_id",
        read_integer("in_spotify_charts").alias("in_spotify_charts"),
        read_integer("bpm", "int").alias("bpm"),
        read_integer("danceability_pct", "int").alias("danceability"),
        read_double("energy_pct").alias("energy"),
    )


def integer_or_default_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per line: streams as a plain integer, 0 when it is anything else."""
    return load_catalog(spark, tables_dir).select(
        "track_id", integer_or_default("streams").alias("streams_int")
    )


INTEGER_OR_DEFAULT_SQL = (
    f"SELECT track_id, coalesce({_int_sql('streams')}, 0) AS streams_int FROM track_catalog"
)


def penalize_unranked_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per line: the three chart ranks with uncharted (0, NULL, unreadable) as 1000."""
    return tracks.adjusted_ranks(load_catalog(spark, tables_dir))


PENALIZE_UNRANKED_SQL = (
    "SELECT track_id, "
    + ", ".join(f"{_penalized_sql(c)} AS {c}" for c in tracks.CHART_COLUMNS)
    + " FROM track_catalog"
)


def composite_rank_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per line: the sum of the three adjusted chart ranks."""
    rated = tracks.with_overall_rating(load_catalog(spark, tables_dir))
    return rated.select("track_id", "overall_chart_rating")


COMPOSITE_RANK_SQL = (
    "SELECT track_id, "
    + " + ".join(_penalized_sql(c) for c in tracks.CHART_COLUMNS)
    + " AS overall_chart_rating FROM track_catalog"
)


def trim_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per line: the track name with surrounding ASCII spaces removed."""
    return load_catalog(spark, tables_dir).select("track_id", trim_spaces("track_name").alias("track_name"))


TRIM_TEXT_SQL = "SELECT track_id, trim(track_name, ' ') AS track_name FROM track_catalog"


def explode_delimited(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per comma-separated piece of each credit, with its position."""
    return tracks.explode_credits(load_catalog(spark, tables_dir))


EXPLODE_DELIMITED_SQL = """
SELECT track_id, CAST(generate_subscripts(parts, 1) - 1 AS INTEGER) AS position, unnest(parts) AS artist
FROM (SELECT track_id, string_split(artist_names, ',') AS parts FROM track_catalog WHERE artist_names IS NOT NULL)
"""


def top_rows_by_streams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five lines with the most streams when only plain integers count."""
    return tracks.top_rows_by_streams(load_catalog(spark, tables_dir))


TOP_ROWS_BY_STREAMS_SQL = f"""
SELECT track_id, track_name, artist_names AS artists, coalesce({_int_sql('streams')}, 0) AS streams_int
FROM track_catalog ORDER BY streams_int DESC, track_id ASC LIMIT 5
"""


def best_chart_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five lines with the lowest sum of adjusted chart ranks."""
    return tracks.best_chart_rating(load_catalog(spark, tables_dir))


BEST_CHART_RATING_SQL = f"""
SELECT track_id, track_name, artist_names AS artists,
       {_penalized_sql('in_spotify_charts')} AS in_spotify_charts,
       {_penalized_sql('in_apple_charts')} AS in_apple_charts,
       {_penalized_sql('in_deezer_charts')} AS in_deezer_charts,
       {_penalized_sql('in_spotify_charts')} + {_penalized_sql('in_apple_charts')}
         + {_penalized_sql('in_deezer_charts')} AS overall_chart_rating
FROM track_catalog ORDER BY overall_chart_rating ASC, track_id ASC LIMIT 5
"""


def tracks_per_credit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per whole credit string, largest first."""
    return tracks.tracks_per_credit(load_catalog(spark, tables_dir))


TRACKS_PER_CREDIT_SQL = """
SELECT artist_names AS artists, COUNT(*) AS total FROM track_catalog GROUP BY artist_names
ORDER BY total DESC, artists ASC NULLS LAST
"""


def artist_chart_appearances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Charted lines (first-platform rank 1 to 1000) per individual artist."""
    return tracks.artist_chart_appearances(load_catalog(spark, tables_dir))


def _appearances_sql(rank_sql: str) -> str:
    return f"""
SELECT trim(artist, ' ') AS artist, COUNT(*) AS chart_appearances
FROM (SELECT unnest(string_split(artist_names, ',')) AS artist FROM track_catalog
      WHERE artist_names IS NOT NULL AND ({rank_sql}) BETWEEN 1 AND 1000)
GROUP BY 1 ORDER BY chart_appearances DESC, artist ASC
"""


ARTIST_CHART_APPEARANCES_SQL = _appearances_sql(_int_sql("in_spotify_charts"))


def artist_chart_appearances_penalized(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chart appearances per artist with uncharted ranks first turned into 1000."""
    return tracks.artist_chart_appearances(load_catalog(spark, tables_dir), penalized=True)


ARTIST_CHART_APPEARANCES_PENALIZED_SQL = _appearances_sql(_penalized_sql("in_spotify_charts"))


def danceable_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines with danceability above 79, highest bpm first."""
    return tracks.danceable_tracks(load_catalog(spark, tables_dir))


DANCEABLE_TRACKS_SQL = f"""
SELECT track_id, track_name, danceability, bpm FROM (
  SELECT track_id, track_name, {_int_sql('danceability_pct', 'INTEGER')} AS danceability,
         {_int_sql('bpm', 'INTEGER')} AS bpm FROM track_catalog)
WHERE danceability > 79 ORDER BY bpm DESC NULLS LAST, track_id ASC
"""


def artist_stream_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed streams and line count per individual artist."""
    return tracks.artist_stream_totals(load_catalog(spark, tables_dir))


ARTIST_STREAM_TOTALS_SQL = f"""
WITH v AS (
  SELECT track_id, artist_names, {LENIENT_VALUE_SQL} AS v FROM track_catalog),
names AS (
  SELECT DISTINCT track_id, v, trim(name, ' ') AS artist
  FROM (SELECT track_id, v, unnest(string_split(artist_names, ',')) AS name FROM v
        WHERE v IS NOT NULL AND artist_names IS NOT NULL)
  WHERE trim(name, ' ') <> '')
SELECT artist, COUNT(*) AS tracks, CAST(SUM(v) AS DOUBLE) AS total_streams
FROM names GROUP BY artist ORDER BY total_streams DESC, artist ASC
"""


def dedup_track_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One line per group of lines equal in every column but the id."""
    return tracks.dedup_lines(load_catalog(spark, tables_dir))


def catalog_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Empty and unreadable cells per typed column of the catalogue."""
    return tracks.quality_report(load_catalog(spark, tables_dir))


def bpm_danceability_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlation of tempo and danceability over the catalogue."""
    return tracks.bpm_danceability_correlation(load_catalog(spark, tables_dir))


def danceability_bpm_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares line predicting danceability from bpm."""
    return tracks.danceability_bpm_regression(load_catalog(spark, tables_dir))


def track_catalog_load(spark: SparkSession, csv_folder: str) -> DataFrame:
    """Load a catalogue export from a quoted CSV folder into a typed track table.

    Every line is typed once and written once, partitioned by ``rejected``:
    ``rejected=false`` is the track table, and ``rejected=true`` the quarantine
    of lines whose streams do not parse, with their raw and cleaned stream
    text.  Returns the track table as written.
    """
    from kestrel.sources.csv import read_quoted_csv

    texts = [F.col("streams").alias("streams_raw"), strip_number_noise("streams").alias("streams_str")]
    lines = tracks.typed_catalog(read_quoted_csv(spark, csv_folder), drop_unparsed=False, extra=texts)
    rejected = F.col("streams").isNull()
    typed = [c for c in lines.columns if c not in ("streams_raw", "streams_str")]
    table = lines.select(
        *typed,
        *[F.when(rejected, F.col(c)).alias(c) for c in ("streams_raw", "streams_str")],
        rejected.alias("rejected"),
    )
    folder = job_folder(spark, "track_catalog_load")
    table.write.partitionBy("rejected").parquet(folder)
    return spark.read.schema(table.schema).parquet(folder).filter(~F.col("rejected")).select(*typed)


def artist_collaborations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines shared by every two artists credited together."""
    return tracks.artist_collaborations(load_catalog(spark, tables_dir))


ARTIST_COLLABORATIONS_SQL = """
WITH names AS (
  SELECT DISTINCT track_id, trim(name, ' ') AS artist
  FROM (SELECT track_id, unnest(string_split(artist_names, ',')) AS name FROM track_catalog)
  WHERE trim(name, ' ') <> '')
SELECT a.artist AS artist_a, b.artist AS artist_b, COUNT(*) AS tracks
FROM names a JOIN names b ON a.track_id = b.track_id AND a.artist < b.artist
GROUP BY 1, 2 ORDER BY tracks DESC, artist_a, artist_b
"""


def artist_average_chart_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per individual artist: lines and mean adjusted chart rank, best first."""
    return tracks.artist_average_chart_rank(load_catalog(spark, tables_dir))


ARTIST_AVERAGE_CHART_RANK_SQL = f"""
WITH lines AS (
  SELECT track_id, artist_names,
         {_penalized_sql('in_spotify_charts')} + {_penalized_sql('in_apple_charts')}
          + {_penalized_sql('in_deezer_charts')} AS line_rank
  FROM track_catalog WHERE artist_names IS NOT NULL),
names AS (
  SELECT DISTINCT track_id, line_rank, trim(name, ' ') AS artist
  FROM (SELECT track_id, line_rank, unnest(string_split(artist_names, ',')) AS name FROM lines)
  WHERE trim(name, ' ') <> '')
SELECT artist, COUNT(*) AS lines, CAST(SUM(line_rank) AS DOUBLE) / (3 * COUNT(*)) AS mean_rank
FROM names GROUP BY artist ORDER BY mean_rank ASC, artist ASC
"""


def artist_release_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per individual artist and release year: lines and parsed streams."""
    return tracks.artist_release_years(load_catalog(spark, tables_dir))


ARTIST_RELEASE_YEARS_SQL = f"""
WITH v AS (
  SELECT track_id, artist_names, {_int_sql('released_year', 'INTEGER')} AS released_year,
         {LENIENT_VALUE_SQL} AS v
  FROM track_catalog WHERE artist_names IS NOT NULL),
names AS (
  SELECT DISTINCT track_id, released_year, v, trim(name, ' ') AS artist
  FROM (SELECT track_id, released_year, v, unnest(string_split(artist_names, ',')) AS name FROM v)
  WHERE trim(name, ' ') <> '')
SELECT artist, released_year, COUNT(*) AS tracks, CAST(SUM(v) AS DOUBLE) AS total_streams
FROM names WHERE released_year IS NOT NULL GROUP BY artist, released_year
ORDER BY artist, released_year
"""


def match_track_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One common id for the lines that spell the same track differently."""
    return tracks.match_spellings(load_catalog(spark, tables_dir))


def _folded_sql(column: str) -> str:
    spaces = r"[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+"
    return f"trim(regexp_replace(lower(nfc_normalize({column})), '{spaces}', ' ', 'g'), ' ')"


MATCH_TRACK_SPELLINGS_SQL = f"""
WITH cells AS (
  SELECT track_id, {_folded_sql('track_name')} AS title, string_split({_folded_sql('artist_names')}, ',') AS pieces
  FROM track_catalog),
named AS (
  SELECT track_id, title, list_sort(list_distinct([trim(p, ' ') FOR p IN pieces IF trim(p, ' ') <> ''])) AS names
  FROM cells)
SELECT track_id, min(track_id) OVER w AS same_as, count(*) OVER w AS lines
FROM named WHERE title <> '' AND len(names) > 0 WINDOW w AS (PARTITION BY title, names)
UNION ALL
SELECT track_id, track_id, 1 FROM named WHERE (title <> '' AND len(names) > 0) IS NOT TRUE
"""


def streams_chart_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the order of tracks by streams agrees with their order by chart rating."""
    return tracks.streams_chart_agreement(load_catalog(spark, tables_dir))


STREAMS_CHART_AGREEMENT_SQL = f"""
WITH v AS (
  SELECT {LENIENT_VALUE_SQL} AS v, {' + '.join(_penalized_sql(c) for c in tracks.CHART_COLUMNS)} AS rating
  FROM track_catalog),
p AS (
  SELECT rank() OVER (ORDER BY v DESC) + (count(*) OVER (PARTITION BY v) - 1) / 2.0 AS x,
         rank() OVER (ORDER BY rating) + (count(*) OVER (PARTITION BY rating) - 1) / 2.0 AS y
  FROM v WHERE v IS NOT NULL)
SELECT count(*) AS lines,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS rank_correlation
FROM p
"""
