"""Each job with a SQL statement of its result gives the same rows as DuckDB does."""

from __future__ import annotations

import os

import pytest

from kestrel.plans import orders, people, tracks
from oracle import assert_same

CASES = [
    (tracks.top_tracks_by_streams, tracks.TOP_TRACKS_BY_STREAMS_SQL, True),
    (tracks.top_tracks_by_streams_anchored, tracks.TOP_TRACKS_BY_STREAMS_ANCHORED_SQL, True),
    (tracks.strip_number_noise_job, tracks.STRIP_NUMBER_NOISE_SQL, False),
    (tracks.extract_number_parts, tracks.EXTRACT_NUMBER_PARTS_SQL, False),
    (tracks.parse_scaled_number_job, tracks.PARSE_SCALED_NUMBER_SQL, False),
    (tracks.parse_scaled_number_anchored_job, tracks.PARSE_SCALED_NUMBER_ANCHORED_SQL, False),
    (tracks.split_parse_failures, tracks.SPLIT_PARSE_FAILURES_SQL, False),
    (tracks.sum_by_keys, tracks.SUM_BY_KEYS_SQL, False),
    (tracks.select_expressions, tracks.SELECT_EXPRESSIONS_SQL, False),
    (tracks.filter_range, tracks.FILTER_RANGE_SQL, False),
    (tracks.integer_or_default_job, tracks.INTEGER_OR_DEFAULT_SQL, False),
    (tracks.penalize_unranked_job, tracks.PENALIZE_UNRANKED_SQL, False),
    (tracks.composite_rank_job, tracks.COMPOSITE_RANK_SQL, False),
    (tracks.trim_text, tracks.TRIM_TEXT_SQL, False),
    (tracks.explode_delimited, tracks.EXPLODE_DELIMITED_SQL, False),
    (tracks.top_rows_by_streams, tracks.TOP_ROWS_BY_STREAMS_SQL, True),
    (tracks.best_chart_rating, tracks.BEST_CHART_RATING_SQL, True),
    (tracks.tracks_per_credit, tracks.TRACKS_PER_CREDIT_SQL, True),
    (tracks.artist_chart_appearances, tracks.ARTIST_CHART_APPEARANCES_SQL, True),
    (tracks.artist_chart_appearances_penalized, tracks.ARTIST_CHART_APPEARANCES_PENALIZED_SQL, True),
    (tracks.danceable_tracks, tracks.DANCEABLE_TRACKS_SQL, True),
    (tracks.artist_stream_totals, tracks.ARTIST_STREAM_TOTALS_SQL, True),
    (tracks.artist_average_chart_rank, tracks.ARTIST_AVERAGE_CHART_RANK_SQL, True),
    (tracks.artist_release_years, tracks.ARTIST_RELEASE_YEARS_SQL, True),
    (tracks.artist_collaborations, tracks.ARTIST_COLLABORATIONS_SQL, True),
    (tracks.match_track_spellings, tracks.MATCH_TRACK_SPELLINGS_SQL, False),
    (tracks.streams_chart_agreement, tracks.STREAMS_CHART_AGREEMENT_SQL, False),
    (people.sql_over_view, people.SQL_OVER_VIEW_SQL, False),
    (people.select_columns, people.SELECT_COLUMNS_SQL, False),
    (people.filter_threshold, people.FILTER_THRESHOLD_SQL, False),
    (people.count_by_key, people.COUNT_BY_KEY_SQL, False),
    (people.first_rows, people.FIRST_ROWS_SQL, True),
    (people.map_values, people.MAP_VALUES_SQL, False),
    (orders.late_message_report, orders.LATE_MESSAGE_REPORT_SQL, False),
    (orders.partition_offset_summary, orders.PARTITION_OFFSET_SUMMARY_SQL, False),
    (orders.dedup_replayed_messages, orders.DEDUP_REPLAYED_MESSAGES_SQL, False),
    (orders.consumer_group_lag, orders.CONSUMER_GROUP_LAG_SQL, False),
    (orders.consumer_group_rewinds, orders.CONSUMER_GROUP_REWINDS_SQL, False),
    (orders.resume_from_committed_offsets, orders.RESUME_FROM_COMMITTED_OFFSETS_SQL, False),
]


@pytest.mark.parametrize("job, sql, ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_sql(spark, data_root, job, sql, ordered, scale):
    tables = os.path.join(data_root, scale)
    assert_same(job(spark, tables), sql, tables, ordered=ordered)
