"""The physical plans have the shape the jobs are designed for."""

from __future__ import annotations

import contextlib
import io
import os

import pytest

from kestrel.plans import orders, people, tracks, udfs


def formatted(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.01")


BUILT_IN_ONLY = [
    tracks.top_tracks_by_streams,
    tracks.top_tracks_by_streams_anchored,
    tracks.best_chart_rating,
    tracks.artist_chart_appearances,
    tracks.artist_stream_totals,
    tracks.catalog_quality_report,
    tracks.danceability_bpm_regression,
    orders.customer_order_summary,
    orders.parse_orders,
    orders.approx_distinct_customers,
    orders.order_amount_quantiles,
    orders.late_message_report,
    orders.consumer_group_lag,
]


@pytest.mark.parametrize("job", BUILT_IN_ONLY, ids=[j.__name__ for j in BUILT_IN_ONLY])
def test_no_python_in_the_plan(spark, tables, job):
    plan = formatted(job(spark, tables))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_user_functions_run_arrow_batched(spark, tables):
    for job in (udfs.udf_typed, udfs.udf_default_string):
        plan = formatted(job(spark, tables))
        assert "ArrowEvalPython" in plan and "BatchEvalPython" not in plan


TOP_K = [
    tracks.top_tracks_by_streams,
    tracks.top_tracks_by_streams_anchored,
    tracks.top_rows_by_streams,
    tracks.best_chart_rating,
    orders.approx_top_customers,
    people.first_rows,
]


@pytest.mark.parametrize("job", TOP_K, ids=[j.__name__ for j in TOP_K])
def test_top_k_without_full_sort(spark, tables, job):
    plan = formatted(job(spark, tables))
    assert "TakeOrderedAndProject" in plan


def test_columns_pruned_and_filters_pushed(spark, tables):
    plan = formatted(people.filter_threshold(spark, tables))
    assert "PushedFilters: [IsNotNull(age), GreaterThan(age,25)]" in plan
    plan = formatted(tracks.top_tracks_by_streams(spark, tables))
    assert "ReadSchema: struct<track_name:string,artist_names:string,streams:string>" in plan
    plan = formatted(orders.amount_by_customer(spark, tables))
    assert "ReadSchema: struct<value:binary,topic:string,partition:int,offset:bigint>" in plan


@pytest.mark.parametrize("job", [tracks.top_tracks_by_streams, tracks.artist_stream_totals, tracks.sum_by_keys])
def test_parser_not_repeated_in_a_filter(spark, tables, job):
    plan = formatted(job(spark, tables))
    conditions = [line for line in plan.splitlines() if line.startswith("Condition")]
    assert not any("regexp" in line for line in conditions)


def test_running_totals_never_window_the_whole_table(spark, tables):
    plan = formatted(orders.running_order_stats(spark, tables))
    windows = [line for line in plan.splitlines() if line.startswith("Arguments: SinglePartition")]
    # Only the small per-range table is gathered; the rows are windowed per range.
    assert len(windows) == 1
    assert "hashpartitioning(_range" in plan


def test_copies_combined_before_the_shuffle(spark, tables):
    plan = formatted(orders.customer_order_summary(spark, tables))
    assert plan.count("partial_first") >= 1 and plan.count("partial_count") >= 1
    plan = formatted(tracks.dedup_track_catalog(spark, tables))
    assert "partial_min" in plan and "partial_count" in plan


@pytest.mark.parametrize("job", [orders.key_payload_mismatch, orders.approx_distinct_customers, orders.customer_order_summary])
def test_payload_parsed_once(spark, tables, job):
    plan = formatted(job(spark, tables))
    physical = plan.split("\n\n")[0]
    details = plan[len(physical):]
    # Each plan node lists its expressions once in the details; one node parses.
    nodes_parsing = [block for block in details.split("\n\n") if "from_json(" in block]
    assert len(nodes_parsing) == 1


def test_copies_removed_by_hash_aggregation(spark, tables):
    from kestrel.operators import orders as order_ops

    messages = orders.load_messages(spark, tables)
    for df in (
        order_ops.tag_order_records(messages),
        order_ops.distinct_envelopes(messages),
        order_ops.key_payload_mismatch(messages),
        order_ops.order_records(messages, with_key=True),
        orders.customer_order_summary(spark, tables),
    ):
        plan = formatted(df)
        assert "SortAggregate" not in plan and "HashAggregate" in plan
