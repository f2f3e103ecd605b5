"""Test physical plans for scalability: column pruning, predicate pushdown, join strategy and shuffles."""

import re

import pytest

from gableflow.plans.engagement import queries as engagement
from gableflow.plans.housing import queries as housing
from gableflow.plans.telemetry import queries as telemetry
from gableflow.plans.text import queries as text
from gableflow.session import session_settings
from tests.helpers import NO_BROADCAST, row_counts, get_executed_plan

EXPECTED_COLUMNS_READ = {
    housing.train_test_split: {"id"},
    housing.bucketize: {"id", "bedroom_abv_gr"},
    housing.neighborhood_models: {
        "id",
        "neighborhood",
        "sale_price",
        *housing.AREA_COLUMNS,
    },
    engagement.heavy_videos: {"video_id"},
    engagement.reaction_delay_quantiles: {
        "video_id",
        "event",
        "event_time",
        "id",
        "post_time",
    },
    engagement.join_loss_report: {
        "user_id",
        "video_id",
        "event_time",
        "id",
        "post_time",
    },
    telemetry.host_silences: {"client_id", "sample_time"},
    telemetry.cpu_overload_spells: {"client_id", "sample_time", "cpu_load"},
    text.top_words: {"line"},
}

EXPECTED_SHUFFLE_COUNTS = {
    housing.cast_integers: 0,
    housing.min_max_scale: 0,
    housing.one_hot_encode: 0,
    housing.predict_holdout: 0,
    housing.errors_by_neighborhood: 1,
    engagement.windowed_count: 1,
    telemetry.metric_records: 0,
    text.top_words: 1,
    text.distinct_words_estimate: 1,
}


def name_of(query) -> str:
    return query.__name__


@pytest.mark.parametrize("query", EXPECTED_COLUMNS_READ, ids=name_of)
def test_plan_prunes_columns_and_does_not_force_broadcast(spark, odd_dir, query):
    with session_settings(
        spark, {**NO_BROADCAST, "spark.sql.maxMetadataStringLength": 10_000}
    ):
        plan = get_executed_plan(query(spark, odd_dir))
    assert (
        set(re.findall(r"(\w+):", " ".join(re.findall(r"ReadSchema: (.*)", plan))))
        == EXPECTED_COLUMNS_READ[query]
    )
    assert not re.search("Broadcast|CartesianProduct|BatchEvalPython", plan)


@pytest.mark.parametrize("query", EXPECTED_SHUFFLE_COUNTS, ids=name_of)
def test_plan_has_no_python_udfs_or_extra_shuffles(spark, odd_dir, query):
    plan = get_executed_plan(query(spark, odd_dir))
    assert plan.count("Exchange") == EXPECTED_SHUFFLE_COUNTS[query] and not re.search(
        "Python|Arrow|Pandas", plan
    )


def test_filters_are_pushed_down_to_scan(spark, odd_dir):
    assert "GreaterThanOrEqual(cpu_load,0.0)" in get_executed_plan(
        telemetry.cpu_overload_spells(spark, odd_dir)
    )


def test_join_loss_report_bounds_rows_sorted_per_task(spark, odd_dir, monkeypatch):
    expected = row_counts(engagement.join_loss_report(spark, odd_dir))
    monkeypatch.setattr(
        "gableflow.operators.joins._ROWS_PER_TASK",
        sum(row[-1] for row in expected) // 11 + 1,
    )
    with session_settings(spark, NO_BROADCAST):
        report_df = engagement.join_loss_report(spark, odd_dir)
        assert (
            re.findall(
                r"hashpartitioning\((?:video|user)_id.*?(\d+)\)",
                get_executed_plan(report_df),
            )
            == ["11"] * 3
        )
        assert row_counts(report_df) == expected
