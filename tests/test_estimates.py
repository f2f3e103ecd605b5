"""Test queries with no exact SQL equivalent against brute-force results on full tables."""

import math
import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from gableflow.plans.engagement import queries as engagement
from gableflow.plans.telemetry import queries as telemetry
from gableflow.plans.text import queries as text
from tests import brute_force
from tests.helpers import assert_same_rows, run_sql, collect_tuples


@pytest.fixture(params=["data_dir", "odd_dir", "empty_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def table(folder):
    return lambda name: pd.read_parquet(f"{folder}/{name}.parquet")


def approx_count(count: int):
    return pytest.approx(count, rel=0.05, abs=2)


def delays_since_posting(read_table) -> pd.DataFrame:
    first_posts = (
        read_table("video_posts").groupby("id", as_index=False)["post_time"].min()
    )
    joined = read_table("interactions").merge(
        first_posts, left_on="video_id", right_on="id"
    )
    return joined.assign(
        delay=(joined["event_time"] - joined["post_time"]).dt.total_seconds()
    ).query("delay >= 0")


def test_hourly_active_users(spark, folder):
    exact_sql = """SELECT date_trunc('hour', event_time), count(*), count(DISTINCT user_id), count(DISTINCT video_id)
               FROM interactions WHERE event_time IS NOT NULL GROUP BY 1 ORDER BY 1"""
    expected = [
        (hour, row_count, approx_count(users), approx_count(videos))
        for hour, row_count, users, videos in collect_tuples(run_sql(exact_sql, folder))
    ]
    assert (
        sorted(collect_tuples(engagement.hourly_active_users(spark, folder)))
        == expected
    )


def test_vocabulary_sizes(spark, folder, table):
    words_by_source = {}
    for source, content in table("documents")[["source", "text"]].itertuples(
        index=False
    ):
        words_by_source.setdefault(source, []).extend(
            re.findall("[^ \n\r]+", content or "")
        )
    expected = {
        source: [len(words), approx_count(len(set(words)))]
        for source, words in words_by_source.items()
        if words
    }
    assert {
        source: counts
        for source, *counts in collect_tuples(
            text.distinct_words_estimate(spark, folder)
        )
    } == expected


def test_reaction_delay_quantiles(spark, folder, table):
    groups = delays_since_posting(table).groupby("event", dropna=False)["delay"]
    delays = {
        None if pd.isna(event) else event: np.floor(values) for event, values in groups
    }
    estimates = collect_tuples(engagement.reaction_delay_quantiles(spark, folder))
    assert len(set(estimates)) == 3 * len(delays)
    for event, probability, count, estimate in estimates:
        assert count == len(delays[event]) and brute_force.is_quantile(
            estimate, delays[event], probability, 0.001
        )


def test_usage_quantiles(spark, folder, table):
    messages = table("usage_messages").drop_duplicates("message_id")
    valid_messages = messages.assign(
        value=pd.to_numeric(messages["reading"], errors="coerce")
    ).query("0 <= value <= 100")
    readings = {
        key: raw_values.map(float)
        for key, raw_values in valid_messages.groupby(["topic", "client_id"])["reading"]
    }
    estimates = collect_tuples(telemetry.usage_quantiles(spark, folder))
    assert len(set(estimates)) == 3 * len(readings)
    for topic, host, probability, count, estimate in estimates:
        assert count == len(readings[topic, host])
        assert brute_force.is_quantile(
            estimate, readings[topic, host], probability, 0.005
        )


@pytest.mark.parametrize("query", [telemetry.topic_publish, telemetry.metric_records])
def test_records_round_trip_percentages_exactly(spark, folder, query):
    complete_samples_sql = "FROM host_samples WHERE COLUMNS(*) IS NOT NULL"
    expected = Counter()
    for host, _, cpu_load, free_memory, total_memory in collect_tuples(
        run_sql(complete_samples_sql, folder)
    ):
        with np.errstate(all="ignore"):
            memory_percent = float(
                np.float64(total_memory - free_memory) / total_memory * 100
            )
        expected.update(
            [
                ("cpu-monitor", host, repr(cpu_load * 100)),
                ("mem-monitor", host, repr(memory_percent)),
            ]
        )

    records = collect_tuples(query(spark, folder))
    assert (
        Counter((topic, host, repr(float(value))) for topic, host, value, _ in records)
        == expected
    )
    assert all(
        percent == (float(value) if math.isfinite(float(value)) else None)
        for _, _, value, percent in records
    )


def test_video_reach_predictions(spark, folder, table):
    post_times = table("video_posts").groupby("id")["post_time"].min()
    eligible_ids = post_times[
        post_times + pd.Timedelta(hours=24) <= table("interactions")["event_time"].max()
    ].index.astype(int)
    delays = delays_since_posting(table)
    first_hour_events = delays.query("delay <= 3600")
    later_events = delays.query("3600 < delay <= 86400")
    events_by_type = [
        first_hour_events[first_hour_events["event"] == event_type]
        for event_type in ("Like", "Comment", "Forward")
    ]
    log_counts = np.log1p(
        [
            events["video_id"].value_counts().reindex(eligible_ids, fill_value=0)
            for events in (*events_by_type, later_events)
        ]
    ).T

    train_mask = np.array(
        [brute_force.id_hash(video_id) % 100 < 70 for video_id in eligible_ids]
    )
    expected = []
    if train_mask.any():
        weights = brute_force.fit(log_counts[train_mask, :3], log_counts[train_mask, 3])
        test_data = log_counts[~train_mask]
        expected = list(
            zip(
                eligible_ids[~train_mask].tolist(),
                test_data[:, 3],
                brute_force.predict(weights, test_data[:, :3]),
            )
        )
    assert_same_rows(
        collect_tuples(engagement.video_reach_regression(spark, folder)), expected
    )
