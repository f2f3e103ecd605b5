"""Test gap detection, run detection and running maxima against a sequential scan of each timeline."""

import random
from datetime import timedelta
from itertools import accumulate, pairwise

import pytest
from pyspark.sql.functions import col

from gableflow.operators.timelines import find_gaps, exclusive_running_max, find_runs
from gableflow.session import create_local_df
from tests.helpers import assert_same_rows, utc_time, collect_tuples

LIMIT = timedelta(seconds=10)


@pytest.fixture(scope="module")
def timelines():
    """Generate timelines for hosts that are never, sometimes, mostly and always high, with intervals around LIMIT."""
    rng = random.Random(5)
    timelines_by_host = {}
    for host, high_probability in enumerate([0.0, 0.5, 0.98, 1.0]):
        intervals = rng.choices(
            [0.001, 2, 10, 10.001, 300], weights=[20, 200, 40, 1, 1], k=1500
        )
        times = [
            utc_time("09:00") + timedelta(seconds=elapsed)
            for elapsed in accumulate(intervals)
        ]
        timelines_by_host[host] = [
            (time, int(rng.random() < high_probability)) for time in times
        ]
    return timelines_by_host


@pytest.fixture(scope="module")
def samples(spark, timelines):
    rows = [
        (host, *sample) for host, timeline in timelines.items() for sample in timeline
    ]
    return create_local_df(
        spark, rows, "host int, time timestamp, high int"
    ).repartition(5)


def test_find_gaps_matches_sequential_scan(samples, timelines):
    max_time = max(timeline[-1][0] for timeline in timelines.values())
    candidates = [
        (host, start, end, False)
        for host, timeline in timelines.items()
        for (start, _), (end, _) in pairwise(timeline)
    ]
    candidates += [
        (host, timeline[-1][0], max_time, True) for host, timeline in timelines.items()
    ]
    expected = [gap for gap in candidates if gap[2] - gap[1] > LIMIT]
    assert_same_rows(
        collect_tuples(find_gaps(samples.union(samples), "host", "time", LIMIT)),
        expected,
    )


def test_runs_are_merged_across_blocks(samples, timelines):
    expected = []
    for host, timeline in timelines.items():
        runs = [[]]
        for time, is_high in timeline:
            if not is_high or (runs[-1] and time - runs[-1][-1] > LIMIT):
                runs.append([])
            if is_high:
                runs[-1].append(time)
        expected += [
            (host, times[0], times[-1], len(times), len(times))
            for times in runs
            if times
        ]

    assert max(end - start for _, start, end, _, _ in expected) > timedelta(minutes=10)
    assert_same_rows(
        collect_tuples(
            find_runs(samples, "host", "time", "high", col("high") == 1, LIMIT)
        ),
        expected,
    )


def test_exclusive_running_max_propagates_across_blocks(spark):
    rows = [
        (-5, None),
        (-1, 3),
        (0, 7),
        (0, 2),
        (1, 4),
        (2**16, 9),
        (2**16 + 1, None),
        (2**40, 1),
        (None, 99),
    ]
    result_df = exclusive_running_max(
        create_local_df(spark, rows, "step long, value int"), "step", col("value")
    )
    assert dict(result_df.collect()) == {
        -5: None,
        -1: None,
        0: 3,
        1: 7,
        2**16: 7,
        2**16 + 1: 9,
        2**40: 9,
    }
