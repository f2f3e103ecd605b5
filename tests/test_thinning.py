from datetime import timedelta

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import date_trunc

from gableflow.streaming.thinning import (
    _iter_chunks,
    deduplicate_stream,
    period_extremes,
)
from tests.helpers import row_counts


@pytest.fixture(params=[1, 2**25], ids=["many chunks", "one chunk"])
def rows(spark, request, monkeypatch):
    monkeypatch.setattr("gableflow.streaming.thinning._CHUNK_BYTES", request.param)
    time_expr = "timestamp_seconds(nullif(id % 9001, 0)) time"
    return spark.range(0, 60_000, numPartitions=2).selectExpr(
        "string(nullif(id % 3, 0)) key", time_expr
    )


def test_removes_duplicates_across_chunks_and_tasks(rows):
    assert row_counts(deduplicate_stream(rows, "time", None)) == row_counts(
        rows.na.drop(subset=["time"]).distinct()
    )


def test_period_extremes_preserves_min_and_max_time_per_key_and_period(rows):
    def get_hourly_bounds(df):
        return row_counts(
            df.groupBy("key", date_trunc("hour", "time")).agg(
                F.min("time"), F.max("time")
            )
        )

    downsampled_df = period_extremes(rows, "key", "time", timedelta(hours=1))
    assert (
        get_hourly_bounds(downsampled_df) == get_hourly_bounds(rows)
        and downsampled_df.count() < 200
    )


def test_iter_chunks_limits_chunk_size_and_preserves_row_count():
    batch = pa.record_batch({"key": pa.array(range(10_000))})
    chunks = list(_iter_chunks([batch] * 1000))
    assert (
        sum(map(len, chunks)) == 10**7
        and max(chunk.nbytes for chunk in chunks) < 5 * 2**20
    )
