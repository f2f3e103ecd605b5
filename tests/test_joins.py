"""Test that lookup and interval joins match a plain join regardless of salting."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    bit_xor,
    col,
    desc,
    expr,
    lit,
    repeat,
    spark_partition_id,
    xxhash64,
)

from gableflow.operators.joins import LookupTable, lookup, measured_bytes
from gableflow.operators.salting import KeyHistogram, SaltingPlan
from gableflow.session import session_settings
from gableflow.streaming.interval_join import IntervalJoin, JoinSide
from tests.helpers import row_counts, get_executed_plan


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame where a third of the rows are duplicates with key 0 and a tenth of the rest have null keys."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 10 > 0 THEN id % 500 END"
    return spark.range(0, 30_000, numPartitions=64).selectExpr(
        f"{key_expr} user", "IF(id % 3 = 0, 0, id) payload"
    )


@pytest.fixture(scope="module")
def table(spark):
    return spark.range(600).selectExpr(
        "nullif(id % 400, 7) known", "concat('row ', id) label"
    )


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize(
    "limit, strategy", [(2**20, "BroadcastHashJoin"), (1000, "SortMergeJoin")]
)
def test_lookup_broadcasts_only_within_size_threshold(
    skewed, table, how, limit, strategy
):
    joined_df = lookup(skewed, table, {"user": "known"}, how, broadcast_bytes=limit)
    assert row_counts(joined_df) == row_counts(
        skewed.join(table, col("user") == col("known"), how)
    )
    assert strategy in get_executed_plan(joined_df)


def test_join_batch_prefilters_lookup_before_shuffle_and_reuses_measured_size(
    spark, skewed, caplog, monkeypatch
):
    large_df = spark.range(200_000).selectExpr("id known", "concat('row ', id) label")
    lookup_table = LookupTable(large_df, ["known"], broadcast_bytes=1000)
    assert "shuffled instead of broadcast" in caplog.text
    monkeypatch.delattr("gableflow.operators.joins.measured_bytes")
    with session_settings(spark, {"spark.sql.adaptive.enabled": False}):
        joined_df = lookup_table.join_batch(skewed, ["user"]).withColumn(
            "task", spark_partition_id()
        )
        rows = joined_df.collect()

    def get_shuffle_record_counts(node):
        if node.nodeName() == "Exchange":
            return [node.metrics().apply("shuffleRecordsWritten").value()]
        return [
            count
            for i in range(node.children().size())
            for count in get_shuffle_record_counts(node.children().apply(i))
        ]

    assert (
        get_shuffle_record_counts(joined_df._jdf.queryExecution().executedPlan())[1]
        < 1000
    )
    assert len(rows) == skewed.dropna().count() and all(
        row.label == f"row {row.user}" for row in rows
    )
    assert len({row.task for row in rows if row.user == 0}) >= 4


@pytest.mark.parametrize(
    "keys, unique, strategy",
    [
        (400, True, "ShuffledHashJoin"),
        (20_000, True, "SortMergeJoin"),
        (400, False, "SortMergeJoin"),
    ],
)
def test_shuffled_hash_join_requires_much_smaller_table_with_unique_keys(
    spark, skewed, keys, unique, strategy
):
    lookup_df = spark.range(keys).selectExpr(
        "nullif(id, 7) known", "concat('row ', id) label"
    )
    joined_df = lookup(
        skewed, lookup_df, {"user": "known"}, "left", broadcast_bytes=0, unique=unique
    )
    assert row_counts(joined_df) == row_counts(
        skewed.join(lookup_df, col("user") == col("known"), "left")
    )
    assert strategy in get_executed_plan(joined_df)


@pytest.mark.parametrize("size", [0, 1, 5, 700])
def test_join_batch_handles_null_and_duplicate_keys_at_any_batch_size(
    spark, table, size
):
    batch_df = spark.range(size).selectExpr("nullif(id % 450, 3) user")
    joined_df = LookupTable(table, ["known"], broadcast_bytes=0).join_batch(
        batch_df, ["user"]
    )
    assert row_counts(joined_df) == row_counts(
        batch_df.join(table, col("user") == col("known"))
    )


def test_measured_bytes_uses_decoded_string_size(spark, output):
    spark.range(1000).select(repeat(lit("é"), 5000).alias("name")).write.parquet(output)
    assert measured_bytes(spark.read.parquet(output)) > 10_000_000


def test_salting_distributes_duplicate_hot_key_rows(skewed):
    salting_plan = SaltingPlan.measure(skewed, ["user"])
    max_bucket_size = (
        salting_plan.cut(skewed, ["user"])
        .rows.groupBy("user", "_slice")
        .count()
        .agg(F.max("count"))
        .first()[0]
    )
    assert len(salting_plan.hot) == 2 and max_bucket_size < 30_000 / 8


@pytest.mark.parametrize("buckets", [1, 50, None])
def test_hot_key_detection_is_independent_of_histogram_bucket_count(skewed, buckets):
    histogram = KeyHistogram.measure(skewed, ["user"], buckets)
    assert histogram.total_rows == 30_000
    assert SaltingPlan.measure(
        skewed, ["user"], histogram=histogram
    ) == SaltingPlan.measure(skewed, ["user"])


def test_salting_is_deterministic_when_task_retry_reorders_rows(skewed):
    def count_salted_rows(sort_order):
        return row_counts(
            SaltingPlan(5).cut(skewed.sortWithinPartitions(sort_order), ["user"]).rows
        )

    assert count_salted_rows(asc("payload")) == count_salted_rows(desc("payload"))


def test_small_input_has_no_hot_keys(spark):
    assert not SaltingPlan.measure(spark.range(3), ["id"]).hot


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_handles_hot_key_on_both_sides(spark, how):
    left_df = spark.range(2100).selectExpr("IF(id < 2000, 0, id) user", "id a")
    right_df = spark.range(3050).selectExpr("IF(id < 3000, 0, id - 1000) known", "id b")
    checksum_exprs = [
        F.count("*").alias("rows"),
        bit_xor(xxhash64("a", "b")).alias("pairs"),
    ]
    salted_df = lookup(left_df, right_df, {"user": "known"}, how, broadcast_bytes=0)
    expected_df = left_df.join(right_df, col("user") == col("known"), how)
    assert row_counts(salted_df.agg(*checksum_exprs)) == row_counts(
        expected_df.agg(*checksum_exprs)
    )


def test_lookup_rejects_full_join_and_mismatched_key_types(skewed, table):
    with pytest.raises(ValueError):
        lookup(skewed, table, {"user": "known"}, "full")
    with pytest.raises(TypeError):
        lookup(skewed, table, {"user": "label"})


@pytest.mark.parametrize("base", [1, 3])
def test_interval_join_matches_plain_range_join(spark, skewed, base):
    events_df = skewed.selectExpr(
        "user", "timestamp_seconds(payload % 97 * 10 - 300) at"
    ).filter("payload % 7 = 0")
    anchors_df = spark.range(900).selectExpr(
        "nullif(id % 300, 5) owner", "timestamp_seconds(id % 600 - 360) since"
    )
    interval_join = IntervalJoin(
        JoinSide(
            events_df, "user", "at", SaltingPlan.measure(events_df, ["user"], base)
        ),
        JoinSide(anchors_df, "owner", "since", SaltingPlan(base)),
        timedelta(minutes=1),
    )
    join_condition = expr(
        "user = owner AND at BETWEEN since AND since + INTERVAL 1 MINUTE"
    )
    assert row_counts(interval_join.pairs()) == row_counts(
        events_df.join(anchors_df, join_condition)
    )
    assert row_counts(interval_join.unmatched_anchors()) == row_counts(
        anchors_df.join(events_df, join_condition, "left_anti")
    )
