"""Test that streaming sink tables stay consistent after batch replays and crashes."""

import shutil
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import raise_error

from gableflow.session import create_local_df
from gableflow.streaming.tables import BatchLog, UpsertTable
from tests.helpers import assert_same_rows, utc_time, collect_tuples


@pytest.fixture
def batch(spark):
    return lambda *rows: create_local_df(
        spark, rows, "key string, total bigint"
    ).coalesce(1)


def add_up(rows):
    return rows.groupBy("key").agg(F.sum("total").alias("total"))


def test_batch_log_commit_is_idempotent(spark, output, batch):
    log = BatchLog(spark, output)
    for batch_id in (0, 1, 1):
        log.commit(batch(("a", batch_id)), batch_id)
    assert_same_rows(collect_tuples(log.read()), [("a", 0, 0), ("a", 1, 1)])


def test_incomplete_commit_is_invisible_and_can_be_retried(
    spark, output, tmp_path, batch
):
    log = BatchLog(spark, output)
    log.commit(batch(("half written", 1)), 0)
    next(tmp_path.rglob("_SUCCESS")).unlink()
    with pytest.raises(PySparkException):
        log.commit(
            spark.range(1).select(raise_error("disk full").cast("string").alias("key")),
            0,
        )
    assert log.batch_ids() == []

    log.commit(batch(("whole", 1)), 0)
    assert collect_tuples(log.read()) == [("whole", 1, 0)]


def test_upsert_replaces_all_rows_for_matching_keys(spark, output, batch):
    table = UpsertTable(spark, output, ["key"])
    table.upsert(batch(("a", 1), ("a", 2), ("b", 3), (None, 4)), 0)
    table.upsert(batch(("a", 5), (None, 6), (None, 6)), 1)
    table.upsert(batch(), 2)
    assert_same_rows(
        collect_tuples(UpsertTable.open(spark, output).read()),
        [("a", 5), ("b", 3), (None, 6), (None, 6)],
    )
    assert table.read(as_of=0).count() == 4


def test_merge_is_idempotent_across_snapshots(spark, output, batch):
    table = UpsertTable(spark, output, ["key"], batches_per_snapshot=2)
    for batch_id in (0, 0, 1, 1, 2, 3, 4, 4):
        table.merge(batch((None, 1), (f"key {batch_id}", 1)), batch_id, add_up)

    assert_same_rows(
        collect_tuples(table.read()), [(None, 5), *[(f"key {i}", 1) for i in range(5)]]
    )
    assert table.changes.read([4]).count() == 2
    assert all(
        "snapshots/batch_id=3" in file or "changes/batch_id=4" in file
        for file in table.read().inputFiles()
    )


def test_snapshots_skip_closed_windows_and_superseded_files_can_be_deleted(
    spark, output
):
    table = UpsertTable(spark, output, ["hour"], batches_per_snapshot=2)
    for batch_id in range(7):
        open_windows = [
            (utc_time(f"{10 + batch_id}:00"), batch_id),
            (utc_time(f"{11 + batch_id}:00"), batch_id),
        ]
        table.upsert(
            create_local_df(spark, open_windows, "hour timestamp, total bigint"),
            batch_id,
        )
    assert [
        len(list(snapshot_dir.glob("*/segment=*")))
        for snapshot_dir in Path(output).glob("snapshots/*")
    ] == [3, 3, 3]

    superseded_paths = [Path(path.removeprefix("file:")) for path in table.superseded()]
    top_level_dirs = sorted(
        path.relative_to(output).parts[0] for path in superseded_paths
    )
    assert top_level_dirs == ["changes"] * 3 + ["manifests", "snapshots"]
    for path in superseded_paths:
        (shutil.rmtree if path.is_dir() else Path.unlink)(path)
    assert_same_rows(
        collect_tuples(table.read()),
        [(utc_time(f"{10 + hour}:00"), min(hour, 6)) for hour in range(8)],
    )
    assert_same_rows(
        collect_tuples(table.read(as_of=3)),
        [(utc_time(f"{10 + hour}:00"), min(hour, 3)) for hour in range(5)],
    )


def test_key_columns_cannot_change_after_table_creation(spark, output):
    with pytest.raises(FileNotFoundError):
        UpsertTable(spark, output, ["key"]).read()
    with pytest.raises(ValueError, match="has the keys"):
        UpsertTable(spark, output, ["total"])
