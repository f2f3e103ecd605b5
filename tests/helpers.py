"""Helpers for building test inputs and comparing results."""

from __future__ import annotations

import math
import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path
from typing import NamedTuple

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from gableflow.streaming.running import RunningJob, StreamRun

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": -1}


def utc_time(time_of_day: str, day: int = 15) -> datetime:
    """Return a UTC datetime on the given day of April 2024, e.g. `utc_time("10:30")`."""
    return datetime.fromisoformat(f"2024-04-{day} {time_of_day}").replace(tzinfo=UTC)


def write_csv_atomically(directory: Path, header: str, *lines: str) -> None:
    """Atomically add a CSV file to a streaming source directory."""
    directory.mkdir(parents=True, exist_ok=True)
    temp_file = directory / "_draft"
    temp_file.write_text(
        "".join(f"{line}\n" for line in (header, *lines)), encoding="utf-8"
    )
    temp_file.rename(directory / f"{uuid.uuid4().hex}.csv")


def delete_last_commit(run: StreamRun) -> None:
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    commits_dir = Path(run.checkpoint) / "query" / "commits"
    last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def count_state_rows(job: RunningJob) -> int:
    return sum(
        operator.numRowsTotal for operator in job.queries[0].lastProgress.stateOperators
    )


def collect_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as tuples, with timestamps in UTC regardless of the system time zone."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    utc_type = pa.timestamp("us", "UTC")
    columns = [
        column.cast(utc_type) if pa.types.is_timestamp(column.type) else column
        for column in table
    ]
    return list(zip(*[column.to_pylist() for column in columns]))


def row_counts(df: DataFrame) -> Counter:
    """Count the occurrences of each distinct row."""
    return Counter(
        tuple(tuple(value) if isinstance(value, list) else value for value in row)
        for row in collect_tuples(df)
    )


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


class StageMetrics(NamedTuple):
    """A stage's input record count (from files or cache) and shuffle write record count."""

    scanned: int
    shuffled: int


@contextmanager
def recorded_stages(spark: SparkSession) -> Iterator[list[StageMetrics]]:
    """Yield a list that is populated on exit with metrics for the stages run inside the block."""
    scala_context = spark.sparkContext._jsc.sc()
    first_stage_id = scala_context.dagScheduler().nextStageId()
    stages = []
    yield stages
    scala_context.listenerBus().waitUntilEmpty()
    for stage_id in range(first_stage_id, scala_context.dagScheduler().nextStageId()):
        if spark.sparkContext.statusTracker().getStageInfo(stage_id):
            stage = scala_context.statusStore().lastStageAttempt(stage_id)
            stages.append(
                StageMetrics(stage.inputRecords(), stage.shuffleWriteRecords())
            )


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        for table_path in Path(data_dir).glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            conn.sql(
                f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{file_pattern}')"
            )
        return pa.table(conn.sql(sql))


def assert_same_rows(
    actual: list[tuple], expected: list[tuple], tolerance: float = 1e-9
) -> None:
    """Assert that rows match in any order, comparing floats within a relative or absolute `tolerance`."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_row_sort_key), sorted(expected, key=_row_sort_key)
    ):
        assert actual_row == expected_row or _is_close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} != {expected_row}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    actual = df.toArrow()
    expected = run_sql(sql, data_dir)
    assert _describe_schema(actual.schema) == _describe_schema(expected.schema)
    assert_same_rows(collect_tuples(actual), collect_tuples(expected))


def _describe_schema(schema: pa.Schema) -> list[tuple[str, str]]:
    def describe_type(data_type: pa.DataType) -> str:
        if pa.types.is_list(data_type):
            return f"list of {describe_type(data_type.value_type)}"
        return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)

    return [(field.name, describe_type(field.type)) for field in schema]


def _row_sort_key(row: tuple) -> tuple:
    non_floats = [value for value in row if not isinstance(value, float)]
    return repr(
        [
            value.timestamp() if isinstance(value, datetime) else value
            for value in non_floats
        ]
    ), [value for value in row if isinstance(value, float)]


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, (tuple, list)):
        return len(actual) == len(expected) and all(
            _is_close(a, b, tolerance) for a, b in zip(actual, expected)
        )
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected
