"""Shared fixtures: a Spark session and directories of standard, edge-case and empty tables."""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from gableflow.session import build_session
from gableflow.streaming.running import StreamRun

pytest.register_assert_rewrite("tests.helpers")

# Non-nullable columns by table.
NON_NULL_COLUMNS = {
    "house_sales": ["id"],
    "unpriced_houses": ["id"],
    "interactions": ["batch_no"],
    "video_posts": ["batch_no"],
    "user_profiles": [],
    "user_profiles_later": [],
    "csv_lines": ["file_id", "feed", "line_no", "line"],
    "host_samples": ["client_id", "sample_time"],
    "usage_messages": ["message_id", "topic", "sent_time"],
    "article_lines": ["file_id", "line_no", "line"],
    "documents": ["doc_id"],
}
TABLES_ALLOWING_DUPLICATES = {
    "interactions",
    "video_posts",
    "user_profiles",
    "host_samples",
    "usage_messages",
}
HOT_KEYS = {
    "house_sales": ["neighborhood"],
    "interactions": ["user_id", "video_id"],
    "video_posts": ["id"],
    "host_samples": ["client_id"],
    "documents": ["source"],
}


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Copy the smallest dataset, injecting random nulls, duplicates and skew (a hot key in a third of the rows)."""
    source_dir = Path(os.environ["TEST_DATA_DIR"]) / "sf0.001"
    output_dir = tmp_path_factory.mktemp("odd")
    rng = np.random.default_rng(7)
    for name, non_null_cols in NON_NULL_COLUMNS.items():
        table = pq.read_table(source_dir / f"{name}.parquet").combine_chunks()
        if name == "usage_messages":
            # Duplicate messages must stay identical, so deduplicate here and add duplicates after injecting nulls.
            table = table.take(np.unique(table["message_id"], return_index=True)[1])
        columns = dict(zip(table.column_names, table.columns))
        for key in HOT_KEYS.get(name, []):
            columns[key] = pc.if_else(
                rng.random(len(table)) < 1 / 3, pc.min(columns[key]), columns[key]
            )
        null_fraction = 0.3 / len(columns)
        for column in [column for column in columns if column not in non_null_cols]:
            columns[column] = pc.if_else(
                rng.random(len(table)) < null_fraction, None, columns[column]
            )
        duplicate_indices = rng.integers(
            len(table),
            size=len(table) // 5 if name in TABLES_ALLOWING_DUPLICATES else 0,
        )
        row_indices = rng.permutation(
            np.concatenate([np.arange(len(table)), duplicate_indices])
        )
        pq.write_table(
            pa.table(columns).take(row_indices), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


@pytest.fixture(scope="session")
def empty_dir(data_dir, tmp_path_factory) -> str:
    """Write empty tables, each as a Parquet directory rather than a single file."""
    output_dir = tmp_path_factory.mktemp("empty")
    for name in NON_NULL_COLUMNS:
        (output_dir / f"{name}.parquet").mkdir()
        schema = pq.read_schema(Path(data_dir) / f"{name}.parquet")
        pq.write_table(
            schema.empty_table(), output_dir / f"{name}.parquet" / "part-0.parquet"
        )
    return str(output_dir)


@pytest.fixture
def run(tmp_path) -> StreamRun:
    return StreamRun(str(tmp_path / "checkpoint"), state_partitions=2)


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")
