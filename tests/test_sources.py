"""Test file sources, databases and shared storage. All data is synthetic; malformed records are intentional."""

import uuid
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException

from gableflow import storage
from gableflow.plans.engagement.feeds import INTERACTIONS
from gableflow.plans.engagement.profiles import read_profiles
from gableflow.plans.housing.sales import read_houses
from gableflow.session import parse_size, session_settings, create_local_df
from gableflow.sources.archives import unpack_csv
from gableflow.sources.csv import parse_lines, read_csv_lines
from gableflow.sources.partitioning import repartition_for_parallelism
from tests.helpers import (
    assert_same_rows,
    utc_time,
    write_csv_atomically,
    get_executed_plan,
    collect_tuples,
)


def test_csv_fields_are_unquoted_but_not_trimmed_or_cast(spark, tmp_path):
    expected_by_line = {
        '007,"Doe, \\"J\\"", 31,NA': ("007", 'Doe, "J"', " 31", "NA"),
        '#1,"",': ("#1", None, None, None),
        "2,名前,3,f,extra": ("2", "名前", "3", "f"),
        "id,name,age,gender": ("id", "name", "age", "gender"),
    }
    write_csv_atomically(tmp_path, "id,name,age,gender", "", "   ", *expected_by_line)
    write_csv_atomically(tmp_path, "id,name,age,gender")
    assert_same_rows(
        collect_tuples(read_profiles(spark, str(tmp_path))),
        list(expected_by_line.values()),
    )


def test_malformed_lines_are_flagged_and_keep_valid_fields(spark, tmp_path):
    event_time = utc_time("10:00")
    expected_by_line = {
        '+1,2,"a,b",2024-04-15 10:00:00': (1, 2, "a,b", event_time, False),
        ",,,": (None, None, None, None, False),
        '"1","",Like ,': (1, None, "Like ", None, False),
        " 1,2,Like,2024-04-15 10:00:00": (None, 2, "Like", event_time, True),
        "1,2,Like,2024-02-30 10:00:00": (1, 2, "Like", None, True),
        "1,2,Like,2024-04-15 10:00:00,": (1, 2, "Like", event_time, True),
        "1,2": (1, 2, None, None, True),
        "a,b,c,d": (None, None, "c", None, True),
    }
    write_csv_atomically(tmp_path, "a,b,c,d", *expected_by_line, "", "  ")
    parsed_df = parse_lines(read_csv_lines(spark, str(tmp_path)), INTERACTIONS.schema)
    assert_same_rows(
        collect_tuples(parsed_df),
        [(*row, line) for line, row in expected_by_line.items()],
    )


def test_detects_parquet_with_two_partition_columns(spark, output):
    rows = [(1, 5, "Like", utc_time("10:00")), (2, 6, "Comment", None)]
    create_local_df(spark, rows, INTERACTIONS.schema).write.partitionBy(
        "event", "video_id"
    ).parquet(output)
    assert_same_rows(collect_tuples(INTERACTIONS.read(spark, output)), rows)
    with pytest.raises(ValueError, match="not a csv file"):
        INTERACTIONS.read(spark, f"csv::{output}")


def test_rejects_missing_columns_and_nested_directories(spark, tmp_path):
    spark.range(1).toDF("user_id").write.parquet(str(tmp_path / "narrow"))
    write_csv_atomically(tmp_path / "nested" / "short", "userId,videoId", "1,2")
    expected_errors = {
        "narrow": "lacks the columns",
        "nested/short": "lacks some",
        "nested": "subfolders",
    }
    for input_dir, message in expected_errors.items():
        with pytest.raises(ValueError, match=message):
            INTERACTIONS.read(spark, str(tmp_path / input_dir))


def test_archived_lines_round_trip_through_csv_files(spark):
    lines = [' a,"b\\"c" ', "#no comment", '"unclosed', "\\", "é\t,", "h1,h2", "\x00,"]
    archive_df = create_local_df(
        spark, enumerate(["h1,h2", *lines], start=1), "line_no int, line string"
    )
    assert_same_rows(
        collect_tuples(read_csv_lines(spark, unpack_csv(archive_df, "h1,h2"))),
        [(line,) for line in lines],
    )


def test_read_houses_accepts_camel_case_headers(spark, tmp_path):
    write_csv_atomically(
        tmp_path,
        "Id,1stFlrSF,2ndFlrSF,3SsnPorch,Exterior1st,MSSubClass,Notes",
        "4,856,NA,0,brick,60,x",
    )
    houses_df = read_houses(spark, str(tmp_path))
    expected_columns = [
        "id",
        "first_flr_sf",
        "second_flr_sf",
        "three_ssn_porch",
        "exterior1st",
        "ms_sub_class",
        "Notes",
    ]
    assert houses_df.columns == expected_columns and collect_tuples(houses_df) == [
        (4, "856", "NA", "0", "brick", "60", "x")
    ]


@pytest.mark.parametrize(
    "rows, files, is_spread",
    [(200_000, 1, True), (10, 1, False), (200_000, 256, False)],
)
def test_repartitions_only_large_tables_with_few_files(
    spark, output, rows, files, is_spread
):
    spark.range(0, rows, numPartitions=files).selectExpr(
        "xxhash64(id) id"
    ).write.parquet(output)
    assert (
        "Exchange"
        in get_executed_plan(
            repartition_for_parallelism(spark.read.parquet(output), "id")
        )
    ) == is_spread


@pytest.fixture
def database(spark, tmp_path):
    """Return the JDBC URL of an empty in-memory Derby database in the Spark JVM."""
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    return f"jdbc:derby:memory:test{uuid.uuid4().hex};create=true"


def test_existing_paths_are_never_overwritten(spark, output):
    storage.write_table(spark.range(1), output)
    storage.write_json(spark, f"{output}/_note.json", {"é": [1]})
    with pytest.raises(AnalysisException):
        storage.write_table(spark.range(2), output)
    with pytest.raises(FileExistsError):
        storage.write_json(spark, f"{output}/_note.json", {})
    assert (
        storage.read_json(spark, f"{output}/_note.json") == {"é": [1]}
        and spark.read.parquet(output).count() == 1
    )


def test_materialize_writes_under_shared_root(spark):
    root = storage.get_shared_root(spark).removeprefix("file:")
    assert all(
        root in file for file in storage.materialize(spark.range(3)).inputFiles()
    )


def test_shared_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared/"}, sparkContext=context
    )
    assert storage.get_shared_root(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_shared_root(SimpleNamespace(conf={}, sparkContext=context))


def test_session_settings_are_restored_after_exception(spark):
    settings = {
        "spark.sql.shuffle.partitions": 3,
        "spark.sql.files.maxRecordsPerFile": 5,
    }
    original_values = [spark.conf.get(name, None) for name in settings]
    with pytest.raises(KeyError), session_settings(spark, settings):
        raise KeyError
    assert [spark.conf.get(name, None) for name in settings] == original_values


def test_parse_size_accepts_spark_size_strings():
    assert [parse_size(text) for text in ("-1", "10485760b", "10MB", "4g")] == [
        -1,
        10 * 2**20,
        10 * 2**20,
        2**32,
    ]
