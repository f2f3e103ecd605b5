"""Test the telemetry streaming jobs on synthetic samples and messages, restarting the jobs between steps."""

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from gableflow.plans.telemetry import messages, monitor, samples
from tests.helpers import (
    assert_same_rows,
    utc_time,
    delete_last_commit,
    write_csv_atomically,
    count_state_rows,
    collect_tuples,
)

SAMPLE_HEADER = "client_id,sample_time,cpu_load,free_bytes,total_bytes"


@pytest.fixture
def log(tmp_path):
    return tmp_path / "log"


def write_messages(log_dir, *rows):
    lines = [
        f"{message_id},{topic}-monitor,{client_id},{reading},{utc_time(sent_time):%F %T}"
        for message_id, topic, client_id, reading, sent_time in rows
    ]
    write_csv_atomically(
        log_dir, "message_id,topic,client_id,reading,sent_time", *lines
    )


def test_publishes_readings_exactly_once_and_logs_failed_readings(
    spark, log, output, run, caplog
):
    write_csv_atomically(
        log,
        SAMPLE_HEADER,
        "a,2024-04-15 09:00:00,0.5,1,4",
        "a,2024-04-15 09:00:02,,1,4",
    )
    samples.start_publishing(spark, str(log), output, run).wait()
    assert "1 failed_readings" in caplog.text

    delete_last_commit(run)
    write_csv_atomically(
        log,
        SAMPLE_HEADER,
        "b,2024-04-15 09:00:00,NaN,1,0",
        "c,2024-04-15 09:00:00,-1,0,0",
    )
    published = collect_tuples(
        samples.start_publishing(spark, str(log), output, run).result()
    )
    assert {record[3] for record in published} == {utc_time("09:00")}
    assert sorted(record[:3] for record in published) == [
        ("cpu-monitor", "a", "50.0"),
        ("cpu-monitor", "b", "NaN"),
        ("cpu-monitor", "c", "-100.0"),
        ("mem-monitor", "a", "75.0"),
        ("mem-monitor", "b", "-Infinity"),
        ("mem-monitor", "c", "NaN"),
    ]
    assert sorted(
        partition_dir.name for partition_dir in Path(output).glob("topic=*")
    ) == ["topic=cpu-monitor", "topic=mem-monitor"]


def test_failed_write_is_logged_and_retried_on_restart(spark, log, output, run, caplog):
    write_csv_atomically(log, SAMPLE_HEADER, "a,2024-04-15 09:00:00,0.5,1,4")
    conflicting_file = Path(output) / "topic=mem-monitor"
    conflicting_file.parent.mkdir()
    conflicting_file.touch()
    with pytest.raises(StreamingQueryException):
        samples.start_publishing(spark, str(log), output, run).wait()
    assert "could not be written" in caplog.text

    conflicting_file.unlink()
    assert samples.start_publishing(spark, str(log), output, run).result().count() == 2


def test_minute_stats_drop_duplicates_and_quarantine_invalid_messages(
    spark, log, output, run
):
    write_messages(
        log,
        (1, "cpu", "a", "10", "09:00:01"),
        (2, "cpu", "a", "100.1", "09:00:03"),
        (9, "cpu", "a", "0", "23:00"),
    )
    messages.start_minute_stats(spark, str(log), output, run).wait()
    delete_last_commit(run)
    write_messages(
        log,
        (1, "cpu", "a", "10", "09:00:01"),
        (3, "cpu", "a", " 3E1 ", "09:00:59"),
        (4, "cpu", "", "5", "09:00"),
    )

    stats_df = messages.start_minute_stats(spark, str(log), output, run).result()
    assert sorted(row[2:] for row in collect_tuples(stats_df)) == [
        (utc_time("09:00"), 2, 20, 10, 30),
        (utc_time("23:00"), 1, 0, 0, 0),
    ]
    invalid_df = spark.read.parquet(f"{output}/invalid").select("message_id", "reading")
    assert sorted(collect_tuples(invalid_df)) == [(2, "100.1"), (4, "5")]


def test_fleet_status_keeps_latest_valid_reading_by_event_time(spark, log, output, run):
    write_messages(log, (5, "cpu", "a", "50", "09:05"), (6, "mem", "a", "60", "09:05"))
    messages.start_fleet_status(spark, str(log), output, run).wait()
    delete_last_commit(run)
    write_messages(
        log,
        (7, "cpu", "a", "1", "09:04"),
        (8, "cpu", "a", "NaN", "09:06"),
        (9, "mem", "a", "61", "09:05"),
    )
    assert sorted(
        collect_tuples(
            messages.start_fleet_status(spark, str(log), output, run).result()
        )
    ) == [
        ("cpu-monitor", "a", 5, utc_time("09:05"), 50),
        ("mem-monitor", "a", 9, utc_time("09:05"), 61),
    ]


def test_pairing_joins_late_readings_exactly_once_without_streaming_state(
    spark, log, output, run
):
    def run_pairing_job():
        job = messages.start_pairing(
            spark, str(log), output, replace(run, files_per_batch=1)
        )
        pairs = collect_tuples(job.result().select("cpu_message_id", "mem_message_id"))
        assert count_state_rows(job) == 0
        return pairs

    write_messages(
        log,
        (2, "mem", "a", "2", "09:00:01"),
        (3, "mem", "a", "3", "09:00:02"),
        (4, "mem", "b", "4", "09:00"),
    )
    assert run_pairing_job() == []
    write_messages(
        log,
        (1, "cpu", "a", "1", "09:00"),
        (1, "cpu", "a", "1", "09:00"),
        (2, "mem", "a", "2", "09:00:01"),
    )
    write_messages(log, (5, "cpu", "a", "1", "12:00"), (6, "mem", "a", "1", "12:00"))
    assert_same_rows(run_pairing_job(), [(1, 2), (5, 6)])
    delete_last_commit(run)
    late_messages = [
        (7, "cpu", "c", "1", "10:00"),
        (8, "mem", "c", "1", "10:00"),
        (9, "cpu", "b", "1", "08:59:59"),
    ]
    write_messages(log, *late_messages, (1, "cpu", "a", "1", "09:00"))
    assert_same_rows(run_pairing_job(), [(1, 2), (5, 6), (7, 8), (9, 4)])


def test_monitor_consumes_published_readings_with_millisecond_precision(
    spark, log, tmp_path, output, run
):
    topics_path = str(tmp_path / "topics")

    def publish_and_monitor(*lines):
        write_csv_atomically(log, SAMPLE_HEADER, *lines)
        samples.start_publishing(
            spark, str(log), topics_path, run.side_output("publisher")
        ).wait()
        return sorted(
            collect_tuples(
                monitor.start_monitoring(spark, topics_path, output, run).result()
            )
        )

    publish_and_monitor(
        "a,2024-04-15 09:00:02.125,0.25,1,0", "a,2024-04-15 09:00:04,-1,1,0"
    )
    delete_last_commit(run)
    assert publish_and_monitor(
        "a,2024-04-15 09:00:02.125,0.5,1,0", "a,2024-04-15 09:00:00,0.75,1,0"
    ) == [
        ("cpu-monitor", "a", 4, 1, 50, 75, utc_time("09:00:02.125"), 50),
        ("mem-monitor", "a", 4, 4, None, None, None, None),
    ]
    with pytest.raises(
        ValueError, match="lacks the columns message_id, client_id, reading, sent_time"
    ):
        messages.start_fleet_status(
            spark, topics_path, f"{output}-2", run.side_output("other")
        )
