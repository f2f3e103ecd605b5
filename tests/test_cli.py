"""Test the CLI with synthetic input files."""

import pytest

from gableflow.catalog import JOBS
from gableflow.cli import build_parser, main
from tests.helpers import write_csv_atomically, collect_tuples


@pytest.fixture(autouse=True)
def shared_session(spark):
    """Make commands reuse the test SparkSession instead of creating their own."""


def test_every_job_prints_help(capsys):
    parser = build_parser()
    for job_args in [[], *[[name] for name in JOBS]]:
        with pytest.raises(SystemExit) as exc_info:
            parser.parse_args([*job_args, "--help"])
        assert (
            exc_info.value.code == 0 and "usage: gableflow" in capsys.readouterr().out
        )


def test_top_words_reads_directory(tmp_path, capsys):
    (tmp_path / "article.txt").write_text("to be or not to be\n", encoding="utf-8")
    main(f"top-words --lines {tmp_path} --count 1".split())
    stdout = capsys.readouterr().out
    assert "|to " in stdout and "|be " not in stdout


def test_training_and_scoring_in_separate_commands(
    spark, odd_dir, tmp_path, output, capsys
):
    main(
        f"train --sales {odd_dir}/house_sales.parquet --recipe baseline --model {tmp_path}/model".split()
    )
    assert "test_rmse" in capsys.readouterr().out
    main(
        f"price-houses --houses {odd_dir}/unpriced_houses.parquet --model {tmp_path}/model --save-to {output}".split()
    )
    assert {status for _, status, _ in collect_tuples(spark.read.parquet(output))} == {
        "scored",
        "incomplete",
    }


def test_streaming_job_processes_new_files_and_writes_readable_table(
    spark, tmp_path, output
):
    stream_options = f"--interactions {tmp_path}/in --output {tmp_path}/totals --checkpoint {tmp_path}/state"
    for _ in range(2):
        write_csv_atomically(
            tmp_path / "in", "userId,videoId,event,eventTime", "1,5,Like,"
        )
        main(f"video-totals {stream_options} --state-partitions 2".split())
    main(f"read-table --table {tmp_path}/totals --save-to {output}".split())
    assert collect_tuples(spark.read.parquet(output)) == [(5, 2, 0, 0, 2, None)]


def test_parses_list_and_duration_arguments():
    parser = build_parser()
    assert parser.parse_args(
        "cross-validate --sales s --penalties 1 2.5".split()
    ).penalties == [1.0, 2.5]
    assert (
        parser.parse_args(
            "sessions --interactions i --output o --checkpoint c --idle 90".split()
        ).idle.seconds
        == 90
    )


def test_runs_named_query_and_rejects_unknown_name(odd_dir, capsys):
    main(f"query --name group_count --data-dir {odd_dir}".split())
    assert "Female" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="unknown query"):
        main(f"query --name nothing --data-dir {odd_dir}".split())
