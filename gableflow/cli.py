"""Command-line interface: `python -m gableflow JOB --option ...`.

Options are generated from each job's signature and help text from its docstring, keeping both in sync with the code.
"""

from __future__ import annotations

import argparse
import inspect
import logging
import types
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from gableflow import storage
from gableflow.catalog import JOBS, QUERIES
from gableflow.plans.engagement.feeds import INTERACTIONS, POSTS
from gableflow.plans.engagement.profiles import read_profiles
from gableflow.plans.housing.sales import read_houses
from gableflow.plans.telemetry.messages import MESSAGES
from gableflow.plans.telemetry.samples import SAMPLES
from gableflow.session import build_session, create_local_df
from gableflow.sources.csv import read_csv_or_parquet
from gableflow.sources.parquet import read_parquet
from gableflow.sources.text import read_lines
from gableflow.streaming.running import RunningJob, StreamRun
from gableflow.streaming.tables import BATCH_ID, BatchLog, UpsertTable

# Readers for DataFrame parameters, keyed by parameter name. Unlisted parameters are read as Parquet.
_READERS = {
    "sales": read_houses,
    "houses": read_houses,
    "interactions": INTERACTIONS.read,
    "posts": POSTS.read,
    "profiles": read_profiles,
    "new_profiles": read_profiles,
    "table": read_csv_or_parquet,
    "samples": SAMPLES.read,
    "messages": MESSAGES.read,
    "lines": read_lines,
}


def run_query(spark: SparkSession, name: str, data_dir: str) -> DataFrame:
    """Run a named query against a directory of Parquet tables."""
    if name not in QUERIES:
        raise SystemExit(
            f"unknown query {name!r}; choose one of {', '.join(sorted(QUERIES))}"
        )
    return QUERIES[name](spark, data_dir)


def read_stream_table(spark: SparkSession, table: str) -> DataFrame:
    """Read the current rows of a table that a streaming job writes in micro-batches."""
    if storage.exists(spark, f"{table}/keys.json"):
        return UpsertTable.open(spark, table).read()
    return BatchLog(spark, table).read().drop(BATCH_ID)


def list_superseded(spark: SparkSession, table: str) -> DataFrame:
    """List an upsert table's superseded batches and snapshots, which are safe to delete."""
    return create_local_df(
        spark,
        [(path,) for path in UpsertTable.open(spark, table).superseded()],
        "path string",
    )


_COMMANDS = {
    **JOBS,
    "query": run_query,
    "read-table": read_stream_table,
    "superseded": list_superseded,
}


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = _COMMANDS
) -> None:
    args = build_parser(jobs).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("gableflow").setLevel(logging.INFO)
    spark = build_session(args.master)

    result = args.job(**_resolve_job_arguments(spark, args))
    if isinstance(result, RunningJob):
        result.wait()
    elif args.save_to:
        storage.write_table(result, args.save_to)
    else:
        result.show(args.show, truncate=False)


def build_parser(jobs: Mapping[str, Callable] = _COMMANDS) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="gableflow", description="Batch and streaming analytics jobs on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master; by default the one that spark-submit was given"
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        _add_job_options(subparser, job)
    return parser


def _add_job_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    hints = typing.get_type_hints(job)
    for name, parameter in inspect.signature(job).parameters.items():
        if hints[name] is StreamRun:
            _add_stream_options(parser)
        elif hints[name] is not SparkSession:
            flag = f"--{name.replace('_', '-')}"
            kwargs = _argparse_kwargs(hints[name])
            if parameter.default is parameter.empty:
                parser.add_argument(flag, required=True, **kwargs)
            else:
                parser.add_argument(
                    flag,
                    default=parameter.default,
                    help="default: %(default)s",
                    **kwargs,
                )
    if hints["return"] is DataFrame:
        parser.add_argument(
            "--save-to",
            metavar="PATH",
            help="write the whole result as a new Parquet table",
        )
        parser.add_argument(
            "--show",
            type=int,
            default=50,
            metavar="ROWS",
            help="otherwise print this many rows",
        )


def _add_stream_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--checkpoint", required=True, help="shared folder; reuse it to resume the job"
    )
    parser.add_argument(
        "--follow",
        action="store_true",
        help="keep watching instead of ending when caught up",
    )
    parser.add_argument(
        "--every",
        default="1",
        help="when following, how often to look",
        **_argparse_kwargs(timedelta),
    )
    parser.add_argument(
        "--files-per-batch",
        type=int,
        help="batch size for a backlog; not for jobs with a lateness",
    )
    parser.add_argument("--state-partitions", type=int, help="fixed at the first start")


def _argparse_kwargs(hint: Any) -> dict[str, Any]:
    if typing.get_origin(hint) in (types.UnionType, typing.Union):
        return _argparse_kwargs(typing.get_args(hint)[0])
    if typing.get_origin(hint) is Sequence:
        return {**_argparse_kwargs(typing.get_args(hint)[0]), "nargs": "+"}
    if hint is DataFrame:
        return {"metavar": "PATH"}
    if hint is timedelta:
        return {
            "type": lambda text: timedelta(seconds=float(text)),
            "metavar": "SECONDS",
        }
    return {"type": hint}


def _resolve_job_arguments(
    spark: SparkSession, args: argparse.Namespace
) -> dict[str, Any]:
    def resolve_argument(name: str, hint: Any) -> Any:
        if hint is SparkSession:
            return spark
        if hint is StreamRun:
            return StreamRun(
                args.checkpoint,
                args.follow,
                args.every,
                args.files_per_batch,
                args.state_partitions,
            )
        value = getattr(args, name)
        return (
            _READERS.get(name, read_parquet)(spark, value)
            if hint is DataFrame
            else value
        )

    hints = typing.get_type_hints(args.job)
    return {
        name: resolve_argument(name, hint)
        for name, hint in hints.items()
        if name != "return"
    }
