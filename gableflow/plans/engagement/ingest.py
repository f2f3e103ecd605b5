"""Ingest raw CSV files into typed tables. Malformed lines never fail the stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gableflow import storage
from gableflow.plans.engagement.feeds import INTERACTIONS, POSTS
from gableflow.sources.csv import parse_lines, stream_csv_lines
from gableflow.streaming.running import RunningJob, StreamRun
from gableflow.streaming.tables import BATCH_ID, BatchLog


def start_interaction_ingest(
    spark: SparkSession, interactions: str, output: str, run: StreamRun
) -> RunningJob:
    """Append every line of the interaction files as a typed row, flagging those that are `malformed`."""
    lines = stream_csv_lines(spark, interactions, run.files_per_batch)
    return run.append(parse_lines(lines, INTERACTIONS.schema).drop("line"), output)


def start_post_ingest(
    spark: SparkSession, posts: str, output: str, run: StreamRun
) -> RunningJob:
    """Append valid posts to `output/accepted` and invalid lines to `output/quarantine`.

    A line is valid if it has exactly the schema's fields, with a parseable id and timestamp. Quarantined lines
    are stored unchanged, so that they can be fixed and re-ingested.
    """
    run.claim(spark, output)
    accepted = BatchLog(spark, f"{output}/accepted")
    quarantine = BatchLog(spark, f"{output}/quarantine")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        is_valid = (
            ~col("malformed") & col("id").isNotNull() & col("post_time").isNotNull()
        )
        with storage.cached(batch_df):
            accepted.commit(
                batch_df.filter(is_valid).drop("malformed", "line"), batch_id
            )
            quarantine.commit(batch_df.filter(~is_valid).select("line"), batch_id)

    parsed = parse_lines(
        stream_csv_lines(spark, posts, run.files_per_batch), POSTS.schema
    )
    query = run.start(spark, parsed.writeStream.foreachBatch(write_batch))
    return RunningJob([query], lambda: accepted.read().drop(BATCH_ID))
