"""Test the engagement streams on incrementally arriving synthetic CSV files, restarting between arrivals."""

from dataclasses import replace
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from gableflow.plans.engagement import activity, first_hour, hourly, ingest, late_rows
from gableflow.plans.engagement.feeds import INTERACTIONS, POSTS
from gableflow.plans.engagement.profiles import start_enrichment
from gableflow.session import session_settings, create_local_df
from gableflow.streaming.backfill import replay
from gableflow.streaming.tables import BatchLog, UpsertTable
from tests.helpers import (
    NO_BROADCAST,
    assert_same_rows,
    utc_time,
    delete_last_commit,
    write_csv_atomically,
    count_state_rows,
    collect_tuples,
)


class FeedFolders:
    """Streaming source directories for one test. Timestamps are given as times of day on a fixed date."""

    def __init__(self, folder):
        self._folder = folder
        self.interactions, self.posts, self.profiles = (
            str(folder / name) for name in ("in", "posts", "profiles")
        )
        self.react()
        self.post()
        write_csv_atomically(
            folder / "profiles",
            "id,name,age,gender",
            "1,Ana,34,Female",
            " 002,Bo,NA,Male",
            "u3,Cy,20,Other",
        )

    def react(self, *rows):
        lines = [
            f"{user},{video},{event},{utc_time(time):%F %T}"
            for user, video, event, time in rows
        ]
        write_csv_atomically(
            self._folder / "in", "userId,videoId,event,eventTime", *lines
        )

    def like(self, *times, user=1, video=1):
        self.react(*[(user, video, "Like", time) for time in times])

    def post(self, *rows):
        write_csv_atomically(
            self._folder / "posts",
            "id,name,postTime",
            *[f"{video},标题,{utc_time(time):%F %T}" for video, time in rows],
        )


@pytest.fixture
def feeds(tmp_path):
    return FeedFolders(tmp_path)


@pytest.fixture
def prompt_run(run):
    """Return a run with no-data micro-batches disabled, so the last batch is always the one that read the new files."""
    return replace(run, idle_batches=False)


def test_hourly_counts_accept_late_rows_until_window_closes(spark, feeds, output, run):
    def process_available():
        job = hourly.start_counts_by_profile(
            spark, feeds.interactions, feeds.profiles, output, run
        )
        return sorted(
            collect_tuples(job.result().select("window_start", "name", "event_count"))
        ), count_state_rows(job)

    feeds.like("10:05", "11:29:59")
    feeds.like("10:06", user=3)
    assert process_available() == (
        [(utc_time("10:00"), "Ana", 1), (utc_time("11:00"), "Ana", 1)],
        3,
    )
    feeds.like("10:10", "11:30")
    assert process_available() == (
        [(utc_time("10:00"), "Ana", 2), (utc_time("11:00"), "Ana", 2)],
        1,
    )
    feeds.like("10:59:59", "11:00", user=2)
    assert process_available()[0] == [
        (utc_time("10:00"), "Ana", 2),
        (utc_time("11:00"), "Ana", 2),
        (utc_time("11:00"), "Bo", 1),
    ]
    assert UpsertTable.open(spark, output).changes.read().count() == 5


def test_files_per_batch_splits_backlog_into_micro_batches(
    spark, feeds, output, prompt_run
):
    for _ in range(3):
        feeds.like("10:00")
    job = activity.start_video_totals(
        spark, feeds.interactions, output, replace(prompt_run, files_per_batch=2)
    )
    assert collect_tuples(job.result().select("total")) == [(3,)]
    assert UpsertTable.open(spark, output).changes.batch_ids() == [0, 1]


@pytest.mark.parametrize(
    "job", [hourly.start_hourly_updates, hourly.start_closed_hours]
)
def test_sink_rejects_different_checkpoint(spark, feeds, output, run, job):
    job(spark, feeds.interactions, output, run).wait()
    with pytest.raises(ValueError, match="another checkpoint"):
        job(
            spark,
            feeds.interactions,
            output,
            replace(run, checkpoint=f"{run.checkpoint}-new"),
        )


def test_closed_windows_are_appended_exactly_once(spark, feeds, output, run):
    def process_available():
        return collect_tuples(
            hourly.start_closed_hours(spark, feeds.interactions, output, run).result()
        )

    feeds.like("10:05", "11:29:59")
    assert process_available() == []
    feeds.like("10:06", "11:30")
    assert process_available() == [(utc_time("10:00"), 1, "Like", 2)]
    delete_last_commit(run)
    feeds.like("10:07")
    assert process_available() == [(utc_time("10:00"), 1, "Like", 2)]


def test_running_stream_loads_each_complete_profile_export(
    spark, feeds, tmp_path, output, run
):
    def write_export(name, *lines, complete=True):
        write_csv_atomically(tmp_path / "exports" / name, "id,name,age,gender", *lines)
        if complete:
            (tmp_path / "exports" / name / "_SUCCESS").touch()

    def wait_for_counts(num_batches):
        job.wait_for_batches(num_batches)
        return sorted(
            collect_tuples(
                job.read().select("name", "age", "event_count", "profile_export")
            )
        )

    write_export("day-1", "1,Ana,34,Female")
    feeds.react((1, 1, "Like", "10:00"), (2, 1, "Like", "10:00"))
    live_run = replace(run, follow=True, idle_batches=False)
    job = hourly.start_counts_by_latest_profile(
        spark, feeds.interactions, str(tmp_path / "exports"), output, live_run
    )
    try:
        assert wait_for_counts(1) == [("Ana", "34", 1, "day-1")]
        write_export("day-2", "1,Ana,35,Female", "2,Bo,50,Male")
        write_export("day-3", "1,Ana,36,Female", complete=False)
        feeds.react((1, 1, "Like", "10:01"), (2, 1, "Like", "10:01"))
        assert wait_for_counts(2) == [
            ("Ana", "35", 2, "day-2"),
            ("Bo", "50", 2, "day-2"),
        ]
    finally:
        job.stop()


@pytest.mark.parametrize("settings", [{}, NO_BROADCAST], ids=["broadcast", "salted"])
def test_enrichment_appends_each_joined_row_exactly_once(
    spark, feeds, output, run, settings
):
    with session_settings(spark, settings):
        feeds.like(*["10:00"] * 3000)
        start_enrichment(spark, feeds.interactions, feeds.profiles, output, run).wait()
        delete_last_commit(run)
        feeds.react(
            (2, 1, "Like", "10:00"), (3, 1, "Like", "10:00"), ("", 1, "Like", "10:00")
        )
        enriched_df = start_enrichment(
            spark, feeds.interactions, feeds.profiles, output, run
        ).result()
    assert_same_rows(
        collect_tuples(enriched_df.select("user_id", "id")),
        [(1, "1")] * 3000 + [(2, " 002")],
    )


def test_first_hour_join_buffers_both_sides_and_evicts_expired_state(
    spark, feeds, output, run
):
    def process_available(slices):
        job = first_hour.start_first_hour_pairs(
            spark, feeds.interactions, feeds.posts, output, run, slices
        )
        return sorted(
            time for (time,) in collect_tuples(job.result().select("event_time"))
        ), count_state_rows(job)

    feeds.like("09:59:59", "10:00", "11:00", "11:00:01")
    assert process_available(slices=3)[0] == []
    feeds.post((1, "10:00"))
    assert process_available(slices=1)[0] == [utc_time("10:00"), utc_time("11:00")]
    feeds.react((1, 1, "Like", "10:20"), (1, 8, "Like", "15:00"))
    feeds.post((2, "15:00"))
    expected_times = [utc_time("10:00"), utc_time("10:20"), utc_time("11:00")]
    interaction_and_post_state_rows = 1 + 2 * 3
    assert process_available(slices=7) == (
        expected_times,
        interaction_and_post_state_rows,
    )
    feeds.like("10:40")
    assert process_available(slices=7)[0] == expected_times


def test_row_exactly_at_join_watermark_is_late(spark, feeds, output, run):
    feeds.like("10:10", video=9)
    feeds.post((1, "10:00"), (2, "10:30"))
    first_hour.start_first_hour_pairs(
        spark, feeds.interactions, feeds.posts, output, run
    ).wait()
    feeds.like("10:05", "10:05:01")
    feeds.post((9, "10:05"), (9, "10:05:01"))
    joined_df = first_hour.start_first_hour_pairs(
        spark, feeds.interactions, feeds.posts, output, run
    ).result()
    assert sorted(collect_tuples(joined_df.select("event_time", "post_time"))) == [
        (utc_time("10:05:01"), utc_time("10:00")),
        (utc_time("10:10"), utc_time("10:05:01")),
    ]


def test_replay_retains_max_event_time_per_source_across_single_source_batches(
    spark, tmp_path
):
    inputs = {
        name: str(tmp_path / f"{name}.parquet") for name in ("interactions", "posts")
    }
    posts = [
        (1, "early", utc_time("10:00"), 0),
        (2, "much later", utc_time("20:00"), 0),
    ]
    create_local_df(spark, posts, f"{POSTS.schema}, batch_no int").write.parquet(
        inputs["posts"]
    )
    likes = [
        (7, 1, "Like", utc_time("10:30"), 5),
        (8, 1, "Like", utc_time("10:25"), 6),
        (9, 1, "Like", utc_time("10:26"), 6),
    ]
    create_local_df(spark, likes, f"{INTERACTIONS.schema}, batch_no int").write.parquet(
        inputs["interactions"]
    )
    joined_df = replay(
        spark, first_hour.start_first_hour_pairs, inputs, "batch_no"
    ).result
    assert sorted(collect_tuples(joined_df.select("user_id", "name"))) == [
        (7, "early"),
        (9, "early"),
    ]


@pytest.mark.parametrize("crash", [False, True])
def test_join_watermark_is_preserved_across_restarts(
    spark, feeds, output, prompt_run, crash
):
    def process_available():
        job = first_hour.start_first_hour_pairs(
            spark, feeds.interactions, feeds.posts, output, prompt_run
        )
        return sorted(
            user for (user,) in collect_tuples(job.result().select("user_id"))
        )

    feeds.post((1, "10:00"), (2, "20:00"))
    assert process_available() == []
    feeds.like("10:30", user=7)
    assert process_available() == [7]
    if crash:
        delete_last_commit(prompt_run)
    feeds.react(
        (8, 1, "Like", "10:25"), (9, 1, "Like", "10:26"), (10, 0, "Like", "20:00")
    )
    assert process_available() == [7, 9]


def test_timeline_resumes_with_custom_window_lateness_and_span(
    spark, feeds, output, prompt_run
):
    def process_available(span=timedelta(hours=6)):
        window_options = {
            "window": timedelta(minutes=15),
            "lateness": timedelta(hours=2),
            "span": span,
        }
        job = first_hour.start_reaction_timeline(
            spark, feeds.interactions, feeds.posts, output, prompt_run, **window_options
        )
        return sorted(
            collect_tuples(
                job.result().select("window_start", "window_end", "event_count")
            )
        )

    feeds.post((1, "10:00"), (1, "10:00"), (2, "23:00"))
    feeds.like("10:14:59")
    process_available()
    feeds.like("10:00", "16:00", "16:00:01")
    process_available()
    feeds.like("14:00:01", "14:00:02")
    assert process_available() == [
        (utc_time("10:00"), utc_time("10:15"), 2),
        (utc_time("14:00"), utc_time("14:15"), 1),
        (utc_time("16:00"), utc_time("16:15"), 1),
    ]
    with pytest.raises(ValueError, match="was started with"):
        process_available(span=timedelta(hours=1))


def test_hot_key_appearing_after_start_is_spread_across_state_partitions(
    spark, feeds, output, prompt_run
):
    run = replace(prompt_run, state_partitions=8)
    first_hour.start_first_hour_pairs(
        spark, feeds.interactions, feeds.posts, output, run
    ).wait()
    feeds.react(
        *[(user, user if user % 3 else 0, "Like", "10:00") for user in range(3000)]
    )
    first_hour.start_first_hour_pairs(
        spark, feeds.interactions, feeds.posts, output, run
    ).wait()
    state_df = spark.read.format("statestore").load(
        run.query_checkpoint, joinSide="right"
    )
    partition_counts = [
        count
        for _, count in state_df.filter("value.video_id = 0")
        .groupBy("partition_id")
        .count()
        .collect()
    ]
    assert (
        sum(partition_counts) == 1000
        and len(partition_counts) >= 4
        and max(partition_counts) < 500
    )


@pytest.mark.parametrize("by_demographic", [False, True])
def test_counts_support_custom_window_and_lateness(
    spark, feeds, output, prompt_run, by_demographic
):
    def process_available():
        job = (
            hourly.start_counts_by_demographic
            if by_demographic
            else hourly.start_counts_by_profile
        )
        window_options = {
            "window": timedelta(minutes=10),
            "lateness": timedelta(hours=2),
        }
        counts_df = job(
            spark,
            feeds.interactions,
            feeds.profiles,
            output,
            prompt_run,
            **window_options,
        ).result()
        return sorted(collect_tuples(counts_df.select("window_start", "event_count")))

    feeds.like("10:09", "10:10", "12:10")
    process_available()
    delete_last_commit(prompt_run)
    feeds.like("10:09:59", "10:19:59")
    assert process_available() == [
        (utc_time("10:00"), 1),
        (utc_time("10:10"), 2),
        (utc_time("12:10"), 1),
    ]


def test_jobs_that_drop_late_rows_reject_files_per_batch(spark, feeds, output, run):
    for job, *inputs in [
        (hourly.start_hourly_updates, feeds.interactions),
        (hourly.start_counts_by_demographic, feeds.interactions, feeds.profiles),
        (first_hour.start_first_hour_pairs, feeds.interactions, feeds.posts),
    ]:
        with pytest.raises(ValueError, match="files_per_batch"):
            job(spark, *inputs, output, replace(run, files_per_batch=1))


def test_empty_source_directory_requires_explicit_format_and_rejects_mismatch(
    spark, tmp_path, output, run
):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    with pytest.raises(ValueError, match="parquet::"):
        activity.start_video_totals(spark, str(landing_dir), output, run)
    live_run = replace(run, follow=True)
    parquet_job, csv_job = (
        activity.start_video_totals(
            spark,
            f"{file_format}::{landing_dir}",
            output + file_format,
            live_run.side_output(file_format),
        )
        for file_format in ("parquet", "csv")
    )
    try:
        create_local_df(
            spark, [(1, 5, "Like", utc_time("10:00"))], INTERACTIONS.schema
        ).write.parquet(str(tmp_path / "new"))
        next((tmp_path / "new").glob("*.parquet")).rename(landing_dir / "first.parquet")
        parquet_job.wait_for_batches(1)
        assert collect_tuples(parquet_job.read()) == [
            (5, 1, 0, 0, 1, utc_time("10:00"))
        ]
        with pytest.raises(
            StreamingQueryException, match="Parquet file among text files"
        ):
            csv_job.wait_for_batches(1)
    finally:
        parquet_job.alongside(csv_job).stop()


def test_quiet_post_is_emitted_only_after_watermark_passes_first_hour(
    spark, feeds, output, run
):
    def advance_event_time(event_time):
        feeds.like(event_time, video=99)
        feeds.post((99, event_time))
        quiet_posts_df = first_hour.start_quiet_posts(
            spark, feeds.interactions, feeds.posts, output, run
        ).result()
        return sorted(video for video, _, _ in collect_tuples(quiet_posts_df))

    feeds.post((1, "10:30"), (2, "10:30"), (2, "10:30"), (3, "10:30"), (4, "10:30:01"))
    feeds.react(
        (1, 1, "Like", "11:30"), (1, 3, "Like", "11:30:01"), (1, 3, "Like", "10:29:59")
    )
    assert advance_event_time("11:35") == []
    assert advance_event_time("11:35:01") == [2, 2, 3]
    delete_last_commit(run)
    assert advance_event_time("11:40") == [2, 2, 3, 4]


def test_first_hour_totals_update_without_double_counting(
    spark, feeds, output, prompt_run
):
    def process_available():
        job = first_hour.start_first_hour_totals(
            spark, feeds.interactions, feeds.posts, output, prompt_run
        )
        return collect_tuples(job.result())

    feeds.post((1, "10:00"))
    feeds.like("10:02", "10:02")
    assert process_available() == [(1, utc_time("10:00"), 2, 0, 0, 2, 120)]
    feeds.post((1, "10:00"))
    feeds.react((1, 1, "Comment", "10:00:30"), (1, 1, "like", "10:03"))
    assert process_available() == [(1, utc_time("10:00"), 2, 1, 0, 4, 30)]
    delete_last_commit(prompt_run)
    feeds.react((1, 1, "Forward", "11:00"))
    assert process_available() == [(1, utc_time("10:00"), 2, 1, 1, 5, 30)]


@pytest.mark.parametrize("lateness, expected", [(None, 3), (timedelta(hours=1), 2)])
def test_removes_duplicates_across_restarts(
    spark, feeds, output, run, lateness, expected
):
    feeds.like("01:00", "01:00", "20:00", user="")
    activity.start_deduplication(
        spark, feeds.interactions, output, run, lateness
    ).wait()
    feeds.like("01:00", "20:00", "02:00", user="")
    assert (
        activity.start_deduplication(spark, feeds.interactions, output, run, lateness)
        .result()
        .count()
        == expected
    )


@pytest.mark.parametrize(
    "job, expected",
    [
        (activity.start_video_totals, [(1, 3, 0, 0, 3, utc_time("10:30"))]),
        (hourly.start_active_users, [(utc_time("10:00"), 3, 2, 1)]),
        (
            hourly.start_hourly_updates,
            [(utc_time("10:00"), 1, "Like", 2), (utc_time("10:00"), 2, "Like", 1)],
        ),
    ],
    ids=["video totals", "active users", "hourly counts"],
)
def test_batch_replay_after_crash_is_idempotent(
    spark, feeds, output, prompt_run, job, expected
):
    feeds.like("10:30")
    job(spark, feeds.interactions, output, prompt_run).wait()
    delete_last_commit(prompt_run)
    feeds.react((1, 1, "Like", "10:10"), (2, 1, "Like", "10:20"))
    assert (
        sorted(
            collect_tuples(job(spark, feeds.interactions, output, prompt_run).result())
        )
        == expected
    )


def test_demographic_counts_resume_when_profiles_exceed_broadcast_threshold(
    spark, feeds, output, run
):
    feeds.like("10:00")
    hourly.start_counts_by_demographic(
        spark, feeds.interactions, feeds.profiles, output, run
    ).wait()
    feeds.react((1, 1, "Like", "10:10"), (2, 1, "Like", "10:20"))
    with session_settings(spark, NO_BROADCAST):
        counts_df = hourly.start_counts_by_demographic(
            spark, feeds.interactions, feeds.profiles, output, run
        ).result()
    assert sorted(collect_tuples(counts_df)) == [
        (utc_time("10:00"), "Female", 30, "Like", 2),
        (utc_time("10:00"), "Male", None, "Like", 1),
    ]


def test_video_outside_top_k_retains_count_and_can_enter_ranking(
    spark, feeds, output, prompt_run
):
    def compute_top_videos():
        ranking_df = activity.start_trending(
            spark, feeds.interactions, output, prompt_run, videos=2
        ).result()
        return sorted(
            row[1:] for row in collect_tuples(ranking_df) if row[0] == utc_time("10:00")
        )

    for video, count in {1: 3, 2: 2, 3: 2}.items():
        feeds.like(*["10:10"] * count, video=video)
    assert compute_top_videos() == [(1, 1, 3), (2, 2, 2)]
    feeds.like("10:20", "10:50", video=3)
    assert compute_top_videos() == [(1, 3, 4), (2, 1, 3)]
    delete_last_commit(prompt_run)
    assert compute_top_videos() == [(1, 3, 4), (2, 1, 3)]


def test_video_dropped_from_top_k_leaves_no_stale_count(
    spark, feeds, output, prompt_run
):
    def add_likes_and_rank(likes_by_video):
        feeds.react(
            *[
                (1, video, "Like", "10:10")
                for video, count in likes_by_video.items()
                for _ in range(count)
            ]
        )
        ranking_df = activity.start_trending(
            spark, feeds.interactions, output, prompt_run, videos=2
        ).result()
        return sorted(
            row[1:] for row in collect_tuples(ranking_df) if row[0] == utc_time("10:00")
        )

    assert add_likes_and_rank({7: 3, 8: 2, 2: 1, "": 9}) == [(1, 7, 3), (2, 8, 2)]
    assert add_likes_and_rank({7: 1, 2: 3, 3: 4}) == [(1, 2, 4), (2, 3, 4)]
    assert add_likes_and_rank({7: 1}) == [(1, 7, 5), (2, 2, 4)]
    assert add_likes_and_rank({7: 1}) == [(1, 7, 6), (2, 2, 4)]


def test_open_sessions_persist_across_restarts_and_close_at_watermark(
    spark, feeds, output, run
):
    def compute_closed_sessions():
        return collect_tuples(
            activity.start_sessions(spark, feeds.interactions, output, run).result()
        )

    feeds.like("10:00", "10:00")
    assert compute_closed_sessions() == []
    feeds.like("10:30", "11:00:01", "11:29:59")
    assert compute_closed_sessions() == []
    feeds.like("11:30", user=2)
    assert compute_closed_sessions() == [(1, utc_time("10:00"), utc_time("11:00"), 3)]


def test_rejected_post_lines_are_quarantined_unchanged(spark, tmp_path, output, run):
    invalid_lines = [
        ' 1,"a, b",2024-04-15 10:00:00',
        "2,no time,",
        "3,too,many,2024-04-15 10:00:00",
        "id,name,postTime",
    ]
    write_csv_atomically(
        tmp_path / "posts",
        "id,name,postTime",
        *invalid_lines,
        "",
        "4,,2024-04-15 10:00:00",
    )
    ingest.start_post_ingest(spark, str(tmp_path / "posts"), output, run).wait()
    delete_last_commit(run)
    write_csv_atomically(
        tmp_path / "posts", "id,name,postTime", '5,"\\"x\\"",2024-04-15 11:00:00'
    )

    valid_df = ingest.start_post_ingest(
        spark, str(tmp_path / "posts"), output, run
    ).result()
    assert sorted(collect_tuples(valid_df)) == [
        (4, None, utc_time("10:00")),
        (5, '"x"', utc_time("11:00")),
    ]
    assert sorted(
        line
        for line, _ in collect_tuples(BatchLog(spark, f"{output}/quarantine").read())
    ) == sorted(invalid_lines)


def test_each_interaction_file_is_ingested_once(spark, feeds, output, run):
    feeds.like("10:00", user="x")
    ingest.start_interaction_ingest(spark, feeds.interactions, output, run).wait()
    feeds.like("10:01")
    ingested_df = ingest.start_interaction_ingest(
        spark, feeds.interactions, output, run
    ).result()
    assert_same_rows(
        collect_tuples(ingested_df),
        [
            (None, 1, "Like", utc_time("10:00"), True),
            (1, 1, "Like", utc_time("10:01"), False),
        ],
    )


@pytest.mark.parametrize("reuse_stream", [False, True])
def test_late_rows_match_rows_dropped_by_stream_and_merge_idempotently(
    spark, tmp_path, output, reuse_stream
):
    arrivals = [(-3, 1, "10:00"), (-3, 1, "11:30"), (2, 1, None), (9, 1, "09:00")]
    arrivals += [(10, 1, "10:59"), (10, None, "11:00")]
    rows = [
        (user, 1, "Like", time and utc_time(time), batch_no)
        for batch_no, user, time in arrivals
    ]
    history_path = str(tmp_path / "history.parquet")
    schema = "user_id bigint, video_id bigint, event string, event_time timestamp, batch_no int"
    create_local_df(spark, rows, schema).write.parquet(history_path)

    replayed = replay(
        spark, hourly.start_hourly_updates, {"interactions": history_path}, "batch_no"
    )
    assert replayed.deliveries == [-3, 2, 9, 10]
    late_df = late_rows.separate_late_rows(
        spark.read.parquet(history_path),
        output,
        replayed.output if reuse_stream else None,
    )
    assert late_df.count() == 2
    on_time_df = UpsertTable.open(spark, f"{output}/hourly").read().drop("late_rows")
    assert_same_rows(collect_tuples(on_time_df), collect_tuples(replayed.result))

    expected_merged = [
        (utc_time("09:00"), 1, "Like", 1, 1),
        (utc_time("10:00"), 1, "Like", 2, 1),
        (utc_time("11:00"), 1, "Like", 1, 0),
        (utc_time("11:00"), None, "Like", 1, 0),
    ]
    assert_same_rows(
        collect_tuples(late_rows.merge_late_rows(spark, output)), expected_merged
    )
    assert_same_rows(
        collect_tuples(late_rows.merge_late_rows(spark, output)), expected_merged
    )
