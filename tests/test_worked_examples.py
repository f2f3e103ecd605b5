"""Test queries on small synthetic datasets against hand-calculated results."""

import math
from datetime import date

import pytest

from gableflow.plans.engagement import queries as engagement
from gableflow.plans.engagement.feeds import INTERACTIONS, POSTS
from gableflow.plans.housing import queries as housing
from gableflow.plans.housing.sales import CATEGORICAL_COLUMNS, NUMERIC_COLUMNS, PRICE
from gableflow.plans.telemetry import queries as telemetry
from gableflow.plans.telemetry.samples import SAMPLES
from gableflow.plans.text import queries as text
from gableflow.session import create_local_df
from tests.brute_force import id_hash
from tests.helpers import assert_same_rows, utc_time, collect_tuples

PROFILES_SCHEMA = "id bigint, name string, age string, gender string"
A, B, C, D, NO_PORCH, NO_LOT = [key for key in range(30) if id_hash(key) % 100 < 70][:6]
# Four perfectly associated observations in a 2 x 2 contingency table give a chi-square statistic of 4 (|z| = 2).
P_VALUE_CHI2_4 = round(math.erfc(2 / math.sqrt(2)), 6)


def make_house_row(key, **overrides):
    return (
        key,
        *{
            **dict.fromkeys(NUMERIC_COLUMNS, "1"),
            **dict.fromkeys(CATEGORICAL_COLUMNS, "x"),
            PRICE: None,
            **overrides,
        }.values(),
    )


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Write the test tables as Parquet and return their directory.

    In the four valid sales, only pool_area (the last numeric column) and street are associated with price.
    """
    data_dir = tmp_path_factory.mktemp("worked")
    houses_schema = ", ".join(
        [
            "id bigint",
            *(
                f"{name} string"
                for name in (*NUMERIC_COLUMNS, *CATEGORICAL_COLUMNS, PRICE)
            ),
        ]
    )
    low_priced = {PRICE: "50000", "pool_area": "0"}
    high_priced = {PRICE: "150000", "pool_area": "8", "street": "paved"}
    sales = [
        make_house_row(A, **low_priced),
        make_house_row(B, **low_priced, lot_area=" 3.9"),
        make_house_row(C, **high_priced),
        make_house_row(D, **high_priced, lot_area="3"),
    ]
    sales += [
        make_house_row(NO_PORCH, screen_porch="NA", lot_area="2"),
        make_house_row(NO_LOT, lot_area="1e3"),
    ]
    interactions = [
        (1, 7, "Like", utc_time("10:00"), 0),
        (1, 7, "Like", utc_time("11:00"), 0),
        (2, 7, "Comment", utc_time("11:10"), 0),
        (2, 7, "Comment", utc_time("10:59:59"), 1),
        (9, 7, "Like", utc_time("09:59:59"), 1),
        (None, 8, "Like", utc_time("11:00"), 1),
        (9, 7, "Like", None, 1),
        (9, 7, "Like", utc_time("15:30"), 2),
    ]
    profiles = [
        (1, "Ana", "30", "Female"),
        (2, "Bo", "999", "Male"),
        (3, "Cy", None, None),
        (4, "Di", "5", None),
    ]
    later_profiles = [
        (1, "Ana", "30.0", "Female"),
        profiles[2],
        profiles[2],
        (5, "Ed", None, None),
        (None, "?", None, None),
    ]
    samples = [
        ("a", utc_time("10:00"), 0.5, 1, 4),
        ("b", utc_time("10:00"), math.nan, 6, 4),
        ("c", utc_time("10:00"), -1.0, 1, 0),
    ]
    for name, rows, schema in [
        ("house_sales", sales, houses_schema),
        (
            "unpriced_houses",
            [
                make_house_row(90, street="Paved"),
                make_house_row(91, street="Paved", alley=None),
            ],
            houses_schema,
        ),
        ("interactions", interactions, f"{INTERACTIONS.schema}, batch_no int"),
        (
            "video_posts",
            [(7, "first", utc_time("10:00")), (7, "again", utc_time("15:00"))],
            POSTS.schema,
        ),
        ("user_profiles", profiles, PROFILES_SCHEMA),
        (
            "user_profiles_later",
            [*later_profiles, profiles[3], (4, "di", "5", None)],
            PROFILES_SCHEMA,
        ),
        ("host_samples", samples, SAMPLES.schema),
        (
            "documents",
            [(1, "b a b", "en"), (2, "c", "en"), (3, "a", "de")],
            "doc_id bigint, text string, lang string",
        ),
    ]:
        create_local_df(spark, rows, schema).coalesce(1).write.parquet(
            str(data_dir / f"{name}.parquet")
        )
    return str(data_dir)


@pytest.fixture
def rows_of(spark, tables):
    return lambda query, *columns: collect_tuples(
        query(spark, tables).select(*columns or "*")
    )


def test_projections_keep_raw_text_and_vectors_skip_incomplete_sales(rows_of):
    assert (B, " 3.9", "1", "1", "1", "50000") in rows_of(housing.select_columns)
    lot_areas = {A: 1.0, B: 3.0, C: 1.0, D: 3.0, NO_PORCH: 2.0}
    assert_same_rows(
        rows_of(housing.drop_columns, "id", "features"),
        [(key, [lot_areas[key], 1, 1, 1]) for key in lot_areas],
    )
    assert_same_rows(
        rows_of(housing.vectorize_columns),
        [(key, [lot_areas[key]], [1], [1], [1]) for key in lot_areas],
    )


def test_chi_square_selects_significant_feature_and_breaks_ties_by_column_order(
    rows_of,
):
    selected_columns = [
        value
        for row in rows_of(housing.chi_square_select)
        for value in row
        if value in NUMERIC_COLUMNS
    ]
    assert sorted(selected_columns) == sorted(["pool_area", *NUMERIC_COLUMNS[:19]])


def test_sale_missing_only_unselected_feature_is_recovered(rows_of):
    rows_by_id = {key: values for key, *values in rows_of(housing.project_selected)}
    assert {key: recovered for key, (_, _, recovered) in rows_by_id.items()} == {
        A: 0,
        B: 0,
        C: 0,
        D: 0,
        NO_PORCH: 1,
    }
    assert rows_by_id[D] == [150_000, [1, 3, *[1] * 17, 8], False]


def test_numeric_profile_counts_missing_and_unparseable_values(rows_of):
    profile = {name: stats for name, *stats in rows_of(housing.numeric_column_profile)}
    assert profile["lot_area"] == pytest.approx([0, 0, 1, 5, 1, 3, 2, math.sqrt(4 / 5)])
    assert profile["screen_porch"] == [0, 1, 0, 5, 1, 1, 1, 0]
    assert profile[PRICE] == pytest.approx(
        [2, 0, 0, 4, 50_000, 150_000, 100_000, 50_000]
    )


def test_feature_correlations_and_category_chi_square(rows_of):
    price_correlations = {
        left: stats
        for left, right, *stats in rows_of(housing.feature_correlations)
        if right == PRICE
    }
    assert [
        price_correlations[name] for name in ("pool_area", "lot_area", "full_bath")
    ] == [[4, 1], [4, 0], [4, None]]
    chi_square_results = {
        name: stats for name, *stats in rows_of(housing.category_chi_square)
    }
    assert (chi_square_results["street"], chi_square_results["alley"]) == (
        [4, 1, P_VALUE_CHI2_4],
        [0, 0, 1],
    )


def test_unseen_levels_include_case_mismatches_and_nulls(rows_of):
    assert_same_rows(
        rows_of(housing.unseen_levels), [("street", "Paved", 2), ("alley", "NA", 1)]
    )


def test_tumbling_window_end_is_exclusive_and_first_hour_end_is_inclusive(rows_of):
    windows = {
        time: [start, end]
        for *_, time, start, end in rows_of(engagement.tumbling_window)
    }
    assert (windows[utc_time("10:59:59")], windows[utc_time("11:00")]) == (
        [utc_time("10:00"), utc_time("11:00")],
        [utc_time("11:00"), utc_time("12:00")],
    )
    flags = dict(
        rows_of(engagement.time_range_predicate, "event_time", "in_first_hour")
    )
    out_of_range = dict.fromkeys(
        [utc_time("09:59:59"), utc_time("11:10"), utc_time("15:30"), None], False
    )
    assert flags == out_of_range | dict.fromkeys(
        [utc_time("10:00"), utc_time("10:59:59"), utc_time("11:00")], True
    )


def test_join_loss_report_counts_every_join_outcome(rows_of):
    day = date(2024, 4, 15)
    expected = [
        (day, "matched", "matched", 3),
        (day, "matched", "after_first_hour", 1),
        (day, "no_profile", "before_post", 1),
        (day, "no_profile", "matched", 1),
        (day, "no_user", "no_post", 1),
        (None, "no_profile", "incomplete", 1),
    ]
    assert_same_rows(rows_of(engagement.join_loss_report), expected)


def test_first_hour_audience_and_event_profile_chi_square(rows_of):
    assert_same_rows(
        rows_of(engagement.first_hour_audience),
        [(7, "Female", 1, 30.0), (7, "Male", 1, None)],
    )
    expected = [
        (attribute, 4, 4.0, 1, P_VALUE_CHI2_4) for attribute in ("gender", "age")
    ]
    assert_same_rows(rows_of(engagement.event_profile_chi_square), expected)


def test_rows_10_and_70_minutes_late_are_dropped_by_shorter_watermark_delays(rows_of):
    dropped_by_delay = {0: 2, 5: 2, 30: 1, 120: 0, 720: 0, 1440: 0}
    expected = [
        (delay, dropped, 7, dropped / 7) for delay, dropped in dropped_by_delay.items()
    ]
    assert_same_rows(rows_of(engagement.lateness_tradeoff), expected)


def test_profile_changes(rows_of):
    expected = [
        (1, "Ana", "30", "Female", "old", "changed"),
        (1, "Ana", "30.0", "Female", "new", "changed"),
        (2, "Bo", "999", "Male", "old", "removed"),
        (4, "di", "5", None, "new", "changed"),
        (5, "Ed", None, None, "new", "added"),
    ]
    assert_same_rows(rows_of(engagement.profile_export_changes), expected)


def test_percentages_are_unclamped_and_null_where_not_finite(rows_of):
    time = utc_time("10:00")
    expected = [
        ("a", time, 50.0, 75.0),
        ("b", time, None, -50.0),
        ("c", time, -100.0, None),
    ]
    assert_same_rows(rows_of(telemetry.usage_percentages), expected)
    assert_same_rows(
        rows_of(telemetry.cpu_usage_pct), [("a", time, 50.0), ("c", time, -100.0)]
    )
    assert_same_rows(
        rows_of(telemetry.memory_usage_pct), [("a", time, 75.0), ("b", time, -50.0)]
    )


def test_top_words_by_language_breaks_ties_by_word_descending(rows_of):
    expected = [
        ("de", 1, "a", 1),
        ("en", 1, "b", 2),
        ("en", 2, "c", 1),
        ("en", 3, "a", 1),
    ]
    assert_same_rows(rows_of(text.top_words_by_language), expected)
