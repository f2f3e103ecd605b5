"""Test the chi-square, ranking, heavy-hitter and sketch operators."""

import math

import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.stat import ChiSquareTest
from pyspark.sql.functions import asc, desc

from gableflow.operators.chi_square import run_independence_tests, chi_square_survival
from gableflow.operators.counting import (
    count_by,
    estimate_distinct_count,
    find_heavy_hitters,
    quantiles,
)
from gableflow.operators.ranking import row_number_per_group, top_k, top_k_per_group
from tests.helpers import row_counts, get_executed_plan, collect_tuples


def dependence_on_label(df, features):
    contingency_df = count_by(
        df.unpivot("label", features, "feature", "value"),
        ["feature", "label", "value"],
        "n",
    )
    return run_independence_tests(contingency_df, "feature", "label", "value", "n")


def test_chi_square_matches_mllib(spark):
    df = spark.range(3000).selectExpr(
        "id % 10 label", "id % 7 a", "id % 5 b", "abs(xxhash64(id)) % 9 c", "1L d"
    )
    features = ["a", "b", "c", "d"]
    vectors_df = VectorAssembler(inputCols=features, outputCol="features").transform(df)
    results = dependence_on_label(df, features)
    for mllib_row in ChiSquareTest.test(
        vectors_df, "features", "label", flatten=True
    ).collect():
        expected = (
            3000,
            mllib_row.statistic,
            mllib_row.degreesOfFreedom,
            mllib_row.pValue,
        )
        assert results[features[mllib_row.featureIndex]] == pytest.approx(
            expected, abs=1e-6
        )


def test_chi_square_supports_high_cardinality_columns(spark):
    df = spark.range(60_000).selectExpr("id label", "id same")
    assert dependence_on_label(df, ["same"])["same"][:3] == pytest.approx(
        (60_000, 60_000 * 59_999, 59_999**2)
    )


@pytest.mark.parametrize("statistic", [1e-9, 0.3, 3.841, 20.0, 150.0, 1e9])
def test_chi_square_survival_matches_closed_forms(statistic):
    assert chi_square_survival(statistic, 1) == pytest.approx(
        math.erfc(math.sqrt(statistic / 2)), abs=1e-12
    )
    assert chi_square_survival(statistic, 2) == pytest.approx(
        math.exp(-statistic / 2), abs=1e-12
    )


@pytest.mark.parametrize("degrees", [1000, 1_999_998, 2_000_000])
@pytest.mark.parametrize("deviations", [-12, -1, 0, 2, 12])
def test_chi_square_survival_matches_poisson_cdf_for_large_degrees_of_freedom(
    degrees, deviations
):
    rate = (degrees + deviations * math.sqrt(2 * degrees)) / 2
    counts = range(max(degrees // 2 - 30_000, 0), degrees // 2)
    expected = math.fsum(
        math.exp(k * math.log(rate) - rate - math.lgamma(k + 1)) for k in counts
    )
    assert chi_square_survival(2 * rate, degrees) == pytest.approx(expected, abs=2e-8)


def test_top_k_avoids_global_sort(spark):
    top_df = top_k(spark.range(1000).selectExpr("id % 500 n"), [desc("n")], 3, "place")
    assert collect_tuples(top_df) == [(499, 1), (499, 2), (498, 3)]
    assert "TakeOrderedAndProject" in get_executed_plan(
        top_df
    ) and "rangepartitioning" not in get_executed_plan(top_df)


def test_top_k_per_group_prunes_before_shuffle(spark):
    top_df = top_k_per_group(
        spark.range(1000).selectExpr("id", "nullif(id % 2, 0) g"),
        "g",
        [desc("id")],
        2,
        "place",
    )
    assert set(collect_tuples(top_df)) == {
        (999, 1, 1),
        (997, 1, 2),
        (998, None, 1),
        (996, None, 2),
    }
    assert "row_number(), 2, Partial" in get_executed_plan(top_df)


def test_range_partitioned_row_numbers_match_single_sort(spark):
    df = spark.range(300_000).selectExpr(
        "id", "least(id % 10, 2) g", "xxhash64(id) % 1000 n"
    )
    order_by = [desc("n"), asc("id")]
    range_partitioned_df = row_number_per_group(
        df, "g", order_by, "place", max_rows_per_sort=100
    )
    assert row_counts(range_partitioned_df) == row_counts(
        row_number_per_group(df, "g", order_by, "place")
    )


def test_heavy_hitters_are_exact_and_include_null(spark):
    key_expr = "CASE WHEN id < 300 THEN NULL WHEN id < 400 THEN 1 WHEN id < 501 THEN 2 ELSE id END"
    df = spark.range(1000).selectExpr(f"{key_expr} k")
    assert set(collect_tuples(find_heavy_hitters(df, "k", 0.1))) == {
        (None, 300, 1000),
        (2, 101, 1000),
    }


def test_distinct_count_estimate_is_unaffected_by_duplicates_and_partitioning(spark):
    df = spark.range(200_000)
    estimates = {
        input_df.agg(estimate_distinct_count("id")).first()[0]
        for input_df in (df.coalesce(1), df.union(df).repartition(13))
    }
    assert len(estimates) == 1 and estimates.pop() == pytest.approx(200_000, rel=0.05)


def test_large_group_quantiles_are_within_rank_error(spark):
    df = spark.range(200_000).selectExpr("1 g", "id").repartition(11)
    estimates = collect_tuples(quantiles(df, ["g"], "id", [0.01, 0.5, 0.99], 0.001))
    assert len(estimates) == 3
    assert all(
        abs(estimate - probability * count) <= 0.001 * count
        for _, count, probability, estimate in estimates
    )
