"""Test moments and solvers against NumPy and MLlib, including cases that break naive normal equations."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.regression import LinearRegression
from pyspark.sql.functions import col

from gableflow.operators.encoding import Vocabulary
from gableflow.operators.features import FeatureSpace
from gableflow.operators.regression import solvers
from gableflow.operators.regression.backtest import backtest
from gableflow.operators.regression.model import LinearModel, error_aggregates
from gableflow.operators.regression.moments import Moments
from gableflow.operators.regression.training import (
    SparseTrainingSet,
    DenseTrainingSet,
    evaluate,
    build_training_set,
)
from gableflow.operators.scaling import MinMaxRanges
from gableflow.operators.splitting import TEST, TRAIN, split_by_key
from tests.helpers import assert_same_rows, collect_tuples


def compute_moments(*columns) -> Moments:
    return Moments.of_numbers(np.column_stack(columns).astype(float))


@pytest.fixture
def random():
    return np.random.default_rng(3)


@pytest.fixture(scope="module")
def rows(spark):
    random = np.random.default_rng(1)
    a, b, noise = random.normal(size=(3, 2000))
    kind = random.integers(4, size=2000)
    pdf = pd.DataFrame(
        {"id": range(2000), "a": 100 * a, "b": a + b, "weak": random.normal(size=2000)}
    )
    return spark.createDataFrame(
        pdf.assign(kind=kind.astype(str), label=5 + 3 * a - 2 * b + kind + noise)
    )


@pytest.fixture(scope="module")
def space(rows):
    return FeatureSpace(["a", "b", "weak"], Vocabulary.fit(rows, ["kind"]), {"b": [0]})


@pytest.fixture(scope="module")
def summarised(rows, space):
    return DenseTrainingSet(space.encode(rows), space, "label", split_by_key("id"))


def test_moments_from_category_indices_match_one_hot_encoding(random):
    numeric_features = random.normal(size=(200, 2))
    slot_counts = [3, 0, 2]
    indices = np.column_stack(
        [random.integers(-1, count + 1, size=200) for count in slot_counts]
    )
    one_hot = [
        indices[:, column] == level
        for column, count in enumerate(slot_counts)
        for level in range(count)
    ]
    design_matrix = np.column_stack([numeric_features, *one_hot])

    merged = Moments.of_rows(numeric_features[:7], indices[:7], slot_counts)
    merged += Moments.of_rows(numeric_features[7:], indices[7:], slot_counts)
    assert merged.mean == pytest.approx(design_matrix.mean(axis=0))
    assert merged.scatter == pytest.approx(np.cov(design_matrix.T, ddof=0) * 200)


def test_near_constant_indicator_scatter_exactly_negates_its_complement(random):
    indices = (np.arange(9973) < 3).astype(int).reshape(-1, 1)
    scatter = Moments.of_rows(
        random.integers(10**5, size=(9973, 1)).astype(float), indices, [2]
    ).scatter
    assert (scatter[1] == -scatter[2]).all()


def test_large_offset_preserves_precision_and_constant_feature_has_zero_weight(random):
    x = random.integers(10, size=100)
    partial_moments = [
        compute_moments(1e9 + chunk, np.full(len(chunk), 0.1), 2 * chunk)
        for chunk in np.array_split(x, 7)
    ]
    weights = solvers.least_squares(sum(partial_moments, Moments.empty(3)))
    assert weights.coefficients[0] == pytest.approx(2) and weights.coefficients[1] == 0


def test_underdetermined_system_fits_with_zero_rmse(random):
    moments = compute_moments(
        random.integers(1000, size=(20, 50)), random.integers(10**6, size=20)
    )
    assert solvers.least_squares(moments).rmse(moments) == pytest.approx(0, abs=1e-8)


def test_duplicate_features_get_equal_weights(random):
    x = random.normal(size=50)
    assert solvers.least_squares(
        compute_moments(x, x, 4 * x + 1)
    ).coefficients == pytest.approx([2, 2])


def test_single_row_gives_intercept_only_model_and_no_ridge_model():
    moments = compute_moments([3], [7])
    assert (
        solvers.least_squares(moments).intercept
        == solvers.lasso(moments, 1.0).intercept
        == 7
    )
    assert solvers.ridge(moments, 0.3) is None
    assert len(list(solvers.iterate_conjugate_gradient(moments, 10, 1e-7))) == 1


@pytest.mark.parametrize("seed", range(20))
def test_lasso_converges_on_collinear_features(seed):
    random = np.random.default_rng(seed)
    base = random.integers(100, size=(int(random.integers(3, 40)), 5))
    features = np.column_stack(
        [base, base[:, :3].sum(axis=1), base[:, 0], base[:, 1] - base[:, 4]]
    )
    label = base @ random.normal(size=5) + random.normal(size=len(base))
    weights = solvers.lasso(compute_moments(features, label), 0.5)

    neg_gradient = (
        (label - weights.intercept - features @ weights.coefficients)
        @ features
        / len(base)
        / features.std(axis=0)
    )
    active_mask = weights.coefficients != 0
    assert neg_gradient[active_mask] == pytest.approx(
        0.5 * np.sign(weights.coefficients[active_mask])
    )
    assert np.abs(neg_gradient).max() <= 0.5 + 1e-6


def test_iterative_fit_stops_at_max_iterations(summarised):
    assert len(summarised.fit_iteratively([TRAIN], 2)[1]) == 3


@pytest.mark.parametrize(
    "penalty, l1_share",
    [(0.0, 0.0), (0.3, 0.0), (0.3, 1.0)],
    ids=["plain", "ridge", "lasso"],
)
def test_fit_matches_mllib(rows, space, summarised, penalty, l1_share):
    train_df = space.encode(rows.where(split_by_key("id") == TRAIN))
    vectors_df = space.assemble(train_df).withColumn("features", space.vector())
    expected = LinearRegression(
        regParam=penalty, elasticNetParam=l1_share, tol=1e-14, maxIter=500
    ).fit(vectors_df)
    weights = (
        solvers.lasso(summarised.moments([TRAIN]), penalty)
        if l1_share
        else summarised.fit([TRAIN], penalty)
    )

    assert weights.coefficients == pytest.approx(
        expected.coefficients.toArray(), abs=1e-6
    )
    assert summarised.rmse(weights, [TRAIN]) == pytest.approx(
        expected.summary.rootMeanSquaredError
    )


def test_sparse_fallback_for_wide_feature_sets_matches_dense_fit(
    rows, space, summarised
):
    sparse_set = build_training_set(
        space.encode(rows), space, "label", split_by_key("id"), max_summary_width=3
    )
    assert isinstance(sparse_set, SparseTrainingSet)
    for options in ({}, {"ridge": 0.3, "positions": [4, 0, 1]}):
        weights = sparse_set.fit([TRAIN], **options)
        expected = summarised.fit([TRAIN], **options)
        assert weights.coefficients == pytest.approx(expected.coefficients, abs=1e-5)
        assert evaluate(sparse_set, weights) == pytest.approx(
            evaluate(summarised, expected)
        )

    errors = sparse_set.fit_iteratively([TRAIN], 100)[1]
    expected_errors = summarised.fit_iteratively([TRAIN], 100)[1]
    assert (errors[0], errors[-1]) == pytest.approx(
        (expected_errors[0], expected_errors[-1])
    )
    assert sparse_set.fit(["no such part"]) is None


def test_thousands_of_collinear_features_fit_exactly_in_one_scan(spark, random):
    street, agent, rooms = (
        random.integers(cardinality, size=7000) for cardinality in (1900, 250, 9)
    )
    categorical = {"street": street, "district": street // 50, "agent": agent}
    numeric = {"lower": 90 * rooms, "upper": random.integers(900, size=7000)}
    numeric["both"] = numeric["lower"] + numeric["upper"]
    price = 80 * numeric["both"] + 40 * street + 9000 * random.normal(size=7000)
    pdf = pd.DataFrame({**numeric, **categorical, "price": price}).astype(
        dict.fromkeys(categorical, str)
    )
    houses_df = spark.createDataFrame(pdf)
    space = FeatureSpace(list(numeric), Vocabulary.fit(houses_df, list(categorical)))
    training_set = build_training_set(
        space.encode(houses_df), space, "price", col("upper") % 3
    )
    assert space.width > 2048

    terms = [row.term for row in space.layout(spark).orderBy("position").collect()]
    features = pd.get_dummies(pdf, prefix_sep="=")[terms].to_numpy(float)
    standardised = (features - features.mean(axis=0)) / features.std(axis=0)
    normal_matrix = standardised.T @ standardised / 7000 + 0.3 / price.std() * np.eye(
        space.width
    )
    expected = np.linalg.solve(
        normal_matrix, standardised.T @ (price - price.mean()) / 7000
    ) / features.std(axis=0)

    last_job_id = max(spark.sparkContext.statusTracker().getJobIdsForGroup())
    assert training_set.fit([0, 1, 2], ridge=0.3).coefficients == pytest.approx(
        expected, rel=1e-6
    )
    ols_weights = training_set.fit([0, 1, 2])
    assert (
        np.abs(
            (price - ols_weights.intercept - features @ ols_weights.coefficients)
            @ standardised
            / 7000
        ).max()
        < 1e-6
    )
    assert max(spark.sparkContext.statusTracker().getJobIdsForGroup()) == last_job_id
    with pytest.raises(ArithmeticError):
        solvers.solve_conjugate_gradient(
            training_set.moments([0, 1]), 0.3, max_iterations=2
        )


def test_large_cross_product_matrix_is_not_collected_to_driver(
    rows, space, summarised, monkeypatch
):
    monkeypatch.setattr(
        "gableflow.operators.regression.sparse._MAX_CELLS_COLLECTED", 10
    )
    monkeypatch.setattr(solvers, "_SOLVED_EXACTLY", 3)
    collected = []
    original_to_arrow = type(rows).toArrow

    def to_arrow_spy(df):
        collected.append(original_to_arrow(df))
        return collected[-1]

    encoded_df = space.encode(rows)
    monkeypatch.setattr(type(rows), "toArrow", to_arrow_spy)
    sparse_set = SparseTrainingSet(encoded_df, space, "label", split_by_key("id"))
    weights = sparse_set.fit([TRAIN, TEST])
    expected = summarised.fit([TRAIN, TEST])
    assert weights.coefficients == pytest.approx(expected.coefficients, abs=1e-5)
    assert evaluate(sparse_set, weights) == pytest.approx(
        evaluate(summarised, expected)
    )
    assert sparse_set.fit(["no such part"]) is None
    assert max(map(len, collected)) <= space.width + 2


def test_multilevel_tree_aggregation_preserves_moments(
    rows, space, summarised, monkeypatch
):
    monkeypatch.setattr("gableflow.operators.regression.moments._MERGE_FAN_IN", 3)
    monkeypatch.setattr(
        "gableflow.operators.regression.moments._MAX_CELLS_COLLECTED_PER_PART", 0
    )
    training_set = DenseTrainingSet(
        space.encode(rows.repartition(20)), space, "label", split_by_key("id")
    )
    assert training_set.moments([TEST]).scatter == pytest.approx(
        summarised.moments([TEST]).scatter
    )


def test_reloaded_model_rmse_matches_rmse_from_moments(spark, rows, output):
    space = FeatureSpace(
        ["a", "b"],
        Vocabulary.fit(rows, ["kind"]),
        {"b": [0]},
        MinMaxRanges.fit(rows, ["a", "b"]),
    )
    training_set = build_training_set(
        space.encode(rows), space, "label", split_by_key("id")
    )
    weights = training_set.fit([TRAIN])
    LinearModel(space, weights).save(spark, output)

    predictions_df = LinearModel.load(spark, output).predict(
        rows.where(split_by_key("id") == TEST)
    )
    metrics = predictions_df.agg(*error_aggregates("label", "prediction")).first()
    assert metrics.rmse == pytest.approx(training_set.rmse(weights, [TEST]))


def test_model_without_weights_predicts_null(spark, rows, output):
    LinearModel(FeatureSpace(["a"]), None).save(spark, output)
    assert (
        LinearModel.load(spark, output)
        .predict(rows)
        .where(col("prediction").isNull())
        .count()
        == 2000
    )


def test_backtest_accumulates_totals_across_blocks_of_sparse_periods(spark, random):
    sparse_periods = [
        *random.integers(-(2**31) + 1, 2**31, 150),
        -1,
        0,
        2**16 - 1,
        2**16,
        2**31 - 1,
    ]
    period = random.permutation([-(2**31)] * 20 + [2008] * 300 + sparse_periods * 2)
    design_matrix = np.column_stack(
        [np.ones(len(period)), random.normal(size=(len(period), 2))]
    )
    label = design_matrix @ [3, 2, -1] + random.normal(size=len(period))
    expected = []
    for test_period in np.unique(period)[1:]:
        train_mask, test_mask = period < test_period, period == test_period
        residuals = (
            label
            - design_matrix
            @ np.linalg.lstsq(design_matrix[train_mask], label[train_mask])[0]
        )
        rmse = [
            float(np.sqrt(np.mean(residuals[mask] ** 2)))
            for mask in (train_mask, test_mask)
        ]
        expected.append(
            (
                int(test_period),
                int(train_mask.sum()),
                int(test_mask.sum()),
                *rmse,
                float(residuals[test_mask].mean()),
            )
        )

    pdf = pd.DataFrame(
        {
            "period": period,
            "a": design_matrix[:, 1],
            "b": design_matrix[:, 2],
            "label": label,
        }
    )
    report_df = backtest(
        spark.createDataFrame(pdf).repartition(5), "period", ["a", "b"], "label"
    )
    assert_same_rows(collect_tuples(report_df), expected)
