"""Test each house-price model query against a brute-force reference fit."""

import numpy as np
import pytest

from gableflow.plans.housing import queries
from gableflow.plans.housing import sql as housing_sql
from gableflow.plans.housing.sales import (
    AREA_COLUMNS,
    CATEGORICAL_COLUMNS,
    NUMERIC_COLUMNS,
    PRICE,
)
from tests import brute_force
from tests.brute_force import fit_and_evaluate, build_feature_matrix, get_one_hot_slots
from tests.helpers import assert_same_rows, run_sql, collect_tuples

TOLERANCE = 1e-6


@pytest.fixture(scope="module", params=["data_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def sales(folder):
    return brute_force.read_houses(folder)


@pytest.fixture(scope="module")
def unpriced(folder):
    return brute_force.read_houses(folder, "unpriced_houses")


@pytest.fixture(scope="module")
def usable(sales):
    return sales.dropna(subset=[*NUMERIC_COLUMNS, PRICE])


@pytest.fixture(scope="module")
def slots(sales):
    return get_one_hot_slots(sales)


@pytest.fixture(scope="module")
def ranking(folder):
    p_values = {
        feature: p_value
        for feature, _, _, p_value in collect_tuples(
            run_sql(housing_sql.PRICE_CHI_SQUARE, folder)
        )
    }
    return sorted(NUMERIC_COLUMNS, key=p_values.get)


@pytest.fixture(scope="module")
def scored(usable):
    weights, _ = fit_and_evaluate(usable, build_feature_matrix(usable))
    test_df = usable[~usable["trains"]]
    return test_df.assign(
        prediction=brute_force.predict(weights, build_feature_matrix(test_df))
    )


@pytest.fixture
def expect(spark, folder):
    def assert_query_returns(query, expected_rows):
        normalized_rows = [
            tuple(
                value.item() if isinstance(value, np.generic) else value
                for value in row
            )
            for row in expected_rows
        ]
        assert_same_rows(
            collect_tuples(query(spark, folder)), normalized_rows, TOLERANCE
        )

    return assert_query_returns


def test_baseline_recipe(expect, sales):
    df = sales.dropna(subset=[*AREA_COLUMNS, PRICE])
    weights, metrics = fit_and_evaluate(df, build_feature_matrix(df, AREA_COLUMNS))
    expect(queries.recipe_baseline, [(4, *metrics)])
    splits = np.where(df["trains"], "train", "test")
    predictions = brute_force.predict(weights, build_feature_matrix(df, AREA_COLUMNS))
    expect(queries.predict, zip(df["id"], splits, df[PRICE].astype(int), predictions))


def test_numeric_recipe_coefficients_and_summary(expect, usable):
    weights, (train_rows, test_rows, train_rmse, test_rmse) = fit_and_evaluate(
        usable, build_feature_matrix(usable)
    )
    expect(queries.recipe_numeric, [(27, train_rows, test_rows, train_rmse, test_rmse)])
    expect(queries.linear_regression, zip(["intercept", *NUMERIC_COLUMNS], weights))
    r_squared = 1 - train_rmse**2 / usable[PRICE][usable["trains"]].var(ddof=0)
    expect(queries.training_summary, [(27, train_rows, train_rmse, r_squared)])


def test_scaled_recipe_includes_unlabeled_sales_when_fitting_ranges(
    expect, sales, usable
):
    complete_features = build_feature_matrix(sales.dropna(subset=NUMERIC_COLUMNS))
    ranges = np.ptp(complete_features, axis=0)
    scaled_features = np.where(
        ranges > 0,
        (build_feature_matrix(usable) - complete_features.min(axis=0))
        / np.maximum(ranges, 1),
        0.5,
    )
    weights, metrics = fit_and_evaluate(usable, scaled_features)
    expect(queries.recipe_scaled, [(27, weights[0], *metrics)])


def test_bucketized_recipe(expect, usable):
    expect(
        queries.recipe_bucketized,
        [(28, *fit_and_evaluate(usable, build_feature_matrix(usable, bucket=True))[1])],
    )


@pytest.mark.parametrize(
    "query, bucket", [(queries.recipe_one_hot, False), (queries.recipe_combined, True)]
)
def test_collinear_recipes_match_least_squares_error(
    expect, usable, slots, query, bucket
):
    features = build_feature_matrix(usable, slots=slots, bucket=bucket)
    expect(query, [(features.shape[1], *fit_and_evaluate(usable, features)[1])])


def test_selected_recipe_and_size_sweep_ignore_nulls_in_unselected_features(
    expect, sales, ranking
):
    def evaluate_top_features(num_features):
        df = sales.dropna(subset=[*ranking[:num_features], PRICE])
        return fit_and_evaluate(
            df, build_feature_matrix(df, ranking[:num_features]), ridge=0.3
        )[1]

    expect(
        queries.recipe_selected,
        [
            (
                ",".join(name for name in NUMERIC_COLUMNS if name in ranking[:20]),
                *evaluate_top_features(20),
            )
        ],
    )
    expect(
        queries.selection_size_sweep,
        [(size, *evaluate_top_features(size)) for size in (5, 10, 15, 20, 25, 27)],
    )


def test_ridge_coefficients_and_predictions_for_new_houses(
    expect, sales, usable, unpriced, slots
):
    weights, _ = fit_and_evaluate(
        usable, build_feature_matrix(usable, slots=slots), ridge=0.3
    )
    expect(
        queries.ridge_regression,
        zip(["intercept", *NUMERIC_COLUMNS, *map("=".join, slots)], weights),
    )

    is_incomplete = unpriced[list(NUMERIC_COLUMNS)].isna().any(axis=1)
    has_unseen_level = np.any(
        [~unpriced[name].isin(sales[name]) for name in CATEGORICAL_COLUMNS], axis=0
    )
    status = np.select(
        [is_incomplete, has_unseen_level], ["incomplete", "unseen_level"], "scored"
    )
    predictions = np.where(
        status == "scored",
        brute_force.predict(weights, build_feature_matrix(unpriced, slots=slots)),
        None,
    )
    assert len(set(status)) == 3
    expect(queries.score_houses, zip(unpriced["id"], status, predictions))


def test_streaming_scoring_matches_numeric_model(expect, usable, unpriced):
    complete_df = unpriced.dropna(subset=NUMERIC_COLUMNS)
    weights, _ = fit_and_evaluate(usable, build_feature_matrix(usable))
    expect(
        queries.score_houses_stream,
        zip(
            complete_df["id"],
            brute_force.predict(weights, build_feature_matrix(complete_df)),
        ),
    )


def test_streaming_refit_uses_all_complete_sales(expect, sales):
    df = sales.dropna(subset=[*AREA_COLUMNS, PRICE])
    weights = brute_force.fit(build_feature_matrix(df, AREA_COLUMNS), df[PRICE])
    expect(
        queries.streaming_refit,
        [
            (term, weight, len(df))
            for term, weight in zip(["intercept", *AREA_COLUMNS], weights)
        ],
    )


def test_holdout_predictions_and_error_metrics(expect, scored):
    def compute_error_metrics(df):
        residuals = df[PRICE] - df["prediction"]
        return (
            len(df),
            residuals.mean(),
            residuals.abs().mean(),
            np.sqrt((residuals**2).mean()),
        )

    def get_max_error_id(df):
        return df["id"][(df[PRICE] - df["prediction"]).abs().idxmax()]

    expect(
        queries.predict_holdout,
        zip(scored["id"], scored[PRICE].astype(int), scored["prediction"]),
    )
    expect(queries.evaluate_rmse, [compute_error_metrics(scored)])
    groups = scored.groupby("neighborhood")
    expect(
        queries.errors_by_neighborhood,
        [
            (name, *compute_error_metrics(df), get_max_error_id(df))
            for name, df in groups
        ],
    )


def test_neighborhood_models(expect, sales):
    def fit_neighborhood_model(df):
        if df["trains"].sum() < 10:
            return df["trains"].sum(), (~df["trains"]).sum(), *[None] * 7
        weights, metrics = fit_and_evaluate(df, build_feature_matrix(df, AREA_COLUMNS))
        return *metrics[:2], *weights, *metrics[2:]

    groups = sales.dropna(subset=[*AREA_COLUMNS, PRICE]).groupby("neighborhood")
    expect(
        queries.neighborhood_models,
        [(name, *fit_neighborhood_model(df)) for name, df in groups],
    )


def test_backtest_trains_only_on_earlier_years(expect, usable):
    dated_df = usable.assign(
        year=usable["yr_sold"].map(brute_force.read_integer)
    ).dropna(subset="year")
    expected = []
    for year in sorted(set(dated_df["year"]))[1:]:
        window_df = dated_df[dated_df["year"] <= year]
        test_df = dated_df[dated_df["year"] == year]
        weights, metrics = fit_and_evaluate(
            window_df, build_feature_matrix(window_df), trains=window_df["year"] < year
        )
        expected.append(
            (
                int(year),
                *metrics,
                (
                    test_df[PRICE]
                    - brute_force.predict(weights, build_feature_matrix(test_df))
                ).mean(),
            )
        )
    expect(queries.yearly_backtest, expected)


def test_feature_sets_are_compared_on_the_same_rows(expect, usable, slots):
    feature_sets = {
        "baseline": build_feature_matrix(usable, AREA_COLUMNS),
        "numeric": build_feature_matrix(usable),
        "bucketized": build_feature_matrix(usable, bucket=True),
        "one_hot": build_feature_matrix(usable, slots=slots),
        "combined": build_feature_matrix(usable, slots=slots, bucket=True),
    }
    expected = [
        (name, features.shape[1], *fit_and_evaluate(usable, features, ridge=0.3)[1])
        for name, features in feature_sets.items()
    ]
    expect(queries.feature_set_comparison, expected)


def test_cross_validation(expect, usable, slots):
    features = build_feature_matrix(usable, slots=slots)
    metrics_by_penalty = {
        penalty: [
            fit_and_evaluate(usable, features, penalty, trains=usable["fold"] != fold)[
                1
            ]
            for fold in range(5)
        ]
        for penalty in (0.3, 30.0, 3000.0, 300000.0)
    }
    mean_rmse = {
        penalty: np.mean([metrics[3] for metrics in fold_metrics])
        for penalty, fold_metrics in metrics_by_penalty.items()
    }
    expected = [
        (
            penalty,
            fold,
            test_rows,
            test_rmse,
            mean_rmse[penalty],
            mean_rmse[penalty] == min(mean_rmse.values()),
        )
        for penalty, fold_metrics in metrics_by_penalty.items()
        for fold, (_, test_rows, _, test_rmse) in enumerate(fold_metrics)
    ]
    expect(queries.ridge_cross_validation, expected)


def test_train_only_recipe_skips_rows_with_unseen_levels(expect, usable):
    train_df = usable[usable["trains"]]
    known_levels_df = usable[
        np.all(
            [usable[name].isin(train_df[name]) for name in CATEGORICAL_COLUMNS], axis=0
        )
    ]
    features = build_feature_matrix(known_levels_df, slots=get_one_hot_slots(train_df))
    _, metrics = fit_and_evaluate(known_levels_df, features, ridge=0.3)
    assert len(known_levels_df) < len(usable)
    expect(
        queries.recipe_train_only,
        [
            (
                features.shape[1],
                *metrics[:2],
                len(usable) - len(known_levels_df),
                *metrics[2:],
            )
        ],
    )


def test_forward_selection(expect, usable):
    selected, expected = [], []
    for step in range(1, 21):
        candidates = [name for name in NUMERIC_COLUMNS if name not in selected]
        errors = {
            name: fit_and_evaluate(
                usable, build_feature_matrix(usable, [*selected, name])
            )[1][2:]
            for name in candidates
        }
        min_rmse = min(train_rmse for train_rmse, _ in errors.values())
        selected.append(
            next(
                name
                for name, (train_rmse, _) in errors.items()
                if train_rmse <= min_rmse * (1 + 1e-10)
            )
        )
        expected.append((step, selected[-1], *errors[selected[-1]]))
    expect(queries.forward_selection, expected)


def test_lasso_satisfies_kkt_conditions(spark, folder, usable):
    terms = dict(collect_tuples(queries.lasso_regression(spark, folder)))
    weights = np.array([terms[name] for name in ("intercept", *NUMERIC_COLUMNS)])
    train_df = usable[usable["trains"]]
    features = build_feature_matrix(train_df)
    residuals = train_df[PRICE].to_numpy() - brute_force.predict(weights, features)
    negative_gradient = features.T @ residuals / len(train_df)
    l1_penalty = 1000 * features.std(axis=0)
    active_mask = weights[1:] != 0

    assert 0 < active_mask.sum() < len(NUMERIC_COLUMNS)
    assert residuals.mean() == pytest.approx(0, abs=TOLERANCE)
    assert negative_gradient[active_mask] == pytest.approx(
        np.sign(weights[1:][active_mask]) * l1_penalty[active_mask], rel=TOLERANCE
    )
    assert (
        np.abs(negative_gradient[~active_mask]) <= l1_penalty[~active_mask] + TOLERANCE
    ).all()


def test_iterative_training_converges_to_minimum_rmse(spark, folder, usable, slots):
    iterations, errors, final_flags = zip(
        *sorted(collect_tuples(queries.training_progress(spark, folder)))
    )
    min_rmse = fit_and_evaluate(usable, build_feature_matrix(usable, slots=slots))[1][2]

    assert iterations == tuple(range(len(iterations))) and len(iterations) <= 1001
    assert final_flags == (*[False] * (len(final_flags) - 1), True)
    assert errors[0] == pytest.approx(usable[PRICE][usable["trains"]].std(ddof=0))
    assert sorted(errors, reverse=True) == list(errors)
    assert min_rmse * (1 - TOLERANCE) <= errors[-1] <= min_rmse + 0.001 * errors[0]


def test_quantile_estimates_are_within_rank_error(spark, folder, sales):
    estimates = collect_tuples(queries.numeric_quantiles(spark, folder))
    assert len(set(estimates)) == 28 * 5
    assert all(
        brute_force.is_quantile(value, sales[name].dropna(), probability, 0.001)
        for name, probability, value in estimates
    )


def test_random_split_is_complete_proportional_and_stable(spark, folder, sales):
    split_df = queries.random_split(spark, folder)
    rows = collect_tuples(split_df)
    complete_rows = sales.dropna(subset=AREA_COLUMNS)[
        [*AREA_COLUMNS, PRICE]
    ].itertuples(index=False)
    expected = [
        tuple(None if np.isnan(value) else int(value) for value in row)
        for row in complete_rows
    ]
    reread_rows = collect_tuples(split_df.filter("split = 'train'")) + collect_tuples(
        split_df.repartition(3).filter("split = 'test'")
    )

    assert_same_rows([row[:-1] for row in rows], expected)
    assert abs(
        sum(row[-1] == "train" for row in rows) - 0.7 * len(rows)
    ) <= 2.5 * np.sqrt(len(rows))
    assert_same_rows(reread_rows, rows)


EXPECTED_WITHOUT_SALES = {
    queries.recipe_baseline: [(4, 0, 0, None, None)],
    queries.recipe_numeric: [(27, 0, 0, None, None)],
    queries.recipe_selected: [("", 0, 0, None, None)],
    queries.recipe_scaled: [(27, None, 0, 0, None, None)],
    queries.recipe_combined: [(28, 0, 0, None, None)],
    queries.recipe_train_only: [(27, 0, 0, 0, None, None)],
    queries.training_summary: [(27, 0, None, None)],
    queries.evaluate_rmse: [(0, None, None, None)],
    queries.selection_size_sweep: [
        (size, 0, 0, None, None) for size in (5, 10, 15, 20, 25, 27)
    ],
    queries.ridge_cross_validation: [
        (penalty, fold, 0, None, None, False)
        for penalty in (0.3, 30.0, 3000.0, 300000.0)
        for fold in range(5)
    ],
    queries.linear_regression: [],
    queries.ridge_regression: [],
    queries.lasso_regression: [],
    queries.forward_selection: [],
    queries.training_progress: [],
    queries.neighborhood_models: [],
    queries.yearly_backtest: [],
    queries.score_houses: [],
    queries.score_houses_stream: [],
    queries.streaming_refit: [],
    queries.numeric_quantiles: [],
    queries.random_split: [],
}


@pytest.mark.parametrize(
    "query", EXPECTED_WITHOUT_SALES, ids=lambda query: query.__name__
)
def test_queries_handle_empty_sales_table(spark, empty_dir, query):
    assert_same_rows(
        collect_tuples(query(spark, empty_dir)), EXPECTED_WITHOUT_SALES[query]
    )
