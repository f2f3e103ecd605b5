"""Numeric feature selection using chi-square tests, greedy forward selection or lasso regularization."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col

from gableflow.operators.chi_square import ChiSquare, run_independence_tests
from gableflow.operators.cleaning import any_missing, drop_incomplete_rows
from gableflow.operators.counting import count_by
from gableflow.operators.features import FeatureSpace
from gableflow.operators.regression import solvers
from gableflow.operators.regression.model import LinearModel
from gableflow.operators.regression.training import DenseTrainingSet
from gableflow.operators.splitting import TEST, TRAIN, split_by_key
from gableflow.plans.housing.sales import (
    ID,
    NUMERIC_COLUMNS,
    PRICE,
    cast_houses,
    get_usable_sales,
)
from gableflow.session import create_local_df

NUM_SELECTED_FEATURES = 20
LASSO_PENALTY = 1000.0


def compute_price_chi_square(sales: DataFrame) -> dict[str, ChiSquare]:
    """Test each numeric column against the price on usable training rows, treating each distinct value as a category."""
    train_df = get_usable_sales(sales.filter(split_by_key(ID) == TRAIN))
    unpivoted_df = train_df.unpivot(
        PRICE, list(NUMERIC_COLUMNS), "column_name", "value"
    )
    contingency_df = count_by(unpivoted_df, ["column_name", PRICE, "value"], "sales")
    return run_independence_tests(
        contingency_df, "column_name", PRICE, "value", "sales"
    )


def rank_features(sales: DataFrame) -> list[str]:
    """Rank numeric columns by ascending p-value, then schema order. Return an empty list if no training rows are usable."""
    results = compute_price_chi_square(sales)
    return sorted(
        results, key=lambda name: (results[name].p_value, NUMERIC_COLUMNS.index(name))
    )


def select_top_features(
    sales: DataFrame, count: int = NUM_SELECTED_FEATURES
) -> list[str]:
    """Return the `count` most significant numeric columns, in schema order."""
    return sorted(rank_features(sales)[:count], key=NUMERIC_COLUMNS.index)


def project_best_features(
    sales: DataFrame, count: int = NUM_SELECTED_FEATURES
) -> DataFrame:
    """Build vectors of the most significant columns from the raw sales.

    Using the raw rows retains sales that have missing values only in unselected columns; these are flagged
    as `recovered`.
    """
    selected_features = select_top_features(sales, count)
    return drop_incomplete_rows(
        cast_houses(sales, [*NUMERIC_COLUMNS, PRICE]), selected_features
    ).select(
        ID,
        col(PRICE).alias("label"),
        array(*selected_features).cast("array<double>").alias("features"),
        any_missing(
            [name for name in NUMERIC_COLUMNS if name not in selected_features]
        ).alias("recovered"),
    )


def select_forward(sales: DataFrame, count: int = NUM_SELECTED_FEATURES) -> DataFrame:
    """Greedily add the numeric column that most reduces training error, reporting train and test RMSE at each step."""
    training_set = _summarise_numeric_features(sales)
    train_moments = training_set.moments([TRAIN])
    test_moments = training_set.moments([TEST])
    rows = [
        (
            round_no,
            NUMERIC_COLUMNS[feature_index],
            weights.rmse(train_moments),
            weights.rmse(test_moments),
        )
        for round_no, (feature_index, weights) in enumerate(
            solvers.iterate_forward_selection(train_moments, count), start=1
        )
    ]
    return create_local_df(
        sales.sparkSession,
        rows,
        "round_no int, feature string, train_rmse double, test_rmse double",
    )


def lasso_terms(sales: DataFrame, penalty: float = LASSO_PENALTY) -> DataFrame:
    """Return lasso coefficients for the numeric columns. The L1 penalty shrinks weak coefficients to exactly zero."""
    weights = solvers.lasso(
        _summarise_numeric_features(sales).moments([TRAIN]), penalty
    )
    return LinearModel(FeatureSpace(NUMERIC_COLUMNS), weights).terms(sales.sparkSession)


def _summarise_numeric_features(sales: DataFrame) -> DenseTrainingSet:
    feature_space = FeatureSpace(NUMERIC_COLUMNS)
    return DenseTrainingSet(
        feature_space.encode(get_usable_sales(sales)),
        feature_space,
        PRICE,
        split_by_key(ID),
    )
