"""Hyperparameter tuning and comparison of price models. All models in an experiment share a single scan."""

from __future__ import annotations

from collections.abc import Sequence
from statistics import fmean

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    concat_ws,
    lit,
    transform,
    when,
)

from gableflow.operators.cleaning import drop_incomplete_rows
from gableflow.operators.encoding import Vocabulary
from gableflow.operators.features import FeatureSpace
from gableflow.operators.regression.model import LinearModel
from gableflow.operators.regression.training import (
    MAX_ITERATIONS,
    HoldoutMetrics,
    evaluate,
    build_training_set,
)
from gableflow.operators.splitting import TEST, TRAIN, fold_by_key, split_by_key
from gableflow.plans.housing.recipes import (
    MODEL_CONFIGS,
    RIDGE_PENALTY,
    prepare_training,
)
from gableflow.plans.housing.sales import (
    CATEGORICAL_COLUMNS,
    ID,
    NUMERIC_COLUMNS,
    PRICE,
    cast_houses,
    get_usable_sales,
)
from gableflow.plans.housing.selection import rank_features
from gableflow.session import create_local_df

RIDGE_PENALTIES = (0.3, 30.0, 3000.0, 300000.0)
FOLDS = 5
SELECTION_SIZES = (5, 10, 15, 20, 25, 27)
FEATURE_SETS = ("baseline", "numeric", "bucketized", "one_hot", "combined")

_UNSEEN_LEVEL = "unseen"


def cross_validate_ridge(
    sales: DataFrame, penalties: Sequence[float] = RIDGE_PENALTIES, folds: int = FOLDS
) -> DataFrame:
    """Cross-validate the one-hot model, reporting RMSE per ridge penalty and fold and flagging the best penalty."""
    dataset = prepare_training(
        sales, MODEL_CONFIGS["one_hot"].fit_features(sales), fold_by_key(ID, folds)
    )

    def compute_fold_rmse(fold: int, penalty: float) -> float | None:
        return dataset.rmse(
            dataset.fit([other for other in range(folds) if other != fold], penalty),
            [fold],
        )

    fold_rmses = {
        penalty: [compute_fold_rmse(fold, penalty) for fold in range(folds)]
        for penalty in sorted(penalties)
    }
    valid_rmses = {
        penalty: [rmse for rmse in fold_rmses[penalty] if rmse is not None]
        for penalty in fold_rmses
    }
    mean_rmses = {
        penalty: fmean(values) for penalty, values in valid_rmses.items() if values
    }
    best_penalty = min(mean_rmses, key=mean_rmses.get, default=None)
    rows = [
        (
            penalty,
            fold,
            dataset.count([fold]),
            rmse,
            mean_rmses.get(penalty),
            penalty == best_penalty,
        )
        for penalty in fold_rmses
        for fold, rmse in enumerate(fold_rmses[penalty])
    ]
    schema = "penalty double, fold int, test_rows bigint, rmse double, mean_rmse double, is_best boolean"
    return create_local_df(sales.sparkSession, rows, schema)


def compare_feature_sets(sales: DataFrame) -> DataFrame:
    """Fit the same ridge model on the same rows with each of five feature sets, and report the errors."""
    space = MODEL_CONFIGS["combined"].fit_features(sales)
    dataset = prepare_training(sales, space, split_by_key(ID))
    rows = []
    for name in FEATURE_SETS:
        config = MODEL_CONFIGS[name]
        feature_indices = [space.numeric.index(column) for column in config.numeric]
        feature_indices += space.slot_positions if config.one_hot else []
        feature_indices += space.bucket_positions if config.bucket_bedrooms else []
        rows.append(
            (
                name,
                len(feature_indices),
                *evaluate(
                    dataset, dataset.fit([TRAIN], RIDGE_PENALTY, feature_indices)
                ),
            )
        )
    return create_local_df(
        sales.sparkSession,
        rows,
        f"feature_set string, n_features int, {HoldoutMetrics.SCHEMA}",
    )


def sweep_selection_size(
    sales: DataFrame, sizes: Sequence[int] = SELECTION_SIZES
) -> DataFrame:
    """Report the ridge model's usable row counts and errors for each number of chi-square-selected features.

    The feature sets are nested, so each sale is grouped by its number of leading non-null features in rank
    order, and is then reused for every feature set up to that size.
    """
    if not all(0 < size <= len(NUMERIC_COLUMNS) for size in sizes):
        raise ValueError(
            f"sizes must be from 1 to {len(NUMERIC_COLUMNS)}, got {list(sizes)}"
        )
    space = FeatureSpace(rank_features(sales) or NUMERIC_COLUMNS)
    null_mask = transform(
        array(*space.numeric, lit(None)), lambda value: value.isNull()
    )
    labeled = drop_incomplete_rows(
        cast_houses(sales, [*NUMERIC_COLUMNS, PRICE]), [PRICE]
    )
    with_prefix_length = labeled.withColumn(
        "leading_numbers", array_position(null_mask, True) - 1
    )
    # Filling nulls with zero is safe: a row is only used in fits that exclude its null columns.
    encoded = space.encode(with_prefix_length.na.fill(0, list(NUMERIC_COLUMNS)))
    dataset = build_training_set(
        encoded, space, PRICE, concat_ws(":", split_by_key(ID), "leading_numbers")
    )

    rows = []
    for size in sizes:
        train_splits, test_splits = (
            [
                f"{split}:{prefix_length}"
                for prefix_length in range(size, space.width + 1)
            ]
            for split in (TRAIN, TEST)
        )
        rows.append(
            (
                size,
                *evaluate(
                    dataset,
                    dataset.fit(train_splits, RIDGE_PENALTY, range(size)),
                    train_splits,
                    test_splits,
                ),
            )
        )
    return create_local_df(
        sales.sparkSession, rows, f"n_features int, {HoldoutMetrics.SCHEMA}"
    )


def evaluate_without_leakage(sales: DataFrame) -> DataFrame:
    """Evaluate the one-hot ridge model with vocabularies fitted on the training split only.

    Test rows with a categorical level unseen in training cannot be scored; they are counted as `unseen_rows`.
    """
    train_df = get_usable_sales(
        sales.filter(split_by_key(ID) == TRAIN), levels=CATEGORICAL_COLUMNS
    )
    space = FeatureSpace(NUMERIC_COLUMNS, Vocabulary.fit(train_df, CATEGORICAL_COLUMNS))
    split = when(col("has_unseen_level"), _UNSEEN_LEVEL).otherwise(split_by_key(ID))
    dataset = prepare_training(sales, space, split)
    metrics = evaluate(dataset, dataset.fit([TRAIN], RIDGE_PENALTY))
    schema = f"n_features int, unseen_rows bigint, {HoldoutMetrics.SCHEMA}"
    report = create_local_df(
        sales.sparkSession,
        [(space.width, dataset.count([_UNSEEN_LEVEL]), *metrics)],
        schema,
    )
    return report.select(
        "n_features",
        "train_rows",
        "test_rows",
        "unseen_rows",
        "train_rmse",
        "test_rmse",
    )


def trace_training(
    sales: DataFrame, model: str, max_iterations: int = MAX_ITERATIONS
) -> DataFrame:
    """Train the one-hot model iteratively, save it to the `model` path and report the training RMSE per iteration."""
    space = MODEL_CONFIGS["one_hot"].fit_features(sales)
    dataset = prepare_training(sales, space, split_by_key(ID))
    weights, rmse_history = dataset.fit_iteratively([TRAIN], max_iterations)
    LinearModel(space, weights).save(sales.sparkSession, model)
    rows = [
        (iteration, rmse, iteration == len(rmse_history) - 1)
        for iteration, rmse in enumerate(rmse_history)
    ]
    return create_local_df(
        sales.sparkSession, rows, "iteration int, train_rmse double, is_final boolean"
    )
