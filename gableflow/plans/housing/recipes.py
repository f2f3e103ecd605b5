"""Named model configurations (recipes) for building features from raw sales and fitting a price model."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame

from gableflow.operators.cleaning import drop_incomplete_rows
from gableflow.operators.encoding import Vocabulary
from gableflow.operators.features import FeatureSpace
from gableflow.operators.regression.model import LinearModel
from gableflow.operators.regression.training import (
    HoldoutMetrics,
    TrainingSet,
    evaluate,
    build_training_set,
)
from gableflow.operators.scaling import MinMaxRanges
from gableflow.operators.splitting import TRAIN, split_by_key
from gableflow.plans.housing.sales import (
    AREA_COLUMNS,
    BEDROOM_SPLITS,
    BEDROOMS,
    CATEGORICAL_COLUMNS,
    ID,
    NUMERIC_COLUMNS,
    PRICE,
    cast_houses,
    get_usable_sales,
)
from gableflow.plans.housing.selection import NUM_SELECTED_FEATURES, select_top_features
from gableflow.session import create_local_df

RIDGE_PENALTY = 0.3


@dataclass(frozen=True)
class ModelConfig:
    """Feature settings and ridge penalty for a price model.

    Attributes:
        numeric: The numeric columns to use.
        select: Use this many chi-square-selected numeric columns instead. Selection uses only training rows.
        scale: Min-max scale the numeric features, with ranges fitted on all complete sales.
        one_hot: Add one-hot encoded categorical columns, with vocabularies fitted on all sales.
        bucket_bedrooms: Add the bucketized bedroom count.
    """

    numeric: Sequence[str] = NUMERIC_COLUMNS
    select: int | None = None
    scale: bool = False
    one_hot: bool = False
    bucket_bedrooms: bool = False
    ridge: float = 0.0

    def fit_features(self, sales: DataFrame) -> FeatureSpace:
        """Fit the configured feature stages, each with a single scan of the columns it needs."""
        numeric_columns = (
            select_top_features(sales, self.select) if self.select else self.numeric
        )
        return FeatureSpace(
            numeric_columns,
            vocabulary=(
                Vocabulary.fit(sales, CATEGORICAL_COLUMNS) if self.one_hot else None
            ),
            buckets={BEDROOMS: BEDROOM_SPLITS} if self.bucket_bedrooms else {},
            ranges=(
                MinMaxRanges.fit(
                    drop_incomplete_rows(
                        cast_houses(sales, numeric_columns), numeric_columns
                    ),
                    numeric_columns,
                )
                if self.scale
                else None
            ),
        )

    def fit(self, sales: DataFrame) -> LinearModel:
        model, _ = self.fit_and_evaluate(sales)
        return model

    def fit_and_evaluate(self, sales: DataFrame) -> tuple[LinearModel, HoldoutMetrics]:
        """Fit the model and compute its train and test metrics from the same scan."""
        feature_space = self.fit_features(sales)
        training_set = prepare_training(sales, feature_space, split_by_key(ID))
        weights = training_set.fit([TRAIN], self.ridge)
        return LinearModel(feature_space, weights), evaluate(training_set, weights)


MODEL_CONFIGS = {
    "baseline": ModelConfig(AREA_COLUMNS),
    "numeric": ModelConfig(),
    "selected": ModelConfig(select=NUM_SELECTED_FEATURES, ridge=RIDGE_PENALTY),
    "scaled": ModelConfig(scale=True),
    "bucketized": ModelConfig(bucket_bedrooms=True),
    "one_hot": ModelConfig(one_hot=True),
    "one_hot_ridge": ModelConfig(one_hot=True, ridge=RIDGE_PENALTY),
    "combined": ModelConfig(one_hot=True, bucket_bedrooms=True),
}


def prepare_training(
    sales: DataFrame, feature_space: FeatureSpace, split_column: Column
) -> TrainingSet:
    """Encode the usable sales and build a training set with splits defined by `split_column`."""
    return build_training_set(
        feature_space.encode(
            get_usable_sales(sales, feature_space.numeric, feature_space.categorical)
        ),
        feature_space,
        PRICE,
        split_column,
    )


def train_price_model(
    sales: DataFrame, recipe: str, model: str | None = None
) -> DataFrame:
    """Train a price model from a named recipe and report its feature count, intercept, and train and test metrics.

    The recipes are baseline, numeric, selected, scaled, bucketized, one_hot, one_hot_ridge and combined.
    If `model` is given, the model is saved to that directory.
    """
    if recipe not in MODEL_CONFIGS:
        raise ValueError(
            f"unknown recipe {recipe!r}; choose one of {', '.join(MODEL_CONFIGS)}"
        )
    fitted_model, metrics = MODEL_CONFIGS[recipe].fit_and_evaluate(sales)
    if model:
        fitted_model.save(sales.sparkSession, model)
    intercept = fitted_model.weights.intercept if fitted_model.weights else None
    report_row = (
        fitted_model.space.width,
        ",".join(fitted_model.space.numeric),
        intercept,
        *metrics,
    )
    schema = (
        f"n_features int, features string, intercept double, {HoldoutMetrics.SCHEMA}"
    )
    return create_local_df(sales.sparkSession, [report_row], schema)
