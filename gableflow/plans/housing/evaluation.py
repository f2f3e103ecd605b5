"""Price model evaluation: holdout predictions and errors by neighborhood and by year."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct

from gableflow.operators.encoding import to_level
from gableflow.operators.features import FeatureSpace
from gableflow.operators.regression.backtest import backtest
from gableflow.operators.regression.grouped import fit_per_group
from gableflow.operators.regression.model import LinearModel, error_aggregates
from gableflow.operators.regression.solvers import least_squares
from gableflow.operators.regression.training import DenseTrainingSet
from gableflow.operators.splitting import TEST, TRAIN, split_by_key
from gableflow.plans.housing.sales import (
    AREA_COLUMNS,
    ID,
    NUMERIC_COLUMNS,
    PRICE,
    get_usable_sales,
)
from gableflow.session import create_local_df

NEIGHBORHOOD = "neighborhood"
YEAR = "yr_sold"
MIN_TRAIN_ROWS_PER_NEIGHBORHOOD = 10


def holdout_predictions(sales: DataFrame, model: LinearModel) -> DataFrame:
    """Return `id`, `neighborhood`, actual price (`label`) and `prediction` for each test sale `model` can score."""
    categorical_columns = list(dict.fromkeys([NEIGHBORHOOD, *model.space.categorical]))
    test_df = get_usable_sales(
        sales.filter(split_by_key(ID) == TEST), model.space.numeric, categorical_columns
    )
    return model.predict_where_possible(test_df).select(
        ID,
        to_level(NEIGHBORHOOD).alias(NEIGHBORHOOD),
        col(PRICE).alias("label"),
        "prediction",
    )


def neighborhood_errors(sales: DataFrame, model: LinearModel) -> DataFrame:
    """Return holdout errors and the worst-predicted sale per neighborhood. A positive mean error means underpricing."""
    worst_error_key = struct(
        (-F.abs(col("label") - col("prediction"))).alias("closeness"), ID
    )
    return (
        holdout_predictions(sales, model)
        .groupBy(NEIGHBORHOOD)
        .agg(
            count("*").alias("test_rows"),
            *error_aggregates("label", "prediction"),
            F.min(worst_error_key)[ID].alias("worst_id"),
        )
    )


def summarise_training(sales: DataFrame) -> DataFrame:
    """Fit least squares on the numeric columns and report the training RMSE and R-squared."""
    space = FeatureSpace(NUMERIC_COLUMNS)
    train_df = space.encode(get_usable_sales(sales.filter(split_by_key(ID) == TRAIN)))
    moments = DenseTrainingSet(train_df, space, PRICE, lit(TRAIN)).moments([TRAIN])
    weights = least_squares(moments)
    label_stddev = float(moments.deviation[-1])
    rmse = weights.rmse(moments) if weights else None
    summary = (
        space.width,
        moments.count,
        rmse,
        1 - (rmse / label_stddev) ** 2 if label_stddev else None,
    )
    schema = "n_features int, train_rows bigint, train_rmse double, r_squared double"
    return create_local_df(sales.sparkSession, [summary], schema)


def fit_neighborhoods(
    sales: DataFrame, min_train_rows: int = MIN_TRAIN_ROWS_PER_NEIGHBORHOOD
) -> DataFrame:
    """Train and evaluate one baseline model per neighborhood."""
    usable_sales = get_usable_sales(sales, AREA_COLUMNS, [NEIGHBORHOOD]).withColumn(
        NEIGHBORHOOD, to_level(NEIGHBORHOOD)
    )
    fits = fit_per_group(
        usable_sales,
        NEIGHBORHOOD,
        AREA_COLUMNS,
        PRICE,
        split_by_key(ID),
        min_train_rows,
    )
    coefficients = [
        col("coefficients")[index].alias(f"{name}_coef")
        for index, name in enumerate(AREA_COLUMNS)
    ]
    return fits.select(
        NEIGHBORHOOD,
        "train_rows",
        "test_rows",
        "intercept",
        *coefficients,
        "train_rmse",
        "test_rmse",
    )


def backtest_by_year(sales: DataFrame) -> DataFrame:
    """Run an expanding-window backtest: test on each year after the first, training on all earlier years."""
    return backtest(
        get_usable_sales(sales, [*NUMERIC_COLUMNS, YEAR]), YEAR, NUMERIC_COLUMNS, PRICE
    ).withColumnRenamed("period", "sale_year")
