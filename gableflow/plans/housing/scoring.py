"""Batch and streaming scoring of houses, and incremental model refitting as sales arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from gableflow.operators.cleaning import any_missing
from gableflow.operators.features import FeatureSpace
from gableflow.operators.regression.model import LinearModel
from gableflow.operators.regression.moments import Moments, moment_aggregates
from gableflow.operators.regression.solvers import least_squares
from gableflow.plans.housing.sales import (
    AREA_COLUMNS,
    ID,
    PRICE,
    stream_houses,
    cast_houses,
    get_usable_sales,
)
from gableflow.streaming.running import RunningJob, StreamRun


def price_houses(houses: DataFrame, model: str) -> DataFrame:
    """Predict prices using the model saved in the `model` directory, with a reason for each rejected row.

    `status` is `incomplete` if a numeric feature is missing, `unseen_level` if a categorical level is not in
    the model's vocabulary, and `scored` otherwise.
    """
    fitted_model = LinearModel.load(houses.sparkSession, model)
    status = (
        when(any_missing(fitted_model.space.numeric), "incomplete")
        .when(col("has_unseen_level"), "unseen_level")
        .otherwise("scored")
    )
    predictions_df = fitted_model.predict(
        cast_houses(houses, fitted_model.space.numeric, fitted_model.space.categorical)
    )
    return predictions_df.select(ID, status.alias("status"), "prediction")


def start_pricing(
    spark: SparkSession, houses: str, model: str, output: str, run: StreamRun
) -> RunningJob:
    """Start a stream that appends a prediction for every incoming house the saved model can score.

    The model path is pinned in the checkpoint so that an output never mixes predictions from different models.
    """
    fitted_model = LinearModel.load(spark, model)
    pinned_model_path = run.pinned(spark, "model", lambda: model)
    if pinned_model_path != model:
        raise ValueError(
            f"this checkpoint belongs to the model {pinned_model_path}; use a new one for {model}"
        )
    stream_df = cast_houses(
        stream_houses(spark, houses, run.files_per_batch),
        fitted_model.space.numeric,
        fitted_model.space.categorical,
    )
    return run.append(
        fitted_model.predict_where_possible(stream_df).select(ID, "prediction"), output
    )


def start_refitting(
    spark: SparkSession, sales: str, output: str, run: StreamRun
) -> RunningJob:
    """Refit and publish the baseline model after each micro-batch, using all sales received so far.

    Streaming state holds only the running means and covariances, so earlier sales are never reread.
    """
    value_columns = [col(name).cast("double") for name in (*AREA_COLUMNS, PRICE)]
    running_moments = get_usable_sales(
        stream_houses(spark, sales, run.files_per_batch), AREA_COLUMNS
    ).agg(*moment_aggregates(value_columns))
    return run.upsert(
        running_moments,
        output,
        ["term"],
        prepare=_current_coefficients,
        mode="complete",
    )


def _current_coefficients(running_moments: DataFrame) -> DataFrame:
    (moments_row,) = running_moments.collect()
    weights = (
        least_squares(Moments.unpack(*moments_row)) if moments_row.row_count else None
    )
    coefficients_df = LinearModel(FeatureSpace(AREA_COLUMNS), weights).terms(
        running_moments.sparkSession
    )
    return coefficients_df.withColumn(
        "rows_used", lit(moments_row.row_count).cast("bigint")
    )
