"""A fitted linear model that can be saved, loaded and applied to tables or streams."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, avg, col, get, lit, sqrt, when

from gableflow import storage
from gableflow.functions.arrays import constant_array
from gableflow.operators.cleaning import drop_incomplete_rows
from gableflow.operators.features import FeatureSpace
from gableflow.operators.regression.solvers import Weights
from gableflow.session import create_local_df

_TERMS_SCHEMA = "term string, coefficient double"


@dataclass(frozen=True)
class LinearModel:
    """A feature space and its fitted weights. The weights are None if there was no training data."""

    space: FeatureSpace
    weights: Weights | None

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LinearModel:
        weights_dict = storage.read_json(spark, f"{path}/weights.json")
        weights = weights_dict and Weights(
            weights_dict["intercept"], np.array(weights_dict["coefficients"])
        )
        return cls(FeatureSpace.load(spark, path), weights)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save everything needed for scoring. Weights are written last, so a partially saved model cannot be loaded."""
        self.space.save(spark, path)
        weights = self.weights
        weights_dict = weights and {
            "intercept": weights.intercept,
            "coefficients": weights.coefficients.tolist(),
        }
        storage.write_json(spark, f"{path}/weights.json", weights_dict)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add `has_unseen_level` and `prediction`, which is null for a missing numeric feature or an unseen level."""
        prediction = when(~col("has_unseen_level"), self._weighted_sum())
        return self.space.encode(df).select(
            *df.columns, "has_unseen_level", prediction.alias("prediction")
        )

    def predict_where_possible(self, df: DataFrame) -> DataFrame:
        """Add `prediction`, dropping rows that cannot be scored."""
        scored_df = self.predict(drop_incomplete_rows(df, self.space.numeric))
        return scored_df.filter(
            ~col("has_unseen_level") & lit(self.weights is not None)
        ).drop("has_unseen_level")

    def terms(self, spark: SparkSession) -> DataFrame:
        """Return the `coefficient` of each `term`: `intercept`, a column name, or `column=level` for a one-hot slot."""
        if self.weights is None:
            return create_local_df(spark, [], _TERMS_SCHEMA)
        coefficient = get(
            constant_array(self.weights.coefficients, "double"), col("position")
        )
        intercept_df = create_local_df(
            spark, [("intercept", self.weights.intercept)], _TERMS_SCHEMA
        )
        return intercept_df.union(self.space.layout(spark).select("term", coefficient))

    def _weighted_sum(self) -> Column:
        if self.weights is None:
            return lit(None).cast("double")
        coefficients = self.weights.coefficients
        terms = [
            value * float(coefficients[position])
            for position, value in self.space.dense_values().items()
        ]
        if self.space.vocabulary:
            coefficient_array = constant_array(coefficients, "double")
            terms.append(
                aggregate(
                    "hot_positions",
                    lit(0.0),
                    lambda acc, i: acc + get(coefficient_array, i),
                )
            )
        return sum(terms, lit(self.weights.intercept))


def error_aggregates(label_col: str, prediction_col: str) -> list[Column]:
    """Return the `mean_error`, `mean_abs_error` and `rmse` aggregates of the residual (label minus prediction)."""
    residual = col(label_col) - col(prediction_col)
    return [
        avg(residual).alias("mean_error"),
        avg(F.abs(residual)).alias("mean_abs_error"),
        sqrt(avg(residual * residual)).alias("rmse"),
    ]
