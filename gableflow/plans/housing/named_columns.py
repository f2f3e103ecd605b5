"""Regression on any table, with caller-specified label and feature columns. No id column is required."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from gableflow import storage
from gableflow.operators.cleaning import cast_integers, drop_incomplete_rows
from gableflow.operators.encoding import Vocabulary, to_level
from gableflow.operators.features import FeatureSpace
from gableflow.operators.regression.model import LinearModel
from gableflow.operators.regression.training import (
    HoldoutMetrics,
    evaluate,
    build_training_set,
)
from gableflow.operators.splitting import TEST, TRAIN, write_random_split
from gableflow.session import create_local_df


@dataclass(frozen=True)
class ColumnRoles:
    """Label and feature columns. `label` and `numeric` are cast leniently to integers, `categorical` to exact strings."""

    label: str
    numeric: Sequence[str] = ()
    categorical: Sequence[str] = ()

    def __post_init__(self):
        names = [self.label, *self.numeric, *self.categorical, "split"]
        if len(set(names)) < len(names):
            raise ValueError(
                f"each column can have only one role, and `split` has its own; got {names[:-1]}"
            )

    def split(self, table: DataFrame) -> DataFrame:
        """Return the typed rows whose label and numeric features are all non-null, with a `split` column.

        An existing `split` column, as written by `split_at_random`, is preserved. Otherwise a random split is
        materialized once so that fitting and scoring use the same assignment.
        """
        numeric_columns = [self.label, *self.numeric]
        split_columns = ["split"] if "split" in table.columns else []
        valid_df = drop_incomplete_rows(
            cast_integers(self._with_levels(table), numeric_columns), numeric_columns
        )
        valid_df = valid_df.select(*numeric_columns, *self.categorical, *split_columns)
        if split_columns:
            return valid_df.filter(col("split").isin(TRAIN, TEST))
        return write_random_split(
            valid_df, f"{storage.create_work_folder(table.sparkSession, 'split')}/rows"
        )

    def train(
        self, table: DataFrame, ridge: float = 0.0
    ) -> tuple[LinearModel, HoldoutMetrics, DataFrame]:
        """Return the fitted model, its metrics and the split rows. The vocabulary is fitted on the full table."""
        split_df = self.split(table)
        vocabulary = (
            Vocabulary.fit(self._with_levels(table), self.categorical)
            if self.categorical
            else None
        )
        space = FeatureSpace(self.numeric, vocabulary)
        dataset = build_training_set(
            space.encode(split_df), space, self.label, col("split")
        )
        weights = dataset.fit([TRAIN], ridge)
        return LinearModel(space, weights), evaluate(dataset, weights), split_df

    def predictions(self, table: DataFrame) -> DataFrame:
        """Train a model and return every usable row with its `split`, `prediction` and `split_rmse`."""
        model, metrics, split_df = self.train(table)
        split_rmse = when(col("split") == TRAIN, metrics.train_rmse).otherwise(
            metrics.test_rmse
        )
        return (
            model.predict(split_df)
            .drop("has_unseen_level")
            .withColumn("split_rmse", split_rmse.cast("double"))
        )

    def _with_levels(self, table: DataFrame) -> DataFrame:
        cast_df = table.withColumns(
            {name: col(name).cast("string") for name in self.categorical}
        )
        return cast_df.withColumns({name: to_level(name) for name in self.categorical})


def train_on_columns(
    table: DataFrame,
    label: str,
    numeric: Sequence[str] = (),
    categorical: Sequence[str] = (),
    ridge: float = 0.0,
    model: str | None = None,
) -> DataFrame:
    """Train a linear model on the named columns of any table, and report its training and test error.

    The table's `split` column is used if present. If `model` is given, the model is saved to that directory.
    """
    fitted_model, metrics, _ = ColumnRoles(label, numeric, categorical).train(
        table, ridge
    )
    if model:
        fitted_model.save(table.sparkSession, model)
    return create_local_df(
        table.sparkSession,
        [(fitted_model.space.width, *metrics)],
        f"n_features int, {HoldoutMetrics.SCHEMA}",
    )
