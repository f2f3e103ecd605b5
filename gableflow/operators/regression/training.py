"""Training data aggregated once per part (such as a split or fold) and reused across fits and evaluations."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Collection, Sequence
from functools import lru_cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame

from gableflow.operators.features import FeatureSpace
from gableflow.operators.regression import solvers
from gableflow.operators.regression.moments import Moments, collect_moments
from gableflow.operators.regression.solvers import Weights
from gableflow.operators.regression.sparse import CrossProducts
from gableflow.operators.splitting import TEST, TRAIN

# A covariance matrix of this width takes 32 MB, and every task holds one for each part.
MAX_SUMMARY_WIDTH = 2048
MAX_ITERATIONS = 1000
TOLERANCE = 1e-7


class TrainingSet(ABC):
    """Sufficient statistics for each part, computed in one scan. Fitting and evaluation never rescan the input."""

    @abstractmethod
    def moments(self, parts: Collection) -> Moments:
        """Return the combined moments of all rows in `parts`."""

    @abstractmethod
    def fit(
        self,
        parts: Collection,
        ridge: float = 0.0,
        positions: Sequence[int] | None = None,
    ) -> Weights | None:
        """Fit least squares on `parts`, optionally with a ridge penalty or on a subset of the features.

        Returns None if there are no rows, or if a penalty is set and the label is constant.
        """

    def count(self, parts: Collection) -> int:
        return self.moments(parts).count

    def fit_iteratively(
        self, parts: Collection, max_iterations: int
    ) -> tuple[Weights | None, list[float]]:
        """Fit by conjugate gradient and return the final weights and the RMSE history.

        The history starts with the intercept-only model, followed by one entry per iteration.
        """
        moments = self.moments(parts)
        weights = None
        rmse_history = []
        for weights in (
            solvers.iterate_conjugate_gradient(moments, max_iterations, TOLERANCE)
            if moments.count
            else []
        ):
            rmse_history.append(weights.rmse(moments))
        return weights, rmse_history

    def rmse(self, weights: Weights | None, parts: Collection) -> float | None:
        """Return the root mean squared error on `parts`, or None if there are no rows or no weights."""
        return weights.rmse(self.moments(parts)) if weights else None


def build_training_set(
    encoded_df: DataFrame,
    space: FeatureSpace,
    label: str,
    part: Column,
    max_summary_width: int = MAX_SUMMARY_WIDTH,
) -> TrainingSet:
    """Build a dense or sparse training set, depending on the feature count. Features and label must not be null."""
    if space.width <= max_summary_width:
        return DenseTrainingSet(encoded_df, space, label, part)
    return SparseTrainingSet(encoded_df, space, label, part)


class HoldoutMetrics(NamedTuple):
    """Row counts and a model's RMSE for the training and test sets."""

    train_rows: int
    test_rows: int
    train_rmse: float | None
    test_rmse: float | None

    SCHEMA = "train_rows bigint, test_rows bigint, train_rmse double, test_rmse double"


def evaluate(
    data: TrainingSet,
    weights: Weights | None,
    train: Collection = (TRAIN,),
    test: Collection = (TEST,),
) -> HoldoutMetrics:
    return HoldoutMetrics(
        data.count(train),
        data.count(test),
        data.rmse(weights, train),
        data.rmse(weights, test),
    )


class DenseTrainingSet(TrainingSet):
    """A training set backed by a dense covariance matrix per part."""

    def __init__(
        self, encoded_df: DataFrame, space: FeatureSpace, label: str, part: Column
    ):
        self._by_part = collect_moments(encoded_df, space, label, part)
        self._nothing = Moments.empty(space.width + 1)

    def moments(self, parts: Collection) -> Moments:
        return sum(
            (self._by_part[part] for part in parts if part in self._by_part),
            self._nothing,
        )

    def fit(
        self,
        parts: Collection,
        ridge: float = 0.0,
        positions: Sequence[int] | None = None,
    ) -> Weights | None:
        moments = self.moments(parts)
        return (
            solvers.ridge(moments, ridge, positions)
            if ridge
            else solvers.least_squares(moments, positions)
        )


class SparseTrainingSet(TrainingSet):
    """A training set backed by each part's non-zero cross products. Solves the same equations as `DenseTrainingSet`."""

    def __init__(
        self, encoded_df: DataFrame, space: FeatureSpace, label: str, part: Column
    ):
        self._moments = lru_cache(maxsize=16)(
            CrossProducts.of_rows(encoded_df, space, label, part).moments
        )

    def moments(self, parts: Collection) -> Moments:
        return self._moments(tuple(parts))

    def fit(
        self,
        parts: Collection,
        ridge: float = 0.0,
        positions: Sequence[int] | None = None,
    ) -> Weights | None:
        return solvers.solve_conjugate_gradient(self.moments(parts), ridge, positions)
