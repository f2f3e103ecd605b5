"""Naive in-memory reference implementations of the modelling logic, used to validate the Spark jobs."""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Sequence

import numpy as np
import pandas as pd

from gableflow.plans.housing.sales import CATEGORICAL_COLUMNS, NUMERIC_COLUMNS, PRICE


def read_integer(text: str | None) -> int | None:
    trimmed = (text or "").strip("".join(map(chr, range(33))))
    unsigned = trimmed[1:] if trimmed.startswith(("+", "-")) else trimmed
    integer_part, _, fractional_part = unsigned.partition(".")
    if not unsigned or any(
        char not in "0123456789" for char in integer_part + fractional_part
    ):
        return None
    value = int(integer_part or "0") * (-1 if trimmed.startswith("-") else 1)
    return value if -(2**31) <= value < 2**31 else None


def id_hash(key: int) -> int:
    return int(hashlib.md5(f"42:{key}".encode()).hexdigest()[:8], 16)


def read_houses(data_dir: str, table: str = "house_sales") -> pd.DataFrame:
    """Load a housing table, cast numeric columns to float, fill null categories, and add `trains` and `fold`."""
    raw = pd.read_parquet(f"{data_dir}/{table}.parquet")
    numeric = {
        name: raw[name].map(read_integer).astype(float)
        for name in (*NUMERIC_COLUMNS, PRICE)
        if name in raw
    }
    categorical = {name: raw[name].fillna("NA") for name in CATEGORICAL_COLUMNS}
    hashes = raw["id"].map(id_hash)
    return pd.DataFrame(
        {
            "id": raw["id"],
            **numeric,
            **categorical,
            "trains": hashes % 100 < 70,
            "fold": hashes % 5,
        }
    )


def get_one_hot_slots(houses: pd.DataFrame) -> list[tuple[str, str]]:
    """Return (column, level) pairs by descending frequency within each column, dropping its last level."""
    slots = []
    for name in CATEGORICAL_COLUMNS:
        counts = Counter(houses[name])
        slots += [
            (name, level)
            for _, level in sorted((-count, level) for level, count in counts.items())[
                :-1
            ]
        ]
    return slots


def build_feature_matrix(
    houses: pd.DataFrame,
    numeric_cols: Sequence[str] = NUMERIC_COLUMNS,
    slots: Sequence = (),
    bucket: bool = False,
):
    columns = [houses[name] for name in numeric_cols] + [
        houses[name] == level for name, level in slots
    ]
    if bucket:
        columns.append(np.digitize(houses["bedroom_abv_gr"], [3, 5]))
    return np.column_stack(columns).astype(float)


def fit(features: np.ndarray, label, ridge: float = 0.0) -> np.ndarray:
    """Fit a linear regression by SVD on standardised features and return the intercept and coefficients."""
    label = np.asarray(label)
    non_constant = np.ptp(features, axis=0) > 0
    stddev = features.std(axis=0)[non_constant]
    standardised = (features - features.mean(axis=0))[:, non_constant] / stddev
    penalty = np.sqrt(len(label) * ridge / label.std()) * np.eye(len(stddev))
    target = np.concatenate([label - label.mean(), np.zeros(len(stddev))])
    coefficients = np.zeros(features.shape[1])
    coefficients[non_constant] = (
        np.linalg.lstsq(np.vstack([standardised, penalty]), target, rcond=1e-9)[0]
        / stddev
    )
    return np.concatenate(
        [[label.mean() - features.mean(axis=0) @ coefficients], coefficients]
    )


def predict(weights: np.ndarray, features: np.ndarray) -> np.ndarray:
    return weights[0] + features @ weights[1:]


def rmse(weights: np.ndarray, features: np.ndarray, label) -> float | None:
    return (
        float(np.sqrt(np.mean((np.asarray(label) - predict(weights, features)) ** 2)))
        if len(label)
        else None
    )


def fit_and_evaluate(
    houses: pd.DataFrame, features: np.ndarray, ridge: float = 0.0, trains=None
) -> tuple[np.ndarray, tuple]:
    """Fit on the training split and return the weights and (train size, test size, train RMSE, test RMSE)."""
    trains = np.asarray(houses["trains"] if trains is None else trains)
    splits = [(features[mask], houses[PRICE][mask]) for mask in (trains, ~trains)]
    weights = fit(*splits[0], ridge)
    return weights, (
        *[len(label) for _, label in splits],
        *[rmse(weights, *split) for split in splits],
    )


def is_quantile(estimate: float, values, probability: float, rank_error: float) -> bool:
    values = np.asarray(values)
    min_rank = (values < estimate).mean()
    max_rank = (values <= estimate).mean()
    return (
        estimate in values
        and min_rank <= probability + rank_error
        and max_rank >= probability - rank_error
    )
