"""Pearson's chi-square test of independence for multiple contingency tables of any size."""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

P_VALUE_DECIMALS = 6

# From this threshold up, the Wilson-Hilferty approximation is within 1e-8, better than the floating-point series.
_NORMAL_APPROX_MIN_DOF = 2_000_000


class ChiSquare(NamedTuple):
    row_count: int
    statistic: float
    degrees_of_freedom: int
    p_value: float


def run_independence_tests(
    cells_df: DataFrame, test_col: str, x_col: str, y_col: str, count_col: str
) -> dict[str, ChiSquare]:
    """Test `x_col` and `y_col` for independence in each contingency table identified by `test_col`.

    `cells_df` must have one row per non-empty cell and no nulls. Empty cells are not needed, because the statistic
    equals n * (sum(count^2 / (x total * y total)) - 1). Cells with the same `x_col` value are shuffled to one
    partition, so `y_col` should be the lower-cardinality variable. One row per test is collected to the driver.
    """
    observed = col(count_col)
    x_window = Window.partitionBy(test_col, x_col)
    weighted_df = cells_df.select(
        test_col,
        y_col,
        observed,
        (observed / F.sum(observed).over(x_window) * observed).alias("weighted"),
        (col(y_col) == F.min(y_col).over(x_window)).alias("opens_first"),
    )
    y_totals_df = weighted_df.groupBy(test_col, y_col).agg(
        F.sum(observed).alias("total"),
        F.sum("weighted").alias("weighted"),
        count_if("opens_first").alias("firsts"),
    )
    test_totals_df = y_totals_df.groupBy(test_col).agg(
        F.sum("total"),
        F.sum(col("weighted") / col("total")),
        F.sum("firsts"),
        count("*"),
    )

    results = {}
    for name, total, ratio, x_cardinality, y_cardinality in test_totals_df.collect():
        dof = (x_cardinality - 1) * (y_cardinality - 1)
        statistic = max(total * (ratio - 1), 0.0) if dof else 0.0
        results[name] = ChiSquare(
            total,
            statistic,
            dof,
            round(chi_square_survival(statistic, dof), P_VALUE_DECIMALS),
        )
    return results


def chi_square_survival(statistic: float, dof: int) -> float:
    """Return the probability that a chi-square variable exceeds `statistic`, accurate to about 1e-8."""
    if dof == 0 or statistic <= 0:
        return 1.0
    variance = 2 / (9 * dof)
    z_score = ((statistic / dof) ** (1 / 3) - 1 + variance) / math.sqrt(variance)
    if dof >= _NORMAL_APPROX_MIN_DOF or abs(z_score) > 10:
        return math.erfc(z_score / math.sqrt(2)) / 2

    # Power series of the lower incomplete gamma function.
    shape, x = dof / 2, statistic / 2
    term = math.exp(shape * math.log(x) - x - math.lgamma(shape + 1))
    lower_tail = 0.0
    while term > lower_tail * 1e-17:
        lower_tail += term
        shape += 1
        term *= x / shape
    return max(1 - lower_tail, 0.0)
