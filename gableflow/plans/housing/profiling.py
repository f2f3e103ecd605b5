"""Data profiling of the raw columns before modelling."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, floor, lit, stddev_pop

from gableflow.operators.chi_square import run_independence_tests
from gableflow.operators.cleaning import cast_integers
from gableflow.operators.counting import quantiles
from gableflow.operators.encoding import count_levels
from gableflow.operators.features import FeatureSpace
from gableflow.operators.regression.training import DenseTrainingSet
from gableflow.plans.housing.sales import (
    CATEGORICAL_COLUMNS,
    ID,
    NUMERIC_COLUMNS,
    PRICE,
    get_usable_sales,
)
from gableflow.session import create_local_df
from gableflow.sources.partitioning import repartition_for_parallelism

QUANTILE_FRACTIONS = (0.01, 0.25, 0.5, 0.75, 0.99)
QUANTILE_RANK_ERROR = 0.001
PRICE_BAND_WIDTH = 100_000

_NUMERIC_AND_PRICE_COLUMNS = (*NUMERIC_COLUMNS, PRICE)


def profile_numbers(sales: DataFrame) -> DataFrame:
    """Return null, NA and unparseable counts plus summary statistics for each numeric column and the price."""
    raw_value = col("text")
    parsed_value = col("number")
    return (
        _unpivot_numeric_columns(sales)
        .groupBy("column_name")
        .agg(
            count_if(raw_value.isNull()).alias("null_rows"),
            count_if(raw_value == "NA").alias("na_rows"),
            count_if((raw_value != "NA") & parsed_value.isNull()).alias(
                "unreadable_rows"
            ),
            count(parsed_value).alias("number_rows"),
            F.min(parsed_value).alias("min_value"),
            F.max(parsed_value).alias("max_value"),
            avg(parsed_value).alias("mean_value"),
            stddev_pop(parsed_value).alias("sd_value"),
        )
    )


def number_quantiles(sales: DataFrame) -> DataFrame:
    """Return approximate quantiles of each numeric column and the price, for choosing splits and detecting outliers."""
    quantiles_df = quantiles(
        _unpivot_numeric_columns(sales),
        ["column_name"],
        "number",
        QUANTILE_FRACTIONS,
        QUANTILE_RANK_ERROR,
    )
    return quantiles_df.drop("row_count")


def correlations(sales: DataFrame) -> DataFrame:
    """Compute pairwise Pearson correlations of the numeric columns and the price over complete sales."""
    feature_space = FeatureSpace(NUMERIC_COLUMNS)
    moments = DenseTrainingSet(
        feature_space.encode(get_usable_sales(sales)), feature_space, PRICE, lit("all")
    ).moments(["all"])
    rows = [
        (
            _NUMERIC_AND_PRICE_COLUMNS[i],
            _NUMERIC_AND_PRICE_COLUMNS[j],
            moments.count,
            moments.correlation(i, j),
        )
        for i, j in combinations(range(len(_NUMERIC_AND_PRICE_COLUMNS)), 2)
    ]
    schema = "column_a string, column_b string, row_count bigint, correlation double"
    return create_local_df(sales.sparkSession, rows, schema)


def category_tests(sales: DataFrame) -> DataFrame:
    """Run a chi-square test of each categorical column against the price band to identify those worth encoding."""
    banded_df = get_usable_sales(
        sales, features=(), levels=CATEGORICAL_COLUMNS
    ).withColumn("band", floor(col(PRICE) / PRICE_BAND_WIDTH))
    contingency_df = count_levels(banded_df, CATEGORICAL_COLUMNS, by=["band"])
    results = run_independence_tests(
        contingency_df, "column_name", "level", "band", "row_count"
    )
    rows = [
        (name, result.statistic, result.degrees_of_freedom, result.p_value)
        for name, result in results.items()
    ]
    schema = "column_name string, statistic double, degrees_of_freedom bigint, p_value double"
    return create_local_df(sales.sparkSession, rows, schema)


def _unpivot_numeric_columns(sales: DataFrame) -> DataFrame:
    unpivoted_df = repartition_for_parallelism(
        sales.select(ID, *_NUMERIC_AND_PRICE_COLUMNS), ID
    ).unpivot([], list(_NUMERIC_AND_PRICE_COLUMNS), "column_name", "text")
    return cast_integers(unpivoted_df.withColumn("number", col("text")), ["number"])
