"""Housing data preprocessing: validation, splitting, scaling and feature table generation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from gableflow import storage
from gableflow.operators.cleaning import (
    cast_integers,
    drop_incomplete_rows,
    flag_bad_columns,
)
from gableflow.operators.encoding import Vocabulary
from gableflow.operators.imputing import MedianImputer
from gableflow.operators.scaling import MinMaxRanges
from gableflow.operators.splitting import TRAIN, split_by_key, write_random_split
from gableflow.plans.housing.recipes import MODEL_CONFIGS
from gableflow.plans.housing.sales import (
    AREA_COLUMNS,
    CATEGORICAL_COLUMNS,
    ID,
    NUMERIC_COLUMNS,
    PRICE,
    cast_houses,
)
from gableflow.sources.partitioning import repartition_for_parallelism


def validate_sales(sales: DataFrame, output: str) -> DataFrame:
    """Write sales whose numeric features are all valid to `output/kept=true`, and the rest to `output/kept=false`.

    Raw values are preserved so that valid rows can feed any other job and rejected rows can be corrected.
    `bad_columns` lists the columns that failed validation.
    """
    flagged_df = flag_bad_columns(
        repartition_for_parallelism(sales, ID), NUMERIC_COLUMNS
    )
    return storage.write_table(
        flagged_df.withColumn("kept", col("bad_columns") == ""), output, "kept"
    )


def split_at_random(sales: DataFrame, output: str) -> DataFrame:
    """Write a random train/test split of the baseline features and price, without ids."""
    columns = [*AREA_COLUMNS, PRICE]
    return write_random_split(
        drop_incomplete_rows(
            cast_integers(sales.select(*columns), columns), AREA_COLUMNS
        ),
        output,
    )


def scale_sales(sales: DataFrame, ranges: str) -> DataFrame:
    """Min-max scale the numeric features of complete sales and save the fitted ranges to the `ranges` directory."""
    complete_df = drop_incomplete_rows(
        cast_houses(sales, NUMERIC_COLUMNS), NUMERIC_COLUMNS
    )
    scaler = MinMaxRanges.fit(complete_df, NUMERIC_COLUMNS)
    scaler.save(sales.sparkSession, ranges)
    return complete_df.select(ID, *_scaled_columns(scaler))


def scale_houses(houses: DataFrame, ranges: str) -> DataFrame:
    """Scale complete rows of new houses using saved ranges and count the out-of-range values per row."""
    scaler = MinMaxRanges.load(houses.sparkSession, ranges)
    complete_df = drop_incomplete_rows(
        cast_houses(houses, NUMERIC_COLUMNS), NUMERIC_COLUMNS
    ).filter(lit(scaler.is_fitted))
    return complete_df.select(
        ID, *_scaled_columns(scaler), scaler.outside_count().alias("out_of_range")
    )


def fill_sales(sales: DataFrame, medians: str) -> DataFrame:
    """Impute missing numeric features with training-set medians, saving the imputer to the `medians` directory."""
    MedianImputer.fit(
        cast_houses(sales.filter(split_by_key(ID) == TRAIN), NUMERIC_COLUMNS),
        NUMERIC_COLUMNS,
    ).save(sales.sparkSession, medians)
    return fill_houses(sales, medians)


def fill_houses(houses: DataFrame, medians: str) -> DataFrame:
    """Return each house's numeric `features`, imputed with saved medians, and the number of imputed values."""
    imputer = MedianImputer.load(houses.sparkSession, medians)
    numeric_df = cast_houses(houses, list(imputer.values))
    return numeric_df.select(
        ID,
        imputer.filled().alias("features"),
        imputer.filled_count().alias("filled_count"),
    )


def index_levels(sales: DataFrame, vocabulary: str) -> DataFrame:
    """Index each categorical column's levels by descending frequency and save them to the `vocabulary` directory."""
    fitted_vocabulary = Vocabulary.fit(sales, CATEGORICAL_COLUMNS)
    fitted_vocabulary.save(vocabulary)
    return fitted_vocabulary.levels


def find_unseen_levels(houses: DataFrame, vocabulary: str) -> DataFrame:
    """Return the categorical levels in `houses` that are missing from a saved vocabulary, with row counts."""
    return Vocabulary.load(houses.sparkSession, vocabulary).unseen_levels(houses)


def write_feature_table(
    sales: DataFrame, output: str, recipe: str = "combined"
) -> DataFrame:
    """Write one sparse feature vector per complete sale to `output/features`.

    `output/layout` maps each vector index to its column and level. `output/space` stores the fitted
    feature space so that other houses can be encoded consistently.
    """
    spark = sales.sparkSession
    feature_space = MODEL_CONFIGS[recipe].fit_features(sales)
    feature_space.save(spark, f"{output}/space")
    storage.write_table(feature_space.layout(spark), f"{output}/layout")
    assembled_df = feature_space.assemble(
        feature_space.encode(
            cast_houses(
                sales, [*feature_space.numeric, PRICE], feature_space.categorical
            )
        )
    )
    features_df = assembled_df.select(
        ID,
        col(PRICE).alias("label"),
        lit(feature_space.width).alias("width"),
        "feature_positions",
        "feature_values",
    )
    return storage.write_table(features_df, f"{output}/features")


def _scaled_columns(ranges: MinMaxRanges) -> list[Column]:
    return [ranges.scaled(name).alias(f"{name}_scaled") for name in NUMERIC_COLUMNS]
