"""House-price queries over a data directory containing the `house_sales` and `unpriced_houses` tables."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, lit

from gableflow import storage
from gableflow.functions.numbers import bucket_index
from gableflow.operators import cleaning, features
from gableflow.operators.encoding import Vocabulary
from gableflow.operators.regression.model import error_aggregates
from gableflow.operators.regression.training import HoldoutMetrics
from gableflow.operators.splitting import split_by_key
from gableflow.plans.housing import (
    evaluation,
    experiments,
    preparation,
    profiling,
    scoring,
    selection,
)
from gableflow.plans.housing.named_columns import ColumnRoles
from gableflow.plans.housing.recipes import MODEL_CONFIGS, train_price_model
from gableflow.plans.housing.sales import (
    AREA_COLUMNS,
    BEDROOM_SPLITS,
    BEDROOMS,
    CATEGORICAL_COLUMNS,
    ID,
    NUMERIC_COLUMNS,
    PRICE,
    read_houses,
    cast_houses,
    get_usable_sales,
)
from gableflow.session import create_local_df
from gableflow.sources.parquet import table_path
from gableflow.sources.partitioning import repartition_for_parallelism
from gableflow.streaming.backfill import backfill

SALES_TABLE = "house_sales"
UNPRICED_TABLE = "unpriced_houses"


def recipe_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return train and test metrics for OLS on four manually selected area columns."""
    return _train_and_evaluate(spark, data_dir, "baseline", "n_features")


def recipe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return train and test metrics for OLS on all numeric columns."""
    return _train_and_evaluate(spark, data_dir, "numeric", "n_features")


def recipe_selected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 chi-square-selected features and the metrics of a ridge model trained on them."""
    return _train_and_evaluate(spark, data_dir, "selected", "features")


def recipe_scaled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intercept and metrics for OLS on min-max scaled numeric columns."""
    return _train_and_evaluate(spark, data_dir, "scaled", "n_features", "intercept")


def recipe_bucketized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return metrics for OLS on the numeric columns and the bedroom bucket."""
    return _train_and_evaluate(spark, data_dir, "bucketized", "n_features")


def recipe_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return metrics for OLS on the numeric columns and one-hot encoded categories."""
    return _train_and_evaluate(spark, data_dir, "one_hot", "n_features")


def recipe_combined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return metrics for OLS on the numeric columns, one-hot encoded categories and the bedroom bucket."""
    return _train_and_evaluate(spark, data_dir, "combined", "n_features")


def recipe_train_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the one-hot ridge model with vocabularies fitted only on training rows to avoid data leakage."""
    return experiments.evaluate_without_leakage(_read_sales(spark, data_dir))


def select_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the baseline model's features and label as raw strings."""
    return _read_sales(spark, data_dir).select(ID, *AREA_COLUMNS, PRICE)


def cast_integers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leniently cast the numeric columns and price to integers, adding the suffix `_int`."""
    numeric_columns = [*NUMERIC_COLUMNS, PRICE]
    return cleaning.cast_integers(
        _read_sales(spark, data_dir).select(ID, *numeric_columns),
        numeric_columns,
        suffix="_int",
    )


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the baseline model's input: the price and a feature array replacing the four area columns."""
    complete_df = cleaning.drop_incomplete_rows(
        cast_houses(_read_sales(spark, data_dir), [*AREA_COLUMNS, PRICE]), AREA_COLUMNS
    )
    return complete_df.withColumn(
        "features", array(*AREA_COLUMNS).cast("array<double>")
    ).drop(*AREA_COLUMNS)


def skip_invalid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each sale is valid for modelling and which columns failed validation."""
    validated_df = preparation.validate_sales(
        _read_sales(spark, data_dir), _make_temp_path(spark, "validated")
    )
    return validated_df.select(ID, "kept", "bad_columns")


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each sale to train or test using a deterministic 70/30 split."""
    return _read_sales(spark, data_dir).select(ID, split_by_key(ID).alias("split"))


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a random 70/30 train/test split of the baseline features, without ids."""
    return preparation.split_at_random(
        _read_sales(spark, data_dir), _make_temp_path(spark, "split")
    )


def vectorize_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each baseline area column to a separate MLlib vector, returned as an array."""
    vectors_df = features.vectorize_columns(
        cast_houses(_read_sales(spark, data_dir), AREA_COLUMNS), AREA_COLUMNS
    )
    return vectors_df.select(
        ID,
        *[
            vector_to_array(col(f"{name}_vector")).alias(f"{name}_vector")
            for name in AREA_COLUMNS
        ],
    )


def min_max_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale the numeric features of complete sales to [0, 1]."""
    return preparation.scale_sales(
        _read_sales(spark, data_dir), _make_temp_path(spark, "ranges")
    )


def scale_new_houses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale unpriced houses using ranges fitted on past sales and count the out-of-range values."""
    ranges_path = _make_temp_path(spark, "ranges")
    preparation.scale_sales(_read_sales(spark, data_dir), ranges_path)
    return preparation.scale_houses(_read_unpriced_houses(spark, data_dir), ranges_path)


def string_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each categorical column's vocabulary, indexed by descending frequency."""
    return preparation.index_levels(
        _read_sales(spark, data_dir), _make_temp_path(spark, "vocabulary")
    )


def unseen_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the levels of unpriced houses that never occur in the sales and would be rejected by a model."""
    return Vocabulary.fit(
        _read_sales(spark, data_dir), CATEGORICAL_COLUMNS
    ).unseen_levels(_read_unpriced_houses(spark, data_dir))


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode each sale's categories as the active indices of a single sparse vector."""
    sales = _read_sales(spark, data_dir)
    vocabulary = Vocabulary.fit(sales, CATEGORICAL_COLUMNS)
    return vocabulary.index(repartition_for_parallelism(sales, ID)).select(
        ID,
        lit(vocabulary.width).alias("width"),
        vocabulary.hot_positions().alias("hot_positions"),
    )


def bucketize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale's bedroom count and bucket: up to two, three or four, five or more."""
    bedrooms = col(BEDROOMS)
    return cast_houses(_read_sales(spark, data_dir), [BEDROOMS]).select(
        ID,
        bedrooms.alias("bedrooms"),
        bucket_index(bedrooms, BEDROOM_SPLITS).alias("bucket"),
    )


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble numeric features, one-hot encoded categories and the bedroom bucket into one sparse vector per sale."""
    return preparation.write_feature_table(
        _read_sales(spark, data_dir), _make_temp_path(spark, "features")
    )


def chi_square_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Pearson's chi-square test of each numeric column against the price."""
    results = selection.compute_price_chi_square(_read_sales(spark, data_dir))
    rows = [
        (name, result.statistic, result.degrees_of_freedom, result.p_value)
        for name, result in results.items()
    ]
    return create_local_df(
        spark,
        rows,
        "feature string, statistic double, degrees_of_freedom bigint, p_value double",
    )


def chi_square_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 numeric columns most significantly associated with the price, with their indices and ranks."""
    selected_features = selection.rank_features(_read_sales(spark, data_dir))[
        : selection.NUM_SELECTED_FEATURES
    ]
    rows = [
        (name, NUMERIC_COLUMNS.index(name), rank)
        for rank, name in enumerate(selected_features, start=1)
    ]
    return create_local_df(
        spark, rows, "feature string, feature_index int, feature_rank int"
    )


def project_selected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an array of the selected features for every sale that has all of them."""
    return selection.project_best_features(_read_sales(spark, data_dir))


def forward_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select 20 numeric columns by greedy forward selection on training error."""
    return selection.select_forward(_read_sales(spark, data_dir))


def linear_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the OLS coefficients for the numeric columns."""
    return MODEL_CONFIGS["numeric"].fit(_read_sales(spark, data_dir)).terms(spark)


def ridge_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ridge coefficients for the numeric columns and one-hot encoded levels."""
    return MODEL_CONFIGS["one_hot_ridge"].fit(_read_sales(spark, data_dir)).terms(spark)


def lasso_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lasso coefficients for the numeric columns."""
    return selection.lasso_terms(_read_sales(spark, data_dir))


def training_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training error and explained variance for OLS on the numeric columns."""
    return evaluation.summarise_training(_read_sales(spark, data_dir))


def training_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the one-hot model's training error after each solver iteration."""
    return experiments.trace_training(
        _read_sales(spark, data_dir), _make_temp_path(spark, "model")
    )


def predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return labels and baseline model predictions for complete sales in both the train and test sets."""
    sales = _read_sales(spark, data_dir)
    predictions_df = (
        MODEL_CONFIGS["baseline"]
        .fit(sales)
        .predict(get_usable_sales(sales, AREA_COLUMNS))
    )
    return predictions_df.select(
        ID, split_by_key(ID).alias("split"), col(PRICE).alias("label"), "prediction"
    )


def predict_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return labels and numeric model predictions for complete sales in the test set."""
    sales = _read_sales(spark, data_dir)
    return evaluation.holdout_predictions(
        sales, MODEL_CONFIGS["numeric"].fit(sales)
    ).select(ID, "label", "prediction")


def evaluate_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the numeric model's holdout metrics from its row-level predictions."""
    predictions_df = predict_holdout(spark, data_dir)
    return predictions_df.agg(
        count("*").alias("test_rows"), *error_aggregates("label", "prediction")
    )


def errors_by_neighborhood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the numeric model's holdout metrics per neighborhood."""
    sales = _read_sales(spark, data_dir)
    return evaluation.neighborhood_errors(sales, MODEL_CONFIGS["numeric"].fit(sales))


def neighborhood_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one baseline model per neighborhood and return its coefficients and metrics."""
    return evaluation.fit_neighborhoods(_read_sales(spark, data_dir))


def yearly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the numeric model on each year, training on the preceding years."""
    return evaluation.backtest_by_year(_read_sales(spark, data_dir))


def ridge_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run five-fold cross-validation over four ridge penalties for the one-hot model."""
    return experiments.cross_validate_ridge(_read_sales(spark, data_dir))


def selection_size_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return usable row counts and metrics for increasing numbers of chi-square-selected features."""
    return experiments.sweep_selection_size(_read_sales(spark, data_dir))


def feature_set_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare metrics for five feature sets using the same rows, split and ridge model."""
    return experiments.compare_feature_sets(_read_sales(spark, data_dir))


def score_houses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a prediction or rejection reason for each unpriced house, using the saved and reloaded ridge model."""
    predictions_df = scoring.price_houses(
        _read_unpriced_houses(spark, data_dir),
        _train_and_save_model(spark, data_dir, "one_hot_ridge"),
    )
    return storage.write_table(predictions_df, _make_temp_path(spark, "prices"))


def score_houses_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the unpriced houses and score each complete row with the numeric model."""
    model_path = _train_and_save_model(spark, data_dir, "numeric")
    return backfill(
        spark,
        scoring.start_pricing,
        {"houses": table_path(data_dir, UNPRICED_TABLE)},
        model=model_path,
    )


def streaming_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the baseline model on the sales stream and return the last published coefficients."""
    return backfill(
        spark, scoring.start_refitting, {"sales": table_path(data_dir, SALES_TABLE)}
    )


def numeric_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return missing, unparseable and valid counts plus summary statistics for each numeric column."""
    return profiling.profile_numbers(_read_sales(spark, data_dir))


def numeric_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five approximate quantiles of each numeric column and the price."""
    return profiling.number_quantiles(_read_sales(spark, data_dir))


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the numeric columns and the price."""
    return profiling.correlations(_read_sales(spark, data_dir))


def category_chi_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Pearson's chi-square test of each categorical column against price bands."""
    return profiling.category_tests(_read_sales(spark, data_dir))


def train_named_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each sale's lot frontage from two area columns and two categorical columns, without using its id."""
    roles = ColumnRoles(
        "lot_frontage", ["lot_area", "first_flr_sf"], ["neighborhood", "ms_sub_class"]
    )
    return roles.predictions(_read_sales(spark, data_dir))


def fill_missing_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the numeric features of all sold and unpriced houses, imputed with training-set medians."""
    medians_path = _make_temp_path(spark, "medians")
    imputed_sales_df = preparation.fill_sales(
        _read_sales(spark, data_dir), medians_path
    ).select(lit(SALES_TABLE).alias("source"), "*")
    return imputed_sales_df.union(
        preparation.fill_houses(
            _read_unpriced_houses(spark, data_dir), medians_path
        ).select(lit(UNPRICED_TABLE), "*")
    )


def _read_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_houses(spark, table_path(data_dir, SALES_TABLE))


def _read_unpriced_houses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_houses(spark, table_path(data_dir, UNPRICED_TABLE))


def _make_temp_path(spark: SparkSession, name: str) -> str:
    return f"{storage.create_work_folder(spark, 'housing')}/{name}"


def _train_and_evaluate(
    spark: SparkSession, data_dir: str, recipe: str, *columns: str
) -> DataFrame:
    return train_price_model(_read_sales(spark, data_dir), recipe).select(
        *columns, *HoldoutMetrics._fields
    )


def _train_and_save_model(spark: SparkSession, data_dir: str, recipe: str) -> str:
    model_path = _make_temp_path(spark, "model")
    MODEL_CONFIGS[recipe].fit(_read_sales(spark, data_dir)).save(spark, model_path)
    return model_path
