"""End-to-end tests for the house-price jobs: CSV input, separate outputs, saved models and restarts."""

import pandas as pd
import pytest

from gableflow.operators.features import FeatureSpace
from gableflow.plans.housing import preparation, queries, scoring
from gableflow.plans.housing.recipes import train_price_model
from gableflow.plans.housing.sales import read_houses
from gableflow.sources.parquet import table_path
from tests import brute_force
from tests.helpers import (
    assert_same_rows,
    delete_last_commit,
    write_csv_atomically,
    collect_tuples,
)

HEADER = "Id,LotArea,GrLivArea,TotalBsmtSF,GarageArea,SalePrice"


def make_sale_lines(ids, slope=100):
    """Return CSV lines for synthetic sales priced at 5000 plus `slope` times the living area."""
    return [
        f"{sale_id},{sale_id * sale_id % 17},{50 + sale_id},{sale_id % 5},7,{5000 + slope * (50 + sale_id)}"
        for sale_id in ids
    ]


@pytest.fixture
def sales(spark, odd_dir):
    return read_houses(spark, table_path(odd_dir, "house_sales"))


def test_csv_and_parquet_inputs_train_same_model(spark, odd_dir, tmp_path):
    pd.read_parquet(table_path(odd_dir, "house_sales")).to_csv(
        tmp_path / "sales.csv", index=False
    )
    csv_report_df = train_price_model(
        read_houses(spark, str(tmp_path / "sales.csv")), "bucketized"
    )
    assert_same_rows(
        collect_tuples(csv_report_df.drop("features", "intercept")),
        collect_tuples(queries.recipe_bucketized(spark, odd_dir)),
    )


def test_unknown_recipe_raises(sales):
    with pytest.raises(ValueError, match="baseline"):
        train_price_model(sales, "best")


def test_valid_and_invalid_sales_are_written_to_separate_partitions(
    spark, sales, output
):
    preparation.validate_sales(sales, output)
    valid_df, invalid_df = (
        spark.read.parquet(f"{output}/kept={partition_value}")
        for partition_value in ("true", "false")
    )
    assert (
        valid_df.where("bad_columns = ''").count()
        + invalid_df.where("bad_columns <> ''").count()
        == sales.count()
    )
    assert_same_rows(
        collect_tuples(read_houses(spark, output).select(*sales.columns)),
        collect_tuples(sales),
    )


def test_feature_table_layout_maps_positions_to_features(spark, sales, odd_dir, output):
    vectors = collect_tuples(preparation.write_feature_table(sales, output))
    layout = {
        position: (name, level)
        for position, name, level, _ in collect_tuples(
            spark.read.parquet(f"{output}/layout")
        )
    }
    assert sorted(layout) == list(
        range(FeatureSpace.load(spark, f"{output}/space").width)
    )

    house_id, _, _, positions, values = vectors[0]
    house = brute_force.read_houses(odd_dir).set_index("id").loc[house_id]
    for (name, level), value in zip(map(layout.get, positions), values):
        assert name == "bedroom_abv_gr_bucket" or house[name] == (
            value if level is None else level
        )


def test_streaming_scoring_is_exactly_once_and_rejects_model_change(
    spark, tmp_path, output, run
):
    write_csv_atomically(tmp_path / "sales", HEADER, *make_sale_lines(range(40)))
    model_path = str(tmp_path / "model")
    houses_path = str(tmp_path / "houses")
    for path in (model_path, f"{model_path}-2"):
        train_price_model(read_houses(spark, str(tmp_path / "sales")), "baseline", path)
    with pytest.raises(FileNotFoundError):
        scoring.start_pricing(spark, houses_path, f"{model_path}-mistyped", output, run)

    write_csv_atomically(tmp_path / "houses", HEADER, "1,1,100,1,1,", "2,NA,100,1,1,")
    scoring.start_pricing(spark, houses_path, model_path, output, run).wait()
    delete_last_commit(run)
    write_csv_atomically(tmp_path / "houses", HEADER, "3,1,200.9,1,1,")
    predictions_df = scoring.start_pricing(
        spark, houses_path, model_path, output, run
    ).result()
    assert_same_rows(collect_tuples(predictions_df), [(1, 15_000.0), (3, 25_000.0)])
    with pytest.raises(ValueError, match="belongs to the model"):
        scoring.start_pricing(spark, houses_path, f"{model_path}-2", output, run)


def test_streaming_refit_retains_state_after_source_files_are_deleted(
    spark, tmp_path, output, run
):
    def refit_and_delete_input(*lines):
        write_csv_atomically(tmp_path / "sales", HEADER, *lines)
        terms = collect_tuples(
            scoring.start_refitting(
                spark, str(tmp_path / "sales"), output, run
            ).result()
        )
        for file in (tmp_path / "sales").glob("*.csv"):
            file.unlink()
        return {term: values for term, *values in terms}

    assert refit_and_delete_input("1,NA,1,1,1,1") == {}
    assert refit_and_delete_input(*make_sale_lines(range(20), slope=100))[
        "gr_liv_area"
    ] == pytest.approx([100, 20])
    refitted_terms = refit_and_delete_input(*make_sale_lines(range(20), slope=200))
    assert refitted_terms["gr_liv_area"] == pytest.approx([150, 40]) and refitted_terms[
        "garage_area"
    ] == [0, 40]
