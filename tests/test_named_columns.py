"""Test regression with caller-specified columns on tables that have no ID column."""

import numpy as np
import pandas as pd
import pytest

from gableflow.cli import main
from gableflow.plans.housing import queries
from gableflow.plans.housing.named_columns import ColumnRoles, train_on_columns
from gableflow.plans.housing.sales import AREA_COLUMNS, PRICE
from tests.helpers import write_csv_atomically, collect_tuples


def test_frontage_predictions_match_least_squares_on_training_rows(spark, odd_dir):
    df = queries.train_named_columns(spark, odd_dir).toPandas()
    train_mask = (df.split == "train").to_numpy()
    assert abs(train_mask.sum() - 0.7 * len(df)) <= 2.5 * len(
        df
    ) ** 0.5 and not df.isna().any(axis=None)
    features = pd.get_dummies(
        df[["lot_area", "first_flr_sf", "neighborhood", "ms_sub_class"]]
    ).to_numpy(float)
    weights = np.linalg.lstsq(features[train_mask], df.lot_frontage[train_mask])[0]
    assert df.prediction[train_mask].to_numpy() == pytest.approx(
        features[train_mask] @ weights
    )
    expected_rmse = ((df.lot_frontage - df.prediction) ** 2).groupby(
        df.split
    ).transform("mean") ** 0.5
    assert df.split_rmse.to_numpy() == pytest.approx(expected_rmse.to_numpy())


def test_empty_table_returns_no_predictions(spark, empty_dir):
    assert queries.train_named_columns(spark, empty_dir).collect() == []


def test_training_uses_existing_split_column_from_csv(spark, tmp_path, output):
    lines = [f"{2 * km + 10 * (km % 2)},{km},{'ab'[km % 2]},train" for km in range(6)]
    write_csv_atomically(
        tmp_path / "trips", "fare,km,zone,split", *lines, "23,10,a,test", "NA,1,a,test"
    )
    column_args = "--label fare --numeric km --categorical zone"
    main(
        f"train-columns --table {tmp_path}/trips {column_args} --save-to {output}".split()
    )
    assert collect_tuples(spark.read.parquet(output)) == [
        pytest.approx((2, 6, 1, 0, 3), abs=1e-6)
    ]


def test_training_preserves_random_split_assignments(spark, odd_dir):
    split_df = queries.random_split(spark, odd_dir)
    assert (
        train_on_columns(split_df, PRICE, AREA_COLUMNS).first().train_rows
        == split_df.dropna().where("split = 'train'").count()
    )


def test_column_with_multiple_roles_raises():
    with pytest.raises(ValueError):
        ColumnRoles("price", ["area", "price"])
