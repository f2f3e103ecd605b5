"""Test cleaning, splitting, scaling, encoding and vector assembly on synthetic data and against MLlib."""

import math

import hypothesis
import pytest
from hypothesis import strategies as st
from pyspark.ml import Pipeline
from pyspark.ml.feature import Bucketizer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql.functions import col, floor, lit, sqrt

from gableflow.operators.cleaning import (
    cast_integers,
    drop_incomplete_rows,
    flag_bad_columns,
)
from gableflow.operators.encoding import UNSEEN_INDEX, Vocabulary
from gableflow.operators.features import FeatureSpace
from gableflow.operators.imputing import MedianImputer
from gableflow.operators.scaling import MinMaxRanges
from gableflow.operators.splitting import split_by_key, write_random_split
from gableflow.session import session_settings, create_local_df
from tests.brute_force import id_hash, read_integer
from tests.helpers import NO_BROADCAST, row_counts, get_executed_plan, collect_tuples


@pytest.fixture(scope="module")
def mixed(spark):
    return spark.range(600).select(
        "id",
        (col("id") % 7).cast("int").alias("rooms"),
        floor(sqrt("id")).cast("string").alias("street"),
        (col("id") % 3).cast("string").alias("roof"),
    )


def as_integers(spark, raw_values) -> list:
    df = create_local_df(spark, [(value,) for value in raw_values], "value string")
    return [number for (number,) in collect_tuples(cast_integers(df, ["value"]))]


def test_cast_integers_truncates_decimals_and_strips_padding(spark):
    cases = {
        "65.9": 65,
        "-1.9": -1,
        " 7\t": 7,
        "+4": 4,
        "007": 7,
        ".5": 0,
        "5.": 5,
        ".": 0,
        "-.5": 0,
        "8\n": 8,
    }
    cases |= {"2147483647.9": 2**31 - 1, "-2147483648": -(2**31)}
    assert as_integers(spark, cases) == list(cases.values())


def test_cast_integers_returns_null_for_invalid_input_and_keeps_ansi_mode(spark):
    invalid_values = [
        None,
        "NA",
        "",
        " ",
        "-",
        "1e3",
        "1,200",
        "80 sf",
        "１２",
        "1.2.3",
        "- 1",
        "\xa07",
        "\x7f7",
        "7\x85",
    ]
    assert set(as_integers(spark, [*invalid_values, "2147483648", "9" * 40])) == {None}
    assert spark.conf.get("spark.sql.ansi.enabled") == "true"


@hypothesis.settings(max_examples=10, deadline=None, database=None)
@hypothesis.given(
    st.lists(
        st.text("0123456789+-. \t\x00eE,", max_size=12), min_size=100, max_size=200
    )
)
def test_cast_integers_matches_reference_parser(spark, texts):
    assert as_integers(spark, texts) == [read_integer(text) for text in texts]


def test_cast_integers_preserves_rows_and_column_order(spark):
    df = create_local_df(
        spark, [("1.5", "x", 3), ("NA", None, None)], "a string, note string, b int"
    )
    cast_df = cast_integers(df, ["b", "a"], suffix="_int")
    assert cast_df.columns == ["a_int", "note", "b_int"]
    assert collect_tuples(cast_df) == [(1, "x", 3), (None, None, None)]


def test_cast_integers_handles_many_mixed_type_columns(spark):
    df = spark.range(1).select(
        "id", *[lit("NA" if i else " 2.5").alias(f"c{i}") for i in range(20)]
    )
    assert collect_tuples(cast_integers(df, df.columns)) == [(0, 2, *[None] * 19)]


def test_drop_incomplete_rows_removes_null_and_nan(spark):
    df = create_local_df(
        spark, [(1.0, 0.0), (None, None), (math.nan, 3.0)], "a double, b double"
    )
    assert collect_tuples(drop_incomplete_rows(df, ["a", "b"])) == [(1.0, 0.0)]


def test_flag_bad_columns_lists_invalid_columns_and_preserves_raw_values(spark):
    df = create_local_df(
        spark, [("-1.5", "0"), ("NA", None), ("1", "1e3")], "a string, b string"
    )
    assert collect_tuples(flag_bad_columns(df, ["a", "b"])) == [
        ("-1.5", "0", ""),
        ("NA", None, "a,b"),
        ("1", "1e3", "b"),
    ]


def test_drop_incomplete_rows_bounds_plan_constraints_for_many_columns(spark):
    columns = [f"c{i}" for i in range(12)]
    df = create_local_df(
        spark, [["1"] * 12], ", ".join(f"{name} string" for name in columns)
    ).repartition(2)
    complete_df = drop_incomplete_rows(df, columns).toDF(
        *[f"renamed_{name}" for name in columns]
    )
    assert complete_df._jdf.queryExecution().analyzed().constraints().size() < 100


def test_split_by_key_depends_only_on_key(spark):
    assignments = collect_tuples(
        spark.range(-100, 100).repartition(5).select("id", split_by_key("id"))
    )
    assert all(
        (split == "train") == (id_hash(key) % 100 < 70) for key, split in assignments
    )


def test_random_split_distributes_duplicate_rows_across_splits(spark, output):
    write_random_split(spark.range(10_000).select(lit(1).alias("x")), output)
    train_count, test_count = (
        spark.read.parquet(f"{output}/split={split}").count()
        for split in ("train", "test")
    )
    assert train_count + test_count == 10_000 and abs(train_count - 7000) < 250


def test_saved_ranges_scale_new_rows_without_clamping(spark, output):
    MinMaxRanges.fit(
        create_local_df(spark, [(1, 5), (3, 5), (5, 5)], "a int, b int"), ["a", "b"]
    ).save(spark, output)
    ranges = MinMaxRanges.load(spark, output)
    new_df = create_local_df(spark, [(3, 5), (9, 6), (-1, None)], "a int, b int")
    scaled_df = new_df.select(
        ranges.scaled("a"), ranges.scaled("b"), ranges.outside_count()
    )
    assert collect_tuples(scaled_df) == [(0.5, 0.5, 0), (2.0, 0.5, 2), (-0.5, None, 1)]


def test_scaling_full_integer_range_does_not_overflow(spark):
    df = create_local_df(spark, [(-(2**31),), (2**31 - 1,)], "a int")
    assert collect_tuples(df.select(MinMaxRanges.fit(df, ["a"]).scaled("a"))) == [
        (0.0,),
        (1.0,),
    ]


def test_levels_are_indexed_by_frequency_then_code_point(spark):
    df = create_local_df(
        spark,
        [(level, "same") for level in ["b", "😀", "ｚ", "c", "c", None]],
        "kind string, one string",
    )
    vocabulary = Vocabulary.fit(df, ["one", "kind"])
    assert vocabulary.frequent == {
        "one": ["same"],
        "kind": ["c", "NA", "b", "ｚ", "😀"],
    }
    assert vocabulary.slot_counts == [0, 4]
    one_hot_df = vocabulary.index(df).select(vocabulary.hot_positions(10))
    assert collect_tuples(one_hot_df) == [
        ([12],),
        ([],),
        ([13],),
        ([10],),
        ([10],),
        ([11],),
    ]


@pytest.mark.parametrize("settings", [{}, NO_BROADCAST], ids=["broadcast", "shuffled"])
def test_high_cardinality_indexing_matches_inline_indexing(spark, mixed, settings):
    new_df = mixed.union(
        create_local_df(
            spark,
            [(-1, 0, "unknown", "1")] * 300,
            "id bigint, a int, b string, c string",
        )
    )
    expected = row_counts(Vocabulary.fit(mixed, ["street", "roof"]).index(new_df))
    with session_settings(spark, settings):
        assert (
            row_counts(
                Vocabulary.fit(mixed, ["street", "roof"], inline_levels=4).index(new_df)
            )
            == expected
        )
    assert expected[-1, 0, "unknown", "1", (UNSEEN_INDEX, 1)] == 300


def test_shuffles_and_jobs_do_not_grow_with_high_cardinality_column_count(spark):
    def measure_indexing_cost(num_columns):
        df = spark.range(200).selectExpr(
            *(f"string(id % {9 + i}) c{i}" for i in range(num_columns))
        )
        vocabulary = Vocabulary.fit(df, df.columns, inline_levels=4)
        tracker = spark.sparkContext.statusTracker()
        previous_job_id = max(tracker.getJobIdsForGroup())
        plan = get_executed_plan(vocabulary.index(df))
        return (
            plan.count("Exchange"),
            plan.count("Window"),
            max(tracker.getJobIdsForGroup()) - previous_job_id,
        )

    with session_settings(spark, {**NO_BROADCAST, "spark.sql.adaptive.enabled": False}):
        assert measure_indexing_cost(2) == measure_indexing_cost(6)


def test_median_imputer_is_exact_across_ranges_and_leaves_all_null_column_unfilled(
    spark, output
):
    rows = [
        (-(2**31), 7, None),
        (1, 7, None),
        (2**31 - 2, 900_000, None),
        (2**31 - 1, None, None),
        (None, None, None),
    ]
    df = create_local_df(spark, rows, "a int, b int, c int")
    MedianImputer.fit(df, df.columns).save(spark, output)
    imputer = MedianImputer.load(spark, output)
    assert imputer.values == {"a": 2**30 - 0.5, "b": 7, "c": None}
    imputed_rows = collect_tuples(df.select(imputer.filled(), imputer.filled_count()))
    assert imputed_rows[-2:] == [([2**31 - 1, 7, None], 1), ([2**30 - 0.5, 7, None], 2)]


def test_assembled_vectors_match_mllib_pipeline(spark, mixed, output):
    FeatureSpace(
        ["rooms"], Vocabulary.fit(mixed, ["street", "roof"]), {"rooms": [3, 5]}
    ).save(spark, output)
    feature_space = FeatureSpace.load(spark, output)
    stages = [
        StringIndexer(
            inputCols=["street", "roof"], outputCols=["street_index", "roof_index"]
        ),
        OneHotEncoder(
            inputCols=["street_index", "roof_index"], outputCols=["streets", "roofs"]
        ),
        Bucketizer(
            splits=[-math.inf, 3, 5, math.inf], inputCol="rooms", outputCol="bucket"
        ),
        VectorAssembler(
            inputCols=["rooms", "streets", "roofs", "bucket"], outputCol="expected"
        ),
    ]
    assembled_df = feature_space.assemble(
        feature_space.encode(Pipeline(stages=stages).fit(mixed).transform(mixed))
    )
    pairs = assembled_df.select(feature_space.vector(), "expected").collect()
    assert len(pairs) == 600 and all(actual == expected for actual, expected in pairs)


def test_layout_names_every_vector_position(spark, mixed):
    feature_space = FeatureSpace(
        ["rooms"], Vocabulary.fit(mixed, ["roof"]), {"rooms": [3]}
    )
    assert sorted(collect_tuples(feature_space.layout(spark))) == [
        (0, "rooms", None, "rooms"),
        (1, "roof", "0", "roof=0"),
        (2, "roof", "1", "roof=1"),
        (3, "rooms_bucket", None, "rooms_bucket"),
    ]
