"""Column definitions and CSV/Parquet readers for housing data exports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from gableflow.operators.cleaning import cast_integers, drop_incomplete_rows
from gableflow.sources.csv import read_csv, read_csv_or_parquet, stream_csv
from gableflow.sources.formats import inspect_input
from gableflow.sources.parquet import stream_parquet
from gableflow.sources.partitioning import repartition_for_parallelism

ID = "id"
PRICE = "sale_price"
BEDROOMS = "bedroom_abv_gr"

# Lengths, areas and counts, in schema order.
NUMERIC_COLUMNS = tuple("""
    lot_frontage lot_area mas_vnr_area bsmt_fin_sf1 bsmt_fin_sf2 bsmt_unf_sf total_bsmt_sf first_flr_sf
    second_flr_sf low_qual_fin_sf gr_liv_area bsmt_full_bath bsmt_half_bath full_bath half_bath bedroom_abv_gr
    kitchen_abv_gr tot_rms_abv_grd fireplaces garage_cars garage_area wood_deck_sf open_porch_sf enclosed_porch
    three_ssn_porch screen_porch pool_area
    """.split())

# Types, grades, years and codes, in schema order. Treated as categorical even when the values look numeric.
CATEGORICAL_COLUMNS = tuple("""
    ms_sub_class ms_zoning street alley lot_shape land_contour utilities lot_config land_slope neighborhood
    condition1 condition2 bldg_type house_style overall_qual overall_cond year_built year_remod_add roof_style
    roof_matl exterior1st exterior2nd mas_vnr_type exter_qual exter_cond foundation bsmt_qual bsmt_cond
    bsmt_exposure bsmt_fin_type1 bsmt_fin_type2 heating heating_qc central_air electrical kitchen_qual functional
    fireplace_qu garage_type garage_yr_blt garage_finish garage_qual garage_cond paved_drive pool_qc fence
    misc_feature misc_val mo_sold yr_sold sale_type sale_condition
    """.split())

# Manually selected features for the baseline model.
AREA_COLUMNS = ("lot_area", "gr_liv_area", "total_bsmt_sf", "garage_area")

# Bucket boundaries: up to two bedrooms, three or four, and five or more.
BEDROOM_SPLITS = (3, 5)

# Exported column names may start with a numeral that the table schema spells out.
_SPELLED_NUMERALS = {"1st": "first", "2nd": "second", "3": "three"}


def read_houses(spark: SparkSession, path: str) -> DataFrame:
    """Read sold or unpriced houses from Parquet or CSV with a header. All columns except `id` remain strings."""
    return _standardize_columns(read_csv_or_parquet(spark, path))


def stream_houses(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream houses from `path`, inferring the format and schema from the existing files."""
    path, is_parquet, _ = inspect_input(spark, path)
    if is_parquet:
        return _standardize_columns(
            stream_parquet(
                spark, path, spark.read.parquet(path).schema, files_per_batch
            )
        )
    return _standardize_columns(
        stream_csv(spark, path, read_csv(spark, path).schema, files_per_batch)
    )


def cast_houses(
    houses: DataFrame, numeric_columns: Sequence[str], levels: Sequence[str] = ()
) -> DataFrame:
    """Select `id`, `numeric_columns` cast to integers, and the categorical columns listed in `levels`."""
    return cast_integers(
        repartition_for_parallelism(houses.select(ID, *numeric_columns, *levels), ID),
        numeric_columns,
    )


def get_usable_sales(
    sales: DataFrame,
    features: Sequence[str] = NUMERIC_COLUMNS,
    levels: Sequence[str] = (),
) -> DataFrame:
    """Cast the numeric `features` and price to integers and drop sales that are missing any of them."""
    required_columns = [*features, PRICE]
    return drop_incomplete_rows(
        cast_houses(sales, required_columns, levels), required_columns
    )


def _standardize_columns(houses: DataFrame) -> DataFrame:
    """Rename headers such as `LotArea` and `1stFlrSF` to `lot_area` and `first_flr_sf`, and cast a string id to bigint."""
    canonical_names = {
        _normalize_column_name(name): name
        for name in (ID, *NUMERIC_COLUMNS, *CATEGORICAL_COLUMNS, PRICE)
    }
    renamed_df = houses.toDF(
        *[
            canonical_names.get(_normalize_column_name(name), name)
            for name in houses.columns
        ]
    )
    if dict(renamed_df.dtypes).get(ID) == "string":
        return cast_integers(renamed_df, [ID], data_type="bigint")
    return renamed_df


def _normalize_column_name(name: str) -> str:
    normalized = name.lower().replace("_", "")
    for numeral, word in _SPELLED_NUMERALS.items():
        if normalized.startswith(numeral):
            return word + normalized.removeprefix(numeral)
    return normalized
