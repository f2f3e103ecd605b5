"""People report queries over a data directory containing the `user_profiles` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from gableflow.sources.parquet import read_table
