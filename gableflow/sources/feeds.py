"""Event feeds: streaming sources with an explicit schema."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gableflow.session import create_local_df
from gableflow.sources.csv import (
    parse_lines,
    read_csv,
    read_csv_lines,
    stream_csv_lines,
)
from gableflow.sources.formats import InputLocation, inspect_input
from gableflow.sources.parquet import stream_parquet


@dataclass(frozen=True)
class OpenedFeed:
    """A caller-provided stream from any source, with optional historical data for hot key detection."""

    stream: DataFrame
    history: DataFrame | None = None


# A CSV or Parquet directory in a form accepted by `inspect_input`, or an existing stream.
FeedSource = str | OpenedFeed


@dataclass(frozen=True)
class Feed:
    """A reader with an explicit schema. Columns are matched by position for CSV and by name otherwise.

    Opening a source fails if it is missing a column that is not listed in `optional`. CSV timestamps must be
    whole seconds unless `fractional_times` is set.
    """

    schema: str
    fractional_times: bool = False
    optional: tuple[str, ...] = ()

    def stream(
        self,
        spark: SparkSession,
        source: FeedSource,
        files_per_batch: int | None = None,
    ) -> DataFrame:
        """Read the source as a stream. Directories are monitored for new files, and each file is read once."""
        if isinstance(source, OpenedFeed):
            return self._declared(source.stream, "the stream")
        location = self._inspect(spark, source)
        if location.is_parquet:
            return self._declared(
                stream_parquet(spark, location.path, self.schema, files_per_batch),
                source,
            )
        return self._typed(stream_csv_lines(spark, location.path, files_per_batch))

    def read(self, spark: SparkSession, source: FeedSource) -> DataFrame:
        """Read the currently available rows as a batch DataFrame."""
        if isinstance(source, OpenedFeed):
            history = (
                create_local_df(spark, [], self.schema)
                if source.history is None
                else source.history
            )
            return self._declared(history, "the history")
        location = self._inspect(spark, source)
        if location.is_parquet:
            return self._declared(
                spark.read.schema(self.schema).parquet(location.path), source
            )
        return self._typed(read_csv_lines(spark, location.path))

    def _inspect(self, spark: SparkSession, source: str) -> InputLocation:
        location = inspect_input(spark, source)
        expected_cols = StructType.fromDDL(self.schema).names
        if location.sample and location.is_parquet:
            self._require(spark.read.parquet(location.path), source)
        elif location.sample and len(read_csv(spark, location.sample).columns) < len(
            expected_cols
        ):
            raise ValueError(
                f"{location.sample} lacks some of the columns {', '.join(expected_cols)}"
            )
        return location

    def _declared(self, df: DataFrame, source: str) -> DataFrame:
        schema = StructType.fromDDL(self.schema)
        self._require(df, source)
        return df.to(schema)

    def _typed(self, lines: DataFrame) -> DataFrame:
        return parse_lines(lines, self.schema, self.fractional_times).drop(
            "malformed", "line"
        )

    def _require(self, df: DataFrame, source: str) -> None:
        present_or_optional = {name.lower() for name in (*df.columns, *self.optional)}
        if missing_cols := [
            name
            for name in StructType.fromDDL(self.schema).names
            if name not in present_or_optional
        ]:
            raise ValueError(f"{source} lacks the columns {', '.join(missing_cols)}")
