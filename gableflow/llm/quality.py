"""Quality rules whose thresholds adapt to each language and source.

A fixed cutoff on word length or symbols does not generalise across languages and sources. Each signal is summarised
in a quantile sketch per language and source, and a document fails only if it is an outlier within its own group.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    create_map,
    greatest,
    least,
    lit,
    map_from_entries,
    size,
    struct,
    try_divide,
    when,
)

from gableflow.llm.batches import limit_arrow_batch_size
from gableflow.llm.documents import document_key, with_document_key
from gableflow.llm.quantile_sketch import (
    build_sketches,
    merge_sketches,
    sketch_quantiles,
)
from gableflow.llm.text_counts import COUNT_FIELDS, text_counts
from gableflow.storage import materialize

_QUANTILE_PROBABILITIES = {
    "low": 0.25,
    "high": 0.75,
    "p5": 0.05,
    "p95": 0.95,
    "p1": 0.01,
    "p99": 0.99,
}
_QUANTILE_RANGES = (("low", "high"), ("p5", "p95"), ("p1", "p99"))


@dataclass(frozen=True)
class Signal:
    """A ratio of two counts. `default_spread` is the fallback when a group's quantiles give no usable spread."""

    name: str
    numerator: str
    denominator: str
    default_spread: float
    two_sided: bool = False

    def value(self) -> Column:
        return try_divide(self.numerator, self.denominator)


SIGNALS = (
    Signal("word_length", "word_chars", "n_words", default_spread=0.4, two_sided=True),
    Signal("symbols", "n_symbols", "n_words", default_spread=0.025),
    Signal("capitals", "n_capitals", "word_chars", default_spread=0.04),
    Signal("duplicate_lines", "n_dup_lines", "n_lines", default_spread=0.09),
    Signal("repeated_words", "n_repeat_words", "n_words", default_spread=0.08),
)


@dataclass(frozen=True)
class QualityRules:
    """A document fails the base rules if it is shorter than `min_words` or more than half of it is repeated text.

    In addition, a signal fails if it is more than `fence` interquartile ranges (IQRs) outside the quartiles of the
    document's language and source. A group with fewer than `min_group` values falls back to its language's merged
    sketch, or to the corpus-wide sketch if the language also has too few.

    The IQR understates the spread when the quartiles are equal or the lower one is zero. It is then widened to the
    p5-p95 range or, if that is zero, the p1-p99 range. The signal's `default_spread` replaces that range if both are
    zero, and also caps it, so that low-quality documents in the tails cannot set their own threshold.

    A null `lang` or `source` is grouped like any other value. Null and blank texts fail the base rules and have no
    signals. Every row is counted and evaluated, including duplicates and rows without an id. Thresholds are inclusive.
    """

    min_words: int = 50
    fence: float = 4.0
    min_group: int = 100
    signals: tuple[Signal, ...] = SIGNALS

    def report(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, the counts, `base_failed`, `kept` and `failed_signals` per row, ignoring other columns."""
        return self._judge(self.measure(docs)).select(
            "doc.doc_id", *COUNT_FIELDS, "base_failed", "kept", "failed_signals"
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return the rows that pass the quality rules, with all their columns."""
        passed_keys_df = (
            self._judge(self.measure(docs)).filter("kept").select("doc", "group")
        )
        keyed_df = with_document_key(docs).withColumn(
            "group", struct("row.lang", "row.source")
        )
        return keyed_df.join(passed_keys_df, ["doc", "group"], "left_semi").select(
            "row.*"
        )

    def measure(self, docs: DataFrame) -> DataFrame:
        """Materialize each document's `doc` key, `group` (language and source) and text counts."""
        limit_arrow_batch_size(docs.sparkSession)
        key_cols = [
            document_key().alias("doc"),
            struct("lang", "source").alias("group"),
        ]
        return materialize(
            docs.select(*key_cols, text_counts("text").alias("counts")).select(
                "doc", "group", "counts.*"
            )
        )

    def thresholds(self, counts_df: DataFrame) -> DataFrame:
        """Compute the `lower` and `upper` thresholds per `group` and `signal` from the output of `measure`."""
        signals_df = counts_df.select(
            "group", *(signal.value().alias(signal.name) for signal in self.signals)
        )
        sketches_df = build_sketches(
            signals_df.unpivot("group", None, "signal", "value"),
            ["group", "signal"],
            "value",
        )
        sketches_df = materialize(
            sketches_df.withColumn("language", struct("group.lang"))
        )

        def compute_quantiles(
            output_col: str, key_cols: list[str], min_count: int
        ) -> DataFrame:
            quantiles_df = sketch_quantiles(
                merge_sketches(sketches_df, key_cols), key_cols, _QUANTILE_PROBABILITIES
            )
            return quantiles_df.select(
                *key_cols,
                when(col("count") >= min_count, struct(*_QUANTILE_PROBABILITIES)).alias(
                    output_col
                ),
            )

        quantiles = coalesce("of_group", "of_language", "of_corpus")
        default_spreads = create_map(
            *(
                lit(item)
                for signal in self.signals
                for item in (signal.name, signal.default_spread)
            )
        )
        margin = self.fence * _estimate_spread(
            quantiles, default_spreads[col("signal")]
        )
        two_sided = col("signal").isin(
            [signal.name for signal in self.signals if signal.two_sided]
        )
        lower = when(two_sided, quantiles["low"] - margin).otherwise(0.0)
        upper = quantiles["high"] + margin
        return (
            compute_quantiles(
                "of_group", ["signal", "language", "group"], self.min_group
            )
            .join(
                compute_quantiles(
                    "of_language", ["signal", "language"], self.min_group
                ),
                ["signal", "language"],
            )
            .join(compute_quantiles("of_corpus", ["signal"], 1), "signal")
            .select("group", "signal", lower.alias("lower"), upper.alias("upper"))
        )

    def _judge(self, counts_df: DataFrame) -> DataFrame:
        bounds_by_signal = map_from_entries(
            collect_list(struct("signal", struct("lower", "upper")))
        )
        # Materialize the thresholds so Spark knows their size: it broadcasts them if small, else splits skewed groups.
        thresholds_df = materialize(
            self.thresholds(counts_df)
            .groupBy("group")
            .agg(bounds_by_signal.alias("fences"))
        )
        failures = []
        for signal in self.signals:
            bounds = col("fences")[signal.name]
            failures.append(
                when(
                    ~signal.value().between(bounds["lower"], bounds["upper"]),
                    signal.name,
                )
            )
        base_failed = (col("n_words") < self.min_words) | (
            2 * col("n_repeat_words") > col("n_words")
        )
        return (
            counts_df.join(thresholds_df, "group", "left")
            .withColumns(
                {
                    "base_failed": base_failed,
                    "failed_signals": array_compact(array(*failures)),
                }
            )
            .withColumn("kept", ~col("base_failed") & (size("failed_signals") == 0))
        )


def _estimate_spread(quantiles: Column, default_spread: Column) -> Column:
    iqr, range_90, range_98 = (
        quantiles[high] - quantiles[low] for low, high in _QUANTILE_RANGES
    )
    fallback_spread = least(
        when(range_90 > 0, range_90).when(range_98 > 0, range_98), default_spread
    )
    return when((iqr > 0) & (quantiles["low"] > 0), iqr).otherwise(
        greatest(iqr, fallback_spread)
    )
