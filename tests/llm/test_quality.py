"""Tests for quality filtering: text statistics, quantile sketch accuracy and per-group thresholds."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from gableflow.llm.quality import SIGNALS, QualityRules
from gableflow.llm.quantile_sketch import (
    RELATIVE_ERROR,
    build_sketches,
    merge_sketches,
    sketch_quantiles,
)
from gableflow.session import create_local_df
from tests.llm.helpers import (
    EDGE_CASE_ROWS,
    assert_columns_untouched,
    row_counts,
    make_documents,
)


def reference_counts(text):
    text, word_pattern = text or "", r"[^\x20\x09-\x0D]+"
    words = re.findall(word_pattern, text)
    lines = [line for line in text.split("\n") if re.search(word_pattern, line)]
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = Counter(trigrams)
    n_repeated = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols, failed = len(re.findall("[#*$%&|<>]", text)), len(
        words
    ) < 50 or 100 * n_repeated > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def test_counts_match_reference_on_edge_case_and_random_texts(spark):
    rng, parts = random.Random(0), [
        "a ",
        "b ",
        "a\n",
        "é#",
        "\x0b",
        "\x1c",
        "\xa0",
        " \n",
        "🙂",
        "\r",
    ]
    rows = EDGE_CASE_ROWS + [
        (100 + i, "".join(rng.choices(parts, k=rng.choice([1, 5, 30, 200]))))
        for i in range(300)
    ]
    report_df = QualityRules().report(make_documents(spark, rows))
    columns = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ]
    assert row_counts(report_df, *columns) == Counter(
        (doc_id, *reference_counts(text)) for doc_id, text in rows
    )
    assert report_df.filter("kept IS NULL OR kept AND base_failed").isEmpty()


def test_merged_sketch_quantiles_are_within_relative_error(spark):
    values = np.concatenate(
        [np.zeros(500), np.random.default_rng(0).lognormal(0, 3, 3000)]
    )
    df = create_local_df(
        spark,
        [(0, i % 7, value) for i, value in enumerate(values)],
        "key int, part int, x double",
    )
    quantiles = {"zero": 0.1, "low": 0.25, "middle": 0.5, "top": 1.0}
    merged_df = merge_sketches(build_sketches(df, ["key", "part"], "x"), ["key"])
    (_, count, *estimates), probs = sketch_quantiles(
        merged_df, ["key"], quantiles
    ).first(), list(quantiles.values())
    assert count == len(values)
    assert estimates == pytest.approx(
        np.quantile(values, probs, method="inverted_cdf"), rel=RELATIVE_ERROR
    )


def test_applies_thresholds_per_language_and_source(spark):
    rng = random.Random(1)

    def make_text(word_length, suffix=""):
        return " ".join(
            "".join(rng.choices("abcdefgh", k=word_length + i % 2)) + suffix
            for i in range(60)
        )

    baseline_rows = [
        (make_text(4), "en", "news"),
        (make_text(11), "fi", "news"),
        (make_text(4, "|"), "en", "tables"),
    ]
    rows = [
        (None, *row)
        for row, n_copies in zip(baseline_rows, (90, 25, 25))
        for _ in range(n_copies)
    ]
    cases = {
        (make_text(11), "fi", "news"): [],
        (make_text(11), "en", "news"): ["word_length"],
        (make_text(4, "|"), "en", "tables"): [],
        (make_text(4, "|"), "en", "news"): ["symbols"],
        (make_text(4).upper(), "en", "news"): ["capitals"],
        (make_text(11), "fi", "rare source"): [],
        (make_text(4), "fi", None): ["word_length"],
        (make_text(11), "rare language", "news"): ["word_length"],
    }
    rows += [(i, *case) for i, case in enumerate(cases)]
    docs = create_local_df(
        spark, rows, "doc_id long, text string, lang string, source string"
    )
    report_rows = QualityRules(min_group=20).report(docs).orderBy("doc_id").collect()
    assert [(row.kept, row.failed_signals) for row in report_rows] == [
        (not failed_signals, failed_signals)
        for failed_signals in [[]] * 140 + list(cases.values())
    ]


def test_threshold_margins_scale_with_group_spread(spark):
    cases = {
        "narrow": ([10, 20] * 100, 0.02 + 4 * 0.01),
        "some": ([0] * 180 + [50] * 20, 4 * 0.05),
        "few": ([0] * 194 + [20] * 6, 4 * 0.02),
        "none": ([0] * 200, 0.36),
        "junk": ([0] * 180 + [900] * 20, 0.36),
    }
    rows = [
        (("en", source), count, 1000)
        for source, (dup_counts, _) in cases.items()
        for count in dup_counts
    ]
    metrics_df = create_local_df(
        spark,
        rows,
        "group struct<lang string, source string>, n_dup_lines long, n_lines long",
    )
    rules = QualityRules(
        signals=tuple(signal for signal in SIGNALS if signal.name == "duplicate_lines")
    )
    actual = {
        row.group.source: row.upper for row in rules.thresholds(metrics_df).collect()
    }
    expected = {source: upper_bound for source, (_, upper_bound) in cases.items()}
    assert actual == pytest.approx(expected, rel=2 * RELATIVE_ERROR)


def test_filter_returns_passing_rows_with_all_columns(odd_docs):
    filtered_df = QualityRules().apply(odd_docs)
    assert_columns_untouched(filtered_df, odd_docs)
    assert sorted(row.doc_id for row in filtered_df.collect()) == [1, 1, 5]


def test_empty_input_returns_no_rows(no_docs):
    assert QualityRules().report(no_docs).collect() == []
