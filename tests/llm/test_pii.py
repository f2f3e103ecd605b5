"""Tests for PII detection: semi-CRF inference vs. brute force, rules vs. reference regexes, and held-out accuracy.

All addresses, numbers and credentials in this file are synthetic.
"""

import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gableflow.llm.pii import default_tagger, detect_pii, mask_pii, find_rule_spans
from gableflow.llm.pii_examples import generate_synthetic_examples
from gableflow.llm.pii_tagger import SpanTagger
from gableflow.llm.semi_crf import FORBIDDEN_SCORE, viterbi_decode, compute_marginals
from tests.llm.helpers import (
    EDGE_CASE_ROWS,
    assert_columns_untouched,
    row_counts,
    make_documents,
)


def segmentations(start, stop, max_width, n_labels):
    if start == stop:
        yield []
    for last in range(start, min(stop, start + max_width)):
        for rest in segmentations(last + 1, stop, max_width, n_labels):
            yield from ([(start, last, label), *rest] for label in range(n_labels))


def test_viterbi_and_marginals_match_brute_force():
    rng = np.random.default_rng(3)
    offsets = np.array([0, 2, 2, 7, 8])
    scores = rng.normal(size=(8, 3, 3))
    transitions = rng.normal(size=(3, 3))
    scores[
        np.arange(8)[:, None] - np.arange(3)
        < np.repeat(offsets[:-1], np.diff(offsets))[:, None]
    ] = FORBIDDEN_SCORE
    best_spans = []
    segment_marginals = np.zeros_like(scores)
    transition_counts = np.zeros_like(transitions)
    for sequence in (0, 2, 3):
        paths = list(segmentations(offsets[sequence], offsets[sequence + 1], 3, 3))
        seg_indices = [
            tuple(zip(*((last, last - first, label) for first, last, label in path)))
            for path in paths
        ]
        trans_indices = [((0, *labels), (*labels, 0)) for _, _, labels in seg_indices]
        weights = np.exp(
            [
                scores[seg].sum() + transitions[trans].sum()
                for seg, trans in zip(seg_indices, trans_indices)
            ]
        )
        best_spans += [
            (sequence, *segment) for segment in paths[weights.argmax()] if segment[2]
        ]
        for seg, trans, probability in zip(
            seg_indices, trans_indices, weights / weights.sum()
        ):
            np.add.at(segment_marginals, seg, probability)
            np.add.at(transition_counts, trans, probability)
    assert (
        viterbi_decode(offsets, lambda tokens: scores[tokens], transitions, 3)
        == best_spans
    )
    actual_marginals, actual_counts = compute_marginals(offsets, scores, transitions)
    assert actual_marginals == pytest.approx(
        segment_marginals
    ) and actual_counts == pytest.approx(transition_counts)


def reference_rule_spans(text):
    def get_digits(match):
        return [int(digit) for digit in re.findall("[0-9]", match[0])]

    def passes_luhn(digits):
        return (
            sum(digits[::-2])
            + sum(2 * digit - 9 * (digit > 4) for digit in digits[-2::-2])
        ) % 10 == 0

    emails = re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)
    ip_addresses = re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
    cards = re.finditer(r"[0-9]([ -]?[0-9])+", text)
    phones = re.finditer(r"\+[0-9][ ().0-9-]+[0-9]", text)
    return [
        *(("email", *match.span()) for match in emails),
        *(
            ("ip", *match.span())
            for match in ip_addresses
            if max(map(int, match[0].split("."))) <= 255
        ),
        *(
            ("card", *match.span())
            for match in cards
            if 16 <= len(get_digits(match)) <= 19 and passes_luhn(get_digits(match))
        ),
        *(
            ("phone", *match.span())
            for match in phones
            if 8 <= len(get_digits(match)) <= 15
        ),
    ]


@settings(max_examples=1000)
@given(
    st.lists(
        st.sampled_from(
            [
                *"a@.+- (é٣",
                "b.c",
                "a@b",
                "1.",
                "0025.",
                "256",
                "1.2.3",
                "4111 1111",
                "11111111",
            ]
        )
    )
)
def test_linear_time_rules_match_reference_regexes(parts):
    assert find_rule_spans("".join(parts)) == reference_rule_spans("".join(parts))


def test_exact_match_precision_and_recall_on_held_out_spans():
    examples = generate_synthetic_examples(1000, seed=99)
    predictions = default_tagger().tag([line for line, _ in examples])
    predicted_spans = {
        (i, span) for i, spans in enumerate(predictions) for span in spans
    }
    true_spans = {(i, span) for i, (_, spans) in enumerate(examples) for span in spans}
    assert len(predicted_spans & true_spans) >= 0.97 * max(
        len(predicted_spans), len(true_spans)
    )


def test_tagger_detects_pii_missed_by_rules_and_ignores_non_pii_numbers(spark):
    cases = {
        "🙂 Write to ann.lee@mail.example.org.\nOr ring +44 20 7946 0958!": "🙂 Write to [EMAIL].\nOr ring [PHONE]!",
        "Our desk: (212) 555-0147, or jo [at] example [dot] com": "Our desk: [PHONE], or [EMAIL]",
        "seen from 192.0.2.17 4111111111111111 today": "seen from [IP] [CARD] today",
        "Sie für.55@mail4.example.com dort": "Sie [EMAIL] dort",
        "the number 078-05-1120 and password=9f86d081884c7d65 leaked": "the number [SSN] and password=[SECRET] leaked",
    }
    non_pii_texts = [
        "Licensed under the Apache License, Version 2.0. See section 4.1.2 on pages 10-12.",
        "On 2021-03-04 at 10:30 we sold 1,250 units for $19.99 each, order 4111111111111112.",
    ]
    docs = make_documents(spark, enumerate([*cases, *non_pii_texts]))
    assert [row.text for row in mask_pii(docs).collect()] == [
        *cases.values(),
        *non_pii_texts,
    ]
    first, second, *_ = detect_pii(docs).collect()
    assert first.spans == [("email", 11, 35, True), ("phone", 45, 61, True)]
    assert second.spans == [("email", 29, 54, False), ("phone", 10, 24, False)]


def test_masks_alphabetic_credentials_and_spelled_out_emails(spark):
    # Synthetic test data.
    cases = {
        "password=correcthorse": "password=[SECRET]",
        'Hello\nset API_KEY="batterystaple" and restart': 'Hello\nset API_KEY="[SECRET]" and restart',
        "send Bearer qWzRtYpLkJhGfDsAxCvB with it": "send Bearer [SECRET] with it",
        "jo at example dot com": "[EMAIL]",
        "Write to ann dot lee at example dot org today": "Write to [EMAIL] today",
    }
    non_pii_texts = [
        "The key point is that a secret garden needs no password at all.",
        "We met at noon on the dot and the bearer of the token left.",
        "Read more at example.com today",
    ]
    docs = make_documents(spark, enumerate([*cases, *non_pii_texts]))
    assert [row.text for row in mask_pii(docs).collect()] == [
        *cases.values(),
        *non_pii_texts,
    ]


def test_trained_tagger_detects_spans_without_anchor(spark):
    names = ["Ann", "Bo", "Cleo", "Dov", "Eli"]  # Synthetic test data.
    tagger = SpanTagger.fit(
        [
            (f"known as agent {name} here", [("secret", 15, 15 + len(name))])
            for name in names * 100
        ]
    )
    masked_df = mask_pii(
        make_documents(spark, [(1, "Hello\n \nknown as agent Fay here"), (2, None)]),
        tagger,
    )
    assert [row.text for row in masked_df.collect()] == [
        "Hello\n \nknown as agent [SECRET] here",
        None,
    ]


def test_edge_case_documents_without_pii_are_unchanged(spark):
    rows = [*EDGE_CASE_ROWS, (8, "7" * 200_000 + ".1.1.1"), (9, "a" * 200_000 + " @")]
    docs = make_documents(spark, rows)
    masked_df = mask_pii(docs)
    assert_columns_untouched(masked_df.drop("text"), docs.drop("text"))
    assert row_counts(masked_df, "doc_id", "text") == Counter(rows)
    assert [
        row.spans for row in detect_pii(docs.filter("doc_id IN (2, 3)")).collect()
    ] == [[], []]


def test_empty_input_returns_no_rows(no_docs):
    assert detect_pii(no_docs).collect() == []
