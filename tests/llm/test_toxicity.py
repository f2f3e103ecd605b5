"""Test the recurrent network's gradients and the toxicity classifier's accuracy on unseen documents."""

import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from gableflow.llm.recurrent import ForwardPass, init_weights
from gableflow.llm.toxicity import (
    drop_toxic,
    load_model,
    save_model,
    score_documents,
    train_toxicity,
)
from gableflow.llm.toxicity_model import NetworkSettings
from gableflow.llm.word_inputs import WordInputs
from gableflow.session import create_local_df
from tests.llm.helpers import (
    EDGE_CASE_ROWS,
    assert_columns_untouched,
    row_counts,
    make_documents,
)

LABEL_SCHEMA = "doc_id long, toxic int"
FAST_SETTINGS = NetworkSettings(steps=80)


def make_synthetic_text(seed, toxic, words=70):
    """Generate text from synthetic words, replacing two of them with made-up insults if `toxic` is set."""
    rng = random.Random(seed)
    tokens = [
        "".join(rng.choices(["ka", "lo", "mi", "ne", "su", "ta"], k=3))
        for _ in range(words)
    ]
    for i in rng.sample(range(words), 2 * toxic):
        tokens[i] = "grubnik" + rng.choice(["", "s", "er", "ish"])
    return " ".join(tokens)


def train(spark, flip_held_out=False, partitions=2, **train_kwargs):
    docs_df = make_documents(
        spark,
        [
            (doc_id, make_synthetic_text(doc_id, doc_id % 3 == 0))
            for doc_id in range(300)
        ]
        + [(300, None)],
    )
    flip_mask = [
        flip_held_out and zlib.crc32(str(doc_id).encode()) % 5 == 0
        for doc_id in range(301)
    ]
    labels = [
        (doc_id, int((doc_id % 3 == 0) != flip))
        for doc_id, flip in enumerate(flip_mask)
    ]
    labels = create_local_df(
        spark, [*labels, *labels[:9], (None, 1), (1, None)], LABEL_SCHEMA
    )
    return train_toxicity(
        docs_df.repartition(partitions), labels, settings=FAST_SETTINGS, **train_kwargs
    )


@pytest.fixture(scope="module")
def model(spark):
    return train(spark)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: rng.normal(0, 0.7, values.shape)
        for name, values in init_weights(3, 2, rng).items()
    }
    inputs = rng.normal(size=(5, 3, 4))
    lengths = np.array([5, 3, 1, 4])
    d_logits = rng.normal(size=4)
    grads, d_inputs = ForwardPass(weights, inputs, lengths).backward(d_logits)
    for values, grad in [
        *((weights[name], grads[name]) for name in weights),
        (inputs, d_inputs),
    ]:
        for index in np.ndindex(values.shape):
            losses = []
            for delta in (1e-6, -2e-6, 1e-6):
                values[index] += delta
                losses.append(ForwardPass(weights, inputs, lengths).logits @ d_logits)
            assert grad[index] == pytest.approx(
                (losses[0] - losses[1]) / 2e-6, abs=1e-6
            )
    assert not d_inputs[3:, :, 1].any()


def test_word_inputs_ignore_case_and_unicode_punctuation():
    inputs = WordInputs.of(pa.array(["«ÉTÉ»—été, x_1", None, "…", "x"]))
    assert inputs.spellings.cast(pa.large_string()).take(inputs.words).to_pylist() == [
        "été",
        "été",
        "x",
        "1",
        "x",
    ]
    assert inputs.offsets.tolist() == [0, 4, 4, 4, 5]


def test_model_generalizes_to_unseen_texts_and_insult_variants(model):
    texts = [make_synthetic_text(seed, seed % 2) for seed in range(1000, 1200)]
    assert np.mean((model.score(pa.array(texts)) >= 0.5) == np.arange(200) % 2) >= 0.99
    assert model.score(pa.array(["kalomi GRUBNIKLY! tasune grubnikdom"]))[0] >= 0.5


def test_detects_insult_at_any_position_in_long_text(model):
    words = make_synthetic_text(1, False, words=20_011).split()
    texts = [
        " ".join([*words[:i], "grubniks grubnik", *words[i:]])
        for i in (0, 39, 12_345, 20_011)
    ]
    assert (model.score(pa.array([*texts, " ".join(words)])) >= 0.5).tolist() == [
        True
    ] * 4 + [False]


def test_model_is_independent_of_held_out_labels_and_partitioning(spark, model, output):
    save_model(spark, train(spark, flip_held_out=True, partitions=5), output)
    loaded = load_model(spark, output)
    assert all(
        np.array_equal(values, loaded.weights[name])
        for name, values in model.weights.items()
    )


def test_training_sample_size_is_bounded(spark):
    assert len(train(spark, characters_per_class=500).vocabularies["word"]) <= 140


def test_scores_and_filters_edge_case_documents(spark, model):
    docs_df = make_documents(
        spark, [*EDGE_CASE_ROWS, (None, make_synthetic_text(5, True))]
    )
    rows = score_documents(docs_df, model).collect()
    assert [row.predicted for row in rows] == [0] * len(EDGE_CASE_ROWS) + [1]
    assert [row.score for row in rows if row.doc_id in (2, 3, 4)] == [0, 0, 0]
    filtered_df = drop_toxic(docs_df, model)
    assert_columns_untouched(filtered_df, docs_df)
    assert row_counts(filtered_df, "doc_id", "text") == Counter(EDGE_CASE_ROWS)


def test_empty_training_set_yields_zero_scores(spark, no_docs, odd_docs):
    untrained = train_toxicity(no_docs, create_local_df(spark, [], LABEL_SCHEMA))
    assert {row.score for row in score_documents(odd_docs, untrained).collect()} == {0}
    assert score_documents(no_docs, untrained).collect() == []
