"""Tests for the subspace similarity join, validated against brute-force pairwise cosine similarity."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import lit

from gableflow.llm.embedding_dedup import EmbeddingDedup
from gableflow.llm.subspaces import SCALE, Subspaces, l2_normalize
from gableflow.session import create_local_df
from tests.llm.helpers import reference_connected_components

SCHEMA = "vec_id long, embedding array<float>, label int"


@pytest.mark.parametrize(
    ("dims", "dedup"),
    [
        (64, EmbeddingDedup(cell_rows=60, tile_rows=40)),
        (5, EmbeddingDedup(0.93, 2, cell_rows=8)),
    ],
)
def test_pairs_near_threshold_match_brute_force_across_cells_and_tiles(
    spark, dims, dedup
):
    rng = np.random.default_rng(dims)
    vectors = rng.normal(size=(6, dims))[
        rng.integers(6, size=600)
    ] + 0.275 * rng.normal(size=(600, dims))
    vectors = (vectors * rng.uniform(0.1, 9, (600, 1))).astype(np.float32)
    vectors[400:] = vectors[0]
    labels = rng.integers(2, size=600)

    unit_vectors = l2_normalize(vectors)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(600, dtype=bool)
    )
    assert adjacency[:400, :400].sum() > 2000
    roots = reference_connected_components(range(600), np.argwhere(adjacency).tolist())
    groups_df = dedup.groups(
        create_local_df(
            spark, zip(range(600), vectors.tolist(), labels.tolist()), SCHEMA
        )
    )
    assert sorted(groups_df.collect()) == [
        (i, adjacency[i].sum(), roots[i], roots[i] == i) for i in range(600)
    ]


def test_unrelated_vectors_are_rarely_candidates():
    subspaces = Subspaces(64, 8, 0.93)
    rotated = np.rint(
        l2_normalize(np.random.default_rng(0).normal(size=(2000, 64)))
        @ subspaces.rotation()
        * SCALE
    )
    assert (
        sum(
            (left != right).sum()
            for left, right in subspaces.range_join(rotated[:, :8], np.arange(2000))
        )
        < 2000
    )


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        None,
        [],
        [0, 0],
        [0, 0],
        [1, None],
        [1, math.nan],
        [1, math.nan],
        [math.inf, 1],
    ]
    rows = [(i, vector, 1) for i, vector in enumerate(invalid_vectors)]
    rows += [
        (20, [1, 1], None),
        (21, [1, 1], None),
        (22, [1, 1], 2),
        (23, [1, 1, 0], 1),
        (None, [1, 1], 1),
    ]
    rows += [
        (30, [1, 1], 1),
        (30, [1, 1], 1),
        (30, [9, -9], 1),
        (31, [3e38, 3e38], 1),
        (32, [1e-44, 1e-44], 1),
    ]
    conflicting_cols = {
        name: lit("extra") for name in ("node", "hash", "vector", "kept", "n_links")
    }
    groups_df = EmbeddingDedup().groups(
        create_local_df(spark, rows, SCHEMA).withColumns(conflicting_cols)
    )
    singletons = [(vec_id, 0, vec_id, True) for vec_id in (*range(9), 20, 21, 22, 23)]
    assert sorted(groups_df.collect()) == singletons + [
        (30, 2, 30, True),
        (31, 2, 30, False),
        (32, 2, 30, False),
    ]


def test_empty_input_returns_no_rows(spark):
    assert EmbeddingDedup().groups(create_local_df(spark, [], SCHEMA)).collect() == []
