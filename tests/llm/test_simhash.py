"""Test SimHash fingerprints, bit-sliced search and connected components against pure-Python references."""

import itertools
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from gableflow.llm.bit_slices import find_hamming_pairs
from gableflow.llm.components import connected_components
from gableflow.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    simhash_groups,
)
from gableflow.session import create_local_df
from tests.llm.helpers import (
    EDGE_CASE_ROWS,
    PROSE,
    assert_columns_untouched,
    row_counts,
    make_documents,
    reference_connected_components,
)


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [words[i : i + 3] for i in range(max(1, len(words) - 2))] if words else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def random_walk(count):
    rng, values = random.Random(0), [0, 2**64 - 1]
    while len(values) < count:
        values.append(
            rng.choice(values)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        )
    return values


def close(values, radius):
    return [
        (left, right)
        for left, right in itertools.combinations(values, 2)
        if (left ^ right).bit_count() <= radius
    ]


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 9, 63])
def test_find_hamming_pairs_matches_brute_force_in_each_range(radius):
    values = random_walk(300)
    starts, stops = np.random.default_rng(radius).integers(0, 301, (2, 300))
    actual_pairs = [
        pair
        for chunk in find_hamming_pairs(
            np.array(values, np.uint64), starts, stops, radius
        )
        for pair in zip(*chunk)
    ]
    candidate_pairs = [
        (left, right)
        for left in range(300)
        for right in range(starts[left], stops[left])
    ]
    assert sorted(actual_pairs) == [
        (i, j)
        for i, j in candidate_pairs
        if (values[i] ^ values[j]).bit_count() <= radius
    ]


def test_splitting_skewed_bands_preserves_components(spark):
    values = set(random_walk(400))
    signed_rows = [(value - (value >> 63 << 64),) for value in values]
    edges = link_fingerprints(
        create_local_df(spark, signed_rows, "fingerprint long"), radius=2, tile_rows=4
    ).collect()
    unsigned_edges = [(left % 2**64, right % 2**64) for left, right in edges]
    assert reference_connected_components(
        values, unsigned_edges
    ) == reference_connected_components(values, close(values, 2))


def test_components_merge_across_tasks_for_path_and_star_graphs(spark):
    nodes = random.Random(2).sample(range(-500, 500), 200)
    edges = [
        *itertools.pairwise(nodes[:60]),
        *((nodes[60], node) for node in nodes[60:190]),
        (nodes[198], nodes[199]),
    ]
    components_df = connected_components(
        create_local_df(spark, edges * 2, "node long, other long"), links_per_task=70
    )
    expected = reference_connected_components(nodes, edges)
    assert sorted(components_df.collect()) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_groups_match_brute_force_for_edge_cases_and_near_duplicates(spark):
    long_text = EDGE_CASE_ROWS[-2][1][:4000]
    rows = (
        EDGE_CASE_ROWS
        + [(100 + i, long_text[12 * i :]) for i in range(40)]
        + [(99, PROSE.upper()), (98, "a b")]
    )
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    roots = reference_connected_components(fingerprints, close(set(fingerprints), 2))
    ids_by_root = {}
    assert len(set(roots.values())) < len(roots)
    for (doc_id, _), value in zip(rows, fingerprints):
        ids_by_root.setdefault(roots[value], set()).add(doc_id)
    min_id_by_root = {
        root: min(members - {None}, default=None)
        for root, members in ids_by_root.items()
    }

    docs_df = make_documents(spark, rows)
    expected = [
        (doc_id, f"{value:016x}", min_id_by_root[roots[value]])
        for (doc_id, _), value in zip(rows, fingerprints)
    ]
    assert row_counts(simhash_groups(docs_df)) == Counter(expected)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert_columns_untouched(deduplicated_df, docs_df)
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        min_id_by_root.values()
    )


def test_empty_input_returns_no_groups(no_docs):
    assert simhash_groups(no_docs).collect() == []
