"""Tests comparing list decoding with exhaustive codeword search, and grouping with all-pairs cosine similarity."""

import math
from itertools import product
from unittest.mock import Mock

import numpy as np
import pytest

from quadrille.llm import embedding_dedup
from quadrille.llm.cap_filters import CapFilters
from quadrille.llm.embedding_dedup import group_similar_vectors
from quadrille.llm.vectors import normalize_rows
from tests.llm.brute_force import reference_vector_groups
from tests.llm.texts import VECTOR_SCHEMA, with_clashing_columns
from tests.support import assert_same_rows, frame, collect_tuples


def make_vectors_with_cosine(
    unit_vectors: np.ndarray, cosine: float | np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Generate a random unit vector with the given cosine similarity to each input vector."""
    orthogonal = rng.normal(size=unit_vectors.shape)
    orthogonal = normalize_rows(
        orthogonal
        - unit_vectors * (orthogonal * unit_vectors).sum(axis=1, keepdims=True)
    )
    return cosine * unit_vectors + np.sqrt(1 - cosine**2) * orthogonal


def numbered(*arrays: np.ndarray) -> list[tuple]:
    vectors = np.concatenate(arrays)
    return [
        (vec_id, vector, 0)
        for vec_id, vector in zip(
            np.random.default_rng(0).permutation(len(vectors)), vectors.tolist()
        )
    ]


def test_list_decoding_returns_exactly_the_codewords_above_threshold():
    filters = CapFilters(width=12, blocks=3, entries=7, height=0.55, codes=2)
    unit_vectors = normalize_rows(np.random.default_rng(0).normal(size=(200, 12)))
    codewords = np.zeros((2 * 7**3, 12))
    for codeword, (code_index, *entries) in zip(
        codewords, product(range(2), *[range(7)] * 3)
    ):
        dimensions, codebooks = filters.code(code_index)
        codeword[dimensions] = codebooks[range(3), entries]
    similarities, (row_indices, codeword_ids) = filters.rotated(
        unit_vectors
    ) @ codewords.T, filters.passed(unit_vectors)
    assert np.linalg.norm(codewords, axis=1) == pytest.approx(1)
    assert (
        sorted(zip(row_indices, codeword_ids))
        == list(zip(*np.nonzero(similarities >= 0.55)))
        and len(row_indices) > 1000
    )
    assert codeword_ids[0] == similarities[0].argmax()


@pytest.mark.parametrize(
    "vectors, width, threshold", [(100, 2, 0.9), (10**5, 64, 0.9), (10**9, 256, 0.95)]
)
def test_tuned_filters_reach_target_recall_at_threshold_across_sizes(
    vectors, width, threshold
):
    filters = CapFilters.tuned(vectors, width, threshold, recall=0.99)
    rng = np.random.default_rng(7)
    base = normalize_rows(rng.normal(size=(500, width)))
    padding = ((0, 0), (0, filters.width - width))
    left_buckets, right_buckets = (
        set(zip(*filters.passed(np.pad(side, padding))))
        for side in (base, make_vectors_with_cosine(base, threshold, rng))
    )
    assert len({row for row, _ in left_buckets & right_buckets}) >= 0.97 * 500


def test_grouping_has_high_recall_and_no_links_below_threshold(spark):
    rng = np.random.default_rng(1)
    base = normalize_rows(rng.normal(size=(1200, 64)))
    rows = numbered(
        base,
        make_vectors_with_cosine(base[:800], 0.9001, rng),
        make_vectors_with_cosine(base[800:], 0.8999, rng),
    )
    actual = set(
        collect_tuples(group_similar_vectors(frame(spark, rows, VECTOR_SCHEMA)))
    )
    expected = set(reference_vector_groups(rows))
    assert all(n_links == 0 for _, n_links, *_ in actual - expected)
    assert sum(n_links for _, n_links, *_ in actual) >= 0.98 * 1600


def test_dense_clusters_chains_and_edge_cases_match_brute_force(session):
    rng = np.random.default_rng(2)
    base = normalize_rows(rng.normal(size=(60, 20)))
    chain = np.zeros((25, 20))
    chain[:, 0], chain[:, 1] = np.cos(np.arange(25) / 5), np.sin(np.arange(25) / 5)
    duplicates, tight_cluster, loose_cluster = (
        np.repeat(base[[n]], 50, axis=0) for n in range(3)
    )
    loose_cluster = make_vectors_with_cosine(
        loose_cluster, rng.uniform(0.9, 0.99, (50, 1)), rng
    )
    rows = numbered(
        base,
        chain,
        duplicates,
        make_vectors_with_cosine(tight_cluster, 0.998, rng),
        loose_cluster,
    )
    valid_vector = base[5].tolist()
    edge_cases = [
        *[None, [0.0] * 20, [math.nan]] * 2,
        [],
        [None, *valid_vector],
        [math.inf],
        [1.0],
        valid_vector + [0.0],
    ]
    rows += [
        (1000 + n, vector, None)
        for n, vector in enumerate(
            [*edge_cases, list(base[6] * 1e300), list(base[6] * 1e-300)]
        )
    ]
    rows += [
        (None, valid_vector, 1),
        (None, None, None),
        rows[7],
        (rows[8][0], rows[9][1], 1),
        (None, list(-base[7]), 1),
    ]
    result_df = group_similar_vectors(
        with_clashing_columns(frame(session, rows, VECTOR_SCHEMA)), recall=0.99999
    )
    assert_same_rows(collect_tuples(result_df), reference_vector_groups(rows))


def test_near_duplicate_cluster_avoids_pairwise_comparison(spark, monkeypatch):
    monkeypatch.setattr(
        embedding_dedup,
        "_verified_links",
        verify_spy := Mock(wraps=embedding_dedup._verified_links),
    )
    rng = np.random.default_rng(3)
    base = normalize_rows(rng.normal(size=(6000, 64)))
    rows = numbered(
        base[1:],
        make_vectors_with_cosine(np.repeat(base[:1], 3000, axis=0), 0.995, rng),
    )
    counts_df = (
        group_similar_vectors(frame(spark, rows, VECTOR_SCHEMA))
        .groupBy("n_links", "kept")
        .count()
    )
    assert sorted(collect_tuples(counts_df)) == [
        (0, True, 5999),
        (2999, False, 2999),
        (2999, True, 1),
    ]
    comparison_counts = [
        pair.size_a * pair.size_b
        for call in verify_spy.call_args_list
        for pair in call.args[0].collect()
    ]
    assert sum(comparison_counts) <= len(rows)


@pytest.mark.parametrize("rows", [[], [(4, None, None)], [(4, [1.0], 0)]])
def test_empty_and_single_row_tables(spark, rows):
    assert collect_tuples(group_similar_vectors(frame(spark, rows, VECTOR_SCHEMA))) == [
        (4, 0, 4, True)
    ] * len(rows)
