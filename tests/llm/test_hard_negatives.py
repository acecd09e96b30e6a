"""Tests comparing Strassen multiplication, top-k heaps and mined triples with exact integer reference results."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col

from quadrille.llm.hard_negatives import TopKHeaps, MiningConfig, mine_hard_negatives
from quadrille.llm.strassen import inner_products
from tests.llm.brute_force import reference_triples
from tests.llm.texts import VECTOR_SCHEMA, with_clashing_columns
from tests.support import assert_same_rows, frame, collect_tuples


@pytest.mark.parametrize(
    "shape", [(1, 1, 1), (7, 13, 5), (33, 65, 70), (16, 0, 3), (50, 9, 64)]
)
def test_strassen_pads_odd_dimensions_and_is_exact_beyond_double_precision(shape):
    rng, (n_rows, dim, n_cols) = np.random.default_rng(0), shape
    left, right = (
        rng.integers(-(2**28), 2**28, (count, dim)) for count in (n_rows, n_cols)
    )
    assert (
        inner_products(left, right, leaf_side=2).tolist()
        == (left.astype(object) @ right.astype(object).T).tolist()
    )


def test_merged_heaps_match_global_top_k():
    rng = np.random.default_rng(0)
    scores = rng.integers(-3, 4, (9, 400))
    ids = np.arange(400)
    mask = rng.random((9, 400)) < rng.random((9, 1)) ** 4
    left, right = TopKHeaps(9, 4), TopKHeaps(9, 4)
    for heaps, batch_ids in (
        (left, ids[300:]),
        (left, ids[:300:2]),
        (right, ids[1:300:2]),
    ):
        heaps.offer(scores[:, batch_ids], mask[:, batch_ids], batch_ids)
    left.merge(*right.entries())
    top_k = [
        sorted((-scores[heap, n], n) for n in ids[mask[heap]])[:4] for heap in range(9)
    ]
    assert list(zip(*left.entries())) == [
        (heap, -cost, n) for heap in range(9) for cost, n in top_k[heap]
    ]


def make_synthetic_vectors(count: int) -> list[tuple]:
    """Generate coarsely quantized vectors to force score ties. A third are identical, and at least half share a label."""
    rng = np.random.default_rng(1)
    vectors = rng.integers(-3, 4, (count, 67)) / 7
    vectors[1::3] = vectors[1]
    return [
        (n - 40, vectors[n].tolist(), int(rng.integers(4)) * (n % 2))
        for n in rng.permutation(count).tolist()
    ]


def test_triples_match_reference(session):
    rows = make_synthetic_vectors(400)
    valid_vector = rows[0][1]
    edge_cases = [
        None,
        [],
        [0.0] * 67,
        valid_vector[:9],
        valid_vector + [5.0],
        [None, *valid_vector],
        [math.nan],
        [-math.inf],
        [1e30],
        [9e6, 3e6],
    ]
    rows += [(1000 + 10 * n, vector, 1) for n, vector in enumerate(edge_cases)] + [
        (2000, [8e6, 1e6], 1),
        (2001, [5e6], 2),
    ]
    rows += [
        (None, valid_vector, 1),
        (3000, valid_vector, None),
        (3010, valid_vector, 2),
        (3010, valid_vector, 2),
        (3010, rows[1][1], 3),
    ]
    result_df = mine_hard_negatives(
        with_clashing_columns(frame(session, rows, VECTOR_SCHEMA)),
        col("vec_id") % 10 == 0,
    )
    expected = reference_triples(rows, 10, MiningConfig())
    assert len(expected) > 1000 and max(row[4] for row in expected) > 2**62
    assert_same_rows(collect_tuples(result_df), expected)


def test_triples_match_reference_with_multiple_tiles_and_custom_config(spark):
    rows = make_synthetic_vectors(2300)
    config = MiningConfig(positives=2, negatives=3, window=(0, 100), scale=10)
    result_df = mine_hard_negatives(
        frame(spark, rows, VECTOR_SCHEMA).coalesce(1), col("vec_id") % 8 == 0, config
    )
    assert_same_rows(collect_tuples(result_df), reference_triples(rows, 8, config))


@pytest.mark.parametrize(
    "rows", [[], [(0, [1.0], 1)], [(1, [1.0], 1), (2, [1.0], 1)], [(0, None, None)]]
)
def test_no_triples_without_anchor_or_positive(spark, rows):
    assert mine_hard_negatives(
        frame(spark, rows, VECTOR_SCHEMA), col("vec_id") == 0
    ).isEmpty()
