"""Test SimHash grouping and vantage-point search against brute-force pairwise comparison."""

import random

import numpy as np
import pytest

from quadrille.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    near_duplicate_groups,
)
from quadrille.llm.vantage import HALF_MASKS, close_pairs, hamming_pairs, shards
from quadrille.plans.limits import TASK_ROWS_KEY
from tests.llm.brute_force import reference_fingerprint, reference_groups, signed
from tests.llm.texts import (
    DOC_SCHEMA,
    make_edge_case_rows,
    prose,
    with_clashing_columns,
)
from tests.support import assert_same_rows, frame, collect_tuples


def make_clustered_fingerprints(count: int) -> list[int]:
    """Generate fingerprints: a third uniformly random, a third in near-duplicate chains, a third in one dense cluster."""
    rng = random.Random(count)
    centre = 0x0123456789ABCDEF
    values = [rng.getrandbits(64) for _ in range(count // 3)]
    for _ in range(count // 3):
        values.append(
            rng.choice(values)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        )
    values += [
        centre ^ sum(1 << bit for bit in rng.sample(range(40), rng.randint(0, 5)))
        for _ in range(count // 3)
    ]
    return sorted(set(values))


def all_close_pairs(points: np.ndarray, max_distance: int) -> set[tuple[int, int]]:
    a, b = np.nonzero(
        np.triu(np.bitwise_count(points[:, None] ^ points) <= max_distance, 1)
    )
    return set(zip(a.tolist(), b.tolist()))


def edited_rows() -> list[tuple]:
    rows, words = [], prose("base", 1500).split()
    for revision in range(30):
        words[revision * 7] = "changed"
        rows.append((100 - revision, " ".join(words), "en", "web"))
    return rows + make_edge_case_rows()


@pytest.mark.parametrize("size", [1, 3, 5])
def test_fingerprints_match_reference(size):
    for _, text, *_ in make_edge_case_rows():
        assert fingerprint((text or "").encode(), size) == signed(
            reference_fingerprint(text, size)
        )


@pytest.mark.parametrize("distance", [0, 1, 3, 6])
@pytest.mark.parametrize("fixed_bits", [0, HALF_MASKS[0]])
def test_vantage_point_trees_find_all_close_pairs(distance, fixed_bits):
    points = np.unique(
        np.array(make_clustered_fingerprints(4500), np.uint64) | np.uint64(fixed_bits)
    )
    batches = (
        batch for mask in HALF_MASKS for batch in close_pairs(points, mask, distance)
    )
    actual = {pair for a, b in batches for pair in zip(a.tolist(), b.tolist())}
    assert actual == all_close_pairs(points, distance)


def test_pairs_are_exact_across_shards(cramped):
    values = make_clustered_fingerprints(900)
    fingerprints_df = frame(
        cramped,
        [(signed(value),) for value in values * 2] + [(None,)],
        "fingerprint bigint",
    )
    pairs = [
        (values[a], values[b])
        for a, b in all_close_pairs(np.array(values, np.uint64), 3)
    ]
    expected = [(*sorted(map(signed, (a, b))), (a ^ b).bit_count()) for a, b in pairs]
    assert_same_rows(collect_tuples(hamming_pairs(fingerprints_df, 3)), expected)


def test_shard_size_is_bounded_with_skewed_fingerprints(spark):
    session = spark.newSession()
    session.conf.set(TASK_ROWS_KEY, 800)
    fingerprints_df = (
        session.range(30_000)
        .selectExpr("xxhash64(id) | IF(id % 3 = 0, 4294967295, 0) AS fingerprint")
        .distinct()
    )
    max_size, total_size = (
        shards(fingerprints_df, 3)
        .selectExpr("max(size(members))", "sum(size(members))")
        .first()
    )
    assert max_size <= 200
    assert total_size < 40 * 30_000


def test_groups_match_reference(session):
    rows = edited_rows()
    groups = collect_tuples(
        near_duplicate_groups(with_clashing_columns(frame(session, rows, DOC_SCHEMA)))
    )
    assert_same_rows(groups, reference_groups(rows))
    assert len({value for _, value, component in groups if component == 71}) > 1


def test_deduplication_keeps_one_row_per_group(spark):
    rows = edited_rows()
    docs = with_clashing_columns(frame(spark, rows, DOC_SCHEMA))
    deduplicated_df = drop_near_duplicates(docs)
    representatives = {
        (doc_id, value)
        for doc_id, value, component in reference_groups(rows)
        if doc_id == component
    }
    assert deduplicated_df.dtypes == docs.dtypes
    assert_same_rows(
        [
            (row[0], signed(reference_fingerprint(row[1])))
            for row in collect_tuples(deduplicated_df)
        ],
        representatives,
    )


def test_handles_empty_input(spark):
    assert near_duplicate_groups(frame(spark, [], DOC_SCHEMA)).isEmpty()
