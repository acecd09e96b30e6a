"""Test distributed prefix sums and shard assignment against sequential running totals."""

import random
from collections import Counter, defaultdict
from itertools import accumulate

import pytest

from quadrille.llm.prefix_sums import prefix_sums
from quadrille.llm.sharding import assign_shards
from tests.llm.texts import (
    DOC_SCHEMA,
    documents,
    make_edge_case_rows,
    prose,
    with_clashing_columns,
)
from tests.support import assert_same_rows, frame, collect_tuples

AMOUNT_SCHEMA = "series string, place string, amount bigint"


def test_prefix_sums_match_sequential_running_totals(session):
    rng, expected = random.Random(0), []
    for series, count in {None: 40, "": 1, "hot": 900, 'é"': 60}.items():
        sort_keys = [None, *sorted(f"{rng.random()}😀" for _ in range(count - 1))]
        amounts = [rng.randint(-5, 10**12) for _ in sort_keys]
        expected += zip(
            [series] * count,
            sort_keys,
            amounts,
            accumulate(amounts, initial=0),
            range(count),
        )
    sums = prefix_sums(
        frame(
            session,
            [row[:3] for row in rng.sample(expected, len(expected))],
            AMOUNT_SCHEMA,
        )
    )
    assert_same_rows(collect_tuples(sums.rows), expected)
    assert sums.total == sum(row[2] for row in expected)


def test_duplicate_rows_are_split_across_range_partitions(cramped):
    df = frame(
        cramped,
        [("a", "same", 2)] * 2000 + [("a", f"other{n}", 2) for n in range(1000)],
        AMOUNT_SCHEMA,
    )
    cramped.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        actual = collect_tuples(
            prefix_sums(df).rows.selectExpr("amount_before", "spark_partition_id()")
        )
    finally:
        cramped.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sorted(amount_before for amount_before, _ in actual) == list(
        range(0, 6000, 2)
    )
    assert max(Counter(partition for _, partition in actual).values()) < 1200


@pytest.mark.parametrize("shards", [1, 7])
def test_shards_are_contiguous_balanced_and_gapless(session, shards):
    rows = make_edge_case_rows(500) + [
        (n % 150, prose(n, n % 40), "en", "web") for n in range(400)
    ]
    rows += [(50, "copy", "en", "web")] * 200
    docs = with_clashing_columns(frame(session, rows, DOC_SCHEMA))
    sharded_df = assign_shards(docs, shards)
    assert sharded_df.columns == docs.columns
    actual = sorted(
        collect_tuples(
            sharded_df.select(
                "shard", "slot", "size", "doc_id", "text", "lang", "source"
            )
        )
    )
    assert_same_rows([row[3:] for row in actual], rows)
    assert all(
        size == len((text or "").encode()) + 8 for _, _, size, _, text, *_ in actual
    )
    ids = [row[3] for row in actual]
    assert ids == sorted(ids, key=lambda doc_id: (doc_id is not None, doc_id))
    slots_by_shard = defaultdict(list)
    shard_sizes = Counter()
    for shard, slot, size, *_ in actual:
        slots_by_shard[shard].append(slot)
        shard_sizes[shard] += size
    assert list(slots_by_shard) == list(range(shards))
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())
    assert all(
        abs(size - shard_sizes.total() / shards) <= max(row[2] for row in actual)
        for size in shard_sizes.values()
    )


def test_fewer_documents_than_shards(spark):
    sharded_df = assign_shards(documents(spark, ["a", "b"]), 24)
    assert sorted(collect_tuples(sharded_df.select("shard", "slot"))) == [
        (6, 0),
        (18, 0),
    ]
    assert assign_shards(documents(spark, []), 24).isEmpty()
