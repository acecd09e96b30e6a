"""Tests comparing importance resampling with a reference implementation, and the parallel sort with ``sorted``."""

import random
from collections import Counter

import pytest

from quadrille.llm.importance import (
    SamplingConfig,
    HashedNgramFeatures,
    score_importance,
    resample,
)
from quadrille.llm.regular_sort import exact_ranks
from tests.llm.brute_force import reference_importance
from tests.llm.texts import (
    DOC_SCHEMA,
    documents,
    make_edge_case_rows,
    prose,
    with_clashing_columns,
)
from tests.support import assert_same_rows, frame, collect_tuples


def test_ranks_are_exact_with_ties_and_nulls(session):
    rng = random.Random(0)
    rows = [
        (n, rng.choice((None, 7, 7, rng.randint(-(2**62), 2**62))), rng.choice("aé😀"))
        for n in range(600)
    ]
    ranked_df = exact_ranks(
        frame(session, rows, "n long, value long, tie string").repartition(7),
        ["-value", "tie"],
    )
    sorted_rows = sorted(collect_tuples(ranked_df), key=lambda row: row[3])
    assert [row[3] for row in sorted_rows] == list(range(1, 601)) and sorted(
        row[:3] for row in sorted_rows
    ) == rows
    assert sorted_rows == sorted(
        sorted_rows, key=lambda row: (row[1] is not None, -(row[1] or 0), row[2])
    )


@pytest.mark.parametrize("value", ["id", "IF(id % 3 = 0, 0, xxhash64(id))", "0"])
def test_sort_partition_skew_is_at_most_2x(spark, value):
    ranked_df = exact_ranks(
        spark.range(0, 40_000, 1, 5).selectExpr(f"{value} AS value"), ["value"]
    )
    partition_sizes = Counter(
        row[0]
        for row in collect_tuples(ranked_df.selectExpr("spark_partition_id()", "rank"))
    )
    assert len(partition_sizes) >= 7 and max(partition_sizes.values()) <= 2 * 40_000 / 8


@pytest.mark.parametrize(
    "features",
    [
        HashedNgramFeatures(),
        HashedNgramFeatures(1, 2, 97),
        HashedNgramFeatures(3, 4, 1000),
    ],
    ids=str,
)
def test_edge_case_scores_match_reference(session, features):
    rows = make_edge_case_rows(20_000) + [
        (n, prose(n, n % 40, "fi" if n % 5 else "en"), None, None)
        for n in range(100, 300)
    ]
    rows += [(9, "ÀB-cD_e\x7f9 İ " * 10, None, None)] * 2
    target_texts = [prose(-1), None, "", prose(-2).upper()]
    docs_df = with_clashing_columns(frame(session, rows, DOC_SCHEMA))
    config = SamplingConfig(percent=35, seed=5)
    result_df = score_importance(
        docs_df, frame(session, zip(target_texts), "text string"), config, features
    )
    assert_same_rows(
        collect_tuples(result_df),
        reference_importance(rows, target_texts, config, features),
    )


def test_resample_matches_target_distribution_and_preserves_schema(spark):
    docs_df = with_clashing_columns(
        documents(spark, [prose(n, 60, "en" if n % 4 else "fi") for n in range(200)])
    )
    sampled_df = resample(
        docs_df,
        documents(spark, [prose(-n, 200, "fi") for n in range(1, 9)]),
        SamplingConfig(percent=20),
    )
    assert sampled_df.dtypes == docs_df.dtypes
    assert [row[0] % 4 for row in collect_tuples(sampled_df)] == [0] * 40


@pytest.mark.parametrize(
    "texts, target", [([], []), ([], ["word"]), ([prose(1), None], [])]
)
def test_empty_tables(spark, texts, target):
    result_df = score_importance(
        documents(spark, texts), documents(spark, target), SamplingConfig(percent=100)
    )
    assert_same_rows(
        collect_tuples(result_df),
        reference_importance(
            list(enumerate(texts)),
            target,
            SamplingConfig(percent=100),
            HashedNgramFeatures(),
        ),
    )
