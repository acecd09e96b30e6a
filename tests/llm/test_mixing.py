"""Tests comparing source targets with a reference implementation and checking systematic sampling guarantees."""

from collections import Counter, defaultdict

import pytest

from quadrille.llm.mixing import mix_sources, plan_mix, compute_source_targets
from tests.llm.brute_force import round_robin_weights, reference_targets
from tests.llm.texts import (
    DOC_SCHEMA,
    documents,
    make_edge_case_rows,
    prose,
    with_clashing_columns,
)
from tests.support import assert_same_rows, frame, collect_tuples

PLAN_COLUMNS = (
    "doc_id",
    "text",
    "lang",
    "source",
    "size",
    "source_size",
    "target",
    "copies",
)


def skewed_rows() -> list[tuple]:
    sources = ["hot"] * 6 + ["web", "books", "Zed", None, "￮", "😀"]
    rows = [(100 + n, prose(n, n % 50), "en", sources[n % 12]) for n in range(600)]
    return rows + make_edge_case_rows(300) + [(50, "one copy", "en", "hot")] * 300


@pytest.mark.parametrize("share", [0.5, 1.0, 2.9, 5.0])
def test_redistributes_excess_until_no_source_exceeds_its_cap(spark, share):
    sizes = {"a": 1, "b": 30, "c": 200, "d": 5000, "e": 0, "f": 70, None: 400}
    weights = {"a": 3, "b": 2, "c": 1.5, "d": 1, "e": 1, None: 2}
    targets_df = compute_source_targets(
        frame(spark, sizes.items(), "source string, source_size bigint"), weights, share
    )
    assert_same_rows(
        collect_tuples(targets_df.select("source", "target")),
        reference_targets(sizes, weights, share).items(),
    )


def test_plan_approximates_source_targets_regardless_of_partitioning(spark, cramped):
    rows, sizes = skewed_rows(), Counter()
    for _, text, _, source in rows:
        sizes[source] += len((text or "").encode().split())
    targets = reference_targets(sizes, round_robin_weights(sizes))
    plan = collect_tuples(
        plan_mix(
            with_clashing_columns(frame(spark, rows, DOC_SCHEMA)), (1, 2, 3)
        ).select(*PLAN_COLUMNS)
    )
    expected = [
        (*row, len((row[1] or "").encode().split()), sizes[row[3]], targets[row[3]])
        for row in rows
    ]
    assert_same_rows([row[:7] for row in plan], expected)
    samples_by_source = defaultdict(list)
    for *_, source, size, _, _, copies in plan:
        samples_by_source[source].append((size, copies))
    for source, samples in samples_by_source.items():
        sampling_rate = targets[source] / (sizes[source] or 1)
        assert all(
            abs(copies - sampling_rate) < 1 and copies <= 3 for _, copies in samples
        )
        assert (
            abs(sum(copies for _, copies in samples) - sampling_rate * len(samples)) < 1
        )
        assert (
            abs(sum(size * copies for size, copies in samples) - targets[source])
            <= max(samples)[0]
        )
    assert_same_rows(
        collect_tuples(
            plan_mix(
                frame(cramped, rows[::-1], DOC_SCHEMA).repartition(5), (1, 2, 3)
            ).select(*PLAN_COLUMNS)
        ),
        plan,
    )


def test_mix_matches_planned_copy_counts_and_varies_with_seed(spark):
    docs_df = with_clashing_columns(
        frame(spark, skewed_rows(), DOC_SCHEMA).filter("doc_id > 1")
    )
    planned_counts = Counter(
        row[:4]
        for row in collect_tuples(plan_mix(docs_df, (1, 2, 3)).select(*PLAN_COLUMNS))
        for _ in range(row[-1])
    )
    mixed_df = mix_sources(docs_df, (1, 2, 3))
    assert mixed_df.dtypes == docs_df.dtypes
    assert Counter(row[:4] for row in collect_tuples(mixed_df)) == planned_counts
    assert (
        Counter(
            row[:4] for row in collect_tuples(mix_sources(docs_df, (1, 2, 3), seed=1))
        )
        != planned_counts
    )


def test_empty_input_and_invalid_weights(spark):
    assert mix_sources(documents(spark, []), (1, 2, 3)).isEmpty()
    with pytest.raises(ValueError, match="weights"):
        plan_mix(documents(spark, ["a"]), {"web": -1})
