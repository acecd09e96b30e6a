"""Test bottom-k sketch estimates against exact shingle sets."""

import pytest
from pyspark.sql.functions import col

from quadrille.llm import sketches
from tests.llm.texts import (
    DOC_SCHEMA,
    documents,
    make_edge_case_rows,
    prose,
    with_clashing_columns,
)
from tests.support import frame, collect_tuples


def shingles(text: str | None) -> set[tuple]:
    words = (text or "").lower().encode().split()
    return {tuple(words[n : n + 5]) for n in range(max(len(words) - 4, bool(words)))}


def estimate_similarity(spark, pairs, k: int) -> list[tuple]:
    pairs_df = frame(spark, pairs, "a string, b string")
    sketches_df = pairs_df.select(
        *(sketches.text_sketch(col(name), k).alias(name) for name in "ab")
    )
    a, b = col("a"), col("b")
    metrics = (
        sketches.resemblance(a, b, k),
        sketches.containment(a, b, k),
        sketches.distinct_count(a, k),
    )
    return collect_tuples(sketches_df.select(*metrics))


def exact_similarity(a: str | None, b: str | None) -> tuple:
    a, b = shingles(a), shingles(b)
    return (
        len(a & b) / len(a | b) if a | b else 1,
        len(a & b) / len(a) if a else 1,
        len(a),
    )


def test_estimates_are_exact_for_small_sets(spark):
    text = prose(1, 30)
    texts = [
        None,
        "",
        " \n",
        "One",
        "ONE",
        "one two",
        text,
        text[:100],
        f"{text} {text}",
        prose(2, 20),
    ]
    pairs = [(a, b) for a in texts for b in texts]
    assert estimate_similarity(spark, pairs, 64) == [
        exact_similarity(*pair) for pair in pairs
    ]


def test_estimates_are_within_tolerance_for_large_sets(spark):
    shared_texts = {n: prose(n, 6000) for n in range(1, 7)}
    pairs = [
        (f"{text} {prose(-n, 2000)}", f"{prose(f'x{n}', 1500 * n)} {text}")
        for n, text in shared_texts.items()
    ]
    for actual, pair in zip(estimate_similarity(spark, pairs, 1024), pairs):
        assert actual[:2] == pytest.approx(exact_similarity(*pair)[:2], abs=0.06)
        assert actual[2] == pytest.approx(exact_similarity(*pair)[2], rel=0.1)


def test_merged_sketches_of_overlapping_chunks_match_full_text_sketch(spark):
    words = prose(0, 10_000).split()
    chunks = [
        (None, " ".join(words[start : start + 1004]))
        for start in range(0, 10_000, 1000)
    ]
    docs = frame(
        spark,
        [*chunks, *chunks, (None, None), (1, " ".join(words)), (2, "")],
        "doc_id bigint, text string",
    )
    actual = dict(
        collect_tuples(
            sketches.merge_sketches(sketches.sketch_documents(docs), ["doc_id"])
        )
    )
    assert actual == {None: actual[1], 1: sorted(set(actual[1])), 2: []}
    assert len(actual[1]) == sketches.SKETCH_SIZE


def test_sketch_documents_handles_edge_case_rows_and_empty_input(spark):
    rows = make_edge_case_rows()
    sketches_df = sketches.sketch_documents(
        with_clashing_columns(frame(spark, rows, DOC_SCHEMA))
    )
    actual = collect_tuples(
        sketches_df.select("doc_id", sketches.sketch_to_hex(col("sketch")))
    )
    expected_sizes = [(row[0], min(len(shingles(row[1])), 64)) for row in rows]
    assert [
        (doc_id, len(sketch_hex) // 16) for doc_id, sketch_hex in actual
    ] == expected_sizes
    assert actual[0][1] == actual[3][1] != actual[2][1]
    assert sketches.sketch_documents(documents(spark, [])).isEmpty()
