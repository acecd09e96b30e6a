"""Test next-document pairing, and check revision similarity against exact shingle sets."""

import hashlib

import pytest
from pyspark.sql.functions import expr
from xxhash import xxh64_intdigest

from quadrille.llm.revisions import compare_revisions, with_next_document
from tests.llm.brute_force import signed
from tests.llm.texts import (
    DOC_SCHEMA,
    make_edge_case_rows,
    prose,
    with_clashing_columns,
)
from tests.support import assert_same_rows, frame, collect_tuples


def reference_pairs(rows) -> list[tuple]:
    docs = [(doc_id, text or "") for doc_id, text, *_ in rows]
    docs.sort(
        key=lambda doc: (
            doc[0] is None,
            -(doc[0] or 0),
            signed(xxh64_intdigest(doc[1].encode(), 42)),
        )
    )
    return [(*doc, next_text) for doc, (_, next_text) in zip(docs, docs[1:] + docs[:1])]


def shingles(text: str) -> set[tuple]:
    words = text.lower().encode().split()
    return {tuple(words[n : n + 5]) for n in range(max(len(words) - 4, bool(words)))}


def jaccard_similarity(a: str, b: str) -> float:
    a, b = shingles(a), shingles(b)
    return len(a & b) / len(a | b) if a | b else 1.0


@pytest.mark.parametrize("count", [0, 1, 400])
def test_pairs_each_row_with_next_given_duplicate_ids_and_clashing_columns(
    spark, count
):
    rows = (
        make_edge_case_rows() + [(n // 3, prose(n, 6), None, None) for n in range(400)]
    )[:count]
    paired_df = with_next_document(
        with_clashing_columns(frame(spark, rows, DOC_SCHEMA)).repartition(5)
    )
    assert_same_rows(
        collect_tuples(paired_df.select("doc_id", "text", "next_text")),
        reference_pairs(rows),
    )


def test_similarity_is_exact_for_short_texts_and_approximate_for_long_texts(spark):
    rows = make_edge_case_rows(5000) + [
        (n // 2, f"{prose(0, 8)} {prose(n, n % 15)}", None, None)
        for n in range(100, 160)
    ]
    paired_df = with_next_document(
        with_clashing_columns(frame(spark, rows, DOC_SCHEMA))
    )
    actual = compare_revisions(
        paired_df, expr("nullif(text, 'One') || ' ' || left(next_text, 60)")
    ).collect()
    expected = []
    for doc_id, text, next_text in reference_pairs(rows):
        edited = "" if text == "One" else f"{text} {next_text[:60]}"
        expected.append(
            (
                doc_id,
                len(text),
                hashlib.sha256(edited.encode()).hexdigest(),
                text,
                edited,
                next_text,
            )
        )
    assert_same_rows([row[:3] for row in actual], [row[:3] for row in expected])

    texts_by_digest = {row[2]: row[3:] for row in expected}
    fingerprints = {}
    for row in actual:
        text, edited, next_text = texts_by_digest[row.edited_sha256]
        assert fingerprints.setdefault(text, row.fingerprint) == row.fingerprint
        assert (
            fingerprints.setdefault(edited, row.edited_fingerprint)
            == row.edited_fingerprint
        )
        for similarity, other in (
            (row.near_edited, edited),
            (row.near_next, next_text),
        ):
            is_short = len(shingles(text) | shingles(other)) < 64
            assert similarity == pytest.approx(
                jaccard_similarity(text, other), abs=1e-12 if is_short else 0.2
            )
