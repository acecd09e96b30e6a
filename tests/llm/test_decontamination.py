"""Tests comparing seed joins and Karp-Rabin tiling with brute-force tiling of all pairs."""

import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from quadrille.llm import decontamination
from quadrille.llm.decontamination import (
    find_benchmark_overlaps,
    drop_contaminated,
    score_contamination,
)
from quadrille.llm.string_tiling import greedy_tiles
from tests.llm.brute_force import tokenize_item, reference_tiles
from tests.llm.texts import (
    DOC_SCHEMA,
    documents,
    make_edge_case_rows,
    prose,
    with_clashing_columns,
)
from tests.support import assert_same_rows, frame, collect_tuples

ITEM_SCHEMA = "item_id bigint, text string"
SEQUENCES = st.lists(st.integers(1, 3), max_size=40)


@given(SEQUENCES, SEQUENCES, st.integers(1, 5))
@settings(max_examples=300, deadline=None, database=None)
def test_greedy_tiling_matches_brute_force(pattern, text, min_match):
    token_hashes = np.random.default_rng(0).integers(1, 2**63, 4).astype(np.uint64)
    assert greedy_tiles(
        token_hashes[pattern], token_hashes[text], min_match
    ) == reference_tiles(pattern, text, min_match)


def test_overlaps_match_all_pairs_tiling(session):
    rng = random.Random(0)
    items = [
        (n, f"Which of the following is true? {prose(f'item{n}', 5 + 3 * n)}")
        for n in range(12)
    ]
    texts = []
    for n in range(70):
        words = rng.choice(items)[1].split()
        starts = [rng.randrange(len(words)) for _ in range(rng.randint(0, 6))]
        fragments = [
            " ".join(words[start : start + rng.randint(2, 14)]) for start in starts
        ] + [prose(n, 10)] * 2
        texts.append(" ".join(rng.sample(fragments, len(fragments))))
    expected = []
    for (doc_id, text), (item_id, item) in (
        (doc, item) for doc in enumerate(texts) for item in items
    ):
        tiles = reference_tiles(tokenize_item(item), tokenize_item(text), 4)
        if (
            coverage := sum(tile[2] for tile in tiles) / len(tokenize_item(item))
        ) >= 0.5:
            expected.append((doc_id, item_id, coverage, sorted(tiles)))
    actual = find_benchmark_overlaps(
        documents(session, texts), frame(session, items, ITEM_SCHEMA)
    ).collect()
    assert 10 < len(expected) < 100
    assert_same_rows(
        [(*row[:3], list(map(tuple, row.tiles))) for row in actual], expected
    )


def test_handles_edge_case_rows_and_obfuscated_leaks(spark):
    words = prose("secret", 40).split()
    items = [(7, " ".join(words)), (9, " ".join(words).upper())]
    items += [(None, prose(4)), (1, None), (2, ""), (3, "One"), (4, prose(1))]
    # Synthetic leaks: reordered, uppercased with punctuation, appended to a very long text, and below the coverage threshold.
    leaks = [
        (20, " ".join([*words[30:], prose(20), *words[10:30], "\n", *words[:10]])),
        (21, "!! ".join(words).upper()),
        (22, f"{prose(22, 60_000)} {' '.join(words[:20])}"),
        (23, " ".join(words[:19] * 3)),
    ]
    docs_df = with_clashing_columns(
        frame(
            spark,
            make_edge_case_rows() + [(*leak, "en", "web") for leak in leaks],
            DOC_SCHEMA,
        )
    )
    benchmark_df = with_clashing_columns(frame(spark, items * 2, ITEM_SCHEMA))
    scored_rows = collect_tuples(
        score_contamination(docs_df, benchmark_df, min_match=5)
    )
    assert len(scored_rows) == docs_df.count()
    assert {row[2:] for row in scored_rows if not row[1]} == {(0, 0.0, None)}
    assert_same_rows(
        [(row[0], *row[2:]) for row in scored_rows if row[1]],
        [(1, 1, 1.0, 4), (1, 1, 1.0, 4), (2, 1, 1.0, 4), (None, 1, 1.0, None)]
        + [(20, 1, 1.0, 7), (21, 1, 1.0, 7), (22, 1, 0.5, 7)],
    )
    clean_df = drop_contaminated(docs_df, benchmark_df, min_match=5)
    assert clean_df.dtypes == docs_df.dtypes
    assert_same_rows(
        collect_tuples(clean_df.select("doc_id")),
        [row[:1] for row in scored_rows if not row[1]],
    )


def test_boilerplate_phrase_generates_no_candidate_pairs(spark):
    phrase = "Which of the following statements is true"
    items = decontamination._prepare_benchmark_items(
        frame(
            spark,
            [(n, f"{phrase} {prose(n, 20, 'fi')}") for n in range(50)],
            ITEM_SCHEMA,
        ),
        4,
    )
    docs_df = documents(
        spark,
        [f"{prose(n)} {phrase}" for n in range(200)]
        + [f"{phrase} {prose(3, 20, 'fi')}"],
    )
    assert (
        decontamination._find_candidate_pairs(
            decontamination._extract_excerpts(docs_df, items, 4), items, 4, 0.5
        ).count()
        == 1
    )


def test_empty_tables(spark):
    assert score_contamination(
        documents(spark, []), frame(spark, [(1, prose(1))], ITEM_SCHEMA)
    ).isEmpty()
    assert (
        drop_contaminated(
            documents(spark, [prose(1)]), frame(spark, [], ITEM_SCHEMA)
        ).count()
        == 1
    )
