"""Test chunked tokenization against full-text encoding by the underlying tokenizer libraries."""

import random

import numpy as np
import pytest

from quadrille.llm.encoders import TokenizerFile
from quadrille.llm.token_counts import count_tokens, spliced_ids
from tests.llm.brute_force import load_reference_encoder
from tests.llm.texts import (
    DOC_SCHEMA,
    documents,
    make_edge_case_rows,
    prose,
    with_clashing_columns,
)
from tests.support import assert_same_rows, frame, collect_tuples

WORD_BPE = "word_bpe_49k.json"
TOKENIZER_FILES = [WORD_BPE, "byte_bpe_50k.json", "piece_bpe_32k.model"]
# Synthetic fragments that would tokenize differently if naively split at a chunk boundary.
TEXT_FRAGMENTS = [
    *(" ", "\n", "\t", "\u00a0", "\x00", "'s", "'ll", "'", ".", "the", "Word", "12345"),
    *("é", "\u0301", "İ", "ΟΔΟΣ", "😀", "𠀀", "漢字", "\u1100\u1161"),
    *(
        "<|endoftext|>",
        "<|startoftext|>",
        "<s>",
        "<|end",
        " " * 90,
        "ab" * 150,
        "\n" * 40,
        "!" * 70,
    ),
]


def make_random_text(seed: int) -> str:
    rng = random.Random(seed)
    return "".join(
        rng.choices(
            TEXT_FRAGMENTS,
            [30 / (len(fragment) + 2) for fragment in TEXT_FRAGMENTS],
            k=rng.randint(0, 600),
        )
    )


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_spliced_ids_match_full_text_encoding(name):
    encoder = TokenizerFile.read(name).encoder()
    encode = load_reference_encoder(name)
    for seed in range(120):
        text = make_random_text(seed)
        chunk_size = 170 + seed
        assert np.concatenate(
            list(spliced_ids(encoder, text, chunk_size, 1 + seed % 85))
        ).tolist() == encode(text), seed


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_chunk_overlap_grows_only_around_long_unbroken_string(name):
    encoder = TokenizerFile.read(name).encoder()
    chunk_lengths = []
    original_tokenize = encoder.tokens
    encoder.tokens = lambda text: chunk_lengths.append(len(text)) or original_tokenize(
        text
    )
    text = f"{prose(1, 3000)} {'ab' * 700} {prose(2, 3000)}"
    assert np.concatenate(
        list(spliced_ids(encoder, text, 500, 150))
    ).tolist() == load_reference_encoder(name)(text)
    assert 1400 < max(chunk_lengths) < 4000
    assert np.median(chunk_lengths) == 500


@pytest.mark.parametrize(
    ("name", "drops_spaces"),
    [(WORD_BPE, True), *((name, False) for name in TOKENIZER_FILES)],
)
def test_token_counts_match_reference_on_edge_case_rows(spark, name, drops_spaces):
    rows = make_edge_case_rows(8000) + [
        (seed, make_random_text(seed), "en", "web") for seed in range(30)
    ]
    encode = load_reference_encoder(name)
    counts_df = count_tokens(
        with_clashing_columns(frame(spark, rows, DOC_SCHEMA)),
        name,
        3000,
        200,
        drops_spaces,
    )
    expected = [
        (doc_id, len((text or "").encode()), len(encode(text or "")))
        for doc_id, text, *_ in rows
    ]
    actual = collect_tuples(counts_df)
    assert_same_rows([row[:3] for row in actual], expected)
    assert max(row[3] for row in actual) > 10


def test_drops_spaces_raises_for_whitespace_preserving_tokenizer(spark):
    with pytest.raises(ValueError, match="white space"):
        count_tokens(documents(spark, ["a"]), "byte_bpe_50k.json", drops_spaces=True)


def test_handles_empty_input(spark):
    assert count_tokens(frame(spark, [], DOC_SCHEMA), WORD_BPE).isEmpty()
