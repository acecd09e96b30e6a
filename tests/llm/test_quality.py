"""Test the sharded Kneser-Ney model against a reference model, and the quality filter on held-out text."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from quadrille.llm import ngrams, packets
from quadrille.llm.batches import hash_strings, split_words
from quadrille.llm.kneser_ney import TrigramModels
from quadrille.llm.quality import drop_low_quality, rate_quality
from tests.llm.brute_force import ReferenceKneserNey, reference_quality
from tests.llm.texts import (
    DOC_SCHEMA,
    documents,
    make_edge_case_rows,
    prose,
    with_clashing_columns,
)
from tests.support import assert_same_rows, frame, collect_tuples


def make_low_quality_text(seed: int) -> str:
    """Generate synthetic spam, menu text, repeated words, noise or wrong-language text, depending on the seed."""
    rng = random.Random(seed)
    words = prose(seed).split()
    return [
        " ".join(f"{word.upper()}!!" for word in words),
        " | ".join(words),
        " ".join(word for word in words[:6] for _ in range(15)),
        " ".join(
            "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in words
        ),
        prose(seed, lang="fi"),
    ][seed % 5]


def garble_text(text: str, seed: int) -> str:
    """Replace each long word with random letters, preserving its capitalization, length and suffix."""
    rng = random.Random(seed)

    def garble_word(match: re.Match) -> str:
        letters = "".join(rng.choices("qvzxjkw", k=len(match[0]) - 2)) + match[0][-2:]
        return letters.title() if match[0].istitle() else letters

    return re.sub(r"[^\W\d]{5,}", garble_word, text)


@pytest.mark.parametrize("codec", [packets.SMALL_INT_CODEC, packets.NGRAM_CODEC])
def test_codec_round_trip(codec):
    sizes = np.array([3, 600, 1, 1, 400_000, 7])
    rng = np.random.default_rng(0)
    values = rng.integers(0, 2**63, sizes.sum()) >> rng.integers(0, 63, sizes.sum())
    encoded = codec.encode(values, sizes)
    assert np.array_equal(codec.decode(encoded, sizes), values)
    assert np.array_equal(codec.decode(encoded[2:4], sizes[2:4]), values[603:605])


def test_conditional_probabilities_sum_to_one():
    words = split_words(pa.array([prose(n) for n in range(50)]))
    word_hashes = hash_strings(words.distinct[:300]).view(np.int64)
    lexicon = ngrams.Lexicon.of(word_hashes, np.ones_like(word_hashes), 0, 100)
    levels = []
    grams = lexicon.trigrams(words)[0]
    for order in (3, 2, 1):
        grams, counts = np.unique(ngrams.suffixes(grams, order), return_counts=True)
        levels.insert(0, ngrams.DiscountedCounts(order, grams, counts, [0.7, 1.1, 1.4]))
    for context in (
        lexicon.trigrams(split_words(pa.array([prose(0, 5), "not seen at all"])))[0]
        >> ngrams.TOKEN_BITS
    ):
        continuations = context << ngrams.TOKEN_BITS | np.arange(lexicon.size)
        probability = 1 / lexicon.size
        for level in levels:
            probability = level.interpolated(continuations, probability)
        assert probability.sum() == pytest.approx(1)


def test_sharded_losses_match_reference_model(session):
    train_rows = [(n % 2, prose(n, 120)) for n in range(80)] + [(2, "tiny"), (3, "")]
    eval_rows = (
        [(n % 2, prose(-n)) for n in range(20)]
        + [(0, make_low_quality_text(n)) for n in range(5)]
        + [(2, "tiny téxt"), (0, "One")]
    )
    eval_rows += [(0, "th er th er th " * 20)] * 300
    unscored_rows = [(0, ""), (9, "no model"), (3, "no words")]
    texts_df = frame(
        session,
        [(n, *row) for n, row in enumerate(eval_rows + unscored_rows)],
        "doc long, model long, text string",
    )
    losses_df = TrigramModels.train(
        frame(session, train_rows, "model long, text string")
    ).losses(texts_df)
    reference_models = {
        model: ReferenceKneserNey(
            [text for row_model, text in train_rows if row_model == model]
        )
        for model in (0, 1, 2)
    }
    reference_losses = {
        (model, text): reference_models[model].loss(text)
        for model, text in set(eval_rows)
    }
    expected = [
        (n, len(row[1].split()), reference_losses.get(row))
        for n, row in enumerate(eval_rows + unscored_rows)
    ]
    assert_same_rows(collect_tuples(losses_df), expected, tolerance=1e-6)


def test_out_of_vocabulary_words_are_spelled_out_when_lexicon_is_full(spark):
    train_texts = [prose(n) for n in range(30)]
    eval_texts = [prose(-n) for n in range(1, 5)]
    counts = Counter(" ".join(train_texts).split())
    texts_df = documents(spark, train_texts + eval_texts).selectExpr(
        "doc_id AS doc", "0L AS model", "text"
    )
    losses_df = TrigramModels.train(
        texts_df.filter("doc < 30"), lexicon_words=20
    ).losses(texts_df.filter("doc >= 30"))
    reference_model = ReferenceKneserNey(
        train_texts, least_count=counts.most_common(21)[-1][1] + 1
    )
    assert_same_rows(
        collect_tuples(losses_df),
        [(n, 80, reference_model.loss(text)) for n, text in enumerate(eval_texts, 30)],
        tolerance=1e-6,
    )


def test_lookup_payload_stays_bounded_as_training_data_grows(cramped):
    def make_texts_df(seeds: range):
        return (
            documents(cramped, map(prose, seeds))
            .selectExpr("doc_id AS doc", "0L AS model", "text")
            .coalesce(1)
        )

    cell_counts, payloads = [], []
    for num_trusted in (20, 400):
        models = TrigramModels.train(make_texts_df(range(num_trusted)))
        cell_counts.append(models.lexicons.cells)
        agg_exprs = (
            "sum(size) AS trigrams",
            "sum(length(grams)) AS bytes",
            "sum(size(rows)) AS sums",
        )
        payloads.append(
            models.lookups(make_texts_df(range(-300, 0)))
            .filter("size > 0")
            .selectExpr(*agg_exprs)
            .first()
        )
    assert (
        cell_counts[1] > 8 * cell_counts[0]
        and payloads[1].trigrams <= payloads[0].trigrams
    )
    assert all(
        payload.bytes <= 8 * payload.trigrams and payload.sums <= payload.trigrams
        for payload in payloads
    )


@pytest.fixture(scope="module")
def corpus():
    languages = enumerate(["en", "en", "fi"] * 100)
    clean_rows = [
        (100 + n, prose(n + 100, 40 + n % 90, lang), lang, "web")
        for n, lang in languages
    ]
    low_quality_rows = [
        (1000 + n, make_low_quality_text(n), "en", "web") for n in range(40)
    ]
    return (
        clean_rows
        + low_quality_rows
        + make_edge_case_rows()
        + [(2000, "Untaught.", "xx", "web")]
    )


def trusted_ids(session):
    return frame(
        session,
        [(doc_id,) for doc_id in [*range(100, 250), 100, None, 99_999]],
        "doc_id bigint",
    )


def test_rejects_low_quality_and_keeps_unseen_clean_text_regardless_of_sharding(
    spark, cramped, corpus
):
    ratings = collect_tuples(
        rate_quality(
            with_clashing_columns(frame(spark, corpus, DOC_SCHEMA)), trusted_ids(spark)
        )
    )
    assert_same_rows(
        [row[:2] for row in ratings], [(doc_id, lang) for doc_id, _, lang, _ in corpus]
    )
    rejected_ids = {doc_id for doc_id, *_, keep in ratings if not keep}
    assert rejected_ids - {7, 2**62} == {*range(1000, 1040), 3, 5}
    assert {row[0]: row[2:] for row in ratings if row[0] in (4, 2000)} == dict.fromkeys(
        (4, 2000), (None, None, True)
    )
    assert_same_rows(
        collect_tuples(
            rate_quality(
                frame(cramped, corpus, DOC_SCHEMA).repartition(5), trusted_ids(cramped)
            )
        ),
        ratings,
    )
    assert_same_rows(
        ratings, reference_quality(corpus, set(range(100, 250))), tolerance=1e-5
    )


def test_drops_garbled_text_with_original_case_and_suffixes(spark):
    clean_texts = [prose(n) for n in range(150)]
    docs = documents(
        spark,
        clean_texts + [garble_text(text, n) for n, text in enumerate(clean_texts)],
    )
    assert {
        row[0]
        for row in collect_tuples(
            drop_low_quality(docs, spark.range(100).toDF("doc_id"))
        )
    } == set(range(150))


def test_drop_low_quality_preserves_schema_and_duplicate_rows(spark, corpus):
    docs = with_clashing_columns(frame(spark, corpus, DOC_SCHEMA))
    filtered_df = drop_low_quality(docs, trusted_ids(spark))
    assert filtered_df.dtypes == docs.dtypes
    counts = Counter(row[0] for row in collect_tuples(filtered_df))
    assert (counts[1], counts[None], counts[100], counts[1000]) == (3, 3, 1, 0)


def test_low_diversity_trusted_text_does_not_drop_entire_language(spark):
    texts = [f"{prose(0)} {prose(-n, 2)}" for n in range(1, 11)] + [
        prose(n) for n in range(1, 91)
    ]
    assert (
        drop_low_quality(
            documents(spark, texts), spark.range(10).toDF("doc_id")
        ).count()
        == 100
    )


@pytest.mark.parametrize("texts", [[], [prose(1), make_low_quality_text(1), None]])
def test_nothing_is_rejected_without_trusted_text(spark, texts):
    ratings_df = rate_quality(
        documents(spark, texts), frame(spark, [], "doc_id bigint")
    )
    assert [row.keep for row in ratings_df.collect()] == [True] * len(texts)
