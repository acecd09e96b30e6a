"""Test PII patterns against reference regexes, and the CRF against exact inference and held-out text.

All names, addresses and numbers in this file are synthetic test data.
"""

import random
from dataclasses import replace
from itertools import product

import numpy as np
import pytest

from quadrille.llm import pii_tagger, skip_chain
from quadrille.llm.personal_data import find_personal_data, fit_tagger
from quadrille.llm.pii_examples import generate_synthetic_examples
from quadrille.llm.pii_patterns import find_pattern_spans
from quadrille.llm.pii_tagger import Tagger
from tests.llm import hand_written
from tests.llm.brute_force import REFERENCE_PATTERNS, reference_spans
from tests.llm.texts import (
    DOC_SCHEMA,
    documents,
    make_edge_case_rows,
    prose,
    with_clashing_columns,
)
from tests.support import frame, collect_tuples


@pytest.fixture(scope="module")
def tagger():
    return Tagger.fit(
        generate_synthetic_examples([prose(n, 40) for n in range(1500)], 3000)
    )


def scores(tagger: Tagger, examples) -> tuple[float, float]:
    tagged = tagger.tag([example.text for example in examples])
    predicted = {
        (n, span) for n, (_, model_spans) in enumerate(tagged) for span in model_spans
    }
    expected = {
        (n, span)
        for n, example in enumerate(examples)
        for span in set(example.spans) - set(tagged[n][0])
    }
    return len(predicted & expected) / len(predicted), len(predicted & expected) / len(
        expected
    )


def test_pattern_spans_match_reference_regexes():
    rng, kinds = random.Random(0), set()
    fragments = [
        *"@@..  -+()_é\n",
        "a",
        "b.c",
        "0",
        "1",
        "25",
        "256",
        "007",
        "1.2.",
        "+1 ",
        "4111",
        "٣",
        "555 0100",
    ]
    for _ in range(20_000):
        text = "".join(rng.choices(fragments, k=rng.randint(0, 30)))
        assert find_pattern_spans(text) == (expected := reference_spans(text)), text
        kinds.update(span[0] for span in expected)
    assert kinds == set(REFERENCE_PATTERNS)


def test_patterns_handle_long_repetitive_input():
    repeats = 10**6
    for text in (
        "a" * repeats + "@",
        "1" * repeats,
        "1 " * repeats,
        "+1" + " " * repeats,
        "@a.b" * 10**5 + "9" * 9000 + ".1.1.1",
    ):
        assert {span.kind for span in find_pattern_spans(text)} <= {"email"}


def test_beliefs_match_exact_marginals_on_chain_and_approximate_them_on_loop():
    rng = np.random.default_rng(0)
    num_labels = 3
    num_tokens = 7
    emission, chain, skip = (
        rng.normal(size=(num_rows, num_labels))
        for num_rows in (num_tokens, num_labels, num_labels)
    )
    emission[:, 0] = chain[0] = chain[:, 0] = skip[0] = skip[:, 0] = 0
    emission[0, 1] = 5
    crf = skip_chain.SkipChainField(emission, chain, skip + skip.T)
    tokens = skip_chain.Tokens(
        np.arange(num_tokens)[None],
        np.zeros(num_tokens, int),
        np.array([0, *[-1] * 5, 0]),
    )
    graph = skip_chain._BeliefGraph(crf, tokens)
    for has_loop, tolerance in ((False, 2e-3), (True, 2e-2)):
        exact = np.zeros((num_tokens, num_labels))
        for path in map(np.array, product(range(num_labels), repeat=num_tokens)):
            score = (
                emission[range(num_tokens), path].sum()
                + chain[path[:-1], path[1:]].sum()
            )
            exact[range(num_tokens), path] += np.exp(
                score + has_loop * crf.skip[path[0], path[-1]]
            )
        assert skip_chain._softmax(graph.beliefs) == pytest.approx(
            exact / exact[0].sum(), abs=tolerance
        )
        graph.link_mentions()


def test_skip_edges_improve_recall_on_held_out_examples(tagger):
    examples = generate_synthetic_examples(
        [prose(-n, 60) for n in range(1, 400)], 500, seed=1
    )
    precision, recall = scores(tagger, examples)
    chain_only = replace(
        tagger, field=replace(tagger.field, skip=0 * tagger.field.skip)
    )
    assert precision > 0.93 and recall > 0.9
    assert scores(chain_only, examples)[1] < recall - 0.2


def test_single_cue_labels_all_mentions_in_same_document_only(spark, tagger):
    mentions = " ".join(f"{prose(n, 200)} and Okonkwo left" for n in range(60))
    texts = [
        f"{mentions} as Dr. Okonkwo had said.",
        mentions,
        "Dear Ines Varga, we sent Varga's parcel to Lisbon. Phone: 555-010-7788 or write to a.b@mail.example",
        "The Quick Guide To Better Bread And Butter For All",
    ]
    masked = [
        row.text
        for row in find_personal_data(
            documents(spark, texts), tagger, masked=True
        ).collect()
    ]
    assert masked[0] == texts[0].replace("Okonkwo", "[NAME]")
    assert masked[1::2] == texts[1::2]
    assert (
        masked[2]
        == "Dear [NAME], we sent [NAME] parcel to Lisbon. Phone: [PHONE] or write to [EMAIL]"
    )


def test_generic_roles_are_not_tagged_as_names(tagger):
    texts = [
        "Dear Customer, your parcel has left. Customer service is open.",
        "Dear Sir, we regret the delay.",
        "Author: Unknown",
        "Dear Hiring Manager, I would like to apply.",
        "It was written by Anonymous in spring.",
        "Thank you, Mr. President, for coming.",
        "Dear Team, please welcome Dr. Okonkwo today.",
    ]
    names = [
        text[span.start : span.end]
        for text, (_, model_spans) in zip(texts, tagger.tag(texts))
        for span in model_spans
    ]
    assert names == ["Okonkwo"]


def test_chunked_tagging_matches_unchunked_tagging(tagger, monkeypatch):
    examples = generate_synthetic_examples(
        [prose(-n, 300) for n in range(1, 40)], 39, seed=2
    )
    text = f"{prose(0)} as Okonkwo said {' '.join(example.text for example in examples)} to Mrs. Okonkwo"
    unchunked = tagger.tag([text, "", prose(1, 2000)])
    monkeypatch.setattr(pii_tagger, "_PIECE_TOKENS", 50)
    assert tagger.tag([text, "", prose(1, 2000)]) == unchunked
    assert text[slice(*unchunked[0][1][0][1:])] == "Okonkwo"


@pytest.mark.parametrize("gap", [" " * 250, " " * 2**20], ids=["long gap", "huge gap"])
def test_tagging_is_independent_of_text_length_with_long_gaps_and_tokens(tagger, gap):
    prefix = f"Name:{gap}Okonkwo and {'x' * 5000} later Okonkwo left."
    filler = f" {prose(0, 2000)}" * 100
    short, long = (
        tagger.tag([f"{prefix}{middle} so Okonkwo left"])[0][1]
        for middle in ("", filler)
    )
    assert len(filler) > 2**20 and len(short) == 3
    assert long == [
        *short[:2],
        ("name", short[2].start + len(filler), short[2].end + len(filler)),
    ]


def test_secrets_are_detected_from_assignment_context(tagger):
    key = "9f2c41d07be35a68c1d4e0f7a9b3265c8d1e4f70"
    secret_texts = [
        f'set token = "{key}" and send {key} on',
        f"export ACCESS_TOKEN={key}",
    ]
    secret_texts.append(f"with Bearer {key[:24].upper()}.")
    benign_texts = [
        f"fixed in commit {key} today",
        f'checksum = "{key}"',
        "the token is internationalisation",
    ]
    texts = secret_texts + benign_texts
    actual = [
        [text[start:end] for _, start, end in model_spans]
        for text, (_, model_spans) in zip(texts, tagger.tag(texts))
    ]
    assert actual == [[key, key], [key], [key[:24].upper()], [], [], []]


def test_detects_names_in_hand_written_text_with_unseen_cues(tagger):
    precision, recall = scores(tagger, hand_written.examples())
    assert precision >= 0.85 and recall >= 0.6


def test_handles_edge_case_rows_and_overlapping_spans(spark):
    rows = make_edge_case_rows() + [(9, "😀 +1 192.168.100.200@x.example", "en", "web")]
    docs = with_clashing_columns(frame(spark, rows, DOC_SCHEMA))
    actual = find_personal_data(
        docs, fit_tagger(docs, examples=1500), masked=True
    ).collect()
    assert [tuple(row) for row in actual[:-1]] == [
        (doc_id, [], text or "") for doc_id, text, *_ in rows[:-1]
    ]
    assert list(map(tuple, actual[-1].spans)) == [
        ("phone", 2, 20, True),
        ("email", 5, 30, True),
        ("ip", 5, 20, True),
    ]
    assert actual[-1].text == "😀 [PHONE]"


def test_handles_empty_input_and_empty_documents(spark):
    tagger = fit_tagger(documents(spark, []), examples=100)
    assert find_personal_data(documents(spark, []), tagger).isEmpty()
    assert collect_tuples(find_personal_data(documents(spark, [None, ""]), tagger)) == [
        (0, []),
        (1, []),
    ]
