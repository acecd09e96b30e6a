"""Scan documents for license notices and SPDX tags with a single Aho-Corasick automaton.

A word is a run of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A phrase
matches wherever its words appear consecutively, ignoring punctuation and line breaks between them.
"""

import re
from collections.abc import Iterator, Mapping
from functools import reduce
from itertools import product
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quadrille.llm import license_expressions as expressions
from quadrille.llm.batches import (
    Columns,
    map_batches,
    column_to_numpy,
    iter_text_blocks,
)
from quadrille.llm.corpus import TEXT_EXPR

# Phrases and URLs from common license notices, mapped to their license labels.
_LICENSE_PHRASES = {
    "under the mit license": "mit",
    "mit license": "mit",
    "permission is hereby granted free of charge": "mit",
    "opensource org licenses mit": "mit",
    "apache license version 2": "apache-2",
    "apache license 2": "apache-2",
    "apache org licenses license 2": "apache-2",
    "redistribution and use in source and binary forms": "bsd",
    "bsd license": "bsd",
    "isc license": "isc",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "gnu general public license": "gpl",
    "gnu general public license version 2": "gpl-2",
    "gnu general public license version 3": "gpl-3",
    "gnu org licenses gpl": "gpl",
    "gnu lesser general public license": "lgpl",
    "gnu org licenses lgpl": "lgpl",
    "gnu affero general public license": "agpl",
    "gnu org licenses agpl": "agpl",
    "gnu free documentation license": "gfdl",
    "european union public license": "eupl",
    "open database license": "odbl",
    "cc by 3 0": "cc-by",
    "cc by 4 0": "cc-by",
    "cc0 1 0": "cc0",
    "creativecommons org publicdomain zero": "cc0",
    "released into the public domain": "public-domain",
    "all rights reserved": "all-rights-reserved",
}
# Creative Commons conditions beyond attribution, with their spelling variants and valid combinations.
_CC_CONDITIONS = {
    "nc": ("noncommercial", "non commercial"),
    "nd": (
        "noderivatives",
        "noderivs",
        "no derivatives",
        "no derivative works",
        "no derivs",
    ),
    "sa": ("sharealike", "share alike"),
}
_CC_LICENSES = ((), ("sa",), ("nd",), ("nc",), ("nc", "sa"), ("nc", "nd"))


def _generate_notices() -> Iterator[tuple[str, str]]:
    """Yield (phrase, label) pairs in US and UK spelling, plus each Creative Commons URL, name and code."""
    for (phrase, label), spelling in product(
        _LICENSE_PHRASES.items(), ("license", "licence")
    ):
        yield re.sub(r"\blicense\b", spelling, phrase), label
    for codes in _CC_LICENSES:
        label = "-".join(("cc-by", *codes))
        yield " ".join(("creativecommons org licenses by", *codes)), label
        for condition_names in product(*map(_CC_CONDITIONS.get, codes)):
            yield " ".join(("creative commons attribution", *condition_names)), label
        # A bare "cc by" also occurs in ordinary prose, so it only matches with a version number.
        if codes:
            yield " ".join(("cc by", *codes)), label


NOTICES = dict(_generate_notices())
SPDX_TAG = "spdx license identifier"
MALFORMED_TAG = "malformed-tag"

# Words allowed between two notices that offer a choice of licenses.
_CHOICE_WORDS = frozenset(
    b"or 0 a at alternatively license licensed of option terms the under your".split()
)
_NORMALIZATION_TABLE = bytes(
    c if c > 127 or chr(c).isalnum() else 32 for c in range(256)
).lower()
_TAG_VALUE_RE = re.compile(r"[ \t:=\"']*([^\r\n]*)")
_SCHEMA = (
    "doc_id bigint, n_words bigint, mentions array<struct<word: bigint, phrase: string>>, "
    "labels array<string>, expression string, restriction double"
)


class Mention(NamedTuple):
    """A matched phrase and the index of its first word in the text."""

    word: int
    phrase: str

    @property
    def end(self) -> int:
        return self.word + self.phrase.count(" ") + 1


class _NormalizedText:
    """Normalized text with word offsets. ``spaced`` is the automaton input: single-spaced, one character per byte."""

    def __init__(self, utf8: bytes):
        self._utf8 = utf8
        self._folded = b" " + utf8.translate(_NORMALIZATION_TABLE) + b" "
        byte_values = np.frombuffer(self._folded, np.uint8)
        in_word = byte_values != 32
        self._edges = np.flatnonzero(in_word[1:] != in_word[:-1]).reshape(-1, 2)
        self.n_words = len(self._edges)
        self.spaced = " " + byte_values[1:][
            in_word[1:] | in_word[:-1]
        ].tobytes().decode("latin-1")

    def _bytes_between(self, start: int, end: int) -> slice:
        return slice(
            self._edges[start - 1, 1],
            self._edges[end, 0] if end < self.n_words else len(self._utf8),
        )

    def words(self, start: int, end: int) -> set[bytes]:
        span = self._bytes_between(start, end)
        return set(self._folded[span.start + 1 : span.stop + 1].split())

    def raw(self, start: int, end: int) -> str:
        return self._utf8[self._bytes_between(start, end)].lower().decode("latin-1")


def _build_automaton(notices: Mapping[str, str]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for phrase in (*notices, SPDX_TAG):
        key = _NormalizedText(phrase.encode()).spaced
        if key.encode("latin-1") != f" {phrase} ".encode():
            raise ValueError(
                f"a phrase is lower-case words with single spaces between them, not {phrase!r}"
            )
        automaton.add_word(key, phrase)
    automaton.make_automaton()
    return automaton


def _find_mentions(
    automaton: ahocorasick.Automaton, text: _NormalizedText
) -> list[Mention]:
    mentions, prev_end, word_count = [], 0, 0
    for match_end, phrase in automaton.iter(text.spaced):
        word_count = word_count + text.spaced.count(" ", prev_end, match_end)
        prev_end = match_end
        mentions.append(Mention(word_count - phrase.count(" ") - 1, phrase))
    return sorted(mentions, key=lambda mention: (mention.word, -mention.end))


def _parse_tag_statements(
    text: _NormalizedText, tags: list[Mention]
) -> Iterator[list[str]]:
    for tag, end in zip(
        tags, [*(next_tag.word for next_tag in tags[1:]), text.n_words]
    ):
        try:
            yield expressions.to_postfix(
                expressions.tokens(_TAG_VALUE_RE.match(text.raw(tag.end, end))[1])
            )
        except ValueError:
            yield [MALFORMED_TAG]


def _parse_notice_statements(
    text: _NormalizedText, mentions: list[Mention], notices: Mapping[str, str]
) -> Iterator[list[str]]:
    """Parse notices into statements, grouping those joined by "or". Overlaps resolve to the leftmost-longest match."""
    statements, prev_end = [], 0
    for mention in mentions:
        if mention.word < prev_end:
            continue
        is_near_previous = statements and mention.word - prev_end <= len(_CHOICE_WORDS)
        if (
            is_near_previous
            and {b"or"} <= text.words(prev_end, mention.word) <= _CHOICE_WORDS
        ):
            statements[-1] += ["or", notices[mention.phrase]]
        else:
            statements.append([notices[mention.phrase]])
        prev_end = mention.end
    return map(expressions.to_postfix, statements)


def _scan_document(
    automaton: ahocorasick.Automaton, notices: Mapping[str, str], utf8: bytes
) -> Columns:
    text = _NormalizedText(utf8)
    mentions = _find_mentions(automaton, text)
    tags, notice_mentions = (
        [m for m in mentions if (m.phrase == SPDX_TAG) == is_tag]
        for is_tag in (True, False)
    )
    statements = list(_parse_tag_statements(text, tags))
    tag_labels = set().union(*statements) - expressions.PRECEDENCE.keys()
    labels = tag_labels | {notices[mention.phrase] for mention in notice_mentions}
    # Skip notices already covered by tags, so a license offered as an option does not become mandatory.
    statements += [
        statement
        for statement in _parse_notice_statements(text, notice_mentions, notices)
        if not tag_labels.issuperset(statement)
    ]
    # Ignore "all rights reserved" if anything else is stated: it is the default, and many licenses begin with it.
    effective_statements = [
        statement for statement in statements if statement != ["all-rights-reserved"]
    ] or statements
    unique_terms = sorted(set(map(expressions.evaluate, effective_statements))) or [
        expressions.LicenseTerms(None, 0.0)
    ]
    terms = reduce(
        lambda left, right: expressions.combine_terms(left, "and", right), unique_terms
    )
    return {
        "n_words": text.n_words,
        "mentions": mentions,
        "labels": sorted(labels),
        **terms._asdict(),
    }


def scan_licenses(docs: DataFrame, notices: Mapping[str, str] = NOTICES) -> DataFrame:
    """Return each document's ``doc_id``, ``n_words`` and detected license information.

    ``mentions`` lists every notice or tag match, including overlaps, and ``labels`` lists the
    licenses they name. ``expression`` combines the document's license statements with AND, and
    ``restriction`` is its score, from 0.1 (public domain) to 1 (all rights reserved). An unparseable
    tag counts as an unknown license. Documents with no license statement, including null or empty
    ones, get empty lists, a null expression and restriction 0. No shuffle is required.
    """
    notices, automaton = dict(notices), _build_automaton(notices)

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list[Columns]]:
        for block in iter_text_blocks(batches):
            rows = zip(block["doc_id"].to_pylist(), column_to_numpy(block["text"]))
            yield [
                {"doc_id": doc_id, **_scan_document(automaton, notices, utf8)}
                for doc_id, utf8 in rows
            ]

    return map_batches(
        docs.selectExpr("bigint(doc_id) AS doc_id", f"binary({TEXT_EXPR}) AS text"),
        scan_batches,
        _SCHEMA,
    )
