"""Feature extraction and label-to-span decoding for the skip-chain CRF that tags PII."""

import re
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quadrille.kernels.columns import run_start_mask
from quadrille.llm.batches import hash_strings, column_to_numpy, split_words
from quadrille.llm.pii_examples import (
    GIVEN_NAMES,
    NON_PERSON_SUFFIXES,
    ROLES,
    SALUTATIONS,
    SECRET_NAMES,
    Example,
)
from quadrille.llm.pii_patterns import KINDS, Span, find_pattern_spans
from quadrille.llm.skip_chain import SkipChainField, Tokens

_PUNCTUATION = string.punctuation + "«»‘’“”„¡¿…"
# A value can span several words, and stops at phrase-ending punctuation followed by whitespace.
_VALUE_RE = re.compile(r"(?:\((?=\w+\) \w))?\w++(?:(?:(?![,.;:!?]\s)\W)++\w++)*")
# A key is a long alphanumeric run, which may share a token with the variable it is assigned to.
_SECRET_RE = re.compile(r"""(?<![\w+/-])[\w+/-]{16,}+(?!["']?[:=]["']?\w)=*""")
# A username never spans multiple tokens.
_VALUE_RE_BY_KIND = {"secret": _SECRET_RE, "user": re.compile(r"\w++(?:[.-]\w++)*")}
_ASSIGNMENT_PATTERN = r"""["']?[:=].*"""
_NUM_LABELS = len(KINDS) + 1
# A token's features include the attributes of neighbours up to this distance.
_CONTEXT_RADIUS = 2
_MAX_RUN_LENGTH = 4
_FULL_NAME = 2 * _MAX_RUN_LENGTH + 1
_MIN_OCCURRENCES = 5
_EXAMPLES_PER_STEP = 50
# Tokens are scanned in chunks of this size. Linear-chain messages decay well within the overlap.
_PIECE_TOKENS = 1 << 15
_OVERLAP_TOKENS = 16


def _word_shapes(words: pa.Array) -> pa.Array:
    """Map each digit to 0 and collapse each letter run to A or a by case, e.g. ``Aa.`` or ``(000)``."""
    codes = np.frombuffer(
        " ".join(column_to_numpy(words)).encode("utf-32-le"), np.uint32
    )
    classes = np.zeros(codes.max(initial=0) + 1, np.uint32)
    for code in np.flatnonzero(np.bincount(codes)).tolist():
        char = chr(code)
        shape = (
            "A"
            if char.isupper()
            else "a" if char.isalpha() else "0" if char.isdigit() else char
        )
        classes[code] = ord(shape)
    codes = classes[codes]
    is_repeat = (codes == np.append(0, codes[:-1])) & (codes | 32 == ord("a"))
    return pa.array(
        codes[~is_repeat].tobytes().decode("utf-32-le").split(" ")[: len(words)],
        pa.string(),
    )


def _orthographic_features(
    words: pa.Array, trimmed: pa.Array
) -> tuple[pa.Array, pa.Array, pa.Array]:
    """Return each word's lowercase form, shape and, if it is capitalised, suffix.

    Word categories share a feature value so the CRF can generalise from a few examples: roles,
    non-person suffixes and keys each share a shape, common given names a suffix, and salutations and
    secret names each a lowercase form. A ``name=key`` token is represented by its name.
    """
    is_key = column_to_numpy(pc.binary_length(trimmed)) >= 16
    for pattern in (r"[\w+/-]{16}", "[0-9][A-Za-z]", "[A-Za-z][0-9]"):
        is_key[is_key] = column_to_numpy(
            pc.match_substring_regex(trimmed.filter(is_key), pattern)
        )
    lower = pc.utf8_lower(trimmed)
    lower = pc.replace_with_mask(
        lower,
        is_key,
        pc.replace_substring_regex(lower.filter(is_key), _ASSIGNMENT_PATTERN, ""),
    )
    lower = pc.if_else(pc.is_in(lower, pa.array(SALUTATIONS)), SALUTATIONS[0], lower)
    is_secret_name = reduce(
        pc.or_, (pc.ends_with(lower, suffix) for suffix in SECRET_NAMES)
    )
    shapes = pc.if_else(is_key, "key", _word_shapes(words))
    for shape, lexicon in (("role", ROLES), ("namesake", NON_PERSON_SUFFIXES)):
        shapes = pc.if_else(pc.is_in(trimmed, pa.array(lexicon)), shape, shapes)
    suffixes = pc.if_else(
        pc.utf8_is_title(trimmed), pc.utf8_slice_codeunits(trimmed, -3), ""
    )
    suffixes = pc.if_else(pc.is_in(trimmed, pa.array(GIVEN_NAMES)), "given", suffixes)
    return pc.if_else(is_secret_name, SECRET_NAMES[0], lower), shapes, suffixes


class _TokenizedPassage:
    """A batch of whitespace-tokenized texts with per-token attributes."""

    def __init__(self, texts: Sequence[str]):
        self.texts = texts
        distinct, self.number, self.row = split_words(pa.array(texts, pa.string()))
        trimmed = pc.utf8_trim(distinct, _PUNCTUATION)
        self.spellings = _orthographic_features(distinct, trimmed)
        self._text_starts = np.cumsum([0, *(len(text) + 1 for text in texts)])
        codes = np.frombuffer(
            f" {' '.join(texts)} ".encode("ascii", "replace"), np.uint8
        )
        is_space = (codes == 32) | (codes - np.uint8(9) < 5)
        self.starts, self._ends = (
            np.flatnonzero(is_space[1:] != is_space[:-1]).reshape(-1, 2).T.copy()
        )
        self.patterns = [find_pattern_spans(text) for text in texts]
        self.pattern_labels = self.labels(self.patterns)
        self.word = self._similar(trimmed)[self.number]
        self.word[self.word >= 0] += self.row[self.word >= 0]
        self.runs, self.in_mailbox = self._runs(distinct, trimmed), self._in_mailbox()

    def _runs(
        self, distinct: pa.Array, trimmed: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Find punctuation-delimited runs of capitalised words or digit groups.

        Returns the indices of tokens in short runs, the start of each such token's run, and a class
        for every token that encodes the run length and whether the token starts the run. A common
        given name and the next word get a dedicated class, unless the run has a non-person suffix.
        """
        word_types = column_to_numpy(pc.utf8_is_title(trimmed)) + 2 * column_to_numpy(
            pc.utf8_is_digit(trimmed)
        ).astype(np.int8)
        indices = np.flatnonzero(word_types[self.number])
        words, shapes, suffixes = (
            column.take(self.number[indices])
            for column in (distinct, *self.spellings[1:])
        )
        follows_punctuation = np.roll(
            column_to_numpy(pc.not_equal(pc.utf8_rtrim(words, _PUNCTUATION), words)), 1
        )
        segment_ids = indices - np.arange(len(indices))
        is_start = (
            run_start_mask(
                segment_ids, self.row[indices], word_types[self.number[indices]]
            )
            | follows_punctuation
        )
        run_ids = np.cumsum(is_start) - 1
        classes = np.zeros(len(self.row), np.int8)
        lengths = np.bincount(run_ids)[run_ids]
        classes[indices] = 2 * np.minimum(lengths, _MAX_RUN_LENGTH) - is_start
        is_non_person = (
            np.bincount(run_ids, column_to_numpy(pc.equal(shapes, "namesake")))[run_ids]
            > 0
        )
        surnames = indices[
            np.roll(column_to_numpy(pc.equal(suffixes, "given")), 1)
            & ~is_start
            & ~is_non_person
        ]
        classes[surnames - 1] = classes[surnames] = _FULL_NAME
        return (
            indices[lengths <= _MAX_RUN_LENGTH],
            indices[is_start][run_ids][lengths <= _MAX_RUN_LENGTH],
            classes,
        )

    def _in_mailbox(self) -> np.ndarray:
        """Flag tokens that appear in an email local part such as ``first.last`` in the same text."""
        flags = np.zeros(len(self.row), np.int8)
        for row, spans in enumerate(self.patterns):
            local_parts = (
                self.texts[row][start:end].split("@")[0]
                for kind, start, end in spans
                if kind == "email"
            )
            names = (
                re.findall("[a-z]+", local_part.lower()) for local_part in local_parts
            )
            if parts := [
                part.title()
                for name in names
                if len(name) > 1
                for part in name
                if len(part) > 2
            ]:
                row_slice = slice(*self.row.searchsorted([row, row + 1]))
                flags[row_slice] = np.isin(
                    self.word[row_slice], self._similar(pa.array(parts)) + row
                )
        return flags

    @staticmethod
    def _similar(trimmed: pa.Array) -> np.ndarray:
        """Hash each word to an ID, ignoring case, inner punctuation and possessive suffixes.
        Lowercase alphabetic words, and words with fewer than two characters left, get -1.
        """
        candidates = np.flatnonzero(
            ~(
                column_to_numpy(pc.utf8_is_lower(trimmed))
                & column_to_numpy(pc.utf8_is_alpha(trimmed))
            )
        )
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(trimmed.take(candidates)), r"['’]s$|[[:punct:]]", ""
        )
        word_ids = np.full(len(trimmed), -1, np.int64)
        word_ids[candidates] = np.where(
            column_to_numpy(pc.utf8_length(normalized)) > 1,
            (hash_strings(normalized) >> 2).view(np.int64),
            -1,
        )
        return word_ids

    def labels(self, spans: Sequence[Sequence[Span]]) -> np.ndarray:
        """Convert each text's spans to per-token labels."""
        labels = np.zeros(len(self.row), np.int32)
        for offset, text_spans in zip(self._text_starts, spans):
            for kind, start, end in text_spans:
                token_start = self._ends.searchsorted(offset + start, "right")
                token_end = self.starts.searchsorted(offset + end)
                labels[token_start:token_end] = KINDS.index(kind) + 1
        return labels

    def spans(self, labels: np.ndarray) -> Iterator[tuple[int, Span]]:
        """Yield ``(row, span)`` for each value in a run of tokens with the same PII label."""
        tagged = np.flatnonzero(labels)
        breaks = (
            (np.diff(tagged) > 1)
            | (np.diff(labels[tagged]) != 0)
            | (np.diff(self.row[tagged]) != 0)
        )
        for run in np.split(tagged, np.flatnonzero(breaks) + 1) if len(tagged) else ():
            row = int(self.row[run[0]])
            start, end = (
                offset - self._text_starts[row]
                for offset in (self.starts[run[0]], self._ends[run[-1]])
            )
            kind = KINDS[labels[run[0]] - 1]
            for match in _VALUE_RE_BY_KIND.get(kind, _VALUE_RE).finditer(
                self.texts[row], start, end
            ):
                yield row, Span(kind, *match.span())


class _Features:
    """Integer-encoded token attributes for a passage. ``size`` is the number of possible features."""

    def __init__(self, passage: _TokenizedPassage, vocabularies: Sequence[pa.Array]):
        self._passage = passage
        self._attributes = [
            (
                column_to_numpy(pc.index_in(column, vocab).fill_null(len(vocab)))[
                    passage.number
                ],
                len(vocab) + 1,
                radius,
            )
            for column, vocab, radius in zip(
                passage.spellings, vocabularies, (_CONTEXT_RADIUS, _CONTEXT_RADIUS, 1)
            )
        ]
        # Every token in a run gets the cue words preceding the run as features.
        (words, size, _), (indices, starts, classes) = self._attributes[0], passage.runs
        for lag in range(1, _CONTEXT_RADIUS + 1):
            cues = np.full_like(words, size)
            has_cue = starts - lag >= passage.row.searchsorted(passage.row[starts])
            cues[indices[has_cue]] = words[starts[has_cue] - lag]
            self._attributes.append((cues, size + 1, 0))
        self._attributes += [
            (passage.pattern_labels, _NUM_LABELS, _CONTEXT_RADIUS),
            (classes, _FULL_NAME + 1, 0),
            (passage.in_mailbox, 2, 0),
        ]
        self.size = sum(
            (2 * radius + 1) * (cardinality + 1)
            for _, cardinality, radius in self._attributes
        )

    def tokens(self, places: np.ndarray) -> Tokens:
        """Build context-window features for the tokens at the ascending indices in ``places``.
        Only consecutive tokens from the same text form a chain."""
        row = self._passage.row[places]
        features = []
        offset = 0
        for distance in range(-_CONTEXT_RADIUS, _CONTEXT_RADIUS + 1):
            neighbours = np.clip(places + distance, 0, len(self._passage.row) - 1)
            out_of_bounds = np.flatnonzero(
                (self._passage.row[neighbours] != row)
                | (neighbours != places + distance)
            )
            for values, cardinality, radius in self._attributes:
                if abs(distance) <= radius:
                    features.append(values[neighbours] + np.int32(offset))
                    features[-1][out_of_bounds] = offset + cardinality
                    offset += cardinality + 1
        return Tokens(
            np.stack(features),
            row + places - np.arange(len(places)),
            self._passage.word[places],
        )


def _is_near_marked(marked: np.ndarray, distance: int) -> np.ndarray:
    """Return a mask of the tokens within ``distance`` of a marked token."""
    running_count = np.cumsum(np.pad(marked, (distance + 1, distance)), dtype=np.int32)
    return running_count[2 * distance + 1 :] > running_count[: len(marked)]


@dataclass(frozen=True)
class Tagger:
    """A fitted skip-chain CRF and its feature vocabularies. Model size is bounded by the training set size."""

    vocabularies: tuple[pa.Array, ...]
    field: SkipChainField

    @classmethod
    def fit(cls, examples: Sequence[Example]) -> "Tagger":
        """Train on texts in which every PII span is annotated."""
        corpus = _TokenizedPassage([example.text for example in examples])
        value_counts = (
            pc.value_counts(column.take(corpus.number)).flatten()
            for column in corpus.spellings
        )
        vocabularies = tuple(
            values.filter(column_to_numpy(counts) >= _MIN_OCCURRENCES)
            for values, counts in value_counts
        )
        batches = []
        for batch in batched(examples, _EXAMPLES_PER_STEP):
            texts, spans = zip(*batch)
            passage = _TokenizedPassage(texts)
            tokens = _Features(passage, vocabularies).tokens(
                np.arange(len(passage.row))
            )
            batches.append((tokens, passage.labels(spans)))
        return cls(
            vocabularies,
            SkipChainField.fit(
                batches, _Features(corpus, vocabularies).size, _NUM_LABELS
            ),
        )

    def _labels(self, passage: _TokenizedPassage) -> np.ndarray:
        """Predict token labels. The linear chain finds candidate entities chunk by chunk. The full CRF
        then runs only around those and their other mentions, since no other token sends a message.
        """
        features = _Features(passage, self.vocabularies)
        num_tokens = len(passage.row)
        is_candidate = np.zeros(num_tokens, bool)
        labels = np.zeros(num_tokens, np.int32)
        for start in range(0, num_tokens, _PIECE_TOKENS):
            padded_start = max(start - _OVERLAP_TOKENS, 0)
            end = start + _PIECE_TOKENS
            chunk_labels = self.field.chain_labels(
                features.tokens(
                    np.arange(padded_start, min(end + _OVERLAP_TOKENS, num_tokens))
                )
            )
            is_candidate[start:end] = (
                chunk_labels[start - padded_start : end - padded_start] > 0
            )
        mentions = np.flatnonzero(passage.word >= 0)
        is_candidate[
            mentions[np.isin(passage.word[mentions], passage.word[is_candidate])]
        ] = True
        indices = np.flatnonzero(_is_near_marked(is_candidate, 2 * _OVERLAP_TOKENS))
        labels[indices] = self.field.labels(features.tokens(indices))
        return np.where(_is_near_marked(is_candidate, _OVERLAP_TOKENS), labels, 0)

    def tag(self, texts: Sequence[str]) -> list[tuple[list[Span], list[Span]]]:
        """Return each text's pattern-matched spans and the additional spans that the CRF finds outside them."""
        passage = _TokenizedPassage(texts)
        crf_spans = [[] for _ in texts]
        for row, span in passage.spans(
            np.where(passage.pattern_labels, 0, self._labels(passage))
        ):
            crf_spans[row].append(span)
        return list(zip(passage.patterns, crf_spans))
