"""Encode text as integer trigrams and look them up in sorted arrays.

A token is a whole word, including its case and punctuation. Out-of-vocabulary (OOV) words use byte
fallback: one token per byte, plus one for the trailing space. The model thus learns spelling
patterns from its rare words and penalizes an unseen word by how much it differs from them.

Each token takes 21 bits, so an n-gram packs into one integer. Its context is that integer without
the last token, so n-grams with the same context are contiguous once sorted.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quadrille.kernels.columns import run_start_mask
from quadrille.llm.batches import Words, hash_strings, column_to_numpy

TOKEN_BITS = 21
ORDER = 3

# Token 0 is start-of-text padding, and tokens 1 to 8 are repetition markers. Byte tokens come next,
# followed by the lexicon's words in descending order of frequency.
_MAX_REPEATS = 8
_BYTE_TOKEN_OFFSET = _MAX_REPEATS + 1
_WORD_TOKEN_OFFSET = _BYTE_TOKEN_OFFSET + 256
MAX_VOCAB_SIZE = (1 << TOKEN_BITS) - _WORD_TOKEN_OFFSET


def _count_repeats(words: Words) -> np.ndarray:
    """Return each word's running count of repeats after the first, allowing one word between occurrences."""
    prev_idx = np.full(len(words.row), -1)
    for lag in (2, 1):
        match_idx = np.flatnonzero(
            (words.number[lag:] == words.number[:-lag])
            & (words.row[lag:] == words.row[:-lag])
        )
        prev_idx[match_idx + lag] = match_idx
    repeat_idx = np.flatnonzero(prev_idx >= 0)
    repeat_counts = np.zeros(len(prev_idx), np.int32)
    for _ in range(_MAX_REPEATS + 1):
        repeat_counts[repeat_idx] = repeat_counts[prev_idx[repeat_idx]] + 1
    return np.maximum(repeat_counts - 1, 0)


class Lexicon(NamedTuple):
    """A model's mapping from sorted word hashes to ``tokens``, and the layout of the cells that shard its counts.

    A trigram's middle token selects a column of cells, and its context selects a cell in that column.
    To balance the load, rare tokens share a single-cell column and frequent tokens span many cells.
    """

    words: np.ndarray
    tokens: np.ndarray
    first_tokens: np.ndarray
    first_cells: np.ndarray

    @classmethod
    def of(
        cls,
        word_hashes: np.ndarray,
        counts: np.ndarray,
        oov_token_count: int,
        tokens_per_cell: int,
    ) -> "Lexicon":
        """Build a lexicon from word hashes, their counts, and the total number of byte tokens for OOV words."""
        by_frequency = np.lexsort((word_hashes, -counts))
        word_hashes = word_hashes[by_frequency]
        token_counts = np.append(oov_token_count, counts[by_frequency])
        by_hash = np.argsort(word_hashes)
        cells = np.append(0, token_counts.cumsum()) // tokens_per_cell
        column_starts = np.flatnonzero(run_start_mask(cells[:-1]))
        return cls(
            word_hashes[by_hash],
            (by_hash + _WORD_TOKEN_OFFSET).astype(np.int32),
            np.where(column_starts, column_starts + _WORD_TOKEN_OFFSET - 1, 0),
            np.append(cells[column_starts], cells[-1] + 1).astype(np.int32),
        )

    @property
    def size(self) -> int:
        """The vocabulary size, including special and byte tokens."""
        return _WORD_TOKEN_OFFSET + len(self.words)

    def _tokens(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return token IDs and their row indices. A word with repeat count n is followed by n copies of
        marker n; otherwise repeated words and menu separators would get a lower loss than prose.
        """
        token_ids = _looked_up(
            self.words,
            self.tokens,
            hash_strings(words.distinct).view(np.int64),
            np.int32(0),
        )[words.number]
        oov_idx = np.flatnonzero(token_ids == 0)
        lengths = np.ones_like(token_ids)
        repeat_counts = _count_repeats(words)
        join_args = (pa.scalar(value, words.distinct.type) for value in ("", " "))
        oov_words = pc.binary_join_element_wise(
            words.distinct.take(words.number[oov_idx]), *join_args
        )
        lengths[oov_idx] = column_to_numpy(pc.binary_length(oov_words))
        token_ids = np.repeat(
            np.column_stack([token_ids, repeat_counts]).ravel(),
            np.column_stack([lengths, repeat_counts]).ravel(),
        )
        oov_bytes = np.frombuffer(
            oov_words.buffers()[2] or b"", np.uint8, lengths[oov_idx].sum()
        )
        token_ids[token_ids == 0] = oov_bytes + np.int32(_BYTE_TOKEN_OFFSET)
        return token_ids, np.repeat(words.row, lengths + repeat_counts)

    def trigrams(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the trigram ending at each token and the row index of its text."""
        token_ids, row_idx = self._tokens(words)
        grams = token_ids.astype(np.int64)
        for lag in range(1, ORDER):
            prev_tokens = np.where(row_idx[lag:] == row_idx[:-lag], token_ids[:-lag], 0)
            grams[lag:] |= prev_tokens.astype(np.int64) << (lag * TOKEN_BITS)
        return grams, row_idx

    def cells(self, grams: np.ndarray) -> np.ndarray:
        """Return the cell ID of each trigram."""
        first, middle = (
            suffixes(grams >> position * TOKEN_BITS, 1).astype(np.int32)
            for position in (2, 1)
        )
        tokens_per_column = np.diff(self.first_tokens, append=self.size)
        column, height = (
            np.repeat(values, tokens_per_column)[middle]
            for values in (self.first_cells[:-1], np.diff(self.first_cells))
        )
        return (column + (first + middle) % height).astype(
            np.min_scalar_type(self.first_cells[-1])
        )

    def columns(self, cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the first cell and the height (number of cells) of each cell's column."""
        column_idx = np.searchsorted(self.first_cells, cells, "right") - 1
        return self.first_cells[column_idx], np.diff(self.first_cells)[column_idx]


def suffixes(grams: np.ndarray, order: int) -> np.ndarray:
    """Return the last ``order`` tokens of each n-gram."""
    return grams & ((1 << order * TOKEN_BITS) - 1)


def sum_ngram_counts(
    grams: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct n-grams and the total count of each."""
    sort_idx = np.argsort(grams, kind="stable")
    grams = grams[sort_idx]
    run_starts = np.flatnonzero(run_start_mask(grams))
    return grams[run_starts], np.add.reduceat(counts[sort_idx], run_starts)


def _looked_up(
    keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray, default: float
) -> np.ndarray:
    if not len(keys):
        return np.full(len(query_keys), default)
    idx = np.minimum(np.searchsorted(keys, query_keys), len(keys) - 1)
    return np.where(keys[idx] == query_keys, values[idx], default)


class DiscountedCounts:
    """N-gram counts of one order for a set of contexts, discounted following Chen and Goodman (1998)."""

    def __init__(
        self, order: int, grams: np.ndarray, counts: np.ndarray, discounts: list[float]
    ):
        is_context_start = run_start_mask(grams >> TOKEN_BITS)
        context_starts = np.flatnonzero(is_context_start)
        gram_discounts = np.array([0, *discounts])[np.minimum(counts, len(discounts))]
        context_totals = np.add.reduceat(counts, context_starts)
        self._order = order
        self._grams = grams
        self._contexts = grams[context_starts] >> TOKEN_BITS
        self._direct = (counts - gram_discounts) / context_totals[
            np.cumsum(is_context_start) - 1
        ]
        self._passed_on = (
            np.add.reduceat(gram_discounts, context_starts) / context_totals
        )

    def interpolated(
        self, grams: np.ndarray, lower_order_prob: np.ndarray | float
    ) -> np.ndarray:
        """Return the probability of each n-gram's last token, interpolated with the next lower order."""
        suffix_grams = suffixes(grams, self._order)
        backoff_weights = _looked_up(
            self._contexts, self._passed_on, suffix_grams >> TOKEN_BITS, 1.0
        )
        return (
            _looked_up(self._grams, self._direct, suffix_grams, 0.0)
            + backoff_weights * lower_order_prob
        )
