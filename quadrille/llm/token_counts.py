"""Exact token counts for texts of any length, computed by encoding and splicing overlapping chunks.

A tokenizer needs about 100 times a text's size in memory, so large texts are encoded in chunks.
Tokens at the edges of a chunk may be wrong, but each pre-token is encoded independently. Once two
chunks start a pre-token at the same character, the later chunk is therefore correct from that
point on. Such a boundary is accepted if the complete pre-tokens on both sides of it have the same
IDs and offsets in both chunks, and are far enough from the chunk edges.
"""

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from quadrille.llm.batches import (
    Columns,
    map_batches,
    column_to_numpy,
    split_words,
    iter_text_blocks,
)
from quadrille.llm.corpus import TEXT_EXPR
from quadrille.llm.encoders import Encoder, TokenizerFile, Tokens

_MAX_CACHED_WORDS = 2_000_000
_MAX_CACHED_WORD_LENGTH = 32
_WORD_BATCH_SIZE = 1024
_SPACING_PROBE = " One  two\tthree's\n\n4 5,\r\n- (six) \u00e9 \u0301 . "


def _encode_chunk(encoder: Encoder, text: str, start: int, end: int) -> Tokens:
    ids, starts, is_boundary = encoder.tokens(text[start:end])
    # One character can expand to several pre-tokens, and an offset cannot point inside a character.
    return Tokens(ids, starts + start, is_boundary & (np.diff(starts, prepend=-1) > 0))


def _stable_boundary(
    left: Tokens, right: Tokens, low: int, high: int
) -> tuple[int, int] | None:
    """Return each chunk's token index at a verified shared boundary within offsets ``[low, high]``, or None."""
    left_idx, right_idx = (
        np.flatnonzero(t.opens & (low <= t.starts) & (t.starts <= high))
        for t in (left, right)
    )
    _, left_matches, right_matches = np.intersect1d(
        left.starts[left_idx], right.starts[right_idx], return_indices=True
    )
    left_idx = left_idx[left_matches]
    right_idx = right_idx[right_matches]
    for i in range(1, len(left_idx) - 1):
        left_span, right_span = slice(left_idx[i - 1], left_idx[i + 1]), slice(
            right_idx[i - 1], right_idx[i + 1]
        )
        if all(
            np.array_equal(a[left_span], b[right_span]) for a, b in zip(left, right)
        ):
            return left_idx[i], right_idx[i]
    return None


def spliced_ids(
    encoder: Encoder, text: str, chunk_chars: int, overlap_chars: int
) -> Iterator[np.ndarray]:
    """Yield the token IDs of the full text, one chunk at a time.

    If two chunks share no stable boundary, their overlap is doubled until they do, or until the
    earlier chunk reaches the end of the text. Only an oversized pre-token is ever encoded unchunked.
    """
    start, end, first_token = 0, chunk_chars, 0
    left = _encode_chunk(encoder, text, start, end)
    next_start = end - overlap_chars
    while end < len(text):
        next_end = end + chunk_chars - overlap_chars
        right = _encode_chunk(encoder, text, next_start, next_end)
        if boundary := _stable_boundary(
            left, right, next_start + encoder.margin, end - encoder.margin
        ):
            yield left.ids[first_token : boundary[0]]
            left = right
            start = next_start
            end = next_end
            first_token = boundary[1]
            next_start = end - overlap_chars
        else:
            end += end - next_start
            left = _encode_chunk(encoder, text, start, end)
    yield left.ids[first_token:]


def _count_tokens_by_word(
    encoder: Encoder, cache: dict[str, int], texts: pa.Array
) -> np.ndarray:
    """Count each text's tokens by summing per-word counts, memoized in the size-bounded ``cache``."""
    words = split_words(texts)
    distinct = column_to_numpy(words.distinct)
    counts = np.fromiter(map(cache.get, distinct, repeat(-1)), np.int64, len(distinct))
    misses = np.flatnonzero(counts < 0)
    for batch in np.array_split(misses, len(misses) // _WORD_BATCH_SIZE + 1):
        counts[batch] = encoder.counts(distinct[batch].tolist())
    misses = misses[
        column_to_numpy(pc.utf8_length(words.distinct))[misses]
        <= _MAX_CACHED_WORD_LENGTH
    ]
    if len(cache) + len(misses) > _MAX_CACHED_WORDS:
        cache.clear()
    cache.update(zip(distinct[misses], counts[misses].tolist()))
    return np.bincount(words.row, counts[words.number], len(texts))


def _ignores_spacing(encoder: Encoder) -> bool:
    per_word_ids = np.concatenate(
        [encoder.tokens(word).ids for word in _SPACING_PROBE.split()]
    )
    return np.array_equal(encoder.tokens(_SPACING_PROBE).ids, per_word_ids)


def count_tokens(
    docs: DataFrame,
    tokenizer: str,
    chunk_chars: int = 32_768,
    overlap_chars: int = 512,
    drops_spaces: bool = False,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens`` and ``n_chunks`` (chunks spliced) for each document.

    ``tokenizer`` is the path to a ``.json`` or ``.model`` file on the driver. Counts match encoding
    the whole text at once, without added special tokens, truncation or padding. Null and empty
    texts have zero bytes and zero tokens. No shuffle is required.

    Set ``drops_spaces`` if the tokenizer splits on all whitespace and discards it. Texts that fit
    in one chunk then reuse cached per-word counts, which is several times faster. Raises
    ValueError if a probe text shows that the tokenizer does not behave this way.
    """
    if not 0 < 2 * overlap_chars <= chunk_chars:
        raise ValueError("the overlap must be positive and at most half a chunk")
    file = TokenizerFile.read(tokenizer)
    if drops_spaces and not _ignores_spacing(file.encoder()):
        raise ValueError(f"{tokenizer} does not drop white space")
    # Each worker process keeps its copy of a broadcast variable, so the word cache is reused across tasks.
    tokenizer_bc, cache_bc = map(
        docs.sparkSession.sparkContext.broadcast, (tuple(file), {})
    )

    def count_partition_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        encoder = TokenizerFile(*tokenizer_bc.value).encoder()
        for block in iter_text_blocks(batches):
            texts = block["text"]
            is_short = column_to_numpy(pc.utf8_length(texts)) <= chunk_chars
            n_tokens, n_chunks, short_texts = (
                np.zeros(len(is_short), np.int64),
                np.ones(len(is_short), np.int32),
                texts.filter(is_short),
            )
            if drops_spaces:
                n_tokens[is_short] = _count_tokens_by_word(
                    encoder, cache_bc.value, short_texts
                )
            else:
                n_tokens[is_short] = [
                    encoder.counts([text])[0] for text in column_to_numpy(short_texts)
                ]
            for row in np.flatnonzero(~is_short):
                sizes = [
                    len(ids)
                    for ids in spliced_ids(
                        encoder, texts[row].as_py(), chunk_chars, overlap_chars
                    )
                ]
                n_tokens[row], n_chunks[row] = sum(sizes), len(sizes)
            n_bytes = pc.binary_length(texts)
            yield {
                "doc_id": block["doc_id"],
                "n_bytes": n_bytes,
                "n_tokens": n_tokens,
                "n_chunks": n_chunks,
            }

    texts = docs.selectExpr("bigint(doc_id) AS doc_id", f"{TEXT_EXPR} AS text")
    return map_batches(
        texts,
        count_partition_tokens,
        "doc_id bigint, n_bytes bigint, n_tokens bigint, n_chunks int",
    )
