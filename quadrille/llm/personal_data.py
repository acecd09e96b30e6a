"""Detect and mask PII using regex patterns and a context-aware skip-chain conditional random field (CRF)."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from quadrille.llm.batches import (
    Columns,
    map_batches,
    column_to_numpy,
    iter_text_blocks,
)
from quadrille.llm.corpus import TEXT_EXPR
from quadrille.llm.pii_examples import generate_synthetic_examples
from quadrille.llm.pii_patterns import KINDS, Span
from quadrille.llm.pii_tagger import Tagger

_PASSAGE_CHARS = 300
_BLOCK_BYTES = 1 << 20
_SPANS_TYPE = "array<struct<kind: string, start: int, end: int, by_pattern: boolean>>"


def fit_tagger(docs: DataFrame, examples: int = 3000, seed: int = 0) -> Tagger:
    """Fit a tagger for an unannotated corpus. Training runs on the driver.

    Samples ``examples`` passages of 300 characters from across the corpus by hash and injects
    synthetic PII into them. If annotated texts are available, call ``Tagger.fit`` instead.
    """
    start_expr = (
        f"int(pmod(xxhash64(text), greatest(length(text) - {_PASSAGE_CHARS}, 1))) + 1"
    )
    sample_df = (
        docs.selectExpr(f"{TEXT_EXPR} AS text")
        .filter(f"pmod(xxhash64({seed}, text), {docs.count() + 1}) < {2 * examples}")
        .selectExpr(f"substring(text, {start_expr}, {_PASSAGE_CHARS}) AS passage")
        .distinct()
        .orderBy(xxhash64("passage"))
        .limit(examples)
    )
    return Tagger.fit(
        generate_synthetic_examples(
            [row.passage for row in sample_df.collect()], examples, seed
        )
    )


def _combine_spans(
    pattern_spans: list[Span], crf_spans: list[Span]
) -> list[tuple[str, int, int, bool]]:
    spans = [(*span, True) for span in pattern_spans] + [
        (*span, False) for span in crf_spans
    ]
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0])))


def _mask_spans(text: str, spans: list[tuple[str, int, int, bool]]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]


def find_personal_data(
    docs: DataFrame, tagger: Tagger, masked: bool = False
) -> DataFrame:
    """Return each document's ``doc_id`` and PII ``spans``. If ``masked`` is set, also return its
    ``text`` with the spans replaced by placeholders such as ``[NAME]``.

    A span has a ``kind``, a ``start`` and an exclusive ``end`` in code points. Emails, IPv4 addresses,
    card numbers and international phone numbers are always detected ``by_pattern``, and spans of
    different kinds may overlap. The CRF adds names, usernames, secret keys and numbers identifiable
    only from context, along with their other mentions in the document. Spans are sorted by start,
    then by kind in ``KINDS`` order. Null or empty text has no spans. Texts are tagged the same way
    regardless of length, with mentions linked across the whole document. No shuffle is required.
    """

    def tag_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for block in iter_text_blocks(batches, _BLOCK_BYTES):
            texts = column_to_numpy(block["text"]).tolist()
            spans = [_combine_spans(*detections) for detections in tagger.tag(texts)]
            columns = {"doc_id": block["doc_id"], "spans": spans}
            yield (
                columns | {"text": list(map(_mask_spans, texts, spans))}
                if masked
                else columns
            )

    texts_df = docs.selectExpr("bigint(doc_id) AS doc_id", f"{TEXT_EXPR} AS text")
    return map_batches(
        texts_df,
        tag_batches,
        f"doc_id bigint, spans {_SPANS_TYPE}" + ", text string" * masked,
    )
