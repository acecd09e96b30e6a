"""Near-duplicate document detection with SimHash (Charikar, STOC 2002).

Text is split into words on ASCII whitespace, with A-Z lowercased. A shingle is ``shingle_words``
consecutive words joined by spaces, or all the words if there are fewer. A fingerprint bit is set
if it is set in the XXH64 hash of more than half the shingles, counting duplicates. Texts with no
words have fingerprint 0, which is matched like any other fingerprint.
"""

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh64_intdigest

from quadrille.functions.sql import exprs
from quadrille.llm.batches import (
    Columns,
    map_batches,
    column_to_numpy,
    iter_text_blocks,
)
from quadrille.llm.corpus import (
    DOC_KEY,
    DOC_KEY_TYPE,
    TEXT_EXPR,
    unwrap_rows,
    without,
    wrap_rows,
)
from quadrille.llm.vantage import spanning_links
from quadrille.operators.graph import connected_components
from quadrille.plans.skew import join_lookup, salted_join
from quadrille.plans.staging import checkpoint, stage, stage_as_table

_SEED = 42
_SPACE = re.compile(rb"\s")
_PIECE_BYTES = 1 << 18


def _shingle_hashes(text: bytes, shingle_words: int) -> Iterator[np.ndarray]:
    """Yield the hashes of all shingles, processing the text in chunks."""
    words, start, is_short = [], 0, True
    while start < len(text):
        end = (
            space.end()
            if (space := _SPACE.search(text, start + _PIECE_BYTES))
            else len(text)
        )
        words += text[start:end].lower().split()
        start = end
        if (count := len(words) - shingle_words + 1) > 0:
            shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
            yield np.fromiter(
                map(xxh64_intdigest, shingles, repeat(_SEED)), np.uint64, count
            )
            words, is_short = words[count:], False
    if is_short and words:
        yield np.array([xxh64_intdigest(b" ".join(words), _SEED)], np.uint64)


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the SimHash of UTF-8 text as a signed 64-bit integer."""
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    for hashes in _shingle_hashes(text, shingle_words):
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        num_shingles += len(hashes)
    return int(np.packbits(2 * bit_counts > num_shingles).view(np.int64)[0])


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``doc`` key, ``fingerprint``, and its component's minimum key as ``leader``."""
    if shingle_words < 1 or not 0 <= max_distance <= 64:
        raise ValueError(
            "a shingle needs at least one word, and a distance lies between 0 and 64"
        )

    def compute_fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for block in iter_text_blocks(batches):
            fingerprints = [
                fingerprint(text, shingle_words)
                for text in column_to_numpy(block["text"])
            ]
            yield {"doc": block["doc"], "fingerprint": fingerprints}

    texts = docs.selectExpr(f"{DOC_KEY} AS doc", f"binary({TEXT_EXPR}) AS text")
    doc_fingerprints = stage_as_table(
        map_batches(
            texts, compute_fingerprints, f"doc {DOC_KEY_TYPE}, fingerprint bigint"
        )
    ).frame
    # Deduplicate fingerprints before the search, preferring documents with a non-null id as representatives.
    min_doc_expr = "min(struct(doc.doc_id IS NULL AS unnamed, doc)) AS least"
    distinct = stage_as_table(
        doc_fingerprints.groupBy("fingerprint").agg(
            *exprs(min_doc_expr, "count(*) AS copies")
        )
    ).frame
    components = connected_components(
        spanning_links(distinct.select("fingerprint"), max_distance)
    )
    duplicates = checkpoint(
        distinct.join(
            components.selectExpr("node AS fingerprint", "component"),
            "fingerprint",
            "left",
        )
        .filter("copies > 1 OR component IS NOT NULL")
        .selectExpr(
            "fingerprint", "least", "coalesce(component, fingerprint) AS component"
        )
    )
    leaders = duplicates.groupBy("component").agg(*exprs("min(least).doc AS leader"))
    leader_lookup = join_lookup(
        duplicates.select("fingerprint", "component"), leaders, ["component"]
    ).drop("component")
    return salted_join(
        doc_fingerprints, leader_lookup, ["fingerprint"], "left"
    ).selectExpr("doc", "fingerprint", "coalesce(leader, doc) AS leader")


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each document's ``doc_id``, ``fingerprint`` and ``component_id``.

    Fingerprints are linked if their Hamming distance is at most ``max_distance``. ``component_id`` is
    the minimum id in the connected component, and is null only if all of the component's ids are null.
    """
    groups = _assign_components(docs, shingle_words, max_distance)
    return groups.selectExpr(
        "doc.doc_id", "fingerprint", "leader.doc_id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row per group from ``near_duplicate_groups``: the row with the minimum id,
    with ties broken by content hash."""
    groups = _assign_components(docs, shingle_words, max_distance)
    duplicate_keys = stage(
        groups.groupBy("doc", *exprs("doc = leader AS leads"))
        .count()
        .filter("count > 1 OR NOT leads"),
        repeated="count_if(leads)",
    )
    unique_docs = without(docs, duplicate_keys.frame)
    if not duplicate_keys.measures["repeated"]:
        return unique_docs
    duplicate_leaders = join_lookup(
        wrap_rows(docs, f"{DOC_KEY} AS doc"),
        duplicate_keys.frame.filter("leads").select("doc"),
        ["doc"],
        "left_semi",
    )
    return unique_docs.union(
        unwrap_rows(
            duplicate_leaders.groupBy("doc").agg(
                *exprs("min_by(row, xxhash64(string(row))) AS row")
            )
        )
    )
