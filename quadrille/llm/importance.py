"""Importance resampling: select the documents that best match a target corpus (Xie et al., 2023).

Word n-grams are hashed into a fixed number of buckets. Each bucket gets the log ratio of its frequency
in the target to its frequency in the source corpus, and a document's weight is the sum of its features'
log ratios, looked up in a single array. Adding Gumbel noise to the weights and taking the top scores
samples without replacement. Log ratios, weights and noise are integers in thousandths of a nat, so
results do not depend on summation order.

The texts are read twice and never shuffled; only the scores are sorted.
"""

import math
import string
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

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
from quadrille.llm.corpus import (
    DOC_KEY,
    DOC_KEY_TYPE,
    TEXT_EXPR,
    unwrap_rows,
    wrap_rows,
)
from quadrille.llm.regular_sort import exact_ranks
from quadrille.plans.concurrency import run_concurrently
from quadrille.plans.skew import join_lookup
from quadrille.plans.staging import stage_as_table

_UNITS_PER_NAT = 1000
_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_NORMALIZATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + _SEPARATORS,
    string.ascii_lowercase.encode() + b" " * len(_SEPARATORS),
)


@dataclass(frozen=True)
class HashedNgramFeatures:
    """N-gram features of ``shortest`` to ``longest`` words, joined by spaces and hashed with CRC-32.

    Text is split on non-alphanumeric ASCII characters, and only ASCII letters are lowercased.
    """

    shortest: int = 1
    longest: int = 1
    buckets: int = 10_000

    def __post_init__(self):
        if not 1 <= self.shortest <= self.longest or not 1 <= self.buckets <= 1 << 22:
            raise ValueError(
                "features need at least one word, and from 1 to 4,194,304 buckets"
            )

    def _buckets(self, ngrams: pa.Array) -> np.ndarray:
        return (
            np.fromiter(
                map(zlib.crc32, column_to_numpy(ngrams.cast(pa.large_binary()))),
                np.int64,
                len(ngrams),
            )
            % self.buckets
        )

    def of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the bucket and source row index of each feature, and the word count of each text."""
        normalized = [
            text.translate(_NORMALIZATION_TABLE)
            for text in column_to_numpy(texts.cast(pa.large_binary()))
        ]
        vocab, word_ids, row_indices = split_words(
            pa.array(normalized, pa.large_binary()).view(pa.large_string())
        )
        buckets, feature_rows = [], []
        for length in range(self.shortest, self.longest + 1):
            if length == 1:
                buckets.append(self._buckets(vocab)[word_ids])
                feature_rows.append(row_indices)
                continue
            starts = np.flatnonzero(
                row_indices[length - 1 :] == row_indices[: 1 - length]
            )
            words = (vocab.take(word_ids[starts + offset]) for offset in range(length))
            buckets.append(
                self._buckets(
                    pc.binary_join_element_wise(*words, pa.scalar(" ", vocab.type))
                )
            )
            feature_rows.append(row_indices[starts])
        return (
            np.concatenate(buckets),
            np.concatenate(feature_rows),
            np.bincount(row_indices, minlength=len(texts)),
        )


def _count_features_by_bucket(
    texts: DataFrame, features: HashedNgramFeatures
) -> np.ndarray:
    """Count the features in each bucket across all texts. Each task pre-aggregates to one count per bucket."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = np.zeros(features.buckets, np.int64)
        for block in iter_text_blocks(batches):
            counts += np.bincount(
                features.of(block["text"])[0], minlength=features.buckets
            )
        yield {"bucket": np.flatnonzero(counts), "count": counts[counts > 0]}

    partial_counts = map_batches(
        texts.selectExpr(f"{TEXT_EXPR} AS text"),
        count_partition,
        "bucket bigint, count bigint",
    )
    buckets, totals = partial_counts.groupBy("bucket").sum("count").toArrow().columns
    counts = np.zeros(features.buckets, np.int64)
    counts[buckets.to_numpy()] = totals.to_numpy()
    return counts


def compute_bucket_log_ratios(
    docs: DataFrame,
    target: DataFrame,
    features: HashedNgramFeatures = HashedNgramFeatures(),
) -> np.ndarray:
    """Return the log ratio of each bucket's relative frequency in the target ``text`` to that in the
    documents, with add-one smoothing, in thousandths of a nat and rounded down."""
    source_counts, target_counts = run_concurrently(
        docs.sparkSession,
        lambda: _count_features_by_bucket(docs, features) + 1,
        lambda: _count_features_by_bucket(target, features) + 1,
    )
    ratios = (
        target_counts
        * float(source_counts.sum())
        / (source_counts * float(target_counts.sum()))
    )
    return np.floor(_UNITS_PER_NAT * np.log(ratios)).astype(np.int64)


def _compute_weights(
    docs: DataFrame, log_ratios: np.ndarray, features: HashedNgramFeatures
) -> DataFrame:
    def sum_log_ratios(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for block in iter_text_blocks(batches):
            buckets, row_indices, word_counts = features.of(block["text"])
            weights = np.zeros(block.num_rows, np.int64)
            np.add.at(weights, row_indices, log_ratios[buckets])
            feature_counts = np.bincount(row_indices, minlength=block.num_rows)
            yield {
                "doc": block["doc"],
                "n_words": word_counts,
                "n_features": feature_counts,
                "weight": weights,
            }

    texts = docs.selectExpr(f"{DOC_KEY} AS doc", f"{TEXT_EXPR} AS text")
    return map_batches(
        texts,
        sum_log_ratios,
        f"doc {DOC_KEY_TYPE}, n_words bigint, n_features bigint, weight bigint",
    )


@dataclass(frozen=True)
class SamplingConfig:
    """Configuration for sampling ``percent`` of the documents with at least ``min_words`` words, rounded down."""

    percent: float = 10
    min_words: int = 20
    seed: int = 0

    def __post_init__(self):
        if not 0 <= self.percent <= 100:
            raise ValueError("the share to draw must lie between 0 and 100 percent")

    @property
    def noise(self) -> str:
        """SQL expression for deterministic Gumbel noise, derived only from the seed and the document id."""
        hash_prefix_expr = (
            f"left(sha2('{self.seed}:' || coalesce(string(doc.doc_id), ''), 256), 8)"
        )
        return f"floor(-{_UNITS_PER_NAT} * ln(-ln((bigint(conv({hash_prefix_expr}, 16, 10)) + 0.5D) / {1 << 32})))"


def _rank_documents(
    docs: DataFrame,
    target: DataFrame,
    config: SamplingConfig,
    features: HashedNgramFeatures,
) -> DataFrame:
    weighted = _compute_weights(
        docs, compute_bucket_log_ratios(docs, target, features), features
    )
    is_eligible = f"n_words >= {config.min_words}"
    scored = stage_as_table(
        weighted.selectExpr("*", f"weight + {config.noise} AS score"),
        n=f"count_if({is_eligible})",
    )
    sample_size = math.floor(Fraction(str(config.percent)) * scored.measures["n"] / 100)
    return (
        exact_ranks(
            scored.frame.filter(is_eligible),
            ["-score", "doc.doc_id IS NULL", "doc.doc_id", "doc.digest"],
        )
        .selectExpr("* EXCEPT (rank)", f"IF(rank <= {sample_size}, rank, NULL) AS rank")
        .unionByName(
            scored.frame.filter(f"NOT {is_eligible}"), allowMissingColumns=True
        )
    )


def score_importance(
    docs: DataFrame,
    target: DataFrame,
    config: SamplingConfig = SamplingConfig(),
    features: HashedNgramFeatures = HashedNgramFeatures(),
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` (null if not sampled).

    ``target`` holds the ``text`` that the sample should resemble; if it is empty, the target distribution
    is uniform over the buckets. The highest score has rank 1, and ties go to the smaller id, nulls last.
    Null or empty text has no features and weight 0. Duplicate rows count separately and get consecutive ranks.
    """
    return _rank_documents(docs, target, config, features).select(
        "doc.doc_id", "n_features", "weight", "score", "rank"
    )


def resample(
    docs: DataFrame,
    target: DataFrame,
    config: SamplingConfig = SamplingConfig(),
    features: HashedNgramFeatures = HashedNgramFeatures(),
) -> DataFrame:
    """Return the documents sampled by ``score_importance``. Rows with the same id and text are kept or dropped together."""
    sampled_keys = (
        _rank_documents(docs, target, config, features)
        .filter("rank IS NOT NULL")
        .select("doc")
        .distinct()
    )
    return unwrap_rows(
        join_lookup(
            wrap_rows(docs, f"{DOC_KEY} AS doc"), sampled_keys, ["doc"], "left_semi"
        )
    )
