"""Bottom-k sketches of word shingles (Broder, 1997), implemented entirely as SQL expressions.

A sketch is the sorted array of a set's ``k`` smallest distinct hashes. Sketches can be merged to get
the sketch of a union. Sketches that are merged or compared must be built with the same ``k``.
Estimates are exact for sets of fewer than ``k`` shingles; otherwise the error is about ``1/sqrt(k)``.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    explode_outer,
    expr,
    get,
    greatest,
    least,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from quadrille.llm.corpus import TEXT_EXPR, WORD_PATTERN

SKETCH_SIZE = 64
SHINGLE_WORDS = 5
# Long texts are sketched in chunks of this many shingles to avoid sorting large arrays.
_PART_SHINGLES = 4096


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row however often it is referenced."""
    return transform(array(value), lambda x: func(x))[0]


def _bottom_k(hashes: Column, k: int) -> Column:
    return F.slice(sort_array(array_distinct(hashes)), 1, k)


def union_sketch(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Return the sketch of the union of two sets."""
    return _bottom_k(concat(left, right), k)


def text_sketch(
    text: Column, k: int = SKETCH_SIZE, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Build the sketch of a text's lowercased word shingles.

    Text shorter than a shingle counts as one shingle. Null text or text with no words has an empty sketch.
    """
    if k < 2 or shingle_words < 1:
        raise ValueError(
            "a sketch needs at least two hashes, and a shingle at least one word"
        )
    empty = array().cast("array<bigint>")

    def build_sketch(word_hashes: Column) -> Column:
        last_start = greatest(size(word_hashes) - shingle_words, lit(0))

        def hash_shingles(chunk_start: Column) -> Column:
            starts = sequence(
                chunk_start, least(chunk_start + _PART_SHINGLES - 1, last_start)
            )
            return transform(
                starts,
                lambda i: xxhash64(
                    *(get(word_hashes, i + j) for j in range(shingle_words))
                ),
            )

        chunk_starts = sequence(lit(0), last_start, lit(_PART_SHINGLES))
        merged = aggregate(
            chunk_starts,
            empty,
            lambda acc, start: union_sketch(acc, hash_shingles(start), k),
        )
        return when(size(word_hashes) > 0, merged).otherwise(empty)

    words = regexp_extract_all(lower(text), lit(WORD_PATTERN), 0)
    return _bind_once(transform(words, lambda word: xxhash64(word)), build_sketch)


def resemblance(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the Jaccard similarity of two sets, returning 1 if both are empty."""
    intersection = array_intersect(left, right)
    similarity = _bind_once(
        union_sketch(left, right, k),
        lambda union: _overlap_fraction(union, intersection),
    )
    return coalesce(similarity, lit(1.0))


def _overlap_fraction(sample: Column, hashes: Column) -> Column:
    return try_divide(size(array_intersect(sample, hashes)), size(sample))


def containment(query: Column, reference: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the fraction of the query set contained in the reference set, returning 1 for an empty query.

    Only hashes up to the reference sketch's maximum can be tested for membership. The estimate is null
    if there are none, as happens when the reference set is far more than ``k`` times as large.
    """
    in_range = F.filter(
        query, lambda value: (size(reference) < k) | (value <= get(reference, k - 1))
    )
    return when(size(query) == 0, 1.0).otherwise(
        _bind_once(in_range, lambda sample: _overlap_fraction(sample, reference))
    )


def distinct_count(sketch: Column, k: int = SKETCH_SIZE) -> Column:
    """Return an unbiased estimate of the set's cardinality (Beyer et al., SIGMOD 2007)."""
    hash_fraction = get(sketch, k - 1) / 2.0**64 + 0.5
    return when(size(sketch) < k, size(sketch).cast("double")).otherwise(
        try_divide(lit(k - 1), hash_fraction)
    )


def sketch_to_hex(sketch: Column) -> Column:
    """Encode a sketch as a string with 16 hex digits per hash."""
    return lower(
        array_join(transform(sketch, lambda value: lpad(F.hex(value), 16, "0")), "")
    )


def sketch_documents(
    docs: DataFrame, k: int = SKETCH_SIZE, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return each document's ``doc_id``, ``sketch`` and estimated distinct ``n_shingles``, without a shuffle."""
    sketched = docs.select(
        "doc_id", text_sketch(expr(TEXT_EXPR), k, shingle_words).alias("sketch")
    )
    return sketched.withColumn("n_shingles", distinct_count(col("sketch"), k))


def merge_sketches(
    sketches: DataFrame, keys: Sequence[str], k: int = SKETCH_SIZE
) -> DataFrame:
    """Merge sketches into one ``sketch`` per key, for example across all documents from a source.

    Null keys form their own group, and null sketches are treated as empty. Each task emits at most
    ``k`` hashes per key, so a key may have any number of input sketches.
    """
    hashes = sketches.select(
        struct(*keys).alias("key"), explode_outer("sketch").alias("hash")
    ).distinct()
    rank = row_number().over(Window.partitionBy("key").orderBy(asc_nulls_last("hash")))
    min_hashes = hashes.withColumn("rank", rank).filter(col("rank") <= k)
    return (
        min_hashes.groupBy("key")
        .agg(sort_array(collect_list("hash")).alias("sketch"))
        .select("key.*", "sketch")
    )
