"""Compare documents with their revisions and with each other using bottom-k sketches.

Implemented entirely with DataFrame operations.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    from_json,
    get,
    lead,
    lit,
    percentile_approx,
    xxhash64,
)

from quadrille.functions.sql import exprs
from quadrille.llm.corpus import TEXT_EXPR
from quadrille.llm.prefix_sums import count_boundaries_below
from quadrille.llm.sketches import (
    containment,
    distinct_count,
    resemblance,
    sketch_to_hex,
    text_sketch,
)
from quadrille.plans.limits import Limits

_MIN_ID = -(1 << 63)
_RANGES_PER_PARTITION = 8


def _array_literal(ids: list[int]) -> Column:
    return from_json(lit(str(ids)), "array<bigint>")


def _partition_by_id_range(docs: DataFrame) -> DataFrame:
    """Assign documents to id ranges. Rows with a range's maximum id are also copied to the end of the
    next range as overlap rows (``guest = 1``), wrapping around from the highest range to the lowest.
    """
    num_ranges = _RANGES_PER_PARTITION * Limits(docs.sparkSession).partitions
    ranked = docs.selectExpr(
        "doc_id",
        f"{TEXT_EXPR} AS text",
        f"coalesce(bigint(doc_id), {_MIN_ID}L) AS rank",
    )
    probabilities = lit([i / num_ranges for i in range(1, num_ranges)])
    quantiles = (
        ranked.agg(percentile_approx("rank", probabilities, 10 * num_ranges)).first()[0]
        or []
    )
    # Quantiles are computed as doubles, so they may not match actual ids.
    approx_ranges = ranked.groupBy(
        count_boundaries_below(
            col("rank"), _array_literal(quantiles), len(quantiles)
        ).alias("range")
    )
    max_ids = sorted(
        max_id for _, max_id in approx_ranges.agg(F.max("rank")).collect()
    ) or [0]
    explode_expr = f"posexplode(IF(rank = top, array(own, (own + 1) % {len(max_ids)}), array(own))) AS (guest, range)"
    return (
        ranked.withColumn(
            "own",
            count_boundaries_below(col("rank"), _array_literal(max_ids), len(max_ids)),
        )
        .withColumn("top", get(_array_literal(max_ids), "own"))
        .selectExpr("doc_id", "text", "rank", explode_expr)
    )


def with_next_document(docs: DataFrame) -> DataFrame:
    """Return each document's ``doc_id``, ``text`` and ``sketch``, plus the ``next_text`` and ``next_sketch``
    of the next document by descending id. The order wraps around, so a single document pairs with itself.

    Null ids sort last, and ties are broken by text hash. Null text is treated as empty, other columns
    are ignored, and empty input returns no rows. The texts are shuffled once.
    """
    window = Window.partitionBy("range").orderBy(
        "guest", desc("rank"), xxhash64("text")
    )
    return (
        _partition_by_id_range(docs)
        .repartition(Limits(docs.sparkSession).partitions, "range")
        .withColumn("sketch", text_sketch(col("text")))
        .withColumns(
            {
                "next_text": lead("text").over(window),
                "next_sketch": lead("sketch").over(window),
            }
        )
        .filter("guest = 0")
        .select("doc_id", "text", "sketch", "next_text", "next_sketch")
    )


def compare_revisions(paired_docs: DataFrame, edited_text: Column) -> DataFrame:
    """Fingerprint and compare the original text and ``edited_text`` for each row of ``with_next_document``.

    ``near_edited`` is their Jaccard similarity, and ``near_next``, the similarity to the next document,
    is a chance baseline. ``share_in_edited`` is the fraction of the original's ``n_shingles`` retained
    by the edit. Null edited text is treated as empty.
    """
    sketch = col("sketch")
    edited_sketch = col("edited_sketch")
    return (
        paired_docs.withColumn("edited", coalesce(edited_text, lit("")))
        .withColumn("edited_sketch", text_sketch(col("edited")))
        .select(
            *exprs(
                "doc_id",
                "bigint(length(text)) AS n_chars",
                "sha2(edited, 256) AS edited_sha256",
            ),
            sketch_to_hex(sketch).alias("fingerprint"),
            sketch_to_hex(edited_sketch).alias("edited_fingerprint"),
            resemblance(sketch, edited_sketch).alias("near_edited"),
            resemblance(sketch, col("next_sketch")).alias("near_next"),
            containment(sketch, edited_sketch).alias("share_in_edited"),
            distinct_count(sketch).alias("n_shingles"),
        )
    )
