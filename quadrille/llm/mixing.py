"""Mix sources to target weights by systematic sampling (Madow, 1949), using only DataFrame operations."""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    from_json,
    get,
    lit,
    try_element_at,
    when,
)

from quadrille.functions.sql import double, exprs
from quadrille.llm.corpus import WORD_PATTERN, unwrap_rows, wrap_rows
from quadrille.llm.prefix_sums import prefix_sums
from quadrille.plans.numbering import numbered
from quadrille.plans.skew import join_lookup
from quadrille.plans.staging import checkpoint, stage

WORD_COUNT = f"regexp_count(string(text), r'{WORD_PATTERN}')"

Weights = Mapping[str | None, float] | Sequence[float]


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    values = [
        float(weight)
        for weight in (weights.values() if isinstance(weights, Mapping) else weights)
    ]
    if not values or not all(value >= 0 for value in values):
        raise ValueError("weights must be given, and none may be negative")
    if not isinstance(weights, Mapping):
        ranked_df = numbered(
            sources.selectExpr("*", "source IS NULL AS unnamed"), ["unnamed", "source"]
        )
        return ranked_df.select(
            *sources.columns,
            get(lit(values), (col("pos") - 1) % len(values)).alias("weight"),
        )
    weights_json = json.dumps(
        {source: value for source, value in zip(weights, values) if source is not None}
    )
    weight = try_element_at(
        from_json(lit(weights_json), "map<string, double>"), col("source")
    )
    default_weight = when(
        col("source").isNull(), float(weights.get(None, 0))
    ).otherwise(0.0)
    return sources.withColumn("weight", coalesce(weight, default_weight))


def compute_source_targets(
    sources: DataFrame, weights: Weights, share: float = 1.0, max_repeats: int = 3
) -> DataFrame:
    """Return each ``source`` with its ``source_size`` and its ``target`` size in the mix.

    A budget of ``share`` times the total size is allocated by weight. Each target is capped at ``max_repeats``
    times its source's size, and the excess is redistributed by weight until no target exceeds its cap.
    """
    staged_sources = stage(sources, total="sum(source_size)")
    weighted_df = checkpoint(_with_weights(staged_sources.frame, weights))
    budget = share * (staged_sources.measures["total"] or 0)
    cap_expr = f"{max_repeats} * source_size"
    size_per_weight, prev_num_capped = 0.0, None
    while True:
        is_capped = f"{cap_expr} <= {double(size_per_weight)} * weight"
        agg_exprs = (
            f"count_if({is_capped})",
            f"sum(IF({is_capped}, {cap_expr}, 0))",
            f"sum(IF({is_capped}, 0, exact_weight))",
        )
        exact_weights_df = weighted_df.selectExpr(
            "*", "cast(weight AS decimal(28, 15)) AS exact_weight"
        )
        num_capped, capped_size, uncapped_weight = exact_weights_df.agg(
            *exprs(*agg_exprs)
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            return weighted_df.selectExpr(
                "source",
                "source_size",
                f"least({cap_expr}, {double(size_per_weight)} * weight) AS target",
            )
        size_per_weight = max(
            size_per_weight, (budget - capped_size) / float(uncapped_weight)
        )
        prev_num_capped = num_capped


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
    size: str = WORD_COUNT,
) -> DataFrame:
    """Return the documents with their ``size``, their source's ``source_size`` and ``target``, and
    the number of ``copies`` to include in the mix, from 0 to ``max_repeats``.

    ``weights`` maps each ``source`` to its weight; unlisted sources get 0. A sequence of weights
    is assigned cyclically to the sources in code point order. Null is treated as a regular source
    and sorts last. ``size`` is a SQL expression that defaults to the word count. A null size counts
    as 0, and sources with a total size of 0 are not sampled.

    Each document's expected number of copies is ``target / source_size``. These values are summed
    cumulatively within each source from a random offset, and a document gets one copy per integer
    its interval crosses. Documents are ordered by size, so each source deviates from its target by
    less than its largest document. The result depends on the seed and the rows, not on partitioning.
    Duplicate rows are sampled as separate documents.
    """
    if share < 0 or max_repeats < 1:
        raise ValueError(
            "share may not be negative, and max_repeats must be at least 1"
        )
    wrapped_df = wrap_rows(
        docs,
        "struct(string(source) AS source) AS series",
        f"greatest(bigint({size}), 0) AS size",
    )
    sources = wrapped_df.groupBy("series.source").agg(
        *exprs("sum(size) AS source_size")
    )
    targets = compute_source_targets(sources, weights, share, max_repeats).selectExpr(
        "struct(source) AS series",
        "source_size",
        "target",
        # Use decimals so that sums are exact and independent of order.
        "cast(coalesce(try_divide(target, source_size), 0) AS decimal(18, 12)) AS amount",
    )
    sort_key_expr = f"struct(size, xxhash64({seed}, row.doc_id) AS lot, xxhash64(string(row)) AS content) AS place"
    cumulative_df = prefix_sums(
        join_lookup(wrapped_df, targets, ["series"]).selectExpr("*", sort_key_expr)
    ).rows
    offset_expr = f"pmod(xxhash64({seed}, series), 1000000000000) * 0.000000000001"
    start_expr = f"cast(amount_before AS decimal(30, 12)) + cast({offset_expr} AS decimal(12, 12))"
    sampled_df = cumulative_df.selectExpr(
        "*", f"int(floor({start_expr} + amount) - floor({start_expr})) AS copies"
    )
    return unwrap_rows(sampled_df, "size", "source_size", "target", "copies")


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
    size: str = WORD_COUNT,
) -> DataFrame:
    """Return each document unchanged, once per copy assigned by ``plan_mix``."""
    wrapped_df = docs.selectExpr(
        "doc_id", "source", f"{size} AS size", "struct(*) AS document"
    )
    plan_df = plan_mix(wrapped_df, weights, share, max_repeats, seed, "size")
    return plan_df.selectExpr("document", "explode(array_repeat(0, copies))").select(
        "document.*"
    )
