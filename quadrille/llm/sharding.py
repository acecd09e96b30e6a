"""Assign documents to contiguous, size-balanced shards using a prefix sum of their byte sizes."""

from pyspark.sql import DataFrame

from quadrille.functions.sql import exprs
from quadrille.llm.corpus import unwrap_rows, wrap_rows
from quadrille.llm.prefix_sums import prefix_sums
from quadrille.plans.skew import join_lookup

# Stored size of a document: its text plus an eight-byte id.
STORED_BYTES = "coalesce(octet_length(string(text)), 0) + 8L"


def assign_shards(
    docs: DataFrame, num_shards: int, size: str = STORED_BYTES, order_by: str = "doc_id"
) -> DataFrame:
    """Add each document's ``size``, 0-based ``shard``, and 0-based ``slot`` within that shard.

    Documents are sorted by ``order_by`` and their cumulative size is split into equal ranges. Each
    goes to the shard containing its midpoint, so no shard deviates from the target size by more than
    the largest document. A shard can be empty only if a document exceeds the target size.

    ``size`` and ``order_by`` are SQL expressions. Null or negative sizes count as 0, null sort keys
    come first, and ties are broken by row hash. Duplicate rows each get their own slot.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    rows = wrap_rows(
        docs, f"greatest(bigint({size}), 0) AS amount", f"{order_by} AS rank"
    ).selectExpr(
        "row",
        "amount",
        "0 AS series",
        "struct(rank, xxhash64(string(row)) AS content) AS place",
    )
    sums = prefix_sums(rows)
    doubled_midpoint = "cast(2 * amount_before + amount AS decimal(20))"
    shard_expr = f"int(least({doubled_midpoint} * {num_shards} DIV {2 * max(sums.total, 1)}, {num_shards - 1})) AS shard"
    shard_offsets = sums.keys.groupBy(*exprs(shard_expr)).agg(
        *exprs("min(rows_before) AS start")
    )
    sharded = join_lookup(
        sums.rows.selectExpr("*", shard_expr), shard_offsets, ["shard"]
    )
    return unwrap_rows(
        sharded.selectExpr(
            "row", "amount AS size", "shard", "rows_before - start AS slot"
        ),
        "size",
        "shard",
        "slot",
    )
