"""Tests for limiting the size of the Arrow batches passed to Python workers."""

import pytest

from quadrille.llm.batches import BATCH_BYTES_CONF, map_batches, small_batches


def test_small_batches_preserves_rows_and_restores_session_config(spark):
    def get_batch_sizes(batches):
        return (
            {"rows": [batch.num_rows], "bytes": [batch.nbytes]} for batch in batches
        )

    texts_df = spark.range(0, 3000, 1, 1).selectExpr("repeat('word ', 1000) AS text")
    original_limit = spark.conf.get(BATCH_BYTES_CONF)
    with pytest.raises(InterruptedError), small_batches(spark, 1 << 20):
        row_counts, batch_bytes = zip(
            *map_batches(
                texts_df, get_batch_sizes, "rows bigint, bytes bigint"
            ).collect()
        )
        raise InterruptedError
    assert sum(row_counts) == 3000 and max(batch_bytes) < 1.1 * (1 << 20)
    assert spark.conf.get(BATCH_BYTES_CONF) == original_limit
