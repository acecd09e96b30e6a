"""Document keys and helpers for joining per-document results back to the full rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from quadrille.functions.sql import comma_separated
from quadrille.plans.skew import join_lookup

TEXT_EXPR = "make_valid_utf8(coalesce(string(text), ''))"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
DOC_KEY_TYPE = "struct<doc_id: bigint, digest: bigint>"


def doc_key_expr(*columns: str) -> str:
    """Build a SQL join key that tolerates null or duplicate ids. It combines the id with a hash of
    the text and any additional ``columns`` that the result depends on."""
    hash_inputs = comma_separated(
        ["coalesce(string(text), '')", *(f"string({name})" for name in columns)]
    )
    return f"named_struct('doc_id', bigint(doc_id), 'digest', xxhash64({hash_inputs}))"


DOC_KEY = doc_key_expr()


def wrap_rows(docs_df: DataFrame, *expressions: str) -> DataFrame:
    """Pack each document into a ``row`` struct and add ``expressions`` without column name collisions."""
    return docs_df.selectExpr("struct(*) AS row", *expressions)


def unwrap_rows(wrapped_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Unpack the ``row`` struct and append ``extra_columns``, replacing any columns with the same name."""
    row = col("row")
    for name in extra_columns:
        row = row.withField(name, col(name))
    return wrapped_df.select(row.alias("row")).select("row.*")


def without(
    docs_df: DataFrame, rejected_df: DataFrame, key_expr: str = DOC_KEY
) -> DataFrame:
    """Drop documents whose key appears in the ``doc`` column of ``rejected_df`` (left anti join)."""
    return unwrap_rows(
        join_lookup(
            wrap_rows(docs_df, f"{key_expr} AS doc"),
            rejected_df.select("doc").distinct(),
            ["doc"],
            "left_anti",
        )
    )
