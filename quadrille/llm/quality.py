"""Quality filtering by perplexity, using per-language models trained on trusted text."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import permutations

from pyspark.sql import DataFrame, SparkSession

from quadrille.functions.sql import double, exprs
from quadrille.llm.corpus import TEXT_EXPR, doc_key_expr, without
from quadrille.llm.kneser_ney import TrigramModels
from quadrille.plans.skew import join_lookup
from quadrille.plans.staging import stage, stage_as_table

_DOC_IDENTITY = doc_key_expr("lang")
# Losses are quantized to this many bins per nat to bound the memory used by exact quantiles.
_NUM_BINS = 256
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@dataclass(frozen=True)
class QualityThresholds:
    """Settings for the per-language quality cutoff.

    A document's loss (nats per word, or log perplexity) may be up to ``tolerance`` times the
    ``trusted_quantile`` of the losses of its language's trusted texts. This keeps nearly all of a clean
    corpus, including foreign quotations. The ``corpus_quantile`` of all texts in the language is used
    instead if it is higher, so an unrepresentative trusted set cannot filter out a whole language.
    ``grace`` nats are first subtracted from each text's total loss, so one rare word cannot fail a short text.
    """

    trusted_quantile: float = 0.75
    tolerance: float = 2.0
    corpus_quantile: float = 0.25
    grace: float = 20.0


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Let Spark delete a query's shuffle files as soon as it ends. Use for steps that materialize their results."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, True)
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def _held_out_losses(docs: DataFrame, trusted_df: DataFrame) -> DataFrame:
    """Return each row's ``doc``, ``language``, ``is_trusted`` flag, number of ``words`` and
    held-out ``loss`` per word.

    Texts are split into two folds by hash. Each fold is scored by models trained on the other
    fold's trusted texts to avoid data leakage. The folds are processed sequentially, which halves
    the scratch space.
    """
    trusted_ids = stage(
        trusted_df.selectExpr(
            "bigint(doc_id) AS doc_id", "true AS is_trusted"
        ).distinct()
    )
    doc_expr = f"struct({_DOC_IDENTITY} AS doc, struct(make_valid_utf8(string(lang)) AS lang) AS language) AS doc"
    texts_df = docs.selectExpr(
        "bigint(doc_id) AS doc_id",
        doc_expr,
        "xxhash64(string(lang)) AS model",
        f"{TEXT_EXPR} AS text",
    )
    folds = []
    with _eager_shuffle_cleanup(docs.sparkSession):
        for train_fold, held_out_fold in permutations(
            texts_df.filter(f"pmod(xxhash64(text), 2) = {fold}") for fold in (0, 1)
        ):
            train_df = join_lookup(
                train_fold, trusted_ids, ["doc_id"], "left_semi"
            ).select("model", "text")
            # Training reads its input twice, so materialize a non-broadcast join to shuffle the corpus only once.
            models = TrigramModels.train(
                train_df
                if trusted_ids.fits_broadcast
                else stage_as_table(train_df).frame
            )
            columns = (
                "doc.doc.doc_id",
                "doc.*",
                "words",
                "try_divide(loss, words) AS loss",
            )
            folds.append(
                stage_as_table(models.losses(held_out_fold).selectExpr(*columns)).frame
            )
    return join_lookup(folds[0].union(folds[1]), trusted_ids, ["doc_id"], "left")


def _compute_loss_limits(
    scored_df: DataFrame, thresholds: QualityThresholds
) -> DataFrame:
    """Compute the ``limit`` on grace-adjusted loss for each ``language``. Duplicate texts count once."""
    bin_expr = f"ceil(greatest(loss - {double(thresholds.grace)} / words, 0) * {_NUM_BINS}) AS bin"
    grouped = scored_df.filter("loss IS NOT NULL").groupBy(
        "language", "doc.digest", *exprs(bin_expr)
    )
    corpus_loss, trusted_loss = (
        f"percentile_disc({double(quantile)}) WITHIN GROUP (ORDER BY IF({predicate}, bin, NULL)) / {_NUM_BINS}"
        for predicate, quantile in (
            ("true", thresholds.corpus_quantile),
            ("is_trusted", thresholds.trusted_quantile),
        )
    )
    limit_expr = f"IF({trusted_loss} IS NULL, NULL, greatest({corpus_loss}, {trusted_loss}) * {double(thresholds.tolerance)})"
    return (
        grouped.agg(*exprs("bool_or(is_trusted) AS is_trusted"))
        .groupBy("language")
        .agg(*exprs(f"{limit_expr} AS limit"))
    )


def _apply_quality_cutoffs(
    docs: DataFrame, trusted_df: DataFrame, thresholds: QualityThresholds
) -> DataFrame:
    scored_df = _held_out_losses(docs, trusted_df)
    with_limit_df = join_lookup(
        scored_df, _compute_loss_limits(scored_df, thresholds), ["language"], "left"
    )
    with_cutoff_df = with_limit_df.selectExpr(
        "*", f"limit + nvl(try_divide({double(thresholds.grace)}, words), 0) AS cutoff"
    )
    return with_cutoff_df.selectExpr(
        "*", "cutoff IS NULL OR coalesce(loss <= cutoff, false) AS keep"
    )


def rate_quality(
    docs: DataFrame,
    trusted_df: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return each document's ``doc_id``, ``lang``, ``perplexity``, perplexity ``cutoff`` and ``keep`` flag.

    Perplexity is per whole word; out-of-vocabulary words are scored by their spelling (see ``ngrams``).
    ``trusted_df`` lists the ``doc_id`` of known-good documents. All of them are used for training, and
    null or unknown IDs are ignored. A null ``lang`` is treated as a separate language. The cutoff is
    inclusive. Documents with no words have null perplexity and are rejected. A language that lacks
    trusted text in either fold cannot be evaluated: its cutoff is null and all its documents are kept.
    """
    return _apply_quality_cutoffs(docs, trusted_df, thresholds).selectExpr(
        "doc_id",
        "language.lang",
        "exp(loss) AS perplexity",
        "exp(cutoff) AS cutoff",
        "keep",
    )


def drop_low_quality(
    docs: DataFrame,
    trusted_df: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return only the documents that ``rate_quality`` flags as ``keep``."""
    return without(
        docs,
        _apply_quality_cutoffs(docs, trusted_df, thresholds).filter("NOT keep"),
        _DOC_IDENTITY,
    )
