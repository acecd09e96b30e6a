"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage takes the Spark session, the previous stage's output, and the corpus directory that
contains the labels and the benchmark. Stage outputs are materialized as Parquet on shared
storage, so losing an executor only requires recomputing the current stage.

Documents with null or duplicate ids are evaluated on their text like any other, and extra columns
are passed through. The first stage drops null and empty texts if their language can be scored,
and the second keeps at most one of the rest. Identical rows form one duplicate group; only source
mixing reintroduces duplicates. Empty input tables produce an empty result.
"""

from pyspark.sql import DataFrame, SparkSession

from quadrille.llm.batches import small_batches
from quadrille.llm.decontamination import drop_contaminated
from quadrille.llm.mixing import mix_sources
from quadrille.llm.quality import drop_low_quality
from quadrille.llm.queries import NUM_SHARDS, SOURCE_WEIGHTS
from quadrille.llm.sharding import assign_shards
from quadrille.llm.simhash import drop_near_duplicates
from quadrille.llm.tables import Corpus
from quadrille.plans.staging import stage_as_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with low likelihood under a model trained on the highly rated documents."""
    with small_batches(spark):
        return drop_low_quality(docs, Corpus(spark, sf_dir).trusted())


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per cluster of SimHash near-duplicates."""
    with small_batches(spark):
        return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain at least half of a benchmark item."""
    with small_batches(spark):
        return drop_contaminated(docs, Corpus(spark, sf_dir).benchmark())


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of the total word count."""
    return mix_sources(docs, SOURCE_WEIGHTS, share=1.0, max_repeats=3)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign a shard and slot to every row, including repeats, balancing shards by byte size."""
    return assign_shards(docs, NUM_SHARDS)


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus and return its documents with ``size``, ``shard`` and ``slot``."""
    docs = Corpus(spark, sf_dir).documents()
    for _, stage_fn in STAGES:
        docs = stage_as_table(stage_fn(spark, docs, sf_dir)).frame
    return docs
