"""Readers for the Parquet tables in a corpus directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Corpus:
    """Reads corpus tables stored at ``<folder>/<name>.parquet``."""

    spark: SparkSession
    folder: str

    def _table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet")

    def documents(self) -> DataFrame:
        """Read the documents table (``doc_id``, ``text``, ``lang``, ``source``)."""
        return self._table("documents")

    def trusted(self) -> DataFrame:
        """Return the ``doc_id`` of documents rated high quality and not flagged as toxic in ``labels``."""
        return (
            self._table("labels")
            .filter("quality = 1 AND NOT toxic <=> 1")
            .select("doc_id")
        )

    def benchmark(self) -> DataFrame:
        """Read the evaluation items (``item_id``, ``text``) that must not appear in training data."""
        return self._table("benchmark")

    def embeddings(self) -> DataFrame:
        """Read the embeddings table (``vec_id``, ``embedding``, ``label``)."""
        return self._table("embeddings")

    def pages(self) -> DataFrame:
        """Read the raw web pages (``page_id``, ``url``, ``html``)."""
        return self._table("pages")
