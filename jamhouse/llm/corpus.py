"""Read a text corpus stored as a folder with one ``<table>.parquet`` per table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col


@dataclass(frozen=True)
class CorpusReader:
    """Reads each table and casts it to its declared schema. All columns are nullable."""

    spark: SparkSession
    folder: str

    def _read(self, table: str, **column_types: str) -> DataFrame:
        df = self.spark.read.parquet(f"{self.folder}/{table}.parquet")
        return df.select(
            *(col(name).cast(data_type) for name, data_type in column_types.items())
        )

    @property
    def documents(self) -> DataFrame:
        return self._read(
            "documents",
            doc_id="long",
            text="string",
            lang="string",
            source="string",
            n_chars="long",
        )

    @property
    def pages(self) -> DataFrame:
        """Raw crawled web pages."""
        return self._read("pages", page_id="long", url="string", html="string")

    @property
    def embeddings(self) -> DataFrame:
        return self._read("embeddings", vec_id="long", embedding="array<double>")

    @property
    def labels(self) -> DataFrame:
        """Binary (0 or 1) quality and toxicity labels for a subset of the documents."""
        return self._read("labels", doc_id="long", quality="int", toxic="int")

    @property
    def benchmark(self) -> DataFrame:
        """Evaluation items that must be excluded from the training data."""
        return self._read("benchmark", item_id="long", text="string")
