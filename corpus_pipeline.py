"""Pipeline from raw documents to training token files: filter, deduplicate, decontaminate, mix and tokenize.

Each stage consumes the full output of the previous one. Results are materialized as Parquet in the shared directory,
so losing an executor only recomputes work from one stage. Every stage processes texts without truncation and returns
no rows for empty input. All stages except the last pass extra columns through unchanged, regardless of their names.
"""

from pyspark.sql import DataFrame, SparkSession

from jamhouse.llm import decontamination, jobs, mixing, simhash
from jamhouse.llm.corpus import CorpusReader
from jamhouse.session import release, written


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity probability of 0.5 or more, using a classifier chain trained on labelled data.

    Null and empty texts are scored as having no in-vocabulary terms. Duplicate rows are all kept or all dropped.
    """
    return docs.where(
        jobs.harm_probabilities(docs, CorpusReader(spark, sf_dir).labels).toxic
        < jobs.TOXICITY_THRESHOLD
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each near-duplicate cluster, dropping any exact duplicates of it.

    Null, empty and blank texts all have fingerprint 0, so they form a single cluster.
    """
    return simhash.deduplicate_documents(docs, **jobs.SIMHASH_PARAMS)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain at least 80% of a benchmark item.

    Null and empty texts are kept. Duplicate rows are all kept or all dropped.
    """
    return decontamination.decontaminate(docs, CorpusReader(spark, sf_dir).benchmark)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share. Copies keep their ``doc_id``.

    A null source is treated as a separate source, ordered last. Texts without words are only included in full copies
    of their source. Sampling is deterministic for the same input rows, and duplicate rows are all kept or all dropped.
    """
    return mixing.resample_documents(docs, jobs.MIX)


def store_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token store and return each document's location, length and checksum.

    A null or empty text is encoded as just the end token. Rows sharing an id are stored consecutively, each in full.
    """
    return jobs.write_and_read_tokens(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_sources),
    ("token_output", store_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in a corpus directory and return the token store manifest."""
    docs = CorpusReader(spark, sf_dir).documents
    previous_outputs = []
    for _, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir))
        release(*previous_outputs)
        previous_outputs = [docs]
    return docs
