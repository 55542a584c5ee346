"""Helpers for generating synthetic test texts and document DataFrames."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names that operators use internally, plus one that needs quoting.
CLASHING_COLUMNS = """
    bucket cohort component copies count fingerprint fold found host id key label leaks length log_ratio lot origin rank
    row row_hash shard size stratum target terms trusted truth whole words a.b
""".split()


def prose(
    seed: int, num_words: int, syllables: str = "ba ke li mo nu ra se ti vo zu"
) -> str:
    """Generate text from random pseudo-words. Different seeds rarely produce the same word sequence."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 3)))
        for _ in range(num_words)
    )


def documents(spark: SparkSession, *rows: str | dict | None) -> DataFrame:
    """Build a DataFrame from texts or dicts and add ``CLASHING_COLUMNS``. ``doc_id`` defaults to the 0-based index."""
    records = [
        {"doc_id": i, **(row if isinstance(row, dict) else {"text": row})}
        for i, row in enumerate(rows)
    ]
    return with_clashing_columns(
        spark.createDataFrame(
            records, "doc_id long, text string, lang string, source string"
        )
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.coalesce(2).withColumns(
        {name: lit("in the way") for name in CLASHING_COLUMNS}
    )
