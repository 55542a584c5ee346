"""Substring matching against any number of keywords, implemented as an equi-join."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_set,
    explode,
    lit,
    lower,
    sequence,
    transform,
)

from jamhouse.operators.joins import lookup


def containing(
    texts: DataFrame, text: str, keywords: DataFrame, keyword: str
) -> DataFrame:
    """Join ``texts`` to ``keywords`` where the lowercased ``text`` column contains the ``keyword`` column.

    Each text is exploded into its substrings of every keyword length, so this suits short texts such as names.
    """
    keyword_lengths = keywords.agg(collect_set(F.length(keyword))).first()[0]
    lower_text = col("_lowered")
    length = col("_length")

    def extract_substring(start: Column) -> Column:
        return lower_text.substr(start, length)

    substrings = array_distinct(
        transform(
            sequence(lit(1), F.length(lower_text) - length + 1), extract_substring
        )
    )
    substrings_df = (
        texts.withColumn("_length", explode(lit(keyword_lengths).cast("array<int>")))
        .withColumn("_lowered", lower(text))
        .where(length <= F.length(lower_text))
        .select(*texts.columns, explode(substrings).alias(keyword))
    )
    return lookup(substrings_df, keywords, keyword, by=text)
