"""Exact token statistics from a histogram of encoded lengths.

Each task pre-aggregates its documents by length, so only the histogram is shuffled. Its size is bounded: documents of
``n`` distinct lengths contain at least ``n(n-1)/2`` tokens, so 30 trillion tokens give under 8 million distinct
lengths. Window functions run over the histogram, never over documents.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    explode,
    lag,
    least,
    lit,
    sequence,
    when,
)

from jamhouse.llm.batches import per_text
from jamhouse.llm.encoding import broadcast_encoder

_LIMITS_PER_RUN = 4_096


def compute_length_histogram(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Count documents (``n_docs``) by the token ``length`` of their full ``text``, using the ``tokenizer`` definition.

    A null or empty text has length 0, duplicate rows are each counted, and empty input returns an empty histogram.
    """
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer)
    length = per_text("text", "long", lambda: get_encoder().count)
    return (
        docs.select(length.alias("length"))
        .groupBy("length")
        .agg(count("*").alias("n_docs"))
    )


def compute_truncation_stats(histogram: DataFrame) -> DataFrame:
    """Compute truncation statistics for every ``context_limit`` from 0 to the maximum document length.

    ``n_docs`` counts documents of exactly that length and ``truncated_docs`` counts longer ones. ``share_within`` is
    the fraction of documents that fit, so the q-quantile is the first limit at which it reaches q. Truncation splits
    ``total_tokens`` into ``kept_tokens`` and ``lost_tokens``.
    """
    # Each length covers all limits since the previous length. That gap can be huge, so generate the limits in chunks.
    first_limit = lag("length", default=-1).over(Window.orderBy("length")) + 1
    chunks = _with_suffix_sums(histogram).withColumn("first", first_limit)
    chunks = chunks.withColumn(
        "first", explode(sequence("first", "length", lit(_LIMITS_PER_RUN)))
    )
    last_limit = least("length", col("first") + _LIMITS_PER_RUN - 1)
    limits = chunks.withColumn("context_limit", explode(sequence("first", last_limit)))

    docs_at_limit = when(
        col("context_limit") == col("length"), col("n_docs")
    ).otherwise(0)
    truncated_docs = col("docs_from") - docs_at_limit
    lost_tokens = col("tokens_from") - col("context_limit") * col("docs_from")
    return limits.select(
        "context_limit",
        docs_at_limit.alias("n_docs"),
        truncated_docs.alias("truncated_docs"),
        ((col("total_docs") - truncated_docs) / col("total_docs")).alias(
            "share_within"
        ),
        (col("total_tokens") - lost_tokens).alias("kept_tokens"),
        lost_tokens.alias("lost_tokens"),
        "total_docs",
        "total_tokens",
    )


def compute_length_quantiles(
    histogram: DataFrame, quantiles: Sequence[float]
) -> DataFrame:
    """For each quantile (``share``), return the smallest ``length`` that covers at least that fraction of documents."""
    quantile_col = explode(
        array(*(lit(Decimal(str(quantile))) for quantile in quantiles))
    )
    lengths = _with_suffix_sums(histogram).withColumn("share", quantile_col)
    candidates = lengths.where("total_docs - docs_from + n_docs >= share * total_docs")
    return candidates.groupBy(col("share").cast("double").alias("share")).agg(
        F.min("length").alias("length")
    )


def _with_suffix_sums(histogram: DataFrame) -> DataFrame:
    """Add cumulative document and token counts at or above each length, along with the overall totals."""
    cumulative_window = Window.orderBy(desc("length"))
    total_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    doc_count = F.sum("n_docs")
    token_count = F.sum(col("length") * col("n_docs"))
    return histogram.select(
        "length",
        "n_docs",
        doc_count.over(cumulative_window).alias("docs_from"),
        token_count.over(cumulative_window).alias("tokens_from"),
        doc_count.over(total_window).alias("total_docs"),
        token_count.over(total_window).alias("total_tokens"),
    )
