"""Mixing sources to target weights using Pareto order sampling.

A source whose target is 2.3 times its size contributes two full copies of every document. The remaining 0.3 is a
sample in which each document has its own inclusion probability. Documents are ranked by their random odds divided by
their inclusion odds, and a predetermined number with the lowest ratios are selected (Rosén, "On sampling
with probability proportional to size", 1997).

Targets are in words but sample sizes are in documents, so sampling is stratified: each *stratum* holds similarly sized
documents from one source. Sampling produces one cutoff rank per stratum, against which each row can be checked within
its own partition. Texts are never shuffled for sampling, and all steps are Spark expressions.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    create_map,
    explode,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    log2,
    map_concat,
    regexp_count,
    row_number,
    sort_array,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from jamhouse.llm.expressions import WORD_PATTERN, null_to_empty, salt, uniform
from jamhouse.operators.joins import lookup
from jamhouse.session import written

# Document sizes within a stratum differ by less than 19%.
STRATA_PER_DOUBLING = 4
# Ranks are binned and counted first, so only the bin containing the cutoff needs sorting.
RANK_BINS = 1_024

_STRATUM_KEYS = ["origin", "stratum"]


@dataclass(frozen=True)
class MixConfig:
    """Source mixing settings. Sizes are word counts, and the mix targets the same total size as the input.

    ``weights`` are assigned round-robin to sources in code point order, with the null source last. Targets are capped
    at ``max_copies`` times the source's size, and the excess is redistributed by weight. Within a source, short
    documents are less likely to be sampled than long ones: a document's priority rises with its size from 0 towards 1,
    reaching 0.5 at ``half_priority_size``.
    """

    weights: Sequence[float]
    max_copies: int = 3
    half_priority_size: int = 200
    seed: int = 0


def sample_copy_counts(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return each row's ``doc_id``, ``size``, ``source_size``, ``target``, words ``taken``, ``copies`` and ``source``.

    A null or blank text has size 0 and gets only its source's full copies. Each row's random value depends only on the
    seed, ``doc_id`` (which may be null) and ``text``, so sampling is deterministic, and duplicate rows tie and are
    selected or rejected together. Empty input produces empty output.
    """
    features = written(docs.select("doc_id", "source", *_sampling_columns(config)))
    sampled = _with_copies(features, _rank_cutoffs(features, config), features)
    words_taken = (col("copies") * col("size")).alias("taken")
    return sampled.select(
        "doc_id", "size", "source_size", "target", words_taken, "copies", "source"
    )


def resample_documents(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Repeat each row of ``docs`` the number of times given by :func:`sample_copy_counts`."""
    features = written(docs.select(*_sampling_columns(config)))
    sampled = _with_copies(
        docs.select(struct("*").alias("row"), *_sampling_columns(config)),
        _rank_cutoffs(features, config),
        features,
    )
    return sampled.select(inline(array_repeat("row", col("copies"))))


def source_targets(source_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Add a ``target`` word count to a DataFrame with one row of ``origin`` and ``source_size`` per source.

    Uses water-filling: sources reach their caps in order of cap / weight. For each source, capping the preceding ones
    and splitting the remainder by weight gives a candidate number of words per unit weight. The maximum is correct.
    """
    weight_idx = (row_number().over(Window.orderBy("origin")) - 1) % len(config.weights)
    weights = lit([float(weight) for weight in config.weights])
    capped = source_sizes.withColumns(
        {
            "weight": get(weights, weight_idx),
            "cap": col("source_size") * config.max_copies,
        }
    )

    window = Window.orderBy(col("cap") / col("weight"), "origin")
    preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
    all_rows = window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    remaining_words = F.sum("source_size").over(all_rows) - zeroifnull(
        F.sum("cap").over(preceding_rows)
    )
    remaining_weight = F.sum("weight").over(all_rows) - zeroifnull(
        F.sum("weight").over(preceding_rows)
    )
    levels = capped.withColumn("level", remaining_words / remaining_weight)
    target = least("cap", col("weight") * F.max("level").over(all_rows))
    return levels.select(*source_sizes.columns, target.alias("target"))


def _sampling_columns(config: MixConfig) -> list[Column]:
    """Return the columns needed for sampling. ``origin`` is a non-null source key that sorts the null source last."""
    size = regexp_count(null_to_empty("text"), lit(WORD_PATTERN)).cast("long")
    return [
        coalesce(concat(lit("+"), "source"), lit("-")).alias("origin"),
        size.alias("size"),
        coalesce(floor(log2(size) * STRATA_PER_DOUBLING), lit(-1)).alias("stratum"),
        (size / (size + config.half_priority_size)).alias("priority"),
        uniform(lit(config.seed), "doc_id", "text").alias("lot"),
    ]


def _inclusion_probability(priority: Column) -> Column:
    """Adjust the source's sampling fraction by priority, staying in [0, 1] and preserving the expected word count."""
    fraction = col("fraction")
    return fraction + least(fraction, 1 - fraction) * (priority - col("mean_priority"))


def _sampling_rank() -> Column:
    """Return the Pareto rank (random odds / inclusion odds), or null if full copies already meet the target."""
    random_value = col("lot")
    probability = _inclusion_probability(col("priority"))
    return try_divide(
        random_value * (1 - probability), (1 - random_value) * probability
    )


def _sample_sizes(features: DataFrame, config: MixConfig) -> DataFrame:
    """Return each stratum's source statistics and ``quota``, the number of documents to sample.

    Expected document counts are rounded in descending order of document size. The rounding error, in words, is carried
    to the next stratum so that shorter documents compensate for longer ones.
    """
    # Sum as decimals because floating-point sums depend on row order.
    weighted = F.sum((col("priority") * col("size")).cast("decimal(28,6)")).alias(
        "weighted"
    )
    strata = features.groupBy(*_STRATUM_KEYS).agg(
        count("*").alias("docs"), F.sum("size").alias("words"), weighted
    )
    sources = strata.groupBy("origin").agg(
        F.sum("words").alias("source_size"),
        try_divide(F.sum("weighted").cast("double"), F.sum("words")).alias(
            "mean_priority"
        ),
        # Sizes are below 2^31, so a source has at most 125 strata.
        sort_array(
            collect_list(struct("stratum", "docs", "words", "weighted")), asc=False
        ).alias("strata"),
    )
    rate = coalesce(try_divide("target", "source_size"), lit(0.0))
    source_rates = source_targets(sources, config).withColumns(
        {"whole": floor(rate), "fraction": rate % 1}
    )

    def allocate_quota(acc: Column, stratum: Column) -> Column:
        target_words = acc.carry + zeroifnull(
            stratum.words
            * _inclusion_probability(try_divide(stratum.weighted, stratum.words))
        )
        target_docs = F.round(
            try_divide(target_words * stratum.docs, stratum.words)
        ).cast("long")
        quota = least(greatest(target_docs, lit(0)), stratum.docs)
        quotas = map_concat(acc.quotas, create_map(stratum.stratum, quota))
        return struct(
            (target_words - quota * (stratum.words / stratum.docs)).alias("carry"),
            quotas.alias("quotas"),
        )

    initial = struct(
        lit(0.0).alias("carry"), create_map().cast("map<long,long>").alias("quotas")
    )
    quotas = explode(aggregate("strata", initial, allocate_quota).quotas).alias(
        "stratum", "quota"
    )
    return source_rates.select(
        "origin", "source_size", "target", "whole", "fraction", "mean_priority", quotas
    )


def _rank_cutoffs(features: DataFrame, config: MixConfig) -> DataFrame:
    """Return each stratum's sample size and ``cut_off``, the rank of its last sampled document (null if none)."""
    quotas = written(_sample_sizes(features, config))
    salted = features.withColumn("salt", salt("lot"))
    ranked = lookup(
        salted, quotas.where("quota > 0"), _STRATUM_KEYS, by="salt"
    ).withColumn("rank", _sampling_rank())
    ranked = ranked.withColumn(
        "bin", floor(RANK_BINS * col("rank") / (1 + col("rank")))
    )

    cutoff_bins = written(
        _nth_value_per_stratum(ranked.withColumnRenamed("quota", "place"), "bin")
    )
    candidates = lookup(ranked, cutoff_bins, [*_STRATUM_KEYS, "bin"], by="salt")
    cutoffs = _nth_value_per_stratum(candidates, "rank").select(
        *_STRATUM_KEYS, col("rank").alias("cut_off")
    )
    return written(quotas.join(cutoffs, _STRATUM_KEYS, "left"))


def _nth_value_per_stratum(df: DataFrame, value_col: str) -> DataFrame:
    """Return each stratum's ``place``-th smallest ``value_col``, with ``place`` updated to its position among ties.

    Equal values are aggregated before the shuffle, so a heavily duplicated row is sorted only once.
    """
    n_preceding = F.sum("count").over(
        Window.partitionBy(*_STRATUM_KEYS).orderBy(value_col)
    ) - col("count")
    counts = (
        df.groupBy(*_STRATUM_KEYS, "place", value_col)
        .count()
        .withColumn("place", col("place") - n_preceding)
    )
    return counts.where("place BETWEEN 1 AND count").select(
        *_STRATUM_KEYS, value_col, "place"
    )


def _with_copies(df: DataFrame, cutoffs: DataFrame, features: DataFrame) -> DataFrame:
    salted = df.withColumn("salt", salt("lot"))
    joined = lookup(
        salted,
        cutoffs,
        _STRATUM_KEYS,
        "left",
        by="salt",
        measure=True,
        keys_like=features,
    )
    extra_copy = when(_sampling_rank() <= col("cut_off"), 1).otherwise(0)
    return joined.withColumn("copies", (col("whole") + extra_copy).cast("int"))
