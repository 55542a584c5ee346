"""Quality filtering with heuristic rules and a hashed n-gram likelihood ratio, using only native Spark expressions.

Unigrams and bigrams are hashed into buckets. Their counts give one multinomial for trusted documents and one for
the raw corpus (Xie et al., "Data selection for language models via importance resampling", 2023). A document's score
is its trusted-to-raw log-likelihood ratio, divided by its number of n-grams. It is near 0 for prose, and strongly
negative for text dominated by n-grams that are rare in trusted documents.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    broadcast,
    coalesce,
    col,
    explode,
    get,
    greatest,
    least,
    length,
    lit,
    posexplode_outer,
    regexp_count,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
    zip_with,
)

from jamhouse.llm.expressions import WORD_PATTERN, let, find_all, null_to_empty
from jamhouse.operators.sampling import deterministic_sample

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20

NUM_BUCKETS = 2**14
# Weight of the raw multinomial when interpolated into the trusted one. No n-gram scores below log(RAW_SHARE).
RAW_SHARE = 0.1
# Additive smoothing for a bucket's observed and expected trusted counts, so that rare buckets score near 0.
PRIOR_COUNT = 2

_SYMBOL_PATTERN = r"[#*$%&|<>]"
# A run of ASCII punctuation is a separate token, so that it affects the score even when attached to a rare word.
_TOKEN_PATTERN = r"[^\s\p{Punct}]+|\p{Punct}+"


def fit_log_ratios(
    docs: DataFrame, trusted_ids: DataFrame, max_trusted_rows: int = 200_000
) -> list[float]:
    """Compute each bucket's log probability ratio of trusted documents to all ``docs``, in a single pass.

    ``trusted_ids`` lists values of ``doc_id``, of which at most ``max_trusted_rows`` are used; null, duplicate and
    unknown ids are ignored. If no trusted document has any text, all ratios are 0 and only the heuristic rules apply.
    """
    sampled_ids = deterministic_sample(
        trusted_ids.select("doc_id").dropna().distinct(), "doc_id", max_trusted_rows
    )
    labelled = docs.select("doc_id", "text").join(
        broadcast(sampled_ids.withColumn("trusted", lit(1))), "doc_id", "left"
    )
    tokens = labelled.select(
        "trusted", find_all("text", _TOKEN_PATTERN).alias("tokens")
    )
    # With an inner explode, Spark would tokenise every text a second time to filter out empty arrays.
    exploded = tokens.select(
        "*", posexplode_outer("tokens").alias("at", "token")
    ).dropna(subset="at")
    buckets = _feature_buckets(col("token"), get("tokens", col("at") + 1))
    ngrams = exploded.select("trusted", explode(F.array(*buckets)).alias("bucket"))
    counts = (
        ngrams.groupBy("bucket")
        .agg(F.count("*").alias("raw"), F.count("trusted").alias("trusted"))
        .collect()
    )

    raw_total = sum(row.raw for row in counts)
    trusted_total = sum(row.trusted for row in counts)
    log_ratios = [0.0] * NUM_BUCKETS
    for row in counts if trusted_total else ():
        ratio = (row.trusted + PRIOR_COUNT) / (
            row.raw * trusted_total / raw_total + PRIOR_COUNT
        )
        log_ratios[row.bucket] = math.log((1 - RAW_SHARE) * ratio + RAW_SHARE)
    return log_ratios


def evaluate_documents(
    docs: DataFrame, log_ratios: list[float], threshold: float = -0.25
) -> DataFrame:
    """Compute quality metrics and filter flags for each row from its full ``text``.

    - ``n_words``, their total length ``word_chars``, and ``n_symbols`` (``#*$%&|<>``);
    - ``n_dup_lines``: lines that contain a word and duplicate an earlier line;
    - ``n_repeat_words``: words inside any five-word window that occurs twice or more;
    - ``base_failed``: fewer than ten words, or more than 20% of them repeated;
    - ``kept``: not failed, and ``log_ratio`` is at least ``threshold``.

    A null or empty text gets all-zero metrics and fails. ``doc_id`` is passed through even if it is null or duplicated.
    Empty input returns no rows, and other columns are ignored.
    """
    tokenised = docs.select(
        "doc_id",
        null_to_empty("text").alias("text"),
        find_all("text", WORD_PATTERN).alias("words"),
    )
    lines = F.filter(split("text", "\n"), lambda line: line.rlike(WORD_PATTERN))
    metrics = {
        "n_words": size("words"),
        "word_chars": length(array_join("words", "")),
        "n_symbols": regexp_count("text", lit(_SYMBOL_PATTERN)),
        "n_dup_lines": let(
            lines, lambda array: size(array) - size(array_distinct(array))
        ),
        "n_repeat_words": let(col("words"), _count_repeated_words),
    }
    metrics_df = tokenised.select(
        "doc_id",
        *(metric.cast("long").alias(name) for name, metric in metrics.items()),
        _mean_log_ratio("text", log_ratios).alias("log_ratio"),
    )
    fails_rules = (col("n_words") < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * col("n_words")
    )
    passes_filter = ~fails_rules & (col("log_ratio") >= threshold)
    return metrics_df.select(
        "doc_id",
        *metrics,
        fails_rules.alias("base_failed"),
        passes_filter.alias("kept"),
        "log_ratio",
    )


def _feature_buckets(token: Column, next_token: Column) -> list[Column]:
    """Return the unigram and bigram hash buckets. ``next_token`` is null at the end of a text."""
    return [
        ngram.bitwiseAND(NUM_BUCKETS - 1)
        for ngram in (F.hash(token), F.hash(F.hash(token), next_token))
    ]


def _drop_first(array: Column, n: int) -> Column:
    return F.slice(array, n + 1, size(array))


def _mean_log_ratio(text_col: str, log_ratios: list[float]) -> Column:
    # Spark constant-folds this into one array literal, which it plans far faster than thousands of separate literals.
    lookup_table = split(
        lit(",".join(f"{ratio:.6f}" for ratio in log_ratios)), ","
    ).cast("array<double>")

    def score_token(token: Column, next_token: Column) -> Column:
        unigram_score, bigram_score = (
            get(lookup_table, bucket) for bucket in _feature_buckets(token, next_token)
        )
        return unigram_score + bigram_score

    def compute_mean(tokens: Column) -> Column:
        total = aggregate(
            zip_with(tokens, _drop_first(tokens, 1), score_token),
            lit(0.0),
            lambda a, b: a + b,
        )
        return total / greatest(2 * size(tokens), lit(1))

    return let(find_all(text_col, _TOKEN_PATTERN), compute_mean)


def _count_repeated_words(words: Column) -> Column:
    """Count the words in duplicate 5-grams, compared by 64-bit hash. Most texts have none and skip the sort."""

    def count_covered(window_hashes: Column) -> Column:
        return when(
            size(array_distinct(window_hashes)) < size(window_hashes),
            let(_duplicate_window_positions(window_hashes), _count_covered_words),
        )

    def hash_pairs(prefixes: Column, suffixes: Column) -> Column:
        return zip_with(
            prefixes, suffixes, lambda prefix, suffix: xxhash64(prefix, suffix)
        )

    four_grams = let(
        hash_pairs(words, _drop_first(words, 1)),
        lambda bigrams: hash_pairs(bigrams, _drop_first(bigrams, 2)),
    )
    five_grams = F.slice(
        hash_pairs(four_grams, _drop_first(words, 4)),
        1,
        greatest(size(words) - 4, lit(0)),
    )
    return coalesce(let(five_grams, count_covered), lit(0))


def _duplicate_window_positions(window_hashes: Column) -> Column:
    """Return the ascending positions of duplicate windows, found by sorting on hash and comparing neighbours.

    Plain numbers sort far faster than structs, so each position is packed into the low-order digits of its hash.
    """
    count = size(window_hashes).cast("long")
    non_negative = transform(
        window_hashes, lambda window_hash: shiftrightunsigned(window_hash, 2)
    )
    sort_keys = transform(
        non_negative, lambda window_hash, i: window_hash - window_hash % count + i
    )
    positions_by_hash = transform(
        sort_array(sort_keys), lambda key: (key % count).cast("int")
    )

    def find_duplicates(positions: Column) -> Column:
        def get_hash(i: Column) -> Column:
            return get(window_hashes, get(positions, i))

        return F.filter(
            positions, lambda _, i: get_hash(i).isin(get_hash(i - 1), get_hash(i + 1))
        )

    return sort_array(let(positions_by_hash, find_duplicates))


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by five-word windows at the ascending ``starts``, counting overlaps once."""
    spans = zip_with(
        starts,
        _drop_first(starts, 1),
        lambda start, next_start: least(next_start - start, lit(5)),
    )
    return aggregate(spans, lit(0), lambda total, span: total + span)
