"""Language identification using error-correcting output codes.

Each language gets a codeword of +1 and -1. Each bit splits the languages into two classes, and is predicted by a binary
naive Bayes classifier on hashed character n-grams. Decoding picks the codeword with the lowest exponential loss,
weighting each bit by its accuracy for that language (Escalera, Pujol and Radeva, "On the decoding process in ternary
error-correcting output codes", 2010). A text is ambiguous if a second codeword has a similar loss.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    count_if,
    get,
    lit,
    posexplode,
    regexp_like,
    struct,
    when,
)

from jamhouse.llm.batches import limit_arrow_batch_size, per_text
from jamhouse.llm.expressions import uniform

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
BUCKET_BITS = 18
# Probability mass spread uniformly over each class's n-gram distribution to account for unseen n-grams.
SMOOTHING = 0.01
# Pseudo-count of uninformative n-grams added to each text, which lowers confidence on short texts.
NEUTRAL_NGRAMS = 10
# Per-bit loss ranges from e^-3 for a confident correct prediction to e^3 for a confident incorrect one.
LOSS_STEEPNESS = 3

_PREDICTION_SCHEMA = "lang_pred string, score double, ambiguous boolean"
# Fibonacci hashing multiplier (2^32 / golden ratio), which mixes low bits into the high bits.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_SPACE = ord(" ")


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier whose size is logarithmic in the number of languages and independent of corpus size."""

    languages: list[str]
    codewords: np.ndarray  # languages x bits
    weights: np.ndarray  # buckets x bits, scaled so that a typical text scores +1 or -1
    reliability: np.ndarray  # languages x bits, each row summing to 1

    def losses(self, bits: np.ndarray) -> np.ndarray:
        """Return the weighted loss of each language's codeword for each row of predicted bits."""
        margin = LOSS_STEEPNESS * np.clip(bits, -1, 1)
        pos_weights = self.reliability * (self.codewords > 0)
        neg_weights = self.reliability * (self.codewords < 0)
        return np.exp(-margin) @ pos_weights.T + np.exp(margin) @ neg_weights.T


def train(examples: DataFrame, calibration_rows: int = 2_000) -> LanguageModel | None:
    """Train on rows with a ``lang`` and a ``text`` containing a letter, or return None if there are no such rows.

    N-grams are counted over the full text of all these rows, including duplicates. The scale and reliability of each
    bit are calibrated on about ``calibration_rows`` rows per language.
    """
    valid = examples.select("text", "lang").where(
        col("lang").isNotNull() & _has_letter("text")
    )
    counts = dict(valid.groupBy("lang").count().collect())
    if not counts:
        return None
    languages = sorted(counts)
    class_sizes = np.array([counts[language] for language in languages])
    indexed = valid.select(
        "text",
        (array_position(lit(languages), col("lang")) - 1).cast("int").alias("label"),
    )

    codebook = codewords(len(languages))
    weights = _train_bit_classifiers(indexed, codebook, class_sizes)
    is_sampled = (
        uniform("text") * get(lit(class_sizes.tolist()), "label") <= calibration_rows
    )
    scale, reliability = _calibrate(indexed.where(is_sampled), codebook, weights)
    return LanguageModel(
        languages, codebook, (weights / scale).astype(np.float32), reliability
    )


def predict(
    text: Column | str, model: LanguageModel | None, ambiguous_ratio: float = 10.0
) -> Column:
    """Predict the language of the full text, as a struct of ``lang_pred``, ``score`` (0 to 1) and ``ambiguous``.

    A prediction is ambiguous if the second-lowest loss is under ``ambiguous_ratio`` times the lowest. Ties go to the
    first language in order. The result is (``und``, 0, true) if the text is null or has no letters, or with no model.
    """
    undetermined = struct(lit(UNDETERMINED), lit(0.0), lit(True)).cast(
        f"struct<{_PREDICTION_SCHEMA}>"
    )
    if model is None:
        return undetermined
    decoded = per_text(
        text,
        _PREDICTION_SCHEMA,
        lambda: partial(_decode, model=model, ambiguous_ratio=ambiguous_ratio),
    )
    return when(_has_letter(text), decoded).otherwise(undetermined)


def codewords(n_langs: int) -> np.ndarray:
    """Return an exhaustive code for up to six languages, else the best separated of 100 random 10 log2(n)-bit codes."""
    if n_langs <= 6:
        splits = np.arange(1, max(2 ** (n_langs - 1), 2))
        return 2 * (splits >> np.arange(n_langs)[:, None] & 1) - 1
    rng = np.random.default_rng(0)
    balanced = np.tile(
        np.resize([1, -1], (n_langs, 1)), math.ceil(10 * math.log2(n_langs))
    )
    return min(
        (rng.permuted(balanced, axis=0) for _ in range(100)),
        key=lambda code: np.triu(code @ code.T, 1).max(),
    )


def _has_letter(text: Column | str) -> Column:
    return regexp_like(text, lit(r"\p{L}"))


def _ngram_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's n-gram hash buckets and their counts, square-rooted so that repeated words do not dominate."""
    chars = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
    chars = np.where(
        (chars > 127) | (chars >= ord("a")) & (chars <= ord("z")), chars, _SPACE
    )
    chars = chars[np.r_[True, (chars[1:] != _SPACE) | (chars[:-1] != _SPACE)]]
    hashes = [chars * _HASH_MULTIPLIER]
    for length in range(1, MAX_NGRAM_LENGTH):
        hashes.append((hashes[-1][:-1] ^ chars[length:]) * _HASH_MULTIPLIER)
    buckets, counts = np.unique(
        np.concatenate(hashes) >> (32 - BUCKET_BITS), return_counts=True
    )
    return buckets, np.sqrt(counts, dtype=np.float32)


def _train_bit_classifiers(
    examples: DataFrame, codebook: np.ndarray, class_sizes: np.ndarray
) -> np.ndarray:
    """Return the log-likelihood ratio (+1 versus -1) for each bucket and bit, weighting all languages equally."""
    membership = np.hstack([codebook > 0, codebook < 0])
    class_weights = (
        membership / np.maximum(membership.sum(axis=0), 1) / class_sizes[:, None]
    )
    names = [f"side_{side}" for side in range(membership.shape[1])]

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        profiles = defaultdict(lambda: np.zeros(2**BUCKET_BITS))
        for batch in batches:
            for text, label in zip(batch["text"], batch["label"].to_pylist()):
                buckets, counts = _ngram_features(text.as_py())
                profiles[label][buckets] += counts / counts.sum()
        if profiles:
            seen = np.flatnonzero(sum(profiles.values()))
            totals = class_weights[list(profiles)].T @ np.stack(
                [profile[seen] for profile in profiles.values()]
            )
            yield pa.record_batch([seen, *totals], ["bucket", *names])

    limit_arrow_batch_size(examples.sparkSession)
    partial_sums = examples.mapInArrow(
        count_ngrams, ", ".join(["bucket long", *(f"{name} double" for name in names)])
    )
    buckets, *totals = partial_sums.groupBy("bucket").sum(*names).toArrow().columns
    probabilities = np.full((len(names), 2**BUCKET_BITS), SMOOTHING / 2**BUCKET_BITS)
    probabilities[:, buckets.to_numpy()] += np.stack(
        [column.to_numpy() for column in totals]
    )
    pos_probs, neg_probs = np.split(probabilities, 2)
    return np.ascontiguousarray(np.log(pos_probs / neg_probs).T, np.float32)


def _predict_bits(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    features = map(_ngram_features, texts.to_pylist())
    means = (
        counts @ weights.take(buckets, axis=0) / (counts.sum() + NEUTRAL_NGRAMS)
        for buckets, counts in features
    )
    return np.stack(list(means))


def _calibrate(
    examples: DataFrame, codebook: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each bit's mean magnitude and each language's per-bit accuracies, normalised to sum to 1."""

    def predict_batch(texts: pa.Array) -> pa.Array:
        return pa.array(list(_predict_bits(texts, weights)), pa.list_(pa.float32()))

    bits = examples.select(
        "label", per_text("text", "array<float>", lambda: predict_batch).alias("bits")
    )
    grouped = bits.select("label", posexplode("bits").alias("bit", "value")).groupBy(
        "label", "bit"
    )
    bit_stats = grouped.agg(
        count("*"), count_if(col("value") > 0), F.sum(F.abs("value"))
    )

    counts, positive, magnitude = totals = np.zeros((3, *codebook.shape))
    for label, bit, *stats in bit_stats.collect():
        totals[:, label, bit] = stats
    accuracy = (np.where(codebook > 0, positive, counts - positive) + 1) / (counts + 2)
    return (magnitude.sum(axis=0) + 1) / (
        counts.sum(axis=0) + 1
    ), accuracy / accuracy.sum(axis=1, keepdims=True)


def _decode(texts: pa.Array, model: LanguageModel, ambiguous_ratio: float) -> pa.Array:
    losses = model.losses(_predict_bits(texts, model.weights))
    loss_ratios = losses.min(axis=1, keepdims=True) / losses
    fields = {
        "lang_pred": pa.array(model.languages).take(losses.argmin(axis=1)),
        "score": 1 / loss_ratios.sum(axis=1),
        "ambiguous": (loss_ratios * ambiguous_ratio > 1).sum(axis=1) > 1,
    }
    return pa.record_batch(fields).to_struct_array()
