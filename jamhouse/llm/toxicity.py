"""Multi-label toxicity classification with a classifier chain.

Each category has a logistic regression whose features are the terms of a text and the predicted probabilities of the
preceding categories (Read et al., "Classifier chains for multi-label classification", 2011). Each classifier is trained
on out-of-fold predictions from the preceding ones, so it learns how reliable they are on unseen text.

Terms are words and their prefixes. Only terms *positively* associated with a category get a weight, so padding an
insult with harmless text does not hide it, and a long harmless text does not accumulate a high score. Feature selection
runs in Spark over the full training sample; only the selected terms' counts are collected to the driver for fitting.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    broadcast,
    col,
    explode,
    inline,
    lit,
    log,
    pmod,
    struct,
    try_divide,
    when,
    xxhash64,
)

from jamhouse.llm.batches import sizes_to_offsets, per_text, split_words
from jamhouse.operators.sampling import deterministic_sample
from jamhouse.session import written

STEM_LENGTHS = (3, 5, 7)
# Minimum G statistic (p < 0.001) and lift (frequency in positives over negatives) to select a term for a category.
MIN_EVIDENCE, MIN_LIFT = 10.8, 10
L1_PENALTY, L2_PENALTY = 0.3, 0.02
FIT_STEPS = 400


@dataclass(frozen=True)
class TrainingConfig:
    """Training uses at most ``sample_rows`` labelled documents. This limit and the G-test bound the number of terms."""

    sample_rows: int = 40_000
    folds: int = 3


class Counts(NamedTuple):
    """A sparse document-term matrix in COO format, with ``size`` rows and values of log(1 + occurrences)."""

    size: int
    row: np.ndarray
    term: np.ndarray
    value: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, self.value * weights[self.term], self.size)

    def only(self, mask: np.ndarray) -> "Counts":
        return Counts(self.size, self.row[mask], self.term[mask], self.value[mask])


@dataclass(frozen=True)
class CategoryClassifier:
    term_weights: np.ndarray
    earlier_weights: np.ndarray
    bias: float

    def probability(self, counts: Counts, earlier: np.ndarray) -> np.ndarray:
        return (
            1
            + np.tanh(
                (
                    counts.times(self.term_weights)
                    + earlier @ self.earlier_weights
                    + self.bias
                )
                / 2
            )
        ) / 2


@dataclass(frozen=True)
class ClassifierChain:
    terms: pa.Array
    links: dict[str, CategoryClassifier]

    def probabilities(self, text: Column | str) -> Column:
        """Return a struct with the probability of each category, computed from the full text.

        A text with no known terms, such as a null or empty one, gets the base rate of such texts in the training data.
        """
        return per_text(
            text,
            ", ".join(f"`{category}` double" for category in self.links),
            lambda: self._predict,
        )

    def _predict(self, texts: pa.Array) -> pa.Array:
        counts, _ = _count_terms(texts, self.terms)
        predictions = np.empty((len(texts), 0))
        for classifier in self.links.values():
            predictions = np.column_stack(
                [predictions, classifier.probability(counts, predictions)]
            )
        return pa.StructArray.from_arrays(list(predictions.T), list(self.links))


def train(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    config: TrainingConfig = TrainingConfig(),
) -> ClassifierChain:
    """Fit a classifier chain in the order of ``categories``, which are 0/1 columns of ``labels``, keyed by ``doc_id``.

    A null label excludes the document for that category, and conflicting labels resolve to 1. Labels whose id is null
    or missing from ``docs`` are ignored. Texts are deduplicated and never truncated. A category with no positive
    examples, as with empty input, always gets a probability of about 0. Other columns are ignored.
    """
    examples = written(_sample_training_examples(docs, labels, categories, config))
    selected_terms = _select_terms(examples, len(categories), config).toArrow()
    terms = pc.unique(selected_terms["term"]).sort()
    counts, targets, folds = _build_training_matrix(examples, terms, len(categories))

    term_masks = np.zeros((len(categories), config.folds + 1, len(terms)), bool)
    term_masks[
        selected_terms["category"],
        selected_terms["left_out"],
        pc.index_in(selected_terms["term"], terms),
    ] = True
    classifiers = {}
    oof_predictions = np.empty((counts.size, 0))
    for category_idx, category in enumerate(categories):
        predictions = np.zeros(counts.size)
        # The last iteration holds out a nonexistent fold, so it fits the final classifier on all the data.
        for holdout_fold, term_mask in enumerate(term_masks[category_idx]):
            train_targets = np.where(
                folds == holdout_fold, np.nan, targets[:, category_idx]
            )
            classifiers[category] = fit_link(
                counts.only(term_mask[counts.term]),
                oof_predictions,
                train_targets,
                len(terms),
            )
            predictions = np.where(
                folds == holdout_fold,
                classifiers[category].probability(counts, oof_predictions),
                predictions,
            )
        oof_predictions = np.column_stack([oof_predictions, predictions])
    return ClassifierChain(terms, classifiers)


def fit_link(
    counts: Counts, earlier: np.ndarray, truth: np.ndarray, n_terms: int
) -> CategoryClassifier:
    """Fit an elastic-net logistic regression with non-negative term weights, ignoring rows whose ``truth`` is NaN.

    Uses Rprop (Riedmiller and Braun): each weight has its own step size, which grows while its gradient keeps its sign.
    """
    is_labelled = ~np.isnan(truth)
    if not (truth == 1).any():
        return CategoryClassifier(
            np.zeros(n_terms), np.zeros(earlier.shape[1]), -np.inf
        )
    weights = np.zeros(n_terms + earlier.shape[1] + 1)
    step_sizes = np.full(len(weights), 0.05)
    prev_signs = np.zeros(len(weights))
    for _ in range(FIT_STEPS):
        classifier = CategoryClassifier(
            weights[:n_terms], weights[n_terms:-1], weights[-1]
        )
        errors = np.where(
            is_labelled, classifier.probability(counts, earlier) - truth, 0
        )
        term_gradients = (
            np.bincount(counts.term, counts.value * errors[counts.row], n_terms)
            + L1_PENALTY
        )
        signs = np.sign(
            np.r_[
                np.r_[term_gradients, errors @ earlier] + L2_PENALTY * weights[:-1],
                errors.sum(),
            ]
        )
        signs[:n_terms][(signs[:n_terms] > 0) & (weights[:n_terms] == 0)] = 0
        sign_agreement = signs * prev_signs
        step_sizes = np.clip(
            step_sizes
            * np.select([sign_agreement > 0, sign_agreement < 0], [1.2, 0.5], 1),
            1e-6,
            0.5,
        )
        prev_signs = np.where(sign_agreement < 0, 0, signs)
        weights = weights - step_sizes * prev_signs
        weights[:n_terms] = weights[:n_terms].clip(min=0)
    return classifier


def _count_terms(
    texts: pa.Array, terms: pa.Array | None = None
) -> tuple[Counts, pa.Array]:
    """Return the document-term matrix and its ``terms``, which default to all terms found in ``texts``."""
    words = split_words(texts, keep_symbols=True)
    word_forms = [
        words.vocabulary,
        *(
            _extract_stems(words.vocabulary, stem_length)
            for stem_length in STEM_LENGTHS
        ),
    ]
    if terms is None:
        terms = pa.concat_arrays(word_forms).drop_null().unique()
    flat_indices = []
    for forms in word_forms:
        term_ids = pc.index_in(forms, terms).fill_null(-1).to_numpy()[words.entry]
        flat_indices.append(
            words.row[term_ids >= 0] * len(terms) + term_ids[term_ids >= 0]
        )
    flat_indices, occurrences = np.unique(
        np.concatenate(flat_indices), return_counts=True
    )
    return (
        Counts(
            len(texts),
            *np.divmod(flat_indices, max(len(terms), 1)),
            np.log1p(occurrences),
        ),
        terms,
    )


def _extract_stems(words: pa.Array, stem_length: int) -> pa.Array:
    """Return each word's first ``stem_length`` characters plus a hyphen, or null if the word is no longer than that."""
    stems = pc.binary_join_element_wise(
        pc.utf8_slice_codeunits(words, 0, stem_length), "-", ""
    )
    return pc.if_else(pc.greater(pc.utf8_length(words), stem_length), stems, None)


def _extract_term_lists(texts: pa.Array) -> pa.Array:
    counts, terms = _count_terms(texts)
    entries = pa.StructArray.from_arrays(
        [terms.take(counts.term), counts.value.astype(np.float32)], ["term", "value"]
    )
    return pa.ListArray.from_arrays(
        sizes_to_offsets(np.bincount(counts.row, minlength=counts.size)), entries
    )


def _sample_training_examples(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    config: TrainingConfig,
) -> DataFrame:
    """Sample distinct labelled texts, each with its hash (``key``), ``fold`` and per-category labels (``truth``)."""
    label_cols = [f"label_{i}" for i in range(len(categories))]
    label_flags = (
        (col(category).cast("int") > 0).alias(name)
        for category, name in zip(categories, label_cols)
    )
    max_labels = [F.max(name).alias(name) for name in label_cols]
    valid_labels = (
        labels.select("doc_id", *label_flags)
        .dropna(subset="doc_id")
        .dropna("all", subset=label_cols)
    )
    matched_labels = (
        valid_labels.groupBy("doc_id")
        .agg(*max_labels)
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    sampled_labels = broadcast(
        deterministic_sample(matched_labels, "doc_id", config.sample_rows)
    )
    texts = (
        docs.select("doc_id", "text")
        .join(sampled_labels, "doc_id")
        .groupBy("text")
        .agg(*max_labels)
    )
    key = xxhash64("text")
    targets = array(*label_cols).cast("array<double>")
    return texts.select("text", key, pmod(key, lit(config.folds)), targets).toDF(
        "text", "key", "fold", "truth"
    )


def _select_terms(
    examples: DataFrame, n_categories: int, config: TrainingConfig
) -> DataFrame:
    """Select terms with a significant positive association with each ``category``, excluding the ``left_out`` fold."""
    category_folds = [
        (category, holdout_fold)
        for category in range(n_categories)
        for holdout_fold in range(config.folds + 1)
    ]

    def sum_by_class(weight: Column) -> list[Column]:
        return [
            F.sum(
                when(
                    (col("fold") != holdout_fold) & (col("truth")[category] == label),
                    weight,
                ).otherwise(0)
            )
            for category, holdout_fold in category_folds
            for label in (1, 0)
        ]

    totals = [total or 0 for total in examples.agg(*sum_by_class(lit(1))).first()]
    term_lists = per_text(
        "text", "array<struct<term string, value float>>", lambda: _extract_term_lists
    )
    occurrences = examples.select(
        "fold", "truth", term_lists.alias("terms")
    ).withColumn("term", explode("terms.term"))
    term_stats = occurrences.groupBy("term").agg(
        array(*sum_by_class(lit(1))).alias("documents")
    )
    doc_counts = col("documents")
    score_structs = [
        struct(
            lit(category).alias("category"),
            lit(holdout_fold).alias("left_out"),
            _g_statistic(
                doc_counts[2 * i],
                doc_counts[2 * i + 1],
                totals[2 * i],
                totals[2 * i + 1],
            ).alias("evidence"),
        )
        for i, (category, holdout_fold) in enumerate(category_folds)
    ]
    scored_terms = term_stats.where(array_max("documents") > 1).select(
        "term", inline(array(*score_structs))
    )
    return scored_terms.where(col("evidence") >= MIN_EVIDENCE)


def _g_statistic(
    pos_count: Column, neg_count: Column, pos_total: int, neg_total: int
) -> Column:
    """Return a term's G statistic from its per-class document counts, or null if its lift is below ``MIN_LIFT``."""

    def compute_contribution(observed: Column, class_total: int) -> Column:
        expected = (pos_count + neg_count) * (
            class_total / max(pos_total + neg_total, 1)
        )
        return when(
            observed > 0, 2 * observed * log(try_divide(observed, expected))
        ).otherwise(0.0)

    has_min_lift = pos_count * neg_total >= MIN_LIFT * neg_count * pos_total
    return when(
        has_min_lift,
        compute_contribution(pos_count, pos_total)
        + compute_contribution(neg_count, neg_total),
    )


def _build_training_matrix(
    examples: DataFrame, terms: pa.Array, n_categories: int
) -> tuple[Counts, np.ndarray, np.ndarray]:
    """Collect the document-term matrix for the selected terms, the labels (NaN for null) and the fold assignments."""

    def to_sparse_rows(texts: pa.Array) -> pa.Array:
        counts, _ = _count_terms(texts, terms)
        entries = pa.StructArray.from_arrays(
            [counts.term.astype(np.int32), counts.value], ["term", "value"]
        )
        return pa.ListArray.from_arrays(
            sizes_to_offsets(np.bincount(counts.row, minlength=counts.size)), entries
        )

    entries = per_text(
        "text", "array<struct<term int, value double>>", lambda: to_sparse_rows
    )
    table = (
        examples.select("key", "fold", "truth", entries.alias("entries"))
        .toArrow()
        .sort_by("key")
    )
    term_ids, values = (
        field.to_numpy() for field in pc.list_flatten(table["entries"]).flatten()
    )
    counts = Counts(
        len(table),
        pc.list_parent_indices(table["entries"]).to_numpy(),
        term_ids,
        values,
    )
    return (
        counts,
        pc.list_flatten(table["truth"]).to_numpy().reshape(-1, n_categories),
        table["fold"].to_numpy(),
    )
