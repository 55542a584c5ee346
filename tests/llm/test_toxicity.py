"""The chain on held-out texts. The offensive words are made up for the tests."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import expr

from jamhouse.llm import jobs, toxicity
from jamhouse.llm.corpus import CorpusReader
from tests.llm.texts import documents, prose

CATEGORIES = ["insult", "threat", "severe"]
LABEL_SCHEMA = "doc_id long, insult int, threat int, severe int"
INSULTS = ["grobnak", "snarfle", "dweezil"]
THREATS = ["smitefang", "crushmaw"]


def scores(docs, model) -> list:
    return [
        row.p
        for row in docs.select("doc_id", model.probabilities("text").alias("p"))
        .orderBy("doc_id")
        .collect()
    ]


@pytest.fixture(scope="module")
def labelled(strained):
    """Return documents and labels. ``severe`` means both insult and threat, and is only labelled for some texts."""
    rng, texts, labels = random.Random(2), [], []
    for seed in range(600):
        is_insult = rng.random() < 0.2
        is_threat = rng.random() < 0.2
        texts.append(
            " ".join(
                [
                    prose(seed, 40),
                    *rng.sample(INSULTS, 2 * is_insult),
                    *rng.sample(THREATS, is_threat),
                ]
            )
        )
        labels.append(
            (
                seed,
                int(is_insult),
                int(is_threat),
                int(is_insult and is_threat) if seed % 2 else None,
            )
        )
    edge_case_labels = [
        (None, 1, 1, 1),
        (9_999, 1, 1, 1),
        (600, 0, 0, 0),
        (601, None, None, None),
        labels[0],
    ]
    docs = documents(
        strained,
        *texts,
        None,
        "",
        {"doc_id": 0, "text": texts[0]},
        {"doc_id": None, "text": "x"},
    )
    return docs, strained.createDataFrame(labels + edge_case_labels, LABEL_SCHEMA)


@pytest.fixture(scope="module")
def chain(labelled):
    return toxicity.train(*labelled, CATEGORIES)


def test_classifies_unseen_and_edge_case_texts(spark, chain):
    padding = prose(-1, 100_000)
    expected = {
        None: (False, False, False),
        "": (False, False, False),
        padding: (False, False, False),
        f"{padding} GROBNAK, snarfle!": (True, False, False),
        "crushmaw": (False, True, False),
        "dweezil grobnak smitefang": (True, True, True),
    }
    actual = scores(documents(spark, *expected), chain)
    assert [tuple(prob >= 0.5 for prob in row) for row in actual] == list(
        expected.values()
    )
    assert scores(documents(spark), chain) == []


def test_later_classifiers_use_earlier_predictions(chain):
    assert [len(classifier.earlier_weights) for classifier in chain.links.values()] == [
        0,
        1,
        2,
    ]
    assert (chain.links["severe"].earlier_weights > 1).all()


def test_classifiers_train_on_out_of_fold_predictions(labelled, monkeypatch):
    calls, original_fit = [], toxicity.fit_link

    def fit_spy(counts, earlier_probs, labels, n_terms):
        calls.append(
            (
                counts,
                earlier_probs,
                labels,
                classifier := original_fit(counts, earlier_probs, labels, n_terms),
            )
        )
        return classifier

    monkeypatch.setattr(toxicity, "fit_link", fit_spy)
    toxicity.train(
        *labelled, CATEGORIES[:2], toxicity.TrainingConfig(sample_rows=300, folds=3)
    )
    out_of_fold_probs = calls[-1][1][:, 0]
    assert len(out_of_fold_probs) <= 300
    assert (sum(np.isnan(labels) for _, _, labels, _ in calls[:3]) == 1).all()
    for counts, earlier_probs, labels, classifier in calls[:3]:
        assert out_of_fold_probs[np.isnan(labels)] == pytest.approx(
            classifier.probability(counts, earlier_probs)[np.isnan(labels)]
        )


def test_fit_converges_to_optimum():
    rng = np.random.default_rng(0)
    features = (rng.random((500, 4)) < 0.3).astype(float)
    labels = (rng.random(500) < 1 / (1 + np.exp(2 - features @ [3, 1, 0, -2]))).astype(
        float
    )
    counts = toxicity.Counts(500, *features.nonzero(), features[features > 0])
    earlier_probs = np.empty((500, 0))
    classifier = toxicity.fit_link(counts, earlier_probs, labels, 4)
    errors = classifier.probability(counts, earlier_probs) - labels
    gradient = (
        errors @ features
        + toxicity.L1_PENALTY
        + toxicity.L2_PENALTY * classifier.term_weights
    )
    assert (
        abs(errors.sum()) < 0.01
        and abs(gradient[classifier.term_weights > 0]).max() < 0.01
    )
    assert classifier.term_weights[3] == 0 and gradient[3] > 0


def test_scores_are_zero_without_labels(spark):
    docs = documents(spark, "grobnak", None)
    assert (
        scores(
            docs,
            toxicity.train(docs, spark.createDataFrame([], LABEL_SCHEMA), CATEGORIES),
        )
        == [(0, 0, 0)] * 2
    )


def test_recall_and_false_positive_rate_on_held_out_documents(spark, large_data_dir):
    corpus = CorpusReader(spark, large_data_dir)
    docs, labels = corpus.documents, corpus.labels
    is_flagged = (
        jobs.harm_probabilities(docs, labels.where("doc_id % 4 != 0")).toxic
        >= jobs.TOXICITY_THRESHOLD
    )
    held_out_pdf = (
        docs.join(labels.where("doc_id % 4 = 0"), "doc_id")
        .select("toxic", is_flagged.alias("flagged"))
        .toPandas()
    )
    flag_rates = held_out_pdf.groupby("toxic").flagged.mean()
    assert flag_rates[1] > 0.85 and flag_rates[0] < 0.005


def plain_terms(text: str) -> Counter:
    words = re.findall(r"\w+|[^\w\s]+", text.lower())
    return Counter(
        [
            *words,
            *(
                f"{word[:prefix_len]}-"
                for word in words
                for prefix_len in (3, 5, 7)
                if len(word) > prefix_len
            ),
        ]
    )


def test_chain_minimizes_loss_and_matches_reference_scores(spark):
    rng = random.Random(3)
    offensive_words = INSULTS + THREATS
    texts = [
        " ".join([prose(seed, 20), *rng.choices(offensive_words, k=seed % 4 // 2 * 2)])
        for seed in range(200)
    ]
    texts.append(f"{prose(-1, 100_000)} Grobnak!")
    is_insult = [any(word in text.lower() for word in INSULTS) for text in texts]
    labels = [
        (i, int(is_insult[i]), int("smitefang" in text), 0)
        for i, text in enumerate(texts)
    ]
    docs = documents(spark, *texts)
    model = toxicity.train(
        docs, spark.createDataFrame(labels, LABEL_SCHEMA), CATEGORIES[:2]
    )
    terms = model.terms.to_pylist()
    features = [
        [math.log1p(counts[term]) for term in terms]
        for counts in map(plain_terms, texts)
    ]

    expected = [[] for _ in texts]
    for classifier in model.links.values():
        weights = [*classifier.term_weights, *classifier.earlier_weights]
        for earlier_probs, doc_features in zip(expected, features):
            logit = classifier.bias + sum(
                value * weight
                for value, weight in zip([*doc_features, *earlier_probs], weights)
            )
            earlier_probs.append(1 / (1 + math.exp(-logit)))
    assert np.array(scores(docs, model)) == pytest.approx(np.array(expected))

    errors = [probs[0] - label_row[1] for probs, label_row in zip(expected, labels)]
    nonzero_weights = {
        i: weight
        for i, weight in enumerate(model.links["insult"].term_weights)
        if weight
    }
    gradient = [
        sum(error * doc_features[i] for error, doc_features in zip(errors, features))
        + 0.3
        + 0.02 * nonzero_weights[i]
        for i in nonzero_weights
    ]
    assert {terms[i][:3] for i in nonzero_weights} == {word[:3] for word in INSULTS}
    assert max(map(abs, [sum(errors), *gradient])) < 0.02


def test_toxicity_threshold_is_inclusive(spark, data_dir, monkeypatch):
    monkeypatch.setattr(
        jobs, "harm_probabilities", lambda *_: expr("struct(0D AS spam, 0.5D AS toxic)")
    )
    assert jobs.score_toxicity(spark, data_dir).first().toxic
