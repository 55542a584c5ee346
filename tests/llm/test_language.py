"""Codes, decoding and held-out accuracy. The languages are made up for the tests."""

import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from jamhouse.llm import jobs, language
from tests.llm.texts import documents, prose

SYLLABLES = {
    "aa": "ka ki ku ta ti tu",
    "bb": "sch ung ein ach ver",
    "cc": "eau oi que é ment",
    "dd": "да не по ли ко",
    "ee": "の は を 日 本",
    "ff": "the ing and wh ly",
    "gg": "ción ña ll os ue",
    "hh": "ka ko ke sa so",
}


def predict_languages(docs, model) -> list:
    return [
        pred
        for _, pred in sorted(
            docs.select("doc_id", language.predict("text", model)).collect()
        )
    ]


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        {"text": prose(seed, 60, syllables), "lang": lang}
        for lang, syllables in SYLLABLES.items()
        for seed in range(8)
    ]
    edge_cases = [
        {"lang": "zz"},
        {"text": "123", "lang": "zz"},
        {"text": "unlabelled"},
        rows[0] | {"doc_id": None},
    ]
    return language.train(documents(spark, *rows, *edge_cases))


@pytest.mark.parametrize("count", [2, 3, 4, 6, 7, 40])
def test_codewords_meet_minimum_hamming_distance(count):
    codebook = language.codewords(count)
    distances = (codebook[:, None] != codebook).sum(axis=2)[np.triu_indices(count, 1)]
    assert distances.min() >= codebook.shape[1] / 4
    assert (abs(codebook.sum(axis=0)) < count).all()


def test_decoding_corrects_bit_errors_and_downweights_unreliable_bits():
    codebook = language.codewords(4)
    uniform_model = language.LanguageModel(
        list("abcd"), codebook, None, np.full(codebook.shape, 1 / 7)
    )
    for flip_mask in 1 - 2 * np.eye(7):
        assert uniform_model.losses(codebook * flip_mask).argmin(axis=1).tolist() == [
            0,
            1,
            2,
            3,
        ]

    # Flip two of the four bits that distinguish a from b. The losses tie unless those bits have low reliability for a.
    unreliable_bits = np.flatnonzero(codebook[0] != codebook[1])[:2]
    bits = codebook[:1].copy()
    reliability = uniform_model.reliability.copy()
    bits[0, unreliable_bits] *= -1
    reliability[0], reliability[0, unreliable_bits] = 0.18, 0.05
    assert uniform_model.losses(bits)[0, 0] == pytest.approx(
        uniform_model.losses(bits)[0, 1]
    )
    weighted_model = language.LanguageModel(list("abcd"), codebook, None, reliability)
    assert weighted_model.losses(bits)[0, 0] < weighted_model.losses(bits)[0, 1] / 2


def test_classifies_unseen_texts(spark, model):
    predictions = predict_languages(
        documents(
            spark,
            *(prose(99, 25, syllables).upper() for syllables in SYLLABLES.values()),
        ),
        model,
    )
    assert (
        [pred.lang_pred for pred in predictions] == model.languages == list(SYLLABLES)
    )
    assert all(0.5 < pred.score <= 1 and not pred.ambiguous for pred in predictions)


def test_edge_case_texts(spark, model):
    mixed_text = f"{prose(1, 100, SYLLABLES['dd'])} {prose(1, 100, SYLLABLES['aa'])}"
    long_text = f"{prose(1, 100, SYLLABLES['dd'])} {prose(2, 100_000, SYLLABLES['bb'])}"
    *blank_preds, mixed_pred, long_pred, letter_pred = predict_languages(
        documents(spark, None, "", "12 + 3 😀", mixed_text, long_text, "x"), model
    )
    assert blank_preds == [("und", 0, True)] * 3
    assert mixed_pred.lang_pred in ("aa", "dd") and mixed_pred.ambiguous
    assert long_pred.lang_pred == "bb"
    assert letter_pred.lang_pred in SYLLABLES and letter_pred.ambiguous


def test_single_language_or_empty_training_set(spark):
    docs = documents(spark, {"text": "some words", "lang": "aa"})
    assert predict_languages(docs, language.train(docs)) == [("aa", 1, False)]
    assert predict_languages(docs, language.train(documents(spark))) == [
        ("und", 0, True)
    ]


def test_empty_input(spark, model):
    assert predict_languages(documents(spark), model) == []


def test_classifies_held_out_documents_without_label_leakage(corpus, tmp_path):
    docs = corpus.documents.toPandas()
    held_out = docs.doc_id.map(lambda doc_id: zlib.crc32(str(doc_id).encode()) % 3 == 1)
    docs.assign(lang=docs.lang.mask(held_out, "leaked")).to_parquet(
        tmp_path / "documents.parquet"
    )
    predictions = docs.merge(
        jobs.identify_languages(corpus.spark, str(tmp_path)).toPandas()
    )
    assert predictions.held_out.equals(held_out) and "leaked" not in set(
        predictions.lang_pred
    )
    assert (predictions.lang == predictions.lang_pred)[held_out].mean() > 0.98


def plain_ngrams(text: str) -> dict[int, float]:
    letters = re.sub(r"[^a-z\x80-\U0010FFFF]+", " ", f" {text.lower()} ")
    counts = Counter()
    for start in range(len(letters)):
        ngram_hash = 0
        for letter in letters[start : start + 4]:
            ngram_hash = (ngram_hash ^ ord(letter)) * 0x9E3779B1 % 2**32
            counts[ngram_hash >> 14] += 1
    return {bucket: math.sqrt(count) for bucket, count in counts.items()}


def test_training_and_decoding_match_reference_implementation(spark):
    codebook = {"aa": (1, -1, 1), "bb": (-1, 1, 1), "hh": (-1, -1, -1)}
    texts = {
        lang: [prose(seed, 4 + seed, SYLLABLES[lang]) for seed in range(6)]
        for lang in codebook
    }
    texts["bb"].append(prose(9, 50_000, SYLLABLES["bb"]))
    examples = {
        lang: list(map(plain_ngrams, lang_texts)) for lang, lang_texts in texts.items()
    }
    profiles = Counter()
    for lang, lang_examples in examples.items():
        for ngrams in lang_examples:
            total = sum(ngrams.values()) * len(lang_examples)
            profiles.update(
                {(lang, bucket): weight / total for bucket, weight in ngrams.items()}
            )

    def likelihood(bit: int, sign: int, bucket: int) -> float:
        frequencies = [
            profiles[lang, bucket] for lang in codebook if codebook[lang][bit] == sign
        ]
        return sum(frequencies) / len(frequencies) + 0.01 / 2**18

    def score_bit(bit: int, ngrams: dict) -> float:
        log_ratio = sum(
            weight * math.log(likelihood(bit, 1, bucket) / likelihood(bit, -1, bucket))
            for bucket, weight in ngrams.items()
        )
        return log_ratio / (sum(ngrams.values()) + 10)

    train_scores = {
        (lang, bit): [score_bit(bit, ngrams) for ngrams in examples[lang]]
        for lang in codebook
        for bit in range(3)
    }
    accuracy = {
        (lang, bit): (sum(value * codebook[lang][bit] > 0 for value in scores) + 1)
        / (len(scores) + 2)
        for (lang, bit), scores in train_scores.items()
    }

    def loss(lang: str, ngrams: dict) -> float:
        total = 0
        for bit, sign in enumerate(codebook[lang]):
            magnitudes = [
                abs(value)
                for train_lang in codebook
                for value in train_scores[train_lang, bit]
            ]
            margin = max(
                -1,
                min(
                    1,
                    score_bit(bit, ngrams)
                    * (len(magnitudes) + 1)
                    / (sum(magnitudes) + 1),
                ),
            )
            total += accuracy[lang, bit] * math.exp(-3 * sign * margin)
        return total / sum(accuracy[lang, bit] for bit in range(3))

    model = language.train(
        documents(
            spark,
            *(
                {"text": text, "lang": lang}
                for lang in codebook
                for text in texts[lang]
            ),
        )
    )
    eval_texts = [
        prose(seed, seed % 5 + 1, syllables)
        for seed, syllables in enumerate(3 * [*SYLLABLES.values()])
    ]
    for text, pred in zip(
        eval_texts, predict_languages(documents(spark, *eval_texts), model), strict=True
    ):
        losses = {lang: loss(lang, plain_ngrams(text)) for lang in codebook}
        min_loss, second_loss, _ = sorted(losses.values())
        assert losses[pred.lang_pred] == pytest.approx(min_loss) and pred.ambiguous == (
            second_loss < 10 * min_loss
        )
        assert pred.score == pytest.approx(
            1 / sum(min_loss / value for value in losses.values()), rel=1e-4
        )


def test_tie_resolves_to_first_language(spark):
    zero_weight_model = language.LanguageModel(
        ["aa", "bb"], language.codewords(2), np.zeros((2**18, 1)), np.ones((2, 1))
    )
    assert predict_languages(documents(spark, "anything"), zero_weight_model) == [
        ("aa", 0.5, True)
    ]
