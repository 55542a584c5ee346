"""Test quality rules against a brute-force reference, and the likelihood ratio on known values and held-out labels."""

import math
import random
import re
import string
import struct
from collections import Counter

import pytest

from jamhouse.llm import quality
from tests.llm.texts import documents, prose
from tests.support import get_physical_plan, values

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
ZERO_WEIGHTS = [0.0] * quality.NUM_BUCKETS


def figures(text: str | None) -> tuple:
    text = text or ""
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    num_repeated = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(5)
        }
    )
    failed = len(words) < 10 or 100 * num_repeated > 20 * len(words)
    num_symbols = sum(char in "#*$%&|<>" for char in text)
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated,
        failed,
        not failed,
    )


def test_quality_rules_match_brute_force(spark):
    rng = random.Random(3)
    fragments = [
        "a ",
        "a ",
        "b ",
        "b\n",
        "\n",
        " \n",
        "\r\n",
        "\t",
        "\v",
        " ",
        "😀",
        "<#",
    ]
    texts = [
        *(
            None,
            "",
            "a a a a a",
            "a a a a a a",
            prose(1, 9),
            prose(1, 10),
            "x " * 50_000,
            prose(2, 50_000),
        ),
        *(f"1 2 3 4 5 {prose(1, num_words)} 1 2 3 4 5" for num_words in (39, 40)),
        *(
            "".join(rng.choices(fragments[: rng.randint(3, 12)], k=rng.randint(1, 60)))
            for _ in range(200)
        ),
    ]
    scored_df = quality.evaluate_documents(documents(spark, *texts), ZERO_WEIGHTS)
    assert [row[1:-1] for row in sorted(scored_df.collect())] == list(
        map(figures, texts)
    )
    assert not re.search(
        "EvalPython|InArrow|InPandas|Exchange", get_physical_plan(scored_df)
    )


def test_log_ratio_matches_hand_computed_values(strained):
    # The trusted text has half of all n-grams, so each n-gram's expected count there is 0.5 (observed: 1 or 0).
    docs = documents(
        strained,
        "good words",
        "junk!",
        {"doc_id": None, "text": None},
        {"doc_id": 0, "text": ""},
    )
    trusted_df = strained.createDataFrame([(0,), (0,), (None,), (77,)], "doc_id long")
    scored_df = quality.evaluate_documents(
        docs, quality.fit_log_ratios(docs, trusted_df)
    )
    junk_ratio, good_ratio = (
        math.log(0.9 * (count + 2) / (0.5 + 2) + 0.1) for count in (0, 1)
    )
    assert values(scored_df, "log_ratio") == pytest.approx(
        [junk_ratio, 0, 0, good_ratio], abs=1e-6
    )
    assert values(scored_df, "doc_id") == [None, 0, 0, 1]


def test_score_threshold_is_inclusive(spark):
    docs = documents(spark, prose(1, 30))
    kept_flags = [
        quality.evaluate_documents(docs, [-0.5] * quality.NUM_BUCKETS, threshold)
        .first()
        .kept
        for threshold in (-0.5, -0.49)
    ]
    assert kept_flags == [True, False]


def test_handles_empty_trusted_set_and_empty_input(spark):
    empty_df = documents(spark)
    assert (
        quality.fit_log_ratios(documents(spark, "some text"), empty_df) == ZERO_WEIGHTS
    )
    assert (
        quality.evaluate_documents(
            empty_df, quality.fit_log_ratios(empty_df, empty_df)
        ).collect()
        == []
    )


def test_classifies_held_out_documents(corpus):
    docs, labels = corpus.documents, corpus.labels
    log_ratios = quality.fit_log_ratios(
        docs, labels.where("quality = 1 AND doc_id % 2 = 0")
    )
    scored_pdf = (
        quality.evaluate_documents(docs, log_ratios)
        .toPandas()
        .merge(labels.where("doc_id % 2 = 1").toPandas())
    )
    keep_rates = scored_pdf[~scored_pdf.base_failed].groupby("quality").kept.mean()
    assert keep_rates[1] > 0.99 and keep_rates[0] < 0.15


def murmur3(data: bytes, seed: int = 42) -> int:
    """Compute Spark's Murmur3 ``hash``, which mixes each trailing byte as a separate signed 32-bit word."""

    def rotate_left(word: int, bits: int) -> int:
        word %= 2**32
        return (word << bits | word >> 32 - bits) % 2**32

    num_words = len(data) // 4
    for word in struct.unpack(f"<{num_words}i{len(data) - 4 * num_words}b", data):
        seed = (
            rotate_left(seed ^ rotate_left(word * 0xCC9E2D51, 15) * 0x1B873593, 13) * 5
            + 0xE6546B64
        )
    seed = (seed ^ len(data)) % 2**32
    for shift, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35), (16, 1)):
        seed = (seed ^ seed >> shift) * factor % 2**32
    return seed


def plain_buckets(text: str) -> list[int]:
    punctuation = re.escape(string.punctuation)
    tokens, buckets = (
        re.findall(rf"[^\s{punctuation}]+|[{punctuation}]+", text, re.ASCII),
        [],
    )
    for token, next_token in zip(tokens, [*tokens[1:], None]):
        unigram_hash = murmur3(token.encode())
        bigram_seed = murmur3(unigram_hash.to_bytes(4, "little"))
        buckets += unigram_hash, (
            murmur3(next_token.encode(), bigram_seed) if next_token else bigram_seed
        )
    return [bucket % quality.NUM_BUCKETS for bucket in buckets]


def test_log_ratios_match_reference(spark):
    texts = [
        prose(seed, 40) + " é日本 ###junk!!" * (seed % 4) for seed in range(40)
    ] + [prose(99, 30_000), ""]
    buckets = list(map(plain_buckets, texts))
    raw_counts, trusted_counts = (
        Counter(bucket for doc_buckets in subset for bucket in doc_buckets)
        for subset in (buckets, buckets[::4])
    )
    trusted_fraction = trusted_counts.total() / raw_counts.total()
    log_ratios = {
        bucket: math.log(
            0.9
            * (trusted_counts[bucket] + 2)
            / (raw_counts[bucket] * trusted_fraction + 2)
            + 0.1
        )
        for bucket in raw_counts
    }
    expected = [
        sum(map(log_ratios.get, doc_buckets)) / max(len(doc_buckets), 1)
        for doc_buckets in buckets
    ]

    docs = documents(spark, *texts)
    scored_df = quality.evaluate_documents(
        docs, quality.fit_log_ratios(docs, docs.where("doc_id % 4 = 0"))
    )
    assert [
        ratio for _, ratio in values(scored_df, "doc_id", "log_ratio")
    ] == pytest.approx(expected, abs=1e-6)
