"""Test scores against a pure-Python trigram model, and the succinct data structures against Python lists."""

import math
import re
import zlib
from bisect import bisect_left
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from jamhouse.llm import elias_fano, jobs, language_model
from jamhouse.llm.elias_fano import NOT_FOUND, Bits, EliasFano, Level
from jamhouse.llm.language_model import STEPS_PER_DECADE, SizingConfig
from tests.llm.texts import documents, prose
from tests.support import values

END_TOKEN = None


def tokenise(text: str | None) -> list:
    return [
        *re.findall(
            r"[^\x20\x09-\x0D]+",
            re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
        ),
        END_TOKEN,
    ]


def extract_ngrams(text: str | None) -> list[tuple[tuple, str]]:
    padded_tokens = [END_TOKEN, *tokenise(text)]
    return [
        (tuple(padded_tokens[max(i - 2, 0) : i]), padded_tokens[i])
        for i in range(1, len(padded_tokens))
    ]


class ReferenceModel:
    """Direct implementation of the smoothing formula, without sharding, quantisation or precomputed penalties."""

    def __init__(self, texts: list[str | None]):
        self.ngrams, self.contexts = Counter(), Counter()
        for history, word in (
            ngram for text in texts for ngram in extract_ngrams(text)
        ):
            for start in range(len(history) + 1):
                self.ngrams[history[start:], word] += 1
                self.contexts[history[start:]] += 1
        self.words = Counter(
            {
                word: count
                for (history, word), count in self.ngrams.items()
                if not history
            }
        )
        self.total = self.words.total()

    def probability(self, history: tuple, word: str | None) -> float:
        if not history:
            return (self.words[word] + 1) / (self.total + len(self.words) + 1)
        expected_count = (
            math.prod(self.words[token] / self.total for token in history) * self.total
        )
        prior_strength = 12 * (1 + expected_count) ** 0.75
        smoothed_count = self.ngrams[history, word] + prior_strength * self.probability(
            history[1:], word
        )
        return smoothed_count / (self.contexts[history] + prior_strength)

    def assert_agrees(self, row, text: str | None) -> None:
        tokens = tokenise(text)
        assert (row.n_tokens, row.n_known) == (
            len(tokens),
            sum(token in self.words for token in tokens),
        )
        assert row.base_score == pytest.approx(
            sum(math.log10(self.probability((), token)) for token in tokens)
        )
        exact_score = sum(
            math.log10(self.probability(*ngram)) for ngram in extract_ngrams(text)
        )
        # Allow for rounding error: each token contributes up to three quantised log terms.
        assert row.score == pytest.approx(
            exact_score, abs=1.5 * len(tokens) / STEPS_PER_DECADE
        )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\x0b\x0c\r\n",
    "A a É é a\xa0b\x1c",
    "x" * 50_000 + " x",
    "ha " * 3000,
    prose(0, 30_000),
]
TRAINING_TEXTS = [
    *EDGE_CASE_TEXTS,
    *(prose(seed, 150, "ba ke li") for seed in range(30)),
    *["The cat sat on the mat."] * 40,
]
SCORING_TEXTS = [
    *EDGE_CASE_TEXTS,
    "the cat sat on the mat.",
    "mat. the on sat cat the",
    "never seen",
    "cat",
    "ha " * 50_000,
]
SCORING_TEXTS += (prose(seed, seed % 7, "ba ke li") for seed in range(20, 60))


@pytest.fixture(scope="module")
def model(spark, tmp_path_factory):
    return language_model.train(
        documents(spark, *TRAINING_TEXTS), str(tmp_path_factory.mktemp("a model"))
    )


def test_scores_match_reference_model(spark, model):
    reference = ReferenceModel(TRAINING_TEXTS)
    rows = sorted(
        language_model.score(documents(spark, *SCORING_TEXTS), model).collect()
    )
    assert (
        len(rows) == len(SCORING_TEXTS)
        and model.smoothing.words.tokens == reference.total
    )
    for row, text in zip(rows, SCORING_TEXTS):
        reference.assert_agrees(row, text)
    fluent, scrambled = rows[len(EDGE_CASE_TEXTS) : len(EDGE_CASE_TEXTS) + 2]
    assert (
        fluent.base_score == pytest.approx(scrambled.base_score)
        and 100 * fluent.perplexity < scrambled.perplexity
    )


@pytest.mark.parametrize(
    "history",
    [(END_TOKEN,), (END_TOKEN, "the"), ("ha", "ha"), ("ba", "new"), ("new", "ba")],
)
def test_reference_probabilities_sum_to_one(history):
    reference = ReferenceModel(TRAINING_TEXTS)
    assert sum(
        reference.probability(history, word) for word in [*reference.words, "new"]
    ) == pytest.approx(1)


def test_scores_are_independent_of_sharding_and_broadcast_vocabulary(
    spark, strained, model, tmp_path
):
    small_config = SizingConfig(shard_tokens=6000, common_words=5)
    language_model.train(
        documents(strained, *TRAINING_TEXTS), str(tmp_path), sizes=small_config
    )
    loaded_model = language_model.load(strained, str(tmp_path))
    rows = [
        *SCORING_TEXTS,
        {"doc_id": 3, "text": "cat"},
        *[{"doc_id": None, "text": "the cat"}] * 2,
    ]
    columns = "doc_id", "n_tokens", "n_known", "score"
    expected = values(language_model.score(documents(spark, *rows), model), *columns)
    assert loaded_model.shards > 5 and len(expected) == len(rows)
    assert (
        values(
            language_model.score(
                documents(strained, *rows), loaded_model, small_config
            ),
            *columns,
        )
        == expected
    )


def test_missing_shard_raises(spark, model, tmp_path):
    with pytest.raises(PySparkException, match="trie-00000000"):
        language_model.score(
            documents(spark, "cat"), model._replace(uri=tmp_path.as_uri())
        ).collect()


def test_empty_input(spark, model, tmp_path):
    assert language_model.score(documents(spark), model).isEmpty()
    empty_model = language_model.train(documents(spark), str(tmp_path))
    assert language_model.score(
        documents(spark, "two words"), empty_model
    ).collect() == [(0, 3, 0, 0.0, 0.0, 1.0)]


def test_job_fits_only_training_split_and_beats_unigram_baseline_on_holdout(
    spark, corpus
):
    texts = dict(values(corpus.documents, "doc_id", "text"))
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    reference = ReferenceModel(
        [text for doc_id, text in texts.items() if doc_id not in held_out_ids]
    )
    rows = jobs.score_fluency(spark, corpus.folder).collect()
    held_out_rows = [row for row in rows if row.held_out]
    assert (
        sorted(row.doc_id for row in rows) == sorted(texts)
        and {row.doc_id for row in held_out_rows} == held_out_ids
    )
    assert {row.train_tokens for row in rows} == {reference.total}
    for row in held_out_rows:
        reference.assert_agrees(row, texts[row.doc_id])
    assert sum(row.score for row in held_out_rows) > sum(
        row.base_score for row in held_out_rows
    )


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 40) | st.integers(0, 2**50), min_size=1, max_size=400),
    st.lists(st.integers(0, 2**52)),
)
def test_elias_fano_supports_random_access_and_successor_queries(
    numbers, extra_queries
):
    numbers.sort()
    sequence = EliasFano.of(np.array(numbers))
    queries = [0, *numbers, *(number + 1 for number in numbers), *extra_queries]
    assert sequence.at(np.arange(len(numbers))).tolist() == numbers
    positions, is_equal = sequence.successor(np.array(queries))
    assert positions.tolist() == [bisect_left(numbers, number) for number in queries]
    assert is_equal.tolist() == [number in numbers for number in queries]


@given(st.lists(st.integers(-(2**40), 2**40)))
def test_bit_packing_round_trip(numbers):
    assert (
        Bits.of(np.array(numbers, np.int64)).at(np.arange(len(numbers))).tolist()
        == numbers
    )


def test_trie_is_compact_and_supports_memory_mapped_lookup(tmp_path):
    stored_ngrams, query_ngrams = (
        np.random.default_rng(0).zipf(1.5, (2, 3, 50_000)) % 5000
    )
    levels = elias_fano.build_prefix_nodes(stored_ngrams)
    path = tmp_path / "trie.arrow"
    elias_fano.write_trie([Level.of(nodes) for nodes in levels], path.as_uri())
    assert path.stat().st_size < 2 * sum(len(nodes.label) for nodes in levels)

    trie = elias_fano.open_trie(path.as_uri())
    query_levels = elias_fano.build_prefix_nodes(query_ngrams)
    assert (
        not Path("/proc/self/maps").exists()
        or str(path) in Path("/proc/self/maps").read_text()
    )
    for depth, (nodes, positions) in enumerate(
        zip(query_levels, elias_fano.lookup_nodes(trie, query_levels)), 1
    ):
        prefix_index = {
            prefix: i
            for i, prefix in enumerate(
                sorted(set(zip(*stored_ngrams[:depth].tolist())))
            )
        }
        assert positions[nodes.through].tolist() == [
            prefix_index.get(prefix, NOT_FOUND)
            for prefix in zip(*query_ngrams[:depth].tolist())
        ]
