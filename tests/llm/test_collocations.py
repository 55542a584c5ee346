"""Test collocation mining against brute-force n-gram counts, and the Misra-Gries error bounds."""

import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from jamhouse.llm import collocations, jobs, misra_gries
from jamhouse.llm.blocks import ColumnCodec
from jamhouse.llm.collocations import CollocationConfig
from jamhouse.statements import statement
from tests.llm.texts import documents, prose
from tests.support import assert_same_rows, run_sql, values

COLUMNS = ["lang", "phrase", "a", "l", "r", "n", "score"]


def brute_force_collocations(
    rows: list[dict], config: CollocationConfig
) -> list[tuple]:
    counts = Counter()
    for row in rows:
        lang = "und" if row.get("lang") is None else row["lang"]
        lowered = re.sub("[A-Z]", lambda match: match[0].lower(), row["text"] or "")
        for segment in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = tuple(re.findall(r"[^\x20\x09]+", segment))
            counts[lang, ()] += len(words)
            for width in range(1, config.max_words + 1):
                counts.update(
                    (lang, words[i : i + width]) for i in range(len(words) - width + 1)
                )
    candidates = [
        (lang, words, a)
        for (lang, words), a in counts.items()
        if len(words) > 1 and a >= config.min_count
    ]
    subsumed = {
        (lang, words[start:stop])
        for lang, words, a in candidates
        for start in range(len(words))
        for stop in range(start + 2, len(words) + 1)
        if stop - start < len(words)
        and 100 * a >= config.absorbing_percent * counts[lang, words[start:stop]]
    }
    results = []
    for lang, words, a in candidates:
        n, split_counts = counts[lang, ()], [
            (counts[lang, words[:k]], counts[lang, words[k:]])
            for k in range(1, len(words))
        ]
        splits = [
            (left, right, n, 1000 * a * n // (left * right))
            for left, right in split_counts
        ]
        if (lang, words) not in subsumed:
            results.append(
                (lang, " ".join(words), a, *min(splits, key=lambda split: split[-1]))
            )
    return sorted(results)


EDGE_CASE_ROWS = [
    *(
        {
            "text": prose(seed, 400, "ba ke li"),
            "lang": ["en", "fr", None, "und", ""][seed % 5],
        }
        for seed in range(20)
    ),
    *[
        {
            "text": "New\tYork  CITY. new york,city\nnew\x0bYork! É é\xa0é\x1c",
            "lang": "en",
        }
    ]
    * 4,
    *[{"text": "just too rare", "lang": "en"}] * 3,
    {"text": "ha " * 8, "lang": "fr"},
    {"text": prose(99, 60_000) + " the very end." * 4, "lang": "de"},
    *({"text": text, "lang": "xx"} for text in (None, "", " ", "?!", "x" * 100_000)),
]


@pytest.mark.parametrize(
    ("session", "mining"),
    [
        ("spark", CollocationConfig(min_count=4)),
        (
            "strained",
            CollocationConfig(
                min_count=4,
                max_words=3,
                absorbing_percent=60,
                partition_counters=5000,
                filter_bytes=64,
            ),
        ),
    ],
)
def test_edge_cases_match_brute_force(request, session, mining):
    docs = documents(request.getfixturevalue(session), *EDGE_CASE_ROWS)
    expected = brute_force_collocations(EDGE_CASE_ROWS, mining)
    assert values(collocations.find_collocations(docs, mining), *COLUMNS) == expected
    phrases = {phrase for _, phrase, *_ in expected}
    assert {"new york city", "the very end", "ha ha ha"} <= phrases and not {
        "york city",
        "too rare",
    } & phrases


def test_job_matches_reference_sql(spark, data_dir):
    expected = run_sql(data_dir, statement("mine_collocations"))
    assert expected.num_rows > 0
    assert_same_rows(jobs.mine_collocations(spark, data_dir), expected)


def test_input_without_words_has_no_collocations(spark):
    for docs in (documents(spark), documents(spark, None, ".")):
        assert collocations.find_collocations(
            docs, CollocationConfig(min_count=1)
        ).isEmpty()


def test_scores_avoid_int64_overflow_and_ties_rank_deterministically(
    spark, monkeypatch
):
    n = 10**14 + 7
    unigram_count = 3 * 10**12 + 1
    a = 10**12 + 3
    counts = {
        "": n,
        "a": unigram_count,
        "z": unigram_count,
        "é": unigram_count,
        "é a": a,
        "z a": a,
        "a z": a,
        "a a": a + 1,
    }
    counts_df = spark.createDataFrame(
        [("en", *entry) for entry in counts.items()], ["lang", "phrase", "count"]
    )
    monkeypatch.setattr(collocations, "frequent_phrases", lambda *_: counts_df)
    ranked_df = collocations.top_collocations(
        collocations.find_collocations(counts_df), 3
    )
    score = 1000 * a * n // unigram_count**2
    assert values(ranked_df, "rank", "phrase", "score") == [
        (1, "a a", score),
        (2, "a z", score),
        (3, "z a", score),
    ]


@given(
    st.lists(st.lists(st.integers(0, 30), min_size=1), min_size=1), st.integers(1, 12)
)
def test_summaries_retain_frequent_keys_in_any_merge_order(streams, threshold):
    true_counts = Counter(key for stream in streams for key in stream)
    capacity = misra_gries.required_capacity(true_counts.total(), threshold)
    exact_summaries = [
        misra_gries.Summary(*np.unique(stream, return_counts=True))
        for stream in streams
    ]
    partial_merges = [
        misra_gries.merge_summaries(exact_summaries[start::2], capacity)
        for start in (0, 1)
    ]
    for summary in (
        misra_gries.merge_summaries(exact_summaries, capacity),
        misra_gries.merge_summaries(partial_merges, capacity),
    ):
        counters = Counter(dict(zip(summary.keys, summary.counters)))
        assert len(counters) <= capacity and summary.error <= true_counts.total() / (
            capacity + 1
        )
        assert all(
            0 <= count - counters[key] <= summary.error
            for key, count in true_counts.items()
        )
        assert set(summary.possibly_frequent(threshold)) >= {
            key for key in true_counts if true_counts[key] >= threshold
        }


def test_undersized_summary_raises():
    summary = misra_gries.merge_summaries(
        [misra_gries.Summary(np.arange(4), np.full(4, 5))], capacity=3
    )
    with pytest.raises(ValueError, match="may have lost"):
        summary.possibly_frequent(5)


@given(st.lists(st.tuples(st.integers(0, 2**63 - 1), st.integers(0, 300), st.just(0))))
def test_column_codec_round_trip(rows):
    columns = np.array(rows, np.int64).reshape(-1, 3).T
    codec = ColumnCodec()
    assert np.array_equal(codec.unpack(codec.pack(*columns)), columns)
