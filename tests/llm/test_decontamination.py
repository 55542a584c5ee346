"""The search against comparing every item with every document. The items are made up for the tests."""

import random
from collections import Counter

import pytest
import regex

from jamhouse.llm import decontamination, jobs
from jamhouse.llm.decontamination import (
    DecontaminationConfig,
    decontaminate,
    leaks_per_document,
    compute_signatures,
)
from tests.llm.texts import documents, prose, with_clashing_columns
from tests.support import get_physical_plan, values


def benchmark(spark, *items: tuple):
    return with_clashing_columns(
        spark.createDataFrame(items, "item_id long, text string")
    )


def split_words(text: str) -> list[str]:
    return regex.findall(r"(?V1)\p{Han}|[\p{L}\p{M}\p{N}--\p{Han}]+", text.lower())


def shingles(words: list[str], width: int) -> set[tuple]:
    return {tuple(words[i : i + width]) for i in range(len(words) - width + 1)}


def brute_force_matches(
    docs: list[tuple], items: list[tuple], threshold: float
) -> list[tuple]:
    tokenised_items = [(item_id, split_words(text)) for item_id, text in items]
    shingled_items = [
        (item_id, len(words), shingles(words, min(len(words), 5)))
        for item_id, words in tokenised_items
        if words
    ]
    matches = []
    for doc_id, text in docs:
        words = split_words(text)
        doc_shingles = set().union(
            *(
                shingles(words, width)
                for width in {min(size, 5) for _, size, _ in shingled_items}
            )
        )
        overlaps = [
            (item_id, len(item & doc_shingles) / len(item), size)
            for item_id, size, item in shingled_items
        ]
        matches.append(
            (doc_id, [overlap for overlap in overlaps if overlap[1] >= threshold])
        )
    return matches


@pytest.mark.parametrize(
    "search",
    [
        DecontaminationConfig(),
        DecontaminationConfig(threshold=0.5, block_shingles=1_000),
    ],
)
def test_partial_leaks_match_brute_force(strained, search):
    rng = random.Random(5)
    items = list(
        enumerate(
            prose(seed, rng.choice([5, 9, 14, 20, 37, 70, 300])) for seed in range(30)
        )
    )
    texts = []
    for seed in range(300):
        words = rng.choice(items)[1].split()
        leaked_words = words[rng.randint(0, len(words) // 2) // 2 :]
        leaked_words.insert(rng.randint(0, len(leaked_words)), "interrupted")
        texts.append(
            " ".join([prose(100 + seed, rng.choice([0, 50, 2_000])), *leaked_words])
        )
    expected = brute_force_matches(list(enumerate(texts)), items, search.threshold)
    assert 50 < sum(bool(leaks) for _, leaks in expected) < 280
    leaks_df = leaks_per_document(
        documents(strained, *texts), benchmark(strained, *items), search
    )
    assert values(leaks_df, "doc_id", "leaks") == expected


def test_detects_short_and_unspaced_items_without_materialising_text(
    spark, monkeypatch
):
    items = ["Who wrote Hamlet? Shakespeare", "谁写了红楼梦？答案：曹雪芹", "曹雪"]
    items += ["three short words", "two words", "Kilimanjaro"]
    texts = [
        f"{prose(seed, 30)}。你好{item}再见 {prose(-seed, 30)}"
        for seed, item in enumerate(items)
    ]
    texts += [
        "who wrote Hamlet, Marlowe?",
        "short words, three",
        "two kilimanjaros",
        " ".join(items),
        texts[0],
    ]
    expected = brute_force_matches(list(enumerate(texts)), list(enumerate(items)), 0.8)
    assert [len(leaks) for _, leaks in expected] == [1, 2, 1, 1, 1, 1, 0, 0, 0, 6, 1]

    written_columns = []
    original_written = decontamination.written
    monkeypatch.setattr(
        decontamination,
        "written",
        lambda df: written_columns.append(df.columns) or original_written(df),
    )
    docs = documents(spark, *texts)
    benchmark_df = benchmark(spark, *enumerate(items))
    three_block_config = DecontaminationConfig(block_shingles=4)
    for config in (DecontaminationConfig(), three_block_config):
        assert (
            values(leaks_per_document(docs, benchmark_df, config), "doc_id", "leaks")
            == expected
        )
    assert written_columns.count(["digest", "leaks"]) == 2
    assert values(decontaminate(docs, benchmark_df, three_block_config), "doc_id") == [
        6,
        7,
        8,
    ]
    assert not any({"text", "row"} & set(columns) for columns in written_columns)


def test_signature_size_grows_with_item_length(spark):
    signatures_df = compute_signatures(
        benchmark(
            spark, *((size, prose(size, size + 4)) for size in (1, 9, 16, 17, 500))
        ),
        DecontaminationConfig(),
    )
    assert values(
        signatures_df.selectExpr("item_id", "size(signature) AS k"), "item_id", "k"
    ) == [(1, 1), (9, 4), (16, 4), (17, 7), (500, 103)]


def test_edge_case_rows(spark):
    item = prose(1, 8)
    ten_shingle_words = prose(2, 14).split()
    benchmark_df = benchmark(
        spark,
        (1, item),
        (None, item),
        (2, " ".join(ten_shingle_words)),
        (3, None),
        (4, ""),
        (5, "too short"),
    )
    reformatted_doc = {
        "doc_id": 9,
        "text": "«" + item.upper().replace(" ", ",\n") + "»",
    }
    texts = [
        None,
        "",
        "too short",
        " ".join(ten_shingle_words[:11]),
        " ".join(ten_shingle_words[:12]),
        f"{prose(3, 200_000)} {item}",
    ]
    docs = documents(
        spark, *texts, reformatted_doc, reformatted_doc, {"doc_id": None, "text": item}
    )

    leaks_df = leaks_per_document(docs, benchmark_df)
    assert Counter(row[:4] for row in leaks_df.collect()) == {
        **{(doc_id, False, 0, 0): 1 for doc_id in (0, 1, 3)},
        (2, True, 1, 1): 1,
        (4, True, 1, 0.8): 1,
        (5, True, 2, 1): 1,
        (9, True, 2, 1): 2,
        (None, True, 2, 1): 1,
    }
    clean_df = decontaminate(docs, benchmark_df)
    assert clean_df.columns == docs.columns and values(clean_df, "doc_id") == [0, 1, 3]
    assert "Exchange" not in get_physical_plan(clean_df)


def test_empty_benchmark_or_corpus(spark):
    assert leaks_per_document(documents(spark, "text"), benchmark(spark)).collect() == [
        (0, False, 0, 0, [])
    ]
    assert (
        leaks_per_document(
            documents(spark), benchmark(spark, (1, prose(1, 20)))
        ).collect()
        == []
    )


def test_sample_corpus_matches_brute_force(corpus):
    expected = brute_force_matches(
        values(corpus.documents, "doc_id", "text"),
        values(corpus.benchmark, "item_id", "text"),
        0.8,
    )
    assert any(leaks for _, leaks in expected)
    assert (
        values(
            jobs.find_benchmark_leaks(corpus.spark, corpus.folder), "doc_id", "leaks"
        )
        == expected
    )
