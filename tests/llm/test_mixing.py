"""Test source targets against hand-computed values, and sampling against a full sort of each stratum."""

import math
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from jamhouse.llm import jobs
from jamhouse.llm.expressions import uniform
from jamhouse.llm.mixing import (
    STRATA_PER_DOUBLING,
    MixConfig,
    sample_copy_counts,
    resample_documents,
)
from tests.llm.texts import documents
from tests.support import assert_same_rows, get_physical_plan

MIX = MixConfig(weights=(5, 2, 1))


def make_sized_document(source: str | None, num_words: int, **extra_fields) -> dict:
    return {"source": source, "text": "w \t" * num_words, **extra_fields}


def test_targets_are_capped_and_excess_is_redistributed_iteratively(strained):
    # In code point order the weights are 5, 2, 1, 5, 2. "Z" is capped first; "a" only after receiving excess from "Z".
    sizes = {"Z": 10, "a": 50, "b": 440, "é": 300, None: 200}
    rows = sample_copy_counts(
        documents(strained, *(make_sized_document(*entry) for entry in sizes.items())),
        MIX,
    ).collect()
    assert {row.source: row.source_size for row in rows} == sizes
    targets = {"Z": 30, "a": 150, "b": 102.5, "é": 512.5, None: 205}
    assert {row.source: row.target for row in rows} == pytest.approx(targets)
    assert {row.source: row.taken for row in rows} == {
        "Z": 30,
        "a": 150,
        "b": 0,
        "é": 600,
        None: 200,
    }


@pytest.fixture(scope="module")
def crowd(spark):
    """Return 6,000 documents split 40/60 between two sources."""
    return spark.range(6_000).selectExpr(
        "id AS doc_id",
        "repeat('w ', 1 + pmod(hash(id), 900)) AS text",
        "if(id % 5 < 2, 'a', 'b') AS source",
    )


def test_sampling_selects_lowest_pareto_ranks_per_stratum(crowd):
    random_df = crowd.select(
        "doc_id", uniform(lit(MIX.seed), "doc_id", "text").alias("lot")
    )
    for _, rows in (
        sample_copy_counts(crowd, MIX)
        .join(random_df, "doc_id")
        .toPandas()
        .groupby("source")
    ):
        size, target = rows["size"], rows.target.iloc[0]
        base_copies, fraction = divmod(target / size.sum(), 1)
        priority = size / (size + MIX.half_priority_size)
        inclusion_prob = fraction + min(fraction, 1 - fraction) * (
            priority - (priority * size).sum() / size.sum()
        )
        rank = (rows.lot / (1 - rows.lot)) / (inclusion_prob / (1 - inclusion_prob))
        ranked = rows.assign(
            rank=rank, drawn=rows.copies - base_copies, inclusion=inclusion_prob
        ).sort_values("rank")
        for _, stratum in ranked.groupby(
            size.map(
                lambda num_words: math.floor(math.log2(num_words) * STRATA_PER_DOUBLING)
            )
        ):
            assert (
                stratum.drawn.isin([0, 1]).all()
                and stratum.drawn.is_monotonic_decreasing
            )
            assert stratum.drawn.sum() == pytest.approx(
                stratum.inclusion.sum(), abs=1.6
            )
        assert rows.taken.sum() == pytest.approx(target, rel=0.005)


def test_sampling_is_deterministic_and_varies_by_seed(crowd):
    baseline_df = sample_copy_counts(crowd, MIX)
    assert_same_rows(baseline_df, sample_copy_counts(crowd.repartition(5), MIX))
    assert not baseline_df.exceptAll(
        sample_copy_counts(crowd, MixConfig(MIX.weights, seed=1))
    ).isEmpty()
    assert "Python" not in get_physical_plan(baseline_df)


def test_resampling_matches_copy_counts_for_edge_case_rows(strained):
    blank_rows = [{"source": "blank", "text": text} for text in (None, "", " \n")]
    duplicate_rows = [
        make_sized_document("a", 4, doc_id=doc_id) for doc_id in (7, 7, None)
    ]
    docs = documents(
        strained,
        *blank_rows,
        *duplicate_rows,
        make_sized_document("a", 0, doc_id=8),
        make_sized_document("b", 200_000, doc_id=9),
    )
    copy_counts = sample_copy_counts(docs, MIX).collect()
    assert Counter(
        (row.doc_id, row.size, row.target, row.copies) for row in copy_counts
    ) == {
        **{(doc_id, 0, 0, 0): 1 for doc_id in range(3)},
        (7, 4, 36, 3): 2,
        (None, 4, 36, 3): 1,
        (8, 0, 36, 3): 1,
        (9, 200_000, 199_976, 1): 1,
    }
    resampled_df = resample_documents(docs, MIX)
    assert resampled_df.columns == docs.columns
    assert Counter(row.doc_id for row in resampled_df.collect()) == {
        7: 6,
        None: 3,
        8: 3,
        9: 1,
    }


def test_duplicate_rows_get_equal_copy_counts_and_count_towards_target(strained):
    docs = strained.range(0, 6_000, 1, 4).selectExpr(
        "id % 1000 AS doc_id",
        "'four words of text' AS text",
        "if(id % 2 = 0, 'a', 'b') AS source",
    )
    copy_counts = sample_copy_counts(docs, MIX).toPandas()
    assert (
        len(copy_counts) == 6_000
        and copy_counts.groupby("doc_id").copies.nunique().eq(1).all()
    )
    for (_, target), sampled_size in (
        copy_counts.groupby(["source", "target"]).taken.sum().items()
    ):
        assert sampled_size == pytest.approx(target, abs=6 * 4)


def test_empty_input(spark):
    assert sample_copy_counts(documents(spark), MIX).collect() == []


def test_small_sources_in_sample_corpus_meet_targets_within_tolerance(spark, data_dir):
    source_totals = (
        jobs.mix_sources(spark, data_dir)
        .groupBy("source", "target")
        .sum("taken")
        .collect()
    )
    assert all(
        sampled_size == pytest.approx(target, rel=0.05)
        for _, target, sampled_size in source_totals
    )
