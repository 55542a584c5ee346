"""Test that each pipeline stage consumes the previous stage's output and produces the expected rows."""

from collections import Counter

import pytest

import corpus_pipeline
from jamhouse.llm.corpus import CorpusReader
from jamhouse.session import written
from tests.llm.texts import documents, prose
from tests.support import values

BENCHMARK_ITEM = prose(1_000, 20)


def write_corpus(spark, output_dir, docs, labels: list, items: list) -> str:
    docs.selectExpr("*", "bigint(length(text)) AS n_chars").write.parquet(
        f"{output_dir}/documents.parquet"
    )
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(
        f"{output_dir}/labels.parquet"
    )
    spark.createDataFrame(items, "item_id long, text string").write.parquet(
        f"{output_dir}/benchmark.parquet"
    )
    return str(output_dir)


def test_each_stage_outputs_expected_documents(spark, tmp_path):
    clean_rows = [
        {"doc_id": i, "text": prose(i, 60), "source": "ab"[i % 2]} for i in range(200)
    ]
    # The offensive word is made up for the test.
    toxic_rows = [
        {"doc_id": i, "text": f"{prose(i, 60)} grobnak"} for i in range(200, 240)
    ]
    duplicate_rows = [
        clean_rows[0],
        clean_rows[0] | {"doc_id": 300},
        {"doc_id": None, "text": clean_rows[1]["text"].upper()},
    ]
    edge_cases = [
        {"doc_id": 400, "text": f"{prose(400, 30_000)} {BENCHMARK_ITEM}"},
        {"doc_id": 500},
        {"doc_id": 501, "text": ""},
    ]
    docs = documents(spark, *clean_rows, *toxic_rows, *duplicate_rows, *edge_cases)
    labels = [(i, 1, int(i >= 200)) for i in range(0, 240, 2)]
    corpus_dir = write_corpus(spark, tmp_path, docs, labels, [(1, BENCHMARK_ITEM)])

    results = [docs]
    for _, stage in corpus_pipeline.STAGES:
        results.append(written(stage(spark, results[-1], corpus_dir)))
    assert all(result.columns == docs.columns for result in results[:-1])
    _, non_toxic, deduplicated, decontaminated, resampled, manifest = (
        Counter(values(result, "doc_id")) for result in results
    )
    assert non_toxic == Counter([*range(200), 0, 300, None, 400, 500, 501])
    assert deduplicated == Counter([*range(200), 400, 500])
    assert decontaminated == Counter([*range(200), 500])
    assert [sum(resampled[i] for i in range(start, 200, 2)) for start in (0, 1)] == [
        143,
        57,
    ]
    assert manifest == resampled


def test_sample_corpus_produces_contiguous_token_stream(spark, data_dir):
    manifest = corpus_pipeline.run(spark, data_dir).orderBy("start").toPandas()
    assert manifest.doc_id.is_monotonic_increasing
    assert (manifest.start + manifest.n_tokens).equals(manifest.n_tokens.cumsum())
    assert len(manifest) == pytest.approx(
        0.8 * CorpusReader(spark, data_dir).documents.count(), rel=0.15
    )


def test_empty_corpus(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_corpus(spark, tmp_path, documents(spark), [], [])
        ).collect()
        == []
    )
