"""Test encoding, the token store and token statistics against a reference tokenizer run on whole texts."""

import os
import struct
import zlib
from itertools import accumulate, pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import orc
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer
from xxhash import xxh64_digest

from jamhouse.llm import batches, encoding, jobs, token_counts, token_store
from jamhouse.llm.encoding import Encoder, read_tokenizer
from tests.llm.texts import documents, prose
from tests.support import values

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "it's <|endoftext|>",
    "a.\n\nb   c",
    "日本語 😀\0",
    prose(1, 60_000),
    "twice",
    "twice",
]
FRAGMENTS = [
    *" \n\t\r.,'aZé1! \u0085 　\u001ć€😀",
    "'s",
    "  ",
    ".\n",
    " the",
    "<|endoftext|>",
]


def make_reference_encoder(definition: str):
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def encode_texts(encoder: Encoder, texts: list[str]) -> list[list[int]]:
    ids, offsets = encoder.encode(pa.array(["skipped", *texts])[1:])
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


@pytest.fixture(scope="module")
def definition():
    return read_tokenizer()


@pytest.fixture(scope="module")
def ids_of(definition):
    return make_reference_encoder(definition)


@pytest.fixture(scope="module")
def encoder(definition):
    return Encoder(definition)


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2)).map("".join),
        max_size=4,
    )
)
def test_piecewise_encoding_matches_whole_text_encoding(encoder, ids_of, texts):
    assert encode_texts(encoder, texts) == list(map(ids_of, texts))


def test_encoding_handles_cache_resets_and_slot_collisions(
    definition, ids_of, monkeypatch
):
    monkeypatch.setattr(encoding, "REMEMBERED_BYTES", 600)
    monkeypatch.setattr(encoding, "SLOTS", 16)
    encoder = Encoder(definition)
    for seed, num_words in enumerate([40, 40, 40, 2_000, 40]):
        assert encode_texts(encoder, [prose(seed, num_words)]) == [
            ids_of(prose(seed, num_words))
        ]


def test_other_tokenizer_types_fall_back_to_whole_text_encoding():
    definition = read_tokenizer(
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )
    texts = ["Two  Words.", "", "É, à"]
    assert encode_texts(Encoder(definition), texts) == list(
        map(make_reference_encoder(definition), texts)
    )


def test_slicing_does_not_split_texts(monkeypatch):
    monkeypatch.setattr(batches, "SLICE_BYTES", 4)
    chunks = batches.iter_slices(pa.array(["ab", "c", "a long text", "", "d"]))
    assert [chunk.to_pylist() for chunk in chunks] == [
        ["ab", "c", "a long text"],
        ["", "d"],
    ]


def test_token_store_round_trips_all_rows_in_order(
    strained, definition, ids_of, tmp_path
):
    tied_texts = sorted(
        ["a tie", "b tie", "b tie"],
        key=lambda text: struct.unpack(">q", xxh64_digest(text.encode(), 42)),
    )
    sorted_rows = [
        (-5, "first"),
        *enumerate(EDGE_CASE_TEXTS),
        *((50, text) for text in tied_texts),
        (None, "last"),
    ]
    docs = documents(
        strained,
        *({"doc_id": doc_id, "text": text} for doc_id, text in reversed(sorted_rows)),
    )
    token_store.write_tokens(docs, str(tmp_path), definition, end_id=7)

    expected = [ids_of(text) + [7] for _, text in sorted_rows]
    starts = accumulate(map(len, expected), initial=0)
    assert values(
        token_store.read_tokens(strained, str(tmp_path)),
        "start",
        "doc_id",
        "n_tokens",
        "ids",
    ) == [
        (start, doc_id, len(ids), ids)
        for start, (doc_id, _), ids in zip(starts, sorted_rows, expected)
    ]
    files = sorted(tmp_path.glob("tokens/*.orc"))
    assert len(files) > 1
    assert [
        ids for file in files for ids in orc.read_table(file)["ids"].to_pylist()
    ] == expected
    with pytest.raises(AnalysisException, match="exists"):
        token_store.write_tokens(docs, str(tmp_path), definition, end_id=7)


@pytest.mark.parametrize(
    ("doc_id", "text"), [("bigint(NULL)", "string(id)"), ("7L", "'the same'")]
)
def test_skewed_doc_id_is_distributed_across_shards(
    strained, definition, tmp_path, doc_id, text
):
    docs = strained.range(0, 900, 1, 9).selectExpr(
        f"{doc_id} AS doc_id", f"{text} AS text"
    )
    token_store.write_tokens(docs, str(tmp_path), definition, end_id=2)

    shard_sizes = [orc.ORCFile(file).nrows for file in tmp_path.glob("tokens/*.orc")]
    assert sum(shard_sizes) == 900 and max(shard_sizes) <= 400
    starts, lengths = zip(
        *values(token_store.read_tokens(strained, str(tmp_path)), "start", "n_tokens")
    )
    assert list(starts) == list(accumulate(lengths[:-1], initial=0))


def count_scanned_rows(df) -> int:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numOutputRows")
        .value()
    )


def test_stripes_are_read_in_parallel_and_row_groups_are_skipped(
    spark, definition, tmp_path
):
    session, path = spark.newSession(), str(tmp_path)
    session.conf.set("spark.sql.shuffle.partitions", "1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    docs = session.range(40_000).selectExpr(
        "2 * id AS doc_id", "sha(string(id)) AS text"
    )
    token_store.write_tokens(docs, path, definition, end_id=2, stripe_bytes=2**16)

    (file,) = Path(path).glob("tokens/*.orc")
    orc_file = orc.ORCFile(file)
    assert orc_file.nstripes > 3 and orc_file.row_index_stride == 1_000
    assert file.stat().st_size < 2 * sum(
        orc_file.read(["n_tokens"])["n_tokens"].to_pylist()
    )

    tokens_df = token_store.read_tokens(session, path)
    assert 0 < count_scanned_rows(tokens_df.where("doc_id = 30000")) <= 1_000
    # This ID is within a row group's min/max range, so only the Bloom filter can rule it out.
    assert count_scanned_rows(tokens_df.where("doc_id = 30001")) == 0
    session.conf.set("spark.sql.files.maxPartitionBytes", file.stat().st_size // 4)
    assert tokens_df.selectExpr("spark_partition_id()").distinct().count() >= 3


def test_sample_corpus_offsets_and_checksums_match_reference(corpus, ids_of):
    start, expected = 0, []
    for doc_id, text in values(corpus.documents, "doc_id", "text"):
        ids = ids_of(text) + [2]
        expected.append(
            (doc_id, start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        )
        start += len(ids)
    assert (
        sorted(jobs.store_token_ids(corpus.spark, corpus.folder).collect()) == expected
    )


def test_truncation_stats_match_brute_force_at_every_context_limit(
    strained, definition, ids_of
):
    texts = [*EDGE_CASE_TEXTS, *(prose(seed, seed % 7) for seed in range(11))]
    lengths = sorted(len(ids_of(text)) for text in texts)
    histogram = token_counts.compute_length_histogram(
        documents(strained, *texts), definition
    )

    expected = []
    for limit in range(lengths[-1] + 1):
        kept_tokens = sum(min(length, limit) for length in lengths)
        num_truncated = sum(length > limit for length in lengths)
        expected.append(
            (
                limit,
                lengths.count(limit),
                num_truncated,
                (20 - num_truncated) / 20,
                kept_tokens,
                sum(lengths) - kept_tokens,
            )
        )
    actual = token_counts.compute_truncation_stats(histogram).collect()
    assert sorted(row[:6] for row in actual) == expected
    assert {row[6:] for row in actual} == {(20, sum(lengths))}
    quantiles = token_counts.compute_length_quantiles(
        histogram, [0, 0.35, 0.5, 0.951, 1]
    )
    assert values(quantiles, "length") == [lengths[i] for i in (0, 6, 9, 19, 19)]


def test_handles_empty_input(spark, definition):
    assert jobs.write_and_read_tokens(documents(spark)).collect() == []
    assert (
        token_counts.compute_truncation_stats(
            token_counts.compute_length_histogram(documents(spark), definition)
        ).collect()
        == []
    )
