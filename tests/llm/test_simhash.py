"""Test SimHash fingerprints against a reference implementation, and links against an all-pairs comparison."""

import random
import re
import string
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql.functions import create_map, lit, lower
from xxhash import xxh64_intdigest

from jamhouse.llm import jobs, simhash
from tests.brute_force import components
from tests.llm.texts import documents, prose
from tests.support import values

ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWERCASE_MAP)
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def distance(a: int, b: int) -> int:
    return ((a ^ b) % 2**64).bit_count()


def groups(edges) -> set[frozenset]:
    return set(map(frozenset, components(edges)))


def reference_simhash(docs: list[tuple]) -> list[tuple]:
    fingerprints = {doc_id: plain_fingerprint(text) for doc_id, text in docs}
    clusters = groups(
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if distance(fingerprints[a], fingerprints[b]) <= 2
    )
    component_ids = {doc_id: min(cluster) for cluster in clusters for doc_id in cluster}
    return [
        (doc_id, fingerprints[doc_id], component_ids.get(doc_id, doc_id))
        for doc_id in fingerprints
    ]


def test_fingerprints_match_reference(spark):
    texts = [
        None,
        "",
        " \n",
        "One",
        "one\tTWO",
        "a b c d",
        "É é \x1c x\vy",
        "x y z " * 30_000 + "end",
    ]
    result_df = documents(spark, *texts).select(
        "doc_id", simhash.fingerprint("text").alias("print")
    )
    assert [
        value % 2**64 for _, value in values(result_df, "doc_id", "print")
    ] == list(map(plain_fingerprint, texts))


@pytest.mark.parametrize(
    ("max_distance", "crowded_cell"),
    [(1, 1_000), (2, 1_000), (2, 3), (3, 3), (4, 1_000)],
)
def test_links_yield_same_components_as_all_pairs(strained, max_distance, crowded_cell):
    rng, fingerprints = random.Random(max_distance), {0, 1, 2**63, 2**64 - 1}
    for cluster_size in [2] * 60 + [6] * 10 + [120]:
        centre = rng.getrandbits(64)
        flipped_bits = (
            rng.sample(range(64), rng.randint(0, 3)) for _ in range(cluster_size)
        )
        fingerprints |= {
            centre ^ sum(1 << bit for bit in bits) for bits in flipped_bits
        }
    fingerprints = [value - 2**64 * (value >> 63) for value in fingerprints]
    fingerprints_df = strained.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint long"
    )

    edges = simhash.links(fingerprints_df, max_distance, crowded_cell).collect()
    assert all(0 < distance(a, b) <= max_distance for a, b in edges)
    assert groups(edges) == groups(
        pair
        for pair in combinations(fingerprints, 2)
        if distance(*pair) <= max_distance
    )


def test_transitive_near_duplicates_form_one_component(spark):
    words = prose(1, 1_500).split()
    texts = [" ".join(words[start:]) for start in range(0, 120, 2)] + [prose(2, 100)]
    expected = reference_simhash(list(enumerate(texts)))
    assert any(
        distance(fingerprint, expected[component_id][1]) > 2
        for _, fingerprint, component_id in expected
    )
    actual = simhash.find_near_duplicates(documents(spark, *texts)).collect()
    assert (
        sorted(
            (doc_id, fingerprint % 2**64, component_id)
            for doc_id, fingerprint, component_id in actual
        )
        == expected
    )


@pytest.fixture(scope="module")
def odd(strained):
    rows = [
        (1, None),
        (2, ""),
        (3, "A b"),
        (3, "A b"),
        (3, "a B"),
        (4, "a b"),
        (None, "a b"),
        (3, "other"),
    ]
    rows += [
        (None, "nameless"),
        (None, "nameless"),
        *((doc_id, "hot copy") for doc_id in range(100, 400)),
    ]
    docs = documents(
        strained, *({"doc_id": doc_id, "text": text} for doc_id, text in rows)
    )
    return docs.withColumn("tags", create_map(lit("k"), "doc_id"))


def test_assigns_components_to_edge_case_rows(odd):
    assert Counter(
        (row.doc_id, row.component_id)
        for row in simhash.find_near_duplicates(odd).collect()
    ) == {
        **{(1, 1): 1, (2, 1): 1, (3, 3): 4, (4, 3): 1, (None, 3): 1, (None, None): 2},
        **{(doc_id, 100): 1 for doc_id in range(100, 400)},
    }


def test_deduplication_keeps_one_row_per_component(odd):
    deduplicated_df = simhash.deduplicate_documents(odd)
    assert deduplicated_df.columns == odd.columns
    assert values(
        deduplicated_df.withColumn("text", lower("text")), "doc_id", "text"
    ) == [(None, "nameless"), (1, None), (3, "a b"), (3, "other"), (100, "hot copy")]


def test_handles_empty_input(spark):
    assert simhash.find_near_duplicates(documents(spark)).collect() == []


def test_sample_corpus_matches_brute_force(corpus):
    expected = reference_simhash(values(corpus.documents, "doc_id", "text"))
    actual = jobs.group_near_duplicates(corpus.spark, corpus.folder).collect()
    assert sorted(actual) == [
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, fingerprint, component_id in expected
    ]
