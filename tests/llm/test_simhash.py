"""Tests for SimHash against a per-bit majority vote and a brute-force comparison of all pairs."""

import random
from itertools import combinations

import pytest
import xxhash

from playmart.llm import queries, simhash
from playmart.llm.simhash import find_close_pairs, group_near_duplicates
from playmart.operators.frames import create_literal_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    corpus,
    lowered,
    generate_text,
    read_sample_rows,
    words,
)
from tests.support import get_sample_folder


def voted(text):
    tokens = words(lowered(text))
    shingles = [
        " ".join(tokens[start : start + 3])
        for start in range(max(len(tokens) - 2, bool(tokens)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def brute_force_close_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a, b in combinations(range(len(fingerprints)), 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]


def reference_connected_components(fingerprints):
    labels = list(range(len(fingerprints)))
    for pair in brute_force_close_pairs(fingerprints, 2):
        merged_labels = {labels[node] for node in pair}
        labels = [
            min(merged_labels) if label in merged_labels else label for label in labels
        ]
    return labels


def test_clusters_transitive_matches_and_edge_case_long_skewed_and_duplicate_documents(
    spark, no_broadcast, monkeypatch
):
    monkeypatch.setattr(simhash, "LINKS_PER_TASK", 20)
    rng = random.Random(8)
    base_words = generate_text(rng, 1100).split()
    texts = [" ".join(base_words[start : start + 1000]) for start in range(0, 100, 2)]
    texts += [*EDGE_CASE_TEXTS, "ONE", *["hot copy"] * 200, generate_text(rng, 20_000)]
    fingerprints = list(map(voted, texts))
    docs = corpus(spark, texts)
    actual = collect_by_doc_id(
        group_near_duplicates(docs.union(docs.filter("doc_id = 0"))),
        "fingerprint",
        "component_id",
    )
    expected = list(zip(fingerprints, reference_connected_components(fingerprints)))
    assert [(value % 2**64, component) for value, component in actual] == [
        expected[0],
        *expected,
    ]
    assert any(
        (value ^ fingerprints[component]).bit_count() > 2
        for value, component in expected
    )


@pytest.mark.parametrize(
    ("distance", "max_bucket"), [(0, 256), (2, 256), (2, 8), (3, 60)]
)
def test_finds_each_close_pair_exactly_once_regardless_of_bucket_splits(
    spark, distance, max_bucket
):
    rng = random.Random(distance)
    base_fingerprint = rng.getrandbits(64)
    variable_bits = [63, *rng.sample(range(63), 10)]
    fingerprints = list(
        {
            base_fingerprint
            ^ sum(1 << bit for bit in variable_bits if rng.random() < 0.5)
            for _ in range(300)
        }
    )
    rows = [
        (node, value - (value >> 63 << 64)) for node, value in enumerate(fingerprints)
    ]
    pairs_df = find_close_pairs(
        create_literal_df(spark, rows, "node bigint, fingerprint bigint"),
        distance,
        max_bucket,
    )
    assert sorted(
        tuple(sorted(pair)) for pair in pairs_df.collect()
    ) == brute_force_close_pairs(fingerprints, distance)


def test_query_matches_reference_on_sample_documents(spark):
    fingerprints = [
        voted(row["text"]) for _, row in sorted(read_sample_rows("sf0.001").items())
    ]
    actual = collect_by_doc_id(
        queries.near_copies(spark, get_sample_folder("sf0.001")),
        "fingerprint",
        "component_id",
    )
    assert actual == [
        (f"{value:016x}", component)
        for value, component in zip(
            fingerprints, reference_connected_components(fingerprints)
        )
    ]
