"""Tests for SimHash and its Golay keys against a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from channelbook.errors import InputError
from channelbook.llm import jobs
from channelbook.llm.corpus import read_table
from channelbook.llm.golay import GolayKeys
from channelbook.llm.simhash import (
    link_similar_fingerprints,
    drop_near_duplicates,
    find_near_duplicates,
    simhash,
)
from tests.llm.documents import (
    EDGE_CASE_ROWS,
    generate_text,
    collect_sorted_by_id,
    make_corpus_from_texts,
    words_of,
)
from tests.support import table


def plain_fingerprint(text, width=3):
    words = words_of(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingle_starts = range(max(len(words) - width + 1, bool(words)))
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[n : n + width]), 42)
        for n in shingle_starts
    ]
    bit_counts = (
        np.array(hashes, np.uint64)[:, None] >> np.arange(64, dtype=np.uint64) & 1
    ).sum(axis=0)
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def find_component_roots(nodes, edges):
    parents = {node: node for node in nodes}

    def find(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find, edge))
        parents[high] = low
    return [find(node) for node in nodes]


def is_within_hamming_distance(a, b, max_distance=3):
    return ((a ^ b) % 2**64).bit_count() <= max_distance


def reference_components(texts):
    fingerprints = list(map(plain_fingerprint, texts))
    pairs = combinations(range(len(fingerprints)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if is_within_hamming_distance(fingerprints[a], fingerprints[b])
    ]
    return list(
        zip(
            fingerprints,
            find_component_roots(range(len(fingerprints)), edges),
            strict=True,
        )
    )


def test_fingerprints_within_three_bit_flips_share_a_key():
    patterns = [bits for count in range(4) for bits in combinations(range(64), count)]
    error_masks = np.array(
        [sum(1 << bit for bit in bits) for bits in patterns], np.uint64
    )
    fingerprints = np.random.default_rng(0).integers(-(2**63), 2**63, len(error_masks))
    golay = GolayKeys()
    keys_by_side = (
        golay.keys(side)
        for side in (fingerprints, fingerprints ^ error_masks.view(np.int64))
    )
    shared_keys = np.intersect1d(
        *(row_indices << 40 | keys for row_indices, keys in keys_by_side)
    )
    assert len(np.unique(shared_keys >> 40)) == len(error_masks) == 43_745


def test_unrelated_fingerprints_rarely_share_a_key():
    _, keys = GolayKeys().keys(
        np.random.default_rng(1).integers(-(2**63), 2**63, 20_000)
    )
    assert len(keys) < 50 * 20_000
    assert len(keys) - len(np.unique(keys)) < 40


@pytest.mark.parametrize(("distance", "bucket_rows"), [(3, 2048), (3, 24), (1, 2048)])
def test_connected_components_match_brute_force(spark, distance, bucket_rows):
    rng = random.Random(0)
    centres = [rng.getrandbits(64) - 2**63 for _ in range(3)]
    error_bits = (rng.sample(range(63), rng.randint(2, 4)) for _ in range(900))
    error_masks = (sum(1 << bit for bit in bits) for bits in error_bits)
    fingerprints = sorted({rng.choice(centres) ^ mask for mask in error_masks})
    df = table(spark, "fingerprint long", zip(fingerprints))
    edges = link_similar_fingerprints(df, distance, bucket_rows).collect()
    pairs = [
        pair
        for pair in combinations(fingerprints, 2)
        if is_within_hamming_distance(*pair, distance)
    ]
    assert pairs and find_component_roots(fingerprints, edges) == find_component_roots(
        fingerprints, pairs
    )


@pytest.mark.parametrize("width", [1, 3, 5])
def test_fingerprints_match_reference(spark, width):
    texts = [
        None,
        "",
        "a",
        "A  b",
        "a b c",
        "a b c d",
        "É é\tx y",
        "x y z " * 9,
        generate_text(99, 0),
    ]
    rows = collect_sorted_by_id(
        make_corpus_from_texts(spark, texts).select("doc_id", simhash(width))
    )
    assert [row[1] % 2**64 for row in rows] == [
        plain_fingerprint(text, width) for text in texts
    ]


def test_transitive_near_duplicates_form_one_component(spark):
    words = generate_text(3000, 5).split()
    texts = [" ".join(words[n : n + 2000]) for n in range(0, 300, 2)]
    rows = collect_sorted_by_id(
        find_near_duplicates(make_corpus_from_texts(spark, texts).repartition(3))
    )
    assert [
        (row.fingerprint % 2**64, row.component_id) for row in rows
    ] == reference_components(texts)
    assert any(
        not is_within_hamming_distance(
            row.fingerprint, rows[row.component_id].fingerprint
        )
        for row in rows
    )
    assert all(row.kept == (row.doc_id == row.component_id) for row in rows)


def test_edge_case_rows(odd_docs):
    rows = collect_sorted_by_id(find_near_duplicates(odd_docs))
    assert [row.fingerprint % 2**64 for row in rows] == [
        plain_fingerprint(r[1]) for r in EDGE_CASE_ROWS
    ]
    assert [row.component_id for row in rows] == [
        -3,
        -3,
        -3,
        3,
        4,
        4,
        4,
        6,
        2**62,
        None,
    ]
    deduplicated = drop_near_duplicates(odd_docs)
    assert deduplicated.dtypes == odd_docs.dtypes
    assert [row.doc_id for row in collect_sorted_by_id(deduplicated)] == [
        -3,
        3,
        4,
        6,
        2**62,
        None,
    ]


def test_empty_table_and_invalid_max_distance(no_docs):
    assert drop_near_duplicates(no_docs).collect() == []
    with pytest.raises(InputError, match="max_distance"):
        find_near_duplicates(no_docs, max_distance=4)


def test_sample_matches_reference(spark, larger_dir):
    expected = reference_components(
        doc.text for doc in collect_sorted_by_id(read_table(spark, larger_dir))
    )
    actual = [
        row[1:3]
        for row in collect_sorted_by_id(jobs.near_duplicates(spark, larger_dir))
    ]
    assert actual == [
        (f"{fingerprint:016x}", component) for fingerprint, component in expected
    ]
