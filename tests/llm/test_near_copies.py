import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from innflow.llm import queries
from innflow.llm.near_copies import (
    covering_masks,
    drop_near_duplicates,
    build_fingerprint_edges,
    find_near_duplicate_groups,
)
from tests.llm.corpus import (
    ascii_lower,
    documents,
    make_edge_case_rows,
    sample_rows,
    split,
    with_conflicting_columns,
)
from tests.support import get_data_set_path, create_df, collect_rows

UINT64_MASK = (1 << 64) - 1


def fingerprint(text):
    words = split(ascii_lower(text))
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [
        xxh64_intdigest(" ".join(shingle).encode(), seed=42) for shingle in shingles
    ]
    bit_counts = [sum(value >> bit & 1 for value in hashes) for bit in range(64)]
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        if right not in components[left]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return components


def find_pairs_within_radius(values, radius=3):
    pairs = combinations(set(values), 2)
    return [(a, b) for a, b in pairs if ((a ^ b) & UINT64_MASK).bit_count() <= radius]


def brute_force_near_duplicates(rows):
    doc_fingerprints = [(row[0], fingerprint(row[1])) for row in rows]
    fingerprints = [fp for _, fp in doc_fingerprints]
    components = find_connected_components(
        fingerprints, find_pairs_within_radius(fingerprints)
    )
    rows_with_id = [row for row in doc_fingerprints if row[0] is not None]
    return Counter(
        (
            doc_id,
            fp,
            min(
                (
                    other_id
                    for other_id, other_fp in rows_with_id
                    if other_fp in components[fp]
                ),
                default=None,
            ),
        )
        for doc_id, fp in doc_fingerprints
    )


def test_sample_documents_match_brute_force(spark):
    actual = collect_rows(queries.near_duplicates(spark, get_data_set_path("sf0.01")))
    assert {len(hex_fingerprint) for _, hex_fingerprint, _ in actual} == {16}
    assert Counter(
        (doc_id, int(fp, 16), group_id) for doc_id, fp, group_id in actual
    ) == brute_force_near_duplicates(sample_rows())


def test_edge_case_rows_match_brute_force(spark):
    actual = collect_rows(
        find_near_duplicate_groups(
            with_conflicting_columns(documents(spark, make_edge_case_rows()))
        )
    )
    assert Counter(
        (doc_id, fp & UINT64_MASK, group_id) for doc_id, fp, group_id in actual
    ) == brute_force_near_duplicates(make_edge_case_rows())


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    docs = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert set(collect_rows(deduplicated_df)) <= set(collect_rows(docs))
    ids = [doc_id for (doc_id,) in collect_rows(deduplicated_df, "doc_id")]
    assert ids == [-(1 << 63), 1, 4, 5, 6, 7, 8, (1 << 63) - 1, None, None]


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(documents(spark, [])).count() == 0
    assert drop_near_duplicates(documents(spark, [])).count() == 0


@pytest.mark.parametrize("fixed", [0, covering_masks(3)[4]])
def test_any_three_free_bits_are_excluded_by_at_least_one_mask(fixed):
    masks = covering_masks(3, fixed)
    free_bits = [1 << bit for bit in range(64) if not fixed >> bit & 1]
    assert all(
        any(not mask & sum(bits) for mask in masks)
        for bits in combinations(free_bits, 3)
    )


@pytest.mark.parametrize("radius", [0, 1, 3])
def test_splitting_oversized_buckets_preserves_connected_components(spark, radius):
    rng = random.Random(1)
    centre = rng.getrandbits(64)
    cluster = [
        centre ^ sum(1 << bit for bit in rng.sample(range(64), n % 6))
        for n in range(400)
    ]
    fingerprints = np.array(cluster, np.uint64).view(np.int64).tolist()
    fingerprints_df = create_df(
        spark, "fingerprint bigint", [(fp,) for fp in fingerprints]
    )
    edges = collect_rows(
        build_fingerprint_edges(fingerprints_df, radius, bucket_size=16)
    )
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, find_pairs_within_radius(fingerprints, radius)
    )
