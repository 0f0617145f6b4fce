import random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from lastro.llm import simhash
from lastro.llm.bk_trees import build_forest, search_forest
from lastro.llm.queries import simhash_groups
from lastro.llm.simhash import (
    SimHash,
    drop_near_duplicates,
    group_fingerprints,
    find_near_duplicate_groups,
)
from tests.llm.corpus import (
    ascii_lower,
    assert_clashing_columns_preserved,
    documents,
    make_edge_case_rows,
    sort_rows,
    prose,
    collect_sorted_tuples,
    with_clashing_columns,
    words,
)
from tests.support import read_rows


def expected_fingerprint(text):
    tokens = words(ascii_lower(text))
    shingles = [
        tokens[start : start + 4] for start in range(max(len(tokens) - 3, bool(tokens)))
    ]
    hashes = np.array(
        [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        2**bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(2**bit)) > len(hashes)
    )


def expected_component_labels(ids, fingerprints, radius=4):
    fingerprints = np.array(fingerprints, np.uint64)
    labels = np.array(ids)
    adjacency = np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= radius
    while (
        labels != (propagated := np.where(adjacency, labels, labels.max()).min(axis=1))
    ).any():
        labels = propagated
    return labels.tolist()


def flip_random_bits(rng, value, count, among=64):
    return value ^ sum(2**bit for bit in rng.sample(range(among), count))


def make_chained_and_clustered_fingerprints():
    """Generate fingerprint chains with steps within and beyond the Hamming radius, plus one dense cluster."""
    rng = random.Random(0)
    fingerprints = [0, 2**64 - 1]
    for step in range(500):
        fingerprints.append(
            flip_random_bits(rng, fingerprints[-1], rng.randint(0, 5))
            if step % 50
            else rng.getrandbits(64)
        )
    return fingerprints + [
        flip_random_bits(rng, 2**63, rng.randint(2, 7), among=24) for _ in range(300)
    ]


@pytest.mark.parametrize("radius", [0, 4, 64])
def test_bk_tree_radius_search_matches_brute_force(radius):
    fingerprints = np.array(make_chained_and_clustered_fingerprints(), np.uint64)
    forest = build_forest(np.arange(len(fingerprints)) // 2 % 3, fingerprints)
    probes = build_forest(np.arange(len(fingerprints)) % 5, fingerprints)
    assert {*zip(forest["key"], forest["fingerprint"])} == {
        (n // 2 % 3, value) for n, value in enumerate(fingerprints)
    }
    within_radius = (
        np.bitwise_count(probes["fingerprint"][:, None] ^ forest["fingerprint"])
        <= radius
    )
    expected = zip(
        *(within_radius & (probes["key"][:, None] == forest["key"])).nonzero()
    )
    assert sorted(
        pair
        for matches in search_forest(forest, probes, radius)
        for pair in zip(*matches)
    ) == list(expected)


@pytest.mark.parametrize(
    ("count", "tables"), [(10**5, 5), (10**8, 15), (10**10, 35), (10**12, 70)]
)
def test_at_least_one_mask_excludes_any_four_differing_bits(count, tables):
    masks = SimHash().masks(count)
    rng = random.Random(0)
    assert len(masks) == tables
    for difference in (flip_random_bits(rng, 0, 4) for _ in range(3000)):
        assert any(mask & difference == 0 for mask in masks)


@pytest.mark.parametrize(("broadcast_nodes", "tree_nodes"), [(10**6, 256), (0, 0.001)])
def test_connected_components_are_exact_for_chains_and_skewed_shards(
    spark, cluster_like, monkeypatch, broadcast_nodes, tree_nodes
):
    monkeypatch.setattr(simhash, "_BROADCAST_NODES", broadcast_nodes)
    monkeypatch.setattr(simhash, "_WANTED_TREE_NODES", tree_nodes)
    fingerprints = make_chained_and_clustered_fingerprints()
    ids = random.Random(1).sample(range(10_000), len(fingerprints))
    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    df = spark.createDataFrame([*zip(ids, signed)], "doc_id long, fingerprint long")
    groups = group_fingerprints(df, SimHash(shard_nodes=40))
    assert collect_sorted_tuples(groups, "doc_id", "component_id") == sorted(
        zip(ids, expected_component_labels(ids, fingerprints))
    )


def test_fingerprints_for_edge_case_rows(spark):
    groups = find_near_duplicate_groups(
        with_clashing_columns(documents(spark, make_edge_case_rows()))
    )
    actual = [
        (doc_id, value % 2**64)
        for doc_id, value in collect_sorted_tuples(groups, "doc_id", "fingerprint")
    ]
    assert sort_rows(actual) == sort_rows(
        (row[0], expected_fingerprint(row[1])) for row in make_edge_case_rows()
    )
    duplicates = [
        pair
        for pair in collect_sorted_tuples(groups, "doc_id", "component_id")
        if pair[0] != pair[1]
    ]
    assert duplicates == [(2, 1), (4, 3), (5, 3), (2**63 - 2, -(2**63))]


def test_keeps_one_row_per_near_duplicate_group(spark):
    long_text = prose(50, 3000)
    duplicates = [
        (21, long_text + " more"),
        (None, prose(1, 200)),
        (13, prose(1, 200)),
        (13, prose(14, 80) + " "),
    ]
    rows = [*make_edge_case_rows(), (20, long_text, None)]
    deduplicated = drop_near_duplicates(
        with_clashing_columns(documents(spark, rows + duplicates))
    )
    originals = {row for row in rows if row[0] not in (2, 4, 5, 2**63 - 2)}
    assert collect_sorted_tuples(deduplicated, "doc_id", "text", "source") == sort_rows(
        originals
    )
    assert_clashing_columns_preserved(deduplicated)


def test_empty_table(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0


def test_sample_documents(spark, sample_dir):
    ids, fingerprints = zip(
        *(
            (row["doc_id"], expected_fingerprint(row["text"]))
            for row in read_rows(sample_dir, "documents")
        )
    )
    expected = sorted(
        zip(
            ids,
            (f"{value:016x}" for value in fingerprints),
            expected_component_labels(ids, fingerprints),
        )
    )
    assert collect_sorted_tuples(simhash_groups(spark, sample_dir)) == expected
