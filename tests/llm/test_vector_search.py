import numpy as np
import pytest

from lastro.llm.ball_tree import NO_ID, NO_SCORE, BallTree, TopKSearch
from lastro.llm.queries import nearest_vectors
from lastro.llm.statements import NEAREST_VECTORS_SQL
from lastro.llm.vector_search import quantize_vector, top_inner_products
from tests.llm.corpus import (
    run_corpus_sql,
    collect_sorted_tuples,
    with_clashing_columns,
)
from tests.support import assert_tables_equal


def vectors(spark, rows, element_type="long"):
    return spark.createDataFrame(rows, f"vec_id long, embedding array<{element_type}>")


def brute_force_top_k(rows, queries, k):
    for query_id, query in sorted(queries):
        scored = [
            (-sum(x * y for x, y in zip(query, vector)), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        ]
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scored)[:k], 1)
        )


def measure_scan_fraction(monkeypatch, points, num_queries):
    scan_counts, original_scan = [], TopKSearch._scan

    def record_scan(search, active_queries, leaf):
        scan_counts.append(len(active_queries))
        original_scan(search, active_queries, leaf)

    monkeypatch.setattr(TopKSearch, "_scan", record_scan)
    tree = BallTree.from_bytes(
        BallTree.build(np.arange(len(points)), points, leaf_rows=16).to_bytes()
    )
    actual = TopKSearch(
        tree,
        np.arange(num_queries),
        points[:num_queries],
        np.tile([NO_SCORE, NO_ID], (num_queries, 1)),
        3,
    ).run()
    rows = list(enumerate(points.tolist()))
    assert list(zip(*actual)) == [
        (query_id, *match)
        for query_id, _, *match in brute_force_top_k(rows, rows[:num_queries], 3)
    ]
    return sum(scan_counts) / (num_queries * len(points) / 16)


def test_bounds_prune_most_leaves_for_clustered_vectors(monkeypatch):
    rng = np.random.default_rng(0)
    points = rng.integers(-200, 200, (16, 6))[rng.integers(0, 16, 2048)] + rng.integers(
        -9, 9, (2048, 6)
    )
    assert measure_scan_fraction(monkeypatch, points, 20) < 0.15


def test_ties_are_pruned_by_id(monkeypatch):
    assert measure_scan_fraction(monkeypatch, np.full((2048, 4), 7), 20) < 0.05


@pytest.mark.parametrize("spread", [2, 100, 2**29])
def test_search_across_shards_and_blocks_matches_brute_force(spark, spread):
    rows = list(
        enumerate(
            np.random.default_rng(spread).integers(-spread, spread, (400, 5)).tolist()
        )
    )
    rows += [(400 + n, rows[0][1]) for n in range(200)] + [(600, [0] * 5)]
    queries = rows[::20]
    sizes = {"shard_rows": 60, "block_rows": 12, "leaf_rows": 4}
    actual = top_inner_products(
        vectors(spark, rows), vectors(spark, queries), 4, **sizes
    )
    assert collect_sorted_tuples(actual) == list(brute_force_top_k(rows, queries, 4))


def test_edge_case_vectors(spark):
    valid_rows = [
        (1, [2, 1]),
        (2, [3]),
        (3, []),
        (4, [-1, -1, 50]),
        (5, [1, 1]),
        (5, [1, 1]),
        (6, [1] * 5000),
    ]
    invalid_rows = [(None, [9, 9]), (7, None), (8, [1, None]), (9, [2**31, 0])]
    df = with_clashing_columns(vectors(spark, valid_rows + invalid_rows))
    actual = top_inner_products(df, df, 9, shard_rows=3)
    assert collect_sorted_tuples(actual) == list(
        brute_force_top_k(valid_rows, dict(valid_rows).items(), 9)
    )


def test_quantize_floors_and_returns_null_for_non_finite_or_overflowing_values(spark):
    components = [0.5, -0.001, float("nan"), float("inf"), float("-inf"), None, 1e30]
    (quantized,) = (
        vectors(spark, [(1, components)], "float")
        .select(quantize_vector("embedding", 256))
        .first()
    )
    assert quantized == [128, -1, None, None, None, None, None]


def test_empty_tables_and_single_vector_return_no_matches(spark):
    empty = vectors(spark, [])
    single = vectors(spark, [(1, [1])])
    assert [
        top_inner_products(*pair, 3).count()
        for pair in ((empty, single), (single, empty), (single, single))
    ] == [0, 0, 0]


def test_sample_embeddings_match_reference_sql(spark, sample_dir):
    assert_tables_equal(
        nearest_vectors(spark, sample_dir),
        run_corpus_sql(sample_dir, NEAREST_VECTORS_SQL),
    )
