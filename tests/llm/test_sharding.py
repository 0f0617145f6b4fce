import zlib
from collections import Counter

import pytest

from lastro.llm.queries import shard_assignments
from lastro.llm.sharding import assign_shards, rendezvous_shard, write_shards
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    assert_no_python_udfs,
    documents,
    make_edge_case_rows,
    sort_rows,
    collect_sorted_tuples,
    with_clashing_columns,
)
from tests.support import read_rows


def collect_shard_assignments(spark, *weight_lists):
    return collect_sorted_tuples(
        spark.range(40_000).select(
            *(rendezvous_shard("id", weights) for weights in weight_lists)
        )
    )


def assert_slots_are_contiguous(assigned):
    shard_slots = collect_sorted_tuples(assigned, "shard", "slot")
    sizes = Counter(shard for shard, _ in shard_slots)
    assert shard_slots == [
        (shard, slot) for shard in sorted(sizes) for slot in range(sizes[shard])
    ]


def test_shard_sizes_are_proportional_to_weights(spark):
    counts = Counter(
        shard for (shard,) in collect_shard_assignments(spark, [1, 0, 2, 5])
    )
    assert [counts[shard] / 40_000 for shard in range(4)] == pytest.approx(
        [1 / 8, 0, 2 / 8, 5 / 8], rel=0.04
    )


def test_adding_shard_reassigns_only_its_share_of_keys(spark):
    moved = [
        after
        for before, after in collect_shard_assignments(spark, [1] * 8, [1] * 9)
        if before != after
    ]
    assert set(moved) == {8} and len(moved) == pytest.approx(40_000 / 9, rel=0.05)


def test_reducing_shard_weight_reassigns_only_its_keys(spark):
    assert {
        before
        for before, after in collect_shard_assignments(spark, [2, 2, 2], [2, 1, 2])
        if before != after
    } == {1}


def test_shard_assignment_is_independent_of_key_type(spark):
    keys = spark.range(100).selectExpr(
        "id", "int(id) AS narrow", "string(id) AS written"
    )
    shards = keys.select(*(rendezvous_shard(key, [1] * 8) for key in keys.columns))
    assert all(len(set(row)) == 1 for row in shards.collect())


@pytest.mark.parametrize(
    "weights", [[], [0, 0], [1, -1], [float("nan")], [float("inf")]]
)
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError):
        rendezvous_shard("id", weights)


def test_assigns_slot_to_every_edge_case_row(spark):
    assigned = assign_shards(
        with_clashing_columns(documents(spark, make_edge_case_rows())),
        [1, 1, 1],
        cell_rows=2,
    )
    assert collect_sorted_tuples(assigned, "doc_id", "text", "source") == sort_rows(
        make_edge_case_rows()
    )
    assert len(set(collect_sorted_tuples(assigned, "doc_id", "shard"))) == len(
        {row[0] for row in make_edge_case_rows()}
    )
    assert_slots_are_contiguous(assigned)
    assert_clashing_columns_preserved(assigned, replaced=("shard", "slot"))


def test_skewed_key_is_spread_across_partitions(spark, cluster_like):
    skewed = spark.range(3000).selectExpr("IF(id % 3 = 0, NULL, id) AS doc_id")
    assigned = assign_shards(skewed, [1, 1], cell_rows=20)
    assert_slots_are_contiguous(assigned)
    assert assigned.count() == 3000
    rows = assigned.selectExpr(
        "doc_id", "slot", "spark_partition_id() AS task"
    ).collect()
    assert max(Counter(row.task for row in rows if row.doc_id is None).values()) < 400


def test_slots_do_not_depend_on_partitioning(spark):
    single_partition, multi_partition = (
        assign_shards(
            spark.range(0, 500, 1, num_partitions), [1, 2], "id", cell_rows=16
        )
        for num_partitions in (1, 7)
    )
    assert collect_sorted_tuples(single_partition) == collect_sorted_tuples(
        multi_partition
    )


def test_write_shards_round_trip(spark, tmp_path):
    assigned = assign_shards(
        documents(spark, [(n, f"text {n}") for n in range(50)]), [1, 1, 1]
    )
    write_shards(assigned, str(tmp_path / "shards"))
    assert collect_sorted_tuples(
        spark.read.parquet(str(tmp_path / "shards")), *assigned.columns
    ) == collect_sorted_tuples(assigned)


def test_empty_table(spark):
    assert assign_shards(documents(spark, []), [1, 1]).count() == 0


def test_sample_documents(spark, sample_dir):
    report = shard_assignments(spark, sample_dir)
    contents = {
        row["doc_id"]: row["text"].encode()
        for row in read_rows(sample_dir, "documents")
    }
    expected = [
        (doc_id, len(content) + 1, zlib.crc32(content), "key")
        for doc_id, content in contents.items()
    ]
    assert collect_sorted_tuples(
        report, "doc_id", "size", "text_crc32", "law"
    ) == sort_rows(expected)
    assert set(collect_sorted_tuples(report, "shard", "grown_shard")) == {
        (n, new_shard) for n in range(8) for new_shard in (n, 8)
    }
    assert_slots_are_contiguous(report)
    assert_no_python_udfs(report)
