import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import desc

from lastro.llm.mixing import MixtureConfig, mix_sources, build_mixing_plan
from lastro.llm.prefix_sums import with_row_index
from lastro.llm.queries import source_mix
from lastro.session import settings
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    documents,
    make_edge_case_rows,
    sort_rows,
    collect_sorted_tuples,
    with_clashing_columns,
    words,
)


def expected_targets(sizes, weights):
    """Compute target sizes by repeatedly capping at 3x the source size and redistributing the excess by weight."""
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        scale = (sum(sizes.values()) - sum(capped.values())) / (
            sum(uncapped.values()) or 1
        )
        over_cap = {
            source: 3 * sizes[source]
            for source in uncapped
            if scale * uncapped[source] > 3 * sizes[source]
        }
        if not over_cap:
            return capped | {
                source: scale * weight for source, weight in uncapped.items()
            }
        capped |= over_cap


def assert_meets_targets(plan, cells=1):
    by_source = defaultdict(list)
    for row in plan.collect():
        by_source[row.source].append(row)
    sizes = {
        source: sum(row["size"] for row in rows) for source, rows in by_source.items()
    }
    sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = expected_targets(
        sizes, {source: 1 + i % 3 for i, source in enumerate(sources)}
    )
    for source, rows in by_source.items():
        sampling_rate = targets[source] / (sizes[source] or 1)
        for row in rows:
            assert (row.source_size, row.target) == (
                sizes[source],
                pytest.approx(targets[source]),
            )
            assert row.copies in (
                (math.floor(sampling_rate), math.ceil(sampling_rate))
                if row["size"]
                else (0,)
            )
        sampled_size = sum(row["size"] * row.copies for row in rows)
        assert abs(sampled_size - targets[source]) <= cells * max(
            row["size"] for row in rows
        )


def make_skewed_rows():
    return [
        (n, "w " * (1 + n * 7 % 50), "hot" if n % 3 else f"s{n % 7}")
        for n in range(600)
    ] + [(600, "w", "tiny")]


def test_capped_source_excess_is_redistributed_by_weight(spark):
    rows = [(n, "w " * 10, "a") for n in range(7)] + [
        (7, "w " * 26, "b"),
        (8, "w " * 4, "c"),
    ]
    plan = build_mixing_plan(
        documents(spark, rows), MixtureConfig({"a": 1, "b": 3, "c": 6})
    )
    assert set(collect_sorted_tuples(plan, "source", "source_size", "target")) == {
        ("a", 70, 22.0),
        ("b", 26, 66.0),
        ("c", 4, 12.0),
    }


def test_excludes_unweighted_sources_and_respects_max_repeats(spark):
    rows = [(1, "w " * 100, "unlisted"), (2, "w w", None), (3, "w w w", "b")]
    mixed = mix_sources(
        documents(spark, rows), MixtureConfig({None: 1, "b": 1}, max_repeats=2)
    )
    assert collect_sorted_tuples(mixed, "doc_id") == [(2,), (2,), (3,), (3,)]


def test_half_volume_samples_exactly_half_of_equal_size_documents(spark):
    docs = documents(spark, [(n, "tie", "only") for n in range(200)])
    samples = [
        collect_sorted_tuples(
            mix_sources(docs, MixtureConfig([1], volume=0.5, seed=seed, cell_rows=7)),
            "doc_id",
        )
        for seed in (0, 1)
    ]
    assert (
        len(set(samples[0])) == len(set(samples[1])) == 100 and samples[0] != samples[1]
    )


def test_edge_case_rows(spark):
    docs = with_clashing_columns(documents(spark, make_edge_case_rows()))
    plan = build_mixing_plan(docs, MixtureConfig((1, 2, 3)))
    assert collect_sorted_tuples(plan, "doc_id", "size") == sort_rows(
        (row[0], len(words(row[1]))) for row in make_edge_case_rows()
    )
    assert_meets_targets(plan)
    assert_clashing_columns_preserved(mix_sources(docs, MixtureConfig((1, 2, 3))))


def test_skewed_source_meets_targets_regardless_of_partitioning(spark, cluster_like):
    docs = documents(spark, make_skewed_rows())
    config = MixtureConfig((1, 2, 3), cell_rows=100)
    plan = build_mixing_plan(docs, config)
    assert_meets_targets(plan, cells=4)
    copy_counts = Counter(
        doc_id
        for (doc_id,) in collect_sorted_tuples(
            mix_sources(docs.repartition(5), config), "doc_id"
        )
    )
    assert copy_counts == Counter(dict(collect_sorted_tuples(plan, "doc_id", "copies")))


def test_many_sources_are_weighted_in_code_point_order_across_partitions(
    spark, cluster_like
):
    sources = [
        None,
        *(
            f"{prefix}{n}"
            for prefix in ("", "Z", "a", "é", "\uff21", "😀")
            for n in range(50)
        ),
    ]
    rows = [
        (n, "w " * (2 ** (n * 7 % 11) - 1), source) for n, source in enumerate(sources)
    ]
    assert_meets_targets(
        build_mixing_plan(
            documents(spark, rows).repartition(5), MixtureConfig((1, 2, 3))
        )
    )


def test_row_index_is_contiguous_with_more_partitions_than_cores(spark, cluster_like):
    with settings(
        spark,
        {
            "spark.sql.shuffle.partitions": str(
                3 * spark.sparkContext.defaultParallelism
            )
        },
    ):
        indexed = with_row_index(spark.range(1000).repartition(5), desc("id"))
        assert collect_sorted_tuples(indexed, "id", "position") == [
            (n, 999 - n) for n in range(1000)
        ]


def test_upsamples_heavily_duplicated_row(spark):
    docs = documents(spark, [(1, "again", "web")] * 400)
    assert (
        mix_sources(docs, MixtureConfig([1], volume=1.25, cell_rows=10)).count() == 500
    )


def test_empty_table(spark):
    assert mix_sources(documents(spark, []), MixtureConfig([1])).count() == 0


def test_rejects_invalid_config():
    for options in (
        {"weights": []},
        {"weights": {"a": -1}},
        {"weights": [1], "max_repeats": 0},
    ):
        with pytest.raises(ValueError):
            MixtureConfig(**options)


def test_sample_documents(spark, sample_dir):
    report = source_mix(spark, sample_dir)
    assert_meets_targets(report)
    assert report.where("taken <> size * copies OR taken > 3 * size").isEmpty()
