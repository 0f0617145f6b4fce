import math
import random

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from lastro.llm.count_min import CountMinSketch
from lastro.llm.queries import repeated_passages
from lastro.llm.statements import REPEATED_PASSAGES_SQL
from lastro.llm.substrings import remove_repeated_passages
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    documents,
    get_final_plan,
    make_edge_case_rows,
    sort_rows,
    run_corpus_sql,
    collect_sorted_tuples,
    with_clashing_columns,
    words,
)
from tests.support import assert_tables_equal


def brute_force_deduplicate(rows, window):
    tokenized = [
        (row[0], math.inf if row[0] is None else row[0], words(row[1])) for row in rows
    ]
    min_rank = {}
    for _, rank, tokens in tokenized:
        for ngram in zip(*(tokens[offset:] for offset in range(window))):
            min_rank[ngram] = min(rank, min_rank.get(ngram, rank))
    for doc_id, rank, tokens in tokenized:
        starts = [
            i
            for i in range(len(tokens) - window + 1)
            if min_rank[tuple(tokens[i : i + window])] < rank
        ]
        removed = {i + offset for i in starts for offset in range(window)}
        yield doc_id, len(tokens), len(removed), [
            word for i, word in enumerate(tokens) if i not in removed
        ]


def assert_equals_brute_force(spark, rows, window, **options):
    cleaned = remove_repeated_passages(documents(spark, rows), window, **options)
    actual = [
        (*row[:3], words(row[3]))
        for row in collect_sorted_tuples(
            cleaned, "doc_id", "n_words", "n_removed", "text"
        )
    ]
    assert sort_rows(actual) == sort_rows(brute_force_deduplicate(rows, window))
    assert any(row[2] for row in actual)


def estimate_repeats_per_block(sketch, blocks):
    partial_sketches = pa.concat_tables(
        sketch.of_block(block_id, items) for block_id, items in enumerate(blocks)
    )
    slices = (
        partial_sketches.filter(pc.field("owner") == owner)
        for owner in pc.unique(partial_sketches["owner"])
    )
    merged = pa.concat_tables(map(sketch.merge, slices))
    for block_id, items in enumerate(blocks):
        yield sketch.estimated_repeated(
            items, merged.filter(pc.field("block") == block_id)
        )


@pytest.mark.parametrize(
    ("width", "most_false"), [(50, 1.0), (160_000, 0.02), (40_000_000, 0.0)]
)
def test_sketch_has_no_false_negatives_and_bounded_false_positives(width, most_false):
    items = np.random.default_rng(0).integers(0, 100_000, 20_000).astype(np.uint64)
    blocks = np.split(items, [3, 3, 5000, 12_000])
    flagged = np.concatenate(
        [
            *estimate_repeats_per_block(
                CountMinSketch(2, width, slice_width=width // 3 + 1), blocks
            )
        ]
    )
    repeated = np.bincount(items.astype(int))[items] > 1
    assert flagged[repeated].all() and flagged[~repeated].mean() <= most_false


def test_raises_if_block_changes_between_passes():
    sketch = CountMinSketch(2, 1000, 2000)
    items = np.arange(10, dtype=np.uint64)
    with pytest.raises(RuntimeError, match="unstable"):
        sketch.estimated_repeated(items[:5], sketch.merge(sketch.of_block(0, items)))


def test_removes_passage_from_later_documents_and_preserves_formatting(spark):
    rows = [
        (1, "a b c a b c"),
        (2, "x\ty a b c\nz  w"),
        (3, " a\nb  c "),
        (4, "a b c x"),
        (5, "A b c "),
        (6, None),
    ]
    cleaned = (
        remove_repeated_passages(documents(spark, rows), window=3)
        .orderBy("doc_id")
        .collect()
    )
    assert [
        (row.text, [tuple(span) for span in row.removed_spans]) for row in cleaned
    ] == [
        ("a b c a b c", []),
        ("x\ty\nz  w", [(2, 5)]),
        ("", [(0, 3)]),
        ("x", [(0, 3)]),
        ("A b c ", []),
        (None, []),
    ]


def test_edge_case_rows(spark):
    assert_equals_brute_force(spark, make_edge_case_rows(), 13)


@pytest.mark.parametrize("counters_per_window", [0.001, 8])
def test_multiple_blocks_match_brute_force_regardless_of_sketch_size(
    spark, cluster_like, counters_per_window
):
    rng = random.Random(1)
    rows = [
        (n, " ".join(rng.choices("abcdefg", k=rng.randrange(40))))
        for n in rng.sample(range(999), 150)
    ]
    rows += [(1000 + n, "the same six words every time") for n in range(80)]
    assert_equals_brute_force(
        spark, rows, 5, counters_per_window=counters_per_window, block_bytes=400
    )


@pytest.mark.parametrize("fan_out", [3, 6])
def test_limited_fan_out_matches_brute_force(spark, cluster_like, fan_out):
    rng = random.Random(2)
    rows = [
        (n, " ".join(rng.choices("abcdefg", k=rng.randrange(40))))
        for n in rng.sample(range(999), 150)
    ]
    rows += [
        (None if n % 9 == 0 else 1000 + n // 2, "the same six words every time")
        for n in range(80)
    ]
    assert_equals_brute_force(spark, rows, 5, block_bytes=400, fan_out=fan_out)


def test_other_columns_pass_through(spark):
    docs = with_clashing_columns(documents(spark, [(1, "a b"), (2, "a b")]))
    docs = docs.selectExpr(
        "*", "map('k', array(1)) AS tags", "timestamp'2024-01-02 03:04:05' AS seen"
    )
    cleaned = remove_repeated_passages(docs, 2)
    assert_clashing_columns_preserved(cleaned, replaced=("n_words", "n_removed"))
    assert cleaned.select("tags", "seen").first() == docs.select("tags", "seen").first()


def test_empty_table_and_texts_shorter_than_window(spark):
    assert remove_repeated_passages(documents(spark, [])).count() == 0
    cleaned = remove_repeated_passages(
        documents(spark, [(1, None), (2, "a b"), (3, "a b")])
    )
    assert collect_sorted_tuples(cleaned, "doc_id", "n_words", "n_removed") == [
        (1, 0, 0),
        (2, 2, 0),
        (3, 2, 0),
    ]


def test_sample_documents_match_reference_sql_with_single_file_scan(spark, sample_dir):
    report = repeated_passages(spark, sample_dir)
    assert get_final_plan(report).count("FileScan") == 1
    assert_tables_equal(report, run_corpus_sql(sample_dir, REPEATED_PASSAGES_SQL))
