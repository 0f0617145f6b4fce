import random
from datetime import date, datetime
from itertools import combinations
from decimal import Decimal
from types import MappingProxyType

import pytest
from pyspark.sql.functions import col

from lastro.operators.columns import recode, with_day, with_instant, with_wall_clock
from lastro.operators.graph import connected_components, find_nearest_origins
from lastro.operators.joins import lookup
from lastro.operators.ranges import build_key_range_filter
from lastro.operators.ranking import with_quantile_bands
from lastro.operators.similarity import find_similar_pairs
from lastro.operators.timeline import (
    Timeline,
    max_aggregate,
    min_aggregate,
    sum_aggregate,
)
from lastro.session import create_small_dataframe
from tests.support import assert_rows_equal, column_by_key, rows_of


@pytest.fixture
def codes(spark):
    return create_small_dataframe(
        spark,
        [
            {"id": id, "code": code}
            for id, code in enumerate(["a", "b", "c", "A", None])
        ],
    )


@pytest.mark.parametrize("padding", [0, 500])
@pytest.mark.parametrize(
    "wrap", [dict, MappingProxyType, lambda mapping: lambda: mapping]
)
def test_recode_applies_mapping_once_and_preserves_unmapped_values(
    codes, wrap, padding
):
    mapping = {"a": "b", "b": "x", "c": None, 7: "seven"} | {
        f"other{n}": "y" for n in range(padding)
    }
    assert rows_of(recode(codes, "code", wrap(mapping))) == [
        (0, "b"),
        (1, "x"),
        (2, "c"),
        (3, "A"),
        (4, None),
    ]


def test_recode_numeric_column(codes):
    assert [row.id for row in recode(codes, "id", {0: 10, "a": 1}).collect()] == [
        10,
        1,
        2,
        3,
        4,
    ]
    assert [row.id for row in recode(codes, "id", {0: "zero"}).collect()] == [
        "zero",
        "1",
        "2",
        "3",
        "4",
    ]


@pytest.mark.parametrize("entries", [64, 65])
def test_recode_is_consistent_across_mapping_size_threshold(codes, entries):
    mapping = (
        {0: 0.5, 1.0: Decimal("1.25"), Decimal(2): 7}
        | {100 + n: n for n in range(entries - 3)}
        | {3.5: 9}
    )
    recoded = recode(
        codes.selectExpr("int(id) AS id", "code AS _code", "code AS _recoded"),
        "id",
        mapping,
    )
    assert recoded.dtypes == [
        ("id", "double"),
        ("_code", "string"),
        ("_recoded", "string"),
    ]
    assert column_by_key(recoded, "_code") == {
        0.5: "a",
        1.25: "b",
        7: "c",
        3: "A",
        4: None,
    }


def test_outlier_keys_do_not_widen_key_range_filter(spark):
    keys = [-(2**63), 5, *range(900_000, 1_000_000, 7), 2**63 - 1]
    batch = create_small_dataframe(spark, [{"id": key} for key in keys])
    assert batch.where(build_key_range_filter(batch, "id")).count() == len(keys)
    assert rows_of(
        spark.range(-1000, 900_000).where(build_key_range_filter(batch, "id"))
    ) == [(5,)]
    assert batch.where(build_key_range_filter(batch.limit(0), "id")).isEmpty()


@pytest.mark.parametrize(
    "mapping", [["a"], lambda: 1 / 0, lambda: "a", {"a": object()}]
)
def test_recode_warns_and_returns_input_on_invalid_mapping(codes, mapping):
    with pytest.warns(UserWarning, match="code was not recoded"):
        assert recode(codes, "code", mapping) is codes
    assert recode(codes, "absent", mapping) is codes


def test_parsers_accept_date_and_timestamp_columns(spark, cluster_like):
    typed_df = spark.sql(
        "SELECT TIMESTAMP '2024-03-01 01:00:00Z' AS a, TIMESTAMP_NTZ '2024-03-01 01:00:00' AS b, DATE '2024-03-01' AS c"
    )
    timestamps = (
        datetime(2024, 3, 1, 1),
        datetime(2024, 3, 1, 1),
        datetime(2024, 3, 1),
    )
    for parse, expected in (
        (with_instant, timestamps),
        (with_wall_clock, timestamps),
        (with_day, (date(2024, 3, 1),) * 3),
    ):
        assert rows_of(parse(parse(parse(typed_df, "a"), "b"), "c")) == [expected]


def test_lookup_preserves_column_order_and_null_safe_join_is_opt_in(spark, codes):
    names = create_small_dataframe(
        spark, [{"code": "a", "name": "first"}, {"code": None, "name": "none"}]
    )
    assert lookup(codes, names, "code").columns == ["id", "code", "name"]
    assert rows_of(lookup(codes, names, "code", how="inner")) == [(0, "a", "first")]
    null_safe_result = lookup(codes, names, "code", how="inner", match_nulls=True)
    assert rows_of(null_safe_result) == [(0, "a", "first"), (4, None, "none")]


@pytest.fixture(scope="module")
def events():
    """Return skewed events with two hot keys (1 and null) and about a third of the rows at the same timestamp."""
    rng = random.Random(2)
    return [
        {
            "id": id,
            "key": rng.choice([1, 1, None, rng.randrange(2, 40)]),
            "at": rng.choice([50, rng.randrange(100), rng.randrange(100)]),
            "value": rng.choice([None, rng.randrange(-9, 10)]),
        }
        for id in range(900)
    ]


@pytest.fixture(params=["plain", "sliced"])
def timeline_of(spark, events, request):
    if request.param == "sliced":
        request.getfixturevalue("cluster_like")

    def build_timeline(order_by):
        timeline = Timeline.of(
            create_small_dataframe(spark, events), ["key"], order_by, "id"
        )
        assert (timeline.sliced is not None) == (request.param == "sliced")
        return timeline

    return build_timeline


def test_running_aggregates_include_ties_and_earlier_aggregates_exclude_them(
    events, timeline_of
):
    def compute_expected_aggregates(row):
        partition_rows = [
            other
            for other in events
            if other["key"] == row["key"] and other["value"] is not None
        ]
        running_values = [
            other["value"] for other in partition_rows if other["at"] <= row["at"]
        ]
        prior_values = [
            other["value"] for other in partition_rows if other["at"] < row["at"]
        ]
        return (
            sum(running_values) if running_values else None,
            min(running_values, default=None),
            sum(prior_values) if prior_values else None,
        )

    result = (
        timeline_of(["at"])
        .running(total=sum_aggregate("value"), low=min_aggregate("value"))
        .earlier(prior=sum_aggregate("value"))
    )
    assert_rows_equal(
        result.frame(),
        [(*row.values(), *compute_expected_aggregates(row)) for row in events],
    )


def test_lag_and_lead_work_across_slices_after_filtering(events, timeline_of):
    def compute_expected_window_values(row):
        filtered_rows = (
            other
            for other in events
            if other["key"] == row["key"] and (other["value"] or 0) > 5
        )
        ids = [
            None,
            *(
                id
                for _, id in sorted(
                    (other["at"], other["id"]) for other in filtered_rows
                )
            ),
            None,
        ]
        index = ids.index(row["id"])
        return ids[index - 1], ids[index + 1], max(ids[1 : index + 1])

    result = (
        timeline_of(["at", "id"])
        .where(col("value") > 5)
        .previous("before", "id")
        .following("after", "id")
    )
    assert_rows_equal(
        result.running(top=max_aggregate("id"))
        .frame()
        .selectExpr("id", "before.id AS before", "after.id AS after", "top"),
        [
            (row["id"], *compute_expected_window_values(row))
            for row in events
            if (row["value"] or 0) > 5
        ],
    )


def test_sliced_timeline_bounds_window_partition_size(spark, events, cluster_like):
    timeline = Timeline.of(create_small_dataframe(spark, events), ["key"], ["at"], "id")
    partition_sizes = [
        timeline.sliced.groupBy("key", "_slice", "_lane").count(),
        timeline.ordinary.groupBy("key").count(),
    ]
    assert (
        max(row["count"] for df in partition_sizes for row in df.collect())
        < len(events) / 20
    )


@pytest.mark.parametrize("size", [1, 3, 503])
def test_quantile_bands_are_exact_with_ties(spark, cluster_like, size):
    rng = random.Random(size)
    values = [rng.choice([7, rng.randrange(-200, 200)]) for _ in range(size)]
    df = create_small_dataframe(
        spark, [{"id": id, "value": value} for id, value in enumerate(values)]
    )
    expected = {
        id: 1 + 5 * sum(other < value for other in values) // size
        for id, value in enumerate(values)
    }
    assert (
        column_by_key(with_quantile_bands(df, {"band": col("value")}, 5), "band")
        == expected
    )


def test_connected_components_on_long_chain_and_large_star(spark, cluster_like):
    nodes = list(range(-100, 900))
    random.Random(3).shuffle(nodes)
    chain, star = nodes[:500], nodes[500:]
    edges = [
        *zip(chain, chain[1:]),
        *((max(star), leaf) for leaf in star),
        (5000, 5000),
    ]
    edges_df = create_small_dataframe(
        spark, [{"node": a, "peer": b} for a, b in edges]
    ).repartition(8)
    expected = {
        node: min(component)
        for component in (chain, star)
        for node in component
        if node != min(component)
    }
    assert column_by_key(connected_components(edges_df), "component") == expected


def test_nearest_origins_prefers_fewer_hops_then_smaller_origin_within_max_hops(spark):
    edges = [(1, 3), (2, 3), (3, 1), (3, 4), (2, 5), (3, 5), (4, 6), (6, 7), (8, 1)]
    edges_df = create_small_dataframe(
        spark, [{"node": a, "target": b} for a, b in edges]
    )
    nearest_origins = find_nearest_origins(
        edges_df, create_small_dataframe(spark, [{"node": 1}, {"node": 2}]), max_hops=3
    )
    assert rows_of(nearest_origins) == [
        (1, 1, 0),
        (2, 2, 0),
        (3, 1, 1),
        (4, 1, 2),
        (5, 2, 1),
        (6, 1, 3),
    ]


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        previous_row, row = row, [i]
        for j, char_b in enumerate(b, 1):
            row.append(
                min(
                    previous_row[j] + 1,
                    row[-1] + 1,
                    previous_row[j - 1] + (char_a != char_b),
                )
            )
    return row[-1]


@pytest.mark.parametrize("options", [{}, {"bucket_texts": 4, "bundle_ids": 3}])
def test_similar_pairs_match_brute_force_comparison(spark, options):
    rng = random.Random(4)

    def add_typos(text):
        for _ in range(rng.randrange(4)):
            index = rng.randrange(len(text) + 1)
            text = (
                text[:index]
                + rng.choice(["", "a", "ç", "🙂"])
                + text[index + rng.randrange(2) :]
            )
        return text

    base_texts = ["a", "abc", "maria da silva", "abcdefghijklmnopqrstuvw"]
    rows = [
        {"id": id, "block": rng.randrange(2), "text": add_typos(rng.choice(base_texts))}
        for id in range(300)
    ]
    pairs = ((a, b) for a, b in combinations(rows, 2) if a["block"] == b["block"])
    scored_pairs = [
        (a["id"], b["id"], a["block"], edit_distance(a["text"], b["text"]))
        for a, b in pairs
    ]
    assert rows_of(
        find_similar_pairs(create_small_dataframe(spark, rows), **options)
    ) == [pair for pair in scored_pairs if pair[3] <= 2]
