"""Tests for column profiling: task sizing and statistics on edge-case values."""

import math
import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lastro.plans.quality.structure import count_values, profile_columns
from lastro.session import settings
from tests.support import assert_rows_equal, measure_shuffle_rows_per_task

TASK_BYTES_KEY = "spark.lastro.profile.taskBytes"


def measure_profile_rows_per_task(spark, directory, num_rows):
    path = f"{directory}/{num_rows}.parquet"
    pq.write_table(
        pa.table({"code": range(num_rows), "text": map(str, range(num_rows))}),
        path,
        row_group_size=500,
    )
    return measure_shuffle_rows_per_task(
        spark, lambda: profile_columns({"t": spark.read.parquet(path)}).collect()
    )


def test_task_size_stays_bounded_as_row_count_grows(spark, tmp_path):
    with settings(spark, {TASK_BYTES_KEY: "16384"}):
        assert measure_profile_rows_per_task(
            spark, tmp_path, 80_000
        ) < 1.5 * measure_profile_rows_per_task(spark, tmp_path, 20_000)


def test_profile_respects_smaller_session_partition_sizes(spark, tmp_path):
    partition_size_keys = (
        "spark.sql.files.maxPartitionBytes",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize",
    )
    with settings(spark, dict.fromkeys(partition_size_keys, "16k")):
        assert measure_profile_rows_per_task(spark, tmp_path, 20_000) < 4_000


def test_count_values_uses_single_aggregation_without_grouping_by_table_name(
    spark, capsys
):
    count_values({"a": spark.range(3), "b": spark.range(4)}).explain()
    grouping_keys = re.findall(
        r"HashAggregate\(keys=\[(.*?)\]", capsys.readouterr().out
    )
    assert len(grouping_keys) == 2 and not any(
        "table_name" in key for key in grouping_keys
    )


def test_session_config_is_restored_after_success_and_failure(spark):
    df = spark.range(3)
    original_conf = spark.conf.getAll
    profile_columns({"t": df}).collect()
    with pytest.raises(Exception, match="stopped"):
        profile_columns(
            {"t": df.selectExpr("IF(id = 0, raise_error('stopped'), id) AS id")}
        ).collect()
    assert spark.conf.getAll == original_conf


def test_missing_distinct_and_blank_values_are_counted_across_tasks(spark, tmp_path):
    edge_cases = pa.table(
        {
            "code": [1, 1, None, 2**62, 2**62 + 1],
            "amount": [0.0, -0.0, math.nan, None, 1.0],
            "text": ["", "  ", None, "ação", "ação "],
            "unused": pa.nulls(5, pa.string()),
        }
    )
    pq.write_table(
        pa.concat_tables([edge_cases] * 2), tmp_path / "odd.parquet", row_group_size=1
    )
    df = spark.read.parquet(f"{tmp_path}/odd.parquet")
    with settings(spark, {TASK_BYTES_KEY: "512"}):
        profile = profile_columns(
            {"odd": df, "twin": df.select("code"), "empty": df.select("text").limit(0)}
        )
    assert_rows_equal(
        profile,
        [
            ("empty", "text", 0, 1, 0, 0, 0, None),
            ("odd", "amount", 10, 4, 4, 2, None, None),
            ("odd", "code", 10, 4, 2, 3, None, None),
            ("odd", "text", 10, 4, 2, 4, 4, 5),
            ("odd", "unused", 10, 4, 10, 0, 0, None),
            ("twin", "code", 10, 1, 2, 3, None, None),
        ],
    )
