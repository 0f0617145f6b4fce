"""Tests for the physical plan properties that jobs need to scale to large, skewed data."""

import re

import pytest
from pyspark.sql.functions import expr

from lastro.jobs import JOBS
from lastro.operators.joins import BROADCAST_BYTES_SETTING, lookup, measured
from lastro.plans.reports.accounts import build_statement_lines
from lastro.plans.treated.transactions import treat_transactions
from lastro.session import settings
from tests.support import count_scans


def get_final_plan(df, capsys):
    """Execute the DataFrame and return its final physical plan after adaptive query execution (AQE)."""
    df.toArrow()
    with settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": "1000"}):
        df.explain()
    return capsys.readouterr().out.partition("== Initial Plan ==")[0]


@pytest.fixture
def skewed(spark):
    """Return transactions in 16 partitions, with a third of the rows on one account."""
    return spark.range(0, 30_000, 1, 16).selectExpr(
        "id AS cod_transacao",
        "IF(id % 3 = 0, 0, id % 1000) AS num_conta",
        "timestamp_seconds(1700000000 + id * 997) AS data_transacao",
        "double(id % 89) AS valor_transacao",
    )


def test_lookup_uses_skew_join_between_aggregations_on_join_key(
    skewed, cluster_like, capsys
):
    counts = skewed.groupBy("num_conta").count()
    totals = (
        lookup(skewed, counts, "num_conta")
        .groupBy("num_conta")
        .agg(expr("sum(cod_transacao / count)"))
    )
    assert "SortMergeJoin(skew=true)" in get_final_plan(totals, capsys)


def test_treat_transactions_uses_skew_join_and_no_window(
    spark, skewed, cluster_like, capsys
):
    accounts = spark.range(1000).selectExpr(
        "id AS num_conta", "double(id) AS saldo_disponivel"
    )
    plan = get_final_plan(treat_transactions(skewed, accounts), capsys)
    assert "SortMergeJoin(skew=true) [num_conta" in plan and "Window" not in plan


def test_statement_lines_partition_skewed_account_by_slice(
    skewed, cluster_like, capsys
):
    assert re.search(
        r"hashpartitioning\(num_conta#\w+, _slice",
        get_final_plan(build_statement_lines(skewed), capsys),
    )


@pytest.mark.parametrize(("limit", "is_broadcast"), [("24000", True), ("23999", False)])
def test_derived_table_is_broadcast_only_within_size_threshold(
    spark, skewed, cluster_like, capsys, limit, is_broadcast
):
    with settings(spark, {BROADCAST_BYTES_SETTING: limit}):
        joined = lookup(
            skewed, measured(skewed.groupBy("num_conta").count()), "num_conta"
        )
    assert ("BroadcastHashJoin" in get_final_plan(joined, capsys)) == is_broadcast


@pytest.mark.parametrize(
    "name",
    [
        "customer_profile",
        "account_profile",
        "employee_profile",
        "recode_transaction_types",
    ],
)
def test_row_level_transformations_avoid_shuffles_and_python_udfs(
    spark, sample_dir, capsys, name
):
    assert not re.search(
        "Exchange|Python|Arrow", get_final_plan(JOBS[name](spark, sample_dir), capsys)
    )


def test_timestamps_are_parsed_once_and_unused_columns_are_pruned(
    spark, sample_dir, capsys
):
    plan = get_final_plan(JOBS["dormant_accounts"](spark, sample_dir), capsys)
    assert plan.count("try_cast(CASE WHEN RLIKE") == 1
    assert (
        "PushedFilters: [IsNotNull(num_conta)], ReadSchema: struct<num_conta:bigint,data_transacao:string>"
        in plan
    )


def test_review_lists_use_partial_window_group_limit(spark, sample_dir, capsys):
    plan = get_final_plan(
        JOBS["top_risk_transactions_per_branch"](spark, sample_dir), capsys
    )
    assert re.search("WindowGroupLimit .*Partial", plan)


@pytest.mark.parametrize(
    ("name", "table", "passed_through", "aggregated"),
    [
        ("transaction_features", "transacoes", "descricao", "data_transacao"),
        ("proposal_features", "propostas_credito", "valor_entrada", "cod_cliente"),
    ],
)
def test_feature_join_runs_once_for_export_and_result(
    spark, sample_dir, name, table, passed_through, aggregated
):
    def run_job():
        JOBS[name](spark, sample_dir).toArrow()

    assert [
        count_scans(spark, run_job, table, column)
        for column in (passed_through, aggregated)
    ] == [1, 2]
