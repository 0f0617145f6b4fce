"""Tests that compare sketch estimates with exact results on the largest sample tables and on edge-case data."""

from bisect import bisect_left, bisect_right

import pytest

from lastro.plans.sketches.transactions import (
    MONTHLY_SKETCHES,
    estimate_active_accounts,
    approx_active_accounts,
    approx_amount_quantiles,
    approx_busiest_accounts,
)
from lastro.statements import build_statement
from lastro.storage.store import Store
from tests.odd_bank import make_edge_case_bank
from tests.support import rows_of, run_sql, write_tables


@pytest.fixture(params=["sample", "odd"])
def data_dir(request, data_root, tmp_path):
    return (
        str(data_root / "sf0.1")
        if request.param == "sample"
        else write_tables(tmp_path / "in", **make_edge_case_bank())
    )


def query_exact_rows(data_dir, sql):
    return rows_of(
        run_sql(data_dir, f"WITH booked AS ({build_statement('booked_rows')}) {sql}")
    )


def test_approx_quantiles_are_input_values_within_rank_error_bound(spark, data_dir):
    sql = """SELECT cod_agencia, list(abs(amount) ORDER BY abs(amount))
             FROM booked JOIN contas USING (num_conta) SEMI JOIN agencias USING (cod_agencia)
             WHERE amount IS NOT NULL GROUP BY 1"""
    amounts_by_branch = dict(query_exact_rows(data_dir, sql))
    estimates = rows_of(approx_amount_quantiles(spark, data_dir))
    assert [row[:2] for row in estimates] == [
        (branch, len(values)) for branch, values in amounts_by_branch.items()
    ]
    for branch, count, *quantiles in estimates:
        assert quantiles == sorted(quantiles)
        for probability, value in zip((0.5, 0.95, 0.99), quantiles):
            min_rank = bisect_left(amounts_by_branch[branch], value) + 1
            max_rank = bisect_right(amounts_by_branch[branch], value)
            tolerance = 0.001 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * count <= max_rank + tolerance
            )


def test_active_account_estimates_from_job_and_stored_sketches_are_within_five_percent(
    spark, data_dir, tmp_path
):
    sql = """SELECT period, count(*), count(DISTINCT num_conta)
             FROM (SELECT *, unnest([mes_ano, left(mes_ano, 4), 'all']) AS period FROM booked)
             WHERE instant IS NOT NULL AND num_conta IS NOT NULL GROUP BY 1"""
    exact_counts = query_exact_rows(data_dir, sql)
    result = approx_active_accounts(spark, data_dir, output_dir=tmp_path)
    for estimates in map(
        rows_of,
        (
            result,
            estimate_active_accounts(
                Store(spark, tmp_path).current.table(MONTHLY_SKETCHES)
            ),
        ),
    ):
        assert [row[:2] for row in estimates] == [row[:2] for row in exact_counts]
        assert all(
            abs(estimate[2] - exact[2]) <= max(0.05 * exact[2], 2)
            for estimate, exact in zip(estimates, exact_counts)
        )


def test_busiest_accounts_include_all_above_one_percent_and_none_below_half_percent(
    spark, data_dir
):
    sql = """SELECT mes_ano, num_conta, count(*), (sum(count(*)) OVER (PARTITION BY mes_ano))::BIGINT
             FROM booked WHERE num_conta IS NOT NULL GROUP BY 1, 2"""
    exact_counts = {row[:2]: row[2:] for row in query_exact_rows(data_dir, sql)}
    estimates = {
        row[:2]: row[2:] for row in rows_of(approx_busiest_accounts(spark, data_dir))
    }
    assert (
        estimates.keys()
        >= {
            key
            for key, (row_count, total) in exact_counts.items()
            if row_count >= 0.01 * total
        }
        != set()
    )
    for key, (reported_total, estimate) in estimates.items():
        row_count, total = exact_counts[key]
        assert (
            reported_total == total
            and row_count >= 0.005 * total
            and abs(estimate - row_count) <= 0.005 * total
        )
