"""Tests for boundary conditions and ties in reports and risk signals, using hand-calculated expected results."""

import math

import pytest

from lastro.plans.models.forecast import forecast_volumes
from lastro.plans.quality.transactions import (
    ACCEPTED,
    QUARANTINE,
    find_duplicate_charges,
    transaction_quarantine,
)
from lastro.plans.reports.accounts import find_dormant_accounts, build_statement_lines
from lastro.plans.reports.branches import compute_monthly_trends
from lastro.plans.risk.anomalies import sigma_clip, compute_rolling_24h_activity
from lastro.plans.risk.credit import compute_prior_cash_flow
from lastro.plans.risk.liquidity import build_review_lists
from lastro.schemas import COLUMN_TYPES
from lastro.session import settings
from lastro.storage.store import Store
from tests.odd_bank import make_edge_case_bank
from tests.support import (
    CLUSTER_LIKE_SETTINGS,
    assert_rows_equal,
    column_by_key,
    create_raw_table,
    rows_of,
    write_tables,
)


def create_transactions(spark, *rows):
    """Create transactions from (account, timestamp string, amount) tuples, with sequential IDs starting at 1."""
    rows_with_ids = (
        (transaction_id, "Saque", *row) for transaction_id, row in enumerate(rows, 1)
    )
    columns = "cod_transacao nome_transacao num_conta data_transacao valor_transacao"
    return create_raw_table(spark, "transacoes", columns, *rows_with_ids)


def create_accounts_and_branch(spark, *balances):
    """Create account and branch DataFrames: one account per balance, numbered from 1, for customer 1 at branch 1."""
    accounts = (
        (account_number, 1, 1, balance)
        for account_number, balance in enumerate(balances, 1)
    )
    return (
        create_raw_table(
            spark,
            "contas",
            "num_conta cod_cliente cod_agencia saldo_disponivel",
            *accounts,
        ),
        create_raw_table(spark, "agencias", "cod_agencia", (1,)),
    )


def test_statement_lines_are_exact_to_the_cent_and_break_ties_by_transaction_id(spark):
    rows = [
        (1, "2024-01-02", 0.2),
        (1, "2024-01-02", -0.3),
        (1, "2024-01-01", 0.1),
        (1, "2024-01-03", math.nan),
    ]
    lines = build_statement_lines(create_transactions(spark, *rows)).select(
        "line_number", "cod_transacao", "running_net", "lowest_net"
    )
    assert rows_of(lines) == [
        (1, 3, 0.1, 0.1),
        (2, 1, 0.3, 0.1),
        (3, 2, 0.0, 0.0),
        (4, 4, 0.0, 0.0),
    ]


def test_rolling_24h_window_excludes_lower_bound_and_includes_ties(spark):
    timestamps = [
        "2024-01-01",
        "2024-01-01 00:00:00.000001",
        "2024-01-02",
        "2024-01-01 21:00:00-03:00",
    ]
    transactions = create_transactions(
        spark,
        *(
            (1, timestamp, amount)
            for timestamp, amount in zip(timestamps, (-1.0, -2.0, -4.0, 8.0))
        ),
    )
    activity = compute_rolling_24h_activity(transactions).drop(
        "num_conta", "data_transacao"
    )
    assert_rows_equal(activity, [(1, 1, 1), (2, 2, 3), (3, 3, 6), (4, 3, 6)])


def test_prior_cash_flow_includes_lower_bound_and_excludes_proposal_timestamp(spark):
    rows = [
        (1, "2023-12-31 23:59:59", 1.0),
        (1, "2024-01-01", 2.0),
        (2, "2024-02-01", -4.0),
        (1, "2024-03-31", 8.0),
    ]
    columns = "cod_proposta cod_cliente data_proposta valor_proposta"
    proposals = create_raw_table(
        spark,
        "propostas_credito",
        columns,
        (1, 1, "2024-03-31", 10.0),
        (2, 9, "2024-03-31", 10.0),
    )
    cash_flow = compute_prior_cash_flow(
        proposals,
        create_accounts_and_branch(spark, 0.0, 0.0)[0],
        create_transactions(spark, *rows),
    )
    assert_rows_equal(
        cash_flow.select("cod_proposta", *cash_flow.columns[-4:]),
        [(1, 2, 2, 4, 5), (2, 0, 0, 0, None)],
    )


@pytest.mark.parametrize("overrides", [{}, CLUSTER_LIKE_SETTINGS])
@pytest.mark.parametrize(
    ("absurd", "shown"), [(1e15, 1e15), (1e300, math.inf), (math.inf, math.inf)]
)
def test_extreme_amount_affects_only_windows_containing_it(
    spark, overrides, absurd, shown
):
    intervening_rows = [
        (1, f"2023-01-01 00:{minute:02d}:00", 0.07 * (-1) ** minute)
        for minute in range(60)
    ]
    rows = [
        (1, "2022-01-01", -absurd),
        (1, "2024-03-01", -10.01),
        (1, "2022-01-01", absurd),
        (1, "2024-03-01", 10.01),
    ]
    columns = "cod_proposta cod_cliente data_proposta"
    proposals = create_raw_table(
        spark, "propostas_credito", columns, (1, 1, "2022-01-02"), (2, 1, "2024-03-02")
    )
    with settings(spark, overrides):
        transactions = create_transactions(spark, *rows, *intervening_rows)
        outflows = column_by_key(
            compute_rolling_24h_activity(transactions), "outflow_24h"
        )
        cash_flow = compute_prior_cash_flow(
            proposals, create_accounts_and_branch(spark, 0.0)[0], transactions
        )
        assert rows_of(cash_flow.select("cod_proposta", "inflow", "outflow")) == [
            (1, shown, shown),
            (2, 10.01, 10.01),
        ]
    assert (outflows[1], outflows[2]) == (shown, 10.01)


def test_duplicate_charges_link_to_previous_within_two_minutes_on_skewed_key(
    spark, cluster_like
):
    timestamps = ["2024-01-01"] * 60 + [
        "2024-01-01 00:02:00",
        "2024-01-01 00:04:00.000001",
    ]
    duplicates = find_duplicate_charges(
        create_transactions(spark, *((1, timestamp, -5.0) for timestamp in timestamps))
    )
    expected = [
        (transaction_id, transaction_id - 1, 0.0) for transaction_id in range(2, 61)
    ] + [(61, 60, 120.0)]
    assert (
        rows_of(duplicates.select("cod_transacao", "previous_id", "gap_seconds"))
        == expected
    )


def test_dormancy_starts_at_180_whole_days_and_ignores_future_transactions(spark):
    rows = [
        (1, "2024-07-05 12:00:00", 1.0),
        (2, "2024-07-05 12:00:00.000001", 1.0),
        (3, "2025-01-02", 1.0),
    ]
    dormant_accounts = find_dormant_accounts(
        create_accounts_and_branch(spark, 1.0, 1.0, 1.0)[0],
        create_transactions(spark, *rows),
    )
    assert column_by_key(dormant_accounts, "idle_days") == {1: 180, 3: None}


def test_review_lists_rank_overdrawn_accounts_last_and_break_ties_by_transaction_id(
    spark,
):
    rows = [
        (2, None, 10.0),
        (1, None, -10.0),
        (3, None, 50.0),
        (3, None, 1.0),
        (4, None, 5.0),
        (5, None, 99.0),
    ]
    tables = (
        create_transactions(spark, *rows),
        *create_accounts_and_branch(spark, 10.0, 10.0, -1.0, -1.0, None),
    )
    for top_n in (1, 3, 4):
        ranked = build_review_lists(*tables, top_n).select("risk_rank", "cod_transacao")
        assert rows_of(ranked) == [(1, 1), (2, 2), (3, 4), (4, 5)][:top_n]


def test_inactive_months_are_zero_filled_in_trends_and_forecast(spark):
    tables = (
        create_transactions(spark, (1, "2024-09-30", 40.0), (1, "2024-11-01", -10.0)),
        *create_accounts_and_branch(spark, 0.0),
    )
    trends = compute_monthly_trends(*tables).select(
        "mes_ano", "row_count", "net_change", "running_net"
    )
    assert_rows_equal(
        trends,
        [("2024-09", 1, None, 40), ("2024-10", 0, -40, 40), ("2024-11", 1, -10, 30)],
    )
    assert_rows_equal(
        forecast_volumes(*tables, months=2),
        [(1, "2025-01", 4, -13, -25), (1, "2025-02", 4, -13, -38)],
    )


def test_sigma_clip_removes_outliers_iteratively(spark):
    transactions = create_transactions(
        spark, *((1, None, amount) for amount in [0.1] * 30 + [100.0, 1e6])
    )
    assert sigma_clip(transactions, passes=1).first().kept_count == 31
    assert rows_of(sigma_clip(transactions, passes=3)) == [
        ("Saque", 32, 30, 0.1, 0.1, 0.1)
    ]


def test_each_transaction_is_accepted_or_quarantined_exactly_once_after_rerun(
    spark, tmp_path
):
    bank = make_edge_case_bank()
    for _ in range(2):
        transaction_quarantine(
            spark, write_tables(tmp_path / "in", **bank), output_dir=tmp_path
        )
    accepted, quarantine = (
        Store(spark, tmp_path).current.tables(ACCEPTED, QUARANTINE).values()
    )
    transaction_ids = accepted.select("cod_transacao").union(
        quarantine.select("cod_transacao")
    )
    assert rows_of(transaction_ids) == sorted(
        {(row["cod_transacao"],) for row in bank["transacoes"]}
    )
    assert dict(accepted.dtypes) == COLUMN_TYPES["transacoes"] | {
        "data_transacao": "timestamp"
    }
    assert quarantine.dtypes[: len(accepted.columns)] == list(
        COLUMN_TYPES["transacoes"].items()
    )
