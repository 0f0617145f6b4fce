"""Test the treated tables against hand-calculated results. All personal data is fictional."""

import math
from datetime import date, datetime

import pytest
from pyspark.sql.functions import lit

from lastro.plans.treated.accounts import treat_accounts
from lastro.plans.treated.branches import branch_scorecard, treat_branches
from lastro.plans.treated.customers import treat_customers
from lastro.plans.treated.employees import treat_employees
from lastro.plans.treated.proposals import treat_proposals
from lastro.plans.treated.transactions import (
    compute_account_activity,
    treat_transactions,
)
from lastro.schemas import MissingInputError
from tests.support import (
    assert_rows_equal,
    assert_tables_equal,
    column_by_key,
    create_raw_table,
    write_tables,
)


@pytest.fixture
def accounts(spark):
    return create_raw_table(
        spark,
        "contas",
        "num_conta cod_agencia tipo_conta saldo_disponivel",
        (10, 1, "PF", 100.0),
        (11, 1, "PJ", 0.0),
        (12, 1, "pf", math.nan),
        (20, 2, "PF", -50.0),
        (30, 3, None, 40.0),
        (50, 5, "XX", None),
        (90, 9, "PJ ", 10.0),
    )


@pytest.fixture
def transactions(spark):
    return create_raw_table(
        spark,
        "transacoes",
        "cod_transacao num_conta data_transacao valor_transacao",
        (1, 10, "2024-01-10 08:00:00+00:00", 50.0),
        (2, 10, "2024-01-31 23:30:00-03:00", 3e6),
        (3, 11, "2024-01-15 00:00:00+00:00", -2.0),
        (4, 20, "2024-02-01 00:00:00+00:00", -2e6),
        (5, 50, "2024-03-01 00:00:00+00:00", None),
        (6, 77, "junk", 7.0),
        (7, None, None, 3.0),
    )


@pytest.fixture
def branches(spark):
    return create_raw_table(
        spark,
        "agencias",
        "cod_agencia uf",
        (1, "SP"),
        (2, "RS"),
        (3, "XX"),
        (4, None),
        (5, "AM"),
    )


@pytest.fixture
def proposals(spark):
    return create_raw_table(
        spark,
        "propostas_credito",
        "cod_proposta cod_cliente cod_colaborador status_proposta valor_proposta",
        (1, 1, 7, "Aprovada", 100.0),
        (2, 1, 7, "Aprovada", 300.0),
        (3, 1, 8, "Enviada", 500.0),
        (4, 1, 7, None, 700.0),
        (5, 2, 7, "Aprovada", None),
        (6, None, 8, "Aprovada", 50.0),
        (7, 2, None, "Enviada", 80.0),
        (8, 3, None, "Aprovada", 20.0),
    )


@pytest.fixture
def customers(spark):
    return create_raw_table(
        spark,
        "clientes",
        "cod_cliente primeiro_nome ultimo_nome tipo_cliente data_inclusao data_nascimento endereco",
        (
            1,
            "Ana Lúcia",
            "do Vale",
            "PF",
            "2024-11-17 11:00:00-03:00",
            "20/06/1974",
            "Rua A / RS",
        ),
        (2, "Ana", None, "MEI", "junk", "31/02/2000", "Rua A / XX"),
    ).drop("email", "cpfcnpj", "cep")


def test_branches(branches, accounts, transactions):
    treated = treat_branches(branches, accounts, transactions)
    assert_rows_equal(
        treated.select("cod_agencia", "uf", *treated.columns[-3:]),
        [
            (1, "São Paulo", 50, 3, 3_000_048),
            (2, "Rio Grande do Sul", -50, 1, -2e6),
            (3, "XX", 40, 1, None),
            (4, None, None, None, None),
            (5, "Amazonas", None, 1, 0),
        ],
    )


def test_transactions(transactions, accounts):
    treated = treat_transactions(transactions, accounts)
    assert_rows_equal(
        treated.select("cod_transacao", "valor_transacao", *treated.columns[-5:]),
        [
            (1, 50, "2024-01", 1_500_025, 0.5, 2, 48),
            (2, 1e6, "2024-02", 1_500_025, 30_000, 2, 0),
            (3, -2, "2024-01", -2, 2e6, 1, 48),
            (4, -1e6, "2024-02", -2e6, -40_000, 1, 0),
            (5, None, "2024-03", None, None, 1, 0),
            (6, 7, "NaT", 7, None, 1, 10),
            (7, 3, "NaT", None, None, None, 10),
        ],
    )


@pytest.mark.parametrize(
    "kept", [("true", "true"), ("true", "false"), ("false", "true")]
)
def test_precomputed_activity_preserves_results_with_duplicate_and_null_keys(
    spark, branches, accounts, transactions, kept
):
    edge_case_accounts = [
        (10, 1, 100.0),
        (10, 2, 5.0),
        (None, 4, 8.0),
        (None, 4, None),
        (11, None, 1.0),
    ]
    accounts = accounts.union(
        create_raw_table(
            spark,
            "contas",
            "num_conta cod_agencia saldo_disponivel",
            *edge_case_accounts,
        )
    )
    accounts = accounts.where(kept[0])
    transactions = transactions.union(transactions).where(kept[1])
    branches = branches.union(
        create_raw_table(spark, "agencias", "cod_agencia", (None,))
    )

    activity = compute_account_activity(transactions, accounts)
    assert_tables_equal(
        treat_branches(branches, accounts, transactions, activity=activity),
        treat_branches(branches, accounts, transactions),
    )
    assert_tables_equal(
        treat_transactions(transactions, accounts, activity=activity),
        treat_transactions(transactions, accounts),
    )


def test_proposals(proposals):
    treated = treat_proposals(proposals)
    assert_rows_equal(
        treated.select("cod_proposta", *treated.columns[-5:]),
        [
            (1, 75, 50, 200, 4, -100),
            (2, 75, 50, 200, 4, 100),
            (3, 0, 0, 500, 4, 0),
            (4, 0, 0, None, 4, None),
            (5, 75, 50, None, 2, None),
            (6, 50, None, None, None, None),
            (7, 0, 0, 80, 2, 0),
            (8, None, 100, 20, 1, 0),
        ],
    )


def test_customers(customers):
    joined_at = datetime(2024, 11, 17, 11)
    birth_date = date(1974, 6, 20)
    assert_rows_equal(
        treat_customers(customers),
        [
            (
                1,
                "Ana Lúcia do Vale",
                "Pessoa Física",
                joined_at,
                birth_date,
                "Rua A / RS",
                "Rio Grande do Sul",
                2,
                50,
            ),
            (2, None, "MEI", None, None, "Rua A / XX", "XX", None, None),
        ],
    )
    assert column_by_key(treat_customers(customers, datetime(2035, 1, 1)), "idade") == {
        1: 60,
        2: None,
    }


def test_account_type_decoding_uses_exact_match_and_is_idempotent(accounts):
    treated = treat_accounts(accounts)
    expected = {
        10: "Pessoa Física",
        11: "Pessoa Jurídica",
        12: "pf",
        20: "Pessoa Física",
        30: None,
        50: "XX",
        90: "PJ ",
    }
    assert column_by_key(treated, "tipo_conta") == expected
    assert column_by_key(treated, "saldo_disponivel")[12] is None
    assert_tables_equal(treat_accounts(treated), treated)


def test_steps_with_missing_input_columns_are_skipped(customers, accounts):
    partial_df = customers.drop("ultimo_nome", "tipo_cliente", "data_nascimento")
    assert treat_customers(partial_df).columns == [
        *partial_df.columns,
        "uf",
        "tempo_como_cliente_meses",
    ]
    assert treat_employees(partial_df) is partial_df
    assert (
        treat_accounts(accounts.drop("tipo_conta")).columns
        == accounts.drop("tipo_conta").columns
    )


def test_unknown_columns_pass_through(
    branches, accounts, transactions, proposals, customers
):
    column_name = "obs. do `gerente`"

    def add_extra_column(df):
        return df.withColumn(column_name, lit(1.5))

    for treated in (
        treat_branches(
            add_extra_column(branches),
            add_extra_column(accounts),
            add_extra_column(transactions),
        ),
        treat_transactions(add_extra_column(transactions), add_extra_column(accounts)),
        treat_accounts(add_extra_column(accounts)),
        treat_proposals(add_extra_column(proposals)),
        treat_customers(add_extra_column(customers)),
        treat_employees(add_extra_column(customers)),
    ):
        assert set(column_by_key(treated, column_name).values()) == {1.5}


def test_error_lists_all_missing_inputs(
    spark, tmp_path, branches, accounts, transactions
):
    with pytest.raises(
        MissingInputError,
        match="column contas.saldo_disponivel, column transacoes.num_conta",
    ):
        treat_branches(
            branches, accounts.drop("saldo_disponivel"), transactions.drop("num_conta")
        )
    with pytest.raises(MissingInputError, match="table agencias, table transacoes"):
        branch_scorecard(spark, write_tables(tmp_path, contas=[]))
