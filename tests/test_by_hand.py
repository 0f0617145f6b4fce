"""Check reports on a tiny bank dataset against hand-computed rows. All people, addresses and tax IDs are synthetic."""

import math
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

import pytest

from lastro.jobs import JOBS
from tests.support import assert_rows_equal, rows_to_dicts, utc_datetime, write_tables

NAN = math.nan
PF = "Pessoa Física"
PJ = "Pessoa Jurídica"

BANK_DATA = {
    "agencias": rows_to_dicts(
        "cod_agencia nome uf tipo_agencia data_abertura",
        (1, "Centro", "SP", "Física", "1/2/2000"),
        (2, "Rede", " sp", "Física", "31/02/2000"),
        (3, None, None, None, None),
    ),
    "clientes": rows_to_dicts(
        "cod_cliente primeiro_nome ultimo_nome tipo_cliente data_inclusao data_nascimento endereco cpfcnpj",
        (6, "Fê", "Luz", "PF", "2024-01-02", "01/01/1960", "Rua C - SP", None),
        (
            1,
            "Ana",
            "Sol",
            "PF",
            "2024-01-31 23:00:00-03:00",
            "08/01/2000",
            "Rua A / SP",
            "123.456.789-01",
        ),
        (
            2,
            " Bia",
            "Mar",
            "PF",
            "2024-12-02",
            "09/01/1990",
            "Rua B, Santos SP 11000-000",
            "12345678901",
        ),
        (3, None, "Rio", "pj ", "ontem", "02/01/2025", "Rua D, 10/AP 3 - RS", None),
        (4, "Dó", None, None, None, None, "PARAÍBA", None),
        (
            5,
            "Eva",
            "Céu",
            "PJ",
            "2025-01-01 12:00:01",
            "09/01/2000",
            "Rua E / XX",
            None,
        ),
    ),
    "colaboradores": rows_to_dicts(
        "cod_colaborador primeiro_nome ultimo_nome",
        (1, "Gil", "Paz"),
        (2, "Ivo", None),
        (3, "Ju", "Lis"),
    ),
    "colaborador_agencia": rows_to_dicts(
        "cod_colaborador cod_agencia",
        (1, 1),
        (1, 1),
        (2, 1),
        (3, 1),
        (3, 2),
        (8, 2),
        (None, 2),
        (2, 9),
    ),
    "contas": rows_to_dicts(
        "num_conta cod_cliente cod_agencia tipo_conta saldo_disponivel",
        (10, 1, 1, "PF", 100.0),
        (11, 1, 1, "PF", 0.0),
        (20, 2, 2, "MEI", -50.0),
        (30, 7, 9, None, NAN),
        (40, None, None, "PJ", 8.0),
    ),
    "transacoes": rows_to_dicts(
        "cod_transacao num_conta data_transacao valor_transacao conta_destino",
        (1, 10, "2024-01-31 22:00:00-03:00", -100.0, 20),
        (1, 10, "2024-01-31 22:00:00-03:00", -100.0, 20),
        (2, 10, "2024-01-10", -99.0, 11),
        (3, 10, "2024-02-05", NAN, None),
        (4, 11, "", -1.0, 11),
        (5, 20, "2024-02-10", -30.0, 10),
        (6, 30, "2024-02-11", 3e6, None),
        (7, 99, "2024-02-12", 5.0, 98),
        (8, None, None, 7.0, None),
    ),
    "propostas_credito": rows_to_dicts(
        "cod_proposta cod_cliente cod_colaborador data_proposta valor_proposta taxa_juros_mensal status_proposta",
        (1, 1, 1, "2024-01-01", 0.1, 0.01, "Aprovada"),
        (1, 1, 1, "2024-01-01", 0.1, 0.01, "Aprovada"),
        (2, 1, 1, "2024-01-02", 0.2, 0.04, "Aprovada"),
        (3, 1, 1, "2024-01-02", NAN, None, "Recusada"),
        (4, 2, 2, "2024-01-03", 0.3, NAN, "Aprovada"),
        (5, 1, None, "2024-01-04", 9.0, 0.5, "aprovada"),
        (6, None, 8, "depois", 5.0, 0.5, "Em análise"),
    ),
    "contas_alteracoes": rows_to_dicts(
        "cod_alteracao num_conta data_alteracao operacao cod_agencia saldo_disponivel",
        (1, 10, utc_datetime(2024, 2, 1), "U", 3, 1.0),
        (2, 10, utc_datetime(2024, 2, 1), "U", 2, 400.0),
        (3, 20, utc_datetime(2024, 2, 9), "D", None, None),
    ),
}
JAN, FEB = (
    {day: datetime(2024, month, day) for day in range(1, 29)} for month in (1, 2)
)
FIRST_TRANSFER_TIME = datetime(2024, 2, 1, 1)

# The columns to compare and the expected rows for each job, in `rows_of` sort order.
EXPECTED = {
    "accounts_with_branch": (
        "num_conta cod_agencia tipo_conta saldo_disponivel nome uf branch_opened",
        (10, 1, "PF", 100, "Centro", "São Paulo", "1/2/2000"),
        (11, 1, "PF", 0, "Centro", "São Paulo", "1/2/2000"),
        (20, 2, "MEI", -50, "Rede", " sp", "31/02/2000"),
        (30, 9, None, None, None, None, None),
        (40, None, "PJ", 8, None, None, None),
    ),
    "transactions_with_branch": (
        "cod_transacao num_conta valor_transacao cod_cliente cod_agencia uf",
        (1, 10, -100, 1, 1, "São Paulo"),
        (1, 10, -100, 1, 1, "São Paulo"),
        (2, 10, -99, 1, 1, "São Paulo"),
        (3, 10, None, 1, 1, "São Paulo"),
        (4, 11, -1, 1, 1, "São Paulo"),
        (5, 20, -30, 2, 2, " sp"),
        (6, 30, 3e6, 7, 9, None),
        (7, 99, 5, None, None, None),
        (8, None, 7, None, None, None),
    ),
    "customer_preview": (
        "cod_cliente nome_completo tipo_cliente uf tempo_como_cliente_meses idade",
        (1, "Ana Sol", PF, "São Paulo", 11, 25),
        (2, " Bia Mar", PF, "São Paulo", 1, 35),
        (3, None, "pj ", "Amapá", None, -1),
        (4, None, None, None, None, None),
        (5, "Eva Céu", PJ, "XX", 0, 24),
    ),
    "table_shape_report": (
        "table_name row_count column_count",
        ("agencias", 3, 7),
        ("clientes", 6, 10),
        ("colaborador_agencia", 8, 2),
        ("colaboradores", 3, 8),
        ("contas", 5, 6),
        ("propostas_credito", 7, 9),
        ("transacoes", 9, 8),
    ),
    "key_integrity_report": (
        "table_name row_count null_key_rows distinct_keys repeated_keys conflicting_keys surplus_copies",
        ("agencias", 3, 0, 3, 0, 0, 0),
        ("clientes", 6, 0, 6, 0, 0, 0),
        ("colaborador_agencia", 8, 1, 4, 3, 2, 1),
        ("colaboradores", 3, 0, 3, 0, 0, 0),
        ("contas", 5, 0, 5, 0, 0, 0),
        ("propostas_credito", 7, 0, 6, 1, 0, 1),
        ("transacoes", 9, 0, 8, 1, 0, 1),
    ),
    "orphan_reference_report": (
        "table_name column_name missing_id row_count",
        ("colaborador_agencia", "cod_agencia", 9, 1),
        ("colaborador_agencia", "cod_colaborador", 8, 1),
        ("contas", "cod_agencia", 9, 1),
        ("contas", "cod_cliente", 7, 1),
        ("propostas_credito", "cod_colaborador", 8, 1),
        ("transacoes", "conta_destino", 98, 1),
        ("transacoes", "num_conta", 99, 1),
    ),
    "unmapped_code_report": (
        "table_name raw_value row_count share suggested_code",
        ("agencias", " sp", 1, 1 / 3, "SP"),
        ("clientes", "pj ", 1, 1 / 6, "PJ"),
        ("contas", "MEI", 1, 1 / 5, None),
    ),
    "address_state_audit": (
        "table_name pattern_number state_code is_state row_count disputed_count",
        ("clientes", 0, "none", False, 1, 0),
        ("clientes", 1, "AP", True, 1, 1),
        ("clientes", 1, "SP", True, 1, 0),
        ("clientes", 1, "XX", False, 1, 0),
        ("clientes", 2, "SP", True, 1, 0),
        ("clientes", 3, "SP", True, 1, 0),
        ("colaboradores", 0, "none", False, 3, 0),
    ),
    "date_parse_audit": (
        "table_name column_name null_count unreadable_count readable_count future_count earliest",
        ("agencias", "data_abertura", 1, 1, 1, 0, datetime(2000, 2, 1)),
        ("clientes", "data_inclusao", 1, 1, 4, 1, JAN[2]),
        ("clientes", "data_nascimento", 1, 0, 5, 1, datetime(1960, 1, 1)),
        ("colaboradores", "data_nascimento", 3, 0, 0, 0, None),
        ("contas", "data_abertura", 5, 0, 0, 0, None),
        ("propostas_credito", "data_proposta", 0, 1, 6, 0, JAN[1]),
        ("transacoes", "data_transacao", 1, 1, 7, 0, JAN[10]),
    ),
    "volume_reconciliation": (
        "mes_ano branch_total no_branch_total no_account_total clipped_away monthly_total copy_total",
        ("2024-01", -99, 0, 0, 0, -99, 0),
        ("2024-02", -230, 3e6, 5, 2e6, 999_775, -100),
        ("NaT", -1, 0, 7, 0, 6, 0),
    ),
    "branch_state_rollup": (
        "grain uf tipo_agencia branch_count num_contas saldo_medio volume_transacoes",
        ("bank", "(all)", "(all)", 3, 3, 50 / 3, -330),
        ("state", " sp", "(all)", 1, 1, -50, -30),
        ("state", "(none)", "(all)", 1, 0, None, 0),
        ("state", "São Paulo", "(all)", 1, 2, 50, -300),
        ("state_type", " sp", "Física", 1, 1, -50, -30),
        ("state_type", "(none)", "(none)", 1, 0, None, 0),
        ("state_type", "São Paulo", "Física", 1, 2, 50, -300),
        ("type", "(all)", "(none)", 1, 0, None, 0),
        ("type", "(all)", "Física", 2, 3, 50 / 3, -330),
    ),
    "branch_transfer_flows": (
        "from_branch to_branch transfer_count payer_count sent_amount net_amount",
        (1, 1, 1, 1, 99, 0),
        (1, 2, 1, 1, 100, 70),
        (2, 1, 1, 1, 30, -70),
    ),
    "branch_volume_as_of": (
        "cod_agencia transaction_count volume_transacoes reattributed_amount",
        (1, 1, -99, 100),
        (2, 2, -100, -70),
        (3, 0, 0, 0),
    ),
    "customer_overview": (
        "cod_cliente account_count total_balance transaction_count net_amount last_transaction_at "
        "proposal_count approved_count approved_amount credit_to_balance",
        (1, 2, 100, 4, -200, FEB[5], 4, 2, 0.3, 0.003),
        (2, 1, -50, 1, -30, FEB[10], 1, 1, 0.3, None),
        *(
            (customer_id, 0, 0, 0, 0, None, 0, 0, 0, None)
            for customer_id in (3, 4, 5, 6)
        ),
    ),
    "customer_demographics": (
        "uf tipo_cliente age_band customer_count median_tenure_months account_count total_balance",
        ("(none)", "(none)", "(none)", 1, None, 0, 0),
        ("Amapá", "pj ", "(none)", 1, None, 0, 0),
        ("São Paulo", PF, "25-39", 2, 6, 3, 50),
        ("São Paulo", PF, "60+", 1, 12, 0, 0),
        ("XX", PJ, "0-24", 1, 0, 0, 0),
    ),
    "customer_cohort_retention": (
        "cohort_month months_since cohort_size active_customers retention",
        ("2024-01", 0, 2, 1, 0.5),
        ("2024-01", 1, 2, 1, 0.5),
    ),
    "branch_credit_performance": (
        "cod_agencia employee_count proposal_count customer_count approved_count approved_amount approval_rate",
        (1, 3, 4, 2, 3, 0.6, 75),
        (2, 2, 1, 0, 0, 0, 0),
        (3, 0, 0, 0, 0, 0, None),
    ),
    "employee_ranking_in_branch": (
        "cod_agencia cod_colaborador nome_completo approved_amount branch_rank branch_share",
        (1, 1, "Gil Paz", 0.3, 1, 0.5),
        (1, 2, None, 0.3, 1, 0.5),
        (1, 3, "Ju Lis", 0, 3, 0),
        (2, 3, "Ju Lis", 0, 1, None),
    ),
    "proposal_status_by_month": (
        "mes_ano proposal_count approved_count refused_count open_count other_count approval_rate weighted_interest",
        ("2024-01", 5, 3, 1, 0, 1, 60, 0.03),
        ("NaT", 1, 0, 0, 1, 0, 0, None),
    ),
    "identity_group_credit": (
        "group_id group_size applying_codes proposal_count approved_count approval_rate approved_amount",
        (1, 2, 2, 5, 3, 60, 0.6),
    ),
    "liquidity_risk_accounts": (
        "num_conta transaction_count risky_count risky_share max_ratio last_risky_at",
        (10, 3, 1, 1 / 3, 1, FIRST_TRANSFER_TIME),
        (11, 1, 1, 1, 1e6, None),
    ),
    "proposal_history_features": (
        "cod_proposta customer_prior_count customer_prior_rate customer_prior_mean employee_prior_count",
        (1, 0, None, None, 0),
        (2, 1, 100, 0.1, 1),
        (3, 1, 100, 0.1, 1),
        (4, 0, None, None, 0),
        (5, 3, 200 / 3, 0.15, None),
    ),
    "transaction_ratio_as_of": (
        "cod_transacao cod_alteracao saldo_disponivel valor_vs_saldo",
        (1, 2, 400, 0.25),
        (2, None, 100, 0.99),
        (3, 2, 400, None),
        (5, 3, None, None),
        (6, None, None, None),
        (7, None, None, None),
    ),
}


@pytest.fixture(scope="module")
def bank_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("tiny"), **BANK_DATA)


@pytest.fixture(scope="module")
def results(spark, bank_dir):
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(lambda job: job(spark, bank_dir).toArrow(), JOBS[name])
            for name in EXPECTED
        }


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_expected_rows(results, name):
    columns, *expected = EXPECTED[name]
    assert_rows_equal(results[name].result().select(columns.split()), expected)


def test_column_profile(spark, bank_dir):
    column_filter = "column_name IN ('data_transacao', 'valor_transacao', 'descricao')"
    assert_rows_equal(
        JOBS["column_profile"](spark, bank_dir).where(column_filter).drop("table_name"),
        [
            ("data_transacao", 9, 8, 1, 7, 1, 25),
            ("descricao", 9, 8, 9, 0, 0, None),
            ("valor_transacao", 9, 8, 1, 7, None, None),
        ],
    )


def test_outlier_requires_ten_other_amounts_after_deduplication(spark, tmp_path):
    # With n - 1 equal amounts, the remaining one has an absolute z-score of (n - 1) / sqrt(n): 3.015 for n=11, 2.846 for n=10.
    outlier_account_rows = [(txn_id, 1, 0.0) for txn_id in range(10)] + [
        (10, 1, -11.0),
        (11, 1, NAN),
    ]
    small_account_rows = [(txn_id, 2, 0.0) for txn_id in (20, *range(20, 29))] + [
        (29, 2, 500.0)
    ]
    write_tables(
        tmp_path,
        transacoes=rows_to_dicts(
            "cod_transacao num_conta valor_transacao",
            *outlier_account_rows,
            *small_account_rows,
        ),
    )
    assert_rows_equal(
        JOBS["account_amount_outliers"](spark, tmp_path),
        [(10, 1, -11, -1, 11**0.5, -10 / 11**0.5)],
    )
