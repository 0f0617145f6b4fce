import math
from datetime import datetime, timezone

import pytest

from lastro.plans.incremental.accounts import (
    ACCOUNTS_TABLE,
    CHANGES_TABLE,
    AccountTable,
    build_account_history,
    account_upsert,
)
from lastro.plans.incremental.transactions import (
    TransactionTable,
    transaction_features_refresh,
)
from lastro.statements import build_statement
from lastro.storage.store import Store
from tests.odd_bank import make_edge_case_bank
from tests.support import (
    make_arrow_table,
    assert_rows_equal,
    assert_tables_equal,
    create_raw_table,
    rows_of,
    run_sql,
    write_tables,
)


def january_date(day):
    return datetime(2024, 1, day, tzinfo=timezone.utc)


def test_merge_handles_out_of_order_and_replayed_changes(spark, tmp_path):
    bank = make_edge_case_bank()
    changes = sorted(
        bank["contas_alteracoes"],
        key=lambda change: change["data_alteracao"],
        reverse=True,
    )
    table = AccountTable(Store(spark, tmp_path / "out"))
    table.create(spark.createDataFrame(make_arrow_table("contas", bank["contas"])))
    for batch in (changes[:60], changes[60:], changes[30:150]):
        table.merge(spark.createDataFrame(make_arrow_table("contas_alteracoes", batch)))
    assert_tables_equal(
        table.read(),
        run_sql(write_tables(tmp_path, **bank), build_statement("account_upsert")),
    )


def test_stale_update_does_not_restore_deleted_account_and_merge_is_atomic(
    spark, tmp_path
):
    def create_changes(*rows):
        return create_raw_table(
            spark,
            "contas_alteracoes",
            "cod_alteracao num_conta data_alteracao operacao",
            *rows,
        )

    table = AccountTable(Store(spark, tmp_path))
    table.create(create_raw_table(spark, "contas", "num_conta", (1,), (2,)))
    table.merge(create_changes((1, 1, january_date(5), "D")))
    table.merge(create_changes((2, 1, january_date(4), "U")))
    invalid_changes = create_changes((3, 2, january_date(6), "D")).selectExpr(
        "* EXCEPT (cod_cliente)", "bigint(operacao) AS cod_cliente"
    )
    with pytest.raises(Exception, match="CAST_INVALID_INPUT"):
        table.merge(invalid_changes.repartition(1))
    assert rows_of(AccountTable(Store(spark, tmp_path)).read().select("num_conta")) == [
        (2,)
    ]


def test_history_versions_branch_changes_and_reopenings_but_not_balance_changes(spark):
    changes = create_raw_table(
        spark,
        "contas_alteracoes",
        "cod_alteracao num_conta data_alteracao operacao cod_agencia saldo_disponivel",
        (1, 1, january_date(1), "U", 10, 5.0),
        (2, 1, january_date(2), "U", 99, 5.0),
        (3, 1, january_date(2), "U", 20, 5.0),
        (4, 1, january_date(3), "D", None, None),
        (5, 1, january_date(4), "D", None, None),
        (6, 1, january_date(5), "U", None, None),
        (7, 2, january_date(1), "D", None, None),
    )
    history = build_account_history(
        create_raw_table(spark, "contas", "num_conta cod_agencia", (1, 10)), changes
    )
    assert rows_of(history.drop("cod_cliente", "tipo_conta")) == [
        (1, 1, 10, None, datetime(2024, 1, 2)),
        (1, 2, 20, datetime(2024, 1, 2), datetime(2024, 1, 3)),
        (1, 3, None, datetime(2024, 1, 5), None),
    ]


def test_refresh_is_idempotent_and_restates_affected_rows_without_raw_history(
    spark, tmp_path
):
    columns = (
        "cod_transacao",
        "num_conta",
        "data_transacao",
        "valor_transacao",
        "data_registro",
    )
    initial_rows = [
        (1, 10, "2023-10-01", 3e6, january_date(1)),
        (2, 20, "2023-11-01", 5.0, january_date(1)),
        (3, 20, "2023-12-01", 7.0, january_date(1)),
        (4, None, "2023-12-02", 1.0, january_date(1)),
    ]
    incremental_rows = [
        (5, 10, "2023-11-15", 2.0, january_date(2)),
        (5, 10, "2023-11-15", 2.0, january_date(2)),
        (6, None, "x", None, january_date(3)),
    ]

    def refresh(rows):
        write_tables(tmp_path, transacoes=[dict(zip(columns, row)) for row in rows])
        return transaction_features_refresh(
            spark, tmp_path, output_dir=tmp_path / "out", cut_off=january_date(2)
        )

    assert {row.refresh_action for row in refresh(initial_rows).collect()} == {"kept"}
    for _ in range(2):
        assert_rows_equal(
            refresh(incremental_rows),
            [
                (1, 10, "2023-10", 1e6, 1_500_001, 2, 1e6, "restated"),
                (2, 20, "2023-11", 5, 6, 2, 7, "restated"),
                (3, 20, "2023-12", 7, 6, 2, 8, "kept"),
                (4, None, "2023-12", 1, None, None, 8, "kept"),
                (5, 10, "2023-11", 2, 1_500_001, 2, 7, "inserted"),
                (6, None, "NaT", None, None, None, 0, "inserted"),
            ],
        )


def list_stored_files(store):
    return {
        file
        for table in store.current.tables(*store.current.folders).values()
        for file in table.inputFiles()
    }


def test_small_merge_preserves_existing_files_and_appends_few_rows(
    spark, sample_dir, tmp_path
):
    transactions = spark.read.parquet(f"{sample_dir}/transacoes.parquet")
    store = Store(spark, tmp_path)
    TransactionTable(store).create(transactions)
    files_before = list_stored_files(store)
    TransactionTable(store).merge(
        create_raw_table(spark, "transacoes", "cod_transacao num_conta", (-1, 1))
    )
    assert files_before < list_stored_files(store)
    assert spark.read.parquet(*list_stored_files(store) - files_before).count() == 4


@pytest.mark.parametrize("absurd", [1e15, math.inf])
def test_corrected_transaction_is_removed_from_previous_account_and_month_aggregates(
    spark, tmp_path, absurd
):
    def create_transactions(*rows):
        return create_raw_table(
            spark,
            "transacoes",
            "cod_transacao num_conta data_transacao valor_transacao",
            *rows,
        )

    table = TransactionTable(Store(spark, tmp_path))
    table.create(
        create_transactions((1, 10, "2024-01-05", absurd), (2, 10, "2024-01-06", 10.01))
    )
    assert table.read().first().valor_medio_conta == pytest.approx(absurd / 2)
    for amount, action in ((3.0, "restated"), (4.0, "kept")):
        table.merge(create_transactions((1, 20, "2024-02-05", amount)))
        assert rows_of(table.read()) == [
            (1, 20, "2024-02", amount, amount, 1, amount, "inserted"),
            (2, 10, "2024-01", 10.01, 10.01, 1, 10.01, action),
        ]


def test_upsert_rerun_merges_only_new_changes_without_rewriting_accounts(
    spark, tmp_path
):
    bank = make_edge_case_bank()
    account_file_sets = set()

    def upsert_and_count_changes(change_id_filter, batches=1):
        changes = [
            change
            for change in bank["contas_alteracoes"]
            if change_id_filter(change["cod_alteracao"])
        ]
        write_tables(tmp_path, contas=bank["contas"], contas_alteracoes=changes)
        merged = account_upsert(
            spark, tmp_path, output_dir=tmp_path / "out", batches=batches
        )
        assert_tables_equal(
            merged, run_sql(tmp_path, build_statement("account_upsert"))
        )
        snapshot = Store(spark, tmp_path / "out").current
        account_file_sets.add(frozenset(snapshot.table(ACCOUNTS_TABLE).inputFiles()))
        return snapshot.table(CHANGES_TABLE).count()

    initial_count = upsert_and_count_changes(lambda change_id: 10 <= change_id < 199)
    assert (
        upsert_and_count_changes(lambda change_id: 10 <= change_id < 199)
        == initial_count
    )
    assert (
        upsert_and_count_changes(lambda change_id: 10 <= change_id) == initial_count + 1
    )
    # Late-arriving changes with lower IDs are also detected, and the 16th merge compacts away superseded changes.
    assert upsert_and_count_changes(lambda _: True, batches=14) == len(
        {row["num_conta"] for row in bank["contas_alteracoes"]}
    )
    assert len(account_file_sets) == 1
