"""Tests for the stored output and edge cases of the star schema, change feed, month-end close and loan schedules."""

import math
import os
from datetime import date, datetime, timedelta, timezone

import pytest

from lastro.plans.quality.dates import date_layout_recovery
from lastro.plans.treated.customers import customer_profile
from lastro.plans.treated.transactions import transaction_features, treat_transactions
from lastro.plans.warehouse.change_feed import (
    COMPARED_TABLES,
    publish_changes,
    store_run,
    diff_tables,
    treated_change_feed,
)
from lastro.plans.warehouse.mart import (
    DIMENSIONS,
    PROPOSAL_FACTS,
    TRANSACTION_FACTS,
    analysis_mart,
    check_referential_integrity,
)
from lastro.plans.warehouse.month_close import MONTHLY_CLOSES, account_month_close
from lastro.plans.warehouse.repayments import (
    SCHEDULES,
    REJECTED_PROPOSALS,
    credit_repayment_projection,
)
from lastro.schemas import get_key_column
from lastro.sources.tables import read_catalog
from lastro.statements import build_statement
from lastro.storage.store import Change, Store
from tests.odd_bank import make_edge_case_bank
from tests.support import (
    assert_rows_equal,
    assert_rows_equal_unordered,
    count_scans,
    rows_to_dicts,
    rows_of,
    run_sql,
    measure_shuffle_bytes,
    utc_datetime,
    write_tables,
)


def test_facts_match_exactly_one_row_per_dimension_after_rerun(spark, tmp_path):
    bank = make_edge_case_bank()
    bank["clientes"].append({"cod_cliente": -1, "tipo_cliente": "PJ"})
    for _ in range(2):
        analysis_mart(spark, write_tables(tmp_path / "in", **bank), output_dir=tmp_path)
    mart = Store(spark, tmp_path).current.tables(
        *DIMENSIONS.values(), TRANSACTION_FACTS, PROPOSAL_FACTS
    )

    for key, name in DIMENSIONS.items():
        assert rows_of(mart[name].where("is_unknown").select(key)) == [
            (-2 if key == "cod_cliente" else -1,)
        ]
    assert (
        mart["dim_customer"].where("cod_cliente = -1").first().tipo_cliente
        == "Pessoa Jurídica"
    )
    for name, key_count, row_count in (
        (TRANSACTION_FACTS, 4, 700),
        (PROPOSAL_FACTS, 3, 250),
    ):
        joined = mart[name]
        foreign_keys = set(DIMENSIONS) & set(mart[name].columns)
        for key in foreign_keys:
            joined = joined.join(mart[DIMENSIONS[key]].select(key), key)
        assert (len(foreign_keys), joined.count(), mart[name].count()) == (
            key_count,
            row_count,
            row_count,
        )

    for invalid_dim in (
        mart["dim_branch"].where("NOT is_unknown"),
        mart["dim_branch"].union(mart["dim_branch"]),
    ):
        with pytest.raises(ValueError, match="dim_branch"):
            check_referential_integrity(mart | {"dim_branch": invalid_dim})


def transform_with_sql(folder, bank, as_of):
    """Yield each compared table's name and rows by key, computed with the corresponding job's SQL statement."""
    cutoff = as_of.replace(tzinfo=timezone.utc)
    booked = [row for row in bank["transacoes"] if row["data_registro"] <= cutoff]
    changes = [
        row for row in bank["contas_alteracoes"] if row["data_alteracao"] <= cutoff
    ]
    write_tables(folder, **bank | {"transacoes": booked, "contas_alteracoes": changes})
    write_tables(
        folder, contas=run_sql(folder, build_statement("account_upsert")).to_pylist()
    )
    jobs = (
        "branch_scorecard",
        "customer_profile",
        "account_profile",
        "transaction_features",
    )
    for table, job in zip(COMPARED_TABLES, jobs):
        result = run_sql(
            folder, build_statement(job).replace("2025-01-01", f"{as_of:%Y-%m-%d}")
        )
        yield table, dict(zip(result[0].to_pylist(), result.to_pylist()))


def test_change_feed_matches_diff_of_sql_results(spark, tmp_path):
    def values_differ(old, new):
        return (
            abs(old - new) > 1e-6
            if isinstance(old, float) and new is not None
            else old != new
        )

    bank, cutoffs, expected = (
        make_edge_case_bank(),
        (datetime(2024, 7, 5, 12), datetime(2025, 1, 1, 12)),
        [],
    )
    earlier, later = (
        dict(transform_with_sql(tmp_path / "sql", bank, cutoff)) for cutoff in cutoffs
    )
    for table in COMPARED_TABLES:
        old, new = earlier[table], later[table]
        expected += [(table, key, "added", None) for key in new.keys() - old.keys()]
        expected += [(table, key, "removed", None) for key in old.keys() - new.keys()]
        for key in old.keys() & new.keys():
            if changed_columns := sorted(
                name
                for name in new[key]
                if values_differ(old[key][name], new[key][name])
            ):
                expected.append((table, key, "changed", ",".join(changed_columns)))
    assert {row[2] for row in expected} == {"added", "changed", "removed"}

    data_dir = write_tables(tmp_path / "in", **bank)
    assert_rows_equal_unordered(
        treated_change_feed(spark, data_dir, output_dir=tmp_path, since=cutoffs[0]),
        expected,
    )
    published = (
        Store(spark, tmp_path / "changes")
        .current.table("contas")
        .where("change_type <> 'removed'")
    )
    for row in published.drop("change_type", "changed_columns").collect():
        assert row.asDict() == later["contas"][row.num_conta]

    current = store_run(
        read_catalog(spark, data_dir, *COMPARED_TABLES, "contas_alteracoes"),
        str(tmp_path / "now"),
    )
    assert abs(
        datetime.fromisoformat(current.notes["as_of"]) - datetime.now(timezone.utc)
    ) < timedelta(minutes=10)
    assert publish_changes(current, current, str(tmp_path / "changes")).isEmpty()


def create_change_feed_tables(spark, folder, **tables):
    return read_catalog(
        spark,
        write_tables(folder, **make_edge_case_bank() | tables),
        *COMPARED_TABLES,
        "contas_alteracoes",
    )


def test_stored_runs_are_compared_without_a_shuffle(
    spark, tmp_path, cluster_like, capsys
):
    tables = create_change_feed_tables(spark, tmp_path)
    for year in (2024, 2025):
        store_run(tables, f"{tmp_path}/{year}", datetime(year, 7, 1))
    earlier, later = (
        Store(spark, f"{tmp_path}/{year}").current for year in (2024, 2025)
    )
    for name in COMPARED_TABLES:
        diff_tables(
            earlier.table(name), later.table(name), get_key_column(name)
        ).explain()
        plan = capsys.readouterr().out
        assert "FullOuter" in plan and "Exchange" not in plan


def test_deduplication_does_not_shuffle_unique_transactions(spark, tmp_path):
    # Random hex descriptions, 1 MB in total, so compression cannot hide a full shuffle.
    rows = [
        dict(
            cod_transacao=n,
            data_registro=utc_datetime(2024, 1, 1),
            descricao=os.urandom(500).hex(),
        )
        for n in range(1000)
    ]
    tables = create_change_feed_tables(spark, tmp_path, transacoes=rows + rows[:10])
    assert (
        measure_shuffle_bytes(spark, lambda: store_run(tables, f"{tmp_path}/run"))
        < 200_000
    )
    assert Store(spark, f"{tmp_path}/run").current.table("transacoes").count() == 1000


def test_store_run_removes_only_exact_duplicates_regardless_of_keys(spark, tmp_path):
    entries = [
        (1, 1, 5.0),
        (1, 1, 5.0),
        (1, 1, 6.0),
        (2, 2, 7.0),
        (3, 1, 8.0),
        (None, 1, None),
        (None, 1, math.nan),
    ]
    rows = rows_to_dicts("cod_transacao num_conta valor_transacao", *entries)
    tables = create_change_feed_tables(
        spark,
        tmp_path,
        transacoes=[row | {"data_registro": utc_datetime(2024, 1, 1)} for row in rows],
        contas=rows_to_dicts(
            "num_conta saldo_disponivel", (1, 10.0), (2, 20.0), (2, 20.0)
        ),
        contas_alteracoes=[],
    )
    stored_rows = rows_of(store_run(tables, f"{tmp_path}/run").table("transacoes"))
    assert [row[0] for row in stored_rows] == [None, 1, 1, 2, 3]
    assert stored_rows == rows_of(
        treat_transactions(tables["transacoes"], tables["contas"]).distinct()
    )


def test_runs_share_scans_for_sizes_months_and_duplicate_keys(spark, tmp_path):
    data_dir = write_tables(tmp_path / "in", **make_edge_case_bank())

    def count_feed_scans(table, column):
        return count_scans(
            spark,
            lambda: treated_change_feed(spark, data_dir, output_dir=tmp_path),
            table,
            column,
        )

    assert count_feed_scans("clientes", "endereco") == 3
    assert count_feed_scans("transacoes", "data_transacao") == 6
    assert count_feed_scans("transacoes", "cod_transacao") == 6


@pytest.mark.parametrize(
    "since",
    [
        utc_datetime(2023, 1, 1),
        utc_datetime(2024, 1, 1),
        datetime(2024, 2, 1),
        utc_datetime(2024, 3, 1),
    ],
)
def test_each_run_contains_only_transactions_booked_by_its_cutoff(
    spark, tmp_path, cluster_like, since
):
    jan_1, feb_1, mar_1 = (utc_datetime(2024, month, 1) for month in (1, 2, 3))
    rows = rows_to_dicts(
        "cod_transacao num_conta data_transacao valor_transacao data_registro",
        (1, 1, "2023-12-05", 5.0, jan_1),
        (1, 1, "2023-12-05", 5.0, feb_1),
        (2, 2, "2023-12-06", 2e6, jan_1),
        (3, None, None, 7.0, jan_1),
        *[(4, 9, "2024-01-31 23:00:00-03:00", 0.5, feb_1)] * 2,
        *[(5, 1, "", 1.0, mar_1)] * 2,
        (6, 1, "2023-12-07", 9.0, None),
        (None, 1, None, None, feb_1),
        (None, 1, None, math.nan, feb_1),
    )
    accounts = rows_to_dicts(
        "num_conta saldo_disponivel", (1, 10.0), (2, 20.0), (2, 20.0), (None, 1.0)
    )
    tables = create_change_feed_tables(
        spark, tmp_path, transacoes=rows, contas=accounts, contas_alteracoes=[]
    )
    treated_change_feed(spark, tmp_path, output_dir=tmp_path, as_of=feb_1, since=since)

    runs = [Store(spark, folder).current for folder in (tmp_path / "runs").iterdir()]
    assert len(runs) == 2
    for run in runs:
        as_of = datetime.fromisoformat(run.notes["as_of"]).replace(tzinfo=timezone.utc)
        booked = tables["transacoes"].where(tables["transacoes"].data_registro <= as_of)
        assert rows_of(run.table("transacoes")) == rows_of(
            treat_transactions(booked, tables["contas"]).distinct()
        )


@pytest.mark.parametrize(
    "layout", [{}, {"t": ("id", 2)}, {"t": ("id", 4)}, {"t": ("id", 129)}]
)
def test_table_diff_is_independent_of_bucket_layout(
    spark, tmp_path, cluster_like, layout
):
    old = spark.range(9).selectExpr("id", "0 AS v")
    new = spark.range(1, 10).selectExpr("id", "int(id = 5) AS v")
    earlier, later = (
        Store(spark, os.path.relpath(tmp_path / name))
        for name in ("it's 100% +0300", "later")
    )
    earlier.commit(Change({"t": old}, bucket_by={"t": ("id", 4)}))
    later.commit(Change({"t": new}, bucket_by=layout))
    changes = diff_tables(earlier.current.table("t"), later.current.table("t"), "id")
    assert rows_of(changes) == [
        (0, None, "removed", None),
        (5, 1, "changed", "v"),
        (9, 0, "added", None),
    ]
    assert (
        later.commit(Change(append={"t": old})).table("t").where("id = 5").count() == 2
    )
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]


def test_month_close_uses_end_of_day_state_and_can_be_rerun(spark, tmp_path):
    def run_month_close(*months, changes):
        write_tables(
            tmp_path,
            contas=rows_to_dicts(
                "num_conta cod_agencia data_abertura saldo_disponivel",
                (1, 5, "22/01/2024", -10.0),
            ),
            contas_alteracoes=rows_to_dicts(
                "cod_alteracao num_conta data_alteracao operacao saldo_disponivel",
                *changes,
            ),
            transacoes=[
                dict(
                    cod_transacao=1,
                    num_conta=1,
                    data_transacao="2024-01-02",
                    valor_transacao=2e6,
                )
            ]
            * 2,
        )
        return account_month_close(
            spark, tmp_path, output_dir=tmp_path / "out", months=months
        )

    changes = [
        (1, 1, utc_datetime(2024, 1, 26, 23, 59, 59), "U", 99.0),
        (2, 1, utc_datetime(2024, 1, 26, 23, 59, 59), "U", 40.0),
        (3, 1, utc_datetime(2024, 1, 30), "U", math.nan),
        (4, 1, utc_datetime(2024, 2, 3, 12), "D", None),
    ]
    january = (1, "2024-01", None, 10, None, 15, 4, 1, 2e6)
    february = (1, "2024-02", None, 2, None, None, 0, 0, 0)
    assert_rows_equal(
        run_month_close("2023-12", "2024-01", "2024-02", "2024-03", changes=changes),
        [january, february],
    )

    january_files = (
        Store(spark, tmp_path / "out")
        .current.table(MONTHLY_CLOSES, ["2024-01"])
        .inputFiles()
    )
    assert run_month_close(
        "2024-02", changes=[(5, 1, utc_datetime(2023, 6, 1), "D", None)]
    ).isEmpty()
    monthly_closes = Store(spark, tmp_path / "out").current.table(MONTHLY_CLOSES)
    assert monthly_closes.inputFiles() == january_files
    assert_rows_equal(monthly_closes, [january])


def test_schedules_fully_amortize_loans_and_invalid_proposals_are_rejected(
    spark, tmp_path
):
    loans = [("2024-11-30 22:00:00-03:00", 210.0, 2, 0.1), ("2024-12-05", 90.0, 3, 0.0)]
    edge_cases = [
        ("2020-01-01", 1000.0, 1200, 1.0),
        ("2020-01-01", 1000.0, 1200, 1e-300),
    ]
    invalid_loans = [
        ("x", 1.0, 1, 0.0),
        ("2024-12-05", math.inf, 1, 0.0),
        ("2024-12-05", 1.0, 1201, 0.0),
    ]
    invalid_loans += [
        ("2024-12-05", 0.0, 1, 0.0),
        ("2024-12-05", 1.0, 1, math.nan),
        ("2024-12-05", 1.0, None, 0.0),
    ]
    columns = "cod_proposta status_proposta data_proposta valor_proposta quantidade_parcelas taxa_juros_mensal"
    proposals = [
        (proposal_id, "Aprovada", *terms)
        for proposal_id, terms in enumerate(loans + edge_cases + invalid_loans)
    ]
    write_tables(
        tmp_path,
        propostas_credito=rows_to_dicts(
            columns, *proposals * 2, (99, "aprovada", *loans[0])
        ),
    )

    assert_rows_equal(
        credit_repayment_projection(spark, tmp_path, output_dir=tmp_path / "out").where(
            "origin_month = '2024-12'"
        ),
        [
            ("2024-12", "2025-01", 2, 21, 130, 170),
            ("2024-12", "2025-02", 2, 11, 140, 30),
            ("2024-12", "2025-03", 1, 0, 30, 0),
        ],
    )
    schedules, rejected = (
        Store(spark, tmp_path / "out")
        .current.tables(SCHEDULES, REJECTED_PROPOSALS)
        .values()
    )
    repaid_principal = schedules.groupBy("cod_proposta").agg({"principal": "sum"})
    assert_rows_equal(repaid_principal, [(0, 210), (1, 90), (2, 1000), (3, 1000)])
    assert schedules.where("outstanding = 0").count() == 4
    expected_rejections = [
        (4, "unreadable date"),
        *((proposal_id, "invalid terms") for proposal_id in range(5, 10)),
    ]
    assert rows_of(rejected.select("cod_proposta", "problem")) == expected_rejections


def test_fallback_date_formats_require_exact_match_and_preserve_parsed_values(
    spark, tmp_path, cluster_like
):
    recovered = {
        " 01/02/2023 14:05 ": (1, datetime(2023, 2, 1, 14, 5)),
        "2023-2-1": (2, datetime(2023, 2, 1)),
    }
    unparseable = [
        "",
        "1/2/2023 14:05",
        "02/13/2023 14:05",
        "01/02/2023 24:00",
        "2023-002-1",
        "+2023-2-1",
        "2023-2-30",
    ]
    raw_dates = [
        *recovered,
        *unparseable,
        "２０２３-2-1",
        "2023-2-1\n",
        "2023-02-01 10:00:00",
        None,
    ]
    write_tables(
        tmp_path,
        **dict.fromkeys(
            ("agencias", "colaboradores", "contas", "propostas_credito"), ()
        ),
        transacoes=rows_to_dicts("cod_transacao data_transacao", *enumerate(raw_dates))
        * 2,
        clientes=rows_to_dicts(
            "cod_cliente data_inclusao data_nascimento",
            (1, "01/02/2023 14:05", "1990-02-01"),
        ),
    )
    report = date_layout_recovery(spark, tmp_path, output_dir=tmp_path / "out").where(
        "table_name = 'transacoes'"
    )
    expected = [
        (key, text, *recovered.get(text, (None, None)))
        for key, text in enumerate(raw_dates[:-2])
    ]
    assert rows_of(report.drop("table_name", "column_name")) == expected

    formats = ["dd/MM/yyyy HH:mm", "yyyy-M-d"]
    snapshot = Store(spark, tmp_path / "out").current
    for cleaned in (
        snapshot.table("transacoes"),
        transaction_features(spark, tmp_path, time_formats=formats),
    ):
        assert (cleaned.count(), cleaned.dropna(subset="data_transacao").count()) == (
            2 * len(raw_dates),
            6,
        )
    for cleaned in (
        snapshot.table("clientes"),
        customer_profile(spark, tmp_path, time_formats=formats),
    ):
        dates = cleaned.select("data_inclusao", "data_nascimento")
        assert rows_of(dates) == [(datetime(2023, 2, 1, 14, 5), date(1990, 2, 1))]
    assert rows_of(
        customer_profile(spark, tmp_path).select("data_inclusao", "idade")
    ) == [(None, None)]
