"""A star schema for dashboards: transactions and credit proposals by day, branch, customer, account and employee.

Dimensions use natural keys, and the date key is yyyymmdd. Each dimension has an unknown member, flagged `is_unknown`,
for null, unmatched and unparseable foreign keys, so inner joins neither drop nor duplicate fact rows.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    format_string,
    lit,
    month,
    quarter,
    weekday,
    year,
)

from lastro.codes import NO_VALUE, STATE_NAMES
from lastro.functions import money, times
from lastro.operators.columns import recode, with_instant
from lastro.operators.joins import lookup
from lastro.operators.summaries import labelled, union_all
from lastro.plans import ledger
from lastro.plans.treated.accounts import treat_accounts
from lastro.plans.treated.customers import treat_customers
from lastro.plans.treated.employees import treat_employees
from lastro.session import run_concurrently
from lastro.sources.tables import read_catalog
from lastro.storage.store import Change, Store
from lastro.storage.workspace import checkpoint, resolve_output_folder

TRANSACTION_FACTS = "fact_transaction"
PROPOSAL_FACTS = "fact_proposal"
# Maps each key column to its dimension table. Fact tables use the same column name for the foreign key.
DIMENSIONS = {
    "day_key": "dim_day",
    "cod_agencia": "dim_branch",
    "cod_cliente": "dim_customer",
    "num_conta": "dim_account",
    "cod_colaborador": "dim_employee",
}
# Default key of the unknown member. A lower one is used if any real key is less than or equal to it.
UNKNOWN_KEY = -1

_SOURCE_TABLES = (
    "agencias",
    "clientes",
    "colaboradores",
    "contas",
    "propostas_credito",
    "transacoes",
)
_PROPOSAL_TERMS = (
    "status_proposta",
    "valor_proposta",
    "valor_entrada",
    "quantidade_parcelas",
    "taxa_juros_mensal",
)


def build_mart(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Build the five dimensions and two deduplicated fact tables from the raw tables."""
    spark = tables["contas"].sparkSession
    dimensions = {
        "cod_agencia": recode(tables["agencias"], "uf", STATE_NAMES),
        "cod_cliente": treat_customers(tables["clientes"]).drop(
            "tempo_como_cliente_meses", "idade"
        ),
        "num_conta": treat_accounts(tables["contas"]),
        "cod_colaborador": treat_employees(tables["colaboradores"]),
    }
    min_keys = union_all(
        labelled(df.agg(F.min(key).alias("lowest")), key=key)
        for key, df in dimensions.items()
    )
    unknown_keys = {
        key: min(UNKNOWN_KEY, (value or 0) - 1) for key, value in min_keys.collect()
    } | {"day_key": UNKNOWN_KEY}

    def resolve_foreign_key(df: DataFrame, key: str) -> DataFrame:
        joined = lookup(df, dimensions[key].selectExpr(key, "true AS _is_member"), key)
        return joined.withColumn(
            key, expr(f"IF(_is_member, {key}, {unknown_keys[key]}L)")
        ).drop("_is_member")

    def add_day_key(df: DataFrame, time_column: str) -> DataFrame:
        day = times.utc_date(time_column)
        key = coalesce(
            year(day) * 10_000 + month(day) * 100 + F.day(day), lit(UNKNOWN_KEY)
        )
        return with_instant(df, time_column).withColumn("day_key", key.cast("long"))

    account_keys = resolve_foreign_key(
        resolve_foreign_key(tables["contas"], "cod_agencia"), "cod_cliente"
    )
    account_keys = account_keys.selectExpr(
        "num_conta AS booked_on", "num_conta", "cod_agencia", "cod_cliente"
    )
    transactions = (
        add_day_key(
            tables["transacoes"].withColumnRenamed("num_conta", "booked_on"),
            "data_transacao",
        )
        .transform(
            ledger.without_copies,
            "cod_transacao",
            "day_key",
            "booked_on",
            "nome_transacao",
            "valor_transacao",
        )
        .transform(lookup, account_keys, "booked_on")
        .withColumns(
            {
                key: coalesce(key, lit(unknown_keys[key]))
                for key in account_keys.columns[1:]
            }
        )
        .withColumns(
            {
                "booked_amount": col("valor_transacao"),
                "valor_transacao": money.clip("valor_transacao"),
            }
        )
        .drop("booked_on")
    )
    proposals = (
        add_day_key(tables["propostas_credito"], "data_proposta")
        .transform(
            ledger.without_copies,
            "cod_proposta",
            "day_key",
            "cod_cliente",
            "cod_colaborador",
            *_PROPOSAL_TERMS,
        )
        .transform(resolve_foreign_key, "cod_cliente")
        .transform(resolve_foreign_key, "cod_colaborador")
    )
    facts = run_concurrently(spark, checkpoint, (transactions, proposals))
    dimensions["day_key"] = _build_date_dimension(
        union_all(df.select("day_key") for df in facts)
    )

    def add_unknown_member(key: str) -> DataFrame:
        unknown_df = spark.range(1, numPartitions=1).selectExpr(
            f"{unknown_keys[key]}L AS {key}", "true AS is_unknown"
        )
        return (
            dimensions[key]
            .withColumn("is_unknown", lit(False))
            .unionByName(unknown_df, allowMissingColumns=True)
        )

    mart = {name: add_unknown_member(key) for key, name in DIMENSIONS.items()}
    mart["dim_day"] = (
        mart["dim_day"].fillna(times.NULL_MONTH_LABEL).fillna({"weekday": 0})
    )
    return mart | dict(zip((TRANSACTION_FACTS, PROPOSAL_FACTS), facts))


def _build_date_dimension(day_keys: DataFrame) -> DataFrame:
    day = expr("make_date(day_key DIV 10000, day_key DIV 100 % 100, day_key % 100)")
    date_attributes = {
        "day": day,
        "mes_ano": times.month_label(day),
        "quarter_label": format_string("%04d-Q%d", year(day), quarter(day)),
        "weekday": (weekday(day) + 1).cast("long"),
    }
    return (
        day_keys.where(col("day_key") != UNKNOWN_KEY)
        .distinct()
        .withColumns(date_attributes)
    )


def check_referential_integrity(mart: Mapping[str, DataFrame]) -> None:
    """Raise `ValueError` unless dimension keys are unique and non-null and every fact foreign key matches one."""

    def unpivot_keys(table: str, keys: list[str], is_member: int) -> DataFrame:
        pairs = ", ".join(f"'{DIMENSIONS[key]}', {key}" for key in keys)
        return mart[table].selectExpr(
            f"stack({len(keys)}, {pairs}) AS (dimension, key)",
            f"{is_member} AS members",
        )

    facts = (TRANSACTION_FACTS, PROPOSAL_FACTS)
    foreign_keys = [
        unpivot_keys(name, [key for key in DIMENSIONS if key in mart[name].columns], 0)
        for name in facts
    ]
    all_keys = union_all(
        [
            *foreign_keys,
            *(unpivot_keys(name, [key], 1) for key, name in DIMENSIONS.items()),
        ]
    )
    member_counts = all_keys.groupBy("dimension", "key").agg(
        F.sum("members").alias("members")
    )
    if violations := member_counts.where("members <> 1 OR key IS NULL").take(5):
        raise ValueError(
            "The mart has keys without exactly one member: "
            + ", ".join(map(str, violations))
        )


def aggregate_quarterly_activity(mart: Mapping[str, DataFrame]) -> DataFrame:
    """Aggregate transactions and credit proposals by quarter, weekday, customer state and customer type."""
    transactions = mart[TRANSACTION_FACTS].select(
        "day_key", "cod_cliente", "cod_transacao", "valor_transacao"
    )
    proposals = mart[PROPOSAL_FACTS].select(
        "day_key", "cod_cliente", "cod_proposta", "status_proposta", "valor_proposta"
    )

    def fill_null_label(name: str) -> Column:
        return coalesce(name, lit(NO_VALUE)).alias(name)

    return (
        transactions.unionByName(proposals, allowMissingColumns=True)
        .transform(
            lookup,
            mart["dim_day"].select("day_key", "quarter_label", "weekday"),
            "day_key",
        )
        .transform(
            lookup,
            mart["dim_customer"].select("cod_cliente", "uf", "tipo_cliente"),
            "cod_cliente",
        )
        .groupBy(
            "quarter_label",
            "weekday",
            fill_null_label("uf"),
            fill_null_label("tipo_cliente"),
        )
        .agg(
            count("cod_transacao").alias("transaction_count"),
            money.total("valor_transacao").alias("net_amount"),
            count("cod_proposta").alias("proposal_count"),
            count_if(ledger.is_approved()).alias("approved_count"),
            money.total(ledger.approved_amount()).alias("approved_amount"),
        )
    )


def analysis_mart(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Check referential integrity, overwrite the stored star schema, and report quarterly activity from it."""
    mart = build_mart(read_catalog(spark, data_dir, *_SOURCE_TABLES))
    check_referential_integrity(mart)
    snapshot = Store(spark, resolve_output_folder(spark, output_dir, "mart")).commit(
        Change(replace=mart)
    )
    return aggregate_quarterly_activity(snapshot.tables(*mart))
