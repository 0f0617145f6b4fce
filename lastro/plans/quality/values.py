"""Audits of codes, addresses and dates that the cleaning step cannot map or parse."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_position,
    coalesce,
    col,
    concat,
    count,
    count_if,
    expr,
    get,
    lit,
    size,
    trim,
    upper,
    when,
)

from lastro.codes import PARTY_TYPES, STATE_NAMES
from lastro.functions import text, times
from lastro.operators.columns import evaluate_once
from lastro.operators.joins import lookup
from lastro.operators.summaries import labelled, union_all
from lastro.sources.tables import read_catalog

# Table name -> (coded column, code mapping).
CODED_COLUMNS = {
    "agencias": ("uf", STATE_NAMES),
    "clientes": ("tipo_cliente", PARTY_TYPES),
    "contas": ("tipo_conta", PARTY_TYPES),
}

# String columns as (table, column) pairs, grouped by whether they are parsed as timestamps or dates.
TIMESTAMP_STRING_COLUMNS = (
    ("clientes", "data_inclusao"),
    ("propostas_credito", "data_proposta"),
    ("transacoes", "data_transacao"),
)
DATE_STRING_COLUMNS = (
    ("agencias", "data_abertura"),
    ("clientes", "data_nascimento"),
    ("colaboradores", "data_nascimento"),
    ("contas", "data_abertura"),
)


def find_unmapped_codes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each coded column's unmapped values with their row count, share of the table and suggested code."""
    raw_values = union_all(
        tables[table].selectExpr(
            f"'{table}' AS table_name",
            f"'{column}' AS column_name",
            f"{column} AS raw_value",
        )
        for table, (column, _) in CODED_COLUMNS.items()
    )
    value_counts = raw_values.groupBy("table_name", "column_name", "raw_value").agg(
        count("*").alias("row_count")
    )
    table_row_counts = raw_values.groupBy("table_name").agg(
        count("*").alias("table_rows")
    )

    valid_codes = [
        f"{table}:{code}"
        for table, (_, codes) in CODED_COLUMNS.items()
        for code in codes
    ]
    normalized = upper(trim("raw_value"))
    is_valid, is_valid_normalized = (
        concat("table_name", lit(":"), value).isin(valid_codes)
        for value in ("raw_value", normalized)
    )
    return lookup(value_counts.where(~is_valid), table_row_counts, "table_name").select(
        *value_counts.columns,
        expr("row_count / table_rows AS share"),
        when(is_valid_normalized, normalized).alias("suggested_code"),
    )


def audit_addresses(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows per table, first matching address pattern (0 if none) and extracted state code.

    `disputed_count` is the number of rows for which a later pattern extracts a different code.
    """
    addresses = union_all(
        labelled(df.select("endereco"), table_name=name) for name, df in tables.items()
    )
    candidate_counts = addresses.groupBy(
        "table_name", array(*text.extract_state_candidates("endereco")).alias("codes")
    ).count()
    first_match = get(array_compact("codes"), 0)
    has_conflict = size(array_distinct(array_compact("codes"))) > 1
    return (
        candidate_counts.withColumns(
            {
                "pattern_number": coalesce(
                    array_position("codes", first_match), lit(0)
                ),
                "state_code": coalesce(first_match, lit("none")),
            }
        )
        .groupBy("table_name", "pattern_number", "state_code")
        .agg(
            col("state_code").isin(*STATE_NAMES).alias("is_state"),
            F.sum("count").alias("row_count"),
            F.sum(when(has_conflict, col("count")).otherwise(0)).alias(
                "disputed_count"
            ),
        )
    )


def audit_dates(
    tables: Mapping[str, DataFrame], as_of: datetime = times.AS_OF
) -> DataFrame:
    """Count null, unparseable, parseable and future values per date column, and report the range of parsed values."""
    parse_specs = (
        (TIMESTAMP_STRING_COLUMNS, times.utc_instant("raw")),
        (DATE_STRING_COLUMNS, times.utc_midnight(times.calendar_day("raw"))),
    )
    agg_exprs = (
        expr("count(*) - count(raw) AS null_count"),
        expr("count(raw) - count(instant) AS unreadable_count"),
        count("instant").alias("readable_count"),
        count_if(col("instant") > times.instant_literal(as_of)).alias("future_count"),
        F.min("instant").alias("earliest"),
        F.max("instant").alias("latest"),
    )
    return union_all(
        tables[table]
        .selectExpr(f"{column} AS raw")
        .transform(evaluate_once, "instant", parse_expr)
        .agg(*agg_exprs)
        .transform(labelled, table_name=table, column_name=column)
        for columns, parse_expr in parse_specs
        for table, column in columns
    )


def unmapped_code_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the state and type values that are missing from the code mappings."""
    return find_unmapped_codes(read_catalog(spark, data_dir, *CODED_COLUMNS))


def address_state_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which address pattern yields each state, and where extraction fails or gives an invalid or ambiguous code."""
    return audit_addresses(read_catalog(spark, data_dir, "clientes", "colaboradores"))


def date_parse_audit(
    spark: SparkSession, data_dir: str, *, as_of: datetime = times.AS_OF
) -> DataFrame:
    """Count future dates and dates that lenient parsing converts to null."""
    table_names = dict.fromkeys(
        table for table, _ in TIMESTAMP_STRING_COLUMNS + DATE_STRING_COLUMNS
    )
    return audit_dates(read_catalog(spark, data_dir, *table_names), as_of)
