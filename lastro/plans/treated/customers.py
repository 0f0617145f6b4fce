"""Customer cleaning and enrichment."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from lastro.codes import PARTY_TYPES, STATE_NAMES
from lastro.functions import text, times
from lastro.operators.columns import (
    merge_name_columns,
    recode,
    with_day,
    with_wall_clock,
)
from lastro.schemas import require
from lastro.sources.tables import read_table
from lastro.storage.csv_export import export_csv

REQUIRED = {"clientes": ("endereco", "data_inclusao")}


def treat_customers(
    customers: DataFrame,
    as_of: datetime = times.AS_OF,
    time_formats: Sequence[str] = (),
) -> DataFrame:
    """Merge name columns, map type codes to labels, parse dates, and add state, tenure in months and age.

    The state is extracted from the free-text address. The name, type and age steps are skipped if their columns
    are missing. `time_formats` lists additional formats for the signup and birth dates; see `times.utc_instant`.
    """
    require({"clientes": customers.columns}, REQUIRED)
    with_state = recode(
        customers.withColumn("uf", text.extract_state_code("endereco")),
        "uf",
        STATE_NAMES,
    )
    treated = with_wall_clock(
        merge_name_columns(recode(with_state, "tipo_cliente", PARTY_TYPES)),
        "data_inclusao",
        time_formats,
    )
    treated = treated.withColumn(
        "tempo_como_cliente_meses", times.tenure_months("data_inclusao", as_of)
    )
    if "data_nascimento" not in customers.columns:
        return treated
    treated = with_day(treated, "data_nascimento", time_formats)
    return treated.withColumn("idade", times.age_years("data_nascimento", as_of))


def get_first_customers(
    customers: DataFrame, count: int = 5, as_of: datetime = times.AS_OF
) -> DataFrame:
    """Clean and enrich only the `count` customers with the lowest IDs."""
    return treat_customers(customers.orderBy("cod_cliente").limit(count), as_of)


def customer_profile(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    as_of: datetime = times.AS_OF,
    time_formats: Sequence[str] = (),
) -> DataFrame:
    """Clean and enrich the customers and export them as `clientes_tratado`."""
    treated = treat_customers(
        read_table(spark, data_dir, "clientes"), as_of, time_formats
    )
    export_csv(treated, "clientes", output_dir)
    return treated


def customer_preview(
    spark: SparkSession, data_dir: str, *, count: int = 5, as_of: datetime = times.AS_OF
) -> DataFrame:
    """Return the first `count` treated customers as a quick preview of a run."""
    return get_first_customers(read_table(spark, data_dir, "clientes"), count, as_of)
