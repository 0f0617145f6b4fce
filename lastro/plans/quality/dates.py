"""Fallback parsing for dates in non-standard formats that would otherwise become null."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    get,
    isnotnull,
    isnull,
)

from lastro.functions import times
from lastro.operators.columns import evaluate_once, with_day, with_instant
from lastro.operators.summaries import labelled, union_all
from lastro.plans.quality.values import DATE_STRING_COLUMNS, TIMESTAMP_STRING_COLUMNS
from lastro.schemas import get_key_column
from lastro.sources.tables import read_catalog
from lastro.storage.store import Change, Store
from lastro.storage.workspace import resolve_output_folder

RECOVERIES = "date_recoveries"
# Local date and time, and a year-first date with optional zero padding for the month and day.
FALLBACK_DATE_FORMATS = ("dd/MM/yyyy HH:mm", "yyyy-M-d")


def parse_dates(
    tables: Mapping[str, DataFrame], fallback_formats: Sequence[str]
) -> dict[str, DataFrame]:
    """Parse each table's timestamp and date string columns, trying `fallback_formats` when default parsing fails."""
    parsed = dict(tables)
    for columns, parse in (
        (TIMESTAMP_STRING_COLUMNS, with_instant),
        (DATE_STRING_COLUMNS, with_day),
    ):
        for table, column in columns:
            parsed[table] = parse(parsed[table], column, fallback_formats)
    return parsed


def list_date_recoveries(
    tables: Mapping[str, DataFrame], fallback_formats: Sequence[str]
) -> DataFrame:
    """Each unreadable date once, with the first of `layouts` that fits it and its reading, or nulls."""
    unparsed = union_all(
        tables[table]
        .where(isnotnull(column) & isnull(parse(column)))
        .selectExpr(f"{get_key_column(table)} AS record_id", f"{column} AS raw_value")
        .transform(labelled, table_name=table, column_name=column)
        for columns, parse in (
            (TIMESTAMP_STRING_COLUMNS, times.utc_instant),
            (DATE_STRING_COLUMNS, times.calendar_day),
        )
        for table, column in columns
    )
    parse_results = array(
        *(
            times.parse_timestamp_with_format("raw_value", fmt)
            for fmt in fallback_formats
        )
    ).cast("array<timestamp_ltz>")
    first_match = get(array_compact("readings"), 0)
    recovery_columns = {
        "layout_number": array_position("readings", first_match),
        "recovered_at": first_match,
    }
    return (
        evaluate_once(unparsed.distinct(), "readings", parse_results)
        .withColumns(recovery_columns)
        .drop("readings")
    )


def date_layout_recovery(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    time_formats: Sequence[str] = FALLBACK_DATE_FORMATS,
) -> DataFrame:
    """Parse dates with fallback formats, write the parsed tables, and return the values that failed default parsing."""
    tables = read_catalog(
        spark, data_dir, *dict(TIMESTAMP_STRING_COLUMNS + DATE_STRING_COLUMNS)
    )
    change = Change(
        replace={
            **parse_dates(tables, time_formats),
            RECOVERIES: list_date_recoveries(tables, time_formats),
        }
    )
    return (
        Store(spark, resolve_output_folder(spark, output_dir, "dated-tables"))
        .commit(change)
        .table(RECOVERIES)
    )
