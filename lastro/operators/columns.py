"""Operators that transform selected columns and pass the rest through unchanged."""

from __future__ import annotations

import warnings
from collections.abc import Callable, Mapping, Sequence
from numbers import Integral, Number
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    map_from_arrays,
    try_element_at,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    FractionalType,
    IntegralType,
    StringType,
    TimestampType,
)

from lastro.functions import money, quoted, text, times
from lastro.operators.joins import lookup
from lastro.session import create_small_dataframe

CodeMapping = Mapping | Callable[[], Mapping]

# Lookups in a map literal are linear scans, so larger mappings use a join instead.
_MAX_LITERAL_MAP_ENTRIES = 64
_SQL_TYPES = {str: "string", bool: "boolean", int: "bigint", float: "double"}


def evaluate_once(frame: DataFrame, name: str, value: Column) -> DataFrame:
    """Like `withColumn`, but evaluate an expensive expression only once per row.

    Catalyst inlines a projected expression into every filter that uses it. It cannot inline through a
    generator, so a single-element `explode` prevents repeated evaluation.
    """
    return frame.withColumn(name, explode(array(value)))


def in_order(frame: DataFrame, *names: str) -> DataFrame:
    """Select the named columns in order, keeping only the first occurrence of a duplicate name."""
    return frame.select(*map(quoted, dict.fromkeys(names)))


def nan_to_null(frame: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    float_columns = [
        name for name, dtype in frame.dtypes if dtype in ("double", "float")
    ]
    return frame.withColumns(
        {name: money.null_if_nan(quoted(name)) for name in float_columns}
    )


def _to_timestamp_string(frame: DataFrame, column: str) -> Column:
    if isinstance(frame.schema[column].dataType, TimestampType):
        return times.format_utc_timestamp(column)
    return col(column).cast("string")


def with_instant(
    frame: DataFrame, column: str, formats: Sequence[str] = ()
) -> DataFrame:
    """Convert a string, date or naive timestamp column to UTC timestamps."""
    if isinstance(frame.schema[column].dataType, TimestampType):
        return frame
    return evaluate_once(
        frame, column, times.utc_instant(_to_timestamp_string(frame, column), formats)
    )


def with_wall_clock(
    frame: DataFrame, column: str, formats: Sequence[str] = ()
) -> DataFrame:
    """Convert a string, date or timestamp column to naive timestamps. Timezone-aware timestamps use their UTC time."""
    return frame.withColumn(
        column, times.wall_clock(_to_timestamp_string(frame, column), formats)
    )


def with_day(frame: DataFrame, column: str, formats: Sequence[str] = ()) -> DataFrame:
    """Convert a string or timestamp column to dates."""
    if isinstance(frame.schema[column].dataType, StringType):
        return frame.withColumn(column, times.calendar_day(column, formats))
    return frame.withColumn(
        column, _to_timestamp_string(frame, column).try_cast("date")
    )


def merge_name_columns(frame: DataFrame) -> DataFrame:
    """Replace first and last name with `nome_completo` as the second column. No-op if either column is missing."""
    name_columns = ("primeiro_nome", "ultimo_nome")
    if not set(name_columns) <= set(frame.columns):
        return frame
    other_columns = [name for name in frame.columns if name not in name_columns]
    return in_order(
        frame.withColumn("nome_completo", text.full_name(*name_columns)),
        *other_columns[:1],
        "nome_completo",
        *other_columns,
    )


def recode(frame: DataFrame, column: str, mapping: CodeMapping) -> DataFrame:
    """Replace a column's values using a mapping, or a callable that returns one.

    Values are matched exactly and mapped once; values that are unmapped or mapped to None are preserved. If the
    column is missing, the DataFrame is returned unchanged. If the mapping cannot be loaded or applied, it is
    returned unchanged with a warning: a broken mapping should leave the raw codes in place rather than fail a load.
    """
    if column not in frame.columns:
        return frame
    try:
        return _recoded(frame, column, mapping() if callable(mapping) else mapping)
    except Exception as error:
        warnings.warn(f"Column {column} was not recoded: {error}", stacklevel=2)
        return frame


def _recoded(frame: DataFrame, column: str, mapping: Mapping) -> DataFrame:
    if not isinstance(mapping, Mapping):
        raise TypeError(f"expected a mapping, got {type(mapping).__name__}")
    dtype = frame.schema[column].dataType
    value = col(quoted(column))
    entries = {
        _coerce_key(old, dtype): new
        for old, new in mapping.items()
        if not _is_missing(new)
    }
    entries.pop(None, None)
    if not entries:
        return frame
    if not all(isinstance(new, (str, Number)) for new in entries.values()):
        raise TypeError("mapped values must be text or numbers")

    # Coerce keys and values to one type each, so the map literal and the join below give the same result.
    keys, new_values = list(entries), list(entries.values())
    if isinstance(dtype, StringType) or any(isinstance(new, str) for new in new_values):
        new_type = str
    elif isinstance(dtype, BooleanType) and all(
        isinstance(new, bool) for new in new_values
    ):
        new_type = bool
    else:
        new_type = (
            int if all(isinstance(new, Integral) for new in new_values) else float
        )
    new_values, lookup_key = [*map(new_type, new_values)], value.cast(
        _SQL_TYPES[type(keys[0])]
    )
    fallback = (
        value.cast(_SQL_TYPES[new_type])
        if new_type is str or isinstance(dtype, BooleanType)
        else value
    )

    if len(keys) <= _MAX_LITERAL_MAP_ENTRIES:
        arrays = (
            lit(items).cast(f"array<{_SQL_TYPES[type(items[0])]}>")
            for items in (keys, new_values)
        )
        return frame.withColumn(
            column,
            coalesce(try_element_at(map_from_arrays(*arrays), lookup_key), fallback),
        )
    key_col, value_col = (f"_{uuid4().hex}" for _ in range(2))
    mapping_df = create_small_dataframe(
        frame.sparkSession,
        [{key_col: old, value_col: new} for old, new in zip(keys, new_values)],
    )
    joined_df = lookup(frame.withColumn(key_col, lookup_key), mapping_df, key_col)
    return joined_df.withColumn(column, coalesce(value_col, fallback)).drop(
        key_col, value_col
    )


def _coerce_key(key: object, dtype: DataType) -> str | int | float | None:
    """Coerce a mapping key to the column's type, or return None if no value of that type can match it."""
    if isinstance(dtype, StringType):
        return str(key) if isinstance(key, str) else None
    if not isinstance(key, Number) or _is_missing(key):
        return None
    if isinstance(dtype, (IntegralType, BooleanType)):
        return int(key) if -(2**63) <= key < 2**63 and key == int(key) else None
    return float(key) if isinstance(dtype, FractionalType) else None


def _is_missing(value: object) -> bool:
    return value is None or value != value
