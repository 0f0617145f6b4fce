"""The intermediate format for all parsed input files, and its conversion to typed columns.

A *grid* row contains a file's `FILE_COLUMNS`, its `encoding`, a `problem` (null unless the file is unreadable),
its `header`, its `records` as string arrays, and `first_record`, the 1-based number of the first of those records.
A large file spans several rows that differ only in their records. An unreadable file has no header or records.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_position,
    col,
    concat,
    expr,
    get,
    lit,
    map_from_arrays,
    posexplode,
    size,
    to_json,
    transform,
    when,
)

from lastro.functions import text
from lastro.operators.columns import evaluate_once

FILE_COLUMNS = ("cod_arquivo", "cod_remessa", "nome_arquivo", "recebido_em")
SKIPPED_FILES = "skipped_files"
NO_HEADER_ERROR = "has no header"

_CONVERTERS = {"bigint": text.to_long, "double": text.to_double}


def get_skipped_files(grids: DataFrame) -> DataFrame:
    """Return the unreadable files, with the reason in `problem`."""
    return (
        grids.where(col("problem").isNotNull())
        .select(*FILE_COLUMNS, "problem")
        .distinct()
    )


def with_unique_headers(grids: DataFrame) -> DataFrame:
    """Suffix duplicate header names with `.1`, `.2` and so on, skipping names already in the header."""
    candidates_sql = "transform(header, (unused, index) -> name || '.' || (index + 1))"
    name_sql = f"IF(array_contains(done, name), array_except({candidates_sql}, header || done)[0], name)"
    renamed_sql = f"aggregate(header, CAST(array() AS array<string>), (done, name) -> array_append(done, {name_sql}))"
    header = expr(
        f"IF(array_size(array_distinct(header)) < array_size(header), {renamed_sql}, header)"
    )
    return evaluate_once(grids, "header", header)


def parse_records(
    grids: DataFrame,
    columns: Mapping[str, str],
    keep: Sequence[str] = (),
    rest: str | None = None,
) -> DataFrame:
    """Return one row per record, with the file's `keep` columns followed by `columns`, matched by header name.

    Missing columns, fields absent from short records, missing-value tokens and non-numeric values in numeric
    columns all become null. If `rest` is given, a column of that name holds all remaining fields as a JSON object.
    """
    parsed = parse_positional_records(
        with_unique_headers(grids) if rest else grids,
        columns,
        keep,
        has_rest=bool(rest),
    )
    return parsed.toDF(*keep, *columns, *([rest] if rest else []))


def parse_positional_records(
    grids: DataFrame,
    columns: Mapping[str, str],
    keep: Sequence[str],
    has_rest: bool = False,
) -> DataFrame:
    """Parse like `parse_records`, but name fields by position, for headers that are not valid column names.

    `keep` may include `record_number` as well as any grid column.
    """
    names = lit(list(columns))
    selected_names = concat(names, array_except("header", names)) if has_rest else names
    positions = transform(
        "names", lambda name: array_position("header", name).cast("int") - 1
    )
    records = (
        grids.withColumn("names", selected_names)
        .withColumn("positions", positions)
        .select("*", posexplode("records").alias("index", "record"))
        .withColumn("record_number", col("first_record") + col("index"))
    )
    fields = {
        f"_{i}": text.null_if_missing_token_sql(f"get(record, positions[{i}])")
        for i in range(len(columns))
    }
    if has_rest:
        names, positions = (
            F.slice(name, len(columns) + 1, size(name))
            for name in ("names", "positions")
        )
        values = transform(
            positions,
            lambda position: text.null_if_missing_token(get("record", position)),
        )
        fields["_rest"] = when(size(names) > 0, to_json(map_from_arrays(names, values)))
    parsed = records.select(
        *keep, *(field.alias(name) for name, field in fields.items())
    )
    dtypes = zip(fields, columns.values())
    return parsed.withColumns(
        {
            name: _CONVERTERS[dtype](col(name))
            for name, dtype in dtypes
            if dtype != "string"
        }
    )
