"""CSV exports of cleaned tables for analysts: UTF-8, a header, quotes escaped by doubling and nulls as empty fields."""

from __future__ import annotations

import logging
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, octet_length, zeroifnull
from pyspark.sql.types import StructType

from lastro.functions import quoted
from lastro.storage.files import Folder
from lastro.storage.store import Change, Store
from lastro.storage.workspace import resolve_output_folder

FILE_BYTES_SETTING = "spark.lastro.export.fileBytes"
_DEFAULT_FILE_BYTES = 64 * 2**20
_BLOCK_ROWS = 1024
# Approximate size of a number or timestamp as text, and the overhead of quotes and a comma per string field.
_VALUE_BYTES, _FRAMING_BYTES = 24, 3

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timeZone": "UTC",
}
_TIMESTAMP_FORMATS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSxxx",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}
# Matches the entries Spark leaves in the folder of a completed or interrupted export.
_EXPORT_ENTRY_PATTERN = re.compile(
    r"\.?(part-\d+-.+\.csv|_SUCCESS)(\.crc)?|_temporary|__magic.*"
)

logger = logging.getLogger(__name__)


def get_export_name(table: str) -> str:
    """Return the name of a table's export folder."""
    return f"{table}_tratado"


def export_csv(df: DataFrame, table: str, output_dir: str | None = None) -> str:
    """Write `df` to `<output_dir>/<table>_tratado`, overwriting any previous export, and return the path.

    Fields may contain line breaks, so the files are not splittable. Each is therefore limited to about
    `spark.lastro.export.fileBytes`, which requires measuring the string columns first.

    If the path contains anything other than an export, such as an analyst's own file, fail without modifying it.
    """
    root = resolve_output_folder(df.sparkSession, output_dir, "export")
    name = get_export_name(table)
    path = f"{root}/{name}"
    for entry in Folder(df.sparkSession, root).names(name):
        if not _EXPORT_ENTRY_PATTERN.fullmatch(entry):
            raise FileExistsError(
                f"{path} is not replaced, as {entry} is no part of an export"
            )
    writer = df.write.mode("overwrite").option(
        "maxRecordsPerFile", _estimate_rows_per_file(df)
    )
    writer.options(emptyValue="", **_CSV_OPTIONS, **_TIMESTAMP_FORMATS).csv(path)
    logger.info("Exported %s to %s", table, path)
    return path


def _estimate_rows_per_file(df: DataFrame) -> int:
    """Estimate how many rows fit in a file, based on the block of consecutive rows with the most bytes.

    The mean row size would miss a run of long strings, and the maximum would let one outlier make all files tiny.
    """
    max_file_bytes = int(
        df.sparkSession.conf.get(FILE_BYTES_SETTING, str(_DEFAULT_FILE_BYTES))
    )
    field_sizes = (
        (
            zeroifnull(octet_length(quoted(name))) + _FRAMING_BYTES
            if dtype in ("string", "binary")
            else _VALUE_BYTES
        )
        for name, dtype in df.dtypes
    )
    block_id = expr(f"monotonically_increasing_id() DIV {_BLOCK_ROWS}")
    max_block_bytes, max_row_bytes = (
        df.select(
            block_id.alias("block"),
            sum(field_sizes, lit(0).cast("bigint")).alias("width"),
        )
        .groupBy("block")
        .agg(F.sum("width").alias("total"), F.max("width").alias("widest"))
        .selectExpr("coalesce(max(total), 1)", "coalesce(max(widest), 1)")
        .first()
    )
    return max(
        max_file_bytes // max_block_bytes * _BLOCK_ROWS,
        max_file_bytes // max_row_bytes,
        1,
    )


def store_and_export(
    df: DataFrame, table: str, output_dir: str | None = None
) -> DataFrame:
    """Materialize an expensive table once in the store `<output_dir>/typed/<table>`, then export and return it."""
    folder = resolve_output_folder(df.sparkSession, output_dir, "export")
    stored = (
        Store(df.sparkSession, f"{folder}/typed/{table}")
        .commit(Change(replace={table: df}))
        .table(table)
    )
    export_csv(stored, table, folder)
    return stored


def read_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV export. Only empty fields are read as null, and a malformed record raises an error."""
    return (
        spark.read.schema(schema)
        .options(multiLine=True, mode="FAILFAST", **_CSV_OPTIONS)
        .csv(path)
    )
