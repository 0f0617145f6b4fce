"""Input file deliveries. A delivery is a folder in which a branch submits up to seven expected files."""

from __future__ import annotations

import posixpath
from codecs import BOM_UTF8
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count_if, expr, length, regexp_replace, xxhash64

from lastro.functions import quoted
from lastro.operators.summaries import checksum, compute_table_checksum, union_all
from lastro.schemas import BANK_TABLES, DELIVERED_FILES
from lastro.session import configure, create_small_dataframe
from lastro.sources.csv_files import csv_grids
from lastro.sources.large_csv import (
    parse_large_csv_grids,
    chunk_file_contents,
    chunk_lines,
)
from lastro.sources.workbooks import parse_workbook_grids
from lastro.storage.workspace import checkpoint

# CSV files above this size are split across tasks. Smaller ones are parsed in a single task, which is cheaper.
# A workbook is always read by one task: the format limits a sheet to about a million rows.
LARGE_FILE_BYTES = 16 * 2**20
_CHUNKS_PER_LIMIT = 32

FileFilter = Callable[[DataFrame], DataFrame]


class Deliveries:
    """Deliveries backed by a table with the `arquivos` schema: one row per file, with its bytes in `conteudo`."""

    def __init__(self, files: DataFrame, large_file_bytes: int = LARGE_FILE_BYTES):
        self._files = files
        self._limit = large_file_bytes
        self._fingerprint: str | None = None

    def folders(self) -> DataFrame:
        """Return the `cod_remessa` of every delivery, including those with only unexpected files."""
        return self._files.select("cod_remessa").distinct()

    def fingerprint(self) -> str:
        """Return a checksum that changes when any file is added, removed or modified.

        No extra scan is needed once all tables have been parsed.
        """
        self._fingerprint = self._fingerprint or compute_table_checksum(self._files)
        return self._fingerprint

    def grids(
        self, tables: Sequence[str] = BANK_TABLES, keep: FileFilter = checkpoint
    ) -> DataFrame:
        """Eagerly parse the files of `tables` into grids, materialized with `keep`. File names must match exactly."""
        file_names = [DELIVERED_FILES[table] for table in tables]
        xlsx_names = [name for name in file_names if name.endswith(".xlsx")]
        has_all_tables = set(tables) == set(BANK_TABLES)
        return self._decode(
            [name for name in file_names if name not in xlsx_names],
            xlsx_names,
            keep,
            has_all_tables,
        )

    def csv_grids(
        self, file_names: Sequence[str], keep: FileFilter = checkpoint
    ) -> DataFrame:
        """Eagerly parse the named files as CSV into grids, materialized with `keep`."""
        return self._decode(file_names, (), keep, takes_fingerprint=False)

    def _decode(
        self,
        csv_names: Sequence[str],
        xlsx_names: Sequence[str],
        keep: FileFilter,
        takes_fingerprint: bool,
    ) -> DataFrame:
        is_csv, is_workbook = (
            col("nome_arquivo").isin(*names) for names in (csv_names, xlsx_names)
        )
        workbook_grids = (
            [parse_workbook_grids(self._files.where(is_workbook))] if xlsx_names else []
        )
        if workbook_grids and not csv_names:
            return keep(workbook_grids[0])
        small_files, has_large_files = self._small_files(is_csv, takes_fingerprint)
        grids = keep(union_all([csv_grids(small_files), *workbook_grids]))
        if csv_names and has_large_files():
            return grids.unionByName(
                keep(parse_large_csv_grids(self._large_pieces(is_csv)))
            )
        return grids

    def _small_files(
        self, is_selected: Column, takes_fingerprint: bool
    ) -> tuple[DataFrame, Callable[[], bool]]:
        """Return the selected files that fit in one task, and a callable that checks for larger ones.

        Invoke the callable only after the small files have been read, as it relies on observed metrics.
        """
        is_large = length("conteudo") > self._limit
        observation = Observation()
        large_count = count_if(is_selected & is_large).alias("large")
        if takes_fingerprint:
            observed = self._files.observe(
                observation, large_count, checksum(*map(quoted, self._files.columns))
            )
        else:
            observed = self._files.where(is_selected).observe(observation, large_count)

        def has_large_files() -> bool:
            self._fingerprint = observation.get.get("checksum", self._fingerprint)
            return bool(observation.get.get("large"))

        return observed.where(is_selected & ~is_large), has_large_files

    def _large_pieces(self, is_selected: Column) -> DataFrame:
        large_files = self._files.where(
            is_selected & (length("conteudo") > self._limit)
        )
        return chunk_file_contents(large_files, self._limit // _CHUNKS_PER_LIMIT + 1)


class FolderDeliveries(Deliveries):
    """Deliveries backed by a file system. Every folder at or below `root` that contains files is a delivery."""

    def __init__(
        self, spark: SparkSession, root: str, large_file_bytes: int = LARGE_FILE_BYTES
    ):
        binary_files = (
            configure(spark)
            .read.format("binaryFile")
            .load(root, recursiveFileLookup=True)
        )
        lines = spark.read.text(root, lineSep="\n", recursiveFileLookup=True)
        # Filters on these columns are pushed down to the file listing, so each scan opens only the files it needs.
        metadata_exprs = (
            "_metadata.file_path AS path",
            "_metadata.file_name AS nome_arquivo",
            "_metadata.file_size AS size",
            "_metadata.file_modification_time AS recebido_em",
        )
        self._lines = _with_file_ids(
            lines.selectExpr(
                *metadata_exprs, "value", "_metadata.file_block_start AS block"
            )
        )
        files = _with_file_ids(
            binary_files.selectExpr(*metadata_exprs, "content AS conteudo")
        )

        # Scans skip empty files. Add them back so they are reported as unreadable rather than missing.
        if listing := [
            {"path": path, "nome_arquivo": posixpath.basename(path)}
            for path in binary_files.inputFiles()
        ]:
            empty = _with_file_ids(create_small_dataframe(spark, listing)).join(
                files, "cod_arquivo", "left_anti"
            )
            files = files.unionByName(
                empty.selectExpr("*", "0L AS size", "X'' AS conteudo"),
                allowMissingColumns=True,
            )

        # A text scan returns no lines for a file containing only a BOM, so never treat such a file as large.
        super().__init__(files, max(large_file_bytes, len(BOM_UTF8)))

    def folders(self) -> DataFrame:
        """Return the `cod_remessa` and `folder` of every delivery."""
        return self._files.select("cod_remessa", "folder").distinct()

    def fingerprint(self) -> str:
        """Return a checksum that changes with any file's path, size or modification time."""
        return compute_table_checksum(self._files.drop("conteudo"))

    def _small_files(
        self, is_selected: Column, takes_fingerprint: bool
    ) -> tuple[DataFrame, Callable[[], bool]]:
        files = self._files.where(is_selected)
        is_large = col("size") > self._limit
        return files.where(~is_large), lambda: not files.where(is_large).isEmpty()

    def _large_pieces(self, is_selected: Column) -> DataFrame:
        return chunk_lines(self._lines.where(is_selected & (col("size") > self._limit)))


def _with_file_ids(files: DataFrame) -> DataFrame:
    """Add each file's `folder`, plus file and delivery IDs computed by hashing their paths."""
    # Listings and scans format the same URI with different numbers of slashes.
    normalized_path = expr(
        "url_decode(replace(regexp_replace(replace(path, ':///', ':/'), '^file:', ''), '+', '%2B'))"
    )
    folder = regexp_replace(normalized_path, "/[^/]*$", "")
    id_columns = {
        "cod_arquivo": xxhash64(normalized_path),
        "cod_remessa": xxhash64(folder),
    }
    return files.withColumns({**id_columns, "folder": folder})
