"""Parsing of binary Excel workbooks into grids, within the tasks that scan them."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lastro.session import pickle_by_value
from lastro.sources import xlsx
from lastro.sources.grids import FILE_COLUMNS, NO_HEADER_ERROR

# Date cells are formatted to match manually entered text in the same column.
DATE_FORMATS = {"data_nascimento": "%d/%m/%Y", "data_abertura": "%d/%m/%Y"}
# Approximate size limit for a grid or a batch of grids. Parsed cells use many times the memory of their archive.
CHUNK_BYTES = 4 * 2**20
_BYTES_PER_CELL = 64

_DECODED_DDL = "encoding string, problem string, header array<string>, records array<array<string>>, first_record long"


def parse_workbook_grids(
    files: DataFrame, date_formats: Mapping[str, str] = DATE_FORMATS
) -> DataFrame:
    """Parse the first sheet of each workbook into a grid, or into several if the sheet is large."""
    read_first_sheet = pickle_by_value(xlsx.first_sheet)
    chunk_by_size = pickle_by_value(_chunk_by_size)
    file_schema = files.select(*FILE_COLUMNS).schema
    grid_schema = to_arrow_schema(StructType.fromDDL(_DECODED_DDL))

    def parse_workbook(content: bytes) -> Iterator[tuple[dict, int]]:
        rows = read_first_sheet(content, date_formats)
        # Corrupt archives raise many kinds of exception, and none should prevent parsing the other files.
        try:
            header, problem = next(rows, None), NO_HEADER_ERROR
        except MemoryError:
            raise
        except Exception as error:
            header, problem = None, f"is no complete workbook: {error}"
        if header is None:
            yield {"problem": problem}, 0
            return
        first_record = 1
        for records, size in chunk_by_size(
            (row, sum(map(len, row)) + _BYTES_PER_CELL * len(row)) for row in rows
        ):
            yield {
                "header": header,
                "records": records,
                "first_record": first_record,
            }, size
            first_record += len(records)

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            contents = enumerate(batch["conteudo"])
            grids = (
                ((i, grid), size)
                for i, content in contents
                for grid, size in parse_workbook(content.as_py())
            )
            for chunk, _ in chunk_by_size(grids):
                metadata = batch.drop_columns("conteudo").take([i for i, _ in chunk])
                parsed = pa.RecordBatch.from_pylist(
                    [grid for _, grid in chunk], grid_schema
                )
                yield pa.record_batch(
                    metadata.columns + parsed.columns,
                    metadata.schema.names + grid_schema.names,
                )

    return files.select(*FILE_COLUMNS, "conteudo").mapInArrow(
        parse_batches, f"{file_schema.toDDL()}, {_DECODED_DDL}"
    )


def _chunk_by_size(sized: Iterator[tuple[object, int]]) -> Iterator[tuple[list, int]]:
    """Group (item, size) pairs into (chunk, size) pairs of about `CHUNK_BYTES`. Empty input yields one empty chunk."""
    chunk, chunk_size = [], 0
    for item, size in sized:
        if chunk_size >= CHUNK_BYTES:
            yield chunk, chunk_size
            chunk, chunk_size = [], 0
        chunk.append(item)
        chunk_size += size
    yield chunk, chunk_size
