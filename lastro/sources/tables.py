"""Readers for the raw tables, each stored as a file or directory at `<data_dir>/<table>.parquet`."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from lastro.schemas import require
from lastro.session import run_concurrently, configure


def read_existing_tables(
    spark: SparkSession, data_dir: str, *names: str
) -> dict[str, DataFrame]:
    """Read the named tables without validating their schemas, skipping any that do not exist."""

    def read_if_exists(name: str) -> DataFrame | None:
        try:
            return spark.read.parquet(f"{data_dir}/{name}.parquet")
        except AnalysisException as error:
            if error.getCondition() == "PATH_NOT_FOUND":
                return None
            raise

    dfs = run_concurrently(configure(spark), read_if_exists, names)
    return {name: df for name, df in zip(names, dfs) if df is not None}


def read_catalog(
    spark: SparkSession, data_dir: str, *names: str
) -> dict[str, DataFrame]:
    """Read tables into a dict keyed by name. If any are missing, raise an error listing all of them."""
    tables = read_existing_tables(spark, data_dir, *names)
    require(dict.fromkeys(tables, ()), dict.fromkeys(names, ()))
    return tables


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named tables and return them in the requested order."""
    return list(read_catalog(spark, data_dir, *names).values())


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a single table."""
    return read_catalog(spark, data_dir, name)[name]
