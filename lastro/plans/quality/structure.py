"""Shape, completeness, primary key and referential integrity checks for the raw tables."""

from __future__ import annotations

from collections.abc import Collection, Iterator, Mapping
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, count, expr, get, lit

from lastro.functions import quoted
from lastro.operators.summaries import labelled, union_all
from lastro.schemas import BANK_TABLES, get_key_column
from lastro.session import settings, get_shuffle_partitions, create_small_dataframe
from lastro.sources.tables import read_catalog
from lastro.storage.workspace import checkpoint

TASK_BYTES_SETTING = "spark.lastro.profile.taskBytes"
# A distinct value takes a few bytes in a file or a shuffle, but over a hundred in an aggregation hash table.
_DEFAULT_TASK_BYTES = 8 * 2**20
_TASK_SIZE_SETTINGS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize",
)
# Prevents concurrent profiling runs from restoring each other's config overrides.
_TASK_SIZE_LOCK = Lock()

# Table name -> {foreign key column: referenced table}.
FOREIGN_KEYS = {
    "transacoes": {"num_conta": "contas", "conta_destino": "contas"},
    "contas": {"cod_agencia": "agencias", "cod_cliente": "clientes"},
    "propostas_credito": {
        "cod_cliente": "clientes",
        "cod_colaborador": "colaboradores",
    },
    "colaborador_agencia": {
        "cod_agencia": "agencias",
        "cod_colaborador": "colaboradores",
    },
}

# Encode each value as (whole, fractional, text) so that columns of all types share one aggregation without
# casting numbers to strings.
_STACK_EXPR_BY_TYPE = {
    "bigint": "{0}, double(NULL), string(NULL)",
    "timestamp": "unix_micros({0}), double(NULL), string(NULL)",
    "double": "bigint(NULL), nanvl({0}, NULL), string(NULL)",
}
_DEFAULT_STACK_EXPR = "bigint(NULL), double(NULL), string({0})"


def get_table_shapes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row and column counts of each table. For Parquet this reads only file footers."""
    return union_all(
        labelled(
            df.selectExpr(
                "count(*) AS row_count", f"{len(df.columns)}L AS column_count"
            ),
            table_name=name,
        )
        for name, df in tables.items()
    )


def count_values(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return value counts per table and column `position`, with each value in `whole`, `fractional` or `text`."""
    # Index columns across all tables: one index costs less memory and shuffle per value than a table name and position.
    table_names = lit([name for name, df in tables.items() for _ in df.columns])
    positions = lit(
        [position for df in tables.values() for position in range(len(df.columns))]
    )
    column_offset = array_position(table_names, col("table_name")).cast("int") - 1
    return (
        union_all(
            labelled(_unpivot_columns(df), table_name=name)
            for name, df in tables.items()
        )
        .withColumn("column", column_offset + col("position"))
        .groupBy("column", "whole", "fractional", "text")
        .count()
        .select(
            get(table_names, "column").alias("table_name"),
            get(positions, "column").alias("position"),
            "*",
        )
        .drop("column")
        .withColumn(
            "is_missing", expr("whole IS NULL AND fractional IS NULL AND text IS NULL")
        )
    )


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Profile each column: table shape, null count, exact distinct count and, for strings, blank count and max length.

    Each task holds the distinct values of all its columns in memory, so the statistics are computed eagerly with the
    task size limited to about `spark.lastro.profile.taskBytes`.
    """
    value_counts = count_values(tables)
    column_stats = value_counts.groupBy("table_name", "position").agg(
        expr("sum(count) AS rows"),
        expr("sum(count) FILTER (WHERE is_missing) AS missing"),
        expr("count_if(NOT is_missing) AS different"),
        expr("sum(count) FILTER (WHERE trim(text) = '') AS blank"),
        expr("bigint(max(length(text))) AS longest"),
    )
    with _limit_task_size(value_counts.sparkSession, tables.values()):
        column_stats = checkpoint(column_stats)
    column_metadata = [
        {
            "table_name": table,
            "position": index,
            "column_name": name,
            "is_text": dtype == "string",
            "column_count": len(df.columns),
        }
        for table, df in tables.items()
        for index, (name, dtype) in enumerate(df.dtypes)
    ]
    return (
        create_small_dataframe(value_counts.sparkSession, column_metadata)
        .join(column_stats, ["table_name", "position"], "left")
        .selectExpr(
            "table_name",
            "column_name",
            "coalesce(rows, 0) AS row_count",
            "column_count",
            "coalesce(missing, 0) AS null_count",
            "coalesce(different, 0) AS distinct_count",
            "IF(is_text, coalesce(blank, 0), NULL) AS blank_count",
            "IF(is_text, longest, NULL) AS max_length",
        )
    )


@contextmanager
def _limit_task_size(
    spark: SparkSession, frames: Collection[DataFrame]
) -> Iterator[None]:
    """Temporarily cap input split size and use at least one shuffle partition per split, so task count scales with data."""
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    max_bytes = int(spark.conf.get(TASK_BYTES_SETTING, str(_DEFAULT_TASK_BYTES)))
    with _TASK_SIZE_LOCK, settings(
        spark,
        {
            key: str(min(max_bytes, parse_bytes(spark.conf.get(key))))
            for key in _TASK_SIZE_SETTINGS
        },
    ):
        num_partitions = max(
            get_shuffle_partitions(spark),
            sum(_unpivot_columns(df).rdd.getNumPartitions() for df in frames),
        )
        with settings(
            spark,
            {
                "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(
                    num_partitions
                )
            },
        ):
            yield


def _unpivot_columns(df: DataFrame) -> DataFrame:
    stack_args = (
        f"{position}, "
        + _STACK_EXPR_BY_TYPE.get(dtype, _DEFAULT_STACK_EXPR).format(quoted(name))
        for position, (name, dtype) in enumerate(df.dtypes)
    )
    return df.selectExpr(
        f"stack({len(df.columns)}, {', '.join(stack_args)}) AS (position, whole, fractional, text)"
    )


def check_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count null-key rows, duplicate keys, keys with conflicting rows, and redundant exact duplicates per table."""

    def compute_key_stats(df: DataFrame, key_column: str) -> DataFrame:
        distinct_rows = df.groupBy(*map(quoted, df.columns)).agg(
            count("*").alias("_copies")
        )
        key_counts = distinct_rows.groupBy(col(key_column).alias("key")).agg(
            F.sum("_copies").alias("rows"), count("*").alias("variants")
        )
        return key_counts.selectExpr(
            "coalesce(sum(rows), 0) AS row_count",
            "coalesce(sum(rows) FILTER (WHERE key IS NULL), 0) AS null_key_rows",
            "count(key) AS distinct_keys",
            "count(key) FILTER (WHERE rows > 1) AS repeated_keys",
            "count(key) FILTER (WHERE variants > 1) AS conflicting_keys",
            "coalesce(sum(rows - variants), 0) AS surplus_copies",
        )

    return union_all(
        labelled(
            compute_key_stats(df, get_key_column(name)),
            table_name=name,
            key_column=get_key_column(name),
        )
        for name, df in tables.items()
    )


def find_orphans(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count orphan rows per foreign key column and `missing_id`, the value not found in the referenced table."""

    def unpivot_foreign_keys(table: str, foreign_keys: Mapping[str, str]) -> DataFrame:
        stack_args = ", ".join(
            f"'{column}', '{ref_table}', {column}"
            for column, ref_table in foreign_keys.items()
        )
        unpivoted = tables[table].selectExpr(
            f"stack({len(foreign_keys)}, {stack_args}) AS (column_name, target, missing_id)"
        )
        return labelled(unpivoted, table_name=table)

    foreign_key_counts = (
        union_all(
            unpivot_foreign_keys(table, foreign_keys)
            for table, foreign_keys in FOREIGN_KEYS.items()
        )
        .where("missing_id IS NOT NULL")
        .groupBy("table_name", "column_name", "target", "missing_id")
        .agg(count("*").alias("row_count"))
    )
    primary_keys = union_all(
        labelled(
            tables[ref_table].select(
                col(get_key_column(ref_table)).alias("missing_id")
            ),
            target=ref_table,
        )
        for ref_table in sorted(
            {
                ref_table
                for foreign_keys in FOREIGN_KEYS.values()
                for ref_table in foreign_keys.values()
            }
        )
    )
    orphans = foreign_key_counts.join(
        primary_keys, ["target", "missing_id"], "left_anti"
    )
    return orphans.select("table_name", "column_name", "missing_id", "row_count")


def table_shape_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and columns of the seven raw tables."""
    return get_table_shapes(read_catalog(spark, data_dir, *BANK_TABLES))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the seven raw tables to check an extract before cleaning it."""
    return profile_columns(read_catalog(spark, data_dir, *BANK_TABLES))


def key_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the raw tables for null, duplicate and conflicting keys, which would inflate metrics."""
    return check_keys(read_catalog(spark, data_dir, *BANK_TABLES))


def orphan_reference_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List foreign keys with no matching account, branch, customer or employee, whose rows drop out of the metrics."""
    return find_orphans(read_catalog(spark, data_dir, *BANK_TABLES))
