"""Exact top-k search by inner product, with a ball tree per shard.

Each task searches one tree for one block of queries, so memory is bounded and nothing is broadcast. Shards are
searched in waves that grow eightfold. After each wave, every query's current kth-best match becomes the pruning
threshold for later shards, which return only better matches: a small multiple of k rows per query and wave.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    expr,
    floor,
    lit,
    pmod,
    row_number,
    sequence,
    spark_partition_id,
    transform,
    when,
    xxhash64,
)

from lastro.llm.ball_tree import NO_ID, NO_SCORE, BallTree, TopKSearch
from lastro.llm.frames import repartition_by_index, count_partitions, configure_session
from lastro.session import coalesce_to_cores
from lastro.storage.workspace import checkpoint

_WAVE_GROWTH = 8
_MAX_SQUARED_NORM = 2.0**62


def quantize_vector(vector: Column | str, scale: float) -> Column:
    """Quantize each component x to floor(scale * x), or null if x is null, non-finite or would overflow 64 bits."""

    def quantize_component(value: Column) -> Column:
        scaled = value.cast("double") * scale
        return when(F.abs(scaled) < 2.0**63, floor(scaled))

    return transform(vector, quantize_component)


def top_inner_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    shard_rows: int = 8192,
    block_rows: int = 4096,
    leaf_rows: int = 64,
) -> DataFrame:
    """Return each query's top `k` vectors by inner product, as `query_id`, `rank`, `vec_id` and `score`.

    Both inputs need an integer `vec_id` and an integer array `embedding` (see `quantize_vector`); other columns are
    ignored. A query never matches its own ID and returns all candidates if there are fewer than `k`. Ties go to the
    smaller ID. Shorter vectors are zero-padded. A row is dropped if its ID, vector or any component is null, or if
    its norm is 2^31 or more, since scores could overflow. Duplicate candidates get consecutive ranks. Queries are
    deduplicated by ID, keeping the lexicographically smallest vector.
    """
    spark = configure_session(vectors.sparkSession)
    num_shards = count_partitions(vectors.count(), shard_rows)
    num_blocks = count_partitions(queries.count(), block_rows)

    def build_tree(rows: pa.Table) -> pa.Table:
        tree = BallTree.build(
            rows["vec_id"].to_numpy(), _to_padded_matrix(rows["embedding"]), leaf_rows
        )
        return pa.table({"shard": rows["shard"][:1], "tree": [tree.to_bytes()]})

    def search_tile(trees: pa.Table, query_block: pa.Table) -> pa.Table:
        matches = [np.empty(0, np.int64)] * 3
        if trees.num_rows and query_block.num_rows:
            tree = BallTree.from_bytes(trees["tree"][0].as_py())
            thresholds = np.column_stack(
                [
                    query_block["score"].fill_null(NO_SCORE),
                    query_block["vec_id"].fill_null(NO_ID),
                ]
            )
            matrix = _to_padded_matrix(query_block["embedding"], tree.vectors.shape[1])
            matches = TopKSearch(
                tree, query_block["query_id"].to_numpy(), matrix, thresholds, k
            ).run()
        return pa.table(list(matches), names=["query_id", "vec_id", "score"])

    def group_by_tile(df: DataFrame, column: str, start: int, end: int):
        replicated_df = df.withColumn(
            column, explode(sequence(lit(start), lit(end - 1)))
        )
        # Tiles (shard, block) are small but compute-heavy, so assign them round-robin and never coalesce by size.
        tile_id = expr(f"int((bigint(shard) * {num_blocks} + block) % {2**31 - 1})")
        return repartition_by_index(
            replicated_df.withColumn("turn", tile_id), "turn", num_shards * num_blocks
        ).groupBy("turn", "shard", "block")

    shard_id = pmod(xxhash64("vec_id", spark_partition_id()), lit(num_shards)).cast(
        "int"
    )
    sharded_df = repartition_by_index(
        _filter_valid_vectors(vectors).withColumn("shard", shard_id),
        "shard",
        num_shards,
    )
    trees_df = checkpoint(
        sharded_df.groupBy("shard").applyInArrow(build_tree, "shard int, tree binary")
    )
    queries = (
        _filter_valid_vectors(queries)
        .groupBy(col("vec_id").alias("query_id"))
        .agg(F.min("embedding").alias("embedding"))
    )
    queries = queries.withColumn(
        "block", pmod(xxhash64("query_id"), lit(num_blocks)).cast("int")
    )

    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    top_k_df = spark.range(0).selectExpr(
        "id AS query_id", "0 AS rank", "id AS vec_id", "id AS score"
    )
    wave_end = 0
    while wave_end < num_shards:
        wave_start = wave_end
        wave_end = min(num_shards, max(1, wave_end * _WAVE_GROWTH))
        tree_tiles = group_by_tile(
            trees_df.where(col("shard").between(wave_start, wave_end - 1)),
            "block",
            0,
            num_blocks,
        )
        query_tiles = group_by_tile(
            queries.join(top_k_df.where(col("rank") == k), "query_id", "left"),
            "shard",
            wave_start,
            wave_end,
        )
        matches_df = tree_tiles.cogroup(query_tiles).applyInArrow(
            search_tile, "query_id long, vec_id long, score long"
        )
        ranked_df = matches_df.unionByName(top_k_df.drop("rank")).select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        )
        top_k_df = checkpoint(coalesce_to_cores(ranked_df.where(col("rank") <= k)))
    return top_k_df


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    df = df.select(col("vec_id").cast("long"), col("embedding").cast("array<long>"))
    squared_norm = aggregate("embedding", lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    return df.where(col("vec_id").isNotNull() & (squared_norm < _MAX_SQUARED_NORM))


def _to_padded_matrix(
    embeddings: pa.ChunkedArray, width: int | None = None
) -> np.ndarray:
    """Stack vectors as the rows of a zero-padded matrix.

    Components beyond `width` are truncated, since they would only be multiplied by zero.
    """
    lists = embeddings.combine_chunks()
    lengths = lists.value_lengths().to_numpy()
    matrix = np.zeros((len(lists), max(lengths.max(), width or 0)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = lists.flatten().to_numpy()
    return matrix[:, :width]
