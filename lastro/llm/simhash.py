"""Near-duplicate document detection with SimHash and BK-trees.

With a single tree over all fingerprints, each probe would visit a tenth of the nodes. Instead, the 64 bits are split
into blocks: fingerprints within the Hamming radius differ in at most that many blocks and match in the rest. Each
combination of matching blocks keys a set of small trees, and a fingerprint probes only the trees it belongs to.
No matches are missed.

Trees are hash-partitioned into shards of bounded size. The shards are broadcast to their probes when the node count
is small, and shuffled otherwise. Identical fingerprints share a node, and tasks return an edge from each node to its
component root rather than all matching pairs.

A large cluster of near duplicates skews its shard, which is then split into parts. Probing within each part already
connects most of the cluster. An edge between two parts matters only if one endpoint is outside that largest
component, so only those remaining nodes probe all the parts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    lit,
    min_by,
    pmod,
    struct,
    xxhash64,
    zeroifnull,
)
from xxhash import xxh64_intdigest

from lastro.llm.arrays import lengths_to_offsets, concat_ranges, row_sums
from lastro.llm.bk_trees import NODE_DTYPE, build_forest, search_forest
from lastro.llm.frames import (
    make_arrow_udf,
    pack_row,
    repartition_by_index,
    count_partitions,
    configure_session,
    unpack_row,
    stored,
)
from lastro.llm.words import join_words_with_offsets, split_words
from lastro.operators.graph import connected_components, united
from lastro.operators.joins import SizedCheckpoint, lookup, measured
from lastro.session import coalesce_to_cores, pickle_by_value, get_shuffle_partitions
from lastro.storage.workspace import checkpoint

_BROADCAST_NODES = 2**18
_WANTED_TREE_NODES = 256
_MOST_AGREEING_BLOCKS = 4


@dataclass(frozen=True)
class SimHash:
    """SimHash over shingles of `shingle` words, matching fingerprints within Hamming distance `radius`."""

    shingle: int = 4
    radius: int = 4
    seed: int = 42
    shard_nodes: int = 16384

    def fingerprint(self, text: Column | str) -> Column:
        """Compute a text's fingerprint as a long: the bits set in more than half of its XXH64 shingle hashes.

        ASCII letters are lowercased, and every occurrence of a shingle counts. A text shorter than one shingle is
        treated as a single shingle. A text with no words has fingerprint zero.
        """
        return make_arrow_udf(self._fingerprints, "long")(text)

    def masks(self, num_fingerprints: int) -> list[int]:
        """Return bit masks such that matching fingerprints agree on at least one. Larger inputs get wider masks."""
        for matching_blocks in range(1, _MOST_AGREEING_BLOCKS + 1):
            num_blocks = self.radius + matching_blocks
            if num_fingerprints <= _WANTED_TREE_NODES * 2 ** (
                64 * matching_blocks / num_blocks
            ):
                break
        block_masks = [
            sum(1 << bit for bit in range(first_bit, 64, num_blocks))
            for first_bit in range(num_blocks)
        ]
        return (
            np.array([*map(sum, combinations(block_masks, matching_blocks))], np.uint64)
            .view(np.int64)
            .tolist()
        )

    def _fingerprints(self, texts: pa.Array) -> pa.Array:
        words, word_counts = split_words(pc.ascii_lower(texts))
        joined, offsets = join_words_with_offsets(words)
        shingle_counts = np.maximum(word_counts - self.shingle + 1, word_counts > 0)
        starts = concat_ranges(lengths_to_offsets(word_counts)[:-1], shingle_counts)
        ends = starts + np.minimum(word_counts, self.shingle).repeat(shingle_counts)
        shingles = map(
            joined.__getitem__,
            map(slice, offsets[starts].data, (offsets[ends] - 1).data),
        )
        hashes = np.fromiter(
            map(xxh64_intdigest, shingles, repeat(self.seed)), np.uint64, len(starts)
        )

        # Count two bit positions at a time, one in each half of a 64-bit sum.
        result = np.zeros((len(word_counts), 2), np.uint32)
        for bit in range(32):
            bit_counts = row_sums(
                (hashes >> np.uint64(bit)) & np.uint64(2**32 + 1),
                shingle_counts,
                np.uint64,
            )
            result |= (
                bit_counts.view(np.uint32).reshape(-1, 2) > shingle_counts[:, None] // 2
            ).astype(np.uint32) << bit
        return pa.array(result.view(np.int64).ravel())


def find_near_duplicate_groups(
    docs: DataFrame, simhash: SimHash = SimHash()
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and group (see `group_fingerprints`). Other columns are ignored.

    Null and empty texts have fingerprint zero and are matched like any other text. Long texts are not truncated.
    """
    configure_session(docs.sparkSession)
    fingerprints = stored(
        docs.select("doc_id", simhash.fingerprint("text").alias("fingerprint")),
        "fingerprints",
    )
    return group_fingerprints(fingerprints, simhash)


def group_fingerprints(
    fingerprints: DataFrame, simhash: SimHash = SimHash()
) -> DataFrame:
    """Label each (`doc_id`, `fingerprint`) row with its connected component in the near-duplicate graph.

    `component_id` is the group's smallest `doc_id`, and is null only if all its IDs are null. `component` is its
    smallest fingerprint, which identifies the group even with null or duplicate IDs. Duplicate rows are preserved.
    """
    aggregations = (F.min("doc_id").alias("first_id"), F.count("*").alias("rows"))
    distinct = SizedCheckpoint.of(
        coalesce_to_cores(fingerprints.groupBy("fingerprint").agg(*aggregations))
    )
    labeled = _with_component(
        distinct.frame, _find_components(distinct.frame, distinct.rows, simhash)
    )
    groups = labeled.groupBy("component").agg(
        F.min("first_id").alias("component_id"), F.sum("rows").alias("rows")
    )

    # Most rows are singletons and need no lookup entry. As long as duplicates are few, the input is not shuffled.
    duplicates = lookup(
        labeled, groups.where("rows > 1"), "component", how="inner"
    ).drop("first_id", "rows")
    duplicates = measured(
        duplicates.repartition(
            fingerprints.sparkSession.sparkContext.defaultParallelism
        )
    )
    singleton_defaults = {
        "component": coalesce("component", "fingerprint"),
        "component_id": coalesce("component_id", "doc_id"),
    }
    return lookup(fingerprints, duplicates, "fingerprint").withColumns(
        singleton_defaults
    )


def drop_near_duplicates(docs: DataFrame, simhash: SimHash = SimHash()) -> DataFrame:
    """Keep the first row of each near-duplicate group unchanged, ordering by `doc_id` (nulls last), then text."""
    groups = find_near_duplicate_groups(docs, simhash).withColumn(
        "is_first", expr("doc_id <=> component_id")
    )
    id_stats = groups.groupBy("doc_id").agg(
        F.count("*").alias("rows"), bool_or("is_first").alias("is_first")
    )
    duplicate_ids = SizedCheckpoint.of(
        coalesce_to_cores(id_stats.where("rows > 1 OR NOT is_first").drop("rows"))
    )

    rows = docs.select("doc_id", pack_row(docs))
    deduplicated = lookup(
        rows, duplicate_ids.for_join(), "doc_id", how="left_anti", match_nulls=True
    ).select("row")
    # An ID shared by several rows does not identify the row to keep, so recompute the fingerprints of those rows.
    if not duplicate_ids.frame.where("is_first").isEmpty():
        candidates = lookup(
            rows,
            duplicate_ids.for_join().where("is_first"),
            "doc_id",
            how="left_semi",
            match_nulls=True,
        )
        candidates = candidates.withColumn(
            "fingerprint", simhash.fingerprint("row.text")
        )
        canonical_keys = (
            groups.where("is_first")
            .select("doc_id", "fingerprint", "component")
            .distinct()
        )
        candidates = lookup(
            candidates,
            canonical_keys,
            "doc_id",
            "fingerprint",
            how="inner",
            match_nulls=True,
        )
        canonical_rows = candidates.groupBy("component").agg(
            min_by("row", struct("row.text")).alias("row")
        )
        deduplicated = deduplicated.union(canonical_rows.select("row"))
    return unpack_row(deduplicated, {})


def _find_components(distinct: DataFrame, count: int, simhash: SimHash) -> DataFrame:
    """Compute the `connected_components` of `count` distinct fingerprints."""
    masks = simhash.masks(count)
    num_nodes = count * len(masks)
    keys = array(
        *(xxhash64(lit(mask), col("fingerprint").bitwiseAND(mask)) for mask in masks)
    )
    members = distinct.select("fingerprint", explode(keys).alias("key"))
    num_shards = count_partitions(2 * num_nodes, simhash.shard_nodes)
    members = members.withColumn("shard", pmod("key", lit(num_shards)))
    forests, skewed_shards = _build_forests(members, num_shards, simhash.shard_nodes)
    trees = broadcast(forests) if num_nodes <= _BROADCAST_NODES else forests
    components = connected_components(_find_match_edges(forests, trees, simhash.radius))
    if skewed_shards.rows == 0:
        return components

    skewed_members = _with_component(
        lookup(members, skewed_shards.for_join(), "shard", how="left_semi"), components
    )
    largest_component = F.max(struct("count", "component"))["component"].alias("bulk")
    largest_by_key = coalesce_to_cores(
        skewed_members.groupBy("key", "component")
        .count()
        .groupBy("key")
        .agg(largest_component)
    )
    residual_forests, _ = _build_forests(
        lookup(skewed_members, measured(largest_by_key), "key").where(
            "component <> bulk"
        ),
        num_shards,
        simhash.shard_nodes,
    )
    probes = residual_forests.drop("part").join(
        forests.select("shard", "part"), "shard"
    )
    probes = probes.repartition(
        get_shuffle_partitions(distinct.sparkSession), "shard", "part"
    )
    return connected_components(
        _find_match_edges(probes, trees, simhash.radius).union(components)
    )


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = lookup(
        df, components.withColumnRenamed("node", "fingerprint"), "fingerprint"
    )
    return joined.withColumn("component", coalesce("component", "fingerprint"))


def _build_forests(
    members: DataFrame, num_shards: int, shard_nodes: int
) -> tuple[DataFrame, SizedCheckpoint]:
    """Return a `forest` for each `shard` and `part`, along with the shards that were split into multiple parts."""
    part_counts = members.groupBy("shard").agg(
        ceil(F.count("*") / shard_nodes).alias("parts")
    )
    skewed_shards = SizedCheckpoint.of(
        coalesce_to_cores(part_counts.where("parts > 1"))
    )
    part = zeroifnull(pmod(xxhash64("key", "fingerprint"), "parts")).alias("part")
    partitioned = lookup(members, skewed_shards.for_join(), "shard").select(
        "shard", part, "key", "fingerprint"
    )
    # Parts are small but compute-heavy, so distribute them round-robin across tasks and never coalesce them by size.
    partitioned = repartition_by_index(
        partitioned.withColumn("turn", expr("int(shard + part)")), "turn", num_shards
    )
    forests = partitioned.groupBy("turn", "shard", "part").applyInArrow(
        _build_partition_forest, "shard long, part long, forest binary"
    )
    return checkpoint(forests), skewed_shards


def _build_partition_forest(members: pa.Table) -> pa.Table:
    forest = build_forest(
        members["key"].to_numpy(), members["fingerprint"].to_numpy().view(np.uint64)
    )
    return members.select(["shard", "part"])[:1].append_column(
        "forest", pa.array([forest.tobytes()])
    )


def _find_match_edges(probes: DataFrame, trees: DataFrame, radius: int) -> DataFrame:
    """Return (`node`, `peer`) edges connecting nodes in `probes` to matches in the corresponding forest of `trees`."""
    union_components = pickle_by_value(united)

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in zip(batch["forest"], batch["probes"]):
                forest, probe_nodes = (
                    np.frombuffer(blob.as_py(), NODE_DTYPE) for blob in pair
                )
                all_fingerprints = np.concatenate(
                    [forest["fingerprint"], probe_nodes["fingerprint"]]
                ).view(np.int64)
                fingerprints, index = np.unique(all_fingerprints, return_inverse=True)
                root = np.arange(len(fingerprints))
                for probe, node in search_forest(forest, probe_nodes, radius):
                    root = union_components(
                        root, index[len(forest) + probe], index[node]
                    )
                is_non_root = root != np.arange(len(root))
                yield pa.record_batch(
                    {
                        "node": fingerprints[is_non_root],
                        "peer": fingerprints[root[is_non_root]],
                    }
                )

    forest_pairs = probes.withColumnRenamed("forest", "probes").join(
        trees, ["shard", "part"]
    )
    return coalesce_to_cores(
        forest_pairs.select("forest", "probes")
        .mapInArrow(search_batches, "node long, peer long")
        .distinct()
    )
