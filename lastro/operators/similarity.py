"""Find all pairs of strings within edit distance 2, using equi-joins instead of a cross join.

When a string is split into three segments, two edits leave at least one unchanged, at a known offset in the edited
string (the pigeonhole filter of Li et al., "Pass-Join"). Strings are therefore bucketed by segment. If a bucket is
oversized, e.g. due to a common first name, the shared segment is removed. The remainders are still within two edits,
so they are rebucketed the same way. This bounds the number of comparisons per string in each bucket.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    least,
    levenshtein,
    lit,
    pmod,
    sequence,
    sort_array,
    xxhash64,
    zeroifnull,
)

from lastro.operators.joins import SizedCheckpoint, lookup
from lastro.operators.summaries import union_all
from lastro.storage.workspace import checkpoint

MAX_EDITS = 2
_TEXTS_PER_BUCKET = 128
# IDs with identical text are collected into groups of about this size; each pair of groups is exploded separately.
_IDS_PER_GROUP = 128

# (index of the unchanged segment, shift caused by preceding edits) for a string whose length increased by `growth`.
_SEGMENTS_SQL = "array((0, 0), (1, 0), (2, 0))"
_SHIFTED_SEGMENTS_SQL = "array((0, 0), (1, -1), (1, 0), (1, 1), (2, growth AS col2))"


def find_similar_pairs(
    df: DataFrame,
    bucket_texts: int = _TEXTS_PER_BUCKET,
    bundle_ids: int = _IDS_PER_GROUP,
) -> DataFrame:
    """Return each similar pair `id_a` < `id_b` within a `block`, with its edit `distance`.

    `df` must have non-null `id`, `block` and `text` columns. It is read twice, so checkpoint it if it is expensive.
    """
    id_groups = checkpoint(_group_ids_by_text(df, bundle_ids))
    matches = (
        union_all(_generate_candidate_pairs(id_groups, bucket_texts))
        .where("length(text_a) < length(text_b) OR ids_a[0] <= ids_b[0]")
        .select(
            "block",
            "ids_a",
            "ids_b",
            levenshtein("text_a", "text_b", MAX_EDITS).alias("distance"),
        )
        .where("distance >= 0")
        .distinct()
    )
    return (
        matches.withColumn("same_bundle", expr("ids_a[0] = ids_b[0]"))
        .withColumn("a", explode("ids_a"))
        .withColumn("b", explode("ids_b"))
        .where("a < b OR NOT same_bundle")
        .select(
            least("a", "b").alias("id_a"),
            greatest("a", "b").alias("id_b"),
            "block",
            "distance",
        )
    )


def _group_ids_by_text(df: DataFrame, group_size: int) -> DataFrame:
    frequent_texts = (
        df.groupBy("block", "text").count().where(col("count") > group_size)
    )
    salt = zeroifnull(pmod(xxhash64("id"), ceil(col("count") / group_size)))
    return (
        lookup(df, frequent_texts, "block", "text")
        .groupBy("block", "text", salt.alias("part"))
        .agg(sort_array(collect_list("id")).alias("ids"))
    )


def _generate_candidate_pairs(
    id_groups: DataFrame, bucket_texts: int
) -> Iterator[DataFrame]:
    """Yield pairs of ID groups that share a bucket, shorter text first, as one DataFrame per bucketing level."""
    initial = id_groups.selectExpr("*", "xxhash64(block) AS bucket", "text AS rest")
    shorter = initial.withColumn("growth", lit(0))
    longer = initial.withColumn("growth", explode(sequence(lit(0), lit(MAX_EDITS))))
    while True:
        shorter, longer = _bucket_by_segment(
            shorter, _SEGMENTS_SQL
        ), _bucket_by_segment(longer, _SHIFTED_SEGMENTS_SQL)
        # Remainders of at most MAX_EDITS characters all match each other, so further splitting prunes nothing.
        splittable = shorter.where(f"part = 0 AND length(rest) > {MAX_EDITS}")
        oversized = SizedCheckpoint.of(
            splittable.groupBy("bucket").count().where(col("count") > bucket_texts)
        )
        if oversized.rows == 0:
            yield _join_on_bucket(shorter, longer)
            return
        yield _join_on_bucket(
            *(
                lookup(side, oversized.for_join(), "bucket", how="left_anti")
                for side in (shorter, longer)
            )
        )
        shorter, longer = (
            checkpoint(lookup(side, oversized.for_join(), "bucket", how="left_semi"))
            for side in (shorter, longer)
        )


def _bucket_by_segment(df: DataFrame, segments_sql: str) -> DataFrame:
    """Explode each row into one sub-bucket per candidate segment, removing that segment from `rest`."""
    return (
        df.selectExpr(
            "*",
            "length(rest) - growth AS length",
            f"inline({segments_sql}) AS (third, shift)",
        )
        .selectExpr(
            "*",
            "int(third * length DIV 3) + shift AS start",
            "int((third + 1) * length DIV 3 - third * length DIV 3) AS size",
        )
        .where("length >= 0 AND start >= 0 AND (third <> 1 OR growth - shift <= 1)")
        .withColumns(
            {
                "bucket": expr(
                    "xxhash64(bucket, length, third, substr(rest, start + 1, size))"
                ),
                "rest": expr("left(rest, start) || substr(rest, start + size + 1)"),
            }
        )
        .select(df.columns)
    )


def _join_on_bucket(shorter: DataFrame, longer: DataFrame) -> DataFrame:
    side_a = shorter.selectExpr("bucket", "block", "text AS text_a", "ids AS ids_a")
    side_b = longer.selectExpr("bucket", "block", "text AS text_b", "ids AS ids_b")
    # Force a sort-merge join: Spark's size estimate ignores the explode into buckets, so auto-broadcast is unsafe.
    return side_b.join(side_a.hint("merge"), ["bucket", "block"])
