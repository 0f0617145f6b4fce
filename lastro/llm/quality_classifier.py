"""Document quality scoring with a conditional random field (CRF) that labels each line as good or bad.

Only document-level labels are available, so each training line inherits its document's label. The sampled documents
are concatenated and split into chains, which exposes the model to transitions between good and bad text. Otherwise it
would learn that labels never change, and could not locate the bad parts of a mixed-quality document.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, xxhash64

from lastro.llm.arrays import lengths_to_offsets, from_blobs, row_sums, to_blobs
from lastro.llm.crf import ChainModel, fit_chain_model
from lastro.llm.frames import make_arrow_udf, configure_session, with_struct_fields
from lastro.llm.line_features import FEATURE_COUNT, extract_line_features, line_count

QUALITY_THRESHOLD = 0.5
_CHAIN_LINES = 32


def train_quality_model(
    docs_df: DataFrame,
    labels_df: DataFrame,
    max_documents: int = 8000,
    max_lines: int = 100_000,
    penalty: float = 0.1,
) -> ChainModel:
    """Fit the model to `labels_df` (`doc_id`, `quality`), where 1 is good and 0 is bad, using only text features.

    Training uses a bounded sample of whole labelled documents, taken in order of their id hash up to `max_documents`
    and `max_lines`. Documents longer than a tenth of `max_lines` are skipped, as are null ids and ids with null or
    conflicting labels. Duplicate ids count once, using the text that sorts first. Without any labelled lines, the model
    gives every non-blank text a score of 0.5 and therefore rejects none of them.
    """
    configure_session(docs_df.sparkSession)
    mean_labels_df = (
        labels_df.where(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("quality").alias("good"))
    )
    valid_labels_df = mean_labels_df.where(col("good").isin(0, 1)).join(
        docs_df.select("doc_id").distinct(), "doc_id"
    )
    sample_order = [xxhash64("doc_id"), "doc_id"]
    sampled_labels_df = valid_labels_df.orderBy(*sample_order).limit(max_documents)
    texts_df = docs_df.select("doc_id", "text").join(
        broadcast(sampled_labels_df), "doc_id"
    )
    texts_df = texts_df.groupBy("doc_id", "good").agg(F.min("text").alias("text"))

    # Run the single-partition window over line counts only, and extract features only for texts within the line budget.
    line_counts_df = texts_df.select("doc_id", line_count("text").alias("lines")).where(
        col("lines") <= max_lines / 10
    )
    line_counts_df = line_counts_df.withColumn(
        "so_far", F.sum("lines").over(Window.orderBy(*sample_order))
    )
    sample_df = texts_df.join(
        broadcast(line_counts_df.where(col("so_far") <= max_lines)), "doc_id"
    )

    def extract_feature_blobs(batch: pa.Array) -> pa.Array:
        line_features = extract_line_features(batch)
        return to_blobs(
            line_features.features.astype(np.float32),
            line_features.per_text * FEATURE_COUNT,
        )

    features_column = make_arrow_udf(extract_feature_blobs, "binary")("text").alias(
        "features"
    )
    training_table = (
        sample_df.select("so_far", "good", "lines", features_column)
        .toArrow()
        .sort_by("so_far")
    )

    features = (
        from_blobs(training_table["features"], np.float32)[0]
        .reshape(-1, FEATURE_COUNT)
        .astype(float)
    )
    line_labels = np.repeat(
        training_table["good"].to_numpy(), training_table["lines"].to_numpy()
    )
    return fit_chain_model(
        features,
        np.bincount(np.arange(len(line_labels)) // _CHAIN_LINES),
        line_labels,
        penalty,
    )


def score_quality(docs_df: DataFrame, model: ChainModel) -> DataFrame:
    """Add `line_scores`, the probability that each non-blank line is good, and `score`, their length-weighted mean.

    A null or blank text has no lines and scores 0. Long texts are not truncated. A row's score depends only on its own
    text, so duplicate rows get the same score and nulls in other columns have no effect.
    """
    return with_struct_fields(docs_df, _scores(docs_df, model))


def filter_by_quality_score(
    docs_df: DataFrame, model: ChainModel, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Return the rows whose quality score is at least `threshold`, unchanged."""
    return docs_df.where(_scores(docs_df, model)["score"] >= threshold)


def _scores(docs_df: DataFrame, model: ChainModel):
    def score_batch(texts: pa.Array) -> pa.Array:
        features, char_counts, lines_per_text = extract_line_features(texts)
        marginals = model.marginals(features, lines_per_text)
        doc_scores = row_sums(
            marginals * char_counts, lines_per_text, float
        ) / row_sums(char_counts, lines_per_text).clip(min=1)
        line_scores = pa.ListArray.from_arrays(
            pa.array(lengths_to_offsets(lines_per_text), pa.int32()), marginals
        )
        return pa.StructArray.from_arrays(
            [pa.array(doc_scores.round(12)), line_scores], ["score", "line_scores"]
        )

    configure_session(docs_df.sparkSession)
    return make_arrow_udf(score_batch, "score double, line_scores array<double>")(
        "text"
    )
