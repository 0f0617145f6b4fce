"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage is a function of (spark, docs, sf_dir), where `sf_dir` is the input table directory. Its output is
checkpointed to Parquet and read back as the next stage's `docs`, so losing an executor recomputes at most part of
one stage. All stages except the last preserve their input columns, regardless of name. Empty input produces empty
output. This module and the `lastro.llm` package can be removed together without affecting the rest of the library.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from lastro.llm import recipe
from lastro.llm.frames import pack_row, unpack_row, stored
from lastro.llm.mixing import mix_sources
from lastro.llm.packing import pack_documents
from lastro.llm.quality_classifier import filter_by_quality_score
from lastro.llm.simhash import drop_near_duplicates
from lastro.llm.substrings import remove_repeated_passages
from lastro.llm.subwords import WordEncoder


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a quality classifier on the labelled documents in `sf_dir` and drop documents that score below 0.5.

    Null and empty texts are dropped. The score depends only on the full text, so duplicate rows get the same result.
    """
    return filter_by_quality_score(docs, recipe.fit_quality_classifier(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate on the full text, keeping one row per group of exact or near duplicates.

    Keeps the row with the smallest id (nulls last), breaking ties by text. Null and empty texts form one group.
    """
    return drop_near_duplicates(docs, recipe.SIMHASH)


def remove_shared_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that appear in an earlier document, and recompute `n_chars` for modified texts.

    Documents with all words removed are dropped. Null and empty texts pass through unchanged. Rows with the same id
    are not deduplicated against each other, and null ids sort last.
    """
    packed_df = docs.select(
        "doc_id", "text", pack_row(docs).withField("text", lit("")).alias("row")
    )
    deduped_df = remove_repeated_passages(packed_df, recipe.PASSAGE_WORDS).where(
        "n_removed = 0 OR n_removed < n_words"
    )
    updated_columns = {"text": col("text")}
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        updated_columns["n_chars"] = when(col("n_removed") > 0, length).otherwise(
            col("row.n_chars")
        )
    return unpack_row(deduped_df, updated_columns)


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Resample to the target source weights, emitting each row up to three times with its id and content unchanged.

    A null source is treated as its own source. Null and empty texts are dropped, duplicate rows are counted
    separately, and ties in size are broken by a hash of the id.
    """
    return mix_sources(docs, recipe.MIXTURE)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack every row into training sequences and return the document chunks with their token ids.

    Duplicate rows are packed independently. A null or empty text yields only the EOS token, a long text spans
    multiple sequences, and ties in length are broken by id.
    """
    return pack_documents(
        docs,
        WordEncoder(recipe.PACKING_TOKENIZER),
        recipe.EOS_TOKEN_ID,
        recipe.DEFAULT_PACKER,
    )


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("simhash_near_dedup", remove_near_duplicates),
    ("substring_dedup", remove_shared_passages),
    ("source_mixing", mix_to_target_weights),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table `documents`. Their results are kept in the folder of `spark.checkpoint.dir`."""
    docs = recipe.read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
