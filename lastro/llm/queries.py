"""Compact reports that run each corpus operator on a full table, with hashes in place of texts and token IDs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, crc32, length, lit, lower, lpad, sha2

from lastro.llm import recipe
from lastro.llm.language_model import score_texts
from lastro.llm.mixing import build_mixing_plan
from lastro.llm.packing import pack_documents
from lastro.llm.quality_classifier import QUALITY_THRESHOLD, score_quality
from lastro.llm.quality_rules import RULES, apply_quality_rules
from lastro.llm.recipe import read_documents
from lastro.llm.sharding import assign_shards, rendezvous_shard
from lastro.llm.simhash import find_near_duplicate_groups
from lastro.llm.substrings import remove_repeated_passages
from lastro.llm.subwords import WordEncoder
from lastro.llm.token_counts import PieceAutomaton, count_tokens
from lastro.llm.vector_search import quantize_vector, top_inner_products
from lastro.llm.words import normalize_whitespace
from lastro.sources.tables import read_table


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into cost-balanced sequences and return the position of each piece."""
    encoder = WordEncoder(recipe.PACKING_TOKENIZER)
    return pack_documents(
        read_documents(spark, data_dir),
        encoder,
        recipe.EOS_TOKEN_ID,
        recipe.DEFAULT_PACKER,
    ).drop("ids")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of words passage deduplication removes per document, with a hash of the remaining text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    cleaned = remove_repeated_passages(docs, recipe.PASSAGE_WORDS)
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalize_whitespace("text"), 256).alias("kept_sha256"),
    )


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, and report the shard it would get if one more were added."""
    content = coalesce("text", lit("")).cast("binary")
    digests = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (length(content).cast("long") + 1).alias("size"),
        crc32(content).alias("text_crc32"),
        lit("key").alias("law"),
    )
    grown_shard = rendezvous_shard("doc_id", [*recipe.SHARD_WEIGHTS, 1.0])
    return assign_shards(digests, recipe.SHARD_WEIGHTS).withColumn(
        "grown_shard", grown_shard
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of words sampled from each document, along with the target for its source."""
    plan = build_mixing_plan(read_table(spark, data_dir, "documents"), recipe.MIXTURE)
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize the embeddings and find the nearest neighbours by inner product for every 50th ID."""
    vectors = read_table(spark, data_dir, "embeddings")
    vectors = vectors.select(
        "vec_id", quantize_vector("embedding", recipe.VECTOR_SCALE).alias("embedding")
    )
    return top_inner_products(
        vectors,
        vectors.where(col("vec_id") % recipe.QUERY_ID_STRIDE == 0),
        recipe.NUM_NEIGHBOURS,
    )


def word_piece_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words and greedy WordPiece tokens in each document."""
    token_counts = count_tokens(
        read_documents(spark, data_dir),
        PieceAutomaton.from_sentencepiece(recipe.PIECE_VOCABULARY),
    )
    return token_counts.select("doc_id", "n_words", "n_tokens", "n_unknown")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the smallest ID in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_documents(spark, data_dir), recipe.SIMHASH)
    return groups.select(
        "doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the quality classifier on two thirds of the labels and score every document."""
    return score_quality(
        read_documents(spark, data_dir), recipe.fit_quality_classifier(spark, data_dir)
    ).select(
        "doc_id",
        recipe.is_classifier_holdout().alias("held_out"),
        "score",
        (col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the language model on 90% of the documents and compute the log probability of every document."""
    encoder = WordEncoder(recipe.PIECE_VOCABULARY)
    return score_texts(
        read_documents(spark, data_dir), recipe.is_language_model_holdout(), encoder
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean each document line by line, and report its quality metrics and whether it passes the filter."""
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    removed_line_cols = (f"n_{rule}_lines" for rule in RULES)
    rule_results = apply_quality_rules(read_documents(spark, data_dir))
    return rule_results.select(
        "doc_id", *metric_cols, "base_failed", "kept", "lost_share", *removed_line_cols
    )
