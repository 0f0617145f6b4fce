"""Corpus preparation settings shared by the reports and the pipeline."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from lastro.llm.crf import ChainModel
from lastro.llm.frames import repartition_if_small
from lastro.llm.mixing import MixtureConfig
from lastro.llm.packing import Packer
from lastro.llm.quality_classifier import train_quality_model
from lastro.llm.simhash import SimHash
from lastro.sources.tables import read_table, read_tables

DEFAULT_PACKER = Packer(capacity=2048)
PACKING_TOKENIZER = "word_bpe_49k.json"
EOS_TOKEN_ID = 1
PIECE_VOCABULARY = "piece_bpe_32k.model"
PASSAGE_WORDS = 13
SIMHASH = SimHash(shingle=4, radius=4)
MIXTURE = MixtureConfig(weights=(1, 2, 3), volume=1.0, max_repeats=3.0)
SHARD_WEIGHTS = (1.0,) * 8
VECTOR_SCALE = 256
NUM_NEIGHBOURS = 5
QUERY_ID_STRIDE = 50


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `documents` table, repartitioning it if it is small."""
    return repartition_if_small(read_table(spark, data_dir, "documents"), "doc_id")


def is_classifier_holdout() -> Column:
    """Return a predicate for the third of the documents held out to evaluate the quality classifier."""
    return _assign_fold(3) == 1


def is_language_model_holdout() -> Column:
    """Return a predicate for the 10% of documents held out from language model training."""
    return _assign_fold(10) == 0


def fit_quality_classifier(spark: SparkSession, data_dir: str) -> ChainModel:
    """Fit the quality classifier on the `documents` and `labels` tables, excluding the holdout set."""
    docs, labels = read_tables(spark, data_dir, "documents", "labels")
    return train_quality_model(docs, labels.where(~is_classifier_holdout()))


def _assign_fold(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % num_folds
