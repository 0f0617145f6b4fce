"""Text scoring with a causal self-attention language model trained on the corpus itself.

The network (`attention`) uses a two-level hierarchical softmax: it predicts a subword class, then a slot within that
class. Classes are contiguous ranges of the alphabetically sorted vocabulary with roughly equal total counts, so they
group subwords by prefix. Frequent subwords have dedicated slots. Rare ones share a slot and split its probability in
proportion to their training counts.

Training runs for one epoch of local SGD: workers start from the same weights and train on disjoint shards of the
corpus, and their weights are then averaged. The number of workers grows eightfold per averaging round, so the early
updates, which establish the hidden representations, are made by only a few workers.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)
from pyspark.sql.types import StructType

from lastro.llm.arrays import lengths_to_offsets, from_blobs, row_sums, to_blobs
from lastro.llm.attention import (
    AttentionNetwork,
    InferenceScorer,
    NetworkConfig,
    TokenWindows,
)
from lastro.llm.frames import (
    make_arrow_udf,
    repartition_by_index,
    release_memory_between_batches,
    count_partitions,
    configure_session,
    broadcast_model,
    stored,
)
from lastro.llm.subwords import WordEncoder
from lastro.llm.unigrams import (
    PARTIAL_FIELDS,
    SMOOTHING,
    FrequentWords,
    score_rare_words,
    word_counts,
)

_WORKER_GROWTH = 8
_AVERAGING_FAN_IN = 256
_SCORING_BATCH_SIZE = 2**16
_BATCHES_AT_ONCE = 32
# Subword ids compress poorly and are reread in every averaging round.
_UNCOMPRESSED_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
}


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. Each worker trains on about `worker_tokens` tokens, in batches of `batch_tokens`.

    `frequent_words` limits how many words of the unigram baseline are broadcast; it does not affect any score.
    """

    shape: NetworkConfig = NetworkConfig()
    worker_tokens: int = 2**21
    batch_tokens: int = 3060
    learning_rate: float = 0.06
    seed: int = 0
    frequent_words: int = 2**19


@dataclass(frozen=True)
class Vocabulary:
    """Maps each subword id to its network input slot, its output slot and its log probability within that output slot."""

    inputs: np.ndarray
    outputs: np.ndarray
    log_shares: np.ndarray

    @classmethod
    def of(
        cls, pieces: list[str], counts: np.ndarray, network_config: NetworkConfig
    ) -> Vocabulary:
        """Build a vocabulary. `counts` has one more entry than `pieces`, for the end token, which is alone in class 0."""
        smoothed_counts = counts + SMOOTHING
        branches = network_config.branches
        classes = np.zeros(len(counts), np.int64)
        class_id = 1
        class_total = 0.0
        remaining_total = smoothed_counts[:-1].sum()
        for piece_id in sorted(range(len(pieces)), key=pieces.__getitem__):
            if (
                class_total
                and class_id < branches - 1
                and class_total + smoothed_counts[piece_id] / 2
                > remaining_total / (branches - class_id)
            ):
                class_id, class_total, remaining_total = (
                    class_id + 1,
                    0.0,
                    remaining_total - class_total,
                )
            classes[piece_id], class_total = (
                class_id,
                class_total + smoothed_counts[piece_id],
            )

        outputs = classes * branches
        for class_id in range(branches):
            outputs[classes == class_id] += _assign_vocab_slots(
                counts[classes == class_id], branches
            )
        downcast_tables = (
            table.astype(np.min_scalar_type(table.max()))
            for table in (_assign_vocab_slots(counts, network_config.inputs), outputs)
        )
        return cls(
            *downcast_tables,
            np.log(smoothed_counts / np.bincount(outputs, smoothed_counts)[outputs]),
        )

    @property
    def end(self) -> int:
        """The end-of-text token id, also used as padding before the start of a text."""
        return len(self.inputs) - 1

    def windows(self, ids: pa.Array, network_config: NetworkConfig) -> TokenWindows:
        """Build context windows from texts encoded as binary blobs of token ids."""
        return TokenWindows(
            *from_blobs(ids, np.min_scalar_type(self.end)),
            network_config,
            filler=self.end,
        )


def _assign_vocab_slots(counts: np.ndarray, num_slots: int) -> np.ndarray:
    """Assign one slot to each of the most frequent ids, and the rest round-robin to the last quarter of the slots."""
    rank = np.argsort(np.argsort(-counts, kind="stable"))
    num_shared_slots = count_partitions(num_slots, 4)
    return np.where(rank < num_slots, rank, num_slots - 1 - rank % num_shared_slots)


@dataclass(frozen=True)
class LanguageModel:
    """A trained network with its vocabulary."""

    vocabulary: Vocabulary
    weights: np.ndarray
    training: TrainingConfig

    def score(self, ids: pa.Array) -> pa.Array:
        """Return the log10 probability of each text, given as a binary blob of token ids terminated by the end token."""
        network_config = self.training.shape
        vocabulary = self.vocabulary
        network = self._scorer
        windows = vocabulary.windows(ids, network_config)
        scores = np.empty(len(windows))
        batch_size = count_partitions(_SCORING_BATCH_SIZE, network_config.stride)
        for start in range(0, len(windows), batch_size):
            input_ids, target_ids, target_mask = windows[start : start + batch_size]
            output_log_probs = network.log_probabilities(
                vocabulary.inputs.take(input_ids), vocabulary.outputs.take(target_ids)
            )
            scores[start : start + batch_size] = (
                (output_log_probs + vocabulary.log_shares.take(target_ids))
                * target_mask
            ).sum(axis=1)
        return pa.array(row_sums(scores, windows.per_sequence, float) / math.log(10))

    def trained_on(self, ids: pa.Array, peak_learning_rate: float) -> np.ndarray:
        """Return the weights after one shuffled epoch over the texts, with linear learning rate warmup and decay."""
        network_config = self.training.shape
        vocabulary = self.vocabulary
        network = self._network()
        windows = vocabulary.windows(ids, network_config)
        num_steps = count_partitions(
            len(windows),
            count_partitions(self.training.batch_tokens, network_config.stride),
        )
        batch_indices = np.array_split(
            np.random.default_rng(self.training.seed).permutation(len(windows)),
            num_steps,
        )
        batches = self._batches(windows, batch_indices)
        network.fit(
            batches,
            np.interp(
                (np.arange(num_steps) + 0.5) / num_steps,
                [0, 0.05, 1],
                [0, peak_learning_rate, 0],
            ),
        )
        return network.weights

    def _batches(
        self, windows: TokenWindows, batch_indices: list[np.ndarray]
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield (inputs, targets, target mask) for each batch of window indices, fetching several batches at a time."""
        for chunk_start in range(0, len(batch_indices), _BATCHES_AT_ONCE):
            chunk = batch_indices[chunk_start : chunk_start + _BATCHES_AT_ONCE]
            input_ids, target_ids, target_mask = windows[np.concatenate(chunk)]
            inputs = self.vocabulary.inputs.take(input_ids)
            targets = self.vocabulary.outputs.take(target_ids)
            for start, end in pairwise(lengths_to_offsets([*map(len, chunk)]).tolist()):
                yield inputs[start:end], targets[start:end], target_mask[start:end]

    def _network(self) -> AttentionNetwork:
        return AttentionNetwork(self.training.shape, self.weights).restricted_to(
            self.vocabulary.outputs
        )

    @cached_property
    def _scorer(self) -> AttentionNetwork:
        return InferenceScorer(self.training.shape, self.weights).restricted_to(
            self.vocabulary.outputs
        )


def score_texts(
    docs_df: DataFrame,
    held_out: Column,
    encoder: WordEncoder,
    config: TrainingConfig = TrainingConfig(),
) -> DataFrame:
    """Train on every `text` that is not `held_out`, then score all texts. Other columns are ignored.

    Texts are lowercased (ASCII only) and tokenized into words plus one end token. Each output row has `doc_id`,
    `held_out`, `n_tokens`, `n_known` (in-vocabulary tokens), `train_tokens` (total training tokens), `base_score` (log10
    probability under the word unigram model), `score` (log10 probability under the network) and `n_subwords`.

    A null or empty text is encoded as just the end token, and long texts are not truncated. A null `held_out` is
    treated as true. Duplicate rows are retained and included in all counts, but the network's training data is
    deduplicated by `doc_id` and text. Without training texts, `base_score` is 0 and the network is untrained.
    """
    spark = configure_session(docs_df.sparkSession)
    pieces = encoder.pieces()
    end_id = len(pieces)
    id_dtype = np.min_scalar_type(len(pieces))
    texts_df = docs_df.select(
        "doc_id", "text", coalesce(held_out, lit(True)).alias("held_out")
    )
    word_counts_df = word_counts(texts_df.where("NOT held_out"))
    broadcast_encoder = broadcast_model(spark, encoder)
    encode_words_udf = make_arrow_udf(
        lambda words: broadcast_encoder.value.spell(words), "binary"
    )
    frequent_words = FrequentWords.of(
        word_counts_df.withColumn("ids", encode_words_udf("word")),
        config.frequent_words,
    )
    broadcast_frequent_words = broadcast_model(spark, frequent_words)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word_encoder = broadcast_encoder.value
        unigrams = broadcast_frequent_words.value
        frequent_ids = unigrams.table["ids"].cast(pa.binary())
        for batch in release_memory_between_batches(batches):
            coded_words = unigrams.code(batch["text"])
            subword_ids_by_word = pa.concat_arrays(
                [*frequent_ids.chunks, word_encoder.spell(coded_words.rare.values)]
            )
            ids, lengths = word_encoder.encode_coded(
                subword_ids_by_word, coded_words.codes, coded_words.sizes
            )
            terminated_ids = to_blobs(
                np.insert(
                    ids.astype(id_dtype), lengths_to_offsets(lengths)[1:], end_id
                ),
                lengths + 1,
            )
            fields = {
                **unigrams.partial_scores(coded_words),
                "n_subwords": lengths + 1,
                "ids": terminated_ids,
            }
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "held_out": batch["held_out"], **fields}
            )

    added_fields = StructType.fromDDL(f"{PARTIAL_FIELDS}, n_subwords long, ids binary")
    encoded_df = texts_df.mapInArrow(
        encode_batches,
        StructType([*texts_df.drop("text").schema, *added_fields]).toNullable(),
    )
    encoded_df = stored(
        encoded_df.withColumn("key", monotonically_increasing_id()),
        "subwords",
        **_UNCOMPRESSED_PARQUET_OPTIONS,
    )

    broadcast_lm = broadcast_model(
        spark, train_language_model(encoded_df.where("NOT held_out"), pieces, config)
    )
    scored_df = encoded_df.withColumn(
        "score",
        make_arrow_udf(lambda ids: broadcast_lm.value.score(ids), "double")("ids"),
    )
    result_df = score_rare_words(scored_df, encoded_df, word_counts_df, frequent_words)
    train_tokens = lit(frequent_words.tokens).cast("long").alias("train_tokens")
    return result_df.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "n_subwords",
    )


def train_language_model(
    encoded_df: DataFrame, pieces: list[str], config: TrainingConfig
) -> LanguageModel:
    """Train on rows of `doc_id` and `ids`. Rows are assigned to workers by hash, independently of input partitioning."""
    counts = _count_subwords(encoded_df, len(pieces))
    vocabulary = Vocabulary.of(pieces, counts, config.shape)
    model = LanguageModel(vocabulary, config.shape.initial_weights(config.seed), config)

    total_workers = count_partitions(counts.sum(), config.worker_tokens)
    sharded_df = encoded_df.select("ids", xxhash64("doc_id", "ids").alias("hash"))
    sharded_df = sharded_df.withColumn(
        "worker", pmod("hash", lit(total_workers)).cast("int")
    )
    completed_workers = 0
    learning_rate = config.learning_rate
    while completed_workers < total_workers:
        round_workers = min(
            total_workers - completed_workers,
            max(1, completed_workers * _WORKER_GROWTH),
        )
        round_df = sharded_df.where(
            col("worker").between(
                completed_workers, completed_workers + round_workers - 1
            )
        )
        model = LanguageModel(
            vocabulary,
            _train_and_average_weights(round_df, round_workers, model, learning_rate),
            config,
        )
        completed_workers = completed_workers + round_workers
        learning_rate = config.learning_rate / 2
    return model


def _count_subwords(encoded_df: DataFrame, end: int) -> np.ndarray:
    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(end + 1, np.int64)
        for batch in batches:
            totals += np.bincount(
                from_blobs(batch["ids"], np.min_scalar_type(end))[0], minlength=end + 1
            )
        yield pa.record_batch(
            {"id": np.flatnonzero(totals), "count": totals[totals > 0]}
        )

    counts_table = (
        encoded_df.select("ids")
        .mapInArrow(compute_partial_counts, "id long, count long")
        .groupBy("id")
        .sum("count")
        .toArrow()
    )
    counts = np.zeros(end + 1, np.int64)
    counts[counts_table[0].to_numpy()] = counts_table[1].to_numpy()
    return counts


def _train_and_average_weights(
    sharded_df: DataFrame, num_workers: int, model: LanguageModel, learning_rate: float
) -> np.ndarray:
    """Train each worker on its shard, then tree-aggregate the model weights into an average weighted by shard size."""
    broadcast_lm = broadcast_model(sharded_df.sparkSession, model)
    schema = "worker long, amount long, weights binary"

    def train_worker(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_by_hash = {}
        for batch in batches:
            ids_by_hash.update(zip(batch["hash"].to_pylist(), batch["ids"].to_pylist()))
        weights = broadcast_lm.value.trained_on(
            pa.array([ids_by_hash[key] for key in sorted(ids_by_hash)]), learning_rate
        )
        worker_id = batch["worker"][0].as_py()
        shard_size = sum(map(len, ids_by_hash.values()))
        yield pa.record_batch(
            {
                "worker": [worker_id],
                "amount": [shard_size],
                "weights": [weights.tobytes()],
            }
        )

    def average_weights(results: pa.Table) -> pa.Table:
        results = results.sort_by("worker")
        shard_sizes = results["amount"].to_numpy()
        weights = from_blobs(results["weights"], np.float32)[0]
        mean_weights = np.average(
            weights.reshape(len(shard_sizes), -1), axis=0, weights=shard_sizes
        ).astype(np.float32)
        group_id = results["worker"][0].as_py() // _AVERAGING_FAN_IN
        return pa.table(
            {
                "worker": [group_id],
                "amount": [shard_sizes.sum()],
                "weights": [mean_weights.tobytes()],
            }
        )

    results_df = (
        repartition_by_index(sharded_df, "worker", num_workers)
        .groupBy("worker")
        .applyInArrow(train_worker, schema)
    )
    while num_workers > _AVERAGING_FAN_IN:
        grouped = results_df.withColumn(
            "group", floor(col("worker") / _AVERAGING_FAN_IN)
        ).groupBy("group")
        results_df = grouped.applyInArrow(average_weights, schema)
        num_workers = num_workers // _AVERAGING_FAN_IN
    results_table = results_df.toArrow()
    return (
        np.frombuffer(average_weights(results_table)["weights"][0].as_py(), np.float32)
        if results_table.num_rows
        else model.weights
    )
