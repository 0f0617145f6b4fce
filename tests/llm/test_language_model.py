import math
import random
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import expr

from lastro.llm import attention, language_model, unigrams
from lastro.llm.arrays import to_blobs
from lastro.llm.attention import (
    AttentionNetwork,
    InferenceScorer,
    NetworkConfig,
    TokenWindows,
)
from lastro.llm.language_model import (
    LanguageModel,
    TrainingConfig,
    Vocabulary,
    score_texts,
)
from lastro.llm.queries import language_model_scores
from lastro.llm.subwords import WordEncoder
from lastro.session import settings
from tests.llm.corpus import (
    ascii_lower,
    documents,
    make_edge_case_rows,
    sort_rows,
    prose,
    collect_sorted_tuples,
    with_clashing_columns,
    words,
)
from tests.support import read_rows

TINY_SHAPE = NetworkConfig(window=5, stride=3, inputs=8, width=3, hidden=4, branches=3)
WEIGHTS = np.random.default_rng(0).normal(0, 0.6, len(TINY_SHAPE.initial_weights(0)))
VOCABULARY = Vocabulary.of(
    list("abcdefghi"), np.array([9, 0, 4, 4, 1, 7, 2, 0, 3, 5]), TINY_SHAPE
)
BASE_COLUMNS = (
    "doc_id",
    "held_out",
    "n_tokens",
    "n_known",
    "train_tokens",
    "base_score",
)


def score(spark, rows, held_out, **options):
    docs = with_clashing_columns(documents(spark, rows))
    return score_texts(
        docs,
        expr(held_out),
        WordEncoder("piece_bpe_32k.model"),
        TrainingConfig(**options),
    )


def expected_unigram_scores(rows, is_held_out):
    tokenized_docs = [(row[0], [*words(ascii_lower(row[1])), None]) for row in rows]
    counts = Counter(
        token
        for doc_id, tokens in tokenized_docs
        if not is_held_out(doc_id)
        for token in tokens
    )
    total = counts.total()
    for doc_id, tokens in tokenized_docs:
        base_score = sum(
            math.log10((counts[token] + 0.1) / (total + 0.1 * (len(counts) + 1)))
            for token in tokens
        )
        yield doc_id, is_held_out(doc_id), len(tokens), sum(
            token in counts for token in tokens
        ), total, base_score


def assert_base_scores(result, rows, is_held_out):
    expected = sort_rows(expected_unigram_scores(rows, is_held_out))
    assert collect_sorted_tuples(result, *BASE_COLUMNS) == [
        (*row[:-1], pytest.approx(row[-1], rel=1e-9)) for row in expected
    ]
    assert all(
        -math.inf < value < 0 for (value,) in collect_sorted_tuples(result, "score")
    )


def next_token_probabilities(context):
    """Run a reference forward pass of the tiny model for one position, without windowing, masking or batching."""
    params = TINY_SHAPE.split(WEIGHTS)
    embeddings = params["embedding"][VOCABULARY.inputs[context]]
    attention = np.exp(
        embeddings @ (embeddings[-1] @ params["query_key"])
        + params["distance_bias"][: len(embeddings)][::-1]
    )
    hidden = np.maximum(
        params["feed_forward"]
        @ [*embeddings[-1], *(attention @ embeddings / attention.sum())],
        0,
    )
    classes, members = (
        np.exp(params[level] @ [1, *hidden[1:]]) for level in ("classes", "members")
    )
    members *= np.isin(range(9), VOCABULARY.outputs).reshape(3, 3)
    output_probs = (
        (classes / classes.sum())[:, None]
        * members
        / members.sum(axis=1, keepdims=True)
    )
    return output_probs.ravel()[VOCABULARY.outputs] * np.exp(VOCABULARY.log_shares)


def test_windows_overlap_and_score_each_token_once():
    inputs, targets, mask = TokenWindows(
        np.arange(1, 9), np.array([7, 1]), TINY_SHAPE, filler=0
    )[:]
    assert inputs.tolist() == [
        [0, 0, 0, 1, 2],
        [1, 2, 3, 4, 5],
        [4, 5, 6, 7, 0],
        [0, 0, 0, 8, 0],
    ]
    assert targets[mask].tolist() == [1, 2, 3, 4, 5, 6, 7, 8]


def test_batched_scores_match_per_token_reference():
    sequences = [[9], [0, 1, 9], [3, 8, 2, 2, 7, 5, 0, 6, 4, 1, 9]]
    expected = []
    for sequence in sequences:
        padded = [9, 9, 9, *sequence]
        distributions = [
            next_token_probabilities(padded[pos - pos % 3 : pos + 3])
            for pos in range(len(sequence))
        ]
        assert [probs.sum() for probs in distributions] == pytest.approx(
            [1] * len(sequence)
        )
        expected.append(
            sum(
                math.log10(probs[token])
                for probs, token in zip(distributions, sequence)
            )
        )
    token_ids = to_blobs(
        np.concatenate(sequences).astype(np.uint8), np.array([*map(len, sequences)])
    )
    model = LanguageModel(
        VOCABULARY, WEIGHTS, TrainingConfig(TINY_SHAPE, batch_tokens=6)
    )
    assert model.score(token_ids).to_pylist() == pytest.approx(expected)


@pytest.mark.parametrize("max_pairs", [0, TINY_SHAPE.inputs**2])
@pytest.mark.parametrize("outputs", [range(9), [0, 7], [4]])
def test_inference_scorer_matches_training_network(monkeypatch, max_pairs, outputs):
    monkeypatch.setattr(attention, "_MAX_PAIRS", max_pairs)
    monkeypatch.setattr(attention, "_CACHED_WEIGHTS", 100)
    rng = np.random.default_rng(2)
    inputs = rng.integers(0, 8, (31, 5))
    targets = rng.choice(outputs, (31, 3))
    expected = AttentionNetwork(TINY_SHAPE, WEIGHTS).log_probabilities(inputs, targets)
    assert InferenceScorer(TINY_SHAPE, WEIGHTS).log_probabilities(
        inputs, targets
    ) == pytest.approx(expected, rel=1e-12)


def test_scoring_computes_attention_scores_once_per_input_pair(monkeypatch):
    sizes, original_exp = [], attention._bounded_exp

    def exp_spy(scores):
        sizes.append(scores.size)
        return original_exp(scores)

    monkeypatch.setattr(attention, "_bounded_exp", exp_spy)
    model = LanguageModel(VOCABULARY, WEIGHTS, TrainingConfig(TINY_SHAPE))
    for token_ids in np.random.default_rng(3).integers(0, 10, (2, 300), np.uint8):
        model.score(to_blobs(token_ids, np.array([300])))
    assert sum(sizes) == TINY_SHAPE.inputs**2 + 600 * 2 * TINY_SHAPE.branches


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    inputs = rng.integers(0, 8, (4, 5))
    targets = rng.integers(0, 9, (4, 3))
    mask = rng.random((4, 3)) < 0.8

    def loss(weights):
        return (
            -AttentionNetwork(TINY_SHAPE, weights)
            .log_probabilities(inputs, targets)[mask]
            .mean()
        )

    numerical_gradient = [
        (loss(WEIGHTS + step) - loss(WEIGHTS - step)) / 2e-6
        for step in 1e-6 * np.eye(len(WEIGHTS))
    ]
    assert AttentionNetwork(TINY_SHAPE, WEIGHTS).gradient(
        inputs, targets, mask
    ) == pytest.approx(numerical_gradient, abs=1e-7)


def test_gradient_matches_finite_differences_with_even_width():
    rng = np.random.default_rng(4)
    config = replace(TINY_SHAPE, width=4)
    weights = rng.normal(0, 0.6, len(config.initial_weights(0)))
    inputs = rng.integers(0, 8, (4, 5))
    targets = rng.integers(0, 9, (4, 3))
    mask = rng.random((4, 3)) < 0.8

    def loss(perturbed_weights):
        return (
            -AttentionNetwork(config, perturbed_weights)
            .log_probabilities(inputs, targets)[mask]
            .mean()
        )

    numerical_gradient = [
        (loss(weights + step) - loss(weights - step)) / 2e-6
        for step in 1e-6 * np.eye(len(weights))
    ]
    assert AttentionNetwork(config, weights).gradient(
        inputs, targets, mask
    ) == pytest.approx(numerical_gradient, abs=1e-7)


def test_trained_weights_are_independent_of_batches_per_lookup(monkeypatch):
    token_ids = to_blobs(
        np.random.default_rng(5).integers(0, 10, 500, np.uint8), np.array([1, 199, 300])
    )
    model = LanguageModel(
        VOCABULARY, WEIGHTS, TrainingConfig(TINY_SHAPE, batch_tokens=12)
    )
    expected = model.trained_on(token_ids, 0.05).tolist()
    monkeypatch.setattr(language_model, "_BATCHES_AT_ONCE", 1)
    assert model.trained_on(token_ids, 0.05).tolist() == expected


def test_word_counts_shuffle_one_row_per_bucket(spark, monkeypatch):
    shuffle_record_counts = []
    original_stored = unigrams.stored

    def stored_spy(df, name):
        df.collect()
        node = df._jdf.queryExecution().executedPlan()
        while node.nodeName() != "Exchange":
            node = node.children().head()
        shuffle_record_counts.append(
            node.metrics().apply("shuffleRecordsWritten").value()
        )
        return original_stored(df, name)

    monkeypatch.setattr(unigrams, "stored", stored_spy)
    docs = documents(spark, [(1, " ".join(f"word{i}" for i in range(5000)))])
    with settings(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "8"},
    ):
        assert unigrams.word_counts(docs).count() == 5001
    assert shuffle_record_counts == [8]


@pytest.mark.parametrize("run_bytes", [1, 2**25])
def test_word_counts_are_independent_of_chunk_size(spark, monkeypatch, run_bytes):
    monkeypatch.setattr("lastro.llm.words._RUN_BYTES", run_bytes)
    expected = Counter(
        token
        for row in make_edge_case_rows()
        for token in [*words(ascii_lower(row[1])), ""]
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        counts = unigrams.word_counts(documents(spark, make_edge_case_rows()))
    assert sorted(map(tuple, counts.collect())) == sorted(expected.items())


def test_attention_learns_dependencies_beyond_previous_token(spark, monkeypatch):
    monkeypatch.setattr(language_model, "_AVERAGING_FAN_IN", 2)
    rng = random.Random(0)
    pairs = [("cat", "milk"), ("dog", "bone"), ("bird", "seed"), ("horse", "grass")]

    def make_text(shift):
        pair_indices = rng.choices(range(4), k=30)
        return " ".join(
            f"{pairs[n][0]} likes the {pairs[(n + shift) % 4][1]}" for n in pair_indices
        )

    rows = [(-2, make_text(1)), (-1, make_text(0))] + [
        (n, make_text(0)) for n in range(1200)
    ]
    options = {"worker_tokens": 30_000, "batch_tokens": 96, "learning_rate": 0.02}
    scores = collect_sorted_tuples(
        score(spark, rows, "doc_id < 0", **options), "doc_id", "score"
    )
    (_, mismatched_score), (_, matched_score) = scores[:2]
    # An optimal model faces one four-way choice per sentence; without earlier context it would face two.
    assert (
        1.5 * 30 * math.log10(1 / 4) < matched_score
        and mismatched_score < 2 * matched_score
    )

    # Neither row order nor held-out texts affect the trained model.
    rescored_df = score(
        spark, [*rows[:0:-1], (-2, prose(0, 500))], "doc_id < 0", **options
    )
    assert dict(
        collect_sorted_tuples(rescored_df, "doc_id", "score")[1:]
    ) == pytest.approx(dict(scores[1:]))


@pytest.mark.parametrize("frequent_words", [0, 40, 10**6])
def test_edge_case_base_scores_are_independent_of_broadcast_size(spark, frequent_words):
    result = score(
        spark, make_edge_case_rows(), "doc_id % 2 = 0", frequent_words=frequent_words
    )
    assert_base_scores(
        result, make_edge_case_rows(), lambda doc_id: doc_id is None or doc_id % 2 == 0
    )


def test_scores_are_independent_of_batch_and_chunk_size(spark, monkeypatch):
    rows = [(1, None), (2, " "), *((n, prose(n, 40)) for n in range(3, 200))]
    expected = collect_sorted_tuples(
        score(spark, rows, "doc_id % 3 = 0", frequent_words=40)
    )
    monkeypatch.setattr("lastro.llm.words._RUN_BYTES", 2000)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        actual = collect_sorted_tuples(
            score(spark, rows, "doc_id % 3 = 0", frequent_words=40)
        )
    assert actual == [*map(pytest.approx, expected)]


def test_handles_empty_input_and_empty_training_set(spark):
    assert score(spark, [], "false").count() == 0
    rows = [(1, "a b"), (2, None)]
    assert_base_scores(score(spark, rows, "true"), rows, lambda _: True)


def test_scores_sample_documents(spark, sample_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(sample_dir, "documents")]
    report = language_model_scores(spark, sample_dir)
    assert_base_scores(
        report, rows, lambda doc_id: zlib.crc32(str(doc_id).encode()) % 10 == 0
    )

    # On held-out texts, the network outperforms even the optimal unigram model fitted to those texts.
    held_out_scores = dict(
        collect_sorted_tuples(report.where("held_out"), "doc_id", "score")
    )
    texts = documents(
        spark,
        [
            (doc_id, ascii_lower(text))
            for doc_id, text in rows
            if doc_id in held_out_scores
        ],
    ).toArrow()
    counts = np.unique(
        WordEncoder("piece_bpe_32k.model")(texts["text"].combine_chunks())[0],
        return_counts=True,
    )[1]
    assert sum(held_out_scores.values()) > 0.9 * counts @ np.log10(
        counts / counts.sum()
    )
