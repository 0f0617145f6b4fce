from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lastro.llm.crf import ChainModel
from lastro.llm.line_features import FEATURE_COUNT, extract_line_features, line_count
from lastro.llm.quality_classifier import (
    filter_by_quality_score,
    score_quality,
    train_quality_model,
)
from lastro.llm.queries import quality_scores
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    documents,
    make_junk_text,
    make_labelled_rows,
    make_edge_case_rows,
    prose,
    collect_sorted_tuples,
    with_clashing_columns,
    words,
)
from tests.support import read_rows

RNG = np.random.default_rng(0)
SMALL_MODEL = ChainModel(RNG.normal(size=(3, 2)), 0.7)
FEATURES = RNG.normal(size=(7, 2))
LENGTHS = np.array([4, 0, 1, 2])


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


def train(spark, rows, **options):
    docs = with_clashing_columns(documents(spark, [row[:2] for row in rows]))
    return train_quality_model(
        docs, labels(spark, [row[::2] for row in rows]), **options
    )


@pytest.fixture(scope="module")
def model(spark):
    return train(spark, make_labelled_rows(300))


def enumerate_labellings():
    """Return every labelling of the test chains and its probability, computed directly from the CRF definition."""
    neighbours = [(0, 1), (1, 2), (2, 3), (5, 6)]
    prev_weights, current_weights, next_weights = SMALL_MODEL.weights

    def score(y):
        pairwise_scores = (
            y[b] * prev_weights @ FEATURES[a]
            + y[a] * next_weights @ FEATURES[b]
            + 0.7 * (y[a] == y[b])
            for a, b in neighbours
        )
        return y @ FEATURES @ current_weights + sum(pairwise_scores)

    labellings = np.array([*product((0.0, 1.0), repeat=7)])
    potentials = np.exp([*map(score, labellings)])
    return labellings, potentials / potentials.sum()


def test_forward_backward_matches_brute_force():
    labellings, probabilities = enumerate_labellings()
    assert SMALL_MODEL.marginals(FEATURES, LENGTHS) == pytest.approx(
        probabilities @ labellings
    )
    assert SMALL_MODEL.loss(FEATURES, LENGTHS, labellings[77])[0] == pytest.approx(
        -np.log(probabilities[77])
    )


def test_gradient_matches_finite_differences():
    y = np.array([1.0, 1, 0, 1, 0, 0, 0])
    params = np.append(SMALL_MODEL.weights, SMALL_MODEL.stickiness)

    def loss(theta):
        return ChainModel(theta[:-1].reshape(3, 2), theta[-1]).loss(
            FEATURES, LENGTHS, y
        )

    numerical_gradient = [
        (loss(params + step)[0] - loss(params - step)[0]) / 2e-6
        for step in 1e-6 * np.eye(7)
    ]
    assert loss(params)[1] == pytest.approx(numerical_gradient, abs=1e-6)


def test_features_are_independent_of_batching():
    texts = pa.array([row[1] for row in make_edge_case_rows()])
    batch_features = extract_line_features(texts).features
    assert (
        batch_features.shape[1] == FEATURE_COUNT and np.isfinite(batch_features).all()
    )
    assert (
        batch_features
        == np.vstack(
            [
                extract_line_features(texts[n : n + 1]).features
                for n in range(len(texts))
            ]
        )
    ).all()


def test_line_count_matches_feature_extraction(spark):
    texts = [row[1] for row in make_edge_case_rows()] + [
        "a\rb\r\n \n\x0c\nc\u2028d\n\u00a0\n"
    ]
    line_counts = documents(spark, enumerate(texts)).select(
        "doc_id", line_count("text")
    )
    assert collect_sorted_tuples(line_counts) == list(
        enumerate(extract_line_features(pa.array(texts)).per_text)
    )


def test_filter_drops_junk_and_keeps_prose_on_held_out_data(spark, model):
    held_out_rows = make_labelled_rows(500)[300:]
    filtered = filter_by_quality_score(
        documents(spark, [row[:2] for row in held_out_rows]), model
    )
    assert collect_sorted_tuples(filtered, "doc_id", "text") == [
        row[:2] for row in held_out_rows if row[2]
    ]


def test_mixed_document_is_scored_per_line_and_weighted_by_length(spark, model):
    prose_text = prose(1000, 300)
    junk_text = make_junk_text(1001, 100)
    (row,) = score_quality(
        documents(spark, [(1, f"{prose_text}\n\n{junk_text}")]), model
    ).collect()
    assert np.round(row.line_scores).tolist() == [1] * len(prose_text.split("\n")) + [
        0
    ] * len(junk_text.split("\n"))
    assert row.score == pytest.approx(
        np.average(
            row.line_scores,
            weights=[*map(len, f"{prose_text}\n{junk_text}".split("\n"))],
        )
    )


def test_edge_case_rows(spark, model):
    docs = with_clashing_columns(documents(spark, make_edge_case_rows()))
    scores = collect_sorted_tuples(score_quality(docs, model), "text", "score")
    assert len(scores) == len(make_edge_case_rows()) and len(set(scores)) == len(
        {row[1] for row in make_edge_case_rows()}
    )
    assert all(0 <= score <= 1 if words(text) else score == 0 for text, score in scores)
    assert_clashing_columns_preserved(score_quality(docs, model), replaced=("score",))
    assert_clashing_columns_preserved(filter_by_quality_score(docs, model))


def test_training_ignores_invalid_labels_and_duplicates(spark, model):
    rows = make_labelled_rows(300)
    invalid_rows = [
        (None, "x", 1),
        (900, "x", None),
        (901, "x", 0),
        (901, "x", 1),
        (902, "x", 7),
        (903, None, 1),
    ]
    assert train(spark, invalid_rows + rows[::-1] + rows[:50]).weights == pytest.approx(
        model.weights
    )


def test_training_sample_respects_document_and_line_limits(spark, monkeypatch):
    monkeypatch.setattr(
        "lastro.llm.quality_classifier.fit_chain_model",
        lambda features, *_: len(features),
    )
    rows = [(n, "One.\nTwo.\nThree.", 1) for n in range(50)]
    assert (train(spark, rows, max_documents=4), train(spark, rows, max_lines=32)) == (
        12,
        30,
    )


def test_untrained_model_rejects_nothing_and_handles_empty_input(spark):
    untrained = train(spark, [])
    assert collect_sorted_tuples(
        score_quality(documents(spark, [(1, make_junk_text(0, 50))]), untrained),
        "score",
    ) == [(0.5,)]
    assert (
        filter_by_quality_score(
            documents(spark, [(1, make_junk_text(0, 50))]), untrained
        ).count()
        == 1
    )
    assert score_quality(documents(spark, []), untrained).count() == 0


def test_predicts_held_out_labels_without_leakage(spark, sample_dir, tmp_path):
    scores = collect_sorted_tuples(quality_scores(spark, sample_dir))
    predicted = {doc_id: label for doc_id, held_out, _, label in scores if held_out}
    rows = read_rows(sample_dir, "labels")
    for quality in (0, 1):
        held_out_ids = [
            row["doc_id"]
            for row in rows
            if row["quality"] == quality and row["doc_id"] in predicted
        ]
        assert (
            np.mean([predicted[doc_id] == quality for doc_id in held_out_ids]) >= 0.95
        )

    flipped = [
        row | {"quality": 1 - row["quality"]} if row["doc_id"] in predicted else row
        for row in rows
    ]
    pq.write_table(pa.Table.from_pylist(flipped), tmp_path / "labels.parquet")
    pq.write_table(
        pq.read_table(f"{sample_dir}/documents.parquet"), tmp_path / "documents.parquet"
    )
    assert collect_sorted_tuples(quality_scores(spark, str(tmp_path))) == scores
