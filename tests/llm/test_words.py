from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lastro.llm.arrays import from_blobs, to_blobs
from lastro.llm.subwords import TextEncoder, WordEncoder, resolve_tokenizer_path
from lastro.llm.word_index import WordSpans, WordIndex
from lastro.llm.words import (
    WordCache,
    dictionary_encode_batches,
    normalize_whitespace,
    split_words,
    find_word_spans,
    extract_words,
)
from tests.llm.corpus import documents, make_edge_case_rows, words

EDGE_CASE_TEXTS = st.lists(
    st.none() | st.text(" \t\n\x0b\x0c\r\x1c\x85\xa0́ 'sAbΣé1.😀", max_size=30),
    max_size=6,
)
# Synthetic words that differ only in their trailing bytes, with lengths near the key encoding boundaries.
SHARED_PREFIX_WORDS = st.builds(
    lambda prefix_length, suffix: "w" * prefix_length + suffix,
    st.sampled_from([0, 7, 14]),
    st.text("\0aé", max_size=3),
)


@given(EDGE_CASE_TEXTS)
@settings(deadline=None, database=None)
def test_splits_words_on_ascii_whitespace_only(texts):
    actual, counts = split_words(pa.array(texts, pa.string()))
    assert actual.to_pylist() == [word for text in texts for word in words(text)]
    assert counts.tolist() == [len(words(text)) for text in texts]


@given(EDGE_CASE_TEXTS)
@settings(deadline=None, database=None)
def test_word_spans_match_reference_split(texts):
    spans, counts = find_word_spans(pa.array(["sliced off", *texts], pa.string())[1:])
    assert spans.strings(np.arange(counts.sum())).to_pylist() == [
        word for text in texts for word in words(text)
    ]
    assert counts.tolist() == [len(words(text)) for text in texts]


@given(batches=st.lists(st.lists(SHARED_PREFIX_WORDS, max_size=40), max_size=5))
@settings(deadline=None, database=None)
@patch("lastro.llm.word_index._CACHED_WORDS", 7)
def test_word_index_ids_match_reference_dict(batches):
    index, expected_ids = WordIndex(), {}
    for batch in batches:
        spans, previous_size = WordSpans.of(pa.array(batch, pa.string())), len(
            expected_ids
        )
        assert index.find(spans).tolist() == [
            expected_ids.get(word, -1) for word in batch
        ]
        word_ids, first_positions = index.add(spans)
        assert word_ids.tolist() == [
            expected_ids.setdefault(word, len(expected_ids)) for word in batch
        ]
        assert first_positions.tolist() == [
            batch.index(word) for word in list(expected_ids)[previous_size:]
        ]

    index.keep(np.arange(len(expected_ids)) % 2 == 0)
    actual = index.find(WordSpans.of(pa.array(list(expected_ids), pa.string())))
    assert actual.tolist() == [
        -1 if word_id % 2 else word_id // 2 for word_id in range(len(expected_ids))
    ]


def test_column_expressions_match_reference_split(spark):
    result = documents(spark, make_edge_case_rows()).select(
        "text", extract_words("text"), normalize_whitespace("text")
    )
    for text, extracted, normalized in result.collect():
        assert extracted == words(text) and normalized == " ".join(extracted)


@pytest.mark.parametrize(
    ("run_bytes", "expected"), [(1, ["ab", "", "bc"]), (1000, ["abc"])]
)
def test_batches_share_dictionary_within_size_limit(monkeypatch, run_bytes, expected):
    monkeypatch.setattr("lastro.llm.words._RUN_BYTES", run_bytes)
    docs = pa.table({"doc_id": range(5), "text": ["a B", "A", None, " ", "b c b"]})
    groups = list(dictionary_encode_batches(docs.to_batches(2)))
    assert ["".join(dictionary.to_pylist()) for dictionary, _ in groups] == expected
    assert [
        (rows.to_pydict(), "".join(dictionary.take(codes).to_pylist()), counts.tolist())
        for dictionary, batches in groups
        for rows, codes, counts in batches
    ] == [
        ({"doc_id": [0, 1]}, "aba", [2, 1]),
        ({"doc_id": [2, 3]}, "", [0, 0]),
        ({"doc_id": [4]}, "bcb", [3]),
    ]


def test_from_blobs_decodes_sliced_array():
    blobs = to_blobs(np.arange(6, dtype=np.uint16), np.array([1, 0, 3, 2]))
    values, lengths = from_blobs(blobs[1:3], np.uint16)
    assert (values.tolist(), lengths.tolist()) == ([1, 2, 3], [0, 3])


def test_cache_computes_word_once_and_evicts_unused_words_first():
    computed = []

    def compute_lengths(misses):
        computed.extend(misses.to_pylist())
        return pa.array([len(word) for word in misses.to_pylist()], pa.int64())

    cache = WordCache(max_bytes=500)
    for i in range(200):
        assert cache.lookup(
            pa.array([f"rare{i}", "the"]), compute_lengths
        ).to_pylist() == [len(f"rare{i}"), 3]
    cache.lookup(pa.array(["rare0"]), compute_lengths)
    assert (computed.count("the"), computed.count("rare0")) == (1, 2)


def test_cache_deduplicates_words_within_single_lookup():
    computed = []

    def record_misses(misses):
        computed.extend(misses.to_pylist())
        return misses

    assert WordCache().lookup(
        pa.array(list("abab")), record_misses
    ).to_pylist() == list("abab")
    assert computed == ["a", "b"]


def test_cache_remains_consistent_after_compute_error():
    cache = WordCache()

    def parse_ints(*texts):
        return cache.lookup(
            pa.array(texts), lambda misses: misses.cast(pa.int64())
        ).to_pylist()

    assert parse_ints("1") == [1]
    with pytest.raises(pa.ArrowInvalid):
        parse_ints("2", "x")
    assert parse_ints("3", "2", "1") == [3, 2, 1]


def test_encoders_match_reference_tokenizer():
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path("word_bpe_49k.json")))
    encoders = WordEncoder("word_bpe_49k.json"), TextEncoder("word_bpe_49k.json")

    @given(EDGE_CASE_TEXTS)
    @settings(deadline=None, database=None, max_examples=300)
    def assert_encodings_match(texts):
        expected = [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
        ]
        for encoder in encoders:
            ids, lengths = encoder(pa.array(texts, pa.string()))
            assert (ids.tolist(), lengths.tolist()) == (
                sum(expected, []),
                [*map(len, expected)],
            )

    assert_encodings_match()


def test_bare_tokenizer_name_requires_tokenizer_dir(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(FileNotFoundError, match="TOKENIZER_DIR"):
        resolve_tokenizer_path("word_bpe_49k.json")
