"""Language-agnostic line features for the quality classifier: character composition, structure and repetition."""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_count, zeroifnull

from lastro.llm.arrays import (
    lengths_to_offsets,
    from_blobs,
    lengths_to_row_indices,
    row_sums,
    run_start_mask,
)
from lastro.llm.words import WORD_PATTERN, dictionary_encode_words

# Character classes by byte. All other ASCII bytes count as symbols, and non-ASCII bytes have their own class.
_CHAR_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    string.whitespace,
    ".,;:'\"()-",
    "!?",
    "|/>",
)
_SYMBOL = len(_CHAR_CLASSES)
_NON_ASCII = len(_CHAR_CLASSES) + 1
_BYTE_TO_CHAR_CLASS = np.array(
    [
        next(
            (
                class_id
                for class_id, chars in enumerate(_CHAR_CLASSES)
                if chr(byte) in chars
            ),
            _SYMBOL,
        )
        for byte in range(128)
    ]
    + [_NON_ASCII] * 128,
    np.uint8,
)
FEATURE_COUNT = 19


class LineFeatures(NamedTuple):
    """The feature vector and character count of each non-blank line, and the number of such lines per text."""

    features: np.ndarray
    characters: np.ndarray
    per_text: np.ndarray


def line_count(text: Column | str) -> Column:
    """Count the non-blank lines in a text, consistent with `extract_line_features`."""
    return zeroifnull(regexp_count(text, lit(rf"{WORD_PATTERN}[^\n]*")))


def extract_line_features(texts: pa.Array) -> LineFeatures:
    """Split texts on newlines and compute features for each non-blank line. Each text is processed independently."""
    lines_by_text = pc.split_pattern(texts.fill_null(""), "\n")
    lines = pc.ascii_trim_whitespace(lines_by_text.flatten())
    has_word = pc.binary_length(lines).to_numpy() > 0
    lines = lines.filter(has_word)
    lines_per_text = row_sums(has_word, lines_by_text.value_lengths().to_numpy())

    line_bytes, byte_counts = from_blobs(lines, np.uint8)
    char_classes = _BYTE_TO_CHAR_CLASS[line_bytes]
    line_offsets = lengths_to_offsets(byte_counts)
    distinct_words, word_codes, word_counts = dictionary_encode_words(lines)
    char_counts = pc.utf8_length(lines).to_numpy()
    word_to_line = lengths_to_row_indices(word_counts)
    distinct_word_counts = row_sums(
        run_start_mask(np.sort(word_to_line.astype(np.int64) << 32 | word_codes)),
        word_counts,
    )
    word_flags = (
        pc.utf8_is_upper(distinct_words).to_numpy(zero_copy_only=False)[word_codes],
        (pc.utf8_length(distinct_words).to_numpy() <= 3)[word_codes],
        ~run_start_mask(word_codes, word_to_line),
        _starts_repeated_trigram(
            word_codes, lengths_to_row_indices(lines_per_text)[word_to_line]
        ),
    )
    feature_columns = [
        np.ones(len(lines)),
        np.log1p(word_counts) / 4,
        np.log(char_counts / word_counts) / 2,
        np.isin(line_bytes[line_offsets[1:] - 1], list(b".!?\"'")),
        char_classes[line_offsets[:-1]] == _CHAR_CLASSES.index(string.ascii_lowercase),
        distinct_word_counts / word_counts,
        *(row_sums(flags, word_counts, np.int32) / word_counts for flags in word_flags),
        *(
            np.sqrt(
                row_sums(char_classes == class_id, byte_counts, np.int32) / byte_counts
            )
            for class_id in range(_NON_ASCII + 1)
        ),
    ]
    return LineFeatures(np.column_stack(feature_columns), char_counts, lines_per_text)


def _starts_repeated_trigram(
    word_codes: np.ndarray, word_to_text: np.ndarray
) -> np.ndarray:
    """Return a mask of the words that start a trigram occurring more than once in the same text."""
    starts = np.flatnonzero(word_to_text[2:] == word_to_text[:-2])
    hashes = word_to_text[starts].astype(np.uint64)
    for offset in range(3):
        hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + word_codes[
            starts + offset
        ].astype(np.uint64)
    order = np.argsort(hashes)
    duplicate_indices = np.flatnonzero(np.diff(hashes[order]) == 0)
    is_repeated = np.zeros(len(word_codes), bool)
    is_repeated[starts[order[duplicate_indices]]] = is_repeated[
        starts[order[duplicate_indices + 1]]
    ] = True
    return is_repeated
