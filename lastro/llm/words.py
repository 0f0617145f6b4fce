"""The words of texts, as column expressions and as Arrow arrays inside a task."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    regexp_extract_all,
    regexp_replace,
    trim,
)

from lastro.llm.arrays import lengths_to_offsets, from_blobs, row_sums
from lastro.llm.word_index import KEY_BYTES, WordSpans, WordIndex

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_RUN_BYTES = 2**25


def extract_words(text: Column | str) -> Column:
    """The array of a text's words."""
    return regexp_extract_all(coalesce(text, lit("")), lit(WORD_PATTERN), 0)


def normalize_whitespace(text: Column | str) -> Column:
    """A text's words joined by one space."""
    unusual_gap = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"
    return trim(regexp_replace(coalesce(text, lit("")), unusual_gap, " "))


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts in order, and how many each text has."""
    fields = pc.ascii_split_whitespace(texts.fill_null(""))
    words = fields.flatten()
    counts = fields.value_lengths().to_numpy().astype(np.int64)
    is_word = pc.binary_length(words).to_numpy() > 0
    return (
        (words, counts)
        if is_word.all()
        else (words.filter(is_word), row_sums(is_word, counts))
    )


def find_word_spans(texts: pa.Array) -> tuple[WordSpans, np.ndarray]:
    """Like `split_words`, without building a string for each word."""
    data, sizes = from_blobs(texts.fill_null(""), np.uint8)
    spaced = np.insert(data, lengths_to_offsets(sizes), 0x20)
    edges = np.flatnonzero(np.diff(is_space(spaced), prepend=True))
    return (
        WordSpans(spaced, edges[::2], edges[1::2]),
        np.diff(edges.searchsorted(lengths_to_offsets(sizes + 1), "right")) // 2,
    )


def dictionary_encode_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The distinct words of the texts, every word as an index into those, and how many words each text has."""
    words, counts = split_words(texts)
    coded = words.dictionary_encode()
    return coded.dictionary, coded.indices.to_numpy(), counts


class EncodedBatch(NamedTuple):
    """Rows without their `text`, its words as indexes into some distinct words, and how many each row has."""

    rows: pa.RecordBatch
    codes: np.ndarray
    counts: np.ndarray


def dictionary_encode_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.Array, list[EncodedBatch]]]:
    """Runs of batches, each with the distinct words of all its texts, lower-cased from A to Z.

    Work per distinct word can then be done once per run. A run ends as soon as it holds `_RUN_BYTES`.
    """
    index = WordIndex()
    distinct = []
    run = []
    held = 0
    for batch in batches:
        words, counts = find_word_spans(pc.ascii_lower(batch["text"]))
        codes, firsts = index.add(words)
        new = words.strings(firsts).cast(batch["text"].type)
        # A copy, since the columns of a batch can share one buffer with the texts.
        rows = batch.drop_columns("text").take(np.arange(len(batch)))
        distinct.append(new)
        run.append(EncodedBatch(rows, codes, counts))
        held += new.nbytes + rows.nbytes + codes.nbytes + counts.nbytes
        if held >= _RUN_BYTES:
            index = WordIndex()
            yield pa.concat_arrays(distinct), run
            distinct, run, held = [], [], 0
    if run:
        yield pa.concat_arrays(distinct), run


def is_space(data: np.ndarray) -> np.ndarray:
    """Which bytes of UTF-8 text separate words."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def join_words_with_offsets(words: pa.Array) -> tuple[bytes, np.ndarray]:
    """The words joined by one space, and `at` such that words i to j - 1 are `joined[at[i] : at[j] - 1]`."""
    joined = pc.binary_join(
        pa.ListArray.from_arrays([0, len(words)], words.cast(pa.binary())), b" "
    )
    return joined[0].as_py(), lengths_to_offsets(from_blobs(words, np.uint8)[1] + 1)


class WordCache:
    """Remembers the results of a costly function of words, for as many as fit into `max_bytes`.

    A corpus repeats its words so often that few lookups miss. When the memo is full, it forgets the half that went
    unused the longest.
    """

    def __init__(self, max_bytes: int = 48 * 2**20):
        self._max_bytes, self._clock = max_bytes, 0
        self._index = WordIndex()
        self._last_use = np.empty(0, np.int32)
        self._results: pa.Array | None = None

    def lookup(
        self, words: pa.Array, function: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """The result for each of the `words`. `function` must be the same in every call."""
        numbers, new = self._index.add(WordSpans.of(words))
        try:
            computed = function(words.take(new))
        except BaseException:
            self._index.keep(np.arange(len(self._index)) < len(self._last_use))
            raise
        self._results = (
            computed
            if self._results is None
            else pa.concat_arrays([self._results, computed])
        )
        self._last_use = np.pad(self._last_use, (0, len(new)))
        self._last_use[numbers] = self._clock = self._clock + 1

        found = self._results.take(numbers)
        while (
            len(self._index)
            and KEY_BYTES * len(self._index) + self._results.nbytes > self._max_bytes
        ):
            recent = self._last_use > np.median(self._last_use)
            self._index.keep(recent)
            self._results, self._last_use = (
                self._results.filter(recent),
                self._last_use[recent],
            )
        return found
