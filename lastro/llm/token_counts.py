"""Greedy WordPiece token counting in linear time, without materializing the tokens.

The vocabulary is stored in a trie. When the next character has no transition, a failure link leads to the node for
the unmatched suffix, and a precomputed count gives the number of longest-match pieces popped. Each character is read
only once (Song et al., "Fast WordPiece Tokenization").
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lastro.llm.arrays import row_sums
from lastro.llm.frames import make_arrow_udf, broadcast_model, with_struct_fields
from lastro.llm.subwords import TextEncoder
from lastro.llm.words import WordCache, dictionary_encode_words

UNKNOWN = 0
_ROOT = 0
# Word-initial pieces are prefixed with a space in the trie, since words never contain one.
_WORD_START = " "
# SentencePiece's word-start marker, and a pattern for special pieces that do not represent part of a word.
_SENTENCEPIECE_START = "▁"
_SENTENCEPIECE_SPECIAL = re.compile(r"<unk>|</?s>|<0x[0-9A-F]{2}>|.+▁.*")


class PieceAutomaton:
    """Counts the pieces in words, given a vocabulary of word-initial and continuation pieces."""

    def __init__(
        self, initial_pieces: Iterable[str], continuation_pieces: Iterable[str]
    ):
        self._children: list[dict[str, int]] = [{}]
        terminal_nodes = {
            self._insert(_WORD_START + piece) for piece in initial_pieces
        } | set(map(self._insert, continuation_pieces))
        self._failure: list[int | None] = [None] * len(self._children)
        self._popped = [0] * len(self._children)
        self._memo = WordCache()

        queue = deque([_ROOT])
        while queue:
            parent = queue.popleft()
            for character, node in self._children[parent].items():
                queue.append(node)
                if node in terminal_nodes:
                    self._failure[node], self._popped[node] = _ROOT, 1
                elif self._failure[parent] is not None:
                    self._failure[node], num_popped = self._walk(
                        self._failure[parent], character
                    )
                    self._popped[node] = self._popped[parent] + num_popped

    @classmethod
    def from_word_pieces(
        cls, pieces: Iterable[str], continuation_prefix: str = "##"
    ) -> PieceAutomaton:
        """Build an automaton from a vocabulary that marks continuation pieces with a prefix."""
        pieces = list(pieces)
        continuation_pieces = [
            piece.removeprefix(continuation_prefix)
            for piece in pieces
            if piece.startswith(continuation_prefix)
        ]
        return cls(
            [piece for piece in pieces if not piece.startswith(continuation_prefix)],
            continuation_pieces,
        )

    @classmethod
    def from_sentencepiece(cls, file: str) -> PieceAutomaton:
        """Build an automaton from a SentencePiece model. The word-start marker alone is a piece that can start any word."""
        pieces = [
            piece
            for piece in TextEncoder(file).pieces()
            if not _SENTENCEPIECE_SPECIAL.fullmatch(piece)
        ]
        initial_pieces = [
            piece[1:] for piece in pieces if piece.startswith(_SENTENCEPIECE_START)
        ]
        return cls(
            initial_pieces,
            [piece for piece in pieces if not piece.startswith(_SENTENCEPIECE_START)],
        )

    def count(self, word: str) -> int:
        """Return the number of pieces in a word's greedy longest-match tokenization, or `UNKNOWN` if it fails."""
        node, num_pieces = self._walk(_ROOT, _WORD_START + word)
        while node not in (_ROOT, None):
            node, num_pieces = self._failure[node], num_pieces + self._popped[node]
        return UNKNOWN if node is None else num_pieces

    def count_texts(self, texts: pa.Array) -> pa.Array:
        """Count the words, tokens and unknown words in each text."""
        distinct_words, codes, word_counts = dictionary_encode_words(texts)
        piece_counts = self._memo.lookup(distinct_words, self._count_words).to_numpy()[
            codes
        ]
        unknown_counts = row_sums(piece_counts == UNKNOWN, word_counts)
        columns = [
            word_counts,
            row_sums(piece_counts, word_counts) + unknown_counts,
            unknown_counts,
        ]
        return pa.StructArray.from_arrays(columns, ["n_words", "n_tokens", "n_unknown"])

    def _count_words(self, words: pa.Array) -> pa.Array:
        return pa.array(
            np.fromiter(map(self.count, words.to_numpy(zero_copy_only=False)), np.int32)
        )

    def _insert(self, piece: str) -> int:
        node = _ROOT
        for character in piece:
            node = self._children[node].setdefault(character, len(self._children))
            if node == len(self._children):
                self._children.append({})
        return node

    def _walk(self, node: int, characters: str) -> tuple[int | None, int]:
        """Return the node reached from `node` (None if matching fails) and the number of pieces popped."""
        children, num_popped = self._children, 0
        for character in characters:
            while character not in children[node]:
                node, num_popped = self._failure[node], num_popped + self._popped[node]
                if node is None:
                    return None, num_popped
            node = children[node][character]
        return node, num_popped


def count_tokens(docs: DataFrame, automaton: PieceAutomaton) -> DataFrame:
    """Add `n_words`, `n_tokens` and `n_unknown`. A word that cannot be tokenized counts as one unknown token.

    Null and empty texts get zero counts, and neither texts nor words have a length limit. Counts depend only on each
    row's `text`, so duplicate rows get the same counts and nulls in other columns have no effect.
    """
    broadcast_automaton = broadcast_model(docs.sparkSession, automaton)
    count_udf = make_arrow_udf(
        lambda texts: broadcast_automaton.value.count_texts(texts),
        "n_words long, n_tokens long, n_unknown long",
    )
    return with_struct_fields(docs, count_udf("text"))
