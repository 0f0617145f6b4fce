"""Texts to subword ids, with public tokenizer files. Encoders are sent to the workers with their vocabulary."""

from __future__ import annotations

import os
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from lastro.llm.arrays import from_blobs, iter_row_slices, row_sums, to_blobs
from lastro.llm.words import WordCache, dictionary_encode_words

# Tokenizers build a Python object per token, so they get little text at a time.
_BYTES_PER_CALL = 2**15


def resolve_tokenizer_path(name: str) -> Path:
    """The path of a tokenizer file. A bare name is looked up in the folder that TOKENIZER_DIR names."""
    if os.path.dirname(name):
        return Path(name)
    if "TOKENIZER_DIR" not in os.environ:
        raise FileNotFoundError(
            f"Give the path of {name}, or set TOKENIZER_DIR to the folder that holds it"
        )
    return Path(os.environ["TOKENIZER_DIR"], name)


class TextEncoder:
    """Encodes each text as a whole, with a `tokenizers` JSON file or a SentencePiece model. No ids are added."""

    def __init__(self, file: str):
        self._is_json = str(file).endswith(".json")
        self._definition = resolve_tokenizer_path(file).read_bytes()

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in order, and how many each text has."""
        return from_blobs(self._encode(texts.fill_null("")), self._id_type)

    def pieces(self) -> list[str]:
        """The vocabulary in the order of its ids."""
        tokenizer = self._load()
        if self._is_json:
            return [
                tokenizer.id_to_token(number) or ""
                for number in range(tokenizer.get_vocab_size())
            ]
        return tokenizer.id_to_piece(list(range(len(tokenizer))))

    def _load(self) -> Tokenizer | SentencePieceProcessor:
        if self._is_json:
            return Tokenizer.from_buffer(self._definition)
        return SentencePieceProcessor(model_proto=self._definition)

    @cached_property
    def _tokenizer(self) -> Tokenizer | SentencePieceProcessor:
        os.environ.setdefault(
            "TOKENIZERS_PARALLELISM", "false"
        )  # A task owns one core.
        return self._load()

    @cached_property
    def _id_type(self) -> np.dtype:
        return np.min_scalar_type(
            self._tokenizer.get_vocab_size() if self._is_json else len(self._tokenizer)
        )

    def _encode(self, texts: pa.Array) -> pa.Array:
        chunks = [pa.array([], pa.binary())]
        for part in iter_row_slices(from_blobs(texts, np.uint8)[1], _BYTES_PER_CALL):
            strings = texts[part].to_numpy(zero_copy_only=False).tolist()
            if self._is_json:
                ids = [
                    found.ids
                    for found in self._tokenizer.encode_batch_fast(
                        strings, add_special_tokens=False
                    )
                ]
            else:
                ids = self._tokenizer.encode(strings, num_threads=1)
            chunks.append(
                to_blobs(
                    np.fromiter(chain.from_iterable(ids), self._id_type),
                    np.array([*map(len, ids)]),
                )
            )
        return pa.concat_arrays(chunks)


class WordEncoder(TextEncoder):
    """Encodes word by word and remembers the words it has seen, which is several times faster.

    The ids equal those of the whole text for tokenizers that drop white space.
    """

    def __init__(self, file: str):
        super().__init__(file)
        self._memo = WordCache()

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        distinct, codes, counts = dictionary_encode_words(texts)
        return self.encode_coded(self.spell(distinct), codes, counts)

    def spell(self, words: pa.Array) -> pa.Array:
        """The ids of each word, as a binary cell."""
        return self._memo.lookup(words, self._encode)

    def encode_coded(
        self, spelled: pa.Array, codes: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """The ids, and how many each text has, of texts whose words are indexes into the `spelled` ones."""
        ids, per_word = from_blobs(spelled.take(codes), self._id_type)
        return ids, row_sums(per_word, counts)
