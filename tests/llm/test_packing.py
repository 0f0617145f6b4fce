import zlib
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lastro.llm.packing import Packer, pack_documents, build_padded_sequences
from lastro.llm.queries import packed_pieces
from lastro.llm.subwords import WordEncoder, resolve_tokenizer_path
from tests.llm.corpus import (
    documents,
    get_final_plan,
    make_edge_case_rows,
    prose,
    collect_sorted_tuples,
    with_clashing_columns,
)
from tests.support import read_rows

TOKENIZER = "word_bpe_49k.json"


def encode_texts(texts):
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(TOKENIZER)))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        for text in texts
    ]


def pack(docs, **options):
    return pack_documents(docs, WordEncoder(TOKENIZER), 1, Packer(**options))


def sequence_lengths(pieces):
    lengths = defaultdict(int)
    for sequence_id, offset, length in collect_sorted_tuples(
        pieces, "sequence_id", "offset", "length"
    ):
        assert offset == lengths[sequence_id] and length > 0
        lengths[sequence_id] += length
    return list(lengths.values())


def test_prefers_lowest_cost_sequence_over_most_free_capacity():
    # After placing 6 and 4 + 3, the costs are 42 and 32, so lengths 2 and then 1 go to the fuller sequence.
    assignments = Packer(capacity=10, attention_parity=1).assign([3, 6, 1, 4, 2])
    assert assignments == [
        (0, 0, 1, 0, 6),
        (1, 0, 3, 0, 4),
        (1, 4, 0, 0, 3),
        (1, 7, 4, 0, 2),
        (1, 9, 2, 0, 1),
    ]


def test_splits_document_only_when_no_sequence_has_capacity():
    assert Packer(capacity=9).assign([6, 6, 6]) == [
        (0, 0, 0, 0, 6),
        (0, 6, 2, 0, 3),
        (1, 0, 1, 0, 6),
        (1, 6, 2, 3, 3),
    ]


@given(st.lists(st.integers(1, 70), min_size=1, max_size=40))
@settings(deadline=None, database=None)
def test_assignment_matches_brute_force(lengths):
    packer = Packer(capacity=32, attention_parity=8, slack=0)
    sequences = [[0.0, 0, sequence_id] for sequence_id in range(-(-sum(lengths) // 32))]
    pending = [(-length, doc_index, 0) for doc_index, length in enumerate(lengths)]
    expected = []
    while pending:
        neg_length, doc_index, start = pending.pop(pending.index(min(pending)))
        candidates = [
            sequence for sequence in sequences if sequence[1] - neg_length <= 32
        ]
        best = (
            min(candidates)
            if candidates
            else min(sequences, key=lambda sequence: (sequence[1], sequence))
        )
        length = min(-neg_length, 32 - best[1])
        expected.append((best[2], best[1], doc_index, start, length))
        best[:2] = best[0] + packer.cost(length), best[1] + length
        pending += [(neg_length + length, doc_index, start + length)] * (
            neg_length + length < 0
        )
    assert packer.assign(lengths) == sorted(expected)


def test_packs_each_token_of_edge_case_rows_exactly_once(spark):
    rows = make_edge_case_rows()
    pieces = pack(
        with_clashing_columns(documents(spark, rows)), capacity=256, pool_tokens=1000
    )
    expected = Counter(
        (row[0], len(ids), position, token)
        for row, ids in zip(rows, encode_texts(row[1] for row in rows))
        for position, token in enumerate(ids)
    )
    actual = Counter(
        (piece.doc_id, piece.doc_tokens, position, token)
        for piece in pieces.collect()
        for position, token in enumerate(
            np.frombuffer(piece.ids, "<u4").tolist(), piece.start
        )
    )
    assert actual == expected
    assert max(sequence_lengths(pieces)) == 256


def test_padded_sequences_contain_pieces_in_order(spark):
    pieces = pack(
        documents(spark, [(n, prose(n, 5 + n)) for n in range(30)]), capacity=128
    )
    sequences = {
        row.sequence_id: row
        for row in build_padded_sequences(pieces, 128, pad_id=7).collect()
    }
    for piece in pieces.collect():
        assert (
            sequences[piece.sequence_id].ids[4 * piece.offset :].startswith(piece.ids)
        )
    for _, ids, lengths in sequences.values():
        assert np.frombuffer(ids, "<u4")[sum(lengths) :].tolist() == [7] * (
            128 - sum(lengths)
        )


def test_packing_avoids_shuffle_and_is_independent_of_row_order(spark):
    rows = [(n, prose(n % 5, 20)) for n in range(40)]
    forward, backward = (
        pack(documents(spark, ordered_rows).coalesce(1), capacity=200)
        for ordered_rows in (rows, rows[::-1])
    )
    assert collect_sorted_tuples(forward) == collect_sorted_tuples(backward)
    assert "Exchange" not in get_final_plan(forward)


def test_empty_table(spark):
    assert pack(documents(spark, [])).count() == 0


def test_sample_documents_are_packed_losslessly_with_little_padding(spark, sample_dir):
    rows = read_rows(sample_dir, "documents")
    token_ids = dict(
        zip((row["doc_id"] for row in rows), encode_texts(row["text"] for row in rows))
    )
    pieces = packed_pieces(spark, sample_dir)
    packed_counts = Counter()
    for doc_id, start, length, checksum, total in collect_sorted_tuples(
        pieces, *pieces.columns[:5]
    ):
        assert (start, total) == (packed_counts[doc_id], len(token_ids[doc_id]))
        assert checksum == zlib.crc32(
            np.array(token_ids[doc_id][start : start + length], "<u4")
        )
        packed_counts[doc_id] += length
    assert packed_counts == {
        doc_id: len(tokens) for doc_id, tokens in token_ids.items()
    }
    lengths = sequence_lengths(pieces)
    assert max(lengths) <= 2048 and np.mean(lengths) > 0.99 * 2048
