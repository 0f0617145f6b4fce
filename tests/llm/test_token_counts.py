from functools import cache

from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from lastro.llm.queries import word_piece_counts
from lastro.llm.subwords import resolve_tokenizer_path
from lastro.llm.token_counts import UNKNOWN, PieceAutomaton, count_tokens
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    documents,
    make_edge_case_rows,
    sort_rows,
    collect_sorted_tuples,
    with_clashing_columns,
    words,
)
from tests.support import read_rows

VOCABULARY = "piece_bpe_32k.model"
PIECES = st.frozensets(st.text("abc", min_size=1, max_size=5), max_size=14)


def count_greedy_tokens(prefixed_word, pieces):
    """Count tokens using greedy longest-match-first tokenization, or return UNKNOWN if matching fails."""
    count = start = 0
    while start < len(prefixed_word):
        ends = range(min(len(prefixed_word), start + 20), start, -1)
        if (
            start := next(
                (end for end in ends if prefixed_word[start:end] in pieces), None
            )
        ) is None:
            return UNKNOWN
        count += 1
    return count


def expected_counts(rows):
    model = SentencePieceProcessor(model_file=str(resolve_tokenizer_path(VOCABULARY)))
    regular_ids = (
        n
        for n in range(len(model))
        if not (model.is_byte(n) or model.is_control(n) or model.is_unknown(n))
    )
    pieces = set(map(model.id_to_piece, regular_ids))
    count_word_tokens = cache(
        lambda word: UNKNOWN if "▁" in word else count_greedy_tokens("▁" + word, pieces)
    )
    for doc_id, text, *_ in rows:
        counts = [*map(count_word_tokens, words(text))]
        yield doc_id, len(counts), sum(counts) + counts.count(UNKNOWN), counts.count(
            UNKNOWN
        )


def test_one_failure_link_can_pop_several_pieces():
    automaton = PieceAutomaton.from_word_pieces(
        ["a", "abcdx", "##b", "##c", "##cdy", "##dz"]
    )
    assert [*map(automaton.count, ["abcdx", "abcdy", "abcdz", "abc", "abcd", "b"])] == [
        1,
        3,
        4,
        3,
        UNKNOWN,
        UNKNOWN,
    ]


@given(PIECES, PIECES, st.data())
@settings(deadline=None, database=None, max_examples=400)
def test_count_matches_greedy_tokenization_for_any_vocabulary(
    initial_pieces, continuation_pieces, data
):
    chunks = st.sampled_from([*"abc", *sorted(initial_pieces | continuation_pieces)])
    word = "".join(data.draw(st.lists(chunks, min_size=1, max_size=5)))
    expected = count_greedy_tokens(
        "^" + word, {"^" + piece for piece in initial_pieces} | continuation_pieces
    )
    assert PieceAutomaton(initial_pieces, continuation_pieces).count(word) == expected


def test_edge_case_rows(spark):
    docs = with_clashing_columns(documents(spark, make_edge_case_rows()))
    token_counts = count_tokens(docs, PieceAutomaton.from_sentencepiece(VOCABULARY))
    assert collect_sorted_tuples(
        token_counts, "doc_id", "n_words", "n_tokens", "n_unknown"
    ) == sort_rows(expected_counts(make_edge_case_rows()))
    assert_clashing_columns_preserved(token_counts, replaced=("n_words", "n_tokens"))


def test_empty_table_and_empty_vocabulary(spark):
    assert count_tokens(documents(spark, []), PieceAutomaton(["a"], [])).count() == 0
    assert collect_sorted_tuples(
        count_tokens(documents(spark, [(1, "a b")]), PieceAutomaton([], [])),
        "n_unknown",
    ) == [(2,)]


def test_sample_documents(spark, sample_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(sample_dir, "documents")]
    assert collect_sorted_tuples(word_piece_counts(spark, sample_dir)) == sort_rows(
        expected_counts(rows)
    )
