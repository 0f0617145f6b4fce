"""Rule-based line and document filtering, using only DataFrame functions and no shuffle.

Each line is checked independently and removed if it fails. The document is then evaluated on the fraction of its text
that was removed. A page with a menu and a footer is kept without them, while a page with little else is rejected.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from lastro.llm.frames import with_struct_fields
from lastro.llm.words import WORD_PATTERN, extract_words

RULES = ("boilerplate", "navigation", "punctuation")

# Phrases found in legal footers, consent banners and placeholder text.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "licensed under",
    "lorem ipsum",
    "privacy policy",
    "spdx-license-identifier",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "use cookies",
    "uses cookies",
)
# Link and button labels, matched against the whole line.
NAVIGATION_LABELS = (
    "back to top",
    "click here",
    "contact us",
    "home",
    "log in",
    "menu",
    "next page",
    "previous page",
    "read more",
    "sign in",
    "sign up",
    "skip to content",
)

_SYMBOL_PATTERN = r"[#*$%&|<>]"
_MENU_SEPARATOR_PATTERN = r"[|»›•·]| [>/] "
_NOISY_PUNCTUATION_PATTERN = r"[!?#*$%&^~=]"
_SENTENCE_END_PATTERN = r"""[.!?…]["'”’)\]]*(?:\s|$)|[。！？।؟]"""
_WORD_CHAR_PATTERN = WORD_PATTERN.removesuffix("+")


@dataclass(frozen=True)
class LineRules:
    """Thresholds for the line-level and document-level quality rules. A value exactly at a threshold passes.

    - boilerplate: the line contains one of `phrases` and is at most `boilerplate_characters` long;
    - navigation: it matches one of `labels`, or has two or more menu separators and fewer than `menu_item_characters`
      characters per separator;
    - punctuation: it has no sentence terminator, or has more than three noisy punctuation marks that make up more than
      `max_mark_share` of its characters.

    A document fails if it has fewer than `min_words` words, if more than `max_repeat_percent` of its words are in
    duplicate n-grams of size `repeat_window`, or if failing lines make up more than `max_lost_share` of its characters.
    """

    phrases: tuple[str, ...] = BOILERPLATE_PHRASES
    boilerplate_characters: int = 200
    labels: tuple[str, ...] = NAVIGATION_LABELS
    menu_item_characters: int = 25
    max_mark_share: float = 0.1
    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    max_lost_share: float = 0.5

    def failed_rule(self, line: Column) -> Column:
        """Return the first rule in `RULES` that the line fails, or null. Lines without words always pass."""
        line_length = length(line)
        is_boilerplate = line.rlike(f"(?iu){_build_phrase_regex(self.phrases)}")
        is_label = line.rlike(rf"(?iu)^\W*+{_build_phrase_regex(self.labels)}\W*+$")
        is_menu = regexp_count(line, lit(_MENU_SEPARATOR_PATTERN)) > greatest(
            line_length / self.menu_item_characters, lit(1)
        )
        has_excess_punctuation = regexp_count(
            line, lit(_NOISY_PUNCTUATION_PATTERN)
        ) > greatest(line_length * self.max_mark_share, lit(3))
        return (
            when(~line.rlike(_WORD_CHAR_PATTERN), lit(None))
            .when(
                (line_length <= self.boilerplate_characters) & is_boilerplate,
                "boilerplate",
            )
            .when(is_label | is_menu, "navigation")
            .when(
                ~line.rlike(_SENTENCE_END_PATTERN) | has_excess_punctuation,
                "punctuation",
            )
        )


def apply_quality_rules(
    docs_df: DataFrame, rules: LineRules = LineRules()
) -> DataFrame:
    """Clean each `text` and flag whether it passes the rules. No rows are dropped; filter on `kept` and use `clean_text`.

    Adds the `text_statistics` fields, computed on the original text; `base_failed`, for too few words or too much
    repetition; `clean_text`; `n_<rule>_lines`, the number of lines each rule removed; `lost_share`, the fraction of
    characters removed; and `kept`.

    A text with no failing lines is unchanged. A null or empty text gets zero for all metrics and an empty `clean_text`,
    and fails. Runtime is nearly linear in text length. Each result depends only on the row's own text, so duplicate
    rows get the same result and nulls in other columns have no effect.
    """
    text = coalesce("text", lit(""))
    annotated_df = with_struct_fields(
        with_struct_fields(docs_df, text_statistics(text, rules.repeat_window)),
        _clean_lines(text, rules),
    )
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    base_failed = (col("n_words") < rules.min_words) | is_repetitive
    passes_rules = ~base_failed & (col("lost_share") <= rules.max_lost_share)
    return annotated_df.withColumns({"base_failed": base_failed, "kept": passes_rules})


def text_statistics(text: Column, ngram_size: int) -> Column:
    """Return a struct of `n_words`, `word_chars`, `n_symbols`, `n_dup_lines` and `n_repeat_words` for a non-null text.

    `n_dup_lines` counts non-blank lines that duplicate an earlier line. `n_repeat_words` counts words covered by an
    n-gram that occurs more than once in the text.
    """
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(_WORD_CHAR_PATTERN))

    def compute_statistics(words: Column) -> Column:
        columns = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(_SYMBOL_PATTERN)),
            "n_dup_lines": _evaluate_once(lines, _count_duplicates),
            "n_repeat_words": when(
                size(words) > ngram_size, _count_repeated_words(words, ngram_size)
            ).otherwise(0),
        }
        return struct(
            *(column.cast("long").alias(name) for name, column in columns.items())
        )

    return _evaluate_once(extract_words(text), compute_statistics)


def _count_repeated_words(words: Column, ngram_size: int) -> Column:
    """Count the words covered by duplicate n-grams.

    A hash check quickly rules out most texts. For the rest, the n-grams are sorted so that duplicates are adjacent.
    """
    starts = sequence(lit(0), size(words) - ngram_size)

    def get_ngram_elements(values: Column, start: Column) -> list[Column]:
        # Inside a lambda, this is cheaper than `slice`.
        return [values[start + offset] for offset in range(ngram_size)]

    def hash_ngrams(word_hashes: Column) -> Column:
        return transform(
            starts, lambda start: xxhash64(*get_ngram_elements(word_hashes, start))
        )

    def build_ngram(start: Column) -> Column:
        return struct(
            concat_ws(" ", *get_ngram_elements(words, start)).alias("text"),
            start.alias("start"),
        )

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            return (ngram["text"] == get(sorted_ngrams, index - 1)["text"]) | (
                ngram["text"] == get(sorted_ngrams, index + 1)["text"]
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(duplicate_starts: Column) -> Column:
        non_overlapping_lengths = transform(
            duplicate_starts,
            lambda start, index: least(
                get(duplicate_starts, index + 1) - start, lit(ngram_size)
            ),
        )
        return _array_sum(non_overlapping_lengths)

    ngram_hashes = _evaluate_once(
        transform(words, lambda word: xxhash64(word)), hash_ngrams
    )
    exact_count = _evaluate_once(
        _evaluate_once(
            sort_array(transform(starts, build_ngram)), find_duplicate_starts
        ),
        count_covered_words,
    )
    return when(
        _evaluate_once(ngram_hashes, _count_duplicates) > 0, exact_count
    ).otherwise(0)


def _clean_lines(text: Column, rules: LineRules) -> Column:
    def evaluate_line(line: Column) -> Column:
        return struct(
            line.alias("line"),
            length(line).alias("size"),
            rules.failed_rule(line).alias("failed"),
        )

    def summarize_lines(lines: Column) -> Column:
        def filter_by_failed_rule(rule: str | None) -> Column:
            return F.filter(lines, lambda line: line["failed"].eqNullSafe(rule))

        total_chars = _array_sum(lines["size"])
        return struct(
            concat_ws("\n", filter_by_failed_rule(None)["line"]).alias("clean_text"),
            *(
                size(filter_by_failed_rule(rule)).cast("long").alias(f"n_{rule}_lines")
                for rule in RULES
            ),
            zeroifnull(
                try_divide(
                    total_chars - _array_sum(filter_by_failed_rule(None)["size"]),
                    total_chars,
                )
            ).alias("lost_share"),
        )

    return _evaluate_once(transform(split(text, "\n"), evaluate_line), summarize_lines)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once. Spark would otherwise recompute it per element inside a lambda."""
    return transform(array(value), lambda x: func(x))[0]


def _count_duplicates(values: Column) -> Column:
    return size(values) - size(array_distinct(values))


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0), lambda acc, x: acc + x)


def _build_phrase_regex(phrases: tuple[str, ...]) -> str:
    return f"(?:{'|'.join(map(re.escape, phrases))})" if phrases else "(?!)"
