import random
from collections import Counter

from pyspark.sql.functions import col

from lastro.llm.quality_rules import LineRules, apply_quality_rules
from lastro.llm.queries import rule_verdicts
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    assert_no_python_udfs,
    documents,
    get_final_plan,
    make_edge_case_rows,
    sort_rows,
    prose,
    collect_sorted_tuples,
    with_clashing_columns,
    words,
)
from tests.support import read_rows

METRIC_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
# Synthetic web page lines, each mapped to the rule it fails (None if it passes).
LINE_CASES = {
    "A plain sentence.": None,
    'She asked: "Why not?"': None,
    "It ended. a stray tail": None,
    "これは文です。": None,
    "It costs $5, or 10% less!": None,
    " \t": None,
    "Read our Privacy Policy.": "boilerplate",
    "The privacy policy was the subject of the trial. " * 5: None,
    "Home | News | About us.": "navigation",
    "Shop > Shoes > Boots": "navigation",
    "» Read more...": "navigation",
    "a heading without an end": "punctuation",
    "version 1.5 notes": "punctuation",
    "BUY!! NOW!! CHEAP!!": "punctuation",
    "Some### odd$$$ marks.": "punctuation",
}


def expected_metrics(doc_id, text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [*zip(*(tokens[offset:] for offset in range(8)))]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(tokens) < 20 or 100 * n_repeat_words > 30 * len(tokens)
    return (
        doc_id,
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_reports_expected_failed_rule_for_each_line(spark):
    lines = documents(spark, enumerate(LINE_CASES))
    assert (
        dict(lines.select("text", LineRules().failed_rule(col("text"))).collect())
        == LINE_CASES
    )


def test_removes_failing_lines_then_evaluates_document_by_removed_fraction(spark):
    body = prose(1, 40).replace("\n", " ")
    rows = [
        (1, f"Home | News | Shop\n{body}\n\nAll rights reserved."),
        (2, f"{body}\n{'x' * len(body)}"),
        (3, f"{body}\n{'x' * len(body)}x"),
        (4, f"\n{body}\r\n\n"),
        (5, "Too short to keep."),
        (6, None),
    ]
    columns = (
        "doc_id",
        "clean_text",
        "n_boilerplate_lines",
        "n_navigation_lines",
        "n_punctuation_lines",
        "kept",
    )
    assert collect_sorted_tuples(
        apply_quality_rules(documents(spark, rows)), *columns
    ) == [
        (1, f"{body}\n", 1, 1, 0, True),
        (2, body, 0, 0, 1, True),
        (3, body, 0, 0, 1, False),
        (4, rows[3][1], 0, 0, 0, True),
        (5, rows[4][1], 0, 0, 0, False),
        (6, "", 0, 0, 0, False),
    ]


def test_metrics_for_edge_case_and_repetitive_rows(spark):
    rng = random.Random(0)
    rows = make_edge_case_rows() + [
        (100 + n, "".join(rng.choices(["a ", "a\n", "<é> "], k=n))) for n in range(90)
    ]
    result = apply_quality_rules(with_clashing_columns(documents(spark, rows)))
    assert collect_sorted_tuples(result, *METRIC_COLUMNS) == sort_rows(
        expected_metrics(*row[:2]) for row in rows
    )
    assert_clashing_columns_preserved(result, replaced=("n_words", "kept"))


def test_filtering_long_repetitive_text_avoids_shuffle(spark):
    rejected = apply_quality_rules(
        documents(spark, [(1, "It repeats.\n" * 100_000)])
    ).where("NOT kept")
    assert collect_sorted_tuples(rejected, "n_repeat_words", "n_dup_lines") == [
        (200_000, 99_999)
    ]
    assert "Exchange" not in get_final_plan(rejected)


def test_empty_table(spark):
    assert apply_quality_rules(documents(spark, [])).count() == 0


def test_keeps_high_quality_and_rejects_low_quality_sample_documents(spark, sample_dir):
    report = rule_verdicts(spark, sample_dir)
    assert_no_python_udfs(report)
    rows = read_rows(sample_dir, "documents")
    assert collect_sorted_tuples(report, *METRIC_COLUMNS) == sort_rows(
        expected_metrics(row["doc_id"], row["text"]) for row in rows
    )
    assert report.where("base_failed AND kept").isEmpty()
    labels = {row["doc_id"]: row["quality"] for row in read_rows(sample_dir, "labels")}
    confusion_matrix = Counter(
        (labels.get(row.doc_id), row.kept)
        for row in report.where("NOT base_failed").collect()
    )
    assert (
        confusion_matrix[1, False] == 0
        and confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]
    )
