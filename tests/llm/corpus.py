"""Small test corpora. All text is synthetic, including the corrupted and abusive-looking samples."""

import random
import re
from functools import cache

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
SYLLABLES = ["ka", "lo", "mi", "ter", "an", "ção", "ul", "be", "ris", "to"]
# Column names that the operators use internally, plus two that need quoting.
CLASHING_NAMES = (
    "row new id key hash group cell salt amount before rows block owner task shard slot size copies target score "
    "words n_words n_tokens n_removed kept fingerprint component component_id is_first quality good held_out"
).split() + ["a.b", "odd `name`"]


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


@cache
def prose(seed, length):
    """Generate sentences of synthetic words, `length` words in total."""
    rng, tokens = random.Random(seed), []
    while len(tokens) < length:
        sentence = [
            "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4)))
            for _ in range(rng.randint(4, 12))
        ]
        tokens += [
            sentence[0].capitalize() + " ",
            *(word + " " for word in sentence[1:-1]),
        ]
        tokens.append(sentence[-1] + rng.choice([". ", ". ", ".\n"]))
    return "".join(tokens[:length]).rstrip(". \n") + "."


def make_junk_text(seed, length):
    """Generate text corrupted in one of four ways, selected by `seed`."""
    clean_words = words(prose(seed, length))
    corrupted_words = [
        [word.upper() + "!!" for word in clean_words],
        [word + "###" for word in clean_words],
        [word + " |" for word in clean_words],
        clean_words[:1] * length,
    ][seed % 4]
    return "\n".join(
        " ".join(corrupted_words[start : start + 20]) for start in range(0, length, 20)
    )


def make_edge_case_rows():
    """Return (doc_id, text, source) rows with nulls, empty and very long texts, and duplicate texts, passages and rows."""
    passage = prose(100, 60)
    return [
        (1, prose(1, 200), "web"),
        (2, prose(1, 200), "books"),
        (3, None, "web"),
        (4, "", None),
        (5, " \t\n\r\x0b\x0c ", "blank"),
        (6, "One", "web"),
        (7, f"{prose(7, 40)}\n{passage}\n{prose(8, 40)}", None),
        (8, f"  {passage}\t{prose(9, 30)} ", "books"),
        (9, prose(10, 30_000), "books"),
        (10, "x" * 50_000, "Ünïcode"),
        (
            11,
            "No break, é ΟΔΟΣ İ 😀 \x00 \x1c   it's 1234 <|endoftext|> ▁ end",
            "Ünïcode",
        ),
        (12, "echo " * 300, "web"),
        (13, prose(13, 80), "web"),
        (13, prose(13, 80), "web"),
        (13, prose(14, 80), "books"),
        (None, prose(15, 70), "web"),
        (None, passage, "web"),
        (-(2**63), prose(16, 50), "web"),
        (2**63 - 2, prose(16, 50), "web"),
    ]


def make_document_table(rows):
    """Build a `documents` Arrow table from (doc_id, text) or (doc_id, text, source) tuples."""
    records = [
        dict(
            zip(("doc_id", "text", "source"), row),
            n_chars=row[1] and len(row[1]) or None,
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, DOCUMENTS_SCHEMA)


def documents(spark, rows):
    return spark.createDataFrame(make_document_table(rows))


def make_labelled_rows(count):
    """Generate (doc_id, text, quality) rows, a quarter of which are low quality."""
    return [
        (
            (n, make_junk_text(n // 4, 30 + n % 90), 0)
            if n % 4 == 0
            else (n, prose(n, 5 + n % 150), 1)
        )
        for n in range(count)
    ]


def with_clashing_columns(docs):
    return docs.withColumns({name: lit(f"my {name}") for name in CLASHING_NAMES})


def assert_clashing_columns_preserved(result, replaced=()):
    """Assert that each column from `with_clashing_columns` appears once and only those in `replaced` changed."""
    table = result.toArrow()
    assert table.num_rows and len(set(table.column_names)) == table.num_columns
    for name in CLASHING_NAMES:
        assert (set(table[name].to_pylist()) == {f"my {name}"}) != (
            name in replaced
        ), name


def collect_sorted_tuples(df, *columns):
    """Collect the given columns (all by default) as tuples, sorted by value for a deterministic order."""
    table = (df.select(*columns) if columns else df).toArrow()
    return sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def sort_rows(rows):
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def run_corpus_sql(data_dir, sql):
    with duckdb.connect() as conn:
        for name in ("documents", "embeddings"):
            conn.from_arrow(pq.read_table(f"{data_dir}/{name}.parquet")).create(name)
        return conn.sql(sql).to_arrow_table()


def get_final_plan(df):
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def assert_no_python_udfs(df):
    assert not re.search("Python|Pandas|Arrow", get_final_plan(df))
