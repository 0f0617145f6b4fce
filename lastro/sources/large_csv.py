"""Parallel parsing of CSV files too large for one task, with support for multiline quoted fields.

A file is split into chunks at arbitrary line breaks, so a task cannot know whether its chunk starts inside quotes.
Each chunk's ending quote state is therefore computed for both cases, and a running aggregate over those two flags
resolves the actual state. When a record spans a boundary, only its remainder is moved, to the chunk where it starts.
"""

from __future__ import annotations

from codecs import BOM_UTF8

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    concat,
    expr,
    is_valid_utf8,
    isnull,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    when,
)

from lastro.operators.joins import lookup, measured
from lastro.operators.timeline import Timeline, max_aggregate, sum_aggregate
from lastro.sources.csv_files import (
    LATIN1,
    detect_encoding,
    ends_inside_quotes,
    first_record_bytes,
    split_rows,
    to_grids,
    strip_bom,
)
from lastro.sources.grids import FILE_COLUMNS
from lastro.storage.workspace import checkpoint

# A prime, so that records with a fixed number of lines cannot span every chunk boundary.
_LINES_PER_CHUNK = 4_099


def chunk_lines(lines: DataFrame) -> DataFrame:
    """Group the lines of a text scan into chunks.

    Expects `FILE_COLUMNS`, `size`, each line's `value` and the offset of its input split as `block`.
    """
    # A file scan yields its lines in the same order on every attempt, so these IDs are stable after executor loss.
    numbered = lines.withColumn("line", monotonically_increasing_id())
    position = expr(f"struct(block, line DIV {_LINES_PER_CHUNK} AS piece) AS position")
    text = expr(
        r"array_join(sort_array(collect_list(struct(line, value))).value, '\n') AS text"
    )
    return numbered.groupBy(*FILE_COLUMNS, "size", position).agg(text)


def chunk_file_contents(files: DataFrame, chunk_bytes: int) -> DataFrame:
    """Split `conteudo` at the first line feed in every `chunk_bytes` bytes and repartition the chunks."""
    line_feed = rf"nullif(instr(decode(substr(conteudo, start + 1, {chunk_bytes}), '{LATIN1}'), '\n'), 0)"
    offsets_sql = f"array_compact(transform(sequence(0, length(conteudo), {chunk_bytes}), start -> start + {line_feed}))"
    chunks_sql = """zip_with(array_prepend(cuts, 0), array_append(cuts, length(conteudo) + 1),
                        (before, after) -> string(substr(conteudo, before + 1, after - before - 1)))"""
    return (
        files.withColumns({"size": length("conteudo"), "conteudo": strip_bom()})
        .withColumn("cuts", expr(offsets_sql))
        .selectExpr(
            *FILE_COLUMNS, "size", f"posexplode({chunks_sql}) AS (position, text)"
        )
        .repartition("cod_arquivo", "position")
    )


def parse_large_csv_grids(chunks: DataFrame) -> DataFrame:
    """Parse CSV chunks into grids.

    Expects `FILE_COLUMNS`, the file's `size`, a `position` to order by, and complete lines as `text`. The text is
    undecoded and has no leading byte order mark (BOM), matching the output of Spark's text source.
    """
    chunks = _with_encoding(checkpoint(chunks))
    quote_prefixed_text = concat(lit('"'), "text")
    quote_flags = chunks.select(
        "cod_arquivo",
        "position",
        ends_inside_quotes(col("text")).cast("int").alias("open_if_closed"),
        ends_inside_quotes(quote_prefixed_text).cast("int").alias("open_if_open"),
        (first_record_bytes(quote_prefixed_text) - 1).alias("rest_bytes"),
        octet_length("text").alias("bytes"),
    )
    parts = _reassemble_records(
        chunks, checkpoint(_resolve_quote_state(checkpoint(quote_flags)))
    )
    parts = checkpoint(
        split_rows(parts.withColumn("conteudo", expr("binary(text)")).drop("text"))
    )

    part_stats = checkpoint(
        parts.selectExpr(
            "cod_arquivo",
            "position",
            "is_cut_off",
            "size(rows) AS row_count",
            "get(rows, 0) AS first_row",
            "array_max(transform(rows, row -> size(row))) AS most_fields",
        )
    )
    files = part_stats.groupBy("cod_arquivo").agg(
        expr("min_by(first_row, position) FILTER (WHERE row_count > 0) AS header"),
        F.max("most_fields").alias("most_fields"),
        bool_or("is_cut_off").alias("is_cut_off"),
    )
    running_counts = Timeline.of(
        part_stats, ["cod_arquivo"], ["position"], "position"
    ).running(so_far=sum_aggregate("row_count"))
    offsets = running_counts.frame().selectExpr(
        "cod_arquivo", "position", "so_far - row_count AS rows_before"
    )
    return to_grids(
        lookup(
            lookup(parts, measured(files), "cod_arquivo"),
            measured(offsets),
            "cod_arquivo",
            "position",
        )
    )


def _with_encoding(chunks: DataFrame) -> DataFrame:
    """Add the file's `encoding`, and restore the BOM in ISO-8859-1 files, where it is ordinary text."""
    # The chunks and their line feeds account for every byte of a file except the BOM, give or take a final line feed.
    had_bom = F.max("size") > F.sum(octet_length("text") + 1)
    is_utf8 = bool_and(is_valid_utf8("text"))
    files = chunks.groupBy("cod_arquivo").agg(
        detect_encoding(is_utf8).alias("encoding"),
        when(had_bom & ~is_utf8, F.min("position")).alias("mark_at"),
    )
    bom = when(col("position") == col("mark_at"), BOM_UTF8.decode()).otherwise("")
    return (
        lookup(chunks, measured(files), "cod_arquivo")
        .withColumn("text", concat(bom, "text"))
        .drop("mark_at")
    )


def _resolve_quote_state(quote_flags: DataFrame) -> DataFrame:
    """Return the chunks that start or end inside quotes, each with the number of the last `part` started by its end.

    A chunk preserves the quote state, flips it, or resets it regardless of the incoming state (an anchor). The state
    after any chunk is therefore that of the last anchor, toggled once per flip since. Every chunk `begins` a new
    part unless it lies entirely within a record that continues into the next chunk.
    """
    anchor = expr(
        "IF(open_if_closed = open_if_open, struct(position, open_if_closed - flips AS base), NULL)"
    )
    ends_in_quotes = expr("pmod(zeroifnull(anchor.base) + flips, 2) = 1")
    starts_in_quotes = expr(
        "pmod(zeroifnull(before.anchor.base) + zeroifnull(before.flips), 2) = 1"
    )
    begins_part = ~starts_in_quotes | (col("rest_bytes") <= col("bytes"))
    return (
        Timeline.of(quote_flags, ["cod_arquivo"], ["position"], "position")
        .running(flips=sum_aggregate(expr("int(open_if_closed > open_if_open)")))
        .running(anchor=max_aggregate(anchor))
        .previous("before", "anchor", "flips")
        .following("after", "position")
        .running(part=sum_aggregate(begins_part.cast("int")))
        .frame()
        .withColumns(
            {
                "starts_open": starts_in_quotes,
                "ends_open": ends_in_quotes,
                "begins": begins_part,
            }
        )
        .where("starts_open OR ends_open")
        .withColumn("is_last", isnull("after"))
        .select(
            "cod_arquivo",
            "position",
            "starts_open",
            "ends_open",
            "begins",
            "is_last",
            "rest_bytes",
            "part",
        )
    )


def _reassemble_records(chunks: DataFrame, quote_states: DataFrame) -> DataFrame:
    """Regroup chunks into parts that contain only complete records. Chunks with no split record are not shuffled."""
    columns = (*FILE_COLUMNS, "encoding", "position", "text")
    unterminated = quote_states.where("is_last AND ends_open").selectExpr(
        "cod_arquivo", "true AS is_left_open"
    )
    flagged = lookup(
        lookup(chunks, measured(unterminated), "cod_arquivo"),
        measured(quote_states),
        "cod_arquivo",
        "position",
    )
    # Skip files that end inside quotes: they are rejected anyway, and the last record could be nearly the whole file.
    needs_reassembly = expr("part IS NOT NULL AND is_left_open IS NULL")
    passthrough = flagged.where(~needs_reassembly).withColumn(
        "text", expr("IF(is_left_open, '\"', text)")
    )

    fragments_sql = """stack(2, starts_open, part - int(begins), substr(binary(text), 1, rest_bytes),
                         begins, part, substr(binary(text), IF(starts_open, rest_bytes + 2, 1)))
                AS (is_used, part, half)"""
    reassembled = (
        flagged.where(needs_reassembly)
        .selectExpr(*FILE_COLUMNS, "encoding", "position", fragments_sql)
        .where("is_used")
        .groupBy(*FILE_COLUMNS, "encoding", "part")
        .agg(
            F.min("position").alias("position"),
            expr(
                r"array_join(sort_array(collect_list(struct(position, string(half) AS text))).text, '\n') AS text"
            ),
        )
    )
    return reassembled.select(*columns).union(passthrough.select(*columns))
