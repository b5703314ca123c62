"""Deduplicate sequences of lines across a corpus using only built-in Spark functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    array_prepend,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    flatten,
    get,
    inline,
    length,
    lit,
    octet_length,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tracetally.llm.common.documents import (
    KEYED_ROW_BYTES,
    document_key,
    materialize_for_join,
    to_keyed_rows,
)
from tracetally.storage import create_intermediate_folder, materialize, scratch_folder

_PADDING = " \t\r"
_SPAN_BYTES = 32


def dedup_lines(docs_df: DataFrame, window_lines: int = 3) -> DataFrame:
    """Keep only the first occurrence of each window of ``window_lines`` lines in ``docs_df``.

    Lines are split on ``\\n``. Windows overlap, skip blank lines, and are compared after trimming
    spaces, tabs and carriage returns from each line. Occurrences are ordered by ``doc_id``, then
    by position. A line is removed if it falls within a later occurrence of any window.

    Returns one row per input row: ``doc_id``, the remaining ``text``, the original ``n_lines``,
    ``n_removed``, and ``removed``, the merged zero-based line spans ``(first, last)``.

    A null text stays null and has no lines; a text with fewer lines than a window is unchanged.
    Processing time is linear in text length. Null ids sort last, rows that share an id are ordered
    by a hash of their text, and rows with the same id and text get the same result. Other columns
    are ignored, and empty input produces empty output.
    """
    deduped_df = _apply_line_dedup(docs_df.select("doc_id", "text"), window_lines)
    return deduped_df.select("row.doc_id", "text", "n_lines", "n_removed", "removed")


def remove_duplicate_lines(docs_df: DataFrame, window_lines: int = 3) -> DataFrame:
    """Deduplicate texts as in :func:`dedup_lines`, dropping documents that become blank.

    All columns are preserved. If present, ``n_chars`` is recomputed for modified texts.
    """
    is_modified = size("removed") > 0
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs_df.columns:
        n_chars = length("text").cast(docs_df.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars", when(is_modified, n_chars).otherwise(col("row.n_chars"))
        )
    filtered_df = _apply_line_dedup(docs_df, window_lines).filter(
        ~is_modified | col("text").rlike(r"\S")
    )
    return filtered_df.select(row.alias("row")).select("row.*")


def _apply_line_dedup(docs_df: DataFrame, window_lines: int) -> DataFrame:
    """Return each input row as a ``row`` struct alongside its :func:`dedup_lines` results."""
    if window_lines < 1:
        raise ValueError("a window has at least one line")
    spans_df = _find_duplicate_spans(docs_df, window_lines)
    empty_spans = array().cast(spans_df.schema["removed"].dataType)
    joined_df = to_keyed_rows(docs_df).join(spans_df, "key", "left")
    joined_df = joined_df.select(
        "row", coalesce("removed", empty_spans).alias("removed")
    )
    text = col("row.text")
    removed = col("removed")
    num_newlines = octet_length(text) - octet_length(replace(text, lit("\n")))
    num_removed = aggregate(
        removed, lit(0), lambda acc, span: acc + span["last"] - span["first"] + 1
    )
    return joined_df.select(
        "row",
        when(size(removed) > 0, _remove_spans(text, removed))
        .otherwise(text)
        .alias("text"),
        coalesce(num_newlines + 1, lit(0)).alias("n_lines"),
        num_removed.alias("n_removed"),
        removed,
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    def slice_between_spans(lines: Column) -> Column:
        return zip_with(
            array_prepend(spans["last"], -1),
            array_append(spans["first"], array_size(lines)),
            lambda prev_end, next_start: F.slice(
                lines, prev_end + 2, next_start - prev_end - 1
            ),
        )

    # Bind the lines to a lambda argument so the text is split once rather than once per slice.
    return array_join(
        flatten(transform(array(split(text, "\n")), slice_between_spans)[0]), "\n"
    )


def _find_duplicate_spans(docs_df: DataFrame, window_lines: int) -> DataFrame:
    """Return the ``removed`` spans per affected document ``key``. Shuffles hashes, not text."""
    spark = docs_df.sparkSession
    with scratch_folder(spark, "line-windows") as scratch:
        windows_df = materialize(
            _hash_line_windows(docs_df, window_lines), scratch / "all"
        )
        location = struct("key", "span")
        repeated_df = (
            windows_df.groupBy("high", "low")
            .agg(F.min(location).alias("earliest"), count("*").alias("copies"))
            .filter(col("copies") > 1)
        )
        # Materialize both sides so Spark can split a skewed join key across tasks.
        repeated_df = materialize_for_join(repeated_df, scratch / "repeated")
        duplicates_df = windows_df.join(repeated_df, ["high", "low"]).filter(
            location != col("earliest")
        )
        spans_df = duplicates_df.groupBy("key").agg(
            sort_array(collect_set("span")).alias("spans")
        )
        merged_df = spans_df.select("key", _merge_spans(col("spans")).alias("removed"))
        row_bytes = KEYED_ROW_BYTES + _SPAN_BYTES * size("removed")
        return materialize_for_join(
            merged_df, create_intermediate_folder(spark, "removed-lines"), row_bytes
        )


def _hash_line_windows(docs_df: DataFrame, window_lines: int) -> DataFrame:
    """Return each window's document ``key``, line ``span`` and 128-bit hash ``(high, low)``."""

    def parse_line(line: Column, line_number: Column) -> Column:
        content = btrim(line, lit(_PADDING))
        return when(
            content != "", struct(line_number.alias("number"), content.alias("content"))
        )

    lines = col("lines")

    def hash_window(start: Column) -> Column:
        window = [lines[start + offset] for offset in range(window_lines)]
        contents = [line["content"] for line in window]
        span = struct(
            window[0]["number"].alias("first"), window[-1]["number"].alias("last")
        )
        return struct(
            xxhash64(lit(0), *contents).alias("high"),
            xxhash64(lit(1), *contents).alias("low"),
            span.alias("span"),
        )

    non_blank_lines = array_compact(transform(split("text", "\n"), parse_line))
    last_start = array_size(lines) - window_lines
    windows = when(
        last_start >= 0, transform(sequence(lit(0), last_start), hash_window)
    )
    lines_df = docs_df.select(
        document_key().alias("key"), non_blank_lines.alias("lines")
    )
    return lines_df.select("key", inline(windows))


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans. Assumes both starts and ends are in ascending order."""

    def has_gap(left: Column, right: Column) -> Column:
        return coalesce(left["last"] + 1 < right["first"], lit(True))

    start_spans = F.filter(
        spans, lambda span, index: has_gap(get(spans, index - 1), span)
    )
    end_spans = F.filter(
        spans, lambda span, index: has_gap(span, get(spans, index + 1))
    )
    return zip_with(
        start_spans,
        end_spans,
        lambda start_span, end_span: struct(
            start_span["first"].alias("first"), end_span["last"].alias("last")
        ),
    )
