"""Corpus-wide deduplication of line spans using sliding windows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.columns import (
    document_key,
    let,
    flatten_row_and_result,
    map_sliding_windows,
)

_WHITE_SPACE = " \t\v\f\r"


def remove_repeated_lines(docs: DataFrame, width: int = 3) -> DataFrame:
    """Remove all but the first occurrence of each window of ``width`` consecutive lines from ``text``.

    Occurrences are ordered by ``doc_id`` and then by position, so duplicates within a document are
    also removed. Lines are trimmed before comparison. Blank lines are skipped, and removed only
    inside a duplicate span. Overlapping or adjacent windows are merged into ``removed_spans``, each
    with a zero-based ``first_line`` and ``last_line`` in the original text. ``n_lines`` is the
    original line count and ``n_removed_lines`` is the number removed.

    Every row is returned. Texts that are null, empty or shorter than a window are unchanged, and
    long texts are processed in full. Null ids sort last, and ties on id are broken by a hash of the
    text. Rows with the same id and text count as one document and get the same result. Empty input
    produces empty output. Existing columns are preserved unless an added column has the same name.
    """
    if width < 1:
        raise ValueError("a window needs at least one line")
    keyed = docs.select(F.struct("*").alias("row"), document_key().alias("document"))
    joined = keyed.join(_first_occurrences(docs, width), "document", "left")
    text = F.col("row.text")
    first_starts = F.coalesce("firsts", F.array())
    return flatten_row_and_result(
        joined,
        let(
            _split_lines(text),
            lambda lines: _remove_duplicate_spans(text, lines, first_starts, width),
        ),
    )


def _first_occurrences(docs: DataFrame, width: int) -> DataFrame:
    """Return ``document, firsts``: the start offsets of windows that first occur in each document.

    All other windows are duplicates. Finding first occurrences needs only an aggregation, in which
    each task emits a frequent window once; listing the duplicates would need a join on that window.
    """

    def hash_window(lines: list[Column], start: Column) -> Column:
        # Use two hashes, because a large corpus has enough windows for a 64-bit hash to collide.
        high = F.xxhash64(*lines)
        low = F.xxhash64(F.lit(1), *lines)
        return F.struct(high.alias("high"), low.alias("low"), start.alias("start"))

    nonblank_lines = F.array_remove(
        F.transform(_split_lines(F.col("text")), _trim_line), ""
    )
    window_hashes = let(
        nonblank_lines, lambda lines: map_sliding_windows(lines, width, hash_window)
    )
    return (
        docs.select(document_key().alias("document"), "text")
        .select("document", F.inline(window_hashes))
        .groupBy("high", "low")
        .agg(F.min(F.struct("document", "start")).alias("earliest"))
        .groupBy(F.col("earliest.document").alias("document"))
        .agg(F.collect_list("earliest.start").alias("firsts"))
    )


def _remove_duplicate_spans(
    text: Column, lines: Column, first_starts: Column, width: int
) -> Column:
    def find_spans(nonblank_idx: Column) -> Column:
        duplicate_starts = F.array_except(
            map_sliding_windows(nonblank_idx, width, lambda _, start: start),
            first_starts,
        )
        return let(
            duplicate_starts, lambda starts: _merge_windows(starts, nonblank_idx, width)
        )

    def remove_spans(spans: Column) -> Column:
        removed_idx = F.flatten(
            F.transform(spans, lambda s: F.sequence(s["first_line"], s["last_line"]))
        )
        remaining_lines = F.transform(
            F.array_except(line_idx, removed_idx), lambda i: lines[i]
        )
        return F.struct(
            F.when(F.size(spans) == 0, text)
            .otherwise(F.array_join(remaining_lines, "\n"))
            .alias("text"),
            spans.alias("removed_spans"),
            F.size(lines).cast("long").alias("n_lines"),
            F.size(removed_idx).cast("long").alias("n_removed_lines"),
        )

    line_idx = F.transform(lines, lambda _, i: i)
    return let(
        let(F.filter(line_idx, lambda i: _trim_line(lines[i]) != ""), find_spans),
        remove_spans,
    )


def _merge_windows(starts: Column, nonblank_idx: Column, width: int) -> Column:
    """Merge windows at ascending ``starts`` into spans; ``nonblank_idx`` gives their line numbers."""
    first_windows = F.filter(
        starts, lambda start, i: (i == 0) | (start - F.get(starts, i - 1) > width)
    )
    last_windows = F.filter(
        starts,
        lambda start, i: (i == F.size(starts) - 1)
        | (F.get(starts, i + 1) - start > width),
    )
    return F.zip_with(
        first_windows,
        last_windows,
        lambda first, last: F.struct(
            nonblank_idx[first].alias("first_line"),
            nonblank_idx[last + width - 1].alias("last_line"),
        ),
    )


def _split_lines(text: Column) -> Column:
    return F.when(text != "", F.split(text, "\n")).otherwise(F.array())


def _trim_line(line: Column) -> Column:
    return F.btrim(line, F.lit(_WHITE_SPACE))
