"""Line deduplication using sliding windows of consecutive lines. Uses only built-in Spark functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.llm.corpus import WORD_PATTERN, select_texts
from playmart.operators.joins import skew_aware_join
from playmart.scratch import materialize, release


def remove_repeated_lines(docs: DataFrame, window_lines: int = 3) -> DataFrame:
    """Remove every window of consecutive lines that duplicates an earlier window anywhere in the corpus.

    Lines are split on ``\\n`` and matched exactly, using a 128-bit hash of the window. Lines with no
    words are skipped when building windows, and are removed only if they fall inside a removed window.
    The first occurrence of a window is the one with the lowest ``doc_id``, then the lowest line number.
    Duplicates are detected on the original input, so the lines of a first occurrence can still be
    removed as part of an overlapping duplicate window.

    A null or empty text has no lines, and a text shorter than one window is unchanged. Rows that share
    a ``doc_id`` count as one occurrence, and each gets that document's result.

    Returns:
        One row per input row, with ``doc_id``, the remaining ``text``, the input's ``n_lines``,
        ``n_removed``, and ``removed``: the merged, zero-based line ranges ``[start, end)``.
    """
    if window_lines < 1:
        raise ValueError("A window holds at least one line")
    texts = select_texts(docs)
    windows = materialize(_hash_line_windows(texts, window_lines))
    removed_ranges = materialize(_merge_window_ranges(_find_duplicate_windows(windows)))
    release(windows)

    removed_col = F.coalesce("removed", F.array()).alias("removed")
    lines_with_ranges = texts.join(removed_ranges, "doc_id", "left").select(
        "doc_id", _split_lines().alias("lines"), removed_col
    )
    retained_slices = F.zip_with(
        F.array_prepend(F.col("removed.end"), 0),
        F.array_append(F.col("removed.start"), F.size("lines")),
        lambda start, end: F.slice(
            "lines", start + 1, F.greatest(end - start, F.lit(0))
        ),
    )
    return lines_with_ranges.withColumn("kept", F.flatten(retained_slices)).select(
        "doc_id",
        F.array_join("kept", "\n").alias("text"),
        F.size("lines").cast("bigint").alias("n_lines"),
        (F.size("lines") - F.size("kept")).cast("bigint").alias("n_removed"),
        "removed",
    )


def _split_lines() -> Column:
    return F.when(F.col("text") != "", F.split("text", "\n")).otherwise(F.array())


def _hash_line_windows(texts: DataFrame, size: int) -> DataFrame:
    """Return each window's ``doc_id``, ``start`` and ``end``, and the ``high`` and ``low`` halves of its hash."""
    numbered_lines = F.transform(
        _split_lines(),
        lambda line, number: F.struct(number.alias("number"), line.alias("line")),
    )
    lines_with_words = texts.select(
        "doc_id",
        F.filter(numbered_lines, lambda entry: entry.line.rlike(WORD_PATTERN)).alias(
            "worded"
        ),
    )

    def build_window(first_entry: Column, index: Column) -> Column:
        entries = [F.get("worded", index + offset) for offset in range(size)]
        lines = [entry.line for entry in entries]
        return F.struct(
            first_entry.number.alias("start"),
            (entries[-1].number + 1).alias("end"),
            F.xxhash64(F.lit(1), *lines).alias("high"),
            F.xxhash64(F.lit(2), *lines).alias("low"),
        )

    return lines_with_words.select(
        "doc_id", F.inline(F.transform("worded", build_window))
    ).filter(F.col("end").isNotNull())


def _find_duplicate_windows(windows: DataFrame) -> DataFrame:
    """Return the windows that duplicate an earlier one. Partial aggregation reduces a hot key to one row per task."""
    location = F.struct("doc_id", "start")
    hash_stats = windows.groupBy("high", "low").agg(
        F.min(location).alias("first"), F.count("*").alias("occurrences")
    )
    duplicate_hashes = hash_stats.filter("occurrences > 1").drop("occurrences")
    return skew_aware_join(windows, duplicate_hashes, ["high", "low"], "inner").filter(
        location != F.col("first")
    )


def _merge_window_ranges(windows: DataFrame) -> DataFrame:
    """Merge each document's windows into line ranges. The collected array is bounded by the document's line count."""
    windows_by_doc = windows.groupBy("doc_id").agg(
        F.sort_array(F.collect_set(F.struct("start", "end"))).alias("sorted")
    )
    # Windows sorted by start are also sorted by end, so only adjacent windows need to be compared.
    first_windows = F.filter(
        "sorted",
        lambda window, i: F.coalesce(
            window.start > F.get("sorted", i - 1).end, F.lit(True)
        ),
    )
    last_windows = F.filter(
        "sorted",
        lambda window, i: F.coalesce(
            window.end < F.get("sorted", i + 1).start, F.lit(True)
        ),
    )
    merged_ranges = F.zip_with(
        first_windows,
        last_windows,
        lambda first, last: F.struct(first.start.alias("start"), last.end.alias("end")),
    )
    return windows_by_doc.select("doc_id", merged_ranges.alias("removed"))
