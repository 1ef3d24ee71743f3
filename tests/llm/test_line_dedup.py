"""Tests for line deduplication against a sequential reference implementation."""

import random

from playmart.llm import expected_sql, queries
from playmart.llm.line_dedup import remove_repeated_lines
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    collect_by_doc_id,
    corpus,
    words,
)


def reference_line_dedup(texts):
    seen = set()
    for text in texts:
        lines = text.split("\n") if text else []
        non_blank_indices, removed_indices = [
            i for i, line in enumerate(lines) if words(line)
        ], set()
        for window in zip(
            non_blank_indices, non_blank_indices[1:], non_blank_indices[2:]
        ):
            content = tuple(lines[i] for i in window)
            if content in seen:
                removed_indices.update(range(window[0], window[-1] + 1))
            seen.add(content)
        yield "\n".join(
            line for i, line in enumerate(lines) if i not in removed_indices
        ), len(lines), len(removed_indices)


def test_removes_later_duplicate_windows_and_merges_overlapping_ranges(spark):
    docs = corpus(spark, ["a\nb\nc\nd", "x\na\nb\n\nc\nd\ny\na\nb\nc", "a\nb"])
    assert collect_by_doc_id(
        remove_repeated_lines(docs.union(docs.filter("doc_id = 0"))), "text", "removed"
    ) == [
        ("a\nb\nc\nd", []),
        ("a\nb\nc\nd", []),
        ("x\ny", [(1, 6), (7, 10)]),
        ("a\nb", []),
    ]


def test_matches_reference_on_random_edge_case_and_long_texts(spark, no_broadcast):
    rng = random.Random(1)
    texts = [
        "\n".join(
            rng.choices(["a", "b", "ab", "c", "d ", "", " "], k=rng.randrange(12))
        )
        for _ in range(200)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *["hot\nwindow\nhere"] * 300,
        "\n".join(str(rng.randrange(70)) for _ in range(60_000)),
    ]
    assert collect_by_doc_id(
        remove_repeated_lines(corpus(spark, texts)), "text", "n_lines", "n_removed"
    ) == list(reference_line_dedup(texts))


def test_query_matches_reference_sql(spark):
    assert_matches_sql(spark, queries.deduplicated_lines, expected_sql.LINE_DEDUP_SQL)
