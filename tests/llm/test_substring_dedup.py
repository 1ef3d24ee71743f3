"""Tests for substring deduplication against brute-force n-gram counts."""

import random
from collections import Counter

import pytest

from playmart.llm import expected_sql, queries
from playmart.llm.substring_dedup import remove_repeated_substrings
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    collect_by_doc_id,
    corpus,
    generate_text,
    words,
)


def reference_substring_dedup(texts, size):
    tokenized_texts = [words(text) for text in texts]
    ngrams_by_doc = [
        [tuple(tokens[start : start + size]) for start in range(len(tokens) - size + 1)]
        for tokens in tokenized_texts
    ]
    ngram_counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    for tokens, ngrams in zip(tokenized_texts, ngrams_by_doc):
        starts = [
            start for start, ngram in enumerate(ngrams) if ngram_counts[ngram] > 1
        ]
        removed_indices = {i for start in starts for i in range(start, start + size)}
        yield [word for i, word in enumerate(tokens) if i not in removed_indices], len(
            tokens
        ), len(removed_indices)


def test_removes_all_occurrences_of_duplicates_and_preserves_remaining_whitespace(
    spark,
):
    docs = corpus(spark, [" x\na b  c\nd\ty é\n", "a b c d", "a b", "z z z z", "p q r"])
    assert collect_by_doc_id(
        remove_repeated_substrings(docs.union(docs.filter("doc_id = 4")), 3),
        "text",
        "removed",
    ) == [
        (" x\ny é\n", [(1, 5)]),
        ("", [(0, 4)]),
        ("a b", []),
        ("", [(0, 4)]),
        ("", [(0, 3)]),
        ("", [(0, 3)]),
    ]


@pytest.mark.parametrize(("size", "max_leaves"), [(1, 2000), (13, 3), (35, 2000)])
def test_matches_reference_regardless_of_prefix_length(
    spark, no_broadcast, size, max_leaves
):
    rng = random.Random(size)
    passage = generate_text(rng, 60).split()
    texts = [" ".join(rng.choices("ab", k=rng.randrange(90))) for _ in range(100)]
    for length in (size - 1, size, size + 1, *rng.choices(range(60), k=40)):
        texts.append(
            " ".join(
                [generate_text(rng, 20), *passage[:length], generate_text(rng, 20)]
            )
        )
    texts += [*EDGE_CASE_TEXTS, "la " * 500, generate_text(rng, 50_000)]
    actual = collect_by_doc_id(
        remove_repeated_substrings(corpus(spark, texts), size, max_leaves),
        "text",
        "n_words",
        "n_removed",
    )
    assert [(words(text), *counts) for text, *counts in actual] == list(
        reference_substring_dedup(texts, size)
    )


def test_query_matches_reference_sql(spark):
    assert_matches_sql(
        spark, queries.deduplicated_substrings, expected_sql.SUBSTRING_DEDUP_SQL
    )
