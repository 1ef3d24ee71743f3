"""Tests for quality filtering: metrics against reference counts, and decisions on synthetic clean and junk text."""

import random
from collections import Counter

import numpy as np
import pytest

from playmart.llm import queries
from playmart.llm.quality import (
    assess_quality,
    fit_language_profiles,
    jensen_shannon_distance,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    corpus,
    generate_text,
    read_sample_rows,
    words,
)
from tests.support import get_sample_folder

BASE_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def base_measures(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(tokens) < 50 or 100 * n_repeat_words > 50 * len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_distance_of_equal_disjoint_overlapping_and_empty_histograms():
    distances = jensen_shannon_distance(
        np.array([[7, 0], [0, 3], [2, 2], [0, 0]]), np.array([1.0, 0.0])
    )
    assert distances == pytest.approx([0, 1, (1.5 - 0.75 * np.log2(3)) ** 0.5, 1])


def test_filters_edge_case_long_and_duplicate_documents_on_base_metrics_without_profiles(
    spark,
):
    rng = random.Random(9)
    texts = [
        "".join(rng.choices(["a", "é", "#", " ", "\n", "\r\n"], k=rng.randrange(400)))
        for _ in range(100)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 49),
        generate_text(rng, 50),
        generate_text(rng, 200_000),
    ]
    docs = corpus(spark, texts)
    expected = [
        (*metrics, not metrics[-1])
        for metrics in map(base_measures, texts)
        for _ in range(2)
    ]
    assert (
        collect_by_doc_id(
            assess_quality(docs.union(docs), fit_language_profiles(docs)),
            *BASE_METRIC_COLUMNS,
            "kept",
        )
        == expected
    )


def test_rejects_junk_even_when_it_is_a_third_of_its_language(spark):
    rng = random.Random(10)
    clean = [generate_text(rng, rng.randrange(50, 400)) for _ in range(100)]
    junk = [generate_text(rng, 200).replace(" ", "$$$ ") for _ in range(46)]
    junk += [
        generate_text(rng, 200).upper(),
        " ".join(map(str, range(200))),
        generate_text(rng, 200).replace(" ", " | "),
    ]
    junk += [
        " ".join(word for word in generate_text(rng, 600).split() if len(word) > 3)
    ]
    langs = [None, *["en"] * 148, None, "rare"]
    docs = corpus(spark, [*clean, *junk, junk[-1]], langs=langs)
    keep_flags = [
        is_kept
        for (is_kept,) in collect_by_doc_id(
            assess_quality(docs, fit_language_profiles(docs)), "kept"
        )
    ]
    assert keep_flags == [True] * 100 + [False] * 50 + [True]


def test_rejects_junk_in_rare_languages_and_keeps_clean_text_in_unknown_scripts(spark):
    rng = random.Random(20)
    english_texts = [generate_text(rng, 200) for _ in range(20)]
    text = generate_text(rng, 200)
    scripts = [
        {ord("a") + offset: ord(first_char) + offset for offset in range(26)}
        for first_char in "aàаぁ"
    ]
    clean = [text.translate(script) for script in scripts]
    junk = [
        text.replace(" ", "$$$ "),
        text.upper(),
        " ".join(map(str, range(200))),
        clean[2].replace(" ", " | "),
    ]
    docs = corpus(
        spark,
        [*english_texts, *clean, *junk],
        langs=["en"] * 20 + [f"rare{i}" for i in range(8)],
    )
    keep_flags = [
        is_kept
        for (is_kept,) in collect_by_doc_id(
            assess_quality(docs, fit_language_profiles(docs)), "kept"
        )
    ]
    assert keep_flags == [True] * 24 + [False] * 4


@pytest.mark.parametrize("broadcast_bytes", ["10m", "-1"])
def test_languages_beyond_shared_limit_use_their_own_profiles(
    spark, settings, broadcast_bytes
):
    settings("spark.sql.autoBroadcastJoinThreshold", broadcast_bytes)
    rng = random.Random(15)
    texts = ["!? " * 20 + " ".join("." * length for length in range(1, 60))]
    langs = ["marks"]
    for vowels in ("aeiou", "eioua", "iouae"):
        clean = [
            generate_text(rng, 200).translate(str.maketrans("aeiou", vowels))
            for _ in range(20)
        ]
        texts += [*clean, clean[0].replace(" ", "$$$ "), None]
        langs += [vowels] * 22
    docs = corpus(spark, texts, langs=langs)
    profiles = fit_language_profiles(docs, shared_languages=1)
    assert len(profiles.shared) == 1 and profiles.others.count() == 2
    keep_flags = [
        is_kept
        for (is_kept,) in collect_by_doc_id(assess_quality(docs, profiles), "kept")
    ]
    assert keep_flags == [False, *([True] * 20 + [False] * 2) * 3]


def test_query_agrees_with_quality_labels(spark):
    rows = read_sample_rows("sf0.01")
    labels = read_sample_rows("sf0.01", "labels")
    results = queries.quality_verdicts(spark, get_sample_folder("sf0.01")).collect()
    assert all(
        tuple(row[name] for name in BASE_METRIC_COLUMNS)
        == base_measures(rows[row.doc_id]["text"])
        for row in results
    )
    eval_rows = [row for row in results if row.doc_id in labels and not row.base_failed]
    for label in (0, 1):
        assert (
            np.mean(
                [
                    row.kept == label
                    for row in eval_rows
                    if labels[row.doc_id]["quality"] == label
                ]
            )
            > 0.95
        )
