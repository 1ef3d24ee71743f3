"""Tests for toxic passage detection. The insults are synthetic nonsense words."""

import random
import zlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from playmart.llm import queries
from playmart.llm.segments import Gumbel, find_maximal_segments
from playmart.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from playmart.operators.frames import create_literal_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    corpus,
    generate_text,
    read_sample_rows,
)
from tests.support import bag, get_sample_folder


def reference_max_score_spans(scores, range_start, range_end):
    spans = [
        (sum(scores[a:b]), a - b, a, b)
        for a in range(range_start, range_end)
        for b in range(a + 1, range_end + 1)
    ]
    max_score, _, start, stop = max(spans, default=(0, 0, 0, 0))
    if max_score <= 0:
        return []
    return [
        *reference_max_score_spans(scores, range_start, start),
        (start, stop, max_score),
        *reference_max_score_spans(scores, stop, range_end),
    ]


@given(st.lists(st.integers(-9, 9), max_size=25))
@settings(deadline=None, database=None, max_examples=500)
def test_maximal_segments_match_brute_force_search(scores):
    assert find_maximal_segments(scores) == reference_max_score_spans(
        scores, 0, len(scores)
    )


def test_calibration_separates_false_positives_from_true_positives():
    scores = np.array([6.0, 12.0])
    lengths = np.array([500.0, 500.0])
    distribution = Gumbel(1.0, 0.02).calibrated(
        scores, lengths, np.array([False, True]), np.array([40, 40])
    )
    benign_p_value, toxic_p_value = distribution.p_values(scores, lengths)
    assert (
        Gumbel(1.0, 0.02).p_values(scores, lengths)[0] < 0.05
        and benign_p_value > 0.9
        and toxic_p_value < 0.05
    )


def test_detects_short_toxic_passages_in_long_text_and_keeps_benign_documents(spark):
    rng = random.Random(11)
    insults = ["zorgish", "zorgling", "zorged", "skrunk"]
    toxic_texts = [
        " ".join(f"{generate_text(rng, 30)} {rng.choice(insults)}," for _ in range(3))
        for _ in range(60)
    ]
    toxic_texts += [f"{toxic_texts[0]} quokka {number}" for number in range(40)]
    labels = [(doc_id, int(doc_id < 100)) for doc_id in range(500)] + [
        (0, 0),
        (101, None),
        (102, 7),
        (None, 1),
    ]
    training_df = corpus(
        spark, toxic_texts + [generate_text(rng, 90) for _ in range(400)]
    )
    model = fit_toxicity(
        training_df, create_literal_df(spark, labels, "doc_id bigint, toxic int")
    )

    long_text = f"é {generate_text(rng, 50_000)} Zorgish, the skrunk zorged! {generate_text(rng, 50_000)} skrunk skrunk skrunk and so on"
    docs_df = corpus(
        spark,
        [
            long_text,
            "what a zorgmonger of a zorgface",
            "quokka " * 9,
            generate_text(rng, 100_000),
            *EDGE_CASE_TEXTS,
        ],
    )
    docs_df = docs_df.union(docs_df.filter("doc_id = 3"))
    scored_rows = collect_by_doc_id(score_toxicity(docs_df, model), "score", "passages")
    assert [score >= 0.5 for score, _ in scored_rows] == [True] * 2 + [False] * (
        3 + len(EDGE_CASE_TEXTS)
    )
    assert all(0 <= score <= 1 for score, _ in scored_rows)
    detected_passages = [
        long_text.encode()[passage.start : passage.end] for passage in scored_rows[0][1]
    ]
    assert detected_passages == [b"Zorgish, the skrunk zorged", b"skrunk skrunk skrunk"]
    assert bag(drop_toxic(docs_df, model)) == bag(docs_df.filter("doc_id > 1"))


def test_query_is_accurate_on_held_out_documents(spark):
    labels = read_sample_rows("sf0.1", "labels")
    scored_rows = queries.toxicity_scores(spark, get_sample_folder("sf0.1")).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in scored_rows
    )
    held_out = [
        (labels[row.doc_id]["toxic"], row.predicted)
        for row in scored_rows
        if row.held_out and row.doc_id in labels
    ]
    assert np.mean([predicted for toxic, predicted in held_out if toxic]) > 0.9
    assert np.mean([predicted for toxic, predicted in held_out if not toxic]) < 0.01
