"""Tests for source mixing: hand-computed per-source targets and the documents sampled to meet them."""

import random
from collections import Counter

import pytest

from playmart.llm import queries
from playmart.llm.mixing import apply_mix, assign_cyclic_weights, plan_mix
from playmart.operators.frames import create_literal_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    corpus,
    read_sample_rows,
    words,
)
from tests.support import bag, column, get_sample_folder


def weights(spark, **source_weights):
    return create_literal_df(
        spark, source_weights.items(), "source string, weight double"
    )


def test_weights_cycle_in_code_point_order_with_null_last(spark):
    docs = corpus(spark, [""] * 6, sources=["🎵", "～", "b", "B", "", "b"])
    assert dict(assign_cyclic_weights(docs, (1, 2, 3)).collect()) == {
        "": 1,
        "B": 2,
        "b": 3,
        "～": 1,
        "🎵": 2,
        None: 3,
    }


def test_redistributes_excess_until_no_source_exceeds_its_cap(
    spark, no_broadcast, settings
):
    # An even split of 1000 words is 250 each. Capping a at 30 pushes b over its cap of 300, so c and d split the rest.
    docs = corpus(
        spark, ["w w"] * 500, sources=["a"] * 5 + ["b"] * 50 + ["c"] * 100 + ["d"] * 345
    )
    plan = plan_mix(docs, weights(spark, a=1, b=1, c=1, d=1)).collect()
    assert {row.source: row.target for row in plan} == {
        "a": 30,
        "b": 300,
        "c": 335,
        "d": 335,
    }
    repeat_counts = Counter((row.source, row.repeats) for row in plan)
    assert repeat_counts == {
        ("a", 3): 5,
        ("b", 3): 50,
        ("c", 2): 67,
        ("c", 1): 33,
        ("d", 1): 167,
        ("d", 0): 178,
    }

    settings("spark.sql.shuffle.partitions", "2")
    assert bag(plan_mix(docs.coalesce(1), weights(spark, a=1, b=1, c=1, d=1))) == bag(
        plan
    )
    assert bag(plan_mix(docs, weights(spark, a=1, b=1, c=1, d=1), seed=1)) != bag(plan)


def test_excludes_unweighted_sources_even_when_all_others_are_capped(spark):
    docs = corpus(spark, ["w", "w " * 99, ""], sources=["a", "b", "c"])
    assert collect_by_doc_id(
        plan_mix(docs, weights(spark, a=1, c=1)), "target", "repeats"
    ) == [(3, 3), (0, 0), (0, 0)]


def test_mix_replicates_full_rows_for_edge_case_long_and_duplicate_documents(spark):
    texts = [*EDGE_CASE_TEXTS, "w " * 200_000]
    docs = corpus(
        spark, texts, sources=random.Random(4).choices(["a", None, ""], k=len(texts))
    )
    docs = docs.union(docs.where("doc_id = 4"))
    plan = queries.build_mix_plan(docs)
    mixed_df = apply_mix(docs, plan)
    assert dict(plan.select("doc_id", "size").collect()) == dict(
        enumerate(len(words(text)) for text in texts)
    )
    assert column(mixed_df, "doc_id") == sorted(
        row.doc_id for row in plan.collect() for _ in range(row.repeats)
    )
    assert mixed_df.dtypes == docs.dtypes and bag(mixed_df).keys() <= bag(docs).keys()


def test_query_meets_every_target_within_half_a_document(spark):
    rows = read_sample_rows("sf0.01")
    plan = queries.source_mix(spark, get_sample_folder("sf0.01")).toPandas()
    by_source = plan.groupby([rows[doc_id]["source"] for doc_id in plan["doc_id"]])
    assert (
        sorted(plan["doc_id"]) == sorted(rows)
        and (plan["taken"] <= 3 * plan["size"]).all()
    )
    assert by_source["target"].first().sum() == pytest.approx(plan["size"].sum())
    assert (
        (by_source["taken"].sum() - by_source["target"].first()).abs()
        <= by_source["size"].max() / 2
    ).all()
