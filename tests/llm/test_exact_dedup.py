"""Tests for streaming exact deduplication across micro-batches, restarts and hash collisions."""

import hashlib
import random

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from playmart.llm import expected_sql, queries
from playmart.llm.exact_dedup import StreamingDeduplicator, find_exact_duplicates
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    collect_by_doc_id,
    corpus,
)
from tests.support import bag, write_parquet

COLUMNS = {"doc_id": "bigint", "text": "string"}


def reference_exact_dedup(texts):
    for doc_id, text in enumerate(texts):
        group_ids = [
            other_id
            for other_id, other_text in enumerate(texts)
            if (other_text or "") == (text or "")
        ]
        yield group_ids[-1], len(group_ids), doc_id == group_ids[-1]


def test_matches_reference_on_edge_case_long_and_skewed_texts(spark, no_broadcast):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS[3:],
        "One",
        "one ",
        *["hot"] * 300,
        "y" * 10**6,
        "y" * 10**6,
        "y" * 10**6 + "z",
    ]
    result_df = find_exact_duplicates(corpus(spark, texts))
    assert collect_by_doc_id(result_df, "keep_id", "group_size", "kept") == list(
        reference_exact_dedup(texts)
    )
    assert collect_by_doc_id(result_df, "digest") == [
        (hashlib.sha256((text or "").encode()).hexdigest(),) for text in texts
    ]


def test_keeps_exactly_one_of_identical_rows(spark):
    docs = corpus(spark, ["a"])
    assert bag(find_exact_duplicates(docs.union(docs)).drop("digest")) == bag(
        [(0, 0, 2, True), (0, 0, 2, False)]
    )


def test_recovers_state_after_restart_and_resolves_hash_collisions_by_content(
    spark, tmp_path, settings
):
    settings("spark.sql.shuffle.partitions", "2")
    rng = random.Random(2)
    texts = ["".join(rng.choices("ab", k=rng.randrange(4))) for _ in range(60)]
    rows = rng.sample(list(enumerate(texts)), len(texts))

    def ingest_batch(batch_id, batch_rows):
        write_parquet(
            tmp_path / "in box" / str(batch_id) / "docs.parquet", COLUMNS, batch_rows
        )
        deduplicator = StreamingDeduplicator(
            spark,
            f"{tmp_path}/in box",
            f"{tmp_path}/work",
            lambda text: F.length(text).cast("string"),
        )
        deduplicator.start().awaitTermination()
        return deduplicator

    ingest_batch(0, rows[:30])
    # Simulate a crash after the batch is written but before it is committed.
    for name in ("0", ".0.crc"):
        (tmp_path / "work" / "state" / "commits" / name).unlink()
    assert collect_by_doc_id(
        ingest_batch(1, rows[30:]).decisions(), "keep_id", "group_size", "kept"
    ) == list(reference_exact_dedup(texts))

    write_parquet(tmp_path / "in box" / "0" / "docs.parquet", COLUMNS, [])
    with pytest.raises(StreamingQueryException, match="changed or removed"):
        ingest_batch(2, [(99, "ab")])


def test_query_matches_reference_sql(spark):
    assert_matches_sql(spark, queries.exact_copies, expected_sql.EXACT_DEDUP_SQL)
