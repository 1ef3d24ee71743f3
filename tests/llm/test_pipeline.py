"""Pipeline-level tests that run every corpus query on an empty corpus."""

import random

import pytest
from playmart.llm import queries
from playmart.scratch import materialize
from tests.llm.support import CONFLICTING_COLUMN_NAMES
from tests.support import column, write_parquet

DOCUMENT_COLUMNS = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
}


def write_corpus(path, documents, labels) -> str:
    columns = {
        **DOCUMENT_COLUMNS,
        **dict.fromkeys([*CONFLICTING_COLUMN_NAMES, "odd.name"], "string"),
    }
    write_parquet(path / "documents.parquet", columns, documents)
    write_parquet(path / "labels.parquet", {"doc_id": "bigint", "toxic": "int"}, labels)
    return str(path)


@pytest.mark.parametrize(
    "query",
    [
        queries.deduplicated_lines,
        queries.exact_copies,
        queries.token_counts,
        queries.source_mix,
        queries.packed_pieces,
        queries.deduplicated_substrings,
        queries.near_copies,
        queries.quality_verdicts,
        queries.toxicity_scores,
        queries.language_model_scores,
    ],
)
def test_empty_corpus_returns_no_rows(spark, tmp_path, query):
    result_df = query(spark, write_corpus(tmp_path, [], []))
    assert result_df.columns[0] == "doc_id" and result_df.collect() == []
