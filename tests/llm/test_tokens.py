"""Tests for two-tier tokenization against the tokenizer library's output for the full text."""

import json
import random
from itertools import product
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from playmart.llm import queries, tokens
from playmart.llm.corpus import select_texts
from playmart.llm.tokens import TwoTierEncoder, count_tokens
from playmart.llm.vocabularies import read_vocabulary
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TOKENIZER_FILES,
    collect_by_doc_id,
    corpus,
    path_of,
    generate_text,
    read_sample_rows,
    encode_text,
)
from tests.support import get_sample_folder

EDGE_CASE_CHARS = [*" \n.,'sAJIé1<≠́̌̇ \u0085\x1cΣİǅ", *"×÷ßÉ$|="]
EDGE_CASE_CHARS += [
    "'ll",
    "<|endoftext|>",
    "<|EndOfText|>",
    "</s>",
    "  ",
    "\t",
    "▁",
    "\u2003",
    "\u3000",
    "日",
    "🎵",
]


@pytest.fixture(scope="module", params=TOKENIZER_FILES)
def tokenizer_file(request):
    return request.param


@pytest.fixture(scope="module")
def encoder(tokenizer_file):
    empty_array = np.empty(0, np.uint32)
    return TwoTierEncoder(
        read_vocabulary(path_of(tokenizer_file)),
        pd.Index([], np.int64),
        empty_array,
        empty_array,
    )


@given(
    texts=st.lists(
        st.lists(st.sampled_from(EDGE_CASE_CHARS) | st.text(max_size=2)).map("".join),
        min_size=1,
    )
)
@settings(deadline=None, database=None, max_examples=300)
def test_encoding_pre_tokens_matches_encoding_full_text(tokenizer_file, encoder, texts):
    ids, offsets = encoder.encode(encoder.vocabulary.pre_tokens(pa.array(texts)))
    expected = [encode_text(text, tokenizer_file) for text in texts]
    assert [
        doc_tokens.tolist() for doc_tokens in np.split(ids, offsets[1:-1])
    ] == expected


def test_encoding_matches_library_for_all_edge_case_character_triples(
    tokenizer_file, encoder
):
    texts = list(map("".join, product(EDGE_CASE_CHARS, repeat=3)))
    ids, _ = encoder.encode(encoder.vocabulary.pre_tokens(pa.array(texts)))
    assert ids.tolist() == [
        token for text in texts for token in encode_text(text, tokenizer_file)
    ]


@pytest.mark.parametrize("table_size", [5, 100_000])
def test_token_counts_are_independent_of_lookup_table_size(
    spark, tokenizer_file, table_size
):
    texts = [*EDGE_CASE_TEXTS, generate_text(random.Random(3), 100_000)]
    docs = corpus(spark, texts)
    counts_df = count_tokens(docs.union(docs), path_of(tokenizer_file), table_size)
    expected = [
        (len((text or "").encode()), len(encode_text(text, tokenizer_file)))
        for text in texts
    ]
    assert collect_by_doc_id(counts_df, "n_bytes", "n_tokens") == [
        row for row in expected for _ in range(2)
    ]


def test_rejects_tokenizer_whose_ids_change_when_text_is_split(tmp_path):
    config = json.loads(Path(path_of("byte_bpe_50k.json")).read_bytes())
    config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "prefixed.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="isn't supported"):
        read_vocabulary(str(tmp_path / "prefixed.json"))


def test_query_counts_tokens_in_every_sample_document_without_a_shuffle(spark):
    counts_df = queries.token_counts(spark, get_sample_folder("sf0.001"))
    expected = [
        len(encode_text(row["text"]))
        for _, row in sorted(read_sample_rows("sf0.001").items())
    ]
    assert collect_by_doc_id(counts_df, "n_tokens", "over_limit") == [
        (count, count > 2048) for count in expected
    ]
    assert "Exchange" not in counts_df._jdf.queryExecution().executedPlan().toString()


def test_frequent_pre_token_lookup_table_is_encoded_on_executors(spark, monkeypatch):
    monkeypatch.setattr(
        tokens._WorkerCache,
        "encode_all",
        lambda *_: pytest.fail("Encoded on the driver"),
    )
    texts_df = select_texts(
        corpus(spark, ["river badefigo stone", "river badefigo", "river"])
    )
    encoder = tokens.fit_encoder(texts_df, path_of(TOKENIZER_FILES[0]), table_size=2)
    entries = [
        ids.tolist() for ids in np.split(encoder.ids, np.cumsum(encoder.lengths[:-1]))
    ]
    assert sorted(entries) == sorted([encode_text("river"), encode_text("badefigo")])
