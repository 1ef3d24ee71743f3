"""Helpers for building small test corpora with edge-case rows. All texts defined here are synthetic."""

from __future__ import annotations

import random
import re
from functools import cache
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from playmart.llm.queries import TOKENIZER_FILE, resolve_tokenizer_path
from playmart.operators.frames import create_literal_df
from tests.support import get_sample_folder

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "  Two\tWORDS\n",
    "no break \x1c \x00 ÄÖ İß é J̌ ΟΔΟΣ 日本語 🎵🎵",
    "It's 3.14, isn't it?! <|endoftext|> a<|ENDOFTEXT|>b. x.,y ,z <|startoftext|>.",
    "x" * 5000,
]
# Column names that the operators use internally, added to inputs to test for name collisions.
CONFLICTING_COLUMN_NAMES = "count rank score size row lines start removed digest copy route node toxic repeats _slice".split()
TOKENIZER_FILES = [TOKENIZER_FILE, "byte_bpe_50k.json", "piece_bpe_32k.model"]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowered(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def generate_text(rng: random.Random, num_words: int, vocabulary: int = 5000) -> str:
    """Generate text in which about a third of the words are stop words and the rest are random syllables."""

    def generate_word() -> str:
        if rng.random() < 1 / 3:
            return rng.choice(["the", "the", "of", "and", "to", "in", "is"])
        return "".join(
            "ba de fi go hu ka le mi no pu".split()[int(digit)]
            for digit in str(rng.randrange(vocabulary))
        )

    return " ".join(generate_word() for _ in range(num_words))


def corpus(spark, texts, sources=None, langs=None):
    """Build a documents DataFrame with IDs from 0, plus a null-ID row and columns with conflicting names."""
    nulls = [None] * len(texts)
    rows = [
        *zip(range(len(texts)), texts, langs or nulls, sources or nulls),
        (None, "no id", "en", None),
    ]
    docs = create_literal_df(
        spark, rows, "doc_id bigint, text string, lang string, source string"
    )
    return docs.withColumns(
        dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("extra"))
    ).repartition(3)


def collect_by_doc_id(df, *columns) -> list[tuple]:
    """Collect the given columns as tuples, sorted by ``doc_id``."""
    return [
        tuple(row[1:])
        for row in sorted(
            df.select("doc_id", *columns).collect(), key=lambda row: row[0]
        )
    ]


def path_of(tokenizer_file: str) -> str:
    return str(Path(resolve_tokenizer_path()).with_name(tokenizer_file))


@cache
def library_encoder(tokenizer_file: str):
    if tokenizer_file.endswith(".model"):
        return SentencePieceProcessor(model_file=path_of(tokenizer_file)).encode
    tokenizer = Tokenizer.from_file(path_of(tokenizer_file))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def encode_text(text: str | None, tokenizer_file: str = TOKENIZER_FILE) -> list[int]:
    return library_encoder(tokenizer_file)(text or "")


def read_sample_rows(scale: str, table: str = "documents") -> dict[int, dict]:
    return {
        row["doc_id"]: row
        for row in pq.read_table(
            f"{get_sample_folder(scale)}/{table}.parquet"
        ).to_pylist()
    }


def assert_matches_sql(spark, query, sql: str) -> None:
    """Assert that the query and the reference SQL return the same columns and rows on the sample documents."""
    folder = get_sample_folder("sf0.01")
    with duckdb.connect() as connection:
        connection.read_parquet(f"{folder}/documents.parquet").create_view("documents")
        expected = connection.sql(sql).to_arrow_table().sort_by("doc_id")
    actual = query(spark, folder).toArrow().sort_by("doc_id")
    assert actual.column_names == expected.column_names
    assert actual.to_pylist() == expected.to_pylist()
