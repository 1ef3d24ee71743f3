"""Input table readers and column expressions shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def get_documents_path(data_dir: str) -> str:
    """Return the path of the documents table in ``data_dir``."""
    return f"{data_dir}/documents.parquet"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: ``doc_id``, ``text``, ``lang``, ``source`` and any additional columns."""
    return spark.read.parquet(get_documents_path(data_dir))


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels for a subset of the documents: ``doc_id``, and ``quality`` and ``toxic`` as 0 or 1."""
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def select_texts(docs: DataFrame, *extra_columns: str | Column) -> DataFrame:
    """Select ``doc_id``, ``text`` and any extra columns, dropping null ids and replacing null text with ''."""
    doc_id = F.col("doc_id").cast("bigint")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.filter(doc_id.isNotNull()).select(
        doc_id.alias("doc_id"), text.alias("text"), *extra_columns
    )


def split_words(text: str | Column) -> Column:
    """Split a text into an array of words."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def assign_fold(num_folds: int) -> Column:
    """Assign each document a deterministic fold: the CRC-32 of its id as a string, modulo ``num_folds``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds


def filter_documents_by_id(docs: DataFrame, selected_ids: DataFrame) -> DataFrame:
    """Return one row of ``docs`` for each ``doc_id`` in ``selected_ids``, with its columns unchanged."""
    return (
        pack_rows_by_id(docs)
        .join(selected_ids.select("doc_id"), "doc_id", "semi")
        .select("row.*")
    )


def pack_rows_by_id(docs: DataFrame) -> DataFrame:
    """Deduplicate by ``doc_id`` and nest all columns in a ``row`` struct to avoid name collisions."""
    rows = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), F.struct("*").alias("row")
    )
    # Repartition first to avoid a map-side sort of the texts, which would remove almost no duplicates.
    return (
        rows.filter(F.col("doc_id").isNotNull())
        .repartition("doc_id")
        .dropDuplicates(["doc_id"])
    )
