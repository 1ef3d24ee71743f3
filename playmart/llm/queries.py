"""Queries that run each corpus operator with production settings on all documents in a data directory."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.llm import (
    exact_dedup,
    language_model,
    line_dedup,
    mixing,
    packing,
    quality,
    simhash,
    substring_dedup,
    tokens,
    toxicity,
)
from playmart.llm.corpus import (
    get_documents_path,
    assign_fold,
    read_documents,
    read_labels,
    split_words,
)

TOKENIZER_FILE = "word_bpe_49k.json"
TOKEN_LIMIT = 2048
SEQUENCE_TOKENS, END_ID = 4096, 2
SOURCE_WEIGHTS, MAX_EPOCHS = (1, 2, 3), 3
REPEAT_WINDOW_WORDS = 35
SHINGLE_WORDS, MAX_BIT_DISTANCE = 3, 2
TOXICITY_THRESHOLD = 0.5


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with previously seen three-line windows removed."""
    return line_dedup.remove_repeated_lines(read_documents(spark, data_dir))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's canonical copy, the size of its exact-duplicate group, and the SHA-256 of its text."""
    return exact_dedup.find_exact_duplicates_in_path(
        spark, get_documents_path(data_dir)
    ).withColumnRenamed("digest", "text_sha256")


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, with an ``over_limit`` flag."""
    counts = tokens.count_tokens(
        read_documents(spark, data_dir), resolve_tokenizer_path(tokenizer_dir)
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with its source's target size and the number of words it adds to the mix (``taken``)."""
    plan = build_mix_plan(read_documents(spark, data_dir))
    return plan.selectExpr(
        "doc_id", "size", "source_size", "target", "size * repeats AS taken", "repeats"
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece in the training sequences, with a checksum of its token IDs."""
    return build_training_pieces(read_documents(spark, data_dir), tokenizer_dir).drop(
        "ids"
    )


def deduplicated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words removed by substring deduplication and the SHA-256 of the rest."""
    cleaned = substring_dedup.remove_repeated_substrings(
        read_documents(spark, data_dir), REPEAT_WINDOW_WORDS
    )
    digest = F.sha2(F.array_join(split_words("text"), " "), 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_words", "n_removed", digest)


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash and the smallest ID in its near-duplicate group."""
    groups = simhash.group_near_duplicates(
        read_documents(spark, data_dir), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and filter result, using language profiles fitted on the same corpus."""
    docs = read_documents(spark, data_dir)
    return quality.assess_quality(docs, quality.fit_language_profiles(docs))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether it was ``held_out`` from training."""
    scored = toxicity.score_toxicity(
        read_documents(spark, data_dir), train_toxicity_model(spark, data_dir)
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select(
        "doc_id", _is_holdout().alias("held_out"), "score", predicted, "passages"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under models trained on six of seven folds, with a ``held_out`` flag."""
    docs = read_documents(spark, data_dir)
    held_out = assign_fold(7) == 2
    model = language_model.fit_language_model(docs.filter(~held_out))
    train_tokens = F.lit(model.total).cast("bigint").alias("train_tokens")
    return language_model.score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on the labelled documents, holding out one of five folds for evaluation."""
    labels = read_labels(spark, data_dir).filter(~_is_holdout())
    return toxicity.fit_toxicity(read_documents(spark, data_dir), labels)


def build_mix_plan(docs: DataFrame) -> DataFrame:
    """Plan a mix of the same size as the corpus, assigning ``SOURCE_WEIGHTS`` to the sources round-robin."""
    return mixing.plan_mix(
        docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS), MAX_EPOCHS
    )


def build_training_pieces(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into sequences of ``SEQUENCE_TOKENS`` tokens and return each piece's token IDs and CRC-32."""
    pieces = packing.pack_documents(
        docs, resolve_tokenizer_path(tokenizer_dir), SEQUENCE_TOKENS, END_ID
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "copy",
        "ids",
    )


def resolve_tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the tokenizer file path. The directory defaults to the ``TOKENIZER_DIR`` environment variable."""
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(
            f"Pass the folder that holds {TOKENIZER_FILE}, or name it in TOKENIZER_DIR"
        )
    return os.path.join(directory, TOKENIZER_FILE)


def _is_holdout() -> Column:
    return assign_fold(5) == 0
