"""Document scoring with a log-bilinear language model trained on the corpus itself.

A text is tokenized into its words, with ASCII letters lowercased, followed by an end token. Tokens are
identified by 64-bit hashes. The most frequent tokens have their own embeddings. The others share the embeddings
of a tail class, chosen by word suffix, and split its probability by their add-one smoothed counts. Unseen tokens
map to one extra symbol, so probabilities sum to one over all training tokens plus one unseen token.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.llm.corpus import select_texts
from playmart.llm.frequencies import (
    PARTIAL_COUNTS_SCHEMA,
    collect_top_counts,
    sum_partial_counts,
)
from playmart.llm.log_bilinear import EMBEDDING_DIM, LogBilinear, Trainer
from playmart.llm.words import TextBatch, Words, concat_ranges
from playmart.llm.workers import Columns, to_list_array, map_batches, map_partitions
from playmart.scratch import materialize

NEURAL_VOCAB_SIZE = 8191
BROADCAST_VOCAB_SIZE = 1 << 19
ROUNDS_PER_EPOCH = 3
LEARNING_RATE = 0.1
# Must be a power of two, because a token's low bits encode its tail class.
TAIL_CLASSES = 512
_SUFFIX_BYTES = 3
_END = _UNSEEN = 0


@dataclass(frozen=True)
class SymbolTable:
    """Maps the most frequent tokens (by rank) and the tail classes to the network's symbol ids."""

    own: np.ndarray
    tail: np.ndarray

    def of(self, tokens: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        """Return each token's symbol id. ``ranks`` is -1 for unranked tokens."""
        symbols = self.tail[tokens % TAIL_CLASSES]
        in_vocab = (ranks >= 0) & (ranks < len(self.own))
        symbols[in_vocab] = self.own[ranks[in_vocab]]
        return symbols


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model: the ``count`` of every training ``token``, the top counts as a Series, and the network."""

    counts: DataFrame
    total: int
    distinct: int
    frequent: pd.Series
    symbols: SymbolTable
    network: LogBilinear


def fit_language_model(
    docs: DataFrame,
    neural_tokens: int = NEURAL_VOCAB_SIZE,
    broadcast_tokens: int = BROADCAST_VOCAB_SIZE,
    epochs: int = 1,
    seed: int = 0,
) -> LanguageModel:
    """Count the tokens in all rows and train the network on them for ``epochs`` epochs.

    Each epoch splits the documents into ``ROUNDS_PER_EPOCH`` rounds. In each round, every task trains a
    local copy of the network and Spark averages the updates. With empty input, every token has probability one.

    Args:
        neural_tokens: Number of tokens that get their own embeddings.
        broadcast_tokens: Number of token counts to broadcast; the rest are looked up with a join.
    """
    texts = select_texts(docs)
    counts = sum_partial_counts(
        map_batches(texts.select("text"), _count_tokens, PARTIAL_COUNTS_SCHEMA)
    )
    total_tokens, distinct_tokens = counts.agg(
        F.coalesce(F.sum("count"), F.lit(0)), F.count("*")
    ).first()
    top_counts = collect_top_counts(counts, broadcast_tokens)

    vocab_counts = top_counts.iloc[:neural_tokens]
    symbol_table, priors = _build_symbol_table(counts, vocab_counts)
    network = LogBilinear.untrained(priors, seed)
    for round_index in range(epochs * ROUNDS_PER_EPOCH):
        round_texts = texts.where(
            F.pmod(F.xxhash64("doc_id"), ROUNDS_PER_EPOCH)
            == round_index % ROUNDS_PER_EPOCH
        ).select("text")
        learning_rate = LEARNING_RATE / math.sqrt(round_index + 1)
        network = _train_round(
            network,
            round_texts,
            vocab_counts.index,
            symbol_table,
            learning_rate,
            seed + round_index,
        )
    return LanguageModel(
        counts, total_tokens, distinct_tokens, top_counts, symbol_table, network
    )


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Compute each full text's log10 probability under the network and under an add-one smoothed unigram model.

    Null or empty text is scored as just the end token. Rows with a duplicate ``doc_id`` each get that document's result.

    Returns:
        For each row, ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), the unigram ``base_score``
        and the network's ``score``.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (model.frequent, model.symbols, model.network)
    )
    log_total = math.log10(model.total + model.distinct + 1)

    def score_batch(batch: pa.RecordBatch) -> Columns:
        """Score a batch with non-broadcast tokens treated as unseen; also return those tokens and their lifts if seen."""
        top_counts, symbol_table, network = broadcast_model.value
        tokens, doc_indices, positions = _tokenize_batch(batch)
        ranks = top_counts.index.get_indexer(tokens)
        symbols = symbol_table.of(tokens, ranks)
        is_rare = ranks < 0
        contexts = network.contexts(symbols, positions)
        unigram_scores = (
            np.log10(np.append(top_counts.to_numpy(), 0)[ranks] + 1) - log_total
        )
        lifts = _compute_log_lifts(
            network, contexts, np.where(is_rare, _UNSEEN, symbols)
        )
        lift_deltas = (
            _compute_log_lifts(network, contexts[:, is_rare], symbols[is_rare])
            - lifts[is_rare]
        )
        sums = [
            np.bincount(doc_indices, values, len(batch))
            for values in (None, unigram_scores, unigram_scores + lifts)
        ]
        return (
            batch["doc_id"],
            *sums,
            *(
                to_list_array(doc_indices[is_rare], len(batch), values)
                for values in (tokens[is_rare], lift_deltas)
            ),
        )

    schema = "doc_id bigint, n_tokens bigint, base_score double, score double, rare array<bigint>, lift array<double>"
    partial_scores = materialize(map_batches(select_texts(docs), score_batch, schema))
    # Join skew is limited: non-broadcast tokens are rare in training, and each is joined only once per document.
    deduplicated = partial_scores.select("doc_id", "rare", "lift").dropDuplicates(
        ["doc_id", "rare"]
    )
    rare_tokens = deduplicated.select(
        "doc_id", F.inline(F.arrays_zip("rare", "lift")).alias("token", "lift")
    )
    rare_totals = rare_tokens.groupBy("doc_id", "token").agg(
        F.count("*").alias("times"), F.sum("lift").alias("lift")
    )
    known_tokens = rare_totals.join(model.counts, "token")
    gain = F.sum(F.col("times") * F.log10(F.col("count") + 1)).alias("gain")
    corrections = known_tokens.groupBy("doc_id").agg(
        F.sum("times").alias("known"), gain, F.sum("lift").alias("lift")
    )
    joined = (
        partial_scores.drop("lift")
        .withColumn("rare", F.size("rare"))
        .join(corrections, "doc_id", "left")
    )
    return joined.fillna(0, ["known", "gain", "lift"]).selectExpr(
        "doc_id",
        "n_tokens",
        "n_tokens - rare + known AS n_known",
        "base_score + gain AS base_score",
        "score + gain + lift AS score",
    )


def _build_symbol_table(
    counts: DataFrame, vocab_counts: pd.Series
) -> tuple[SymbolTable, np.ndarray]:
    """Return the symbol table and add-one priors: unseen first (shared by empty classes), then by descending prior."""
    tail_counts = np.zeros(TAIL_CLASSES, np.int64)
    for tail_class, smoothed_count in (
        counts.groupBy(F.pmod("token", TAIL_CLASSES))
        .agg(F.sum(F.col("count") + 1))
        .collect()
    ):
        tail_counts[tail_class] = smoothed_count
    np.subtract.at(
        tail_counts,
        vocab_counts.index.to_numpy() % TAIL_CLASSES,
        vocab_counts.to_numpy() + 1,
    )
    symbol_counts = np.concatenate([vocab_counts.to_numpy() + 1, tail_counts])
    order = np.argsort(-symbol_counts, kind="stable")[: np.count_nonzero(symbol_counts)]
    symbol_ids = np.full(len(symbol_counts), _UNSEEN)
    symbol_ids[order] = np.arange(len(order)) + 1
    return SymbolTable(*np.split(symbol_ids, [len(vocab_counts)])), np.append(
        1, symbol_counts[order]
    ) / (symbol_counts.sum() + 1)


def _compute_log_lifts(
    network: LogBilinear, contexts: np.ndarray, symbols: np.ndarray
) -> np.ndarray:
    """Return the log10 ratio of each symbol's probability in context to its unigram prior."""
    if not len(symbols):
        return np.empty(0)
    return (
        network.log_probabilities(contexts, symbols) / math.log(10)
        - np.log10(network.shares)[symbols]
    )


def _tokenize_batch(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a batch's tokens as a flat array, with each token's document index and position in that document."""
    words = TextBatch.of(batch["text"]).lowered().words()
    counts = words.counts + 1
    doc_indices = np.repeat(np.arange(len(batch)), counts)
    suffixes = Words(
        words.texts, np.maximum(words.starts, words.ends - _SUFFIX_BYTES), words.ends
    )
    tokens = (words.hashes & -TAIL_CLASSES) | (suffixes.hashes & (TAIL_CLASSES - 1))
    return (
        np.insert(tokens, words.firsts[1:], _END),
        doc_indices,
        concat_ranges(np.zeros_like(counts), counts),
    )


def _count_tokens(batch: pa.RecordBatch) -> Columns:
    return np.unique(_tokenize_batch(batch)[0], return_counts=True)


def _train_round(
    network: LogBilinear,
    texts: DataFrame,
    vocabulary: pd.Index,
    symbol_table: SymbolTable,
    learning_rate: float,
    seed: int,
) -> LogBilinear:
    """Train on ``texts`` and return the network updated by the mean of the per-task deltas, weighted by token count."""

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        trainer = Trainer(network, learning_rate, seed)
        num_examples = 0
        for batch in batches:
            tokens, _, positions = _tokenize_batch(batch)
            symbols = symbol_table.of(tokens, vocabulary.get_indexer(tokens))
            trainer.learn(network.contexts(symbols, positions), symbols)
            num_examples += len(symbols)
        if num_examples:
            weighted_delta = (trainer.model.weights - network.weights).astype(
                float
            ) * num_examples
            yield np.arange(len(weighted_delta)), np.full(
                len(weighted_delta), num_examples
            ), *weighted_delta.T

    dim_columns = [f"axis_{dim}" for dim in range(EMBEDDING_DIM)]
    schema = ", ".join(
        ["row int, examples bigint", *(f"{name} double" for name in dim_columns)]
    )
    sums = (
        map_partitions(texts, train_partition, schema)
        .groupBy("row")
        .sum("examples", *dim_columns)
        .toArrow()
    )
    rows, example_counts, *delta_sums = (column.to_numpy() for column in sums.columns)
    weights = network.weights.copy()
    weights[rows] += np.column_stack(delta_sums) / example_counts[:, None]
    return replace(network, weights=weights)
