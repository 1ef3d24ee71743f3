"""Map-side tokenization with a two-tier lookup that exactly matches the tokenizer's output.

The first tier is a broadcast hash table of frequent pre-tokens. The second is a cache in each Python
worker, which falls back to the tokenizer on a miss. Encoding never shuffles pre-tokens.
"""

from __future__ import annotations

from array import array
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property, partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.llm.corpus import select_texts
from playmart.llm.vocabularies import Vocabulary, read_vocabulary
from playmart.llm.words import (
    Splitter,
    TextBatch,
    Words,
    lengths_to_offsets,
    concat_ranges,
)
from playmart.llm.workers import Columns, map_batches, map_partitions

TABLE_SIZE = 1 << 18
CACHE_SIZE = 1 << 19
MAX_CACHED_BYTES = 64
# Sampling only affects which tier serves a pre-token, never the resulting token IDs.
SAMPLE_DOCUMENTS = 20_000
SAMPLE_TASKS = 4


def count_tokens(
    docs: DataFrame, tokenizer_path: str, table_size: int = TABLE_SIZE
) -> DataFrame:
    """Count the tokens in each text, without adding special tokens, truncating or padding.

    Special token strings within a text are counted as the tokenizer library counts them. A null text has
    zero bytes and zero tokens. Rows are counted independently, so duplicate rows give duplicate results.

    Args:
        tokenizer_path: A file supported by ``vocabularies.read_vocabulary``. Only the driver reads it.
        table_size: Maximum number of pre-tokens in the broadcast table, at nine bytes each.

    Returns:
        One row per input row, with ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens``.
    """
    texts = select_texts(docs)
    count_only_encoder = replace(
        fit_encoder(texts, tokenizer_path, table_size), ids=None
    )
    encoder = docs.sparkSession.sparkContext.broadcast(count_only_encoder)

    def count_batch(batch: pa.RecordBatch) -> Columns:
        pieces = encoder.value.vocabulary.pre_tokens(batch["text"])
        return (
            batch["doc_id"],
            np.diff(pieces.texts.offsets) - 1,
            encoder.value.count(pieces),
        )

    return map_batches(
        texts, count_batch, "doc_id bigint, n_bytes bigint, n_tokens bigint"
    )


@dataclass(frozen=True)
class TwoTierEncoder:
    """A tokenizer with a lookup table of frequent pre-tokens: their hashes, token counts and flattened token IDs."""

    vocabulary: Vocabulary
    table: pd.Index
    lengths: np.ndarray
    ids: np.ndarray | None

    def count(self, pieces: Words) -> np.ndarray:
        """Return the number of tokens in each text."""
        indices, lengths, _ = self._look_up(pieces)
        return np.diff(lengths_to_offsets(lengths[indices])[pieces.firsts])

    def encode(self, pieces: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token IDs of all texts, and each text's start offset followed by the total count."""
        indices, lengths, miss_ids = self._look_up(pieces)
        piece_lengths = lengths[indices]
        ids = np.concatenate([self.ids, miss_ids])[
            concat_ranges(lengths_to_offsets(lengths)[indices], piece_lengths)
        ]
        return ids, lengths_to_offsets(piece_lengths)[pieces.firsts]

    def _look_up(self, pieces: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Look up pieces in the table, extended with this batch's misses.

        Returns each piece's entry index, the token count of every entry, and the token IDs of the misses.
        """
        indices = self.table.get_indexer(pieces.hashes)
        miss_positions = np.flatnonzero(indices < 0)
        codes, distinct_misses = _deduplicate_pieces(pieces, miss_positions)
        indices[miss_positions] = len(self.table) + codes
        lengths, ids = self._cache.encode_all(distinct_misses)
        return indices, np.concatenate([self.lengths, lengths]), ids

    @cached_property
    def _cache(self) -> _WorkerCache:
        """The per-worker cache, created lazily and kept for the lifetime of the broadcast."""
        return _WorkerCache(self.vocabulary)


def fit_encoder(
    texts: DataFrame, tokenizer_path: str, table_size: int = TABLE_SIZE
) -> TwoTierEncoder:
    """Build an encoder's lookup table from a sample of about ``SAMPLE_DOCUMENTS`` texts.

    Counting and encoding run on the executors; the driver only collects numeric arrays.
    """
    vocabulary = read_vocabulary(tokenizer_path)
    fraction = min(1.0, SAMPLE_DOCUMENTS / max(texts.count(), 1))
    sample = texts.select("text").sample(fraction, seed=0).repartition(SAMPLE_TASKS)
    count_partition = partial(
        _count_frequent_pre_tokens, pre_tokens=vocabulary.pre_tokens, size=table_size
    )
    partial_counts = map_partitions(
        sample, count_partition, "text binary, count bigint"
    )
    total_counts = partial_counts.groupBy("text").agg(F.sum("count").alias("count"))
    top_pieces = (
        total_counts.orderBy(F.desc("count"))
        .limit(table_size)
        .repartition(SAMPLE_TASKS)
    )
    encode_partition = partial(_encode_table_entries, vocabulary=vocabulary)
    entries = map_partitions(
        top_pieces, encode_partition, "hashes binary, lengths binary, ids binary"
    ).toArrow()
    buffers = (b"".join(column.to_pylist()) for column in entries.columns)
    hashes, lengths, ids = map(np.frombuffer, buffers, (np.int64, np.uint8, np.uint32))
    is_unique = ~pd.Index(hashes).duplicated(keep=False)
    return TwoTierEncoder(
        vocabulary,
        pd.Index(hashes[is_unique]),
        lengths[is_unique],
        ids[np.repeat(is_unique, lengths)],
    )


def _encode_table_entries(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary
) -> Iterator[Columns]:
    cache = _WorkerCache(vocabulary)
    for batch in batches:
        lengths, ids = cache.encode_all(batch["text"].to_pylist())
        arrays = (
            TextBatch.of(batch["text"]).whole().hashes,
            lengths.astype(np.uint8),
            ids,
        )
        yield [[values.tobytes()] for values in arrays]


def _count_frequent_pre_tokens(
    batches: Iterator[pa.RecordBatch], pre_tokens: Splitter, size: int
) -> Iterator[Columns]:
    counts: Counter[bytes] = Counter()
    for batch in batches:
        pieces = pre_tokens(batch["text"])
        codes, distinct_pieces = _deduplicate_pieces(
            pieces, np.flatnonzero(pieces.lengths <= MAX_CACHED_BYTES)
        )
        counts.update(dict(zip(distinct_pieces, np.bincount(codes).tolist())))
        if len(counts) > 2 * size:
            counts = Counter(dict(counts.most_common(size)))
    top_counts = dict(counts.most_common(size))
    yield list(top_counts), list(top_counts.values())


def _deduplicate_pieces(
    pieces: Words, indices: np.ndarray
) -> tuple[np.ndarray, list[bytes]]:
    """Dictionary-encode the pieces at ``indices``, returning their codes and the distinct pieces."""
    codes, hashes = pd.factorize(pieces.hashes[indices])
    representatives = np.empty(len(hashes), np.int64)
    representatives[codes] = indices
    return codes, pieces.texts.slices(
        pieces.starts[representatives], pieces.ends[representatives]
    )


class _WorkerCache(dict):
    """A cache from pieces to packed four-byte token IDs. Calls the tokenizer on a miss and is cleared when full."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._encode = vocabulary.load()

    def __missing__(self, piece: bytes) -> bytes:
        encoded = array("I", self._encode(piece)).tobytes()
        if len(self) >= CACHE_SIZE:
            self.clear()
        if len(piece) <= MAX_CACHED_BYTES:
            self[piece] = encoded
        return encoded

    def encode_all(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return each piece's token count and the flattened token IDs of all pieces."""
        encoded = list(map(self.__getitem__, pieces))
        return np.fromiter(map(len, encoded), np.int64) // 4, np.frombuffer(
            b"".join(encoded), np.uint32
        )
