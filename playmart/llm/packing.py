"""Pack documents into training sequences, filling each with the lexical neighbours of its seed document."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.llm.bm25 import (
    INDEX_COLUMNS,
    MAX_SHARD_DOCUMENTS,
    CorpusStatistics,
    ShardIndex,
    compute_document_frequencies,
)
from playmart.llm.corpus import select_texts
from playmart.llm.neighbours import CorpusIndex
from playmart.llm.tokens import fit_encoder
from playmart.llm.words import lengths_to_offsets, concat_ranges
from playmart.llm.workers import ROW_BYTES, Columns, map_partitions, map_rows
from playmart.scratch import materialize, release
from playmart.session import eager_shuffle_cleanup, setting

SHARD_BYTES = 4 << 20
SEQUENCES_PER_CHAIN = 12
# Limits for one pass over the index. A seed whose candidates have all been used is retried in a later pass.
SEEDS_PER_PASS = 2048
CANDIDATES_PER_PASS = 1 << 22
# Smaller than a shard's index, so that a Python worker receives one shard per Arrow batch.
_ARROW_BATCH_BYTES = 1 << 20
_SHARD = "shard bigint, " + ", ".join(
    f"{name} binary" for name in ("doc_ids", "sizes", "ids", *INDEX_COLUMNS)
)
_PIECE = (
    "sequence_id bigint, offset bigint, doc_id bigint, copy int, start bigint, length bigint, doc_tokens bigint, "
    "ids binary"
)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    window: int,
    end_id: int,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Pack the token ids of all documents into sequences of ``window`` tokens, grouping related documents.

    A seed document is used as a query against the corpus-wide BM25 index, and its top unused neighbours
    fill its sequence. The document that overflows is split, and its remainder seeds the next sequence.
    Many such chains are built concurrently, so that one pass over the index serves many seeds. Once all
    documents are assigned, the chains' partial tails are concatenated, so only the last sequence needs padding.

    The search is exact, so its cost grows with the number of sequences times the number of documents.
    Texts, token ids and the index stay on the executors; the driver holds about 100 bytes per document.

    Each document ends with ``end_id``, which is the only token of a null or empty text. Rows that share a
    ``doc_id`` are packed separately, numbered by ``copy`` from 0, and are never retrieved for one another.

    Args:
        tokenizer_path: See ``tokens.count_tokens``.
        shard_bytes: Bytes of text per index shard. A task needs about 50 times this much memory.

    Returns:
        One row per piece, with its ``sequence_id``, its ``offset`` in that sequence, ``doc_id``, ``copy``,
        its ``start`` within the document's ``doc_tokens`` tokens, its ``length``, and its ``ids`` as
        little-endian unsigned 32-bit integers.
    """
    if window < 1 or not 0 < shard_bytes <= MAX_SHARD_DOCUMENTS * ROW_BYTES:
        raise ValueError(
            f"A window holds at least one id, and a shard up to {MAX_SHARD_DOCUMENTS * ROW_BYTES} bytes"
        )
    spark = docs.sparkSession
    with eager_shuffle_cleanup(spark):
        shards, corpus_stats, doc_frequencies = _build_shards(
            select_texts(docs), tokenizer_path, end_id, shard_bytes
        )
        spans, sizes, copies = _enumerate_documents(shards)
        with setting(
            spark, "spark.sql.execution.arrow.maxBytesPerBatch", str(_ARROW_BATCH_BYTES)
        ):
            chains = retrieval_chains(
                CorpusIndex(shards, spans, corpus_stats, doc_frequencies),
                sizes,
                copies,
                window,
            )
    release(doc_frequencies)
    layout = spark.sparkContext.broadcast(
        (copies, *_compute_layout(chains, sizes, window))
    )

    def split_shards(rows: Iterator[pa.StructScalar]) -> Iterator[Columns]:
        for row in rows:
            yield _split_into_pieces(
                row,
                *(values[spans[row["shard"].as_py()]] for values in layout.value),
                window,
            )

    return map_rows(shards.select("shard", "doc_ids", "ids"), split_shards, _PIECE)


def assemble_sequences(pieces: DataFrame, window: int, pad_id: int) -> DataFrame:
    """Concatenate ``pack_documents`` pieces per ``sequence_id`` into ``doc_ids``, ``length`` and padded ``ids``."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece)
    )
    padded_ids = F.rpad(token_ids, 4 * window, F.lit(pad_id.to_bytes(4, "little")))
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces, F.sum("length").alias("length")
    )
    return sequences.select(
        "sequence_id",
        F.col("pieces.doc_id").alias("doc_ids"),
        "length",
        padded_ids.alias("ids"),
    )


def retrieval_chains(
    index: CorpusIndex, sizes: np.ndarray, copies: np.ndarray, window: int
) -> list[np.ndarray]:
    """Return each chain's documents in packing order. A seed retrieves only documents with the same copy number."""
    pool = _DocumentPool(sizes, copies, window)
    num_chains = min(
        -(-int(sizes.sum()) // (window * SEQUENCES_PER_CHAIN)), SEEDS_PER_PASS
    )
    chains = [_DocumentChain() for _ in range(num_chains)]
    pending, batch_size, in_full = deque(chains), num_chains, False
    while pending := deque(chain for chain in pending if pool.give_seed(chain)):
        batch = [pending.popleft() for _ in range(min(batch_size, len(pending)))]
        num_completed, num_retried = _fill_chains(index, pool, batch, copies, in_full)
        # When neighbours are co-located in the corpus, one full search is cheaper than a truncated one plus a retry.
        in_full |= 8 * num_retried > len(batch)
        pending.extend(batch)
        # When seeds compete for the same documents, smaller batches with longer result lists make more progress.
        batch_size = (
            max(len(batch) // 2, 1)
            if 4 * num_completed < len(batch)
            else min(max(batch_size, 2 * num_completed), num_chains)
        )
    return [np.concatenate(chain.parts) for chain in chains if chain.parts]


def _fill_chains(
    index: CorpusIndex,
    pool: _DocumentPool,
    chains: list[_DocumentChain],
    copies: np.ndarray,
    in_full: bool,
) -> tuple[int, int]:
    """Fill the chains in order, and return the number of completed sequences and of retried seeds.

    Truncated result lists are refetched in full as soon as a chain needs more, so ``in_full`` affects only performance.
    """
    seeds = np.array([chain.seed for chain in chains])
    doc_groups = np.where(pool.unused, copies, -1)
    top_k = max(CANDIDATES_PER_PASS // len(seeds), 1)
    results = index.search(seeds, copies[seeds], doc_groups, top_k, in_full)
    truncated_seeds = {
        seed
        for seed, neighbours in results.items()
        if len(neighbours) < min(top_k, pool.left[copies[seed]])
    }
    num_completed, retry_seeds = 0, []
    for chain in chains:
        if chain.seed in truncated_seeds and not pool.can_finish(
            chain, results[chain.seed]
        ):
            retry_seeds = np.array(sorted(truncated_seeds & results.keys()))
            truncated_seeds = set()
            results |= index.search(retry_seeds, copies[retry_seeds], doc_groups, top_k)
        num_completed += pool.fill(chain, results.pop(chain.seed))
    return num_completed, len(retry_seeds)


@dataclass
class _DocumentChain:
    """An ordered list of documents, with the token count and seed of its current partial sequence."""

    parts: list[np.ndarray] = field(default_factory=list)
    filled: int = 0
    seed: int = -1


class _DocumentPool:
    """Tracks the documents that have not yet been assigned to a chain."""

    def __init__(self, sizes: np.ndarray, copies: np.ndarray, window: int) -> None:
        self.unused = np.ones(len(sizes), bool)
        self._sizes = sizes
        self._copies = copies
        self._window = window
        self.left = np.bincount(copies)
        self._fresh = (
            int(document)
            for document in np.argsort(copies, kind="stable")
            if self.unused[document]
        )

    def give_seed(self, chain: _DocumentChain) -> bool:
        """Ensure the chain has a seed with space after it and documents to search. Return False if the pool is empty."""
        while not (chain.filled and self.left[self._copies[chain.seed]]):
            if (seed := next(self._fresh, None)) is None:
                return False
            chain.seed = seed
            self._take(chain, np.array([seed]))
        return True

    def can_finish(self, chain: _DocumentChain, neighbours: np.ndarray) -> bool:
        """Return whether the unused neighbours have enough tokens to complete the chain's sequence."""
        return (
            self._sizes[neighbours[self.unused[neighbours]]].sum()
            >= self._window - chain.filled
        )

    def fill(self, chain: _DocumentChain, neighbours: np.ndarray) -> bool:
        """Append the top unused neighbours to the chain's sequence, and return whether they completed it."""
        neighbours = neighbours[self.unused[neighbours]]
        last_index = int(
            np.searchsorted(
                np.cumsum(self._sizes[neighbours]), self._window - chain.filled
            )
        )
        self._take(chain, neighbours[: last_index + 1].astype(np.int64))
        if last_index < len(neighbours):
            chain.seed = int(neighbours[last_index])
        return last_index < len(neighbours)

    def _take(self, chain: _DocumentChain, documents: np.ndarray) -> None:
        self.unused[documents] = False
        self.left[self._copies[chain.seed]] -= len(documents)
        chain.parts.append(documents)
        chain.filled = int(chain.filled + self._sizes[documents].sum()) % self._window


def _build_shards(
    texts: DataFrame, tokenizer_path: str, end_id: int, shard_bytes: int
) -> tuple[DataFrame, CorpusStatistics, DataFrame]:
    """Return one row per shard (documents, token ids and index), the corpus statistics and all document frequencies."""
    sc = texts.sparkSession.sparkContext
    fitted_encoder = fit_encoder(texts, tokenizer_path)
    encoder = sc.broadcast(fitted_encoder)
    pre_tokenize = fitted_encoder.vocabulary.pre_tokens
    doc_frequencies = compute_document_frequencies(texts, pre_tokenize)
    corpus_stats = sc.broadcast(CorpusStatistics.of(doc_frequencies))

    def encode_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for shard_id, batch in enumerate(
            batches, TaskContext.get().partitionId() << 32
        ):
            pre_tokens = pre_tokenize(batch["text"])
            token_ids, offsets = encoder.value.encode(pre_tokens)
            arrays = (
                batch["doc_id"].to_numpy(),
                np.diff(offsets) + 1,
                np.insert(token_ids, offsets[1:], end_id).astype("<u4"),
            )
            index = ShardIndex.of(pre_tokens, corpus_stats.value)
            yield [shard_id], *([values.tobytes()] for values in arrays), *(
                [part] for part in index.parts()
            )

    return (
        materialize(
            map_partitions(texts, encode_shards, _SHARD, shard_bytes), large_rows=True
        ),
        corpus_stats.value,
        doc_frequencies,
    )


def _enumerate_documents(
    shards: DataFrame,
) -> tuple[dict[int, slice], np.ndarray, np.ndarray]:
    """Assign corpus-wide document indices. Return each shard's range, and each document's size and copy number."""
    rows = sorted(shards.select("shard", "doc_ids", "sizes").collect())
    doc_ids, sizes = (
        np.frombuffer(b"".join(row[name] for row in rows), np.int64)
        for name in ("doc_ids", "sizes")
    )
    offsets = lengths_to_offsets(
        [len(row.sizes) // sizes.itemsize for row in rows]
    ).tolist()
    spans = {
        row.shard: slice(start, end)
        for row, start, end in zip(rows, offsets, offsets[1:])
    }
    return (
        spans,
        sizes,
        pd.Series(doc_ids).groupby(doc_ids).cumcount().to_numpy(np.int32),
    )


def _compute_layout(
    chains: list[np.ndarray], sizes: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and lengths of each document's two segments in the global token stream.

    The first segment is in the chain's full sequences and the second in its partial tail. Either may be
    empty. All tails are placed at the end of the stream.
    """
    positions, lengths = np.zeros((2, len(sizes), 2), np.int64)
    full_cursor = 0
    tail_cursor = sum(sizes[chain].sum() // window * window for chain in chains)
    for chain in chains:
        offsets = lengths_to_offsets(sizes[chain])
        full_offsets = np.minimum(offsets, offsets[-1] // window * window)
        boundaries = np.column_stack(
            [full_cursor + full_offsets, tail_cursor + offsets - full_offsets]
        )
        positions[chain], lengths[chain] = boundaries[:-1], np.diff(boundaries, axis=0)
        full_cursor, tail_cursor = boundaries[-1]
    return positions, lengths


def _split_into_pieces(
    row: pa.StructScalar,
    copies: np.ndarray,
    positions: np.ndarray,
    lengths: np.ndarray,
    window: int,
) -> Columns:
    """Split a shard's token ids into pieces at every segment and sequence boundary."""
    sizes = lengths.sum(axis=1)
    starts = positions.ravel()
    ends = (positions + lengths).ravel()
    piece_counts = np.where(
        ends > starts, (ends - 1) // window - starts // window + 1, 0
    )
    segment_indices = np.repeat(np.arange(len(piece_counts)), piece_counts)
    sequence_ids = concat_ranges(starts // window, piece_counts)
    offsets = np.maximum(starts[segment_indices] - sequence_ids * window, 0)
    boundaries = lengths_to_offsets(
        np.minimum(ends[segment_indices] - sequence_ids * window, window) - offsets
    )
    doc_indices = segment_indices // 2
    buffers = [None, pa.py_buffer(boundaries * 4), row["ids"].as_buffer()]
    return (
        sequence_ids,
        offsets,
        np.frombuffer(row["doc_ids"].as_py(), np.int64)[doc_indices],
        copies[doc_indices],
        boundaries[:-1] - lengths_to_offsets(sizes)[doc_indices],
        np.diff(boundaries),
        sizes[doc_indices],
        pa.Array.from_buffers(pa.large_binary(), len(segment_indices), buffers),
    )
