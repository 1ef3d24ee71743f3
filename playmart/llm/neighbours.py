"""Top-k BM25 neighbour search for seed documents across all shards of a materialized index."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.llm.bm25 import (
    FIRST_RANK,
    INDEX_COLUMNS,
    CorpusStatistics,
    QueryIndex,
    ShardIndex,
    get_rare_terms,
    compute_rare_term_weights,
)
from playmart.llm.words import concat_ranges, mix64
from playmart.llm.workers import Columns, map_rows

# A block of seeds between these sizes is split only if the two parts' cosine similarity is below ``_ALIKE``.
_FEW_SEEDS = 128
_SEEDS_AT_ONCE = 2048
_ALIKE = 0.7
_DOCUMENTS_AT_ONCE, _SELECTIONS_AT_ONCE = 640, 512
_LISTS_AT_ONCE = 64
# Seeds are clustered into blocks using this many of the most frequent terms. This affects only performance.
_BLOCKING_TERMS, _POWER_STEPS = 1024, 8
# Unless ``in_full`` is set, a task keeps this multiple of its expected share of each result list, plus a few keys.
_SHARE_MARGIN, _SPARE_KEYS = 1.25, 48
_BARRED = np.iinfo(np.int64).max


@dataclass(frozen=True)
class CorpusIndex:
    """A materialized index for each ``shard``, with the range of corpus-wide document indices that it covers.

    Rare-term weights are not stored in the index. Each search computes them for its seeds' terms from
    ``counts``, so the index is never shuffled or rewritten.
    """

    shards: DataFrame
    spans: dict[int, slice]
    corpus: CorpusStatistics
    counts: DataFrame

    def search(
        self,
        seeds: np.ndarray,
        target_groups: np.ndarray,
        doc_groups: np.ndarray,
        top_k: int,
        in_full: bool = True,
    ) -> dict[int, np.ndarray]:
        """Return each seed's ``top_k`` documents from its target group across the whole corpus, best first.

        Ties are broken with a per-seed salt, so that identical seeds don't all compete for the same documents.

        Args:
            doc_groups: The group of each document, or -1 to exclude it from all results.
            in_full: If false, a task still scores all its documents, but keeps little more than its expected
                share of each result list. A list concentrated in a few shards is then truncated before the
                first position where a result could be missing.
        """
        sc = self.shards.sparkSession.sparkContext
        spans = self.spans
        blocks, query_broadcast = self._shared_queries(seeds, doc_groups)
        order = np.concatenate(blocks)
        seed_batches = [
            slice(start, start + _SELECTIONS_AT_ONCE)
            for start in range(0, len(seeds), _SELECTIONS_AT_ONCE)
        ]
        salts = mix64(seeds) & 0xFFFFFFFF
        group_sizes = np.bincount(doc_groups[doc_groups >= 0]).clip(1)

        def search_shards(rows: Iterator[pa.StructScalar]) -> Iterator[Columns]:
            queries, all_groups = query_broadcast.value
            collectors = [
                _TopCandidates(salts[order[batch]], target_groups[order[batch]])
                for batch in seed_batches
            ]
            seen_counts = np.zeros_like(group_sizes)
            for row in rows:
                index = ShardIndex.load(row)
                span = spans[row["shard"].as_py()]
                for doc_mask in _split_mask(all_groups[span] >= 0, _DOCUMENTS_AT_ONCE):
                    documents = span.start + np.flatnonzero(doc_mask)
                    seen_counts += np.bincount(
                        all_groups[documents], minlength=len(seen_counts)
                    )
                    task_quota = (
                        int(_SHARE_MARGIN * top_k * (seen_counts / group_sizes).max())
                        + _SPARE_KEYS
                    )
                    scores = index.among(doc_mask).scores(queries)
                    local_k = top_k if in_full else min(task_quota, top_k)
                    for batch, collector in zip(seed_batches, collectors):
                        collector.add(
                            scores[batch], documents, all_groups[documents], local_k
                        )
            for batch, collector in zip(seed_batches, collectors):
                yield order[batch], [
                    keys[keys != _BARRED].tobytes() for keys in collector.selected()
                ], collector.limits

        def merge_results(rows: Iterator[pa.StructScalar]) -> Iterator[Columns]:
            while row_batch := list(islice(rows, _LISTS_AT_ONCE)):
                seed_indices = [row["place"].as_py() for row in row_batch]
                top_keys = (
                    _merge_top_keys(row)[:top_k] ^ salts[seed_index]
                    for row, seed_index in zip(row_batch, seed_indices)
                )
                yield seeds[seed_indices], [
                    keys.astype(np.uint32).tobytes() for keys in top_keys
                ]

        task_results = map_rows(
            self._rows(), search_shards, "place int, keys binary, limit bigint"
        )
        results_by_seed = task_results.groupBy("place").agg(
            F.collect_list("keys").alias("keys"), F.min("limit").alias("limit")
        )
        merged = map_rows(
            results_by_seed.coalesce(sc.defaultParallelism),
            merge_results,
            "seed bigint, documents binary",
        )
        neighbours = _collect_arrays_by_seed(merged, np.uint32)
        query_broadcast.destroy()
        return neighbours

    def _shared_queries(
        self, seeds: np.ndarray, doc_groups: np.ndarray
    ) -> tuple[list[np.ndarray], Broadcast]:
        """Return blocks of indices into ``seeds``, and a broadcast of the block-ordered queries and document groups."""
        terms = self._terms(seeds)
        blocks = _cluster_queries(terms)
        rare_weights = compute_rare_term_weights(
            get_rare_terms(terms), self.corpus, self.counts
        )
        ordered_terms = [terms[seed_index] for seed_index in np.concatenate(blocks)]
        queries = QueryIndex.of(
            ordered_terms, list(map(len, blocks)), self.corpus, rare_weights
        )
        return blocks, self.shards.sparkSession.sparkContext.broadcast(
            (queries, doc_groups)
        )

    def _terms(self, seeds: np.ndarray) -> list[np.ndarray]:
        spans = self.spans

        def read_seed_terms(rows: Iterator[pa.StructScalar]) -> Iterator[Columns]:
            for row in rows:
                span = spans[row["shard"].as_py()]
                if len(
                    shard_seeds := seeds[(span.start <= seeds) & (seeds < span.stop)]
                ):
                    index = ShardIndex.load(row)
                    yield shard_seeds, [
                        index.terms_of(seed - span.start).tobytes()
                        for seed in shard_seeds.tolist()
                    ]

        terms_by_seed = _collect_arrays_by_seed(
            map_rows(
                self._rows().drop("impacts"),
                read_seed_terms,
                "seed bigint, terms binary",
            ),
            np.int64,
        )
        return [terms_by_seed[seed] for seed in seeds.tolist()]

    def _rows(self) -> DataFrame:
        """Coalesce the index to one partition per core, since every task emits a result list for every seed."""
        num_cores = self.shards.sparkSession.sparkContext.defaultParallelism
        return self.shards.select("shard", *INDEX_COLUMNS).coalesce(num_cores)


def _split_mask(mask: np.ndarray, max_batch_size: int) -> Iterator[np.ndarray]:
    """Split a boolean mask evenly into masks with at most ``max_batch_size`` true values each."""
    total = np.count_nonzero(mask)
    ranks = np.cumsum(mask) - 1
    num_batches = -(-total // max_batch_size)
    return (
        mask & (ranks * num_batches // total == batch_index)
        for batch_index in range(num_batches)
    )


def _cluster_queries(queries: list[np.ndarray]) -> list[np.ndarray]:
    """Cluster query indices into blocks by bisecting along the principal component of their frequent terms.

    Similar queries share more terms, so more of their scores can be computed with matrix products.
    """
    term_vectors = np.zeros((len(queries), _BLOCKING_TERMS), np.float32)
    for vector, terms in zip(term_vectors, queries):
        ranks = (
            terms[(terms >= FIRST_RANK) & (terms < FIRST_RANK + _BLOCKING_TERMS)]
            - FIRST_RANK
        )
        vector[ranks] = max(len(ranks), 1) ** -0.5
    return _split_recursively(term_vectors, np.arange(len(queries)))


def _split_recursively(
    term_vectors: np.ndarray, indices: np.ndarray
) -> list[np.ndarray]:
    if len(indices) <= min(_FEW_SEEDS, _SEEDS_AT_ONCE):
        return [indices]
    block_vectors = term_vectors[indices]
    projections = block_vectors @ block_vectors[0]
    for _ in range(_POWER_STEPS):
        projections -= projections.mean()
        projections = (
            block_vectors
            @ (projections @ block_vectors)
            / (np.linalg.norm(projections) or 1)
        )
    order = np.argsort(projections)
    min_size = max(len(indices) // 8, 1)
    split_points = np.arange(min_size, len(indices) - min_size + 1)
    prefix_sums = np.cumsum(projections[order] - projections.mean())
    clusters = np.split(
        order,
        [
            split_points[
                np.argmax(
                    prefix_sums[split_points - 1] ** 2
                    / (split_points * (len(indices) - split_points))
                )
            ]
        ],
    )
    left_sum, right_sum = (block_vectors[cluster].sum(axis=0) for cluster in clusters)
    if len(
        indices
    ) <= _SEEDS_AT_ONCE and left_sum @ right_sum >= _ALIKE * np.linalg.norm(
        left_sum
    ) * np.linalg.norm(
        right_sum
    ):
        return [indices]
    return [
        block
        for cluster in clusters
        for block in _split_recursively(term_vectors, indices[cluster])
    ]


class _TopCandidates:
    """Collects each seed's top-k sort keys within its target group. No key below a seed's ``limits`` entry is dropped.

    Non-negative floats sort in the same order as their bit patterns, so one integer encodes both score and
    document, with the best match smallest. New keys are buffered until the buffer holds 1.5 times k, which
    amortizes the cost of selection over small additions.
    """

    def __init__(self, salts: np.ndarray, target_groups: np.ndarray) -> None:
        self.limits = np.full(len(salts), _BARRED)
        self._salts = salts
        self._wanted = target_groups
        self._parts = [np.empty((len(salts), 0), np.int64)]
        self._count = 0
        self._width = 0

    def add(
        self,
        scores: np.ndarray,
        documents: np.ndarray,
        doc_groups: np.ndarray,
        top_k: int,
    ) -> None:
        """Add candidate documents, and set the number of keys to retain per seed to ``top_k``."""
        min_scores = (-(self.limits >> 32)).clip(0).astype(np.int32).view(np.float32)
        is_candidate = scores >= min_scores[:, None]
        if np.ptp(np.concatenate([doc_groups, self._wanted])):
            is_candidate &= self._wanted[:, None] == doc_groups
        if 8 * np.count_nonzero(is_candidate) > is_candidate.size:
            keys = np.where(
                is_candidate,
                _encode_sort_keys(scores, documents, self._salts[:, None]),
                _BARRED,
            )
        else:
            keys = self._few_keys(scores, documents, is_candidate)
        self._parts.append(keys)
        self._count, self._width = top_k, self._width + keys.shape[1]
        if 2 * self._width >= 3 * top_k:
            self.selected()

    def selected(self) -> np.ndarray:
        """Prune to the k smallest keys per seed and return them unsorted. Short rows are padded with ``_BARRED``."""
        keys = np.hstack(self._parts)
        if self._width > self._count:
            keys.partition(self._count, axis=1)
            self.limits, keys = (
                np.minimum(self.limits, keys[:, self._count]),
                keys[:, : self._count].copy(),
            )
        self._parts, self._width = [keys], keys.shape[1]
        return keys

    def _few_keys(
        self, scores: np.ndarray, documents: np.ndarray, is_candidate: np.ndarray
    ) -> np.ndarray:
        """Encode keys for a sparse candidate mask, and return those below the limits, left-aligned in each row."""
        columns, rows = np.divmod(np.flatnonzero(is_candidate.T), len(scores))
        candidate_keys = _encode_sort_keys(
            scores[rows, columns], documents[columns], self._salts[rows]
        )
        below_limit = candidate_keys < self.limits[rows]
        candidate_keys = candidate_keys[below_limit]
        rows = rows[below_limit].astype(np.min_scalar_type(len(scores)))
        counts = np.bincount(rows, minlength=len(scores))
        keys = np.full((len(scores), counts.max()), _BARRED)
        keys.ravel()[concat_ranges(np.arange(len(scores)) * keys.shape[1], counts)] = (
            candidate_keys[np.argsort(rows, kind="stable")]
        )
        return keys


def _encode_sort_keys(
    scores: np.ndarray, documents: np.ndarray, salts: np.ndarray
) -> np.ndarray:
    return scores.view(np.int32) * np.int64(-1 << 32) | documents ^ salts


def _merge_top_keys(row: pa.StructScalar) -> np.ndarray:
    """Merge and sort a seed's ``keys`` from all tasks, truncated at the ``limit`` below which no task dropped any."""
    keys = np.frombuffer(b"".join(row["keys"].as_py()), np.int64)
    return np.sort(keys[keys < row["limit"].as_py()])


def _collect_arrays_by_seed(df: DataFrame, dtype: type) -> dict[int, np.ndarray]:
    """Collect each seed's array as a zero-copy view, after releasing unused Arrow memory from earlier results."""
    pa.default_memory_pool().release_unused()
    seeds, arrays = df.toArrow().columns
    return {
        seed: np.frombuffer(values.as_buffer(), dtype)
        for seed, values in zip(seeds.to_pylist(), arrays)
    }
