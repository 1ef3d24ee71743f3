"""BM25 retrieval over a sharded corpus, using corpus-wide statistics and a per-shard index of impact scores."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import islice, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from playmart.llm.frequencies import (
    PARTIAL_COUNTS_SCHEMA,
    collect_top_counts,
    sum_partial_counts,
)
from playmart.llm.words import (
    Splitter,
    Words,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
)
from playmart.llm.workers import Columns, map_partitions

# Standard values of the BM25 parameters k1 and b.
SATURATION, LENGTH_WEIGHT = 1.2, 0.75
FREQUENT_TERMS = 1 << 16
# A posting is packed into one integer: the term hash in the high bits, the document's batch index in the low bits.
_DOCUMENT_BITS = 16
MAX_SHARD_DOCUMENTS = 1 << _DOCUMENT_BITS
# Sentinel keys, larger than any term key, for the total document count and the total token count.
_DOCUMENTS, _OCCURRENCES = 1 << 60, 1 << 61
_BATCHES_PER_COUNT = 16
# Frequent terms are encoded by rank: as two bytes in the index, and offset past all term hashes in queries.
_RANKS, FIRST_RANK = 1 << 16, 1 << 48
# Terms matching more than this fraction of a block's query-document pairs are faster to score by matrix multiplication.
_DENSE_SHARE, _MAX_DENSE_TERMS = 1 / 200, 2048
# Documents with at most this many dense terms use a separate, much narrower matrix multiplication.
_FEW_TERMS = 16
_PAIRS_AT_ONCE = 1 << 16
# Query posting lists are stored in rows of this width, because NumPy copies a short row as fast as a scalar.
_ROW_WIDTH = 8
INDEX_COLUMNS = ("lengths", "texts", "ranks", "rare", "impacts")
_INDEX_TYPES = (np.int32, np.uint16, np.uint16, np.int64, np.float32)


@dataclass(frozen=True)
class CorpusStatistics:
    """Corpus size and the document frequencies of the most frequent terms."""

    documents: int
    occurrences: int
    terms: pd.Index
    frequencies: np.ndarray

    @classmethod
    def of(cls, counts: DataFrame) -> CorpusStatistics:
        """Collect the top ``FREQUENT_TERMS`` counts from ``compute_document_frequencies``, to be sent to every task."""
        top_counts = collect_top_counts(counts, FREQUENT_TERMS)
        return cls(
            int(top_counts.get(_DOCUMENTS, 0)),
            int(top_counts.get(_OCCURRENCES, 0)),
            top_counts.index,
            top_counts.to_numpy(),
        )

    def weights(self, ranks: np.ndarray) -> np.ndarray:
        """Return IDF weights by index in ``terms``. Rare terms (-1) get 1; see ``compute_rare_term_weights``."""
        return np.where(
            ranks < 0, 1, _compute_idf(self.frequencies[ranks], self.documents)
        )


def compute_document_frequencies(texts: DataFrame, split: Splitter) -> DataFrame:
    """Materialize the document frequency (``count``) of each ``token`` from ``split``, plus the corpus totals."""
    return sum_partial_counts(
        map_partitions(
            texts.select("text"),
            partial(_count_partial_frequencies, split=split),
            PARTIAL_COUNTS_SCHEMA,
        )
    )


def compute_rare_term_weights(
    terms: np.ndarray, corpus: CorpusStatistics, counts: DataFrame
) -> pd.Series:
    """Compute each rare term's IDF weight from ``counts``. The indexed impacts don't include this factor.

    Terms that occur in only one document can't affect another document's score and are dropped. The terms are
    broadcast as a plain array, because a broadcast join would leave a hash table on the driver after every call.
    """
    broadcast_terms = counts.sparkSession.sparkContext.broadcast(terms)

    def filter_query_terms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tokens = pd.Index(broadcast_terms.value)
        return (
            batch.filter(tokens.get_indexer(batch["token"].to_numpy()) >= 0)
            for batch in batches
        )

    multi_doc_counts = counts.where("count > 1").coalesce(
        counts.sparkSession.sparkContext.defaultParallelism
    )
    matched = multi_doc_counts.mapInArrow(
        filter_query_terms, PARTIAL_COUNTS_SCHEMA
    ).toArrow()
    broadcast_terms.destroy()
    weights = pd.Series(
        _compute_idf(matched["count"].to_numpy(), corpus.documents),
        matched["token"].to_numpy(),
    )
    return weights[weights > 0]


@dataclass(frozen=True)
class _QueryBlock:
    """Term-query incidence matrix for a contiguous slice of ``queries`` and the dense ``terms`` many of them share."""

    queries: slice
    terms: np.ndarray
    has: np.ndarray

    def fill(
        self,
        scores: np.ndarray,
        offsets: np.ndarray,
        ranks: np.ndarray,
        impacts: np.ndarray,
    ) -> None:
        """Write this block's columns of ``scores``, which has one row per document's run of postings."""
        matched = np.flatnonzero(self._asked.take(ranks))
        counts = np.diff(np.searchsorted(matched, offsets))
        for doc_mask in (counts > _FEW_TERMS, (counts > 0) & (counts <= _FEW_TERMS)):
            rows = np.flatnonzero(doc_mask)
            postings = matched[doc_mask.repeat(counts)]
            term_indices = self._places.take(ranks.take(postings))
            active_terms = np.flatnonzero(np.bincount(term_indices))
            matrix = np.zeros((len(rows), len(active_terms)), np.float32)
            flat_indices = (np.arange(len(rows)) * len(active_terms)).repeat(
                counts[rows]
            ) + _places(active_terms, len(self.terms))[term_indices]
            matrix.ravel()[flat_indices] = impacts.take(postings)
            scores[rows, self.queries] = matrix @ self.has[active_terms].astype(
                np.float32
            )

    @cached_property
    def _places(self) -> np.ndarray:
        return _places(self.terms, _RANKS)

    @cached_property
    def _asked(self) -> np.ndarray:
        return self._places < len(self.terms)


@dataclass(frozen=True)
class QueryIndex:
    """Inverted index over ``size`` queries. A term's id is its rank, or ``_RANKS`` plus its index in ``rare``.

    Terms shared by many queries in a block are stored in that block's dense matrix. A term's remaining queries
    are in the rows of ``owners`` from its offset in ``starts`` to the next term's, padded with ids >= ``size``.
    """

    size: int
    rare: pd.Series
    blocks: list[_QueryBlock]
    starts: np.ndarray
    owners: np.ndarray

    @classmethod
    def of(
        cls,
        queries: list[np.ndarray],
        block_sizes: Sequence[int] = (),
        corpus: CorpusStatistics | None = None,
        rare_weights: pd.Series | None = None,
    ) -> QueryIndex:
        """Build an inverted index from queries, each given as an array of distinct terms.

        Args:
            block_sizes: Lengths of consecutive runs of similar queries. Like ``corpus``, this only affects performance.
            rare_weights: Weights of the rare terms to score. By default every rare term has weight 1.
        """
        rare_weights = (
            pd.Series(1.0, get_rare_terms(queries))
            if rare_weights is None
            else rare_weights
        )
        term_ids = [_get_term_ids(terms, rare_weights.index) for terms in queries]
        num_queries = len(queries)
        num_terms = _RANKS + len(rare_weights)
        blocks = []
        for start, end in pairwise(
            lengths_to_offsets(block_sizes or [num_queries]).tolist()
        ):
            densities = _count_queries_per_term(term_ids[start:end], num_terms)[
                :_RANKS
            ] / (end - start)
            doc_fractions = (
                corpus.frequencies / corpus.documents if corpus else densities
            )
            densities = densities[: len(doc_fractions)] * doc_fractions
            dense_terms = np.flatnonzero(densities > _DENSE_SHARE)
            dense_terms = dense_terms[
                np.argsort(-densities[dense_terms], kind="stable")[:_MAX_DENSE_TERMS]
            ]
            term_to_column = _places(dense_terms, num_terms)
            incidence = np.zeros((end - start, len(dense_terms) + 1), np.uint8)
            for query_id, row in enumerate(incidence, start):
                columns = term_to_column[term_ids[query_id]]
                row[columns], term_ids[query_id] = (
                    1,
                    term_ids[query_id][columns == len(dense_terms)],
                )
            blocks.append(
                _QueryBlock(slice(start, end), dense_terms, incidence[:, :-1].T.copy())
            )
        return cls(
            num_queries,
            rare_weights,
            blocks,
            *_build_query_postings(term_ids, num_terms),
        )

    def add_pairs(
        self,
        scores: np.ndarray,
        doc_offsets: np.ndarray,
        term_ids: np.ndarray,
        impacts: np.ndarray,
    ) -> None:
        """Add the matches not covered by the dense blocks to ``scores``, which has one row per document."""
        starts = self.starts.take(term_ids)
        counts = self.starts.take(term_ids + 1) - starts
        matched = np.flatnonzero(counts > 0)
        starts = starts.take(matched)
        counts = counts.take(matched).astype(np.int64)
        impacts = impacts.take(matched)
        pair_offsets = lengths_to_offsets(counts) * _ROW_WIDTH
        doc_offsets = np.searchsorted(matched, doc_offsets)
        row_offsets = (
            np.arange(len(scores), dtype=np.uint32) * scores.shape[1]
        ).repeat(np.diff(doc_offsets))
        chunk_bounds = [
            *np.searchsorted(
                pair_offsets, np.arange(0, pair_offsets[-1], _PAIRS_AT_ONCE)
            ),
            len(matched),
        ]
        for chunk in map(slice, chunk_bounds, chunk_bounds[1:]):
            widths = counts[chunk] * _ROW_WIDTH
            flat_indices = row_offsets[chunk].repeat(widths)
            flat_indices += self.owners.take(
                concat_ranges(starts[chunk], counts[chunk]), axis=0
            ).ravel()
            np.add.at(
                scores.ravel(),
                flat_indices.astype(np.intp),
                impacts[chunk].repeat(widths),
            )


@dataclass(frozen=True)
class ShardIndex:
    """Forward index of a shard. Postings are grouped by document, so a search only reads the documents it scores.

    The two rows of ``lengths`` hold each document's number of entries in ``ranks`` (frequent terms) and in
    ``rare`` (rare term hashes). ``impacts`` holds the BM25 impacts of the frequent terms, then of the rare terms.
    Identical documents have the same id in ``texts``.
    """

    lengths: np.ndarray
    texts: np.ndarray
    ranks: np.ndarray
    rare: np.ndarray
    impacts: np.ndarray

    @classmethod
    def of(cls, tokens: Words, corpus: CorpusStatistics) -> ShardIndex:
        """Index a batch of texts. BM25 floors weights at zero, so frequent terms with no positive weight are dropped."""
        terms, doc_indices, term_freqs = _build_postings(tokens)
        run_starts, run_lengths = find_runs(terms)
        ranks = corpus.terms.get_indexer(terms[run_starts])
        relative_lengths = tokens.counts * (
            corpus.documents / max(corpus.occurrences, 1)
        )
        length_norms = SATURATION * (
            1 - LENGTH_WEIGHT + LENGTH_WEIGHT * relative_lengths
        )
        saturated_tf = (
            term_freqs * (SATURATION + 1) / (term_freqs + length_norms[doc_indices])
        )
        impacts = (saturated_tf * corpus.weights(ranks).repeat(run_lengths)).astype(
            np.float32
        )
        ranks = ranks.repeat(run_lengths)
        posting_groups = np.flatnonzero((ranks >= 0) & (impacts > 0)), np.flatnonzero(
            ranks < 0
        )
        frequent, rare = (
            group[np.argsort(doc_indices[group].astype(np.uint16), kind="stable")]
            for group in posting_groups
        )
        lengths = np.array(
            [
                np.bincount(doc_indices[group], minlength=len(tokens.texts))
                for group in posting_groups
            ]
        )
        text_ids, _ = pd.factorize(tokens.texts.whole().hashes)
        return cls(
            lengths,
            text_ids,
            ranks[frequent],
            terms[rare],
            np.concatenate([impacts[frequent], impacts[rare]]),
        )

    @classmethod
    def load(cls, row: pa.StructScalar) -> ShardIndex:
        """Deserialize a row of ``parts``. The impacts, which are most of the data, may be omitted for ``terms_of``."""
        buffers = (
            row[name].as_buffer() if name in row else b"" for name in INDEX_COLUMNS
        )
        lengths, *arrays = map(np.frombuffer, buffers, _INDEX_TYPES)
        return cls(lengths.reshape(2, -1), *arrays)

    def parts(self) -> list[bytes]:
        """Serialize the index to one binary value for each of the ``INDEX_COLUMNS``."""
        arrays = zip(
            (self.lengths, self.texts, self.ranks, self.rare, self.impacts),
            _INDEX_TYPES,
        )
        return [values.astype(data_type).tobytes() for values, data_type in arrays]

    def among(self, doc_mask: np.ndarray) -> ShardIndex:
        """Return the index filtered to the documents in ``doc_mask``, renumbered from zero."""
        posting_mask = np.repeat(np.tile(doc_mask, 2), self.lengths.ravel())
        frequent_mask, rare_mask = np.split(posting_mask, [len(self.ranks)])
        postings = (
            self.ranks[frequent_mask],
            self.rare[rare_mask],
            self.impacts[posting_mask],
        )
        return ShardIndex(self.lengths[:, doc_mask], self.texts[doc_mask], *postings)

    def terms_of(self, doc_index: int) -> np.ndarray:
        """Return a document's distinct terms, for use as a query."""
        frequent, rare = (
            slice(offsets[doc_index], offsets[doc_index + 1])
            for offsets in self._starts
        )
        return np.concatenate(
            [self.ranks[frequent].astype(np.int64) + FIRST_RANK, self.rare[rare]]
        )

    def scores(self, queries: QueryIndex) -> np.ndarray:
        """Return the BM25 score matrix, with one row per query and one column per document."""
        ranks, (frequent_impacts, rare_impacts) = self.ranks.astype(np.int64), np.split(
            self.impacts, [len(self.ranks)]
        )
        scores = np.zeros((len(self.texts), queries.size + _ROW_WIDTH), np.float32)
        for block in queries.blocks:
            block.fill(scores, self._starts[0], ranks, frequent_impacts)
        queries.add_pairs(scores, self._starts[0], ranks, frequent_impacts)
        rare_indices = queries.rare.index.get_indexer(self.rare)
        matched = np.flatnonzero(rare_indices >= 0)
        rare_indices = rare_indices[matched]
        doc_offsets = np.searchsorted(matched, self._starts[1])
        weighted_impacts = (
            rare_impacts[matched] * queries.rare.to_numpy()[rare_indices]
        ).astype(np.float32)
        queries.add_pairs(scores, doc_offsets, _RANKS + rare_indices, weighted_impacts)
        # Rounding in matrix multiplication depends on row position, so copy scores to keep identical documents tied.
        _, first_indices, text_ids = np.unique(
            self.texts, return_index=True, return_inverse=True
        )
        duplicates = np.flatnonzero(first_indices[text_ids] != np.arange(len(text_ids)))
        scores[duplicates] = scores[first_indices[text_ids[duplicates]]]
        return scores[:, : queries.size].T

    @cached_property
    def _starts(self) -> list[np.ndarray]:
        return [lengths_to_offsets(lengths) for lengths in self.lengths]


def get_rare_terms(queries: list[np.ndarray]) -> np.ndarray:
    """Return the distinct query terms that have no frequency rank."""
    return pd.unique(np.concatenate([terms[terms < FIRST_RANK] for terms in queries]))


def _get_term_ids(terms: np.ndarray, rare_terms: pd.Index) -> np.ndarray:
    """Return the ids of a query's terms that are frequent or in ``rare_terms``."""
    rare_indices = rare_terms.get_indexer(terms[terms < FIRST_RANK])
    return np.concatenate(
        [
            terms[terms >= FIRST_RANK] - FIRST_RANK,
            _RANKS + rare_indices[rare_indices >= 0],
        ],
        dtype=np.int32,
    )


def _count_queries_per_term(queries: list[np.ndarray], num_terms: int) -> np.ndarray:
    """Count the queries that contain each term id."""
    query_counts = np.zeros(num_terms, np.int32)
    for terms in queries:
        query_counts[terms] += 1
    return query_counts


def _places(selected_ids: np.ndarray, num_ids: int) -> np.ndarray:
    """Map each id below ``num_ids`` to its index in ``selected_ids``, or to ``len(selected_ids)`` if absent."""
    lookup = np.full(num_ids, len(selected_ids), np.int32)
    lookup[selected_ids] = np.arange(len(selected_ids))
    return lookup


def _build_query_postings(
    queries: list[np.ndarray], num_terms: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each term's row offset, and the padded rows of ids of the queries that contain it."""
    row_offsets = lengths_to_offsets(
        -(-_count_queries_per_term(queries, num_terms) // _ROW_WIDTH)
    )
    padding_end = len(queries) + _ROW_WIDTH
    query_ids = np.tile(
        np.arange(len(queries), padding_end, dtype=np.min_scalar_type(padding_end)),
        row_offsets[-1],
    )
    next_slots = row_offsets * _ROW_WIDTH
    for query_id, terms in enumerate(queries):
        slots = next_slots[terms]
        query_ids[slots], next_slots[terms] = query_id, slots + 1
    return row_offsets.astype(np.int32), query_ids.reshape(-1, _ROW_WIDTH)


def _compute_idf(doc_freqs: np.ndarray, num_docs: int) -> np.ndarray:
    return np.log((num_docs - doc_freqs + 0.5) / (doc_freqs + 0.5))


def _build_postings(tokens: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the term, document index and term frequency of each distinct term-document pair, sorted by term."""
    keys = np.sort((tokens.hashes & -MAX_SHARD_DOCUMENTS) | tokens.owners)
    run_starts, term_freqs = find_runs(keys)
    postings = keys[run_starts]
    return postings >> _DOCUMENT_BITS, postings & (MAX_SHARD_DOCUMENTS - 1), term_freqs


def _count_partial_frequencies(
    batches: Iterator[pa.RecordBatch], split: Splitter
) -> Iterator[Columns]:
    """Yield document frequencies, pre-aggregated over several batches so that Spark has fewer rows to aggregate."""
    while True:
        terms, num_docs, num_tokens = [], 0, 0
        for batch in islice(batches, _BATCHES_PER_COUNT):
            tokens = split(batch["text"])
            terms.append(_build_postings(tokens)[0])
            num_docs = num_docs + len(batch)
            num_tokens = num_tokens + len(tokens)
        if not terms:
            return
        yield np.unique(np.concatenate(terms), return_counts=True)
        yield [_DOCUMENTS, _OCCURRENCES], [num_docs, num_tokens]
