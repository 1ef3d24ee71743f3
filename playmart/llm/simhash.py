"""Near-duplicate detection using SimHash and the pigeonhole search of Manku, Jain and Das Sarma (2007)."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.llm.corpus import filter_documents_by_id, select_texts
from playmart.llm.words import TextBatch, concat_ranges
from playmart.llm.workers import Columns, map_batches
from playmart.operators.components import connected_components
from playmart.operators.frames import union_all
from playmart.operators.joins import skew_aware_join
from playmart.scratch import materialize, release

HASH_SEED = 42
MAX_BUCKET = 256
LINKS_PER_TASK = 1_000_000
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    max_bucket_size: int = MAX_BUCKET,
) -> DataFrame:
    """Group documents into connected components of similar fingerprints. The search finds every matching pair.

    Texts with no words have fingerprint zero and are matched like any other text. Rows with a duplicate
    ``doc_id`` each get that document's result.

    Args:
        max_distance: Maximum Hamming distance between two matching fingerprints.
        max_bucket_size: Maximum number of fingerprints compared pairwise; larger buckets are split.

    Returns:
        One row per input row with ``doc_id``, the 64-bit ``fingerprint``, and ``component_id``
        (the smallest ``doc_id`` in the group).
    """
    fingerprints = materialize(compute_fingerprints(docs, shingle_words))
    nodes = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    )
    components = connected_components(
        _contract_edges(find_close_pairs(nodes, max_distance, max_bucket_size))
    )
    groups = nodes.join(components, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id")
    )
    return skew_aware_join(fingerprints, groups, ["fingerprint"], "inner").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep only the row with the smallest ``doc_id`` in each near-duplicate group."""
    return filter_documents_by_id(
        docs,
        group_near_duplicates(docs, shingle_words, max_distance).filter(
            "doc_id = component_id"
        ),
    )


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return each row's ``doc_id`` and ``fingerprint``, the bitwise strict majority of its shingles' XXH64 hashes.

    Shingles are consecutive words joined by spaces, with ASCII letters lowercased. Repeated shingles count
    every time. A text with fewer than ``shingle_words`` words forms a single shingle.
    """
    if shingle_words < 1:
        raise ValueError("A shingle holds at least one word")
    fingerprint_fn = partial(_fingerprint_batch, shingle_words=shingle_words)
    return map_batches(
        select_texts(docs), fingerprint_fn, "doc_id bigint, fingerprint bigint"
    )


def find_close_pairs(
    nodes: DataFrame, max_distance: int, max_bucket_size: int = MAX_BUCKET
) -> DataFrame:
    """Return each pair of nodes within Hamming distance ``max_distance`` once, as ``source`` and ``target``.

    The input has ``node`` and a unique ``fingerprint``. When split into ``max_distance + 2`` blocks, matching
    fingerprints agree on at least two, so they share a bucket in some hash table keyed by two blocks.
    Oversized buckets are not joined. Their remaining bits are split recursively until all buckets are small.
    """
    bucket_cols, tables, pair_dfs, intermediates = (
        ["table", "key"],
        [_BucketingScheme(free=-1)],
        [],
        [],
    )
    pending = nodes.withColumn("parent", F.lit(0))
    tables_to_split = [0]
    while tables_to_split:
        # The number of tables depends on the distance and the split depth, not on the data size.
        cases = []
        for parent in tables_to_split:
            child_tables = tables[parent].refinements(max_distance)
            tables_sql = ", ".join(
                table.as_sql(table_id)
                for table_id, table in enumerate(child_tables, start=len(tables))
            )
            cases.append(f"WHEN {parent} THEN array({tables_sql})")
            tables += child_tables
        bucketed = pending.selectExpr(
            "node", "fingerprint", f"inline(CASE parent {' '.join(cases)} END)"
        ).selectExpr(
            "table", "fingerprint & ~free AS key", "node", "fingerprint", "must_differ"
        )
        bucket_sizes = bucketed.groupBy(*bucket_cols).count()
        oversized = materialize(
            bucket_sizes.filter(
                F.col("count") > max(max_bucket_size, 2**max_distance)
            ).select(*bucket_cols)
        )
        tables_to_split = sorted(
            table for (table,) in oversized.select("table").distinct().collect()
        )
        small_buckets = (
            skew_aware_join(bucketed, oversized, bucket_cols, "anti")
            if tables_to_split
            else bucketed
        )
        pair_dfs.append(
            materialize(_verify_candidate_pairs(small_buckets, max_distance))
        )
        intermediates.append(oversized)
        if tables_to_split:
            pending = skew_aware_join(
                bucketed, oversized, bucket_cols, "semi"
            ).selectExpr("node", "fingerprint", "table AS parent")
            intermediates.append(pending := materialize(pending))
    release(*intermediates)
    return union_all(pair_dfs)


@dataclass(frozen=True)
class _BucketingScheme:
    """A hash table definition that buckets fingerprints by all bits outside the ``free`` mask.

    A pair that collides in several tables is emitted only by the first, where it differs in every ``must_differ`` mask.
    """

    free: int
    must_differ: tuple[int, ...] = ()

    def as_sql(self, table_id: int) -> str:
        """Render this scheme as a SQL struct literal with the given table ID."""
        masks = f"cast(array({', '.join(f'{mask}L' for mask in self.must_differ)}) AS array<bigint>)"
        return f"named_struct('table', {table_id}, 'free', {self.free}L, 'must_differ', {masks})"

    def refinements(self, max_distance: int) -> list[_BucketingScheme]:
        """Return child schemes with fewer free bits that together cover all of this scheme's matching pairs."""
        bits = [
            bit
            for bit in (*(1 << position for position in range(63)), -(1 << 63))
            if bit & self.free
        ]
        blocks = [
            sum(bits[offset :: max_distance + 2]) for offset in range(max_distance + 2)
        ]
        return [
            _BucketingScheme(
                sum(blocks[block_idx] for block_idx in free_blocks),
                (
                    *self.must_differ,
                    *(
                        blocks[block_idx]
                        for position, block_idx in enumerate(free_blocks)
                        if block_idx != position
                    ),
                ),
            )
            for free_blocks in combinations(range(len(blocks)), max_distance)
        ]


def _verify_candidate_pairs(bucketed: DataFrame, max_distance: int) -> DataFrame:
    """Self-join small buckets and keep the pairs within Hamming distance ``max_distance``."""
    right = bucketed.selectExpr(
        "table", "key", "node AS target", "fingerprint AS other"
    )
    diff_bits = F.col("fingerprint").bitwiseXOR(F.col("other"))
    is_match = (F.col("fingerprint") < F.col("other")) & (
        F.bit_count(diff_bits) <= max_distance
    )
    is_first_collision = F.forall(
        "must_differ", lambda block: block.bitwiseAND(diff_bits) != 0
    )
    return (
        bucketed.join(right, ["table", "key"])
        .filter(is_match & is_first_collision)
        .selectExpr("node AS source", "target")
    )


def _contract_edges(pairs: DataFrame) -> DataFrame:
    """Reduce each partition's edges to star graphs with the same connected components, avoiding most later joins."""
    edges = pairs.repartition(pairs.count() // LINKS_PER_TASK + 1)
    return edges.mapInArrow(_build_star_edges, "source bigint, target bigint")


def _build_star_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edges = np.hstack(
        [np.empty((2, 0), np.int64), *(np.stack(batch.columns) for batch in batches)]
    )
    nodes, endpoints = np.unique(edges, return_inverse=True)
    roots = np.arange(len(nodes))
    endpoints = endpoints.reshape(2, -1)
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
    yield pa.record_batch([nodes, nodes[roots]], names=["source", "target"])


def _fingerprint_batch(batch: pa.RecordBatch, shingle_words: int) -> Columns:
    words = TextBatch.of(batch["text"]).lowered().words().single_spaced()
    n_shingles = np.maximum(
        words.counts - shingle_words + 1, np.minimum(words.counts, 1)
    )
    row_indices = np.repeat(np.arange(len(batch)), n_shingles)
    first_words = concat_ranges(words.firsts[:-1], n_shingles)
    last_words = (
        np.minimum(first_words + shingle_words, words.firsts[1:][row_indices]) - 1
    )
    data = words.texts.data.tobytes()
    hash_fn = xxhash.xxh64_intdigest
    spans = zip(words.starts[first_words].data, words.ends[last_words].data)
    hashes = np.fromiter(
        (hash_fn(data[start:end], HASH_SEED) for start, end in spans),
        "<u8",
        len(first_words),
    )

    bit_counts = []
    for byte in hashes.view(np.uint8).reshape(-1, 8).T:
        histograms = np.bincount(
            row_indices * 256 + byte, minlength=len(batch) * 256
        ).reshape(-1, 256)
        bit_counts.append(histograms @ _BITS_OF_BYTE)
    majority_bits = 2 * np.hstack(bit_counts) > n_shingles[:, None]
    return (
        batch["doc_id"],
        np.packbits(majority_bits, axis=1, bitorder="little").view("<i8").ravel(),
    )
