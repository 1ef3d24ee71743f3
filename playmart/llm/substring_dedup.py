"""Substring deduplication using a suffix tree partitioned by prefix into subtrees that fit in memory.

1. Count suffixes by prefix. Drop those with a unique prefix, since they cannot repeat.
2. Deduplicate the remaining suffixes and shuffle them by prefix, along with their surrounding words.
3. Recursively split any subtree with too many leaves using longer prefixes.
4. Find repeats from the deep internal nodes of each subtree and merge them within each document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.llm.corpus import select_texts
from playmart.llm.suffix_tree import build_leaves, find_maximal_repeats
from playmart.llm.words import TextBatch, lengths_to_offsets, concat_ranges, find_runs
from playmart.llm.workers import (
    Columns,
    to_list_array,
    map_batches,
    map_partitions,
    to_struct_array,
)
from playmart.operators.frames import union_all
from playmart.operators.joins import skew_aware_join
from playmart.scratch import materialize, release
from playmart.session import eager_shuffle_cleanup

MAX_LEAVES = 2000
_CLEANED_SCHEMA = "doc_id bigint, text string, n_words bigint, n_removed bigint, removed array<struct<start: int, end: int>>"


def remove_repeated_substrings(
    docs: DataFrame, window_words: int, max_leaves: int = MAX_LEAVES
) -> DataFrame:
    """Remove every word covered by a window of ``window_words`` consecutive words that occurs more than once.

    All occurrences are removed, including the first. Occurrences may be in the same document and may overlap.
    Words are compared exactly, ignoring the whitespace between them. Each removed word's trailing
    whitespace is also removed; the rest of the text keeps its formatting.

    Null text is treated as empty, and texts shorter than a window are unchanged. Rows with a duplicate
    ``doc_id`` count as separate occurrences.

    Args:
        max_leaves: Maximum number of distinct suffixes per prefix before the prefix is extended.

    Returns:
        One row per input row with ``doc_id``, the remaining ``text``, the original ``n_words``, ``n_removed``,
        and ``removed``: the maximal repeated word ranges as zero-based ``[start, end)`` intervals.
    """
    if window_words < 1 or max_leaves < 1:
        raise ValueError(
            "A window holds at least one word, and a subtree at least one leaf"
        )
    texts = select_texts(docs)
    with eager_shuffle_cleanup(docs.sparkSession):
        partitioning = _PrefixPartitioning(
            window_words, max(window_words // 2, 1), max_leaves
        )
        repeats = partitioning.repeats(texts.toDF("owner", "text")).toDF(
            "doc_id", "repeats"
        )
    return map_batches(
        texts.join(repeats, "doc_id", "left"),
        _remove_repeats_from_batch,
        _CLEANED_SCHEMA,
    )


@dataclass(frozen=True)
class _PrefixPartitioning:
    """A partitioning of the suffix tree by prefixes of a fixed length."""

    window: int
    prefix_words: int
    max_leaves: int

    def repeats(self, texts: DataFrame) -> DataFrame:
        """Return each ``owner`` whose ``text`` has ``repeats``, given as possibly overlapping word ranges."""
        passages = self._shared_passages(texts)
        distinct_passages = passages.groupBy("prefix", "anchor", "text").agg(
            (F.count("*") > 1).alias("copied")
        )
        leaf_id = F.unhex(F.sha2("text", 256)).substr(1, 16).alias("leaf")
        leaves = materialize(distinct_passages.select("*", leaf_id))
        leaf_repeats = self._search(leaves)

        matched = skew_aware_join(
            passages.select("owner", "offset", leaf_id), leaf_repeats, ["leaf"], "inner"
        )
        absolute_range = F.struct(
            *[
                (F.col(bound) + F.col("offset")).alias(bound)
                for bound in ("start", "end")
            ]
        )
        repeats = materialize(
            matched.groupBy("owner").agg(F.collect_set(absolute_range).alias("repeats"))
        )
        release(passages, leaves, leaf_repeats)
        return repeats

    def _shared_passages(self, texts: DataFrame) -> DataFrame:
        """Return the passage ``text`` and its ``offset`` within the owner for each suffix with a non-unique ``prefix``."""
        owner_ddl = f"owner {dict(texts.dtypes)['owner']}"
        suffixes = materialize(
            map_batches(texts, self._prefixes, f"{owner_ddl}, prefix bigint")
        )
        shared_prefixes = (
            suffixes.groupBy("prefix").count().where("count > 1").select("prefix")
        )
        candidate_suffixes = skew_aware_join(
            suffixes, shared_prefixes, ["prefix"], "semi"
        )
        prefixes_by_owner = candidate_suffixes.groupBy("owner").agg(
            F.collect_set("prefix").alias("shared")
        )
        schema = f"{owner_ddl}, offset int, prefix bigint, anchor int, text binary"
        passages = materialize(
            map_batches(texts.join(prefixes_by_owner, "owner"), self._passages, schema)
        )
        release(suffixes)
        return passages

    def _search(self, leaves: DataFrame) -> DataFrame:
        """Return one range per ``leaf`` with a repeat. Its windows all contain the anchor, so they always merge."""
        # Stop splitting once the prefix spans the window: it then has one leaf, or a few on hash collisions.
        needs_split = (F.col("count") > self.max_leaves) & F.lit(
            self.prefix_words < self.window
        )
        oversized = materialize(
            leaves.groupBy("prefix").count().where(needs_split).select("prefix")
        )
        n_words = F.size(F.split(F.col("text").cast("string"), " "))
        range_dfs = [
            leaves.where("copied").select(
                "leaf", F.lit(0).alias("start"), n_words.alias("end")
            )
        ]
        intermediates = [oversized]
        if not oversized.isEmpty():
            next_level = replace(
                self,
                prefix_words=min(self.prefix_words + -(-self.window // 4), self.window),
            )
            nested_repeats = next_level.repeats(
                skew_aware_join(leaves, oversized, ["prefix"], "semi").selectExpr(
                    "leaf AS owner", "text"
                )
            )
            range_dfs.append(
                nested_repeats.selectExpr("owner AS leaf", "inline(repeats)")
            )
            intermediates.append(nested_repeats)
            leaves = skew_aware_join(leaves, oversized, ["prefix"], "anti")
        partitioned = (
            leaves.drop("copied").repartition("prefix").sortWithinPartitions("prefix")
        )
        range_dfs.append(
            map_partitions(
                partitioned, self._subtrees, "leaf binary, start int, end int"
            )
        )
        merged = (
            union_all(range_dfs)
            .groupBy("leaf")
            .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        )
        merged = materialize(merged)
        release(*intermediates)
        return merged

    def _prefixes(self, batch: pa.RecordBatch) -> Columns:
        words = TextBatch.of(batch["text"]).words()
        leaves = build_leaves(words, self.window, self.prefix_words)
        return batch["owner"].take(words.owners[leaves.anchors]), leaves.prefixes

    def _passages(self, batch: pa.RecordBatch) -> Columns:
        words = TextBatch.of(batch["text"]).words().single_spaced()
        leaves = build_leaves(words, self.window, self.prefix_words)
        is_shared = pd.Index(leaves.prefixes).isin(batch["shared"].flatten().to_numpy())
        prefixes, anchors, starts, ends = (values[is_shared] for values in leaves)
        row_indices = words.owners[anchors]
        passages = words.texts.slices(words.starts[starts], words.ends[ends - 1])
        return (
            batch["owner"].take(row_indices),
            starts - words.firsts[row_indices],
            prefixes,
            anchors - starts,
            passages,
        )

    def _subtrees(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for group in _rebatch_by_prefix(batches):
            starts, ends = find_maximal_repeats(
                group["text"],
                group["anchor"].to_numpy(),
                self.window,
                self.prefix_words,
            )
            yield group["leaf"].filter(ends > 0), starts[ends > 0], ends[ends > 0]


def _rebatch_by_prefix(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch prefix-sorted rows so that no prefix spans two batches and many small subtrees are built at once."""
    buffered = None
    for batch in batches:
        buffered = batch if buffered is None else pa.concat_batches([buffered, batch])
        if last_run_start := find_runs(buffered["prefix"].to_numpy())[0][-1]:
            yield buffered[:last_run_start]
            buffered = buffered[last_run_start:]
    if buffered is not None:
        yield buffered


def _remove_repeats_from_batch(batch: pa.RecordBatch) -> Columns:
    words = TextBatch.of(batch["text"]).words()
    texts, repeats, row_indices = (
        words.texts,
        batch["repeats"].flatten(),
        batch["repeats"].value_parent_indices().to_numpy(),
    )
    starts, ends = (
        np.minimum(repeats.field(bound).to_numpy(), words.counts[row_indices])
        for bound in ("start", "end")
    )
    is_removed = np.zeros(len(words), bool)
    is_removed[concat_ranges(words.firsts[row_indices] + starts, ends - starts)] = True

    run_starts, run_lengths = find_runs(words.owners * 2 + is_removed)
    run_starts, run_lengths = (
        run_starts[is_removed[run_starts]],
        run_lengths[is_removed[run_starts]],
    )
    row_indices = words.owners[run_starts]
    byte_ends = np.minimum(
        np.append(words.starts, len(texts.data))[run_starts + run_lengths],
        texts.offsets[row_indices + 1] - 1,
    )
    removed_bytes = byte_ends - words.starts[run_starts]
    keep_mask = np.ones(texts.offsets[-1], bool)
    keep_mask[texts.offsets - 1] = keep_mask[
        concat_ranges(words.starts[run_starts], removed_bytes)
    ] = False
    output_lengths = (
        np.diff(texts.offsets)
        - 1
        - np.bincount(row_indices, removed_bytes, len(batch)).astype(np.int64)
    )
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(output_lengths)),
        pa.py_buffer(texts.data[: len(keep_mask)][keep_mask]),
    ]

    starts = run_starts - words.firsts[row_indices]
    return (
        batch["doc_id"],
        pa.Array.from_buffers(pa.large_string(), len(batch), buffers),
        words.counts,
        np.bincount(row_indices, run_lengths, len(batch)).astype(np.int64),
        to_list_array(
            row_indices,
            len(batch),
            to_struct_array(start=starts, end=starts + run_lengths),
        ),
    )
