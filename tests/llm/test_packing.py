"""Tests for sequence packing: lossless round trip of token IDs, and retrieval against reference BM25 scores."""

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from playmart.llm import bm25, neighbours, packing, queries
from playmart.llm.bm25 import (
    CorpusStatistics,
    QueryIndex,
    ShardIndex,
    compute_document_frequencies,
)
from playmart.llm.corpus import select_texts
from playmart.llm.packing import assemble_sequences, pack_documents
from playmart.llm.queries import resolve_tokenizer_path
from playmart.llm.vocabularies import WordLevelBpe
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TOKENIZER_FILES,
    corpus,
    path_of,
    generate_text,
    read_sample_rows,
    encode_text,
)
from tests.support import get_sample_folder


def unpack_token_ids(row):
    return np.frombuffer(row.ids, "<u4").tolist()


def check_sequence_lengths(pieces):
    """Assert that each sequence's pieces are contiguous, and return the sequence lengths."""
    lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id]
        lengths[piece.sequence_id] += piece.length
    return list(lengths.values())


@pytest.mark.parametrize("tokenizer_file", TOKENIZER_FILES)
def test_packs_each_token_once_for_edge_case_long_skewed_and_duplicate_documents(
    spark, tokenizer_file
):
    rng = random.Random(5)
    texts = [
        *EDGE_CASE_TEXTS,
        *[generate_text(rng, rng.randrange(40)) for _ in range(200)],
        *["hot"] * 400,
        generate_text(rng, 30_000),
    ]
    docs = corpus(spark, texts)
    packed_df = pack_documents(
        docs.union(docs.filter("doc_id = 9")),
        path_of(tokenizer_file),
        64,
        2,
        shard_bytes=40_000,
    )
    pieces = packed_df.collect()
    reconstructed = defaultdict(list)
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert (
            piece.start == len(reconstructed[piece.doc_id, piece.copy])
            and piece.length == len(unpack_token_ids(piece)) > 0
        )
        reconstructed[piece.doc_id, piece.copy] += unpack_token_ids(piece)
    expected = {
        (doc_id, 0): [*encode_text(text, tokenizer_file), 2]
        for doc_id, text in enumerate(texts)
    }
    assert reconstructed == {**expected, (9, 1): expected[9, 0]}
    assert all(piece.doc_tokens == len(expected[piece.doc_id, 0]) for piece in pieces)
    lengths = check_sequence_lengths(pieces)
    assert max(lengths) == 64 and len(lengths) - lengths.count(64) <= 6

    for piece in sorted(pieces):
        sequences[piece.sequence_id] += unpack_token_ids(piece)
    assembled = {
        row.sequence_id: unpack_token_ids(row)
        for row in assemble_sequences(packed_df, 64, pad_id=7).collect()
    }
    assert assembled == {
        sequence_id: ids + [7] * (64 - len(ids))
        for sequence_id, ids in sequences.items()
    }


def test_shard_scores_match_bm25_with_global_corpus_statistics(spark):
    rng = random.Random(6)
    texts = [generate_text(rng, rng.randrange(30), vocabulary=60) for _ in range(90)]
    term_counts = [Counter(text.split()) for text in texts]
    mean_length = np.mean([doc.total() for doc in term_counts])
    doc_freqs = Counter(term for doc in term_counts for term in doc)

    def bm25_score(query, doc):
        length_norm = 1.2 * (0.25 + 0.75 * doc.total() / mean_length)
        idfs = {
            term: max(
                0, math.log((90 - doc_freqs[term] + 0.5) / (doc_freqs[term] + 0.5))
            )
            for term in query
        }
        return sum(
            idf * doc[term] * 2.2 / (doc[term] + length_norm)
            for term, idf in idfs.items()
        )

    pre_tokenize = WordLevelBpe.pre_tokens
    statistics = CorpusStatistics.of(
        compute_document_frequencies(select_texts(corpus(spark, texts)), pre_tokenize)
    )
    index = ShardIndex.of(pre_tokenize(pa.array(texts[:40])), statistics)
    scores = index.scores(
        QueryIndex.of([index.terms_of(query_id) for query_id in range(40)])
    )
    for query_id in range(40):
        expected = [
            bm25_score(term_counts[query_id], term_counts[doc_id])
            for doc_id in range(40)
            if doc_id != query_id
        ]
        assert np.delete(scores[query_id], query_id) == pytest.approx(expected)


def brute_force_bm25_scores(texts):
    """Return the all-pairs BM25 score matrix, with one row per query text and one column per document."""
    term_counts = [Counter(text.split()) for text in texts]
    terms = sorted(set().union(*term_counts))
    term_freqs = np.array([[doc[term] for term in terms] for doc in term_counts])
    doc_freqs = (term_freqs > 0).sum(axis=0)
    lengths = term_freqs.sum(axis=1, keepdims=True)
    idfs = np.log((len(texts) - doc_freqs + 0.5) / (doc_freqs + 0.5)).clip(0)
    return ((term_freqs > 0) * idfs) @ (
        term_freqs * 2.2 / (term_freqs + 1.2 * (0.25 + 0.75 * lengths / lengths.mean()))
    ).T


def assert_best_unused_neighbours(spark, texts, window):
    """Assert that each neighbour is its seed's top-scoring unused document, given many shards and one chain."""
    pieces = sorted(
        pack_documents(
            corpus(spark, texts), resolve_tokenizer_path(), window, 2, shard_bytes=3000
        ).collect()
    )
    scores = brute_force_bm25_scores(texts)
    unused = set(range(len(texts)))
    for piece in pieces:
        if piece.offset == 0:
            seed = piece.doc_id
        else:
            assert scores[seed, piece.doc_id] == pytest.approx(
                scores[seed, list(unused)].max(), rel=1e-5
            )
        unused.discard(piece.doc_id)
    assert not unused


def test_retrieves_best_unused_neighbours_across_shards(spark):
    rng = random.Random(16)
    assert_best_unused_neighbours(
        spark,
        [generate_text(rng, rng.randrange(10, 40), vocabulary=400) for _ in range(90)],
        1024,
    )


def test_terms_outside_broadcast_table_use_exact_document_frequencies(
    spark, monkeypatch, no_broadcast
):
    monkeypatch.setattr(bm25, "FREQUENT_TERMS", 12)
    rng = random.Random(18)
    assert_best_unused_neighbours(
        spark,
        [generate_text(rng, rng.randrange(10, 40), vocabulary=400) for _ in range(90)],
        1024,
    )


def test_competing_seeds_retry_search_when_candidates_are_exhausted(spark, monkeypatch):
    rng = random.Random(17)
    texts = [generate_text(rng, rng.randrange(5, 15), vocabulary=60) for _ in range(40)]
    scores = brute_force_bm25_scores(texts)
    original_fill = packing._DocumentPool.fill
    fill_results = []

    def checked_fill(pool, chain, candidates):
        seed_scores = scores[chain.seed]
        top_scores = np.sort(seed_scores[pool.unused])[::-1]
        fill_results.append(original_fill(pool, chain, candidates))
        assert seed_scores[chain.parts[-1]] == pytest.approx(
            top_scores[: len(chain.parts[-1])], rel=1e-5
        )
        return fill_results[-1]

    monkeypatch.setattr(packing._DocumentPool, "fill", checked_fill)
    monkeypatch.setattr(packing, "SEQUENCES_PER_CHAIN", 1)
    monkeypatch.setattr(packing, "CANDIDATES_PER_PASS", 12)
    docs = corpus(spark, texts).coalesce(1).sortWithinPartitions("doc_id")
    pieces = pack_documents(
        docs, resolve_tokenizer_path(), 128, 2, shard_bytes=1000
    ).collect()
    assert sorted(piece.doc_id for piece in pieces if piece.start == 0) == list(
        range(40)
    )
    assert not fill_results[0] and any(fill_results)


def test_index_is_stored_once_with_one_row_group_per_shard(spark, monkeypatch):
    original_retrieval_chains = packing.retrieval_chains
    file_metadata = []

    def spy_retrieval_chains(index, *args):
        file_metadata.extend(map(pq.read_metadata, index.shards.inputFiles()))
        return original_retrieval_chains(index, *args)

    monkeypatch.setattr(packing, "retrieval_chains", spy_retrieval_chains)
    rng = random.Random(19)
    docs = corpus(spark, [generate_text(rng, 20) for _ in range(60)]).coalesce(1)
    pack_documents(docs, resolve_tokenizer_path(), 4096, 2, shard_bytes=2000)
    (metadata,) = file_metadata
    assert (
        metadata.num_row_groups == metadata.num_rows > 5
        and "ids" in metadata.schema.names
    )


def test_rare_term_weights_are_computed_without_broadcast_join(spark, monkeypatch):
    monkeypatch.setattr(bm25, "FREQUENT_TERMS", 3)
    texts = ["common rare", "common rare", "common single", *["common"] * 7]
    doc_freqs = compute_document_frequencies(
        select_texts(corpus(spark, texts)), WordLevelBpe.pre_tokens
    )
    statistics = CorpusStatistics.of(doc_freqs)
    term_by_freq = {count: token for token, count in doc_freqs.collect()}
    original_to_arrow = type(doc_freqs).toArrow
    plans = []

    def spy_to_arrow(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_to_arrow(df)

    monkeypatch.setattr(type(doc_freqs), "toArrow", spy_to_arrow)
    weights = bm25.compute_rare_term_weights(
        np.array([term_by_freq[1], term_by_freq[2]]), statistics, doc_freqs
    )
    assert weights.to_dict() == {term_by_freq[2]: pytest.approx(math.log(8.5 / 2.5))}
    assert plans and not any("BroadcastExchange" in plan for plan in plans)


def test_similar_seeds_share_a_query_block_and_retrieve_global_top_k(
    spark, monkeypatch
):
    rng = random.Random(20)
    topics = [
        [f"{topic}{letter}" for letter in "abcdefghijkl"]
        for topic in ("sun", "sea", "sky")
    ]
    texts = [
        " ".join([*rng.sample(topics[i % 3], 9), generate_text(rng, 3)])
        for i in range(90)
    ]
    docs = select_texts(corpus(spark, texts)).coalesce(1).sortWithinPartitions("doc_id")
    shards, statistics, doc_freqs = packing._build_shards(
        docs, resolve_tokenizer_path(), 2, shard_bytes=2000
    )
    index = neighbours.CorpusIndex(
        shards, packing._enumerate_documents(shards)[0], statistics, doc_freqs
    )
    monkeypatch.setattr(neighbours, "_SEEDS_AT_ONCE", 4)
    seeds = np.array([0, 1, 3, 4, 6, 7, 9, 10])
    groups = np.zeros(90, int)
    scores = brute_force_bm25_scores(texts)
    groups[seeds] = -1
    blocks, _ = index._shared_queries(seeds, groups)
    assert sorted((seeds[block] % 3).tolist() for block in blocks) == [[0] * 4, [1] * 4]
    for top_k in (5, 35):
        results = index.search(seeds, np.zeros(8, int), groups, top_k)
        for seed in seeds:
            top_scores = np.sort(scores[seed, groups == 0])[::-1][:top_k]
            assert scores[seed, results[seed]] == pytest.approx(top_scores, rel=1e-5)


def test_seeds_are_partitioned_by_terms_and_retrieve_top_k_from_shard_scored_in_chunks(
    spark,
):
    rng = random.Random(24)
    topics = [
        [f"{topic}{letter}" for letter in "abcdefghijkl"]
        for topic in ("sun", "sea", "sky")
    ]
    texts = [
        " ".join([*rng.sample(topics[i % 3], 9), generate_text(rng, 3)])
        for i in range(1800)
    ]
    docs = select_texts(corpus(spark, texts)).coalesce(1).sortWithinPartitions("doc_id")
    shards, statistics, doc_freqs = packing._build_shards(
        docs, resolve_tokenizer_path(), 2, packing.SHARD_BYTES
    )
    index = neighbours.CorpusIndex(
        shards, packing._enumerate_documents(shards)[0], statistics, doc_freqs
    )
    seeds = np.r_[0:450:3, 1:150:3]
    groups = np.zeros(1800, int)
    scores = brute_force_bm25_scores(texts)
    groups[seeds] = -1
    blocks, _ = index._shared_queries(seeds, groups)
    assert sorted((seeds[block] % 3).tolist() for block in blocks) == [
        [0] * 150,
        [1] * 50,
    ]
    results = index.search(seeds, np.zeros(200, int), groups, 20)
    for seed in seeds:
        assert scores[seed, results[seed]] == pytest.approx(
            np.sort(scores[seed, groups == 0])[::-1][:20], rel=1e-5
        )


def test_frequent_terms_use_six_bytes_per_posting_and_dense_and_sparse_scores_match(
    spark, monkeypatch
):
    rng = random.Random(25)
    texts = [
        "",
        *(generate_text(rng, rng.randrange(60), vocabulary=400) for _ in range(98)),
        "",
    ]
    pre_tokenize = WordLevelBpe.pre_tokens
    expected = brute_force_bm25_scores(texts)
    statistics = CorpusStatistics.of(
        compute_document_frequencies(select_texts(corpus(spark, texts)), pre_tokenize)
    )
    index = ShardIndex.of(pre_tokenize(pa.array(texts)), statistics)
    terms = [index.terms_of(doc_id) for doc_id in range(100)]
    assert sum(map(len, index.parts())) == 6 * sum(map(len, terms)) + 10 * len(texts)
    monkeypatch.setattr(bm25, "_PAIRS_AT_ONCE", 20)
    for dense_threshold in (0, 0.02, 1):
        monkeypatch.setattr(bm25, "_DENSE_SHARE", dense_threshold)
        assert index.scores(
            QueryIndex.of(terms, [1, 70, 29], statistics)
        ) == pytest.approx(expected, rel=1e-5)


def test_duplicate_documents_in_a_shard_get_identical_scores(spark):
    rng = random.Random(26)
    texts = [generate_text(rng, 300, vocabulary=400) for _ in range(25)] * 4
    pre_tokenize = WordLevelBpe.pre_tokens
    statistics = CorpusStatistics.of(
        compute_document_frequencies(select_texts(corpus(spark, texts)), pre_tokenize)
    )
    index = ShardIndex.of(pre_tokenize(pa.array(texts)), statistics)
    scores = index.among(np.arange(100) >= 3).scores(
        QueryIndex.of([index.terms_of(seed) for seed in range(25)])
    )
    assert scores.all() and (scores[:, 25:] == scores[:, :-25]).all()


def test_total_candidates_returned_by_tasks_stay_below_twice_the_requested_count(
    spark, monkeypatch
):
    original_map_rows = neighbours.map_rows
    candidate_counts = []

    def spy_map_rows(*args):
        result_df = original_map_rows(*args)
        if "keys" in result_df.columns and not candidate_counts:
            candidate_counts.extend(
                len(row["keys"]) // 8 for row in result_df.collect()
            )
        return result_df

    monkeypatch.setattr(neighbours, "map_rows", spy_map_rows)
    monkeypatch.setattr(packing, "CANDIDATES_PER_PASS", 300)
    rng = random.Random(21)
    docs = corpus(spark, [generate_text(rng, 4) for _ in range(900)]).repartition(3)
    assert pack_documents(docs, resolve_tokenizer_path(), 1 << 16, 2).count() == 900
    assert 300 <= sum(candidate_counts) < 2 * 300


def test_chains_match_full_search_when_neighbours_are_skewed_to_one_shard(
    spark, monkeypatch
):
    rng = random.Random(22)
    topics = [
        [f"{topic}{letter}" for letter in "abcdefghijkl"]
        for topic in ("sun", "sea", "sky")
    ]
    texts = [
        " ".join(rng.sample(topics[i // 12], rng.randrange(5, 10))) for i in range(36)
    ]
    docs = select_texts(corpus(spark, texts)).coalesce(1).sortWithinPartitions("doc_id")
    shards, statistics, doc_freqs = packing._build_shards(
        docs, resolve_tokenizer_path(), 2, shard_bytes=3400
    )
    spans, sizes, copies = packing._enumerate_documents(shards)
    index = neighbours.CorpusIndex(shards, spans, statistics, doc_freqs)
    monkeypatch.setattr(neighbours, "_SPARE_KEYS", 1)
    monkeypatch.setattr(packing, "CANDIDATES_PER_PASS", 10)

    def build_chain(full_search):
        pool = packing._DocumentPool(sizes, copies, 4096)
        chain = packing._DocumentChain()
        pool.give_seed(chain)
        _, num_retries = packing._fill_chains(index, pool, [chain], copies, full_search)
        return np.concatenate(chain.parts).tolist(), num_retries

    (chain_docs, num_retries), scores = (
        build_chain(full_search=False),
        brute_force_bm25_scores(texts)[0],
    )
    assert num_retries == 1 and build_chain(full_search=True) == (chain_docs, 0)
    assert scores[chain_docs[1:]] == pytest.approx(
        np.sort(scores[1:])[::-1][:10], rel=1e-5
    )


@pytest.mark.parametrize("distinct_scores", [1, 5, 10_000])
def test_top_candidates_retain_every_document_ranked_before_the_cutoff(distinct_scores):
    rng = np.random.default_rng(23)
    scores = rng.integers(distinct_scores, size=(6, 2000)).astype(np.float32)
    groups = rng.integers(2, size=2000)
    salts = rng.integers(1 << 32, size=6)
    target_groups = np.arange(6) % 2
    top_candidates = neighbours._TopCandidates(salts, target_groups)
    for count, doc_ids in enumerate(np.split(np.arange(2000), 20), 8):
        top_candidates.add(scores[:, doc_ids], doc_ids, groups[doc_ids], count)
    for seed_scores, salt, group, keys, limit in zip(
        scores, salts, target_groups, top_candidates.selected(), top_candidates.limits
    ):
        ranked_ids = [
            doc_id
            for doc_id in np.lexsort([np.arange(2000) ^ salt, -seed_scores])
            if groups[doc_id] == group
        ]
        retained_ids = (np.sort(keys[keys < limit]) ^ salt).astype(np.uint32).tolist()
        assert (
            len(retained_ids) >= 8 and retained_ids == ranked_ids[: len(retained_ids)]
        )


def test_serialized_index_scores_high_term_frequencies_correctly(spark):
    texts = [
        *("echo " * term_freq + "end" for term_freq in (254, 255, 256, 70_000)),
        *["other"] * 9,
    ]
    pre_tokenize = WordLevelBpe.pre_tokens
    statistics = CorpusStatistics.of(
        compute_document_frequencies(select_texts(corpus(spark, texts)), pre_tokenize)
    )
    parts = ShardIndex.of(pre_tokenize(pa.array(texts)), statistics).parts()
    index = ShardIndex.load(pa.scalar(dict(zip(bm25.INDEX_COLUMNS, parts))))
    index_without_impacts = ShardIndex.load(
        pa.scalar(dict(zip(bm25.INDEX_COLUMNS[:-1], parts)))
    )
    scores = index.scores(QueryIndex.of([index_without_impacts.terms_of(0)]))
    assert scores[0] == pytest.approx(brute_force_bm25_scores(texts)[0])


def test_each_sequence_contains_only_documents_from_its_seed_topic(spark):
    topics = [
        "cat dog cow pig",
        "red blue pink green",
        "one two six ten",
        "sun rain snow wind",
    ]
    rng = random.Random(7)
    texts = [" ".join(rng.sample(topics[i % 4].split(), 3)) for i in range(40)]
    pieces = pack_documents(
        corpus(spark, texts), resolve_tokenizer_path(), window=20, end_id=2
    ).collect()
    assert len({(piece.sequence_id, piece.doc_id % 4) for piece in pieces}) == 8


def test_query_returns_correct_checksums_with_minimal_padding(spark):
    token_ids = {
        doc_id: [*encode_text(row["text"]), 2]
        for doc_id, row in read_sample_rows("sf0.001").items()
    }
    pieces = queries.packed_pieces(spark, get_sample_folder("sf0.001")).collect()
    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(
            np.array(token_ids[piece.doc_id][piece.start :][: piece.length], "<u4")
        )
    total_tokens = sum(map(len, token_ids.values()))
    assert sorted(check_sequence_lengths(pieces)) == [total_tokens % 4096] + [4096] * (
        total_tokens // 4096
    )
