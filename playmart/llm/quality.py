"""Document quality filters: count-based heuristics and histogram distances to per-language profiles."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.llm.corpus import select_texts
from playmart.llm.words import TextBatch, Words, mix64
from playmart.llm.workers import Columns, map_batches
from playmart.operators.joins import skew_aware_join
from playmart.operators.ranking import top_per_group
from playmart.scratch import materialize, release

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
REPEAT_WINDOW = 3
NUM_COMMON_WORDS = 20
MAX_BROADCAST_LANGUAGES = 256
MIN_REFERENCE_WORDS = 2000

# UTF-8 leading bytes for each character class. Any remaining ASCII character is classed as "other".
CHARACTER_CLASSES = {
    "blank": b" \t\n\v\f\r",
    "lower": b"abcdefghijklmnopqrstuvwxyz",
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digit": b"0123456789",
    "punctuation": b".,;:!?'\"-()",
    "symbol": b"#*$%&|<>",
    "accented_latin": bytes(range(0xC0, 0xCA)),
    "other_script": bytes(range(0xCA, 0x100)),
}
_BLANK, _SYMBOL = (list(CHARACTER_CLASSES).index(name) for name in ("blank", "symbol"))
_NUM_CHAR_CLASSES = len(CHARACTER_CLASSES) + 1
# One-hot lookup table from leading byte to character class. UTF-8 continuation bytes map to no class.
_CLASS_OF_BYTE = np.array(
    [[byte in members for members in CHARACTER_CLASSES.values()] for byte in range(256)]
)
_CLASS_OF_BYTE = np.column_stack(
    [_CLASS_OF_BYTE, ~_CLASS_OF_BYTE.any(axis=1) & (np.arange(256) < 0x80)]
).astype(float)
# Letters and whitespace usage vary by script, so script-neutral histograms merge these classes and drop whitespace.
_LETTER_CLASS_INDICES = [
    list(CHARACTER_CLASSES).index(name)
    for name in ("lower", "accented_latin", "other_script")
]
_CHARACTER, _WORD, _ALL_WORDS = range(3)
# Medians are approximated from a histogram of sqrt(frequency), which has its highest resolution near zero.
_SHARE_BINS = 100
_LANGUAGE_PROFILE_SCHEMA = "lang string, size bigint, characters array<double>, common_words array<bigint>, words array<double>"
_ASSESSMENT_SCHEMA = (
    "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "base_failed boolean, kept boolean, char_distance double, word_distance double"
)


@dataclass(frozen=True)
class LanguageProfile:
    """A language's character class and common word distributions. The last word bin covers all other words."""

    characters: list[float]
    common_words: list[int]
    words: list[float]


@dataclass(frozen=True)
class LanguageProfiles:
    """Broadcast profiles for the largest languages, plus a DataFrame of ``lang`` and ``reference`` for the rest."""

    shared: dict[str, LanguageProfile]
    others: DataFrame


def fit_language_profiles(
    docs: DataFrame, shared_languages: int = MAX_BROADCAST_LANGUAGES
) -> LanguageProfiles:
    """Fit a profile for each ``lang`` from all of its documents that pass the base rules.

    Each character class uses its median frequency across documents, which is robust to outliers.
    Languages with fewer than ``MIN_REFERENCE_WORDS`` words get no profile. Documents with a null ``lang`` are ignored.

    Args:
        shared_languages: Number of profiles to broadcast to every task; the rest are joined to their documents.
    """
    labelled = select_texts(docs, F.col("lang").cast("string")).where(
        F.col("lang").isNotNull()
    )
    partial_counts = map_batches(
        labelled, _count_by_language, "lang string, kind int, key bigint, count bigint"
    )
    totals = materialize(
        partial_counts.groupBy("lang", "kind", "key").agg(F.sum("count").alias("count"))
    )
    is_word = F.col("kind") == _WORD
    top_words = top_per_group(
        totals.where(is_word), ["lang"], [F.desc("count"), "key"], NUM_COMMON_WORDS
    ).drop("rank")
    # Each group has fewer than 1,000 rows at this point, regardless of the language's size.
    fitted = (
        totals.where(~is_word)
        .union(top_words)
        .groupBy("lang")
        .applyInPandas(_build_language_profile, _LANGUAGE_PROFILE_SCHEMA)
    )
    profile_col = F.struct("characters", "common_words", "words").alias("reference")
    profiles = materialize(
        fitted.where(F.col("size") >= MIN_REFERENCE_WORDS).select(
            "lang", profile_col, "size"
        )
    )
    release(totals)
    top_languages = profiles.orderBy(F.desc("size"), "lang").take(shared_languages)
    shared = {row.lang: LanguageProfile(*row.reference) for row in top_languages}
    return LanguageProfiles(
        shared, profiles.where(~F.col("lang").isin(list(shared))).drop("size")
    )


def assess_quality(
    docs: DataFrame,
    profiles: LanguageProfiles,
    max_char_distance: float = 0.21,
    max_word_distance: float = 0.32,
) -> DataFrame:
    """Evaluate each document using the base rules and its Jensen-Shannon distances to the nearest profiles.

    A text fails the base rules if it has fewer than ``MIN_WORDS`` words (including null and empty texts) or
    more than ``MAX_REPEAT_PERCENT`` percent of its words are in repeated trigrams. Any other text is
    kept if its character and word distances lie within the ellipse whose semi-axes are the two
    thresholds. Short texts have noisier histograms, so each threshold is widened by the divergence
    that sampling noise alone could cause.

    A document is compared with its own language's profile and all broadcast profiles, so a wrong or null
    ``lang`` is tolerated. If its ``lang`` has too few words for a profile, it may use a vocabulary and script
    that no profile covers. It is then compared with the broadcast profiles on character classes only, with
    the letters of all scripts merged into one class. If there are no profiles, only the base rules apply.
    Rows are evaluated independently.

    Returns:
        One row per input row with ``doc_id``, ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
        ``n_dup_lines`` (non-blank lines that duplicate an earlier line), ``n_repeat_words``, ``base_failed``,
        ``kept``, ``char_distance`` and ``word_distance``. Distances range from 0 to 1 and are 1 if there is no profile.
    """
    assess = partial(
        _assess_batch,
        shared=profiles.shared,
        limits=(max_char_distance, max_word_distance),
    )
    texts = skew_aware_join(
        select_texts(docs, F.col("lang").cast("string")),
        profiles.others,
        ["lang"],
        spread_by="doc_id",
    )
    return map_batches(texts, assess, _ASSESSMENT_SCHEMA)


def jensen_shannon_distance(counts: np.ndarray, reference: ArrayLike) -> np.ndarray:
    """Return the base-2 distance from each row of counts to a reference distribution, or 1 for an all-zero row."""
    totals = counts.sum(axis=1, keepdims=True)
    reference = np.asarray(reference)
    probs = counts / np.maximum(totals, 1)
    divergence = (
        _entropy((probs + reference) / 2) - (_entropy(probs) + _entropy(reference)) / 2
    )
    return np.where(totals[:, 0] > 0, np.sqrt(divergence.clip(0, 1)), 1.0)


def _entropy(probs: np.ndarray) -> np.ndarray:
    return -(probs * np.log2(np.where(probs > 0, probs, 1))).sum(axis=-1)


def _assess_batch(
    batch: pa.RecordBatch,
    shared: dict[str, LanguageProfile],
    limits: tuple[float, float],
) -> Columns:
    texts = TextBatch.of(batch["text"])
    words = texts.words()
    terms = texts.terms()
    char_counts = _compute_character_histograms(texts)
    n_repeat_words = _count_repeated_words(words)
    base_failed = _fails_base_rules(words.counts, n_repeat_words)

    distances = _compute_min_distances(
        list(shared.values()), char_counts, terms.hashes, terms.counts
    )
    has_profile = np.array(
        [
            bool(shared) and (lang is None or lang in shared)
            for lang in batch["lang"].to_pylist()
        ]
    )
    for row, joined_profile in enumerate(batch["reference"].to_pylist()):
        if joined_profile:
            row_slice = slice(row, row + 1)
            hashes = terms.hashes[terms.firsts[row] : terms.firsts[row + 1]]
            row_distances = _compute_min_distances(
                [LanguageProfile(**joined_profile)],
                char_counts[row_slice],
                hashes,
                terms.counts[row_slice],
            )
            distances[:, row_slice], has_profile[row] = (
                np.minimum(distances[:, row_slice], row_distances),
                True,
            )
    char_distance, word_distance = distances

    # Characters within a word are correlated, so the word count is the sample size for both histograms.
    char_limit = _adjust_for_sample_size(limits[0], _NUM_CHAR_CLASSES, words.counts)
    word_limit = _adjust_for_sample_size(limits[1], NUM_COMMON_WORDS + 1, words.counts)
    within_limits = (
        np.hypot(char_distance / char_limit, word_distance / word_limit) <= 1
    )
    no_profile = ~has_profile
    within_limits[no_profile] = (
        _compute_script_neutral_distance(list(shared.values()), char_counts[no_profile])
        <= char_limit[no_profile]
    )
    return (
        batch["doc_id"],
        words.counts,
        char_counts.sum(axis=1) - char_counts[:, _BLANK],
        char_counts[:, _SYMBOL],
        [
            _count_duplicate_lines(text)
            for text in texts.slices(texts.offsets[:-1], texts.offsets[1:] - 1)
        ],
        n_repeat_words,
        base_failed,
        ~base_failed & within_limits,
        char_distance,
        word_distance,
    )


def _compute_min_distances(
    profiles: list[LanguageProfile],
    char_counts: np.ndarray,
    term_hashes: np.ndarray,
    n_terms: np.ndarray,
) -> np.ndarray:
    """Return each text's minimum character and word distances. ``term_hashes`` is flat, with ``n_terms`` per text."""
    vocab = pd.Index(
        [word for profile in profiles for word in profile.common_words], np.int64
    ).unique()
    bin_indices = (
        vocab.get_indexer(term_hashes)
        + 1
        + np.repeat(np.arange(len(n_terms)) * (len(vocab) + 1), n_terms)
    )
    vocab_counts = np.bincount(
        bin_indices, minlength=len(n_terms) * (len(vocab) + 1)
    ).reshape(len(n_terms), -1)[:, 1:]
    distances = np.ones((2, len(n_terms)))
    for profile in profiles:
        common_counts = vocab_counts[:, vocab.get_indexer(profile.common_words)]
        histograms = np.column_stack(
            [common_counts, n_terms - common_counts.sum(axis=1)]
        )
        distances[0] = np.minimum(
            distances[0], jensen_shannon_distance(char_counts, profile.characters)
        )
        distances[1] = np.minimum(
            distances[1], jensen_shannon_distance(histograms, profile.words)
        )
    return distances


def _compute_script_neutral_distance(
    profiles: list[LanguageProfile], char_counts: np.ndarray
) -> np.ndarray:
    """Return each text's minimum character distance regardless of script, or 0 if there are no profiles."""
    merged_counts = _merge_letter_classes(char_counts)
    profile_freqs = [
        _merge_letter_classes(np.array([profile.characters]))[0] for profile in profiles
    ]
    distances = [
        jensen_shannon_distance(merged_counts, freqs / (freqs.sum() or 1))
        for freqs in profile_freqs
    ]
    return np.min(distances, axis=0) if distances else np.zeros(len(merged_counts))


def _merge_letter_classes(histograms: np.ndarray) -> np.ndarray:
    return np.column_stack(
        [
            histograms[:, _LETTER_CLASS_INDICES].sum(axis=1),
            np.delete(histograms, [_BLANK, *_LETTER_CLASS_INDICES], axis=1),
        ]
    )


def _adjust_for_sample_size(
    limit: float, n_bins: int, n_samples: np.ndarray
) -> np.ndarray:
    """Widen a distance threshold by twice the expected divergence of ``n_samples`` draws from the profile itself."""
    return np.sqrt(
        limit**2 + 2 * (n_bins - 1) / (8 * np.log(2) * np.maximum(n_samples, 1))
    )


def _fails_base_rules(n_words: np.ndarray, n_repeat_words: np.ndarray) -> np.ndarray:
    return (n_words < MIN_WORDS) | (100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words)


def _compute_character_histograms(texts: TextBatch) -> np.ndarray:
    spans = zip(texts.offsets[:-1].tolist(), texts.offsets[1:].tolist())
    byte_counts = np.array(
        [
            np.bincount(texts.data[start : end - 1], minlength=256)
            for start, end in spans
        ]
    )
    return (byte_counts @ _CLASS_OF_BYTE).astype(np.int64)


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: Words) -> np.ndarray:
    """Count the words in each text that are covered by an n-gram occurring more than once in that text."""
    starts = words.window_starts(REPEAT_WINDOW)
    keys = words.window_hashes(REPEAT_WINDOW)[starts] + words.owners[starts]
    repeated_starts = starts[pd.Series(mix64(keys)).duplicated(keep=False).to_numpy()]
    is_repeated = np.zeros(len(words), bool)
    is_repeated[repeated_starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return np.bincount(words.owners[is_repeated], minlength=len(words.texts))


def _count_by_language(batch: pa.RecordBatch) -> Columns:
    texts = TextBatch.of(batch["text"])
    words = texts.words()
    terms = texts.terms()
    char_counts = _compute_character_histograms(texts)
    languages = batch["lang"].dictionary_encode()
    lang_ids = np.where(
        _fails_base_rules(words.counts, _count_repeated_words(words)),
        -1,
        languages.indices.to_numpy(),
    )
    char_freqs = char_counts / np.maximum(char_counts.sum(axis=1, keepdims=True), 1)
    bins = (np.sqrt(char_freqs) * _SHARE_BINS).round().astype(np.int64) + np.arange(
        _NUM_CHAR_CLASSES
    ) * (_SHARE_BINS + 1)
    parts = [np.empty((4, 0), np.int64)]
    for lang_id in np.unique(lang_ids[lang_ids >= 0]):
        hashes = terms.hashes[np.repeat(lang_ids == lang_id, terms.counts)]
        counts_by_kind = {
            _CHARACTER: np.unique(bins[lang_ids == lang_id], return_counts=True),
            _WORD: np.unique(hashes, return_counts=True),
            _ALL_WORDS: ([0], [len(hashes)]),
        }
        parts += [
            np.stack(np.broadcast_arrays(lang_id, kind, *key_counts))
            for kind, key_counts in counts_by_kind.items()
        ]
    lang_ids, *count_columns = np.hstack(parts)
    return languages.dictionary.take(lang_ids), *count_columns


def _build_language_profile(counts: pd.DataFrame) -> pd.DataFrame:
    """Build one language's total word count and profile from its aggregated counts."""
    counts = counts.sort_values("key")
    char_rows, word_rows, total_row = (
        counts[counts["kind"] == kind] for kind in (_CHARACTER, _WORD, _ALL_WORDS)
    )
    docs_per_bin = np.bincount(
        char_rows["key"], char_rows["count"], _NUM_CHAR_CLASSES * (_SHARE_BINS + 1)
    )
    cumulative_counts = docs_per_bin.reshape(_NUM_CHAR_CLASSES, -1).cumsum(axis=1)
    medians = (2 * cumulative_counts >= cumulative_counts[:, -1:]).argmax(axis=1) ** 2
    lang = total_row["lang"].item()
    size = total_row["count"].item()
    common_freqs = word_rows["count"].to_numpy() / max(size, 1)
    word_freqs = np.append(common_freqs, max(1 - common_freqs.sum(), 0))
    return pd.DataFrame(
        [
            (
                lang,
                size,
                medians / max(medians.sum(), 1),
                word_rows["key"].to_numpy(),
                word_freqs,
            )
        ]
    )
