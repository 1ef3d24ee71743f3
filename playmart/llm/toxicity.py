"""Toxicity detection using maximal scoring segments.

Each token is scored by its log-odds of coming from toxic rather than clean text. A passage is a maximal
segment of those scores, so a short toxic passage is detected even in a long, otherwise clean document.
A Gumbel extreme-value distribution converts each passage's score to a p-value relative to clean text.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.llm.corpus import select_texts
from playmart.llm.segments import Gumbel, find_maximal_segments
from playmart.llm.words import TextBatch, Words, find_runs, mix64
from playmart.llm.workers import (
    Columns,
    to_list_array,
    map_batches,
    apply_text_udf,
    to_struct_array,
)
from playmart.scratch import materialize, release

MAX_LABELS = 50_000
MAX_FEATURES = 100_000
# A token's features are the token itself and its prefixes of these byte lengths, which generalize to unseen inflections.
STEM_BYTES = (4, 5, 6)
# Dirichlet prior: pseudo-counts per feature, split between the labels in proportion to their total counts.
PRIOR_COUNT = 2.0
# Feature selection thresholds: minimum log-odds, and minimum log-likelihood ratio against a neutral feature.
MIN_LOG_ODDS, MIN_EVIDENCE = 2.5, 10.0
# Negative log-odds of a token with no selected feature, assuming one in fifty tokens of toxic text has one.
GAP_PENALTY = 0.02
SIGNIFICANCE_LEVEL = 0.05
_CALIBRATION_FOLDS = 4
_SIGNATURES, _SIGNATURE_WORDS = 4, 5
_SCORED_SCHEMA = "doc_id bigint, score double, passages array<struct<start: int, end: int, score: double, p_value: double>>"


@dataclass(frozen=True)
class ToxicityModel:
    """Selected features with their log-odds, the null distribution of passage scores, and the no-passage base risk."""

    features: pd.Index
    log_odds: np.ndarray
    law: Gumbel = Gumbel(decay=1.0, density=GAP_PENALTY)
    base_risk: float = 0.0

    def passages(self, tokens: Words) -> pd.DataFrame:
        """Find all maximal segments: ``owner`` text index, ``start`` and ``end`` token, ``score`` and ``p_value``."""
        weights = np.append(self.log_odds, 0.0)
        scores = np.max(
            [
                weights[self.features.get_indexer(keys)]
                for keys in _extract_features(tokens)
            ],
            axis=0,
        )
        hits, segments = np.flatnonzero(scores), []
        for run_start, run_length in zip(*find_runs(tokens.owners[hits])):
            text_hits = hits[run_start : run_start + run_length]
            # Collapse the tokens between two hits into a single negative step.
            steps = np.column_stack(
                [
                    scores[text_hits],
                    -GAP_PENALTY * (np.diff(text_hits, append=text_hits[-1] + 1) - 1),
                ]
            ).ravel()
            for start, end, score in find_maximal_segments(steps.tolist()):
                segments.append((text_hits[start // 2], text_hits[end // 2] + 1, score))
        passages = pd.DataFrame(
            np.array(
                segments, [("start", np.int64), ("end", np.int64), ("score", float)]
            )
        )
        text_indices = tokens.owners[passages["start"]]
        return passages.assign(
            owner=text_indices,
            p_value=self.law.p_values(passages["score"], tokens.counts[text_indices]),
        )

    def risks(self, passages: pd.DataFrame, num_texts: int) -> np.ndarray:
        """Return each text's toxicity score. A text is clean only if all of its passages occurred by chance."""
        clean_probs = np.full(num_texts, 1 - self.base_risk)
        np.multiply.at(
            clean_probs, passages["owner"].to_numpy(), passages["p_value"].to_numpy()
        )
        return 1 - clean_probs


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_labels: int = MAX_LABELS
) -> ToxicityModel:
    """Train a toxicity model on the documents whose ``toxic`` value in ``labels`` is 0 or 1.

    At most ``max_labels`` documents are used, sampled by a hash of their ID. Near-duplicates are removed so
    that the model doesn't learn the harmless words of a widely copied toxic text. Other or null labels are
    ignored, and a document with several labels takes the highest. Without labels, nothing is flagged as toxic.
    """
    valid_labels = labels.where(F.col("toxic").cast("int").isin(0, 1))
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.max(F.col("toxic").cast("boolean")).alias("toxic")
    )
    sampled_labels = doc_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_labels
    )
    is_calibration = (F.pmod(F.hash("doc_id"), _CALIBRATION_FOLDS) == 0).alias(
        "calibrating"
    )
    labelled_docs = materialize(
        select_texts(docs)
        .join(F.broadcast(sampled_labels), "doc_id")
        .select("*", is_calibration)
    )
    distinct_ids = materialize(_deduplicate_by_minhash(labelled_docs))
    examples = labelled_docs.join(F.broadcast(distinct_ids), "doc_id", "semi")

    batch_counts = map_batches(
        examples,
        _count_features,
        "feature bigint, calibrating boolean, toxic bigint, clean bigint",
    )
    counts = materialize(
        batch_counts.groupBy("feature", "calibrating").agg(*_sum_label_counts())
    )
    initial_model = _select_features(counts.where("NOT calibrating"))
    null_distribution, base_risk = _fit_calibration(
        initial_model, examples.where("calibrating")
    )
    model = replace(
        _select_features(counts), law=null_distribution, base_risk=base_risk
    )
    release(labelled_docs, distinct_ids, counts)
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score each document's toxicity using only its text. Null and empty texts get the model's base risk.

    Rows are scored independently, so duplicate rows give duplicate results.

    Returns:
        One row per input row, with ``doc_id``, a ``score`` from 0 to 1, and the significant ``passages``.
        Each passage has its UTF-8 byte range ``[start, end)``, its summed log-odds and its p-value.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_batch(batch: pa.RecordBatch) -> Columns:
        tokens = TextBatch.of(batch["text"]).terms()
        passages = broadcast_model.value.passages(tokens)
        significant = passages[passages["p_value"] <= SIGNIFICANCE_LEVEL]
        text_offsets = tokens.texts.offsets[significant["owner"]]
        passage_structs = to_struct_array(
            start=tokens.starts[significant["start"]] - text_offsets,
            end=tokens.ends[significant["end"] - 1] - text_offsets,
            score=significant["score"],
            p_value=significant["p_value"],
        )
        risks = broadcast_model.value.risks(passages, len(batch))
        return (
            batch["doc_id"],
            risks,
            to_list_array(significant["owner"], len(batch), passage_structs),
        )

    return map_batches(select_texts(docs), score_batch, _SCORED_SCHEMA)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep the rows that score below ``threshold``, preserving the input schema. Requires no shuffle."""
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_texts(texts: pa.Array) -> np.ndarray:
        return broadcast_model.value.risks(
            broadcast_model.value.passages(TextBatch.of(texts).terms()), len(texts)
        )

    return docs.where(F.col("doc_id").isNotNull()).where(
        apply_text_udf(docs.sparkSession, score_texts, "double") < threshold
    )


def _extract_features(tokens: Words) -> list[np.ndarray]:
    """Return one array of per-token hash keys for each feature type: the full token and each prefix length."""
    return [
        tokens.hashes,
        *(tokens.shortened(size).hashes + size for size in STEM_BYTES),
    ]


def _deduplicate_by_minhash(labelled_docs: DataFrame) -> DataFrame:
    """Return the IDs left after keeping the lowest ``doc_id`` per label and value of each MinHash in turn."""
    signature_cols = [f"signature_{i}" for i in range(_SIGNATURES)]
    schema = ", ".join(
        ["doc_id bigint, toxic boolean", *(f"{name} bigint" for name in signature_cols)]
    )
    # There are at most ``max_labels`` narrow rows, so one task can run every pass without another shuffle.
    remaining = map_batches(
        labelled_docs, _compute_minhash_signatures, schema
    ).repartition(1)
    for name in signature_cols:
        remaining = (
            remaining.groupBy("toxic", name)
            .agg(F.min(F.struct("*")).alias("first"))
            .select("first.*")
        )
    return remaining.select("doc_id")


def _compute_minhash_signatures(batch: pa.RecordBatch) -> Columns:
    tokens = TextBatch.of(batch["text"]).terms()
    starts = tokens.window_starts(_SIGNATURE_WORDS)
    shingles = tokens.window_hashes(_SIGNATURE_WORDS)[starts]
    # The sum of a text's token hashes acts as an extra shingle, so very short texts still get a signature.
    signatures = np.zeros((_SIGNATURES, len(batch)), np.int64)
    for seed, signature in enumerate(signatures):
        np.add.at(signature, tokens.owners, tokens.hashes)
        np.minimum.at(signature, tokens.owners[starts], mix64(shingles + seed))
    return batch["doc_id"], batch["toxic"], *signatures


def _count_features(batch: pa.RecordBatch) -> Columns:
    """Count feature occurrences by label. Each distinct token is counted once per document."""
    tokens = TextBatch.of(batch["text"]).terms()
    is_first = ~pd.Series(tokens.hashes + tokens.owners).duplicated().to_numpy()
    tokens = Words(tokens.texts, tokens.starts[is_first], tokens.ends[is_first])
    features = np.stack(_extract_features(tokens))
    labels = {
        name: batch[name].to_numpy(zero_copy_only=False)[tokens.owners]
        for name in ("calibrating", "toxic")
    }
    group_counts = []
    for is_calibration, is_toxic in np.ndindex(2, 2):
        in_group = (labels["calibrating"] == is_calibration) & (
            labels["toxic"] == is_toxic
        )
        keys, counts = np.unique(features[:, in_group], return_counts=True)
        group_counts.append(
            (
                keys,
                np.full(len(keys), bool(is_calibration)),
                counts * is_toxic,
                counts * (1 - is_toxic),
            )
        )
    return [np.concatenate(column) for column in zip(*group_counts)]


def _sum_label_counts() -> list[Column]:
    return [F.sum(label).alias(label) for label in ("toxic", "clean")]


def _select_features(counts: DataFrame) -> ToxicityModel:
    """Build an uncalibrated model from the top ``MAX_FEATURES`` toxic features by log-likelihood ratio."""
    totals = counts.agg(*_sum_label_counts()).first()
    toxic_rate = ((totals.toxic or 0) + 1) / (
        (totals.toxic or 0) + (totals.clean or 0) + 2
    )
    toxic, clean = F.col("toxic"), F.col("clean")
    log_odds = F.log(
        (toxic / toxic_rate + PRIOR_COUNT) / (clean / (1 - toxic_rate) + PRIOR_COUNT)
    )
    log_likelihood_ratio = sum(
        observed
        * F.log(F.greatest(observed, F.lit(1)) / ((toxic + clean) * expected_rate))
        for observed, expected_rate in ((toxic, toxic_rate), (clean, 1 - toxic_rate))
    )
    features = counts.groupBy("feature").agg(*_sum_label_counts())
    candidates = features.where(
        (log_odds >= MIN_LOG_ODDS) & (log_likelihood_ratio >= MIN_EVIDENCE)
    )
    selected = (
        candidates.orderBy(log_likelihood_ratio.desc(), "feature")
        .limit(MAX_FEATURES)
        .select("feature", log_odds)
        .toArrow()
    )
    return ToxicityModel(pd.Index(selected[0].to_numpy()), selected[1].to_numpy())


def _fit_calibration(model: ToxicityModel, holdout: DataFrame) -> tuple[Gumbel, float]:
    """Fit the null distribution and base risk to the top passage scores of labelled texts held out from ``model``."""

    def bin_max_scores(batch: pa.RecordBatch) -> Columns:
        tokens = TextBatch.of(batch["text"]).terms()
        max_scores = np.zeros(len(batch))
        passages = model.passages(tokens)
        np.maximum.at(
            max_scores, passages["owner"].to_numpy(), passages["score"].to_numpy()
        )
        # Bin the scores and lengths to bound the size of the histogram.
        return (
            np.ceil(max_scores.clip(max=100) * 4) / 4,
            2 ** np.log2(tokens.counts + 1).round(),
            batch["toxic"],
        )

    binned = map_batches(
        holdout, bin_max_scores, "score double, length double, toxic boolean"
    )
    histogram = (
        binned.groupBy(*binned.columns)
        .count()
        .toArrow()
        .to_pandas()
        .sort_values(binned.columns)
    )
    with_passage = histogram[histogram["score"] > 0]
    no_passage = histogram[histogram["score"] == 0]
    base_risk = (no_passage["count"][no_passage["toxic"]].sum() + 0.1) / (
        no_passage["count"].sum() + 1
    )
    return model.law.calibrated(
        *(with_passage[name].to_numpy() for name in with_passage)
    ), float(base_risk)
