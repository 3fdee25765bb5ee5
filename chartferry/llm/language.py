"""Nearest-centroid language identification with multiple centroids per language.

Each text is encoded as an L2-normalized TF-IDF vector of hashed character n-grams (n = 1 to 3) and
assigned the language of the centroid with the highest cosine similarity. The prediction is rejected
if that similarity is well below the scores of labelled texts of the same language and length.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field, replace
from functools import cache, partial
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartferry.llm.batches import (
    to_list_array,
    map_rows,
    named,
    ship_library,
    split_batches,
)
from chartferry.llm.documents import temp_column_name
from chartferry.operators.running import number_rows
from chartferry.sources.folders import materialize, materialize_with_metrics

UNDETERMINED = "und"
FEATURE_BITS = 15
FEATURES = 1 << FEATURE_BITS
MAX_CENTROIDS = 2048
"""Caps each broadcast at 256 MB. Every additional batch of centroids costs a pass over the data."""

_SPACE_CODE_POINT = ord(" ")
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_CHUNK_CHARS = 1 << 20
_LENGTH_CLASSES = 33
_KMEANS_STEPS = 12
_MIN_CLUSTER_SHARE = 0.05


class Prediction(NamedTuple):
    """The language prediction for a single text."""

    lang_pred: str
    score: float
    rejected: bool
    length_class: int


@dataclass(frozen=True)
class LanguageModel:
    """Language centroids and rejection thresholds, created by :func:`fit_language_model`.

    Attributes:
        idf: The IDF weight of each feature.
        centroids: A matrix with one L2-normalized column per centroid.
        languages: The language of each centroid.
        least_scores: Rejection thresholds: the minimum accepted cosine similarity per language
            and length class.
        further: Materialized centroids beyond the first ``MAX_CENTROIDS``, in batches of that size.
    """

    idf: np.ndarray
    centroids: np.ndarray
    languages: tuple[str, ...]
    least_scores: dict[str, np.ndarray] = field(default_factory=dict)
    further: tuple[DataFrame, ...] = ()

    def predict(
        self, text: str | None, previous_best: dict | None = None
    ) -> Prediction:
        """Predict the language of the full text using the in-memory centroids.

        Args:
            previous_best: The best ``lang_pred`` and ``score`` from the other centroid batches.
        """
        features, counts = count_ngrams(text)
        if not features.size or not self.languages:
            return Prediction(UNDETERMINED, 0.0, not features.size, 0)
        similarities = _normalized_tfidf(
            counts, self.idf[features]
        ) @ self.centroids.take(features, axis=0)
        language = self.languages[similarities.argmax()]
        score = min(round(float(similarities.max()), 6), 1.0)
        if previous_best and previous_best["score"] > score:
            language = previous_best["lang_pred"]
            score = previous_best["score"]
        length_class = (int(counts.sum()) // 3).bit_length()
        thresholds = self.least_scores.get(language)
        rejected = thresholds is not None and bool(score < thresholds[length_class])
        return Prediction(language, score, rejected, length_class)


def fit_language_model(
    labelled_df: DataFrame,
    *,
    text: str = "text",
    label: str = "lang",
    centroids_per_language: int = 4,
    sample_per_language: int = 1000,
    tolerance: float = 0.5,
) -> LanguageModel:
    """Fit a language classifier on labelled texts, ignoring rows with a null label or no letters.

    IDF weights and rejection thresholds are computed from all labelled rows; only the centroids are
    fitted on a sample. Row order and partitioning do not affect the model. Any number of labels is
    supported.

    Args:
        centroids_per_language: Maximum clusters per language, to cover its scripts and registers.
        sample_per_language: Maximum texts to cluster per language. The distinct texts with the
            lowest hashes are used.
        tolerance: The fraction by which a score may fall below its baseline before the text is
            rejected. The baseline is two standard deviations below the mean cosine similarity for
            the text's language and length class.
    """
    training_df = labelled_df.select(
        F.col(label).alias("lang"), F.col(text).alias("text")
    )
    training_df = training_df.where(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    idf = _inverse_document_frequencies(training_df)
    sample_df = _sample_per_language(training_df, sample_per_language)
    first_batch, *extra_batches = _batch_centroids(
        _fit_centroids(sample_df, sample_per_language, idf, centroids_per_language)
    )
    model = LanguageModel(
        idf, *_collect_centroids(first_batch), further=tuple(extra_batches)
    )
    return replace(
        model, least_scores=_compute_rejection_thresholds(training_df, model, tolerance)
    )


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    *,
    text: str = "text",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Predict each row's language from its text alone, with no truncation and no shuffle.

    Null texts and texts with no letters are labelled ``und`` with score 0 and rejected. All other
    texts get the nearest trained language, even when rejected; ties go to the label that sorts
    first. If the model has no languages, these texts are labelled ``und`` and not rejected.
    Duplicate rows get the same prediction.

    Returns:
        The columns in ``keep`` (all by default), ``lang_pred``, ``score`` (cosine similarity, 0 to
        1), ``rejected`` and ``length_class`` (the log2 bucket of the text length).
    """
    sc = docs.sparkSession.sparkContext
    best_match_col = temp_column_name()
    keep = docs.columns if keep is None else keep
    input_cols = [named(text), best_match_col]
    best_match_type = "struct<lang_pred: string, score: double>"
    docs = docs.withColumn(best_match_col, F.lit(None).cast(best_match_type))

    def predict_batch(
        broadcast_model: Broadcast, texts: pa.Array, best_matches: pa.Array
    ) -> list[tuple]:
        return list(
            zip(
                *map(
                    broadcast_model.value.predict,
                    texts.to_pylist(),
                    best_matches.to_pylist(),
                )
            )
        )

    def update_best_matches(*args: Broadcast | pa.Array) -> list[list]:
        return [list(zip(*predict_batch(*args)[:2]))]

    for centroid_batch in reversed(model.further):
        batch_model = sc.broadcast(
            LanguageModel(model.idf, *_collect_centroids(centroid_batch))
        )
        scored_df = map_rows(
            docs,
            input_cols,
            partial(update_best_matches, batch_model),
            f"{best_match_col} {best_match_type}",
        )
        docs = materialize(scored_df, "rival-languages")
        batch_model.destroy()
    predict_final = partial(predict_batch, sc.broadcast(replace(model, further=())))
    output_schema = "lang_pred string, score double, rejected boolean, length_class int"
    return map_rows(docs, input_cols, predict_final, output_schema, keep)


def count_ngrams(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's hashed n-gram indices and counts, or empty arrays if it has no letters.

    The text is lowercased, and each run of characters between words is collapsed to one space.
    """
    if not text or not any(map(str.isalpha, text)):
        return np.empty(0, np.intp), np.empty(0, np.intp)
    padded = f" {unicodedata.normalize('NFC', text)} "
    code_points = _build_lowercase_table().take(
        np.frombuffer(padded.encode("utf-32-le"), np.uint32)
    )
    is_letter = code_points != _SPACE_CODE_POINT
    code_points = code_points[np.concatenate(([True], is_letter[1:] | is_letter[:-1]))]

    counts = _count_chunk_ngrams(code_points[: _CHUNK_CHARS + 2])
    for start in range(_CHUNK_CHARS, len(code_points), _CHUNK_CHARS):
        counts += _count_chunk_ngrams(code_points[start : start + _CHUNK_CHARS + 2])
    features = np.flatnonzero(counts != 0)
    return features, counts[features]


def _count_chunk_ngrams(code_points: np.ndarray) -> np.ndarray:
    """Count the n-grams that start within the first ``_CHUNK_CHARS`` characters."""
    unigrams = code_points * _HASH_MULTIPLIER
    bigrams = (unigrams[:-1] ^ code_points[1:]) * _HASH_MULTIPLIER
    trigrams = (bigrams[:-1] ^ code_points[2:]) * _HASH_MULTIPLIER
    hashes = np.concatenate((unigrams[:_CHUNK_CHARS], bigrams[:_CHUNK_CHARS], trigrams))
    return np.bincount(hashes >> (32 - FEATURE_BITS), minlength=FEATURES)


@cache
def _build_lowercase_table() -> np.ndarray:
    """Build a code point lookup that lowercases letters and marks and maps the rest to a space."""
    table = np.full(sys.maxunicode + 1, _SPACE_CODE_POINT, np.uint32)
    for character in filter(str.isprintable, map(chr, range(len(table)))):
        if unicodedata.category(character)[0] in "LM":
            table[ord(character)] = ord(character.lower()[0])
    return table


def _normalized_tfidf(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    weights = np.sqrt(counts, dtype=np.float32) * idf
    return weights / (np.sqrt(weights @ weights) or 1)


def _inverse_document_frequencies(df: DataFrame) -> np.ndarray:
    """Compute IDF weights from relative document frequencies, so corpus size has no effect."""
    ship_library(df.sparkSession)

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # The extra slot after the last feature holds the total document count.
        doc_counts = np.zeros(FEATURES + 1, np.int64)
        for batch in split_batches(batches):
            doc_features = [count_ngrams(text)[0] for text in batch["text"].to_pylist()]
            doc_counts[:FEATURES] += np.bincount(
                np.concatenate(doc_features), minlength=FEATURES
            )
            doc_counts[FEATURES] += len(doc_features)
        nonzero_indices = np.flatnonzero(doc_counts)
        yield pa.record_batch(
            {"feature": nonzero_indices, "texts": doc_counts[nonzero_indices]}
        )

    partial_counts_df = df.select("text").mapInArrow(
        count_doc_frequencies, "feature long, texts long"
    )
    totals = (
        partial_counts_df.groupBy("feature")
        .agg(F.sum("texts").alias("texts"))
        .toArrow()
    )
    doc_counts = np.zeros(FEATURES + 1)
    doc_counts[totals["feature"].to_numpy()] = totals["texts"].to_numpy()
    doc_frequencies = doc_counts[:FEATURES] / max(doc_counts[FEATURES], 1)
    return np.log1p(1 / (doc_frequencies + 0.05)).astype(np.float32)


def _sample_per_language(df: DataFrame, sample_size: int) -> DataFrame:
    """Sample the distinct texts with the lowest hashes in each language.

    Oversamples by about 2x to reliably reach ``sample_size``. Hashes are uniformly distributed, so
    the cutoff can be derived from a per-language count without ranking rows.
    """
    target_size = 2 * sample_size + 20
    fraction = target_size / F.greatest(
        F.approx_count_distinct("text", 0.02), F.lit(target_size)
    )
    cutoffs_df = df.groupBy("lang").agg(((2 * fraction - 1) * 2.0**63).alias("cutoff"))
    cutoffs_df = materialize(cutoffs_df.hint("rebalance"), "sample-cutoffs")
    sample_df = df.join(cutoffs_df, "lang").where(F.xxhash64("text") <= F.col("cutoff"))
    return sample_df.drop("cutoff").distinct()


def _fit_centroids(
    sample_df: DataFrame, sample_size: int, idf: np.ndarray, max_clusters: int
) -> DataFrame:
    """Cluster the ``sample_size`` texts with the lowest hashes in each language.

    Returns:
        One row per centroid, with ``lang``, ``cluster`` and ``centroid``.
    """

    def vectorize(texts: pa.Array) -> list[pa.Array]:
        ngram_counts = [count_ngrams(text) for text in texts.to_pylist()]
        weights = [
            _normalized_tfidf(counts, idf[features])
            for features, counts in ngram_counts
        ]
        return [
            to_list_array([features for features, _ in ngram_counts]),
            to_list_array(weights),
        ]

    def fit_language(group: pa.Table) -> pa.Table:
        group = group.sort_by("hash")[:sample_size]
        features, weights = (
            group[name].combine_chunks() for name in ("features", "weights")
        )
        used_features, column_indices = np.unique(
            features.flatten(), return_inverse=True
        )
        vectors = np.zeros((len(group), len(used_features)), np.float32)
        vectors[features.value_parent_indices(), column_indices] = weights.flatten()
        compact_centroids = _spherical_kmeans(vectors, max_clusters)
        centroids = np.zeros((len(compact_centroids), FEATURES), np.float32)
        centroids[:, used_features] = compact_centroids
        serialized = [centroid.tobytes() for centroid in centroids]
        lang = group["lang"][: len(serialized)]
        return pa.table(
            {"lang": lang, "cluster": range(len(serialized)), "centroid": serialized}
        )

    hashed_df = sample_df.withColumn("hash", F.xxhash64("text"))
    output_schema = "features array<int>, weights array<float>"
    vectors_df = map_rows(
        hashed_df, ["text"], vectorize, output_schema, ["lang", "hash"]
    )
    by_language = vectors_df.where(F.size("features") > 0).groupBy("lang")
    return by_language.applyInArrow(
        fit_language, "lang string, cluster long, centroid binary"
    )


def _batch_centroids(centroids_df: DataFrame) -> list[DataFrame]:
    """Materialize centroids and split them, in label order, into batches of ``MAX_CENTROIDS``.

    Always returns at least one batch; the last may be smaller.
    """
    materialized_df, metrics = materialize_with_metrics(
        centroids_df, "centroids", {"count": F.count("*")}
    )
    if metrics["count"] <= MAX_CENTROIDS:
        return [materialized_df]
    numbered_df = number_rows(materialized_df, ["lang", "cluster"], "number")
    batch_starts = range(1, metrics["count"] + 1, MAX_CENTROIDS)
    return [
        numbered_df.where(F.col("number").between(n, n + MAX_CENTROIDS - 1))
        for n in batch_starts
    ]


def _collect_centroids(centroids_df: DataFrame) -> tuple[np.ndarray, tuple[str, ...]]:
    """Collect a batch into a matrix with one column per centroid, plus each column's language."""
    rows = sorted(centroids_df.collect())
    centroids = np.zeros((FEATURES, len(rows)), np.float32)
    for column, row in enumerate(rows):
        centroids[:, column] = np.frombuffer(row.centroid, np.float32)
    return centroids, tuple(row.lang for row in rows)


def _spherical_kmeans(vectors: np.ndarray, max_clusters: int) -> np.ndarray:
    """Fit up to ``max_clusters`` L2-normalized centroids.

    Very small clusters are dropped so that outliers do not get their own centroid.
    """
    centroids = vectors[:max_clusters]
    min_cluster_size = len(vectors) * min(_MIN_CLUSTER_SHARE, 0.5 / max_clusters)
    for _ in range(_KMEANS_STEPS):
        membership = (vectors @ centroids.T).argmax(axis=1) == np.arange(
            len(centroids)
        )[:, None]
        sums = (
            membership[membership.sum(axis=1) >= min_cluster_size].astype(np.float32)
            @ vectors
        )
        centroids = sums / np.linalg.norm(sums, axis=1, keepdims=True)
    return centroids


def _compute_rejection_thresholds(
    df: DataFrame, model: LanguageModel, tolerance: float
) -> dict[str, np.ndarray]:
    """Compute a threshold per language and length class, since short texts score lower."""
    correct_df = identify_languages(df, model, keep=["lang"]).where("lang = lang_pred")
    baseline = F.greatest(
        F.avg("score") - 2 * F.stddev_pop("score"), F.avg("score") / 3
    )
    baseline_rows = sorted(
        correct_df.groupBy("lang", "length_class").agg(F.round(baseline, 4)).collect()
    )
    thresholds = {}
    for language, language_rows in groupby(baseline_rows, lambda row: row.lang):
        known_points = [(0, 0.0), *(row[1:] for row in language_rows)]
        thresholds[language] = (1 - tolerance) * np.interp(
            range(_LENGTH_CLASSES), *zip(*known_points)
        )
    return thresholds
