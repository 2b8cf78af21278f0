"""Compression-based toxicity classifier that compares window sizes under a toxic and a non-toxic dictionary.

Texts are compressed as sequences of fixed-width word codes. With raw characters, savings from chance
subword matches would outweigh the few bytes saved by a discriminative word.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routepulse.llm.arrays import (
    Batches,
    change_mask,
    to_list_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    split_batches,
)
from routepulse.llm.corpus import keep_most_frequent, doc_id, sanitized_text
from routepulse.llm.words import tokenize_letter_runs, hash_words
from routepulse.sources.scratch import stored

WINDOW_WORDS = 64
MAX_CANDIDATE_WORDS = 500_000
_FOLDS = 4
_SLICE_BYTES = 2 << 20
# Zero padding keeps every window compressible; otherwise zstandard would store it raw and hide small savings.
_PADDING_WORDS = 8
# Calibration candidates for the minimum bytes saved for a window to count as toxic.
_THRESHOLDS = (1, 2, 3, 4, 6, 8, 12)
_NUM_FEATURES = 4
# Calibration candidates for the minimum log-likelihood ratio a word needs to enter a class dictionary.
# Ordered strictest first, so the stricter threshold wins ties.
_EVIDENCE_THRESHOLDS = (18.0, 13.0, 9.0, 6.0, 4.0, 3.0, 2.0)
# A dictionary word is kept only if it is among the top N most discriminative words of at least one text.
_WORDS_PER_TEXT = 3


class Dictionaries(NamedTuple):
    """Word codes for the two zstandard dictionaries. The most discriminative come last, where matches cost least."""

    ordinary: np.ndarray
    toxic: np.ndarray


@dataclass(frozen=True)
class ToxicityModel:
    """Trained dictionaries, the savings threshold for a toxic window, and logistic regression weights.

    ``min_evidence`` is the minimum log-likelihood ratio required of the dictionary words.
    """

    dictionaries: Dictionaries
    threshold: int
    weights: np.ndarray
    min_evidence: float


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    examples_per_class: int = 5_000,
    dictionary_words: int = 4_096,
) -> ToxicityModel:
    """Train a model on the ``docs`` labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

    Up to ``examples_per_class`` ids per class are sampled by hash, and their full texts are used.
    Each dictionary holds up to ``dictionary_words`` words that distinguish its class from the other.
    The evidence threshold, savings threshold and weights are calibrated on out-of-fold features from
    4-fold cross-validation, with examples weighted to match the class distribution of the full
    label set.

    Null labels and ids are dropped, an id with both labels is treated as toxic, and duplicate texts count
    once. Other columns are ignored. With no training examples, every text scores below 0.5.
    """
    labels = (
        labels.select("doc_id", F.col("toxic").cast("int"))
        .dropna()
        .where(F.col("toxic").isin(0, 1))
    )
    labels = labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    non_toxic, toxic = (
        labels.where(F.col("toxic") == label)
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(examples_per_class)
        for label in (0, 1)
    )
    sample = docs.select("doc_id", sanitized_text()).join(
        F.broadcast(non_toxic.union(toxic)), "doc_id"
    )
    sample = stored(
        sample.select(
            "text", "toxic", (F.crc32("text") % _FOLDS).alias("fold")
        ).distinct(),
        "examples",
    )

    codes, doc_freqs = _document_frequencies(sample)
    train_freqs = [doc_freqs.sum(axis=0) - held_out for held_out in (*doc_freqs, 0)]
    # Stricter thresholds only drop a text's least discriminative words, so pruning once at the lowest is enough.
    drafts = _prune_redundant_words(
        sample,
        [
            _select_dictionary_words(codes, freqs, dictionary_words)
            for freqs in train_freqs
        ],
    )
    *without_fold, dictionaries = (
        _filter_by_evidence_thresholds(draft, codes, freqs)
        for draft, freqs in zip(drafts, train_freqs)
    )
    extract_oof_features = partial(
        _extract_out_of_fold_features, without_fold=without_fold
    )
    feature_table = sample.mapInArrow(
        extract_oof_features, "toxic int, features array<double>"
    ).toArrow()
    is_toxic = feature_table["toxic"].to_numpy()
    param_grid = list(np.ndindex(len(_EVIDENCE_THRESHOLDS), len(_THRESHOLDS)))
    features = (
        feature_table["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(param_grid), _NUM_FEATURES)
    )

    class_sizes = np.array(
        labels.agg(*(F.count_if(F.col("toxic") == label) for label in (0, 1))).first()
    )
    sample_weights = (
        class_sizes[is_toxic]
        / np.bincount(is_toxic)[is_toxic]
        * len(is_toxic)
        / max(class_sizes.sum(), 1)
    )
    fits = [
        _fit_logistic(features[:, i], is_toxic, sample_weights)
        for i in range(len(param_grid))
    ]
    best_idx = int(np.argmin([loss for loss, _ in fits]))
    evidence_idx, threshold_idx = param_grid[best_idx]
    return ToxicityModel(
        dictionaries[evidence_idx],
        _THRESHOLDS[threshold_idx],
        fits[best_idx][1],
        _EVIDENCE_THRESHOLDS[evidence_idx],
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id``, a ``score`` in [0, 1] over all its windows, and ``predicted`` (1 if score >= 0.5).

    Text that is null or has no letters has no windows and scores 0. Rows with duplicate or null ids each
    get a result. Other columns are ignored, and empty input produces empty output.
    """
    scored = docs.select(doc_id(), sanitized_text()).mapInArrow(
        partial(_score_batches, model=model), "doc_id long, score double"
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def _document_frequencies(sample: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the codes of the most frequent words and their document frequencies by fold and class."""
    fold_class_counts = [
        F.sum(F.when(F.col("cell") == cell, F.col("texts")).otherwise(0))
        for cell in range(2 * _FOLDS)
    ]
    word_counts = sample.mapInArrow(
        _count_words, "code long, cell long, texts long"
    ).groupBy("code")
    word_counts = word_counts.agg(
        F.sum("texts").alias("count"), F.array(*fold_class_counts).alias("cells")
    ).where(F.col("count") > 1)
    table = (
        keep_most_frequent(stored(word_counts, "word-uses"), MAX_CANDIDATE_WORDS)
        .toArrow()
        .sort_by("code")
    )
    doc_freqs = (
        table["cells"].combine_chunks().flatten().to_numpy().reshape(-1, _FOLDS, 2)
    )
    return table["code"].to_numpy(), doc_freqs.transpose(1, 2, 0)


def _distinct_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text and word indices of each distinct (text, word) pair, and the vocabulary's word codes."""
    words = tokenize_letter_runs(texts)
    pairs = np.sort(parent_indices(words.offsets) << 32 | words.codes)
    return *np.divmod(pairs[change_mask(pairs)], 1 << 32), hash_words(
        words.vocabulary
    ).view(np.int64)


def _count_words(batches: Batches) -> Batches:
    for batch in split_batches(batches, "text", _SLICE_BYTES):
        text_idx, word_idx, codes = _distinct_words(batch["text"])
        cells = 2 * batch["fold"].to_numpy() + batch["toxic"].to_numpy()
        keys, doc_freqs = np.unique(
            word_idx * 2 * _FOLDS + cells[text_idx], return_counts=True
        )
        word_idx, cell = np.divmod(keys, 2 * _FOLDS)
        yield pa.record_batch(
            {"code": codes[word_idx], "cell": cell, "texts": doc_freqs}
        )


def _log_likelihood_ratios(doc_freqs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's log-likelihood ratio against the class priors, and its expected frequency per class."""
    class_priors = (doc_freqs.sum(axis=1, keepdims=True) + 1) / (doc_freqs.sum() + 2)
    expected = class_priors * np.maximum(doc_freqs.sum(axis=0), 1)
    return (doc_freqs * np.log(np.maximum(doc_freqs, 1) / expected)).sum(
        axis=0
    ), expected


def _select_dictionary_words(
    codes: np.ndarray, doc_freqs: np.ndarray, max_words: int
) -> Dictionaries:
    """Select each class's overrepresented words at the lowest evidence threshold, most discriminative last."""
    evidence, expected = _log_likelihood_ratios(doc_freqs)
    sort_idx = np.argsort(evidence, kind="stable")
    # A word with a document frequency of 1 is a candidate only because it also occurs in the held-out fold.
    is_significant = (evidence >= min(_EVIDENCE_THRESHOLDS)) & (
        doc_freqs.sum(axis=0) > 1
    )
    class_masks = (
        (doc_freqs > 2 * expected) | (2 * doc_freqs[::-1] < expected[::-1])
    ) & is_significant
    return Dictionaries(
        *(codes[sort_idx[mask[sort_idx]][-max_words:]] for mask in class_masks)
    )


def _filter_by_evidence_thresholds(
    draft: Dictionaries, codes: np.ndarray, doc_freqs: np.ndarray
) -> list[Dictionaries]:
    """Return a filtered copy of the ``draft`` dictionaries for each evidence threshold."""
    evidence, _ = _log_likelihood_ratios(doc_freqs)
    return [
        Dictionaries(
            *(
                words[evidence[np.searchsorted(codes, words)] >= min_evidence]
                for words in draft
            )
        )
        for min_evidence in _EVIDENCE_THRESHOLDS
    ]


def _prune_redundant_words(
    sample: DataFrame, drafts: list[Dictionaries]
) -> list[Dictionaries]:
    """Drop words that only co-occur with more discriminative ones, such as benign words in a heavily duplicated text."""
    top_words = sample.mapInArrow(
        partial(_find_most_discriminative_words, drafts=drafts),
        "draft long, toxic long, code long",
    )
    draft_idx, labels, codes = (
        column.to_numpy() for column in top_words.distinct().toArrow().columns
    )
    return [
        Dictionaries(
            *(
                words[np.isin(words, codes[(draft_idx == i) & (labels == label)])]
                for label, words in enumerate(draft)
            )
        )
        for i, draft in enumerate(drafts)
    ]


def _find_most_discriminative_words(
    batches: Batches, drafts: list[Dictionaries]
) -> Batches:
    for batch in split_batches(batches, "text", _SLICE_BYTES):
        text_idx, word_idx, codes = _distinct_words(batch["text"])
        folds = batch["fold"].to_numpy()
        labels = batch["toxic"].to_numpy()
        for draft_idx, label in np.ndindex(len(drafts), 2):
            ranks = pd.Index(drafts[draft_idx][label]).get_indexer(codes)[word_idx]
            train_mask = (ranks >= 0) & ((folds != draft_idx) & (labels == label))[
                text_idx
            ]
            top_ranks = (
                pd.Series(ranks[train_mask], text_idx[train_mask])
                .sort_values()
                .groupby(level=0)
                .tail(_WORDS_PER_TEXT)
            )
            top_codes = drafts[draft_idx][label][top_ranks.unique()]
            columns = [
                np.full_like(top_codes, draft_idx),
                np.full_like(top_codes, label),
                top_codes,
            ]
            yield pa.record_batch(columns, ["draft", "toxic", "code"])


def _compressed_lengths(
    windows: np.ndarray, dictionary_codes: np.ndarray
) -> np.ndarray:
    # Pad the dictionary because zstandard does not search its last bytes.
    dictionary = zstandard.ZstdCompressionDict(
        dictionary_codes.tobytes() + b"\xff" * 16, zstandard.DICT_TYPE_RAWCONTENT
    )
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_GREEDY,
        min_match=6,
        window_log=17,
        hash_log=16,
        chain_log=16,
        search_log=4,
    )
    compress = zstandard.ZstdCompressor(
        dict_data=dictionary, compression_params=params
    ).compress
    return np.fromiter(map(len, map(compress, windows)), np.int64)


def _extract_features(
    texts: pa.Array, candidates: Sequence[Dictionaries], thresholds: Sequence[int]
) -> np.ndarray:
    """Return features for each text and (candidate, threshold) pair, ordered by candidate and then threshold.

    The features are an intercept and the log1p of the word count and of the total and maximum savings
    across toxic windows.
    """
    words = tokenize_letter_runs(texts)
    lengths = np.diff(words.offsets)
    window_offsets = lengths_to_offsets(-(-lengths // WINDOW_WORDS))
    encoded = np.zeros(window_offsets[-1] * WINDOW_WORDS, np.uint64)
    text_starts = window_offsets[:-1] * WINDOW_WORDS
    encoded[concat_ranges(text_starts, text_starts + lengths)] = hash_words(
        words.vocabulary
    )[words.codes]
    windows = np.pad(encoded.reshape(-1, WINDOW_WORDS), [(0, 0), (0, _PADDING_WORDS)])
    savings = (
        _compressed_lengths(windows, non_toxic) - _compressed_lengths(windows, toxic)
        for non_toxic, toxic in candidates
    )

    toxic_savings = np.hstack(
        [
            bytes_saved[:, None] * (bytes_saved[:, None] >= thresholds)
            for bytes_saved in savings
        ]
    )
    total_savings, max_savings = np.zeros(
        (2, len(texts), toxic_savings.shape[1]), np.int64
    )
    np.add.at(total_savings, parent_indices(window_offsets), toxic_savings)
    np.maximum.at(max_savings, parent_indices(window_offsets), toxic_savings)
    return np.stack(
        np.broadcast_arrays(
            1.0,
            np.log1p(lengths)[:, None],
            np.log1p(total_savings),
            np.log1p(max_savings),
        ),
        axis=-1,
    )


def _extract_out_of_fold_features(
    batches: Batches, without_fold: list[list[Dictionaries]]
) -> Batches:
    for batch in split_batches(batches, "text", _SLICE_BYTES):
        folds = batch["fold"].to_numpy()
        for fold in np.unique(folds):
            fold_rows = batch.filter(folds == fold)
            features = _extract_features(
                fold_rows["text"], without_fold[fold], _THRESHOLDS
            )
            offsets = np.arange(fold_rows.num_rows + 1) * features[0].size
            yield pa.record_batch(
                {
                    "toxic": fold_rows["toxic"],
                    "features": to_list_array(offsets, features.ravel()),
                }
            )


def _fit_logistic(
    features: np.ndarray, labels: np.ndarray, sample_weights: np.ndarray
) -> tuple[float, np.ndarray]:
    """Fit a logistic regression, L2-regularized towards a low-toxicity prior, and return its loss and weights."""
    prior = np.array([-2.0, 0, 0, 0])
    reg_strength = 0.5

    def loss(weights: np.ndarray) -> float:
        log_losses = np.logaddexp(0, (1 - 2 * labels) * (features @ weights))
        return sample_weights @ log_losses + reg_strength / 2 * np.sum(
            (weights - prior) ** 2
        )

    weights = prior
    while True:
        probs = _sigmoid(features @ weights)
        gradient = features.T @ (sample_weights * (probs - labels)) + reg_strength * (
            weights - prior
        )
        hessian = (
            features.T * sample_weights * probs * (1 - probs)
        ) @ features + reg_strength * np.eye(_NUM_FEATURES)
        newton_step = np.linalg.solve(hessian, gradient)
        next_weights = min(
            (weights - newton_step / 2**halvings for halvings in range(12)), key=loss
        )
        if loss(next_weights) > loss(weights) - 1e-9:
            return loss(weights), weights
        weights = next_weights


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def _score_batches(batches: Batches, model: ToxicityModel) -> Batches:
    for batch in split_batches(batches, "text", _SLICE_BYTES):
        features = _extract_features(
            batch["text"], [model.dictionaries], [model.threshold]
        )[:, 0]
        has_words = features[:, 1] > 0
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "score": _sigmoid(features @ model.weights) * has_words,
            }
        )
