"""Word-based language identification with backoff to progressively shorter character n-grams.

The method follows Jauhiainen, Lindén and Jauhiainen, "HeLI, a word-based backoff method for
language identification" (2016).
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routepulse.llm.arrays import (
    Batches,
    chain_hashes,
    change_mask,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    split_batches,
)
from routepulse.llm.corpus import (
    ROW_KEY_TYPE,
    min_count_threshold,
    row_key,
    sanitized_text,
    exclude_documents,
)
from routepulse.llm.words import code_points, tokenize_letter_runs, hash_words
from routepulse.sources.scratch import stored

UNDETERMINED = "und"
MAX_LANGUAGES = 1_000
_WHOLE_WORD_ORDER = 0
_SLICE_BYTES = 2 << 20
# A feature unseen in a language gets this fraction of the model's lowest frequency for the same n-gram order.
_UNSEEN_RATIO = 0.2


@dataclass(frozen=True)
class LanguageModel:
    """Sparse feature weights. Feature ``i``, a hashed word or n-gram, has the entries ``offsets[i]:offsets[i + 1]``.

    Each entry holds a language and its gain: the log ratio of the feature's frequency in that language
    to the frequency assumed for unseen features.
    """

    languages: list[str]
    max_order: int
    features: pd.Index
    offsets: np.ndarray
    entry_language: np.ndarray
    entry_gain: np.ndarray

    def word_gains(self, vocabulary: pa.Array) -> np.ndarray:
        """Return each word's gain per language. Unknown words back off to the mean over their longest known n-grams."""
        gains = np.zeros((len(self.languages), len(vocabulary)), np.float32)
        unknown = np.arange(len(vocabulary))
        for order in (_WHOLE_WORD_ORDER, *range(self.max_order, 0, -1)):
            word_idx, hashes = _extract_features(vocabulary.take(unknown), order)
            feature_idx = self.features.get_indexer(hashes)
            word_idx = word_idx[feature_idx >= 0]
            feature_idx = feature_idx[feature_idx >= 0]
            n_known = np.bincount(word_idx, minlength=len(unknown)).astype(np.float32)
            starts = self.offsets[feature_idx]
            stops = self.offsets[feature_idx + 1]
            entry = concat_ranges(starts, stops)
            word_idx = np.repeat(word_idx, stops - starts)
            np.add.at(
                gains,
                (self.entry_language[entry], unknown[word_idx]),
                self.entry_gain[entry] / n_known[word_idx],
            )
            unknown = unknown[n_known == 0]
        return gains


def train_language_model(
    labelled: DataFrame,
    examples_per_language: int = 5_000,
    max_features: int = 1_000_000,
    max_order: int = 4,
) -> LanguageModel:
    """Learn word and n-gram frequencies from the ``text`` and ``lang`` columns of ``labelled``.

    A language with more than ``examples_per_language`` rows is downsampled by text hash to about that many
    whole texts. The model keeps at most ``max_features`` entries, with an equal budget for each language's
    most frequent words and its most frequent n-grams of each order up to ``max_order``.

    Rows without a language or text contribute no features, duplicate rows are counted each time, and other
    columns are ignored. More than ``MAX_LANGUAGES`` labels raise an error; empty input gives a model with no languages.
    """
    labelled = labelled.where(F.col("lang").isNotNull()).select(
        F.col("lang").cast("string"), sanitized_text()
    )
    label_counts = (
        labelled.groupBy("lang")
        .count()
        .orderBy(F.desc("count"), "lang")
        .take(MAX_LANGUAGES + 1)
    )
    if len(label_counts) > MAX_LANGUAGES:
        raise ValueError(f"The lang column has more than {MAX_LANGUAGES} values")
    languages = [name for name, _ in label_counts]
    language_idx = (
        F.array_position(F.lit(languages).cast("array<string>"), F.col("lang")) - 1
    ).cast("int")
    n_examples = F.get(
        F.lit([count for _, count in label_counts]).cast("array<long>"), language_idx
    )
    sample = labelled.where(
        F.pmod(F.xxhash64("text"), n_examples) < examples_per_language
    )

    counts = stored(
        sample.select(language_idx.alias("language"), "text")
        .mapInArrow(
            partial(_count_features, max_order=max_order),
            "profile long, feature long, count long",
        )
        .groupBy("profile", "feature")
        .agg(F.sum("count").alias("count")),
        "language-features",
    )
    entries = _select_top_features(
        counts, len(languages) * (max_order + 1), max_features
    ).sort_values(["feature", "profile"])
    entry_language, order = np.divmod(entries["profile"].to_numpy(), max_order + 1)
    unseen_frequency = _UNSEEN_RATIO * entries["frequency"].groupby(order).transform(
        "min"
    )
    feature_starts = np.flatnonzero(change_mask(entries["feature"].to_numpy()))
    return LanguageModel(
        languages,
        max_order,
        pd.Index(entries["feature"].to_numpy()[feature_starts]),
        np.append(feature_starts, len(entries)).astype(np.int32),
        entry_language.astype(np.int16),
        np.log(entries["frequency"] / unseen_frequency).to_numpy(np.float32),
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict each row's language from its full ``text``. Returns ``doc_id``, row ``key``, ``lang_pred`` and ``score``.

    The score ranges from 0 to 1. It is the top language's softmax probability, with the square root of the
    word count as temperature, times the fraction of words that have a known feature. Ties are broken by
    the most training rows, then by language name.

    Texts that are null or contain no letters get ``und`` with score 0, as do all texts if the model has no
    languages. Rows with duplicate or null ids each get a result; other columns are ignored.
    """
    schema = f"key {ROW_KEY_TYPE}, lang_pred string, score double"
    predictions = docs.select(row_key(), sanitized_text()).mapInArrow(
        partial(_predict, model=model), schema
    )
    return predictions.select("key.doc_id", "*")


def keep_identified(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Drop the rows of ``docs`` that are predicted as ``und`` or score below ``min_score``, preserving all columns."""
    is_low_confidence = (F.col("lang_pred") == UNDETERMINED) | (
        F.col("score") < min_score
    )
    return exclude_documents(
        docs, identify_languages(docs, model).where(is_low_confidence)
    )


def _select_top_features(
    counts: DataFrame, n_profiles: int, max_features: int
) -> pd.DataFrame:
    """Return the most frequent features per profile (a language and n-gram order) with their relative ``frequency``."""
    min_counts = np.ones(n_profiles, np.int64)
    totals = np.ones(n_profiles)
    histograms = (
        counts.groupBy("profile", "count")
        .agg(F.count("*").alias("features"))
        .toArrow()
        .to_pandas()
    )
    for profile, histogram in histograms.groupby("profile"):
        min_counts[profile] = min_count_threshold(
            zip(histogram["count"], histogram["features"]), max_features // n_profiles
        )
        totals[profile] = histogram["count"] @ histogram["features"]
    top_features = (
        counts.where(
            F.col("count") >= F.get(F.lit(min_counts), F.col("profile").cast("int"))
        )
        .toArrow()
        .to_pandas()
    )
    return top_features.assign(
        frequency=top_features["count"] / totals[top_features["profile"]]
    )


def _extract_features(
    vocabulary: pa.Array, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and hash of each feature: whole words, or character n-grams of the space-padded words."""
    if order == _WHOLE_WORD_ORDER:
        return np.arange(len(vocabulary)), hash_words(vocabulary).view(np.int64)
    characters = code_points(f" {'  '.join(vocabulary.to_numpy(False))} ")
    word_idx = parent_indices(
        lengths_to_offsets(pc.utf8_length(vocabulary).to_numpy() + 2)
    )
    starts = np.flatnonzero(
        characters != ord(" ")
        if order == 1
        else word_idx[: 1 - order] == word_idx[order - 1 :]
    )
    hashes = np.full(len(starts), order, np.uint64)
    for offset in range(order):
        hashes = chain_hashes(hashes, characters[starts + offset])
    return word_idx[starts], hashes.view(np.int64)


def _count_features(batches: Batches, max_order: int) -> Batches:
    for batch in split_batches(batches, "text", 4 * _SLICE_BYTES):
        languages = batch["language"].to_numpy()
        for language in np.unique(languages).tolist():
            words = tokenize_letter_runs(batch["text"].filter(languages == language))
            word_counts = np.bincount(words.codes)
            for order in range(max_order + 1):
                word_idx, hashes = _extract_features(words.vocabulary, order)
                codes, features = pd.factorize(hashes)
                profile = np.full(len(features), language * (max_order + 1) + order)
                counts = np.bincount(codes, word_counts[word_idx]).astype(np.int64)
                yield pa.record_batch(
                    {"profile": profile, "feature": features, "count": counts}
                )


def _predict(batches: Batches, model: LanguageModel) -> Batches:
    labels = pa.array([*model.languages, UNDETERMINED])
    for batch in split_batches(batches, "text", _SLICE_BYTES):
        predicted_idx = np.full(batch.num_rows, len(model.languages))
        score = np.zeros(batch.num_rows)
        if model.languages:
            words = tokenize_letter_runs(batch["text"])
            gains = model.word_gains(words.vocabulary)
            text_idx, lengths = parent_indices(words.offsets), np.maximum(
                np.diff(words.offsets), 1
            )
            total_gains = np.array(
                [
                    np.bincount(text_idx, gain[words.codes], batch.num_rows)
                    for gain in gains
                ]
            )
            coverage = (
                np.bincount(text_idx, gains.any(axis=0)[words.codes], batch.num_rows)
                / lengths
            )
            likelihoods = np.exp(
                (total_gains - total_gains.max(axis=0)) / np.sqrt(lengths)
            )
            has_letters = pc.match_substring_regex(batch["text"], r"\pL").to_numpy(
                False
            )
            predicted_idx[has_letters] = total_gains.argmax(axis=0)[has_letters]
            score[has_letters] = (coverage / likelihoods.sum(axis=0))[has_letters]
        yield pa.record_batch(
            {
                "key": batch["key"],
                "lang_pred": labels.take(predicted_idx),
                "score": score,
            }
        )
