"""A class-based bigram language model, following Brown et al. (1992).

A token's probability is P(class | previous class) * P(token | class). Texts are split on ASCII whitespace,
A to Z are lowercased, and an end-of-text token is appended. Each word that occurs at least ten times is
its own clustering unit; rarer and unseen words are hashed by suffix into shared units.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routepulse.llm.arrays import (
    Batches,
    chain_hashes,
    flatten_bytes,
    unpack_numbers,
    to_list_array,
    lengths_to_offsets,
    pack_numbers,
    split_batches,
)
from routepulse.llm.corpus import keep_most_frequent, doc_id, sanitized_text
from routepulse.llm.word_classes import (
    BIGRAMS_SCHEMA,
    cluster_units,
    count_unit_bigrams,
)
from routepulse.llm.words import TokenizedTexts, spaced_words
from routepulse.operators.skew import fits_broadcast
from routepulse.sources.scratch import stored

SUFFIX_BUCKETS = 512
MAX_LEXICON_WORD_BYTES = 64
_FIRST_WORD_UNIT = 1 + SUFFIX_BUCKETS
_MIN_CLUSTERED_COUNT = 10
_SLICE_BYTES = 4 << 20


@dataclass(frozen=True)
class Lexicon:
    """The most frequent ``words`` and their ``counts``, descending. The first ``clustered`` have their own units."""

    words: pa.Array
    counts: np.ndarray
    clustered: int

    def places(self, vocabulary: pa.Array) -> np.ndarray:
        """Return the lexicon index of each word in ``vocabulary``, or -1 if it is missing."""
        # Arrow builds a hash table from the second argument on every call, so pass the smaller array there.
        vocab_indices = pc.index_in(self.words, vocabulary).fill_null(-1).to_numpy()
        lexicon_indices = np.full(len(vocabulary), -1, np.int32)
        lexicon_indices[vocab_indices[vocab_indices >= 0]] = np.flatnonzero(
            vocab_indices >= 0
        )
        return lexicon_indices

    def units(self, words: TokenizedTexts, lexicon_indices: np.ndarray) -> np.ndarray:
        """Return the concatenated unit ids of all texts, with a boundary marker before, between and after them.

        An out-of-lexicon word is mapped to its suffix unit here, even if it has a unit of its own.
        """
        has_own_unit = (lexicon_indices >= 0) & (lexicon_indices < self.clustered)
        units = np.where(
            has_own_unit,
            _FIRST_WORD_UNIT + lexicon_indices,
            _suffix_units(words.vocabulary),
        )
        return np.insert(units[words.codes], words.offsets, 0)


@dataclass(frozen=True)
class ClassBigramModel:
    """A trained model. ``word_counts`` holds each ``word``, its ``count``, and its ``unit`` if the lexicon lacks it.

    ``classes`` grows by one byte per clustered word. All other in-memory fields are bounded in size.
    """

    word_counts: DataFrame
    lexicon: Lexicon
    classes: np.ndarray  # class id of each unit
    log_steps: (
        np.ndarray
    )  # log10 P(class | previous class), minus log10 of the class's smoothed token count
    texts: int
    tokens: int
    distinct_tokens: int


def train_class_model(
    docs: DataFrame, n_classes: int = 64, lexicon_words: int = 200_000, passes: int = 8
) -> ClassBigramModel:
    """Count unigrams and bigrams in the ``text`` of ``docs`` and learn classes in ``passes`` of exchange clustering.

    Each word that occurs at least ten times is clustered by its own bigram counts. Up to ``lexicon_words``
    words are shipped to the tasks, which avoids a join for those words without affecting results. Word
    probabilities use add-one smoothing within each class, with one unseen word per suffix bucket;
    transitions are smoothed towards the class priors.

    A null text is treated as empty and counts as one end-of-text token. Duplicate rows are counted each time,
    count ties are broken by byte order, and other columns are ignored. Empty input gives an empty vocabulary.
    """
    if n_classes < 2:
        raise ValueError(
            "n_classes must be at least 2, since the end of text has a class to itself"
        )
    texts = docs.select(sanitized_text())
    grouped = texts.mapInArrow(
        _count_words, "word string, ending int, count long"
    ).groupBy("word", "ending")
    word_counts = stored(grouped.agg(F.sum("count").alias("count")), "word-counts")
    frequent = keep_most_frequent(
        word_counts.filter(F.octet_length("word") <= MAX_LEXICON_WORD_BYTES),
        lexicon_words,
    )
    frequent = frequent.toArrow().sort_by(
        [("count", "descending"), ("word", "ascending")]
    )
    counts = frequent["count"].to_numpy()
    lexicon = Lexicon(
        frequent["word"].combine_chunks(),
        counts,
        int(np.sum(counts >= _MIN_CLUSTERED_COUNT)),
    )

    is_clustered = F.col("count") >= _MIN_CLUSTERED_COUNT
    is_long = F.octet_length("word") > MAX_LEXICON_WORD_BYTES
    is_overflow = (
        is_clustered & (is_long | (F.col("count") < int(counts[-1])))
        if len(counts)
        else is_clustered
    )
    # Continue the lexicon's sort order so that unit ids do not depend on the lexicon size.
    sorted_words = word_counts.filter(is_overflow).orderBy(
        is_long, F.desc("count"), "word"
    )
    overflow, n_overflow = _assign_unit_ids(
        sorted_words, _FIRST_WORD_UNIT + lexicon.clustered
    )
    n_clustered = lexicon.clustered + n_overflow
    n_units = _FIRST_WORD_UNIT + n_clustered
    if fits_broadcast(overflow.select("word", "unit")):
        units = pa.concat_tables(
            [
                frequent[: lexicon.clustered],
                overflow.toArrow().sort_by("unit").drop_columns("unit"),
            ]
        )
        full_lexicon = Lexicon(
            units["word"].combine_chunks(), units["count"].to_numpy(), n_clustered
        )
        bigrams = texts.mapInArrow(
            partial(_count_bigrams, lexicon=full_lexicon, n_units=n_units),
            BIGRAMS_SCHEMA,
        )
    else:
        encoded = _join_rare_word_units(_encode_texts(texts, lexicon), overflow).select(
            "units", "found"
        )
        bigrams = encoded.mapInArrow(
            partial(_count_joined_bigrams, n_units=n_units), BIGRAMS_SCHEMA
        )

    # Initialize with one class for each of the most frequent words, and all remaining units in the last class.
    initial = np.concatenate(
        [[0], np.full(SUFFIX_BUCKETS, n_classes), 1 + np.arange(n_clustered)]
    ).clip(max=n_classes - 1)
    classes, transitions = cluster_units(bigrams, initial, n_classes, passes)

    # A class's smoothed count is its token count, plus one per unit and one per word in its suffix buckets.
    suffix_counts = (
        word_counts.filter(~is_clustered).groupBy("ending").count().toArrow()
    )
    suffixes, n_words = (column.to_numpy() for column in suffix_counts.columns)
    n_tokens = transitions.sum(axis=1)
    smoothed = (
        n_tokens
        + np.bincount(classes, minlength=n_classes)
        + np.bincount(classes[suffixes], n_words, n_classes)
    )
    n_texts = int(n_tokens[0])
    totals = (
        n_texts,
        int(n_tokens.sum()),
        min(n_texts, 1) + n_clustered + int(n_words.sum()),
    )
    word_counts = word_counts.filter(~is_overflow).unionByName(
        overflow, allowMissingColumns=True
    )
    return ClassBigramModel(
        word_counts.drop("ending"),
        lexicon,
        classes,
        _transition_log_probs(transitions, smoothed),
        *totals,
    )


def score_texts(docs: DataFrame, model: ClassBigramModel) -> DataFrame:
    """Score the full ``text`` of each row.

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``score`` (log10 probability),
    ``unigram_score`` (log10 probability under an add-one unigram model) and ``perplexity``.

    A null or empty text is scored as one end-of-text token. Rows with duplicate or null ids are each scored.
    Other columns are ignored, and empty input gives empty output.
    """
    encoded = _join_rare_word_units(
        _encode_texts(docs.select(doc_id(), sanitized_text()), model.lexicon),
        model.word_counts,
        rare_known=F.count("*"),
        rare_log_counts=F.sum(F.log10(F.col("count") + 1)),
    )
    schema = encoded.drop("units", "found").schema.toDDL() + ", log_steps double"
    log_counts = (
        F.col("log_counts")
        + F.zeroifnull("rare_log_counts")
        + math.log10(model.texts + 1)
    )
    log_total = math.log10(model.tokens + model.distinct_tokens + 1)
    return (
        encoded.mapInArrow(
            partial(
                _sum_transition_log_probs, classes=model.classes, steps=model.log_steps
            ),
            schema,
        )
        .select(
            "doc_id",
            "n_tokens",
            (
                F.col("n_listed") + F.zeroifnull("rare_known") + min(model.texts, 1)
            ).alias("n_known"),
            (log_counts - F.col("n_tokens") * log_total).alias("unigram_score"),
            (log_counts + F.col("log_steps")).alias("score"),
        )
        .withColumn("perplexity", F.pow(10.0, -F.col("score") / F.col("n_tokens")))
    )


def _assign_unit_ids(sorted_words: DataFrame, first_unit: int) -> tuple[DataFrame, int]:
    """Assign consecutive ids from ``first_unit``, keeping the words distributed. Also return the word count."""
    indexed = sorted_words.withColumns(
        {"part": F.spark_partition_id(), "id": F.monotonically_increasing_id()}
    )
    indexed = stored(indexed, "word-units")
    partition_stats = sorted(
        indexed.groupBy("part").agg(F.min("id"), F.count("*")).collect()
    )
    id_offsets = [0] * (partition_stats[-1].part + 1 if partition_stats else 1)
    total = 0
    for partition_id, min_id, n_rows in partition_stats:
        id_offsets[partition_id] = first_unit + total - min_id
        total += n_rows
    unit = F.col("id") + F.lit(id_offsets)[F.col("part")]
    return indexed.withColumn("unit", unit.cast("int")).drop("part", "id"), total


def _encode_texts(texts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Replace each ``text`` with its lexicon encoding and add a unique ``row`` id."""
    passthrough = [f"{name} {dtype}" for name, dtype in texts.drop("text").dtypes]
    schema = ", ".join(
        [
            *passthrough,
            "n_tokens long, n_listed long, log_counts double, units binary, rare array<string>",
        ]
    )
    encoded = texts.mapInArrow(partial(_encode_batches, lexicon=lexicon), schema)
    return stored(
        encoded.withColumn("row", F.monotonically_increasing_id()), "encoded-texts"
    )


def _join_rare_word_units(
    encoded: DataFrame, words: DataFrame, **aggregates: Column
) -> DataFrame:
    """Replace each text's ``rare`` words with the units ``found`` in ``words`` and ``aggregates`` over the matches."""
    found = F.collect_list(
        F.shiftleft(F.col("pos").cast("long"), 32) + F.col("unit")
    ).alias("found")
    # Only words that are long or rare in training reach this join; the lexicon already covers the hot keys.
    matches = encoded.select("row", F.posexplode("rare").alias("pos", "word")).join(
        words, "word"
    )
    by_row = (
        matches.repartition("row")
        .groupBy("row")
        .agg(found, *(v.alias(name) for name, v in aggregates.items()))
    )
    return encoded.drop("rare").join(by_row, "row", "left")


def _transition_log_probs(
    transitions: np.ndarray, class_counts: np.ndarray
) -> np.ndarray:
    n_classes = len(class_counts)
    smoothed = transitions + n_classes * class_counts / class_counts.sum()
    probs = smoothed / smoothed.sum(axis=1, keepdims=True) / np.maximum(class_counts, 1)
    return np.log10(probs, out=np.full_like(probs, -np.inf), where=probs > 0)


def _suffix_units(vocabulary: pa.Array) -> np.ndarray:
    """Return the unit id of each word's suffix bucket, based on a hash of its last two bytes."""
    data, offsets = flatten_bytes(vocabulary)
    last_byte = data[offsets[1:] - 1]
    prev_byte = data[np.maximum(offsets[1:] - 2, offsets[:-1])]
    return (
        1
        + chain_hashes(prev_byte.astype(np.uint64), last_byte)
        % np.uint64(SUFFIX_BUCKETS)
    ).astype(np.int32)


def _count_words(batches: Batches) -> Batches:
    for batch in split_batches(batches, "text", _SLICE_BYTES):
        codes, _, vocabulary = spaced_words(batch["text"])
        yield pa.record_batch(
            {
                "word": vocabulary,
                "ending": _suffix_units(vocabulary),
                "count": np.bincount(codes),
            }
        )


def _count_bigrams(batches: Batches, lexicon: Lexicon, n_units: int) -> Batches:
    tokenized = (
        spaced_words(batch["text"])
        for batch in split_batches(batches, "text", _SLICE_BYTES)
    )
    return count_unit_bigrams(
        (lexicon.units(words, lexicon.places(words.vocabulary)) for words in tokenized),
        n_units,
    )


def _count_joined_bigrams(batches: Batches, n_units: int) -> Batches:
    return count_unit_bigrams(
        (
            _build_unit_sequence(batch)[0]
            for batch in split_batches(batches, "units", _SLICE_BYTES)
        ),
        n_units,
    )


def _encode_batches(batches: Batches, lexicon: Lexicon) -> Batches:
    """Compute lexicon statistics per text and list its out-of-lexicon words, which are marked by negative ``units``."""
    log_counts = np.log10(np.append(lexicon.counts, 0) + 1)
    for batch in split_batches(batches, "text", _SLICE_BYTES):
        words = spaced_words(batch["text"])
        lexicon_indices = lexicon.places(words.vocabulary)
        units = lexicon.units(words, lexicon_indices)[1:].astype(np.int32)
        token_ids = lexicon_indices[words.codes]
        units[np.insert(token_ids < 0, words.offsets[1:], False)] *= -1
        n_tokens = np.diff(words.offsets) + 1
        offsets = lengths_to_offsets(n_tokens)
        rare_positions = np.flatnonzero(token_ids < 0)
        rare_offsets = np.searchsorted(rare_positions, words.offsets)
        yield pa.record_batch(
            {
                **{name: batch[name] for name in batch.schema.names if name != "text"},
                "n_tokens": n_tokens,
                "n_listed": np.diff(words.offsets) - np.diff(rare_offsets),
                "log_counts": np.add.reduceat(
                    np.insert(log_counts[token_ids], words.offsets[1:], 0), offsets[:-1]
                ),
                "units": pack_numbers(offsets, units),
                "rare": to_list_array(
                    rare_offsets, words.vocabulary.take(words.codes[rare_positions])
                ),
            }
        )


def _build_unit_sequence(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the boundary-delimited unit sequence, with ``found`` units filled in, and each text's start offset."""
    units, offsets = unpack_numbers(batch["units"], np.int32)
    rare_positions = np.flatnonzero(units < 0)
    sequence = np.insert(np.abs(units), 0, 0)
    n_found = pc.list_value_length(batch["found"]).fill_null(0).to_numpy()
    rare_index, unit = np.divmod(batch["found"].flatten().to_numpy(), 1 << 32)
    sequence[
        1
        + rare_positions[
            np.repeat(np.searchsorted(rare_positions, offsets[:-1]), n_found)
            + rare_index
        ]
    ] = unit
    return sequence, offsets[:-1]


def _sum_transition_log_probs(
    batches: Batches, classes: np.ndarray, steps: np.ndarray
) -> Batches:
    for batch in split_batches(batches, "units", _SLICE_BYTES):
        units, text_starts = _build_unit_sequence(batch)
        class_ids = classes[units]
        log_probs = np.add.reduceat(steps[class_ids[:-1], class_ids[1:]], text_starts)
        yield batch.drop_columns(["units", "found"]).append_column(
            "log_steps", pa.array(log_probs)
        )
