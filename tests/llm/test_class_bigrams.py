"""Test the class bigram model against reference counts, and exchange gains against recomputed log-likelihoods."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from routepulse.llm import class_bigrams
from routepulse.llm.class_bigrams import score_texts, train_class_model
from routepulse.llm.queries import class_model_scores
from routepulse.llm.word_classes import exchange_gains, log_likelihood
from routepulse.llm.words import spaced_words
from routepulse.operators import skew
from tests.llm.corpora import (
    collect_by_doc_id,
    documents,
    read_table_rows,
    with_clashing_columns,
)

PARTS_OF_SPEECH = [
    ["the", "a", "one"],
    ["cat", "dog", "bus", "tram"],
    ["runs", "waits", "turns"],
]


def generate_sentences(count: int) -> list[str]:
    rng = random.Random(1)
    return [
        " ".join(rng.choice(words) for words in PARTS_OF_SPEECH) for _ in range(count)
    ]


def tokens(text: str | None) -> list[bytes | None]:
    return [*(text or "").encode().lower().split(), None]


def get_class_sequence(model, text: str) -> np.ndarray:
    words = spaced_words(pa.array([text]))
    return model.classes[
        model.lexicon.units(words, model.lexicon.places(words.vocabulary))
    ]


@pytest.fixture(scope="module")
def training():
    return [*generate_sentences(400), "A rare ferry", "RARE É", None]


@pytest.fixture(scope="module")
def model(spark, training):
    return train_class_model(
        with_clashing_columns(documents(spark, training)), n_classes=4, lexicon_words=10
    )


def test_exchange_gains_match_log_likelihood_deltas():
    rng = np.random.default_rng(1)
    token_ids = np.pad(rng.integers(9, size=400), 1)
    classes = rng.integers(4, size=9)
    bigram_counts = np.zeros((9, 9))
    np.add.at(bigram_counts, (token_ids[:-1], token_ids[1:]), 1)

    def count_transitions(assignments):
        return np.eye(4)[assignments].T @ bigram_counts @ np.eye(4)[assignments]

    for token_id in range(9):
        other_memberships = np.eye(4)[classes] * (np.arange(9) != token_id)[:, None]
        contexts = (
            bigram_counts[token_id] @ other_memberships,
            bigram_counts[:, token_id] @ other_memberships,
        )
        gains = exchange_gains(
            count_transitions(classes),
            classes[token_id],
            *contexts,
            bigram_counts[token_id, token_id],
        )
        log_likelihoods = np.array(
            [
                log_likelihood(
                    count_transitions(
                        np.where(np.arange(9) == token_id, target, classes)
                    )
                )
                for target in range(4)
            ]
        )
        assert gains - gains[0] == pytest.approx(log_likelihoods - log_likelihoods[0])


def test_exchange_clustering_recovers_parts_of_speech(spark, model):
    class_sets = [
        set(get_class_sequence(model, " ".join(words))[1:-1])
        for words in PARTS_OF_SPEECH
    ]
    assert sorted(map(sorted, class_sets)) == [[1], [2], [3]]
    rows = collect_by_doc_id(
        score_texts(documents(spark, ["the bus waits", "waits bus the"]), model)
    )
    assert rows[0].unigram_score == pytest.approx(rows[1].unigram_score)
    # There are 36 possible four-token sentences. Unseen words add 512 to classes of about 400 tokens, slightly raising perplexity.
    assert 36**0.25 < rows[0].perplexity < (36 * (1 + 512 / 3 / 400) ** 3) ** 0.25
    assert rows[1].perplexity > 100


def test_scores_match_formula_and_next_token_probabilities_sum_to_one(
    spark, model, training
):
    counts = Counter(token for text in training for token in tokens(text))
    texts = ["The ferry turns", "rare É é unseen rare", "", "a dog " * 800_000]
    rows = collect_by_doc_id(score_texts(documents(spark, texts), model))
    for doc_id, text in enumerate(texts):
        class_ids = get_class_sequence(model, text)
        emission_score = sum(math.log10(counts[token] + 1) for token in tokens(text))
        assert rows[doc_id].score == pytest.approx(
            emission_score + model.log_steps[class_ids[:-1], class_ids[1:]].sum()
        )
        assert rows[doc_id].n_known == sum(token in counts for token in tokens(text))

    emissions = [
        (get_class_sequence(model, (token or b"").decode())[1], count + 1)
        for token, count in counts.items()
    ]
    emissions += [
        (oov_class, 1)
        for oov_class in model.classes[1 : 1 + class_bigrams.SUFFIX_BUCKETS]
    ]
    assert sum(
        weight * 10 ** model.log_steps[:, class_id] for class_id, weight in emissions
    ) == pytest.approx([1] * 4)


def test_training_does_not_depend_on_partitioning(spark, model, training):
    retrained_model = train_class_model(
        documents(spark, training).repartition(5), n_classes=4, lexicon_words=10
    )
    assert np.array_equal(retrained_model.classes, model.classes)


def test_words_with_ten_occurrences_are_clustered_by_context(spark):
    # All 9,000 words share a suffix, so only their context distinguishes the two groups.
    texts = [f"the {i}xx runs" if i % 2 else f"runs {i}xx the" for i in range(9_000)]
    model = train_class_model(documents(spark, texts * 10), n_classes=8)
    eval_texts = [f"the {i}xx runs" for i in range(9_000)]
    rows = collect_by_doc_id(score_texts(documents(spark, eval_texts), model))
    assert (
        min(rows[i].score for i in range(1, 9_000, 2))
        > max(rows[i].score for i in range(0, 9_000, 2)) + 1
    )


@pytest.mark.parametrize(
    "lexicon_words, broadcast_bytes", [(0, skew.MAX_BROADCAST_BYTES), (4, -1)]
)
def test_results_do_not_depend_on_lexicon_size(
    spark, monkeypatch, model, training, lexicon_words, broadcast_bytes
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", broadcast_bytes)
    small_lexicon_model = train_class_model(
        documents(spark, training).repartition(5),
        n_classes=4,
        lexicon_words=lexicon_words,
    )
    assert np.array_equal(small_lexicon_model.classes, model.classes)
    docs_df = documents(spark, [*training, "cat cat unseen dog rare tram", ""])
    actual, expected = (
        collect_by_doc_id(score_texts(docs_df, m)) for m in (small_lexicon_model, model)
    )
    assert all(
        tuple(actual[doc_id]) == pytest.approx(tuple(row))
        for doc_id, row in expected.items()
    )


def test_clusters_words_exceeding_lexicon_length_limit(spark):
    noun, verb = (
        letter * class_bigrams.MAX_LEXICON_WORD_BYTES + "xx" for letter in "nv"
    )
    texts = [
        text.replace("tram", noun).replace("turns", verb)
        for text in generate_sentences(400)
    ]
    model = train_class_model(documents(spark, texts), n_classes=4)
    rows = collect_by_doc_id(
        score_texts(
            documents(spark, [f"the {noun} {verb}", f"the {verb} {noun}"]), model
        )
    )
    assert rows[0].score > rows[1].score + 3


def test_handles_duplicate_ids_and_nulls(spark, model):
    docs_df = with_clashing_columns(
        documents(spark, ["rare", "rare", "ferry x", None], [1, 1, None, None])
    )
    actual = Counter(
        (row.doc_id, row.n_tokens, row.n_known)
        for row in score_texts(docs_df, model).collect()
    )
    assert actual == {(1, 2, 2): 2, (None, 3, 2): 1, (None, 1, 1): 1}


def test_handles_empty_input(spark, model):
    empty_df = documents(spark, [])
    assert score_texts(empty_df, model).count() == 0
    row = score_texts(
        documents(spark, ["a b"]), train_class_model(empty_df, passes=1)
    ).first()
    assert (row.n_tokens, row.n_known, row.unigram_score) == (
        3,
        0,
        0,
    ) and -math.inf < row.score < 0


def test_report_has_exact_counts_and_beats_unigram_baseline_on_held_out_texts(
    spark, exports
):
    rows = collect_by_doc_id(class_model_scores(spark, exports))
    tokens_by_id = {
        doc["doc_id"]: tokens(doc["text"])
        for doc in read_table_rows(exports, "documents")
    }
    held_out_ids = {
        doc_id for doc_id in tokens_by_id if zlib.crc32(b"%d" % doc_id) % 7 == 2
    }
    counts = Counter(
        token
        for doc_id, doc_tokens in tokens_by_id.items()
        if doc_id not in held_out_ids
        for token in doc_tokens
    )
    total = counts.total()
    for doc_id, doc_tokens in tokens_by_id.items():
        baseline = sum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in doc_tokens
        )
        assert rows[doc_id][1:6] == (
            doc_id in held_out_ids,
            len(doc_tokens),
            sum(t in counts for t in doc_tokens),
            total,
            pytest.approx(baseline),
        )
    assert sum(
        rows[doc_id].score > rows[doc_id].base_score for doc_id in held_out_ids
    ) >= 0.9 * len(held_out_ids)
