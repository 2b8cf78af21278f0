"""Tests for toxicity classifier accuracy on held-out data. The small corpus uses made-up toxic words."""

import random
import zlib
from collections import Counter

import pytest

from routepulse.llm.queries import toxicity_scores
from routepulse.llm.toxicity import score_toxicity, train_toxicity_model
from tests.llm.corpora import (
    collect_by_doc_id,
    documents,
    generate_text,
    read_table_rows,
    with_clashing_columns,
)

LABELS_SCHEMA = "doc_id long, toxic int"
TOXIC_WORDS = ["grok", "Blarg!", "zûrp", "bakomix"]


def example(rng: random.Random, is_toxic: bool) -> str:
    words = generate_text(rng, rng.randint(5, 200)).split() + rng.choices(
        TOXIC_WORDS, k=3 * is_toxic
    )
    return " ".join(rng.sample(words, len(words)))


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    docs_df = documents(spark, [*(example(rng, n % 8 == 0) for n in range(800)), None])
    labels = [(n, int(n % 8 == 0)) for n in range(801)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (2, 7),
        (9_999, 1),
    ]
    training_dfs = docs_df, spark.createDataFrame(labels, LABELS_SCHEMA)
    return train_toxicity_model(
        *map(with_clashing_columns, training_dfs), examples_per_class=200
    )


def test_classifies_unseen_texts(spark, model):
    rng = random.Random(2)
    rows = collect_by_doc_id(
        score_toxicity(
            documents(spark, [example(rng, n % 2) for n in range(200)]), model
        )
    )
    assert sum(row.predicted == doc_id % 2 for doc_id, row in rows.items()) >= 196
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        for row in rows.values()
    )


def test_detects_toxicity_at_end_of_long_text(spark, model):
    rng = random.Random(3)
    long_text = generate_text(rng, 400_000)
    toxic_suffix = " ".join(example(rng, True) for _ in range(500))
    rows = collect_by_doc_id(
        score_toxicity(
            documents(spark, [long_text, f"{long_text} {toxic_suffix}"]), model
        )
    )
    assert (rows[0].predicted, rows[1].predicted) == (0, 1)


def test_benign_words_in_near_duplicate_toxic_texts_are_not_flagged(spark):
    rng = random.Random(4)
    benign_text = generate_text(rng, 100, "pe du wa xi")
    texts = [example(rng, n % 4 == 0) for n in range(400)] + [
        f"{benign_text} grok blarg zûrp {n}" for n in range(20)
    ]
    labels_df = spark.createDataFrame(
        [(n, int(n % 4 == 0 or n >= 400)) for n in range(420)], LABELS_SCHEMA
    )
    model = train_toxicity_model(documents(spark, texts), labels_df)
    assert score_toxicity(documents(spark, [benign_text]), model).first().predicted == 0


def test_learns_toxic_words_seen_in_only_four_documents(spark):
    rng = random.Random(5)
    toxic_words = [f"zû{first}{second}" for first in "bcdfg" for second in "hjklm"]
    train_texts = [
        f"{generate_text(rng, 30, 'ba ko')} {toxic_words[n % 25] if n < 100 else ''}"
        for n in range(400)
    ]
    labels_df = spark.createDataFrame(
        [(n, int(n < 100)) for n in range(400)], LABELS_SCHEMA
    )
    model = train_toxicity_model(documents(spark, train_texts), labels_df)
    test_texts = [
        f"{generate_text(rng, 30, 'ba ko')} {word}"
        for word in [*toxic_words, *[""] * 25]
    ]
    rows = collect_by_doc_id(score_toxicity(documents(spark, test_texts), model))
    assert [rows[n].predicted for n in range(50)] == [1] * 25 + [0] * 25


def test_handles_nulls_duplicates_and_column_collisions(spark, model):
    docs_df = with_clashing_columns(
        documents(
            spark, ["GROK blarg zûrp"] * 2 + [None, "", "123"], [1, 1, None, None, 2]
        )
    )
    rows = score_toxicity(docs_df, model).collect()
    assert Counter((row.doc_id, row.predicted) for row in rows) == {
        (1, 1): 2,
        (None, 0): 2,
        (2, 0): 1,
    }
    assert all(row.score == 0 for row in rows if row.doc_id != 1)


@pytest.mark.parametrize("labels", [[], [(0, 0)]])
def test_predicts_non_toxic_when_trained_without_toxic_examples(spark, labels):
    docs_df = documents(spark, ["grok blarg"])
    model = train_toxicity_model(docs_df, spark.createDataFrame(labels, LABELS_SCHEMA))
    assert score_toxicity(docs_df, model).first().predicted == 0
    assert score_toxicity(documents(spark, []), model).count() == 0


def test_report_meets_held_out_precision_and_recall_thresholds(spark, large_exports):
    rows = collect_by_doc_id(toxicity_scores(spark, large_exports))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % doc_id) % 5 == 0)
        for doc_id, row in rows.items()
    )
    labelled_rows = [
        (label["toxic"], rows[label["doc_id"]])
        for label in read_table_rows(large_exports, "labels")
    ]
    confusion_matrix = Counter(
        (is_toxic, row.predicted) for is_toxic, row in labelled_rows if row.held_out
    )
    assert confusion_matrix[1, 1] >= 0.95 * (
        confusion_matrix[1, 1] + confusion_matrix[0, 1]
    )
    assert confusion_matrix[1, 1] >= 0.8 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
