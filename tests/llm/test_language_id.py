"""Test language identification: backoff order, held-out accuracy and edge cases."""

import zlib

import pytest
from pyspark.sql import functions as F

from routepulse.llm.corpus import read_table
from routepulse.llm.language_id import (
    identify_languages,
    keep_identified,
    train_language_model,
)
from routepulse.llm.queries import document_languages
from tests.llm.corpora import (
    collect_by_doc_id,
    documents,
    read_table_rows,
    with_clashing_columns,
)

# Two synthetic languages. "toto" belongs to the first, although its characters are typical of the second.
EXAMPLES = [
    ("ka", "kala mika laki toto kami"),
    ("zo", "totu otot zuto tozo otzu"),
    (None, "qqq"),
    ("zo", None),
]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        with_clashing_columns(
            spark.createDataFrame(EXAMPLES, "lang string, text string")
        )
    )


def collect_predictions(spark, model, *texts):
    rows = collect_by_doc_id(identify_languages(documents(spark, texts), model))
    return [(rows[i].lang_pred, rows[i].score) for i in range(len(texts))]


def test_known_words_take_precedence_and_unknown_words_back_off_to_char_ngrams(
    spark, model
):
    predictions = collect_predictions(
        spark, model, "TOTO!", "kalaki", "zuzuto", "xmx", "xux"
    )
    assert [language for language, _ in predictions] == ["ka", "ka", "zo", "ka", "zo"]
    assert all(0.5 < score <= 1 for _, score in predictions)


def test_texts_without_letters_are_undetermined_and_unknown_letters_tie(spark, model):
    assert collect_predictions(spark, model, None, "", "12 ?! 😀", "́", "qqq") == [
        ("und", 0)
    ] * 4 + [("zo", 0)]


def test_long_text_is_not_truncated(spark, model):
    assert collect_predictions(spark, model, "kala " * 300_000 + "zuto " * 400_000) == [
        ("zo", 1)
    ]


def test_filter_preserves_columns_and_duplicate_rows(spark, model):
    docs_df = with_clashing_columns(
        documents(
            spark, ["kala", "kala", "12", None, "zuto", "qqq"], [1, 1, 1, None, None, 2]
        )
    )
    identified_df = keep_identified(docs_df, model)
    assert identified_df.columns == docs_df.columns
    assert sorted(row.text for row in identified_df.collect()) == [
        "kala",
        "kala",
        "zuto",
    ]


def test_handles_empty_input(spark, model):
    empty_df = documents(spark, [])
    assert identify_languages(empty_df, model).count() == 0
    assert collect_predictions(
        spark, train_language_model(empty_df.withColumn("lang", F.lit("ka"))), "kala"
    ) == [("und", 0)]


def test_held_out_accuracy_meets_threshold(spark, exports):
    rows = collect_by_doc_id(document_languages(spark, exports))
    docs = read_table_rows(exports, "documents")
    assert all(
        rows[doc["doc_id"]].held_out == (zlib.crc32(b"%d" % doc["doc_id"]) % 5 == 0)
        for doc in docs
    )
    is_correct = [
        rows[doc["doc_id"]].lang_pred == doc["lang"]
        for doc in docs
        if rows[doc["doc_id"]].held_out
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct)


def test_small_sample_model_respects_max_features_and_stays_accurate(spark, exports):
    docs_df = read_table(spark, exports, "documents")
    model = train_language_model(docs_df, examples_per_language=20, max_features=2_000)
    assert 1_000 < len(model.entry_gain) <= 2_000
    assert (
        identify_languages(docs_df, model)
        .join(docs_df, "doc_id")
        .filter("lang = lang_pred")
        .count()
        >= 970
    )
