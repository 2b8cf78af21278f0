"""Test that each corpus pipeline stage transforms the previous stage's output. The secret used here is fake."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from routepulse.llm import __main__ as command_line
from routepulse.sources.scratch import stored
from tests.llm.corpora import generate_text, with_clashing_columns

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
QUESTION = generate_text(random.Random(0), 20)


@pytest.fixture
def folder(spark, tmp_path):
    spark.createDataFrame([(1, QUESTION)], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    return str(tmp_path)


def test_stages_filter_redact_and_mix_synthetic_and_edge_case_rows(spark, folder):
    rng = random.Random(1)
    texts = {doc_id: generate_text(rng, 80) for doc_id in range(6)}
    texts |= {
        6: None,
        7: "",
        8: "12 34",
        9: texts[0] + " ba",
        10: texts[1].upper(),
        11: f"{generate_text(rng, 50)} {QUESTION}",
    }
    texts |= {
        12: f"{texts[2][:99]} password=made-up ko",
        13: generate_text(rng, 200_000),
        None: generate_text(rng, 30),
    }
    rows = [
        (
            doc_id,
            text,
            None if doc_id == 3 else "bk",
            None if doc_id == 4 else "web",
            len(text or ""),
        )
        for doc_id, text in texts.items()
    ]
    docs_df = with_clashing_columns(spark.createDataFrame([*rows, rows[5]], SCHEMA))
    expected_dtypes = docs_df.dtypes
    expected_ids = Counter(row.doc_id for row in docs_df.collect())

    for (name, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [[6, 7, 8], [5, 9, 10], [11], []]
    ):
        docs_df, expected_ids = stored(
            stage(spark, docs_df, folder), name
        ), expected_ids - Counter(dropped_ids)
        assert docs_df.dtypes == expected_dtypes
        assert Counter(row.doc_id for row in docs_df.collect()) == expected_ids
    texts[12] = texts[12].replace("password=made-up", "[SECRET]")
    assert all(
        (row.text, row.n_chars) == (texts[row.doc_id], len(row.text))
        for row in docs_df.collect()
    )

    mixed_counts = Counter(
        row.doc_id
        for row in corpus_pipeline.mix_to_weights(spark, docs_df, folder).collect()
    )
    assert (
        mixed_counts.keys() == expected_ids.keys()
        and mixed_counts[4] == max(mixed_counts.values()) == 2
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, "ba ko", "bk", "web", 5), (2, "Ba ko", "bk", "web", 5)]]
)
def test_run_reads_input_directory(spark, folder, rows):
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    assert sorted(map(tuple, corpus_pipeline.run(spark, folder).collect())) == [
        (*row, repetition) for row in rows[:1] for repetition in (1, 2)
    ]


def test_cli_writes_report(spark, folder, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda name: spark)
    spark.createDataFrame([(1, QUESTION, "bk", "web", 0)], SCHEMA).write.parquet(
        f"{folder}/documents.parquet"
    )
    command_line.main(["contamination", folder, f"{folder}/report"])
    assert spark.read.parquet(f"{folder}/report").first().contaminated
