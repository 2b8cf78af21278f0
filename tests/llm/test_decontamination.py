"""Test benchmark contamination detection against brute-force n-gram matching."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from routepulse.llm import decontamination
from routepulse.llm.decontamination import decontaminate, find_contamination
from routepulse.llm.queries import benchmark_contamination
from tests.llm.corpora import (
    collect_by_doc_id,
    documents,
    generate_text,
    read_table_rows,
    with_clashing_columns,
)

ITEMS_SCHEMA = "item_id long, text string"


def words_of(text: str | None) -> tuple[bytes, ...]:
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def brute_force(texts, items, window) -> list[tuple[int, int, list[str]]]:
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = words_of(text)
        for start in range(max(len(words) - window + 1, bool(words))):
            ngram_index[words[start : start + window]].add(item_id)
    lengths = {len(ngram) for ngram in ngram_index}
    results = []
    for words in map(words_of, texts):
        matches = [
            (start, n)
            for n in lengths
            for start in range(len(words) - n + 1)
            if words[start : start + n] in ngram_index
        ]
        item_ids = {
            str(item)
            for start, n in matches
            for item in ngram_index[words[start : start + n]]
            if item is not None
        }
        results.append(
            (
                len(words),
                len({start + offset for start, n in matches for offset in range(n)}),
                sorted(item_ids),
            )
        )
    return results


@pytest.mark.parametrize("block_bytes", [decontamination.BENCHMARK_BLOCK_BYTES, 700])
def test_matches_brute_force_on_small_vocabulary(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(decontamination, "BENCHMARK_BLOCK_BYTES", block_bytes)
    rng = random.Random(1)

    def make_text(min_words, max_words):
        return "".join(
            rng.choices(
                ["a ", "B,", "é\n", "É_", "7-"], k=rng.randint(min_words, max_words)
            )
        )

    items = [(i % 25, make_text(3, 14)) for i in range(30)] + [
        (None, "7 7"),
        (40, None),
        (41, "..."),
        (42, "unseen a"),
    ]
    texts = [make_text(0, 60) for _ in range(200)] + [None, "a " * 50]
    rows = collect_by_doc_id(
        find_contamination(
            documents(spark, texts),
            spark.createDataFrame(items, ITEMS_SCHEMA),
            window=5,
        )
    )
    actual = [
        (rows[i].n_words, rows[i].n_hit, rows[i].item_ids) for i in range(len(texts))
    ]
    assert actual == brute_force(texts, items, 5)


def test_longest_match_spans_and_five_percent_threshold(spark):
    item_words = [f"w{i}" for i in range(30)]
    excerpt = " ".join(item_words[4:17])
    texts = [
        f"x y {' '.join(item_words[2:22])} z",
        excerpt + " x" * 247,
        excerpt + " x" * 248,
        " ".join(item_words[:12]),
        " ".join(item_words[12:]),
    ]
    rows = collect_by_doc_id(
        find_contamination(
            documents(spark, texts),
            spark.createDataFrame([(7, " ".join(item_words))], ITEMS_SCHEMA),
        )
    )
    assert (rows[0].longest_match, [tuple(span) for span in rows[0].spans]) == (
        20,
        [(2, 22)],
    )
    assert [rows[i].contaminated for i in range(5)] == [True, True, False, False, True]


def test_filter_handles_edge_case_rows(spark):
    long_text = generate_text(random.Random(2), 500_000) + " a question"
    texts = ["A question?", "clean", "clean", None, "a question", long_text]
    ids = [1, 1, 1, None, None, 2]
    docs_df = with_clashing_columns(documents(spark, texts, ids))
    benchmark_df = with_clashing_columns(
        spark.createDataFrame([(1, "a question")] * 2, ITEMS_SCHEMA)
    )
    clean_df = decontaminate(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns
    assert sorted((row.text for row in clean_df.collect()), key=str) == sorted(
        ["clean", "clean", None, long_text], key=str
    )
    assert (
        find_contamination(docs_df, benchmark_df).filter("doc_id = 2").first().n_hit
        == 2
    )


def test_handles_empty_documents_or_benchmark(spark):
    assert (
        find_contamination(
            documents(spark, []), spark.createDataFrame([(1, "a")], ITEMS_SCHEMA)
        ).count()
        == 0
    )
    assert (
        decontaminate(
            documents(spark, ["a", None]), spark.createDataFrame([], ITEMS_SCHEMA)
        ).count()
        == 2
    )


def test_report_matches_brute_force(spark, exports):
    docs = read_table_rows(exports, "documents")
    rows = collect_by_doc_id(benchmark_contamination(spark, exports))
    items = [
        (item["item_id"], item["text"])
        for item in read_table_rows(exports, "benchmark")
    ]
    for doc, (n_words, n_hit, item_ids) in zip(
        docs, brute_force([doc["text"] for doc in docs], items, 13)
    ):
        digest = hashlib.sha256(",".join(item_ids).encode()).hexdigest()
        assert rows[doc["doc_id"]][1:6] == (
            n_words,
            n_hit,
            len(item_ids),
            digest,
            n_hit > 0 and 20 * n_hit >= n_words,
        )
    assert any(row.contaminated for row in rows.values())
