"""Tests for repeated passage removal against a brute-force sliding-window count."""

import hashlib
import random
import re
from collections import Counter

import pytest

from routepulse.llm import repeated_passages
from routepulse.llm.queries import repeated_passage_removal
from routepulse.llm.repeated_passages import remove_repeated_passages
from tests.llm.corpora import (
    collect_by_doc_id,
    documents,
    generate_text,
    read_table_rows,
    with_clashing_columns,
)


def brute_force(texts: list[str | None], width: int) -> list[tuple[int, list, bytes]]:
    texts = [(text or "").encode() for text in texts]
    window_counts = Counter(
        text[i : i + width] for text in texts for i in range(len(text) - width + 1)
    )
    results = []
    for text in texts:
        removal_mask = bytearray(len(text))
        for i in range(len(text) - width + 1):
            if window_counts[text[i : i + width]] > 1:
                removal_mask[i : i + width] = b"x" * width
        kept = bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )
        results.append(
            (
                len(text),
                [match.span() for match in re.finditer(b"x+", removal_mask)],
                kept,
            )
        )
    return results


def assert_matches_brute_force(spark, texts, width, **options):
    rows = collect_by_doc_id(
        remove_repeated_passages(documents(spark, texts), width, **options)
    )
    actual = [
        (rows[n].n_bytes, [tuple(span) for span in rows[n].spans], rows[n].kept)
        for n in range(len(texts))
    ]
    assert actual == brute_force(texts, width)


def test_removes_400_byte_repeats_and_keeps_399_byte_repeats(spark):
    rng = random.Random(1)
    long = generate_text(rng, 200)[:400]
    short = generate_text(rng, 200)[:399]
    rows = collect_by_doc_id(
        remove_repeated_passages(
            documents(spark, [f"1{long}2{short}3", f"4{short}5{long}"])
        )
    )
    assert (rows[0].kept.decode(), rows[1].kept.decode()) == (
        f"12{short}3",
        f"4{short}5",
    )


@pytest.mark.parametrize(
    ("width", "max_pieces"), [(1, 1_000), (9, 3), (50, 1_000), (75, 2), (400, 4)]
)
def test_random_shared_passages_match_brute_force(spark, width, max_pieces):
    rng = random.Random(width)
    passages = ["".join(rng.choices("ab\0é", k=3 * width + 9)) for _ in range(3)]

    def generate_fragment():
        start = rng.randrange(width + 4)
        suffix = "".join(rng.choices("abcd", k=rng.randrange(width + 4)))
        return rng.choice(passages)[start : start + rng.randrange(2 * width)] + suffix

    texts = [
        "".join(generate_fragment() for _ in range(rng.randrange(5))) for _ in range(60)
    ]
    assert_matches_brute_force(
        spark, [*texts, *texts[:3], "z"], width, max_pieces_per_anchor=max_pieces
    )


def test_periodic_and_very_long_texts(spark):
    rng = random.Random(2)
    long = generate_text(rng, 40_000)
    boundary = repeated_passages.CHUNK_BYTES
    texts = [
        "a" * 400,
        "b" * 401,
        f"x{'ha ' * 60_000}y",
        "de " * 134,
        long,
        long[boundary - 200 : boundary + 200],
    ]
    assert_matches_brute_force(
        spark, [*texts, long[-250:], generate_text(rng, 30) * 9], 400
    )


def test_handles_nulls_duplicates_and_column_collisions(spark):
    texts = [
        None,
        "",
        "repeated row",
        "repeated row",
        "same id",
        "no id",
        "no id either",
    ]
    ids = [1, 2, 3, 3, 3, None, None]
    result_df = remove_repeated_passages(
        with_clashing_columns(documents(spark, texts, ids)), 5
    )
    expected = [
        (doc_id, kept) for doc_id, (_, _, kept) in zip(ids, brute_force(texts, 5))
    ]
    assert Counter(
        (row.doc_id, bytes(row.kept)) for row in result_df.collect()
    ) == Counter(expected)


def test_empty_input(spark):
    assert remove_repeated_passages(documents(spark, [])).count() == 0


def test_report_matches_brute_force_on_full_table(spark, small_exports):
    docs = read_table_rows(small_exports, "documents")
    rows = collect_by_doc_id(repeated_passage_removal(spark, small_exports))
    for doc, (size, spans, kept) in zip(
        docs, brute_force([doc["text"] for doc in docs], 400)
    ):
        assert rows[doc["doc_id"]][1:] == (
            size,
            size - len(kept),
            len(spans),
            hashlib.sha256(kept).hexdigest(),
        )
