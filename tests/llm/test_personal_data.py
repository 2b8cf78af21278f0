"""Test PII seed rules against reference regexes, and pattern bootstrapping from the seeds. All PII is synthetic."""

import hashlib
import random
import re
from collections import Counter

import pytest

from routepulse.llm.personal_data import find_personal_data, redact_personal_data
from routepulse.llm.queries import personal_data_findings
from routepulse.operators import skew
from tests.llm.corpora import (
    collect_by_doc_id,
    documents,
    read_table_rows,
    with_clashing_columns,
)


def extract_digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value: str) -> bool:
    luhn_digits = "".join(
        str(digit * (1 + i % 2))
        for i, digit in enumerate(reversed(extract_digits(value)))
    )
    return (
        13 <= len(extract_digits(value)) <= 19
        and sum(extract_digits(luhn_digits)) % 10 == 0
    )


REFERENCE_RULES = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda value: True),
    (
        "ip",
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    ("card", r"[0-9]([\x20-]?[0-9])+", is_card),
    (
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
]


def brute_force(text: str) -> list[tuple[str, int, int]]:
    return [
        (kind, *m.span())
        for kind, pattern, is_valid in REFERENCE_RULES
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]


def learned(spark, texts, **options) -> set[tuple[str, str]]:
    rows = collect_by_doc_id(find_personal_data(documents(spark, texts), **options))
    return {
        (s.kind, text[s.start : s.end])
        for i, text in enumerate(texts)
        for s in rows[i].spans
        if s.learned
    }


def test_seed_rules_match_reference_regexes_on_random_fragments(spark):
    rng = random.Random(1)
    fragments = [
        "a@b.c",
        "@",
        "_",
        ".",
        "1.2",
        ".0255",
        ".256",
        "-",
        " ",
        "+1 (",
        "55",
        "😀",
        "٣",
        "x",
    ]
    fragments += ["4111 1111", "4111-1111 11111111"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(20))) for _ in range(3_000)]
    rows = collect_by_doc_id(find_personal_data(documents(spark, texts)))
    seed_spans = [
        [span[:3] for span in rows[i].spans if not span.learned]
        for i in range(len(texts))
    ]
    assert seed_spans == list(map(brute_force, texts))
    assert len({kind for spans in seed_spans for kind, *_ in spans}) == 4


@pytest.mark.parametrize("broadcast_bytes", [skew.MAX_BROADCAST_BYTES, -1])
def test_bootstraps_patterns_over_multiple_generations(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", broadcast_bytes)
    local_numbers = [f"(020) 7946 00{i:02}" for i in range(8)]
    texts = [f"Please ring +44 20 7946 01{i:02}" for i in range(60)] + [
        f"Please ring {number}." for number in local_numbers
    ]
    texts += [f"Fax: {number}" for number in [*local_numbers, "555-0199"]]
    texts += [f"Write to me{i}@example.com" for i in range(9)] + [
        "Write to jo [at] example [dot] com"
    ]
    texts += ["Order no 12345678", "Order no +44 20 7946 0101", "Order no 87654321"]
    first_generation = {("phone", number) for number in local_numbers} | {
        ("email", "jo [at] example [dot] com")
    }
    assert learned(spark, texts, generations=1) == first_generation
    assert learned(spark, texts) == first_generation | {("phone", "555-0199")}


def test_finds_identifiers_five_hops_from_seeds(spark):
    # Two seeds give a pattern a confidence of 2 / 5. It exceeds 0.5 only once the previous identifier is trusted.
    texts = []
    chain = ["first@example.com", *(f"unit470{i}" for i in range(5))]
    for hop, word in enumerate(["Ask", "Tell", "Reach", "Invite", "Remind"]):
        texts += [
            f"{word} {value}"
            for value in ["a@example.com", "b@example.com", *chain[hop : hop + 2]]
        ]
    texts += [f"Order {value}" for value in [chain[-1], "part9001"]]
    assert learned(spark, texts, min_confidence=0.5) == {
        ("email", value) for value in chain[1:]
    }


def test_does_not_learn_pattern_from_single_repeated_seed(spark):
    assert (
        learned(spark, ["Sent by me@example.com"] * 50 + ["Sent by unit4711"]) == set()
    )


def test_handles_edge_case_rows(spark):
    long_text = " ".join(
        [
            "a" * 300_000 + "@",
            "7" * 300_000,
            "0" * 5_000 + ".1.1.1",
            "(" * 100_000,
            "x me@example.com",
        ]
    )
    texts = ["10.0.0.1", "10.0.0.1", "me@example.com", None, "", long_text]
    findings_df = find_personal_data(
        with_clashing_columns(documents(spark, texts, [1, 1, None, None, 2, 3]))
    )
    kind_counts = Counter(
        (row.doc_id, *(span.kind for span in row.spans))
        for row in findings_df.collect()
    )
    assert kind_counts == {
        (1, "ip"): 2,
        (None, "email"): 1,
        (None,): 1,
        (2,): 1,
        (3, "email", "ip"): 1,
    }


def test_redacts_seed_learned_and_overlapping_spans_and_preserves_edge_case_rows(spark):
    cases = [(i, f"Write to me{i}@example.com", "Write to [EMAIL]") for i in range(9)]
    cases += [(0, "Write to jo [at] example [dot] com", "Write to [EMAIL]"), cases[1]]
    cases += [
        (None, "😀 10.0.0.1 or me@10.0.0.2!", "😀 [IP] or [EMAIL]!"),
        (None, None, None),
        (9, "", ""),
    ]
    cases += [(9, "clean", "clean"), (10, "é 10.0.0.3, " * 20_000, "é [IP], " * 20_000)]
    ids, texts, expected_texts = zip(*cases)
    docs_df = with_clashing_columns(documents(spark, texts, ids))
    redacted_df = redact_personal_data(docs_df)
    assert redacted_df.dtypes == docs_df.dtypes
    assert Counter((row.doc_id, row.text) for row in redacted_df.collect()) == Counter(
        zip(ids, expected_texts)
    )


def test_handles_empty_input(spark):
    assert find_personal_data(documents(spark, [])).count() == 0
    assert redact_personal_data(documents(spark, [])).collect() == []


def test_report_matches_reference_regexes(spark, exports):
    rows = collect_by_doc_id(personal_data_findings(spark, exports))
    for doc in read_table_rows(exports, "documents"):
        spans = brute_force(doc["text"])
        formatted_spans = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        counts = (
            sum(span[0] == kind for span in spans) for kind, *_ in REFERENCE_RULES
        )
        assert rows[doc["doc_id"]][1:6] == (
            *counts,
            hashlib.sha256(",".join(formatted_spans).encode()).hexdigest(),
        )
        assert [
            span
            for span in rows[doc["doc_id"]].spans.split(",")
            if span in formatted_spans
        ] == formatted_spans
