"""Tests for secret scanning against a Python regex reference, and for ledger persistence. All secrets are fake."""

import hashlib
import random
import re

import pytest

from routepulse.llm.queries import secret_findings
from routepulse.llm.secret_ledger import BASE_RULES, Rule, SecretLedger
from routepulse.operators import skew
from tests.llm.corpora import (
    collect_by_doc_id,
    documents,
    uses_python_workers,
    read_table_rows,
    with_clashing_columns,
)

REFERENCE_RULES = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]


def brute_force(text: str | None) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in REFERENCE_RULES
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "ledger")


@pytest.mark.parametrize("broadcast_bytes", [skew.MAX_BROADCAST_BYTES, -1])
def test_spans_match_brute_force_on_random_fragments(
    spark, folder, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(1)
    fragments = [
        "token:",
        "API_Key = '",
        "ſecret=",
        "passwd",
        "=",
        "AKIA",
        "ABCD1234",
        "0123abcdef98",
        "😀",
        " ",
        "\n",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(400)]
    texts += [
        None,
        "",
        "token:token:abcdefg",
        "f" * 23,
        "f" * 24,
        f"é{'0' * 24} " * 20_000,
    ]
    rows = collect_by_doc_id(SecretLedger(spark, folder).scan(documents(spark, texts)))
    assert [[tuple(span) for span in rows[n].spans] for n in range(len(texts))] == list(
        map(brute_force, texts)
    )


def test_default_rules_detect_additional_secret_types(spark, folder):
    secrets = {
        "pem": "-----BEGIN RSA PRIVATE KEY-----\nbWFkZSB1cA==\n-----END RSA PRIVATE KEY-----",
        "jwt": "eyJtYWRl.eyJ1cA.c2ln",
        "url": "://user:made-up@",
        "bearer": "Bearer " + "madeUp" * 4,
    }
    text = " | ".join(secrets.values())
    spans = SecretLedger(spark, folder).scan(documents(spark, [text])).first().spans
    assert {span.kind: text[span.start : span.end] for span in spans} == secrets


def test_scans_only_new_blob_and_rule_version_pairs(spark, folder):
    history = [
        ("a.cfg", 1, "token=made-up"),
        ("b.cfg", 1, "token=made-up"),
        ("a.cfg", 2, "pin 1234"),
    ]
    initial_df = spark.createDataFrame(history, "path string, commit int, text string")
    updated_df = initial_df.union(
        spark.createDataFrame(
            [("c.cfg", 3, "token=made-up"), ("a.cfg", 3, "new")], initial_df.schema
        )
    )
    ledger = SecretLedger(spark, folder, BASE_RULES)
    assert [
        ledger.update(initial_df),
        ledger.update(initial_df),
        ledger.update(updated_df),
    ] == [6, 0, 3]
    assert sorted(
        row.path for row in ledger.scan(updated_df).collect() if row.spans
    ) == ["a.cfg", "b.cfg", "c.cfg"]

    for pattern, expected_span in [
        ("[0-9]{4}", ("pin", 4, 8)),
        ("pin [0-9]{4}", ("pin", 0, 8)),
    ]:
        pin_ledger = SecretLedger(spark, folder, [*BASE_RULES, Rule("pin", pattern)])
        assert pin_ledger.update(updated_df) == 3
        assert [
            tuple(span)
            for span in pin_ledger.scan(updated_df).filter("commit = 2").first().spans
        ] == [expected_span]


@pytest.mark.parametrize("broadcast_bytes", [skew.MAX_BROADCAST_BYTES, -1])
def test_stores_one_entry_per_distinct_blob(
    spark, folder, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", broadcast_bytes)
    existing, unique, duplicate = (f"token=made-up-{n}" for n in range(3))
    ledger = SecretLedger(spark, folder, BASE_RULES)
    ledger.update(documents(spark, [existing]))
    assert ledger.update(
        documents(spark, [existing, unique, duplicate, duplicate, duplicate])
    ) == 2 * len(BASE_RULES)
    assert [len(entry.findings) for entry in ledger.entries().collect()] == [1, 1, 1]


def test_duplicate_ledger_entries_do_not_affect_results(spark, folder):
    docs_df = documents(spark, ["a token=made-up b"])
    ledger = SecretLedger(spark, folder)
    ledger.update(docs_df)
    ledger.entries().write.mode("append").parquet(folder)
    assert len(ledger.scan(docs_df).first().spans) == 1
    assert ledger.redact(docs_df).first().text == "a [SECRET] b"


def test_redaction_merges_overlaps_and_preserves_null_and_duplicate_rows(spark, folder):
    overlapping = f"😀 token='{'ab' * 12}' and {'cd' * 12}"
    access_key = "AKIA" + "X" * 16
    texts = [
        overlapping,
        access_key,
        access_key,
        None,
        "",
        "clean",
        f"{access_key} x " * 20_000,
    ]
    docs_df = with_clashing_columns(
        documents(spark, texts, [1, 2, 2, None, None, 2, 3])
    )
    redacted_df = SecretLedger(spark, folder).redact(docs_df, "#")
    assert redacted_df.columns == docs_df.columns
    expected = ["😀 #' and #", "#", "#", None, "", "clean", "# x " * 20_000]
    assert sorted((row.text for row in redacted_df.collect()), key=str) == sorted(
        expected, key=str
    )
    assert (
        SecretLedger(spark, folder)
        .scan(docs_df)
        .filter("size(spans) > 0 and blob = 'extra'")
        .count()
        == 4
    )


def test_empty_input(spark, folder):
    assert SecretLedger(spark, folder).scan(documents(spark, [])).count() == 0


def test_report_matches_brute_force_on_full_table(spark, exports):
    report_df = secret_findings(spark, exports)
    rows = collect_by_doc_id(report_df)
    for doc in read_table_rows(exports, "documents"):
        spans = brute_force(doc["text"])
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        counts = (
            sum(span[0] == kind for span in spans) for kind, *_ in REFERENCE_RULES
        )
        assert rows[doc["doc_id"]][1:] == (
            *counts,
            hashlib.sha256(serialized.encode()).hexdigest(),
            serialized,
        )
    assert not uses_python_workers(report_df)
