"""PII detection: strict rules find seed entities, and their context is used to bootstrap further identifiers.

A context pattern is the one or two words before or after an identifier. Confidence propagates over a
bipartite graph of patterns and identifiers: a pattern is scored from the distinct identifiers it
occurs with, and an identifier takes the confidence of its best pattern.
"""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routepulse.llm.arrays import (
    Batches,
    to_list_array,
    lengths_to_offsets,
    split_batches,
)
from routepulse.llm.corpus import (
    ROW_KEY_TYPE,
    row_key,
    unpack_row_with_column,
    sanitized_text,
)
from routepulse.operators.skew import lookup_join
from routepulse.sources.scratch import checkpoint_with_metrics, stored

PII_TYPES = ("email", "ip", "card", "phone")
MIN_IDENTIFIER_LENGTH = 6
_CONTEXT_CHARACTERS = 60

# One regex per PII type. The lookbehinds only prevent retrying a failed match within the same run of characters.
_SEED_PATTERNS = {
    "email": regex.compile(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
    ),
    "ip": regex.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    "card": regex.compile(r"[0-9](?:[ -]?[0-9])++"),
    "phone": regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
_IDENTIFIER_PATTERN = regex.compile(
    r"""
    # An address that is spelled out.
      (?<![\w.]) [\w.]++ \ ?[\[(]at[\])]\ ? \w++ (?: (?: \. | \ ?[\[(]dot[\])]\ ? ) \w++ )++
    # Groups of digits.
    | (?<![\w@.:%+()-]) (?P<number> [0-9+(] [0-9().-]*+ (?![\w@:%]) ) (?: (?<!\.) \ (?&number) )*+
    # A word that holds a digit or an @.
    | (?<![\w@.:%+-]) (?= (?: [^\W0-9] | [.:%+-] )*+ [0-9@] ) [\w@.:%+-]++
    """,
    regex.VERBOSE,
)
_IDENTIFIER_PREFILTER_PATTERN = r"[0-9@]|[\[(]at[\])]"
_CONTEXT_WORD_PATTERN = regex.compile(r"\w+")

_MENTION_TYPE = pa.struct(
    dict(
        start=pa.int64(),
        end=pa.int64(),
        seed=pa.string(),
        instance=pa.int64(),
        patterns=pa.list_(pa.string()),
    )
)
_MENTIONS_SCHEMA = f"""key {ROW_KEY_TYPE},
    mentions array<struct<start: long, end: long, seed: string, instance: long, patterns: array<string>>>"""


def find_personal_data(
    docs: DataFrame, min_confidence: float = 0.7, generations: int | None = None
) -> DataFrame:
    """Return each row's ``doc_id``, row ``key`` and the PII ``spans`` found in its full ``text``.

    A span has a ``kind``, a ``start`` and exclusive ``end`` in code points, a ``confidence`` and a
    ``learned`` flag. Spans are sorted by type in ``PII_TYPES`` order, then by start. The rules detect email
    addresses, IPv4 addresses, card numbers that pass the Luhn check and international phone numbers. A
    learned identifier inherits the type of its seeds (the earlier type on ties) and is flagged wherever
    it occurs. It can contribute further patterns, and iteration continues until no identifier is added or
    gains confidence. Confidence decays with each hop from the seeds, so ``min_confidence`` limits semantic
    drift. Set ``generations`` to cap the number of iterations.

    Null and empty texts have no spans. Repeated identifiers add no weight to a pattern. Rows with duplicate
    or null ids each get an output row. Other columns are ignored. Empty input gives empty output.
    """
    scanned = docs.select(row_key(), sanitized_text()).mapInArrow(
        _find_mentions, _MENTIONS_SCHEMA
    )
    scanned = stored(
        scanned.withColumn("row", F.monotonically_increasing_id()), "mentions"
    )
    mentions = scanned.select("row", F.inline("mentions"))
    labels = _bootstrap_labels(mentions, min_confidence, generations)

    is_learned = F.col("seed").isNull()
    pii_type = F.coalesce("seed", "kind")
    confidence = F.when(is_learned, F.col("confidence")).otherwise(1.0)
    span = F.struct(
        pii_type.alias("kind"),
        "start",
        "end",
        confidence.alias("confidence"),
        is_learned.alias("learned"),
    )
    spans = (
        lookup_join(mentions, labels, ["instance"], "inner", "row")
        .groupBy("row")
        .agg(
            F.sort_array(
                F.collect_list(F.struct(_pii_type_index(pii_type), span.alias("span")))
            )["span"].alias("spans")
        )
    )
    return scanned.join(spans, "row", "left").select(
        "key.doc_id", "key", F.coalesce("spans", F.array()).alias("spans")
    )


def redact_personal_data(
    docs: DataFrame, min_confidence: float = 0.7, generations: int | None = None
) -> DataFrame:
    """Replace each span found by :func:`find_personal_data` with a mask such as ``[EMAIL]``.

    Overlapping spans share one mask, named after the span that starts first (the earlier type on ties).
    All rows and columns are preserved. Texts without spans, including null and empty ones, are unchanged.
    """
    findings = find_personal_data(docs, min_confidence, generations).filter(
        F.size("spans") > 0
    )
    findings = stored(
        findings.select("key", "spans").dropDuplicates(["key"]), "personal-data"
    )
    rows = docs.select(F.struct("*").alias("row"), row_key(), sanitized_text()).join(
        findings, "key", "left"
    )
    has_spans = F.col("spans").isNotNull()
    masked_text = F.arrow_udf(_mask_spans, "string")(
        F.when(has_spans, F.col("text")), "spans"
    )
    return unpack_row_with_column(
        rows, "text", F.when(has_spans, masked_text).otherwise(F.col("row.text"))
    )


def _mask_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    def mask_text(text: str, row_spans: list[dict]) -> str:
        parts, cursor = [], 0
        for span in sorted(row_spans, key=lambda span: span["start"]):
            if span["start"] >= cursor:
                parts += [text[cursor : span["start"]], f"[{span['kind'].upper()}]"]
            cursor = max(cursor, span["end"])
        return "".join(parts) + text[cursor:]

    rows = zip(texts.to_pylist(), spans.to_pylist())
    return pa.array(
        [mask_text(text, row_spans) if row_spans else text for text, row_spans in rows],
        pa.string(),
    )


def _bootstrap_labels(
    mentions: DataFrame, min_confidence: float, generations: int | None
) -> DataFrame:
    """Propagate seed labels and return the ``kind`` and ``confidence`` of each seed or learned ``instance``."""
    edges = stored(
        mentions.select("instance", F.explode("patterns").alias("pattern")).distinct(),
        "pattern-graph",
    )
    seeds = mentions.filter(F.col("seed").isNotNull()).select(
        "instance", F.col("seed").alias("kind")
    )
    labels, total_confidence = _select_most_confident(
        seeds.withColumn("confidence", F.lit(1.0))
    )
    for _ in count() if generations is None else range(generations):
        # Smooth with one negative pseudocount so that patterns with few instances get low confidence.
        scores = (
            F.sum(F.when(F.col("kind") == pii_type, F.col("confidence")))
            / (F.count("*") + 1)
            for pii_type in PII_TYPES
        )
        patterns, _ = checkpoint_with_metrics(
            lookup_join(edges, labels, ["instance"], "left", "pattern")
            .groupBy("pattern")
            .agg(
                F.map_from_arrays(F.lit(list(PII_TYPES)), F.array(*scores)).alias(
                    "shares"
                )
            )
            .select("pattern", F.explode("shares").alias("kind", "confidence"))
            .filter(F.col("confidence") >= min_confidence)
        )
        propagated_labels = lookup_join(
            edges, patterns, ["pattern"], "inner", "instance"
        ).drop("pattern")
        previous_total = total_confidence
        labels, total_confidence = _select_most_confident(
            labels.unionByName(propagated_labels)
        )
        if total_confidence <= previous_total + 1e-9:
            break
    return labels


def _select_most_confident(labels: DataFrame) -> tuple[DataFrame, float]:
    """Return the highest-confidence label for each instance and the sum of those confidences."""
    best_label = F.max(
        F.struct("confidence", -_pii_type_index(F.col("kind")), "kind")
    ).alias("best")
    selected = (
        labels.groupBy("instance")
        .agg(best_label)
        .select("instance", "best.kind", "best.confidence")
    )
    selected, metrics = checkpoint_with_metrics(selected, total=F.sum("confidence"))
    return selected, metrics["total"] or 0.0


def _pii_type_index(pii_type: Column) -> Column:
    return F.array_position(F.lit(list(PII_TYPES)), pii_type)


def _find_mentions(batches: Batches) -> Batches:
    for batch in split_batches(batches, "text", 4 << 20):
        mentions = []
        counts = np.zeros(batch.num_rows, np.int64)
        for row in np.flatnonzero(
            pc.match_substring_regex(batch["text"], _IDENTIFIER_PREFILTER_PATTERN)
        ):
            text = batch["text"][row].as_py()
            for start, end, seed_type in _find_identifiers(text):
                # Only a hash of the identifier leaves the task.
                identifier_hash = (
                    xxhash.xxh3_64_intdigest(text[start:end].lower().encode()) >> 1
                )
                mentions.append(
                    (
                        start,
                        end,
                        seed_type,
                        identifier_hash,
                        _extract_context_patterns(text, start, end),
                    )
                )
                counts[row] += 1
        mentions_by_row = to_list_array(
            lengths_to_offsets(counts), pa.array(mentions, _MENTION_TYPE)
        )
        yield pa.record_batch({"key": batch["key"], "mentions": mentions_by_row})


def _find_identifiers(text: str) -> Iterator[tuple[int, int, str | None]]:
    """Yield seed spans with their PII type, then other candidate identifier spans with ``None``."""
    seed_mask = np.zeros(len(text), bool)
    for pii_type, pattern in _SEED_PATTERNS.items():
        for match in pattern.finditer(text):
            if _is_valid(pii_type, match[0]):
                seed_mask[match.start() : match.end()] = True
                yield *match.span(), pii_type
    for match in _IDENTIFIER_PATTERN.finditer(text):
        start = match.start()
        end = match.start() + len(match[0].rstrip(" .:%+()-"))
        if end - start >= MIN_IDENTIFIER_LENGTH and not seed_mask[start:end].any():
            yield start, end, None


def _is_valid(pii_type: str, value: str) -> bool:
    if pii_type == "ip":
        octets = (octet.lstrip("0") or "0" for octet in value.split("."))
        return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)
    digits = [int(character) for character in value if character.isdigit()]
    if pii_type == "card":
        luhn_sum = sum(digits[::-2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
        )
        return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return pii_type == "email" or 9 <= len(digits) <= 15


def _extract_context_patterns(text: str, start: int, end: int) -> list[str]:
    """Return the span's context patterns, such as ``call me _`` and ``me _ today``. Words with digits become ``#``."""

    def tokenize(context: str) -> list[str]:
        return [
            word if word.isalpha() else "#"
            for word in _CONTEXT_WORD_PATTERN.findall(context.lower())
        ]

    before = tokenize(text[max(start - _CONTEXT_CHARACTERS, 0) : start])
    after = tokenize(text[end : end + _CONTEXT_CHARACTERS])
    patterns = (
        [*before[-1:], "_"],
        [*before[-2:], "_"],
        [*before[-1:], "_", *after[:1]],
        ["_", *after[:2]],
    )
    return sorted(
        {" ".join(pattern) for pattern in patterns if set(pattern) - {"_", "#"}}
    )
