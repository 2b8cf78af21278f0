"""Incremental secret scanning over content-addressed blobs, using only DataFrame operations.

Each text is keyed by its SHA-256 hash. The ledger is a Parquet directory that records which rule versions
have been run on each blob and where they matched. It stores match offsets, never the secrets themselves.
"""

import hashlib
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from routepulse.llm.corpus import unpack_row_with_column, sanitized_text
from routepulse.operators.skew import fits_broadcast, lookup_join
from routepulse.sources.folders import make_folder
from routepulse.sources.scratch import stored

_LEDGER_SCHEMA = "blob binary, rules array<string>, findings array<struct<rule: string, start: long, end: long>>"


@dataclass(frozen=True)
class Rule:
    """A detection rule that finds the leftmost non-overlapping matches of the Java regex ``pattern``.

    The pattern must not match the empty string. A match is reported only if capture group ``group``
    has at least ``min_length`` characters.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        """Version id derived from the rule definition, so editing a rule triggers a rescan."""
        return f"{self.kind}@{hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:12]}"


# Assignments to credential-like names, cloud access key ids and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
# The base rules plus PEM private keys, JSON web tokens, passwords in URLs and HTTP bearer tokens.
RULES = (
    *BASE_RULES,
    Rule(
        "pem",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*+-----END [A-Z ]{0,20}PRIVATE KEY-----",
    ),
    Rule("jwt", r"eyJ(?<![\w-]eyJ)[\w-]++\.eyJ[\w-]++\.[\w-]++"),
    Rule("url", r"://[^\s:/@]++:[^\s/@]++@"),
    Rule("bearer", r"Bearer [\w.~+/-]{20,}+=*+"),
)


class SecretLedger:
    """Scans texts with ``rules`` and records the results in ``folder``, which is created if missing.

    A ``versions`` DataFrame has a ``text`` column and any others, such as a path and a commit. All input
    rows are preserved, including duplicates and rows with nulls. Null text is treated as the empty blob
    and has no secrets. Empty input adds no ledger entries and produces empty output.
    """

    def __init__(self, spark: SparkSession, folder: str, rules: Sequence[Rule] = RULES):
        if not rules:
            raise ValueError("A scan needs at least one rule")
        self._spark = spark
        self._folder = folder
        self._rules = tuple(rules)
        make_folder(spark, folder)

    def entries(self) -> DataFrame:
        """Return one row per blob and scan, with the ``rules`` that were applied and their ``findings``."""
        return self._spark.read.schema(_LEDGER_SCHEMA).parquet(self._folder)

    def update(self, versions: DataFrame) -> int:
        """Scan the (blob, rule version) pairs missing from the ledger and return their count.

        Each entry is self-contained, so interrupted or repeated scans are safe.
        """
        blobs = versions.select(_content_hash(), sanitized_text())
        applied_rules = (
            self.entries()
            .groupBy("blob")
            .agg(F.flatten(F.collect_set("rules")).alias("seen"))
        )
        pending_rules = F.coalesce(
            F.array_except(self._versions(), "seen"), self._versions()
        ).alias("rules")
        is_new_and_unique = ((F.col("count") == 1) & F.col("seen").isNull()).alias(
            "novel"
        )
        blob_status = stored(
            blobs.groupBy("blob")
            .count()
            .join(applied_rules, "blob", "left")
            .select("blob", pending_rules, is_new_and_unique),
            "blobs",
        )
        num_pairs = blob_status.agg(F.sum(F.size("rules"))).first()[0] or 0
        if num_pairs:
            findings = self._scan(self._texts_to_scan(blobs, blob_status))
            _select_pending_blobs(blob_status).join(
                findings, "blob", "left"
            ).write.mode("append").parquet(self._folder)
        return num_pairs

    def scan(self, versions: DataFrame) -> DataFrame:
        """Update the ledger and return ``versions`` with a ``spans`` column, replacing any existing one.

        Each span has a ``kind``, a ``start`` and an exclusive ``end`` in code points. Spans are sorted by
        start, then by rule order. Spans from different rules may overlap.
        """
        return unpack_row_with_column(
            self._with_findings(versions), "spans", F.coalesce("spans", F.array())
        )

    def redact(self, versions: DataFrame, mask: str = "[SECRET]") -> DataFrame:
        """Update the ledger and return ``versions`` with each group of overlapping spans replaced by ``mask``."""

        def apply_mask(characters: Column) -> Column:
            def extract_gap_text(gap: Column) -> Column:
                return F.array_join(
                    F.slice(characters, gap["start"] + 1, gap["end"] - gap["start"]), ""
                )

            trailing_gap = F.struct(
                F.array_max("spans.end").alias("start"),
                F.size(characters).cast("long").alias("end"),
            )
            return F.array_join(
                F.transform(F.array_append("gaps", trailing_gap), extract_gap_text),
                mask,
            )

        # Wrap the characters in a single-element array so the text is split once instead of once per gap.
        redacted = F.transform(F.array(F.split("row.text", "")), apply_mask)[0]
        text = F.when(F.col("spans").isNull(), F.col("row.text")).otherwise(redacted)
        return unpack_row_with_column(self._with_findings(versions), "text", text)

    def _versions(self) -> Column:
        return F.lit([rule.version for rule in self._rules])

    def _texts_to_scan(self, blobs: DataFrame, blob_status: DataFrame) -> DataFrame:
        """Return one row per pending blob, with its text and the ``rules`` still to be applied.

        A ``novel`` blob occurs once and is not yet in the ledger, so it can be scanned without a shuffle. This
        path is used when the other blobs' hashes fit in a broadcast, as in a deduplicated corpus of any size.
        """
        seen_or_duplicated = blob_status.filter(~F.col("novel"))
        if not fits_broadcast(seen_or_duplicated.select("blob")):
            return _join_pending_text(blobs, _select_pending_blobs(blob_status))
        new_unique_blobs = blobs.join(
            F.broadcast(seen_or_duplicated.select("blob")), "blob", "left_anti"
        )
        return new_unique_blobs.withColumn("rules", self._versions()).unionByName(
            _join_pending_text(blobs, _select_pending_blobs(seen_or_duplicated))
        )

    def _scan(self, blobs: DataFrame) -> DataFrame:
        """Return ``findings`` for each blob that has any. End offsets are a running sum of gap and match lengths."""
        matches = blobs.select(
            "blob", F.inline(F.array(*map(_match_lengths, self._rules)))
        )
        cumulative_window = (
            Window.partitionBy("blob", "rule")
            .orderBy("pos")
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        finding = F.struct(
            "rule", (F.col("end") - F.col("col.match")).alias("start"), "end"
        )
        return (
            matches.select("blob", "rule", "min_length", F.posexplode("lengths"))
            .withColumn(
                "end",
                F.sum(F.col("col.gap") + F.col("col.match")).over(cumulative_window),
            )
            .filter(F.col("col.secret") >= F.col("min_length"))
            .groupBy("blob")
            .agg(F.collect_list(finding).alias("findings"))
        )

    def _with_findings(self, versions: DataFrame) -> DataFrame:
        """Update the ledger and join each version, packed as a ``row`` struct, to its ``spans`` and ``gaps``.

        Gaps are the unmatched ranges before the spans. Both columns are null if the blob has no findings.
        """
        self.update(versions)
        preceding_window = (
            Window.partitionBy("blob")
            .orderBy("start", "place")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        kind = F.element_at(
            F.lit([rule.kind for rule in self._rules]), F.col("place")
        ).alias("kind")
        span = F.struct("start", "place", F.struct(kind, "start", "end").alias("span"))
        gap = F.struct(F.col("covered").alias("start"), F.col("start").alias("end"))
        findings = (
            self.entries()
            .select("blob", F.inline("findings"))
            .withColumn(
                "place", F.array_position(self._versions(), F.col("rule")).cast("int")
            )
            .filter(F.col("place") > 0)
            .withColumn(
                "covered", F.coalesce(F.max("end").over(preceding_window), F.lit(0))
            )
            .groupBy("blob")
            .agg(
                F.sort_array(F.collect_set(span))["span"].alias("spans"),
                F.sort_array(
                    F.collect_list(F.when(F.col("covered") <= F.col("start"), gap))
                ).alias("gaps"),
            )
        )
        hashed_versions = versions.select(F.struct("*").alias("row"), _content_hash())
        row_metadata = F.to_json(F.col("row").withField("text", F.lit("")))
        return lookup_join(
            hashed_versions,
            stored(findings, "findings"),
            ["blob"],
            "left",
            row_metadata,
        )


def _content_hash() -> Column:
    return F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("blob")


def _select_pending_blobs(blob_status: DataFrame) -> DataFrame:
    return blob_status.filter(F.size("rules") > 0).select("blob", "rules")


def _join_pending_text(blobs: DataFrame, pending: DataFrame) -> DataFrame:
    """Join each ``pending`` blob to its text. If the hashes fit in a broadcast, only pending texts are shuffled."""
    if fits_broadcast(pending.select("blob")):
        blobs = blobs.join(F.broadcast(pending.select("blob")), "blob", "left_semi")
    return blobs.dropDuplicates(["blob"]).join(pending, "blob")


def _match_lengths(rule: Rule) -> Column:
    """Return the lengths of each match, its secret and the preceding gap, for blobs where ``rule`` is pending."""
    pattern = F.lit(rule.pattern)
    parts = {
        "gap": F.split("text", pattern),
        "match": F.regexp_extract_all("text", pattern, 0),
        "secret": F.regexp_extract_all("text", pattern, rule.group),
    }
    lengths = F.arrays_zip(
        *(F.transform(texts, F.length).alias(name) for name, texts in parts.items())
    )
    should_extract = F.array_contains("rules", rule.version) & F.regexp_like(
        "text", pattern
    )
    return F.struct(
        F.lit(rule.version).alias("rule"),
        F.lit(rule.min_length).alias("min_length"),
        F.when(should_extract, lengths).alias("lengths"),
    )
