"""Predefined reports, each taking a SparkSession and a folder of Parquet tables.

Each report applies one operator to a full table and summarises the result as one row per document or neighbour.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from routepulse.llm.class_bigrams import score_texts, train_class_model
from routepulse.llm.corpus import in_fold, read_table
from routepulse.llm.decontamination import find_contamination
from routepulse.llm.language_id import identify_languages, train_language_model
from routepulse.llm.mixing import Mix, mix_sources, round_robin_weights
from routepulse.llm.near_duplicates import MinHash, find_near_duplicates
from routepulse.llm.permutation_index import build_index, search
from routepulse.llm.personal_data import PII_TYPES, find_personal_data
from routepulse.llm.repeated_passages import remove_repeated_passages
from routepulse.llm.secret_ledger import BASE_RULES, SecretLedger
from routepulse.llm.toxicity import score_toxicity, train_toxicity_model
from routepulse.operators.parallelism import repartition_small_scan
from routepulse.sources.scratch import new_scratch_path


def standard_mix(docs: DataFrame) -> Mix:
    """Resample to 1.5 times the corpus size, with round-robin source weights 3, 1 and 2 and at most two epochs."""
    return mix_sources(
        docs, round_robin_weights([3, 1, 2]), budget_share=1.5, max_epochs=2
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many words each document contributes to the standard mix, with its source's size and target."""
    doc_copies = standard_mix(read_table(spark, folder, "documents")).takes
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return doc_copies.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language. One fifth of the documents is held out from training."""
    docs = _read_documents(spark, folder)
    held_out = in_fold(0, 5)
    predictions = identify_languages(docs, train_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def class_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's log10 probability under class bigrams and a unigram baseline. One seventh is held out."""
    docs = _read_documents(spark, folder)
    held_out = in_fold(2, 7)
    model = train_class_model(docs.filter(~held_out))
    return score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeats of 400 bytes or more and report each document's removal counts and remaining text digest."""
    removed_bytes = F.aggregate(
        "spans",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return remove_repeated_passages(
        _read_documents(spark, folder), min_bytes=400
    ).select(
        "doc_id",
        "n_bytes",
        removed_bytes.alias("n_removed"),
        _array_size("spans").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def personal_data_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's PII: rule-based match counts by type, and all spans including learned ones."""
    findings = find_personal_data(_read_documents(spark, folder))
    return _build_span_report(
        findings, F.filter("spans", lambda span: ~span["learned"]), PII_TYPES
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score how likely each document is to be toxic. Labels for one fifth of the documents are held out."""
    docs = _read_documents(spark, folder)
    held_out = in_fold(0, 5)
    model = train_toxicity_model(
        docs, read_table(spark, folder, "labels").filter(~held_out)
    )
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster documents at 85% Jaccard similarity of five-word shingles and flag which ones are kept."""
    return find_near_duplicates(_read_documents(spark, folder), MinHash(min_percent=85))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of each one whose id is a multiple of 100."""
    vectors = read_table(spark, folder, "embeddings")
    return search(
        build_index(vectors), vectors.filter(F.col("vec_id") % 100 == 0), k=10
    )


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Scan each document for secrets using a new ledger."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    findings = SecretLedger(spark, new_scratch_path(spark, "secret-ledger")).scan(docs)
    kinds = [rule.kind for rule in BASE_RULES]
    return _build_span_report(
        findings, F.filter("spans", lambda span: span["kind"].isin(kinds)), kinds
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's benchmark overlap, in runs of 13 words or more, and summarise the matched items."""
    return find_contamination(
        _read_documents(spark, folder), read_table(spark, folder, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        _array_size("item_ids").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        "longest_match",
    )


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return repartition_small_scan(read_table(spark, folder, "documents"))


def _array_size(items: Column | str) -> Column:
    return F.size(items).cast("long")


def _build_span_report(
    findings: DataFrame, base_spans: Column, kinds: Sequence[str]
) -> DataFrame:
    """Return per-document counts of ``base_spans`` by kind, their digest, and all ``spans`` as a string."""

    def format_spans(spans: Column | str) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return _array_size(
            F.filter(base_spans, lambda span: span["kind"] == kind)
        ).alias(f"n_{kind}")

    digest = F.sha2(format_spans(base_spans), 256).alias("base_sha256")
    return findings.select(
        "doc_id", *map(count_spans, kinds), digest, format_spans("spans").alias("spans")
    )
