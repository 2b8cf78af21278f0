"""Build a training mix from a table of raw documents.

Each stage takes a Spark session, the previous stage's output, and the directory of Parquet tables.
All but the last preserve the input columns. Every stage treats null ids, languages and sources as
ordinary values, passes extra columns through, and returns empty output for empty input.

    spark-submit corpus_pipeline.py TABLES OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routepulse.llm.corpus import read_table
from routepulse.llm.decontamination import decontaminate
from routepulse.llm.language_id import keep_identified, train_language_model
from routepulse.llm.near_duplicates import drop_near_duplicates
from routepulse.llm.queries import standard_mix
from routepulse.llm.secret_ledger import SecretLedger
from routepulse.operators.parallelism import repartition_small_scan
from routepulse.session import build_session
from routepulse.sources.scratch import new_scratch_path, stored


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on the labelled documents, then drop null, letterless and low-confidence texts."""
    docs = repartition_small_scan(docs)
    return keep_identified(docs, train_language_model(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate identical rows and documents that share 80% of their five-word shingles, keeping the smallest id."""
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are at least 5% benchmark text. Null and empty texts are kept."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and adjust ``n_chars`` to match. No rows are dropped, and rows without secrets are unchanged."""
    text_length = F.zeroifnull(F.length("text"))
    ledger = SecretLedger(spark, new_scratch_path(spark, "secret-ledger"))
    masked = ledger.redact(docs.withColumn("n_chars", F.col("n_chars") - text_length))
    return masked.withColumn("n_chars", F.col("n_chars") + text_length)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to the standard mix, numbering each row's copies from 1 in ``repetition``."""
    return standard_mix(docs).documents


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("secret_scan", mask_secrets),
    ("source_mix", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the ``documents`` table in ``sf_dir``, materializing each result in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Turn a table of raw documents into a training mix."
    )
    parser.add_argument(
        "tables", help="the folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the mix")
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
