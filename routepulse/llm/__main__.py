"""Command-line entry point: ``python -m routepulse.llm REPORT TABLES OUTPUT``."""

import argparse
from collections.abc import Sequence

from routepulse.llm import queries
from routepulse.session import build_session

REPORTS = {
    "mix": queries.source_mix,
    "languages": queries.document_languages,
    "perplexity": queries.class_model_scores,
    "repeats": queries.repeated_passage_removal,
    "personal-data": queries.personal_data_findings,
    "toxicity": queries.toxicity_scores,
    "near-duplicates": queries.near_duplicate_groups,
    "neighbours": queries.nearest_embeddings,
    "secrets": queries.secret_findings,
    "contamination": queries.benchmark_contamination,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested report and write it as Parquet."""
    parser = argparse.ArgumentParser(
        prog="routepulse.llm", description="Report on a corpus."
    )
    parser.add_argument("report", choices=REPORTS)
    parser.add_argument("tables", help="the folder of Parquet tables")
    parser.add_argument("output", help="a new folder for the report, as Parquet")
    args = parser.parse_args(argv)
    REPORTS[args.report](build_session("corpus-report"), args.tables).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
