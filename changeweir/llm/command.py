"""Command-line interface that runs a corpus job on a data directory and writes the result."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Mapping, Sequence

from changeweir.llm import queries
from changeweir.queries import Query
from changeweir.session import create_job_session

JOBS = {
    "url-filters": queries.url_filters,
    "html-extraction": queries.html_extraction,
    "quality-rules": queries.quality_rules,
    "quality-classifier": queries.quality_classifier,
    "toxicity": queries.toxicity,
    "license-scan": queries.license_scan,
    "near-dedup": queries.simhash_near_dedup,
    "decontamination": queries.benchmark_decontamination,
    "encode": queries.sentencepiece_round_trip,
    "token-counts": queries.token_counts,
}


def main(jobs: Mapping[str, Query] = JOBS, argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    parser = ArgumentParser(description="Prepare training data for language models.")
    subparsers = parser.add_subparsers(dest="job", required=True)
    for name, job in jobs.items():
        job_parser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        job_parser.add_argument(
            "--data-dir", required=True, help="folder of <table>.parquet"
        )
        job_parser.add_argument(
            "--output", required=True, help="new folder for the result"
        )
    args = parser.parse_args(argv)
    jobs[args.job](create_job_session(args.job), args.data_dir).write.parquet(
        args.output
    )
