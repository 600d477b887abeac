"""Run one corpus job: `python -m jointstats.llm JOB DATA_DIR OUTPUT`."""

import argparse

from jointstats.llm import queries
from jointstats.session import build_session

JOBS = (
    queries.bpe_round_trip,
    queries.document_shards,
    queries.near_duplicates,
    queries.nearest_embeddings,
    queries.quality_verdicts,
    queries.redacted_token_counts,
    queries.repeated_passages,
    queries.secret_scan,
    queries.source_mixture,
    queries.url_verdicts,
)


def main(argv: list[str] | None = None) -> None:
    """Run the job and write its result as Parquet."""
    parser = argparse.ArgumentParser(
        prog="jointstats.llm", description="Run a corpus job."
    )
    subparsers = parser.add_subparsers(metavar="job", required=True)
    for job in JOBS:
        command = subparsers.add_parser(job.__name__, help=job.__doc__.splitlines()[0])
        command.add_argument(
            "data_dir", help="folder of the tables, or catalog:<database>"
        )
        command.add_argument("output", help="a new folder for the result")
        command.set_defaults(job=job)
    args = parser.parse_args(argv)
    spark = build_session(f"jointstats {args.job.__name__}")
    args.job(spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
