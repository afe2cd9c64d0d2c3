"""Run a corpus job on a data folder, and store its result as Parquet."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from forecourt.llm import plans
from forecourt.session import build_session

JOBS = (
    plans.quality_verdicts,
    plans.exact_copies,
    plans.near_copies,
    plans.deduplicated_lines,
    plans.deduplicated_passages,
    plans.secret_findings,
    plans.document_tokens,
    plans.best_segmentations,
    plans.packed_sequences,
    plans.archived_pages,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job named on the command line."""
    parser = argparse.ArgumentParser(
        prog="python -m forecourt.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument("--data", required=True, help="the data folder")
        subparser.add_argument(
            "--output", required=True, help="a new folder for the result"
        )
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    args.job(spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
