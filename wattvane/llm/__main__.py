"""Run a corpus job: ``python -m wattvane.llm JOB --data FOLDER --result FOLDER``."""

import argparse
import inspect

from wattvane.llm.queries import JOBS
from wattvane.session import build_session


def main() -> None:
    """Run the job selected on the command line and write its result as Parquet."""
    parser = argparse.ArgumentParser(
        prog="wattvane.llm", description="Run one corpus job."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=inspect.getdoc(job).replace("%", "%%")
        )
        subparser.add_argument(
            "--data", required=True, help="folder of the corpus tables"
        )
        subparser.add_argument(
            "--result", required=True, help="new Parquet folder for the result"
        )
        subparser.set_defaults(job=job)
    args = parser.parse_args()
    spark = build_session(f"wattvane {args.job.__name__}")
    args.job(spark, args.data).write.parquet(args.result)


if __name__ == "__main__":
    main()
