"""Run one of the ready-made corpus jobs and store its result as Parquet."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from feedmill.llm import queries
from feedmill.session import build_session

JOBS = (
    queries.language_id,
    queries.quality_classifier,
    queries.quality_rules,
    queries.line_dedup,
    queries.passage_dedup,
    queries.jaccard_join,
    queries.decontamination,
    queries.token_files,
    queries.sharding,
    queries.packing,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m feedmill.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__.partition("\n")[0]
        )
        subparser.add_argument(
            "tables", help="the folder of documents, labels and benchmark"
        )
        subparser.add_argument("output", help="a new folder for the result")
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    args.job(build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
