"""Run a corpus job on a folder of tables, and show or store its result."""

import inspect
from argparse import ArgumentParser
from collections.abc import Sequence

from hitparade.llm import jobs
from hitparade.session import build_session

_JOBS = (
    jobs.quality_scores,
    jobs.toxicity_scores,
    jobs.language_predictions,
    jobs.language_model_scores,
    jobs.fingerprint_groups,
    jobs.near_duplicate_components,
    jobs.repeated_passages,
    jobs.source_mix,
    jobs.token_digests,
    jobs.token_alignments,
    jobs.nearest_vectors,
    jobs.url_verdicts,
    jobs.filter_interactions,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job named in ``argv``, which defaults to the command-line arguments."""
    parser = ArgumentParser(prog="hitparade.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in _JOBS:
        subparser = subparsers.add_parser(job.__name__, help=inspect.getdoc(job))
        subparser.set_defaults(job=job)
        subparser.add_argument("tables", help="folder of the input tables")
        subparser.add_argument(
            "--output", help="new folder for the whole result, as Parquet"
        )
    args = parser.parse_args(argv)
    result = args.job(build_session(), args.tables)
    if args.output is None:
        result.show(truncate=40)
    else:
        result.write.parquet(args.output)


if __name__ == "__main__":
    main()
