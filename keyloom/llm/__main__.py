"""Run a corpus job on a data directory and write its result as Parquet."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from keyloom.llm import jobs
from keyloom.session import build_session

JOBS = (
    jobs.archive_pages,
    jobs.judge_by_rules,
    jobs.classify_quality,
    jobs.group_near_duplicates,
    jobs.count_near_duplicates,
    jobs.dedup_by_minhash,
    jobs.dedup_word_windows,
    jobs.dedup_byte_strings,
    jobs.nearest_embeddings,
    jobs.shard_corpus,
    jobs.encode_pieces,
    jobs.align_corpus,
    jobs.top_collocations,
    jobs.pack_corpus,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job specified on the command line."""
    parser = argparse.ArgumentParser(prog="keyloom.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="the folder with the input tables")
        subparser.add_argument("output", help="a new folder for the result")
    options = parser.parse_args(argv)
    options.job(build_session(), options.data_dir).write.parquet(options.output)


if __name__ == "__main__":
    main()
