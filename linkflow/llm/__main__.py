"""Run a corpus query on a data directory: ``python -m linkflow.llm NAME DATA OUTPUT``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from linkflow.llm import queries
from linkflow.session import build_session
from linkflow.sources.parquet import WRITE_OPTIONS

QUERIES = (
    queries.screened_captures,
    queries.toxicity_scores,
    queries.quality_scores,
    queries.quality_verdicts,
    queries.language_model_scores,
    queries.near_duplicates,
    queries.repeated_passages,
    queries.benchmark_leaks,
    queries.shard_layout,
    queries.packed_pieces,
    queries.top_collocations,
    queries.piece_round_trip,
    queries.embedding_clusters,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        "linkflow.llm", description="Prepare a text corpus for training."
    )
    subcommands = parser.add_subparsers(required=True, metavar="NAME")
    for query in QUERIES:
        subcommand = subcommands.add_parser(
            query.__name__, help=query.__doc__, description=query.__doc__
        )
        subcommand.add_argument("data", help="a folder of the input tables")
        subcommand.add_argument(
            "output", help="a new folder for the result, as Parquet"
        )
        subcommand.set_defaults(query=query)
    args = parser.parse_args(argv)
    spark = build_session(f"linkflow {args.query.__name__}")
    args.query(spark, args.data).write.options(**WRITE_OPTIONS).parquet(args.output)


if __name__ == "__main__":
    main()
