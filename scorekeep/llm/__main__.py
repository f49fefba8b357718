"""Run a ready-made query on the tables of a corpus."""

import argparse
from collections.abc import Sequence

from scorekeep import cli
from scorekeep.llm import queries

COMMANDS = (
    queries.toxicity_scores,
    queries.secret_findings,
    queries.near_duplicate_documents,
    queries.near_duplicate_embeddings,
    queries.repeated_passages,
    queries.source_mix,
    queries.token_round_trip,
    queries.sharded_documents,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected query."""
    parser = argparse.ArgumentParser(
        prog="python -m scorekeep.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for query in COMMANDS:
        cli.add_command(subparsers, query.__name__, query)
    cli.run_command(parser.parse_args(argv))


if __name__ == "__main__":
    main()
