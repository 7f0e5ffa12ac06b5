"""Command-line interface for the text queries: ``python -m shelfrank.llm NAME --data-dir ...``."""

import argparse

from shelfrank import cli
from shelfrank.llm.queries import QUERIES


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="shelfrank.llm", description="Prepare training text on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="NAME")
    for query in QUERIES:
        cli.add_command(commands, query)
    return parser


if __name__ == "__main__":
    cli.main(parser=build_parser())
