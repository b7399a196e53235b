"""`python -m intakeboard.llm NAME SOURCE OUTPUT` runs one corpus query and writes its result as Parquet."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from intakeboard.llm import queries
from intakeboard.session import get_or_create_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="intakeboard.llm", description=queries.__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="NAME")
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if query.__module__ == queries.__name__ and not name.startswith("_"):
            subparser = subparsers.add_parser(
                name, help=query.__doc__, description=query.__doc__
            )
            subparser.add_argument("source", help="folder that holds documents.parquet")
            subparser.add_argument("output", help="new folder for the result")
            subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    args.query(get_or_create_session(), args.source).write.parquet(args.output)


if __name__ == "__main__":
    main()
