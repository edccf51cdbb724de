"""Run a corpus query: `python -m lendlake.llm <query> --data <folder> --output <folder>`."""

import argparse
import inspect
from collections.abc import Sequence

from lendlake.llm import queries
from lendlake.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="lendlake.llm")
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if list(inspect.signature(query).parameters) == ["spark", "data_dir"]:
            subparser = subparsers.add_parser(
                name, help=query.__doc__.replace("%", "%%")
            )
            subparser.add_argument(
                "--data", required=True, help="the folder of input tables"
            )
            subparser.add_argument(
                "--output", required=True, help="a new folder for the result"
            )
            subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    args.query(build_session("lendlake-corpus"), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
