"""Run one corpus query on a data directory and write the result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from tablecraft.llm import queries
from tablecraft.session import build_session

QUERIES = {
    name: func
    for name, func in inspect.getmembers(queries, inspect.isfunction)
    if list(inspect.signature(func).parameters) == ["spark", "data_dir"]
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query specified on the command line."""
    parser = argparse.ArgumentParser(prog="tablecraft.llm", description=__doc__)
    parser.add_argument("query", choices=QUERIES)
    parser.add_argument("data_dir", help="the folder of the NAME.parquet tables")
    parser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args(argv)
    QUERIES[args.query](build_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
