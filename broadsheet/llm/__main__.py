"""Run one corpus query: `python -m broadsheet.llm NAME --data FOLDER [--output FOLDER]`."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from broadsheet.llm import queries
from broadsheet.session import build_session

QUERIES = {
    name: function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if function.__module__ == queries.__name__ and not name.startswith("_")
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a query and write the result to Parquet, or show its first rows."""
    parser = argparse.ArgumentParser(
        prog="broadsheet.llm",
        description=queries.__doc__,
        epilog="names:\n"
        + "\n".join(f"  {name:24}{query.__doc__}" for name, query in QUERIES.items()),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "name", choices=QUERIES, metavar="name", help="one of the names below"
    )
    parser.add_argument("--data", required=True, help="a folder of Parquet tables")
    parser.add_argument(
        "--output",
        help="a new folder for the result as Parquet; without it the first rows are shown",
    )
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(f"broadsheet {args.name}")
    result = QUERIES[args.name](spark, args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(50)


if __name__ == "__main__":
    main()
