"""Apply one corpus operator to a folder of tables, and write its result as Parquet."""

from __future__ import annotations

from argparse import ArgumentParser, RawDescriptionHelpFormatter

from cairnway.registry import discover_queries
from cairnway.session import build_session


def main() -> None:
    queries = discover_queries("cairnway.llm")
    help_lines = (
        f"  {name:<22}{query_fn.__doc__.splitlines()[0]}"
        for name, query_fn in queries.items()
    )
    parser = ArgumentParser(
        prog="python -m cairnway.llm",
        description=__doc__,
        epilog="\n".join(["queries:", *help_lines]),
        formatter_class=RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "name", choices=queries, metavar="NAME", help="one of the queries below"
    )
    parser.add_argument("tables", metavar="TABLES", help="the folder of input tables")
    parser.add_argument("output", metavar="OUTPUT", help="a new folder for the result")
    args = parser.parse_args()
    queries[args.name](build_session(args.name), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
