"""Run a built-in query on a folder of Parquet tables, or list the available queries."""

import argparse
from collections.abc import Sequence
from types import ModuleType

from reviewprep.queries.catalog import TOPICS, discover_queries
from reviewprep.scratch import WORK_FOLDER_SETTING
from reviewprep.session import build_session, session_settings


def _format_query_list(topics: Sequence[ModuleType]) -> str:
    lines = []
    for topic in topics:
        lines.append(f"\n{topic.__doc__}")
        lines += [
            f"  {name}\n      {query.__doc__}"
            for name, query in discover_queries(topic).items()
        ]
    return "\n".join(lines)


def main(
    argv: Sequence[str] | None = None, topics: Sequence[ModuleType] = TOPICS
) -> None:
    queries = discover_queries(*topics)
    parser = argparse.ArgumentParser(
        prog=f"python -m {topics[0].__package__}", description=__doc__
    )
    parser.add_argument("query", nargs="?", help="leave out to list the queries")
    parser.add_argument("--tables", help="folder with each table as <name>.parquet")
    parser.add_argument(
        "--output", help="new folder for the result; without it, rows are shown"
    )
    parser.add_argument(
        "--work", help="folder for saved models, tables and streams to resume"
    )
    args = parser.parse_args(argv)
    if args.query is None:
        print(_format_query_list(topics))
        return
    if args.query not in queries:
        parser.error(f"there is no query {args.query}; leave the name out to list them")
    if args.tables is None:
        parser.error("--tables is required to run a query")

    spark = build_session(f"reviewprep {args.query}")
    spark.sparkContext.setLogLevel("ERROR")
    with session_settings(spark, {WORK_FOLDER_SETTING: args.work} if args.work else {}):
        result = queries[args.query](spark, args.tables)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


if __name__ == "__main__":
    main()
