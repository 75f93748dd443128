"""Run a predefined corpus query over a data directory and write the result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tapeworks.llm import queries
from tapeworks.session import build_session
from tapeworks.sources.parquet import write_parquet

_QUERIES = {
    name: function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if function.__module__ == queries.__name__ and function is not queries.read_corpus
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m tapeworks.llm",
        description=__doc__,
        epilog="\n".join(
            f"{name}: {inspect.getdoc(query).splitlines()[0]}"
            for name, query in _QUERIES.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "name", choices=_QUERIES, metavar="NAME", help="one of the queries below"
    )
    parser.add_argument(
        "--data-dir",
        required=True,
        metavar="PATH",
        help="holds documents.parquet or pages.parquet",
    )
    parser.add_argument("--output", required=True, metavar="PATH", help="a new folder")
    arguments = parser.parse_args(argv)
    result = _QUERIES[arguments.name](
        spark or build_session(f"tapeworks {arguments.name}"), arguments.data_dir
    )
    write_parquet(result, arguments.output, mode="errorifexists")


if __name__ == "__main__":
    main()
