"""Command-line interface for running queries and jobs and inspecting published tables."""

import argparse
import dataclasses
import inspect
import logging
import sys
import typing
from collections.abc import Callable, Sequence
from datetime import date
from types import UnionType

from pyspark.sql import DataFrame, SparkSession

from shelfcast.catalog import all_queries
from shelfcast.session import build_session
from shelfcast.sources.csv_files import write_csv
from shelfcast.sources.outputs import OutputFolder

_CONVERTERS = {str: str, int: int, float: float, date: date.fromisoformat}


def main(argv: Sequence[str] | None = None) -> int:
    arguments = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("shelfcast").setLevel(logging.INFO)
    try:
        arguments.action(build_session(), arguments)
    except (FileNotFoundError, ValueError) as exc:
        print(f"error: {exc}", file=sys.stderr)
        return 1
    return 0


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "shelfcast", description="Retail demand forecasting and inventory planning."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    query_subparsers = subparsers.add_parser(
        "run", help="run a query or job"
    ).add_subparsers(required=True, metavar="NAME")
    for name, query in all_queries().items():
        doc = inspect.getdoc(query)
        query_parser = query_subparsers.add_parser(
            name, help=doc.splitlines()[0].replace("%", "%%"), description=doc
        )
        query_parser.add_argument(
            "--source", required=True, help="folder of input tables"
        )
        query_parser.add_argument("--output", help="folder to publish in")
        query_parser.add_argument(
            "--database", help="keep SQL views of the output's tables in this database"
        )
        query_parser.add_argument(
            "--rows", type=int, default=20, help="how many result rows to print"
        )
        _add_query_options(query_parser, query)
        query_parser.set_defaults(action=_run, query=query)

    show_parser = subparsers.add_parser(
        "show", help="list the tables of an output folder, or print one"
    )
    show_parser.add_argument("output")
    show_parser.add_argument("table", nargs="?")
    show_parser.add_argument("--rows", type=int, default=20)
    show_parser.set_defaults(action=_show)

    sql_parser = subparsers.add_parser(
        "sql", help="run a query on the tables of an output folder"
    )
    sql_parser.add_argument("output")
    sql_parser.add_argument("statement")
    sql_parser.add_argument("--rows", type=int, default=20)
    sql_parser.set_defaults(action=_sql)

    expose_parser = subparsers.add_parser(
        "expose", help="keep catalog views of an output folder's current tables"
    )
    expose_parser.add_argument("output")
    expose_parser.add_argument("database")
    expose_parser.set_defaults(action=_expose)

    export_parser = subparsers.add_parser(
        "export", help="copy a published table to a new folder of plain files"
    )
    for name in ("output", "table", "target"):
        export_parser.add_argument(name)
    export_parser.add_argument("--format", choices=("csv", "parquet"), default="csv")
    export_parser.set_defaults(action=_export)

    superseded_parser = subparsers.add_parser(
        "superseded", help="list the folders that newer releases have replaced"
    )
    superseded_parser.add_argument("output")
    superseded_parser.set_defaults(action=_superseded)
    return parser


def _get_query_parameters(query: Callable) -> list[inspect.Parameter]:
    parameters = inspect.signature(query).parameters.values()
    return [
        param
        for param in parameters
        if param.name not in ("spark", "source", "output", "database")
    ]


def _add_query_options(parser: argparse.ArgumentParser, query: Callable) -> None:
    """Add a CLI option for each keyword parameter of the query, expanding dataclasses into one option per field."""

    def add_option(name: str, annotation: type, default: object) -> None:
        if dataclasses.is_dataclass(default):
            for field in dataclasses.fields(default):
                add_option(field.name, field.type, getattr(default, field.name))
            return
        if isinstance(annotation, UnionType):
            annotation = typing.get_args(annotation)[0]
        is_list = typing.get_origin(annotation) is Sequence
        if converter := _CONVERTERS.get(
            typing.get_args(annotation)[0] if is_list else annotation
        ):
            parser.add_argument(
                f"--{name.replace('_', '-')}",
                type=converter,
                nargs="+" if is_list else None,
                default=default,
                help=f"default: {default}",
            )

    for param in _get_query_parameters(query):
        add_option(param.name, param.annotation, param.default)


def _resolve_argument(
    arguments: argparse.Namespace, name: str, default: object
) -> object:
    if not dataclasses.is_dataclass(default):
        return getattr(arguments, name, default)
    field_names = [field.name for field in dataclasses.fields(default)]
    return type(default)(
        **{
            name: _resolve_argument(arguments, name, getattr(default, name))
            for name in field_names
        }
    )


def _run(spark: SparkSession, arguments: argparse.Namespace) -> None:
    query = arguments.query
    query_kwargs = {
        param.name: _resolve_argument(arguments, param.name, param.default)
        for param in _get_query_parameters(query)
    }
    if arguments.database and not arguments.output:
        raise ValueError("--database needs --output")
    parameters = inspect.signature(query).parameters
    if arguments.database and "database" in parameters:
        query_kwargs["database"] = arguments.database
    if "output" in parameters:
        result_df = query(spark, arguments.source, arguments.output, **query_kwargs)
    else:
        result_df = query(spark, arguments.source, **query_kwargs)
        if arguments.output:
            with OutputFolder(spark, arguments.output).release() as folder:
                result_df = folder.write(query.__name__, result_df)
    if arguments.database:
        _expose(spark, arguments)
    _print_table(result_df, arguments.rows)


def _show(spark: SparkSession, arguments: argparse.Namespace) -> None:
    folder = OutputFolder(spark, arguments.output)
    if arguments.table:
        _print_table(folder.read(arguments.table), arguments.rows)
    else:
        for name in folder.names:
            print(name, *folder.locations(name), sep="\n  ")


def _sql(spark: SparkSession, arguments: argparse.Namespace) -> None:
    folder = OutputFolder(spark.newSession(), arguments.output)
    for name in folder.names:
        folder.read(name).createTempView(name)
    _print_table(folder.spark.sql(arguments.statement), arguments.rows)


def _expose(spark: SparkSession, arguments: argparse.Namespace) -> None:
    OutputFolder(spark, arguments.output).expose(arguments.database)


def _export(spark: SparkSession, arguments: argparse.Namespace) -> None:
    df = OutputFolder(spark, arguments.output).read(arguments.table)
    if arguments.format == "csv":
        write_csv(df, arguments.target)
    else:
        df.write.parquet(arguments.target)


def _superseded(spark: SparkSession, arguments: argparse.Namespace) -> None:
    for path in OutputFolder(spark, arguments.output).superseded():
        print(path)


def _print_table(df: DataFrame, n_rows: int) -> None:
    if n_rows:
        df.show(n_rows, truncate=40)
