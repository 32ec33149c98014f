"""Command-line interface: run any query by name, or a job that writes to a location of your choice."""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from polyloom.jobs.audience.recommendations import recommend_performers
from polyloom.jobs.audience.streams import DailyTickets, LoyalClients, TicketValidation
from polyloom.jobs.books.batch import run_reports
from polyloom.jobs.florist.load import load_catalogue
from polyloom.jobs.florist.schema import TABLE_NAMES
from polyloom.jobs.graph import catalogue
from polyloom.jobs.graph.store import open_graph, read_graph
from polyloom.jobs.laureates.dataset import build_dataset
from polyloom.jobs.laureates.matching import train_and_match
from polyloom.jobs.laureates.pages import CATEGORIES
from polyloom.jobs.orders import collection
from polyloom.jobs.orders.documents import import_orders
from polyloom.jobs.orders.stream import OrderImport
from polyloom.jobs.registry import AREAS, get_all_queries, get_area_queries
from polyloom.jobs.warehouse.build import build_warehouse
from polyloom.jobs.warehouse.incremental import AlbumUpsert, ManagerShares
from polyloom.operators.patterns import parse_query_parts
from polyloom.plans.history import replay_history
from polyloom.plans.scratch import cleanup_scratch
from polyloom.session import build_session
from polyloom.sources.catalog import Database
from polyloom.sources.delimited import DATAFLOW_DIALECT, TABLE_DIALECT
from polyloom.sources.landing import read_numbered_lines, read_saved_responses
from polyloom.sources.outputs import OutputFolder, write_table
from polyloom.sources.tables import SCHEMAS, read_table, read_tables
from polyloom.streaming.job import read_inbox_stream

_DIALECTS = {"table": TABLE_DIALECT, "dataflow": DATAFLOW_DIALECT}

# Streaming job name -> (job class, source table, lookup tables used for validation).
_STREAM_JOBS = {
    "album-upsert": (AlbumUpsert, "albums", ()),
    "manager-shares": (ManagerShares, "albums", ()),
    "daily-tickets": (DailyTickets, "attendances", ()),
    "loyal-clients": (LoyalClients, "attendances", ()),
    "ticket-validation": (TicketValidation, "attendances", ("parties", "concerts")),
    "order-import": (OrderImport, "landing_lines", ()),
}


def _get_optional_parameters(query: Callable) -> dict[str, object]:
    """Return a query's optional parameters and their defaults."""
    return {
        name: param.default
        for name, param in list(inspect.signature(query).parameters.items())[2:]
    }


def _assignment(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not NAME=VALUE")
    return name, value


def _parse_settings(
    query: Callable, settings: Sequence[tuple[str, str]]
) -> dict[str, object]:
    """Parse each value as a string, an ISO date or JSON, based on the type of the parameter's default."""
    defaults = _get_optional_parameters(query)
    values = {}
    for name, text in settings:
        if name not in defaults:
            raise ValueError(
                f"{query.__name__} has no parameter {name!r}; it has {sorted(defaults)}"
            )
        parse = {str: str, date: date.fromisoformat}.get(
            type(defaults[name]), json.loads
        )
        try:
            values[name] = parse(text)
        except ValueError as error:
            raise ValueError(f"cannot read {text!r} as a value for {name}") from error
    return values


def _list_queries() -> None:
    for area in AREAS:
        print(area)
        for name, query in get_area_queries(area).items():
            parameters = (
                f" [{', '.join(_get_optional_parameters(query))}]"
                if _get_optional_parameters(query)
                else ""
            )
            print(f"  {name}{parameters}: {inspect.getdoc(query)}")


def _get_output_folder(args: argparse.Namespace) -> OutputFolder:
    return OutputFolder(args.output, args.replace)


def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    result = get_all_queries()[args.name](spark, args.data, **args.parameters)
    if not args.output:
        return result
    write_table(result, args.output)
    return None


def _warehouse(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return build_warehouse(args.data, Database.open(spark, args.database, args.output))


def _florist(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    target = Database.open(spark, args.database, args.output)
    outcomes = load_catalogue(read_tables(spark, args.data, *TABLE_NAMES), target)
    return (
        outcomes.groupBy("table_name", "outcome")
        .count()
        .orderBy("table_name", "outcome")
    )


def _books(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    lines = run_reports(
        spark,
        args.input,
        _get_output_folder(args),
        listed_year=args.listed_year,
        counted_year=args.counted_year,
        publisher=args.publisher,
        dialect=_DIALECTS[args.dialect],
    )
    return lines.groupBy("folder").count().orderBy("folder")


def _orders(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return (
        import_orders(read_numbered_lines(spark, args.input), _get_output_folder(args))
        .groupBy()
        .count()
    )


def _order_questions(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.data:
        return collection.import_and_answer(
            spark, args.data, _get_output_folder(args), args.country
        )
    return collection.answer_questions(
        spark, _get_output_folder(args).path("collection"), args.country
    )


def _graph_questions(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.data:
        answers = catalogue.load_and_answer(spark, args.data, _get_output_folder(args))
    else:
        answers = catalogue.answer_questions(
            spark, args.graph, _get_output_folder(args)
        )
    return answers.groupBy("question").count().orderBy("question")


def _match_pattern(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return open_graph(spark, args.input).select(None, *args.pattern)


def _pattern(text: str) -> list:
    try:
        return parse_query_parts(json.loads(text))
    except (TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _replay(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    cleaned_df = replay_history(spark.read.parquet(args.input), args.history)
    return write_table(cleaned_df, args.output, replace=args.replace)


def _laureates(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.responses:
        pages = read_saved_responses(spark, args.responses)
    else:
        pages = read_table(spark, args.data, "laureate_pages")
    dataset = build_dataset(
        pages, read_graph(spark, args.data), args.category, _get_output_folder(args)
    )
    return dataset.groupBy("status").count()


def _match_entities(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    _, evaluation = train_and_match(
        read_graph(spark, args.data), _get_output_folder(args)
    )
    return evaluation


def _recommend(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    attendances = read_table(spark, args.data, "attendances")
    _, evaluation = recommend_performers(
        attendances, args.cutoff, args.count, _get_output_folder(args)
    )
    return evaluation


def _stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    job_class, source_table, lookup_tables = _STREAM_JOBS[args.job]
    job = job_class(spark, args.output, **read_tables(spark, args.data, *lookup_tables))
    with job.keeping_lookups():
        job.start(
            read_inbox_stream(spark, args.input, SCHEMAS[source_table]), args.interval
        ).awaitTermination()
    return job.result()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="polyloom", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    path_help = {
        "data": "folder that holds the input tables",
        "input": "file or folder to read",
        "output": "folder to write to",
    }
    assignment_kwargs = {
        "action": "append",
        "default": [],
        "type": _assignment,
        "metavar": "NAME=VALUE",
    }

    def add_command(
        name: str, handler: Callable, summary: str, *required_paths: str
    ) -> argparse.ArgumentParser:
        sub = subparsers.add_parser(name, help=summary, description=summary)
        sub.set_defaults(run=handler)
        sub.add_argument(
            "--rows", type=int, default=20, help="how many result rows to print"
        )
        sub.add_argument(
            "--conf", **assignment_kwargs, help="a Spark setting, such as spark.master"
        )
        for option in required_paths:
            sub.add_argument(f"--{option}", required=True, help=path_help[option])
        return sub

    subparsers.add_parser("list", help="list the queries and their parameters")

    sub = add_command("query", _query, "run a query by name", "data")
    sub.add_argument("name", help="one of the names that 'list' prints")
    sub.add_argument("--set", **assignment_kwargs, help="set a parameter")
    sub.add_argument(
        "--output",
        help="write the result to this new Parquet folder instead of printing it",
    )

    sub = add_command(
        "warehouse",
        _warehouse,
        "stage the albums and publish the views",
        "data",
        "output",
    )
    sub.add_argument("--database", default="albums")

    sub = add_command(
        "florist",
        _florist,
        "load the florist catalogue under its constraints",
        "data",
        "output",
    )
    sub.add_argument("--database", default="florist")

    sub = add_command(
        "books",
        _books,
        "write the publishing reports from two text files",
        "input",
        "output",
    )
    sub.add_argument("--listed-year", type=int, required=True)
    sub.add_argument("--counted-year", type=int, required=True)
    sub.add_argument("--publisher", required=True)
    sub.add_argument("--dialect", choices=_DIALECTS, default="table")

    add_command(
        "orders", _orders, "import files of JSON order documents", "input", "output"
    )

    sub = add_command(
        "order-questions",
        _order_questions,
        "count, group and find in stored orders",
        "output",
    )
    sub.add_argument(
        "--data", help="first import this folder's landed orders into the output"
    )
    sub.add_argument("--country", required=True)

    sub = add_command(
        "graph-questions",
        _graph_questions,
        "export the answers to the standing graph questions",
        "output",
    )
    source_group = sub.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--data", help="first store this folder's triples as 'graph' in the output"
    )
    source_group.add_argument("--graph", help="a graph that an earlier run stored")

    sub = add_command(
        "match-pattern",
        _match_pattern,
        "run your own pattern on a stored graph",
        "input",
    )
    sub.add_argument(
        "--pattern", type=_pattern, required=True, help="the pattern's parts as JSON"
    )

    sub = add_command(
        "replay",
        _replay,
        "apply a saved cleaning history to a Parquet table",
        "input",
        "output",
    )
    sub.add_argument("--history", required=True, help="the history's JSON file")

    sub = add_command(
        "laureates",
        _laureates,
        "build one category's enriched dataset",
        "data",
        "output",
    )
    sub.add_argument("--category", choices=CATEGORIES, required=True)
    sub.add_argument(
        "--responses",
        help="folder of saved API responses to use instead of the pages table",
    )

    add_command(
        "match-entities",
        _match_entities,
        "learn to match people to entities",
        "data",
        "output",
    )

    sub = add_command(
        "recommend", _recommend, "recommend performers to clients", "data", "output"
    )
    sub.add_argument(
        "--cutoff",
        type=date.fromisoformat,
        required=True,
        help="first day kept for testing",
    )
    sub.add_argument("--count", type=int, default=5, help="recommendations per client")

    sub = add_command(
        "stream",
        _stream,
        "run an incremental job on arriving Parquet files",
        "input",
        "output",
    )
    sub.add_argument("job", choices=_STREAM_JOBS)
    sub.add_argument(
        "--data", help="folder with the tables that ticket-validation checks against"
    )
    sub.add_argument(
        "--interval",
        help="keep polling, say every '1 minute', instead of catching up once",
    )

    for name in subparsers.choices.keys() - {
        "list",
        "query",
        "warehouse",
        "florist",
        "match-pattern",
        "stream",
    }:
        subparsers.choices[name].add_argument(
            "--replace", action="store_true", help="replace earlier outputs"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, print its result or summary, and clean up its intermediate tables."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        _list_queries()
        return
    if args.command == "stream" and _STREAM_JOBS[args.job][2] and not args.data:
        parser.error(f"{args.job} needs --data")
    if args.command == "query":
        if args.name not in get_all_queries():
            parser.error(f"there is no query {args.name!r}; see 'polyloom list'")
        try:
            args.parameters = _parse_settings(get_all_queries()[args.name], args.set)
        except ValueError as error:
            parser.error(str(error))

    spark = build_session(settings=dict(args.conf))
    try:
        result = args.run(spark, args)
        if result is not None:
            result.show(args.rows, truncate=80)
    except FileExistsError as error:
        hint = "pass --replace or choose" if "replace" in args else "choose"
        parser.exit(
            1, f"polyloom: output exists already: {error}; {hint} another --output\n"
        )
    except FileNotFoundError as error:
        parser.exit(1, f"polyloom: input not found: {error}\n")
    except AnalysisException as error:
        parser.exit(1, f"polyloom: {error}\n")
    finally:
        cleanup_scratch(spark)
