"""Command-line interface. See ``python -m candlemill --help`` for usage."""

import argparse
import inspect
from collections.abc import Sequence

from candlemill.functions.calendar import DAY_NAMES
from candlemill.operators.summaries import with_day_names
from candlemill.plans import export, history
from candlemill.plans.analysis import NoValidBarsError
from candlemill.queries.catalog import QUERIES
from candlemill.session import start_session
from candlemill.sources.tables import read_table


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    options = _build_parser().parse_args(argv)
    try:
        options.run(options)
    except NoValidBarsError as error:
        raise SystemExit(f"candlemill: {error}") from error


def _run_analysis(options: argparse.Namespace) -> None:
    results = history.analyse_history(start_session(), options.input, options.output)
    history.draw_charts(results, options.output)
    results.report.show(vertical=True, truncate=False)
    results.profile.show(vertical=True, truncate=False)
    with_day_names(results.datasets["volume_by_day"], options.locale).show()
    results.audit.show(truncate=False)


def _run_export(options: argparse.Namespace) -> None:
    raw_df = read_table(start_session(), options.data_dir, "bars")
    job = export.resume_export if options.resume else export.export_feed
    job(raw_df, options.output).show(truncate=False)


def _run_query(options: argparse.Namespace) -> None:
    query = QUERIES[options.name]
    kwargs = {"output_dir": options.output} if options.output else {}
    if not kwargs.keys() <= inspect.signature(query).parameters.keys():
        raise SystemExit(
            f"candlemill: {options.name} writes nothing itself; use --save"
        )
    result_df = query(start_session(), options.data_dir, **kwargs)
    if options.save:
        result_df.write.parquet(options.save)
    else:
        result_df.show()


def _list_queries(_options: argparse.Namespace) -> None:
    for name, query in QUERIES.items():
        print(f"{name:31}{inspect.getdoc(query).splitlines()[0]}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "candlemill", description="Spark analytics for market bars."
    )
    subparsers = parser.add_subparsers(required=True)

    analyse_parser = subparsers.add_parser(
        "analyse", help="analyse one instrument's CSV price history"
    )
    analyse_parser.add_argument(
        "input", help="a CSV file, a folder of them, or a .parquet line archive"
    )
    analyse_parser.add_argument(
        "output", help="the folder for datasets, charts and the report"
    )
    analyse_parser.add_argument(
        "--locale", choices=list(DAY_NAMES), default="en", help="of weekday names"
    )
    analyse_parser.set_defaults(run=_run_analysis)

    export_parser = subparsers.add_parser(
        "export", help="write the BI datasets for all instruments"
    )
    export_parser.add_argument("data_dir", help="the folder that holds bars.parquet")
    export_parser.add_argument("output", help="the folder for the datasets")
    export_parser.add_argument(
        "--resume", action="store_true", help="keep what a stopped export finished"
    )
    export_parser.set_defaults(run=_run_export)

    query_parser = subparsers.add_parser(
        "query", help="run a query and show its first rows"
    )
    query_parser.add_argument(
        "name", choices=list(QUERIES), metavar="name", help="see the list command"
    )
    query_parser.add_argument("data_dir", help="the folder that holds the input tables")
    query_parser.add_argument(
        "--save", metavar="PATH", help="write all rows to a new Parquet folder"
    )
    query_parser.add_argument(
        "--output", metavar="PATH", help="for the query's own tables and models"
    )
    query_parser.set_defaults(run=_run_query)

    subparsers.add_parser("list", help="list the queries").set_defaults(
        run=_list_queries
    )
    return parser
