"""Command-line interface. Run with ``python -m cardmill`` locally or ``spark-submit`` on a cluster."""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from dataclasses import fields

from pyspark.sql import DataFrame

from cardmill.incremental.offer_index import OfferIndex
from cardmill.options import DEFAULTS, LANGUAGES, RAM_SIZES, SORT_ORDERS, RunOptions
from cardmill.plans.catalog import JOBS
from cardmill.plans.scraping import PAGE_FILE_NAMES, export_search, scrape_page_folder
from cardmill.session import build_session
from cardmill.sources.stores import NO_BATCH
from cardmill.sources.tables import write_table


def build_parser() -> argparse.ArgumentParser:
    """Build the parser for the ``jobs``, ``run``, ``search``, ``scrape`` and ``lookup`` subcommands."""
    parser = argparse.ArgumentParser(
        prog="cardmill", description="Turn saved result pages into listing tables."
    )
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("jobs", help="list all jobs").set_defaults(command=_list_jobs)

    run = subparsers.add_parser("run", help="run one job")
    run.set_defaults(command=_run_job)
    run.add_argument("job", choices=JOBS, metavar="JOB")
    run.add_argument("--data", required=True, help="folder with the input tables")
    run.add_argument(
        "--out", help="folder for the tables and models that the job keeps"
    )
    run.add_argument(
        "--arguments",
        type=json.loads,
        default={},
        help="further arguments of the job, as a JSON object",
    )

    search = subparsers.add_parser(
        "search", help="search the saved pages and append what is found to a sheet"
    )
    search.set_defaults(command=_search)
    search.add_argument("--data", required=True, help="folder with the input tables")
    search.add_argument("--store", required=True, help="folder of the datasets")
    search.add_argument(
        "--account",
        type=int,
        default=0,
        help="whose current dataset to use and remember",
    )
    search.add_argument(
        "--pages",
        dest="page_limit",
        type=int,
        help="read at most so many pages of each crawl",
    )
    search.add_argument("--lang", choices=LANGUAGES, default=DEFAULTS.lang)
    search.add_argument("--country", default=DEFAULTS.country)
    search.add_argument("--category", default=DEFAULTS.category)
    search.add_argument(
        "--price-order", choices=SORT_ORDERS, default=DEFAULTS.price_order
    )
    search.add_argument(
        "--dataset",
        dest="dataset_id",
        help="used unless the account has created a dataset",
    )
    search.add_argument(
        "--new-table", action="store_true", help="save to a new dataset and remember it"
    )
    search.add_argument("--sheet", dest="sheet_name", default=DEFAULTS.sheet_name)

    scrape = subparsers.add_parser(
        "scrape", help="extract the listings of a folder of HTML files in any encodings"
    )
    scrape.set_defaults(command=_scrape)
    scrape.add_argument("folder")
    scrape.add_argument(
        "--names", default=PAGE_FILE_NAMES, help="pattern that the files' names fit"
    )

    lookup = subparsers.add_parser(
        "lookup", help="search a stored index of current offers"
    )
    lookup.set_defaults(command=_lookup)
    lookup.add_argument("--index", required=True, help="folder of the index")

    for subparser in (search, lookup):
        subparser.add_argument(
            "--query",
            dest="search_query",
            default=DEFAULTS.search_query,
            help="keywords that titles must hold",
        )
        subparser.add_argument(
            "--ram", nargs="*", type=int, choices=RAM_SIZES, default=DEFAULTS.ram
        )
        for facet in ("screen_size", "cpu", "condition"):
            subparser.add_argument(
                f"--{facet.replace('_', '-')}",
                nargs="*",
                default=getattr(DEFAULTS, facet),
                help="no values: any",
            )
    for subparser in (run, scrape, lookup):
        subparser.add_argument(
            "--result",
            help="write the result here as a new Parquet table instead of showing some",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the subcommand. Any failure exits with a non-zero status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("cardmill").setLevel(logging.INFO)
    args.command(args)


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in JOBS.items():
        print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")


def _run_job(given: argparse.Namespace) -> None:
    job = JOBS[given.job]
    job_kwargs = given.arguments | ({"out_dir": given.out} if given.out else {})
    try:
        inspect.signature(job).bind(None, given.data, **job_kwargs)
    except TypeError as error:
        raise SystemExit(f"{given.job}: {error}") from error
    _write_or_show(job(build_session(), given.data, **job_kwargs), given)


def _search(given: argparse.Namespace) -> None:
    print(
        export_search(
            build_session(), given.data, given.store, _run_options(given), given.account
        )
    )


def _scrape(given: argparse.Namespace) -> None:
    _write_or_show(
        scrape_page_folder(build_session(), given.folder, given.names), given
    )


def _lookup(given: argparse.Namespace) -> None:
    options = _run_options(given)
    index = OfferIndex(build_session(), given.index)
    if index.last_batch() == NO_BATCH:
        raise SystemExit(f"there is no index at {given.index}")
    _write_or_show(index.search(options.search_query, options.facets), given)


def _run_options(given: argparse.Namespace) -> RunOptions:
    return RunOptions(
        **{
            field.name: getattr(given, field.name)
            for field in fields(RunOptions)
            if field.name in given
        }
    )


def _write_or_show(result: DataFrame, given: argparse.Namespace) -> None:
    if given.result:
        write_table(result, given.result)
    else:
        result.show(truncate=60)
