"""Command line: ``python -m tickerloom <command>``, or the same through spark-submit."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tickerloom.jobs import files, ingest
from tickerloom.jobs.daily_run import JOB_VALUE_COLUMNS, DailyRun
from tickerloom.plans.catalog import QUERIES
from tickerloom.runtime import build_session
from tickerloom.settings import ANCHOR_ASSET
from tickerloom.sinks.store import Store
from tickerloom.sources.history_files import read_folder_lines
from tickerloom.sources.responses import read_landed_responses


def _open_store(options: argparse.Namespace) -> Store:
    return Store.open(
        SparkSession.getActiveSession() or build_session(), options.output
    )


def run(options: argparse.Namespace) -> None:
    """Refresh the histories and rebuild all pages, or run one job."""
    daily_run = DailyRun(options.input, _open_store(options), options.anchor)
    if options.job:
        daily_run.run_job(options.job)
    report = (
        daily_run.report(options.job)
        if options.job
        else daily_run.run_all(options.run_id)
    )
    report.show(truncate=False)


def query(options: argparse.Namespace) -> None:
    """Run a named query, store its result as the table <name>_result, and show the first rows."""
    store = _open_store(options)
    function = QUERIES[options.name]
    keeps_state = (
        {"output": store.root}
        if "output" in inspect.signature(function).parameters
        else {}
    )
    store.table(f"{options.name}_result").overwrite(
        function(store.spark, options.input, **keeps_state)
    ).show()


def queries(_options: argparse.Namespace) -> None:
    """List the named queries."""
    for name, function in QUERIES.items():
        print(f"{name:30}{inspect.getdoc(function).splitlines()[0]}")


def load_json(options: argparse.Namespace) -> None:
    """Ingest landed responses, <input>/<asset>/*.json, into the stored history of a market."""
    store = _open_store(options)
    job = {"coin": ingest.ingest_coins, "stock": ingest.ingest_stocks}[options.market]
    print(
        f"The history has {job(store, read_landed_responses(store.spark, options.input)).count()} rows."
    )


def load_csv(options: argparse.Namespace) -> None:
    """Load a folder of <market>_history_24h_<asset>.csv files into a typed table."""
    store = _open_store(options)
    job = {"coin": files.load_coin_files, "stock": files.load_stock_files}[
        options.market
    ]
    print(
        f"Loaded {job(store, read_folder_lines(store.spark, options.input, options.market)).count()} lines."
    )


def audit_csv(options: argparse.Namespace) -> None:
    """Load the history files of both markets from a folder, and store what became of every file there."""
    store = _open_store(options)
    audit = files.audit_history_files(
        store, read_folder_lines(store.spark, options.input)
    )
    audit.groupBy("market", "status").count().orderBy("market", "status").show()


def outputs(options: argparse.Namespace) -> None:
    """Print the folders that hold the current version of every output."""
    for name, output in _open_store(options).outputs().items():
        folders = (
            output.unused_folders()
            if options.unused
            else output.folders() if output.exists() else []
        )
        for folder in folders:
            print(f"{name}\t{folder}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tickerloom", description="Market histories, pages and alerts on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(action, *locations: str) -> argparse.ArgumentParser:
        added = commands.add_parser(
            action.__name__.replace("_", "-"),
            help=action.__doc__,
            description=action.__doc__,
        )
        added.set_defaults(action=action)
        for name in locations:
            added.add_argument(f"--{name}", required=True, help=f"the {name} folder")
        return added

    daily_run = command(run, "input", "output")
    daily_run.add_argument("--job", choices=JOB_VALUE_COLUMNS, help="run only this job")
    daily_run.add_argument(
        "--run-id",
        help="jobs complete under this id are skipped (default: the open run)",
    )
    daily_run.add_argument(
        "--anchor", default=ANCHOR_ASSET, help="the coin whose dates the pages follow"
    )
    command(query, "input", "output").add_argument(
        "name", choices=QUERIES, metavar="name"
    )
    command(queries)
    for loader in (load_json, load_csv):
        command(loader, "input", "output").add_argument(
            "market", choices=["coin", "stock"]
        )
    command(audit_csv, "input", "output")
    command(outputs, "output").add_argument(
        "--unused", action="store_true", help="print superseded folders instead"
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tickerloom").setLevel(logging.INFO)
    options.action(options)
