"""The everyday jobs as commands, for `spark-submit` or a scheduler."""

import argparse
import logging
import time
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException

from wiretally.jobs.export import export
from wiretally.jobs.imports import import_flows
from wiretally.jobs.lookups import (
    LoadReport,
    LookupRefusedError,
    load_hosts,
    load_services,
)
from wiretally.jobs.migration import RestoreRefusedError, restore_from_report
from wiretally.plans.catalog import PLANS
from wiretally.session import build_session
from wiretally.storage.store import ConcurrentWriteError, Store
from wiretally.streaming.imports import start_folder_sync

log = logging.getLogger("wiretally")

_EXPECTED_ERRORS = LookupRefusedError, RestoreRefusedError, ConcurrentWriteError

# Maximum number of rejected rows to log individually. The total count is always logged.
_MAX_LOGGED_REJECTS = 100

_PATH_HELP = {
    "--store": "the store's folder",
    "--folder": "the folder to which the sensor delivers",
    "--file": "the CSV file",
    "--report": "the CSV export: one file or a folder of parts",
    "--ledger": "the ledger as a Parquet table",
    "--data": "the folder of landed Parquet tables",
    "--out": "the folder to write",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code.

    Capture files that fail to import are logged and retried later; they do not fail the command.
    """
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        args.run(args)
    except (OSError, AnalysisException, *_EXPECTED_ERRORS) as error:
        log.error("%s", error)
        return 1
    except KeyboardInterrupt:
        log.info("Stopped; the store is as last committed.")
        return 130
    return 0


def _import_flows(args: Namespace) -> None:
    """Add a folder's new capture files to the totals."""
    import_flows(_open_store(args), args.folder)


def _watch(args: Namespace) -> None:
    """Import capture files as they arrive, until stopped."""
    trigger = {"processingTime": f"{args.seconds} seconds"}
    query = start_folder_sync(_open_store(args), args.folder, trigger)
    try:
        # Poll in Python instead of blocking in the JVM so that KeyboardInterrupt is delivered.
        while query.isActive:
            time.sleep(1)
    finally:
        query.stop()
    query.awaitTermination()


def _load_hosts(args: Namespace) -> None:
    """Replace the host list with a CSV file of addresses or blocks and their names."""
    _log_rejects(load_hosts(_open_store(args), args.file))


def _load_services(args: Namespace) -> None:
    """Replace the service table with a CSV file of addresses, ports and names."""
    _log_rejects(load_services(_open_store(args), args.file))


def _export(args: Namespace) -> None:
    """Write the sorted, named report, replacing an earlier export."""
    export(_open_store(args), args.out, args.format, single_file=args.single_file)


def _restore(args: Namespace) -> None:
    """Fill an empty store from a CSV export and the ledger that belongs to it."""
    store = _open_store(args)
    restore_from_report(store, args.report, store.spark.read.parquet(args.ledger))


def _list_obsolete(args: Namespace) -> None:
    """Print the folders that the store no longer needs."""
    for folder in _open_store(args).obsolete_folders():
        print(folder)


def _query(args: Namespace) -> None:
    """Run a ready-made query, and write its result to a new Parquet table."""
    PLANS[args.name](build_session(), args.data).write.parquet(args.out)


def _open_store(args: Namespace) -> Store:
    return Store(build_session(), args.store)


def _log_rejects(report: LoadReport) -> None:
    if report.dropped_rows:
        for row in report.rejects.take(min(report.dropped_rows, _MAX_LOGGED_REJECTS)):
            log.warning("Skipped %s", row.asDict())


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="wiretally", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[[Namespace], None], *path_flags: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for flag in path_flags:
            subparser.add_argument(flag, required=True, help=_PATH_HELP[flag])
        return subparser

    add_command("load-hosts", _load_hosts, "--store", "--file")
    add_command("load-services", _load_services, "--store", "--file")
    add_command("import-flows", _import_flows, "--store", "--folder")
    watch_parser = add_command("watch", _watch, "--store", "--folder")
    watch_parser.add_argument(
        "--seconds", type=int, default=60, help="how often to look"
    )
    export_parser = add_command("export", _export, "--store", "--out")
    export_parser.add_argument(
        "--format", type=str.lower, choices=["csv", "parquet"], default="csv"
    )
    export_parser.add_argument(
        "--single-file", action="store_true", help="for small reports only"
    )
    add_command("restore", _restore, "--store", "--report", "--ledger")
    add_command("list-obsolete", _list_obsolete, "--store")
    query_parser = add_command("query", _query, "--data", "--out")
    query_parser.add_argument(
        "name", choices=PLANS, metavar="name", help=", ".join(PLANS)
    )
    return parser
