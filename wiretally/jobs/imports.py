"""Ingest new capture windows into a store's totals exactly once.

An import selects every window missing from the ledger, regardless of age, and commits its traffic
and ledger rows atomically. Imports are therefore idempotent and safe to restart after a crash.
A failed file is reported, contributes no data, and is retried on the next run.
"""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime
from functools import cached_property

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, isnull, lit, row_number, when

from wiretally.functions import clock, windows
from wiretally.jobs.tables import LEDGER, upsert_totals, build_ledger_entries
from wiretally.operators import captures, flows
from wiretally.schemas import conform_to_schema
from wiretally.sources.csv_files import is_failed_file, read_listed_files
from wiretally.sources.listing import (
    list_folder,
    materialize_listing,
    filter_records_by_captures,
    create_string_table,
)
from wiretally.storage.filesystem import FileSystem, FileStamp
from wiretally.storage.scratch import materialize, scratch_scope
from wiretally.storage.store import Store, Table, Transaction

log = logging.getLogger(__name__)

_OUTCOMES_SCHEMA = (
    "file_path string, file_token string, outcome string, missing_titles string, "
    "valid_rows bigint, merged_rows bigint, dropped_rows bigint, total_volume bigint"
)

# The outcome of every file passed to `import_deliveries`.
DELIVERIES = Table("deliveries", f"path string, {_OUTCOMES_SCHEMA}")


@dataclass(frozen=True)
class ImportReport:
    """Summary of a single import run."""

    # Captures whose window was not yet in the ledger.
    new_files: int
    ingested_files: int
    failed_files: int
    # Sum of the distinct flow key counts of the ingested files.
    merged_rows: int
    # Invalid rows dropped from the ingested files.
    dropped_rows: int
    _all_files: Callable[[], DataFrame] = field(repr=False)

    @cached_property
    def outcomes(self) -> DataFrame:
        """One row per discovered file, with its outcome. Only this property scans subfolders."""
        return conform_to_schema(_to_outcomes(self._all_files()), _OUTCOMES_SCHEMA)


def import_flows(
    store: Store, folder: str, *, now: datetime | None = None
) -> ImportReport:
    """Import the capture files at the top level of `folder`, using `now` as the UTC import time.

    If several valid files share a window, the first by name is ingested. A file that grows or is
    replaced during the import is deferred to the next run. Files for already ingested windows are
    listed but never opened.
    """
    fs = FileSystem(store.spark, folder)
    listing = list_folder(store.spark, folder)
    with scratch_scope(store.spark), store.transaction() as transaction:
        entries = _mark_skipped_files(listing, transaction.read(LEDGER))
        candidates = materialize_listing(
            entries.filter("outcome is null or outcome = 'bad_name'")
        )
        stamps = {
            entry.path: fs.stamp(entry.path)
            for entry in candidates.select("path").collect()
        }
        subfolders = [
            path for path, stamp in stamps.items() if not stamp and fs.is_folder(path)
        ]
        importer = _FileImporter(transaction, stamps=stamps, now=now)
        processed_files = importer.judge(
            candidates.filter(~col("path").isin(subfolders))
        )

    def list_all_files() -> DataFrame:
        is_already_ingested = col("outcome").eqNullSafe("already_ingested")
        unmatched_entries = (
            entries.filter(~is_already_ingested)
            .join(processed_files, "path", "left_anti")
            .collect()
        )
        names = (
            name
            for entry in unmatched_entries
            for name in fs.files_at(folder, entry.file_name)
        )
        ignored_files = create_string_table(store.spark, file_name=names).withColumn(
            "outcome", lit("ignored")
        )
        skipped_files = entries.filter(is_already_ingested).unionByName(
            ignored_files, allowMissingColumns=True
        )
        return processed_files.unionByName(skipped_files, allowMissingColumns=True)

    return _build_report(processed_files, list_all_files)


def import_deliveries(
    store: Store, listing: DataFrame, arrival: Sequence[str]
) -> ImportReport:
    """Import the listed immutable files as if processed sequentially, ordered by `arrival`.

    Outcomes are committed to `DELIVERIES`, and paths already recorded there are skipped.
    """
    with scratch_scope(store.spark), store.transaction() as transaction:
        new_files = listing.join(transaction.read(DELIVERIES), "path", "left_anti")
        candidates = materialize_listing(
            _mark_skipped_files(new_files, transaction.read(LEDGER))
        )
        processed_files = _FileImporter(transaction, arrival=arrival).judge(candidates)
        if not candidates.isEmpty():
            transaction.append(DELIVERIES, _to_outcomes(processed_files).coalesce(1))
    return _build_report(processed_files, lambda: processed_files)


def import_records(
    store: Store, listing: DataFrame, records: DataFrame, *, now: datetime | None = None
) -> DataFrame:
    """Import listed files whose rows have already been landed in `records`.

    Applies the same rules as a folder import. Returns the ingested files.
    """
    with store.transaction() as transaction:
        new_files = materialize_listing(
            captures.pending_captures(
                listing.select("file_name"), transaction.read(LEDGER)
            )
        )
        rejected_files = materialize_listing(
            flows.files_with_wide_ports(filter_records_by_captures(new_files, records))
        )
        for file in rejected_files.collect():
            log.warning("%s: wide_port", file.file_name)
        accepted_files = materialize_listing(
            captures.deduplicate_by_token(
                new_files.join(rejected_files, "file_name", "left_anti")
            )
        )
        if not accepted_files.isEmpty():
            totals = flows.aggregate_flow_totals(
                flows.valid_flows(filter_records_by_captures(accepted_files, records))
            )
            _merge_totals_and_ledger(
                transaction, totals, build_ledger_entries(accepted_files, now)
            )
    return accepted_files


@dataclass(frozen=True)
class _FileImporter:
    """Imports a batch of CSV files within an open transaction."""

    transaction: Transaction
    # Listing columns used to rank files, with the file name as the final tiebreaker.
    arrival: Sequence[str] = ()
    # File metadata recorded before reading, used to detect changes to mutable files.
    stamps: Mapping[str, FileStamp | None] = field(default_factory=dict)
    now: datetime | None = None

    def judge(self, candidates: DataFrame) -> DataFrame:
        """Import the files that have no outcome yet, retrying without any that are unreadable.

        Spark's `ignoreCorruptFiles` would permanently ingest the readable part of a corrupt file.
        """
        is_pending = isnull("outcome")
        while not (
            pending_files := candidates.filter(is_pending).drop("outcome")
        ).isEmpty():
            try:
                checked_files = self._ingest(pending_files)
                return candidates.filter(~is_pending).unionByName(
                    checked_files, allowMissingColumns=True
                )
            except (Py4JJavaError, PySparkException) as error:
                if pending_files.filter(is_failed_file(error)).isEmpty():
                    raise
                outcome = when(is_failed_file(error), "unreadable").otherwise(
                    col("outcome")
                )
                candidates = materialize_listing(
                    candidates.withColumn("outcome", outcome)
                )
        return candidates

    def _ingest(self, pending_files: DataFrame) -> DataFrame:
        """Parse the pending captures once, merge the valid ones, and return each file's outcome."""
        csv_files = read_listed_files(pending_files, captures.CAPTURE_LAYOUT)
        rollup = materialize(captures.roll_up_rows(csv_files.rows))
        checked_files = self._check(csv_files.headers.drop("positions"), rollup)
        checked_files = materialize_listing(
            checked_files.withColumn("recency", _last_seen_priority(self.arrival))
        )
        accepted_files = checked_files.filter(col("outcome") == "ingested")
        if not accepted_files.isEmpty():
            totals = flows.aggregate_flow_totals(
                captures.ingested_flows(accepted_files, rollup, "recency"), "recency"
            )
            _merge_totals_and_ledger(
                self.transaction, totals, build_ledger_entries(accepted_files, self.now)
            )
        return checked_files

    def _check(self, files: DataFrame, rollup: DataFrame) -> DataFrame:
        order_by = [*self.arrival, "file_name"]
        has_changed = col("path").isin(self._changed_paths())
        changed_files = files.filter(has_changed).withColumn(
            "outcome", lit("changed_while_read")
        )
        checked_files = captures.check_files(
            files.filter(~has_changed), rollup, order_by
        )
        return checked_files.unionByName(changed_files, allowMissingColumns=True)

    def _changed_paths(self) -> list[str]:
        if not self.stamps:
            return []
        fs = FileSystem(self.transaction.store.spark, next(iter(self.stamps)))
        return [path for path, stamp in self.stamps.items() if fs.stamp(path) != stamp]


def _mark_skipped_files(listing: DataFrame, ledger: DataFrame) -> DataFrame:
    """Set `outcome` for files that can be skipped without being opened."""
    outcome = (
        when(col("file_name").contains("/"), "ignored")
        .when(col("status") != "capture", col("status"))
        .when(col("known"), "already_ingested")
    )
    return (
        captures.classify_files(listing)
        .join(
            ledger.select("file_token", lit(True).alias("known")), "file_token", "left"
        )
        .withColumn("outcome", outcome)
        .drop("status", "known")
    )


def _last_seen_priority(arrival: Sequence[str]) -> Column:
    """Return a sort key that is highest for the file that determines a flow's `last_seen`.

    Ties on window end go to the earliest arrival. At most `MINUTES_PER_DAY` windows can share an
    end, so keys for different ends never overlap.
    """
    if not arrival:
        return col("window")
    end_minute = windows.end_minute(col("window"))
    arrival_rank = row_number().over(
        Window.partitionBy(end_minute, "outcome").orderBy(*arrival)
    )
    return end_minute * clock.MINUTES_PER_DAY - arrival_rank


def _merge_totals_and_ledger(
    transaction: Transaction, totals: DataFrame, ledger_entries: DataFrame
) -> None:
    upsert_totals(transaction, totals)
    transaction.replace(
        LEDGER, transaction.read(LEDGER).unionByName(ledger_entries).hint("rebalance")
    )


def _to_outcomes(files: DataFrame) -> DataFrame:
    return files.withColumnRenamed("file_name", "file_path")


def _build_report(
    processed_files: DataFrame, list_all_files: Callable[[], DataFrame]
) -> ImportReport:
    outcomes = conform_to_schema(_to_outcomes(processed_files), _OUTCOMES_SCHEMA)
    files = outcomes.filter(
        ~col("outcome").isin("ignored", "already_ingested")
    ).collect()
    for file in files:
        if file.outcome != "ingested":
            log.warning(
                "%s: %s %s", file.file_path, file.outcome, file.missing_titles or ""
            )
    report = ImportReport(
        new_files=sum(file.outcome != "bad_name" for file in files),
        ingested_files=sum(file.outcome == "ingested" for file in files),
        failed_files=sum(file.outcome in captures.FAILURE_OUTCOMES for file in files),
        merged_rows=sum(file.merged_rows or 0 for file in files),
        dropped_rows=sum(file.dropped_rows or 0 for file in files),
        _all_files=list_all_files,
    )
    log.info("%s", report)
    return report
