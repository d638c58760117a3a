"""Bootstrap a store from an exported report when the source captures no longer exist."""

import logging
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    format_string,
    isnotnull,
    isnull,
    when,
)

from wiretally.functions import windows
from wiretally.jobs.tables import LEDGER, TOTALS, with_token_bounds
from wiretally.operators import flows
from wiretally.schemas import FLOW_FIELDS, FLOW_KEY, REPORT_TITLES
from wiretally.sources.csv_files import CsvLayout, read_listed_files
from wiretally.sources.listing import list_file, list_folder
from wiretally.storage.filesystem import FileSystem
from wiretally.storage.scratch import ScratchTable, materialize, scratch_scope
from wiretally.storage.store import Store

log = logging.getLogger(__name__)

_REPORT_LAYOUT = CsvLayout(
    {column: [header] for column, header in REPORT_TITLES.items()}
)


class RestoreRefusedError(ValueError):
    """Raised when a restore is rejected. `outcome` gives the reason; the store is unchanged."""

    def __init__(self, outcome: str, detail: object):
        super().__init__(f"The report was refused: {outcome} {detail}")
        self.outcome = outcome


@dataclass(frozen=True)
class RestoreReport:
    """Result of `restore_from_report`."""

    restored_rows: int
    set_aside_rows: int
    # The rejected rows as exported, each with its `reason`.
    set_aside: DataFrame = field(repr=False)


def restore_from_report(
    store: Store, report_path: str, ledger: DataFrame
) -> RestoreReport:
    """Populate an empty store from a CSV export (a file or a folder of parts) and its `ledger`.

    Later imports add to these totals and skip the ledger's windows. The report's name columns are
    dropped, since they are derived from the lookups. Rows that no import could have produced are
    rejected individually. A missing column, a corrupt file, a duplicate flow key or a non-empty
    store fails the whole restore, so running it twice cannot double-count.
    """
    with scratch_scope(
        store.spark
    ) as outer_context, store.transaction() as transaction:
        if not all(transaction.read(table).isEmpty() for table in (TOTALS, LEDGER)):
            raise RestoreRefusedError("store_in_use", store.root)
        staged_report = ScratchTable(
            _read_report(store, report_path).withColumn("reason", _reject_reason()),
            restored=count_if(isnull("reason")),
            set_aside=count("reason"),
        )
        typed_rows = staged_report.rows.withColumns(flows.typed_numbers())
        key_counts = typed_rows.select(FLOW_KEY).dropna().groupBy(FLOW_KEY).count()
        if duplicate_key := key_counts.filter("count > 1").first():
            raise RestoreRefusedError("repeated_key", duplicate_key.asDict())
        last_seen_ts = windows.end_ts(windows.token_to_window(col("last_seen")))
        totals = typed_rows.filter(isnull("reason")).withColumn(
            "last_seen_ts", last_seen_ts
        )
        transaction.replace(TOTALS, flows.with_run_id(totals, transaction.run))
        transaction.replace(LEDGER, with_token_bounds(ledger))
        rejected_rows = outer_context.run(
            materialize, staged_report.rows.drop("overlong").dropna(subset="reason")
        )
    result = RestoreReport(
        staged_report.metrics["restored"],
        staged_report.metrics["set_aside"],
        rejected_rows,
    )
    log.log(logging.WARNING if result.set_aside_rows else logging.INFO, "%s", result)
    return result


def _read_report(store: Store, report_path: str) -> DataFrame:
    if FileSystem(store.spark, report_path).is_folder(report_path):
        listing = list_folder(store.spark, report_path).filter(
            ~col("file_name").rlike(r"\A[._]")
        )
    else:
        listing = list_file(store.spark, report_path)
    if listing.isEmpty():
        raise RestoreRefusedError("missing_columns", f"{report_path} holds no files")
    csv_files = read_listed_files(listing, _REPORT_LAYOUT)
    if invalid_file := csv_files.headers.filter(isnotnull("defect")).first():
        raise RestoreRefusedError(
            invalid_file.defect,
            f"{invalid_file.path} {invalid_file.missing_titles or ''}".rstrip(),
        )
    return csv_files.rows.select(*FLOW_FIELDS, "last_seen", "overlong")


def _reject_reason() -> Column:
    is_valid_token = windows.is_capture_name(format_string("TAP_%s.csv", "last_seen"))
    return coalesce(
        when(col("overlong"), "overlong_line"),
        flows.field_error(),
        when(~is_valid_token, "bad_last_seen"),
    )
