"""Replace a store's host list or service table.

The whole file is validated before the commit, so a rejected file leaves the existing table intact.
Names are not stored in the totals, so a load relabels all history without rewriting it.
"""

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import array, bool_or, col, count

from wiretally.jobs.tables import HOSTS, SERVICES, TOTALS, read_host_index, index_hosts
from wiretally.operators.lookups import HOST_LOOKUP, SERVICE_LOOKUP, Lookup
from wiretally.operators.report import NAME_COLUMNS, with_names
from wiretally.schemas import FLOW_KEY
from wiretally.sources.csv_files import CsvFiles, read_file
from wiretally.storage.scratch import materialize
from wiretally.storage.store import Snapshot, Store

log = logging.getLogger(__name__)

_TABLES = {HOST_LOOKUP: HOSTS, SERVICE_LOOKUP: SERVICES}


class LookupRefusedError(ValueError):
    """Raised when a lookup file is rejected. `outcome` gives the reason; the store is unchanged."""

    def __init__(self, path: str, outcome: str, missing_titles: str | None = None):
        super().__init__(
            f"{path} was refused: {outcome} {missing_titles or ''}".rstrip()
        )
        self.outcome = outcome


@dataclass(frozen=True)
class LoadReport:
    """Summary of a single lookup load."""

    kind: str
    loaded_rows: int
    dropped_rows: int
    _lookup: Lookup = field(repr=False)
    _rows: DataFrame = field(repr=False)

    @property
    def rejects(self) -> DataFrame:
        """The dropped rows with their raw values and rejection reasons, re-read from the file."""
        return self._lookup.rejects(self._rows)


def load_hosts(store: Store, path: str) -> LoadReport:
    """Replace the host list with the valid rows of a CSV with `Address` and `Hostname` columns."""
    return _load_file(store, HOST_LOOKUP, path)


def load_services(store: Store, path: str) -> LoadReport:
    """Replace the service table with the complete rows of a CSV. Duplicate keys fail the load."""
    return _load_file(store, SERVICE_LOOKUP, path)


def load_latest_version(
    store: Store, lookup: Lookup, versions: CsvFiles
) -> LoadReport | None:
    """Validate all archived versions of a lookup in one pass and load the latest valid one."""
    outcomes = lookup.outcomes(versions).collect()
    for file in sorted(
        outcomes, key=lambda file: (file.arrived_at, file.file_id), reverse=True
    ):
        if file.outcome == "loadable":
            rows = versions.rows.filter(col("file_id") == file.file_id)
            return _validate_and_replace(
                store, lookup, materialize(rows), f"edition {file.file_id}"
            )
        log.warning(
            "%s file %s was refused: %s", lookup.kind, file.file_id, file.outcome
        )
    return None


def find_relabelled_flows(before: Snapshot, after: Snapshot) -> DataFrame:
    """Return the stored flows whose resolved names differ between two snapshots of the lookups."""
    totals = after.read(TOTALS).select(*FLOW_KEY, "total_volume")
    for prefix, snapshot in (("old", before), ("new", after)):
        totals = with_names(totals, read_host_index(snapshot), snapshot.read(SERVICES))
        totals = totals.withColumnsRenamed(
            {name: f"{prefix}_{name}" for name in NAME_COLUMNS}
        )
    old_names, new_names = (
        array(*(f"{prefix}_{name}" for name in NAME_COLUMNS))
        for prefix in ("old", "new")
    )
    name_columns = [
        f"{prefix}_{name}" for name in NAME_COLUMNS for prefix in ("old", "new")
    ]
    return totals.filter(~old_names.eqNullSafe(new_names)).select(
        *FLOW_KEY, "total_volume", *name_columns
    )


def _load_file(store: Store, lookup: Lookup, path: str) -> LoadReport:
    csv_file = read_file(store.spark, path, lookup.layout)
    (header,) = csv_file.headers.select("defect", "missing_titles").collect()
    if header.defect:
        raise LookupRefusedError(path, header.defect, header.missing_titles)
    return _validate_and_replace(store, lookup, csv_file.rows, path)


def _validate_and_replace(
    store: Store, lookup: Lookup, rows: DataFrame, source: str
) -> LoadReport:
    """Parse `rows` once, validating them during the write, and commit only if validation passes."""
    table = _TABLES[lookup]
    input_metrics = Observation()
    output_metrics = Observation()
    row_count = count("*")
    observed_rows = rows.observe(
        input_metrics, row_count.alias("rows"), bool_or("overlong").alias("overlong")
    )
    with store.transaction() as transaction:
        transaction.replace(
            table,
            lookup.entries(observed_rows).observe(
                output_metrics, row_count.alias("rows")
            ),
        )
        entries = transaction.read(table)
        if reject_reason := (
            "overlong_line"
            if input_metrics.get["overlong"]
            else lookup.fault_in(entries)
        ):
            raise LookupRefusedError(source, reject_reason)
        if table is HOSTS:
            index_hosts(transaction)
    loaded_count = output_metrics.get["rows"]
    report = LoadReport(
        lookup.kind,
        loaded_count,
        input_metrics.get["rows"] - loaded_count,
        lookup,
        rows,
    )
    log.log(logging.WARNING if report.dropped_rows else logging.INFO, "%s", report)
    return report
