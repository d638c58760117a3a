"""Aggregate, enrich and analyze network flow captures with Apache Spark."""

from wiretally.jobs.export import export, read_export, read_report
from wiretally.jobs.imports import ImportReport, import_flows, import_records
from wiretally.jobs.lookups import (
    LoadReport,
    LookupRefusedError,
    load_hosts,
    load_services,
)
from wiretally.jobs.migration import (
    RestoreRefusedError,
    RestoreReport,
    restore_from_report,
)
from wiretally.jobs.report_view import create_report_view
from wiretally.jobs.tables import read_totals
from wiretally.session import build_session
from wiretally.storage.store import Store
from wiretally.storage.views import open_views

__all__ = [
    "ImportReport",
    "LoadReport",
    "LookupRefusedError",
    "RestoreRefusedError",
    "RestoreReport",
    "Store",
    "build_session",
    "create_report_view",
    "export",
    "import_flows",
    "import_records",
    "load_hosts",
    "load_services",
    "open_views",
    "read_export",
    "read_report",
    "read_totals",
    "restore_from_report",
]
