"""Expose the enriched flow report as a SQL view persisted in a store."""

from wiretally.functions import ipv4
from wiretally.jobs.tables import HOST_BLOCKS, SERVICES, TOTALS
from wiretally.operators.hosts import PREFIX_LEVELS
from wiretally.schemas import REPORT_TITLES
from wiretally.storage.store import Store
from wiretally.storage.views import open_views, save_view

REPORT_VIEW = "enriched_flows"


def create_report_view(
    store: Store, name: str = REPORT_VIEW, *, published: bool = False
) -> None:
    """Save the report as a view in `store`, using the export headers if `published` is true.

    The view is registered in the current session; later sessions register it with `open_views`.
    Every query reads the latest commit, regardless of which writer made it.
    """
    save_view(
        store, name, [TOTALS, HOST_BLOCKS, SERVICES], _build_report_sql(published)
    )
    open_views(store)


def _build_report_sql(published: bool) -> str:
    """Build the SQL equivalent of the joins in `operators.report.enrich_totals`."""
    endpoints = ("src", "dst")
    prefix_lengths_desc = sorted(PREFIX_LEVELS, reverse=True)
    derived_columns = {"unique_key": "md5(concat_ws('|', src, dst, string(dport)))"}
    joins = []
    for endpoint in endpoints:
        name_columns = ", ".join(
            f"{endpoint}_{prefix_len}.name" for prefix_len in prefix_lengths_desc
        )
        derived_columns[f"{endpoint}_hostname"] = f"coalesce({name_columns})"
        joins += [
            f"LEFT JOIN (SELECT block, name FROM host_blocks WHERE `partition` = '{prefix_len}') "
            f"{endpoint}_{prefix_len} ON {endpoint}_{prefix_len}.block = shiftright({endpoint}_int, {ipv4.BITS - prefix_len})"
            for prefix_len in prefix_lengths_desc
        ]
    columns = [
        f"{derived_columns.get(column, column)} AS `{header if published else column}`"
        for column, header in REPORT_TITLES.items()
    ]
    ip_int_columns = [
        f"{ipv4.parse_sql(endpoint)} AS {endpoint}_int" for endpoint in endpoints
    ]
    return "\n".join(
        [
            f"SELECT {', '.join(columns)}",
            f"FROM (SELECT *, {', '.join(ip_int_columns)} FROM totals)",
            *joins,
            "LEFT JOIN services ON dest_address = dst AND dest_port = dport",
        ]
    )
