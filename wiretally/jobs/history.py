"""Maintain daily flow totals, including updates from late-arriving captures."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, to_date

from wiretally.functions import clock
from wiretally.functions.columns import sum_columns
from wiretally.operators.captures import filter_captures
from wiretally.operators.flows import valid_flows
from wiretally.schemas import FLOW_KEY, FLOW_KEY_SCHEMA, VOLUMES, VOLUMES_SCHEMA
from wiretally.sources.listing import materialize_listing, filter_records_by_captures
from wiretally.storage.store import Store, Table


def _sum_by_day(df: DataFrame) -> DataFrame:
    return df.groupBy("flow_day", *FLOW_KEY).agg(
        *sum_columns("flows", *VOLUMES), F.max("updated_week").alias("updated_week")
    )


def _merge_daily_totals(stored: DataFrame, new: DataFrame) -> DataFrame:
    return _sum_by_day(stored.unionByName(new))


DAILY_TOTALS = Table(
    "daily_totals",
    f"flow_day date, {FLOW_KEY_SCHEMA}, flows bigint, {VOLUMES_SCHEMA}, updated_week date",
    partition_by="flow_day",
)

DAILY_FILES = Table("daily_files", "file_name string")


def update_daily_totals(
    store: Store, listing: DataFrame, records: DataFrame
) -> list[date]:
    """Upsert unprocessed files into the daily totals and return the rewritten partition dates.

    Files are tracked by name, so two files with the same window are both counted. `updated_week`
    is the Monday of the latest `arrived_at` week that contributed to a row.
    """
    updated_week = clock.monday_of(to_date("arrived_at")).alias("updated_week")
    with store.transaction() as transaction:
        processed_files = transaction.read(DAILY_FILES)
        captures = filter_captures(listing).select("file_name", updated_week)
        new_files = materialize_listing(
            captures.join(processed_files, "file_name", "left_anti")
        )
        if new_files.isEmpty():
            return []
        flows = valid_flows(filter_records_by_captures(new_files, records)).join(
            new_files, "file_name"
        )
        flows = flows.withColumns(
            {"flow_day": clock.minute_to_date(col("minute")), "flows": lit(1)}
        )
        updated_days = transaction.upsert(
            DAILY_TOTALS, _sum_by_day(flows), _merge_daily_totals
        )
        transaction.replace(
            DAILY_FILES,
            processed_files.union(new_files.select("file_name")).hint("rebalance"),
        )
    return [date.fromisoformat(day) for day in updated_days]
