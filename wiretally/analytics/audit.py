"""Integrity checks for a store's tables.

Parquet does not enforce key constraints, so a restored store should be validated with these checks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, count, count_if, lit, when

from wiretally.functions import ipv4, windows
from wiretally.functions.columns import (
    named_struct,
    explode_structs,
    sum_columns_or_zero,
)
from wiretally.operators.frames import union_all
from wiretally.operators.services import SERVICE_KEY
from wiretally.schemas import FLOW_KEY


def audit_store(totals: DataFrame, ledger: DataFrame, services: DataFrame) -> DataFrame:
    """Return one row per table and rule, with counts of checked rows and violations."""
    ingested = ledger.select(
        col("file_token").alias("last_seen"), lit(True).alias("ingested")
    )
    last_seen_file = concat(lit("TAP_"), "last_seen", lit(".csv"))
    window = when(
        windows.is_capture_name(last_seen_file), windows.parse_window(last_seen_file)
    )
    basename = col("basename")
    token = when(windows.is_capture_name(basename), windows.extract_token(basename))
    has_valid_address = ipv4.is_address(col("dest_address"))
    results = [
        check_table(
            "totals",
            totals.join(ingested.distinct(), "last_seen", "left"),
            FLOW_KEY,
            addresses_are_ipv4=ipv4.is_address(col("src"))
            & ipv4.is_address(col("dst")),
            last_seen_is_in_ledger=col("ingested"),
            last_seen_ts_ends_window=col("last_seen_ts") == windows.end_ts(window),
        ),
        check_table(
            "ledger", ledger, ["file_token"], name_has_token=col("file_token") == token
        ),
        check_table(
            "services", services, SERVICE_KEY, address_is_ipv4=has_valid_address
        ),
    ]
    return union_all(results)


def check_table(
    table_name: str, df: DataFrame, key_cols: Sequence[str], **rules: Column
) -> DataFrame:
    """Count duplicate keys and rule violations (false or null results) in a single pass."""
    violation_aggs = [
        count_if(~condition.eqNullSafe(True)).alias(rule)
        for rule, condition in rules.items()
    ]
    per_key = df.groupBy(*key_cols).agg(
        count("*").alias("rows_checked"),
        (count("*") - 1).alias("key_is_unique"),
        *violation_aggs
    )
    rule_names = ["key_is_unique", *rules]
    counts = per_key.agg(*sum_columns_or_zero("rows_checked", *rule_names))
    results = explode_structs(
        *(named_struct(rule=lit(rule), violations=rule) for rule in rule_names)
    )
    return counts.select(lit(table_name).alias("table_name"), results, "rows_checked")
