"""Parse host entries into address ranges, and resolve hostnames by longest-prefix matching.

A range join on `address BETWEEN start AND end` would compare every flow with every range. Since
ranges are aligned CIDR blocks, each is instead split into /16 blocks, /24 blocks or single
addresses, and matching becomes one equi-join per block size ("controlled prefix expansion",
Srinivasan and Varghese, 1999). A range expands to at most 128 blocks, except for prefix lengths
below 9, where all ranges of one length expand to at most 65,536 blocks in total.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    explode,
    instr,
    isnotnull,
    isnull,
    lit,
    max_by,
    sequence,
    substr,
    substring_index,
    when,
)

from wiretally.functions import ipv4, text
from wiretally.functions.columns import pushdown_barrier
from wiretally.storage.scratch import materialize_by

# Prefix lengths of the blocks that ranges are split into.
PREFIX_LEVELS = (16, 24, 32)


def validate_entries(entries: DataFrame) -> DataFrame:
    """Add the stripped fields, the parsed address, and a rejection `reason` for invalid entries."""
    address = col("stripped_address")
    slash_pos = instr(address, "/")
    prefix_len = ipv4.parse_prefix_length(col("suffix"))
    reason = (
        when(~text.is_non_empty(address), "no_address")
        .when(~text.is_non_empty(col("stripped_hostname")), "no_hostname")
        .when(isnull("number"), "bad_address")
        .when(isnull("prefix_len"), "bad_suffix")
    )
    stripped = {
        f"stripped_{name}": text.strip(col(name)) for name in ("address", "hostname")
    }
    return (
        entries.withColumns(stripped)
        .withColumns(
            {
                "base": substring_index(address, "/", 1),
                "suffix": when(slash_pos > 0, substr(address, slash_pos + 1)).otherwise(
                    "32"
                ),
            }
        )
        .select(
            "*", pushdown_barrier(number=ipv4.parse(col("base")), prefix_len=prefix_len)
        )
        .withColumn("reason", reason)
    )


def host_ranges(entries: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return one range per valid entry, with host bits masked. Duplicates and conflicts remain."""
    start = ipv4.block_start(col("number"), col("prefix_len"))
    return (
        validate_entries(entries)
        .filter(isnull("reason"))
        .select(
            *keep,
            col("stripped_address").alias("address"),
            col("stripped_hostname").alias("hostname"),
            start.alias("start_int"),
            (start + ipv4.block_size(col("prefix_len")) - 1).alias("end_int"),
            "prefix_len",
        )
    )


def rejected_entries(entries: DataFrame) -> DataFrame:
    """Return the entries that `host_ranges` drops, with their raw values and the `reason`."""
    rejected = validate_entries(entries).filter(isnotnull("reason"))
    return rejected.select("address", "hostname", "reason")


def distinct_ranges(
    ranges: DataFrame, *aggregates: Column, per: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate ranges, adding `cidr` and the hostname that sorts first as `range_name`."""
    return ranges.groupBy(*per, "start_int", "prefix_len").agg(
        ipv4.cidr(col("start_int"), col("prefix_len")).alias("cidr"),
        F.min("hostname").alias("range_name"),
        *aggregates,
    )


def join_containing_ranges(
    df: DataFrame, address_int: Column, ranges: DataFrame
) -> DataFrame:
    """Join each row to every range that contains `address_int`.

    No join key covers more than 65,536 addresses, so even 0.0.0.0/0 doesn't create a hot key.
    """
    blocks = df.withColumn("level", explode(lit(list(PREFIX_LEVELS))))
    blocks = blocks.withColumn("block", _block_id(address_int, col("level")))
    return blocks.join(_split_into_blocks(ranges), ["level", "block"]).drop(
        "level", "block"
    )


def resolve_block_names(ranges: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Resolve the `name` of each `level` and `block` by longest prefix, then smallest name."""
    blocks = _split_into_blocks(distinct_ranges(ranges, per=per))
    longest_match = max_by("range_name", "prefix_len").alias("name")
    return blocks.groupBy("level", *per, "block").agg(longest_match)


@dataclass(frozen=True)
class HostIndex:
    """Resolves addresses to hostnames with at most three left joins that preserve the row count."""

    # The output of `resolve_block_names` for each level. Levels are materialized as separate tables
    # so that Spark can broadcast the small ones.
    levels: Mapping[int, DataFrame]
    # Additional join keys, for ranges that come from multiple versions of the host list.
    per: Sequence[str] = ()

    @classmethod
    def of(cls, ranges: DataFrame, per: Sequence[str] = ()) -> "HostIndex":
        """Build the index of `ranges` in scratch space."""
        return cls(
            materialize_by(resolve_block_names(ranges, per), "level", PREFIX_LEVELS),
            per,
        )

    def name(self, df: DataFrame, **address_columns: str) -> DataFrame:
        """Add a hostname column for each `output_column=address_column` pair; null if unmatched."""
        for hostname_col, address_col in address_columns.items():
            df = self.name_number(df, hostname_col, ipv4.parse(col(address_col)))
        return df

    def name_number(
        self, df: DataFrame, hostname_col: str, address_int: Column
    ) -> DataFrame:
        """Look up the hostname of `address_int` and add it as `hostname_col`."""
        joined = df.withColumn("_number", address_int)
        name_cols = []
        for level, blocks in sorted(self.levels.items(), reverse=True):
            name_cols.append(f"_name_{level}")
            join_keys = [*self.per, "_block"]
            blocks = blocks.select(*self.per, "block", "name").toDF(
                *join_keys, name_cols[-1]
            )
            joined = joined.withColumn("_block", _block_id(col("_number"), lit(level)))
            joined = joined.join(blocks, join_keys, "left")
        longest_match = coalesce(*name_cols, lit(None).cast("string"))
        return joined.select(*df.columns, longest_match.alias(hostname_col))


def _block_id(address_int: Column, level: Column) -> Column:
    return call_function("shiftright", address_int, ipv4.BITS - level)


def _split_into_blocks(ranges: DataFrame) -> DataFrame:
    start = col("start_int")
    prefix_len = col("prefix_len")
    level = col("level")
    end = start + ipv4.block_size(prefix_len) - 1
    coarsest_level = coalesce(
        *(when(prefix_len <= length, length) for length in PREFIX_LEVELS)
    )
    blocks = sequence(_block_id(start, level), _block_id(end, level))
    return ranges.withColumn("level", coarsest_level).withColumn(
        "block", explode(blocks)
    )
