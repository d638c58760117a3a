"""Completeness, timeliness and duplication checks for the capture feed."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    isnull,
    least,
    lit,
    sequence,
    struct,
    to_date,
    try_add,
    xxhash64,
    zeroifnull,
)

from wiretally.functions import clock, windows
from wiretally.functions.columns import (
    alias_columns,
    named_struct,
    sum_if,
    sum_columns,
    sum_columns_or_zero,
)
from wiretally.operators import captures
from wiretally.operators.flows import field_error, typed_numbers, valid_flows
from wiretally.operators.ordering import with_preceding_max, with_position
from wiretally.schemas import FLOW_FIELDS, FLOW_KEY, VOLUMES
from wiretally.sources.csv_files import CsvFiles
from wiretally.sources.listing import filter_records_by_captures
from wiretally.storage.scratch import ScratchTable, materialize


def classify_file_names(listing: DataFrame) -> DataFrame:
    """Classify listed files as captures or non-captures, and add each capture's time window."""
    return captures.with_window_bounds(captures.classify_files(listing)).select(
        "file_name",
        "status",
        "file_token",
        "start_ts",
        "end_ts",
        windows.length(col("window")).alias("window_minutes"),
    )


def get_pending_imports(
    listing: DataFrame, ledger: DataFrame, records: DataFrame
) -> DataFrame:
    """Return the captures pending import, with their chronological import order and row counts.

    `is_backfill` is true if the ledger already contains a later window.
    """
    pending = captures.with_window_bounds(
        captures.pending_captures(listing.select("file_name"), ledger)
    )
    pending = with_position(
        pending,
        "import_order",
        bucket=to_date("start_ts"),
        order=["start_ts", "file_name"],
    )
    latest_token = ledger.agg(F.max("file_token")).scalar()
    return pending.join(
        records.groupBy("file_name").count(), "file_name", "left"
    ).select(
        "file_name",
        "file_token",
        "start_ts",
        "end_ts",
        "import_order",
        zeroifnull("count").alias("raw_rows"),
        (col("file_token") < latest_token).eqNullSafe(True).alias("is_backfill"),
    )


def compute_quality_stats(listing: DataFrame, records: DataFrame) -> DataFrame:
    """Count raw, duplicate and valid rows per file, plus valid rows with anomalous values."""
    is_valid = col("valid")
    is_balanced = try_add("dst_to_src", "src_to_dst").eqNullSafe(col("total_volume"))
    metrics = {
        "raw_rows": F.sum("count"),
        "repeated_rows": F.sum(col("count") - 1),
        "valid_rows": sum_if(is_valid, "count"),
        "flow_keys": F.max(is_valid.cast("int")),
        "unbalanced_rows": sum_if(is_valid & ~is_balanced, "count"),
        "negative_rows": sum_if(is_valid & (least(*VOLUMES) < 0), "count"),
        "odd_port_rows": sum_if(is_valid & ~col("dport").between(0, 65535), "count"),
    }
    per_key = (
        records.groupBy("file_name", *FLOW_FIELDS)
        .count()
        .withColumn(
            "valid", windows.is_capture_name(col("file_name")) & field_error().isNull()
        )
        .withColumns(typed_numbers())
        .groupBy("file_name", *FLOW_KEY)
        .agg(*alias_columns(metrics))
    )
    return (
        per_key.unionByName(listing.select("file_name"), allowMissingColumns=True)
        .groupBy("file_name")
        .agg(*sum_columns_or_zero(*metrics))
    )


def summarize_header_variants(deliveries: DataFrame, lines: DataFrame) -> DataFrame:
    """Summarize the period of use and row quality of each distinct header in archived captures.

    Reveals schema drift, such as a sensor update that renames or reorders a column, before it
    shows up in the totals.
    """
    files = captures.filter_captures(
        deliveries.withColumnRenamed("file_path", "file_name")
    )
    parsed = CsvFiles(captures.CAPTURE_LAYOUT, files, lines)
    is_overlong = col("overlong")
    metrics = {
        "raw_rows": count("*"),
        "overlong_rows": count_if(is_overlong),
        "valid_rows": count_if(~is_overlong & field_error().isNull()),
    }
    per_file = parsed.rows.groupBy("file_id").agg(*alias_columns(metrics))
    return (
        parsed.headers.join(per_file, "file_id", "left")
        .groupBy("header_text", "missing_titles")
        .agg(
            count("*").alias("deliveries"),
            F.min("arrived_at").alias("first_arrival"),
            F.max("arrived_at").alias("last_arrival"),
            *sum_columns_or_zero(*metrics),
        )
    )


def find_coverage_gaps(listing: DataFrame, flows: DataFrame) -> DataFrame:
    """Find time gaps between flow windows and count the listed captures that overlap each gap."""
    window = col("window")
    start = windows.start_minute(window)
    end = windows.end_minute(window)
    covered_windows = flows.select(window).distinct()
    gaps = (
        with_preceding_max(
            covered_windows,
            "since",
            end,
            bucket=clock.minute_to_date(start),
            order=[start, end],
        )
        .select("since", start.alias("until"))
        .filter(col("since") < col("until"))
    )
    # Windows span at most a day, so any window overlapping a gap starts at most a day before it.
    previous_day = (
        clock.floor_to(col("since"), clock.MINUTES_PER_DAY) - clock.MINUTES_PER_DAY
    )
    candidate_days = sequence(previous_day, "until", lit(clock.MINUTES_PER_DAY))
    capture_day = clock.floor_to(
        windows.parse_start_minute(col("file_name")), clock.MINUTES_PER_DAY
    )
    files = captures.filter_captures(listing).withColumn("day", capture_day)
    return (
        gaps.withColumn("day", explode(candidate_days))
        .join(files, "day", "left")
        .groupBy("since", "until")
        .agg(
            count_if((start < col("until")) & (end > col("since"))).alias("empty_files")
        )
        .select(
            clock.minute_to_timestamp(col("since")).alias("gap_start"),
            clock.minute_to_timestamp(col("until")).alias("gap_end"),
            (col("until") - col("since")).alias("gap_minutes"),
            "empty_files",
        )
    )


def find_overlapping_captures(records: DataFrame) -> DataFrame:
    """Find file pairs with valid flows and overlapping windows, and sum their shared keys' traffic.

    Pairs are derived from file names alone. The smaller file's keys are then joined to the larger
    file, so a day-long capture is not replicated for every 15-minute capture that it overlaps.
    """
    file_counts = materialize(records.groupBy("file_name").count())
    pairs = materialize(_find_overlapping_pairs(captures.filter_captures(file_counts)))
    paired_files = pairs.select(
        explode(array("small", "large")).alias("file_name")
    ).distinct()
    volumes = materialize(
        valid_flows(filter_records_by_captures(paired_files, records))
        .groupBy("file_name", *FLOW_KEY)
        .agg(*sum_columns("total_volume"))
    )
    files_with_flows = volumes.select("file_name").distinct()
    valid_pairs = pairs.join(files_with_flows.toDF("small"), "small").join(
        files_with_flows.toDF("large"), "large"
    )
    small_volumes, large_volumes = (
        volumes.toDF(side, *FLOW_KEY, f"{side}_volume") for side in ("small", "large")
    )
    shared_keys = pairs.join(small_volumes, "small").join(
        large_volumes, ["large", *FLOW_KEY]
    )
    sides = [
        named_struct(file=side, volume=f"{side}_volume") for side in ("small", "large")
    ]
    side_a = least(*sides)
    side_b = greatest(*sides)
    return (
        valid_pairs.unionByName(shared_keys, allowMissingColumns=True)
        .groupBy("small", "large", "overlap_minutes")
        .agg(
            count("src").alias("shared_keys"),
            *sum_columns_or_zero("small_volume", "large_volume"),
        )
        .select(
            side_a.file,
            side_b.file,
            "overlap_minutes",
            "shared_keys",
            side_a.volume,
            side_b.volume,
        )
        .toDF(
            "file_a", "file_b", "overlap_minutes", "shared_keys", "volume_a", "volume_b"
        )
    )


def find_duplicate_files(
    records: DataFrame, row_hash: Column | None = None
) -> DataFrame:
    """Find files with exactly the same rows, in any order, as a file whose name sorts earlier.

    A single scan sums `row_hash` into a checksum per file. Only files with the same checksum and
    row count are compared row by row, each against the first file in its group. Files that differ
    (checksum collisions) are compared with each other in the next iteration.
    """
    if row_hash is None:
        row_hash = xxhash64(*FLOW_FIELDS, *map(isnull, FLOW_FIELDS))
    files = records.groupBy("file_name").agg(
        count("*").alias("raw_rows"),
        F.sum(row_hash.cast("decimal(20, 0)")).alias("checksum"),
    )
    checksum_window = Window.partitionBy("raw_rows", "checksum")
    duplicates = files.withColumn("original_name", col("file_name")).limit(0)
    while True:
        candidates = files.withColumns(
            {
                "original_name": F.min("file_name").over(checksum_window),
                "files": count("*").over(checksum_window),
            }
        )
        candidates = materialize(candidates.filter(col("files") > 1).drop("files"))
        compared = ScratchTable(
            _verify_duplicates(candidates, records), different=count_if(~col("same"))
        )
        duplicates = duplicates.unionByName(compared.rows.filter("same").drop("same"))
        if compared.metrics["different"] < 2:
            break
        files = compared.rows.filter("not same").select(files.columns)

    file_name = col("file_name")
    original_name = col("original_name")
    both_captures = windows.is_capture_name(file_name) & windows.is_capture_name(
        original_name
    )
    same_token = both_captures & (
        windows.extract_token(file_name) == windows.extract_token(original_name)
    )
    return duplicates.select(
        file_name, original_name, "raw_rows", same_token.alias("same_token")
    )


def summarize_late_arrivals(
    listing: DataFrame, flows: DataFrame, grace_minutes: int = 60
) -> DataFrame:
    """Summarize daily captures and traffic arriving over `grace_minutes` after their window end."""
    volumes = flows.groupBy("file_name").agg(*sum_columns("total_volume"))
    delay_seconds = clock.seconds_between(col("end_ts"), col("arrived_at"))
    is_late = delay_seconds > 60 * grace_minutes
    return (
        captures.with_window_bounds(captures.filter_captures(listing))
        .join(volumes, "file_name", "left")
        .fillna(0, "total_volume")
        .groupBy(to_date("start_ts").alias("flow_day"))
        .agg(
            count("*").alias("files"),
            count_if(is_late).alias("late_files"),
            floor(F.max(delay_seconds)).cast("bigint").alias("max_delay_seconds"),
            *sum_columns("total_volume"),
            sum_if(is_late, "total_volume").alias("late_volume"),
        )
    )


def _find_overlapping_pairs(files: DataFrame) -> DataFrame:
    """Return pairs of files whose windows overlap.

    Two windows overlap if one starts within the other, so an equi-join on the minute produces
    only overlapping pairs.
    """
    window = windows.parse_window(col("file_name"))
    start = windows.start_minute(window)
    end = windows.end_minute(window)
    file_struct = named_struct(rows="count", id="file_name", start=start, end=end)
    files = files.select(file_struct.alias("file"))
    earlier, later = col("one"), col("later")
    return (
        files.toDF("one")
        .withColumn("minute", explode(sequence(earlier.start, earlier.end - 1)))
        .join(files.toDF("later"), col("minute") == later.start)
        .filter((earlier.start < later.start) | (earlier.id < later.id))
        .select(
            least(earlier, later).id.alias("small"),
            greatest(earlier, later).id.alias("large"),
            (least(earlier.end, later.end) - later.start)
            .cast("int")
            .alias("overlap_minutes"),
        )
    )


def _verify_duplicates(candidates: DataFrame, records: DataFrame) -> DataFrame:
    """Set `same` for candidates whose rows match their original's. Assumes equal row counts."""
    is_original = col("file_name") == col("original_name")
    row_counts = materialize(
        records.join(candidates, "file_name")
        .groupBy("file_name", "original_name", *FLOW_FIELDS)
        .count()
        .select(
            "file_name", "original_name", struct(*FLOW_FIELDS).alias("row"), "count"
        )
    )
    match_counts = (
        row_counts.filter(~is_original)
        .join(
            row_counts.filter(is_original),
            ["original_name", "row", "count"],
            "left_semi",
        )
        .groupBy("file_name")
        .agg(F.sum("count").alias("matched_rows"))
    )
    return (
        candidates.filter(~is_original)
        .join(match_counts, "file_name", "left")
        .withColumn("same", col("matched_rows").eqNullSafe(col("raw_rows")))
        .drop("matched_rows")
    )
