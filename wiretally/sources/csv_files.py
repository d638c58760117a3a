"""Read many CSV files in one scan, mapping each file's columns by its own header.

Spark's CSV reader maps columns by position, so it silently misreads a file with a different column
order, and it can't report which file has a line with too many fields. This module reads files as
splittable text and joins every record to the column positions from its file's header.
"""

import operator
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    array_repeat,
    bool_and,
    bool_or,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    get,
    is_valid_utf8,
    isnotnull,
    isnull,
    lit,
    make_valid_utf8,
    min_by,
    monotonically_increasing_id,
    nullif,
    nullifzero,
    regexp_replace,
    replace,
    size,
    struct,
    substring_index,
    transform,
    url_decode,
    when,
    xxhash64,
    zeroifnull,
)

from wiretally.functions import text
from wiretally.functions.columns import pushdown_barrier
from wiretally.sources.csv_records import assemble_records
from wiretally.sources.listing import (
    list_file,
    materialize_listing,
    create_string_table,
)
from wiretally.storage.filesystem import escape_glob

_BYTE_ORDER_MARK = r"\A\uFEFF"
_SCHEME_AND_HOST = r"\A[A-Za-z][A-Za-z0-9+.-]*:(?://[^/]*)?"

# Number of files to sample before inspecting the rest. Record assembly costs about twice as much as
# inspection, so skipping inspection only pays off if at least this share of files is multi-line.
_INITIAL_SAMPLE_FILES = 8
_MULTI_LINE_SHARE = 0.75

# Extract the path from Spark's errors for an unreadable file and for one deleted after listing.
_READ_FAILED_PATTERN = re.compile(
    r"\[FAILED_READ_FILE[.\w]*\] .*? while reading file (\S+)\.\s"
)
_PATH_NOT_FOUND_PATTERN = re.compile(
    r"\[PATH_NOT_FOUND\] Path does not exist: (.+?)\. SQLSTATE"
)


@dataclass(frozen=True)
class CsvLayout:
    """The required columns for one type of CSV file."""

    # Accepted header names for each column, in order of preference.
    titles: Mapping[str, Sequence[str]]
    # If true, header matching ignores case and surrounding whitespace, and the last duplicate is
    # used. Otherwise matching is exact and the first duplicate is used.
    hand_typed: bool = False

    def position(self, header: Column, column: str) -> Column:
        """Return the index of `column` in an array of header names, or null if it is missing."""
        return coalesce(
            *(self._position_of_title(header, name) for name in self.titles[column])
        )

    def mentions_title(self, line: Column) -> Column:
        """Return a cheap prefilter that matches every line containing an accepted header name."""
        names = [name for aliases in self.titles.values() for name in aliases]
        if self.hand_typed:
            return line.rlike("(?i)" + "|".join(rf"\Q{name}\E" for name in names))
        return reduce(operator.or_, (line.contains(name) for name in names))

    def _position_of_title(self, header: Column, name: str) -> Column:
        if not self.hand_typed:
            return (nullifzero(array_position(header, name)) - 1).cast("int")
        pattern = rf"\A(?U:\s*)(?i:\Q{name}\E)(?U:\s*)\z"
        return array_max(
            transform(header, lambda field, i: when(field.rlike(pattern), i))
        )


@dataclass(frozen=True)
class CsvFiles:
    """CSV files that share a layout, read from a file system or stored in tables."""

    layout: CsvLayout
    # One row per file: `file_id`, `header_text` (null for an empty file) and any other columns,
    # including `defect` for files that couldn't be read as CSV.
    files: DataFrame
    # One row per data record, excluding headers: `file_id`, `line_text`.
    lines: DataFrame

    @cached_property
    def headers(self) -> DataFrame:
        """The files with parsed header metadata: `width`, column `positions` and `missing_titles`.

        `defect` is `not_utf8`, `unclosed_quote`, `missing_columns` or null.
        """
        defect_cols = [name for name in self.files.columns if name == "defect"]
        defect = coalesce(
            *defect_cols, when(isnotnull("missing_titles"), "missing_columns")
        )
        aliases = self.layout.titles
        fields = text.split_csv_line(
            regexp_replace("header_text", _BYTE_ORDER_MARK, "")
        )
        header = col("header")
        positions = [
            self.layout.position(header, column).alias(column) for column in aliases
        ]
        missing = [when(col("positions")[c].isNull(), aliases[c][0]) for c in aliases]
        return (
            self.files.withColumn("header", transform(fields, text.csv_value))
            .withColumns(
                {"width": zeroifnull(size(header)), "positions": struct(*positions)}
            )
            .withColumn("missing_titles", nullif(concat_ws(",", *missing), lit("")))
            .withColumn("defect", defect)
            .drop("header")
        )

    @cached_property
    def rows(self) -> DataFrame:
        """The parsed rows: `file_id`, the layout's columns as strings, and an `overlong` flag.

        Empty lines are skipped. Fields that are empty, missing or not in the header are null.
        """
        values = {
            column: text.csv_value(get("fields", col("positions")[column]))
            for column in self.layout.titles
        }
        parsed = pushdown_barrier(**values, overlong=col("overlong"))
        return self._split_lines().select("file_id", parsed)

    def overlong_files(self) -> DataFrame:
        """Return the IDs of files that contain a line with more fields than their header."""
        return self._split_lines().filter("overlong").select("file_id").distinct()

    def _split_lines(self) -> DataFrame:
        return (
            self.lines.filter(col("line_text") != "")
            .join(self.headers.select("file_id", "width", "positions"), "file_id")
            .withColumn("fields", text.split_csv_line(col("line_text")))
            .withColumn("overlong", size("fields") > col("width"))
        )


def read_listed_files(
    listing_df: DataFrame, layout: CsvLayout, multi_line: bool = False
) -> CsvFiles:
    """Read the CSV files in a listing.

    An inspection scan, which doesn't parse fields, detects headers, invalid UTF-8 and files with a
    newline inside a quoted field. The lines of those multi-line files are assembled into records.

    Record assembly is correct for any file and also detects headers and defects, so inspection is
    skipped if `multi_line` is set or a sample shows that most files are multi-line.
    """
    files_df = (
        _mark_uninspected(listing_df)
        if multi_line
        else _inspect_adaptively(listing_df, layout)
    )
    is_multiline = isnull("defect") & col("spans_lines").eqNullSafe(True)
    lines_df = _read_data_lines(files_df.filter(isnull("defect") & ~is_multiline))
    if not (multiline_df := files_df.filter(is_multiline)).isEmpty():
        multiline_df, records_df = _read_multiline_records(multiline_df)
        files_df = materialize_listing(
            files_df.filter(~is_multiline).unionByName(multiline_df)
        )
        lines_df = lines_df.union(records_df)
    return CsvFiles(layout, files_df.drop("copies", "spans_lines"), lines_df)


def read_file(spark: SparkSession, path: str, layout: CsvLayout) -> CsvFiles:
    """Read a single CSV file. Its header is the first row of the scan, which avoids a shuffle."""
    listing_df = list_file(spark, path)
    value = col("value")
    observation = Observation()
    lines_df = _scan(listing_df).withColumn(
        "is_header", monotonically_increasing_id() == 0
    )
    first_line = F.max(when(col("is_header"), make_valid_utf8(value)))
    header = _strip_carriage_return(first_line).alias("header")
    has_invalid_utf8 = bool_or(~is_valid_utf8(value)).alias("is_damaged")
    is_multiline = bool_or(text.opens_multiline_field(value)).alias("spans_lines")
    observed_df = lines_df.observe(observation, header, has_invalid_utf8, is_multiline)
    observed_df.write.format("noop").mode("overwrite").save()
    if observation.get["is_damaged"] or observation.get["spans_lines"]:
        return read_listed_files(
            listing_df, layout, multi_line=not observation.get["is_damaged"]
        )
    file_id = lit(0).alias("file_id")
    header_text = lit(observation.get["header"]).cast("string")
    files_df = listing_df.select("*", file_id, header_text.alias("header_text"))
    data_df = lines_df.filter("not is_header").select(
        file_id, _strip_carriage_return(value).alias("line_text")
    )
    return CsvFiles(layout, files_df, data_df)


def is_failed_file(error: Exception) -> Column:
    """Return a predicate matching the listed file that a read `error` reports as unreadable."""
    if read_failed_match := _READ_FAILED_PATTERN.search(str(error)):
        path = unquote(read_failed_match[1])
    elif not_found_match := _PATH_NOT_FOUND_PATTERN.search(str(error)):
        path = re.sub(r"\\(.)", r"\1", not_found_match[1])
    else:
        return lit(False)
    return _strip_scheme_and_host(col("path")) == _strip_scheme_and_host(lit(path))


def _scan(listing_df: DataFrame) -> DataFrame:
    paths = [escape_glob(row.path) for row in listing_df.select("path").collect()]
    return listing_df.sparkSession.read.text(paths, lineSep="\n").select(
        col("_metadata.file_path").alias("uri"),
        col("_metadata.file_size").alias("file_size"),
        col("_metadata.file_block_start").alias("split"),
        "value",
    )


def _inspect_adaptively(listing_df: DataFrame, layout: CsvLayout) -> DataFrame:
    """Inspect an evenly spaced sample of files, then the rest unless most are multi-line."""

    def inspect(files_df: DataFrame) -> DataFrame:
        return _with_file_id(files_df, _inspect_files(_scan(files_df), layout))

    paths = sorted(row.path for row in listing_df.select("path").collect())
    if len(paths) <= _INITIAL_SAMPLE_FILES:
        return materialize_listing(inspect(listing_df))
    is_sampled = col("path").isin(paths[:: -(-len(paths) // _INITIAL_SAMPLE_FILES)])
    sample_df = materialize_listing(inspect(listing_df.filter(is_sampled)))
    remaining_df = listing_df.filter(~is_sampled)
    multiline_flags = [
        row.spans_lines for row in sample_df.select("spans_lines").collect()
    ]
    is_mostly_multiline = multiline_flags.count(True) >= _MULTI_LINE_SHARE * len(
        multiline_flags
    )
    remaining_df = (
        _mark_uninspected(remaining_df)
        if is_mostly_multiline
        else inspect(remaining_df)
    )
    return materialize_listing(sample_df.unionByName(remaining_df))


def _mark_uninspected(listing_df: DataFrame) -> DataFrame:
    """Flag files for multi-line record assembly, leaving the other inspection columns null."""
    dtypes = {
        "file_id": "bigint",
        "header_text": "string",
        "copies": "bigint",
        "defect": "string",
    }
    null_cols = {name: lit(None).cast(dtype) for name, dtype in dtypes.items()}
    return listing_df.withColumns(null_cols | {"spans_lines": lit(True)})


def _inspect_files(scan_df: DataFrame, layout: CsvLayout) -> DataFrame:
    """Return `header_text`, `copies`, `defect` and `spans_lines` for each file.

    `header_text` is the first line, provided it contains an accepted header name. Lines without one
    are aggregated into a single group per file before the shuffle.
    """
    line = col("line_text")
    return (
        scan_df.withColumn("place", monotonically_increasing_id())
        .withColumn("line_text", _strip_carriage_return(make_valid_utf8("value")))
        .groupBy("uri", when(layout.mentions_title(line), line).alias("header_text"))
        .agg(
            F.min(when(col("split") == 0, col("place"))).alias("place"),
            count("*").alias("copies"),
            bool_and(is_valid_utf8("value")).alias("is_utf8"),
            bool_or(text.opens_multiline_field(line)).alias("spans_lines"),
        )
        .groupBy("uri")
        .agg(
            min_by(struct("header_text", "copies"), "place").alias("first"),
            when(~bool_and("is_utf8"), "not_utf8").alias("defect"),
            bool_or("spans_lines").alias("spans_lines"),
        )
        .select("uri", "first.*", "defect", "spans_lines")
    )


def _read_data_lines(files_df: DataFrame) -> DataFrame:
    """Read all lines except each file's header.

    A scan can't distinguish the header from a later duplicate of it, so all matching lines are
    removed with an anti join and the duplicates are added back.
    """
    headers_df = files_df.select(
        "file_id", col("header_text").alias("line_text"), "copies"
    ).dropna()
    lines_df = _scan(files_df).select(
        _file_id(), _strip_carriage_return(col("value")).alias("line_text")
    )
    duplicates = explode(array_repeat("line_text", (col("copies") - 1).cast("int")))
    data_df = lines_df.join(headers_df, ["file_id", "line_text"], "left_anti")
    return data_df.union(headers_df.filter("copies > 1").select("file_id", duplicates))


def _read_multiline_records(files_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Read multi-line files, returning their metadata (ID, header, defect) and data records."""
    scan_df = _scan(files_df)
    records = assemble_records(
        scan_df.select(_file_id(), "file_size", "split", "value")
    )
    record_text = _strip_carriage_return(col("value"))
    defect = col("defect")
    first_line = _strip_carriage_return(substring_index("value", "\n", 1))
    header = when(defect.isNull(), record_text).when(defect == "not_utf8", first_line)
    headers_df = records.first.select("file_id", header.alias("header_text"), "defect")
    data_df = records.others.select("file_id", record_text.alias("line_text"))
    # Match the scan's `uri` format, which omits an empty host.
    uris = {uri.replace(":///", ":/", 1) for uri in scan_df.inputFiles()}
    files_df = _with_file_id(
        files_df, create_string_table(files_df.sparkSession, uri=uris)
    )
    return (
        files_df.drop("header_text", "defect").join(headers_df, "file_id", "left"),
        data_df,
    )


def _with_file_id(listing_df: DataFrame, scanned_df: DataFrame) -> DataFrame:
    """Left join the listing to `scanned_df`, matching `path` to `uri`, and add `file_id`."""
    scanned_path = url_decode(replace("uri", lit("+"), lit("%2B")))
    join_condition = _strip_scheme_and_host(col("path")) == _strip_scheme_and_host(
        scanned_path
    )
    return (
        listing_df.join(scanned_df, join_condition, "left")
        .withColumn("file_id", _file_id())
        .drop("uri")
    )


def _file_id() -> Column:
    return xxhash64("uri").alias("file_id")


def _strip_carriage_return(line: Column) -> Column:
    return when(line.endswith("\r"), regexp_replace(line, r"\r\z", "")).otherwise(line)


def _strip_scheme_and_host(path: Column) -> Column:
    """Remove the URI scheme and host, which listings and scans format differently."""
    return regexp_replace(path, _SCHEME_AND_HOST, "")
