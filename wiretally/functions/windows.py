"""Parse capture file names and the time windows they encode.

Capture rows have no timestamp; the time comes from the file name `TAP_<date>_<HH-MM>_<HH-MM>.csv`.
The part between the prefix and the extension is the capture's *token*.

Jobs encode a window as a single integer, `end minute << 11 | length in minutes`. The largest
value is the window with the latest end, with ties broken by earliest start, which is the rule
for "last seen". A plain `max` can therefore compute it in a hash aggregation, whereas `max_by`
over the token would make Spark sort every row.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    lpad,
    pmod,
    shiftleft,
    shiftright,
    substring,
    unix_date,
    when,
)

from wiretally.functions import clock

_TIME_OF_DAY_PATTERN = r"(?:[01]\d|2[0-3])-[0-5]\d"
_CAPTURE_NAME_PATTERN = rf"\A(?i:TAP)_(?!0000)\d{{4}}-\d\d-\d\d_{_TIME_OF_DAY_PATTERN}_{_TIME_OF_DAY_PATTERN}\.(?i:csv)\z"
_CAPTURE_CANDIDATE_PATTERN = r"(?is)\ATAP_.*\.csv\z"

# 1-based start positions of the fields in a capture file name.
_DATE_AT, _START_AT, _END_AT = 5, 16, 22
_LENGTH_BITS = 11


def is_capture_name(name: Column) -> Column:
    """Check that `name` matches the capture pattern (ignoring ASCII case) and has a valid date."""
    return name.rlike(_CAPTURE_NAME_PATTERN) & _parse_date(name).isNotNull()


def classify_file_name(name: Column) -> Column:
    """Return `capture`, `bad_name` (looks like a capture but has no valid window) or `ignored`."""
    return (
        when(is_capture_name(name), "capture")
        .when(name.rlike(_CAPTURE_CANDIDATE_PATTERN), "bad_name")
        .otherwise("ignored")
    )


def extract_token(capture_name: Column) -> Column:
    """Extract the token from a file name already validated by `is_capture_name`."""
    return _byte_substring(capture_name, _DATE_AT, len("YYYY-MM-DD_HH-MM_HH-MM"))


def parse_start_minute(capture_name: Column) -> Column:
    """Return the capture's start minute, which is the event time of all its flows."""
    return _parse_midnight_minute(capture_name) + _parse_time_of_day(
        capture_name, _START_AT
    )


def parse_window(capture_name: Column) -> Column:
    """Return the encoded window. An end time at or before the start falls on the next day."""
    start, end = (_parse_time_of_day(capture_name, pos) for pos in (_START_AT, _END_AT))
    duration = pmod(end - start - 1, lit(clock.MINUTES_PER_DAY)) + 1
    return (
        shiftleft(parse_start_minute(capture_name) + duration, _LENGTH_BITS) + duration
    )


def token_to_window(file_token: Column) -> Column:
    return parse_window(concat(lit("TAP_"), file_token))


def length(window: Column) -> Column:
    """Return the window length in minutes, from 1 to 1440."""
    return window.bitwiseAND((1 << _LENGTH_BITS) - 1).cast("int")


def end_minute(window: Column) -> Column:
    return shiftright(window, _LENGTH_BITS)


def start_minute(window: Column) -> Column:
    return end_minute(window) - length(window)


def start_ts(window: Column) -> Column:
    return clock.minute_to_timestamp(start_minute(window))


def end_ts(window: Column) -> Column:
    return clock.minute_to_timestamp(end_minute(window))


def window_to_token(window: Column) -> Column:
    """Convert an encoded window to its token. Null input returns null."""
    start = start_minute(window)
    end = end_minute(window)
    return concat(
        clock.minute_to_date(start).cast("string"),
        _format_time(start),
        _format_time(end),
    )


def _byte_substring(name: Column, pos: int, num_bytes: int) -> Column:
    """Slice by bytes, which is safe for ASCII capture names and 3x as fast as by characters."""
    return substring(name.cast("binary"), pos, num_bytes).cast("string")


def _parse_date(name: Column) -> Column:
    return _byte_substring(name, _DATE_AT, len("YYYY-MM-DD")).try_cast("date")


def _parse_midnight_minute(name: Column) -> Column:
    return unix_date(_parse_date(name)).cast("bigint") * clock.MINUTES_PER_DAY


def _parse_time_of_day(name: Column, start_pos: int) -> Column:
    hours, minutes = (
        _byte_substring(name, pos, 2).try_cast("int")
        for pos in (start_pos, start_pos + 3)
    )
    return hours * clock.MINUTES_PER_HOUR + minutes


def _format_time(minute: Column) -> Column:
    parts = clock.hour_of_day(minute), pmod(minute, lit(clock.MINUTES_PER_HOUR))
    hours, minutes = (lpad(part.cast("string"), 2, "0") for part in parts)
    return concat(lit("_"), hours, lit("-"), minutes)
