"""Helpers for CIDR blocks and IPv4 addresses, as dotted quads or integers from 0 to 2^32 - 1."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    bit_count,
    call_function,
    concat,
    lit,
    shiftright,
    substring_index,
    when,
)

BITS = 32
MAX_ADDRESS_INT = (1 << BITS) - 1

_OCTET_PATTERN = r"(?:[1-9]\d?|0|1\d\d|2[0-4]\d|25[0-5])"
_ADDRESS_PATTERN = (
    rf"\A{_OCTET_PATTERN}\.{_OCTET_PATTERN}\.{_OCTET_PATTERN}\.{_OCTET_PATTERN}\z"
)
_PREFIX_LENGTH_PATTERN = r"\A0*(?:[12]?\d|3[0-2])\z"

# RFC 1918 private ranges: 10.0.0.0/8, 172.16.0.0/12 and 192.168.0.0/16.
_PRIVATE_PATTERN = r"\A(?:10|172\.(?:1[6-9]|2\d|3[01])|192\.168)\."


def is_address(text: Column) -> Column:
    """Check whether `text` is four decimal octets without leading zeros or whitespace."""
    return text.rlike(_ADDRESS_PATTERN)


def is_private(address: Column) -> Column:
    """Check whether a valid address is private, and therefore internal to the network."""
    return address.rlike(_PRIVATE_PATTERN)


def to_int(address: Column) -> Column:
    """Convert a valid address to an integer. Use `parse` for unvalidated input."""
    octets = [
        substring_index(address, ".", 1),
        substring_index(substring_index(address, ".", 2), ".", -1),
        substring_index(substring_index(address, ".", -2), ".", 1),
        substring_index(address, ".", -1),
    ]
    first, second, third, fourth = (octet.try_cast("bigint") for octet in octets)
    return ((first * 256 + second) * 256 + third) * 256 + fourth


def parse(text: Column) -> Column:
    """Parse a dotted-quad address to an integer, returning null if it is invalid."""
    return when(is_address(text), to_int(text))


def parse_sql(column: str) -> str:
    """Return the SQL expression equivalent to `parse`, for use in persistent views."""
    octets = (
        f"bigint(split_part({column}, '.', {n})) * {256 ** (4 - n)}"
        for n in range(1, 5)
    )
    return (
        f"CASE WHEN {column} RLIKE r'{_ADDRESS_PATTERN}' THEN {' + '.join(octets)} END"
    )


def to_dotted_quad(address_int: Column) -> Column:
    """Format an integer address as a dotted quad, preserving nulls."""
    first, second, third, fourth = (
        shiftright(address_int, bits).bitwiseAND(255).cast("string")
        for bits in (24, 16, 8, 0)
    )
    dot = lit(".")
    return concat(first, dot, second, dot, third, dot, fourth)


def parse_prefix_length(suffix: Column) -> Column:
    """Parse the text after a CIDR slash to a prefix length, returning null if it is invalid.

    Accepts a length, a netmask or a hostmask; `0.0.0.0` and `255.255.255.255` are read as netmasks.
    """
    mask = parse(suffix)
    return (
        when(suffix.rlike(_PREFIX_LENGTH_PATTERN), suffix.try_cast("int"))
        .when(_is_hostmask(mask.bitwiseXOR(MAX_ADDRESS_INT)), bit_count(mask))
        .when(_is_hostmask(mask), BITS - bit_count(mask))
    )


def block_size(prefix_len: Column) -> Column:
    return call_function("shiftleft", lit(1).cast("bigint"), BITS - prefix_len)


def block_start(address_int: Column, prefix_len: Column) -> Column:
    """Return the integer network address of the CIDR block containing an address."""
    return address_int.bitwiseAND(-block_size(prefix_len))


def cidr(network_int: Column, prefix_len: Column) -> Column:
    """Format a block in CIDR notation, such as `10.4.16.0/20`."""
    return concat(to_dotted_quad(network_int), lit("/"), prefix_len.cast("string"))


def subnet(address: Column) -> Column:
    """Return the /24 subnet of a valid address in CIDR notation."""
    return concat(substring_index(address, ".", 3), lit(".0/24"))


def _is_hostmask(mask: Column) -> Column:
    return mask.bitwiseAND(mask + 1) == 0
