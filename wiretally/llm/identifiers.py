"""Pattern-based PII detection: email addresses, IP addresses, card numbers and phone numbers."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    exists,
    forall,
    isnotnull,
    length,
    lit,
    lower,
    regexp_replace,
    reverse,
    split,
    transform,
    when,
)

from wiretally.functions.columns import named_struct
from wiretally.llm.arrays import let, total
from wiretally.llm.spans import find_all


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ip(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_card(value: Column) -> Column:
    def luhn_term(digit: Column, index_from_right: Column) -> Column:
        weighted = digit.cast("int") * (1 + index_from_right % 2)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    def passes_luhn_check(digits: Column) -> Column:
        checksum = total(transform(split(reverse(digits), ""), luhn_term))
        return when(length(digits).between(13, 19), checksum % 10 == 0)

    return let(_extract_digits(value), passes_luhn_check)


def _is_phone(value: Column) -> Column:
    return length(_extract_digits(value)).between(9, 15)


@dataclass(frozen=True)
class _IdentifierKind:
    pattern: str
    # Prefilter: every match contains one of these characters, so other texts can skip the regex.
    telltales: str
    is_valid: Callable[[Column], Column]
    # Normalizes different formats of the same identifier to one canonical form.
    canonical: Callable[[Column], Column]


# The possessive quantifiers and lookbehinds don't change what matches. They prevent quadratic
# runtime and stack overflows in Java's regex engine on long runs of letters or digits.
_EMAIL_PATTERN = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_KIND_SPECS = {
    "email": _IdentifierKind(_EMAIL_PATTERN, "@", isnotnull, lower),
    "ip": _IdentifierKind(
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", "0123456789", _is_ip, lower
    ),
    "card": _IdentifierKind(
        r"[0-9](?:[ -]?[0-9])++", "0123456789", _is_card, _extract_digits
    ),
    "phone": _IdentifierKind(
        r"\+[0-9][ ().0-9-]+[0-9]", "+", _is_phone, _extract_digits
    ),
}

IDENTIFIER_KINDS = tuple(_KIND_SPECS)


def find_identifiers(text: Column) -> Column:
    """Return the `kind`, `start`, `end` and `entity` of each identifier in `text`.

    Results follow the order of `IDENTIFIER_KINDS`, then `start`. Each kind is matched independently,
    so spans of different kinds may overlap. A match that fails validation is dropped without
    retrying its substrings. A null text has no identifiers.
    """
    return concat(
        *(
            _find_identifiers_of_kind(text, kind, spec)
            for kind, spec in _KIND_SPECS.items()
        )
    )


def _find_identifiers_of_kind(text: Column, kind: str, spec: _IdentifierKind) -> Column:
    def to_identifier(match: Column) -> Column:
        entity = concat(lit(f"{kind}:"), spec.canonical(match["value"]))
        return named_struct(
            kind=lit(kind), start=match["start"], end=match["end"], entity=entity
        )

    valid_matches = F.filter(
        find_all(text, spec.pattern), lambda match: spec.is_valid(match["value"])
    )
    may_match = exists(lit(list(spec.telltales)), lambda char: text.contains(char))
    return when(may_match, transform(valid_matches, to_identifier)).otherwise(array())
