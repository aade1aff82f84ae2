"""Pattern-based detection of PII identifiers and their offsets, using only SQL functions."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    floor,
    forall,
    get,
    greatest,
    isnotnull,
    length,
    lit,
    log2,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
)

MATCH_TYPE = "STRUCT<start: INT, end: INT, first_byte: INT, value: STRING>"


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if ``func`` references it inside a loop."""
    return transform(array(value), lambda bound: func(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute running sums or maxima of a non-negative integer array by recursive doubling, in ``O(n log n)``."""

    def scan(initial: Column) -> Column:
        powers = sequence(
            lit(0), floor(log2(greatest(size(initial), lit(1)))).cast("int")
        )
        return aggregate(
            transform(powers, lambda power: F.pow(2, power).cast("int")),
            initial,
            scan_step,
        )

    def scan_step(acc: Column, stride: Column) -> Column:
        return transform(
            acc, lambda x, i: combine(x, coalesce(get(acc, i - stride), lit(0)))
        )

    return bind(values, scan)


def find_matches(text: Column, pattern: Column) -> Column:
    """Return the leftmost non-overlapping matches of ``pattern`` as an array of :data:`MATCH_TYPE`.

    Spark has no function for match offsets, so they are derived from the cumulative lengths of matches and gaps.
    """

    def end_offsets(length_fn: Callable[[Column], Column], parts: Column) -> Column:
        lengths = transform(
            parts["values"],
            lambda value, i: length_fn(parts["gaps"][i]) + length_fn(value),
        )
        return prefix_scan(lengths, lambda left, right: left + right)

    def build_match(parts: Column, ends: Column, value: Column, i: Column) -> Column:
        return struct(
            (ends["characters"][i] - length(value)).alias("start"),
            ends["characters"][i].alias("end"),
            (ends["bytes"][i] - octet_length(value)).alias("first_byte"),
            value.alias("value"),
        )

    return bind(
        struct(
            regexp_extract_all(text, pattern, 0).alias("values"),
            split(text, pattern).alias("gaps"),
        ),
        lambda parts: bind(
            struct(
                end_offsets(length, parts).alias("characters"),
                end_offsets(octet_length, parts).alias("bytes"),
            ),
            lambda ends: transform(
                parts["values"], lambda value, i: build_match(parts, ends, value, i)
            ),
        ),
    )


@dataclass(frozen=True)
class Identifier:
    """A PII type, matched by ``pattern`` and checked by ``is_valid``. Every match contains the prefilter ``hint``."""

    kind: str
    hint: str
    pattern: str
    is_valid: Callable[[Column], Column] = isnotnull

    def find(self, text: Column) -> Column:
        """Return the valid matches in ``text``. Invalid matches are dropped without retrying their substrings."""
        valid_matches = F.filter(
            find_matches(text, lit(self.pattern)),
            lambda match: self.is_valid(match["value"]),
        )
        return when(text.rlike(self.hint), valid_matches).otherwise(
            array().cast(f"ARRAY<{MATCH_TYPE}>")
        )


def _digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _has_valid_octets(address: Column) -> Column:
    return forall(
        split(address, r"\."),
        lambda octet: octet.rlike("^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])$"),
    )


def _is_card_number(number: Column) -> Column:
    """Check for 12 to 19 digits with a valid Luhn checksum, which doubles every second digit from the right."""
    weighted_digits = transform(
        split(reverse(_digits(number)), ""),
        lambda digit, i: digit.cast("int") * (1 + i % 2),
    )
    checksum = aggregate(
        weighted_digits, lit(0), lambda acc, x: acc + when(x > 9, x - 9).otherwise(x)
    )
    return when(length(_digits(number)).between(12, 19), checksum % 10 == 0).otherwise(
        False
    )


# To avoid catastrophic backtracking, quantifiers are possessive and matches begin only at the start of a character run.
IDENTIFIERS = (
    Identifier(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    Identifier(
        "ip",
        r"[0-9]\.[0-9]",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        _has_valid_octets,
    ),
    Identifier("card", "[0-9]", "[0-9](?:[ -]?[0-9])++", _is_card_number),
    Identifier(
        "phone",
        r"\+",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda number: length(_digits(number)).between(9, 15),
    ),
)
