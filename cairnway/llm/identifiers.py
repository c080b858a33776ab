"""Detect PII in text: email addresses, IP addresses, card numbers and phone numbers."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from cairnway.llm.columns import index_range, matches, once, prefix_sums


@dataclass(frozen=True)
class Identifier:
    """A detection rule for one PII entity type.

    ``pattern`` must not match an empty string. Matches that fail ``valid`` are dropped without
    trying an alternative match. ``possible`` is a prefilter: texts that fail it are not searched.
    """

    kind: str
    pattern: str
    valid: Callable[[Column], Column] = lambda match: F.lit(True)
    possible: Callable[[Column], Column] = lambda text: F.lit(True)


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _has_digit(text: Column) -> Column:
    return text.rlike("[0-9]")


def _is_ipv4_address(match: Column) -> Column:
    octets = F.split(match, r"\.")
    return F.forall(
        octets, lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False))
    )


def _is_card_number(match: Column) -> Column:
    def passes_luhn(reversed_digits: Column) -> Column:
        def add_digit(acc: Column, index: Column) -> Column:
            value = reversed_digits.substr(index + 1, F.lit(1)).cast("int") * (
                1 + index % 2
            )
            return acc + F.when(value > 9, value - 9).otherwise(value)

        checksum = F.aggregate(
            index_range(F.length(reversed_digits)), F.lit(0), add_digit
        )
        return F.when(
            F.length(reversed_digits).between(16, 19), checksum % 10 == 0
        ).otherwise(False)

    return once(F.reverse(_extract_digits(match)), passes_luhn)


# The patterns use possessive quantifiers and are anchored to the start of a character run. This
# does not change the matches, but avoids quadratic time and stack overflows on very long runs.
IDENTIFIERS = (
    Identifier(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        possible=lambda text: text.contains("@"),
    ),
    Identifier(
        "ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_ipv4_address, _has_digit
    ),
    Identifier("card", r"[0-9](?:[\x20-]?[0-9])++", _is_card_number, _has_digit),
    Identifier(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: F.length(_extract_digits(match)).between(8, 15),
        lambda text: text.contains("+"),
    ),
)


def located(text: Column, pattern: str) -> Column:
    """Return a struct per match: ``value``, and ``start`` and exclusive ``end`` character offsets."""

    def compute_spans(parts: Column) -> Column:
        values, gaps = parts["values"], parts["gaps"]

        def build_span(end: Column, index: Column) -> Column:
            return F.struct(
                values[index].alias("value"),
                (end - F.length(values[index])).alias("start"),
                end.alias("end"),
            )

        segment_lengths = F.transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return F.transform(prefix_sums(segment_lengths), build_span)

    def locate_matches(values: Column) -> Column:
        parts = F.struct(values.alias("values"), F.split(text, pattern).alias("gaps"))
        return F.when(F.size(values) > 0, once(parts, compute_spans)).otherwise(
            F.array()
        )

    return once(matches(text, pattern), locate_matches)


def find_mentions(text: Column, identifiers: tuple[Identifier, ...]) -> Column:
    """Return valid match spans tagged with ``kind``, in ``identifiers`` order and then by start."""

    def find_valid_spans(identifier: Identifier) -> Column:
        spans = located(text, identifier.pattern)
        valid_spans = F.filter(spans, lambda span: identifier.valid(span["value"]))
        tagged_spans = F.transform(
            valid_spans, lambda span: span.withField("kind", F.lit(identifier.kind))
        )
        return F.when(identifier.possible(text), tagged_spans).otherwise(F.array())

    return F.concat(*map(find_valid_spans, identifiers))
