"""Regex-based detectors for personally identifiable information (PII)."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    concat,
    forall,
    isnotnull,
    length,
    lit,
    regexp_replace,
    reverse,
    split,
    transform,
    when,
)

from storymart.llm.spans import find_spans, let


@dataclass(frozen=True)
class Detector:
    """Detects one `kind` of PII entity by matching a Java regex `pattern` and validating matches with `is_valid`.

    `sign` is a substring that every match contains, used as a prefilter to skip texts that cannot match.
    """

    kind: str
    pattern: str
    is_valid: Callable[[Column], Column] = isnotnull
    sign: str = ""

    def spans(self, text: Column) -> Column:
        """Return the `start`, `end`, `value` and `kind` of each valid match. Invalid matches are not rescanned."""
        matches = when(
            text.contains(self.sign), find_spans(text, self.pattern, self.is_valid)
        ).otherwise(array())
        return transform(matches, lambda span: span.withField("kind", lit(self.kind)))


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _has_valid_octets(address: Column) -> Column:
    return forall(
        split(address, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


def _is_card_number(value: Column) -> Column:
    def passes_luhn(digits: Column) -> Column:
        weighted = transform(
            split(reverse(digits), ""),
            lambda digit, i: (F.ascii(digit) - 48) * (1 + i % 2),
        )
        return (
            aggregate(
                weighted, lit(0), lambda acc, n: acc + when(n > 9, n - 9).otherwise(n)
            )
            % 10
            == 0
        )

    def is_valid_card(digits: Column) -> Column:
        return when(length(digits).between(16, 19), passes_luhn(digits)).otherwise(
            False
        )

    return let(_extract_digits(value), is_valid_card)


def _is_phone_number(value: Column) -> Column:
    return length(_extract_digits(value)).between(8, 15)


# The leading lookbehinds and the possessive quantifiers do not affect which strings match. Without them, a long run
# of letters or digits takes quadratic time or overflows the stack.
DETECTORS = (
    Detector(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        sign="@",
    ),
    Detector(
        "ip", r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++", _has_valid_octets
    ),
    Detector("card", r"[0-9](?:[\x20-]?[0-9])++", _is_card_number),
    Detector("phone", r"\+[0-9][\x20().0-9-]+[0-9]", _is_phone_number, sign="+"),
)


def find_entity_spans(
    text: Column, detectors: Sequence[Detector] = DETECTORS
) -> Column:
    """Return all detected spans, ordered by detector and then by start. Spans of different kinds may overlap."""
    return concat(*(detector.spans(text) for detector in detectors))
