"""Markup removal, user story keyword detection, tokenization and case normalization.

The two cleaning functions differ intentionally. `clean_text` preserves HTML entities and is used for warehouse
storage. `plain_text` also replaces non-breaking space entities and is used to derive flags and tokens.
"""

from __future__ import annotations

import string
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    collate,
    concat,
    contains,
    left,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    rlike,
    substring_index,
    transform,
    translate,
    trim,
    when,
)

# Markup patterns, and the Gherkin keywords that identify a description as a user story.
TAG = r"<[^>]+>"
NO_BREAK_SPACE_ENTITY = r"(?i)&(?:nbsp|#160);"
FEATURE_HEADING = r"(?i)feature\s*:"
SCENARIO_HEADING = r"(?i)scenario\s*:"
STEP_KEYWORDS = (("given", "when", "then"), ("dado", "cuando", "entonces"))

WORD_BOUNDARY = r"[^\p{L}\p{Nd}_]"
TERM = r"[\p{L}\p{Nd}]+"
WORD = r"[^\p{IsWhite_Space}\x1c-\x1f]+"


def _contains_char(text: Column | str, character: str) -> Column:
    """Check for a single-byte character, as a cheap pre-filter that skips regex evaluation for most texts."""
    return contains(text, lit(character))


def _strip_tags(text: Column | str) -> Column:
    # Nothing after the last '>' can be a tag. Excluding that tail from the regex avoids scanning to the
    # end of the text for every unmatched '<'.
    text = coalesce(text, lit(""))
    tail = substring_index(text, ">", -1)
    head = left(text, length(text) - length(tail))
    return concat(regexp_replace(head, TAG, " "), tail)


def clean_text(text: Column | str) -> Column:
    """Replace each tag with a space and trim the result. Null becomes ''."""
    return trim(_strip_tags(text))


def plain_text(text: Column | str) -> Column:
    """Replace each tag and non-breaking space entity with a space and trim the result. Null becomes ''."""
    without_tags = _strip_tags(text)
    without_nbsp = when(
        _contains_char(text, "&"),
        regexp_replace(without_tags, NO_BREAK_SPACE_ENTITY, " "),
    )
    return trim(without_nbsp.otherwise(without_tags))


def has_feature(text: Column | str) -> Column:
    """Check whether plain text contains a 'Feature:' heading (case-insensitive)."""
    return _contains_char(text, ":") & rlike(text, lit(FEATURE_HEADING))


def has_scenario(text: Column | str) -> Column:
    """Check whether plain text contains a 'Scenario:' heading (case-insensitive)."""
    return _contains_char(text, ":") & rlike(text, lit(SCENARIO_HEADING))


def has_steps(text: Column | str) -> Column:
    """Check whether plain text contains all three Given/When/Then keywords of one language as whole words."""

    def contains_all(words: tuple[str, ...]) -> Column:
        # The substring match is much faster than the whole-word matches and filters out most texts.
        patterns = [
            words[0],
            *(f"(?:^|{WORD_BOUNDARY}){word}(?:{WORD_BOUNDARY}|$)" for word in words),
        ]
        return reduce(
            and_, (rlike(text, lit(f"(?i){pattern}")) for pattern in patterns)
        )

    return reduce(or_, map(contains_all, STEP_KEYWORDS))


def lower_case(text: Column | str) -> Column:
    """Lowercase text using locale-independent Unicode rules."""
    return collate(lower(collate(text, "UNICODE")), "UTF8_BINARY")


def ascii_lower_case(text: Column | str) -> Column:
    """Lowercase ASCII letters only."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def tokenize_raw(text: Column | str) -> Column:
    """Extract alphanumeric tokens, preserving order and case."""
    return regexp_extract_all(text, lit(TERM), 0)


def tokenize(text: Column | str) -> Column:
    """Extract lowercase tokens. Tokenization runs first because lowercasing can change token boundaries."""
    return transform(tokenize_raw(text), lambda token: lower_case(token))


def word_count(text: Column | str) -> Column:
    """Count words separated by any Unicode whitespace."""
    return regexp_count(text, lit(WORD))
