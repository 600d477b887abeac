"""Regex detectors for sensitive data, with validation checks to reduce false positives."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    call_function,
    lit,
    octet_length,
    regexp_extract_all,
    size,
    split,
    translate,
    when,
)


@dataclass(frozen=True)
class Detector:
    """Detector for one type of sensitive value.

    A finding is a leftmost, greedy, non-overlapping match of `pattern` that passes `check`. The
    pattern is a Java regex and must not match the empty string. Every match must contain `marker`
    and be at least `min_length` characters long; both act as a prefilter for the slower regex.
    """

    name: str
    category: str
    pattern: str
    marker: str = ""
    check: Callable[[Column], Column] | None = None
    min_length: int = 1

    @property
    def placeholder(self) -> str:
        """The string that replaces a finding in redacted text."""
        return f"[{self.name.upper()}]"

    def matches(self, text: Column) -> Column:
        """Extract all regex matches without applying `check`. Null text gives an empty array."""
        all_matches = regexp_extract_all(text, lit(self.pattern), 0)
        is_candidate = (octet_length(text) >= self.min_length) & text.contains(
            self.marker
        )
        return when(is_candidate, all_matches).otherwise(array())

    def gaps(self, text: Column) -> Column:
        """Split the text on the pattern, returning the segments around the matches."""
        return split(text, self.pattern)

    def accepts(self, match: Column) -> Column:
        """Return whether a match is non-null and passes `check`, if one is set."""
        return (
            match.isNotNull() & self.check(match) if self.check else match.isNotNull()
        )

    def count(self, matches: Column) -> Column:
        """Count the `matches` that pass `check`, or all of them if no check is set."""
        return size(F.filter(matches, self.accepts) if self.check else matches)


def _passes_luhn(match: Column) -> Column:
    return call_function("luhn_check", translate(match, " -", ""))


def _has_valid_octets(match: Column) -> Column:
    return array_max(split(match, r"\.").cast("array<int>")) <= 255


# Built-in detectors, in the order they are applied during redaction.
DETECTORS = (
    Detector(
        "email", "personal", r"[A-Za-z0-9._%+-]{1,64}@[A-Za-z0-9.-]+\.[A-Za-z]{2,}", "@"
    ),
    Detector(
        "card",
        "financial",
        r"[0-9]{4}([ -]?[0-9]{4}){3}",
        check=_passes_luhn,
        min_length=16,
    ),
    Detector(
        "phone",
        "personal",
        r"\+[0-9]{1,3}[ -]?\(?[0-9]{3}\)?[ -]?[0-9]{3}-?[0-9]{4}",
        "+",
    ),
    Detector(
        "ipv4", "personal", r"[0-9]{1,3}(\.[0-9]{1,3}){3}", ".", _has_valid_octets
    ),
    Detector("health_id", "health", r"MRN-[0-9]{7}", "MRN-"),
)
