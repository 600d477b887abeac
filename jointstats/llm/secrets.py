"""Detect and redact credentials, including multi-part ones, using only DataFrame functions.

Each match is an identifier, a secret or an endpoint. A strong match, such as a long value assigned
to `password`, is always reported. A weak match, such as a username, an address or a short password,
is reported only if an interval join finds a complementary match nearby in the same paragraph.
"""

from __future__ import annotations

import operator
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    floor,
    get,
    greatest,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    sequence,
    sort_array,
    split,
    struct,
    substr,
    transform,
    try_element_at,
    when,
    zeroifnull,
)

from jointstats.llm.corpus import join_lookup_column, document_key
from jointstats.runtime import materialize

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"

MAX_LINK_DISTANCE = 200
PLACEHOLDER = "[SECRET]"


@dataclass(frozen=True)
class Detector:
    """A Java regex whose leftmost non-overlapping matches are credential parts of one kind.

    Capture group `group` holds the value and must end the match. A match is strong if its value has
    at least `strong_from` characters, and otherwise weak if it has at least `weak_from`. If `hints`
    are given, every match must contain one; they prefilter texts before the regex is evaluated.
    """

    kind: str
    role: str
    pattern: str
    group: int = 0
    strong_from: int | None = None
    weak_from: int = 0
    hints: tuple[str, ...] = ()


_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""

DETECTORS = (
    Detector(
        "assign",
        SECRET,
        rf"(?i)(password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}([A-Za-z0-9+/_.=-]+)",
        group=2,
        strong_from=12,
        weak_from=4,
        hints=(":", "="),
    ),
    Detector(
        "access",
        IDENTIFIER,
        r"AKIA[A-Z0-9]+",
        strong_from=18,
        weak_from=10,
        hints=("AKIA",),
    ),
    Detector("hex", SECRET, r"[0-9a-f]{16,}", strong_from=16),
    # A long base64 string containing a digit, an uppercase letter and a lowercase letter.
    Detector(
        "opaque",
        SECRET,
        r"(?<![A-Za-z0-9+/])(?=[A-Za-z0-9+/]{32})(?=[A-Za-z+/]*+[0-9])(?=[a-z0-9+/]*+[A-Z])"
        r"(?=[A-Z0-9+/]*+[a-z])[A-Za-z0-9+/]+={0,2}",
    ),
    Detector(
        "user",
        IDENTIFIER,
        rf"(?i)(?:user(?:_?name)?|login|client_?id|account_?s?id){_ASSIGNMENT_PATTERN}([\w@.-]+)",
        group=1,
        hints=(":", "="),
    ),
    Detector(
        "url", ENDPOINT, r"""\b[a-z][a-z0-9+]{1,15}://[^\s"'<>]+""", hints=("://",)
    ),
    Detector(
        "host",
        ENDPOINT,
        rf"(?:(?i:host(?:_?name)?|server|endpoint){_ASSIGNMENT_PATTERN}[\w-]+\.[\w.-]+"
        r"|\b\d{1,3}(?:\.\d{1,3}){3}\b)(?::\d{1,5})?",
    ),
)

_PARAGRAPH_BREAK = Detector("break", "break", r"\n[ \t\r]*\n")


def find_secrets(
    docs: DataFrame,
    detectors: Sequence[Detector] = DETECTORS,
    max_distance: int = MAX_LINK_DISTANCE,
) -> DataFrame:
    """Add a `secrets` array of reported matches, sorted by `start` and then by detector order.

    Each match has `start`, `value_start` and exclusive `end` offsets in code points, a `kind`, a
    `role` and a `strong` flag. A secret and an identifier or endpoint complement each other if they
    are at most `max_distance` characters apart with no blank line between them. Null text yields an
    empty array.
    """
    match_struct = struct(
        "start", "detector", "value_start", "end", "kind", "role", "strong"
    )
    matches = _find_reported_matches(docs, detectors, max_distance)
    return _join_array_column(docs, matches, match_struct, "secrets")


def with_redactions(
    docs: DataFrame,
    detectors: Sequence[Detector] = DETECTORS,
    max_distance: int = MAX_LINK_DISTANCE,
) -> DataFrame:
    """Add an `edits` array of (start, end, replacement) to redact reported secrets and identifiers.

    Only the values are redacted, and overlapping or adjacent spans are merged into one edit. Text
    that is null or has nothing to redact yields an empty array.
    """
    doc_window = Window.partitionBy("key").orderBy("start", "detector")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    merged_spans = (
        _find_reported_matches(docs, detectors, max_distance)
        .where(col("role") != ENDPOINT)
        .withColumn("start", col("value_start"))
        .withColumn("opens", col("start") > prev_max_end)
        .withColumn("run", count_if("opens").over(doc_window))
        .groupBy("key", "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
    )
    edit_struct = struct("start", "end", lit(PLACEHOLDER).alias("replacement"))
    return _join_array_column(docs, merged_spans, edit_struct, "edits")


def redact_secrets(
    docs: DataFrame,
    detectors: Sequence[Detector] = DETECTORS,
    max_distance: int = MAX_LINK_DISTANCE,
) -> DataFrame:
    """Run `with_redactions` and apply the edits to `text`. Clean and null texts are unchanged."""
    text, edits = col("text"), col("edits")

    def redact_segment(edit: Column, index: Column) -> Column:
        prev_end = zeroifnull(get(edits, index - 1).end)
        return concat(
            substr(text, prev_end + 1, edit.start - prev_end), edit.replacement
        )

    suffix = substr(text, zeroifnull(try_element_at(edits, lit(-1)).end) + 1)
    redacted = concat(array_join(transform(edits, redact_segment), ""), suffix)
    return with_redactions(docs, detectors, max_distance).withColumn("text", redacted)


def _join_array_column(
    docs: DataFrame, matches: DataFrame, element: Column, name: str
) -> DataFrame:
    # Duplicate rows were removed earlier, so each array's size is bounded by its text's length.
    arrays = materialize(
        matches.groupBy("key").agg(sort_array(collect_list(element)).alias(name))
    )
    return join_lookup_column(docs, document_key(), arrays, name).withColumn(
        name, coalesce(name, array())
    )


def _find_reported_matches(
    docs: DataFrame, detectors: Sequence[Detector], max_distance: int
) -> DataFrame:
    if max_distance < 0:
        raise ValueError("reach must not be negative")
    matches = materialize(_find_matches(docs, detectors))

    def to_bin(position: Column) -> Column:
        return floor(position / (max_distance + 1))

    # Bin the positions so each match is joined only to the few matches near its start and end.
    boundary_bins = array_distinct(array(to_bin(col("start")), to_bin(col("end"))))
    nearby_bins = sequence(
        to_bin(col("start") - max_distance), to_bin(col("end") + max_distance)
    )
    weak_matches = matches.where(~col("strong")).withColumn(
        "cell", explode(boundary_bins)
    )
    candidates = matches.select(
        "key",
        "scope",
        explode(nearby_bins).alias("cell"),
        struct("start", "end", "role").alias("other"),
    )
    distance = greatest(
        col("other.start") - col("end"), col("start") - col("other.end")
    )
    is_complementary = (col("role") == SECRET) != (col("other.role") == SECRET)
    # Use a sort-merge join: both sides grow with the corpus and far exceed their compressed size.
    linked_matches = (
        weak_matches.join(candidates.hint("merge"), ["key", "scope", "cell"])
        .where(is_complementary & distance.between(0, max_distance))
        .select(*matches.columns)
        .distinct()
    )
    return matches.where("strong").unionByName(linked_matches)


def _find_matches(docs: DataFrame, detectors: Sequence[Detector]) -> DataFrame:
    """Return all strong and weak matches with their offsets and paragraph index (`scope`)."""
    # Skip texts with neither a secret nor a strong match, since they have nothing to report.
    prefilters = [d for d in detectors if d.role == SECRET or d.strong_from is not None]
    candidate_docs = docs.where(
        _any(_contains_hint(d) & col("text").rlike(d.pattern) for d in prefilters)
    )
    match_arrays = [
        _matches(d, index) for index, d in enumerate([*detectors, _PARAGRAPH_BREAK])
    ]
    detector_window = Window.partitionBy("key", "detector").orderBy("pos")
    doc_window = Window.partitionBy("key").orderBy("end")
    is_break = col("detector") == len(detectors)
    return (
        candidate_docs.select(
            document_key().alias("key"), concat(*match_arrays).alias("matches")
        )
        .dropDuplicates(["key"])
        .select("key", posexplode("matches"))
        .select("key", "pos", "col.*")
        .withColumn(
            "end", F.sum(col("gap") + col("length")).over(detector_window).cast("int")
        )
        .where("counts")
        .withColumn("scope", count_if(is_break).over(doc_window))
        .where(~is_break)
        .withColumn("start", col("end") - col("length"))
        .withColumn("value_start", col("end") - col("value_length"))
        .select(
            "key",
            "scope",
            "start",
            "value_start",
            "end",
            "detector",
            "kind",
            "role",
            "strong",
        )
    )


def _matches(detector: Detector, detector_index: int) -> Column:
    """Return the detector's matches in order, each with the length of the preceding gap."""
    pattern = lit(detector.pattern)
    raw_matches = arrays_zip(
        regexp_extract_all("text", pattern, 0).alias("match"),
        regexp_extract_all("text", pattern, detector.group).alias("value"),
        split("text", detector.pattern).alias("gap"),
    )

    def to_match_struct(raw: Column) -> Column:
        is_strong = coalesce(length(raw.value) >= lit(detector.strong_from), lit(False))
        return struct(
            lit(detector_index).alias("detector"),
            when(is_strong, detector.kind)
            .otherwise(f"linked_{detector.kind}")
            .alias("kind"),
            lit(detector.role).alias("role"),
            length(raw.gap).alias("gap"),
            length(raw.match).alias("length"),
            length(raw.value).alias("value_length"),
            is_strong.alias("strong"),
            (is_strong | (length(raw.value) >= detector.weak_from)).alias("counts"),
        )

    return when(
        _contains_hint(detector), transform(raw_matches, to_match_struct)
    ).otherwise(array())


def _contains_hint(detector: Detector) -> Column:
    return _any(col("text").contains(hint) for hint in detector.hints or ("",))


def _any(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, lit(False))
