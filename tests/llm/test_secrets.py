"""Test strong secret matches against Python's `re` and weak matches on hand-written cases.

All credentials in this module are fake.
"""

import hashlib
import random
import re

from jointstats.llm.queries import secret_scan
from jointstats.llm.secrets import find_secrets, redact_secrets
from tests.comparison import assert_rows, get_query_plan
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    assert_extra_columns_intact,
    make_random_text,
)

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
STRONG_PATTERNS = (
    ("assign", ASSIGNMENT_PATTERN, 2, 12),
    ("access", "AKIA[A-Z0-9]+", 0, 18),
    ("hex", "[0-9a-f]+", 0, 16),
)

ACCESS_ID = "AKIA" + "MADEUP00" * 2
OPAQUE_TOKEN = "Zx9" * 12


def find_strong_spans(text, values_only=False):
    matches = [
        (match.start(group if values_only else 0), pattern_index, kind, match.end())
        for pattern_index, (kind, pattern, group, min_length) in enumerate(
            STRONG_PATTERNS
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def test_strong_spans_match_reference_code_point_offsets(documents):
    fragments = (
        *(
            "password",
            "TOKEN",
            "Api_Key",
            "apikey",
            "\u017fecret",
            "to\u212aen",
            "=",
            "=",
            " : ",
        ),
        *(
            '"',
            "'",
            " ",
            "\n",
            "\n\n",
            "😀",
            "é",
            "AKIA",
            "ABCDEFG",
            "0123abcd",
            "12345678",
            "x-y",
        ),
    )
    rows = [(n, "".join(random.Random(n).choices(fragments, k=80))) for n in range(400)]
    rows += [
        *EDGE_CASE_ROWS,
        rows[0],
        (None, rows[1][1]),
        (2, make_random_text(1, 30_000) + f" {ACCESS_ID}"),
    ]
    result = find_secrets(documents(rows)).collect()
    spans = [
        (
            row.doc_id,
            [(span.kind, span.start, span.end) for span in row.secrets if span.strong],
        )
        for row in result
    ]
    assert_rows(spans, [(doc_id, find_strong_spans(text)) for doc_id, text in rows])
    assert {kind for _, doc_spans in spans for kind, _, _ in doc_spans} == {
        "assign",
        "access",
        "hex",
    }
    assert_extra_columns_intact(result)


def test_weak_matches_require_nearby_complementary_match(documents):
    cases = {
        "password=hunter2": [],
        "user=ann at https://db.example/x": [],
        f"password=hunter2 {OPAQUE_TOKEN}": [],
        f"see https://files.example/{OPAQUE_TOKEN}": [],
        "user=ann password=no": [],
        "user=ann\npassword=hunter2": ["user=ann", "password=hunter2"],
        "user=ann\n \npassword=hunter2": [],
        "user=ann" + " " * 200 + "password=hunter2": ["user=ann", "password=hunter2"],
        "user=ann" + " " * 201 + "password=hunter2": [],
        f"😀 {ACCESS_ID} {OPAQUE_TOKEN} 192.0.2.7:5432": [
            ACCESS_ID,
            OPAQUE_TOKEN,
            "192.0.2.7:5432",
        ],
        "host: db.example token=abcdefghijklm": [
            "host: db.example",
            "token=abcdefghijklm",
        ],
    }
    result = find_secrets(documents(enumerate(cases))).collect()
    assert {
        row.text: [row.text[span.start : span.end] for span in row.secrets]
        for row in result
    } == cases


def test_redaction_merges_overlaps_and_preserves_endpoints_and_clean_text(documents):
    cases = [
        (
            f'é token = "{"ab12" * 10}" and {ACCESS_ID}',
            'é token = "[SECRET]" and [SECRET]',
        ),
        (
            "login=ann passwd=abcd db://x.example",
            "login=[SECRET] passwd=[SECRET] db://x.example",
        ),
    ]
    rows = [(1, text) for text, _ in cases] * 2 + EDGE_CASE_ROWS
    result = redact_secrets(documents(rows)).collect()
    assert_rows(
        [row[:2] for row in result],
        [(1, text) for _, text in cases] * 2 + EDGE_CASE_ROWS,
    )
    assert_extra_columns_intact(result)
    assert redact_secrets(documents([])).collect() == []


def test_secret_scan_summarises_strong_spans(spark, sample_dir, sample_texts):
    def hash_spans(spans):
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        return hashlib.sha256(serialized.encode()).hexdigest()

    def get_expected_summary(text):
        spans = find_strong_spans(text)
        counts = [
            sum(span[0] == kind for span in spans) for kind, *_ in STRONG_PATTERNS
        ]
        return (
            *counts,
            hash_spans(spans),
            hash_spans(find_strong_spans(text, values_only=True)),
        )

    report_df = secret_scan(spark, sample_dir)
    assert_rows(
        report_df.drop("spans"),
        [(n, *get_expected_summary(text)) for n, text in sample_texts.items()],
    )
    assert "Python" not in get_query_plan(report_df)
