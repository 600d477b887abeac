"""Tests for PII detection and redaction, checked against a Python regex reference."""

import re
from collections import Counter

import pytest
from pyspark.sql.functions import length

from jointstats.functions.detectors import DETECTORS, Detector
from jointstats.operators import scanning
from jointstats.operators.dictionaries import find_mentions
from jointstats.plans.governance import discovery
from jointstats.sharing.exchange import Exchange
from jointstats.sharing.policy import PolicyViolation
from jointstats.sources.dataset import Dataset
from tests.comparison import assert_rows
from tests.tables import read_rows

# All names, addresses, card numbers and record IDs in this file are synthetic test data.
TEXTS = [
    None,
    "",
    "nothing here",
    "\U0001f4e6 ann@example.com, again ann@example.com",
    "4111 1111 1111 1111 passes, 4111-1111-1111-1112 does not, 4111111111111111",
    "999.1.1.1 is no address but ends like 99.1.1.1\n10.0.0.255",
    "+15555550100@example.com overlaps, +1 (555) 555-0100 does not",
    "MRN-1234567MRN-7654321 mrn-1234567 $1 \\ stays",
    "x" * 70 + "@example.com " + "filler " * 5000 + "MRN-0000001",
]


def passes_check(detector, match):
    if detector.name == "card":
        digits = [int(digit) for digit in re.findall(r"\d", match)]
        return (
            sum(digits[1::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[::2])
        ) % 10 == 0
    return detector.name != "ipv4" or max(map(int, match.split("."))) <= 255


def findings(detector, text):
    matches = re.finditer(detector.pattern, text or "")
    return [match for match in matches if passes_check(detector, match[0])]


def reference_redact(text):
    count = 0
    for detector in DETECTORS:
        for match in reversed(findings(detector, text)):
            text = (
                f"{text[: match.start()]}[{detector.name.upper()}]{text[match.end() :]}"
            )
            count += 1
    return text, count


@pytest.fixture(scope="module")
def notes(frame):
    return frame("id int, body string", *enumerate(TEXTS))


def test_finding_offsets_use_code_points(notes):
    expected = [
        (note_id, detector.name, match.start() + 1, len(match[0]))
        for note_id, text in enumerate(TEXTS)
        for detector in DETECTORS
        for match in findings(detector, text)
    ]
    assert_rows(scanning.locate_findings(notes, "id", "body"), expected)


def test_redact_replaces_only_findings(notes):
    expected = [
        (note_id, *reference_redact(text)) for note_id, text in enumerate(TEXTS)
    ]
    assert_rows(scanning.redact(notes, "body"), expected)


def test_all_support_notes_are_redacted(spark, awkward_dir):
    notes = read_rows(awkward_dir, "support_notes")
    expected = [(note["note_id"], *reference_redact(note["body"])) for note in notes]
    assert_rows(discovery.redact_notes(spark, awkward_dir), expected)


def test_scan_handles_custom_detectors_dotted_column_names_and_empty_tables(frame):
    detector = Detector(
        "ticket", "internal", r"T-\d+", check=lambda match: length(match) > 3
    )
    tables = {
        "full": frame(
            "`a.b` string, number int", ("T-1 T-22 T-333", 1), (None, 2), ("", 3)
        ),
        "empty": frame("note string"),
        "no text": frame("number int", (1,)),
    }
    scan_df = scanning.scan_tables(tables, [detector]).drop(
        "all_values", "flagged_values"
    )
    assert_rows(
        scan_df,
        [("full", "a.b", 2, "ticket", 1, 2), ("empty", "note", 0, "ticket", 0, 0)],
    )


def test_column_label_threshold_is_one_percent_inclusive_per_detector(frame):
    at_rate = ["MRN-1234567"] * 7 + ["x"] * 693 + [None]
    below = ["MRN-1234567"] * 7 + ["x"] * 694
    mixed = ["a@example.com"] * 6 + ["10.0.0.1"] * 6 + ["x"] * 689
    df = frame(
        "at_rate string, below string, mixed string", *zip(at_rate, below, mixed)
    )
    assert_rows(
        scanning.label_columns(scanning.scan_tables({"t": df})),
        [
            ("t", "at_rate", 700, False, False, True),
            ("t", "below", 701, False, False, False),
            ("t", "mixed", 701, False, False, False),
        ],
    )


def test_screened_users_are_published_with_token_only_join_policy(
    spark, make_tables, tmp_path
):
    users = [{"id": n, "email": f"{n}@example.com", "city": "Oslo"} for n in range(200)]
    users[0] |= {"city": "ring +1 555 555-0100", "street_address": "10.0.0.1"}
    users[1] |= {"street_address": "1 Quiet Lane"}
    output = Dataset(spark, tmp_path / "output")
    df = discovery.discover_classify_protect(
        spark, make_tables(merchant_users=users), output_dir=output.folder.path
    )
    value_counts = Counter(
        tuple(row) for row in df.select("street_address", "city").collect()
    )
    assert value_counts == {(None, "Oslo"): 199, (None, None): 1}
    labels_df = (output / "merchant")["column_labels"].where("is_sensitive")
    assert_rows(
        labels_df.select("column_name", "is_personal"), [("street_address", True)]
    )
    assert (output / "merchant")["scan_counts"].count() == 25
    exchange = Exchange(output / "exchange")
    with pytest.raises(PolicyViolation):
        exchange.subscribe("screened_users", "provider").join(df.select("city"), "city")


def test_detects_names_addresses_and_health_terms_in_free_text(spark, make_tables):
    users = [
        {
            "id": 1,
            "first_name": "Zoë",
            "last_name": "Baker",
            "street_address": "4 Mill Pond Road",
        },
        {"id": 2, "first_name": "Will", "street_address": "12 Quay Row, back door"},
        {
            "id": 3,
            "first_name": "",
            "last_name": "?",
            "email": "zoë.baker7@example.com",
        },
    ]
    bodies = [
        "ZOË BAKER moved from 17 mill pond road\nto 9, Quay Row.",
        "We will ask the baker on Mill Pond Road.",
        "Will has high blood pressure and asthma.",
        "Will has high blood pressure and asthma.",
        "zoe\N{COMBINING DIAERESIS}\N{NO-BREAK SPACE}baker",
        None,
    ]
    notes = [{"note_id": note_id, "body": body} for note_id, body in enumerate(bodies)]
    terms = [{"term_id": 1, "term_kind": "street_word", "term": "Row"}]
    data_dir = make_tables(
        merchant_users=users, support_notes=notes, sensitive_terms=terms
    )
    report = discovery.full_catalog_scan(spark, data_dir).collect()
    assert len(report) == 13 * 5
    assert ("merchant_users", "email", "person_name", 1, 1, 1) in report
    assert_rows(
        [row[2:] for row in report if row[:2] == ("support_notes", "body")],
        [
            ("person_name", 5, 2, 2),
            ("given_name", 5, 3, 3),
            ("family_name", 5, 1, 1),
            ("street_address", 5, 1, 2),
            ("health_term", 5, 2, 4),
        ],
    )


def collect_mentions(frame, notes, addresses=()):
    """Return (entity type, text) mentions, using users with the given addresses and null names."""
    schema = "first_name string, last_name string, street_address string"
    users_df = frame(schema, *((None, None, address) for address in addresses))
    terms_df = frame(
        "term_kind string, term string", ("health", " Zorn's fever"), ("health", "--")
    )
    texts_df = frame("text_id long, text string", *enumerate(notes))
    dictionaries = discovery.build_catalog_dictionaries(users_df, terms_df)
    mentions_df = find_mentions(texts_df, dictionaries, discovery.CONTEXT_RULES)
    words = [re.findall(r"\w+", note) for note in notes]
    return {
        (kind, " ".join(words[idx][start:end]))
        for idx, kind, start, end in mentions_df.collect()
    }


def test_matches_full_addresses_of_any_format_and_length(frame):
    addresses = [
        "Hauptstrasse 12",
        "3 old mill by the long green meadow",
        "1 far" + " away" * 900,
    ]
    notes = [f"send it to {address} soon" for address in addresses]
    notes += ["3 old mill by the long green", "12 parcels"]
    actual = collect_mentions(frame, notes, [*addresses, "12"])
    assert actual == {("street_address", address) for address in addresses}


def test_detects_names_and_addresses_not_in_merchant_data(frame):
    person = "person_name"
    address = "street_address"
    health = "health_term"
    ground_truth = {
        "Dr. Maria Gonzalez of 221 Baker Street has leukemia and a tumor": [
            (person, "Dr Maria Gonzalez"),
            (address, "221 Baker Street"),
            (health, "leukemia"),
            (health, "tumor"),
        ],
        "Dear Mx Åke Öst, we wrote to 11b Green Mill Lane.": [
            (person, "Dear Mx Åke Öst"),
            (address, "11b Green Mill Lane"),
        ],
        "moved from 5, rue de la Paix to Harbour Road 140": [
            (address, "5 rue de la Paix"),
            (address, "Harbour Road 140"),
        ],
        "ms\nOkafor has ZORN'S FEVER": [
            (person, "ms Okafor"),
            (health, "ZORN S FEVER"),
        ],
        "Kim Tanaka rang about the insulin": [
            (person, "Kim Tanaka"),
            (health, "insulin"),
        ],
        "the dr said that Baker Street is a long road with 3 tumorous trees": [],
        "Dear Customer, 2 parcels are on the road": [],
    }
    expected = {mention for mentions in ground_truth.values() for mention in mentions}
    actual = collect_mentions(frame, list(ground_truth))
    # Recall and precision are both 11/12: a name without a title is a false negative, and a
    # generic salutation is a false positive.
    assert expected - actual == {(person, "Kim Tanaka")}
    assert actual - expected == {(person, "Dear Customer")}
