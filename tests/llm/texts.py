"""Synthetic text data and helpers for tests."""

import random

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

CLASHING_COLUMNS = (
    "key",
    "_key0",
    "_VALUE0",
    "block",
    "start",
    "node",
    "size",
    "row",
    "a.b",
    "c`",
)

# Fragments whose pre-token boundaries depend on the adjacent characters.
EDGE_CASE_FRAGMENTS = (
    *(
        "'",
        "'s",
        "'re",
        "'ll",
        "s",
        "r",
        "e",
        "l",
        "d",
        "the",
        "é",
        "漢",
        "😀",
        "7",
        "½",
        "!",
        "\0",
    ),
    *(" ", " ", "  ", "\n", "\t", "\x1c", "\x85", "\xa0", "\u3000", "\u0301"),
)


def make_random_text(seed, num_words):
    """Generate random words, varied enough that n-grams do not repeat by chance."""
    rng = random.Random(seed)
    syllables = (
        "ka",
        "lo",
        "mi",
        "ren",
        "sto",
        "ü",
        "pa",
        "chi",
        "ven",
        "do",
        "é",
        "tra",
    )
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(num_words)
    )


def make_edge_case_text(seed, num_fragments):
    return "".join(random.Random(seed).choices(EDGE_CASE_FRAGMENTS, k=num_fragments))


# Covers null and duplicate IDs; null, empty, blank and very long texts; and a duplicate row.
EDGE_CASE_ROWS = [
    (901, None),
    (902, ""),
    (903, " \n\t "),
    (None, make_random_text("no id", 70)),
    (None, None),
    (904, make_random_text("first of an id", 70)),
    (904, make_random_text("second of an id", 70)),
    (905, make_random_text("twice", 70)),
    (905, make_random_text("twice", 70)),
    (906, make_random_text("long", 30_000)),
    (907, make_edge_case_text("mixed", 300)),
]


def assert_extra_columns_intact(rows):
    """Assert that every row preserves the `CLASHING_COLUMNS` added by the `documents` fixture."""
    assert all(row[name] == name for row in rows for name in CLASHING_COLUMNS)
