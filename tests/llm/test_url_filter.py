"""Test site rules on hand-written cases and mined rules against brute-force itemset counts.

All URLs in this module are synthetic.
"""

import random
import re
from collections import Counter
from itertools import combinations

from jointstats.llm.queries import SITE_RULES, url_verdicts
from jointstats.llm.url_filter import RULE_SCHEMA, filter_urls, mine_url_rules
from tests.comparison import assert_rows
from tests.llm.texts import assert_extra_columns_intact

EXAMPLES_SCHEMA = "url string, blocked boolean"


def example(number):
    """Return a (url, blocked) pair. One host and one host/directory combination are blocked."""
    rng = random.Random(number)
    host = rng.choice(["news", "shop", "free", "casino", "wiki"])
    directory = rng.choice(["about", "prize", "help"])
    blocked = host == "casino" or (host, directory) == ("free", "prize")
    return f"https://{host}.example/{directory}/{number}", blocked


def brute_force_minimal_rules(baskets):
    """Return the tokens, support and confidence of each minimal rule by counting every itemset."""
    total_counts = Counter()
    blocked_counts = Counter()
    for tokens, blocked in baskets:
        for size in range(1, len(tokens) + 1):
            for itemset in combinations(sorted(tokens), size):
                total_counts[itemset] += 1
                blocked_counts[itemset] += blocked
    valid = [
        itemset
        for itemset, n in blocked_counts.items()
        if n >= 10 and n / total_counts[itemset] >= 0.8
    ]
    minimal = []
    for itemset in sorted(valid, key=len):
        if not any(set(other) < set(itemset) for other in minimal):
            minimal.append(itemset)
    return [
        (
            list(itemset),
            blocked_counts[itemset],
            blocked_counts[itemset] / total_counts[itemset],
        )
        for itemset in sorted(minimal)
    ]


def test_site_rules_match_subdomains_and_prefer_longest_match(frame, clashing):
    cases = [
        (None, "", "", None, "allow"),
        ("", "", "", None, "allow"),
        ("a.net/x", "", "", None, "allow"),
        ("http://A.Ä.NET/X?q=/y#z", "a.Ä.net", "/X", "net/", "block"),
        ("http://net/", "net", "/", "net/", "block"),
        ("http://a.net", "a.net", "", None, "allow"),
        ("http://a.net?x=/", "a.net", "", None, "allow"),
        ("http://a.net:80/", "a.net:80", "/", None, "allow"),
        ("http://planet/x", "planet", "/x", None, "allow"),
        (
            "http://w.example.net/en/1",
            "w.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        ("http://myexample.net/en/1", "myexample.net", "/en/1", "net/", "block"),
        (
            "x?y://example.com/de/\n://z",
            "example.com",
            "/de/\n://z",
            "example.com/de/",
            "block",
        ),
        (
            "://a.org/fr/" + "x/" * 50_000,
            "a.org",
            "/fr/" + "x/" * 50_000,
            "org/fr/",
            "allow",
        ),
    ] * 2
    pages_df = clashing(frame("url string", *(case[:1] for case in cases)))
    result = filter_urls(pages_df, SITE_RULES, frame(RULE_SCHEMA)).collect()
    assert_rows([(r.url, r.host, r.path, r.rule, r.verdict) for r in result], cases)
    assert_extra_columns_intact(result)


def test_mined_rules_are_minimal_and_classify_held_out_urls(frame, clashing):
    rows = [
        (url, blocked != (n % 23 == 0))
        for n in range(900)
        for url, blocked in [example(n)]
    ]
    edge_cases = [(None, True), ("http://casino.example/", None), rows[0], rows[0]]
    rules_df = mine_url_rules(clashing(frame(EXAMPLES_SCHEMA, *rows, *edge_cases)))

    def tokenize_url(url):
        words = re.findall(r"\w+", url)[1:]
        return [
            f"{part}:{word}" for part, word in zip(["host"] * 2 + ["path"] * 2, words)
        ]

    expected = brute_force_minimal_rules(
        (tokenize_url(url), blocked) for url, blocked in rows + edge_cases[2:]
    )
    assert [tokens for tokens, *_ in expected] == [
        ["host:casino"],
        ["host:free", "path:prize"],
    ]
    assert_rows(rules_df.select("tokens", "support", "confidence"), expected)

    holdout_rows = [*map(example, range(1000, 1200)), ("http://casino.org/fr/1", False)]
    verdicts_df = filter_urls(
        frame(EXAMPLES_SCHEMA, *holdout_rows), SITE_RULES, rules_df
    )
    assert_rows(verdicts_df.selectExpr("url", "verdict = 'block'"), holdout_rows)


def test_mines_all_rules_when_urls_exceed_fp_growth_token_limit(frame):
    rng, paths = random.Random(0), []
    for _ in range(300):
        words = [word for word in "abcdefg" if rng.random() < 0.6]
        paths.append((words, {"a", "b", "c"} <= {*words} or {"f", "g"} <= {*words}))
    rows = [("http://site/" + "/".join(words), blocked) for words, blocked in paths]
    expected = brute_force_minimal_rules(
        (["host:site", *(f"path:{word}" for word in words)], blocked)
        for words, blocked in paths
    )
    assert ["path:a", "path:b", "path:c"] in [tokens for tokens, *_ in expected]
    rules_df = mine_url_rules(frame(EXAMPLES_SCHEMA, *rows), basket_tokens=2)
    assert_rows(rules_df.select("tokens", "support", "confidence"), expected)


def test_long_url_with_conflicting_labels_yields_no_rules(frame):
    url = "http://mixed.example/" + "/".join(f"w{number}" for number in range(500))
    assert (
        mine_url_rules(
            frame(EXAMPLES_SCHEMA, *[(url, True), (url, False)] * 20)
        ).collect()
        == []
    )


def test_frequent_long_url_does_not_cause_itemset_explosion(frame):
    url = "http://spam.example/" + "/".join(f"w{number}" for number in range(80))
    examples_df = frame(
        EXAMPLES_SCHEMA, *[(url, True)] * 500, *[("http://fine.example/", False)] * 500
    )
    verdicts_df = filter_urls(examples_df.distinct(), [], mine_url_rules(examples_df))
    assert_rows(
        verdicts_df.select("blocked", "verdict"), [(True, "block"), (False, "allow")]
    )


def test_empty_input_or_infrequent_tokens_yield_no_rules(frame):
    empty_df = frame(EXAMPLES_SCHEMA)
    assert filter_urls(empty_df, SITE_RULES, mine_url_rules(empty_df)).collect() == []
    unique_hosts_df = frame(
        EXAMPLES_SCHEMA, *((f"http://h{number}", True) for number in range(30))
    )
    assert mine_url_rules(unique_hosts_df).collect() == []


def test_url_verdicts_mines_rules_from_document_labels(spark, frame, tmp_path):
    pages = [(n + 7, *example(n)) for n in range(600)]
    labels = [
        (n, 1 - blocked * (n % 2), blocked * (1 - n % 2))
        for n, (*_, blocked) in enumerate(pages[:400])
    ]
    tables = {
        "pages": frame("page_id long, url string, bad boolean", *pages),
        "labels": frame("doc_id long, quality int, toxic int", *labels),
    }
    for name, df in tables.items():
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    verdicts_df = url_verdicts(spark, str(tmp_path)).selectExpr(
        "page_id", "verdict = 'block'"
    )
    assert_rows(verdicts_df, [(page_id, blocked) for page_id, _, blocked in pages])
