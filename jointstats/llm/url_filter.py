"""URL filtering with owner-defined site rules, falling back to mined association rules.

FP-growth finds itemsets of URL tokens that are frequent among blocked examples. Those that are also
rare among allowed examples become rules. Each rule is indexed by its rarest token (its anchor), so
a URL is only checked against rules whose anchor it contains.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_except,
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    forall,
    isnotnull,
    least,
    lit,
    lower,
    max_by,
    min_by,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
    zeroifnull,
)

from jointstats.llm.corpus import join_lookup_column
from jointstats.runtime import (
    MaterializeFn,
    create_local_dataframe,
    materialize,
    scratch_tables,
    ensure_min_parallelism,
)

ALLOW, BLOCK = "allow", "block"

RULE_SCHEMA = "tokens array<string>, anchor string, support long, confidence double"

_URL_PATTERN = r"(?s)://([^/?#]*)([^?#]*)([^#]*)"


class SiteRule(NamedTuple):
    """An allow or block rule for a path prefix on a host and all its subdomains."""

    verdict: str
    host: str
    path: str


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host from the first `://` to `/`, `?` or `#`; empty if none."""
    return translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def url_path(url: Column) -> Column:
    """Extract the path after the host, up to `?` or `#`; empty if the URL is null or lacks `://`."""
    return _extract_url_part(url, 2)


def url_tokens(url: Column) -> Column:
    """Return the distinct lowercase tokens of the host, path and query, such as `path:login`."""

    def tokenize_part(group: int, prefix: str) -> Column:
        words = regexp_extract_all(
            lower(_extract_url_part(url, group)), lit(r"[\p{L}\p{N}]+"), 0
        )
        return transform(words, lambda word: concat(lit(f"{prefix}:"), word))

    return array_distinct(
        concat(
            tokenize_part(1, "host"),
            tokenize_part(2, "path"),
            tokenize_part(3, "query"),
        )
    )


def mine_url_rules(
    examples: DataFrame,
    min_support: float = 0.001,
    min_count: int = 10,
    min_confidence: float = 0.8,
    basket_tokens: int = 10,
) -> DataFrame:
    """Mine blocking rules from examples with a `url` and a boolean `blocked` label.

    A rule's `support` is the number of blocked rows containing all its `tokens`. It must be at
    least `min_count` and at least a `min_support` fraction of all rows. At least `min_confidence`
    of the rows containing the tokens must be blocked. Supersets of other rules are pruned. Rows
    with a null label are ignored, and duplicate rows are counted.

    The number of itemsets is exponential in basket size, so FP-growth only receives each example's
    `basket_tokens` highest-confidence tokens. A pruned level-wise search finds the remaining rules
    in longer examples. All candidates are evaluated on full URLs, so `basket_tokens` does not
    affect the result.
    """
    spark = examples.sparkSession
    with scratch_tables(spark) as materialize_temp:
        baskets = materialize_temp(
            examples.where(isnotnull("blocked"))
            .groupBy(url_tokens(col("url")).alias("basket"))
            .agg(count("*").alias("rows"), count_if("blocked").alias("blocked"))
        )
        num_rows, num_blocked = baskets.agg(
            *(zeroifnull(F.sum(name)) for name in ("rows", "blocked"))
        ).first()
        min_support_count = max(1, min_count, math.ceil(min_support * num_rows))
        if num_blocked < min_support_count:
            return create_local_dataframe(spark, [], RULE_SCHEMA)

        frequent_tokens, baskets = _prune_infrequent_tokens(
            baskets, min_support_count, materialize_temp
        )
        fp_itemsets = _mine_frequent_itemsets(
            baskets, min_support_count, basket_tokens, materialize_temp
        )
        levelwise_itemsets = _mine_truncated_baskets(
            baskets,
            num_rows,
            min_support_count,
            min_confidence,
            basket_tokens,
            materialize_temp,
        )
        candidate_rules = materialize_temp(
            _add_anchor_token(
                reduce(DataFrame.unionByName, levelwise_itemsets, fp_itemsets),
                frequent_tokens,
            )
        )
        rules = materialize_temp(
            _matches(ensure_min_parallelism(baskets), candidate_rules)
            .groupBy("tokens", "anchor")
            .agg(*_rule_metric_aggregates())
            .where(col("confidence") >= min_confidence)
        )
        supersets = _matches(rules.select(col("tokens").alias("basket")), rules)
        supersets = supersets.where(size("basket") > size("tokens")).select("basket")
        return materialize(rules.join(supersets.toDF("tokens"), "tokens", "left_anti"))


def filter_urls(
    pages: DataFrame, site_rules: Sequence[SiteRule], mined_rules: DataFrame
) -> DataFrame:
    """Classify each row's `url`, adding `host`, `path`, `rule`, `mined_rule` and `verdict`.

    `rule` is the longest matching site rule, with ties broken by list order, and takes precedence.
    If no site rule matches, the URL is blocked when it contains all tokens of a mined rule.
    `mined_rule` is the match with the highest confidence, then support. A URL that is null or lacks
    `://` has an empty host and path and no tokens, so it is allowed.
    """
    url = col("url")
    best_rule = max_by(
        array_join("tokens", " "), struct("confidence", "support", "tokens")
    )
    baskets = pages.select(url.alias("key"), url_tokens(url).alias("basket"))
    matched_urls = materialize(
        _matches(baskets, mined_rules).groupBy("key").agg(best_rule.alias("mined_rule"))
    )

    host, path = col("host"), col("path")
    rule_names, verdicts = [], []
    for rule in sorted(site_rules, key=lambda rule: -len(rule.host + rule.path)):
        is_match = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        rule_names.append(when(is_match, rule.host + rule.path))
        verdicts.append(when(is_match, rule.verdict))
    fallback_verdict = when(isnotnull("mined_rule"), BLOCK).otherwise(ALLOW)
    return (
        join_lookup_column(pages, url, matched_urls, "mined_rule")
        .withColumns({"host": url_host(url), "path": url_path(url)})
        .withColumn("rule", coalesce(*rule_names, lit(None).cast("string")))
        .withColumn("verdict", coalesce(*verdicts, fallback_verdict))
    )


def _extract_url_part(url: Column, group: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _URL_PATTERN, group)


def _rule_metric_aggregates() -> list[Column]:
    confidence = F.sum("blocked") / F.sum("rows")
    return [F.sum("blocked").alias("support"), confidence.alias("confidence")]


def _prune_infrequent_tokens(
    baskets: DataFrame, min_support_count: int, materialize_temp: MaterializeFn
) -> tuple[DataFrame, DataFrame]:
    """Return the frequent tokens and the baskets restricted to them.

    Each basket is sorted by descending token confidence, and identical baskets are merged.
    """
    exploded = baskets.withColumn("token", explode("basket"))
    frequent_tokens = materialize_temp(
        exploded.groupBy("token")
        .agg(*_rule_metric_aggregates(), F.sum("rows").alias("uses"))
        .where(col("support") >= min_support_count)
    )
    tokens_by_confidence = sort_array(
        collect_list(struct("confidence", "token")), asc=False
    ).token
    pruned_baskets = (
        exploded.join(frequent_tokens, "token")
        .groupBy("basket", "rows", "blocked")
        .agg(tokens_by_confidence.alias("tokens"))
        .groupBy(col("tokens").alias("basket"))
        .agg(*(F.sum(name).alias(name) for name in ("rows", "blocked")))
    )
    return frequent_tokens, materialize_temp(pruned_baskets)


def _mine_frequent_itemsets(
    baskets: DataFrame,
    min_support_count: int,
    basket_tokens: int,
    materialize_temp: MaterializeFn,
) -> DataFrame:
    """Run FP-growth on the `basket_tokens` highest-confidence tokens of each blocked example."""
    # Cap replication at the support threshold, which is enough to make any itemset frequent.
    copies = explode(sequence(lit(1), least("blocked", lit(min_support_count))))
    items = F.slice("basket", 1, basket_tokens).alias("items")
    transactions = materialize_temp(
        baskets.where(col("blocked") > 0).select(items, copies)
    )
    min_support = (min_support_count - 0.5) / max(
        transactions.count(), min_support_count
    )
    itemsets = (
        FPGrowth(itemsCol="items", minSupport=min_support)
        .fit(transactions)
        .freqItemsets
    )
    return itemsets.select(sort_array("items").alias("tokens"))


def _mine_truncated_baskets(
    baskets: DataFrame,
    num_rows: int,
    min_support_count: int,
    min_confidence: float,
    basket_tokens: int,
    materialize_temp: MaterializeFn,
) -> Iterator[DataFrame]:
    """Yield rule itemsets from the baskets truncated for FP-growth, one itemset size at a time.

    An itemset is extended only while it can still produce a minimal rule: it is frequent but below
    `min_confidence`, at least one of its baskets meets `min_confidence`, and its last token reduced
    the number of matching rows.
    """
    is_truncated = (size("basket") > basket_tokens) & (col("blocked") > 0)
    is_viable = bool_or(is_truncated) & (
        F.max(col("blocked") / col("rows")) >= min_confidence
    )
    is_confident = col("confidence") >= min_confidence
    next_tokens = F.filter(
        "basket", lambda token: forall("tokens", lambda item: item < token)
    )
    extensions = transform(next_tokens, lambda token: array_append("tokens", token))

    frontier = baskets.withColumns(
        {"tokens": array().cast("array<string>"), "wider": lit(num_rows)}
    )
    while not frontier.where(is_truncated).isEmpty():
        extended = frontier.withColumn("tokens", explode(extensions))
        itemsets = materialize_temp(
            extended.groupBy("tokens", "wider")
            .agg(
                *_rule_metric_aggregates(),
                F.sum("rows").alias("uses"),
                is_viable.alias("promising"),
            )
            .where((col("support") >= min_support_count) & col("promising"))
        )
        yield itemsets.where(is_confident).select("tokens")
        extendable = itemsets.where(~is_confident & (col("uses") < col("wider")))
        extendable = extendable.select("tokens", col("uses").alias("wider"))
        frontier = materialize_temp(extended.drop("wider").join(extendable, "tokens"))


def _add_anchor_token(itemsets: DataFrame, frequent_tokens: DataFrame) -> DataFrame:
    """Deduplicate itemsets and add each one's rarest token as its `anchor`."""
    return (
        itemsets.withColumn("token", explode("tokens"))
        .join(frequent_tokens, "token")
        .groupBy("tokens")
        .agg(min_by("token", struct("uses", "token")).alias("anchor"))
    )


def _matches(baskets: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row to the rules whose tokens are all in its `basket`, with `anchor` as join key."""
    exploded = baskets.withColumn("anchor", explode("basket"))
    return exploded.join(rules, "anchor").where(
        size(array_except("tokens", "basket")) == 0
    )
