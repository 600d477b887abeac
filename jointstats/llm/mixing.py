"""Resample a corpus to target proportions over several columns, using only DataFrame functions.

Token counts are aggregated per cell, i.e. per combination of the columns' values. Iterative
proportional fitting (raking; Deming and Stephan, 1940) then scales the cells' sampling rates to
match each column's target marginals in turn, until convergence. Each document is sampled at its
cell's rate.
"""

from __future__ import annotations

import warnings
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_repeat,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    regexp_count,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from jointstats.llm.corpus import join_lookup_column, text_or_empty
from jointstats.operators.rows import column_named
from jointstats.runtime import materialize, scratch_tables

# Either explicit weights per value, or an exponent such that weight = token count ** exponent.
MixtureTarget = Mapping[Any, float] | float

# Keywords and symbols that indicate a document's topic.
TOPIC_KEYWORDS = {
    "legal": ("License", "license", "Copyright", "copyright"),
    "technical": ("://", " = ", "import ", "function"),
    "contact": ("@", "phone", "Phone"),
}


def word_count() -> Column:
    """Count whitespace-separated words, as a proxy for tokens before a tokenizer is chosen."""
    return regexp_count(text_or_empty(), lit(r"\S+")).cast("long")


def classify_topic_by_keywords(
    keywords: Mapping[str, Sequence[str]] = TOPIC_KEYWORDS,
) -> Column:
    """Return the topic with the most matching keywords, or `general` if none match.

    Ties go to the topic listed first.
    """
    text = text_or_empty()
    hits = [
        sum(text.contains(word).cast("int") for word in words)
        for words in keywords.values()
    ]
    candidates = [
        struct(
            count.alias("hits"), lit(-index).alias("place"), lit(topic).alias("topic")
        )
        for index, (topic, count) in enumerate(
            zip(["general", *keywords], [lit(0), *hits])
        )
    ]
    return array_max(array(*candidates)).topic


def compute_mixture(
    docs: DataFrame,
    tokens: Column,
    targets: Mapping[str, MixtureTarget],
    budget: float = 0.5,
    max_rate: float = 1.0,
    seed: int = 0,
    tolerance: float = 1e-3,
    max_sweeps: int = 30,
) -> DataFrame:
    """Add each row's calibrated `sampling_rate` and the number of `copies` sampled for the mixture.

    The target size is `budget` times the input token count, allocated by weight across the values
    of each column in `targets`. Rates are capped at `max_rate`, so by default no row is duplicated.
    A value with too few tokens to meet its target is included in full, leaving the mixture under
    budget. Fitting converges when a sweep reallocates at most a `tolerance` fraction of the tokens;
    a warning is issued if that does not happen within `max_sweeps`.

    Null is treated as its own category. Null and negative token counts are treated as zero. Values
    with no weight or no tokens are not sampled. The random draw depends only on the seed, id and
    text, so duplicate rows get the same result.
    """
    if not targets or budget <= 0 or max_rate <= 0:
        raise ValueError(
            "a mixture needs a target, a positive budget and a positive max_rate"
        )
    axes = {f"axis{i}": name for i, name in enumerate(targets)}
    cell_key = struct(*(column_named(name).alias(axis) for axis, name in axes.items()))
    with scratch_tables(docs.sparkSession) as checkpoint:
        doc_tokens = docs.select(
            cell_key.alias("key"), greatest(tokens, lit(0)).alias("tokens")
        )
        cells = cell_totals = checkpoint(
            doc_tokens.groupBy("key").agg(F.sum("tokens").alias("tokens"))
        )
        for axis, name in axes.items():
            cells = _join_marginals(
                cells, axis, _target_marginals(cell_totals, axis, targets[name], budget)
            )
        cells = cells.withColumn("sampling_rate", lit(float(min(budget, max_rate))))

        for _ in range(max_sweeps):
            cells = cells.withColumn("before", col("sampling_rate"))
            for axis in axes:
                cells = _rake_axis(cells, axis, max_rate)
            cells = checkpoint(cells)
            if _relative_change(cells) <= tolerance:
                break
        else:
            warnings.warn(
                f"the rates have not settled after {max_sweeps} sweeps", stacklevel=2
            )
        rates = materialize(cells.select("key", "sampling_rate"))

    uniform = (
        shiftrightunsigned(xxhash64(lit(seed), "doc_id", text_or_empty()), 16) / 2**48
    )
    copies = floor(col("sampling_rate") + uniform).cast("int")
    return join_lookup_column(docs, cell_key, rates, "sampling_rate").withColumn(
        "copies", copies
    )


def explode_copies(mixture_df: DataFrame) -> DataFrame:
    """Repeat each row from `compute_mixture` `copies` times, dropping rows with zero copies."""
    exploded_copies = explode(array_repeat(lit(1), col("copies")))
    return mixture_df.withColumn("copies", exploded_copies).drop("copies")


def _marginal_totals(cells: DataFrame, axis: str, amount: Column) -> DataFrame:
    return cells.groupBy(col("key")[axis].alias("value")).agg(
        F.sum(amount).alias("total")
    )


def _join_marginals(cells: DataFrame, axis: str, marginals: DataFrame) -> DataFrame:
    return cells.join(marginals, col("key")[axis].eqNullSafe(col("value"))).drop(
        "value"
    )


def _target_marginals(
    cells: DataFrame, axis: str, target: MixtureTarget, budget: float
) -> DataFrame:
    """Compute the target token count for each `value` of the axis."""
    if isinstance(target, Mapping):
        if any(weight < 0 for weight in target.values()):
            raise ValueError("weights must not be negative")
        cases = [
            when(col("value").eqNullSafe(key), float(w)) for key, w in target.items()
        ]
        weight = coalesce(*cases, lit(0.0))
    else:
        weight = F.pow("total", float(target))
    marginals = _marginal_totals(cells, axis, col("tokens"))
    marginals = marginals.withColumn(
        "weight", when(col("total") > 0, weight).otherwise(0.0)
    )
    scale = marginals.agg(try_divide(F.sum("total"), F.sum("weight"))).first()[0] or 0.0
    return marginals.select(
        "value", (col("weight") * scale * budget).alias(f"{axis}_goal")
    )


def _rake_axis(cells: DataFrame, axis: str, max_rate: float) -> DataFrame:
    expected = _marginal_totals(cells, axis, col("tokens") * col("sampling_rate"))
    scaled_rate = col("sampling_rate") * zeroifnull(try_divide(f"{axis}_goal", "total"))
    rate = least(scaled_rate, lit(float(max_rate)))
    return (
        _join_marginals(cells, axis, expected)
        .withColumn("sampling_rate", rate)
        .drop("total")
    )


def _relative_change(cells: DataFrame) -> float:
    abs_change = F.sum(col("tokens") * F.abs(col("sampling_rate") - col("before")))
    rel_change = try_divide(abs_change, F.sum(col("tokens") * col("before")))
    return cells.agg(rel_change).first()[0] or 0.0
