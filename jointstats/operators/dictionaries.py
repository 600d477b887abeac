"""Dictionary and context-based detection of sensitive terms that no regex can describe.

A dictionary, such as one of customer names, may grow with the data, so it is kept as a DataFrame.
Texts and terms are both tokenised into words, and n-grams of any length are matched by equi-join.
Matching ignores case, accents and punctuation, and treats all numbers as equal, so one entry covers
every house number on a street. Context rules detect terms missing from the dictionaries by their
proximity to a cue such as a title.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrays_zip,
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    explode,
    inline,
    isnotnull,
    least,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    pmod,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    struct,
    transform,
    translate,
    when,
    xxhash64,
    zeroifnull,
)

from jointstats.functions.logic import explode_records
from jointstats.operators.rows import union_with_label
from jointstats.runtime import materialize

# Terms are looked up by a prefix of at most this many words and then compared in full.
_PREFIX_WORDS = 3
# Prefixes are broadcast as hash buckets; this caps the number of buckets.
_PREFIX_BUCKETS = 2**21
# Size of a rule's context window, in words on each side of the cue.
_CONTEXT_WORDS = 12

# Maps precomposed Latin, Greek and Cyrillic letters to their unaccented base letters.
_UNACCENTED_LETTERS = {
    letter: unicodedata.normalize("NFD", letter)[0]
    for letter in map(chr, [*range(0xC0, 0x500), *range(0x1E00, 0x2000)])
    if letter.isalpha() and not unicodedata.is_normalized("NFD", letter)
}


class ContextRule(NamedTuple):
    """A rule that detects `info_type` from the word shapes around a term of the `cue` dictionary.

    `before` and `after` are regexes over one shape character per word: N for a number, C for a
    capitalised word and w for any other word. The mention spans the cue and the matched words.
    """

    info_type: str
    cue: str
    before: str
    after: str


def build_dictionary(df: DataFrame, term: Column, proper: bool = False) -> DataFrame:
    """Build a dictionary from a column of terms, dropping terms that contain no letters.

    With `proper`, a term matches only where it is capitalised, which distinguishes a proper noun
    from a common word with the same spelling.
    """
    terms_df = df.where(term.rlike(r"\p{L}")).select(
        _extract_words(term).alias("words")
    )
    return terms_df.select(
        _normalise_phrase(col("words")).alias("phrase"),
        _normalise_phrase(F.slice("words", 1, _PREFIX_WORDS)).alias("opening"),
        size("words").alias("word_count"),
        lit(proper).alias("proper"),
    )


def find_mentions(
    texts_df: DataFrame,
    dictionaries: Mapping[str, DataFrame],
    rules: Sequence[ContextRule] = (),
) -> DataFrame:
    """Return the `text_id`, `info_type`, `start` and `end` of each mention.

    `texts_df` must have a unique `text_id` and a `text` column. A dictionary match uses the
    dictionary name as its `info_type`, unless that dictionary is a rule's cue. Positions are
    zero-based word offsets with an exclusive end. Overlapping mentions of the same type are merged.
    """
    dictionary_df = materialize(union_with_label(dictionaries, "kind").distinct())
    words_df = texts_df.select("text_id", _extract_words(col("text")).alias("words"))
    matches_df = (
        _find_candidate_terms(words_df, dictionary_df)
        .join(dictionary_df.select("phrase", "kind", "proper"), "phrase")
        .where(~col("proper") | (col("initial") == "C"))
    )

    def build_mention(
        info_type: Column, words_before: Column, words_after: Column
    ) -> dict[str, Column]:
        return {
            "info_type": info_type,
            "start": matches_df.start - words_before,
            "end": matches_df.end + words_after,
        }

    is_cue = col("kind").isin([rule.cue for rule in rules])
    candidates = [build_mention(when(~is_cue, col("kind")), lit(0), lit(0))]
    for rule in rules:
        patterns = {"before": f"(?:{rule.before})$", "after": f"^(?:{rule.after})"}
        context_matches = matches_df.before.rlike(
            patterns["before"]
        ) & matches_df.after.rlike(patterns["after"])
        lengths = (
            length(regexp_extract(side, pattern, 0))
            for side, pattern in patterns.items()
        )
        candidates.append(
            build_mention(
                when((matches_df.kind == rule.cue) & context_matches, rule.info_type),
                *lengths,
            )
        )

    span_window = Window.partitionBy("text_id", "info_type").orderBy("start", "end")
    previous_max_end = F.max("end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        matches_df.select("text_id", explode_records(candidates))
        .where(isnotnull("info_type"))
        .withColumn("opens", col("start") >= previous_max_end)
        .withColumn("mention", count_if("opens").over(span_window))
        .groupBy("text_id", "info_type", "mention")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("mention")
    )


def count_mentions(
    df: DataFrame,
    text_col: str,
    group_cols: Sequence[str],
    dictionaries: Mapping[str, DataFrame],
    rules: Sequence[ContextRule] = (),
) -> DataFrame:
    """Count `scanned_values`, `hit_values` and `findings` per group and `info_type`.

    Zero counts are included. Texts are deduplicated within each group, so each is scanned once.
    """
    distinct_df = df.groupBy(*group_cols, col(text_col).alias("text")).agg(
        count(text_col).alias("copies")
    )
    texts_df = materialize(
        distinct_df.withColumn("text_id", monotonically_increasing_id())
    )
    findings = (col("count") * col("copies")).alias("findings")
    hits_df = (
        find_mentions(texts_df, dictionaries, rules)
        .groupBy("text_id", "info_type")
        .count()
        .join(texts_df, "text_id")
        .select(*group_cols, "info_type", col("copies").alias("hit_values"), findings)
    )
    info_types = dictionaries.keys() - {rule.cue for rule in rules} | {
        rule.info_type for rule in rules
    }
    scanned_df = texts_df.groupBy(*group_cols).agg(
        F.sum("copies").alias("scanned_values")
    )
    scanned_df = scanned_df.withColumn("info_type", explode(lit(sorted(info_types))))
    count_cols = ("scanned_values", "hit_values", "findings")
    return (
        scanned_df.unionByName(hits_df, allowMissingColumns=True)
        .groupBy(*group_cols, "info_type")
        .agg(*[zeroifnull(F.sum(name)).alias(name) for name in count_cols])
    )


def _extract_words(text: Column) -> Column:
    translated = translate(
        text, "".join(_UNACCENTED_LETTERS), "".join(_UNACCENTED_LETTERS.values())
    )
    unaccented = regexp_replace(translated, r"\p{InCombiningDiacriticalMarks}", "")
    numbers_as_zero = regexp_replace(unaccented, r"\p{N}+(?:[a-zA-Z]\b)?", "0")
    return regexp_extract_all(numbers_as_zero, lit(r"[\p{L}\p{M}]+|0"), 0)


def _normalise_phrase(words: Column) -> Column:
    return lower(array_join(words, " "))


def _word_shapes(words: Column) -> Column:
    def to_shape(word: Column) -> Column:
        return when(word == "0", "N").when(word.rlike(r"^\p{Lu}"), "C").otherwise("w")

    return array_join(transform(words, to_shape), "")


def _find_candidate_terms(words_df: DataFrame, dictionary_df: DataFrame) -> DataFrame:
    """Return n-grams matching a term's prefix and word count, with the surrounding word shapes."""
    bucket = pmod(xxhash64("opening"), _PREFIX_BUCKETS).alias("bucket")
    shifted_words = [
        F.slice("words", offset + 1, size("words")) for offset in range(_PREFIX_WORDS)
    ]
    prefix_words = [col("col")[str(offset)] for offset in range(_PREFIX_WORDS)]
    prefixes = [
        when(word.isNotNull(), _normalise_phrase(array(prefix_words[: offset + 1])))
        for offset, word in enumerate(prefix_words)
    ]
    # The dictionary may be too large to broadcast, so prefilter on hash buckets to drop most
    # non-matching words before the join.
    spans_df = (
        words_df.select("text_id", posexplode(arrays_zip(*shifted_words)))
        .withColumns({"start": col("pos"), "opening": explode(array(prefixes))})
        .select("*", bucket)
        .join(broadcast(dictionary_df.select(bucket).distinct()), "bucket", "left_semi")
        .join(dictionary_df.select("opening", "word_count").distinct(), "opening")
        .groupBy("text_id")
        .agg(collect_list(struct("start", "word_count")).alias("places"))
    )
    start = col("start")
    end = col("start") + col("word_count")
    lookback = least(start, lit(_CONTEXT_WORDS))
    ngrams_df = words_df.join(spans_df, "text_id").select(
        "text_id", "words", inline("places")
    )
    return ngrams_df.where(end <= size("words")).select(
        "text_id",
        start,
        end.alias("end"),
        _normalise_phrase(F.slice("words", start + 1, "word_count")).alias("phrase"),
        _word_shapes(F.slice("words", start + 1, 1)).alias("initial"),
        _word_shapes(F.slice("words", start - lookback + 1, lookback)).alias("before"),
        _word_shapes(F.slice("words", end + 1, _CONTEXT_WORDS)).alias("after"),
    )
