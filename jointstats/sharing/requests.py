"""Batch evaluation of one aggregation for many requests with different filters.

Requests are rows joined to the data, so parameters are only ever treated as values. They are
matched against the distinct combinations of filter column values (profiles). Each data row is then
tagged with its set of matching requests, rows are pre-aggregated per request set, and only those
partial aggregates are exploded by request. This avoids duplicating data rows for each request.
"""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_set,
    count,
    explode,
    flatten,
    lit,
    sort_array,
    struct,
    when,
)

from jointstats.functions.logic import all_of
from jointstats.operators.rows import column_named, union_all
from jointstats.runtime import materialize
from jointstats.sharing.measures import Measure

REQUEST = "request_id"
THRESHOLD = "requested_threshold"

_COMPARISONS = {"equals": operator.eq, "at_least": operator.ge, "at_most": operator.le}


@dataclass(frozen=True)
class Parameter:
    """A filter that compares the data column `column` with the request column `name`.

    `comparison` is 'equals', 'at_least' or 'at_most'. A null argument disables the filter, and a
    null data value never matches a non-null argument.
    """

    name: str
    column: str
    comparison: str = "equals"

    def __post_init__(self) -> None:
        if self.comparison not in _COMPARISONS:
            raise ValueError(f"comparison must be one of {', '.join(_COMPARISONS)}")


def aggregate_per_request(
    df: DataFrame,
    requests: DataFrame,
    parameters: Sequence[Parameter],
    group_cols: Sequence[str],
    measures: Mapping[str, Measure],
) -> DataFrame:
    """Compute the measures per `REQUEST` and group, over rows matching each request's filters."""
    required_cols = dict.fromkeys(
        [
            *group_cols,
            *(name for measure in measures.values() for name in measure.inputs),
        ]
    )
    tagged_df = tag_matching_requests(df, list(required_cols), requests, parameters)
    partial_measures = {}
    merge_measures = {}
    partial_dfs = []
    for name, measure in measures.items():
        if measure.kind == "count_distinct":
            partial_dfs.append(
                count_distinct_per_request_set(
                    tagged_df, group_cols, measure.inputs, name
                )
            )
            merge_measures[name] = Measure("sum", name)
        else:
            partials, merge_measures[name] = measure.in_stages(name)
            partial_measures |= partials
    if partial_measures:
        partial_dfs.append(
            tagged_df.groupBy("_requests", *group_cols).agg(
                *_measure_columns(partial_measures)
            )
        )
    exploded_df = union_all(partial_dfs).withColumn(REQUEST, explode("_requests"))
    return exploded_df.groupBy(REQUEST, *group_cols).agg(
        *_measure_columns(merge_measures)
    )


def tag_matching_requests(
    df: DataFrame,
    columns: Sequence[str],
    requests: DataFrame,
    parameters: Sequence[Parameter],
) -> DataFrame:
    """Return `columns` for rows matching any request, with the request IDs in `_requests`."""
    filter_cols = dict.fromkeys(parameter.column for parameter in parameters)
    profile = struct(lit(0).alias("_any"), *map(column_named, filter_cols))
    df = materialize(df.select(profile.alias("_profile"), *map(column_named, columns)))
    return df.join(
        materialize(_match_profiles_to_requests(df, requests, parameters)), "_profile"
    )


def count_distinct_per_request_set(
    tagged_df: DataFrame,
    group_cols: Sequence[str],
    input_cols: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Count distinct values per request set and group.

    Within a group, each value is assigned to exactly one request set, so the counts are additive.
    """
    values = [column_named(name) for name in input_cols]
    request_ids = sort_array(array_distinct(flatten(collect_set("_requests"))))
    return (
        tagged_df.where(all_of(value.isNotNull() for value in values))
        .groupBy(*group_cols, struct(values).alias("_value"))
        .agg(request_ids.alias("_requests"))
        .groupBy("_requests", *group_cols)
        .agg(count("*").alias(output_col))
    )


def _measure_columns(measures: Mapping[str, Measure]) -> list[Column]:
    return [measure.column().alias(name) for name, measure in measures.items()]


def _match_profiles_to_requests(
    df: DataFrame, requests: DataFrame, parameters: Sequence[Parameter]
) -> DataFrame:
    """Return each `_profile` that matches any request, with the request IDs in `_requests`."""
    equality_params = [
        parameter for parameter in parameters if parameter.comparison == "equals"
    ]

    def get_profile_value(parameter: Parameter) -> Column:
        return col("_profile")[parameter.column]

    def build_join_key(values: Sequence[Column]) -> Column:
        return struct(
            [value.alias(str(i)) for i, value in enumerate([lit(0), *values])]
        )

    def matches_filter(parameter: Parameter) -> Column:
        argument = column_named(parameter.name)
        return argument.isNull() | _COMPARISONS[parameter.comparison](
            get_profile_value(parameter), argument
        )

    # Expand each profile into every combination of equality arguments it matches (its own value or
    # null for each parameter), so that requests can be matched with an equi-join.
    combinations = product(
        *(
            (get_profile_value(param), when(lit(False), get_profile_value(param)))
            for param in equality_params
        )
    )
    candidate_keys = explode(
        array_distinct(array([build_join_key(values) for values in combinations]))
    )
    profiles_df = (
        df.select("_profile").distinct().withColumn("_setting", candidate_keys)
    )
    keyed_requests_df = requests.withColumn(
        "_setting",
        build_join_key([column_named(param.name) for param in equality_params]),
    )
    request_ids = sort_array(collect_set(REQUEST)).alias("_requests")
    matched_df = profiles_df.join(keyed_requests_df, "_setting").where(
        all_of(map(matches_filter, parameters))
    )
    return matched_df.groupBy("_profile").agg(request_ids)
