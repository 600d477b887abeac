"""Query results that enforce the policies of the protected views they derive from."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, greatest, lit, when

from jointstats.functions.logic import all_of, is_true
from jointstats.operators.rows import column_named, expand_grouping_sets
from jointstats.operators.thresholds import suppress_small_groups, threshold_aggregate
from jointstats.runtime import materialize
from jointstats.sharing.measures import Measure, Value, require_literal_values
from jointstats.sharing.policy import PolicyViolation
from jointstats.sharing.requests import (
    REQUEST,
    THRESHOLD,
    Parameter,
    aggregate_per_request,
)

_UNIT_PREFIX = "_privacy_unit_"


@dataclass(frozen=True, eq=False, repr=False)
class RestrictedFrame:
    """A policy-enforcing wrapper around the result of joining protected views.

    While any input has a pending aggregation threshold, columns can be referenced only by name and
    data is released only through `aggregate`. Other expressions must be computed on the
    subscriber's own data before the join. Each threshold has its own hidden copy of its privacy
    unit column.
    """

    _df: DataFrame
    _min_units: Mapping[str, int] = field(default_factory=dict)
    _unjoinable: frozenset[str] = frozenset()

    @property
    def columns(self) -> list[str]:
        """The column names available to queries."""
        return [name for name in self._df.columns if name not in self._min_units]

    @property
    def threshold(self) -> int | None:
        """The highest pending threshold, if there is one."""
        return max(self._min_units.values(), default=None)

    def joinable_only_on(self, columns: Collection[str]) -> RestrictedFrame:
        """Return a copy that rejects joins on any of its current columns other than `columns`."""
        other_cols = _normalize_column_names(self.columns) - _normalize_column_names(
            columns
        )
        return replace(self, _unjoinable=self._unjoinable | other_cols)

    def with_threshold(self, privacy_unit: str, min_units: int) -> RestrictedFrame:
        """Return a copy with an additional pending threshold."""
        unit_col = f"{_UNIT_PREFIX}{len(self._min_units)}"
        df = self._df.withColumn(unit_col, column_named(privacy_unit))
        return replace(
            self, _df=df, _min_units={**self._min_units, unit_col: min_units}
        )

    def join(
        self, other: DataFrame | RestrictedFrame, on: str | Sequence[str]
    ) -> RestrictedFrame:
        """Perform an inner equi-join, enforcing the restrictions of both sides."""
        other, join_keys = as_restricted(other), (
            [on] if isinstance(on, str) else list(on)
        )
        unjoinable = self._unjoinable | other._unjoinable
        if not join_keys or _normalize_column_names(join_keys) & unjoinable:
            raise PolicyViolation(f"a join on {join_keys} is not allowed")
        if duplicate_cols := (
            _normalize_column_names(self.columns)
            & _normalize_column_names(other.columns)
        ) - _normalize_column_names(join_keys):
            raise ValueError(
                f"both sides of the join have {sorted(duplicate_cols)}; rename or drop them"
            )
        _reject_reserved_names(self.columns + other.columns)
        for side, other_side in ((self, other), (other, self)):
            side._refuse_converting(
                _normalize_column_names(join_keys) - other_side._text_columns()
            )
        unit_renames = {
            unit_col: f"{_UNIT_PREFIX}{index}"
            for index, unit_col in enumerate(other._min_units, len(self._min_units))
        }
        right_df = other._df.toDF(
            *[unit_renames.get(name, name) for name in other._df.columns]
        )
        min_units = {
            **self._min_units,
            **{unit_renames[unit_col]: k for unit_col, k in other._min_units.items()},
        }
        return RestrictedFrame(
            self._df.join(right_df, join_keys), min_units, unjoinable
        )

    def where(self, condition: Column) -> RestrictedFrame:
        """Filter rows by a condition. Not allowed while a threshold is pending."""
        self._refuse_expressions()
        return replace(self, _df=self._df.where(condition))

    def where_among(self, column: str, values: Sequence[Value]) -> RestrictedFrame:
        """Filter to rows where `column` is in `values`."""
        self._require_names([column])
        if not all(isinstance(value, str) for value in values):
            self._refuse_converting([column])
        return replace(
            self,
            _df=self._df.where(
                column_named(column).isin(require_literal_values(values))
            ),
        )

    def with_columns(self, columns: Mapping[str, Column]) -> RestrictedFrame:
        """Add computed columns. Not allowed while a threshold is pending.

        The new columns may be copies of protected columns, so they cannot be used as join keys.
        """
        self._refuse_expressions()
        _reject_reserved_names(columns)
        unjoinable = self._unjoinable | _normalize_column_names(columns)
        return replace(
            self, _df=self._df.withColumns(dict(columns)), _unjoinable=unjoinable
        )

    def with_levels(
        self, grouping_sets: Mapping[str, Sequence[str]], label_col: str
    ) -> RestrictedFrame:
        """Repeat each row per grouping set to compute subtotals. See `expand_grouping_sets`."""
        self._require_names(
            [name for columns in grouping_sets.values() for name in columns]
        )
        _reject_reserved_names(require_literal_values([label_col, *grouping_sets]))
        return replace(
            self, _df=expand_grouping_sets(self._df, grouping_sets, label_col)
        )

    def outside(
        self, released: RestrictedFrame, group_cols: Sequence[str]
    ) -> RestrictedFrame:
        """Anti-join against a released aggregate, keeping rows that are in none of its groups."""
        self._require_names(group_cols)
        self._refuse_converting(
            _normalize_column_names(group_cols) - released._text_columns()
        )
        groups_df = (
            released.rows()
            .select(*group_cols)
            .toDF(*[f"_released_{name}" for name in group_cols])
        )
        join_condition = all_of(
            self._df[name].eqNullSafe(groups_df[f"_released_{name}"])
            for name in group_cols
        )
        return replace(self, _df=self._df.join(groups_df, join_condition, "left_anti"))

    def computed_once(self) -> RestrictedFrame:
        """Materialize the rows in the operator's scratch space to avoid recomputing them."""
        return replace(self, _df=materialize(self._df))

    def aggregate(
        self,
        group_cols: Sequence[str],
        measures: Mapping[str, Measure],
        threshold: int | None = None,
    ) -> RestrictedFrame:
        """Compute the measures per group, suppressing groups below any pending threshold.

        `threshold` can raise the minimum number of privacy units per group, but not lower it.
        """
        self._require_measures(group_cols, measures)
        min_units = self._min_units
        if threshold is not None:
            if not min_units:
                raise ValueError(
                    "no input has a privacy unit that a threshold could count"
                )
            if threshold < self.threshold:
                raise PolicyViolation(
                    f"{threshold} is below the threshold of {self.threshold}"
                )
            min_units = dict.fromkeys(min_units, threshold)
        aggregates = {name: measure.column() for name, measure in measures.items()}
        return RestrictedFrame(
            threshold_aggregate(self._df, group_cols, aggregates, min_units)
        )

    def answer(
        self,
        requests: DataFrame,
        parameters: Sequence[Parameter],
        group_cols: Sequence[str],
        measures: Mapping[str, Measure],
    ) -> DataFrame:
        """Run `aggregate` for a batch of requests, each with its own arguments and threshold.

        `requests` has a unique `request_id`, a `requested_threshold` (null to use the policy's)
        and one column per parameter. The result has one row per request and released group. A
        request with no released groups gets a single row whose `outcome` is 'refused' if its
        threshold is below the policy's, or 'suppressed' otherwise.
        """
        self._require_measures(
            [*group_cols, *(param.column for param in parameters)], measures
        )
        if not self._min_units:
            raise ValueError("no input has a privacy unit that a threshold could count")
        string_cols = RestrictedFrame(requests)._text_columns()
        self._refuse_converting(
            [
                param.column
                for param in parameters
                if param.name.lower() not in string_cols
            ]
        )
        unit_counts = {
            unit_col: Measure("count_distinct", unit_col)
            for unit_col in self._min_units
        }
        groups_df = aggregate_per_request(
            self._df, requests, parameters, group_cols, {**measures, **unit_counts}
        )

        thresholds_df = requests.select(REQUEST, THRESHOLD)
        is_refused = is_true(col(THRESHOLD) < self.threshold)
        meets_thresholds = all_of(
            col(unit_col) >= greatest(THRESHOLD, lit(min_count))
            for unit_col, min_count in self._min_units.items()
        )
        output_cols = [REQUEST, *group_cols, *measures]
        released_df = suppress_small_groups(
            groups_df.join(thresholds_df, REQUEST),
            meets_thresholds & ~is_refused,
            output_cols,
        )
        released_df = released_df.withColumn("outcome", lit("released"))
        results_df = thresholds_df.join(released_df, REQUEST, "left")
        outcome = coalesce(
            "outcome", when(is_refused, "refused").otherwise("suppressed")
        )
        return results_df.select(
            REQUEST, outcome.alias("outcome"), *group_cols, *measures
        )

    def rows(self) -> DataFrame:
        """Return the DataFrame with its egress rule. Not allowed while a threshold is pending."""
        if self._min_units:
            raise PolicyViolation(
                "rows joined to a thresholded view can only be aggregated"
            )
        return self._df

    def _refuse_expressions(self) -> None:
        if self._min_units:
            raise PolicyViolation(
                "under a threshold, compute on your own rows before the join"
            )

    def _require_names(self, names: Collection[str]) -> None:
        visible_cols = self.columns
        if not all(isinstance(name, str) and name in visible_cols for name in names):
            raise PolicyViolation(
                f"only the columns {visible_cols} can be used, and only by name"
            )

    def _require_measures(
        self, columns: Sequence[str], measures: Mapping[str, Measure]
    ) -> None:
        if not all(type(measure) is Measure for measure in measures.values()):
            raise PolicyViolation("only a Measure can be computed over protected rows")
        self._require_names(
            [
                *columns,
                *(name for measure in measures.values() for name in measure.inputs),
            ]
        )
        _reject_reserved_names(measures)
        cast_cols = [
            name
            for measure in measures.values()
            if not measure.takes_text
            for name in measure.inputs
        ]
        self._refuse_converting(cast_cols)

    def _text_columns(self) -> frozenset[str]:
        return _normalize_column_names(
            [name for name, dtype in self._df.dtypes if dtype.startswith("string")]
        )

    def _refuse_converting(self, names: Collection[str]) -> None:
        """Reject casts of string columns, since Spark's cast errors would leak the value."""
        if string_cols := _normalize_column_names(names) & self._text_columns():
            raise PolicyViolation(f"{sorted(string_cols)} can be used only as text")


def as_restricted(frame: DataFrame | RestrictedFrame) -> RestrictedFrame:
    """Return a `RestrictedFrame` unchanged, or wrap a DataFrame without adding restrictions."""
    if isinstance(frame, RestrictedFrame):
        return frame
    if isinstance(frame, DataFrame):
        return RestrictedFrame(frame)
    raise PolicyViolation(
        "a protected view must first be joined to the subscriber's own rows"
    )


def _normalize_column_names(names: Collection[str]) -> frozenset[str]:
    """Lowercase column names to match Spark's case-insensitive resolution."""
    return frozenset(name.lower() for name in names)


def _reject_reserved_names(names: Collection[str]) -> None:
    if any(name.startswith(_UNIT_PREFIX) for name in _normalize_column_names(names)):
        raise PolicyViolation(
            f"column names that start with {_UNIT_PREFIX} are reserved"
        )
