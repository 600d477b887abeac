"""Allowlist of aggregate functions that may be computed over protected rows.

The list is fixed because other aggregates, such as `max`, `first` or `collect_list`, expose
individual values regardless of group size. Inputs must be column names, because an arbitrary
expression could mask all but one row of a group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    count,
    count_distinct,
    count_if,
    try_divide,
    zeroifnull,
)

from jointstats.functions.money import money_sum
from jointstats.operators.rows import column_named
from jointstats.sharing.policy import PolicyViolation

Value = str | int | float | bool

_AGGREGATES = {
    "count": lambda value="*": count(value),
    "count_if": count_if,
    "count_distinct": count_distinct,
    "share": lambda condition: try_divide(count_if(condition), count("*")),
    "sum": lambda value: zeroifnull(F.sum(value)),
    "money_sum": lambda amount: zeroifnull(money_sum(amount)),
    "mean": avg,
    "ratio": lambda numerator, denominator: try_divide(
        money_sum(numerator), F.sum(denominator)
    ),
}


class Measure:
    """An allowed aggregate over named columns, such as `Measure("mean", "age")`.

    'count' counts rows, or the non-null values of a column. 'count_if' and 'share' take a boolean
    column, or any column with the values to match in `among`. 'count_distinct', 'sum', 'money_sum'
    and 'mean' take one column; the sums return 0 for empty input. 'ratio' divides the sum of its
    first column by the sum of its second, which gives a mean from pre-aggregated rows.
    """

    def __init__(
        self, kind: str, *inputs: str, among: Sequence[Value] | None = None
    ) -> None:
        if kind not in _AGGREGATES:
            raise PolicyViolation(f"{kind!r} is not one of {', '.join(_AGGREGATES)}")
        if not all(isinstance(name, str) for name in inputs):
            raise PolicyViolation("a measure takes column names, not expressions")
        self.kind = kind
        self.inputs = inputs
        self.among = None if among is None else require_literal_values(among)

    @property
    def takes_text(self) -> bool:
        """Whether the measure accepts a string column without an implicit cast."""
        if self.among is None:
            return self.kind in ("count", "count_distinct")
        return all(isinstance(value, str) for value in self.among)

    def column(self) -> Column:
        """Build the aggregate expression."""
        columns = [column_named(name) for name in self.inputs]
        if self.among is not None:
            columns = [column.isin(self.among) for column in columns]
        return _AGGREGATES[self.kind](*columns)

    def in_stages(self, name: str) -> tuple[dict[str, Measure], Measure]:
        """Split into partial aggregates named after `name` and a final one that merges them."""
        if self.kind == "count_distinct":
            raise ValueError("distinct counts do not add up")
        if self.kind == "share":
            partials = [
                Measure("count_if", *self.inputs, among=self.among),
                Measure("count"),
            ]
        elif self.kind == "mean":
            partials = [Measure("sum", *self.inputs), Measure("count", *self.inputs)]
        elif self.kind == "ratio":
            partials = [
                Measure("money_sum", self.inputs[0]),
                Measure("sum", self.inputs[1]),
            ]
        else:
            return {name: self}, Measure(
                "money_sum" if self.kind == "money_sum" else "sum", name
            )
        partial_names = (f"{name}_above", f"{name}_below")
        return dict(zip(partial_names, partials)), Measure("ratio", *partial_names)


def require_literal_values(values: Sequence[Value]) -> list[Value]:
    """Return `values` as a list, raising `PolicyViolation` if any is not a Python literal."""
    values = list(values)
    if not all(isinstance(value, Value) for value in values):
        raise PolicyViolation(
            "a protected column can be compared only with plain values"
        )
    return values
