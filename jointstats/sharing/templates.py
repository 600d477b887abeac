"""Parameterised analysis templates that owners define on their shares for subscribers to run."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from jointstats.runtime import create_local_dataframe
from jointstats.sharing.measures import Measure
from jointstats.sharing.policy import PolicyViolation
from jointstats.sharing.requests import Parameter
from jointstats.sharing.restricted import RestrictedFrame
from jointstats.sharing.views import ProtectedView
from jointstats.sources.schemas import conform_to_schema


class Join(NamedTuple):
    """An inner equi-join with `table`, which names a template input or, otherwise, a listing."""

    table: str
    on: str


@dataclass(frozen=True)
class Template:
    """A declarative analysis definition that contains no code and can be stored with the shares.

    Attributes:
        inputs: The subscriber's input tables, each mapped to its required DDL schema. The first is
            the base table.
        joins: The joins applied to the base table, in order. Views are pruned to the columns that
            the template references.
        parameters: The filters that a request can set.
        groups: The columns to group results by.
        measures: The aggregates to compute per group.
    """

    inputs: Mapping[str, str]
    joins: Sequence[Join]
    parameters: Sequence[Parameter]
    groups: Sequence[str]
    measures: Mapping[str, Measure]

    def __post_init__(self) -> None:
        if not self.measures or not all(
            type(measure) is Measure for measure in self.measures.values()
        ):
            raise PolicyViolation("a template returns measures and nothing else")

    @property
    def listings(self) -> list[str]:
        """The IDs of the listings that the template reads."""
        return [join.table for join in self.joins if join.table not in self.inputs]

    def to_json(self) -> str:
        """Serialize the template to JSON."""
        return json.dumps(self, default=vars)

    @classmethod
    def from_json(cls, json_str: str) -> Template:
        """Deserialize a template from the output of `to_json`."""
        fields = json.loads(json_str)
        return cls(
            fields["inputs"],
            [Join(*join) for join in fields["joins"]],
            [Parameter(**parameter) for parameter in fields["parameters"]],
            fields["groups"],
            {
                name: Measure(
                    measure["kind"], *measure["inputs"], among=measure["among"]
                )
                for name, measure in fields["measures"].items()
            },
        )

    def check(self, spark: SparkSession, views: Mapping[str, ProtectedView]) -> None:
        """Raise if the template violates a join rule or could expose individual rows."""
        empty_inputs = {
            name: create_local_dataframe(spark, [], schema)
            for name, schema in self.inputs.items()
        }
        joined = self._rows(empty_inputs, views)
        identifier_cols = {join.on for join in self.joins}
        identifier_cols.update(
            views[listing].policy.privacy_unit for listing in self.listings
        )
        if joined.threshold is None or identifier_cols.intersection(self.groups):
            raise PolicyViolation(
                "a template must aggregate over many people, under a threshold"
            )
        joined.aggregate(
            [*{*self.groups, *(param.column for param in self.parameters)}],
            self.measures,
        )

    def answer(
        self,
        subscriber_tables: Mapping[str, DataFrame],
        views: Mapping[str, ProtectedView],
        requests: DataFrame,
    ) -> DataFrame:
        """Run the template on the subscriber's tables. See `RestrictedFrame.answer`."""
        return self._rows(subscriber_tables, views).answer(
            requests, self.parameters, self.groups, self.measures
        )

    def _rows(
        self,
        subscriber_tables: Mapping[str, DataFrame],
        views: Mapping[str, ProtectedView],
    ) -> RestrictedFrame:
        inputs = {
            name: conform_to_schema(subscriber_tables[name], StructType.fromDDL(schema))
            for name, schema in self.inputs.items()
        }
        referenced_cols = {*self.groups, *(param.column for param in self.parameters)}
        referenced_cols.update(join.on for join in self.joins)
        referenced_cols.update(*(measure.inputs for measure in self.measures.values()))
        joined = RestrictedFrame(next(iter(inputs.values())))
        for table, join_key in self.joins:
            if table in inputs:
                joined = joined.join(inputs[table], join_key)
            else:
                view_cols = referenced_cols.intersection(
                    views[table].columns
                ).difference(joined.columns)
                joined = views[table].select(*sorted(view_cols)).join(joined, join_key)
        return joined
