"""Multinomial logistic regression on numeric and categorical columns.

MLlib fits the model on the distinct training examples, weighted by their counts. Demographic
features have low cardinality regardless of table size, so solver iterations never scan the source
table. The fitted model is a small table of weights that can be stored and queried like any other,
and scoring is a projection after one broadcast join per categorical feature.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    element_at,
    exp,
    isnotnull,
    lit,
    when,
    zeroifnull,
)

from jointstats.functions.logic import is_finite, explode_records
from jointstats.runtime import create_local_dataframe, materialize

MAX_CATEGORIES = 100_000
MAX_ITERATIONS = 1000

# A tighter tolerance only inflates the weights of rare categories that have a single label.
_TOLERANCE = 1e-5

_INTERCEPT = "intercept"
_MODEL_SCHEMA = "feature string, name string, mean double, weights array<double>, labels array<string>"


@dataclass(frozen=True)
class FeatureColumns:
    """The input columns of a model."""

    numeric: tuple[str, ...] = ()
    categorical: tuple[str, ...] = ()

    @property
    def columns(self) -> tuple[str, ...]:
        """All input columns."""
        return self.numeric + self.categorical

    def __add__(self, other: FeatureColumns) -> FeatureColumns:
        return FeatureColumns(
            self.numeric + other.numeric, self.categorical + other.categorical
        )


class Term(NamedTuple):
    """Per-label weights for the intercept, a numeric feature or one category of a feature.

    `feature` is None only for the intercept, and `mean` is set only for numeric features.
    """

    feature: str | None
    name: str
    mean: float | None
    weights: list[float]


@dataclass(frozen=True)
class Classifier:
    """A fitted model, with its labels in alphabetical order.

    All features are centred on the training data, so null numeric values and unseen categories are
    scored as the training average and no rows are dropped. A categorical null seen during training
    is treated as its own category.
    """

    labels: tuple[str, ...]
    terms: tuple[Term, ...]

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Serialise the model to a DataFrame with one row per term."""
        rows = [(*term, list(self.labels)) for term in self.terms]
        return create_local_dataframe(spark, rows, _MODEL_SCHEMA).coalesce(1)

    @classmethod
    def from_rows(cls, rows: Sequence[Row]) -> Classifier:
        """Load a model from the rows produced by `to_frame`."""
        terms = tuple(
            Term(row.feature, row.name, row.mean, row.weights) for row in rows
        )
        return cls(tuple(rows[0].labels), terms)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add `probabilities`, one per label, and `prediction`, the most likely label.

        Ties go to the first label. Supports streaming DataFrames. A model fitted on no examples
        predicts null.
        """
        if not self.labels:
            unscored_df = df.withColumn("probabilities", array().cast("array<double>"))
            return unscored_df.withColumn("prediction", lit(None).cast("string"))
        scored_df, margins = self._with_margins(df)
        max_margin = array_max(array(margins))
        exp_margins = [exp(margin - max_margin) for margin in margins]
        probabilities = array(
            [exp_margin / sum(exp_margins) for exp_margin in exp_margins]
        )
        argmax_position = array_position(array(margins), max_margin).cast("int")
        prediction = element_at(lit(list(self.labels)), argmax_position)
        temp_columns = set(scored_df.columns).difference(df.columns)
        scored_df = scored_df.withColumns(
            {"probabilities": probabilities, "prediction": prediction}
        )
        return scored_df.drop(*temp_columns)

    def probability_of(self, label: Column | str) -> Column:
        """Return a label's probability from the `predict` output, or 0 for an unseen label."""
        label_cases = [
            when(lit(label) == name, col("probabilities")[index])
            for index, name in enumerate(self.labels)
        ]
        return coalesce(*label_cases, lit(0.0))

    def labelled_probabilities(self) -> Column:
        """Return the `predict` probabilities as an array of (`label`, `prob`) structs."""
        labels = lit(list(self.labels)).cast("array<string>")
        return arrays_zip(labels.alias("label"), col("probabilities").alias("prob"))

    def _with_margins(self, df: DataFrame) -> tuple[DataFrame, list[Column]]:
        """Return `df` with temporary scoring columns, and each label's margin (logit) column."""
        intercept = next(term for term in self.terms if term.feature is None)
        numeric_terms = sorted(term for term in self.terms if term.mean is not None)
        categorical_terms = [
            term for term in self.terms if term.feature and term.mean is None
        ]
        features = sorted({term.feature for term in categorical_terms})
        weights_df = create_local_dataframe(
            df.sparkSession,
            [(term.name, term.weights) for term in categorical_terms],
            "_category string, weights array<double>",
        )
        for feature_index, feature in enumerate(features):
            lookup_df = broadcast(
                weights_df.toDF("_category", f"_weights_{feature_index}")
            )
            df = df.join(
                lookup_df, _category(feature) == col("_category"), "left"
            ).drop("_category")

        def compute_margin(index: int) -> Column:
            parts = [
                _centre_feature(term.feature, term.mean) * term.weights[index]
                for term in numeric_terms
            ]
            parts += [
                zeroifnull(col(f"_weights_{n}")[index]) for n in range(len(features))
            ]
            return sum(parts, lit(intercept.weights[index]))

        margins = {
            f"_margin_{index}": compute_margin(index)
            for index in range(len(self.labels))
        }
        return df.withColumns(margins), [col(name) for name in margins]


def fit_classifier(
    training_df: DataFrame,
    label_col: str,
    features: FeatureColumns,
    max_categories: int = MAX_CATEGORIES,
    max_iterations: int = MAX_ITERATIONS,
) -> Classifier:
    """Fit an unregularised model of the string column `label_col`, skipping null labels.

    Raises ValueError if there are more than `max_categories` terms, because the solver holds all
    weights in memory and scoring broadcasts them. Raises ArithmeticError if the fit does not
    converge within `max_iterations`.
    """
    grouped = training_df.where(isnotnull(label_col)).groupBy(
        label_col, *features.columns
    )
    weighted_df = materialize(grouped.agg(count("*").alias("_examples")))
    stats = _compute_feature_stats(
        weighted_df, features + FeatureColumns(categorical=(label_col,)), max_categories
    )
    label_stats = [row for row in stats if row.feature == label_col]
    category_stats = [row for row in stats if row.feature in features.categorical]
    labels = tuple(row.name.removeprefix(f"{label_col}=") for row in label_stats)
    if len(labels) < 2 or not features.columns:
        log_counts = np.log([row.examples for row in label_stats]).tolist()
        return Classifier(labels, (Term(None, _INTERCEPT, None, log_counts),))

    means = {row.feature: row.mean for row in stats if row.feature in features.numeric}
    encoded_df = _encode_features(
        weighted_df, means, features.categorical, [row.name for row in category_stats]
    )
    label_index = array_position(lit(list(labels)), col(label_col).cast("string")) - 1
    estimator = LogisticRegression(
        family="multinomial",
        featuresCol="_vector",
        labelCol="_target",
        weightCol="_examples",
        maxIter=max_iterations,
        tol=_TOLERANCE,
    )
    model = estimator.fit(encoded_df.withColumn("_target", label_index.cast("double")))
    if model.summary.totalIterations >= max_iterations:
        raise ArithmeticError(
            f"the fit has not converged in {max_iterations} iterations"
        )
    weights = model.coefficientMatrix.toArray().T
    return Classifier(
        labels,
        _build_terms(model.interceptVector.toArray(), weights, means, category_stats),
    )


def _category(feature: str) -> Column:
    category_name = concat(lit(f"{feature}="), col(feature).cast("string"))
    return coalesce(category_name, lit(f"{feature} is null"))


def _finite_or_null(feature: str) -> Column:
    """Cast a numeric feature to double, replacing NaN and infinite values with null."""
    value = col(feature).cast("double")
    return when(is_finite(value), value)


def _centre_feature(feature: str, mean: float) -> Column:
    return zeroifnull(_finite_or_null(feature) - mean)


def _compute_feature_stats(
    weighted_df: DataFrame, features: FeatureColumns, max_categories: int
) -> list[Row]:
    """Compute the `examples` count per category and the `mean` per numeric feature in one pass."""
    terms = [
        *(
            {"feature": name, "name": name, "value": _finite_or_null(name)}
            for name in features.numeric
        ),
        *(
            {"feature": name, "name": _category(name), "value": 0.0}
            for name in features.categorical
        ),
    ]
    example_count = F.sum(when(isnotnull("value"), col("_examples")))
    mean = zeroifnull(F.sum(col("value") * col("_examples")) / example_count)
    per_term = weighted_df.select(explode_records(terms), "_examples").groupBy(
        "feature", "name"
    )
    rows = per_term.agg(example_count.alias("examples"), mean.alias("mean")).take(
        max_categories + 1
    )
    if len(rows) > max_categories:
        raise ValueError(f"the features have more than {max_categories} categories")
    return sorted(rows)


def _encode_features(
    df: DataFrame,
    means: dict[str, float],
    categorical_cols: Sequence[str],
    vocabulary: list[str],
) -> DataFrame:
    """Add `_vector`: the centred numeric features followed by the one-hot encoded categories."""
    input_cols = list(means)
    df = df.withColumns(
        {name: _centre_feature(name, mean) for name, mean in means.items()}
    )
    if categorical_cols:
        encoder = CountVectorizerModel.from_vocabulary(
            vocabulary, "_categories", "_indicators"
        )
        categories = array([_category(name) for name in categorical_cols])
        df = encoder.transform(df.withColumn("_categories", categories))
        input_cols.append("_indicators")
    return VectorAssembler(inputCols=input_cols, outputCol="_vector").transform(df)


def _build_terms(
    intercept: np.ndarray,
    weights: np.ndarray,
    means: dict[str, float],
    category_stats: list[Row],
) -> tuple[Term, ...]:
    """Build the terms, moving each categorical feature's average weight into the intercept."""
    terms = [
        Term(name, name, means[name], row.tolist()) for name, row in zip(means, weights)
    ]
    weights = weights[len(means) :]
    for feature in sorted({row.feature for row in category_stats}):
        indices = [
            index for index, row in enumerate(category_stats) if row.feature == feature
        ]
        average = np.average(
            weights[indices], 0, [category_stats[index].examples for index in indices]
        )
        intercept = intercept + average
        terms += [
            Term(
                feature,
                category_stats[index].name,
                None,
                (weights[index] - average).tolist(),
            )
            for index in indices
        ]
    return (Term(None, _INTERCEPT, None, intercept.tolist()), *terms)
