"""Connected components of a graph of ids.

The graph is contracted until no edges remain (Bögeholz, Brand and Todor, "In-database connected
component analysis", 2020). Each pass range-partitions the edges, computes local components within
each partition, and assigns every node to its lowest-ranked candidate group. Groups are ranked by a
different hash in each pass, so even a long chain shrinks by a constant factor per pass.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, min_by

from jointstats.operators.joins import salted_lookup_join
from jointstats.runtime import (
    create_local_dataframe,
    materialize,
    scratch_tables,
    make_task_function,
)

# Edges are counted before each pass so that a task receives at most about 16 MB of ids.
EDGES_PER_TASK = 1_000_000


def build_edges_by_shared_value(
    df: DataFrame, node_col: str, shared_col: str
) -> DataFrame:
    """Build edges connecting nodes that have the same non-null value in `shared_col`.

    Each node is linked to the minimum node with that value, so a group needs one edge per member.
    """
    members_df = df.select(
        col(node_col).alias("node"), col(shared_col).alias("shared")
    ).dropna()
    hubs_df = (
        members_df.groupBy("shared")
        .agg(F.min("node").alias("hub"), F.max("node").alias("highest"))
        .where(col("hub") < col("highest"))
    )
    return salted_lookup_join(members_df, hubs_df, "shared").select("hub", "node")


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return each `node` with its `component` (the minimum connected node) and component `size`.

    `edges_df` must have two integer columns. Nodes that have only self-loops are omitted.
    """
    labels_df = label_components(edges_df)
    summary_df = labels_df.groupBy("group").agg(
        F.min("node").alias("component"), count("*").alias("size")
    )
    return salted_lookup_join(labels_df, summary_df, "group").drop("group")


def label_components(edges_df: DataFrame) -> DataFrame:
    """Materialise each linked `node` with its `group`, a representative node of its component."""
    spark = edges_df.sparkSession
    min_partitions = max(2, spark.sparkContext.defaultParallelism)
    with scratch_tables(spark) as checkpoint:
        pass_labels: list[DataFrame] = []
        while edge_count := (
            edges_df := checkpoint(_deduplicate_edges(edges_df))
        ).count():
            num_partitions = max(min_partitions, math.ceil(edge_count / EDGES_PER_TASK))
            pass_labels.append(
                checkpoint(
                    _merge_components(edges_df, num_partitions, len(pass_labels))
                )
            )
            edges_df = _relabel(
                _relabel(edges_df, "low", pass_labels[-1]), "high", pass_labels[-1]
            )

        labels_df = (
            pass_labels.pop()
            if pass_labels
            else create_local_dataframe(spark, [], "node bigint, group bigint")
        )
        for previous_df in reversed(pass_labels):
            labels_df = _relabel(previous_df, "group", labels_df)
        return materialize(labels_df)


def _deduplicate_edges(edges_df: DataFrame) -> DataFrame:
    endpoints = [col(name).cast("long") for name in edges_df.columns]
    ordered_df = edges_df.select(
        least(*endpoints).alias("low"), greatest(*endpoints).alias("high")
    )
    return ordered_df.where(col("low") < col("high")).distinct()


def _relabel(df: DataFrame, column: str, labels_df: DataFrame) -> DataFrame:
    """Replace the nodes in `column` with their group labels.

    Both join sides are shuffled, so Spark can split the skewed partitions of high-degree nodes.
    """
    lookup_df = labels_df.select(
        col("node").alias(column), col("group").alias("_label")
    )
    relabelled_df = df.join(lookup_df, column, "left").withColumn(
        column, coalesce("_label", column)
    )
    return relabelled_df.drop("_label")


def _merge_components(
    edges_df: DataFrame, num_partitions: int, pass_number: int
) -> DataFrame:
    candidates_df = edges_df.repartitionByRange(
        num_partitions, "low", "high"
    ).mapInArrow(
        make_task_function(_merge_partition_components, pass_number),
        "node bigint, group bigint, rank bigint",
    )
    return candidates_df.groupBy("node").agg(min_by("group", "rank").alias("group"))


def _merge_partition_components(
    pass_number: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each node's candidate group: the lowest-ranked connected node in this partition."""
    edge_arrays = [np.stack([batch["low"], batch["high"]]) for batch in batches]
    if not edge_arrays:
        return
    endpoints = np.hstack(edge_arrays).ravel()
    # The hash is a bijection on 64-bit integers, so ranks never tie.
    ranks = pd.util.hash_array(
        pd.util.hash_array(endpoints) + np.uint64(pass_number)
    ).view(np.int64)
    ranks, first_indices, inverse_indices = np.unique(
        ranks, return_index=True, return_inverse=True
    )
    nodes = endpoints[first_indices]
    roots = _min_connected_nodes(len(nodes), *inverse_indices.reshape(2, -1))
    yield pa.record_batch({"node": nodes, "group": nodes[roots], "rank": ranks[roots]})


def _min_connected_nodes(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the minimum connected node for each node from 0 to `num_nodes - 1`."""
    roots = np.arange(num_nodes)
    while left.size:
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        unmerged = roots[left] != roots[right]
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
    return roots
