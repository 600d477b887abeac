"""Assign rows to balanced shards that co-locate linked rows, using balanced label propagation.

Rows are neighbours if they share a link value, such as a text digest, a host or an edge ID. Linked
rows start from a balanced random assignment. In each pass, every row proposes a move to the shard
holding most of its neighbours, and the highest-gain moves are accepted subject to shard capacity
(Ugander and Backstrom, 2013). Isolated rows are then used to balance the shard sizes.

Neighbours are counted per link and shard, so a high-degree link is never expanded into row pairs.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    col,
    collect_list,
    explode,
    floor,
    greatest,
    least,
    lit,
    log2,
    max_by,
    monotonically_increasing_id,
    pmod,
    struct,
    when,
    xxhash64,
)

from jointstats.operators.ordering import running_sum, assign_range_partitions
from jointstats.runtime import MaterializeFn, materialize, scratch_tables

# Moves are accepted in bins: grouped by gain, then salted by node hash.
_GAIN_BINS = 4
_SALT_BUCKETS = 64


def assign_shards(
    rows: DataFrame,
    size: Column,
    links: Column,
    num_shards: int,
    slack: float = 0.01,
    max_passes: int = 8,
) -> DataFrame:
    """Add a zero-based `shard` and a consecutive, zero-based `slot` within that shard to each row.

    `links` is an array column whose null elements are ignored. A size that is null or below 1 is
    treated as 1. No shard exceeds the mean size by more than the largest row, or by the fraction
    `slack` of the mean when there are too few isolated rows to balance the shards; groups that do
    not fit are split. Duplicate rows are assigned individually, and ties are broken by hash. Each
    pass collects at most `256 * num_shards^2` sums to the driver.
    """
    if num_shards < 1 or slack < 0:
        raise ValueError("there must be a shard, and slack must not be negative")
    columns = (
        struct("*").alias("row"),
        greatest(size.cast("long"), lit(1)).alias("size"),
        array_distinct(array_compact(links)).alias("links"),
        monotonically_increasing_id().alias("node"),
    )
    with scratch_tables(rows.sparkSession) as materialize_fn:
        nodes = materialize_fn(rows.select(*columns))
        linked = materialize_fn(_filter_linked_nodes(nodes, materialize_fn))
        total_size, linked_size = (_total_size(df) for df in (nodes, linked))
        capacity = max(total_size, linked_size * (1 + slack)) / num_shards
        linked = materialize_fn(
            _fill_shards_randomly(linked, [linked_size / num_shards] * num_shards)
        )
        linked, loads = _propagate_labels(
            linked, num_shards, capacity, max_passes, materialize_fn
        )

        isolated = nodes.select("node", "size").join(linked, "node", "left_anti")
        isolated = _fill_shards_randomly(
            isolated, _compute_fill_quotas(loads, total_size)
        )
        assignments = linked.select("node", "shard").union(
            isolated.select("node", "shard")
        )
        partitioned = assign_range_partitions(
            materialize_fn(assignments).withColumn("one", lit(1)), ["shard"], ["node"]
        )
        slots = running_sum(partitioned, ["shard"], ["node"], "one", "count")
        row = (
            col("row")
            .withField("shard", col("shard"))
            .withField("slot", col("count") - 1)
        )
        return materialize(nodes.join(slots, "node").select(row.alias("row"))).select(
            "row.*"
        )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of `assign_shards` to a new directory as Parquet, partitioned by shard.

    Multiple tasks can write one shard. Reading its files in name order yields rows in slot order.
    """
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def _total_size(nodes: DataFrame) -> int:
    return nodes.agg(F.sum("size")).first()[0] or 0


def _filter_linked_nodes(nodes: DataFrame, materialize_fn: MaterializeFn) -> DataFrame:
    """Return the nodes that have at least one neighbour, keeping only their shared links."""
    node_links = nodes.select("node", "size", explode("links").alias("link"))
    shared_links = materialize_fn(
        node_links.groupBy("link").count().where(col("count") > 1)
    )
    links_agg = collect_list("link").alias("links")
    return node_links.join(shared_links, "link").groupBy("node", "size").agg(links_agg)


def _fill_shards_randomly(nodes: DataFrame, quotas: Sequence[float]) -> DataFrame:
    """Assign nodes to a `shard` in random order, filling each shard's quota before the next."""
    partitioned = assign_range_partitions(
        nodes.withColumn("draw", xxhash64("node")), [], ["draw"]
    )
    cumulative = running_sum(partitioned, [], ["draw"], "size", "end")
    midpoint = col("end") - col("size") / 2
    bounds = lit([0.0, *accumulate(map(float, quotas[:-1]))])
    shard = F.size(F.filter(bounds, lambda bound: bound <= midpoint)) - 1
    return cumulative.select(*nodes.columns, shard.alias("shard"))


def _compute_fill_quotas(loads: Sequence[int], total_size: int) -> list[float]:
    """Return the size to add to each shard to spread `total_size` as evenly as possible."""
    fillable_loads = sorted(loads)
    while fillable_loads[-1] * len(fillable_loads) > total_size:
        total_size -= fillable_loads.pop()
    return [max(0.0, total_size / len(fillable_loads) - load) for load in loads]


def _propagate_labels(
    nodes: DataFrame,
    num_shards: int,
    capacity: float,
    max_passes: int,
    materialize_fn: MaterializeFn,
) -> tuple[DataFrame, list[int]]:
    """Run label propagation and return the final node assignments and each shard's load."""
    shard_sizes = dict(nodes.groupBy("shard").agg(F.sum("size")).collect())
    loads, rejected_gains = [
        shard_sizes.get(shard, 0) for shard in range(num_shards)
    ], [0] * num_shards
    for _ in range(max_passes):
        proposals = materialize_fn(
            _propose_moves(nodes, rejected_gains, materialize_fn)
        )
        moves = proposals.where(col("target") != col("shard"))
        move_bins = (
            moves.groupBy("priority", "shard", "target").agg(F.sum("size")).collect()
        )
        if not move_bins:
            break
        cutoffs, new_loads = _admit_moves(move_bins, loads, capacity)
        is_accepted = col("priority") >= lit(cutoffs)[col("target")]
        shard = when(is_accepted, col("target")).otherwise(col("shard"))
        nodes = proposals.select("node", "size", "links", shard.alias("shard"))
        # A shard that rejected a move receives no more proposals until its load decreases.
        rejected_gains = [
            (
                2 ** ((cutoff - 1) // (_SALT_BUCKETS * num_shards))
                if cutoff
                else gain if new_load >= old_load else 0
            )
            for cutoff, gain, old_load, new_load in zip(
                cutoffs, rejected_gains, loads, new_loads
            )
        ]
        loads = new_loads
    return nodes, loads


def _propose_moves(
    nodes: DataFrame, rejected_gains: list[int], materialize_fn: MaterializeFn
) -> DataFrame:
    """Add each node's preferred `target` shard and the `priority` of that move.

    `rejected_gains` holds the gain each full shard has rejected, and 0 for other shards. A node
    with fewer votes than that for its own full shard proposes to leave if it has neighbours
    elsewhere.
    """
    node_links = nodes.withColumn("link", explode("links")).drop("links")
    link_counts = materialize_fn(
        node_links.groupBy("link", col("shard").alias("target")).count()
    )
    num_shards = len(rejected_gains)
    rejected_gain = lit(rejected_gains)[col("target")]
    is_current = col("target") == col("shard")
    is_full = rejected_gain > 0
    preference = struct(col("votes") >= rejected_gain, "votes", ~is_full, "luck")
    # Each node votes once for its current shard, and all nodes on a link use the same tie-breaker.
    # This makes two neighbours converge on one shard instead of swapping shards indefinitely.
    votes = F.sum(col("count") - is_current.cast("int")) + is_current.cast("int")
    best_targets = (
        node_links.join(link_counts, "link")
        .where(is_current | ~is_full)
        .repartition("node")
        .groupBy("node", "shard", "target")
        .agg(votes.alias("votes"), F.max(xxhash64("link", "target")).alias("luck"))
        .groupBy("node")
        .agg(
            max_by("target", preference).alias("target"),
            (F.max("votes") - F.max(when(is_current, col("votes"))) + 1).alias("gain"),
        )
    )
    gain_bin = least(floor(log2("gain")), lit(_GAIN_BINS - 1))
    priority = (
        gain_bin * _SALT_BUCKETS + pmod(F.hash("node"), _SALT_BUCKETS)
    ) * num_shards + col("shard")
    return nodes.join(best_targets, "node").withColumn("priority", priority)


def _admit_moves(
    move_bins: Sequence[Row], loads: Sequence[int], capacity: float
) -> tuple[list[int], list[int]]:
    """Return the minimum priority each shard accepts and the resulting shard loads.

    All moves are accepted first so that full shards can swap nodes. The lowest-priority moves into
    any shard that has grown beyond its capacity are then rolled back.
    """
    incoming: list[list[tuple[int, int, int]]] = [[] for _ in loads]
    cutoffs, new_loads = [0] * len(loads), list(loads)
    for priority, source, target, size in sorted(move_bins, reverse=True):
        incoming[target].append((priority, source, size))
        new_loads[source] -= size
        new_loads[target] += size
    while overloaded := [
        shard
        for shard, load in enumerate(loads)
        if new_loads[shard] > max(load, capacity)
    ]:
        for target in overloaded:
            priority, source, size = incoming[target].pop()
            cutoffs[target] = priority + 1
            new_loads[source] += size
            new_loads[target] -= size
    return cutoffs, new_loads
