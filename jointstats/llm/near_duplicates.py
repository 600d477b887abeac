"""Near-duplicate text clustering using weighted MinHash over TF-IDF shingles.

Identical texts map to a single node. Nodes whose signatures match on a band share an LSH bucket,
and the bucket's minimum node is its hub. Candidate edges are verified with exact weighted Jaccard
similarity in two phases:

1. Compare each member with its hubs, which connects a set of near-copies in linear time.
2. If a hub's members still span several clusters, compare those outside the largest cluster with
   all other members, in bounded-size tiles that only emit edges merging two clusters.

Any two similar texts that share a bucket therefore end up in the same cluster, without
materializing all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from jointstats.llm.arrays import sizes_to_offsets
from jointstats.llm.corpus import (
    join_lookup_column,
    short_lived_shuffles,
    unique_column_name,
    text_digest,
)
from jointstats.llm.shingles import (
    ROUNDING_TOLERANCE,
    ShingleWeighting,
    build_candidate_vectors,
)
from jointstats.llm.weighted_minhash import ConsistentSampler
from jointstats.operators.components import label_components
from jointstats.runtime import MaterializeFn, materialize, scratch_tables

TILE_SHINGLES = 100_000


def cluster_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    weighting: ShingleWeighting = ShingleWeighting(),
    bands: int = 24,
    rows: int = 5,
    seed: int = 0,
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Cluster near-duplicate texts, adding `class_id`, `class_size` and `is_representative`.

    A cluster is a connected component of the edges with similarity of at least `threshold`. Its id
    is its minimum `doc_id`, which is null only if all of its ids are null. The representative is
    the row with that id, with ties broken by text digest; exact duplicates of that row are flagged
    too. Texts without words, including null texts, form one cluster. An edge with similarity `s` is
    missed with probability `(1 - s^rows)^bands`, by default 0.00007 at the threshold.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    spark = docs.sparkSession
    with scratch_tables(spark) as materialize_temp, short_lived_shuffles(spark):
        vectors = build_candidate_vectors(docs, weighting, threshold, materialize_temp)
        candidate_pairs = _build_candidate_pairs(
            vectors, _band_hashes(bands, rows, seed), materialize_temp
        )

        def verify_candidates(assignments: DataFrame) -> DataFrame:
            return materialize_temp(
                _find_similarity_edges(
                    assignments.join(vectors.drop("key"), "node"), threshold
                )
            )

        hub_edges = verify_candidates(
            _assign_hub_tiles(candidate_pairs, tile_shingles, materialize_temp)
        )
        components = label_components(hub_edges)
        member_edges = verify_candidates(
            _assign_member_tiles(
                candidate_pairs, components, tile_shingles, materialize_temp
            )
        )
        nodes = vectors.select("key", col("node").alias("label"))
        nodes = _relabel(_relabel(nodes, components), label_components(member_edges))
        clusters = materialize(_summarise_clusters(docs, nodes, materialize_temp))

    joined = join_lookup_column(docs, text_digest(), clusters, "class_id")
    cluster = col("class_id")
    return joined.withColumns(
        {
            "class_id": cluster.doc_id,
            "class_size": cluster.size,
            "is_representative": cluster.leads
            & cluster.doc_id.eqNullSafe(col("doc_id")),
        }
    )


def select_representatives(clustered: DataFrame) -> DataFrame:
    """Return exactly one representative row per cluster from `cluster_near_duplicates` output."""
    digest_col = unique_column_name(clustered, "digest")
    representatives = clustered.where("is_representative").withColumn(
        digest_col, text_digest()
    )
    return representatives.dropDuplicates([digest_col]).drop(digest_col)


def _band_hashes(bands: int, rows: int, seed: int) -> Column:
    @arrow_udf("array<long>")
    def band_hashes(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        sampler = ConsistentSampler(bands, rows, seed)
        return (sampler.band_hashes(shingles, weights) for shingles, weights in batches)

    return band_hashes("shingles", "weights")


def _build_candidate_pairs(
    vectors: DataFrame, band_hashes: Column, materialize_temp: MaterializeFn
) -> DataFrame:
    """Return distinct (`hub`, `node`) pairs sharing a bucket, with the node's `size` in shingles."""
    size = F.size("shingles").alias("size")
    signatures = materialize_temp(
        vectors.select("node", size, band_hashes.alias("all"))
    )
    members = signatures.select("node", "size", explode("all").alias("bucket"))
    hubs = materialize_temp(
        members.groupBy("bucket")
        .agg(F.min("node").alias("hub"), count("*").alias("members"))
        .where(col("members") > 1)
    )
    candidate_pairs = members.join(hubs, "bucket").where(col("node") != col("hub"))
    return materialize_temp(candidate_pairs.select("hub", "node", "size").distinct())


def _lane(num_salts: Column) -> Column:
    return pmod(xxhash64("node"), num_salts)


def _assign_hub_tiles(
    candidate_pairs: DataFrame, tile_shingles: int, materialize_temp: MaterializeFn
) -> DataFrame:
    """Assign nodes to phase 1 tiles, salting each hub's members to bound the tile size.

    The hub is replicated to each of its tiles and flagged with `probes`, so that it is compared
    with the other nodes there.
    """
    salt_counts = materialize_temp(
        candidate_pairs.groupBy("hub").agg(
            ceil(F.sum("size") / tile_shingles).alias("lanes")
        )
    )
    members = candidate_pairs.join(salt_counts, "hub").select(
        "hub", "node", _lane(col("lanes")).alias("lane")
    )
    exploded_salts = explode(sequence(lit(0), col("lanes") - 1))
    hubs = salt_counts.select(
        "hub", col("hub").alias("node"), exploded_salts.alias("lane")
    )
    return members.unionByName(hubs).select(
        xxhash64("hub", "lane").alias("tile"),
        "node",
        col("node").alias("label"),
        (col("node") == col("hub")).alias("probes"),
    )


def _assign_member_tiles(
    candidate_pairs: DataFrame,
    components: DataFrame,
    tile_shingles: int,
    materialize_temp: MaterializeFn,
) -> DataFrame:
    """Assign nodes to phase 2 tiles, one per pair of salts within a hub.

    Each salt outside the hub's largest cluster is paired with itself and every higher salt.
    """
    members = _relabel(candidate_pairs.withColumn("label", col("node")), components)
    salt_counts = materialize_temp(
        members.groupBy("hub", "label")
        .agg(F.sum("size").alias("size"))
        .groupBy("hub")
        .agg(
            max_by("label", struct("size", "label")).alias("largest"),
            ceil((F.sum("size") - F.max("size")) / tile_shingles).alias("outer"),
            ceil(F.max("size") / tile_shingles).alias("inner"),
        )
        .where(col("outer") > 0)
    )
    num_outer = col("outer")
    num_inner = col("inner")
    outside_largest = col("label") != col("largest")
    salt = when(outside_largest, _lane(num_outer)).otherwise(
        num_outer + _lane(num_inner)
    )
    paired_salts = sequence(
        lit(0), when(outside_largest, num_outer + num_inner).otherwise(num_outer) - 1
    )
    assignments = members.join(salt_counts, "hub").withColumns(
        {"lane": salt, "other": explode(paired_salts)}
    )
    return assignments.select(
        xxhash64("hub", least("lane", "other"), greatest("lane", "other")).alias(
            "tile"
        ),
        "node",
        "label",
        (col("lane") <= col("other")).alias("probes"),
    )


def _find_similarity_edges(tiled_vectors: DataFrame, threshold: float) -> DataFrame:
    """Return edges between labels: per tile, a spanning forest of the probe nodes' matches."""

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        shingles, weights = (
            tile[name].combine_chunks() for name in ("shingles", "weights")
        )
        offsets = sizes_to_offsets(shingles.value_lengths().to_numpy())
        shingle_codes, unique_shingles = pd.factorize(shingles.flatten().to_numpy())
        weights = weights.flatten().to_numpy()
        totals = tile["total"].to_numpy()
        labels = tile["label"].to_numpy().copy()
        edges = []
        for probe in np.flatnonzero(tile["probes"].to_numpy()):
            in_other_cluster = labels != labels[probe]
            if not in_other_cluster.any():
                break
            probe_slice = slice(offsets[probe], offsets[probe + 1])
            probe_vector = np.zeros(len(unique_shingles), np.float32)
            probe_vector[shingle_codes[probe_slice]] = weights[probe_slice]
            intersection = np.add.reduceat(
                np.minimum(probe_vector[shingle_codes], weights),
                offsets[:-1],
                dtype=float,
            )
            is_similar = intersection >= threshold * (
                totals + totals[probe] - intersection
            ) * (1 - ROUNDING_TOLERANCE)
            for label in np.unique(labels[is_similar & in_other_cluster]):
                edges.append((labels[probe], label))
                labels[labels == label] = labels[probe]
        return pa.table(
            list(np.array(edges, np.int64).reshape(-1, 2).T), ["one", "other"]
        )

    return tiled_vectors.groupBy("tile").applyInArrow(
        find_tile_edges, "one long, other long"
    )


def _relabel(labelled: DataFrame, components: DataFrame) -> DataFrame:
    joined = labelled.join(
        components.withColumnRenamed("node", "label"), "label", "left"
    )
    return joined.withColumn("label", coalesce("group", "label")).drop("group")


def _summarise_clusters(
    docs: DataFrame, nodes: DataFrame, materialize_temp: MaterializeFn
) -> DataFrame:
    """Map each text `key` to its cluster's minimum id and size, and a representative flag."""
    texts = materialize_temp(
        docs.groupBy(text_digest().alias("key"))
        .agg(F.min("doc_id").alias("doc_id"), count("*").alias("size"))
        .join(nodes, "key", "left")
    )
    matched = texts.where(isnotnull("label"))
    representative = F.min(struct(isnull("doc_id"), "doc_id", "key"))
    cluster_stats = materialize_temp(
        matched.groupBy("label").agg(
            representative.alias("first"), F.sum("size").alias("all")
        )
    )
    matched = matched.join(cluster_stats, "label").select(
        "key",
        "first.doc_id",
        col("all").alias("size"),
        (col("key") == col("first.key")).alias("leads"),
    )
    unmatched = (
        texts.where(isnull("label")).drop("label").withColumn("leads", lit(True))
    )
    cluster_info = struct("doc_id", "size", "leads")
    return matched.unionByName(unmatched).select("key", cluster_info.alias("class_id"))
