"""Exact top-k inner-product search by distributed histogram selection.

Queries and candidates are partitioned into blocks, and each task scores one tile (a pair of blocks)
at a time. The full score matrix is never stored or shuffled. In each pass, tasks build a histogram
over the range containing a query's kth score, the histograms are merged, and the range narrows to
one bin. Once the range is a single value, a final pass selects the scores above that threshold and
the ties with the smallest ids.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    isnotnull,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    shiftleft,
    sqrt,
    transform,
    when,
)

from jointstats.runtime import materialize, scratch_tables

BLOCK_ROWS = 4096

_BIN_BITS = 9
_QUERY_BATCH_SIZE = 128
_INT64_MAX = 2**63 - 1


def quantize(vector: Column, scale: int) -> Column:
    """Return `floor(scale * x)` for each component, or null if any is null or not finite."""
    all_finite = forall(vector, lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    return when(
        all_finite, transform(vector, lambda x: floor(x.cast("double") * scale))
    )


def top_k(
    queries: DataFrame, candidates: DataFrame, k: int, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return up to `k` top candidates per query as `query_id`, `rank`, `vec_id` and `score`.

    Both inputs need a `vec_id` and an integer `vector`; other columns are ignored. The score is the
    inner product, with ties broken by the smaller id. Candidates with the query's own id are
    excluded. Rows with a null id, vector or component are dropped, and shorter vectors are
    zero-padded. Duplicate rows count as separate queries and candidates. Scores that overflow 64
    bits saturate.
    """
    if k < 1:
        raise ValueError("k must be positive")
    with scratch_tables(queries.sparkSession) as materialize_temp:
        queries, num_query_blocks, max_query_norm = _assign_blocks(
            queries, block_rows, materialize_temp
        )
        candidates, num_candidate_blocks, max_candidate_norm = _assign_blocks(
            candidates, block_rows, materialize_temp
        )

        def apply_to_tiles(
            searches: DataFrame, tile_fn: Callable, schema: str
        ) -> DataFrame:
            tiled_queries = searches.withColumns(
                {"row": col("block"), "col": _explode_block_ids(num_candidate_blocks)}
            )
            tiled_candidates = candidates.withColumns(
                {"row": _explode_block_ids(num_query_blocks), "col": col("block")}
            )
            tiles = tiled_queries.groupBy("row", "col").cogroup(
                tiled_candidates.groupBy("row", "col")
            )
            return tiles.applyInArrow(tile_fn, schema)

        # Scores are bounded by the product of the norms (Cauchy-Schwarz). `needed` is the number of
        # results still to be selected from the range [`low`, `high`].
        score_bound = min(
            _INT64_MAX, math.ceil(max_query_norm * max_candidate_norm * (1 + 1e-9))
        )
        initial_range = {
            "low": lit(-score_bound).cast("long"),
            "high": lit(score_bound).cast("long"),
        }
        searches = queries.withColumns({**initial_range, "needed": lit(k)})
        for shift in reversed(range(0, score_bound.bit_length() + 1, _BIN_BITS)):
            histograms = apply_to_tiles(
                searches, _make_histogram_fn(shift), "number long, bin long, count long"
            )
            searches = materialize_temp(
                _narrow_score_ranges(searches, histograms, shift)
            )

        hits = apply_to_tiles(
            searches,
            _select_top_candidates,
            "number long, query_id long, vec_id long, score long",
        )
        rank = row_number().over(
            Window.partitionBy("number").orderBy(desc("score"), "vec_id")
        )
        ranked = hits.select("query_id", rank.alias("rank"), "vec_id", "score")
        return materialize(ranked.where(col("rank") <= k))


def _assign_blocks(
    vectors: DataFrame,
    block_rows: int,
    materialize_temp: Callable[[DataFrame], DataFrame],
) -> tuple[DataFrame, int, float]:
    """Return the valid rows with a `number` and `block`, the block count and the maximum norm."""
    typed_df = vectors.select(
        col("vec_id").cast("long"), col("vector").cast("array<long>")
    )
    valid_df = typed_df.where(isnotnull("vec_id") & forall("vector", isnotnull))
    indexed_df = materialize_temp(
        valid_df.withColumn("number", monotonically_increasing_id())
    )
    squared_norm = aggregate("vector", lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    num_rows, max_norm = indexed_df.agg(count("*"), F.max(sqrt(squared_norm))).first()
    num_blocks = max(1, math.ceil(num_rows / block_rows))
    return (
        indexed_df.withColumn("block", pmod(F.hash("number"), num_blocks)),
        num_blocks,
        max_norm or 0.0,
    )


def _explode_block_ids(num_blocks: int) -> Column:
    return explode(sequence(lit(0), lit(num_blocks - 1)))


def _narrow_score_ranges(
    searches: DataFrame, histograms: DataFrame, shift: int
) -> DataFrame:
    """Narrow each query's score range to the histogram bin containing its kth score."""
    bin_desc_window = Window.partitionBy("number").orderBy(desc("bin"))
    narrowed_ranges = (
        histograms.groupBy("number", "bin")
        .agg(F.sum("count").alias("count"))
        .withColumn("above", F.sum("count").over(bin_desc_window) - col("count"))
        .join(searches.select("number", "needed"), "number")
        .where(col("above") < col("needed"))
        .groupBy("number")
        .agg(
            shiftleft(F.min("bin"), shift).alias("low"),
            F.min(col("needed") - col("above")).alias("needed"),
        )
        .withColumn("high", col("low") + (2**shift - 1))
    )
    return searches.drop("low", "high", "needed").join(narrowed_ranges, "number")


def _make_histogram_fn(shift: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def compute_histogram(searches: pa.Table, candidates: pa.Table) -> pa.Table:
        chunks = []
        for batch, scores, not_self in _iter_score_batches(searches, candidates):
            in_range = not_self & (scores >= batch["low"]) & (scores <= batch["high"])
            first_bin = batch["low"] >> shift
            flat_bins = (
                (scores >> shift)
                - first_bin
                + (np.arange(len(scores))[:, None] << _BIN_BITS)
            )
            counts = np.bincount(
                flat_bins[in_range], minlength=len(scores) << _BIN_BITS
            )
            counts = counts.reshape(len(scores), -1)
            # Skip bins below this tile's local kth score: they cannot contain the global kth score.
            count_above = counts.sum(axis=1, keepdims=True) - counts.cumsum(axis=1)
            rows, bins = np.nonzero((counts > 0) & (count_above < batch["needed"]))
            chunks.append(
                [
                    batch["number"][rows, 0],
                    first_bin[rows, 0] + bins,
                    counts[rows, bins],
                ]
            )
        return _table(chunks, ["number", "bin", "count"])

    return compute_histogram


def _select_top_candidates(searches: pa.Table, candidates: pa.Table) -> pa.Table:
    candidates = candidates.sort_by("vec_id")
    candidate_ids = candidates["vec_id"].to_numpy()
    chunks = []
    for batch, scores, not_self in _iter_score_batches(searches, candidates):
        ties = not_self & (scores == batch["low"])
        selected_ties = ties & (ties.cumsum(axis=1) <= batch["needed"])
        rows, cols = np.nonzero(not_self & (scores > batch["low"]) | selected_ties)
        query_keys = [batch[name][rows, 0] for name in ("number", "vec_id")]
        chunks.append([*query_keys, candidate_ids[cols], scores[rows, cols]])
    return _table(chunks, ["number", "query_id", "vec_id", "score"])


def _iter_score_batches(
    searches: pa.Table, candidates: pa.Table
) -> Iterator[tuple[dict[str, np.ndarray], np.ndarray, np.ndarray]]:
    """Yield each query batch's columns, its score matrix and a mask that excludes self-matches."""
    left, right = _to_matrix(searches), _to_matrix(candidates)
    num_dims = min(left.shape[1], right.shape[1])
    score_bound = math.prod(
        np.linalg.norm(matrix, axis=1).max(initial=0) for matrix in (left, right)
    )
    # Use the fastest dtype that represents every partial sum exactly.
    dtype = (
        np.float64
        if score_bound < 2**52
        else np.int64 if score_bound < 2**62 else object
    )
    left, right = left[:, :num_dims].astype(dtype), right[:, :num_dims].T.astype(dtype)
    candidate_ids = candidates["vec_id"].to_numpy()
    column_names = ("number", "vec_id", "low", "high", "needed")
    columns = {name: searches[name].to_numpy()[:, None] for name in column_names}
    for start in range(0, len(left), _QUERY_BATCH_SIZE):
        batch_slice = slice(start, start + _QUERY_BATCH_SIZE)
        scores = np.clip(left[batch_slice] @ right, -_INT64_MAX, _INT64_MAX).astype(
            np.int64
        )
        batch = {name: column[batch_slice] for name, column in columns.items()}
        yield batch, scores, batch["vec_id"] != candidate_ids


def _to_matrix(table: pa.Table) -> np.ndarray:
    vectors = table["vector"].combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=1)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


def _table(chunks: list[list[np.ndarray]], column_names: list[str]) -> pa.Table:
    return pa.table(
        list(np.hstack([np.empty((len(column_names), 0), np.int64), *chunks])),
        column_names,
    )
