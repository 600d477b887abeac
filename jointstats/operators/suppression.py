"""Cell suppression for tables with subtotals, so small groups cannot be recovered by differencing.

Suppressing only a small cell is not enough: it equals the marginal total minus the other cells. The
hypercube method (Repsilber, "Preservation of Confidentiality in Aggregated Data", 1994) suppresses
a whole hypercube containing the cell, with two coordinates in every dimension. Counts can then be
shifted between its corners without changing any released value, so no corner can be derived.

A cell has one coordinate per dimension, in the columns `at_0`, `at_1` and so on: a 64-bit hash of
its value, or `_TOTAL`. Other points, such as a hypercube's `near` and `far` corners, follow the
same naming scheme.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    isnotnull,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from jointstats.functions.logic import all_of, explode_records
from jointstats.operators.rows import expand_grouping_sets, union_all
from jointstats.runtime import MaterializeFn, materialize, scratch_tables

_TOTAL = 0


def compute_suppression_pattern(
    df: DataFrame, dimensions: Sequence[str], unit_col: str, min_units: int
) -> DataFrame:
    """Return every non-empty cell and subtotal with its row count (`rows`) and suppression `status`.

    The status is 'primary' below `min_units` distinct units, 'complementary' if the cell is
    suppressed to protect a primary one, and 'released' otherwise. `grouped_by` lists the dimensions
    in the cell's grouping set, or is 'total'; the other dimensions are null.
    """
    num_dims = len(dimensions)
    if num_dims < 2:
        raise ValueError("the table needs at least two dimensions")
    cell_cols, target_cols, near_cols, far_cols = (
        _coordinate_columns(prefix, num_dims)
        for prefix in ("at", "target", "near", "far")
    )
    with scratch_tables(df.sparkSession) as materialize_fn:
        cells_df = materialize(
            _build_cube(df, dimensions, unit_col, min_units, materialize_fn)
        )
    min_cost_df = (
        _find_candidate_hypercubes(cells_df, num_dims)
        .groupBy(*target_cols, *near_cols)
        .agg(F.min(struct("cost", *far_cols)).alias("box"))
        .select(*near_cols, "box.*")
    )
    suppressed_df = (
        min_cost_df.select(_explode_corners(near_cols, far_cols, cell_cols))
        .distinct()
        .withColumn("hidden", lit(True))
    )
    status = when(col("small"), "primary").when(col("hidden"), "complementary")
    return cells_df.join(suppressed_df, cell_cols, "left").select(
        "grouped_by", *dimensions, "rows", status.otherwise("released").alias("status")
    )


def _coordinate_columns(prefix: str, num_dims: int) -> list[str]:
    return [f"{prefix}_{axis}" for axis in range(num_dims)]


def _explode_corners(
    corner_cols: Sequence[str], opposite_cols: Sequence[str], output_cols: Sequence[str]
) -> Column:
    """Explode the hypercube spanned by two opposite corners into one row per corner."""
    corners = product(*zip(corner_cols, opposite_cols))
    return explode_records(
        dict(zip(output_cols, map(col, corner))) for corner in corners
    )


def _aggregate_base_cells(
    df: DataFrame,
    dimensions: Sequence[str],
    unit_col: str,
    min_units: int,
    materialize_fn: MaterializeFn,
) -> DataFrame:
    """Return a row per base cell with its `rows`, plus a row per `_unit` in cells not marked `_large`.

    The number of distinct hash buckets is a lower bound on a cell's distinct units, so a fixed
    number of buckets proves that most cells, and all their subtotals, meet the threshold. Only the
    remaining cells need an exact count. Bucketing affects how many remain, never the result.
    """
    units_df = materialize_fn(df.select(*dimensions, col(unit_col).alias("_unit")))
    bucket = when(isnotnull("_unit"), pmod(xxhash64("_unit"), max(2 * min_units, 1)))
    base_cells_df = materialize_fn(
        units_df.groupBy(*dimensions).agg(
            count("*").alias("rows"),
            (count_distinct(bucket) >= min_units).alias("_large"),
        )
    )
    maybe_small_df = base_cells_df.where(~col("_large"))
    join_condition = all_of(
        units_df[name].eqNullSafe(maybe_small_df[name]) for name in dimensions
    )
    return union_all(
        [
            base_cells_df,
            units_df.join(maybe_small_df, join_condition, "left_semi").distinct(),
        ]
    )


def _build_cube(
    df: DataFrame,
    dimensions: Sequence[str],
    unit_col: str,
    min_units: int,
    materialize_fn: MaterializeFn,
) -> DataFrame:
    subsets = [
        [name for name, included in zip(dimensions, mask) if included]
        for mask in product((True, False), repeat=len(dimensions))
    ]
    grouping_sets = {",".join(subset) or "total": subset for subset in subsets}

    def build_coordinate(name: str) -> Column:
        is_grouped = col("grouped_by").isin(
            [label for label in grouping_sets if name in grouping_sets[label]]
        )
        return when(is_grouped, xxhash64(name)).otherwise(_TOTAL)

    is_small = ~bool_or("_large") & (count_distinct("_unit") < min_units)
    return (
        expand_grouping_sets(
            _aggregate_base_cells(df, dimensions, unit_col, min_units, materialize_fn),
            grouping_sets,
            "grouped_by",
        )
        .groupBy("grouped_by", *dimensions)
        .agg(F.sum("rows").alias("rows"), is_small.alias("small"))
        .withColumns(
            dict(
                zip(
                    _coordinate_columns("at", len(dimensions)),
                    map(build_coordinate, dimensions),
                )
            )
        )
    )


def _find_candidate_hypercubes(cells_df: DataFrame, num_dims: int) -> DataFrame:
    """Find hypercubes from a `near` base cell to a `far` cell that have a small `target` as a corner.

    `cost` is the total row count of the corners that could otherwise be released. Candidates are
    extended one axis at a time and dropped at the first empty corner: a reader may know that it is
    empty, so it offers no protection.
    """
    cell_cols, grand_total_cols, target_cols, near_cols, far_cols = (
        _coordinate_columns(prefix, num_dims)
        for prefix in ("at", "top", "target", "near", "far")
    )
    base_cells_df = cells_df.where(all_of(col(axis) != _TOTAL for axis in cell_cols))
    # For a small subtotal, start from its largest base cell, which must also be small.
    candidates_df = (
        base_cells_df.where("small")
        .withColumns(dict.fromkeys(grand_total_cols, lit(_TOTAL).cast("long")))
        .select("*", _explode_corners(cell_cols, grand_total_cols, target_cols))
        .join(
            cells_df.where("small").select(cell_cols).toDF(*target_cols),
            target_cols,
            "left_semi",
        )
        .groupBy(target_cols)
        .agg(F.max(struct("rows", *cell_cols)).alias("largest"))
        .select(
            *target_cols,
            *[col("largest")[old].alias(new) for old, new in zip(cell_cols, near_cols)],
        )
    )
    # The near corner is small and suppressed anyway, so it adds no cost.
    candidates_df = candidates_df.withColumn("cost", lit(0))
    costs_df = cells_df.select(
        *cell_cols, when(col("small"), 0).otherwise(col("rows")).alias("price")
    )
    for axis in range(num_dims):
        # The first join enumerates far coordinates along this axis, which fixes the other new corners.
        for leading_cols in product(*zip(near_cols[:axis], far_cols[:axis])):
            corner_cols = [*leading_cols, far_cols[axis], *near_cols[axis + 1 :]]
            join_keys = [name for name in corner_cols if name in candidates_df.columns]
            candidates_df = candidates_df.join(
                costs_df.toDF(*corner_cols, "price"), join_keys
            )
            candidates_df = candidates_df.withColumn(
                "cost", col("cost") + col("price")
            ).drop("price")
        covers_target = (col(far_cols[axis]) == _TOTAL) | (
            col(target_cols[axis]) != _TOTAL
        )
        candidates_df = candidates_df.where(
            (col(far_cols[axis]) != col(near_cols[axis])) & covers_target
        )
    return candidates_df
