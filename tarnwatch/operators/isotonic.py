"""Exact, distributed isotonic regression for multiple curves at once.

The pool adjacent violators algorithm (PAVA) merges neighbouring points into blocks until the block
means increase. The result does not depend on merge order, so each task pools one range of the x
axis, and a second pass pools the remaining blocks across ranges. All folds, stages or resamples
share these two passes and are identified by the integer column ``curve``.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, pandas_udf

from tarnwatch.functions.values import seeded_hash
from tarnwatch.operators.columns import with_columns, select_columns, aggregate_by
from tarnwatch.operators.ranks import (
    running_totals,
    materialize_with_boundaries,
    with_range_bucket,
)
from tarnwatch.operators.resampling import poisson_weights, replicate_blocks
from tarnwatch.operators.skew import spread
from tarnwatch.operators.splits import SEED
from tarnwatch.runtime import materialize, materialize_with_metrics, get_parallelism

# Maximum number of blocks to pool in one task or to broadcast as fitted curves.
MAX_BLOCKS = 1_000_000

# Means closer than this are treated as equal, so floating-point error cannot break monotonicity.
_MIN_INCREASE = 1e-11

_BLOCK_SCHEMA = "curve int, low double, high double, weight double, total double"
_ERROR_SUMS_SCHEMA = "curve int, error double, weight double"


class Curves:
    """Fitted curves, stored as blocks from ``low`` to ``high`` with the value ``total / weight``.

    Each curve is linearly interpolated between blocks and constant outside its fitted range.
    """

    def __init__(self, blocks: DataFrame):
        self.blocks, stats = materialize_with_metrics(blocks)
        self._fits_in_memory = stats.n_rows <= MAX_BLOCKS

    @property
    def knots(self) -> DataFrame:
        """The breakpoints of the curves, as ``curve``, ``x`` and ``y``."""
        endpoints = "explode(array_distinct(array(low, high)))"
        return select_columns(self.blocks, "curve", x=endpoints, y="total / weight")

    def read(
        self, df: DataFrame, x_col: str, output_col: str, curve_id_expr: str = "0"
    ) -> DataFrame:
        """Add ``output_col``: each row's curve evaluated at ``x_col``, or null if not fitted."""
        if not self._fits_in_memory:
            return self._read_by_slices(df, x_col, output_col, curve_id_expr)
        knots = self.knots.toArrow().to_pandas().sort_values(["curve", "x"])
        broadcast_knots = df.sparkSession.sparkContext.broadcast(
            {
                curve_id: (k["x"].to_numpy(), k["y"].to_numpy())
                for curve_id, k in knots.groupby("curve")
            }
        )

        @pandas_udf("double")
        def interpolate(curve_ids: pd.Series, xs: pd.Series) -> pd.Series:
            values = np.full(len(xs), np.nan)
            for curve_id, indices in curve_ids.groupby(curve_ids).indices.items():
                if curve_id in broadcast_knots.value:
                    values[indices] = np.interp(
                        xs.to_numpy()[indices], *broadcast_knots.value[curve_id]
                    )
            return pd.Series(values)

        return df.withColumn(output_col, interpolate(expr(curve_id_expr), col(x_col)))

    def never_fall(self) -> bool:
        """Return whether every curve is monotonically non-decreasing."""
        ranked_blocks = running_totals(
            with_columns(self.blocks, n="1L"), ["curve"], ["low"]
        )
        values = select_columns(
            ranked_blocks, "curve", place="n_before", value="total / weight"
        )
        previous_values = select_columns(
            values, "curve", place="place + 1", previous="value"
        )
        return (
            values.join(previous_values, ["curve", "place"])
            .where("value < previous")
            .isEmpty()
        )

    def _read_by_slices(
        self, df: DataFrame, x_col: str, output_col: str, curve_id_expr: str
    ) -> DataFrame:
        """Interpolate using windows over range buckets, for curves too large to broadcast."""
        keyed_df = with_columns(df, _curve=curve_id_expr, _x=x_col)
        query_points = select_columns(
            keyed_df, curve="_curve", x="_x", y="double(NULL)"
        ).distinct()
        points, boundaries = materialize_with_boundaries(
            query_points.unionByName(self.knots), "x"
        )
        bucketed_df = with_columns(
            with_range_bucket(points, "x", boundaries),
            knot="IF(y IS NULL, NULL, struct(x, y))",
        )
        preceding_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        bucket_neighbours = select_columns(
            aggregate_by(
                bucketed_df, ["curve", "slice"], first="min(knot)", last="max(knot)"
            ),
            "curve",
            "slice",
            below=f"max(last) OVER (PARTITION BY curve ORDER BY slice {preceding_frame})",
            above=f"min(first) OVER (PARTITION BY curve ORDER BY slice DESC {preceding_frame})",
        )
        bracketed_points = with_columns(
            bucketed_df.join(bucket_neighbours, ["curve", "slice"]),
            below="coalesce(max(knot) OVER (PARTITION BY curve, slice ORDER BY x), below)",
            above="coalesce(min(knot) OVER (PARTITION BY curve, slice ORDER BY x DESC), above)",
        ).where("y IS NULL")
        interpolated_y = (
            "below.y + (above.y - below.y) * try_divide(x - below.x, above.x - below.x)"
        )
        values = select_columns(
            bracketed_points,
            _curve="curve",
            _x="x",
            **{output_col: f"coalesce({interpolated_y}, below.y, above.y)"},
        )
        return (
            keyed_df.drop(output_col)
            .join(values, ["_curve", "_x"], "left")
            .drop("_curve", "_x")
        )


def fit_isotonic_curves(
    df: DataFrame, x_col: str, y_col: str, curve_ids_expr: str = "array(0)"
) -> Curves:
    """Regress ``y_col`` on ``x_col``, both finite. ``curve_ids_expr`` lists each row's curves."""
    exploded_df = select_columns(
        df, low=x_col, y=y_col, curve=f"explode({curve_ids_expr})"
    )
    points = aggregate_by(
        exploded_df, ["curve", "low"], weight="double(count(*))", total="sum(y)"
    )
    sorted_df = (
        with_columns(points, high="low")
        .repartitionByRange("low")
        .sortWithinPartitions("low")
    )
    return _pool_across_partitions(
        sorted_df.mapInPandas(_pool_partition, _BLOCK_SCHEMA)
    )


def bootstrap_errors(
    materialized_df: DataFrame,
    id_col: str,
    x_col: str,
    y_col: str,
    n_resamples: int,
    train_fraction: float = 0.8,
) -> DataFrame:
    """Return one held-out ``mae`` per resample, fitting on ``train_fraction`` of its draws.

    Each task processes one range of ``x_col`` and emits only per-resample blocks or error sums.
    """
    hash_exprs = {
        split: seeded_hash([id_col], SEED, split) for split in ("fit", "test")
    }
    points = select_columns(materialized_df, **hash_exprs, x=x_col, y=y_col)
    n_partitions = max(
        get_parallelism(materialized_df.sparkSession),
        materialized_df.rdd.getNumPartitions(),
    )

    def resample_batch(
        batch: pd.DataFrame, split: str, fraction: float
    ) -> Iterator[pd.DataFrame]:
        row_hashes, xs, ys = (batch[name].to_numpy() for name in (split, "x", "y"))
        for resample_ids in replicate_blocks(n_resamples, len(batch)):
            weights = poisson_weights(row_hashes, resample_ids, fraction).T
            resample_idx, row_idx = np.nonzero(weights)
            sample = {
                "x": xs[row_idx],
                "y": ys[row_idx],
                "weight": weights[resample_idx, row_idx].astype(float),
            }
            yield pd.DataFrame({"curve": resample_ids.start + resample_idx, **sample})

    def fit_batch(batch: pd.DataFrame) -> pd.DataFrame:
        boundaries = (batch["x"].min(), batch["x"].max())
        initial_blocks = (
            sample.assign(
                low=sample["x"], high=sample["x"], total=sample["y"] * sample["weight"]
            )
            for sample in resample_batch(batch, "fit", train_fraction)
        )
        return pd.concat(_pool_blocks(blocks, boundaries) for blocks in initial_blocks)

    def fit_partition(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return _pool_partition(map(fit_batch, batches))

    def evaluate_partition(
        partition: pd.DataFrame, knots: pd.DataFrame
    ) -> pd.DataFrame:
        knot_groups = knots.sort_values("x").groupby("curve")
        knots_by_curve = {
            curve_id: (k["x"].to_numpy(), k["y"].to_numpy())
            for curve_id, k in knot_groups
        }
        row_hashes, xs, ys = (partition[name].to_numpy() for name in ("test", "x", "y"))
        sums = np.zeros((2, n_resamples))
        for resample_ids in replicate_blocks(n_resamples, len(partition)):
            for curve_id, weights in zip(
                resample_ids,
                poisson_weights(row_hashes, resample_ids, 1 - train_fraction).T,
            ):
                if curve_id in knots_by_curve:
                    row_idx = np.flatnonzero(weights)
                    errors = np.abs(
                        ys[row_idx] - np.interp(xs[row_idx], *knots_by_curve[curve_id])
                    )
                    sums[:, curve_id] = (
                        weights[row_idx] @ errors,
                        weights[row_idx].sum(),
                    )
        return pd.DataFrame(
            {"curve": range(n_resamples), "error": sums[0], "weight": sums[1]}
        )

    # The hash salts the range key, so any number of tied predictions can be split across partitions.
    partitioned_df = points.repartitionByRange(
        n_partitions, "x", "fit"
    ).sortWithinPartitions("x")
    sorted_df = materialize(with_columns(partitioned_df, part="spark_partition_id()"))
    curves = _pool_across_partitions(
        sorted_df.mapInPandas(fit_partition, _BLOCK_SCHEMA)
    )
    cogroup_inputs = (sorted_df, _knots_by_partition(curves, sorted_df, n_resamples))
    grouped_points, grouped_knots = (
        spread(df, "part").groupBy("part") for df in cogroup_inputs
    )
    sums = grouped_points.cogroup(grouped_knots).applyInPandas(
        evaluate_partition, _ERROR_SUMS_SCHEMA
    )
    return aggregate_by(
        sums.where("weight > 0"), ["curve"], mae="sum(error) / sum(weight)"
    )


def _knots_by_partition(
    curves: Curves, sorted_df: DataFrame, n_curves: int
) -> DataFrame:
    """Return each curve's knots within each ``part``'s x range, plus its values at both bounds."""
    ranges = materialize(aggregate_by(sorted_df, ["part"], low="min(x)", high="max(x)"))
    endpoints = select_columns(ranges, "part", x="explode(array(low, high))")
    query_points = with_columns(
        endpoints, curve=f"explode(sequence(0, {n_curves - 1}))"
    )
    last_part_by_low = dict(sorted(ranges.select("low", "part").collect()))
    part_expr = (
        f"int(get(array({', '.join(map(str, last_part_by_low.values()))}), slice - 1))"
    )
    interior_knots = with_columns(
        with_range_bucket(curves.knots, "x", list(last_part_by_low)), part=part_expr
    ).drop("slice")
    return materialize(
        interior_knots.unionByName(
            curves.read(query_points, "x", "y", "curve")
        ).dropna()
    )


def _pool_blocks(
    blocks: pd.DataFrame, boundaries: tuple[float, ...] = ()
) -> pd.DataFrame:
    """Pool blocks, sorted by curve and ``low``, until each curve's means are increasing.

    Points at ``boundaries`` may have ties in another range, so they are only merged with points
    that have the same x.
    """
    curve, low, high, weight, total = (
        blocks[name].to_numpy() for name in ("curve", "low", "high", "weight", "total")
    )

    def merge_with_previous(merge_mask: np.ndarray) -> None:
        nonlocal curve, low, high, weight, total
        starts = np.flatnonzero(np.append(True, ~merge_mask))
        curve, low, high = (
            curve[starts],
            low[starts],
            high[np.append(starts[1:], len(high)) - 1],
        )
        weight, total = np.add.reduceat(weight, starts), np.add.reduceat(total, starts)

    def can_merge() -> np.ndarray:
        is_interior = ~np.isin(low, boundaries)
        return (curve[1:] == curve[:-1]) & is_interior[1:] & is_interior[:-1]

    if len(curve) > 1:
        merge_with_previous((curve[1:] == curve[:-1]) & (low[1:] == low[:-1]))
        # Merge non-increasing runs in bulk while violations are common, then finish in a linear pass.
        while (violations := can_merge() & (np.diff(total / weight) <= 0)).sum() > len(
            curve
        ) / 20:
            merge_with_previous(violations)
        merge_with_previous(_adjacent_violators(weight, total, can_merge()))
    return pd.DataFrame(
        {"curve": curve, "low": low, "high": high, "weight": weight, "total": total}
    )


def _adjacent_violators(
    weights: np.ndarray, totals: np.ndarray, mergeable: np.ndarray
) -> np.ndarray:
    """Run PAVA and return a mask of the adjacent block pairs to merge."""
    merge_mask = np.zeros(len(mergeable), bool)
    stack: list[tuple[int, float, float]] = []
    for start, (weight, total) in enumerate(zip(weights.tolist(), totals.tolist())):
        while stack and mergeable[start - 1]:
            if total / weight > stack[-1][2] / stack[-1][1] + _MIN_INCREASE:
                break
            merge_mask[start - 1] = True
            start, previous_weight, previous_total = stack.pop()
            weight = weight + previous_weight
            total = total + previous_total
        stack.append((start, weight, total))
    return merge_mask


def _pool_partition(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Incrementally pool a partition's sorted batches, buffering only the accumulated blocks."""

    def pool(chunks: list[pd.DataFrame]) -> pd.DataFrame:
        blocks = pd.concat(chunks).sort_values(["curve", "low"])
        return _pool_blocks(blocks, (blocks["low"].min(), blocks["high"].max()))

    buffer = []
    for batch in batches:
        buffer.append(batch)
        # Pool only once the buffer has doubled, which keeps the work linear even if few blocks merge.
        if sum(map(len, buffer)) > 2 * len(buffer[0]):
            buffer = [pool(buffer)]
    if buffer:
        yield pool(buffer)


def _pool_across_partitions(blocks: DataFrame) -> Curves:
    blocks, stats = materialize_with_metrics(blocks)
    if stats.n_rows <= MAX_BLOCKS:
        groups = with_columns(
            blocks, lot=f"curve % {get_parallelism(blocks.sparkSession)}"
        ).groupBy("lot")
    else:
        groups = _split_independent_segments(blocks).groupBy("curve", "stretch")

    def pool_group(group: pd.DataFrame) -> pd.DataFrame:
        return _pool_blocks(group.sort_values(["curve", "low"]))

    return Curves(groups.applyInPandas(pool_group, _BLOCK_SCHEMA))


def _split_independent_segments(blocks: DataFrame) -> DataFrame:
    """Split long curves into segments that each fit in one task and can be pooled independently.

    No block of the final curve spans the point where the cumulative deviation from the segment
    mean is lowest. If that deviation is never negative, the segment pools into a single block.
    """
    segment_keys = ["curve", "stretch"]
    sum_exprs = {"weight": "sum(weight)", "total": "sum(total)"}
    blocks = with_columns(blocks, stretch="double('-inf')")
    while True:
        blocks = materialize(
            aggregate_by(blocks, [*segment_keys, "low"], high="max(high)", **sum_exprs)
        )
        oversized_segments = (
            blocks.groupBy(*segment_keys).count().where(f"count > {MAX_BLOCKS}")
        )
        if oversized_segments.isEmpty():
            return blocks
        cumulative_df = running_totals(
            blocks.join(oversized_segments, segment_keys, "left_semi"),
            segment_keys,
            ["low"],
            list(sum_exprs),
        )
        deviation = "total_before - weight_before * total_total / weight_total"
        split_points = aggregate_by(
            cumulative_df,
            segment_keys,
            cut=f"IF(min({deviation}) < 0, min_by(low, {deviation}), NULL)",
            pooled_low=f"IF(min({deviation}) < 0, NULL, min(low))",
        )
        blocks = with_columns(
            blocks.join(split_points, segment_keys, "left"),
            stretch="IF(low >= cut, cut, stretch)",
            low="coalesce(pooled_low, low)",
        )
