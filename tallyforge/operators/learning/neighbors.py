"""Exact k-nearest-neighbour search for low-dimensional data, and SMOTE oversampling.

Points are partitioned into tiles of equal row count, one axis at a time (sort-tile-recursive packing). Each
point first searches its own tile, and then only the tiles that are closer than its k-th local neighbour.
Tiles are split by rank, so tile size stays bounded even with many duplicate points.
"""

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    greatest,
    lit,
    pmod,
    row_number,
    sequence,
    shiftrightunsigned,
    sqrt,
    struct,
    xxhash64,
)

from tallyforge.operators.joins import lookup_join
from tallyforge.operators.learning.training import SEED
from tallyforge.operators.ordering import with_row_number
from tallyforge.runtime import materialize

TILE_POINTS = 8192

_QUERY_BATCH_SIZE = 128


def nearest_neighbors(
    points: DataFrame,
    key: str,
    coordinates: Sequence[str],
    k: int,
    points_per_tile: int = TILE_POINTS,
) -> DataFrame:
    """Return the k nearest other points for each bigint `key`, as `neighbor`, `distance` and 1-based `rank`."""
    axes = [f"x{index}" for index in range(len(coordinates))]
    coords_df = points.select(
        col(key).alias("id"), *(col(c).alias(x) for c, x in zip(coordinates, axes))
    )
    num_points = coords_df.count()
    num_slabs = math.ceil((num_points / points_per_tile) ** (1 / len(axes)))
    tiled_df = materialize(_assign_tiles(coords_df, axes, num_points, num_slabs))
    candidates = _search_tiles(tiled_df, tiled_df, axes, k)
    if num_slabs > 1:
        local_neighbors = materialize(candidates)
        squared_radii = local_neighbors.where(col("rank") == k).select(
            "id", col("squared").alias("reach")
        )
        queries = _find_candidate_tiles(
            tiled_df.join(squared_radii, "id", "left"), tiled_df, axes, num_slabs
        )
        rank = row_number().over(
            Window.partitionBy("id").orderBy("squared", "neighbor")
        )
        candidates = local_neighbors.unionByName(
            _search_tiles(queries, tiled_df, axes, k)
        ).withColumn("rank", rank)
    nearest_df = candidates.where(col("rank") <= k)
    return nearest_df.select(
        col("id").alias(key), "neighbor", sqrt("squared").alias("distance"), "rank"
    )


def _assign_tiles(
    points: DataFrame, axes: list[str], num_points: int, num_slabs: int
) -> DataFrame:
    """Add `tile`, whose digits in base `num_slabs` are the point's slab index along each axis."""
    tiled_df = points.withColumn("tile", lit(0).cast("bigint"))
    for depth in range(len(axes) if num_slabs > 1 else 0):
        num_points = math.ceil(num_points / num_slabs)
        numbered_df = with_row_number(
            tiled_df, "place", [*axes[depth:], *axes[:depth], "id"], by=["tile"]
        )
        slab = floor((col("place") - 1) / num_points)
        tiled_df = numbered_df.withColumn("tile", col("tile") * num_slabs + slab).drop(
            "place"
        )
    return tiled_df


def _find_candidate_tiles(
    queries: DataFrame, tiled_df: DataFrame, axes: list[str], num_slabs: int
) -> DataFrame:
    """Find the other tiles each query must search, pruning slabs whose bounding box is outside its radius."""
    bounds = [
        *(F.min(x).alias(f"low_{x}") for x in axes),
        *(F.max(x).alias(f"high_{x}") for x in axes),
    ]
    distances = (
        greatest(col(f"low_{x}") - col(x), col(x) - col(f"high_{x}"), lit(0.0))
        for x in axes
    )
    within_radius = col("reach").isNull() | (
        sum(d * d for d in distances) < col("reach")
    )
    slab = col("slab")
    candidates = queries.withColumn("slab", lit(0).cast("bigint"))
    for level in reversed(range(len(axes))):
        boxes = materialize(
            tiled_df.groupBy(floor(col("tile") / num_slabs**level).alias("slab")).agg(
                *bounds
            )
        )
        children = candidates.withColumn(
            "slab",
            explode(sequence(slab * num_slabs, slab * num_slabs + num_slabs - 1)),
        )
        candidates = (
            lookup_join(children, boxes, "slab", "id", "inner")
            .where(within_radius)
            .select(*candidates.columns)
        )
    return candidates.where(slab != col("tile")).select("id", *axes, slab.alias("tile"))


def _search_tiles(
    queries: DataFrame, reference_df: DataFrame, axes: list[str], k: int
) -> DataFrame:
    """Find each query's k nearest reference points within its assigned tile."""
    ref_axes = [f"their_{x}" for x in axes]

    def search_tile(query_pdf: pd.DataFrame, ref_pdf: pd.DataFrame) -> pd.DataFrame:
        ref_pdf = ref_pdf.sort_values("their_id")
        ref_ids = ref_pdf["their_id"].to_numpy()
        ref_coords = ref_pdf[ref_axes].to_numpy(float)
        results = []
        for start in range(0, len(query_pdf), _QUERY_BATCH_SIZE):
            batch = query_pdf.iloc[start : start + _QUERY_BATCH_SIZE]
            query_ids, query_coords = batch["id"].to_numpy(), batch[axes].to_numpy(
                float
            )
            sq_dists = sum(
                (query[:, None] - ref) ** 2
                for query, ref in zip(query_coords.T, ref_coords.T)
            )
            sq_dists[query_ids[:, None] == ref_ids] = np.inf
            for rank in range(1, k + 1):
                nearest = np.arange(len(batch)), sq_dists.argmin(axis=1)
                matches = pd.DataFrame(
                    {
                        "id": query_ids,
                        "neighbor": ref_ids[nearest[1]],
                        "squared": sq_dists[nearest],
                    }
                )
                results.append(matches[matches["squared"] < np.inf].assign(rank=rank))
                sq_dists[nearest] = np.inf
        return pd.concat(results) if results else pd.DataFrame()

    prefixed_df = reference_df.withColumnsRenamed(
        {name: f"their_{name}" for name in reference_df.columns}
    )
    cogrouped = queries.groupBy("tile").cogroup(prefixed_df.groupBy("their_tile"))
    return cogrouped.applyInPandas(
        search_tile, "id bigint, neighbor bigint, squared double, rank int"
    )


def generate_smote_samples(
    minority_df: DataFrame,
    key: str,
    value_cols: Sequence[str],
    coordinates: Sequence[str],
    num_samples: int,
    k: int = 5,
) -> DataFrame:
    """Generate `num_samples` rows, each interpolated between a parent row and one of its k nearest neighbours.

    Distance is measured on `coordinates`, and `value_cols` are interpolated by a random fraction `gap`. Parents
    are assigned round-robin. All random values are hashes of `sample_no`, so reruns and task retries produce
    the same rows. The result is empty if there are fewer than two input rows.
    """
    num_parents = minority_df.count()
    effective_k = max(min(k, num_parents - 1), 1)
    value_struct = struct(
        *(col(name).cast("double").alias(name) for name in value_cols)
    )
    parents = with_row_number(
        minority_df.select(key, value_struct.alias("start")),
        "turn",
        [xxhash64(key), key],
    )
    neighbor_pairs = (
        nearest_neighbors(minority_df, key, coordinates, effective_k)
        .join(parents, key)
        .join(
            minority_df.select(col(key).alias("neighbor"), value_struct.alias("end")),
            "neighbor",
        )
        .withColumn("line", (col("turn") - 1) * effective_k + col("rank") - 1)
    )
    index = col("id")
    samples = minority_df.sparkSession.range(
        num_samples if num_parents > 1 else 0
    ).select(
        (index + 1).alias("sample_no"),
        (
            index % max(num_parents, 1) * effective_k
            + pmod(xxhash64(index, lit(SEED)), lit(effective_k))
        ).alias("line"),
        (shiftrightunsigned(xxhash64(index, lit(SEED + 1)), 11) / 2**53).alias("gap"),
    )
    start = col("start")
    end = col("end")
    gap = col("gap")
    return lookup_join(
        samples, materialize(neighbor_pairs), "line", "sample_no", "inner"
    ).select(
        "sample_no",
        col(key).alias("parent_id"),
        col("neighbor").alias("neighbor_id"),
        gap,
        *(
            (start[name] + gap * (end[name] - start[name])).alias(name)
            for name in value_cols
        ),
    )
