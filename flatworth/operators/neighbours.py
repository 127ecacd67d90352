"""Exact geospatial k-nearest-neighbour search within groups, without a per-group cross join.

1. Deduplicate by location: keep only the k candidates that win the tie-break at each location, and
   search each distinct query location once.
2. Sort each group's candidates along a Z-order curve with a distributed sort. Consecutive candidates
   form leaves, consecutive leaves form parent nodes, and every node gets a bounding box.
3. Take the initial search radius from the leaf at the query's position on the curve.
4. Traverse the tree with one join per level, pruning boxes outside the radius and shrinking the
   radius whenever it fully contains a box.
5. Compute exact distances only for the remaining candidates.

Nodes hold equal numbers of candidates regardless of spatial density, so the work per query is
logarithmic in the group size, and a large group is distributed across all tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flatworth.functions.geo import great_circle_km, unit_vector, z_order
from flatworth.operators.lookup import build_lookup_table
from flatworth.operators.projection import with_columns_no_pushdown
from flatworth.operators.ranking import with_running_total
from flatworth.runtime import checkpoint, map_concurrently

LEAF_SIZE = 16
FAN_OUT = 16
AXES = ("x", "y", "z")
# Pads every radius on the unit sphere by a few micrometres, so that rounding error cannot drop a tied candidate.
DISTANCE_TOLERANCE = 1e-12


def nearest_neighbours(
    queries: DataFrame, candidates: DataFrame, by: Sequence[str], key: str, k: int
) -> DataFrame:
    """Join each query to the `k` nearest candidates that have the same values in `by`.

    Both inputs must have `by`, `lat` and `lng`, and no other column in common; rows missing any of
    these are dropped. Returns the query's columns, the candidate's other columns, `distance_km`
    and a 1-based `rank`. Distance ties are broken by the candidate's unique `key`, ascending.
    """
    location_cols = [*by, "lat", "lng"]
    queries = queries.dropna(subset=location_cols)
    payload = F.struct(
        key, *(name for name in candidates.columns if name not in (*location_cols, key))
    )
    top_candidates = _top_k_per_group(
        candidates.dropna(subset=location_cols).select(
            *location_cols, payload.alias("match")
        ),
        location_cols,
        [F.col("match")[key]],
        k,
    ).drop("rank")

    indexed_df = _assign_leaves(
        queries.select(*location_cols).distinct(),
        top_candidates,
        by,
        key,
        max(k, LEAF_SIZE),
    )
    candidate_points = indexed_df.filter(F.col("match").isNotNull())
    query_points = indexed_df.filter(F.col("match").isNull()).drop("match")
    # Checkpointing `leaves` and `nearest_df` lets adaptive query execution split skewed keys in joins against them.
    leaves = checkpoint(
        candidate_points.groupBy(*by, "node").agg(
            F.collect_list(F.struct("match", "lat", "lng", *AXES)).alias("members"),
            *(F.min(axis).alias(f"{axis}_low") for axis in AXES),
            *(F.max(axis).alias(f"{axis}_high") for axis in AXES),
        )
    )
    leaf_members = leaves.select(*by, "node", "members")
    frontier = _find_candidate_leaves(
        _with_initial_radius(query_points, leaf_members, by, k), leaves, by
    )
    pairs_df = frontier.join(leaf_members, [*by, "node"]).withColumn(
        "point", F.explode("members")
    )
    distance = great_circle_km(
        F.col("lat"), F.col("lng"), F.col("point.lat"), F.col("point.lng")
    )
    within_radius_df = pairs_df.filter(
        _distance_to(F.col("point")) <= F.col("radius") + DISTANCE_TOLERANCE
    )
    distances_df = within_radius_df.select(
        *location_cols, "point.match", distance.alias("distance_km")
    )
    nearest_df = checkpoint(
        _top_k_per_group(
            distances_df, location_cols, [F.col("distance_km"), F.col("match")[key]], k
        )
    )
    return queries.join(nearest_df, location_cols).select(
        *queries.columns, "match.*", "distance_km", "rank"
    )


def _top_k_per_group(
    df: DataFrame, partition_by: Sequence[str], order_by: Sequence[Column], k: int
) -> DataFrame:
    """Keep the top k rows per group. Spark also limits before the shuffle, so a skewed group sends k rows per task."""
    rank = F.row_number().over(Window.partitionBy(*partition_by).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(F.col("rank") <= k)


def _assign_leaves(
    query_points: DataFrame,
    candidates: DataFrame,
    by: Sequence[str],
    key: str,
    leaf_size: int,
) -> DataFrame:
    """Assign candidates and query points to a leaf (`node`) in Z-order, and add their group's leaf count (`leaves`).

    A group's last leaf takes the remainder, so every leaf holds at least k candidates (or the whole group)
    and fewer than twice `leaf_size`.
    """
    lat, lng = F.col("lat"), F.col("lng")
    combined_df = checkpoint(
        candidates.unionByName(query_points, allowMissingColumns=True)
    )
    group_sizes = combined_df.filter(F.col("match").isNotNull()).groupBy(*by).count()
    leaf_counts = build_lookup_table(
        group_sizes.select(
            *by,
            F.greatest(F.floor(F.col("count") / leaf_size), F.lit(1)).alias("leaves"),
        )
    )

    is_candidate = F.col("match").isNotNull().cast("int")
    order_by = ["curve", "lat", "lng", F.col("match")[key]]
    ranked_df = with_running_total(
        combined_df.withColumn("curve", z_order(lat, lng)),
        "place",
        is_candidate,
        order_by,
        by,
    )
    leaf_id = F.least(F.floor(F.col("place") / leaf_size), F.col("leaves") - 1)
    indexed_df = ranked_df.join(leaf_counts, list(by)).withColumns(
        {"node": leaf_id, **unit_vector(lat, lng)}
    )
    return checkpoint(indexed_df.drop("curve", "place"))


def _with_initial_radius(
    query_points: DataFrame, leaf_members: DataFrame, by: Sequence[str], k: int
) -> DataFrame:
    """Add `radius`, the k-th nearest distance within the query's own leaf, an upper bound on the true k-th distance."""
    distances = F.sort_array(F.transform("members", _distance_to))
    radius = F.element_at(distances, F.least(F.lit(k), F.size("members")))
    return (
        query_points.join(leaf_members, [*by, "node"])
        .withColumn("radius", radius)
        .drop("members")
    )


def _find_candidate_leaves(
    query_points: DataFrame, leaves: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Return one row per query point and leaf (`node`) that may contain one of its nearest neighbours."""
    max_leaf_id = leaves.agg(F.max("node")).first()[0] or 0
    spans = [1]
    while spans[0] * FAN_OUT <= max_leaf_id:
        spans.insert(0, spans[0] * FAN_OUT)

    def build_bounding_boxes(span: int) -> DataFrame:
        lower_bounds = [F.min(f"{axis}_low").alias(f"{axis}_low") for axis in AXES]
        upper_bounds = [F.max(f"{axis}_high").alias(f"{axis}_high") for axis in AXES]
        return build_lookup_table(
            leaves.groupBy(*by, F.floor(F.col("node") / span).alias("node")).agg(
                *lower_bounds, *upper_bounds
            )
        )

    radius_bound = F.min("far").over(Window.partitionBy(*by, "lat", "lng"))
    box_distances = _distances_to_box()
    is_within_radius = F.col("near") <= F.col("radius") + DISTANCE_TOLERANCE
    first_child = F.col("node") * FAN_OUT
    frontier = query_points.withColumn("node", F.lit(0).cast("bigint"))
    for span, boxes in zip(
        spans, map_concurrently(leaves.sparkSession, build_bounding_boxes, spans)
    ):
        last_child = F.least(
            first_child + FAN_OUT - 1, F.floor((F.col("leaves") - 1) / span)
        )
        children = frontier.withColumn(
            "node", F.explode(F.sequence(first_child, last_child))
        )
        frontier = (
            with_columns_no_pushdown(children.join(boxes, [*by, "node"]), box_distances)
            .filter(is_within_radius)
            .withColumn("radius", F.least("radius", radius_bound))
            .filter(is_within_radius)
            .select(*query_points.columns)
        )
    return frontier


def _euclidean_norm(components: Sequence[Column]) -> Column:
    return F.sqrt(sum(F.pow(component, 2) for component in components))


def _distance_to(point: Column) -> Column:
    return _euclidean_norm([point[axis] - F.col(axis) for axis in AXES])


def _distances_to_box() -> dict[str, Column]:
    """Return the minimum (`near`) and maximum (`far`) distance from the query point to a bounding box."""
    gaps = [
        (F.col(f"{axis}_low") - F.col(axis), F.col(axis) - F.col(f"{axis}_high"))
        for axis in AXES
    ]
    return {
        "near": _euclidean_norm(
            [F.greatest(below, above, F.lit(0.0)) for below, above in gaps]
        ),
        "far": _euclidean_norm([F.least(below, above) for below, above in gaps]),
    }
