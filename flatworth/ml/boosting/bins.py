"""Feature binning: discretize features into bin indices that define the candidate tree splits."""

from __future__ import annotations

import math
from bisect import bisect
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from flatworth.functions.arrays import to_binary_array, lists_to_matrix
from flatworth.ml.preprocessing import Preprocessing, number_sql
from flatworth.operators.quantiles import log_bucket

MAX_BINS = 255
# On a single Arrow batch, NumPy call overhead would exceed the cost of evaluating a split.
BATCHES_PER_BLOCK = 6
# Up to this many edges, a vectorized comparison against every edge is faster than a binary search per value.
MAX_COMPARED_EDGES = 64
PACKED_SCHEMA = "size bigint, numbers binary, categories binary"


class HistogramLayout:
    """Layout of a flat histogram that concatenates the bins of all features, with the categorical feature last.

    Features with few bins are grouped into bundles, with one cell per combination of their bins. Each row updates one
    cell per bundle instead of one bin per feature, and the histogram is recovered by marginalizing the cells.
    """

    def __init__(self, sizes: Sequence[int]) -> None:
        self.sizes = sizes
        self.starts = [0, *accumulate(sizes[:-1])]
        self.bundles: list[dict[int, int]] = []
        for feature, size in sorted(enumerate(sizes), key=lambda pair: pair[1]):
            if (
                not self.bundles
                or math.prod(self.bundles[-1].values()) * size > MAX_BINS
            ):
                self.bundles.append({})
            self.bundles[-1][feature] = size
        *self.first_cells, self.n_cells = accumulate(
            (math.prod(bundle.values()) for bundle in self.bundles), initial=0
        )

    def cells(self, bins: Sequence[np.ndarray]) -> list[np.ndarray]:
        """Return each row's cell index in each bundle, given one array of bin indices per feature."""

        def add_feature(cells: np.ndarray, feature: int) -> np.ndarray:
            return cells * self.sizes[feature] + bins[feature]

        return [
            reduce(add_feature, others, bins[first]) for first, *others in self.bundles
        ]

    def histograms(self, cell_sums: np.ndarray) -> np.ndarray:
        """Convert each row of per-cell sums to a flat histogram."""
        by_feature = {}
        for bundle, sums in zip(
            self.bundles, np.split(cell_sums, self.first_cells[1:], axis=1)
        ):
            *others, (last, _) = bundle.items()
            for feature, size in others:
                sums = sums.reshape(len(cell_sums), size, sums.shape[1] // size)
                by_feature[feature], sums = sums.sum(axis=2), sums.sum(axis=1)
            by_feature[last] = sums
        return np.hstack([by_feature[feature] for feature in range(len(self.sizes))])

    def cut_at(self, position: int) -> tuple[int, int]:
        """Return the (feature, bin) at a position in the flat histogram."""
        feature = bisect(self.starts, position) - 1
        return feature, position - self.starts[feature]

    def split_off(self, histograms: np.ndarray) -> np.ndarray:
        """Return the right-child total for a split at each position: all higher bins, or that single category."""
        right_totals = histograms.copy()
        for start, end in pairwise(self.starts):
            cumulative = np.cumsum(histograms[:, start:end], axis=1)
            right_totals[:, start:end] = cumulative[:, -1:] - cumulative
        return right_totals


@dataclass(frozen=True)
class Bins:
    """Bin definitions for the numeric features and the `category` column.

    `numbers` holds the SQL expressions for the standardized numeric features. A numeric value falls in the first bin
    whose edge it does not exceed, or in a final overflow bin. The categorical feature has one bin per known value
    and a final bin for all other values.
    """

    numbers: Sequence[str]
    edges: Sequence[Sequence[float]]
    category: str
    categories: Sequence[str]

    def layout(self) -> HistogramLayout:
        """Return the histogram layout for these bins."""
        return HistogramLayout(
            [len(values) + 1 for values in (*self.edges, self.categories)]
        )

    def inputs(self) -> list[Column]:
        """Return the input columns for `of_numbers` and `of_categories`."""
        return [F.expr(f"array({', '.join(self.numbers)})"), F.col(self.category)]

    def of_numbers(self, numbers: pa.Array) -> np.ndarray:
        """Return one array of bin indices per numeric feature."""
        return np.array(
            [*map(_assign_bins, self.edges, lists_to_matrix(numbers).T)], np.uint8
        )

    def of_categories(self, values: pa.Array) -> np.ndarray:
        """Return the bin index of each categorical value."""
        return (
            pc.index_in(values, pa.array(self.categories, values.type))
            .fill_null(len(self.categories))
            .to_numpy()
        )

    def of_features(self, numbers: pa.Array, categories: pa.Array) -> list[np.ndarray]:
        """Return one array of bin indices per feature, using the smallest dtype that fits."""
        category_dtype = np.min_scalar_type(len(self.categories))
        return [
            *self.of_numbers(numbers),
            self.of_categories(categories).astype(category_dtype),
        ]


def pack_bins(binned: Sequence[np.ndarray]) -> dict[str, pa.Array]:
    """Serialize the output of `Bins.of_features` as a single `PACKED_SCHEMA` row."""
    numbers = np.array(binned[:-1])
    categories = binned[-1]
    return {
        "size": pa.array([len(categories)]),
        "numbers": to_binary_array(numbers),
        "categories": to_binary_array(categories),
    }


def unpack_bins(row: Row) -> list[np.ndarray]:
    """Deserialize a `PACKED_SCHEMA` row into one array of bin indices per feature."""
    numbers = np.frombuffer(row.numbers, np.uint8).reshape(-1, row.size)
    return [
        *numbers,
        np.frombuffer(row.categories, f"u{len(row.categories) // row.size}"),
    ]


def fit_bins(
    df: DataFrame, preprocessing: Preprocessing, max_bins: int = MAX_BINS
) -> Bins:
    """Fit approximately equal-frequency bins to `df`; low-cardinality features get one bin per value.

    Bins are built from row counts in log-scale buckets that are narrow near both a feature's mean and its raw
    zero. Unlike a quantile sketch, these counts do not depend on row order or partitioning.
    """
    standardized = preprocessing.standardized()
    structs = [
        f"struct({value} AS value, {number_sql(name)} AS raw)"
        for name, value in standardized.items()
    ]
    long_df = df.selectExpr(
        f"posexplode(array({', '.join(structs)})) AS (feature, pair)"
    ).select("feature", "pair.*")
    buckets_df = long_df.groupBy(
        "feature", _cell_index("value"), _cell_index("raw")
    ).agg(F.count("*").alias("n"), F.max("value").alias("edge"))

    feature_window = Window.partitionBy("feature")
    ordered_window = feature_window.orderBy("edge")
    n = F.col("n")
    quantile = (F.sum(n).over(ordered_window) - n / 2) / F.sum(n).over(feature_window)
    exceeds_max_bins = F.count("*").over(feature_window) > max_bins
    bin_idx = F.when(exceeds_max_bins, F.floor(quantile * max_bins)).otherwise(
        F.dense_rank().over(ordered_window)
    )
    rows = (
        buckets_df.withColumn("bin", bin_idx)
        .groupBy("feature", "bin")
        .agg(F.max("edge").alias("edge"))
        .collect()
    )
    edges = [
        sorted({row.edge for row in rows if row.feature == i})[:-1]
        for i in range(len(structs))
    ]
    return Bins(
        [*standardized.values()],
        edges,
        preprocessing.spec.category,
        preprocessing.categories,
    )


def _assign_bins(edges: Sequence[float], numbers: np.ndarray) -> np.ndarray:
    if len(edges) > MAX_COMPARED_EDGES:
        return np.searchsorted(edges, numbers)
    is_within_edge = np.greater_equal.outer(
        np.array(edges, float), np.ascontiguousarray(numbers)
    )
    return len(edges) - is_within_edge.view(np.uint8).sum(axis=0, dtype=np.uint8)


def _cell_index(column: str) -> Column:
    """Return `log_bucket` clamped and cast to an integer, which Spark groups by faster than a double."""
    return F.greatest(
        F.least(log_bucket(F.col(column)), F.lit(2.0**30)), F.lit(-(2.0**30))
    ).cast("int")
