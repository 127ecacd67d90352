"""Market analysis: prices by location, trends over time and comparable apartments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flatworth.functions.geo import great_circle_km
from flatworth.functions.missing import nan_to_null
from flatworth.functions.numbers import percent
from flatworth.functions.periods import utc_quarter
from flatworth.listings.cleaning import POLICY, CleaningPolicy, clean_listings
from flatworth.listings.parsing import with_price_per_m2
from flatworth.operators.categories import compute_group_mode
from flatworth.operators.lookup import join_summary, build_lookup_table
from flatworth.operators.neighbours import nearest_neighbours
from flatworth.operators.quantiles import (
    quantile_columns,
    quantile_rows,
    quantile_values,
)
from flatworth.operators.ranking import with_count_below
from flatworth.runtime import cached, checkpoint, map_concurrently
from flatworth.sources.tables import read_table

CELLS_PER_DEGREE = 100
COMPARABLES = 5
STRAY_KM = 50


def price_map_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate price per square metre on a 0.01-degree grid, with an index relative to the citywide median."""
    cell_keys = ["lat_cell", "lng_cell"]
    gridded = with_price_per_m2(read_table(spark, data_dir, "apartments")).withColumns(
        {
            f"{axis}_cell": F.floor(F.col(axis) * CELLS_PER_DEGREE)
            for axis in ("lat", "lng")
        }
    )
    apartments = checkpoint(gridded.select(*cell_keys, "district", "price_per_m2"))
    (city_median,) = quantile_values(apartments, "price_per_m2", [0.5])
    medians = quantile_rows(apartments, "price_per_m2", [0.5], cell_keys)
    means = apartments.groupBy(*cell_keys).agg(
        F.avg("price_per_m2").alias("mean_price_per_m2")
    )
    return (
        means.join(compute_group_mode(apartments, "district", cell_keys), cell_keys)
        .join(medians, cell_keys)
        .select(
            *cell_keys,
            "n",
            "mean_price_per_m2",
            F.col("value").alias("median_price_per_m2"),
            F.try_divide("value", F.lit(city_median)).alias("price_index"),
            F.col("district").alias("main_district"),
        )
    )


def stray_map_pins(
    spark: SparkSession, data_dir: str, policy: CleaningPolicy = POLICY
) -> DataFrame:
    """Find location outliers: clean rows more than 50 km from their district's median coordinates.

    `kind` is 'zero' at (0, 0), 'swapped' if swapping latitude and longitude puts the point in range, else 'far'.
    A single outlier can ruin the linear baseline. These rows are only reported; cleaning does not drop them.
    """
    clean = clean_listings(read_table(spark, data_dir, "raw_listings"), policy=policy)
    coordinates = with_centres = checkpoint(
        clean.select("row_id", "district", "lat", "lng")
    )
    for centres in map_concurrently(
        spark,
        lambda axis: quantile_columns(
            coordinates, axis, {f"centre_{axis}": 0.5}, ["district"]
        ),
        ["lat", "lng"],
    ):
        with_centres = join_summary(with_centres, centres, ["district"])
    lat, lng, *centre = map(F.col, ("lat", "lng", "centre_lat", "centre_lng"))
    is_swapped = great_circle_km(lng, lat, *centre) <= STRAY_KM
    outlier_kind = (
        F.when((lat == 0) & (lng == 0), "zero")
        .when(is_swapped, "swapped")
        .otherwise("far")
    )
    distances = with_centres.withColumns(
        {"distance_km": great_circle_km(lat, lng, *centre), "kind": outlier_kind}
    )
    return distances.filter(F.col("distance_km") > STRAY_KM)


def quarterly_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median price per square metre by district and quarter, and its ratio to the previous quarter."""
    clean = clean_listings(
        read_table(spark, data_dir, "raw_listings"), carry=["scraped_at"]
    )
    with_quarter = with_price_per_m2(clean.dropna(subset="scraped_at")).withColumn(
        "quarter", utc_quarter(F.col("scraped_at"))
    )
    with cached(with_quarter.select("district", "quarter", "price_per_m2")) as prices:
        medians = quantile_rows(prices, "price_per_m2", [0.5], ["district", "quarter"])

    district_window = Window.partitionBy("district").orderBy("quarter")
    is_consecutive = F.lag("quarter").over(district_window) == F.add_months(
        "quarter", -3
    )
    growth = F.when(
        is_consecutive, F.try_divide("value", F.lag("value").over(district_window))
    )
    return medians.select(
        "district",
        "quarter",
        "n",
        F.col("value").alias("median_price_per_m2"),
        growth.alias("growth"),
    )


def market_price_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each apartment's price per square metre with its district's mean, and count cheaper listings there."""
    apartments = with_price_per_m2(read_table(spark, data_dir, "apartments"))
    prices = apartments.select("row_id", "district", "price_per_m2")
    district_stats = prices.groupBy("district").agg(
        F.count("*").alias("market_rows"), F.avg("price_per_m2").alias("market_mean")
    )
    ranked = with_count_below(prices, "n_cheaper", "price_per_m2", ["district"])
    return join_summary(
        ranked, build_lookup_table(district_stats), ["district"]
    ).select(
        *prices.columns,
        "market_rows",
        "market_mean",
        F.try_divide("price_per_m2", "market_mean").alias("price_ratio"),
        "n_cheaper",
        percent(F.col("n_cheaper"), F.col("market_rows")).alias("cheaper_pct"),
    )


def comparable_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each request's five nearest apartments with the same district and room count, and the price each implies."""
    join_keys = ["district", "rooms"]
    coordinate_columns = ["lat", "lng"]
    requests = read_table(spark, data_dir, "valuation_requests").select(
        "request_id", "area_m2", *join_keys, *coordinate_columns
    )
    apartments = with_price_per_m2(read_table(spark, data_dir, "apartments"))
    neighbours = nearest_neighbours(
        nan_to_null(requests).distinct(),
        apartments.select("row_id", "price_per_m2", *join_keys, *coordinate_columns),
        by=join_keys,
        key="row_id",
        k=COMPARABLES,
    )
    implied_price = F.when(
        F.col("area_m2") > 0, F.col("price_per_m2") * F.col("area_m2")
    )
    return neighbours.select(
        "request_id",
        "rank",
        "row_id",
        "distance_km",
        "price_per_m2",
        implied_price.alias("implied_price"),
    )
