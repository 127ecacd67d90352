"""Data profiling and quality checks for the raw table, before cleaning."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatworth.functions.missing import nan_to_null
from flatworth.functions.numbers import percent
from flatworth.listings.cleaning import POLICY
from flatworth.listings.parsing import parse_listings
from flatworth.listings.terms import YES
from flatworth.operators import audit
from flatworth.operators.lookup import materialize
from flatworth.operators.quantiles import quantile_rows
from flatworth.operators.ranking import with_rank
from flatworth.operators.sketches import sketch, quantile_sketch_aggregate
from flatworth.operators.summaries import stack_numbers
from flatworth.runtime import checkpoint
from flatworth.sources.tables import read_table

log = logging.getLogger(__name__)

# Pairs of raw columns that are suspected duplicates.
DUPLICATE_PAIRS = (
    ("id_x", "estate_id"),
    ("price", "total_price"),
    ("estate_rel_url_x", "estate_rel_url_y"),
    ("estate_rel_url_x", "estate_rel_url"),
    ("estate_details_id_x", "estate_details_id_y"),
    ("id_y", "estate_details_id_x"),
)
BADGE_STATES = {
    "repair": "repair_state",
    "bill_of_sale": "deed_state",
    "mortgage": "mortgage_state",
}
PRICE_PER_MILLES = (10, 250, 500, 750, 990, 995)


def table_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return shape, column types and missing counts for the raw and clean tables; log their first three rows."""

    def profile_table(name: str) -> DataFrame:
        table = read_table(spark, data_dir, name)
        # Fetch the keys first to avoid reading every column of every row.
        first_keys = [
            row.row_id for row in table.select("row_id").orderBy("row_id").take(3)
        ]
        for row in (
            table.filter(F.col("row_id").isin(first_keys)).orderBy("row_id").take(3)
        ):
            log.info("%s: %s", name, row.asDict())
        return audit.overview(table).select(F.lit(name).alias("table_name"), "*")

    return profile_table("raw_listings").unionByName(profile_table("apartments"))


def missingness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the raw columns that have missing values by descending missing count."""
    return audit.missingness(read_table(spark, data_dir, "raw_listings"))


def missingness_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return missing rates per column and property category, to identify structurally missing values."""
    n_missing = F.col("n_missing")
    n_rows = F.col("n_rows")
    return audit.missing_counts(
        read_table(spark, data_dir, "raw_listings"), ["category"]
    ).select(
        "category",
        "column_name",
        "n_rows",
        "n_missing",
        percent(n_missing, n_rows).alias("pct"),
        (n_missing == n_rows).alias("always_missing"),
    )


def category_scope_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listing counts per property category and the percentage of all rows that are apartments."""
    raw = read_table(spark, data_dir, "raw_listings")
    counts = materialize(raw.groupBy("category").agg(F.count("*").alias("n")))
    n_rows, n_in_scope = counts.agg(
        F.sum("n"), F.sum(F.when(POLICY.in_scope(), F.col("n")))
    ).first()
    shares = counts.filter(F.col("category").isNotNull()).withColumns(
        {
            "pct": percent(F.col("n"), n_rows or 0),
            "in_scope": POLICY.in_scope(),
            "scope_pct": percent(F.lit(n_in_scope or 0), n_rows or 0),
        }
    )
    return with_rank(shares, "position", [F.desc("n"), "category"])


def column_equivalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that suspected duplicate columns match, before one of each pair is dropped."""
    n_matches = F.col("n_equal") + F.col("n_both_missing")
    n_mismatches = F.col("n_different") + F.col("n_one_missing")
    return audit.compare_columns(
        read_table(spark, data_dir, "raw_listings"), DUPLICATE_PAIRS
    ).withColumns(
        {
            "match_pct": percent(n_matches, n_matches + n_mismatches),
            "identical": n_mismatches == 0,
        }
    )


def discover_duplicate_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find redundant raw columns from the match rate of every column pair with the same data type."""
    return audit.duplicate_columns(read_table(spark, data_dir, "raw_listings"))


def redundant_flag_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each badge column is consistent with its yes/no counterpart."""
    return audit.badge_crosstab(
        read_table(spark, data_dir, "raw_listings"), BADGE_STATES, YES
    )


def distinct_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact cardinality of every raw column, to distinguish keys from categorical columns."""
    return audit.distinct_counts(read_table(spark, data_dir, "raw_listings"))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of every raw column, for cheap initial profiling of a very large export."""
    return audit.sketched_distinct_counts(read_table(spark, data_dir, "raw_listings"))


def price_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows where `price` and `total_price` differ, for review before one is chosen as the label."""
    prices = read_table(spark, data_dir, "raw_listings").select(
        "row_id", "estate_id", "price", "total_price"
    )
    price = F.col("price")
    total = F.col("total_price")
    kind = (
        F.when(price.isNull(), "price_missing")
        .when(total.isNull(), "total_missing")
        .otherwise("different")
    )
    return (
        nan_to_null(prices)
        .filter(~price.eqNullSafe(total))
        .withColumns({"difference": total - price, "kind": kind})
    )


def raw_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quantiles of raw price and price per square metre, to show the extent of data entry errors."""
    measures = ["price", "price_per_m2"]
    per_milles = [0, *PRICE_PER_MILLES, 1000]
    parsed = checkpoint(
        parse_listings(read_table(spark, data_dir, "raw_listings")).select(*measures)
    )
    values = stack_numbers(parsed, measures).withColumnRenamed("column_name", "measure")
    quantiles_df = quantile_rows(
        values, "value", [per_mille / 1000 for per_mille in per_milles], ["measure"]
    )
    measures_df = spark.range(1).select(F.explode(F.lit(measures)).alias("measure"))
    return (
        measures_df.withColumn("per_mille", F.explode(F.lit(per_milles)))
        .withColumn("probability", F.col("per_mille") / 1000)
        .join(quantiles_df, ["measure", "probability"], "left")
        .select("measure", "per_mille", F.coalesce("n", F.lit(0)).alias("n"), "value")
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate raw price quantiles per category in a single pass."""
    prices = read_table(spark, data_dir, "raw_listings").dropna(subset="price")
    values = quantile_sketch_aggregate(
        F.col("price"), [per_mille / 1000 for per_mille in PRICE_PER_MILLES]
    )
    quantiles = F.map_from_arrays(F.lit(list(PRICE_PER_MILLES)), values)
    return (
        sketch(
            prices,
            F.count("*").alias("n"),
            quantiles.alias("quantiles"),
            by=["category"],
        )
        .select("category", "n", F.explode("quantiles").alias("per_mille", "value"))
        .select("category", "per_mille", "n", "value")
    )
