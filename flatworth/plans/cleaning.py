"""The cleaning job and data quality reports on the rows it rejects."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import asdict, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatworth.listings.cleaning import POLICY, CleaningPolicy, cleaning
from flatworth.listings.parsing import RAW_COLUMNS, parse_listings
from flatworth.listings.terms import FLAGS, OTHER_DISTRICT
from flatworth.operators.audit import missing_counts
from flatworth.operators.categories import (
    collapse_rare_values,
    get_frequent_values,
    value_counts,
)
from flatworth.operators.lookup import materialize
from flatworth.operators.rules import first_violation, count_violations
from flatworth.operators.summaries import describe
from flatworth.operators.trimming import with_quantile_bounds
from flatworth.runtime import cached, checkpoint
from flatworth.sources.store import Store
from flatworth.sources.tables import SCHEMAS, read_table, require_columns

log = logging.getLogger(__name__)

CLEAN_TABLE = "apartments"
CLEANING_LOG = "cleaning_log"


def publish_clean_table(
    store: Store,
    raw: DataFrame,
    carry: Sequence[str] = ("row_id",),
    policy: CleaningPolicy = POLICY,
) -> DataFrame:
    """Clean `raw`, write the result and the cleaning log, and return the stored table.

    The log has one row per step; each row also includes the raw row count, the final shape and the
    remaining null count per column.
    """
    require_columns(raw, SCHEMAS["raw_listings"], [*carry, *RAW_COLUMNS])
    with cleaning(raw, policy) as run:
        clean = store.write(CLEAN_TABLE, run.apartments(carry))
        funnel = run.funnel()

    counts = missing_counts(clean).collect()
    null_counts = {row.column_name: row.n_missing for row in counts}
    log.info(
        "the clean table has %d rows; nulls left: %s", counts[0].n_rows, null_counts
    )
    totals = {
        "raw_rows": F.lit(funnel.first().rows_in).cast("bigint"),
        "final_rows": F.lit(counts[0].n_rows).cast("bigint"),
        "final_columns": F.lit(len(clean.columns)),
        "nulls_left": F.map_from_arrays(
            F.lit([*null_counts]), F.lit([*null_counts.values()]).cast("array<bigint>")
        ),
    }
    store.write(CLEANING_LOG, funnel.withColumns(totals).coalesce(1))
    return clean


def clean_apartments(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    policy: CleaningPolicy = POLICY,
) -> DataFrame:
    """Transform raw listings into the apartment table of 15 features and price.

    Writes `apartments` and `cleaning_log`.
    """
    return publish_clean_table(
        Store(spark, out_dir),
        read_table(spark, data_dir, "raw_listings"),
        policy=policy,
    )


def cleaning_funnel(
    spark: SparkSession, data_dir: str, policy: CleaningPolicy = POLICY
) -> DataFrame:
    """Return input, dropped and output row counts for each cleaning step, with the price bounds used."""
    with cleaning(read_table(spark, data_dir, "raw_listings"), policy) as run:
        return run.funnel()


def rejected_listings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    policy: CleaningPolicy = POLICY,
) -> DataFrame:
    """Quarantine every row that cleaning drops, with the first rule it violated.

    Writes `rejected_listings` with all raw columns.
    """
    raw = read_table(spark, data_dir, "raw_listings")
    with cleaning(raw, policy) as run:
        rejected = run.rejected().select(*raw.columns, "reason")
    return (
        Store(spark, out_dir)
        .write("rejected_listings", rejected)
        .select("row_id", "estate_id", "reason")
    )


def parse_listing_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse numeric fields and flags from every raw row, regardless of category."""
    parsed = parse_listings(read_table(spark, data_dir, "raw_listings"))
    return parsed.select(
        "row_id", "area_m2", "floor", "total_floors", "price_per_m2", *FLAGS
    )


def parsed_field_summary(
    spark: SparkSession, data_dir: str, policy: CleaningPolicy = POLICY
) -> DataFrame:
    """Summarize apartment area, floors and rooms before filtering, to show which range checks are needed."""
    fields = ["area_m2", "floor", "total_floors", "rooms"]
    with cached(
        _load_parsed_apartments(spark, data_dir, policy).select(*fields)
    ) as parsed:
        return materialize(describe(parsed, fields))


def rule_violation_counts(
    spark: SparkSession, data_dir: str, policy: CleaningPolicy = POLICY
) -> DataFrame:
    """Count the apartments that violate each required-field and sanity rule, and those that violate only that rule."""
    counts = count_violations(
        _load_parsed_apartments(spark, data_dir, policy),
        policy.detailed_rules(),
        "row_id",
    )
    return counts.withColumnRenamed("first_key", "first_row_id")


def fold_rare_locations(
    spark: SparkSession, data_dir: str, policy: CleaningPolicy = POLICY
) -> DataFrame:
    """Build the location-to-district lookup: frequent locations keep their name, rare ones map to `OTHER_DISTRICT`."""
    apartments = read_table(spark, data_dir, "raw_listings").filter(policy.in_scope())
    is_frequent = F.col("n") >= policy.min_district_rows
    district = F.when(is_frequent, F.col("location")).otherwise(OTHER_DISTRICT)
    locations = materialize(value_counts(apartments, "location")).withColumns(
        {"frequent": is_frequent, "district": district}
    )
    # Every district except OTHER_DISTRICT is a single location, so two global aggregates are enough.
    is_other = F.col("district") == OTHER_DISTRICT
    n_other_rows, n_named_districts = locations.agg(
        F.sum(F.when(is_other, F.col("n"))), F.count_if(~is_other)
    ).first()
    return locations.withColumns(
        {
            "district_rows": F.when(is_other, n_other_rows).otherwise(F.col("n")),
            "n_districts": F.lit(n_named_districts + (n_other_rows is not None)).cast(
                "bigint"
            ),
        }
    )


def trim_outliers_by_district(
    spark: SparkSession, data_dir: str, policy: CleaningPolicy = POLICY
) -> DataFrame:
    """Flag price-per-square-metre outliers per district, so that expensive districts are not treated as outliers."""
    valid_df = (
        _load_parsed_apartments(spark, data_dir, policy)
        .dropna(subset=["price", "location"])
        .filter(F.col("area_m2").between(*policy.area_m2))
    )
    prices = checkpoint(valid_df.select("row_id", "location", "price_per_m2"))
    districts = get_frequent_values(prices, "location", policy.min_district_rows)
    mapped_df = collapse_rare_values(
        prices, "district", "location", districts, OTHER_DISTRICT
    )
    return with_quantile_bounds(
        mapped_df.select("row_id", "district", "price_per_m2"),
        "price_per_m2",
        *policy.ratio_quantiles,
        by=["district"],
    )


def approx_outlier_trim(
    spark: SparkSession, data_dir: str, policy: CleaningPolicy = POLICY
) -> DataFrame:
    """Evaluate both price outlier filters with approximate bounds, which take one pass each at any input size."""
    policy = replace(policy, exact_quantiles=False)
    with cleaning(read_table(spark, data_dir, "raw_listings"), policy) as run:
        limits = [
            F.lit(limit).cast("double").alias(name)
            for name, limit in asdict(run.limits).items()
        ]
        in_bounds = first_violation(run.limits.rules()).isNull()
        return policy.plausible(run.parsed).select(
            "row_id", "area_m2", "price", *limits, in_bounds.alias("kept")
        )


def _load_parsed_apartments(
    spark: SparkSession, data_dir: str, policy: CleaningPolicy
) -> DataFrame:
    return parse_listings(
        read_table(spark, data_dir, "raw_listings").filter(policy.in_scope())
    )
