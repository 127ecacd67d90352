"""Parse the text fields of raw listings into numeric columns and flags."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatworth.functions.missing import nan_to_null
from flatworth.functions.text import (
    extract_first_number,
    flag_equals,
    flag_present,
    extract_number_pair,
)
from flatworth.listings.terms import AGENT, NEW_BUILDING, YES
from flatworth.operators.projection import with_columns_no_pushdown
from flatworth.sources.tables import SCHEMAS, require_columns

RAW_COLUMNS = (
    "category",
    "area_text",
    "floor_text",
    "rooms",
    "repair_state",
    "deed_state",
    "mortgage_state",
    "owner_title",
    "vip",
    "featured",
    "price",
    "lat",
    "lng",
    "location",
    "views",
)


def price_per_m2() -> Column:
    """Return `price` divided by `area_m2`, or null if the area is 0."""
    return F.try_divide("price", "area_m2")


def with_price_per_m2(listings: DataFrame) -> DataFrame:
    """Add `price_per_m2`."""
    return listings.withColumn("price_per_m2", price_per_m2())


def parse_listings(raw: DataFrame) -> DataFrame:
    """Add area, floors, price per square metre and the seven flags. No rows are dropped; NaN becomes null."""
    require_columns(raw, SCHEMAS["raw_listings"], RAW_COLUMNS)
    floor, total_floors = extract_number_pair(F.col("floor_text"))
    numeric_cols = {
        "area_m2": extract_first_number(F.col("area_text")),
        "floor": floor,
        "total_floors": total_floors,
    }
    flag_cols = {
        "is_new_building": flag_equals(F.col("category"), NEW_BUILDING),
        "has_repair": flag_equals(F.col("repair_state"), YES),
        "has_bill_of_sale": flag_equals(F.col("deed_state"), YES),
        "has_mortgage_option": flag_equals(F.col("mortgage_state"), YES),
        "is_agency": flag_equals(F.col("owner_title"), AGENT),
        "is_vip": flag_present(F.col("vip")),
        "is_featured": flag_present(F.col("featured")),
    }
    return with_price_per_m2(
        with_columns_no_pushdown(nan_to_null(raw), numeric_cols)
    ).withColumns(flag_cols)
