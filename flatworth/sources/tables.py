"""Schemas and readers for the input tables at `<data_dir>/<name>.parquet`, each a file or a directory.

The output directory of one batch job can also be the data directory of the next.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from flatworth.sources.store import Store

FEATURES_SCHEMA = """
    area_m2 double, rooms double, floor int, total_floors int, lat double, lng double, district string,
    is_new_building int, has_repair int, has_bill_of_sale int, has_mortgage_option int, is_agency int,
    is_vip int, is_featured int, views bigint
"""

SCHEMAS = {
    "raw_listings": """
        row_id bigint, id_x bigint, estate_rel_url_x string, scraped_at timestamp, price double,
        location string, repair string, bill_of_sale string, mortgage string, vip string, featured string,
        products_label string, id_y bigint, estate_id bigint, estate_rel_url_y string, description string,
        unit_price string, total_price double, owner_name string, owner_title string, shop_name string,
        shop_title string, lat double, lng double, views bigint, hour_y string, estate_details_id_x bigint,
        category string, area_text string, floor_text string, rooms double, land_text string,
        building_type string, repair_state string, deed_state string, mortgage_state string,
        estate_details_id_y bigint, estate_rel_url string
    """,
    "export_records": "record_id bigint, file_name string, record string",
    "export_files": "file_id bigint, file_name string, content string",
    "apartments": f"row_id bigint, {FEATURES_SCHEMA}, price double",
    "valuation_requests": f"request_id bigint, requested_at timestamp, {FEATURES_SCHEMA}, asking_price double",
    "estimate_log": """
        estimate_id bigint, served_at timestamp, model_version string, district string, estimate double,
        price double
    """,
    "crawl_cards": """
        card_id bigint, estate_id bigint, scraped_at timestamp, estate_rel_url string, price double,
        location string, vip string, featured string
    """,
    "crawl_details": """
        details_id bigint, estate_id bigint, scraped_at timestamp, total_price double, lat double, lng double,
        views bigint, owner_name string, owner_title string, shop_name string, description string
    """,
    "crawl_attributes": "details_id bigint, attr_name string, attr_value string",
}


class SchemaError(ValueError):
    """Raised when a required input column is missing or has the wrong type."""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its on-disk schema. A job output with the same name takes precedence."""
    store = Store(spark, data_dir)
    return (
        store.read(name)
        if store.has(name)
        else spark.read.parquet(f"{data_dir}/{name}.parquet")
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream the same files as `read_table`, using the declared schema. New files become new micro-batches."""
    store = Store(spark, data_dir)
    path = store.path(name) if store.has(name) else f"{data_dir}/{name}.parquet"
    if not store.exists(path):
        raise FileNotFoundError(f"{data_dir} has no table named {name!r}")
    # Use a glob pattern because the file source rejects a plain path to a single file.
    parent, _, basename = path.rpartition("/")
    path = f"{parent}/{{{basename}}}"
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def require_columns(
    df: DataFrame, schema: str, columns: Sequence[str] | None = None
) -> None:
    """Raise one `SchemaError` listing all missing or mistyped columns of `schema`, limited to `columns` if given."""
    actual_types = dict(df.dtypes)
    errors = [
        f"{field.name} should be {field.dataType.simpleString()} but is {actual_types.get(field.name, 'absent')}"
        for field in StructType.fromDDL(schema)
        if (columns is None or field.name in columns)
        and actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if errors:
        raise SchemaError("; ".join(errors))
