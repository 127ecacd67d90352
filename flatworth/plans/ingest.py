"""CSV import and export jobs for listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatworth.listings.cleaning import POLICY, CleaningPolicy
from flatworth.plans.cleaning import publish_clean_table
from flatworth.sources import export
from flatworth.sources.csv_files import read_csv, write_csv
from flatworth.sources.store import Store
from flatworth.sources.tables import read_table


def import_csv(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    header: str = export.WIDE_HEADER,
) -> DataFrame:
    """Load whole CSV files into the raw table, quarantining records that are malformed or contain an invalid number.

    Reads the `export_files` table in `data_dir`, falling back to its `*.csv` files. Fields outside the raw schema
    are dropped, and missing columns are set to null. Writes `imported_records` and the two tables derived from it,
    `raw_listings` and `import_quarantine`. Returns all non-header records.
    """
    input_store = Store(spark, data_dir)
    output_store = Store(spark, out_dir)
    if input_store.has("export_files") or input_store.exists(
        f"{data_dir}/export_files.parquet"
    ):
        csv_records = export.split_file_records(
            read_table(spark, data_dir, "export_files"), header
        )
    else:
        csv_records = export.read_folder_records(spark, data_dir, header)
    parsed = export.parse_records(csv_records, header)
    missing_columns = {
        name: F.lit(None).cast(dtype)
        for name, dtype in export.RAW_TYPES.items()
        if name not in parsed.columns
    }
    records = output_store.write(
        "imported_records",
        export.route_records(parsed.withColumns(missing_columns)),
        partition_by=["route"],
    )

    raw_columns = ["row_id", *export.RAW_TYPES]
    is_valid = F.col("route") == "listings"
    output_store.write(
        "import_quarantine",
        records.filter(~is_valid).select("file_name", "record_no", "record", "status"),
    )
    output_store.write("raw_listings", records.filter(is_valid).select(*raw_columns))
    return records.select("file_id", "record_no", "status", *raw_columns)


def ingest_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse the CSV export into typed columns, quarantining records that are malformed or contain an invalid number.

    Writes `export`, with valid records in the `route=listings` partition and rejected records, including
    their raw text and status, in `route=quarantine`. Returns all non-header records.
    """
    parsed = export.parse_records(read_table(spark, data_dir, "export_records"))
    routed = export.route_records(
        parsed.filter(~F.col("record").eqNullSafe(export.HEADER))
    )
    stored = Store(spark, out_dir).write("export", routed, partition_by=["route"])
    return stored.select("record_id", "file_name", "status", *export.COLUMNS)


def clean_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    policy: CleaningPolicy = POLICY,
) -> DataFrame:
    """Build the clean apartment table from CSV export records, using `record_id` as `row_id`.

    Writes `export`, `apartments` and `cleaning_log`.
    """
    store = Store(spark, out_dir)
    valid_records = ingest_export(spark, data_dir, store.root).filter(
        F.col("status") == "ok"
    )
    return publish_clean_table(
        store, valid_records.withColumnRenamed("record_id", "row_id"), policy=policy
    )


def infer_export_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each export field's type from all its values, and report how many are non-numeric."""
    return export.infer_types(read_table(spark, data_dir, "export_records"))


def export_round_trip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the raw table as CSV files, read it back and check that the row counts match.

    Writes `raw_csv`. Returns the key, numeric and free-text columns as they were read back.
    """
    raw = read_table(spark, data_dir, "raw_listings")
    with Store(spark, out_dir).publishing("raw_csv") as path:
        write_csv(raw, path)
        reloaded = read_csv(spark, path, raw.schema)
        n_written, n_read = raw.count(), reloaded.count()
        if n_written != n_read:
            raise RuntimeError(
                f"wrote {n_written} rows to {path} but read back {n_read}"
            )
    return reloaded.select(
        "row_id",
        "estate_id",
        "scraped_at",
        "category",
        "area_text",
        "floor_text",
        "rooms",
        "price",
        "lat",
        "lng",
        "location",
        "shop_name",
        "views",
        "description",
    )
