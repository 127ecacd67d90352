"""Streaming jobs that ingest export records, clean raw listings and upsert crawled cards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flatworth.functions.missing import nan_to_null
from flatworth.listings.cleaning import POLICY, PriceLimits, to_apartments
from flatworth.listings.parsing import parse_listings
from flatworth.operators.categories import get_frequent_values
from flatworth.operators.merging import get_latest_per_key
from flatworth.operators.rules import filter_valid_rows
from flatworth.runtime import checkpoint
from flatworth.sources import export
from flatworth.sources.store import Store
from flatworth.sources.tables import SCHEMAS, read_table, stream_table
from flatworth.streaming.running import (
    read_append_table,
    read_latest_snapshot,
    start,
    start_append_stream,
)

EXPORT_STREAM = "export_stream"
CLEAN_STREAM = "clean_stream"
LATEST_CARDS = "latest_cards"
LATEST_CARDS_SCHEMA = """
    estate_id bigint, card_id bigint, scraped_at timestamp, price double, location string,
    first_seen timestamp, price_min double, price_max double
"""
CARD_PARTS = 32


def start_export_ingest(
    records: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Route export records to the typed table or the quarantine, two partitions of `export_stream`."""
    return start_append_stream(
        _parse_and_route(records),
        store,
        EXPORT_STREAM,
        interval,
        partition_by=("route",),
    )


def stream_ingest_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest the available export records and return status counts and the price total per file."""
    store = Store(spark, out_dir)
    records = stream_table(spark, data_dir, "export_records")
    start_export_ingest(records, store).awaitTermination()
    counts = [
        F.count_if(F.col("status") == status).alias(f"n_{status}")
        for status in export.STATUSES
    ]
    ingested = read_append_table(store, EXPORT_STREAM, _parse_and_route(records).schema)
    return ingested.groupBy("file_name").agg(
        *counts, F.coalesce(F.sum("price"), F.lit(0.0)).alias("price_sum")
    )


def start_cleaning(
    raw: DataFrame, apartments: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Append cleaned rows to `clean_stream`, using fixed price limits and districts from `apartments`.

    Each row is processed independently of other streamed rows, so the query is stateless.
    """
    valid = filter_valid_rows(
        POLICY.plausible(parse_listings(raw)), PriceLimits.spanning(apartments).rules()
    )
    return start_append_stream(
        to_apartments(valid, get_frequent_values(apartments, "district")),
        store,
        CLEAN_STREAM,
        interval,
    )


def stream_clean_listings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean the available raw listings using limits from the existing `apartments` table."""
    store = Store(spark, out_dir)
    raw = stream_table(spark, data_dir, "raw_listings")
    start_cleaning(
        raw, read_table(spark, data_dir, "apartments"), store
    ).awaitTermination()
    return read_append_table(store, CLEAN_STREAM, SCHEMAS["apartments"])


def upsert_cards(store: Store, cards: DataFrame, parts: int = CARD_PARTS) -> None:
    """Upsert a batch of cards into `latest_cards`, keeping one row per listing.

    The table is hash-partitioned by `estate_id`, and only affected partitions are merged and overwritten.
    The partition count, `parts`, must not change for an existing table. Every column is a min or max
    aggregate, so the upsert is idempotent under full or partial batch replay.
    """
    observations = nan_to_null(
        cards.select("estate_id", "card_id", "scraped_at", "price", "location")
    )
    initial_stats = {
        "first_seen": F.col("scraped_at"),
        "price_min": F.col("price"),
        "price_max": F.col("price"),
    }
    updates = checkpoint(
        _get_latest_per_listing(observations.withColumns(initial_stats))
    )
    partition_expr = F.pmod(F.xxhash64("estate_id"), parts)
    if affected_partitions := [
        row[0] for row in updates.select(partition_expr).distinct().collect()
    ]:
        existing = store.read_parts(
            LATEST_CARDS, LATEST_CARDS_SCHEMA, affected_partitions
        )
        store.replace_parts(
            LATEST_CARDS,
            _get_latest_per_listing(updates.unionByName(existing)),
            partition_expr,
        )
        store.drop_own_versions(LATEST_CARDS, keep=2)


def latest_cards(store: Store) -> DataFrame:
    """Return each listing's latest card, first-seen timestamp, and minimum and maximum price."""
    return read_latest_snapshot(store, LATEST_CARDS, LATEST_CARDS_SCHEMA)


def start_card_tracking(
    cards: DataFrame, store: Store, interval: str | None = None, parts: int = CARD_PARTS
) -> StreamingQuery:
    """Upsert each micro-batch into `latest_cards`. The table is the only state, and late data is never dropped."""
    writer = cards.writeStream.foreachBatch(
        lambda batch_df, _: upsert_cards(store, batch_df, parts)
    )
    return start(writer, store, LATEST_CARDS, interval)


def stream_latest_cards(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Process the available crawled cards and return each listing's current price and location."""
    store = Store(spark, out_dir)
    start_card_tracking(
        stream_table(spark, data_dir, "crawl_cards"), store
    ).awaitTermination()
    return latest_cards(store)


def _parse_and_route(records: DataFrame) -> DataFrame:
    return export.route_records(export.parse_records(records))


def _get_latest_per_listing(df: DataFrame) -> DataFrame:
    aggregations = {"first_seen": F.min, "price_min": F.min, "price_max": F.max}
    return get_latest_per_key(
        df,
        "estate_id",
        ["scraped_at", "card_id"],
        *(agg_fn(name).alias(name) for name, agg_fn in aggregations.items()),
    )
