"""Parse and validate records from the listing site's CSV export."""

from __future__ import annotations

from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from flatworth.functions.csv_records import (
    ends_in_quotes,
    split_file,
    split_record,
    unquote,
)
from flatworth.functions.text import (
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    strict_decimal,
    strict_integer,
    strict_utc_time,
)
from flatworth.operators.lookup import join_summary, build_lookup_table
from flatworth.operators.projection import with_columns_no_pushdown
from flatworth.operators.ranking import with_rank, with_running_total
from flatworth.runtime import checkpoint, create_local_table
from flatworth.sources.tables import SCHEMAS


class Field(NamedTuple):
    """An export field: its index in the header, target column name and data type."""

    place: int
    column: str
    type: str


# Source headers that differ from their target column names.
HEADER_TO_COLUMN = {
    "Kateqoriya": "category",
    "Sahə": "area_text",
    "Mərtəbə": "floor_text",
    "Otaq sayı": "rooms",
    "Torpaq sahəsi": "land_text",
    "Binanın növü": "building_type",
    "Təmir": "repair_state",
    "Çıxarış": "deed_state",
    "İpoteka": "mortgage_state",
}
# HEADER is for the record-level export, WIDE_HEADER for the whole-file export.
HEADER = (
    "id_x,Kateqoriya,Sahə,Mərtəbə,Otaq sayı,Təmir,Çıxarış,İpoteka,owner_title,vip,featured,price,lat,lng,location,"
    "views,description"
)
WIDE_HEADER = (
    "id_x,estate_rel_url_x,scraped_at,price,currency_x,location,card_title,result_page,card_position,thumbnail,repair,"
    "bill_of_sale,mortgage,vip,featured,products_label,hour_x,id_y,estate_id,estate_rel_url_y,description,unit_price,"
    "total_price,currency_y,owner_name,owner_title,shop_name,shop_title,address,lat,lng,views,photo_count,day_y,hour_y,"
    "estate_details_id_x,Kateqoriya,Sahə,Mərtəbə,Otaq sayı,Torpaq sahəsi,Binanın növü,Təmir,Çıxarış,İpoteka,deal_type,"
    "language,http_status,crawler,estate_details_id_y,estate_rel_url"
)
# Tokens that represent null in the export.
MISSING_TOKENS = ("", "NA", "N/A", "null", "NaN")

# Types of the source columns, i.e. every raw column except `row_id`.
RAW_TYPES = dict(
    declaration.split() for declaration in SCHEMAS["raw_listings"].split(",")[1:]
)
PARSERS = {
    "bigint": strict_integer,
    "double": strict_decimal,
    "timestamp": strict_utc_time,
}
STATUSES = ("header", "ok", "malformed", "bad_number")


def parse_header(header: str) -> list[Field]:
    """Return the header fields that map to a column of the raw table."""
    columns = (HEADER_TO_COLUMN.get(name, name) for name in header.split(","))
    return [
        Field(index, column, RAW_TYPES[column])
        for index, column in enumerate(columns)
        if column in RAW_TYPES
    ]


COLUMNS = tuple(field.column for field in parse_header(HEADER))


def read_folder_records(spark: SparkSession, directory: str, header: str) -> DataFrame:
    """Read a directory's non-empty `*.csv` files into records, like `split_file_records`.

    `file_id` is assigned in file name order. Files are read line by line in input splits, so no task
    holds more of a file than one split or one record.
    """
    lines = _with_record_starts(_read_lines(spark, directory))
    text = F.array_join(
        F.sort_array(F.collect_list(F.struct("place", "line")))["line"], "\n"
    )
    last_line = F.max_by(F.struct("ends_open", "has_break"), "place")
    assembled = lines.groupBy("file_name", "start").agg(
        text.alias("text"), last_line.alias("last")
    )
    record = (
        F.when(~F.col("last.has_break"), F.col("text"))
        .when(F.col("last.ends_open"), F.concat("text", F.lit("\n")))
        .otherwise(F.regexp_replace("text", r"\r\z", ""))
    )
    records = assembled.select("file_name", "start", record.alias("record")).filter(
        ~F.col("record").isin("", header)
    )

    file_names = spark.read.load(
        directory, "binaryFile", pathGlobFilter="*.csv"
    ).select("_metadata.file_name")
    ranked = with_running_total(records, "before", F.lit(1), ["file_name", "start"])
    offsets = ranked.groupBy("file_name").agg(F.min("before").alias("first"))
    files = build_lookup_table(
        with_rank(file_names, "file_id", ["file_name"]).join(offsets, "file_name")
    )
    id_exprs = "before - first + 1 AS record_no", "before + 1 AS row_id"
    return ranked.join(files, "file_name").selectExpr(
        "bigint(file_id)", "file_name", "record", *id_exprs
    )


def split_file_records(files: DataFrame, header: str) -> DataFrame:
    """Split files into one row per non-header `record`, with a 1-based per-file `record_no` and global `row_id`.

    Each file is a single column value, so one task splits it. The records are then
    repartitioned so that a large file does not skew the parsing stage.
    """
    exploded = F.posexplode(F.array_remove(split_file(F.col("content")), header)).alias(
        "place", "record"
    )
    records = checkpoint(
        files.select("file_id", "file_name", exploded).repartition("file_id", "place")
    )
    record_counts = records.groupBy("file_id").count()
    offsets = build_lookup_table(
        with_running_total(record_counts, "before", F.col("count"), ["file_id"])
    )
    id_exprs = "place + 1L AS record_no", "before + place + 1 AS row_id"
    return join_summary(records, offsets, ["file_id"]).selectExpr(
        "file_id", "file_name", "record", *id_exprs
    )


def parse_records(records: DataFrame, header: str = HEADER) -> DataFrame:
    """Parse the CSV `record` column of a batch or stream, adding `status` and the header's typed columns.

    The status is 'header', 'malformed' (invalid quoting or wrong field count), 'bad_number' (invalid
    number or timestamp) or 'ok'. The typed columns are null unless the status is 'ok'.
    """
    texts = {field: F.get("_texts", field.place) for field in parse_header(header)}
    parsed = {
        field: PARSERS[field.type](text)
        for field, text in texts.items()
        if field.type != "string"
    }
    parse_errors = (
        texts[field].isNotNull() & F.col(field.column).isNull() for field in parsed
    )
    status = (
        F.when(F.col("record") == header, "header")
        .when(F.col("_texts").isNull(), "malformed")
        .when(reduce(or_, parse_errors, F.lit(False)), "bad_number")
        .otherwise("ok")
    )
    typed = with_columns_no_pushdown(
        _with_field_texts(records, header),
        {f.column: value for f, value in (texts | parsed).items()},
    )
    masked_columns = (
        F.when(F.col("status") == "ok", F.col(field.column)).alias(field.column)
        for field in texts
    )
    return typed.withColumn("status", status).select(
        *records.columns, "status", *masked_columns
    )


def route_records(parsed: DataFrame) -> DataFrame:
    """Add `route`: 'listings' for valid records, 'quarantine' for invalid ones and 'headers' for header rows.

    Partitioning the output by `route` writes the typed table and the quarantine in one pass, which
    keeps them consistent. Only quarantined records retain their raw text.
    """
    status = F.col("status")
    route = (
        F.when(status == "ok", "listings")
        .when(status == "header", "headers")
        .otherwise("quarantine")
    )
    return parsed.withColumns(
        {"route": route, "record": F.when(route == "quarantine", F.col("record"))}
    )


def infer_types(records: DataFrame) -> DataFrame:
    """Count each field's missing, integer, decimal and text values, and infer a type that fits them all."""
    text = F.col("col")
    kind = (
        F.when(text.isNull(), "n_missing")
        .when(text.rlike(INTEGER_PATTERN), "n_integer")
        .when(text.rlike(DECIMAL_PATTERN), "n_decimal")
        .otherwise("n_text")
    )
    count_columns = ["n_missing", "n_integer", "n_decimal", "n_text"]
    counts = (
        _with_field_texts(records.filter(F.col("record") != HEADER), HEADER)
        .select(F.posexplode("_texts"))
        .select((F.col("pos") + 1).alias("position"), kind.alias("kind"))
        .groupBy("position")
        .pivot("kind", count_columns)
        .count()
    )
    fields = create_local_table(
        records.sparkSession,
        enumerate(HEADER.split(","), 1),
        "position int, field string",
    )
    inferred_type = (
        F.when(F.col("n_text") > 0, "string")
        .when(F.col("n_decimal") > 0, "double")
        .when(F.col("n_integer") > 0, "bigint")
        .otherwise("string")
    )
    return (
        fields.join(counts, "position", "left")
        .fillna(0, count_columns)
        .withColumn("inferred_type", inferred_type)
    )


def _read_lines(spark: SparkSession, directory: str) -> DataFrame:
    """Read each `line` with its file, input `split`, sort key (`place`) and ending quote state.

    Whether a line ends inside a quoted field depends on its starting state, so both cases are computed:
    `if_closed` and `if_open`. The reader strips line feeds and any byte order mark (BOM).
    """
    lines = spark.read.text(directory, lineSep="\n", pathGlobFilter="*.csv").select(
        "_metadata.file_name",
        "_metadata.file_size",
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("number"),
        F.col("value").alias("line"),
        ends_in_quotes(F.col("value"), False).alias("if_closed"),
        ends_in_quotes(F.col("value"), True).alias("if_open"),
    )
    return checkpoint(lines).withColumn("place", F.array("split", "number"))


def _with_record_starts(lines: DataFrame) -> DataFrame:
    """Add each line's record boundary (`start`), quote state (`ends_open`) and trailing newline flag (`has_break`).

    Each split is evaluated for both possible starting quote states. The actual state is then resolved
    from one summary row per split.
    """
    keys = ["file_name", "split"]
    running_frame = (Window.unboundedPreceding, Window.currentRow)
    split_window = Window.partitionBy(*keys).orderBy("number")
    file_window = Window.partitionBy("file_name").orderBy("split")
    lines = _accumulate_quote_state(lines, split_window.rowsBetween(*running_frame))
    splits = lines.groupBy(keys).agg(
        *(F.max_by(name, "number").alias(name) for name in ("if_closed", "if_open")),
        *(
            F.max(F.when(~F.col(name), F.col("place"))).alias(f"end_{name}")
            for name in ("if_closed", "if_open")
        ),
        F.max("place").alias("last_place"),
        F.sum(F.octet_length("line") + 1).alias("n_bytes"),
    )
    splits = _accumulate_quote_state(splits, file_window.rowsBetween(*running_frame))
    splits = splits.withColumn(
        "starts_open", F.lag("if_closed", 1, False).over(file_window)
    )

    def select_by_start_state(prefix: str) -> Column:
        return F.when(F.col("starts_open"), F.col(f"{prefix}if_open")).otherwise(
            F.col(f"{prefix}if_closed")
        )

    preceding_frame = (Window.unboundedPreceding, -1)
    full_file_window = Window.partitionBy("file_name")
    split_states = splits.select(
        *keys,
        "starts_open",
        F.max(select_by_start_state("end_"))
        .over(file_window.rowsBetween(*preceding_frame))
        .alias("earlier_end"),
        F.max("last_place").over(full_file_window).alias("last_place"),
        F.sum("n_bytes").over(full_file_window).alias("n_bytes"),
    )
    lines = lines.join(build_lookup_table(split_states), keys).withColumn(
        "ends_open", select_by_start_state("")
    )
    # A record starts after the previous record's last line. Null marks the start of a file and sorts first.
    previous_end = F.max(F.when(~F.col("ends_open"), F.col("place"))).over(
        split_window.rowsBetween(*preceding_frame)
    )
    # If every line ends in a line feed, `n_bytes` equals the file size, excluding an optional 3-byte BOM.
    has_break = (F.col("place") != F.col("last_place")) | (
        F.col("file_size") - F.col("n_bytes")
    ).isin(0, 3)
    return lines.withColumns(
        {"start": F.coalesce(previous_end, "earlier_end"), "has_break": has_break}
    )


def _accumulate_quote_state(df: DataFrame, window: WindowSpec) -> DataFrame:
    """Replace the per-row `if_closed` and `if_open` transitions with the cumulative quote state over `window`.

    Each row preserves, toggles or overwrites the state, so the result depends only on the last
    overwrite and the number of toggles since.
    """
    if_closed = F.col("if_closed")
    if_open = F.col("if_open")
    flipped = F.col("flipped")
    df = df.withColumn(
        "flipped", F.count_if(if_closed & ~if_open).over(window) % 2 == 1
    )
    df = df.withColumn(
        "set",
        F.last(F.when(if_closed == if_open, if_open != flipped), True).over(window),
    )
    states = {
        "if_closed": F.coalesce("set", F.lit(False)),
        "if_open": F.coalesce("set", F.lit(True)),
    }
    return df.withColumns(
        {name: state != flipped for name, state in states.items()}
    ).drop("flipped", "set")


def _with_field_texts(records: DataFrame, header: str) -> DataFrame:
    """Add `_texts`, an array of unquoted fields with nulls for missing values. Malformed records get a null array."""

    def parse_field(field: Column) -> Column:
        is_missing = field.isin(
            *MISSING_TOKENS, *(f'"{token}"' for token in MISSING_TOKENS)
        )
        return F.when(~is_missing, unquote(field))

    fields = split_record(F.col("record"), len(header.split(",")))
    return with_columns_no_pushdown(
        records, {"_texts": F.transform(fields, parse_field)}
    )
