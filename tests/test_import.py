"""Tests for importing CSV files into the raw table. All listings and malformed records are synthetic."""

import csv
import io
import random

import pytest

from flatworth.plans.ingest import import_csv
from flatworth.runtime import create_local_table
from flatworth.sources.export import (
    WIDE_HEADER,
    _read_lines,
    split_file_records,
    read_folder_records,
)
from flatworth.sources.tables import read_table
from flatworth.streaming.listings import stream_clean_listings
from tests.support import (
    append_parquet_file,
    build_arrow_table,
    read_arrow,
    read_pandas,
    collect_row_set,
)

HEADER = "price,Sahə,views,description,seen.at,scraped_at"
VALID_RECORD = '95000,60 m²,250,"two\r\n\n""lines"",\\",noon,2026-01-31 09:05:00'
INVALID_RECORDS = {
    "1,2": "malformed",
    "1,,,,,,": "malformed",
    "1;a;2;b;c;": "malformed",
    '1,,,5" pipe,,': "malformed",
    '1,,,"a"b",,': "malformed",
    "1,,,a\rb,,": "malformed",
    "ask,,,,,": "bad_number",
    ",,,,,2026-02-30 09:05:00": "bad_number",
    ",,,,,2026-01-31 23:59:60": "bad_number",
    '1,,,"broken off\nhere\n': "malformed",
}
FILE_CONTENTS = [
    f"\ufeff{HEADER}\r\n{VALID_RECORD}\r\n\r\n{HEADER}\nNA,,N/A,,?,null",
    "\n",
    HEADER,
    "\n".join([HEADER, VALID_RECORD, *INVALID_RECORDS]),
    "",
]


@pytest.mark.parametrize("source", ["folder", "table"])
def test_import_casts_types_assigns_ids_and_quarantines_invalid_records(
    spark, tmp_path, store, source
):
    files = [
        {"file_id": n, "file_name": f"{n}.csv", "content": content}
        for n, content in enumerate(FILE_CONTENTS, 1)
    ]
    if source == "table":
        append_parquet_file(
            tmp_path,
            "export_files",
            build_arrow_table(
                "export_files", [*files, {"file_id": 0, "file_name": "lost"}]
            ),
        )
    else:
        for file in [*files, {"file_name": "notes.txt", "content": "not a table"}]:
            (tmp_path / file["file_name"]).write_bytes(file["content"].encode())

    result_df = import_csv(spark, str(tmp_path), store.root, HEADER).select(
        "row_id", "file_id", "record_no", "status"
    )
    statuses = [
        (1, 1, "ok"),
        (1, 2, "ok"),
        *((4, *entry) for entry in enumerate(["ok", *INVALID_RECORDS.values()], 1)),
    ]
    assert collect_row_set(result_df) == {
        (row_id, *entry) for row_id, entry in enumerate(statuses, 1)
    }
    assert collect_row_set(store.read("import_quarantine")) == {
        ("4.csv", n, *entry) for n, entry in enumerate(INVALID_RECORDS.items(), 2)
    }
    columns = "row_id", "price", "area_text", "description", "bigint(scraped_at)", "lat"
    raw_df = store.read("raw_listings").selectExpr(*columns)
    expected_values = 95000.0, "60 m²", 'two\r\n\n"lines",\\', 1_769_850_300, None
    assert collect_row_set(raw_df) == {
        (1, *expected_values),
        (2, *[None] * 5),
        (3, *expected_values),
    }


def test_split_reads_match_whole_file_reads(spark, tmp_path, setting):
    rng = random.Random(1)
    tokens = [*'"",,\n\n\raə', "\r\n", ',"', "text"]
    contents = [
        "\ufeff" * (n % 2) + "".join(rng.choices(tokens, k=rng.choice([8, 900])))
        for n in range(40)
    ]
    contents += [
        f'{HEADER}\n1,"{"long\n" * 1000}",2\n3\r',
        '\ufeff"open\r\n\n',
        '"open',
    ]
    files = [(n, f"{n:02}.csv", content) for n, content in enumerate(contents, 1)]
    for _, name, content in files:
        (tmp_path / name).write_bytes(content.encode())
    expected_df = split_file_records(
        create_local_table(
            spark, files, "file_id bigint, file_name string, content string"
        ),
        HEADER,
    )

    setting("spark.sql.files.maxPartitionBytes", "1000")
    setting("spark.sql.files.openCostInBytes", "1")
    assert collect_row_set(
        read_folder_records(spark, str(tmp_path), HEADER)
    ) == collect_row_set(expected_df)
    assert (
        _read_lines(spark, str(tmp_path))
        .where("file_name = '41.csv'")
        .select("split")
        .distinct()
        .count()
        >= 5
    )


def test_wide_export_matches_csv_module_and_can_be_streamed(spark, small_dir, store):
    imported = (
        import_csv(spark, small_dir, store.root).where("status = 'ok'").toPandas()
    )
    buffers = (
        io.StringIO(content or "", newline="")
        for content in read_pandas(small_dir, "export_files").content
    )
    csv_rows = [
        row
        for buffer in buffers
        for row in csv.DictReader(buffer, WIDE_HEADER.split(","))
    ]
    with_description = imported.dropna(subset=["estate_rel_url", "description"])
    expected_pairs = {(row["estate_rel_url"], row["description"]) for row in csv_rows}
    assert (
        set(zip(with_description.estate_rel_url, with_description.description))
        <= expected_pairs
    )
    assert len(imported) > 0.8 * len(csv_rows)

    assert (
        store.read("raw_listings").dtypes
        == read_table(spark, small_dir, "raw_listings").dtypes
    )
    append_parquet_file(store.root, "apartments", read_arrow(small_dir, "apartments"))
    assert stream_clean_listings(spark, store.root).count() > len(imported) / 2
