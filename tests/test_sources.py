"""Tests for the output store, CSV I/O and export ingestion. All listings and malformed records are synthetic."""

from datetime import UTC, datetime
from pathlib import Path
from unittest.mock import Mock

import pytest

from flatworth.plans.ingest import ingest_export
from flatworth.runtime import create_local_table, get_scratch_root
from flatworth.sources import export
from flatworth.sources.csv_files import read_csv, write_csv
from flatworth.sources.store import MissingOutputError, Store
from flatworth.sources.tables import SchemaError, read_table, require_columns
from tests.support import NAN, append_parquet_file, build_arrow_table, collect_row_set


def record(**fields):
    return ",".join(fields.get(column, "") for column in export.COLUMNS)


def test_failed_write_leaves_previous_version_readable(spark, store):
    store.write("numbers", spark.range(3))
    with pytest.raises(KeyboardInterrupt), store.publishing("numbers") as path:
        spark.range(100).write.parquet(path)
        raise KeyboardInterrupt
    assert store.read("numbers").count() == 3

    store.write("numbers", store.read("numbers").filter("id > 0"))
    assert collect_row_set(read_table(spark, store.root, "numbers")) == {(1,), (2,)}
    assert len(store.superseded("numbers")) == 2


def test_read_raises_without_committed_version(store):
    Path(store.root, "numbers", "notes").mkdir(parents=True)
    with pytest.raises(MissingOutputError):
        store.read("numbers")


def test_drop_own_versions_preserves_versions_from_other_writers(spark, store):
    for writer in (Store(spark, store.root), store, store, store):
        with writer.publishing("mark"):
            pass
    oldest_version = store.superseded("mark")[-1]
    store.drop_own_versions("mark", keep=1)
    assert store.superseded("mark") == [oldest_version]


def test_new_version_becomes_current_despite_clock_skew(store):
    future_version_dir = Path(store.root, "mark", "29990101T000000.000000")
    future_version_dir.mkdir(parents=True)
    (future_version_dir / "_COMPLETE").touch()
    with store.publishing("mark") as path:
        pass
    assert store.path("mark") == path != str(future_version_dir)


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock(conf={})
    (
        mock_spark.sparkContext.master,
        mock_spark.sparkContext.getCheckpointDir.return_value,
    ) = ("yarn", None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(mock_spark)
    mock_spark.conf["spark.checkpoint.dir"] = "hdfs:///shared"
    get_scratch_root(mock_spark)
    mock_spark.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_require_columns_reports_all_schema_mismatches(spark):
    with pytest.raises(
        SchemaError,
        match="id should be string but is bigint; price should be double but is absent",
    ):
        require_columns(spark.range(1), "id string, price double")


def test_csv_round_trip_handles_edge_case_values(spark, tmp_path):
    texts = [
        '"',
        '""a,b""',
        "back\\",
        '\\"',
        "a\nb",
        "a\rb",
        "\r\n",
        " padded ",
        "\u00a0🏠",
        "e\u0301",
        "NA",
        "#x",
    ]
    timestamp = datetime(2025, 3, 9, 10, 30, 0, 123_456, UTC)
    rows = [(text, 0.1 + i / 3, timestamp) for i, text in enumerate(texts)]
    df = create_local_table(
        spark, [*rows, ("", NAN, None)], "text string, number double, at timestamp"
    )
    write_csv(df, str(tmp_path / "csv"))
    actual_rows = (
        read_csv(spark, str(tmp_path / "csv"), df.schema).toArrow().to_pylist()
    )
    assert {tuple(row.values()) for row in actual_rows} == {*rows, (None, None, None)}


def test_export_records_are_parsed_or_quarantined(spark, tmp_path, store):
    status_by_record = {
        record(
            id_x="-7",
            price='"1.5"',
            rooms='"NA"',
            vip="null",
            location=" NA",
            description='"a,""b""\n"',
        ): "ok",
        record(): "ok",
        record(id_x="1", views=str(2**63)): "bad_number",
        record(id_x="1", price="1e5"): "bad_number",
        record(id_x="x", description='a"b'): "malformed",
        record(id_x="1") + ",": "malformed",
        None: "malformed",
    }
    rows = [
        {"record_id": i, "file_name": "f", "record": text}
        for i, text in enumerate([*status_by_record, export.HEADER])
    ]
    append_parquet_file(
        tmp_path, "export_records", build_arrow_table("export_records", rows)
    )

    for _ in range(2):
        actual_rows = (
            ingest_export(spark, str(tmp_path), store.root)
            .orderBy("record_id")
            .collect()
        )
    assert [row.status for row in actual_rows] == list(status_by_record.values())
    non_null_fields = [
        {name: row[name] for name in export.COLUMNS if row[name] is not None}
        for row in actual_rows
    ]
    assert non_null_fields == [
        {"id_x": -7, "price": 1.5, "location": " NA", "description": 'a,"b"\n'},
        *[{}] * 6,
    ]
    quarantine_df = (
        store.read("export").filter("route = 'quarantine'").select("record", "status")
    )
    assert collect_row_set(quarantine_df) == {
        item for item in status_by_record.items() if item[1] != "ok"
    }
