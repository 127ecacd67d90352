"""Tests that streaming results match batch results despite out-of-order data, restarts and replays."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from flatworth.plans.scoring import score_new_listings
from flatworth.streaming import estimates, listings
from tests.support import (
    TABLES_WITH_REDELIVERIES,
    append_parquet_file,
    assert_same_rows,
    read_arrow,
    run_sql,
    read_reference_sql,
)

SOURCES = {
    listings.stream_ingest_export: "export_records",
    listings.stream_clean_listings: "raw_listings",
    listings.stream_latest_cards: "crawl_cards",
    estimates.stream_error_monitor: "estimate_log",
}


def run_with_simulated_crash(job, spark, source_dir, data_dir, store, table_name):
    """Process the table's second half first, then delete the checkpoint commits to force a replay on restart."""
    table = read_arrow(source_dir, table_name)
    first_half, second_half = (
        table.take(indices) for indices in np.array_split(np.arange(len(table)), 2)
    )
    append_parquet_file(data_dir, table_name, second_half)
    job(spark, str(data_dir), store.root)

    commit_files = list(Path(store.root).glob("_progress/*/commits/*"))
    assert commit_files
    for commit_file in commit_files:
        commit_file.unlink()
    append_parquet_file(
        data_dir,
        table_name,
        (
            pa.concat_tables([first_half, second_half[:20]])
            if table_name in TABLES_WITH_REDELIVERIES
            else first_half
        ),
    )
    job(spark, str(data_dir), store.root)
    return job(spark, str(data_dir), store.root)


@pytest.mark.parametrize("job", SOURCES)
def test_restarted_stream_matches_reference_sql(spark, small_dir, tmp_path, store, job):
    append_parquet_file(tmp_path, "apartments", read_arrow(small_dir, "apartments"))
    result_df = run_with_simulated_crash(
        job, spark, small_dir, tmp_path, store, SOURCES[job]
    )
    assert_same_rows(result_df.toArrow(), run_sql(read_reference_sql(job), small_dir))
