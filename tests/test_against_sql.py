"""Check that every job with a reference SQL query matches DuckDB's result on the same tables."""

from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from flatworth.jobs import discover_jobs
from flatworth.sources.tables import SCHEMAS
from tests.support import (
    NAN,
    TABLES_WITH_REDELIVERIES,
    append_parquet_file,
    assert_same_rows,
    read_arrow,
    run_sql,
    read_reference_sql,
)

JOBS_WITH_SQL = {
    name: job for name, job in discover_jobs().items() if read_reference_sql(job)
}

NON_NULL_COLUMNS = {"file_name", "requested_at", "served_at", "model_version"}
NON_NULL_COLUMNS_BY_TABLE = {
    "crawl_cards": {"estate_id", "scraped_at"},
    "crawl_details": {"scraped_at"},
}
SKEWED_COLUMNS = {
    "district",
    "location",
    "estate_id",
    "model_version",
    "rooms",
    "lat",
    "lng",
    "price",
}


def inject_dirty_data(name, table, rng):
    """Inject synthetic key skew (a third of the rows), missing values and duplicate rows."""
    if name in TABLES_WITH_REDELIVERIES:
        # Rows with the same id must be exact copies, so deduplicate first and add duplicates after changing values.
        table = table.take(np.unique(table[0], return_index=True)[1])
    skew_mask = pa.array(rng.random(len(table)) < 1 / 3)
    for index, field in list(enumerate(table.schema))[1:]:
        values = table[field.name]
        if field.name in SKEWED_COLUMNS:
            values = pc.if_else(skew_mask, values.drop_null()[0], values)
        is_nullable = (
            field.name
            not in NON_NULL_COLUMNS | NON_NULL_COLUMNS_BY_TABLE.get(name, set())
        )
        if is_nullable and (name != "apartments" or field.name == "views"):
            for missing_value in (
                None,
                {"double": NAN, "string": ""}.get(str(field.type)),
            ):
                values = pc.if_else(
                    pa.array(rng.random(len(table)) < 0.02),
                    pa.scalar(missing_value, field.type),
                    values,
                )
        table = table.set_column(index, field, values)
    duplicate_indices = rng.integers(
        0,
        len(table),
        (
            len(table) // 5
            if name in {*TABLES_WITH_REDELIVERIES, "crawl_attributes"}
            else 0
        ),
    )
    return table.take(
        rng.permutation(np.append(np.arange(len(table)), duplicate_indices))
    )


@pytest.fixture(scope="module")
def rough_dir(medium_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("rough")
    rng = np.random.default_rng(7)
    for name in SCHEMAS:
        table = inject_dirty_data(name, read_arrow(medium_dir, name), rng)
        for row_indices in np.array_split(np.arange(len(table)), 3):
            append_parquet_file(output_dir, name, table.take(row_indices))
    return str(output_dir)


@pytest.fixture(scope="module", params=["medium_dir", "rough_dir"])
def data_dir(spark, request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(spark, data_dir, request):
    """Yield a future for each selected job. Jobs run concurrently because a single job leaves most cores idle."""
    selected = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    }
    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(
            lambda job: job(spark, data_dir).toArrow(), JOBS_WITH_SQL[name]
        )
        for name in sorted(selected)
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", sorted(JOBS_WITH_SQL))
def test_job_matches_reference_sql(results, data_dir, name):
    expected = run_sql(read_reference_sql(JOBS_WITH_SQL[name]), data_dir)
    assert expected.num_rows > 0
    assert_same_rows(results[name].result(), expected)
