"""Test how jobs scan their inputs and handle empty tables."""

import pytest

from flatworth.plans import audit, cleaning, market, monitoring, preparation, training
from flatworth.sources.tables import SCHEMAS, read_table
from tests.support import append_parquet_file, build_arrow_table, find_plan_lines


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for name in SCHEMAS:
        append_parquet_file(data_dir, name, build_arrow_table(name, []))
    return str(data_dir)


def count_scans(spark, data_dir, monkeypatch, job, module):
    """Return how many times `job` scans the single input table loaded through `module`."""
    rows_read = spark.sparkContext.accumulator(0)
    row_counts = []

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    def read_table_with_counter(*args):
        df = read_table(*args)
        row_counts.append(df.count())
        return df.mapInArrow(count_rows, df.schema)

    monkeypatch.setattr(f"{module}.read_table", read_table_with_counter)
    job(spark, data_dir).collect()
    [row_count] = row_counts
    return rows_read.value / row_count


def test_category_filter_is_pushed_down_and_description_is_pruned(spark, small_dir):
    counts_df = cleaning.rule_violation_counts(spark, small_dir)
    assert "In(category" in find_plan_lines(counts_df, "PushedFilters")[0]
    assert "description" not in find_plan_lines(counts_df, "ReadSchema")[0]


def test_text_parsing_appears_once_in_query_plan(spark, small_dir):
    assert (
        len(
            find_plan_lines(
                cleaning.approx_outlier_trim(spark, small_dir), "regexp_extract"
            )
        )
        == 1
    )


@pytest.mark.parametrize(
    "job",
    [
        audit.missingness_profile,
        audit.discover_duplicate_columns,
        audit.distinct_value_counts,
    ],
)
def test_all_column_audits_scan_table_once(spark, small_dir, job):
    assert len(find_plan_lines(job(spark, small_dir), "ReadSchema")) == 1


@pytest.mark.parametrize(
    "job",
    [
        audit.raw_price_quantiles,
        market.price_map_grid,
        monitoring.actual_vs_predicted,
        monitoring.estimate_price_bands,
        monitoring.residual_histogram,
    ],
)
def test_multi_pass_reports_scan_input_once(spark, small_dir, monkeypatch, job):
    assert count_scans(spark, small_dir, monkeypatch, job, job.__module__) == 1


@pytest.mark.parametrize(
    ("job", "scans"),
    [(training.ridge_coefficients, 1), (training.ridge_cross_validation, 2)],
)
def test_ridge_standardizes_without_extra_scan(
    spark, small_dir, monkeypatch, job, scans
):
    # This table is a single batch, so reading a few rows for centring would count as a full scan.
    monkeypatch.setattr("flatworth.ml.ridge.CENTRE_ROWS", 0)
    assert (
        count_scans(spark, small_dir, monkeypatch, job, preparation.__name__) == scans
    )
