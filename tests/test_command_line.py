"""Tests for running jobs from the command line."""

import pytest

from flatworth.__main__ import build_parser, main
from flatworth.jobs import discover_jobs
from flatworth.plans.preparation import load_train_test
from flatworth.sources.csv_files import read_csv
from tests.support import find_plan_lines, collect_row_set


def test_jobs_chain_through_output_directory(
    spark, small_dir, store, monkeypatch, capsys
):
    monkeypatch.setattr("flatworth.__main__.build_session", lambda master: spark)
    main(["clean_apartments", "--data-dir", small_dir, "--out-dir", store.root])
    main(["split_train_test", "--data-dir", store.root, "--out-dir", store.root])
    main(
        [
            "ridge_coefficients",
            "--data-dir",
            store.root,
            "--out-dir",
            store.root,
            "--csv",
        ]
    )
    assert "intercept" in capsys.readouterr().out

    result_df = store.read("results/ridge_coefficients")
    assert collect_row_set(
        read_csv(spark, store.path("csv/ridge_coefficients"), result_df.schema)
    ) == collect_row_set(result_df)
    train_df, _ = load_train_test(spark, store.root)
    assert "= train" in find_plan_lines(train_df, "PartitionFilters")[0]


def test_help_lists_every_job():
    help_text = build_parser().format_help()
    assert all(name in help_text for name in discover_jobs())


def test_csv_flag_requires_out_dir():
    with pytest.raises(SystemExit):
        main(["cleaning_funnel", "--data-dir", "anywhere", "--csv"])
