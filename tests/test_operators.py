"""Test the generic DataFrame operators on small tables with edge cases."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from flatworth.operators.categories import (
    collapse_rare_values,
    get_frequent_values,
    get_largest_groups,
    compute_group_mode,
    with_one_hot,
)
from flatworth.operators.lookup import join_summary, build_lookup_table
from flatworth.operators.merging import get_latest_per_key, upsert_newer
from flatworth.operators.metrics import (
    check_success_criteria,
    metrics_by_decile,
    regression_metrics,
)
from flatworth.operators.neighbours import nearest_neighbours
from flatworth.operators.rules import all_violations, first_violation, count_violations
from flatworth.operators.splitting import uniform_sample, with_exact_split
from flatworth.runtime import create_local_table
from tests.support import NAN, find_plan_lines, collect_row_set


@pytest.fixture(scope="module")
def odd(spark):
    long_text = "x" * 100
    rows = [
        (1, 0.0, -0.0, "", None),
        (2, -0.0, NAN, long_text, None),
        (3, NAN, None, long_text + "y", None),
    ]
    return create_local_table(
        spark, rows, "id bigint, a double, `b.c` double, text string, nothing string"
    )


@pytest.fixture(scope="module")
def places(spark):
    return create_local_table(
        spark,
        [(name,) for name in ("b", "b", "a", "a", "A", "ə", None, None, None)],
        "place string",
    )


def test_collapses_rare_and_null_values(places):
    collapsed_df = collapse_rare_values(
        places, "folded", "place", get_frequent_values(places, "place", 2), "other"
    )
    assert collect_row_set(collapsed_df.groupBy("folded").count()) == {
        ("a", 2),
        ("b", 2),
        ("other", 5),
    }


def test_group_size_ties_are_broken_by_ascending_value(places):
    assert collect_row_set(get_largest_groups(places, "place", 3)) == {
        ("a", 2, 1),
        ("b", 2, 2),
        ("A", 1, 3),
    }
    assert collect_row_set(compute_group_mode(places, "place", [])) == {("a",)}


def test_one_hot_encodes_unseen_values_as_zeros(spark, places):
    input_df = create_local_table(
        spark, [("A",), ("ə",), ("new",), (None,)], "place string"
    )
    actual = {
        row.place: row.one_hot
        for row in with_one_hot(input_df, "place", places).collect()
    }
    assert actual == {
        "A": [1, 0, 0, 0],
        "ə": [0, 0, 0, 1],
        "new": [0] * 4,
        None: [0] * 4,
    }


def test_null_condition_is_not_a_violation(spark):
    df = create_local_table(
        spark, [(1, 5), (2, -1), (3, -2), (4, None)], "id int, x int"
    )
    rules = {
        "negative": F.col("x") < 0,
        "even": F.col("x") % 2 == 0,
        "huge": F.col("x") > 99,
    }
    actual = (
        df.orderBy("id").select(first_violation(rules), all_violations(rules)).collect()
    )
    assert actual == [
        (None, []),
        ("negative", ["negative"]),
        ("negative", ["negative", "even"]),
        (None, []),
    ]
    assert collect_row_set(count_violations(df, rules, "id")) == {
        ("negative", 2, 1, 2),
        ("even", 1, 0, 3),
        ("huge", 0, 0, None),
    }


def test_undefined_metric_fails_success_criteria(spark):
    rows = [
        ("good", 100.0, 110.0),
        ("good", 200.0, 190.0),
        ("good", 50.0, NAN),
        ("flat", 0.1, 0.1),
        ("flat", 0.1, 0.1),
    ]
    metrics_df = regression_metrics(
        create_local_table(spark, rows, "g string, y double, p double"), "y", "p", ["g"]
    )
    assert collect_row_set(metrics_df) == {
        ("good", 2, 10.0, 10.0, 0.96, 7.5, 0.0),
        ("flat", 2, 0.0, 0.0, None, 0.0, 0.0),
    }
    assert collect_row_set(
        check_success_criteria(metrics_df, ["g"]).select(
            "g", "metric", "passed", "accepted"
        )
    ) == {
        ("good", "r2", True, True),
        ("good", "mape", True, True),
        ("flat", "r2", False, False),
        ("flat", "mape", True, False),
    }


def test_equal_values_share_a_decile(spark):
    df = create_local_table(
        spark,
        [(y, 1.0) for y in (1.0, 2.0, 2.0, 2.0, 3.0, 4.0, 5.0)],
        "y double, p double",
    )
    assert collect_row_set(metrics_by_decile(df, "y", "p").select("decile", "n")) == {
        (1, 1),
        (2, 3),
        (6, 1),
        (8, 1),
        (9, 1),
    }


def test_upsert_applies_only_newer_changes(spark):
    schema = "key int, at int, value string"
    target_df = create_local_table(
        spark, [(1, 5, "old"), (2, 5, "old"), (3, 5, "old")], schema
    )
    updates_df = create_local_table(
        spark,
        [(1, 6, None), (1, 4, "late"), (2, 5, "tie"), (4, 1, "new"), (4, 1, "new")],
        schema,
    )
    assert collect_row_set(
        upsert_newer(
            target_df, get_latest_per_key(updates_df, "key", ["at"]), "key", "at"
        ).drop("previous")
    ) == {
        (1, 6, None, "updated"),
        (2, 5, "old", "stale"),
        (3, 5, "old", "untouched"),
        (4, 1, "new", "inserted"),
    }


@pytest.mark.parametrize(
    "exceeded", [None, "MAX_BROADCAST_ROWS", "MAX_BROADCAST_BYTES"]
)
def test_summary_is_broadcast_only_within_row_and_byte_limits(
    places, monkeypatch, setting, exceeded
):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    if exceeded:
        monkeypatch.setattr(f"flatworth.operators.lookup.{exceeded}", 4)
    counts_df = places.groupBy("place").count()
    joined_df = join_summary(places, build_lookup_table(counts_df), ["place"])
    assert bool(find_plan_lines(joined_df, "BroadcastHashJoin")) == (exceeded is None)
    assert collect_row_set(joined_df.distinct()) == collect_row_set(counts_df)


@pytest.mark.parametrize("n", [0, 1, 4, 1003])
def test_exact_split_has_exact_sizes(spark, n):
    n_test = -(-15 * n // 100)
    folds = {
        ("train", fold, len(rows))
        for fold, rows in enumerate(np.array_split(np.arange(n - n_test), 5))
    }
    sizes_df = (
        with_exact_split(spark.range(n), "id", 5).groupBy("split", "fold").count()
    )
    assert collect_row_set(sizes_df) == {
        row for row in folds | {("test", None, n_test)} if row[2]
    }


def test_sampling_and_splitting_are_independent_of_partitioning_and_row_order(spark):
    df = spark.range(0, 5000, 1, 1)
    reordered_df = spark.range(4999, -1, -1, 7)
    sample = collect_row_set(uniform_sample(df, "id", 1000))
    assert (
        sample
        == collect_row_set(uniform_sample(reordered_df, "id", 1000))
        != collect_row_set(uniform_sample(df, "id", 1000, seed=1))
    )
    assert np.mean(list(sample)) == pytest.approx(2500, abs=150)
    assert collect_row_set(with_exact_split(df, "id", 5)) == collect_row_set(
        with_exact_split(reordered_df, "id", 5)
    )


def test_nearest_neighbours_match_brute_force(spark, monkeypatch, many_slices):
    monkeypatch.setattr("flatworth.operators.neighbours.LEAF_SIZE", 4)
    rng = np.random.default_rng(4)

    def generate_points(n):
        """Generate points near a city, the date line and the North Pole; about a third have identical coordinates."""
        centres = np.array(
            [[40.4, 49.8], [0.0, 180.0], [0.0, -180.0], [89.9, 0.0], [89.9, 170.0]]
        )
        jittered = centres[rng.integers(0, 5, n)] + rng.uniform(-0.05, 0.05, (n, 2))
        points = pd.DataFrame(
            np.where(rng.random((n, 1)) < 1 / 3, centres[0], jittered),
            columns=["lat", "lng"],
        )
        return points.assign(group=rng.choice(["large", "small"], n, p=[0.95, 0.05]))

    candidates = generate_points(2500).reset_index(names="id")
    queries = generate_points(300).reset_index(names="asker")
    candidates.loc[:1, "group"] = queries.loc[0, "group"] = "tiny"
    queries.loc[1, "group"], queries.loc[2, "lat"], queries.loc[3, ["lat", "lng"]] = (
        "unknown",
        NAN,
        [-40.4, -130.2],
    )

    pairs = queries.dropna().merge(candidates, on="group")
    lat_x, lng_x, lat_y, lng_y = np.radians(
        pairs[["lat_x", "lng_x", "lat_y", "lng_y"]].to_numpy().T
    )
    haversine = (
        np.sin((lat_y - lat_x) / 2) ** 2
        + np.cos(lat_x) * np.cos(lat_y) * np.sin((lng_y - lng_x) / 2) ** 2
    )
    nearest = (
        pairs.assign(gap=haversine).sort_values(["gap", "id"]).groupby("asker").head(3)
    )

    result_df = nearest_neighbours(
        spark.createDataFrame(queries),
        spark.createDataFrame(candidates),
        ["group"],
        "id",
        3,
    )
    expected = set(
        zip(nearest.asker, nearest.id, nearest.groupby("asker").cumcount() + 1)
    )
    assert collect_row_set(result_df.select("asker", "id", "rank")) == expected
