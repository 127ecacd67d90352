"""Helpers for building input tables and comparing results."""

import hashlib
import io
import math
from contextlib import redirect_stdout
from importlib import import_module
from importlib.util import find_spec
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flatworth.listings.terms import FLAGS
from flatworth.ml.boosting.trees import Boosting
from flatworth.ml.learners import Forest, Tree
from flatworth.ml.recipe import Recipe
from flatworth.ml.search import SearchSpace
from flatworth.ml.support_vectors import SupportVectors
from flatworth.sources.tables import SCHEMAS

NAN = float("nan")
TABLES_WITH_REDELIVERIES = {"valuation_requests", "estimate_log", "crawl_cards"}

# Synthetic apartment record for tests.
APARTMENT = {
    "area_m2": 80,
    "rooms": 3,
    "floor": 4,
    "total_floors": 12,
    "lat": 40.41,
    "lng": 49.87,
    "district": "Centre",
    "views": 250,
    **dict.fromkeys(FLAGS, 1),
}

# Tiny models for testing job logic. Accuracy is tested with the production settings.
TINY_RECIPE = Recipe(
    tree=Tree(max_depth=3),
    forest=Forest(trees=3, max_depth=3),
    boosting=Boosting(rounds=3, max_depth=2),
    search=SearchSpace(candidates=2, max_depth=(2, 3), rounds=(2, 3)),
    tuned=Boosting(learning_rate=0.2, rounds=3, max_depth=4),
    full_forest=Forest(trees=2, max_depth=30, min_leaf_rows=1, trees_at_once=1),
    support_vectors=SupportVectors(waves=20, passes=30),
)


def read_reference_sql(job):
    """Return the job's reference DuckDB query from its sibling `_sql` module, or None if it has none."""
    module_name = f"{job.__module__}_sql"
    return (
        getattr(import_module(module_name), job.__name__.upper(), None)
        if find_spec(module_name)
        else None
    )


def run_sql(sql, data_dir):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual, expected):
    """Compare two Arrow tables, ignoring row order and floating-point noise."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert _alike(
            actual_row, expected_row
        ), f"{actual.column_names}: {actual_row} != {expected_row}"


def collect_row_set(df):
    """Collect the rows as a set of tuples, asserting that there are no duplicates."""
    rows = [tuple(row) for row in df.collect()]
    assert len(set(rows)) == len(rows)
    return set(rows)


def find_plan_lines(df, keyword):
    """Return the physical plan lines that contain `keyword`."""
    with redirect_stdout(io.StringIO()) as plan:
        df.explain("formatted")
    return [line for line in plan.getvalue().splitlines() if keyword in line]


def build_arrow_table(name, rows):
    """Build an Arrow table from dicts using the named input table's schema. Omitted columns are null."""
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    )


def append_parquet_file(data_dir, name, table):
    """Append a Parquet part file to an input table stored as a directory."""
    table_dir = Path(data_dir) / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        table, table_dir / f"part-{len(list(table_dir.iterdir())):03}.parquet"
    )


def read_arrow(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet")


def read_pandas(data_dir, name):
    return pd.read_parquet(f"{data_dir}/{name}.parquet")


def md5_number(text):
    return int(hashlib.md5(str(text).encode()).hexdigest()[:8], 16)


def is_in_test_split(row_ids):
    return row_ids.map(md5_number) % 100 < 15


def assign_folds(row_ids, n_folds):
    return row_ids.map(lambda row_id: md5_number(f"42|{row_id}")) % n_folds


def r2(actual, predicted):
    return 1 - ((actual - predicted) ** 2).sum() / ((actual - actual.mean()) ** 2).sum()


def mape(actual, predicted):
    return 100 * (abs(actual - predicted) / actual).mean()


def _sorted_rows(table):
    def sort_key(row):
        exact_values = [
            (value is None, value)
            for value in row
            if not isinstance(value, (float, list, type(None)))
        ]
        return repr(exact_values), [
            f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
        ]

    def timestamp_to_int(column):
        return column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column

    return sorted(
        map(
            list,
            zip(*(timestamp_to_int(column).to_pylist() for column in table.columns)),
        ),
        key=sort_key,
    )


def _alike(a, b):
    if type(a) is not type(b):
        return False
    if isinstance(a, list):
        return len(a) == len(b) and all(map(_alike, a, b))
    return (
        math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
        if isinstance(a, float)
        else a == b
    )
