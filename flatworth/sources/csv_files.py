"""CSV reading and writing with lossless round trips, except that NaN and empty strings become null."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flatworth.functions.missing import nan_to_null, quoted

# Override Spark's lossy defaults, which escape with backslashes, trim whitespace on write,
# auto-detect line endings (rewriting them inside quotes) and truncate timestamps to milliseconds.
CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
}

# Multiline CSV files are not splittable across tasks, so keep each file small.
RECORDS_PER_FILE = 200_000


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV files with headers to a new directory. Arrays, maps and structs are serialized as JSON."""
    serialized_df = df.withColumns(
        {name: F.to_json(quoted(name)) for name, dtype in df.dtypes if "<" in dtype}
    )
    nan_to_null(serialized_df).write.options(
        **CSV_OPTIONS, emptyValue="", maxRecordsPerFile=RECORDS_PER_FILE
    ).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read CSV files with an explicit schema, failing on mismatched headers or malformed values."""
    return spark.read.options(
        **CSV_OPTIONS, multiLine=True, enforceSchema=False, mode="FAILFAST"
    ).csv(path, schema)
