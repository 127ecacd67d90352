"""Tests that Python workers and the driver release freed memory to the OS."""

from pathlib import Path

import numpy as np
import pyarrow as pa

from flatworth.llm.tasks import releases_memory, make_text_udf


def test_worker_releases_memory_after_each_batch(spark, setting):
    def get_rss_mb():
        return (
            int(Path("/proc/self/status").read_text().partition("VmRSS:")[2].split()[0])
            // 1024
        )

    def allocate_and_measure(texts):
        rss_before = get_rss_mb()
        arrays = [np.ones(2**19) for _ in range(10)] + [
            pa.repeat(1, 2**19) for _ in range(20)
        ]
        return pa.array(
            [[rss_before, get_rss_mb(), sum(array.nbytes for array in arrays) // 2**20]]
        )

    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "1")
    texts_df = spark.range(0, 2, 1, 1).selectExpr("string(id) AS text")
    rows = texts_df.select(
        make_text_udf(spark, allocate_and_measure, "array<bigint>")("text")
    ).collect()
    (_, peak_rss, allocated_mb), (idle_rss, _, _) = (row[0] for row in rows)
    assert peak_rss - idle_rss > 0.8 * allocated_mb


def test_driver_releases_memory_after_step():
    def get_rss_mb():
        return (
            int(Path("/proc/self/status").read_text().partition("VmRSS:")[2].split()[0])
            // 1024
        )

    @releases_memory
    def allocate_and_measure(n_arrays):
        arrays = [pa.repeat(1, 2**19) for _ in range(n_arrays)]
        return get_rss_mb(), sum(array.nbytes for array in arrays) // 2**20

    peak_rss, allocated_mb = allocate_and_measure(n_arrays=30)
    assert peak_rss - get_rss_mb() > 0.8 * allocated_mb
