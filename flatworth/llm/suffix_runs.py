"""Serialization of sorted suffix runs for the shuffle: front-coded, one row per run, one compressed column per field."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard

from flatworth.llm.loser_tree import build_lcp_array
from flatworth.llm.suffix_sampling import Suffixes, WindowSettings, prefix_masks
from flatworth.llm.tasks import lengths_to_bounds, run_bounds

NUMERIC_DTYPES = {
    "shared": np.uint8,
    "n_after": np.uint8,
    "n_before": np.uint8,
    "doc_ids": np.int64,
    "offsets": np.int32,
}
COLUMNS = ("tails", "before", *NUMERIC_DTYPES)
RUNS_SCHEMA = pa.schema(
    {
        "bucket": pa.int64(),
        "n_suffixes": pa.int64(),
        **dict.fromkeys(COLUMNS, pa.binary()),
    }
)


def encode_runs(
    suffixes: Suffixes, buckets: np.ndarray, settings: WindowSettings
) -> pa.RecordBatch:
    """Encode one front-coded run per bucket. The suffixes must be sorted by bucket, then by their bytes."""
    compress = zstandard.ZstdCompressor(level=1).compress
    bounds = run_bounds(buckets)
    lcp = build_lcp_array(
        suffixes.after, np.arange(len(buckets)), settings.length
    ).astype(np.uint8)
    lcp[bounds[:-1]] = 0

    def encode_run(rows: slice) -> dict:
        fields = {name: field[rows] for name, field in suffixes._asdict().items()} | {
            "shared": lcp[rows]
        }
        payloads = {
            "tails": fields["after"][
                _tail_mask(fields["shared"], fields["n_after"], settings)
            ],
            "before": fields["before"][
                prefix_masks(fields["n_before"], settings.slack)
            ],
        }
        # Write numeric fields one byte plane at a time, as their high bytes are nearly constant and compress well.
        payloads |= {
            name: fields[name][:, None].view(np.uint8).T.tobytes()
            for name in NUMERIC_DTYPES
        }
        metadata = {"bucket": buckets[rows.start], "n_suffixes": rows.stop - rows.start}
        return metadata | {
            name: compress(payload) for name, payload in payloads.items()
        }

    return pa.RecordBatch.from_pylist(
        [encode_run(slice(*row_range)) for row_range in pairwise(bounds.tolist())],
        RUNS_SCHEMA,
    )


def decode_runs(
    runs: list[dict], settings: WindowSettings
) -> tuple[Suffixes, np.ndarray, np.ndarray]:
    """Decode runs into their suffixes, the longest common prefix (LCP) array and the run boundaries."""
    decompress = zstandard.ZstdDecompressor().decompress
    bounds = lengths_to_bounds([run["n_suffixes"] for run in runs])
    numeric_fields = {
        name: np.empty(bounds[-1], dtype) for name, dtype in NUMERIC_DTYPES.items()
    }
    after, before = (
        np.zeros((bounds[-1], length + 8), np.uint8)
        for length in (settings.length, settings.slack)
    )
    for run, (start, end) in zip(runs, pairwise(bounds.tolist())):
        payloads = {
            name: np.frombuffer(decompress(run[name]), np.uint8) for name in COLUMNS
        }
        run_fields = {
            name: values[start:end] for name, values in numeric_fields.items()
        }
        for name, values in run_fields.items():
            values[:, None].view(np.uint8)[:] = (
                payloads[name].reshape(-1, end - start).T
            )
        after[start:end][
            _tail_mask(run_fields["shared"], run_fields["n_after"], settings)
        ] = payloads["tails"]
        before[start:end][prefix_masks(run_fields["n_before"], settings.slack)] = (
            payloads["before"]
        )

    lcp = numeric_fields.pop("shared")
    rows_to_fill = np.arange(bounds[-1])
    for column in range(settings.length):
        # Forward-fill each byte omitted by front coding from the last suffix that stores it.
        rows_to_fill = rows_to_fill[lcp[rows_to_fill] > column]
        source_rows = np.maximum.accumulate(
            np.where(np.diff(rows_to_fill, prepend=-1) > 1, rows_to_fill - 1, 0)
        )
        after[:, column][rows_to_fill] = after[:, column][source_rows]
    return Suffixes(after, before, **numeric_fields), lcp, bounds


def _tail_mask(
    lcp: np.ndarray, n_after: np.ndarray, settings: WindowSettings
) -> np.ndarray:
    return prefix_masks(n_after, settings.length) > prefix_masks(lcp, settings.length)
