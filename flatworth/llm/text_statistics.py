"""Language-agnostic document statistics for distinguishing prose from low-quality text."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession

from flatworth.llm.tasks import make_text_udf
from flatworth.llm.words import Words, concat_texts

PROSE_PUNCTUATION = ".,;:'\"()-"
# Each statistic is the fraction of a text's bytes that belong to the given character class.
BYTE_CLASSES = {
    "capital_share": string.ascii_uppercase,
    "digit_share": string.digits,
    "punctuation_share": PROSE_PUNCTUATION,
    "exclamation_share": "!?",
    "symbol_share": "".join(
        sorted(set(string.punctuation) - set(f"{PROSE_PUNCTUATION}!?"))
    ),
}
STATISTICS = (
    *BYTE_CLASSES,
    "words",
    "mean_word_length",
    "one_byte_word_share",
    "distinct_word_share",
    "echoed_word_share",
    "distinct_pair_share",
    "words_per_line",
    "distinct_line_share",
    "finished_line_share",
)


def text_statistics(spark: SparkSession, column: str = "text") -> Column:
    """Compute `STATISTICS` for a text column as a struct. All fields are 0 for null or empty text."""
    return make_text_udf(
        spark,
        _compute_statistics,
        f"struct<{', '.join(f'{name}: double' for name in STATISTICS)}>",
    )(column)


def _compute_statistics(texts: pa.Array) -> pa.Array:
    (data, text_bounds), words, lines = (
        concat_texts(texts),
        Words.between_spaces(texts),
        Words.lines(texts),
    )
    hashes, doc_indices = words.hashes(), words.owners
    prev_hashes = np.where(
        np.diff(doc_indices, prepend=-1) == 0, np.roll(hashes, 1), np.uint64(0)
    )

    def compute_byte_ratio(characters: str) -> np.ndarray:
        is_in_class = np.frombuffer(
            data.translate(bytes(chr(byte) in characters for byte in range(256))), bool
        )
        return np.diff(
            np.searchsorted(np.flatnonzero(is_in_class), text_bounds)
        ) / np.maximum(np.diff(text_bounds) - 1, 1)

    line_end_bytes = np.frombuffer(data, np.uint8)[lines.starts + lines.lengths - 1]
    stats = {
        name: compute_byte_ratio(characters)
        for name, characters in BYTE_CLASSES.items()
    } | {
        "words": words.counts.astype(float),
        "mean_word_length": _mean_per_text(words, words.lengths),
        "one_byte_word_share": _mean_per_text(words, words.lengths == 1),
        "distinct_word_share": _distinct_ratio(words, hashes),
        "echoed_word_share": _mean_per_text(words, hashes == prev_hashes),
        "distinct_pair_share": _distinct_ratio(
            words, hashes + np.uint64(3) * prev_hashes
        ),
        "words_per_line": words.counts / np.maximum(lines.counts, 1),
        "distinct_line_share": _distinct_ratio(lines, lines.hashes()),
        "finished_line_share": _mean_per_text(
            lines, np.isin(line_end_bytes, list(b'.!?"'))
        ),
    }
    return pa.StructArray.from_arrays([stats[name] for name in STATISTICS], STATISTICS)


def _mean_per_text(segments: Words, values: np.ndarray) -> np.ndarray:
    return np.bincount(segments.owners, values, len(segments.counts)) / np.maximum(
        segments.counts, 1
    )


def _distinct_ratio(segments: Words, hashes: np.ndarray) -> np.ndarray:
    return np.bincount(
        segments.distinct(hashes)[0], minlength=len(segments.counts)
    ) / np.maximum(segments.counts, 1)
