"""Small test corpora. All texts, names and numbers are synthetic."""

import os
import random
from pathlib import Path

from pyspark.sql import functions as F
from tokenizers import Tokenizer

from flatworth.runtime import create_local_table

MULTILINGUAL_TEXT = "😀 İstanbul ΟΔΟΣ é x y 漢字"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t ",
    "a",
    "two words",
    "\x00 nul \x00",
    MULTILINGUAL_TEXT,
    "x" * 5000,
]


def documents(spark, texts, ids=None, num_partitions=3):
    rows = zip(range(len(texts)) if ids is None else ids, texts, strict=True)
    return create_local_table(spark, rows, "doc_id bigint, text string").repartition(
        num_partitions
    )


def with_conflicting_columns(df, *names):
    """Add dummy columns whose names collide with those an operator uses."""
    return df.withColumns({name: F.lit("clutter") for name in names})


def collect_by_id(df, key="doc_id"):
    rows = df.collect()
    rows_by_id = {row[key]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def load_reference_tokenizer():
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    )


class TextGenerator(random.Random):
    """Generate random text from a synthetic vocabulary with skewed word frequencies."""

    def __init__(self, seed=0, vocab_size=3000):
        super().__init__(seed)
        syllables = [
            consonant + vowel for consonant in "bdfgklmnprst" for vowel in "aeiouä"
        ]
        self.vocabulary = [
            "".join(self.choices(syllables, k=self.randint(1, 4)))
            for _ in range(vocab_size)
        ]

    def words(self, count):
        return [
            self.vocabulary[int(len(self.vocabulary) ** self.random()) - 1]
            for _ in range(count)
        ]

    def text(self, count):
        return " ".join(self.words(count))

    def edited(self, text, num_edits):
        """Return the text with `num_edits` words replaced at random."""
        words = text.split()
        for index in self.sample(range(len(words)), num_edits):
            words[index] = self.choice(self.vocabulary)
        return " ".join(words)
