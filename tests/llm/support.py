"""Synthetic text and edge-case rows that every operator must handle."""

import random

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

SYLLABLES = "ka lo mi ren tu sa vé no dri ul".split()
WORDS = [a + b + c for a in ["", *SYLLABLES[:3]] for b in SYLLABLES for c in SYLLABLES]

CONFLICTING_COLUMN_NAMES = (
    "row _key _word _bits _part hash content size count before kept version bytes chunks bin "
    "fingerprint component_id copies row_id shard tree block length original payload a.b"
).split()


def generate_text(seed: int, n_words: int = 80) -> str:
    """Generate sentences of synthetic words with a Zipf distribution, as in natural language."""
    rng = random.Random(seed)
    words = rng.choices(
        WORDS, [1 / rank for rank in range(1, len(WORDS) + 1)], k=n_words
    )
    return " ".join(
        " ".join(words[i : i + 8]).capitalize() + "." for i in range(0, n_words, 8)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal column names."""
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES))


LONG_TEXT = generate_text(0, 400_000)

EDGE_CASE_DOCS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c"),
    (4, "Twice over"),
    (4, "Twice over"),
    (None, "No id, but É😀 \x00 and\x1c\x85more words."),
    (5, LONG_TEXT),
    (6, "x" * 50_000),
]
