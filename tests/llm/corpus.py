"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row row_key kept count score block bucket carried position chunk digest length start ids offset rank "
    "node bands size label word held_out input0 n_words class_id spans recipe"
).split()


def generate_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    """Generate synthetic words with random sentence and line breaks."""
    rng = random.Random(seed)
    return "".join(
        f"w{rng.randrange(vocabulary)}{rng.choice([' '] * 12 + ['. ', '.\n'])}"
        for _ in range(num_words)
    )


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering null and duplicate IDs; null, empty, blank and very long texts; and a duplicate row."""
    return [
        (-5, None),
        (900, ""),
        (901, " \t\r\n\x0b\x0c"),
        (902, generate_text(902, 30_000)),
        (903, "a" * 5000),
        (904, "naïve Ünï code   漢字 😀 ▁ \x00 it's <|endoftext|>  \n\n end " * 4),
        (None, generate_text(905, 60)),
        (None, generate_text(906, 60)),
        (None, None),
        (907, generate_text(907, 60)),
        (907, generate_text(907, 60)),
        (907, generate_text(908, 60)),
        (2**62, generate_text(905, 60)),
    ]


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 2
) -> DataFrame:
    """Create a DataFrame from (`doc_id`, `text`) rows, with extra columns to test for name collisions."""
    docs_df = spark.createDataFrame(list(rows), "doc_id long, text string").coalesce(
        partitions
    )
    return docs_df.select(
        "*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMNS)
    )


def rows_equal(actual: Iterable, expected: Iterable) -> bool:
    """Return whether the rows are equal as multisets, using a null-safe comparison."""
    return sorted(map(repr, map(tuple, actual))) == sorted(
        map(repr, map(tuple, expected))
    )
