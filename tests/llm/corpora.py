"""Small test corpora. All texts are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.comparison import create_df

# Column names that the operators use internally, for testing name collisions.
CONFLICTING_COLUMNS = (
    "id row doc key digest bands node component class_id score scores fit label verdict kept failed hits edit both "
    "matches licenses slot offset count n_words n_tokens draw part symbols host path rule _word _bits"
).split()


def generate_text(seed: int, words: int, vocabulary_size: int = 5000) -> str:
    """Generate lines of synthetic words with an English-like proportion of stop words."""
    rng = random.Random(seed)

    def random_word() -> str:
        if rng.random() < 0.3:
            return rng.choice(["the", "of", "and", "to", "in"])
        return "".join(
            "ba ke li mo nu pa re si to vu".split()[int(digit)]
            for digit in str(rng.randrange(vocabulary_size))
        )

    return "".join(
        random_word() + (" " if i % 12 else ".\n") for i in range(1, words + 1)
    ).strip()


# Made-up placeholders for toxic words.
TOXIC_WORDS = ["grok", "snarf", "blarghish", "blarghing"]


def rude(seed: int, words: int = 100) -> str:
    """Generate text with a toxic word inserted before every 25th word."""
    rng = random.Random(seed)
    clean_words = generate_text(seed, words).split()
    return " ".join(
        word if i % 25 else f"{rng.choice(TOXIC_WORDS)} {word}"
        for i, word in enumerate(clean_words)
    )


LONG_TEXT = generate_text(0, 30_000)
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c"),
    (4, "One"),
    (5, "ÉCOLE école İstanbul 家族\xa0に 😀 A\x00b\x1fc\x85d"),
    (6, LONG_TEXT),
    (7, "x" * 100_000),
    (8, generate_text(1, 60)),
    (8, generate_text(1, 60)),
    (8, generate_text(2, 60)),
    (None, generate_text(3, 60)),
    (None, None),
    (-(2**63), generate_text(4, 60)),
    (2**63 - 1, "la " * 3000),
]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from (doc_id, text) rows, adding null `lang` and `n_chars` and all `CONFLICTING_COLUMNS`."""
    null_columns = {
        "lang": lit(None).cast("string"),
        "n_chars": lit(None).cast("bigint"),
    }
    return with_conflicting_columns(
        create_df(spark, "doc_id bigint, text string", rows).withColumns(null_columns)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )
