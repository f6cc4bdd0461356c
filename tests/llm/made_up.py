"""Synthetic text generators for tests."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyhouse.session import create_metadata_df

# Column names that the operators use internally or return, for testing name collisions.
CLASHING_NAMES = """
    id key node row value values count score spans label kept size length piece index uri template
    verdict words corpus language tokens start width digest sketch rejected stays n_words
""".split()

SYLLABLES = {
    "north": "ka ki ku ta ti tu na ni mu ro sho".split(),
    "south": "bel dor fen gal lis pré vão zé".split(),
    "east": "да ло ми ре ст ов ка".split(),
}


def words(count: int, seed: int, language: str = "north") -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(count)
    ]


def generate_text(word_count: int, seed: int, language: str = "north") -> str:
    return " ".join(words(word_count, seed, language))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {c: lit("noise") for c in CLASHING_NAMES if c not in df.columns}
    )


def documents(spark: SparkSession, rows, extra_schema: str = "") -> DataFrame:
    """Create a two-partition DataFrame with doc_id, text, ``extra_schema`` and clashing columns."""
    df = create_metadata_df(spark, rows, f"doc_id long, text string{extra_schema}")
    return with_clashing_columns(df).coalesce(2)
