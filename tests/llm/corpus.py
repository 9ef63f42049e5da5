"""Builders for small test corpora. All text is synthetic."""

import random
import re
import string
from collections.abc import Iterable

from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from tests.support import make_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "?!",
    "word",
    "Ünï çödé 漢字 😀",
    "a\x00b c\xa0d",
    "x" * 70_000,
]


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a (doc_id, text) DataFrame with sequential IDs starting at 0."""
    return make_df(spark, "doc_id bigint, text string", enumerate(texts))


def fail_first_task_attempt(df: DataFrame) -> DataFrame:
    """Pass rows through unchanged, but fail each task's first attempt after it emits them, forcing a retry."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("the executor went away")

    return df.mapInArrow(yield_then_fail, df.schema)


def random_words(
    rng: random.Random, num_words: int, vocabulary: int = 5000
) -> list[str]:
    """Sample lowercase, digit-free words uniformly from a vocabulary of the given size."""
    digits_to_letters = str.maketrans(string.digits, "bdfgkpqrvz")
    return [
        "w" + str(rng.randrange(vocabulary)).translate(digits_to_letters)
        for _ in range(num_words)
    ]


def shingles(text: str | None, width: int) -> frozenset[tuple[str, ...]]:
    lowercased = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    return frozenset(
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, 1))
        if words
    )


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()
