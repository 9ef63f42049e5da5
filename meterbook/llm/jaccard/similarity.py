"""The Jaccard similarity criterion for matching two documents."""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from meterbook.llm.arrays import Lists
from meterbook.llm.words import shingle_sets


@dataclass(frozen=True)
class Similarity:
    """Two sets of `shingle_words`-word shingles match if their Jaccard similarity is at least `threshold`.

    The threshold is rounded to six decimal places and compared with integer arithmetic, so borderline pairs are exact.
    """

    shingle_words: int = 5
    threshold: float = 0.8

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self._ratio <= 1:
            raise ValueError(
                "shingle_words must be positive, and threshold above 0 and at most 1."
            )

    @property
    def _ratio(self) -> Fraction:
        return Fraction(round(self.threshold * 10**6), 10**6)

    def sets_of(self, texts: pa.Array) -> Lists:
        """Return the distinct shingles of each text, sorted by hash."""
        return shingle_sets(texts, self.shingle_words)

    def least_overlap(self, sizes: np.ndarray) -> np.ndarray:
        """Return the minimum number of shingles a set of each size must share with a matching set."""
        return -(-sizes * self._ratio.numerator // self._ratio.denominator)

    def slack(self, sizes: np.ndarray) -> np.ndarray:
        """Return, for each set size, the maximum number of its shingles that a matching set can be missing."""
        return sizes - self.least_overlap(sizes)

    def largest_partner(self, overlaps: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Return the maximum size of a matching set for each given overlap and set size."""
        return (
            overlaps * self._ratio.denominator // self._ratio.numerator
            + overlaps
            - sizes
        )

    def links(
        self, overlaps: np.ndarray, sizes: np.ndarray, other_size: int
    ) -> np.ndarray:
        return (
            overlaps * self._ratio.denominator
            >= (sizes + other_size - overlaps) * self._ratio.numerator
        )

    def is_within_half(
        self, overlap: Column, size: Column, other_size: Column
    ) -> Column:
        """Check whether the Jaccard distance between two sets is at most half the maximum allowed for a match."""
        strict_threshold = (1 + self._ratio) / 2
        return (
            overlap * strict_threshold.denominator
            >= (size + other_size - overlap) * strict_threshold.numerator
        )
