"""An exact self-join on the Jaccard similarity of word shingles. See `join` for the algorithm."""

from meterbook.llm.jaccard.join import keep_one_per_group, similarity_groups
from meterbook.llm.jaccard.similarity import Similarity

__all__ = ["Similarity", "keep_one_per_group", "similarity_groups"]
