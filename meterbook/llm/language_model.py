"""The language classifier run on executors: averaged hashed subword embeddings with a linear softmax layer.

The model follows Joulin et al., "Bag of Tricks for Efficient Text Classification" (2017). Its
probabilities are calibrated by temperature scaling (Guo et al., 2017). The temperature decreases with text
length, because an average over one word would otherwise look as confident as an average over a thousand.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from meterbook.llm.arrays import (
    Lists,
    concat_ranges,
    run_bounds,
    splitmix64,
    text_slices,
)
from meterbook.llm.words import Words

# Subwords are byte n-grams of these lengths, taken from a word padded with a space on each side.
_SUBWORD_BYTES = np.array([2, 3, 4, 5])
# Number of extra hash bits used as a fingerprint to distinguish subwords in the same embedding bucket.
_MARK_BITS = 6
_LONGEST_SNIPPET_WORDS = 48
_PASSAGE_WORDS = 12
_SNIPPETS_PER_STEP = 2000
_ROWS_PER_SUM = 1 << 14
_WORDS_PER_STEP = 1 << 12


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters: embedding table size, number of SGD steps and initial learning rate."""

    buckets: int = 1 << 18
    dimensions: int = 16
    steps: int = 40_000
    learning_rate: float = 0.5
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier whose logits are `average embedding @ weights`, scaled by `sharpness * words ** growth`.

    Each subword seen in training sets one bit in the `met` bitmap. A text's coverage is the fraction of its subwords
    found there. Below `min_familiarity` it is out of vocabulary and in none of the `languages`, whatever its scores.
    """

    languages: tuple[str, ...]
    embeddings: np.ndarray
    weights: np.ndarray
    met: np.ndarray
    sharpness: float = 1.0
    growth: float = 0.0
    min_familiarity: float = 0.0

    @classmethod
    def fit(
        cls,
        texts: Sequence[str],
        labels: Sequence[str],
        config: TrainingConfig = TrainingConfig(),
    ) -> "LanguageModel":
        """Train on 80% of each language's examples and calibrate on the rest. Texts must contain words."""
        languages, targets = np.unique(np.array(labels, object), return_inverse=True)
        rng = np.random.default_rng(config.seed)
        model = cls(
            tuple(languages),
            np.zeros((config.buckets, config.dimensions), np.float32),
            rng.normal(size=(config.dimensions, len(languages))).astype(np.float32),
            np.zeros(config.buckets, np.int64),
        )
        if not len(texts):
            return model
        examples = np.array(texts, object)
        is_holdout = np.zeros(len(texts), bool)
        for language in range(len(languages)):
            is_holdout[np.flatnonzero(targets == language)[4::5]] = True
        model._descend(examples[~is_holdout], targets[~is_holdout], config, rng)
        return (
            model._calibrated(examples[is_holdout], targets[is_holdout], rng)
            if is_holdout.any()
            else model
        )

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each full text's calibrated language probabilities and whether the text is in vocabulary."""
        return self._judged(self._text_sums(texts))

    def language_shares(self, texts: pa.Array, min_confidence: float) -> np.ndarray:
        """Return, per text and language, the fraction of words in passages confidently classified as that language.

        A passage is 12 words long, and the last one also includes the remainder.
        """
        shares = np.zeros((len(texts), len(self.languages)))
        for batch in text_slices(texts):
            words = _words(texts[batch])
            word_counts = np.diff(words.bounds)
            num_passages = np.maximum(word_counts // _PASSAGE_WORDS, 1)
            starts = np.repeat(
                words.bounds[:-1], num_passages
            ) + _PASSAGE_WORDS * concat_ranges(0, num_passages)
            passages = replace(words, bounds=np.append(starts, words.bounds[-1]))
            probabilities, is_in_vocabulary = self._judged(self._sums(passages))
            identified = (probabilities >= min_confidence) * (
                is_in_vocabulary * np.diff(passages.bounds)
            )[:, None]
            shares[batch] = (
                np.add.reduceat(identified, np.cumsum(num_passages) - num_passages)
                / np.maximum(word_counts, 1)[:, None]
            )
        return shares

    def _judged(self, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        logits, word_counts, coverage = self._evidence(sums)
        return (
            _softmax(logits * self.sharpness * word_counts**self.growth),
            coverage >= self.min_familiarity,
        )

    def _descend(
        self,
        texts: np.ndarray,
        targets: np.ndarray,
        config: TrainingConfig,
        rng: np.random.Generator,
    ) -> None:
        """Minimize cross-entropy with SGD, using one snippet per step and linear learning rate decay to zero."""
        for batch_start in range(0, config.steps, _SNIPPETS_PER_STEP):
            sample_indices = rng.integers(
                len(texts), size=min(_SNIPPETS_PER_STEP, config.steps - batch_start)
            )
            words = _words(_sample_snippets(texts[sample_indices], rng))
            word_buckets, bitmasks = _subwords(words, slice(None), config.buckets)
            np.bitwise_or.at(self.met, word_buckets.values, bitmasks)
            snippet_buckets = Lists(
                word_buckets.values, word_buckets.bounds[words.bounds]
            )
            for step in np.flatnonzero(snippet_buckets.sizes):
                bucket_ids, counts = np.unique(
                    snippet_buckets[step], return_counts=True
                )
                frequencies = (counts / counts.sum()).astype(np.float32)
                vectors = self.embeddings[bucket_ids]
                mean_embedding = frequencies @ vectors
                error = _softmax(mean_embedding @ self.weights)
                error[targets[sample_indices[step]]] -= 1
                error *= config.learning_rate * (
                    1 - (batch_start + step) / config.steps
                )
                self.embeddings[bucket_ids] = vectors - np.outer(
                    frequencies, self.weights @ error
                )
                self.weights[:] -= np.outer(mean_embedding, error)

    def _calibrated(
        self, texts: np.ndarray, targets: np.ndarray, rng: np.random.Generator
    ) -> "LanguageModel":
        """Return a model with the temperature that minimizes cross-entropy on held-out texts and their snippets.

        As in Platt scaling, the targets are smoothed so a perfectly classified sample cannot drive the temperature to zero.
        """
        samples = pa.concat_arrays(
            [pa.array(texts, pa.string()), _sample_snippets(np.tile(texts, 3), rng)]
        )
        logits, word_counts, coverage = self._evidence(self._text_sums(samples))
        smoothing = 1 / (len(samples) + 2)
        soft_targets = np.eye(len(self.languages))[np.tile(targets, 4)] * (
            1 - smoothing
        ) + smoothing / len(self.languages)

        def cross_entropy(scaling_params: tuple[float, float]) -> float:
            scaled = logits * scaling_params[0] * word_counts ** scaling_params[1]
            return np.sum(
                soft_targets
                * (np.logaddexp.reduce(scaled, axis=1, keepdims=True) - scaled)
            )

        scale, exponent = min(
            product(np.geomspace(1 / 16, 4, 19), np.linspace(0, 0.5, 5)),
            key=cross_entropy,
        )
        median_coverage = float(np.median(coverage[: len(texts)]))
        return replace(
            self,
            sharpness=float(scale),
            growth=float(exponent),
            min_familiarity=median_coverage / 2,
        )

    def _evidence(self, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return raw logits, word counts as a column vector, and vocabulary coverage."""
        averages = sums[:, :-2] / np.maximum(sums[:, -2:-1], 1)
        return (
            averages[:, :-1] @ self.weights,
            np.maximum(sums[:, -1:], 1),
            averages[:, -1],
        )

    def _text_sums(self, texts: pa.Array) -> np.ndarray:
        sums = np.zeros((len(texts), len(self.weights) + 3))
        for batch in text_slices(texts):
            sums[batch] = self._sums(_words(texts[batch]))
        return sums

    def _sums(self, words: Words) -> np.ndarray:
        """Return the `_word_sums` total and word count of each word sequence. Each distinct word is embedded once."""
        encoded = pa.array(words.hashes().values).dictionary_encode()
        word_ids = encoded.indices.to_numpy()
        unique_indices = np.zeros(len(encoded.dictionary), np.int64)
        unique_indices[word_ids] = np.arange(len(word_ids))
        totals = _row_sums(
            self._word_sums(words, unique_indices), Lists(word_ids, words.bounds)
        )
        return np.column_stack([totals, np.diff(words.bounds)])

    def _word_sums(self, words: Words, word_indices: np.ndarray) -> np.ndarray:
        """Return each selected word's summed subword embeddings, count of subwords seen in training, and subword count."""
        sums = np.zeros((len(word_indices), len(self.weights) + 2), np.float32)
        for start in range(0, len(word_indices), _WORDS_PER_STEP):
            batch = slice(start, start + _WORDS_PER_STEP)
            subwords, bitmasks = _subwords(
                words, word_indices[batch], len(self.embeddings)
            )
            seen_counts = subwords.where(self.met[subwords.values] & bitmasks).sizes
            sums[batch] = np.column_stack(
                [_row_sums(self.embeddings, subwords), seen_counts, subwords.sizes]
            )
        return sums


def _words(texts: pa.Array) -> Words:
    return Words.of_letters(pc.utf8_lower(texts))


def _subwords(
    words: Words, word_indices: np.ndarray | slice, num_buckets: int
) -> tuple[Lists, np.ndarray]:
    """Return the embedding buckets of each selected word's subwords, and each subword's bitmask within its bucket."""
    counts = np.maximum(words.lengths[word_indices, None] + 3 - _SUBWORD_BYTES, 0)
    positions = concat_ranges(
        np.repeat(words.starts[word_indices] - 1, len(_SUBWORD_BYTES)), counts.ravel()
    )
    widths = np.repeat(np.tile(_SUBWORD_BYTES, len(counts)), counts.ravel())
    hashes = splitmix64(words.bytes_at(positions, widths))
    bucket_ids = (hashes >> 32) * np.uint64(num_buckets) >> 32
    return Lists.of_sizes(bucket_ids.view(np.int64), counts.sum(axis=1)), 1 << (
        hashes.view(np.int64) & (2**_MARK_BITS - 1)
    )


def _row_sums(table: np.ndarray, row_indices: Lists) -> np.ndarray:
    """Sum the rows of `table` selected by each index list, gathering them in bounded-size batches."""
    sums = np.zeros((len(row_indices), table.shape[1]))
    list_ids = row_indices.rows
    for start in range(0, len(list_ids), _ROWS_PER_SUM):
        batch = slice(start, start + _ROWS_PER_SUM)
        run_starts = run_bounds(list_ids[batch])[:-1]
        sums[list_ids[batch][run_starts]] += np.add.reduceat(
            table.take(row_indices.values[batch], axis=0), run_starts
        )
    return sums


def _sample_snippets(texts: np.ndarray, rng: np.random.Generator) -> pa.Array:
    """Sample a random span of words from each text, with log-uniformly distributed lengths."""
    lengths = (_LONGEST_SNIPPET_WORDS ** rng.random(len(texts))).astype(int)
    snippets = []
    for text, length, relative_start in zip(texts, lengths, rng.random(len(texts))):
        words = text.split()
        start = int(relative_start * max(len(words) - length + 1, 1))
        snippets.append(" ".join(words[start : start + length]))
    return pa.array(snippets, pa.string())


def _softmax(logits: np.ndarray) -> np.ndarray:
    weights = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return weights / weights.sum(axis=-1, keepdims=True)
