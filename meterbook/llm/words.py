"""Vectorized word tokenization and hashing, operating directly on UTF-8 bytes."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from meterbook.llm.arrays import Lists, concat_ranges, splitmix64

_SPACE_BYTE = 0x20
_BYTES = [bytes([value]) for value in range(256)]

# Byte translation tables. Each maps word delimiters to a space.
_FOLD_CASE_AND_SPACE = b"".join(
    b" " if byte.isspace() else byte.lower() for byte in _BYTES
)
_KEEP_LETTERS = b"".join(
    byte if byte.isalpha() or not byte.isascii() else b" " for byte in _BYTES
)
_KEEP_LETTERS_AND_DIGITS = b"".join(
    byte if byte.isalnum() or not byte.isascii() else b" " for byte in _BYTES
)

# Mask n keeps the first n bytes of a little-endian 64-bit integer.
_BYTE_PREFIX_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)
_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)


def _utf8_bytes(texts: pa.Array) -> Lists:
    """Return the UTF-8 bytes of each text, treating nulls as empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return Lists(
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]
    )


@dataclass(frozen=True)
class Words:
    """Words stored as space-delimited byte ranges of `data`. Text i has words `bounds[i]` to `bounds[i + 1]`."""

    data: bytes
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> "Words":
        """Tokenize on ASCII whitespace and lowercase ASCII letters."""
        return cls._split(texts, _FOLD_CASE_AND_SPACE)

    @classmethod
    def of_letters(cls, texts: pa.Array) -> "Words":
        """Tokenize into runs of Unicode letters and combining marks."""
        return cls._split(
            pc.replace_substring_regex(texts, r"[^\x00-\x7f\pL\pM]", " "), _KEEP_LETTERS
        )

    @classmethod
    def of_letters_and_digits(cls, texts: pa.Array) -> "Words":
        """Tokenize into runs of Unicode letters, combining marks and digits."""
        return cls._split(
            pc.replace_substring_regex(texts, r"[^\x00-\x7f\pL\pM\pN]", " "),
            _KEEP_LETTERS_AND_DIGITS,
        )

    @classmethod
    def _split(cls, texts: pa.Array, translation: bytes) -> "Words":
        empty = pa.scalar("", texts.type)
        space = pa.scalar(" ", texts.type)
        padded = _utf8_bytes(pc.binary_join_element_wise(empty, texts, space))
        data = padded.values.tobytes().translate(translation) + b" " * 8
        in_word = np.frombuffer(data, np.uint8) != _SPACE_BYTE
        edges = np.flatnonzero(in_word[1:] != in_word[:-1])
        starts = edges[::2] + 1
        return cls(
            data,
            starts,
            edges[1::2] - edges[::2],
            np.searchsorted(starts, padded.bounds),
        )

    def bytes_at(self, positions: np.ndarray, counts: np.ndarray | int) -> np.ndarray:
        """Read up to eight bytes at each position of `data` as a little-endian integer."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return uint64_view[positions] & _BYTE_PREFIX_MASKS[np.minimum(counts, 8)]

    def hashes(self) -> Lists:
        """Return a 64-bit hash of all the bytes of each word, grouped by text."""
        hashes = splitmix64(
            self.bytes_at(self.starts, self.lengths)
            + self.lengths.view(np.uint64) * _MULTIPLIER
        )
        long_words = np.flatnonzero(self.lengths > 8)
        tail_counts = (self.lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, tail_counts)
        offsets = 8 * concat_ranges(1, tail_counts)
        tail_chunks = self.bytes_at(
            self.starts[word_indices] + offsets, self.lengths[word_indices] - offsets
        )
        hashes[long_words] += Lists.of_sizes(
            splitmix64(tail_chunks - offsets.view(np.uint64) * _MULTIPLIER), tail_counts
        ).sums()
        return Lists(hashes, self.bounds)


def window_hashes(symbols: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of `width` symbols: entry i covers `symbols[i:i + width]`."""
    num_windows = max(len(symbols) - width + 1, 0)
    hashes = symbols[:num_windows].copy()
    for offset in range(1, width):
        hashes *= _MULTIPLIER
        hashes += symbols[offset : offset + num_windows]
    return splitmix64(hashes)


def window_hashes_at(
    symbols: np.ndarray, starts: np.ndarray, widths: np.ndarray
) -> np.ndarray:
    """Compute `window_hashes` for only the windows given by `starts` and `widths`."""
    powers = _MULTIPLIER ** np.arange(widths.max(initial=0), dtype=np.uint64)
    weighted = (
        symbols[concat_ranges(starts, widths)]
        * powers[-concat_ranges(1 - widths, widths)]
    )
    return splitmix64(Lists.of_sizes(weighted, widths).sums())


def shingle_sets(texts: pa.Array, width: int) -> Lists:
    """Return each text's distinct `width`-word shingle hashes. A shorter text is one shingle, if it has words."""
    word_hashes = Words.between_spaces(texts).hashes()
    word_counts = word_hashes.sizes
    padded_counts = np.maximum(word_counts, width)
    starts = np.cumsum(padded_counts) - padded_counts
    padded = np.zeros(padded_counts.sum(), np.uint64)
    padded[concat_ranges(starts, word_counts)] = word_hashes.values
    sizes = np.where(word_counts > 0, padded_counts - width + 1, 0)
    return Lists.of_sizes(
        window_hashes(padded, width)[concat_ranges(starts, sizes)], sizes
    ).sorted_distinct()
