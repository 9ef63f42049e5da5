"""Batch byte-level BPE tokenization using a published vocabulary file."""

import base64
import os
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken

from meterbook.llm.arrays import Lists

DEFAULT_VOCABULARY = "byte_bpe_multi_50k.tiktoken"

# Pre-tokenization pattern, applied before byte-level BPE merges. No token spans two matches.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The tokenizer fails on a million consecutive spaces, so long texts are encoded in chunks. Where possible,
# a chunk ends between a word and a space, which is also a `SPLIT_PATTERN` boundary.
_PART = re.compile(r"(?s).{1,100000}(?:\Z|(?<=\S)(?= ))|.{1,100000}")


def load_vocabulary(path: str | None = None) -> tiktoken.Encoding:
    """Load a .tiktoken rank file, defaulting to `DEFAULT_VOCABULARY` in the TOKENIZER_DIR directory.

    The end-of-text token gets the id after the highest rank. The file is only needed on the driver.
    """
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, file.read_bytes().splitlines())
    }
    special_tokens = {"<|endoftext|>": max(ranks.values()) + 1}
    return tiktoken.Encoding(
        file.stem,
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=special_tokens,
    )


def encode(vocabulary: tiktoken.Encoding, texts: pa.Array) -> Lists:
    """Return the token ids of each full text. Nulls produce no tokens, and special token strings are ordinary text."""
    token_ids = [np.empty(0, np.uint32)]
    token_counts = []
    for text in texts.fill_null("").to_pylist():
        encoded_chunks = [
            vocabulary.encode_to_numpy(chunk, disallowed_special=())
            for chunk in _PART.findall(text)
        ]
        token_ids += encoded_chunks
        token_counts.append(sum(map(len, encoded_chunks)))
    return Lists.of_sizes(
        np.concatenate(token_ids).view(np.int32), np.array(token_counts, np.int64)
    )
