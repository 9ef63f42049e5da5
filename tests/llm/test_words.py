import numpy as np
import pyarrow as pa
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from meterbook.llm.arrays import Lists, text_slices
from meterbook.llm.tokenizer import encode
from meterbook.llm.words import Words, shingle_sets
from tests.llm.corpus import EDGE_CASE_TEXTS, shingles

TEXT_FRAGMENTS = [
    "a",
    "B",
    "abcdefgh",
    "'s",
    "'",
    " ",
    "  ",
    "\n",
    "\t",
    "\x0b",
    "\x1c",
    "\xa0",
    "é",
    "漢",
    "😀",
    "7",
    ".",
    "\0",
]
TEXTS = st.lists(
    st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join),
    max_size=6,
)


@given(TEXTS, st.integers(1, 4))
@settings(deadline=None)
def test_hashing_preserves_shingle_set_sizes_and_overlap(texts, width):
    hashed = shingle_sets(pa.array(texts, pa.string()), width)
    for i in range(len(texts)):
        assert len(hashed[i]) == len(shingles(texts[i], width))
        for j in range(i):
            shared = shingles(texts[i], width) & shingles(texts[j], width)
            assert len(np.intersect1d(hashed[i], hashed[j])) == len(shared)


@given(TEXTS)
@settings(deadline=None)
def test_word_hashes_match_iff_words_are_equal(texts):
    expected = [regex.findall(r"[\p{L}\p{M}\p{N}]+", text or "") for text in texts]
    hashes = Words.of_letters_and_digits(
        pa.array(["skipped", *texts], pa.string())[1:]
    ).hashes()
    assert hashes.sizes.tolist() == [len(words) for words in expected]
    words = [word for words in expected for word in words]
    assert (
        len(set(zip(words, hashes.values)))
        == len(set(words))
        == len(set(hashes.values))
    )


def test_long_word_hashes_depend_on_every_byte_and_its_position():
    words = [
        "a" * 40,
        *("a" * i + "b" + "a" * (39 - i) for i in range(40)),
        "a" * 41,
        "a" * 40 + "\0",
    ]
    assert len(set(Words.between_spaces(pa.array(words)).hashes().values)) == len(words)


def test_list_operations_preserve_empty_rows():
    lists = Lists.from_arrow(
        pa.array([[], [3, 1, 3], None, [3], []], pa.list_(pa.int64()))
    )
    assert lists.sorted_distinct().to_arrow().to_pylist() == [[], [1, 3], [], [3], []]
    assert lists.sums().tolist() == [0, 7, 0, 3, 0]


def test_slices_cover_every_row_once():
    texts = pa.array(EDGE_CASE_TEXTS * 3)
    assert [
        text
        for row_slice in text_slices(texts, 10)
        for text in texts[row_slice].to_pylist()
    ] == EDGE_CASE_TEXTS * 3
    assert list(text_slices(texts[:0])) == []


@given(texts=TEXTS)
@settings(deadline=None, max_examples=500)
def test_batch_encoding_matches_per_text_encoding(vocabulary, texts):
    encoded = encode(vocabulary, pa.array(texts, pa.string()))
    assert encoded.to_arrow().to_pylist() == [
        vocabulary.encode_ordinary(text or "") for text in texts
    ]


def test_long_character_runs_and_special_token_literals_round_trip(vocabulary):
    texts = ["é" * 300_000, " " * 1_200_000, "a <|endoftext|> b"]
    encoded = encode(vocabulary, pa.array(texts))
    assert [vocabulary.decode(encoded[i].tolist()) for i in range(3)] == texts
    assert vocabulary.eot_token not in encoded.values


def test_chunking_long_text_preserves_tokens(vocabulary):
    text = "it's  one,\n two \xa0 三 " * 30_000
    assert encode(vocabulary, pa.array([text]))[
        0
    ].tolist() == vocabulary.encode_ordinary(text)
