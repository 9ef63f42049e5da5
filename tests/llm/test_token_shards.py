import json
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterbook.llm import token_shards
from meterbook.llm.permutation import permute
from meterbook.llm.token_shards import ShardLayout, read_sequences, write_token_shards
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    fail_first_task_attempt,
    random_words,
    records,
)
from tests.support import make_df, get_query_plan

SMALL_SHARD_OPTIONS = {"sequence_length": 300, "sequences_per_shard": 16}


@pytest.fixture
def rows(monkeypatch) -> list[tuple]:
    """Return enough documents to span several blocks, each packed in several slices."""
    monkeypatch.setattr(token_shards, "_DOCUMENTS_PER_BLOCK", 40)
    monkeypatch.setattr(token_shards, "_SLICE_BYTES", 2000)
    rng = random.Random(8)
    texts = (
        [" ".join(random_words(rng, rng.randrange(200))) for _ in range(60)]
        + EDGE_CASE_TEXTS
        + ["<|endoftext|>\n\0"]
    )
    return [
        *enumerate(texts),
        (None, "no id"),
        (0, "same id, other text"),
        *[(-1, "again")] * 50,
    ]


@pytest.mark.parametrize("count", [1, 2, 3, 16, 17, 1000, 4097])
def test_permute_is_bijective(count):
    assert sorted(permute(np.arange(count), count, key=3)) == list(range(count))


def test_permute_is_pseudorandom_and_deterministic_per_key():
    indexes = np.arange(10_000)
    slots = permute(indexes, 10_000, key=1)
    assert (
        abs(np.corrcoef(indexes, slots)[0, 1]) < 0.05
        and abs(np.corrcoef(slots[1:], slots[:-1])[0, 1]) < 0.05
    )
    assert (slots == permute(indexes, 10_000, key=2)).mean() < 0.01
    assert permute(indexes[77:80], 10_000, key=1).tolist() == slots[77:80].tolist()
    assert 0 <= permute(np.array([2**50]), 2**50 + 1, key=-1)[0] <= 2**50


def test_shards_contain_all_tokens_at_indexed_offsets(
    spark, vocabulary, rows, tmp_path
):
    docs = make_df(spark, "doc_id bigint, text string", rows).withColumns(
        {"slot": F.lit(0), "copy": F.lit(0)}
    )
    index = records(
        write_token_shards(
            docs, str(tmp_path), vocabulary, **SMALL_SHARD_OPTIONS
        ).orderBy("slot")
    )
    layout = ShardLayout(**json.loads((tmp_path / "manifest.json").read_text()))
    sequences = [sequence.tolist() for sequence in read_sequences(str(tmp_path))]
    assert [entry["slot"] for entry in index] == list(
        range(layout.sequences)
    ) and layout.shards > 2

    actual = Counter()
    for entry, tokens in zip(index, sequences, strict=True):
        (file,) = (tmp_path / "shards" / f"shard={entry['shard']}").glob("part-*")
        assert (
            zlib.crc32(file.read_bytes()[entry["byte_offset"] :][:600])
            == entry["crc32"]
        )
        assert len(tokens) == entry["n_tokens"]
        for doc_id, start, end in zip(
            entry["doc_ids"],
            entry["doc_starts"],
            [*entry["doc_starts"][1:], len(tokens)],
        ):
            actual.update(
                (doc_id, position - start, tokens[position])
                for position in range(max(start, 0), end)
            )

    expected = Counter()
    for doc_id, text in rows:
        tokens = [*vocabulary.encode_ordinary(text or ""), vocabulary.eot_token]
        expected.update(
            (doc_id, position, token) for position, token in enumerate(tokens)
        )
    assert actual == expected
    assert sum(len(tokens) < 300 for tokens in sequences) <= 4
    assert sum(-1 in entry["doc_ids"] for entry in index) > 10

    for slot in (1, 16, 35, len(sequences), len(sequences) + 99):
        assert [
            sequence.tolist() for sequence in read_sequences(str(tmp_path), slot)
        ] == sequences[slot:]


def test_duplicate_documents_are_spread_across_sequences(
    spark, vocabulary, tmp_path, monkeypatch
):
    monkeypatch.setattr(token_shards, "_DOCUMENTS_PER_BLOCK", 300)
    docs = make_documents(spark, [f"text number {number}" for number in range(300)])
    index = records(
        write_token_shards(
            docs.union(docs), str(tmp_path), vocabulary, sequence_length=30
        )
    )
    starting_doc_ids = [
        [
            doc_id
            for doc_id, start in zip(row["doc_ids"], row["doc_starts"])
            if start >= 0
        ]
        for row in index
    ]
    assert Counter(
        doc_id for doc_ids in starting_doc_ids for doc_id in doc_ids
    ) == dict.fromkeys(range(300), 2)
    assert sum(len(doc_ids) - len(set(doc_ids)) for doc_ids in starting_doc_ids) < 15
    assert (
        get_query_plan(token_shards._shuffled_blocks(docs.union(docs), key=0)).count(
            ") Exchange"
        )
        == 1
    )


def test_shard_bytes_depend_on_key_but_not_partitioning_or_retries(
    spark, vocabulary, rows, tmp_path
):
    def written(name, docs, **options):
        """Write token shards and return the bytes of each shard file."""
        write_token_shards(
            docs, str(tmp_path / name), vocabulary, **SMALL_SHARD_OPTIONS, **options
        )
        return [
            file.read_bytes()
            for file in sorted((tmp_path / name).glob("shards/*/part-*"))
        ]

    docs = make_df(spark, "doc_id bigint, text string", rows)
    assert (
        written("a", docs)
        == written("b", fail_first_task_attempt(docs.repartition(5)), waves=1)
        != written("c", docs, key=1)
    )


def test_empty_input_writes_no_shards_and_existing_output_is_not_overwritten(
    spark, vocabulary, tmp_path
):
    assert (
        write_token_shards(make_documents(spark, []), str(tmp_path), vocabulary).count()
        == 0
    )
    assert list(read_sequences(str(tmp_path))) == []
    with pytest.raises(FileExistsError):
        write_token_shards(make_documents(spark, ["text"]), str(tmp_path), vocabulary)
