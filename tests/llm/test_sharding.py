import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterbook.llm.queries import document_shards
from meterbook.llm.sharding import assign_shards, jump_hash, rows_to_move, write_shards
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, records
from tests.support import assert_rows, make_df, get_query_plan, read_table, sample_dir


def reference_jump_hash(key: int, num_shards: int) -> int:
    shard, next_shard = -1, 0
    while next_shard < num_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def assert_contiguous_slots(rows: list[dict]) -> None:
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row["shard"]].append(row["slot"])
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


@pytest.mark.parametrize("shards", [1, 16, 1000, 2**31 - 1])
def test_vectorized_jump_hash_matches_scalar_reference(shards):
    keys = [*range(-50, 50), 2**63 - 1, -(2**63)]
    assert jump_hash(np.array(keys), shards).tolist() == [
        reference_jump_hash(key, shards) for key in keys
    ]


def test_adding_shards_moves_minimal_rows_and_only_to_new_shards(spark):
    moved_df = rows_to_move(
        spark.range(0, 1024 * 40_000, 1024), 16, 20, key_column="id"
    )
    counts_by_shard = dict(moved_df.groupBy("shard").count().collect())
    assert counts_by_shard == pytest.approx(dict.fromkeys(range(16, 20), 2000), rel=0.1)
    assert "Exchange" not in get_query_plan(moved_df)


def test_hot_key_and_edge_case_rows_are_written_with_contiguous_slots(spark, tmp_path):
    rows = [(doc_id, "hot") for doc_id in range(300)] + [
        (None, text) for text in EDGE_CASE_TEXTS
    ] * 2
    docs = make_df(spark, "doc_id bigint, text string", rows).withColumns(
        {"group": F.lit("g"), "slot": F.lit("s")}
    )
    sharded_df = assign_shards(docs, 4, key_column="text")
    write_shards(sharded_df, str(tmp_path / "shards"), rows_per_file=100)
    written_rows = records(spark.read.parquet(str(tmp_path / "shards")))
    assert sharded_df.columns == ["doc_id", "text", "group", "shard", "slot"] and len(
        written_rows
    ) == len(rows)
    assert (
        len({(row["text"], row["shard"]) for row in written_rows})
        == len(EDGE_CASE_TEXTS) + 1
    )
    assert_contiguous_slots(written_rows)


def test_empty_input_produces_empty_output(spark):
    assert assign_shards(make_documents(spark, []), 3).count() == 0


def test_sample_corpus_matches_reference_shard_assignment(spark):
    result = document_shards(spark, sample_dir("sf0.01"))
    expected = [
        (
            key,
            len(text.encode()) + 1,
            zlib.crc32(text.encode()),
            "key",
            *(reference_jump_hash(key, n) for n in (16, 17)),
        )
        for key, text, *_ in read_table(sample_dir("sf0.01"), "documents")
    ]
    assert_rows(result.drop("slot"), expected)
    assert_contiguous_slots(records(result))
