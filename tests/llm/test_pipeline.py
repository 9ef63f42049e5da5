import random
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from meterbook.llm.frames import materialize
from meterbook.llm.queries import BENCHMARK, DOCUMENTS
from meterbook.llm.token_shards import read_sequences
from tests.llm.corpus import fail_first_task_attempt, records
from tests.support import make_arrow_table, make_df, read_table, sample_dir

UNREADABLE = {900, 901, 902}
COPY = 903
NEAR_COPY = 904
LEAK = 905


def write_corpus(output_dir, doc_rows, benchmark_rows) -> str:
    for table, rows in ((DOCUMENTS, doc_rows), (BENCHMARK, benchmark_rows)):
        pq.write_table(
            make_arrow_table(table.schema, rows), output_dir / f"{table.name}.parquet"
        )
    return str(output_dir)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    """Write a corpus of 90 clean documents built from sample words, plus cases for each filter to drop."""
    rng, words_by_lang = random.Random(9), {}
    for _, text, lang, _, _ in read_table(sample_dir("sf0.001"), "documents"):
        words_by_lang.setdefault(lang, []).extend(text.split())

    def text(lang, num_words=150):
        return " ".join(rng.choices(words_by_lang[lang], k=num_words))

    texts = {
        doc_id: (text(lang), lang)
        for doc_id, lang in enumerate(["en", "de", "fr"] * 30)
    }
    benchmark_item = text("en", 30)
    texts |= dict(zip(UNREADABLE, [(None, "en"), ("", None), ("12 34 !", "en")]))
    texts |= {
        COPY: texts[0],
        NEAR_COPY: (texts[1][0] + " und", "de"),
        LEAK: (f"{text('en')} {benchmark_item}", "en"),
    }
    doc_rows = [
        (doc_id, *content, [None, "a", "b", "c"][doc_id % 4], None)
        for doc_id, content in texts.items()
    ]
    return write_corpus(
        tmp_path_factory.mktemp("corpus"),
        [*doc_rows, doc_rows[5]],
        [(1, benchmark_item)],
    )


def test_each_stage_drops_only_expected_rows(spark, data_dir):
    docs, counts_by_stage = (
        DOCUMENTS.read(spark, data_dir).selectExpr("*", "0 AS score", "0 AS copies"),
        [],
    )
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_dtypes, docs = docs.dtypes, materialize(
            stage(spark, docs, data_dir), name
        )
        assert docs.dtypes == input_dtypes
        counts_by_stage.append(
            Counter(row["doc_id"] for row in records(docs.select("doc_id")))
        )
    clean_counts = Counter(range(90))
    assert counts_by_stage[:3] == [
        clean_counts + Counter([5, COPY, NEAR_COPY, LEAK]),
        clean_counts + Counter([LEAK]),
        clean_counts,
    ]
    assert set(counts_by_stage[3]) < set(clean_counts) and set(
        counts_by_stage[3].values()
    ) == {1, 2}

    index = records(corpus_pipeline.STAGES[-1][1](spark, docs, data_dir))
    packed_counts = Counter(
        doc_id
        for row in index
        for doc_id, start in zip(row["doc_ids"], row["doc_starts"])
        if start >= 0
    )
    assert packed_counts == counts_by_stage[3]


def test_each_stage_handles_edge_case_rows_and_task_retries(spark, data_dir):
    clean_rows = [
        row for row in read_table(data_dir, "documents") if row[0] < 90 and row[0] != 5
    ]
    long_text = " ".join(clean_rows[0][1].split()[::-1] * 300)
    edge_case_rows = [
        (1000, None, None, None, None),
        (1001, "", "en", "a", 0),
        (1002, long_text, "en", "a", 0),
    ]
    edge_case_rows += [(None, *clean_rows[0][1:])] * 2
    conflicting_columns = (
        "row",
        "tag",
        "size",
        "document",
        "group",
        "draw",
        "block",
        "verdict",
        "count",
    )
    docs = make_df(spark, DOCUMENTS.schema, clean_rows + edge_case_rows).withColumns(
        dict.fromkeys(conflicting_columns, F.lit("mine"))
    )
    *filtered, mixed, index = (
        records(stage(spark, fail_first_task_attempt(docs.coalesce(2)), data_dir))
        for _, stage in corpus_pipeline.STAGES
    )

    input_counts = Counter(row[0] for row in clean_rows + edge_case_rows)
    counts_by_stage = [Counter(row["doc_id"] for row in rows) for rows in filtered]
    assert counts_by_stage == [
        input_counts - Counter([1000, 1001]),
        input_counts,
        input_counts,
    ]
    assert all(
        row[name] == "mine"
        for rows in (*filtered, mixed)
        for row in rows
        for name in conflicting_columns
    )
    assert Counter(row["doc_id"] for row in mixed)[None] == 4
    packed_counts = Counter(
        doc_id
        for row in index
        for doc_id, start in zip(row["doc_ids"], row["doc_starts"])
        if start >= 0
    )
    assert packed_counts == input_counts


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_corpus(tmp_path, [], []), str(tmp_path / "out")
        ).count()
        == 0
    )
    assert list(read_sequences(str(tmp_path / "out"))) == []
