"""Pipeline that converts raw documents into token shards in training order.

Every stage takes (spark, docs, sf_dir) and returns a DataFrame; all but the last preserve the columns of `docs`,
whatever their names. Texts are never truncated, and empty input produces empty output.

    spark-submit corpus_pipeline.py DATA_DIR NEW_OUTPUT_DIR
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from meterbook.llm.decontamination import find_leaks, remove_contaminated
from meterbook.llm.frames import materialize
from meterbook.llm.jaccard import Similarity, keep_one_per_group
from meterbook.llm.language_id import filter_identified, train_language_model
from meterbook.llm.queries import BENCHMARK, DOCUMENTS, is_held_out, standard_mix
from meterbook.llm.token_shards import write_token_shards
from meterbook.llm.tokenizer import load_vocabulary
from meterbook.plans.workspace import create_scratch_folder, scratch_scope
from meterbook.session import build_session


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language cannot be identified confidently, such as null texts and those without letters.

    The model is trained on rows that have both an id and a `lang`; if there are none, every document is dropped.
    Duplicate rows are either all kept or all dropped.
    """
    return filter_identified(docs, train_language_model(docs.where(~is_held_out())))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each group of near-duplicates (Jaccard threshold of 0.8 on five-word shingles).

    Rows with the same id are deduplicated. Rows without an id or without words are kept without being compared.
    """
    return keep_one_per_group(docs, Similarity(shingle_words=5, threshold=0.8))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item, either verbatim or with its names and numbers replaced.

    Matching uses only the text, so duplicate rows get the same result. Null and empty texts are kept.
    """
    return remove_contaminated(docs, find_leaks(docs, BENCHMARK.read(spark, sf_dir)))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source's documents to meet its target.

    Null is treated as a separate source, a null text has size zero, and duplicate rows are sampled equally often.
    """
    return standard_mix(docs).apply(docs)


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the token shards and return their index. Without `output_dir` they last until the application exits.

    Every row is written, including duplicates and null ids. A null or empty text yields only an end-of-text token.
    """
    return write_token_shards(
        docs,
        output_dir or create_scratch_folder(spark, "token-shards"),
        load_vocabulary(),
    )


STAGES = [
    ("language_id", identify_languages),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the stages on `documents`, materializing each intermediate result, and return the shard index."""
    docs = DOCUMENTS.read(spark, sf_dir)
    output_dir = output_dir or create_scratch_folder(spark, "token-shards")
    *transform_stages, (_, write_stage) = STAGES
    with scratch_scope():
        for name, stage in transform_stages:
            docs = materialize(stage(spark, docs, sf_dir), name)
        return write_stage(spark, docs, sf_dir, output_dir)


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into token shards in training order."
    )
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output_dir", help="a new folder for the shards")
    args = parser.parse_args()
    shard_index = run(build_session(), args.data_dir, args.output_dir)
    shard_index.selectExpr(
        "count(DISTINCT shard) AS shards",
        "count(*) AS sequences",
        "sum(n_tokens) AS tokens",
    ).show()


if __name__ == "__main__":
    main()
