"""Predefined corpus queries: functions of (spark, data_dir) over `documents` and related tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterbook.llm.decontamination import find_leaks, flag_contaminated
from meterbook.llm.frames import materialize
from meterbook.llm.jaccard import Similarity, similarity_groups
from meterbook.llm.language_id import train_language_model, with_language
from meterbook.llm.mixing import MixPlan, plan_mix, cyclic_weights, word_count
from meterbook.llm.secret_scan import (
    BASE_PATTERNS,
    EXAMPLE,
    LIVE,
    find_secrets,
    with_secret_spans,
)
from meterbook.llm.sharding import assign_shards, shard_of
from meterbook.llm.token_shards import write_token_shards
from meterbook.llm.tokenizer import load_vocabulary
from meterbook.plans.workspace import create_scratch_folder
from meterbook.sources.inputs import InputTable

DOCUMENTS = InputTable(
    "documents",
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
)
BENCHMARK = InputTable("benchmark", "item_id bigint, text string")
PAGES = InputTable("pages", "page_id bigint, url string, html string")
CONVERSATIONS = InputTable(
    "conversations", "conv_id bigint, turn bigint, role string, text string"
)

SHARDS = 16

# DuckDB reference query for `near_duplicate_groups`. It compares all document pairs that share a shingle.
NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), sets AS (
    SELECT doc_id, list_distinct(list_transform(
        range(1, least(len(words), greatest(len(words) - 3, 1)) + 1),
        lambda i: concat_ws(' ', words[i], words[i + 1], words[i + 2], words[i + 3])
    )) AS shingles
    FROM words
), postings AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS (
    SELECT a.doc_id, b.doc_id AS other
    FROM postings a JOIN postings b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
), reachable AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION
    SELECT reachable.doc_id, links.other FROM reachable JOIN links ON links.doc_id = reachable.reached
)
SELECT doc_id, len(shingles) AS n_shingles,
       (SELECT min(reached) FROM reachable WHERE reachable.doc_id = sets.doc_id) AS component_id,
       (SELECT count(*) FROM links WHERE links.doc_id = sets.doc_id) AS n_links
FROM sets
"""


def is_held_out() -> Column:
    """Return a predicate for the 25% of documents held out from language model training."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def standard_mix(docs: DataFrame, size: Column | None = None) -> MixPlan:
    """Plan a mix of 1.5 total epochs, with source weights cycling through 5, 2, 1 and at most 2 epochs per source."""
    return plan_mix(
        docs, cyclic_weights([5, 2, 1]), total_epochs=1.5, max_epochs=2, size=size
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the standard mix samples from each document, with its source's size and target."""
    word_counts = DOCUMENTS.read(spark, data_dir).select(
        "doc_id", "source", word_count("text").alias("size")
    )
    word_counts = materialize(word_counts, "word-counts")
    mixed = standard_mix(word_counts, F.col("size")).with_copies(word_counts)
    return mixed.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a calibrated confidence, excluding held-out documents from training."""
    docs = DOCUMENTS.read(spark, data_dir).withColumn("held_out", is_held_out())
    predictions = with_language(docs, train_language_model(docs.where("NOT held_out")))
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "rejected")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's credential spans, treating sources as owners and documents as repositories.

    Base pattern spans cover the full match, including the keyword in `token = "...`. `live` spans cover only the value.
    """
    docs = DOCUMENTS.read(spark, data_dir)
    secrets = find_secrets(docs, owner_column="source", repository_column="doc_id")
    scanned = with_secret_spans(docs, secrets, whole_matches=True)

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(field: str, value: str) -> Column:
        return (
            F.size(F.filter("secret_spans", lambda span: span[field] == value))
            .cast("long")
            .alias(f"n_{value}")
        )

    return scanned.select(
        "doc_id",
        *(count_spans("kind", rule.name) for rule in BASE_PATTERNS),
        F.sha2(
            format_spans(F.filter("secret_spans", lambda span: span.kind != LIVE)), 256
        ).alias("base_sha256"),
        format_spans(F.col("secret_spans")).alias("spans"),
        count_spans("kind", LIVE),
        count_spans("verdict", EXAMPLE),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's group and link count, using a Jaccard threshold of 0.85 over four-word shingles."""
    return similarity_groups(
        DOCUMENTS.read(spark, data_dir), Similarity(shingle_words=4, threshold=0.85)
    )


def training_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token shards in training order, and return the sequence index."""
    return write_token_shards(
        DOCUMENTS.read(spark, data_dir),
        create_scratch_folder(spark, "token-shards"),
        load_vocabulary(),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, and the shard it would be assigned to if one more shard were added."""
    sharded = assign_shards(
        DOCUMENTS.read(spark, data_dir).selectExpr(
            "doc_id",
            "coalesce(octet_length(text), 0) + 1L AS size",
            "crc32(coalesce(text, '')) AS text_crc32",
        ),
        SHARDS,
    )
    grown_shard = shard_of(sharded, "doc_id", SHARDS + 1).alias("grown_shard")
    return sharded.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("key").alias("law"),
        "shard",
        "slot",
        grown_shard,
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, either verbatim or with its names and numbers replaced."""
    docs = DOCUMENTS.read(spark, data_dir).select("doc_id", "text")
    return flag_contaminated(
        docs, find_leaks(docs, BENCHMARK.read(spark, data_dir))
    ).drop("text")
