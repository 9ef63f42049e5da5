"""Write and read a corpus as binary token shards in training order.

Documents are shuffled, tokenized, terminated with the end-of-text token and packed into fixed-length sequences.
A keyed permutation assigns each sequence a global slot, and each shard stores a contiguous range of slots. A trainer
reads the shards sequentially and can resume from any slot with a single seek.

    shards/shard=N/   one file of records: the token ids, followed by the non-padding token count as a uint32
    index/            Parquet: metadata for the sequence in each slot
    manifest.json     the `ShardLayout`; it is written last, so its presence marks the output as complete

All numbers are little-endian. Token ids take two bytes if the vocabulary size allows it, and four otherwise.
"""

import json
import math
import os
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
import tiktoken
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterbook.functions.evaluation import prevent_filter_pushdown
from meterbook.llm.arrays import Lists, slice_batches, concat_ranges
from meterbook.llm.frames import releasing_shuffles, materialize
from meterbook.llm.permutation import permute
from meterbook.llm.tokenizer import encode
from meterbook.plans.groups import get_shuffle_partitions
from meterbook.plans.workspace import scratch_scope, write_and_read
from meterbook.sources.filesystem import Location

_SEQUENCE_COLUMNS = "number bigint, n_tokens int, doc_ids array<bigint>, doc_starts array<int>, token_bytes binary"

# One task packs each block and pads only its last sequence. `_MAX_BLOCKS` caps the broadcast size of block offsets.
_DOCUMENTS_PER_BLOCK = 4096
_MAX_BLOCKS = 1 << 18
_COPIES_PER_BLOCK = 16
_SLICE_BYTES = 1 << 20


@dataclass(frozen=True)
class ShardLayout:
    """Metadata that a reader needs to locate and decode any slot."""

    sequences: int
    sequence_length: int
    sequences_per_shard: int
    id_type: str
    end_of_text: int
    vocabulary: str
    key: int

    @property
    def record(self) -> np.dtype:
        return np.dtype(
            [("token_ids", self.id_type, (self.sequence_length,)), ("n_tokens", "<u4")]
        )

    @property
    def shards(self) -> int:
        return -(-self.sequences // self.sequences_per_shard)


def write_token_shards(
    docs: DataFrame,
    path: str,
    vocabulary: tiktoken.Encoding,
    sequence_length: int = 2048,
    sequences_per_shard: int = 8192,
    key: int = 0,
    waves: int = 2,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Write all texts as token shards to a new `path`, without truncation, and return the written index.

    Output is deterministic for the same rows and key, regardless of partitioning or retries. Long texts span multiple
    sequences. A null or empty text produces only an end-of-text token. Duplicate rows are all written, each at
    its own position. Ids must be integers or null. Other columns are ignored, and empty input produces no shards.

    Args:
        waves: number of passes used to write the shards. More passes reduce peak shuffle storage.

    Returns:
        One row per sequence: slot, shard, byte_offset, n_tokens (excluding padding), `doc_ids` with their offsets in
        `doc_starts` (negative if a document began in an earlier sequence), and the crc32 of the token bytes.
    """
    if not 0 < sequence_length < 2**24 or min(sequences_per_shard, waves) < 1:
        raise ValueError(
            "sequence_length, sequences_per_shard and waves must be positive, the first below 2**24."
        )
    spark = docs.sparkSession
    if Location(spark, path).names():
        raise FileExistsError(f"{path} is not empty.")
    id_type = "<u2" if vocabulary.n_vocab <= 2**16 else "<u4"
    broadcast_vocabulary = spark.sparkContext.broadcast(vocabulary)

    with scratch_scope():
        blocks = _shuffled_blocks(
            docs.select(F.col(id_column).cast("long"), text_column).toDF(
                "doc_id", "text"
            ),
            key,
        )
        packed = blocks.mapInArrow(
            lambda batches: _pack_sequences(
                batches, broadcast_vocabulary.value, sequence_length, id_type
            ),
            _SEQUENCE_COLUMNS,
        )
        packed = materialize(
            packed.withColumn("block", F.spark_partition_id()), "sequences"
        )
        layout = ShardLayout(
            packed.count(),
            sequence_length,
            sequences_per_shard,
            id_type,
            vocabulary.eot_token,
            vocabulary.name,
            key,
        )
        sharded = _with_slots(packed, layout)
        shards_per_wave = max(math.ceil(layout.shards / waves), 1)
        for first_shard in range(0, layout.shards, shards_per_wave):
            _write_shards(
                sharded,
                range(first_shard, min(first_shard + shards_per_wave, layout.shards)),
                f"{path}/shards",
            )
        byte_offset = F.col("slot") % sequences_per_shard * layout.record.itemsize
        index = sharded.withColumns(
            {"byte_offset": byte_offset, "crc32": F.crc32("token_bytes")}
        )
        index = index.select(
            "slot", "shard", "byte_offset", "n_tokens", "doc_ids", "doc_starts", "crc32"
        )
        index = write_and_read(index, f"{path}/index")
    Location(spark, f"{path}/manifest.json").create_text(
        json.dumps(asdict(layout), indent=2)
    )
    return index


def read_sequences(path: str, first_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield the unpadded token ids of each sequence, starting at `first_slot`. Does not require a Spark session."""
    filesystem, root = fs.FileSystem.from_uri(
        path if ":/" in path else os.path.abspath(path)
    )
    with filesystem.open_input_stream(f"{root}/manifest.json") as manifest:
        layout = ShardLayout(**json.loads(manifest.read()))
    first_shard, records_to_skip = divmod(
        min(first_slot, layout.sequences), layout.sequences_per_shard
    )
    for shard in range(first_shard, layout.shards):
        file_infos = filesystem.get_file_info(
            fs.FileSelector(f"{root}/shards/shard={shard}")
        )
        (shard_path,) = (
            info.path for info in file_infos if info.base_name.startswith("part-")
        )
        with filesystem.open_input_file(shard_path) as file:
            file.seek(
                records_to_skip * layout.record.itemsize if shard == first_shard else 0
            )
            while data := file.read(layout.record.itemsize):
                (record,) = np.frombuffer(data, layout.record)
                yield record["token_ids"][: record["n_tokens"]]


def _shuffled_blocks(docs: DataFrame, key: int) -> DataFrame:
    """Shuffle documents into a pseudorandom order seeded by `key`, with one partition per block.

    The few duplicates of a row produced by mixing share a block, so they can be numbered without another
    shuffle. Each gets its own sort key, and the sequence permutation later spreads them across the output.
    """
    num_rows, max_copies = (
        docs.groupBy("doc_id")
        .count()
        .agg(F.sum("count"), F.max("count"))
        .fillna(1)
        .first()
    )
    num_blocks = min(math.ceil(num_rows / _DOCUMENTS_PER_BLOCK), _MAX_BLOCKS)
    docs = (
        _salt_repeated_rows(docs)
        if max_copies > _COPIES_PER_BLOCK
        else docs.selectExpr("*", "0L AS handful")
    )
    copy_number = (
        F.row_number().over(Window.partitionBy("draw", "block").orderBy("doc_id"))
        if max_copies > 1
        else F.lit(1)
    )
    return (
        docs.withColumn("draw", F.xxhash64(F.lit(key), "doc_id", "text", "handful"))
        .withColumn("block", F.pmod("draw", F.lit(num_blocks)).cast("int"))
        .repartitionById(num_blocks, "block")
        .withColumn("place", F.xxhash64("draw", copy_number))
        .sortWithinPartitions("place", "doc_id")
        .select("doc_id", "text")
    )


def _salt_repeated_rows(docs: DataFrame) -> DataFrame:
    """Add a salt column, `handful`, that splits a row's duplicates into small groups to spread them across blocks."""
    chunk_size = _DOCUMENTS_PER_BLOCK
    chunks = (
        docs.groupBy("doc_id", "text")
        .count()
        .selectExpr("*", f"explode(sequence(0L, count - 1, {chunk_size})) AS first")
    )
    chunks = chunks.where("first = 0").union(
        chunks.where("first > 0").repartition("doc_id", "first")
    )
    copies = chunks.selectExpr(
        "*", f"explode(sequence(first, least(first + {chunk_size}, count) - 1)) AS copy"
    )
    return copies.selectExpr(
        "doc_id", "text", f"copy div {_COPIES_PER_BLOCK} AS handful"
    )


def _pack_sequences(
    batches: Iterable[pa.RecordBatch],
    vocabulary: tiktoken.Encoding,
    length: int,
    id_type: str,
) -> Iterator[pa.RecordBatch]:
    """Tokenize one block and pack it into fixed-length sequences, buffering leftover tokens for the next batch."""
    tokens = np.empty(0, id_type)
    doc_ids = pa.array([], pa.int64())
    starts = np.empty(0, np.int64)
    sequence_offset = 0
    for batch in slice_batches(batches, _SLICE_BYTES):
        encoded = encode(vocabulary, batch["text"])
        doc_ids = pa.concat_arrays([doc_ids, batch["doc_id"]])
        starts = np.concatenate(
            [starts, len(tokens) + encoded.bounds[:-1] + np.arange(len(encoded))]
        )
        tokens = np.append(
            tokens,
            np.insert(
                encoded.values.astype(id_type), encoded.bounds[1:], vocabulary.eot_token
            ),
        )
        num_packed_tokens = len(tokens) - len(tokens) % length
        yield _build_sequence_batch(
            tokens[:num_packed_tokens].reshape(-1, length),
            length,
            doc_ids,
            starts,
            sequence_offset,
        )
        num_packed_docs = np.searchsorted(
            np.append(starts[1:], len(tokens)), num_packed_tokens, side="right"
        )
        tokens = tokens[num_packed_tokens:]
        doc_ids = doc_ids[num_packed_docs:]
        starts = starts[num_packed_docs:] - num_packed_tokens
        sequence_offset += num_packed_tokens // length
    if len(tokens):
        padded = np.pad(
            tokens, (0, length - len(tokens)), constant_values=vocabulary.eot_token
        )
        yield _build_sequence_batch(
            padded.reshape(1, length), len(tokens), doc_ids, starts, sequence_offset
        )


def _build_sequence_batch(
    sequences: np.ndarray,
    n_tokens: int,
    doc_ids: pa.Array,
    starts: np.ndarray,
    sequence_offset: int,
) -> pa.RecordBatch:
    """Build a record batch of `sequences` numbered from `sequence_offset`, with the documents each one overlaps."""
    num_sequences, length = sequences.shape
    sequence_starts = np.arange(num_sequences) * length
    first_doc_indices = np.searchsorted(starts, sequence_starts, side="right") - 1
    doc_counts = np.searchsorted(starts, sequence_starts + length) - first_doc_indices
    doc_indices = concat_ranges(first_doc_indices, doc_counts)
    doc_starts = Lists.of_sizes(
        (starts[doc_indices] - np.repeat(sequence_starts, doc_counts)).astype(np.int32),
        doc_counts,
    )
    return pa.record_batch(
        {
            "number": sequence_offset + np.arange(num_sequences),
            "n_tokens": np.full(num_sequences, n_tokens, np.int32),
            "doc_ids": pa.ListArray.from_arrays(
                doc_starts.bounds, doc_ids.take(doc_indices)
            ),
            "doc_starts": doc_starts.to_arrow(),
            "token_bytes": pa.array(
                [sequence.tobytes() for sequence in sequences], pa.binary()
            ),
        }
    )


def _with_slots(packed: DataFrame, layout: ShardLayout) -> DataFrame:
    """Add `slot`, each sequence's permuted global position, and the `shard` that contains that slot."""
    block_counts = packed.groupBy("block").count().toArrow()
    block_sizes = np.bincount(
        block_counts["block"].to_numpy(), block_counts["count"].to_numpy()
    ).astype(np.int64)
    block_offsets = np.cumsum(block_sizes) - block_sizes

    @F.arrow_udf("bigint")
    def compute_slot(block: pa.Array, sequence_number: pa.Array) -> pa.Array:
        return pa.array(
            permute(
                block_offsets[block.to_numpy()] + sequence_number.to_numpy(),
                layout.sequences,
                layout.key,
            )
        )

    sequences = packed.withColumn(
        "slot", prevent_filter_pushdown(compute_slot("block", "number"))
    )
    return sequences.withColumn(
        "shard", F.expr(f"int(slot div {layout.sequences_per_shard})")
    )


def _write_shards(sharded: DataFrame, shard_ids: range, path: str) -> None:
    """Write the given shards, one contiguous range per task. Slots are dense, so range partitioning needs no sampling.

    Spark's text sink passes bytes through unchanged and commits files safely under retries on any file
    system. It requires a line separator, which here supplies the token count's most significant byte (always zero).
    """
    count_bytes = [
        F.unhex(F.lpad(F.hex(F.shiftright("n_tokens", shift) % 256), 2, "0"))
        for shift in (0, 8, 16)
    ]
    num_tasks = min(len(shard_ids), get_shuffle_partitions(sharded.sparkSession))
    records = (
        sharded.where(F.col("shard").between(shard_ids[0], shard_ids[-1]))
        .select(
            "shard",
            "slot",
            F.concat("token_bytes", *count_bytes).cast("string").alias("record"),
        )
        .repartitionById(
            num_tasks,
            F.expr(
                f"int((shard - {shard_ids[0]}) * {num_tasks}L div {len(shard_ids)})"
            ),
        )
        .sortWithinPartitions("shard", "slot")
        .drop("slot")
    )
    with releasing_shuffles(sharded.sparkSession):
        writer = (
            records.write.mode("append")
            .partitionBy("shard")
            .option("maxRecordsPerFile", 0)
        )
        writer.text(path, compression="none", lineSep="\0")
