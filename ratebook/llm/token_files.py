"""Read and write a corpus as compressed token ids, sorted by document id.

Token ids are replaced by their frequency rank in the corpus, most frequent first, so that most take
one byte in the `varbyte` encoding. A token folder contains three Parquet tables:

- `ranks`: `rank`, `token_id` and `count` for every token that occurs.
- `tokens`: one file per shard and one row per document, with `shard`, `offset` (token offset within
  the shard), `doc_id`, `n_tokens`, and the `control` and `data` bytes in separate columns.
- `shards`: `shard` and `start`, the total token count of all earlier shards. Written last.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    row_number,
    spark_partition_id,
    xxhash64,
)

from ratebook.llm import varbyte
from ratebook.llm.batches import lengths_to_offsets, pack_bytes, pieces, unpack_bytes
from ratebook.llm.tokenizing import TextEncoder
from ratebook.sources.scratch import Scratch

_ENCODED_SCHEMA = "doc_id long, n_tokens long, control binary, data binary"
_CHUNK_BYTES = 2**19


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_path: str, eos_token_id: int
) -> None:
    """Tokenize each text in full, append `eos_token_id`, and write the ids to a new `folder`.

    Texts are tokenized once, and only the encoded bytes are shuffled. An empty or null text yields
    just the EOS token. Every row is written: rows with the same id are adjacent, ordered by content
    hash, and null ids sort first. Frequency ties are broken by token id. Other columns are ignored,
    and empty input produces files with no documents. `folder` must not already exist.
    """
    spark = docs.sparkSession
    encoder = TextEncoder(tokenizer_path, eos_token_id)
    with Scratch(spark) as scratch:
        ids = encoder.packed_ids(spark, "text").alias("ids")
        tokenized = scratch.keep(
            docs.select(col("doc_id").cast("long"), ids), compression="zstd"
        )
        _rank_tokens(tokenized, encoder).write.parquet(f"{folder}/ranks")
        rank_of = np.zeros(encoder.id_count, np.uint32)
        ranked_ids = _read_ranked_token_ids(spark, folder)
        rank_of[ranked_ids] = np.arange(len(ranked_ids))
        sort_keys = ["doc_id", xxhash64("control", "data")]
        (
            tokenized.mapInArrow(
                partial(_encode_batches, rank_of, encoder.id_type), _ENCODED_SCHEMA
            )
            .repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
            .mapInArrow(_with_offsets, f"{_ENCODED_SCHEMA}, offset long")
            .withColumn("shard", spark_partition_id())
            .write.parquet(f"{folder}/tokens", compression="none")
        )
    # There is one shard per shuffle partition, so this table fits in one task and can be broadcast.
    shard_sizes = (
        _read_encoded_tokens(spark, folder)
        .groupBy("shard")
        .agg(F.sum("n_tokens").alias("n_tokens"))
    )
    start = F.sum("n_tokens").over(Window.orderBy("shard")) - col("n_tokens")
    shard_sizes.select("shard", start.alias("start")).write.parquet(f"{folder}/shards")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's `doc_id`, `start` (global token offset), `n_tokens` and `ids`.

    `ids` contains the original token ids, packed as little-endian unsigned 32-bit integers.
    """
    ranked_ids = _read_ranked_token_ids(spark, folder)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in pieces(batches, "data", _CHUNK_BYTES):
            counts = chunk["n_tokens"].to_numpy()
            ids = ranked_ids.take(
                varbyte.decode(chunk["control"], chunk["data"], counts)
            )
            metadata = chunk.select(["doc_id", "start", "n_tokens"])
            yield metadata.append_column(
                "ids", pack_bytes(ids, 4 * lengths_to_offsets(counts))
            )

    shards = spark.read.schema("shard int, start long").parquet(f"{folder}/shards")
    return (
        _read_encoded_tokens(spark, folder)
        .join(broadcast(shards), "shard")
        .withColumn("start", col("start") + col("offset"))
        .mapInArrow(
            decode_batches, "doc_id long, start long, n_tokens long, ids binary"
        )
    )


def _read_encoded_tokens(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(f"{_ENCODED_SCHEMA}, offset long, shard int").parquet(
        f"{folder}/tokens"
    )


def _rank_tokens(tokenized: DataFrame, encoder: TextEncoder) -> DataFrame:
    """Rank tokens by frequency. Partial and final results have at most one row per token id."""
    vocab_size = encoder.id_count
    id_type = encoder.id_type

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size, np.int64)
        for chunk in pieces(batches, "ids"):
            counts += np.bincount(
                unpack_bytes(chunk["ids"])[0].view(id_type), minlength=vocab_size
            )
        yield pa.record_batch(
            {"token_id": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    return (
        tokenized.select("ids")
        .mapInArrow(count_tokens, "token_id long, count long")
        .groupBy("token_id")
        .agg(F.sum("count").alias("count"))
        .withColumn(
            "rank", row_number().over(Window.orderBy(desc("count"), "token_id")) - 1
        )
    )


def _read_ranked_token_ids(spark: SparkSession, folder: str) -> np.ndarray:
    ranks = (
        spark.read.schema("rank int, token_id long")
        .parquet(f"{folder}/ranks")
        .toArrow()
    )
    return ranks.sort_by("rank")["token_id"].to_numpy().astype("<u4")


def _encode_batches(
    rank_of: np.ndarray, id_type: np.dtype, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in pieces(batches, "ids", _CHUNK_BYTES):
        id_bytes, offsets = unpack_bytes(chunk["ids"])
        counts = np.diff(offsets) // id_type.itemsize
        control, data = varbyte.encode(rank_of.take(id_bytes.view(id_type)), counts)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_tokens": counts,
                "control": control,
                "data": data,
            }
        )


def _with_offsets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    base_offset = 0
    for batch in batches:
        offsets = base_offset + lengths_to_offsets(batch["n_tokens"].to_numpy())
        base_offset = offsets[-1]
        yield batch.append_column("offset", pa.array(offsets[:-1]))
