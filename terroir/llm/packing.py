"""Best-fit decreasing packing of tokenised documents into training sequences, splitting only oversized documents.

Short chunks are hash-partitioned into pools of bounded size, and each pool is packed by one task, longest chunk first.
Each pool is a representative sample of the lengths, so this needs barely more sequences than packing globally.
"""

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terroir.llm.best_fit import BestFitPacker
from terroir.llm.tokens import TextEncoder
from terroir.llm.words import (
    binary_array,
    sizes_to_offsets,
    group_indices,
    iter_batch_slices,
)
from terroir.operators.evaluation import get_shuffle_partitions, spread
from terroir.workspace import materialize_with_metrics

_ID_TYPE = np.dtype("<u4")


def resolve_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a tokenizer file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_path: Path, capacity: int, eos_id: int
) -> DataFrame:
    """Tokenise each text, append `eos_id`, and split into chunks of `capacity` tokens. Only the first may be shorter.

    `tokenizer_path` is a JSON file for the `tokenizers` library and is only needed on the driver. Returns `doc_id`,
    `piece` (zero-based chunk index), `start` (token offset in the document), `length`, and `ids` as little-endian
    unsigned 32-bit integers.

    A null or empty text yields only the EOS token. Each row is chunked separately, even if its id is null or
    duplicated. Other columns are ignored, and empty input returns no rows.
    """
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for sub_batch in (
            batch[rows]
            for batch in batches
            for rows in iter_batch_slices(batch["text"])
        ):
            encoder = encoder or TextEncoder(tokenizer_json.value)
            yield _pieces(
                sub_batch["doc_id"],
                *encoder.encode(sub_batch["text"]),
                capacity,
                eos_id,
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, piece int, start bigint, length bigint, ids binary"
    return spread(docs.select("doc_id", "text")).mapInArrow(chunk_batches, schema)


def pack_chunks(
    chunks: DataFrame, capacity: int, chunks_per_pool: int = 20_000
) -> DataFrame:
    """Assign each chunk a `sequence_id` and a contiguous `offset` within it, based on its `length` (1 to `capacity`).

    Existing columns with those two names are replaced, and all others are preserved. Duplicate rows are packed
    separately. Chunks are materialized first and ties in length follow the stored order, so task retries are
    deterministic.
    """
    unassigned = chunks.drop("sequence_id", "offset")
    keyed = unassigned.select(
        F.struct("*").alias("row"),
        "length",
        F.monotonically_increasing_id().alias("key"),
    )
    is_full = F.col("length").eqNullSafe(capacity)
    materialized, metrics = materialize_with_metrics(keyed, short=F.count_if(~is_full))

    # Full chunks get even sequence ids and skip the shuffle. For short chunks, only the lengths are sent to the pools.
    full_chunks = materialized.filter(is_full).select(
        "row.*", (2 * F.col("key")).alias("sequence_id"), F.lit(0).alias("offset")
    )
    short_chunks = materialized.filter(~is_full)
    placements = _places(
        short_chunks.select("key", "length"),
        capacity,
        max(1, -(-metrics["short"] // chunks_per_pool)),
    )
    return full_chunks.union(
        short_chunks.join(placements, "key").select(
            "row.*", 2 * F.col("bin") + 1, "offset"
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its concatenated `ids` and its chunks' `doc_ids` and `offsets` in order."""
    chunks = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    columns = {
        "ids": token_ids,
        "doc_ids": F.col("pieces.doc_id"),
        "offsets": F.col("pieces.offset"),
    }
    return (
        packed.groupBy("sequence_id")
        .agg(chunks.alias("pieces"))
        .withColumns(columns)
        .drop("pieces")
    )


def _places(lengths: DataFrame, capacity: int, num_pools: int) -> DataFrame:
    """Assign each `key` a `bin` and an `offset`. Bin ids are unique across pools."""

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, current_pool = None, None
        for batch in batches:
            bins, offsets = [], []
            for pool, length in zip(batch["pool"].tolist(), batch["length"].tolist()):
                if pool != current_pool:
                    packer = BestFitPacker(capacity)
                    current_pool = pool
                local_bin, offset = packer.place(length)
                bins.append(local_bin * num_pools + pool)
                offsets.append(offset)
            yield pa.record_batch({"key": batch["key"], "bin": bins, "offset": offsets})

    pooled = lengths.withColumn(
        "pool", F.pmod(F.xxhash64("key"), F.lit(num_pools)).cast("int")
    )
    partitioned = pooled.repartitionById(
        min(num_pools, get_shuffle_partitions(lengths)), "pool"
    )
    sorted_lengths = partitioned.sortWithinPartitions("pool", F.desc("length"), "key")
    return sorted_lengths.mapInArrow(
        pack_partition, "key bigint, bin bigint, offset bigint"
    )


def _pieces(
    doc_ids: pa.Array,
    token_ids: np.ndarray,
    offsets: np.ndarray,
    capacity: int,
    eos_id: int,
) -> pa.RecordBatch:
    ids_with_eos = np.insert(
        token_ids.astype(_ID_TYPE, copy=False), offsets[1:], eos_id
    )
    num_full_chunks, remainder = np.divmod(np.diff(offsets), capacity)
    doc_index, chunk_index = group_indices(num_full_chunks + 1)
    first_length = remainder[doc_index] + 1
    length = np.where(chunk_index == 0, first_length, capacity)
    columns = {
        "doc_id": doc_ids.take(doc_index),
        "piece": chunk_index.astype(np.int32),
        "start": first_length + chunk_index * capacity - length,
        "length": length,
        "ids": binary_array(
            ids_with_eos, _ID_TYPE.itemsize * sizes_to_offsets(length)
        ).cast(pa.binary()),
    }
    return pa.record_batch(columns)
