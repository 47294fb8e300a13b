"""Score documents with a corpus-wide n-gram model that is never pruned, collected or broadcast.

Documents are partitioned into blocks of bounded size. Each block counts its n-grams and fetches their corpus-wide
counts through a `CountExchange`. It then builds the part of the `BackoffAutomaton` reachable from its own texts and
uses it to score them. Texts are shuffled once.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terroir.llm.automaton import BackoffAutomaton, NGramIndex, Smoothing, count_ngrams
from terroir.llm.corpus import null_as_empty
from terroir.llm.count_exchange import REQUESTS_SCHEMA, CountExchange, Totals

_SCORES = "held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"
# Per-row overhead added to the text length when sizing blocks.
_ROW_BYTES = 16


def score_documents(
    docs: DataFrame,
    held_out: Column,
    order: int = 3,
    smoothing: Smoothing = Smoothing(),
    block_bytes: int = 6 * 2**20,
    max_radix: int = 8192,
) -> DataFrame:
    """Train on the documents where `held_out` is false or null, then score all documents.

    Text is split on ASCII whitespace, with A-Z lowercased and one end-of-text token appended. N-grams are identified
    by a 55-bit hash. `block_bytes` and `max_radix` (the maximum fan-in of blocks per task) affect only performance.

    Returns one row per input row: `doc_id`, `held_out`, `n_tokens`, `n_known` (tokens seen in training), the corpus's
    `train_tokens`, and the text's log10 probability under add-one unigrams (`base_score`) and the model (`score`).

    A null or empty text has only the end-of-text token, and long texts are never truncated. Ids may be null or
    duplicated, and duplicate rows are counted each time in training. With no training data, every token is out of
    vocabulary and scores 0. Other columns are ignored, and empty input returns no rows.
    """
    if order < 1 or max_radix < 2:
        raise ValueError("the order is at least 1 and the radix at least 2")
    rows = docs.select(
        "doc_id",
        held_out.eqNullSafe(True).alias("held_out"),
        null_as_empty("text").alias("text"),
    )
    total_bytes = rows.agg(F.sum(F.octet_length("text") + _ROW_BYTES)).first()[0] or 0
    exchange = CountExchange.among(-(-total_bytes // block_bytes), max_radix)
    hashed = rows.withColumn("hash", F.xxhash64("doc_id", "held_out", "text"))
    blocks = hashed.mapInArrow(
        partial(_serialize_blocks, blocks=exchange.nodes), "block bigint, parcel binary"
    ).groupBy("block")

    def build_count_requests(payloads: pa.Table) -> pa.Table:
        block = _deserialize_block(payloads)
        local_counts = count_ngrams(
            block["text"].combine_chunks(), ~block["held_out"].to_numpy(), order
        )
        return exchange.requests(payloads["block"][0].as_py(), *local_counts)

    def score_block(payloads: pa.Table, replies: pa.Table) -> pa.Table:
        return _scored(
            _deserialize_block(payloads), Totals.from_replies(replies), order, smoothing
        )

    replies = exchange.replies(
        blocks.applyInArrow(build_count_requests, REQUESTS_SCHEMA)
    )
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {_SCORES}"
    return blocks.cogroup(replies.groupBy("receiver")).applyInArrow(score_block, schema)


def _serialize_blocks(
    batches: Iterator[pa.RecordBatch], blocks: int
) -> Iterator[pa.RecordBatch]:
    """Serialize rows by block as Arrow IPC with zstd, which compresses prose much better than the shuffle's LZ4.

    Duplicate rows are assigned to blocks round-robin so that no block overflows, regardless of input order.
    """
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    salts = defaultdict(partial(count, TaskContext.get().partitionId()))
    for batch in batches:
        block_ids = np.array(
            [
                (row_hash + next(salts[row_hash])) % blocks
                for row_hash in batch["hash"].tolist()
            ],
            np.int64,
        )
        sort_indices = np.argsort(block_ids)
        unique_block_ids, block_starts = np.unique(
            block_ids[sort_indices], return_index=True
        )
        payloads = []
        for start, end in pairwise([*block_starts, len(batch)]):
            with pa.ipc.new_stream(
                sink := pa.BufferOutputStream(), batch.schema, options=options
            ) as writer:
                writer.write(batch.take(sort_indices[start:end]))
            payloads.append(sink.getvalue().to_pybytes())
        yield pa.record_batch({"block": unique_block_ids, "parcel": payloads})


def _deserialize_block(payloads: pa.Table) -> pa.Table:
    return pa.concat_tables(
        pa.ipc.open_stream(payload.as_buffer()).read_all()
        for payload in payloads["parcel"]
    )


def _scored(
    rows: pa.Table, totals: Totals, order: int, smoothing: Smoothing
) -> pa.Table:
    """Score one block. `totals` follows the order of the block's n-gram keys, which is independent of row order."""
    ngrams = NGramIndex(rows["text"].combine_chunks(), order)
    counts = ngrams.by_number(totals.counts)
    train_tokens = totals.odd_count
    vocab_size = totals.odd_keys
    automaton = BackoffAutomaton(ngrams, counts, train_tokens, vocab_size, smoothing)
    return pa.table(
        {
            "doc_id": rows["doc_id"],
            "held_out": rows["held_out"],
            "n_tokens": ngrams.lengths,
            "n_known": ngrams.sum_by_text(np.minimum(counts[ngrams.tokens], 1)),
            "train_tokens": np.full(len(rows), train_tokens),
            "base_score": ngrams.sum_by_text(
                np.log10((counts[ngrams.tokens] + 1) / (train_tokens + vocab_size + 1))
            ),
            "score": ngrams.sum_by_text(automaton.traverse(ngrams.tokens)),
        }
    )
