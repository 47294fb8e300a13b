"""Near-duplicate detection with SimHash fingerprints (Charikar, 2002), matched using a trie self-join."""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terroir.llm.corpus import document_key, keep_group_representatives
from terroir.llm.hamming_trie import link_fingerprints
from terroir.operators.evaluation import spread
from terroir.operators.components import connected_components
from terroir.operators.joins import join_lookup
from terroir.workspace import materialize

_SEED = 42
_SHINGLES_PER_BATCH = 2**16


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute the SimHash of `text` as a signed 64-bit integer.

    Text is split on ASCII whitespace, with A-Z lowercased. Each shingle, including duplicates, is joined with
    spaces and hashed with XXH64. An output bit is 1 if it is set in more than half of the hashes. A text with too few
    words forms a single shingle; nulls and texts without words return 0.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        encoded = (text.as_py() or b"" for text in texts.cast(pa.large_binary()))
        return pa.array([_simhash(text, shingle_words) for text in encoded], pa.int64())

    return F.arrow_udf(fingerprint_batch, "long")(text)


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance `max_distance`.

    Returns one row per input row: its `document` key, `doc_id`, `fingerprint`, the group's smallest id as
    `component_id`, and `leads`, which flags the group's representative. Duplicates are not expanded into pairs.

    Nulls and texts without words have fingerprint 0 and are matched normally. Texts are never truncated.
    Null ids sort last, and duplicate rows get identical results. Other columns are ignored, and empty input
    returns no rows.
    """
    texts = spread(docs.select("doc_id", "text"))
    fingerprints = materialize(
        texts.select(
            document_key(), fingerprint("text", shingle_words).alias("fingerprint")
        )
    )
    edges = materialize(link_fingerprints(fingerprints, max_distance))
    components = materialize(
        connected_components(edges).toDF("fingerprint", "component")
    )
    labelled = fingerprints.join(components, "fingerprint", "left")
    labelled = materialize(
        labelled.withColumn("component", F.coalesce("component", "fingerprint"))
    )
    representative = F.min(F.struct(F.isnull("document.doc_id"), "document"))[
        "document"
    ]
    return join_lookup(
        labelled,
        labelled.groupBy("component").agg(representative.alias("leader")),
        ["component"],
    ).select(
        "document",
        "document.doc_id",
        "fingerprint",
        F.col("leader.doc_id").alias("component_id"),
        (F.col("document") == F.col("leader")).alias("leads"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row, with all its columns, per `group_near_duplicates` group, even if that row is duplicated."""
    return keep_group_representatives(
        docs, group_near_duplicates(docs, shingle_words, max_distance)
    )


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), ">u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for batch_start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(
            hashes[batch_start : batch_start + _SHINGLES_PER_BATCH].view(np.uint8)
        )
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), signed=True
    )
