"""Queries that run each operator on the tables in a data directory, using production settings.

Texts and token ids are reported as digests so that runs can be compared; the operators return them in full.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terroir.llm import (
    chat,
    decontamination,
    divergence,
    exact_dedup,
    language_model,
    line_dedup,
    manifest,
    minhash,
    packing,
    quality,
    sharding,
    simhash,
    warc,
)
from terroir.llm.attention import GatedAttention
from terroir.llm.corpus import in_fold, null_as_empty, read_table
from terroir.llm.signatures import MinHash
from terroir.workspace import materialize, scratch_folder

SHINGLE_WORDS, MAX_BIT_DISTANCE = 3, 2
MIN_LINE_LENGTH, MIN_LINE_DOCUMENTS = 20, 3
QUALITY_THRESHOLD = 0.7
WINDOW_WORDS = 10
TOKENIZER = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 1024
END_ID = 2
SHARDS = 8
WORD_PAIRS = MinHash(shingle_words=2, percent=80)
MIN_TERM_DOCUMENTS = 30
TERM_SMOOTHING = 5
TOP_TERMS = 50


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and the smallest id in its near-duplicate group."""
    groups = simhash.group_near_duplicates(
        read_table(spark, data_dir, "documents"), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups.select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def page_archive(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all pages to WARC files in `output` and report the records read back. Any corruption fails the query."""
    output = output or scratch_folder(spark)
    warc.write_archives(read_table(spark, data_dir, "pages"), output)
    records = warc.read_archives(spark, output).withColumn(
        "payload_bytes", F.length("payload").cast("long")
    )
    resolved = warc.resolve_revisits(
        materialize(records.drop("payload", "url")), ["payload_bytes"]
    )
    return resolved.filter(
        F.isnull(F.assert_true(F.isnull("error"), F.col("error")))
    ).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("original_page_id").alias("refers_to"),
    )


def shared_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines and return each document's total and dropped line counts and a digest of the remaining text."""
    docs = read_table(spark, data_dir, "documents")
    deduplicated = line_dedup.drop_duplicate_lines(
        docs, MIN_LINE_LENGTH, MIN_LINE_DOCUMENTS
    )
    return deduplicated.select(
        "row.doc_id",
        "n_lines",
        "n_dropped",
        F.sha2("kept_text", 256).alias("kept_sha256"),
    )


def train_quality_model(
    docs: DataFrame, data_dir: str, **sample_bounds: float
) -> GatedAttention | None:
    """Train the quality classifier on `docs`, holding out a quarter of the labels.

    `sample_bounds` may set `max_documents`, `max_bytes` and `giant_share`, as in `quality.fit_quality_model`.
    """
    labels = read_table(docs.sparkSession, data_dir, "labels")
    return quality.fit_quality_model(
        docs, labels.filter(~_has_held_out_label()), **sample_bounds
    )


def quality_scores(
    spark: SparkSession, data_dir: str, **sample_bounds: float
) -> DataFrame:
    """Return each document's quality score, predicted class, and whether its label was held out of training."""
    docs = read_table(spark, data_dir, "documents")
    scored = quality.score_quality(
        docs.select("doc_id", "text"),
        train_quality_model(docs, data_dir, **sample_bounds),
    )
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    return scored.select("row.doc_id", "score").select(
        "doc_id",
        _has_held_out_label().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def compute_chat_digests(
    spark: SparkSession, data_dir: str, extra_turns: DataFrame | None = None
) -> DataFrame:
    """Format all conversations, including any `extra_turns`, and compute digests of the parsed output."""
    turns = read_table(spark, data_dir, "conversations")
    formatted = chat.format_conversations(
        turns if extra_turns is None else turns.unionByName(extra_turns)
    )
    return chat.digest_conversations(formatted)


def chunk_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize `docs` into chunks that fit a training sequence, each with its token `ids` and their checksum."""
    chunks = packing.tokenize_and_chunk(
        docs,
        packing.resolve_tokenizer_path(TOKENIZER, tokenizer_dir),
        SEQUENCE_TOKENS,
        END_ID,
    )
    return chunks.withColumn("ids_crc32", F.crc32("ids"))


def packing_plan(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the training sequence and offset assigned to each document chunk."""
    chunks = chunk_documents(read_table(spark, data_dir, "documents"), tokenizer_dir)
    return packing.pack_chunks(chunks.drop("ids"), SEQUENCE_TOKENS)


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words in each document overlap with the benchmark, and which items they match."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids = F.array_join(F.sort_array(F.col("items").cast("array<string>")), ",")
    return decontamination.find_contamination(docs, benchmark, WINDOW_WORDS).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(item_ids, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring whitespace, and mark the longest text in each group as kept."""
    return exact_dedup.group_exact_duplicates(
        read_table(spark, data_dir, "documents"), prefer_longest=True
    )


def shard_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, balanced by row count and clustered by language, source and size."""
    size = F.octet_length(null_as_empty("text")).cast("long") + 1
    checksum = F.crc32(null_as_empty("text").cast("binary"))
    docs = read_table(spark, data_dir, "documents")
    metadata = materialize(
        docs.select(
            "doc_id", "lang", "source", size.alias("size"), checksum.alias("text_crc32")
        )
    )
    constants = {"law": F.lit("rows"), "grown_shard": F.lit(None).cast("int")}
    sharded = sharding.assign_shards(
        metadata, ["lang", "source", "size"], SHARDS, group="text_crc32"
    )
    columns = [
        "doc_id",
        "size",
        "text_crc32",
        "law",
        "shard",
        "slot",
        "grown_shard",
        "curve_index",
    ]
    return sharded.withColumns(constants).select(*columns)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's total and per-token log10 probability under a trigram model fit on 6/7 of the corpus."""
    scored = language_model.score_documents(
        read_table(spark, data_dir, "documents"), held_out=in_fold(2, 7)
    )
    return scored.withColumn("score_per_token", F.col("score") / F.col("n_tokens"))


def similar_text_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's distinct bigram count and the smallest id in its MinHash near-duplicate group."""
    groups = minhash.group_similar_texts(
        read_table(spark, data_dir, "documents"), WORD_PAIRS
    )
    return groups.selectExpr(
        "doc_id", "n_shingles", "component_id", "doc_id <=> component_id AS kept"
    )


def delivery_audit(
    spark: SparkSession, data_dir: str, delivery: DataFrame | None = None
) -> DataFrame:
    """Build the document manifest and verify the Merkle proof of each row in `delivery` (default: the documents)."""
    docs = read_table(spark, data_dir, "documents")
    results = manifest.verify(
        manifest.build_manifest(docs), docs if delivery is None else delivery
    )
    proof_digest = manifest.proof_digest("proof").alias("proof_sha256")
    return results.select(
        "doc_id", "leaf", "subroot", "root", proof_digest, "folded_root", "verified"
    )


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report vocabulary divergence between sources in the same language, and each source's overrepresented terms."""
    docs = read_table(spark, data_dir, "documents")
    return divergence.audit_sources(docs, MIN_TERM_DOCUMENTS, TERM_SMOOTHING, TOP_TERMS)


def _has_held_out_label() -> Column:
    return in_fold(2, 4)
