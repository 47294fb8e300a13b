"""Pipeline that turns raw documents into packed training sequences.

Each stage reads the previous stage's output. Results are materialized to shared storage between stages, so losing an
executor never requires recomputing more than part of one stage.

Every stage processes texts of any length without truncation, accepts nulls in any column, and returns no rows for
empty input. All but the last pass extra columns through unchanged, regardless of their names.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terroir.llm import decontamination, line_dedup, packing, quality, queries, simhash
from terroir.llm.corpus import read_table
from terroir.session import build_session
from terroir.workspace import materialize

MIN_RETAINED_RATIO = 0.2


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the quality classifier on the labels in `sf_dir` and drop low-quality documents.

    Null text is scored as empty text, and duplicate rows are kept or dropped together. Without labels, all are kept.
    """
    return quality.drop_low_quality(
        docs, queries.train_quality_model(docs, sf_dir), queries.QUALITY_THRESHOLD
    )


def strip_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines across documents and recompute `n_chars` for the modified documents.

    A document that loses lines is dropped if it retains under a fifth of its text or is an exact duplicate of one with
    a larger id, because the next stage could no longer detect it as a duplicate. Null or empty input texts are kept.
    Rows sharing an id count as one document, and a duplicate line is kept in the document with the largest id.
    """
    deduped_df = line_dedup.drop_duplicate_lines(
        docs, queries.MIN_LINE_LENGTH, queries.MIN_LINE_DOCUMENTS
    )
    updated_row = F.col("row").withField("text", F.col("kept_text"))
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField(
            "n_chars", F.length("kept_text").cast(docs.schema["n_chars"].dataType)
        )
    row = F.when(F.col("n_dropped") > 0, updated_row).otherwise(F.col("row"))
    return (
        line_dedup.filter_by_retained_ratio(deduped_df, docs, MIN_RETAINED_RATIO)
        .select(row.alias("row"))
        .select("row.*")
    )


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of SimHash near-duplicates.

    Null texts and texts without words form one group. Null ids sort last, and duplicate rows are reduced to one.
    """
    return simhash.drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE
    )


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap with the benchmark in `sf_dir`.

    Each row is checked independently, even if its id is null or duplicated. Null and empty texts are uncontaminated.
    """
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark"), queries.WINDOW_WORDS
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and assign each chunk, with its token ids, a position in a training sequence.

    Null or empty text yields only the end token. Every row is packed, even if its id is null or duplicated.
    """
    return packing.pack_chunks(queries.chunk_documents(docs), queries.SEQUENCE_TOKENS)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", strip_shared_lines),
    ("simhash_near_dedup", keep_one_of_near_copies),
    ("benchmark_decontamination", keep_uncontaminated),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`. `packing.assemble_sequences` concatenates the resulting chunks."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn a folder's documents into packed training sequences."
    )
    parser.add_argument(
        "data", help="folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("result", help="new folder for the sequences, as Parquet")
    options = parser.parse_args()
    packing.assemble_sequences(
        run(build_session("corpus pipeline"), options.data)
    ).write.parquet(options.result)
