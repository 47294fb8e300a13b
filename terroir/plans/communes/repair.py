"""Repair commune codes that are padded with whitespace or lost their leading zero in a spreadsheet."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terroir.functions.text import empty_as_null, trim_whitespace
from terroir.plans.territory.hierarchy import communes
from terroir.workspace import materialize

# The commune code column of each table.
CODE_COLUMNS = {
    "proprietes": "code_commune",
    "review_store": "code_commune",
    "valeurs_foncieres": "code_commune",
    "equipements": "code_commune",
    "villes": "code",
}


def validate_codes(tables: Mapping[str, DataFrame], areas: DataFrame) -> DataFrame:
    """Return one row per `CODE_COLUMNS` table and distinct code, with its `status`, `new_code` and `n_rows`.

    A null or blank code is `missing`, and an exact match for a commune code is `valid`. A code is `repaired` if it
    matches after trimming and, if four characters remain, adding a leading zero. Any other code is `unknown`.
    Matching is case-sensitive.
    """
    counts = (
        df.groupBy(
            F.lit(name).alias("source_table"),
            F.col(CODE_COLUMNS[name]).alias("old_code"),
        ).count()
        for name, df in tables.items()
    )
    trimmed_code = empty_as_null(trim_whitespace("old_code"))
    known_codes = communes(areas).select("code").distinct()
    normalized_code = F.when(
        F.length(trimmed_code) == 4, F.concat(F.lit("0"), trimmed_code)
    ).otherwise(trimmed_code)
    status = (
        F.when(F.isnotnull("exact"), "valid")
        .when(F.isnotnull("mended"), "repaired")
        .otherwise("unknown")
    )
    return (
        reduce(DataFrame.union, counts)
        .join(known_codes.toDF("exact"), F.col("old_code") == F.col("exact"), "left")
        .join(known_codes.toDF("mended"), normalized_code == F.col("mended"), "left")
        .select(
            "source_table",
            "old_code",
            F.when(trimmed_code.isNull(), "missing").otherwise(status).alias("status"),
            F.when(trimmed_code.isNotNull(), F.coalesce("exact", "mended")).alias(
                "new_code"
            ),
            F.col("count").alias("n_rows"),
        )
    )


def repair_tables(
    tables: Mapping[str, DataFrame], areas: DataFrame, folder: str
) -> DataFrame:
    """Copy each table to `folder/<name>.parquet` with only its codes changed, and return the `validate_codes` result.

    Rows with a missing or unknown code are written unchanged to `folder/quarantine/<name>.parquet`. Duplicates are kept.
    """
    validation_results = materialize(validate_codes(tables, areas))
    resolved_codes = validation_results.dropna(subset=["new_code"])
    for name, df in tables.items():
        code_column = CODE_COLUMNS[name]
        code_mapping = resolved_codes.filter(F.col("source_table") == name).select(
            "old_code", "new_code"
        )
        join_condition = F.col(code_column) == F.col("old_code")
        repaired = (
            df.join(code_mapping, join_condition)
            .withColumn(code_column, F.col("new_code"))
            .select(*df.columns)
        )
        repaired.write.parquet(f"{folder}/{name}.parquet")
        df.join(code_mapping, join_condition, "left_anti").write.parquet(
            f"{folder}/quarantine/{name}.parquet"
        )
    return validation_results
