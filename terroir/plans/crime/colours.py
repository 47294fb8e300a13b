"""The colour scale of the crime map."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Each band's exclusive upper bound, as a per-mille share, and its colour.
BANDS = (
    (3, "#E8F5E8"),
    (5, "#C8E6C9"),
    (7, "#A5D6A7"),
    (9, "#81C784"),
    (14, "#FFE082"),
    (18, "#FFCC02"),
    (25, "#FF9800"),
    (50, "#F57C00"),
    (75, "#F4511E"),
    (100, "#F44336"),
    (150, "#D32F2F"),
    (200, "#B71C1C"),
    (300, "#880E4F"),
    (400, "#6A1B9A"),
    (500, "#4A148C"),
    (1000, "#311B92"),
    (2000, "#1A237E"),
    (3000, "#0D47A1"),
    (5000, "#01579B"),
    (10000, "#006064"),
)
NO_OFFENCES_COLOUR = "#FFFFFF"
OFF_SCALE_COLOUR = "#9E9E9E"


def share_colour(share_column: str) -> Column:
    """Map a per-mille share to the colour of the first band whose bound exceeds it. Zero, null and NaN are white."""
    when_clauses = " ".join(
        f"WHEN {share_column} < {bound} THEN '{colour}'" for bound, colour in BANDS
    )
    is_zero = f"nanvl(coalesce({share_column}, 0), 0) = 0"
    return F.expr(
        f"CASE WHEN {is_zero} THEN '{NO_OFFENCES_COLOUR}' {when_clauses} ELSE '{OFF_SCALE_COLOUR}' END"
    )


def build_legend(spark: SparkSession) -> DataFrame:
    """Build the map legend with each band's per-mille bounds (lower inclusive, upper exclusive) and colour."""
    lower_bounds = [0, *(bound for bound, _ in BANDS[:-1])]
    bands = zip(lower_bounds, BANDS, strict=True)
    rows = ", ".join(
        f"({lower}, {upper}, '{colour}')" for lower, (upper, colour) in bands
    )
    return spark.sql(
        f"VALUES {rows} AS legend(from_pour_mille, below_pour_mille, color)"
    )
