"""Healthcare access metrics derived from the cleaned table of health facilities."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terroir.functions.geo import is_valid_coordinate
from terroir.operators.nearest import nearest_candidates
from terroir.operators.ordering import first_per_group
from terroir.plans.territory.hierarchy import communes, filter_geolocated


def summarise_facilities(facilities: DataFrame) -> DataFrame:
    """Aggregate facilities by département and type, deduplicating on non-null `osm_id` by keeping the last record."""
    keyed = facilities.withColumn(
        "unmapped_record", F.when(F.col("osm_id").isNull(), F.col("record_no"))
    )
    latest = first_per_group(
        keyed, ["osm_id", "unmapped_record"], [F.desc("record_no")]
    )
    return latest.groupBy("code_departement", "type").agg(
        F.count("*").alias("facilities"),
        F.count_if("urgence").alias("with_emergency"),
        F.count_if("acces_handicapes").alias("accessible"),
        F.sum("capacite").alias("capacity"),
        F.max("osm_date_maj").alias("last_update"),
    )


def find_nearest_emergency_facility(
    areas: DataFrame, facilities: DataFrame
) -> DataFrame:
    """Return each geolocated commune's nearest emergency facility, with no distance limit, or null if none exists."""
    centres = filter_geolocated(communes(areas)).select("code", "lat", "lon")
    emergency_facilities = facilities.filter(
        F.col("urgence") & is_valid_coordinate("lat", "lon")
    ).select("record_no", "nom", "lat", "lon")
    candidates = nearest_candidates(
        centres, emergency_facilities, k=1, tie_break="record_no"
    )
    nearest = first_per_group(candidates, ["code"], ["distance_m", "record_no"])
    return (
        centres.select("code")
        .join(nearest, "code", "left")
        .select("code", "record_no", "nom", "distance_m")
    )
