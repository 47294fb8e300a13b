"""Normalize the open-data table of festivals, whose column names contain spaces and accents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Source columns to keep, mapped to their normalized names.
COLUMNS = {
    "Nom de la manifestation": "nom_manifestation",
    "région": "region",
    "domaine": "domaine",
    "Complément domaine": "complement_domaine",
    "département": "departement",
    "périodicité": "periodicite",
    "Mois habituel de début": "mois_debut",
    "Site web": "site_web",
}


def normalize_column_names(festivals: DataFrame) -> DataFrame:
    """Select the eight descriptive columns and rename them so they need no quoting. Values are unchanged."""
    return festivals.select(
        *(F.col(f"`{source}`").alias(target) for source, target in COLUMNS.items())
    )
