"""A store that serves one area's sales, offences, tax or amenities without full table scans.

Each dataset is partitioned by area, and its catalogue maps each area to its partitions. The crime map has a different
access pattern (all areas for one level, unit and year), so a second copy of the offences is sorted by those keys.
"""

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terroir.functions.codes import AREA_KEYS, COMMUNE, DEPARTEMENT
from terroir.sources.shelves import ShelvedTable
from terroir.sources.tables import SCHEMAS
from terroir.sources.versioned import VersionedTable


@dataclass(frozen=True)
class DatasetSpec:
    """A dataset's source `table` and the SQL expressions for each row's `period`, `level` and `code`."""

    table: str
    period: str
    level: str = "niveau"
    code: str = "code"


DATASETS = {
    "sales": DatasetSpec("fonciers", "date_format(date_mutation, 'yyyy-MM-dd')"),
    "crime": DatasetSpec("reputations", "annee"),
    "tax": DatasetSpec(
        "taxe_fonciers",
        "exercice",
        level=f"IF(niveau = 'dep', '{DEPARTEMENT}', niveau)",
    ),
    "amenities": DatasetSpec(
        "equipements", "string(NULL)", level=f"'{COMMUNE}'", code="code_commune"
    ),
}

_MAP_LAYERS = "crime-by-layer"
_LAYER_KEY = ["niveau", "unite_de_compte", "annee"]


@dataclass(frozen=True)
class FactStore:
    """Partitioned fact tables stored under `root`."""

    spark: SparkSession
    root: str

    def publish(self, dataset: str, df: DataFrame) -> None:
        """Overwrite a dataset, keeping duplicates and unknown areas and quarantining rows with a null area key."""
        spec = _get_dataset_spec(dataset)
        level, code, period = map(F.expr, (spec.level, spec.code, spec.period))
        has_area = level.isNotNull() & code.isNotNull()
        valid_rows = df.filter(has_area).withColumns({"niveau": level, "code": code})

        def compute_area_stats(partitioned: DataFrame) -> DataFrame:
            period_bounds = F.min(period).alias("first_period"), F.max(period).alias(
                "last_period"
            )
            return partitioned.groupBy("shelf", *AREA_KEYS).agg(
                F.count("*").alias("n_rows"), *period_bounds
            )

        self._quarantine(dataset).publish(df.filter(~has_area))
        self._table(dataset).publish(valid_rows, AREA_KEYS, compute_area_stats)
        if dataset == "crime":
            self._table(_MAP_LAYERS).publish(
                valid_rows,
                _LAYER_KEY,
                lambda partitioned: partitioned.groupBy("shelf", *_LAYER_KEY).count(),
            )

    def area_rows(self, dataset: str, level: str, code: str) -> DataFrame:
        """Return a dataset's rows for one area, with all columns. The result is empty if the area has no data."""
        _get_dataset_spec(dataset)
        return self._matching(dataset, dict(zip(AREA_KEYS, (level, code))))

    def crime_layer(self, level: str, unit: str, year: str) -> DataFrame:
        """Return the offences of all areas at one level, for one counting unit and year."""
        return self._matching(
            _MAP_LAYERS, dict(zip(_LAYER_KEY, (level, unit, str(year))))
        )

    def set_aside(self, dataset: str) -> DataFrame:
        """Return the rows of a dataset that were quarantined for having a null area key."""
        return self._quarantine(dataset).read()

    def catalogue(self) -> DataFrame:
        """Return `n_rows`, `first_period` and `last_period` for each `dataset` and area that has data."""
        catalogues = (
            self._table(name).catalogue().withColumn("dataset", F.lit(name))
            for name in DATASETS
        )
        agg_exprs = [
            "sum(n_rows) AS n_rows",
            "min(first_period) AS first_period",
            "max(last_period) AS last_period",
        ]
        return (
            reduce(DataFrame.union, catalogues)
            .groupBy("dataset", *AREA_KEYS)
            .agg(*map(F.expr, agg_exprs))
        )

    def _matching(self, name: str, filters: dict[str, str]) -> DataFrame:
        predicate = reduce(
            and_, (F.col(column) == value for column, value in filters.items())
        )
        return self._table(name).shelves_where(predicate).filter(predicate)

    def _table(self, name: str) -> ShelvedTable:
        return ShelvedTable(self.spark, f"{self.root}/{name}")

    def _quarantine(self, dataset: str) -> VersionedTable:
        schema = SCHEMAS[_get_dataset_spec(dataset).table]
        return VersionedTable(
            self.spark, f"{self.root}/quarantine/{dataset}", schema, keys=()
        )


def _get_dataset_spec(dataset: str) -> DatasetSpec:
    if dataset not in DATASETS:
        raise ValueError(
            f"unknown dataset {dataset!r}: expected one of {', '.join(DATASETS)}"
        )
    return DATASETS[dataset]
