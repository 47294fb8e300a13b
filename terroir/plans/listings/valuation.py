"""Asking-price model that estimates a fair price for any listing.

The log price per square metre is the sum of three terms: the log of the département median, a property type
and size effect, and a commune effect. Each term is a small lookup table, so the model is trained with
aggregations, saved as Parquet and applied with joins, and scales to any number of communes.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terroir.functions.codes import (
    OVERALL,
    departement_code_from_commune,
    explode_scopes,
)
from terroir.functions.numbers import is_positive
from terroir.operators.joins import join_lookup
from terroir.operators.quantiles import medians
from terroir.plans.listings.prices import is_priced

# Listings whose id ends in one of these digits are held out as the test set.
TEST_ID_ENDINGS = ("0", "1", "2")

# Clip log residuals to this magnitude, since typos can produce extreme prices.
_MAX_RESIDUAL = 0.8
# Shrinkage prior: each effect is fitted as if its group had this many extra listings with a zero residual.
_PRIOR_LISTINGS = 1.0
_SIZE_BANDS_PER_DOUBLING = 2

_EFFECT_KEYS = {
    "home_effect": ["kind", "size_band"],
    "commune_effect": ["code_commune"],
}
_PART_SCHEMAS = {
    "medians": "scope string, median double",
    "home_effect": "kind string, size_band bigint, home_effect double",
    "commune_effect": "code_commune string, commune_effect double",
}


@dataclass(frozen=True)
class ValuationReport:
    """Median relative errors on the test set, for the model and a constant price-per-square-metre baseline."""

    test_listings: int
    model_error: float | None
    baseline_error: float | None


def with_train_test_split(listings: DataFrame) -> DataFrame:
    """Filter to listings that can be valued and add a `split` column, either `train` or `test`."""
    valid_listings = listings.filter(
        is_priced() & is_positive("prix") & is_positive("surface")
    )
    is_test = F.right("annonce_id", F.lit(1)).isin(*TEST_ID_ENDINGS)
    return valid_listings.withColumn(
        "split", F.when(is_test, "test").otherwise("train")
    )


@dataclass(frozen=True)
class PriceModel:
    """An asking-price model stored as Parquet tables under `path`."""

    spark: SparkSession
    path: str

    @classmethod
    def train(cls, listings: DataFrame, path: str) -> "PriceModel":
        """Fit the model on priced listings and save it to a new directory."""
        model = cls(listings.sparkSession, path)
        scoped = listings.withColumn(
            "scope", explode_scopes(departement_code_from_commune("code_commune"))
        )
        medians(scoped, ["scope"], "prix_m2", "annonce_id").write.parquet(
            f"{path}/medians"
        )

        fitted = model._with_median(listings)
        residual = F.log("prix_m2") - F.col("log_m2")
        max_residual = F.lit(_MAX_RESIDUAL)
        clipped_residual = F.greatest(F.least(residual, max_residual), -max_residual)
        shrunk_mean = F.sum(clipped_residual) / (F.count("*") + _PRIOR_LISTINGS)
        for effect, keys in _EFFECT_KEYS.items():
            fitted.groupBy(*keys).agg(shrunk_mean.alias(effect)).write.parquet(
                f"{path}/{effect}"
            )
            fitted = model._with_effect(fitted, effect)
        return model

    def predict(self, listings: DataFrame) -> DataFrame:
        """Add `predicted_prix` and the overall-median baseline, `baseline_prix`. Input prices are not used."""
        fitted = self._with_median(listings)
        for effect in _EFFECT_KEYS:
            fitted = self._with_effect(fitted, effect)
        return fitted.select(
            *listings.columns,
            (F.exp("log_m2") * F.col("surface")).alias("predicted_prix"),
            (self._overall_median() * F.col("surface")).alias("baseline_prix"),
        )

    def _part(self, name: str) -> DataFrame:
        return self.spark.read.schema(_PART_SCHEMAS[name]).parquet(
            f"{self.path}/{name}"
        )

    def _overall_median(self) -> Column:
        return (
            self._part("medians")
            .filter(F.col("scope") == OVERALL)
            .select("median")
            .scalar()
        )

    def _with_median(self, listings: DataFrame) -> DataFrame:
        features = {
            "scope": departement_code_from_commune("code_commune"),
            "kind": F.lower(F.regexp_extract("titre", r"\p{L}+", 0)),
            "size_band": F.floor(F.log2("surface") * _SIZE_BANDS_PER_DOUBLING),
        }
        joined = join_lookup(
            listings.withColumns(features), self._part("medians"), ["scope"], "left"
        )
        return joined.withColumn(
            "log_m2", F.zeroifnull(F.log(F.coalesce("median", self._overall_median())))
        )

    def _with_effect(self, fitted: DataFrame, effect: str) -> DataFrame:
        joined = join_lookup(fitted, self._part(effect), _EFFECT_KEYS[effect], "left")
        return joined.withColumn("log_m2", F.col("log_m2") + F.zeroifnull(effect))


def evaluate(predictions: DataFrame) -> ValuationReport:
    """Compute the median relative errors of the model and the baseline on the `test` split."""
    median_errors = [
        F.percentile_approx(F.abs(F.col(name) / F.col("prix") - 1), 0.5)
        for name in ("predicted_prix", "baseline_prix")
    ]
    return ValuationReport(
        *predictions.filter(F.col("split") == "test")
        .agg(F.count("*"), *median_errors)
        .first()
    )
