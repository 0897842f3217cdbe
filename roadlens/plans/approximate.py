"""Approximate dashboards for very large extracts: distinct VINs per make, heavy-hitter
ZIP codes and age quartiles, each computed in one pass with bounded memory per task."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.operators.sketches import approx_distinct_by, approx_quantiles_by, heavy_hitters
from roadlens.sources.tables import CrashTables


def approx_distinct_vins_by_make(units: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per make as written ('NA' included): exact unit rows and estimated distinct VINs."""
    out = approx_distinct_by(units.filter(F.col("VEH_MAKE_ID").isNotNull()), "VEH_MAKE_ID", "VIN", rsd,
                             group_alias="make")
    return out.select("make", F.col("rows").alias("units"), F.col("distinct_est").alias("distinct_vins_est"))


def approx_top_zip_codes(persons: DataFrame, support: float = 0.02, floor: float = 0.01) -> DataFrame:
    """Driver ZIPs (as written) holding at least 2% of the non-NULL ZIP rows."""
    hits = heavy_hitters(persons.filter(F.col("DRVR_ZIP").isNotNull()), "DRVR_ZIP", support, floor)
    return hits.select(F.col("value").alias("zip_code"), "est_rows", "est_share")


def approx_age_quantiles(persons: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per person type: persons with a plausible age (not NULL, at most 120) and age quartiles."""
    ages = persons.filter(F.col("PRSN_AGE").isNotNull() & (F.col("PRSN_AGE") <= 120))
    out = approx_quantiles_by(ages, "PRSN_TYPE_ID", "PRSN_AGE", [0.25, 0.5, 0.75], ["p25", "p50", "p75"],
                              accuracy)
    return out.select("PRSN_TYPE_ID", F.col("rows").alias("persons"),
                      *[F.col(c).cast("int").alias(c) for c in ("p25", "p50", "p75")])


def approx_distinct_vins_by_make_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_distinct_vins_by_make(CrashTables(spark, source_dir).units)


def approx_top_zip_codes_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_top_zip_codes(CrashTables(spark, source_dir).persons)


def approx_age_quantiles_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_age_quantiles(CrashTables(spark, source_dir).persons)
