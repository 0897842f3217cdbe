"""Models over the crash feed: position hotspots (k-means), a fatal-crash classifier and a
monthly crash forecast per county.

Training runs on Spark MLlib (distributed k-means and logistic regression); features are
built with DataFrame aggregates, one row per crash, so no per-row Python runs.
"""

from __future__ import annotations

from datetime import datetime

from pyspark import StorageLevel
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens import schema as S
from roadlens.functions import calendar as C
from roadlens.functions import predicates as P
from roadlens.functions.geography import LOCATED
from roadlens.operators.dedup import current_crashes, dedup_rows, distinct_persons
from roadlens.session import ensure_checkpoint_dir
from roadlens.sources.tables import CrashTables


def _fatal() -> F.Column:
    return F.col("CRASH_SEV_ID") == S.FATAL_SEVERITY


# ---------------------------------------------------------------------------------------
# Hotspots.

def crash_positions(crashes: DataFrame) -> DataFrame:
    """Current crash reports with a usable position (present, a number and not 0/0)."""
    return current_crashes(crashes, "LATITUDE", "LONGITUDE", "CRASH_SEV_ID").filter(LOCATED)


HOTSPOTS = ("cluster int, center_lat double, center_lon double, crash_count long, fatal_crashes long, "
            "fatal_share double")


def crash_hotspot_kmeans(crashes: DataFrame, k: int = 12, seed: int = 7, max_iter: int = 40) -> DataFrame:
    """Cluster crash positions into k hotspots: centre, crash count and fatal share per cluster.

    Distances are taken on (latitude, longitude) degrees, which is adequate for ranking
    hotspots within one state. The k centres are the only values brought to the driver. Without any
    position there are no hotspots.
    """
    points = crash_positions(crashes).select(
        "CRASH_ID", "LATITUDE", "LONGITUDE", _fatal().cast("int").alias("fatal"))
    features = VectorAssembler(inputCols=["LATITUDE", "LONGITUDE"], outputCol="features").transform(points)
    features = features.persist(StorageLevel.MEMORY_AND_DISK)
    spark = crashes.sparkSession
    try:
        if features.isEmpty():
            return spark.createDataFrame([], HOTSPOTS)
        model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features",
                       predictionCol="cluster").fit(features)
    finally:
        features.unpersist()
    centres = spark.createDataFrame(
        [(i, float(c[0]), float(c[1])) for i, c in enumerate(model.clusterCenters())],
        "cluster int, center_lat double, center_lon double")
    assigned = model.transform(VectorAssembler(inputCols=["LATITUDE", "LONGITUDE"],
                                               outputCol="features").transform(points))
    summary = assigned.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("crash_count"), F.sum("fatal").cast("long").alias("fatal_crashes"))
    out = F.broadcast(centres).join(summary, "cluster", "inner")
    return out.select("cluster", "center_lat", "center_lon", "crash_count", "fatal_crashes",
                      (F.col("fatal_crashes") / F.col("crash_count")).alias("fatal_share"))


# ---------------------------------------------------------------------------------------
# Fatal-crash classifier.

CATEGORICAL = ["WTHR_COND_ID", "LIGHT_COND_ID", "ROAD_CLS_ID"]
NUMERIC = ["speed_limit", "hour", "night", "unit_count", "person_count", "motorcycle", "pedestrian",
           "cyclist", "hit_and_run", "alcohol_unit", "alcohol_positive", "unrestrained", "ejected",
           "no_helmet", "youngest_driver", "oldest_driver", "oldest_vehicle_age"]


def crash_features(crashes: DataFrame, units: DataFrame, persons: DataFrame) -> DataFrame:
    """One feature row per current crash report, with the fatal label.

    Injury and death fields are left out, since they state the outcome being predicted.
    Each child table is aggregated per crash before the (one-to-one) joins.
    """
    cur = current_crashes(crashes, "CRASH_TS", "CRASH_SEV_ID", "RPT_SPEED_LIMIT", *CATEGORICAL)
    u = dedup_rows(units).groupBy("CRASH_ID").agg(
        F.count_distinct("UNIT_NBR").alias("unit_count"),
        F.max(F.col("VEH_BODY_STYL_ID").isin(*S.TWO_WHEELER_STYLES).cast("int")).alias("motorcycle"),
        F.max((F.col("UNIT_DESC_ID") == "PEDESTRIAN").cast("int")).alias("pedestrian"),
        F.max((F.col("UNIT_DESC_ID") == "PEDALCYCLIST").cast("int")).alias("cyclist"),
        F.max((F.col("VEH_HNR_FL") == "Y").cast("int")).alias("hit_and_run"),
        F.max(P.alcohol_unit().cast("int")).alias("alcohol_unit"),
        F.min(F.when(F.col("VEH_MOD_YEAR").between(1900, 2100), F.col("VEH_MOD_YEAR"))).alias("_oldest_year"))
    p = distinct_persons(persons, "PRSN_TYPE_ID", "PRSN_AGE", "PRSN_ALC_RSLT_ID", "PRSN_REST_ID", "PRSN_EJCT_ID",
                         "PRSN_HELMET_ID").groupBy("CRASH_ID").agg(
        F.count(F.lit(1)).alias("person_count"),
        F.max((F.col("PRSN_ALC_RSLT_ID") == "Positive").cast("int")).alias("alcohol_positive"),
        F.max((F.col("PRSN_REST_ID") == "NONE").cast("int")).alias("unrestrained"),
        F.max(F.col("PRSN_EJCT_ID").isin("YES", "PARTIAL").cast("int")).alias("ejected"),
        F.max((F.col("PRSN_HELMET_ID") == "NOT WORN").cast("int")).alias("no_helmet"),
        F.min(F.when(P.is_driver() & (F.col("PRSN_AGE") <= 120), F.col("PRSN_AGE"))).alias("youngest_driver"),
        F.max(F.when(P.is_driver() & (F.col("PRSN_AGE") <= 120), F.col("PRSN_AGE"))).alias("oldest_driver"))
    joined = cur.join(u, "CRASH_ID", "left").join(p, "CRASH_ID", "left")
    hour = C.utc_hour("CRASH_TS")
    feats = joined.select(
        "CRASH_ID", "CRASH_TS",
        *[F.coalesce(F.col(c), F.lit("NULL")).alias(c) for c in CATEGORICAL],
        F.when(F.col("RPT_SPEED_LIMIT") > 0, F.col("RPT_SPEED_LIMIT")).cast("double").alias("speed_limit"),
        hour.cast("double").alias("hour"),
        ((hour >= 20) | (hour < 6)).cast("double").alias("night"),
        *[F.col(c).cast("double").alias(c) for c in (
            "unit_count", "person_count", "motorcycle", "pedestrian", "cyclist", "hit_and_run", "alcohol_unit",
            "alcohol_positive", "unrestrained", "ejected", "no_helmet", "youngest_driver", "oldest_driver")],
        (C.utc_year("CRASH_TS") - F.col("_oldest_year")).cast("double").alias("oldest_vehicle_age"),
        _fatal().cast("double").alias("label"))
    # Missing numbers become 0: counts and flags are absent when a crash has no child rows,
    # and an unknown age or speed limit is treated as carrying no signal.
    return feats.fillna(0.0, subset=NUMERIC)


SCORED = "CRASH_ID long, CRASH_TS timestamp, fatal_probability double, predicted_fatal boolean, is_fatal boolean"


def fatal_crash_classifier(crashes: DataFrame, units: DataFrame, persons: DataFrame,
                           cutoff: datetime | None = None, reg_param: float = 0.01) -> DataFrame:
    """Train on crashes before ``cutoff``; score the crashes from ``cutoff`` on.

    Without a ``cutoff`` the earlier two thirds of the table's crashes are learned from. If none is earlier, none is
    scored.

    Logistic regression without class weights, so the scores are the chances themselves. Returns
    CRASH_ID, CRASH_TS, fatal_probability, predicted_fatal and is_fatal for scored crashes. The
    features are written once, for both fitting and scoring.
    """
    ensure_checkpoint_dir(crashes.sparkSession)
    feats = crash_features(crashes, units, persons).checkpoint()
    split = (F.unix_micros(F.lit(cutoff)) if cutoff else
             feats.agg(F.percentile_approx(F.unix_micros("CRASH_TS"), 2 / 3)).scalar())
    train = feats.filter(F.unix_micros("CRASH_TS") < split)
    later = feats.filter(F.unix_micros("CRASH_TS") >= split)
    if train.isEmpty():
        return feats.sparkSession.createDataFrame([], SCORED)
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in CATEGORICAL]
    encoder = OneHotEncoder(inputCols=[f"{c}_idx" for c in CATEGORICAL],
                            outputCols=[f"{c}_vec" for c in CATEGORICAL], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=NUMERIC + [f"{c}_vec" for c in CATEGORICAL], outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param, maxIter=100,
                            standardization=True)
    scored = Pipeline(stages=[*indexers, encoder, assembler, lr]).fit(train).transform(later)
    return scored.select(
        "CRASH_ID", "CRASH_TS", vector_to_array("probability")[1].alias("fatal_probability"),
        (F.col("prediction") == 1.0).alias("predicted_fatal"), (F.col("label") == 1.0).alias("is_fatal"))


# ---------------------------------------------------------------------------------------
# Monthly forecast.

def _month_index(month: F.Column) -> F.Column:
    return (F.year(month) * 12 + F.month(month) - 1).cast("int")


def monthly_county_counts(crashes: DataFrame) -> DataFrame:
    """Current crashes per county and month, with zero-filled months from each county's first
    month to the last month of the whole feed."""
    cur = current_crashes(crashes, "CRASH_TS", "CNTY_ID")
    counts = cur.groupBy("CNTY_ID", C.utc_month_start("CRASH_TS").alias("month")).agg(
        F.count(F.lit(1)).alias("crash_count"))
    last_month = counts.agg(F.max("month")).scalar()
    span = counts.groupBy("CNTY_ID").agg(F.min("month").alias("first_month"))
    grid = span.select("CNTY_ID", F.explode(F.sequence("first_month", last_month,
                                                        F.expr("INTERVAL 1 MONTH"))).alias("month"))
    return grid.join(counts, ["CNTY_ID", "month"], "left").select(
        "CNTY_ID", "month", F.coalesce(F.col("crash_count"), F.lit(0)).cast("long").alias("crash_count"))


def monthly_crash_forecast(crashes: DataFrame) -> DataFrame:
    """Next month's crash count per county, from its whole history.

    The forecast is a least-squares trend over all months plus the mean distance from it of the
    same calendar month in earlier years, floored at zero; with fewer than two months of history
    it is the last month's count. Columns: CNTY_ID, forecast_month, forecast_count,
    last_month_count, mean_last_3, history_months.
    """
    monthly = monthly_county_counts(crashes).withColumn("t", _month_index(F.col("month")))
    y, t = F.col("crash_count").cast("double"), F.col("t").cast("double")
    fit = monthly.groupBy("CNTY_ID").agg(
        F.regr_slope(y, t).alias("slope"), F.regr_intercept(y, t).alias("intercept"),
        F.max("t").alias("last_t"), F.max("month").alias("last_month"), F.count(F.lit(1)).alias("history_months"))
    age, trend = F.col("last_t") - F.col("t"), F.col("intercept") + F.col("slope") * F.col("t")
    found = monthly.join(fit, "CNTY_ID").groupBy(*fit.columns).agg(
        F.max(F.when(age == 0, F.col("crash_count"))).alias("last_month_count"),
        F.avg(F.when(age < 3, y)).alias("mean_last_3"),
        F.avg(F.when((age + 1) % 12 == 0, y - trend)).alias("season"))
    level = F.col("intercept") + F.col("slope") * (F.col("last_t") + 1) + F.coalesce("season", F.lit(0.0))
    forecast = F.when(F.col("slope").isNull(), F.col("last_month_count").cast("double")).otherwise(
        F.greatest(level, F.lit(0.0)))
    return found.select("CNTY_ID", F.add_months("last_month", 1).alias("forecast_month"),
                        forecast.alias("forecast_count"), "last_month_count", "mean_last_3", "history_months")


# ---------------------------------------------------------------------------------------
# Jobs over a folder of Parquet tables: (spark, source_dir) -> DataFrame.

def crash_hotspot_kmeans_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return crash_hotspot_kmeans(CrashTables(spark, source_dir).crashes)


def fatal_crash_classifier_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = CrashTables(spark, source_dir)
    return fatal_crash_classifier(t.crashes, t.units, t.persons)


def monthly_crash_forecast_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return monthly_crash_forecast(CrashTables(spark, source_dir).crashes)
