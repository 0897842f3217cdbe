"""Where crashes gather: dense stretches of any shape, and map cells that stand out from chance."""

from __future__ import annotations

from math import erfc, sin, sqrt

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.functions.geography import EARTH_RADIUS_KM, LOCATED, cube_of, great_circle_km, touched_cubes, unit_point
from roadlens.operators.dedup import current_crashes
from roadlens.operators.graph import merged_nodes
from roadlens.plans.sqltext import CUR_SQL
from roadlens.session import ensure_checkpoint_dir, stored
from roadlens.sources.tables import CrashTables

# ---------------------------------------------------------------------------------------
# Dense stretches.


def _distance(a: str, b: str) -> Column:
    return great_circle_km(F.col(f"{a}.lat"), F.col(f"{a}.lon"), F.col(f"{b}.lat"), F.col(f"{b}.lon"))


def crash_density_clusters(crashes: DataFrame, within_km: float = 0.5, min_crashes: int = 3) -> DataFrame:
    """Density clusters of the current reports' positions (DBSCAN, exact).

    A crash is core when at least ``min_crashes`` are within ``within_km`` of it, itself included. Core crashes
    linked by a chain of near ones form a cluster, named by its smallest core CRASH_ID; other crashes near
    a core one join the nearest one's cluster.

    Crashes at one position are one spot. Spots lie in cells so small that all crashes of a cell are near each
    other, so a cell with enough crashes is core as a whole and needs no comparison, however many it has. Only
    spots of the other cells count their neighbours, and clusters are the components of a graph of cells,
    which has one link for each two cells that have a near pair of core spots.
    """
    reach = 2 * sin(within_km / EARTH_RADIUS_KM / 2) * (1 + 1e-9)
    cell_side, cube_side = reach / sqrt(3) * 0.999, 2 * reach
    reports = current_crashes(crashes, "LATITUDE", "LONGITUDE").where(LOCATED).select("CRASH_ID", "LATITUDE", "LONGITUDE")
    spots = reports.groupBy("LATITUDE", "LONGITUDE").agg(F.count(F.lit(1)).alias("n"), F.min("CRASH_ID").alias("first_id"))
    spots = spots.select("*", F.radians("LATITUDE").alias("lat"), F.radians("LONGITUDE").alias("lon"))
    spots = stored(spots.withColumn("point", unit_point(F.col("lat"), F.col("lon"))).select(
        "*", cube_of(F.col("point"), cell_side).alias("cell"), cube_of(F.col("point"), cube_side).alias("cube")))
    full = spots.groupBy("cell").agg(F.sum("n").alias("held")).where(F.col("held") >= min_crashes)
    spots = stored(spots.join(full, "cell", "left"))

    thin = spots.where("held IS NULL")
    asking = touched_cubes(thin.select("first_id", "lat", "lon", "point"), "point", reach, cube_side, "cube")
    near = (asking.alias("a").join(spots.alias("b"), "cube").where(_distance("a", "b") <= within_km)
            .groupBy("a.first_id").agg(F.sum("b.n").alias("around")).where(F.col("around") >= min_crashes))
    core = (spots.where("held IS NOT NULL").select("first_id")
            .unionByName(near.select("first_id")).withColumn("core", F.lit(True)))
    spots = stored(spots.join(core, "first_id", "left").withColumn("core", F.col("core").isNotNull()))

    # A cell is named by its smallest core crash, so the smallest name of a component is its cluster's id.
    cores = spots.where("core").select("cell", "cube", "lat", "lon", "point", "first_id")
    cells = cores.groupBy("cell").agg(F.min("first_id").alias("name"))
    named = stored(cores.join(cells, "cell"))
    places = cells.select("name", *[((F.col(f"cell.{c}") + 0.5) * cell_side).alias(c) for c in "xyz"])
    places = places.select("name", F.array("x", "y", "z").alias("middle"))
    places = places.withColumn("cube", cube_of(F.col("middle"), 2 * cube_side))
    gaps = [F.greatest(F.lit(0.0), F.abs(F.col("point")[i] - F.col("middle")[i]) - cell_side / 2) for i in range(3)]
    closest = sum((gap * gap for gap in gaps), F.lit(0.0))
    around = touched_cubes(named.select("name", "lat", "lon", "point"), "point", reach + cell_side, 2 * cube_side, "cube")
    facing = (around.join(places.withColumnRenamed("name", "other"), "cube")
              .where((F.col("name") < F.col("other")) & (closest <= reach * reach)).select("name", "lat", "lon", "other"))
    # The semi join stops at the first near spot of the other cell.
    linked = (facing.alias("a").join(named.alias("b"), (F.col("a.other") == F.col("b.name"))
                                     & (_distance("a", "b") <= within_km), "left_semi").select("name", "other").distinct())
    edges = linked.select(F.col("other").alias("cell"), F.col("name").alias("hub")).unionByName(
        cells.select(F.col("name").alias("cell"), F.col("name").alias("hub")))
    merged = merged_nodes(edges, "cell", "hub").withColumnRenamed("cell", "name")
    clusters = stored(named.join(merged, "name", "left").select(
        "first_id", "cube", "lat", "lon", F.coalesce("component", "name").alias("cluster_id")))

    border = touched_cubes(thin.join(near, "first_id", "left_anti").select("first_id", "lat", "lon", "point"), "point",
                           reach, cube_side, "cube")
    joining = (border.alias("a").join(clusters.alias("b"), "cube").withColumn("km", _distance("a", "b"))
               .where(F.col("km") <= within_km).groupBy("a.first_id")
               .agg(F.min(F.struct("km", "b.first_id", "b.cluster_id")).alias("nearest"))
               .select("first_id", F.col("nearest.cluster_id").alias("cluster_id")))
    members = clusters.select("first_id", "cluster_id").unionByName(joining)
    spots = stored(spots.select("LATITUDE", "LONGITUDE", "first_id", "n", "core").join(members, "first_id", "left"))
    sizes = spots.where("cluster_id IS NOT NULL").groupBy("cluster_id").agg(F.sum("n").alias("cluster_size"))
    found = stored(spots.join(sizes, "cluster_id", "left").drop("n", "first_id"))
    return reports.join(found, ["LATITUDE", "LONGITUDE"]).select("CRASH_ID", "core", "cluster_id", "cluster_size")


CRASH_DENSITY_CLUSTERS_SQL = f"""
WITH RECURSIVE c AS MATERIALIZED (
    SELECT CRASH_ID, radians(LATITUDE) AS lat, radians(LONGITUDE) AS lon FROM ({CUR_SQL})
    WHERE NOT isnan(LATITUDE) AND NOT isnan(LONGITUDE) AND NOT (LATITUDE = 0 AND LONGITUDE = 0)),
near AS MATERIALIZED (
    SELECT * FROM (SELECT a.CRASH_ID AS a, b.CRASH_ID AS b, 2 * {EARTH_RADIUS_KM} * asin(sqrt(pow(sin((a.lat - b.lat) / 2), 2)
        + cos(a.lat) * cos(b.lat) * pow(sin((a.lon - b.lon) / 2), 2))) AS km
    FROM c a JOIN c b ON abs(a.lat - b.lat) < 0.0001) WHERE km <= 0.5),
core AS MATERIALIZED (SELECT a AS id FROM near GROUP BY a HAVING count(*) >= 3),
link AS MATERIALIZED (SELECT a, b FROM near WHERE a IN (FROM core) AND b IN (FROM core)),
reached(id, root) AS (SELECT id, id FROM core UNION SELECT l.b, r.root FROM reached r JOIN link l ON l.a = r.id WHERE r.root < l.b),
cluster AS MATERIALIZED (SELECT id, min(root) AS cluster_id FROM reached GROUP BY id),
border AS (SELECT a AS id, arg_min(cluster_id, (km, b)) AS cluster_id FROM near JOIN cluster ON b = id
           WHERE a NOT IN (FROM core) GROUP BY a),
member AS (FROM cluster UNION ALL FROM border),
size AS (SELECT cluster_id, count(*) AS cluster_size FROM member GROUP BY 1)
SELECT CRASH_ID, CRASH_ID IN (FROM core) AS core, cluster_id, cluster_size
FROM c LEFT JOIN member ON id = CRASH_ID LEFT JOIN size USING (cluster_id)
"""


# ---------------------------------------------------------------------------------------
# Cells with more crashes around them than chance explains.

def _neighbourhood(cells: DataFrame) -> DataFrame:
    """``cells`` nine times: for each cell itself and the eight around it."""
    steps = F.array(*[F.lit(i) for i in (-1, 0, 1)])
    return (cells.withColumn("_lat", F.explode(steps)).withColumn("_lon", F.explode(steps))
            .withColumns({"cell_lat": F.col("cell_lat") + F.col("_lat"), "cell_lon": F.col("cell_lon") + F.col("_lon")})
            .drop("_lat", "_lon"))


def significant_crash_hotspots(crashes: DataFrame, false_share: float = 0.05) -> DataFrame:
    """Map cells of a tenth of a degree whose surroundings have significantly many crashes.

    The statistic (Getis-Ord) compares the crashes in a cell and the eight around it with what the mean and spread
    of all cells of the study area let expect; the area is every cell with a crash and its neighbours. Of the
    reported cells, an expected ``false_share`` at most stands out by chance (Benjamini-Hochberg). The number
    of cells is bounded by the globe.
    """
    def chance_above(z: pd.Series) -> pd.Series:  # that a standard normal value exceeds z
        return z.map(lambda value: erfc(value / sqrt(2)) / 2)

    ensure_checkpoint_dir(crashes.sparkSession)
    counts = current_crashes(crashes, "LATITUDE", "LONGITUDE").where(LOCATED).groupBy(
        F.floor(F.col("LATITUDE") * 10).cast("int").alias("cell_lat"),
        F.floor(F.col("LONGITUDE") * 10).cast("int").alias("cell_lon")).agg(F.count(F.lit(1)).alias("crash_count"))
    area = _neighbourhood(counts.withColumns({"_own_lat": F.col("cell_lat"), "_own_lon": F.col("cell_lon")}))
    own = (F.col("_own_lat") == F.col("cell_lat")) & (F.col("_own_lon") == F.col("cell_lon"))
    area = area.groupBy("cell_lat", "cell_lon").agg(
        F.sum("crash_count").alias("t"), F.sum(F.when(own, F.col("crash_count")).otherwise(0)).alias("crash_count")).checkpoint()
    n, m, s = area.agg(F.count(F.lit(1)), F.avg("crash_count"), F.stddev_pop("crash_count")).first()
    w = _neighbourhood(area.select("cell_lat", "cell_lon")).groupBy("cell_lat", "cell_lon").agg(F.count(F.lit(1)).alias("w"))
    spread = F.lit(s) * F.sqrt((n * F.col("w") - F.col("w") * F.col("w")) / F.lit(max(1, n - 1)))
    scored = (area.join(w, ["cell_lat", "cell_lon"]).where(spread > 0)
              .withColumn("z", (F.col("t") - F.lit(m) * F.col("w")) / spread)
              .withColumn("p", F.pandas_udf(chance_above, "double")("z")).where(F.col("p") <= false_share).checkpoint())
    # The highest rank k with p <= share * k / n is where counting the cells below that line gives k again.
    k, below = n, scored.count()
    while below < k:
        k, below = below, scored.where(F.col("p") <= false_share * below / n).count()
    return scored.where(F.col("p") <= false_share * k / max(1, n)).select("cell_lat", "cell_lon", "crash_count", "z")


def crash_density_clusters_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return crash_density_clusters(CrashTables(spark, source_dir).crashes)


def significant_crash_hotspots_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return significant_crash_hotspots(CrashTables(spark, source_dir).crashes)
