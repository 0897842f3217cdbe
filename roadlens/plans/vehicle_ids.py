"""Vehicle ids with a typing error: pairs of VINs one character apart that describe the same kind of vehicle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlens import schema as S
from roadlens.functions import predicates as P

VIN_LENGTH = 17


def _pairs(members: Column) -> Column:
    """Pairs (id_a, id_b) of a group's members, each once."""
    return F.flatten(F.transform(members, lambda a: F.transform(
        F.filter(members, lambda b: a < b), lambda b: F.struct(a.alias("id_a"), b.alias("id_b")))))


def mistyped_vehicle_ids(units: DataFrame) -> DataFrame:
    """Pairs of usable VINs that one replaced, added or removed character turns into each other.

    At least one of the two has the full 17 characters, and some vehicle row of one agrees with some row of
    the other in a usable make and in model year. With each VIN its number of different crashes.

    VINs meet by what is left of them without one character, within one make and model year. Such a group is
    small whatever the table's size: its VINs differ in a single character. Only hashes of both are shuffled for
    it; the VINs that met are then compared themselves.
    """
    usable = units.where((F.col("VIN") != "NA") & P.usable_vin())
    kinds = (usable.where(F.length("VIN").between(VIN_LENGTH - 1, VIN_LENGTH + 1) & F.col("VEH_MOD_YEAR").isNotNull()
                          & P.usable_label("VEH_MAKE_ID", S.MAKE_PLACEHOLDERS))
             .select("VIN", "VEH_MAKE_ID", "VEH_MOD_YEAR").distinct()
             .withColumn("id", F.xxhash64("VIN", "VEH_MAKE_ID", "VEH_MOD_YEAR")))
    length = F.length("VIN")
    first = F.when(length > VIN_LENGTH, 0).otherwise(-1)  # a longer VIN can't be what is left of another
    last = F.when(length < VIN_LENGTH, -1).otherwise(length - 1)
    cut = kinds.select("*", F.explode(F.sequence(first, last)).alias("place"))
    left = F.when(F.col("place") < 0, F.col("VIN")).otherwise(
        F.concat(F.left("VIN", F.col("place")), F.right("VIN", length - F.col("place") - 1)))
    # Shuffled before it is grouped: nearly all groups have one member, and lists of one only take more room.
    groups = (cut.select(F.xxhash64("VEH_MAKE_ID", "VEH_MOD_YEAR", left).alias("left"), "id").repartition("left")
              .groupBy("left").agg(F.collect_set("id").alias("members")).where(F.size("members") > 1))
    met = groups.select(F.inline(_pairs(F.col("members")))).distinct()
    for side in "ab":
        met = met.join(kinds.select(F.col("id").alias(f"id_{side}"), F.struct("VIN", "VEH_MAKE_ID", "VEH_MOD_YEAR").alias(side)),
                       f"id_{side}")
    same_kind = (F.col("a.VEH_MAKE_ID") == F.col("b.VEH_MAKE_ID")) & (F.col("a.VEH_MOD_YEAR") == F.col("b.VEH_MOD_YEAR"))
    pairs = (met.where(same_kind & (F.levenshtein("a.VIN", "b.VIN") == 1))
             .select(F.least("a.VIN", "b.VIN").alias("vin_a"), F.greatest("a.VIN", "b.VIN").alias("vin_b")).distinct()
             .where((F.length("vin_a") == VIN_LENGTH) | (F.length("vin_b") == VIN_LENGTH)))
    crashes = usable.select("VIN", "CRASH_ID").distinct().groupBy("VIN").agg(F.count("CRASH_ID").alias("n"))
    for side in "ab":
        pairs = pairs.join(crashes.select(F.col("VIN").alias(f"vin_{side}"), F.col("n").alias(f"crashes_{side}")), f"vin_{side}")
    return pairs.select("vin_a", "vin_b", "crashes_a", "crashes_b")
