"""What belts and helmets do, among persons in like circumstances; and who pays for damaged property."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.functions import predicates as P
from roadlens.operators.dedup import dedup_rows, distinct_persons
from roadlens.plans.sqltext import damage_level_sql
from roadlens.sources.tables import CrashTables

#: Device, its column, and the labels that mean worn and not worn.
DEVICES = (
    ("belt", "PRSN_REST_ID", ("SHOULDER & LAP BELT",), ("NONE",)),
    ("helmet", "PRSN_HELMET_ID", ("WORN, NOT DAMAGED", "WORN, DAMAGED"), ("NOT WORN",)),
)
HARMED = ("KILLED", "INCAPACITATING INJURY")


def protection_effect(persons: DataFrame, units: DataFrame) -> DataFrame:
    """How much likelier death or serious injury is with a device than without it (1: no effect).

    ``crude_ratio`` compares all persons. ``adjusted_ratio`` compares persons alike in type, gender, age (in tens)
    and the damage of their vehicle, and joins the groups' ratios with the weights of Mantel and Haenszel, so
    that no pairs are formed and small groups don't distort it. A ratio without a defined value is NULL.
    Persons without a valid age or a vehicle of known damage are left out.
    """
    damage = units.groupBy("CRASH_ID", "UNIT_NBR").agg(F.max(P.worst_damage_level()).alias("damage")).where("damage IS NOT NULL")
    worn = [F.when(F.col(column).isin(*yes), True).when(F.col(column).isin(*no), False) for _, column, yes, no in DEVICES]
    kinds = F.array(*[F.struct(F.lit(name).alias("device"), w.alias("worn")) for (name, *_), w in zip(DEVICES, worn)])
    people = (distinct_persons(persons, "PRSN_TYPE_ID", "PRSN_GNDR_ID", "PRSN_AGE", "PRSN_INJRY_SEV_ID", "PRSN_REST_ID",
                               "PRSN_HELMET_ID").where(F.col("PRSN_AGE").between(0, 120))
              .join(damage, ["CRASH_ID", "UNIT_NBR"])
              .select("PRSN_TYPE_ID", "PRSN_GNDR_ID", "damage", F.floor(F.col("PRSN_AGE") / 10).alias("decade"),
                      F.coalesce(F.col("PRSN_INJRY_SEV_ID").isin(*HARMED), F.lit(False)).alias("harmed"), F.inline(kinds)))

    def number(condition: Column) -> Column:
        return F.count_if(condition).cast("double")

    with_it, harmed = F.col("worn"), F.col("harmed")
    alike = people.where("worn IS NOT NULL").groupBy("device", "PRSN_TYPE_ID", "PRSN_GNDR_ID", "damage", "decade").agg(
        number(with_it).alias("w"), number(~with_it).alias("o"), number(with_it & harmed).alias("wh"),
        number(~with_it & harmed).alias("oh"))
    both = F.col("w") + F.col("o")
    sums = alike.groupBy("device").agg(
        *[F.sum(c).alias(c) for c in ("w", "o", "wh", "oh")],
        F.sum(F.col("wh") * F.col("o") / both).alias("mh_worn"), F.sum(F.col("oh") * F.col("w") / both).alias("mh_not"))
    devices = persons.sparkSession.createDataFrame([(name,) for name, *_ in DEVICES], "device string")

    def ratio(a: Column, b: Column) -> Column:
        return F.try_divide(a, b)

    return devices.join(sums, "device", "left").select(
        "device", F.coalesce("w", F.lit(0)).cast("long").alias("worn"), F.coalesce("o", F.lit(0)).cast("long").alias("not_worn"),
        ratio(ratio(F.col("wh"), F.col("w")), ratio(F.col("oh"), F.col("o"))).alias("crude_ratio"),
        ratio(F.col("mh_worn"), F.col("mh_not")).alias("adjusted_ratio"))


PROTECTION_EFFECT_SQL = f"""
WITH u AS (SELECT CRASH_ID, UNIT_NBR, max(greatest({damage_level_sql('VEH_DMAG_SCL_1_ID')}, {damage_level_sql('VEH_DMAG_SCL_2_ID')})) AS damage
           FROM units GROUP BY 1, 2 HAVING damage IS NOT NULL),
p AS (SELECT p.*, damage, PRSN_AGE // 10 AS decade,
             CAST(coalesce(PRSN_INJRY_SEV_ID IN ('KILLED', 'INCAPACITATING INJURY'), false) AS INTEGER) AS harmed
      FROM (SELECT DISTINCT * FROM persons) p JOIN u USING (CRASH_ID, UNIT_NBR) WHERE PRSN_AGE BETWEEN 0 AND 120),
d AS (SELECT 'belt' AS device, *, CASE PRSN_REST_ID WHEN 'SHOULDER & LAP BELT' THEN 1 WHEN 'NONE' THEN 0 END AS worn FROM p
      UNION ALL SELECT 'helmet', *, CASE PRSN_HELMET_ID WHEN 'WORN, NOT DAMAGED' THEN 1 WHEN 'WORN, DAMAGED' THEN 1
                                                        WHEN 'NOT WORN' THEN 0 END FROM p),
g AS (SELECT device, sum(worn) AS w, sum(1 - worn) AS o, sum(worn * harmed) AS wh, sum((1 - worn) * harmed) AS oh
      FROM d WHERE worn IS NOT NULL GROUP BY device, PRSN_TYPE_ID, PRSN_GNDR_ID, damage, decade)
SELECT device, CAST(coalesce(sum(w), 0) AS BIGINT) AS worn, CAST(coalesce(sum(o), 0) AS BIGINT) AS not_worn,
       (sum(wh) / nullif(sum(w), 0)) / nullif(sum(oh) / nullif(sum(o), 0), 0) AS crude_ratio,
       sum(wh * o / (w + o)) / nullif(sum(oh * w / (w + o)), 0) AS adjusted_ratio
FROM (VALUES ('belt'), ('helmet')) v(device) LEFT JOIN g USING (device) GROUP BY device
"""


# ---------------------------------------------------------------------------------------
# Claims for damaged property.

def number_after(text: str, phrase: str) -> Column:
    """The digits after the first place of ``phrase``, in any letter case, that a digit follows; NULL if over nine."""
    digits = F.regexp_extract(text, f"(?i){phrase}([0-9]+)", 1)
    return F.when(F.length(digits).between(1, 9), digits).cast("int")


def property_damage_claims(damages: DataFrame, units: DataFrame) -> DataFrame:
    """Claims for property by the vehicle that struck it, as the officer's text names it.

    One row per crash and vehicle (UNIT_NBR is NULL where the text names none): the damaged ``items``, their repair
    estimate ``repair_usd``, and ``insured``, whether the vehicle has an insurer to bill; NULL for unknown
    vehicles. Damage without an estimate makes no claim. Repeated rows count once.
    """
    estimate = number_after("DAMAGED_PROPERTY", r"EST\. REPAIR \$")
    claims = (dedup_rows(damages).select("CRASH_ID", number_after("DAMAGED_PROPERTY", "STRUCK BY UNIT ").alias("UNIT_NBR"),
                                         estimate.alias("usd"))
              .where("usd IS NOT NULL").groupBy("CRASH_ID", "UNIT_NBR")
              .agg(F.count(F.lit(1)).alias("items"), F.sum("usd").alias("repair_usd")))
    insured = units.groupBy("CRASH_ID", "UNIT_NBR").agg(
        F.bool_or(F.coalesce(P.insured_unit(), F.lit(False))).alias("insured"))
    return claims.join(insured, ["CRASH_ID", "UNIT_NBR"], "left").select(
        "CRASH_ID", "UNIT_NBR", "items", "repair_usd", "insured")


PROPERTY_DAMAGE_CLAIMS_SQL = r"""
WITH t AS (SELECT CRASH_ID, regexp_extract(DAMAGED_PROPERTY, '(?i)STRUCK BY UNIT ([0-9]+)', 1) AS unit,
                  regexp_extract(DAMAGED_PROPERTY, '(?i)EST\. REPAIR \$([0-9]+)', 1) AS usd
           FROM (SELECT DISTINCT * FROM damages)),
c AS (SELECT CRASH_ID, CASE WHEN length(unit) BETWEEN 1 AND 9 THEN CAST(unit AS INTEGER) END AS UNIT_NBR, count(*) AS items,
             CAST(sum(CAST(usd AS BIGINT)) AS BIGINT) AS repair_usd
      FROM t WHERE length(usd) BETWEEN 1 AND 9 GROUP BY ALL),
u AS (SELECT CRASH_ID, UNIT_NBR, bool_or(coalesce(FIN_RESP_TYPE_ID <> 'NA', false)) AS insured FROM units GROUP BY ALL)
SELECT c.*, insured FROM c LEFT JOIN u USING (CRASH_ID, UNIT_NBR)
"""


def protection_effect_job(spark: SparkSession, source_dir: str) -> DataFrame:
    tables = CrashTables(spark, source_dir)
    return protection_effect(tables.persons, tables.units)


def property_damage_claims_job(spark: SparkSession, source_dir: str) -> DataFrame:
    tables = CrashTables(spark, source_dir)
    return property_damage_claims(tables.damages, tables.units)
