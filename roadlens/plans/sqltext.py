"""Helpers that build the SQL statements of the queries from the declared schemas."""

from __future__ import annotations

from roadlens import schema as S


def quoted(values) -> str:
    """A SQL list of string literals."""
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


def survivor_order(table: str, keys=("CRASH_ID", "UNIT_NBR")) -> str:
    """ORDER BY list that picks the smallest row per key by the other columns in table order."""
    rest = [f.name for f in S.TABLES[table].fields if f.name not in keys]
    return ", ".join(f"{c} ASC NULLS FIRST" for c in rest)


def units_by_key_sql() -> str:
    """Units reduced to one row per (CRASH_ID, UNIT_NBR) with the deterministic survivor."""
    return ("SELECT * FROM units QUALIFY row_number() OVER "
            f"(PARTITION BY CRASH_ID, UNIT_NBR ORDER BY {survivor_order('units')}) = 1")


def current_crashes_sql() -> str:
    """The latest-received report of every crash."""
    return ("SELECT * FROM crashes QUALIFY row_number() OVER "
            "(PARTITION BY CRASH_ID ORDER BY RECEIVED_TS DESC) = 1")


ALCOHOL_UNIT_SQL = " OR ".join(
    f"coalesce({c} IN ({quoted(S.ALCOHOL_FACTORS)}), false)" for c in S.CONTRIBUTING_FACTOR_COLUMNS)

USABLE_VIN_SQL = (f"(VIN IS NOT NULL AND VIN NOT IN ({quoted(S.VIN_PLACEHOLDERS)}) "
                  "AND NOT contains(VIN, 'E+'))")

LICENSED_DRIVER_SQL = ("(PRSN_TYPE_ID = 'DRIVER' AND DRVR_LIC_TYPE_ID IS NOT NULL "
                       f"AND DRVR_LIC_TYPE_ID NOT IN ({quoted(S.LICENCE_TYPE_EXCLUDED)}))")

NO_DAMAGE_SQL = ("(DAMAGED_PROPERTY IS NULL OR contains(lower(DAMAGED_PROPERTY), 'no damage') "
                 "OR contains(lower(DAMAGED_PROPERTY), 'no dmg') OR lower(DAMAGED_PROPERTY) = 'none')")


def damage_level_sql(c: str) -> str:
    return f"TRY_CAST(regexp_extract({c}, '[0-9]+', 0) AS INTEGER)"


AGE_BAND_SQL = """CASE WHEN PRSN_AGE IS NULL OR PRSN_AGE > 120 THEN 'unknown'
  WHEN PRSN_AGE < 16 THEN '<16' WHEN PRSN_AGE <= 20 THEN '16-20' WHEN PRSN_AGE <= 24 THEN '21-24'
  WHEN PRSN_AGE <= 34 THEN '25-34' WHEN PRSN_AGE <= 44 THEN '35-44' WHEN PRSN_AGE <= 54 THEN '45-54'
  WHEN PRSN_AGE <= 64 THEN '55-64' ELSE '65-120' END"""


CUR_SQL = current_crashes_sql()
