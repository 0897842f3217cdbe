"""Declared schemas of the five crash-feed tables and the placeholder labels they carry.

Every reader in the package binds columns by name against these schemas, so a
feed that reorders columns or adds new ones is still read correctly.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_I = T.IntegerType()
_L = T.LongType()
_D = T.DoubleType()
_TS = T.TimestampType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


CRASHES = _struct(
    ("CRASH_ID", _L), ("CRASH_TS", _TS), ("RECEIVED_TS", _TS), ("CRASH_SEV_ID", _S),
    ("CNTY_ID", _S), ("CITY_ID", _S), ("LATITUDE", _D), ("LONGITUDE", _D),
    ("RPT_SPEED_LIMIT", _I), ("WTHR_COND_ID", _S), ("LIGHT_COND_ID", _S), ("ROAD_CLS_ID", _S),
)

UNITS = _struct(
    ("CRASH_ID", _L), ("UNIT_NBR", _I), ("UNIT_DESC_ID", _S), ("VEH_PARKED_FL", _S),
    ("VEH_HNR_FL", _S), ("VEH_LIC_STATE_ID", _S), ("VIN", _S), ("VEH_MOD_YEAR", _I),
    ("VEH_COLOR_ID", _S), ("VEH_MAKE_ID", _S), ("VEH_MOD_ID", _S), ("VEH_BODY_STYL_ID", _S),
    ("EMER_RESPNDR_FL", _S), ("OWNR_ZIP", _S), ("FIN_RESP_PROOF_ID", _S), ("FIN_RESP_TYPE_ID", _S),
    ("VEH_DMAG_AREA_1_ID", _S), ("VEH_DMAG_SCL_1_ID", _S), ("VEH_DMAG_AREA_2_ID", _S),
    ("VEH_DMAG_SCL_2_ID", _S), ("CONTRIB_FACTR_1_ID", _S), ("CONTRIB_FACTR_2_ID", _S),
    ("CONTRIB_FACTR_P1_ID", _S), ("VEH_TRVL_DIR_ID", _S), ("INCAP_INJRY_CNT", _I),
    ("NONINCAP_INJRY_CNT", _I), ("POSS_INJRY_CNT", _I), ("NON_INJRY_CNT", _I),
    ("UNKN_INJRY_CNT", _I), ("TOT_INJRY_CNT", _I), ("DEATH_CNT", _I),
)

PERSONS = _struct(
    ("CRASH_ID", _L), ("UNIT_NBR", _I), ("PRSN_NBR", _I), ("PRSN_TYPE_ID", _S),
    ("PRSN_OCCPNT_POS_ID", _S), ("PRSN_INJRY_SEV_ID", _S), ("PRSN_AGE", _I),
    ("PRSN_ETHNICITY_ID", _S), ("PRSN_GNDR_ID", _S), ("PRSN_EJCT_ID", _S), ("PRSN_REST_ID", _S),
    ("PRSN_AIRBAG_ID", _S), ("PRSN_HELMET_ID", _S), ("PRSN_SOL_FL", _S), ("PRSN_ALC_RSLT_ID", _S),
    ("PRSN_BAC_TEST_RSLT", _S), ("PRSN_DRG_RSLT_ID", _S), ("DEATH_CNT", _I),
    ("INCAP_INJRY_CNT", _I), ("TOT_INJRY_CNT", _I), ("DRVR_LIC_TYPE_ID", _S),
    ("DRVR_LIC_STATE_ID", _S), ("DRVR_LIC_CLS_ID", _S), ("DRVR_ZIP", _S),
)

DAMAGES = _struct(("CRASH_ID", _L), ("DAMAGED_PROPERTY", _S))

CHARGES = _struct(
    ("CRASH_ID", _L), ("UNIT_NBR", _I), ("PRSN_NBR", _I), ("CHARGE", _S), ("CITATION_NBR", _S),
)

TABLES: dict[str, T.StructType] = {
    "crashes": CRASHES,
    "units": UNITS,
    "persons": PERSONS,
    "damages": DAMAGES,
    "charges": CHARGES,
}

# Placeholder labels of the crash feed. They are values, not NULL: matching is exact
# and case-sensitive, and every exclusion also drops NULL.
MAKE_PLACEHOLDERS = ("NA",)
BODY_STYLE_PLACEHOLDERS = ("NA", "UNKNOWN", "NOT REPORTED", "OTHER  (EXPLAIN IN NARRATIVE)")
COLOR_PLACEHOLDERS = ("NA",)
PLATE_STATE_PLACEHOLDERS = ("NA", "98")
VIN_PLACEHOLDERS = ("0", "UN", "UNK", "1E+17", "UNKOWN", "UNKNOWN")
VIN_SCIENTIFIC_MARK = "E+"
INSURANCE_PLACEHOLDERS = ("NA",)
GENDER_PLACEHOLDERS = ("NA", "UNKNOWN")
ETHNICITY_PLACEHOLDERS = ("NA", "OTHER", "UNKNOWN")
LICENCE_TYPE_EXCLUDED = ("NA", "UNLICENSED")
LICENCE_STATE_PLACEHOLDERS = ("NA", "Other", "Unknown")

# Labels the reports test for.
TWO_WHEELER_STYLES = ("MOTORCYCLE", "POLICE MOTORCYCLE")
ALCOHOL_FACTORS = ("UNDER INFLUENCE - ALCOHOL", "HAD BEEN DRINKING")
CONTRIBUTING_FACTOR_COLUMNS = ("CONTRIB_FACTR_1_ID", "CONTRIB_FACTR_2_ID", "CONTRIB_FACTR_P1_ID")
DAMAGE_SCALE_COLUMNS = ("VEH_DMAG_SCL_1_ID", "VEH_DMAG_SCL_2_ID")
FATAL_SEVERITY = "K - FATAL INJURY"
SERIOUS_SEVERITY = "A - SUSPECTED SERIOUS INJURY"
KILLED = "KILLED"
DRIVER_TYPES = ("DRIVER", "DRIVER OF MOTORCYCLE TYPE VEHICLE")
MOTORCYCLE_DRIVER = "DRIVER OF MOTORCYCLE TYPE VEHICLE"

# Placeholder lists per label column, as profiled by the sentinel report.
PLACEHOLDER_COLUMNS: dict[tuple[str, str], tuple[str, ...]] = {
    ("units", "VEH_MAKE_ID"): MAKE_PLACEHOLDERS,
    ("units", "VEH_BODY_STYL_ID"): BODY_STYLE_PLACEHOLDERS,
    ("units", "VEH_COLOR_ID"): COLOR_PLACEHOLDERS,
    ("units", "VEH_LIC_STATE_ID"): PLATE_STATE_PLACEHOLDERS,
    ("units", "VIN"): VIN_PLACEHOLDERS,
    ("units", "FIN_RESP_TYPE_ID"): INSURANCE_PLACEHOLDERS,
    ("persons", "PRSN_GNDR_ID"): GENDER_PLACEHOLDERS,
    ("persons", "PRSN_ETHNICITY_ID"): ETHNICITY_PLACEHOLDERS,
    ("persons", "DRVR_LIC_TYPE_ID"): LICENCE_TYPE_EXCLUDED,
    ("persons", "DRVR_LIC_STATE_ID"): LICENCE_STATE_PLACEHOLDERS,
}
