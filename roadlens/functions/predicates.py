"""Column expressions shared by the reports: placeholder filters, licence, VIN, ZIP,
damage and charge tests.

All of them are built-in Spark expressions, so they stay inside whole-stage codegen and
are pushed towards the scan by Catalyst where possible.
"""

from __future__ import annotations

from functools import reduce
from typing import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadlens import schema as S


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def usable_label(c: str | Column, placeholders: Iterable[str]) -> Column:
    """True when the label is neither NULL nor one of the placeholders (exact match)."""
    c = col(c)
    return c.isNotNull() & ~c.isin(*placeholders)


def any_column_in(columns: Iterable[str], values: Iterable[str]) -> Column:
    """True when any of the columns holds one of the values; never NULL."""
    values = tuple(values)
    return reduce(lambda a, b: a | b, [F.coalesce(F.col(c).isin(*values), F.lit(False)) for c in columns])


def alcohol_unit() -> Column:
    """A unit is alcohol-involved when any contributing-factor column names alcohol."""
    return any_column_in(S.CONTRIBUTING_FACTOR_COLUMNS, S.ALCOHOL_FACTORS)


def usable_vin(c: str | Column = "VIN") -> Column:
    """Rejects NULL, placeholder and spreadsheet-mangled (scientific notation) VINs.

    There is no length or checksum test, so 'NA' is usable.
    """
    c = col(c)
    return usable_label(c, S.VIN_PLACEHOLDERS) & ~c.contains(S.VIN_SCIENTIFIC_MARK)


def licensed_driver() -> Column:
    """Person type is exactly DRIVER and the licence type is known and not UNLICENSED."""
    return (F.col("PRSN_TYPE_ID") == "DRIVER") & usable_label("DRVR_LIC_TYPE_ID", S.LICENCE_TYPE_EXCLUDED)


def is_driver() -> Column:
    """Drivers of any vehicle kind (car or motorcycle)."""
    return F.col("PRSN_TYPE_ID").isin(*S.DRIVER_TYPES)


def zip_integer(c: str | Column = "DRVR_ZIP") -> Column:
    """The integer part of a ZIP written as a plain (optionally signed, optionally decimal)
    number, or NULL when the text is anything else or does not fit 32 bits."""
    digits = F.regexp_extract(F.trim(col(c)), r"^([+-]?[0-9]+)([.][0-9]*)?\z", 1)
    return digits.try_cast("int")


def valid_zip(c: str | Column = "DRVR_ZIP") -> Column:
    """ZIP codes that read as a non-zero integer; malformed text drops without error."""
    return F.coalesce(zip_integer(c) != 0, F.lit(False))


def zip5(c: str | Column = "DRVR_ZIP") -> Column:
    """Five-digit ZIP from 'NNNNN' or 'NNNNN-NNNN' after trimming; NULL otherwise and for 00000."""
    z = F.regexp_extract(F.trim(col(c)), r"^([0-9]{5})(-[0-9]{4})?\z", 1)
    return F.when((z == "") | (z == "00000"), F.lit(None).cast("string")).otherwise(z)


def no_property_damage(c: str | Column = "DAMAGED_PROPERTY") -> Column:
    """Damage text that reports no damage: NULL, or containing 'no damage' / 'no dmg' in any
    case, or equal to 'none' in any case. No trimming, so ' none' is damage."""
    c = col(c)
    low = F.lower(c)
    return c.isNull() | low.contains("no damage") | low.contains("no dmg") | (low == "none")


def damage_level(c: str | Column) -> Column:
    """First run of digits of a damage-scale label as an integer; NULL when there is none."""
    return F.regexp_extract(col(c), r"[0-9]+", 0).try_cast("int")


def worst_damage_level() -> Column:
    """The larger of the two damage levels present, NULL when neither has one."""
    return F.greatest(*[damage_level(c) for c in S.DAMAGE_SCALE_COLUMNS])


def insured_unit() -> Column:
    """Any financial-responsibility type except NULL and the placeholder."""
    return usable_label("FIN_RESP_TYPE_ID", S.INSURANCE_PLACEHOLDERS)


def speeding_charge(c: str | Column = "CHARGE") -> Column:
    """Charge text mentioning speed in any letter case; NULL text is not speeding."""
    return F.coalesce(F.lower(col(c)).contains("speed"), F.lit(False))


def casualties() -> Column:
    """Unknown + total injuries + deaths of a unit, NULL when any of the three is NULL."""
    return (F.col("UNKN_INJRY_CNT").cast("long") + F.col("TOT_INJRY_CNT").cast("long")
            + F.col("DEATH_CNT").cast("long"))


def age_band(c: str | Column = "PRSN_AGE") -> Column:
    """Driver age bands used by the person reports; 'unknown' for NULL or above 120."""
    a = col(c)
    return (F.when(a.isNull() | (a > 120), "unknown")
            .when(a < 16, "<16")
            .when(a <= 20, "16-20")
            .when(a <= 24, "21-24")
            .when(a <= 34, "25-34")
            .when(a <= 44, "35-44")
            .when(a <= 54, "45-54")
            .when(a <= 64, "55-64")
            .otherwise("65-120"))


def bac_band(c: str | Column = "PRSN_BAC_TEST_RSLT") -> Column:
    """Blood-alcohol band from the free-text result: digits '.' digits (leading digits optional)."""
    t = F.trim(col(c))
    is_level = t.rlike(r"^[0-9]*\.[0-9]+\z")
    level = t.try_cast("decimal(38,18)")
    return (F.when(~F.coalesce(is_level, F.lit(False)) | level.isNull(), "not tested")
            .when(level < F.lit(0.08).cast("decimal(38,18)"), "0.00-0.079")
            .when(level < F.lit(0.15).cast("decimal(38,18)"), "0.08-0.149")
            .otherwise("0.15+"))
