"""CSV scan and sink: binding by header name, typing, rejected rows, quoting and overwrite."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import types as T
from roadlens.plans import reports as R
from roadlens.sources.csv import read_report_csv, scan_csv, write_single_csv
from roadlens.sources.tables import CrashTables
from comparison import data_dir

DECLARED = T.StructType([
    T.StructField("CRASH_ID", T.LongType()), T.StructField("UNIT_NBR", T.IntegerType()),
    T.StructField("VIN", T.StringType()), T.StructField("VEH_MAKE_ID", T.StringType()),
    T.StructField("DEATH_CNT", T.IntegerType()),
])

# Made-up delivery for the test: columns out of order, an extra column, a missing declared
# column (DEATH_CNT), quoted commas, doubled quotes, a line break, surrounding spaces,
# placeholders that must stay text, and one row whose number does not parse.
DELIVERY = (
    'VIN,EXTRA,UNIT_NBR,CRASH_ID,VEH_MAKE_ID\n'
    '1E+17,x,1,10,"FORD, INC"\n'
    'NA,x,2,10," CHEVY "\n'
    '"say ""hi""",x,1,11,"LINE\nBREAK"\n'
    ',x,1,12,\n'
    'V9,x,one,13,DODGE\n'
    '1E+17,x,1,10,"FORD, INC"\n'
)


def test_scan_binds_by_name_and_sets_aside_bad_rows(spark, scratch_dir):
    path = os.path.join(scratch_dir, "units")
    os.makedirs(path)
    with open(os.path.join(path, "part-0.csv"), "w") as fh:
        fh.write(DELIVERY)
    scan = scan_csv(spark, path, DECLARED)
    rows = sorted((tuple(r) for r in scan.rows.collect()), key=lambda r: (r[0], r[1], str(r[2])))
    assert rows == [
        (10, 1, "1E+17", "FORD, INC", None),
        (10, 1, "1E+17", "FORD, INC", None),
        (10, 2, "NA", " CHEVY ", None),
        (11, 1, 'say "hi"', "LINE\nBREAK", None),
        (12, 1, None, None, None),
    ]
    assert scan.rows.columns == DECLARED.fieldNames()
    bad = scan.rejected.collect()
    assert len(bad) == 1 and bad[0]["UNIT_NBR"] == "one"


def test_sink_keeps_commas_spaces_and_empty_results(spark, scratch_dir):
    schema = "body_style string, ethnicity string, pair_count bigint"
    df = spark.createDataFrame([("PASSENGER CAR, 4-DOOR", " W ", 3), ("PICKUP ", 'A"B', 1)], schema)
    out = os.path.join(scratch_dir, "s")
    write_single_csv(df, out)
    write_single_csv(df, out)
    back = read_report_csv(spark, out, df.schema)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))
    empty = os.path.join(scratch_dir, "e")
    write_single_csv(spark.createDataFrame([], schema), empty)
    files = [f for f in glob.glob(os.path.join(empty, "*.csv"))]
    assert len(files) == 1 and open(files[0]).read().strip() == "body_style,ethnicity,pair_count"


@pytest.mark.parametrize("name", sorted(R.REPORTS))
def test_reports_need_no_more_than_their_columns(spark, name):
    """On a table full of repeated and differing rows a missing column would change the result or fail."""
    function, inputs = R.REPORTS[name]
    tables = CrashTables(spark, data_dir("odd"))
    pruned = [tables.table(t) if columns is None else tables.table(t).select(*columns) for t, columns in inputs.items()]
    assert sorted(function(*pruned).collect()) == sorted(R.run_report(name, tables).collect())


def test_scan_without_schema_infers_types_and_sink_can_write_many_files(spark, scratch_dir):
    df = spark.createDataFrame([(i, f"v{i}") for i in range(40)], "n int, label string").repartition(4)
    out = os.path.join(scratch_dir, "many")
    write_single_csv(df, out, single_file=False)
    assert len(glob.glob(os.path.join(out, "*.csv"))) == 4
    scan = scan_csv(spark, out)
    assert dict(scan.rows.dtypes) == {"n": "int", "label": "string"}
    assert sorted(tuple(r) for r in scan.rows.collect()) == sorted((i, f"v{i}") for i in range(40))
    assert scan.rejected.count() == 0


def test_scan_finds_columns_by_each_files_own_header(spark, scratch_dir):
    path = os.path.join(scratch_dir, "units")
    os.makedirs(path)
    for name, text in (("a", "CRASH_ID,UNIT_NBR,VIN\n2,20,A\n"), ("b", "UNIT_NBR,VIN,CRASH_ID\n2,B,20\nx,C,21\n")):
        with open(os.path.join(path, f"{name}.csv"), "w") as fh:
            fh.write(text)
    scan = scan_csv(spark, path, DECLARED)
    assert sorted(tuple(r)[:3] for r in scan.rows.collect()) == [(2, 20, "A"), (20, 2, "B")]
    assert scan.set_aside(os.path.join(scratch_dir, "rejected")) == 1
