"""Delimited and sheet-export readers on small files the tests write themselves."""

import os
import tempfile
from datetime import date

import pytest
from pyspark.sql import types as T

from strata.sources.delimited import HeaderNotFound, read_delimited, read_sheet_export

SCHEMA = T.StructType([
    T.StructField("id", T.StringType()), T.StructField("user_id", T.LongType()),
    T.StructField("call_date", T.DateType()), T.StructField("duration", T.DoubleType()),
])


def write(text: str) -> str:
    folder = tempfile.mkdtemp(prefix="strata-ingest-")
    path = os.path.join(folder, "part.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    return folder


def test_declared_schema_and_odd_rows(spark):
    # made-up rows: a quoted id holding a comma, an empty duration, a long fraction
    folder = write('id,user_id,call_date,duration\n'
                   '"1000_0,a",1000,2025-01-02,3.25\n'
                   '1000_1,1000,2025-02-28,\n'
                   '1001_0,1001,2025-12-31,0.1234567890123\n')
    rows = sorted(read_delimited(spark, folder, SCHEMA).collect(), key=lambda r: r["id"])
    assert [tuple(r) for r in rows] == [
        ("1000_0,a", 1000, date(2025, 1, 2), 3.25),
        ("1000_1", 1000, date(2025, 2, 28), None),
        ("1001_0", 1001, date(2025, 12, 31), 0.1234567890123),
    ]


def test_header_mismatch_is_rejected(spark):
    folder = write("id,user_id,duration,call_date\n1000_0,1000,3.25,2025-01-02\n")
    with pytest.raises(Exception, match="CSV header does not conform to the schema"):
        read_delimited(spark, folder, SCHEMA).collect()


def test_sheet_export_with_titles_and_padding(spark):
    # made-up sheet: two title lines and a blank line above a padded header
    folder = write("Customer report,,,\nExported for the tests,,,\n,,,\n"
                   "  id , user_id ,  call_date , duration \n"
                   "  1000_0 , 1000 , 2025-01-02 , 3.25 \n"
                   " 1000_1 ,1000,2025-02-28,\n"
                   "1000_2,1000,2025-13-01,abc\n"
                   "1000_3,,2025-02-28,1\n")
    schema = T.StructType([T.StructField("id", T.StringType()), T.StructField("user_id", T.LongType(), False),
                           T.StructField("call_date", T.DateType()), T.StructField("duration", T.DoubleType())])
    rows, rejected, report = read_sheet_export(spark, folder, schema)
    got = sorted(tuple(r) for r in rows.collect())
    assert got == [("1000_0", 1000, date(2025, 1, 2), 3.25), ("1000_1", 1000, date(2025, 2, 28), None)]
    assert {r["cells"][0]: r["reason"] for r in rejected.collect()} == {
        "Customer report": "user_id is missing", "Exported for the tests": "user_id is missing",
        "1000_2": "call_date is no date: 2025-13-01; duration is no double: abc",
        "1000_3": "user_id is missing"}
    assert report == {"header_rows": 1, "rows": 2, "rejected": 4, "blank": 1}


def test_sheet_without_header_fails(spark):
    folder = write("just a title,,,\n1,2,3,4\n")
    with pytest.raises(HeaderNotFound):
        read_sheet_export(spark, folder, SCHEMA)
