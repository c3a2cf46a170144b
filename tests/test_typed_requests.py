"""Column types inferred from all values of a text table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from colscope.functions.timestamps import parse_request_time
from colscope.operators import analytics as A
from colscope.plans import sketches

ROWS = [("1", "1", "01/02/2019 12:00:00 AM", "1\n", None, "9223372036854775808", 7, "1.5e3"),
        ("+22", ".5", "12/31/2020 01:02:03 PM", "2", "", "1", 8, "-2"),
        ("", None, None, "3", None, "-1", 9, "")]
COLUMNS = "whole string, part string, time string, broken string, blank string, big string, n int, exp string"


def test_types_follow_all_values(spark):
    df = spark.createDataFrame(ROWS, COLUMNS)
    found = {r.column_name: (r.inferred_type, r.n_values) for r in sketches.infer_column_types(df).collect()}
    assert found == {"whole": ("long", 2), "part": ("double", 2), "time": ("timestamp", 2), "broken": ("string", 3),
                     "blank": ("string", 0), "big": ("double", 3), "exp": ("double", 2)}
    typed = sketches.with_inferred_types(df)
    assert dict(typed.dtypes) == {"whole": "bigint", "part": "double", "time": "timestamp_ntz", "broken": "string",
                                  "blank": "string", "big": "double", "n": "int", "exp": "double"}
    rows = typed.orderBy("n").collect()
    assert [r.whole for r in rows] == [1, 22, None] and [r.exp for r in rows] == [1500.0, -2.0, None]
    assert rows[1].time == dt.datetime(2020, 12, 31, 13, 2, 3) and rows[1].blank == ""


def test_a_trailing_line_break_is_no_time(spark):
    df = spark.createDataFrame([("01/01/2019 01:00:00 AM\n",), ("01/01/2019 01:00:00 AM",)], "t string")
    assert [r[0] is None for r in df.select(parse_request_time(F.col("t"))).collect()] == [True, False]


def test_no_requests_have_no_zips(spark):
    assert A.distinct_zip_count(spark.createDataFrame([], "incident_zip string")).collect() == [(0,)]
