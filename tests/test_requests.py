"""Request time parsing, the cleaning funnel and result documents."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from colscope.functions.timestamps import parse_request_time
from colscope.operators import cleaning as C
from colscope.plans import corpus
from colscope.sources import documents as DOC

TIME_CASES = [
    ("01/31/2019 11:05:00 PM", dt.datetime(2019, 1, 31, 23, 5)),
    ("12/01/2019 12:00:00 AM", dt.datetime(2019, 12, 1, 0, 0)),
    ("12/01/2019 12:30:15 PM", dt.datetime(2019, 12, 1, 12, 30, 15)),
    ("01/01/1900 12:00:00 AM", dt.datetime(1900, 1, 1)),
    ("02/29/2016 01:00:00 AM", dt.datetime(2016, 2, 29, 1)),
    ("02/29/2019 01:00:00 AM", None), ("13/01/2019 01:00:00 AM", None),
    ("01/01/2019 00:30:00 AM", None), ("01/01/2019 13:00:00 PM", None),
    ("1/1/2019 01:00:00 AM", None), ("2019-01-01T00:00:00", None),
    ("01/01/2019 01:00:00 am", None), ("junk", None), ("", None), (None, None),
]


def test_parse_request_time(spark):
    df = spark.createDataFrame([(v,) for v, _ in TIME_CASES], "t string")
    got = [r.ts for r in df.select(parse_request_time(F.col("t")).alias("ts")).collect()]
    assert got == [want for _, want in TIME_CASES]


def test_cleaning_funnel_on_built_rows(spark):
    cols = C.REQUEST_COLUMNS
    base = dict.fromkeys(cols)
    # Invented requests: one valid, then one failing each stage.
    rows = [
        {**base, "unique_key": 1, "created_date": "01/02/2019 10:00:00 AM",
         "closed_date": "01/03/2019 10:00:00 PM", "incident_zip": "11201", "borough": "BROOKLYN",
         "complaint_type": C.HEAT},
        {**base, "unique_key": 2, "created_date": None, "closed_date": "01/03/2019 10:00:00 PM",
         "incident_zip": "11201", "borough": "BROOKLYN"},
        {**base, "unique_key": 3, "created_date": "01/02/2019 10:00:00 AM",
         "closed_date": "01/02/2019 10:00:00 AM", "incident_zip": "11201", "borough": "QUEENS"},
        {**base, "unique_key": 4, "created_date": "01/02/2019 10:00:00 AM",
         "closed_date": "01/01/1900 12:00:00 AM", "incident_zip": "11201", "borough": "QUEENS"},
        {**base, "unique_key": 5, "created_date": "01/02/2019 10:00:00 AM",
         "closed_date": "01/05/2019 10:00:00 AM", "incident_zip": "N/A", "borough": "QUEENS"},
        {**base, "unique_key": 6, "created_date": "01/02/2019 10:00:00 AM",
         "closed_date": "01/05/2019 10:00:00 AM", "incident_zip": "10001-1234",
         "borough": "QUEENS"},
        {**base, "unique_key": 7, "created_date": "01/02/2019 10:00:00 AM",
         "closed_date": "01/05/2019 10:00:00 AM", "incident_zip": "10001",
         "borough": C.UNSPECIFIED},
        {**base, "unique_key": 8, "created_date": "01/02/2019 10:00:00 AM",
         "closed_date": None, "incident_zip": "10001", "borough": "BRONX"},
    ]
    schema = ", ".join(f"{c} {'long' if c == 'unique_key' else 'string'}" for c in cols)
    raw = spark.createDataFrame([tuple(r[c] for c in cols) for r in rows], schema)
    out = C.clean_requests(raw).collect()
    assert [r.unique_key for r in out] == [1]
    r = out[0]
    assert (r.created_day, r.created_month, r.created_year) == (2, 1, 2019)
    assert r.processing_time == pytest.approx(1.5)
    assert list(C.clean_requests(raw).columns) == C.CLEAN_REQUEST_COLUMNS


def test_profile_documents_round_trip(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    docs = corpus.dataset_profile(spark, root)
    path = os.path.join(tempfile.mkdtemp(prefix="colscope-docs-"), "profiles")
    DOC.write_profile_documents(docs, path)
    back = DOC.read_profiles(spark, path)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, docs.collect()))
