"""Open requests per hour, from invented requests."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from colscope.operators.backlog import backlog_by_hour

REQUESTS = [
    ("A", "01/01/2019 01:10:00 AM", "01/01/2019 01:20:00 AM"), ("A", "01/01/2019 01:10:00 AM", "01/01/2019 01:20:00 AM"),
    ("A", "12/31/2018 11:59:59 PM", None), ("A", "12/31/2018 11:00:00 PM", "soon"),
    # none of the next five has a valid creation time before its closing
    ("A", "02/01/2019 01:00:00 AM", "01/31/2019 01:00:00 AM"), ("A", "02/01/2019 01:00:00 AM", "02/01/2019 01:00:00 AM"),
    ("A", None, "01/01/2019 05:00:00 AM"), ("A", "13/01/2019 01:00:00 AM", None), ("B", "", ""),
    (None, "03/03/2019 12:00:00 AM", "03/04/2020 12:00:00 PM")]


def test_requests_are_read_and_parsed_once(spark):
    requests = spark.createDataFrame(REQUESTS, "agency string, created_date string, closed_date string")
    found = backlog_by_hour(requests).withColumn("hour", F.date_format("hour", "yyyy-MM-dd HH:mm"))
    assert Counter(map(tuple, found.collect())) == Counter([
        ("A", "2018-12-31 23:00", 2, 0, 2), ("A", "2019-01-01 01:00", 2, 2, 2),
        (None, "2019-03-03 00:00", 1, 0, 1), (None, "2020-03-04 12:00", 0, 1, 0)])
    plan = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert plan.count("Scan ExistingRDD") == 1
    assert plan.count("RLIKE") == 2, "a time is parsed more than once"
