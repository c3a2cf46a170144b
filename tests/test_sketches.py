"""One-pass sketches checked against exact counts within their stated bounds."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from colscope.operators import sketches as SK


def test_approx_distinct_within_error(spark, data_dir):
    df = spark.read.parquet(os.path.join(data_dir, "sf0.01", "service_requests.parquet"))
    got = {r.column_name: r.n_distinct for r in SK.approx_distinct_counts(df).collect()}
    exact = df.agg(*[F.count_distinct(F.col(c)).alias(c) for c in df.columns]).first()
    assert set(got) == set(df.columns)
    for c in df.columns:
        # 2^14 registers: relative standard error about 0.8%; allow five of them.
        assert abs(got[c] - exact[c]) <= 0.04 * exact[c], c


def test_heavy_hitters_are_all_reported(spark, data_dir):
    df = spark.read.parquet(os.path.join(data_dir, "sf0.01", "service_requests.parquet"))
    cols = ["complaint_type", "borough", "incident_zip", "descriptor", "status"]
    support = 0.01
    got = {(r.column_name, r.value): r.est_count
           for r in SK.approx_frequent_values(df, cols, support).collect()}
    for c in cols:
        n = df.where(F.col(c).isNotNull()).count()
        exact = {r[c]: r["count"] for r in df.where(F.col(c).isNotNull())
                 .groupBy(c).count().collect()}
        heavy = {v for v, k in exact.items() if k >= support * n}
        reported = {v for (col, v) in got if col == c}
        assert heavy <= reported, c
        for v in reported:
            assert exact[v] <= got[(c, v)] <= exact[v] + 3.5 / 16384 * n + 1
            assert got[(c, v)] >= support * n


def test_small_columns_with_empty_text_are_exact(spark):
    df = spark.createDataFrame([("", 1), ("A", 1), ("B", None), (None, 1), ("", 1)], "t string, `n.x` int")
    assert {r.column_name: r.n_distinct for r in SK.approx_distinct_counts(df).collect()} == {"t": 3, "n.x": 1}
    top = {(r.column_name, r.value): r.est_count for r in SK.approx_frequent_values(df, ["t"]).collect()}
    assert top == {("t", ""): 2, ("t", "A"): 1, ("t", "B"): 1}
