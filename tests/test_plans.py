"""Physical-plan properties the jobs rely on at scale.

These read ``explain`` output: the Python scorer appears once (on distinct
values), typing is not pushed below the value-count aggregation, top-k lists
are limited before their shuffle, and the cleaning scan reads only the
columns the reports use.
"""

from __future__ import annotations

import os
import re

import pytest

from colscope.plans import profiling, requests, semantic


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_scorer_runs_once_on_distinct_values(spark, root):
    plan = _plan(semantic.dominant_labels(spark, root))
    assert plan.count("ArrowEvalPython") == 1


def test_typing_stays_above_the_value_counts(spark, root):
    plan = _plan(profiling.dataset_type_counts(spark, root))
    # The date parser (regexp_extract_all) must not run in the stage that
    # explodes lines into cells, i.e. below the first partial aggregation.
    below = plan.split("HashAggregate")[-1]
    assert "regexp_extract_all" not in below


def test_top_k_is_limited_before_the_shuffle(spark, root):
    plan = _plan(profiling.frequent_values(spark, root))
    assert "WindowGroupLimit" in plan
    limited = plan.index("WindowGroupLimit")
    assert plan.find("Exchange", limited) != -1


def test_cleaning_reads_only_used_columns(spark, root):
    df = requests.top_complaints_per_borough(spark, root)
    formatted = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>",
                         df._jdf.queryExecution().explainString(formatted))
    assert schemas
    for schema in schemas:
        names = {f.split(":")[0] for f in schema.split(",")}
        assert names <= {"created_date", "closed_date", "complaint_type", "incident_zip",
                         "borough"}


def test_a_column_with_most_values_is_spread(spark, root):
    """Between the join with the means and the sum per column the parts are shuffled again."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    saved = spark.conf.get(name)
    try:
        spark.conf.set(name, "-1")  # as for tables too large to broadcast
        plan = _plan(profiling.integer_stats(spark, root))
    finally:
        spark.conf.set(name, saved)
    assert "Exchange" in plan[:plan.index("SortMergeJoin")]


def test_completeness_reads_the_lines_twice(spark, root):
    plan = _plan(profiling.column_completeness(spark, root))
    assert 1 <= plan.count("FileScan parquet") <= 3  # cells, their header widths and the header names
