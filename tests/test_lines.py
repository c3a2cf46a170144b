"""Raw-line reading with the header join forced to shuffle instead of broadcast."""

from __future__ import annotations

import os

import pytest

from colscope.plans import profiling
from colscope.sources import lines as L

from compare import duck, rows_equal

_NO_BROADCAST = ["spark.sql.autoBroadcastJoinThreshold",
                 "spark.sql.adaptive.autoBroadcastJoinThreshold"]

CASES = [
    (profiling.read_tsv_dataset, profiling.READ_TSV_DATASET_SQL),
    (profiling.dataset_frequent_values, profiling.DATASET_FREQUENT_VALUES_SQL),
    (profiling.column_completeness, profiling.COLUMN_COMPLETENESS_SQL),
    (profiling.malformed_line_report, profiling.MALFORMED_LINE_REPORT_SQL),
]


@pytest.mark.parametrize("case", CASES, ids=lambda c: c[0].__name__)
def test_shuffle_join_gives_the_same_cells(spark, data_dir, monkeypatch, case):
    monkeypatch.setattr(L, "MAX_BROADCAST_HEADER_BYTES", -1)
    saved = {k: spark.conf.get(k, None) for k in _NO_BROADCAST}
    try:
        for k in _NO_BROADCAST:
            spark.conf.set(k, "-1")
        query, sql = case
        root = os.path.join(data_dir, "odd")
        df = query(spark, root)
        rows = df.collect()
        assert "SortMergeJoin" in df._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    cols, expected = duck(root, sql)
    assert df.columns == cols
    assert rows_equal(rows, expected) == []
