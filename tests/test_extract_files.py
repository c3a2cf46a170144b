"""Extracts stored as files come back as they were."""

from __future__ import annotations

from collections import Counter

from colscope.session import new_work_path
from colscope.sources import extracts as X


def test_listed_extracts_round_trip(spark):
    values = [None, "", "null", "\\N", "\\", "\\\\", "\\t", "\\\t\\n", "a\tb", "a\nb\r", " x ", '"q"', "'", "é ", "\\\\\\t"]
    rows = [(name, v, n + 1) for name in ("a.b c.txt.gz", "A.b c.txt.gz", "12", "unlisted") for n, v in enumerate(values)]
    table = spark.createDataFrame(rows + rows[:3], "extract_name string, value string, freq long")
    manifests = spark.createDataFrame([(1, "['a.b c.txt.gz', '12', '12']"), (2, "['12', 'missing', 'A.b c.txt.gz']")],
                                      "manifest_id long, listing string")
    folder = new_work_path(spark, "extracts")
    X.write_extract_files(table, folder)
    found = X.read_extract_files(spark, folder, manifests).collect()
    assert Counter(map(tuple, found)) == Counter(r for r in rows if r[0] != "unlisted")
