"""Datasets stored as files come back as they were, and so do their columns."""

from __future__ import annotations

from collections import Counter

from colscope.session import new_work_path
from colscope.sources import dataset_files as D
from colscope.sources import lines as L

HEADER = "id\tname\t\tname"
LINES = ["1\ta\t\tx", "2\ta", "", "\t\t\t", "3\tnull\t \ty\tsurplus", "4\t\\N\r\t\\t\té\r", "1\ta\t\tx"]


def test_lines_and_columns_round_trip(spark):
    rows = [(d, n, line) for d in ("ab-1", "007") for n, line in enumerate([HEADER, *LINES])]
    rows.append(("only-header", 0, "a"))
    folder = new_work_path(spark, "datasets")
    D.write_dataset_files(spark.createDataFrame(rows, "dataset_id string, line_no long, line string"), folder,
                          file_lines=3)
    read = D.read_dataset_files(spark, folder)
    assert "MapInPandas" not in read._jdf.queryExecution().executedPlan().toString(), "files are read again for every use"
    found = read.collect()
    assert Counter((r.dataset_id, r.line_no == 0, r.line) for r in found) == Counter(
        (d, n == 0, line) for d, n, line in rows)

    expected = Counter()
    for line in filter(None, LINES):
        cells = line.removesuffix("\r").split("\t") + [""] * 4
        expected.update((pos, name, cells[pos] or None) for pos, name in enumerate(HEADER.split("\t")))
    columns = D.extract_dataset_columns(spark, folder, new_work_path(spark, "columns")).collect()
    assert len(columns) == 2 * len(expected)
    for dataset in ("ab-1", "007"):
        assert {(r.column_pos, r.column_name, r.value): r.freq for r in columns
                if r.dataset_id == dataset} == expected


def test_headers_are_found_once_and_odd_lines_kept(spark):
    rows = [("twice", 0, "a\tb"), ("twice", 0, "a\tb"), ("twice", 1, "1\t2"), ("twice", 1, "1\t2"), (None, 0, "x"), (None, 1, "y"),
            ("gap", 0, "c"), ("gap", 1, None), ("gap", 2, "v"), ("headless", 1, "p\tq"), ("headless", 2, "r"), ("empty", 0, "")]
    folder = new_work_path(spark, "datasets")
    D.write_dataset_files(spark.createDataFrame(rows, "dataset_id string, line_no long, line string"), folder)
    read = D.read_dataset_files(spark, folder)
    # neither use reads what only the other needs
    assert all("/headers-" in f for f in L.headers(read).inputFiles())
    assert all("/numbered_lines-" in f for f in L.data_rows(read).inputFiles())

    columns = D.extract_dataset_columns(spark, folder, new_work_path(spark, "columns")).collect()
    # a second header line is data, and a file's first line is its header whatever it was before
    assert Counter(map(tuple, columns)) == Counter([
        ("twice", 0, "a", "a", 1), ("twice", 0, "a", "1", 2), ("twice", 1, "b", "b", 1), ("twice", 1, "b", "2", 2),
        ("gap", 0, "c", "v", 1), ("headless", 0, "p", "r", 1), ("headless", 1, "q", None, 1)])
