"""Tables that streams keep in merged batches: profiles of columns and overdue requests."""

from __future__ import annotations

import os
import statistics
import tempfile
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from colscope.streaming import profiles
from colscope.streaming import requests as S
from colscope.streaming.merged import PREFIX, MergedBatches


def _sums(rows):
    return rows.groupBy("k").agg(F.sum("n").alias("n"))


def test_batches_are_merged_and_counted_once(spark):
    path = tempfile.mkdtemp(prefix="colscope-merged-")
    table = MergedBatches(spark, path, _sums)
    for i in range(11):
        batch = spark.createDataFrame([(i % 3, 1), (7, i)], "k long, n long")
        table.add(batch, i)
        table.add(batch, i)  # repeated after a stop
        assert {r.k: r.n for r in table.read().collect()} == {
            k: sum(1 for j in range(i + 1) if j % 3 == k) for k in range(3) if k <= i} | {7: i * (i + 1) // 2}
    assert len(table._folders(11)) == 3
    assert len(os.listdir(path)) <= 7  # folders that others replaced are gone
    # an interrupted batch leaves the previous state, and another run takes it up
    os.remove(f"{path}/{PREFIX}11/_SUCCESS")
    again = MergedBatches(spark, path, _sums)
    assert {r.k: r.n for r in again.read().collect()}[7] == 45
    again.add(spark.createDataFrame([(1, 1), (7, 10)], "k long, n long"), 10)
    assert {r.k: r.n for r in again.read().collect()}[7] == 55


def _number(text):
    try:
        value = float(text.strip()) if text.isascii() else float("nan")
    except ValueError:
        return None
    return value if abs(value) < float("inf") else None


def _profiles(lines):
    headers, cells = {}, defaultdict(list)
    for dataset, no, line in lines:
        fields = line.removesuffix("\r").split("\t")
        if no == 0:
            headers[dataset] = fields
        elif line.removesuffix("\r"):
            cells[dataset].append(fields)
    for dataset, header in headers.items():
        for i, name in enumerate(header):
            column = [f[i] if i < len(f) else "" for f in cells[dataset]]
            filled = [v for v in column if v not in ("", "null")]
            x = [n for n in map(_number, filled) if n is not None]
            yield (dataset, i), (name, len(filled), len(column) - len(filled), len({v for v in column if v}), len(x),
                                 min(x, default=None), max(x, default=None), statistics.fmean(x) if x else None,
                                 statistics.stdev(x) if len(x) > 1 else None)


def test_profiles_follow_new_lines(spark, data_dir):
    rows = [tuple(r) for r in spark.read.parquet(f"{data_dir}/sf0.001/dataset_lines.parquet").collect()]
    # headers come last; the rest in four files out of order, then one more after a restart
    rows += [("odd", 0, "a\t\ta\r"), ("odd", 1, "1e6\tnull"), ("odd", 2, "-1_0\t \tx\tmore"), ("odd", 3, ""), ("void", 0, "x")]
    rows.sort(key=lambda r: (r[1] == 0, hash(r)))
    work = tempfile.mkdtemp(prefix="colscope-stream-")
    source, out, checkpoint = f"{work}/source", f"{work}/out", f"{work}/checkpoint"

    def arrive(part):
        (spark.createDataFrame(part, "dataset_id string, line_no long, line string").coalesce(1)
         .write.mode("append").parquet(source))

    def run():
        profiles.column_profiles_stream(S.file_stream(spark, source, 1), out, checkpoint).awaitTermination()
        return {(r.dataset_id, r.column_pos): tuple(r)[2:] for r in profiles.current_profiles(spark, out).collect()}

    fifth = len(rows) // 5
    for i in range(4):
        arrive(rows[(i + 1) * fifth:(i + 2) * fifth] if i < 3 else rows[4 * fifth:])
    run()
    arrive(rows[:fifth])
    got, want = run(), dict(_profiles(rows))
    assert got.keys() == want.keys() and run() == got
    for key, (name, filled, empty, distinct, *numbers) in want.items():
        assert got[key][:3] == (name, filled, empty)
        assert got[key][3] == pytest.approx(distinct, rel=0.05)
        assert [x is None for x in got[key][4:]] == [x is None for x in numbers]
        assert [x or 0 for x in got[key][4:]] == pytest.approx([x or 0 for x in numbers], rel=1e-9)


def test_overdue_requests_follow_their_versions(spark):
    """Invented versions of six requests, one file and micro-batch for each row."""
    work = tempfile.mkdtemp(prefix="colscope-stream-")
    source, out, checkpoint = f"{work}/source", f"{work}/out", f"{work}/checkpoint"
    day = "01/{:02}/2019 12:00:00 PM".format

    def run(rows):
        for row in rows:
            (spark.createDataFrame([row], "unique_key long, created_date string, due_date string, closed_date string")
             .write.mode("append").parquet(source))
        S.overdue_requests_stream(S.file_stream(spark, source, 1), out, checkpoint).awaitTermination()
        return {r.unique_key: (r.due_time.day, r.closed_time and r.closed_time.day, r.days_late)
                for r in S.overdue_requests(spark, out).collect()}

    late = run([(1, day(1), day(3), None), (2, day(1), day(3), day(9)), (3, day(1), day(3), day(3)), (4, day(2), None, None),
                (5, day(1), day(20), None), (6, day(5), day(6), day(4)), (7, None, day(1), None), (5, day(10), day(4), None)])
    assert late == {1: (3, None, 7.0), 2: (3, 9, 6.0)}
    # a closing in time ends the alarm of the first; a later due time that of the second
    assert run([(1, day(1), None, day(2)), (2, day(1), day(9), None), (3, day(30), None, None)]) == {5: (20, None, 10.0)}
    assert run([]) == {5: (20, None, 10.0)}
