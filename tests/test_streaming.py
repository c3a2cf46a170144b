"""The request streams against the batch jobs, including a restart.

The request table is split into several files so the stream runs several
micro-batches; the appended table must equal the batch cleaning as a
multiset, a restart from the same checkpoint must add nothing, and a new
file must add exactly its own cleaned rows.
"""

from __future__ import annotations

import os
import tempfile
from collections import Counter

from pyspark.sql import functions as F

from colscope.operators import cleaning as C
from colscope.streaming import requests as S


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def _split_copy(spark, root, folder, parts):
    raw = spark.read.parquet(f"{root}/service_requests.parquet")
    raw.repartition(parts).write.parquet(folder)
    return raw


def test_clean_stream_equals_batch_and_survives_restart(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    work = tempfile.mkdtemp(prefix="colscope-stream-")
    source, out, ckpt = f"{work}/source", f"{work}/out", f"{work}/ckpt"
    raw = _split_copy(spark, root, source, 4)
    batch = C.clean_requests(raw)

    def run():
        S.clean_requests_stream(S.file_stream(spark, source, 1), out, ckpt).awaitTermination()
        return spark.read.schema(batch.schema).parquet(out)

    first = _rows(run())
    assert first == _rows(batch)
    assert _rows(run()) == first

    # A later file holds a copy of some requests: only its rows are added.
    extra = raw.where(F.col("complaint_type") == C.HEAT)
    extra.coalesce(1).write.mode("append").parquet(source)
    assert _rows(run()) == first + _rows(C.clean_requests(extra))


def test_heat_counts_stream_equals_batch(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    work = tempfile.mkdtemp(prefix="colscope-stream-")
    source, out, ckpt = f"{work}/source", f"{work}/out", f"{work}/ckpt"
    raw = _split_copy(spark, root, source, 3)

    def run():
        S.heat_counts_by_day_stream(S.file_stream(spark, source, 1), out, ckpt).awaitTermination()
        return {r.created_on: r.n for r in S.latest_heat_counts(spark, out).collect()}

    want = {r.created_on: r.n for r in S.heat_counts_by_day(raw).collect()}
    assert run() == want and sum(want.values()) > 0
    # A restart from the checkpoint with no new files counts nothing twice.
    assert run() == want
    # A new file holding copies of some requests adds exactly their counts.
    extra = raw.where(F.col("complaint_type") == C.HEAT)
    extra.coalesce(1).write.mode("append").parquet(source)
    both = {r.created_on: r.n for r in S.heat_counts_by_day(raw.unionByName(extra)).collect()}
    assert run() == both and both != want


def test_unfinished_counts_leave_the_previous_ones(spark):
    out = tempfile.mkdtemp(prefix="colscope-stream-")
    for version in (8, 9, 10):
        spark.range(version).write.parquet(f"{out}/{S.VERSION}{version}")
    os.remove(f"{out}/{S.VERSION}10/_SUCCESS")  # as if the write had been interrupted
    assert S.latest_heat_counts(spark, out).count() == 9


def test_latest_versions_of_streamed_requests(spark):
    """Invented versions of four requests, one file and micro-batch each row."""
    work = tempfile.mkdtemp(prefix="colscope-stream-")
    source, out, ckpt = f"{work}/source", f"{work}/out", f"{work}/ckpt"
    time = "resolution_action_updated_date"
    rows = [(1, "old", "01/01/2019 01:00:00 AM"), (1, "new", "01/01/2019 12:30:00 PM"), (1, "late", None),
            (2, "bad", "2020-01-01"), (2, "good", "01/01/1900 12:00:00 AM"), (3, "only", None),
            (4, "am", "05/05/2019 11:00:00 AM"), (4, "noon", "05/05/2019 12:00:00 PM")]

    def run():
        S.latest_requests_stream(S.file_stream(spark, source, 1), out, ckpt).awaitTermination()
        return {r.unique_key: r.status for r in S.latest_requests(spark, out).collect()}

    for row in rows:
        spark.createDataFrame([row], f"unique_key long, status string, {time} string").write.mode("append").parquet(source)
    want = {1: "new", 2: "good", 3: "only", 4: "noon"}
    assert run() == want and run() == want
    spark.createDataFrame([(3, "closed", "01/01/2001 01:00:00 AM")], f"unique_key long, status string, {time} string"
                          ).write.mode("append").parquet(source)
    assert run() == want | {3: "closed"}


def test_versions_are_compared_once_for_every_batch(spark, monkeypatch):
    """Invented requests, with a repeated row and one without a key."""
    compared, latest = [], C.latest_versions
    monkeypatch.setattr(C, "latest_versions", lambda rows: compared.append(rows) or latest(rows))
    work = tempfile.mkdtemp(prefix="colscope-stream-")
    source, out, ckpt = f"{work}/source", f"{work}/out", f"{work}/ckpt"
    columns = "unique_key long, status string, resolution_action_updated_date string"

    def arrive(*rows):
        spark.createDataFrame(rows, columns).coalesce(1).write.mode("append").parquet(source)
        S.latest_requests_stream(S.file_stream(spark, source), out, ckpt).awaitTermination()
        return S.latest_requests(spark, out)

    first = arrive((1, "open", None), (1, "closed", "01/02/2019 01:00:00 PM"), (2, "open", "never"), (2, "open", "never"),
                   (None, "lost", None))
    assert len(compared) == 1 and "Exchange" not in first._jdf.queryExecution().executedPlan().toString()
    assert first.columns == ["unique_key", "status", "resolution_action_updated_date", C.VERSION_TIME]
    assert Counter((r.unique_key, r.status, r.version_time and r.version_time.day) for r in first.collect()) == Counter(
        [(1, "closed", 2), (2, "open", None), (None, "lost", None)])
    second = arrive((1, "late", "01/01/2019 01:00:00 PM"), (None, "found", "01/03/2019 01:00:00 AM"))
    assert len(compared) == 2 and sorted(map(str, (r.status for r in second.collect()))) == ["closed", "found", "open"]
