"""Column profiling operators against plain-Python computations.

Small value-count frames are built here with awkward cells (blank, padded,
``null`` text, numbers beyond 64 bits, non-finite reals, invalid dates) and
each statistic is recomputed in Python from the same rows.
"""

from __future__ import annotations

import datetime as dt
import itertools
import math
import os
import statistics

import pytest
from pyspark.sql import functions as F

from colscope.functions import types as T
from colscope.operators import itemsets as I
from colscope.operators import profile as P
from colscope.plans import corpus, profiling

TYPE_CASES = [
    ("42", T.INTEGER), (" -7 ", T.INTEGER), ("+1_000", T.INTEGER), ("1__0", T.TEXT),
    ("123456789012345678901234", T.INTEGER), ("3.25", T.REAL), ("-.5", T.REAL),
    ("5.", T.REAL), ("1e10", T.REAL), ("2.5E-3", T.REAL), ("NaN", T.REAL), ("-inf", T.REAL),
    ("Infinity", T.REAL), ("0x1p3", T.TEXT), ("1d", T.TEXT), ("١٢٣", T.TEXT),
    ("2019-03-04", T.DATETIME), ("2019-3-4", T.TEXT), ("3/4/2019", T.DATETIME),
    ("03/04/2019 13:05", T.DATETIME), ("03/04/2019 01:05:09 PM", T.DATETIME),
    ("03/04/2019 13:05 PM", T.TEXT), ("02/30/2019", T.TEXT), ("March 4 2019", T.DATETIME),
    ("MARCH 4 2019 12:00 AM", T.DATETIME), ("Marc 4 2019", T.TEXT), ("2019-02-29", T.TEXT),
    ("2020-02-29 23:59:59", T.DATETIME), ("2020-02-29 24:00", T.TEXT), ("null", T.TEXT),
    ("hello world", T.TEXT), ("", None), ("   ", None), (None, None),
]

DATETIME_CASES = [
    ("2019-03-04", dt.datetime(2019, 3, 4)),
    ("03/04/2019 01:05:09 PM", dt.datetime(2019, 3, 4, 13, 5, 9)),
    ("MARCH 4 2019 12:00 AM", dt.datetime(2019, 3, 4, 0, 0)),
    ("12/31/1999 12:30 PM", dt.datetime(1999, 12, 31, 12, 30)),
    (" 2020-02-29 23:59:59 ", dt.datetime(2020, 2, 29, 23, 59, 59)),
]


def test_data_types(spark):
    df = spark.createDataFrame([(v,) for v, _ in TYPE_CASES], "value string")
    got = [r.t for r in df.select(T.data_type(F.col("value")).alias("t")).collect()]
    assert got == [t for _, t in TYPE_CASES]


def test_datetime_values(spark):
    df = spark.createDataFrame([(v,) for v, _ in DATETIME_CASES], "value string")
    got = [r.ts for r in df.select(T.datetime_value(F.col("value")).alias("ts")).collect()]
    assert got == [d for _, d in DATETIME_CASES]


# (column, value, freq) rows of an invented value-count frame.
ROWS = [
    ("a", "1", 3), ("a", "10", 1), ("a", " 7 ", 2), ("a", "x", 5), ("a", None, 4),
    ("a", "null", 2), ("a", "2.5", 2), ("a", "nan", 1), ("a", "inf", 1), ("a", "-1e3", 1),
    ("a", "2019-01-02", 2), ("a", "1/5/2018 3:00 PM", 1), ("a", "abc", 5), ("a", "zz", 5),
    ("b", "99999999999999999999", 1), ("b", "5", 1), ("b", "", 3),
    ("c", "only text", 1), ("c", "more text here", 1),
    ("d", None, 2),
    ("e", "9223372036854775807", 1), ("e", "9223372036854775806", 1),
]


@pytest.fixture(scope="module")
def vc(spark):
    return spark.createDataFrame(ROWS, "col string, value string, freq long")


def _py_type(v):
    return None if v is None else dict(TYPE_CASES).get(v) or _classify(v)


def _classify(v: str):
    t = v.strip()
    if t == "":
        return None
    if t.isascii() and t.lstrip("+-").replace("_", "").isdigit() and "__" not in t:
        return T.INTEGER
    try:
        float(t)
        return T.REAL if t.isascii() else T.TEXT
    except ValueError:
        pass
    for fmt in ("%Y-%m-%d", "%m/%d/%Y %I:%M %p"):
        try:
            dt.datetime.strptime(t, fmt)
            return T.DATETIME
        except ValueError:
            pass
    return T.TEXT


def test_completeness_and_keys(vc):
    got = {r.col: (r.n_non_empty, r.n_empty, r.n_distinct, r.is_key)
           for r in P.completeness(vc, ["col"]).collect()}
    want = {}
    for col, rows in itertools.groupby(sorted(ROWS, key=lambda r: r[0]), key=lambda r: r[0]):
        rows = list(rows)
        empty = sum(f for _, v, f in rows if v is None or v == "null")
        filled = sum(f for _, v, f in rows if not (v is None or v == "null"))
        distinct = len({v for _, v, _ in rows if v is not None})
        want[col] = (filled, empty, distinct, max(f for _, _, f in rows) <= 1)
    assert got == want
    assert {r.col for r in P.candidate_keys(vc, ["col"]).collect()} == {
        c for c, (_, _, _, k) in want.items() if k}


def test_frequent_values_rank_by_count_then_value(vc):
    got = [(r.col, r.rank, r.value, r.freq)
           for r in P.frequent_values(vc, ["col"], k=3).orderBy("col", "rank").collect()]
    want = []
    for col in sorted({c for c, _, _ in ROWS}):
        vals = sorted(((v, f) for c, v, f in ROWS if c == col and v is not None),
                      key=lambda x: (-x[1], x[0]))[:3]
        want += [(col, i + 1, v, f) for i, (v, f) in enumerate(vals)]
    assert got == want


def test_type_counts(vc):
    got = {(r.col, r.data_type): r.n
           for r in P.type_counts(P.typed_values(vc), ["col"]).collect()}
    want: dict = {}
    for c, v, f in ROWS:
        t = _py_type(v)
        if t is not None:
            want[(c, t)] = want.get((c, t), 0) + f
    assert got == want


def _expand(col, kind):
    out = []
    for c, v, f in ROWS:
        if c == col and _py_type(v) == kind:
            out += [v.strip()] * f
    return out


def test_integer_stats(vc):
    got = {r.col: r for r in P.integer_stats(P.typed_values(vc), ["col"]).collect()}
    for col in ("a", "b", "e"):
        cells = _expand(col, T.INTEGER)
        ints = [int(x) for x in cells]
        in_range = [i for i in ints if -2**63 <= i < 2**63]
        r = got[col]
        assert r["count"] == len(cells)
        assert r.max_value == (max(in_range) if in_range else None)
        assert r.min_value == (min(in_range) if in_range else None)
        xs = [float(i) for i in ints]
        assert math.isclose(r.mean, statistics.fmean(xs), rel_tol=1e-12)
        assert math.isclose(r.stddev, statistics.stdev(xs), rel_tol=1e-9)


def test_real_stats_skip_non_finite_in_moments(vc):
    r = P.real_stats(P.typed_values(vc), ["col"]).where("col = 'a'").first()
    cells = [float(x) for x in _expand("a", T.REAL)]
    finite = [x for x in cells if math.isfinite(x)]
    assert r["count"] == len(cells)
    assert (r.max_value, r.min_value) == (max(finite), min(finite))
    assert math.isclose(r.mean, statistics.fmean(finite))
    assert math.isclose(r.stddev, statistics.stdev(finite))


def test_datetime_stats(vc):
    r = P.datetime_stats(P.typed_values(vc), ["col"]).where("col = 'a'").first()
    assert r["count"] == 3
    assert (r.min_value, r.max_value) == (dt.datetime(2018, 1, 5, 15), dt.datetime(2019, 1, 2))


def test_text_lengths(vc):
    typed = P.typed_values(vc)
    for col in ("a", "c"):
        values = sorted({v for c, v, _ in ROWS if c == col and _py_type(v) == T.TEXT})
        short = [r.value for r in P.shortest_values(typed, ["col"], 2)
                 .where(F.col("col") == col).orderBy("rank").collect()]
        long_ = [r.value for r in P.longest_values(typed, ["col"], 2)
                 .where(F.col("col") == col).orderBy("rank").collect()]
        assert short == sorted(values, key=lambda v: (len(v), v))[:2]
        assert long_ == sorted(values, key=lambda v: (-len(v), v))[:2]
        cells = [(v, f) for c, v, f in ROWS if c == col and _py_type(v) == T.TEXT]
        avg = P.average_text_length(typed, ["col"]).where(F.col("col") == col).first()
        assert avg["count"] == sum(f for _, f in cells)
        assert math.isclose(avg.average_length,
                            sum(len(v) * f for v, f in cells) / sum(f for _, f in cells))


def test_type_sets_in_profile_order(vc):
    got = {r.col: r.types for r in P.type_sets(P.typed_values(vc), ["col"]).collect()}
    assert got == {"a": [T.INTEGER, T.REAL, T.DATETIME, T.TEXT], "b": [T.INTEGER],
                   "c": [T.TEXT], "e": [T.INTEGER]}


SETS = [["INTEGER (LONG)", "REAL", "TEXT"], ["TEXT"], ["REAL", "DATE/TIME"], [],
        ["INTEGER (LONG)", "REAL", "DATE/TIME", "TEXT"], ["TEXT"]]


@pytest.mark.parametrize("contiguous", [True, False])
def test_type_itemsets(spark, contiguous):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(SETS)],
                               "col int, types array<string>")
    got = {(r.itemset, r.size): r.n_columns
           for r in I.type_itemsets(df, contiguous).collect()}
    want: dict = {}
    for types in SETS:
        if contiguous:
            subsets = [types[i:j] for i in range(len(types))
                       for j in range(i + 1, len(types) + 1)]
        else:
            subsets = [list(c) for n in range(1, len(types) + 1)
                       for c in itertools.combinations(types, n)]
        for s in subsets:
            key = (",".join(sorted(s)), len(s))
            want[key] = want.get(key, 0) + 1
    assert got == want
    freq = {r.data_type: r.n_columns for r in I.type_frequencies(df).collect()}
    assert freq == {t: sum(t in s for s in SETS) for s in SETS for t in s}


def test_extract_documents_agree_with_single_statistics(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    docs = corpus.profile_column_extracts(spark, root).collect()
    cols = {}
    for d in docs:
        for c in d.columns:
            cols[f"{d.dataset_name}.{c.column_name}.txt.gz"] = c
    non_empty = {r.extract_name: r.n_non_empty for r in profiling.non_empty_counts(spark, root).collect()}
    distinct = {r.extract_name: r.n_distinct for r in profiling.distinct_counts(spark, root).collect()}
    ints = {r.extract_name: r for r in profiling.integer_stats(spark, root).collect()}
    freq: dict = {}
    for r in profiling.frequent_values(spark, root).orderBy("extract_name", "rank").collect():
        freq.setdefault(r.extract_name, []).append(r.value)
    assert set(cols) == set(non_empty)
    for name, c in cols.items():
        assert c.number_non_empty_cells == non_empty[name]
        assert c.number_distinct_values == distinct[name]
        assert c.frequent_values == freq.get(name, [])
        entry = {t.type: t for t in c.data_types}.get(T.INTEGER)
        assert (entry is None) == (name not in ints)
        if entry is not None:
            assert entry["count"] == ints[name]["count"]
            assert entry.max_value == (None if ints[name].max_value is None
                                       else str(ints[name].max_value))


def test_statistics_parse_every_value_once(spark):
    typed = T.with_data_type(spark.createDataFrame(
        [("c", "12", 3), ("c", "1.5", 1), ("c", "nan", 1), ("c", "01/02/2020", 2), ("c", "text", 1), ("c", None, 4)],
        "c string, value string, freq long"))
    found = P.column_statistics(typed, ["c"])
    row = found.first()
    assert (row.n_distinct, row.int_count, row.int_max, row.real_count, row.date_count, row.text_count) == (5, 3, 12, 2, 2, 1)
    # what is left to do reads parsed numbers and dates, not the values' text
    assert "value#" not in found._jdf.queryExecution().executedPlan().toString()
