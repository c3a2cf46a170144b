"""Hard negatives against a search over all pairs."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from colscope.llm.hard_negatives import hard_negatives

SCHEMA = "vec_id long, label int, embedding array<float>, score string"


def _expected(rows, is_anchor, positives=5, negatives=3):
    good = {(i, label, tuple(int(256 * x // 1) for x in v)) for i, label, v, _ in rows
            if i is not None and label is not None and v is not None
            and all(x is not None and abs(x) < float("inf") for x in v)}
    found = set()
    for anchor, own, a in good:
        if not is_anchor(anchor):
            continue
        scored = sorted((-sum(x * y for x, y in zip(a, v)), i, label) for i, label, v in good if i != anchor)
        for near, positive, _ in [s for s in scored if s[2] == own][:positives]:
            hard = [s for s in scored if s[2] != own and -50 * near <= -100 * s[0] <= -95 * near][:negatives]
            found |= {(anchor, positive, rank, i, -near, -score) for rank, (score, i, _) in enumerate(hard, 1)}
    return found


def _rows():
    """Few distinct directions, so many scores tie; then rows that take no part, repeated and odd ones."""
    rng = random.Random(7)
    rows = [(i, rng.randrange(3), [rng.choice([-0.5, 0.0, 0.25, 0.3, 1.0]) for _ in range(4)], "clash") for i in range(400)]
    rows += rows[:40]
    nan, inf = float("nan"), float("inf")
    return rows + [(1000, None, [1.0] * 4, None), (1001, 1, None, None), (1002, 1, [1.0, None, 1.0, 1.0], None),
                   (1003, 1, [nan] * 4, None), (1004, 1, [inf, 0.0, 0.0, 0.0], None), (None, 1, [1.0] * 4, None),
                   (1005, 1, [], None), (1006, 2, [1.0], None), (1007, 2, [1.0] * 9, None), (1010, 0, [0.5], None)]


def test_equals_search_over_all_pairs(spark):
    rows = _rows()
    got = hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(5), F.col("vec_id") % 10 == 0).collect()
    want = _expected(rows, lambda i: i % 10 == 0)
    assert len(got) == len(want) > 100 and {tuple(r) for r in got} == want


def test_several_passes_and_small_blocks(spark, monkeypatch):
    monkeypatch.setattr("colscope.llm.hard_negatives.ANCHOR_BYTES", 1000)
    monkeypatch.setattr("colscope.llm.hard_negatives.SCORES_HELD", 64)
    rows = _rows()[:200]
    got = hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 8 == 0).collect()
    assert {tuple(r) for r in got} == _expected(rows, lambda i: i % 8 == 0)


def test_without_anchors_or_partners(spark):
    one = spark.createDataFrame([(5, 1, [1.0], None)], SCHEMA)
    assert hard_negatives(one, F.col("vec_id") == 5).collect() == []
    assert hard_negatives(one, F.lit(False)).collect() == []
    assert hard_negatives(one.limit(0), F.lit(True)).collect() == []
