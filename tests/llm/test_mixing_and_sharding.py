"""Source mixtures and shards."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from colscope.llm import mixing, sharding


def plain_targets(sizes, weights, share, most):
    """Hands out the excess of full sources until none is above its limit."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(names)}
    target, full, left = {}, set(), share * sum(sizes.values())
    while True:
        free = [s for s in names if s not in full]
        total = sum(weight[s] for s in free)
        over = [s for s in free if left * weight[s] / total > most * sizes[s] + 1e-9]
        if not over:
            return target | {s: left * weight[s] / total for s in free}
        for s in over:
            full.add(s)
            target[s] = most * sizes[s]
            left -= target[s]


@pytest.fixture(scope="module")
def sized(spark):
    rows = [(k, f"s{k * k % 7}" if k % 7 else None, k % 41) for k in range(4000)]
    rows += [(5000 + k, "big", 9) for k in range(3000)] + [(None, "s1", 5), (9000, "none", 0)]
    return spark.createDataFrame(rows, "doc_id long, source string, size long")


def test_mixture_meets_targets(sized):
    rates = mixing.document_rates(mixing.source_targets(sized, (5, 2, 1), 1.5, 2))
    known = {r.source: r for r in rates.collect()}
    sizes = Counter()
    for r in sized.collect():
        sizes[r.source] += r.size
    expected = plain_targets(sizes, (5, 2, 1), 1.5, 2)
    for source, row in known.items():
        assert row.target == pytest.approx(expected[source]) and row.source_size == sizes[source]
        assert row.rate * sizes[source] == pytest.approx(row.target)
    found = mixing.mixed_copies(sized, rates).collect()
    assert len(found) == sized.count() and all(0 <= r.copies <= 2 for r in found)
    taken = Counter()
    for r in found:
        taken[r.source] += r["size"] * r.copies
    assert all(abs(taken[s] - known[s].target) <= 5 for s in known)
    again = mixing.mixed_copies(sized.repartition(5), rates).collect()
    assert Counter(map(tuple, found)) == Counter(map(tuple, again))
    assert mixing.mixed_copies(sized.limit(0), rates.limit(0)).count() == 0


def test_word_count_knows_only_ascii_space(spark):
    texts = [(None,), ("",), (" \t",), ("a b c\x0bd\x1fe",)]
    found = spark.createDataFrame(texts, "text string").select(mixing.word_count()).collect()
    assert [r[0] for r in found] == [0, 0, 0, 3]


@pytest.mark.parametrize("range_rows", [sharding.RANGE_ROWS, 50])
def test_every_shard_holds_the_mixture(sized, monkeypatch, range_rows):
    monkeypatch.setattr(sharding, "RANGE_ROWS", range_rows)
    docs = sized.withColumn("slot", F.lit("old")).withColumn("_rank", F.lit(1))
    found = sharding.interleaved_shards(docs, 16).collect()
    n = len(found)
    assert n == sized.count() and found[0].asDict().keys() == {"doc_id", "source", "size", "shard", "slot", "_rank"}
    slots, mixture = defaultdict(list), Counter()
    for r in found:
        slots[r.shard].append(r.slot)
        mixture[r.source, r.shard] += 1
    assert sorted(slots) == list(range(16))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert {len(s) for s in slots.values()} <= {n // 16, math.ceil(n / 16)}
    for source, size in Counter(r.source for r in found).items():
        assert all(abs(mixture[source, s] - size / 16) <= 2 for s in range(16))


def test_shards_do_not_depend_on_partitions(sized):
    docs = sized.filter("doc_id is not null")
    one, other = (sharding.interleaved_shards(d, 4).collect() for d in (docs, docs.repartition(7)))
    assert set(map(tuple, one)) == set(map(tuple, other))
    assert sharding.interleaved_shards(docs.limit(0)).count() == 0
    assert sharding.interleaved_shards(docs.limit(3)).count() == 3


def test_sharding_runs_without_python(sized, monkeypatch):
    plan = sharding.interleaved_shards(sized)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
