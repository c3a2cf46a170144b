"""Near and exact duplicates against brute force."""

import hashlib
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from colscope.llm import components, exact_dedup, simhash
from colscope.llm.components import connected_components
from colscope.llm.exact_dedup import exact_duplicates
from colscope.llm.fuse_filter import FuseFilter

ROWS = "doc_id long, text string"


def smallest_reachable(nodes, linked):
    group = {n: n for n in nodes}
    moved = True
    while moved:
        moved = False
        for a, b in linked:
            low = min(group[a], group[b])
            if group[a] != low or group[b] != low:
                group[a] = group[b] = low
                moved = True
    return group


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("text", [None, "", " \t\n", "One", "Ä B", "a b c", "a  b\tc d a b c d", "É x y z é Q " * 40])
def test_fingerprint_equals_plain_statement(text):
    assert simhash.shingle_fingerprint(text) % 2**64 == plain_fingerprint(text)


@pytest.mark.parametrize("pairs", [simhash.MAX_PAIRS, 7])
def test_trie_links_are_all_near_pairs(monkeypatch, pairs):
    monkeypatch.setattr(simhash, "MAX_PAIRS", pairs)
    draw = np.random.default_rng(1)
    units = np.sort(draw.integers(0, 5, 300))
    keys = draw.integers(0, 2**10, 300).astype(np.uint64) << np.uint64(27)
    order = np.lexsort([keys, units])
    units, keys = units[order], keys[order]
    keep = np.concatenate([[True], (units[1:] != units[:-1]) | (keys[1:] != keys[:-1])])
    units, keys = units[keep], keys[keep]
    found = {tuple(sorted(p)) for block in simhash.trie_links(units, keys, 2) for p in block.T.tolist()}
    near = {(i, j) for i in range(len(keys)) for j in range(i + 1, len(keys))
            if units[i] == units[j] and (int(keys[i]) ^ int(keys[j])).bit_count() <= 2}
    assert found == near


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 140)] + [(7, 7), (50, 49), (50, 49)]
    found = connected_components(spark.createDataFrame(links, "a long, b long"))
    expected = smallest_reachable({n for p in links for n in p} - set(), links)
    assert {r.node: r.component for r in found.collect()} == expected
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_edges_of_a_hub_are_split_over_tasks(spark):
    small = {"spark.sql.autoBroadcastJoinThreshold": "-1",
             "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
             "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
             "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k"}
    before = {name: spark.conf.get(name, None) for name in small}
    star = spark.range(1, 40_000, numPartitions=8).select((F.col("id") % 3 * F.col("id")).alias("a"), F.lit(-1).alias("b"))
    both = star.unionByName(star.select(F.col("b").alias("a"), F.col("a").alias("b")))
    try:
        for name, value in small.items():
            spark.conf.set(name, value)
        moved = components._hung_on_smallest(both, larger_only=True)
        moved.collect()
        assert "skew=true" in moved._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


@pytest.mark.parametrize("part", [simhash.MAX_PART, 3])
def test_near_groups_equal_brute_force(spark, monkeypatch, part):
    """Also with leads so full that they are cut in parts."""
    monkeypatch.setattr(simhash, "MAX_PART", part)
    draw = np.random.default_rng(2)
    rows = [(0, None), (1, ""), (2, "one"), (3, "ONE"), (4, "x " * 5000)]
    for group in range(12):
        words = [f"w{draw.integers(500)}" for _ in range(150)]
        for _ in range(6):
            copy = list(words)
            copy[draw.integers(150)] = "changed"
            rows.append((len(rows), " ".join(copy)))
    found = simhash.near_duplicate_groups(
        spark.createDataFrame([(*r, 0) for r in rows], ROWS + ", fp int")).collect()
    prints = {i: plain_fingerprint(t) for i, t in rows}
    links = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 3]
    assert {r.doc_id: r.component_id for r in found} == smallest_reachable(prints, links)
    assert {r.doc_id: r.fp % 2**64 for r in found} == prints
    assert simhash.near_duplicate_groups(spark.createDataFrame([], ROWS)).count() == 0


@pytest.mark.parametrize("n", [1, 2, 3, 50, 20000])
def test_fuse_filter_finds_every_key_and_few_others(n):
    keys = np.random.default_rng(n).integers(0, 2**63, 2 * n).astype(np.uint64)
    made = FuseFilter.build(np.concatenate([keys[:n], keys[:1]]))
    assert made.may_contain(keys[:n]).all()
    assert made.may_contain(keys[n:]).mean() < 0.02 or n < 100


def test_exact_duplicates_equal_grouping_by_text(spark):
    old = [(1, "a  b"), (2, None), (3, "c"), (4, "A b"), (5, "only old")]
    new = [(6, "a\tb"), (7, ""), (8, "d\n"), (9, "d "), (10, "a b"), (11, "é" * 30000), (0, "c")]
    found = exact_duplicates(spark.createDataFrame([(*r, "x") for r in old], ROWS + ", keep_id string"),
                             spark.createDataFrame(new, ROWS)).collect()
    groups = {}
    for doc, text in old + new:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(doc)
    expected = {(doc, hashlib.sha256(t.encode()).hexdigest(), min(ids), len(ids))
                for t, ids in groups.items() for doc in ids}
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)
    empty = spark.createDataFrame([], ROWS)
    assert exact_duplicates(empty, empty).count() == 0
    assert exact_duplicates(empty, spark.createDataFrame(new, ROWS)).count() == len(new)


def test_copies_are_found_through_the_filters_alone(spark, monkeypatch):
    """With filters that let nothing through, a copy of an older text is not joined to it."""
    old, new = spark.createDataFrame([(1, "a")], ROWS), spark.createDataFrame([(2, "a")], ROWS)
    assert {r.group_size for r in exact_duplicates(old, new).collect()} == {2}
    monkeypatch.setattr(exact_dedup, "screened", lambda incoming, filters, buckets: incoming.limit(0))
    assert {r.group_size for r in exact_duplicates(old, new).collect()} == {1}
