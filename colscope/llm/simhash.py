"""Near-duplicate documents by SimHash fingerprints.

Every text gets a 64-bit fingerprint; texts whose fingerprints differ in few
bits are linked, and linked texts form groups.  The links come from a self-join
of binary tries: pairs of trie nodes are walked down together, the differing
bits on the way add up, and a pair is left as soon as they exceed the budget.

With a budget of ``k`` bits, two linked fingerprints agree in one of ``k + 1``
stretches of bits.  So the join uses ``k + 1`` tries, each led by another
stretch, and only starts from pairs with equal leads: a lead is one unit of
work, and tasks need no common trie.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from colscope.llm.components import connected_components
from colscope.llm.tables import written
from colscope.session import ship_package

_BLOCK = 1 << 16
#: Most fingerprints of one lead walked by one task; a fuller lead is cut in parts that meet pairwise.
MAX_PART = 20_000
#: Most node pairs expanded at a time.
MAX_PAIRS = 500_000


def shingle_fingerprint(text: str | None, width: int = 3) -> int:
    """SimHash of a text's word shingles as a signed 64-bit number.

    Words are runs without ASCII white space, A-Z lower-cased.  A bit is set if
    it is set in over half of the shingles' XXH64 values (seed 42), repeats
    included.  A text shorter than ``width`` is one shingle; one without words,
    or null, has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    width = min(width, len(words))
    n = len(words) - width + 1
    hashes = map(partial(xxhash.xxh64_intdigest, seed=42),
                 map(b" ".join, zip(*(words[k:] for k in range(width)))))
    ones = np.zeros(64, np.int64)
    for start in range(0, n, _BLOCK):
        block = np.fromiter(hashes, "<u8", min(_BLOCK, n - start))
        bits = np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def fingerprint(text: str = "text", width: int = 3) -> Column:
    """``shingle_fingerprint`` of a text column."""
    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([shingle_fingerprint(t, width) for t in texts], dtype="int64")

    return fingerprints.asNondeterministic()(F.col(text))


def trie_links(units: np.ndarray, keys: np.ndarray, budget: int, lead: int = 0) -> Iterator[np.ndarray]:
    """Index pairs of keys of one unit that differ in at most ``budget`` bits.

    ``keys`` are unsigned 64-bit numbers sorted within the sorted ``units``;
    the first ``lead`` bits are equal within a unit.
    A trie node is a range of the sorted keys.  Waiting node pairs are kept on
    a stack in blocks, so memory stays bounded however many pairs there are.
    """
    starts = np.flatnonzero(np.concatenate([[True], units[1:] != units[:-1]]))
    ends = np.concatenate([starts[1:], [len(units)]])
    ones: dict[int, np.ndarray] = {}
    stack = [(63 - lead, np.stack([starts, ends, starts, ends, np.zeros_like(starts)]))]
    while stack:
        bit, nodes = stack.pop()
        if nodes.shape[1] > MAX_PAIRS:
            stack += [(bit, part) for part in np.array_split(nodes, 2, axis=1)]
            continue
        a0, a1, b0, b1, differ = nodes
        single = (a1 - a0 == 1) & (b1 - b0 == 1)
        i, j = a0[single], b0[single]
        near = (i != j) & (np.bitwise_count(keys[i] ^ keys[j]) <= budget)
        if near.any():
            yield np.stack([i[near], j[near]])
        a0, a1, b0, b1, differ = nodes[:, ~single]
        if bit < 0 or not len(a0):
            continue
        if bit not in ones:
            ones[bit] = np.concatenate([[0], np.cumsum(keys >> np.uint64(bit) & np.uint64(1), dtype=np.int64)])
        count = ones[bit]
        a_mid, b_mid = a1 - (count[a1] - count[a0]), b1 - (count[b1] - count[b0])
        other = a0 != b0  # a node met with itself needs only one of the crossed pairs
        children = np.concatenate([
            np.stack([a0, a_mid, b0, b_mid, differ]),
            np.stack([a_mid, a1, b_mid, b1, differ]),
            np.stack([a0, a_mid, b_mid, b1, differ + 1]),
            np.stack([a_mid, a1, b0, b_mid, differ + 1])[:, other]], axis=1)
        full = (children[1] > children[0]) & (children[3] > children[2]) & (children[4] <= budget)
        children = children[:, full]
        if children.shape[1]:
            stack.append((bit - 1, children))


def _forest(n: int, links: Iterator[np.ndarray]) -> np.ndarray:
    """Smallest index of each node's group: the links of a task without their transitive rest."""
    root = np.arange(n)
    for i, j in links:
        while True:
            a, b = root[i], root[j]
            apart = a != b
            if not apart.any():
                break
            i, j, a, b = i[apart], j[apart], a[apart], b[apart]
            np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
            while (root[root] != root).any():
                root = root[root]
    return root


def near_fingerprints(fingerprints: DataFrame, budget: int = 3) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints within ``budget`` differing bits.

    ``fingerprints`` has distinct longs ``fp`` and an ``id`` for each.  Every
    two near fingerprints are connected by a path of links, but not each pair
    is listed, so groups of any size give few rows.
    """
    spark = fingerprints.sparkSession
    ship_package(spark)
    stretches = budget + 1
    width = 64 // stretches
    turned = fingerprints.select("id", F.explode(F.array(*[
        F.struct(F.lit(k).alias("trie"),
                 F.shiftleft("fp", k * width).bitwiseOR(
                     F.shiftrightunsigned("fp", (64 - k * width) % 64)).alias("key"))
        for k in range(stretches)])).alias("t")).select("id", "t.*")
    turned = turned.withColumn("lead", F.shiftrightunsigned("key", 64 - width))
    # one row per lead at most: (budget + 1) * 2^width rows, and only the overfull ones
    full = (turned.groupBy("trie", "lead").agg(F.count("*").alias("n")).filter(F.col("n") > MAX_PART)
            .select("trie", "lead", F.ceil(F.col("n") / MAX_PART).cast("int").alias("parts")))
    own = F.pmod(F.xxhash64("key"), F.col("parts")).cast("int")
    spread = (turned.join(F.broadcast(full), ["trie", "lead"], "left")
              .withColumn("parts", F.coalesce("parts", F.lit(1)))
              .withColumn("own", own)
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
              .select("id", "key", F.xxhash64("trie", "lead", F.least("own", "other"),
                                              F.greatest("own", "other")).alias("unit")))

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        keys = rows.key.to_numpy().view(np.uint64)
        order = np.lexsort([keys, rows.unit.to_numpy()])
        ids = rows.id.to_numpy()[order]
        root = _forest(len(ids), trie_links(rows.unit.to_numpy()[order], keys[order], budget, width))
        hung = root != np.arange(len(root))
        return pd.DataFrame({"a": ids[hung], "b": ids[root[hung]]})

    def by_unit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Units arrive one after the other; the last one of a batch may go on in the next."""
        waiting: list[pd.DataFrame] = []
        for rows in batches:
            last = rows.unit.iloc[-1]
            whole = rows.unit != last
            if whole.any():
                yield link(pd.concat([*waiting, rows[whole]]))
                waiting = []
            waiting.append(rows[~whole])
        if waiting:
            yield link(pd.concat(waiting))

    return (spread.repartition("unit").sortWithinPartitions("unit")
            .mapInPandas(by_unit, "a long, b long"))


def near_duplicate_groups(docs: DataFrame, width: int = 3, budget: int = 3) -> DataFrame:
    """``doc_id``, ``fp`` and ``component_id`` of every document of ``docs``.

    ``component_id`` is the smallest ``doc_id`` reachable over links between
    fingerprints with at most ``budget`` differing bits; a document without
    partner is its own component.  Null and empty texts share fingerprint 0
    and are grouped like any other.  Rows with a null ``doc_id`` keep a null
    ``component_id`` unless their group has a document with an id.  Equal
    fingerprints are collapsed before any join, so copies cost nothing there.
    """
    ship_package(docs.sparkSession)
    prints = written(docs.select("doc_id", fingerprint("text", width).alias("fp")), "fingerprints")
    classes = written(prints.groupBy("fp").agg(F.min("doc_id").alias("id")), "classes")
    groups = connected_components(near_fingerprints(classes.dropna(), budget))
    named = classes.join(groups, classes.id == groups.node, "left").select(
        "fp", F.coalesce("component", "id").alias("component_id"))
    return prints.join(named, "fp").select("doc_id", "fp", "component_id")
