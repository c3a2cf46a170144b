"""Smallest sets of columns that identify the lines of a dataset.

Trying all sets level by level fails on wide datasets.  Instead, every two
lines found to agree in some columns rule out all sets within those columns.
Most such agreements are found inside parts of the lines, each searched by one
task.  What remains are the smallest sets not inside any known agreement; they
are checked on all lines at once, and every one that fails shows new pairs of lines
that agree.  When none fails, the checked sets are all smallest keys there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from colscope.session import ship_package, stored
from colscope.sources import lines as L

#: Pairs of lines that one set of columns can add to what is known, at most.
PAIRS_PER_SET = 16
#: Line numbers per part, as a power of two; a place in a part takes two bytes.
PART_BITS = 16
#: Sets checked together, as a power of two: the lowest bits of a hash tell which set it is of.
SET_BITS = 6
#: Hashes that one task compares at a time, about.
COMPARED = 1 << 20


def _columns(columns: int) -> list[int]:
    return [i for i in range(columns.bit_length()) if columns >> i & 1]


def _narrowed(sets: list[int], agreed: int, width: int) -> list[int]:
    """The smallest sets outside one more agreement; columns are bits."""
    good = [s for s in sets if s & ~agreed]
    if len(good) == len(sets):
        return sets
    grown = []
    for i in range(width):
        if not agreed >> i & 1:
            rivals = [g for g in good if g >> i & 1]
            grown += [s | 1 << i for s in sets if not s & ~agreed and not any(g & ~(s | 1 << i) == 0 for g in rivals)]
    return good + grown


def smallest_outside(agreements: list[list[int]], width: int) -> list[list[int]]:
    """The smallest non-empty sets of ``width`` columns that are inside none of ``agreements``."""
    sets = [1 << i for i in range(width)]
    # those inside others change nothing after them
    for agreed in sorted(agreements, key=len, reverse=True):
        sets = _narrowed(sets, sum(1 << i for i in agreed), width)
    return [_columns(s) for s in sets]


def _tasks(rows: DataFrame) -> int:
    """Tasks for searches that take long for few bytes; left to itself, Spark would join them into one."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _candidates(widths: DataFrame, agreements: DataFrame) -> DataFrame:
    """``(dataset_id, columns)``: sets that no known agreement rules out."""
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            found = [(dataset, columns) for dataset, width, known in zip(rows.dataset_id, rows.n_columns, rows.known)
                     for columns in smallest_outside([k.tolist() for k in known], int(width))]
            yield pd.DataFrame(found, columns=["dataset_id", "columns"])

    known = agreements.groupBy("dataset_id").agg(F.collect_set("agreed").alias("known"))
    return (widths.select("dataset_id", "n_columns").join(known, "dataset_id", "left")
            .withColumn("known", F.coalesce("known", F.array().cast("array<array<int>>")))
            .repartition(_tasks(widths), "dataset_id")
            .mapInPandas(search, "dataset_id string, columns array<int>"))


def _equal_pairs(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of neighbours among equal hashes."""
    ordered = np.sort(hashes)
    if not (ordered[1:] == ordered[:-1]).any():  # sorting alone is several times as fast
        return np.empty(0, np.int64), np.empty(0, np.int64)
    order = np.argsort(hashes)
    at = np.flatnonzero(hashes[order[1:]] == hashes[order[:-1]])
    return order[at], order[at + 1]


def _few(pairs: np.ndarray) -> np.ndarray:
    return pairs[::-(-len(pairs) // PAIRS_PER_SET) or 1]


def _agreements_within(part: pa.Table) -> pa.Table:
    """Agreements of lines of one part that rule out all sets that are no keys of it."""
    cells = part["cells"].combine_chunks().flatten()
    width = len(cells) // part.num_rows
    values = [cells[i::width].dictionary_encode() for i in range(width)]
    codes = np.stack([v.indices.to_numpy() for v in values])
    rng = np.random.default_rng(0)
    marks = np.stack([rng.integers(1 << 64, size=len(v.dictionary), dtype=np.uint64)[c] for v, c in zip(values, codes)])
    sets, checked, known = [1 << i for i in range(width)], set(), set()
    while unchecked := [s for s in sets if s not in checked]:
        found = set()
        for s in unchecked:
            a, b = map(_few, _equal_pairs(marks[_columns(s)].sum(axis=0)))
            same = np.packbits(codes[:, a] == codes[:, b], axis=0, bitorder="little")
            found.update(int.from_bytes(pair.tobytes(), "little") for pair in same.T)
        checked.update(unchecked)
        for agreed in sorted(found - known, key=int.bit_count, reverse=True):
            sets = _narrowed(sets, agreed, width)
        known |= found
    widest = [k for k in known if not any(k & ~other == 0 and k != other for other in known)]
    return pa.table({"dataset_id": pa.array([part["dataset_id"][0].as_py()] * len(widest), pa.string()),
                     "agreed": pa.array([_columns(k) for k in widest], pa.list_(pa.int32()))})


_HASHES = "dataset_id string, first_set int, share int, part long, hashes binary, places binary"


def _set_hashes(lines: pa.Table, sets: pa.Table) -> pa.Table:
    """Hashes of a part's lines in some sets of columns, dealt out by hash."""
    side = sets.to_pylist()[0]
    codes = lines["codes"].combine_chunks().flatten().to_numpy().view(np.uint64).reshape(lines.num_rows, -1).T
    low = np.uint64((1 << SET_BITS) - 1)
    hashes = np.concatenate([codes[columns].sum(axis=0) & ~low | np.uint64(no) for no, columns in enumerate(side["sets"])])
    places = np.tile(lines["place"].to_numpy().astype(np.uint16), len(side["sets"]))
    if side["n_parts"] == 1:
        # no other part can repeat what is here once
        kept = np.unique(np.concatenate(_equal_pairs(hashes)))
        hashes, places = hashes[kept], places[kept]
    share = (hashes >> np.uint64(32)) % np.uint64(side["n_shares"])
    order = np.argsort(share, kind="stable")
    found, starts = np.unique(share[order], return_index=True)
    cuts = list(zip(starts, [*starts[1:], len(order)]))
    return pa.table({
        "dataset_id": pa.array([side["dataset_id"]] * len(cuts), pa.string()),
        "first_set": pa.array([side["first_set"]] * len(cuts), pa.int32()),
        "share": pa.array(found.astype(np.int32)), "part": pa.array([side["part"]] * len(cuts), pa.int64()),
        "hashes": pa.array([hashes[order[a:b]].tobytes() for a, b in cuts], pa.binary()),
        "places": pa.array([places[order[a:b]].tobytes() for a, b in cuts], pa.binary())})


def _repeated_hashes(share: pa.Table) -> pa.Table:
    """Pairs of lines with equal hashes, a few for each set."""
    hashes = np.frombuffer(b"".join(share["hashes"].to_pylist()), np.uint64)
    line = np.concatenate([np.frombuffer(places, np.uint16) + np.int64(part << PART_BITS)
                           for part, places in zip(share["part"].to_pylist(), share["places"].to_pylist())])
    a, b = _equal_pairs(hashes)
    no = (hashes[a] & np.uint64((1 << SET_BITS) - 1)).astype(np.int32)
    picked = np.concatenate([np.empty(0, np.int64), *(_few(np.flatnonzero(no == k)) for k in np.unique(no))])
    a, b = line[a[picked]], line[b[picked]]
    return pa.table({"dataset_id": pa.array([share["dataset_id"][0].as_py()] * len(picked), pa.string()),
                     "first_set": pa.array([share["first_set"][0].as_py()] * len(picked), pa.int32()),
                     "no": no[picked], "a": np.minimum(a, b), "b": np.maximum(a, b)})


def _part(line_no: Column) -> Column:
    return F.shiftright(line_no, PART_BITS)


def _repeated(rows: DataFrame, widths: DataFrame, candidates: DataFrame, seed: int) -> DataFrame:
    """``(dataset_id, columns, a, b)``: sets that seem to repeat, with pairs of lines.

    Cells are compared by hashes that depend on ``seed``, so a pair may differ after all.
    """
    together = 1 << SET_BITS
    sets = (candidates.groupBy("dataset_id").agg(F.collect_list("columns").alias("all"))
            .select("dataset_id", "all", F.explode(F.sequence(F.lit(0), F.size("all") - 1, F.lit(together))).alias("first_set"))
            .select("dataset_id", "first_set", F.slice("all", F.col("first_set") + 1, together).alias("sets")))
    sets = stored(sets, "sets")
    parts = (sets.join(widths, "dataset_id")
             .select("dataset_id", "first_set", "sets", F.size("parts").alias("n_parts"), F.explode("parts").alias("part"),
                     F.ceil(F.col("n_lines") * F.size("sets") / COMPARED).alias("n_shares")))
    firsts = sets.groupBy("dataset_id").agg(F.collect_list("first_set").alias("firsts"))
    codes = F.transform("cells", lambda cell, i: F.xxhash64(F.lit(seed), i, cell))
    checked = (L.with_header(rows, firsts, F.size("firsts") * 4)
               .select("dataset_id", _part(F.col("line_no")).alias("part"), codes.alias("codes"),
                       F.col("line_no").bitwiseAND((1 << PART_BITS) - 1).cast("int").alias("place"),
                       F.explode("firsts").alias("first_set")))
    group = ["dataset_id", "part", "first_set"]
    pairs = (checked.groupBy(*group).cogroup(parts.groupBy(*group)).applyInArrow(_set_hashes, _HASHES)
             .groupBy("dataset_id", "first_set", "share")
             .applyInArrow(_repeated_hashes, "dataset_id string, first_set int, no int, a long, b long")
             .groupBy("dataset_id", "first_set", "no", F.pmod(F.xxhash64("a", "b"), F.lit(PAIRS_PER_SET)))
             .agg(F.min(F.struct("a", "b")).alias("pair")))
    return (pairs.join(sets, ["dataset_id", "first_set"])
            .select("dataset_id", F.get("sets", F.col("no")).alias("columns"), "pair.*"))


def _agreements(rows: DataFrame, pairs: DataFrame) -> DataFrame:
    """Columns in which the lines of each pair agree."""
    first = rows.select("dataset_id", F.col("line_no").alias("a"), F.col("cells").alias("left"))
    second = rows.select("dataset_id", F.col("line_no").alias("b"), F.col("cells").alias("right"))
    same = F.filter(F.transform("left", lambda x, i: F.when(x == F.get("right", i), i)), lambda i: i.isNotNull())
    return (pairs.select("dataset_id", "a", "b").distinct().join(first, ["dataset_id", "a"]).join(second, ["dataset_id", "b"])
            .select("dataset_id", same.cast("array<int>").alias("agreed")).distinct())


def composite_keys(lines: DataFrame) -> DataFrame:
    """``(dataset_id, column_positions, n_columns)`` of every smallest key of every dataset.

    Missing and empty cells are one value.  Datasets with two lines that agree in all
    columns, without a data line or without a header have none.
    """
    ship_package(lines.sparkSession)
    headers = L.header_widths(lines)
    cells = F.transform(F.sequence(F.lit(0), F.col("n_columns") - 1),
                        lambda i: F.coalesce(F.get("fields", i), F.lit("")))
    rows = stored(L.with_header(L.data_rows(lines), headers, F.length("dataset_id"))
                  .select("dataset_id", "line_no", "n_columns", cells.alias("cells")), "lines")
    widths = stored(rows.groupBy("dataset_id").agg(
        F.first("n_columns").alias("n_columns"), F.count(F.lit(1)).alias("n_lines"),
        F.collect_set(_part(F.col("line_no"))).alias("parts")), "widths")
    rows = rows.drop("n_columns")
    known = stored(rows.select("dataset_id", _part(F.col("line_no")).alias("part"), "cells")
                   .repartition(_tasks(rows), "dataset_id", "part").groupBy("dataset_id", "part")
                   .applyInArrow(_agreements_within, "dataset_id string, agreed array<int>").distinct(), "agreements")
    keys = None
    for seed in count():
        candidates = stored(_candidates(widths, known), "candidates")
        # a set that has passed once is a key for good
        unchecked = candidates if keys is None else candidates.join(keys, ["dataset_id", "columns"], "left_anti")
        repeated = stored(_repeated(rows, widths, unchecked, seed), "repeated")
        if repeated.isEmpty():
            return candidates.select("dataset_id", F.array_join(F.transform("columns", lambda i: i.cast("string")), ",")
                                     .alias("column_positions"), F.size("columns").alias("n_columns"))
        keys = stored(candidates.join(repeated, ["dataset_id", "columns"], "left_anti"), "keys")
        known = known.unionByName(stored(_agreements(rows, repeated), "agreements"))
