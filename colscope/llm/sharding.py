"""Shards that all hold the same mixture of sources.

The rows of each source are shuffled by a seeded hash and ranked.  Sorted by
fractional rank (rank over the source's rows), the sources interleave in
proportion, and cutting that order into equal runs gives every shard the
mixture of the whole.

Exact ranks need no task that sees a whole source: rows are dealt to ranges of
the hash, ranked inside their range, and moved up by the rows of the ranges
before it.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from colscope.llm.tables import null_as_key

#: Rows that one range holds on average.
RANGE_ROWS = 20_000


def _with_place(rows: DataFrame, keys: list[str], counts: DataFrame, order: list[Column | str],
                name: str) -> DataFrame:
    """Adds ``name``: the row's place (from 0) in its group, over all ranges of the group.

    ``counts`` has the ``keys`` of every range and ``_before``, the rows in the
    group's earlier ranges.
    """
    inside = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.join(counts, keys).withColumn(name, F.col("_before") + inside - 1).drop("_before")


def interleaved_shards(docs: DataFrame, shards: int = 16, seed: int = 17) -> DataFrame:
    """Adds ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 within a shard).

    Shard sizes differ by one row at most.  ``docs`` has ``doc_id`` and
    ``source``; its other columns are kept, a ``shard`` or ``slot`` replaced.
    A null source is a source of its own; repeated ids are separate rows.
    """
    docs = docs.drop("shard", "slot")
    n = docs.count()
    bits = min(40, max(4, math.ceil(math.log2(max(1, n) / RANGE_ROWS + 1))))
    slices = 1 << bits
    rows = docs.select(F.struct("*").alias("_row"), null_as_key("source").alias("_source"),
                       F.xxhash64("doc_id", F.lit(seed)).alias("_draw"))
    rows = rows.withColumn("_range", F.shiftright("_draw", 64 - bits))
    earlier = Window.partitionBy("_source").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (rows.groupBy("_source", "_range").agg(F.count("*").alias("_n"))
              .withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
              .withColumn("_all", F.sum("_n").over(Window.partitionBy("_source"))).drop("_n"))

    def ranked(part: DataFrame) -> DataFrame:
        part = _with_place(part, ["_source", "_range"], ranges, ["_draw"], "_rank")
        fraction = (2 * F.col("_rank") + 1) / (2 * F.col("_all"))
        return (part.withColumn("_fraction", fraction)
                .withColumn("_slice", F.floor(fraction * slices)).drop("_range", "_all", "_rank"))

    # the same ranking without the documents themselves, to count the slices: at most ``slices`` rows
    before = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    sliced = (ranked(rows.drop("_row")).groupBy("_slice").agg(F.count("*").alias("_n"))
              .withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n"))
    placed = _with_place(ranked(rows), ["_slice"], sliced, ["_fraction", "_source", "_draw"], "_place")
    shard = F.floor(F.col("_place") * shards / F.lit(max(1, n)))
    first = F.ceil(F.col("shard") * F.lit(n) / shards)
    return (placed.withColumn("shard", shard.cast("int"))
            .withColumn("slot", (F.col("_place") - first).cast("long"))
            .select("_row.*", "shard", "slot"))
