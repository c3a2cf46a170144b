"""Mixing sources to target weights by entropy balancing.

Each source gets a target number of words.  Of all ways to repeat or thin out
documents that meet the targets, the one closest to taking every word once (in
relative entropy) takes a document at rate ``exp(dual value of its source)``.
Newton iterations solve the convex dual; as a document belongs to one source,
the equations are separate and all sources are solved at once, each in its own
row.  The rates are then rounded into whole copies so that every source still
meets its target.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from colscope.llm.tables import null_as_key

#: A document's words: runs of characters other than ASCII white space.
WORDS = r"[^\x20\x09-\x0D]+"
#: Parts of the documents of one source and size that are rounded apart, so no group is one task's.
PARTS = 64


def word_count(text: str = "text") -> Column:
    """Number of words, 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORDS)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float,
                   most: float) -> DataFrame:
    """``source``, ``source_size`` and ``target`` from rows of ``source`` and ``size``.

    Sources in code-point order, null last, weigh ``weights`` in turn and divide
    ``share`` times all words.  No target exceeds ``most`` times its source's
    words; what is cut off there goes to the other sources by weight.  The
    windows run over one row per source.
    """
    ordered = Window.orderBy(F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    by_room = Window.orderBy(F.col("_cap") / F.col("_weight"), "_place")
    turn = F.array(*map(F.lit, map(float, weights)))
    before = F.coalesce(F.sum("_cap").over(by_room.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    after = F.sum("_weight").over(by_room.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    return (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
            .withColumn("_place", F.row_number().over(ordered))
            .withColumn("_weight", turn[F.pmod(F.col("_place") - 1, F.lit(len(weights)))])
            .withColumn("_cap", most * F.col("source_size"))
            .withColumn("_all", share * F.sum("source_size").over(everything))
            .withColumn("_full", F.col("_all") - before >= F.col("_cap") / F.col("_weight") * after)
            .withColumn("_left", F.col("_all") - F.coalesce(
                F.sum(F.when(F.col("_full"), F.col("_cap"))).over(everything), F.lit(0.0)))
            .withColumn("_open", F.sum(F.when(~F.col("_full"), F.col("_weight"))).over(everything))
            .select("source", "source_size",
                    F.when(F.col("_full"), F.col("_cap"))
                    .otherwise(F.col("_left") * F.col("_weight") / F.col("_open")).alias("target")))


def document_rates(targets: DataFrame, iterations: int = 60) -> DataFrame:
    """Adds ``rate``: the tilt ``exp(x)`` where ``x`` solves ``source_size * exp(x) = target``.

    The dual of a source is ``source_size * exp(x) - target * x``; a Newton step
    subtracts its slope over its curvature.  Sources without words get rate 0.
    """
    wanted = F.col("target") / F.col("source_size")
    dual = F.aggregate(F.sequence(F.lit(1), F.lit(iterations)), F.lit(0.0),
                       lambda x, _: x - (1 - wanted * F.exp(-x)))
    return targets.withColumn("rate", F.when(F.col("target") > 0, F.exp(dual)).otherwise(0.0))


def _round_classes(classes: pd.DataFrame) -> pd.DataFrame:
    """How many documents of each class of one source get one copy more than the whole rate.

    Classes hold documents of equal size.  They are rounded from the largest
    size to the smallest, each making up for the words the ones before it took
    too many or too few, so the source misses its target by a small document.
    """
    classes = classes.sort_values(["_size", "_part"], ascending=[False, True])
    owed, extras = 0.0, []
    for size, n, rate in zip(classes["_size"], classes["n"], classes["_rate"]):
        owed += (rate - int(rate)) * size * n
        extra = min(n, max(0, round(owed / size)))
        owed -= extra * size
        extras.append(extra)
    return classes.assign(_extra=extras)[["_source", "_size", "_part", "_rate", "_extra"]]


def mixed_copies(docs: DataFrame, rates: DataFrame) -> DataFrame:
    """Adds ``copies``, how often the mix takes each row of ``docs``.

    ``docs`` has ``doc_id``, ``source`` and ``size`` and may have other columns;
    ``rates`` comes from ``document_rates``.  Which of several equally long
    documents get the extra copy follows from their hashed ids, so reruns
    agree.  Documents without words are never taken.
    """
    keys = ["_source", "_size", "_part"]
    docs = docs.withColumns({"_source": null_as_key("source"), "_size": F.col("size"),
                             "_part": F.pmod(F.xxhash64("doc_id"), F.lit(PARTS)).cast("int")})
    sized = docs.filter("_size > 0").groupBy(*keys).agg(F.count("*").alias("n"))
    # a rate just beside a whole number is that number
    whole = F.when(F.abs(F.col("rate") - F.round("rate")) < 1e-9, F.round("rate")).otherwise(F.col("rate"))
    classes = (sized.join(rates.select(null_as_key("source").alias("_source"), whole.alias("_rate")), "_source")
               .groupBy("_source").applyInPandas(
                   _round_classes, "_source string, _size long, _part int, _rate double, _extra long"))
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(F.xxhash64("doc_id", F.lit(1)), "doc_id"))
    return (docs.join(classes, keys, "left")
            .withColumn("copies", F.coalesce(
                F.floor("_rate") + (place <= F.col("_extra")).cast("long"), F.lit(0)).cast("long"))
            .drop(*keys, "_rate", "_extra"))
