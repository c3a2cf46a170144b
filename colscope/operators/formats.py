"""The usual formats of a column's values, and the values that have none of them.

A value's shape has ``9`` for every digit, ``A`` and ``a`` for upper and lower
case letters and all else as it is: ``AB-123`` is ``AA-999``.  Shapes that
differ in the lengths of their runs may also be written as one, ``A…-9…``.
Which of the two describes the column in fewer bits is decided for each such group:
naming every shape once and telling them apart in each cell, or naming one
and giving the lengths in each cell.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Share of a column's cells that makes a format usual, and that all usual ones together must have.
USUAL_SHARE, COVERED_SHARE = 0.05, 0.5
ANY_LENGTH = "…"
_BITS = 8


def shape(value: Column) -> Column:
    """The value with its digits and letters replaced by their kind."""
    kinds = F.regexp_replace(F.regexp_replace(value, r"\p{Nd}", "9"), r"\p{Lu}", "A")
    return F.regexp_replace(kinds, r"[\p{L}&&[^A]]", "a")


def run_shape(shape: Column) -> Column:
    """A shape without the lengths of its runs."""
    for kind in "9Aa":
        shape = F.regexp_replace(shape, f"{kind}+", kind + ANY_LENGTH)
    return shape


def usual_formats(vc: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``keys``, ``format``, ``value`` and ``n_cells``.

    ``vc`` holds the filled cells as value counts.  A usual format has a row without ``value``; a value in
    none of them has a row without ``format``.  A column whose cells mostly have no usual format is
    free text: one row with neither.
    """
    keys = list(keys)
    shaped = vc.withColumn("shape", shape(F.col("value"))).withColumn("runs", run_shape(F.col("shape")))
    shapes = shaped.groupBy(*keys, "runs", "shape").agg(F.sum("freq").alias("n"))
    apart = F.sum(_BITS * F.length("shape")) + F.sum("n") * F.log2(F.sum("n")) - F.sum(F.col("n") * F.log2("n"))
    lengths = F.length(F.regexp_replace("runs", f"[^{ANY_LENGTH}]", ""))
    together = _BITS * F.length("runs") + F.sum("n") * lengths * F.log2(1 + F.max(F.length("shape")))
    groups = shapes.groupBy(*keys, "runs").agg((together < apart).alias("merged"))
    format_ = F.when(F.col("merged"), F.col("runs")).otherwise(F.col("shape")).alias("format")
    cells = shapes.groupBy(*keys).agg(F.sum("n").alias("all_cells"))
    usual = (shapes.join(groups, [*keys, "runs"]).groupBy(*keys, format_).agg(F.sum("n").alias("n_cells"))
             .join(cells, keys).where(F.col("n_cells") >= USUAL_SHARE * F.col("all_cells")))
    covered = (cells.join(usual.groupBy(*keys).agg(F.sum("n_cells").alias("usual_cells")), keys, "left")
               .withColumn("regular", F.coalesce(F.col("usual_cells") >= COVERED_SHARE * F.col("all_cells"), F.lit(False))))
    regular = covered.where("regular").select(*keys)
    usual = usual.join(regular, keys, "left_semi").select(*keys, "format", F.lit(None).cast("string").alias("value"), "n_cells")
    outside = (shaped.join(regular, keys, "left_semi").join(groups, [*keys, "runs"]).select(*keys, format_, "value", "freq")
               .join(usual.select(*keys, "format"), [*keys, "format"], "left_anti")
               .select(*keys, F.lit(None).cast("string").alias("format"), "value", F.col("freq").alias("n_cells")))
    free = covered.where("NOT regular").select(*keys, F.lit(None).cast("string").alias("format"),
                                               F.lit(None).cast("string").alias("value"), F.col("all_cells").alias("n_cells"))
    return usual.unionByName(outside).unionByName(free)
