"""Quantiles of weighted numbers from summaries that can be merged.

A column's numbers are dealt to parts of bounded size.  Each part is sorted
and cut in slices of equal weight, of which only the largest number and the weight
stay; the slices of many parts are dealt and cut again until one part is
left.  So no task ever sorts a whole column, however many numbers it has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Numbers that one part holds on average.
PART_ROWS = 1 << 16
#: Slices of a part.  Each merge may move a quantile by one slice, a thousandth of the cells.
SLICES = 1000


def _sliced(numbers: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Every part's slices: their largest number ``x`` and ``weight``."""
    within = Window.partitionBy(*keys, "part")
    whole = F.sum("weight").over(within)
    end = F.sum("weight").over(within.orderBy("x").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    # a number as heavy as a slice stays by itself
    alone = F.when(F.col("weight") * SLICES >= F.col("whole"), F.col("x"))
    return (numbers.withColumn("whole", whole).withColumn("end", end)
            .groupBy(*keys, "part", F.floor(F.col("end") * SLICES / F.col("whole")).alias("slice"), alone.alias("alone"))
            .agg(F.max("x").alias("x"), F.sum("weight").alias("weight")))


def weighted_quantiles(numbers: DataFrame, keys: Sequence[str], percents: Sequence[int]) -> DataFrame:
    """``keys``, ``percent``, ``n_cells`` and ``quantile`` for every percent.

    ``numbers`` has the ``keys`` of a column, a finite number ``x`` and the
    ``weight`` (number of cells) that it stands for.  A quantile is one of the column's numbers,
    exact for a column of up to ``PART_ROWS`` different ones.
    """
    numbers = numbers.groupBy(*keys, "x").agg(F.sum("weight").alias("weight"))
    largest = numbers.groupBy(*keys).count().agg(F.max("count")).first()[0] or 0
    while largest > PART_ROWS:
        parts = -(-largest // PART_ROWS)
        numbers = _sliced(numbers.withColumn("part", F.pmod(F.xxhash64("x", "weight"), F.lit(parts))), keys)
        numbers = numbers.select(*keys, "x", "weight")
        largest = parts * 2 * SLICES
    column = Window.partitionBy(*keys)
    end = F.sum("weight").over(column.orderBy("x", "weight").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    reached = F.filter(F.array(*map(F.lit, percents)), lambda p: (p * F.col("n_cells") > 100 * (F.col("end") - F.col("weight")))
                       & (p * F.col("n_cells") <= 100 * F.col("end")))
    return (numbers.withColumn("n_cells", F.sum("weight").over(column)).withColumn("end", end)
            .select(*keys, F.explode(reached).alias("percent"), "n_cells", F.col("x").alias("quantile")))
