"""Type co-occurrence: which data types share a column.

Input is a type-set frame ``(key..., types)`` where ``types`` lists a
column's data types once each in profile order (at most four).  Each column
contributes its itemsets - every contiguous run of its list by default, or
every non-empty subset - and the itemsets are counted across columns.  The
per-column expansion is at most 15 rows, produced by array functions inside
one projection, and the count is an ordinary partial/final aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_CONTIGUOUS = """
flatten(transform(sequence(0, size(types) - 1), i ->
  transform(sequence(i, size(types) - 1), j ->
    array_join(array_sort(slice(types, i + 1, j - i + 1)), ','))))
"""

_ALL_SUBSETS = """
transform(sequence(1, shiftleft(1, size(types)) - 1), m ->
  array_join(array_sort(filter(types, (t, i) -> (shiftright(m, i) & 1) = 1)), ','))
"""


def column_itemsets(type_sets: DataFrame, contiguous: bool = True) -> DataFrame:
    """One row per (column, itemset) the column holds."""
    expr = _CONTIGUOUS if contiguous else _ALL_SUBSETS
    keys = [c for c in type_sets.columns if c != "types"]
    return (type_sets.where(F.size("types") > 0)
            .select(*keys, F.explode(F.expr(expr)).alias("itemset")))


def type_itemsets(type_sets: DataFrame, contiguous: bool = True) -> DataFrame:
    """``(itemset, size, n_columns)``: columns holding each itemset."""
    return (column_itemsets(type_sets, contiguous)
            .groupBy("itemset").agg(F.count(F.lit(1)).cast("long").alias("n_columns"))
            .withColumn("size", F.size(F.split("itemset", ",")).cast("int")))


def type_frequencies(type_sets: DataFrame) -> DataFrame:
    """``(data_type, n_columns)``: columns holding at least one cell of a type."""
    return (type_sets.select(F.explode("types").alias("data_type"))
            .groupBy("data_type").agg(F.count(F.lit(1)).cast("long").alias("n_columns")))
