"""One-pass approximate profiles of wide tables.

Both operators keep one mergeable sketch per column: each map task folds its
rows into small sketches (partial aggregation) and only the sketches cross the
shuffle, so the cost is one scan of the table however many rows or distinct
values it has.  Sketches are merged in two steps, first within ``GROUPS`` groups
of input partitions, so the last task merges as many for any input size.

* distinct counts use the HyperLogLog sketch of ``hll_sketch_agg`` with
  2^14 registers (relative standard error about 0.8%); it is exact for
  empty columns and nearly so for small ones;
* heavy hitters use the frequent-items sketch behind ``approx_top_k``.  Its
  per-item estimate is an upper bound whose error is below
  ``3.5 / tracked`` of the column's cells, so every value at or above the
  support threshold is reported and values far below it are not.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


#: Groups of input partitions whose sketches are merged apart.
GROUPS = 64


def _grouped(df: DataFrame):
    return df.groupBy((F.spark_partition_id() % GROUPS).alias("_group"))


def _unpivot_row(df: DataFrame, columns: Sequence[str], value_prefix: str,
                 extra_prefix: str | None = None) -> DataFrame:
    """Turn the one-row result of a wide aggregate into one row per column."""
    parts = []
    for c in columns:
        fields = [F.lit(c).alias("column_name"), F.col(f"`{value_prefix}{c}`").alias("v")]
        if extra_prefix:
            fields.append(F.col(f"`{extra_prefix}{c}`").alias("x"))
        parts.append(F.struct(*fields))
    return df.select(F.explode(F.array(*parts)).alias("r")).select("r.*")


def approx_distinct_counts(df: DataFrame, lg_k: int = 14) -> DataFrame:
    """``(column_name, n_distinct)``: estimated distinct non-NULL values.

    Columns keep their own type, so numbers are compared as numbers and
    text as exact strings.  The sketch passes over empty text, so text gets a
    leading character.
    """
    cols = df.columns
    marked = df.select(*[F.concat(F.lit("="), F.col(f"`{c}`")).alias(c) if kind == "string" else F.col(f"`{c}`")
                         for c, kind in df.dtypes])
    parts = _grouped(marked).agg(*[F.hll_sketch_agg(F.col(f"`{c}`"), lg_k).alias(c) for c in cols])
    agg = parts.agg(*[F.hll_sketch_estimate(F.hll_union_agg(F.col(f"`{c}`"))).alias(f"d_{c}") for c in cols])
    return _unpivot_row(agg, cols, "d_").select(
        "column_name", F.col("v").cast("long").alias("n_distinct"))


def approx_frequent_values(df: DataFrame, columns: Sequence[str], support: float = 0.01,
                           k: int = 250, tracked: int = 16384) -> DataFrame:
    """``(column_name, value, est_count)`` with estimates >= ``support`` of cells.

    ``k`` bounds the candidates kept per column; it must exceed
    ``1 / support`` so that no value above the threshold can be crowded out.
    """
    if k * support <= 1:
        raise ValueError("k must exceed 1 / support")
    parts = _grouped(df).agg(
        *[F.expr(f"approx_top_k_accumulate(`{c}`, {tracked})").alias(f"t_{c}") for c in columns],
        *[F.count(F.col(f"`{c}`")).alias(f"n_{c}") for c in columns])
    agg = parts.agg(
        *[F.expr(f"approx_top_k_estimate(approx_top_k_combine(`t_{c}`, {tracked}), {k})").alias(f"t_{c}")
          for c in columns],
        *[F.sum(F.col(f"`n_{c}`")).alias(f"n_{c}") for c in columns])
    rows = _unpivot_row(agg, columns, "t_", "n_")
    items = rows.select("column_name", F.col("x").alias("n"), F.explode("v").alias("i"))
    return (items.where(F.col("i.item").isNotNull()
                        & (F.col("i.count") >= F.lit(support) * F.col("n")))
            .select("column_name", F.col("i.item").alias("value"),
                    F.col("i.count").cast("long").alias("est_count")))
