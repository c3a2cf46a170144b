"""Which columns can be joined, found from their value counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def joinable_columns(vc: DataFrame) -> DataFrame:
    """Every pair of extracts with common values, how fully each covers the other
    and how many rows their join would give.

    ``vc`` is a value-count frame keyed by ``extract_name``.  Missing cells
    (NULL, empty text, ``null``) never match.  The frame is joined with itself
    on the value, so one value costs at most a row per pair of columns that
    hold it, however many cells do; the pairs are summed before they are
    shuffled.
    """
    filled = vc.where(F.col("value").isNotNull() & ~F.col("value").isin("", "null"))
    sizes = filled.groupBy("extract_name").agg(F.count(F.lit(1)).alias("n"))
    a, b = (filled.select("value", F.col("extract_name").alias(f"extract_{side}"),
                          F.col("freq").cast("double").alias(f"freq_{side}")) for side in "ab")
    shared = (a.join(b, "value").where("extract_a < extract_b").groupBy("extract_a", "extract_b")
              .agg(F.count(F.lit(1)).alias("n_shared"), F.sum(F.col("freq_a") * F.col("freq_b")).alias("join_rows")))
    for side in "ab":
        shared = shared.join(sizes.select(F.col("extract_name").alias(f"extract_{side}"),
                                          F.col("n").alias(f"n_{side}")), f"extract_{side}")
    return shared.select("extract_a", "extract_b", "n_shared", (F.col("n_shared") / F.col("n_a")).alias("share_a"),
                         (F.col("n_shared") / F.col("n_b")).alias("share_b"), "join_rows")
