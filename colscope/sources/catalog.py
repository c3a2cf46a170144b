"""The dataset catalog: which datasets exist and which files hold them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from colscope.sources.lines import clean_lines, fields


def read_dataset_catalog(catalog: DataFrame, suffix: str = ".tsv.gz") -> DataFrame:
    """One row per distinct dataset id with the file name that holds it."""
    return (catalog.select("dataset_id").distinct()
            .select("dataset_id", F.concat("dataset_id", F.lit(suffix)).alias("file_name")))


def catalog_coverage(catalog: DataFrame, lines: DataFrame) -> DataFrame:
    """Which catalogued datasets have lines, how many data lines and how wide.

    Datasets present only in the lines are ignored; catalogued datasets
    without a header line report ``has_lines`` false and width NULL.
    """
    clean = clean_lines(lines)
    stats = clean.groupBy("dataset_id").agg(
        F.max(F.when(F.col("line_no") == 0, F.lit(True))).alias("_head"),
        F.count(F.when((F.col("line_no") > 0) & (F.col("line") != ""), 1)).alias("_n"),
        F.max(F.when(F.col("line_no") == 0, F.size(fields(F.col("line"))))).alias("_w"),
    )
    ids = catalog.select("dataset_id").distinct()
    return ids.join(stats, "dataset_id", "left").select(
        "dataset_id",
        F.coalesce("_head", F.lit(False)).alias("has_lines"),
        F.coalesce("_n", F.lit(0)).cast("long").alias("n_data_lines"),
        F.col("_w").cast("int").alias("n_columns"),
    )
