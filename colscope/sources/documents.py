"""Result documents: column profiles and semantic types, as JSON lines.

Documents are written by the executors as JSON lines (one document per
line, many files), never gathered on the driver.  Readers take an explicit
schema so no inference pass runs over the folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DATA_TYPE_SCHEMA = (
    "type string, count long, max_value string, min_value string, mean double, "
    "stddev double, shortest_values array<string>, longest_values array<string>, "
    "average_length double")

COLUMN_SCHEMA = (
    "column_name string, number_non_empty_cells long, number_empty_cells long, "
    f"number_distinct_values long, is_key boolean, frequent_values array<string>, "
    f"data_types array<struct<{DATA_TYPE_SCHEMA}>>")

PROFILE_SCHEMA = f"dataset_name string, columns array<struct<{COLUMN_SCHEMA}>>"

SEMANTIC_SCHEMA = "dataset_name string, semantic_types array<struct<semantic_type string, count long>>"


def write_profile_documents(profiles: DataFrame, path: str) -> None:
    """Write ``(dataset_name, columns)`` profiles as JSON lines."""
    profiles.write.mode("errorifexists").json(path)


def read_profiles(spark: SparkSession, path: str) -> DataFrame:
    """Read profile documents; ``number__empty_cells`` is accepted as well."""
    raw = spark.read.schema(
        PROFILE_SCHEMA.replace("number_empty_cells long",
                               "number_empty_cells long, number__empty_cells long")
    ).json(path)
    fixed = F.transform("columns", lambda c: c.withField(
        "number_empty_cells", F.coalesce(c["number_empty_cells"], c["number__empty_cells"]))
        .dropFields("number__empty_cells"))
    return raw.select("dataset_name", fixed.alias("columns"))


def write_semantic_documents(labels: DataFrame, path: str, key: str = "extract_name") -> None:
    """One ``{dataset_name, semantic_types: [{semantic_type, count}]}`` per column."""
    labels.select(
        F.col(key).alias("dataset_name"),
        F.array(F.struct("semantic_type", "count")).alias("semantic_types"),
    ).write.mode("errorifexists").json(path)


def read_semantic_documents(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SEMANTIC_SCHEMA).json(path)
