"""Datasets as tab-separated files with a header line.

A dataset has a folder of its own and one or more files there; every file
starts with the dataset's header.  Read back, the lines have the form that
``colscope.sources.lines`` works on.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from colscope.session import ship_package, stored
from colscope.sources import lines as L
from colscope.sources.extracts import read_extract_files, write_extract_files

#: Lines of one file of a dataset.
FILE_LINES = 1_000_000


def write_dataset_files(lines: DataFrame, folder: str, file_lines: int = FILE_LINES) -> None:
    """Store ``lines`` (``dataset_id``, ``line_no``, ``line``) below ``folder``, unchanged."""
    part = F.floor(F.greatest(F.col("line_no") - 1, F.lit(0)) / file_lines).cast("int")
    lines = lines.select("dataset_id", "line_no", "line", part.alias("part"))
    parts = lines.groupBy("dataset_id").agg(F.max("part").alias("last"))
    header = (lines.where("line_no = 0").drop("part").join(parts, "dataset_id")
              .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("last")))).drop("last"))
    (lines.where("line_no > 0").unionByName(header).repartition("dataset_id", "part")
     .sortWithinPartitions("dataset_id", "part", "line_no").drop("line_no")
     .write.partitionBy("dataset_id", "part").option("lineSep", "\n").text(folder))


def _number_lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The first line of a file gets number 0; a task reads the lines of a file in order."""
    before = None
    for rows in batches:
        first = (rows.start == 0) & (rows.file != rows.file.shift(fill_value=before))
        before = rows.file.iloc[-1] if len(rows) else before
        yield rows.assign(line_no=rows.line_no.where(~first, 0))[["dataset_id", "line_no", "line"]]


def read_dataset_files(spark: SparkSession, folder: str) -> DataFrame:
    """``(dataset_id, line_no, line)`` of every dataset below ``folder``.

    ``line_no`` is 0 for the header, which counts once however many files
    repeat it; data lines have distinct positive numbers, not their places.
    Large files are read by several tasks.
    """
    ship_package(spark)
    # headers and cells are taken from the lines separately, so the files are read only once
    numbered = (spark.read.schema("line string, dataset_id string, part int").option("lineSep", "\n").text(folder)
                .select("dataset_id", (F.monotonically_increasing_id() + 1).alias("line_no"), "line",
                        F.col("_metadata.file_path").alias("file"),
                        F.col("_metadata.file_block_start").alias("start"))
                .mapInPandas(_number_lines, "dataset_id string, line_no long, line string"))
    numbered = stored(numbered, "numbered_lines")
    # every use of the headers would search all lines for them again
    header = stored(numbered.where("line_no = 0").dropDuplicates(["dataset_id"]), "headers")
    return numbered.where("line_no > 0").unionByName(header.withColumn("line_no", F.lit(0).cast("long")))


def extract_dataset_columns(spark: SparkSession, datasets: str, extracts: str) -> DataFrame:
    """Turn every column of the dataset files in ``datasets`` into an extract file in the new folder ``extracts``.

    An extract is named after the dataset and the column's position, since
    header names may be repeated, empty or too long for a file name.  Returns
    what the files hold: ``(dataset_id, column_pos, column_name, value, freq)``.
    """
    lines = read_dataset_files(spark, datasets)
    name = F.concat_ws(".", "dataset_id", F.col("column_pos").cast("string"), F.lit("txt.gz"))
    write_extract_files(L.cell_value_counts(lines).select(name.alias("extract_name"), "value", "freq"), extracts)
    parts = r"(?s)\A(.*)\.([0-9]+)\.txt\.gz\z"
    found = read_extract_files(spark, extracts).select(
        F.regexp_extract("extract_name", parts, 1).alias("dataset_id"),
        F.regexp_extract("extract_name", parts, 2).cast("int").alias("column_pos"), "value", "freq")
    return (found.join(L.header_columns(lines), L.CELL_KEY)
            .select("dataset_id", "column_pos", "column_name", "value", "freq"))
