"""Intermediate tables in the shared folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from colscope.session import new_work_path


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` read back from a table in the shared folder.

    Later steps neither repeat its work nor depend on the executors that did it.
    """
    path = new_work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def null_as_key(name: str) -> Column:
    """A text column with null as a value of its own.

    Joins on it can use plain equality, whose shuffle a window or an
    aggregation over the same key then shares.
    """
    return F.coalesce(F.concat(F.lit("="), F.col(name)), F.lit(""))
