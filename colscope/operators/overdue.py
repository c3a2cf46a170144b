"""Requests that weren't closed by their due time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from colscope.functions.timestamps import days_between, parse_request_time


def request_deadlines(raw: DataFrame) -> DataFrame:
    """Times of every row that has a creation time, and no closing time before it."""
    times = {name: parse_request_time(F.col(c)) for name, c in
             {"due_time": "due_date", "closed_time": "closed_date", "last_created": "created_date"}.items()}
    return raw.select("unique_key", *[t.alias(name) for name, t in times.items()]).where(
        F.col("last_created").isNotNull() & F.coalesce(F.col("closed_time") >= F.col("last_created"), F.lit(True)))


def merged_deadlines(deadlines: DataFrame) -> DataFrame:
    """One row per request: its latest due time and earliest closing time."""
    return deadlines.groupBy("unique_key").agg(F.max("due_time").alias("due_time"), F.min("closed_time").alias("closed_time"),
                                               F.max("last_created").alias("last_created"))


def overdue(deadlines: DataFrame) -> DataFrame:
    """Requests closed after their due time, or open when the newest request was created."""
    now = F.lit(deadlines.agg(F.max("last_created")).first()[0]).cast("timestamp_ntz")
    end = F.coalesce("closed_time", now)
    return deadlines.where(end > F.col("due_time")).select(
        "unique_key", F.col("due_time").cast("timestamp").alias("due_time"),
        F.col("closed_time").cast("timestamp").alias("closed_time"), days_between(F.col("due_time"), end).alias("days_late"))
