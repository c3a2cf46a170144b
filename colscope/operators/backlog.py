"""Open requests over time, from the events that open and close them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from colscope.functions.timestamps import parse_request_time


def backlog_by_hour(raw: DataFrame) -> DataFrame:
    """Requests created, closed and still open per agency and hour with an event.

    Requests become an opening and a closing event and collapse to one row per
    agency and hour before any order matters.  The running sum starts anew each
    year, from what the years before left open, so the hours in one sorted
    group stay under 8,785 however long the history is.
    """
    created, closed = parse_request_time(F.col("created_date")), parse_request_time(F.col("closed_date"))
    times = raw.select("agency", created.alias("created"), closed.alias("closed"))
    valid = F.col("created").isNotNull() & (F.col("closed").isNull() | (F.col("closed") > F.col("created")))
    events = F.array(F.struct(F.col("created").alias("at"), F.lit(1).alias("opened")),
                     F.struct(F.col("closed").alias("at"), F.lit(0).alias("opened")))
    # a filter on the times would parse them again, so other rows just have no events
    hours = (times.select("agency", F.explode(F.when(valid, events)).alias("e")).where(F.col("e.at").isNotNull())
             .groupBy("agency", F.date_trunc("HOUR", F.col("e.at").cast("timestamp_ntz")).alias("hour"))
             .agg(F.sum("e.opened").alias("n_created"), F.sum(1 - F.col("e.opened")).alias("n_closed"))
             .withColumn("year", F.year("hour")))
    change = F.col("n_created") - F.col("n_closed")
    before = Window.partitionBy("agency").orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    carried = (hours.groupBy("agency", "year").agg(F.sum(change).alias("left_open"))
               .select("agency", "year", F.coalesce(F.sum("left_open").over(before), F.lit(0)).alias("carried")))
    running = F.sum(change).over(Window.partitionBy("agency", "year").orderBy("hour"))
    return (hours.join(carried.withColumnRenamed("agency", "_agency").withColumnRenamed("year", "_year"),
                       F.col("agency").eqNullSafe(F.col("_agency")) & F.col("year").eqNullSafe(F.col("_year")))
            .select("agency", F.col("hour").cast("timestamp").alias("hour"), "n_created", "n_closed",
                    (F.col("carried") + running).alias("n_open")))
