"""Aggregates over cleaned requests and housing buildings.

Every report is a grouped count or sum.  ``bucket_counts`` covers the
month, hour, borough and descriptor breakdowns with one parameterised
function; top-k reports rank with a window limited to k rows per group
(planned as ``WindowGroupLimit``, so the shuffle carries at most k rows per
group and map task).  All groupings are on low-cardinality columns, so
partial aggregation shrinks each map task to a handful of rows before the
shuffle, however skewed the complaint types are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from colscope.functions.types import trimmed
from colscope.operators.cleaning import HEAT, NOISE, UNSPECIFIED
from colscope.operators.profile import top_k

HOUR = "hour"


def created_hour(df: DataFrame) -> Column:
    return F.hour(F.col("created_date").cast("timestamp_ntz"))


def bucket_counts(requests: DataFrame, keys: Sequence[str | Column],
                  complaint_type: str | None = None) -> DataFrame:
    """Count requests per bucket, optionally of one complaint type only."""
    df = requests
    if complaint_type is not None:
        df = df.where(F.col("complaint_type") == complaint_type)
    return df.groupBy(*keys).agg(F.count(F.lit(1)).cast("long").alias("count"))


def request_summary(requests: DataFrame) -> DataFrame:
    """Requests counted by every column that the reports group by, with their days to close.

    One pass over the requests from which ``summed_counts`` gives any report:
    the table grows with the combinations that occur, not with the requests.
    """
    return (requests.groupBy("borough", "complaint_type", "descriptor", "created_month",
                             created_hour(requests).alias(HOUR))
            .agg(F.count(F.lit(1)).alias("count"), F.sum("processing_time").alias("days")))


def summed_counts(summary: DataFrame, keys: Sequence[str],
                  complaint_type: str | None = None) -> DataFrame:
    """``bucket_counts`` from a ``request_summary``."""
    if complaint_type is not None:
        summary = summary.where(F.col("complaint_type") == complaint_type)
    return summary.groupBy(*keys).agg(F.sum("count").cast("long").alias("count"))


def distinct_zip_count(timed: DataFrame) -> DataFrame:
    """Distinct incident zips (NULL counted as one value), in one row."""
    return timed.agg(
        (F.countDistinct("incident_zip")
         + F.coalesce(F.max(F.col("incident_zip").isNull().cast("int")), F.lit(0))).cast("long").alias("n_zips"))


def distinct_boroughs(zip_checked: DataFrame) -> DataFrame:
    """Borough values before and after unknown boroughs are dropped."""
    before = zip_checked.select(F.lit("before").alias("stage"), "borough").distinct()
    after = (zip_checked.where(F.col("borough").isNotNull() & (F.col("borough") != UNSPECIFIED))
             .select(F.lit("after").alias("stage"), "borough").distinct())
    return before.unionByName(after)


def unspecified_borough_types(zip_checked: DataFrame) -> DataFrame:
    return (zip_checked.where(F.col("borough") == UNSPECIFIED)
            .select("complaint_type").distinct())


def top_complaint_types(counts: DataFrame, k: int = 25) -> DataFrame:
    """The ``k`` most common of counted complaint types."""
    return (counts.orderBy(F.col("count").desc(), F.col("complaint_type").asc())
            .limit(k))


def complaints_by_borough_type(requests: DataFrame) -> DataFrame:
    return bucket_counts(requests, ["borough", "complaint_type"])


def top_complaints_per_borough(counts: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most common complaint types of each borough, from their counts."""
    ranked = top_k(counts, ["borough"], [F.col("count").desc(), F.col("complaint_type").asc()], k)
    return ranked.select("borough", F.col("rank").cast("int"), "complaint_type", "count")


def by_month(requests: DataFrame, complaint_type: str | None = None) -> DataFrame:
    return bucket_counts(requests, ["created_month"], complaint_type)


def by_borough_month(requests: DataFrame) -> DataFrame:
    return bucket_counts(requests, ["borough", "created_month"])


def by_hour(requests: DataFrame, complaint_type: str | None = None) -> DataFrame:
    return bucket_counts(requests, [created_hour(requests).alias(HOUR)], complaint_type)


def noise_by_descriptor(requests: DataFrame) -> DataFrame:
    return bucket_counts(requests, ["descriptor"], NOISE)


def heat_by_borough(requests: DataFrame) -> DataFrame:
    return bucket_counts(requests, ["borough"], HEAT)


def avg_processing_by_borough(requests: DataFrame) -> DataFrame:
    return requests.groupBy("borough").agg(F.avg("processing_time").alias("avg_days"))


def rental_units_by_borough(housing: DataFrame) -> DataFrame:
    return housing.groupBy("borough").agg(
        F.sum("counted_rental_units").cast("long").alias("rental"))


def housing_units_by_borough(housing: DataFrame) -> DataFrame:
    return housing.groupBy("borough").agg(
        F.sum("counted_rental_units").cast("long").alias("rental"),
        F.sum("total_units").cast("long").alias("total"))


def _normal_borough(c: Column) -> Column:
    return F.upper(trimmed(c))


def heat_vs_rental_share(heat_counts: DataFrame, housing: DataFrame) -> DataFrame:
    """Each borough's percentage of rental units and of heat complaints.

    ``heat_counts`` has the heat complaints (``count``) of each ``borough``.
    Both sides are aggregated to one row per borough before they meet, so
    the outer join and the totals handle a handful of rows.  The totals are
    a one-row frame joined on a constant key.
    """
    rental = (housing.select(_normal_borough(F.col("borough")).alias("borough"),
                             "counted_rental_units")
              .groupBy("borough").agg(F.sum("counted_rental_units").alias("rental")))
    heat = (heat_counts.select(_normal_borough(F.col("borough")).alias("borough"), "count")
            .groupBy("borough").agg(F.sum("count").alias("heat")))
    both = (rental.join(heat, "borough", "full")
            .select("borough", F.coalesce("rental", F.lit(0)).alias("rental"),
                    F.coalesce("heat", F.lit(0)).alias("heat"))
            .withColumn("_one", F.lit(1)))
    totals = (both.groupBy("_one")
              .agg(F.sum("rental").alias("_rt"), F.sum("heat").alias("_ht")))
    return both.join(F.broadcast(totals), "_one").select(
        "borough",
        F.try_divide(100.0 * F.col("rental"), F.col("_rt")).cast("double").alias("rental_pct"),
        F.try_divide(100.0 * F.col("heat"), F.col("_ht")).cast("double").alias("heat_pct"))
