"""Cleaning of service requests and housing buildings.

The request funnel, applied in this order (each stage is exposed because
several reports look at the rows between two stages):

1. ``require_created``   - drop rows with a NULL ``created_date``;
2. ``parse_times``        - parse ``created_date``/``closed_date`` (12-hour
   text, anything else NULL), add day, month and year of creation and
   ``processing_time``, the days from creation to closing;
3. ``keep_positive``      - keep ``processing_time > 0`` (open, unparsed and
   instantly or negatively closed requests go);
4. ``keep_valid_zip``     - keep five-character zips (digits not checked);
5. ``keep_known_borough`` - drop NULL and ``Unspecified`` boroughs.

Only the eleven columns the reports use survive; the other thirty columns
of the export are dropped first, so the parquet scan reads just those.
Repeated requests are kept: every row counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from colscope.functions.timestamps import days_between, parse_request_time

#: Request columns the reports use, in output order.
REQUEST_COLUMNS = ["unique_key", "created_date", "closed_date", "agency", "complaint_type",
                   "descriptor", "incident_zip", "city", "borough", "latitude", "longitude"]

#: Housing columns the reports use, in output order.
HOUSING_COLUMNS = ["project_id", "project_name", "project_start_date",
                   "project_completion_date", "borough", "latitude", "longitude",
                   "counted_rental_units", "counted_homeownership_units",
                   "all_counted_units", "total_units"]

CLEAN_REQUEST_COLUMNS = [
    "unique_key", "created_date", "closed_date", "agency", "complaint_type", "descriptor",
    "incident_zip", "city", "borough", "latitude", "longitude",
    "created_day", "created_month", "created_year", "processing_time"]

HEAT = "HEAT/HOT WATER"
NOISE = "Noise - Residential"
UNSPECIFIED = "Unspecified"


def prune_request_columns(raw: DataFrame, keep: list[str] = REQUEST_COLUMNS) -> DataFrame:
    """Drop every column the reports do not use."""
    return raw.drop(*[c for c in raw.columns if c not in keep]).select(*keep)


def require_created(df: DataFrame) -> DataFrame:
    return df.where(F.col("created_date").isNotNull())


def parse_times(df: DataFrame) -> DataFrame:
    """Parse both times (wall clock) and add date parts and processing days."""
    created = parse_request_time(F.col("created_date"))
    closed = parse_request_time(F.col("closed_date"))
    return (df.withColumn("created_date", created)
            .withColumn("closed_date", closed)
            .withColumn("created_day", F.dayofmonth("created_date"))
            .withColumn("created_month", F.month("created_date"))
            .withColumn("created_year", F.year("created_date"))
            .withColumn("processing_time", days_between(F.col("created_date"),
                                                        F.col("closed_date"))))


def keep_positive(df: DataFrame) -> DataFrame:
    return df.where(F.col("processing_time") > 0)


def keep_valid_zip(df: DataFrame) -> DataFrame:
    return df.where(F.length("incident_zip") == 5)


def keep_known_borough(df: DataFrame) -> DataFrame:
    return df.where(F.col("borough").isNotNull() & (F.col("borough") != UNSPECIFIED))


def timed_requests(raw: DataFrame) -> DataFrame:
    """Stages 1-3: requests with a valid, positive processing time."""
    return keep_positive(parse_times(require_created(prune_request_columns(raw))))


def zip_checked_requests(raw: DataFrame) -> DataFrame:
    """Stages 1-4."""
    return keep_valid_zip(timed_requests(raw))


def clean_requests(raw: DataFrame) -> DataFrame:
    """All five stages, with wall-clock times exposed as ``timestamp``.

    The date parts and the hour used by the reports come from the wall-clock
    value, so they do not depend on the session time zone.
    """
    df = keep_known_borough(zip_checked_requests(raw))
    return df.select(
        F.col("unique_key").cast("long"),
        F.col("created_date").cast("timestamp").alias("created_date"),
        F.col("closed_date").cast("timestamp").alias("closed_date"),
        "agency", "complaint_type", "descriptor", "incident_zip", "city", "borough",
        "latitude", "longitude",
        F.col("created_day").cast("int"), F.col("created_month").cast("int"),
        F.col("created_year").cast("int"), F.col("processing_time").cast("double"))


def clean_housing(raw: DataFrame) -> DataFrame:
    """Keep the eleven housing columns the reports use, and every row."""
    return raw.select(*HOUSING_COLUMNS)


#: Wall-clock time of a request's last update, by which its versions are ordered.
VERSION_TIME = "version_time"


def latest_versions(raw: DataFrame) -> DataFrame:
    """The whole row with the greatest update time for every ``unique_key``.

    Rows without a well-formed update time are older than all others; of
    equally late ones any may stay.
    """
    time = parse_request_time(F.col("resolution_action_updated_date"))
    oldest = F.lit("0001-01-01").cast("timestamp_ntz") - F.expr("INTERVAL 1 DAY")
    row = F.struct(*raw.columns, time.cast("timestamp").alias(VERSION_TIME))
    return (raw.groupBy("unique_key").agg(F.max_by(row, F.coalesce(time, oldest)).alias("_latest"))
            .select("_latest.*"))
