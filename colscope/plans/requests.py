"""Service-request and housing reports over the raw tables.

Each function takes ``(spark, root)`` and reads ``service_requests`` and/or
``housing_buildings`` from ``root``.  The stand-alone reports clean the raw
export on the fly (the cleaning is a projection and filters, fused into the
scan stage); ``request_housing_report`` cleans once, writes the cleaned
table to the shared folder and serves every aggregate from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from colscope.operators import analytics as A
from colscope.operators import cleaning as C
from colscope.operators.backlog import backlog_by_hour
from colscope.operators.nearby import count_nearby
from colscope.session import new_work_path, read_table

REQUESTS_VIEW = "requests"
HOUSING_VIEW = "housing"


def _raw(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "service_requests")


def _housing(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "housing_buildings")


def _cleaned(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned requests with wall-clock (``timestamp_ntz``) times."""
    return C.keep_known_borough(C.zip_checked_requests(_raw(spark, root)))


def write_clean_requests(spark: SparkSession, raw: DataFrame, path: str) -> DataFrame:
    """Clean, write as parquet, register the ``requests`` view, return it."""
    C.clean_requests(raw).write.mode("errorifexists").parquet(path)
    cleaned = spark.read.parquet(path)
    cleaned.createOrReplaceTempView(REQUESTS_VIEW)
    return cleaned


def clean_requests(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned request table, written to the shared folder and registered
    as the ``requests`` view for the aggregates."""
    return write_clean_requests(spark, _raw(spark, root), new_work_path(spark, "clean_requests"))


def clean_housing(spark: SparkSession, root: str) -> DataFrame:
    """The housing table without its unused columns, registered as ``housing``."""
    housing = C.clean_housing(_housing(spark, root))
    housing.createOrReplaceTempView(HOUSING_VIEW)
    return housing


# -- the cleaning funnel, stage by stage ---------------------------------------
# Each job returns the requests as they leave one stage of the funnel (all
# earlier stages applied), for inspecting what every stage removes; the
# output of the last stage is ``clean_requests``.

def prune_request_columns(spark: SparkSession, root: str) -> DataFrame:
    """Every request with only the eleven columns the reports use, as raw text."""
    return C.prune_request_columns(_raw(spark, root))


def require_created_date(spark: SparkSession, root: str) -> DataFrame:
    """The pruned requests that have a creation date."""
    return C.require_created(C.prune_request_columns(_raw(spark, root)))


def parse_request_timestamps(spark: SparkSession, root: str) -> DataFrame:
    """Requests with a creation date, times parsed (wall clock; malformed
    text is NULL), creation day, month and year and days to close added."""
    return C.parse_times(C.require_created(C.prune_request_columns(_raw(spark, root))))


def keep_positive_duration(spark: SparkSession, root: str) -> DataFrame:
    """Parsed requests closed a positive time after they were created."""
    return C.timed_requests(_raw(spark, root))


def keep_valid_zip(spark: SparkSession, root: str) -> DataFrame:
    """Requests of the previous stage whose zip has five characters."""
    return C.zip_checked_requests(_raw(spark, root))


def distinct_zip_count(spark: SparkSession, root: str) -> DataFrame:
    return A.distinct_zip_count(C.timed_requests(_raw(spark, root)))


def distinct_boroughs(spark: SparkSession, root: str) -> DataFrame:
    return A.distinct_boroughs(C.zip_checked_requests(_raw(spark, root)))


def unspecified_borough_types(spark: SparkSession, root: str) -> DataFrame:
    return A.unspecified_borough_types(C.zip_checked_requests(_raw(spark, root)))


def top_complaint_types(spark: SparkSession, root: str) -> DataFrame:
    return A.top_complaint_types(A.bucket_counts(_cleaned(spark, root), ["complaint_type"]))


def complaints_by_borough_type(spark: SparkSession, root: str) -> DataFrame:
    return A.complaints_by_borough_type(_cleaned(spark, root))


def top_complaints_per_borough(spark: SparkSession, root: str) -> DataFrame:
    return A.top_complaints_per_borough(A.complaints_by_borough_type(_cleaned(spark, root)))


def complaints_by_month(spark: SparkSession, root: str) -> DataFrame:
    return A.by_month(_cleaned(spark, root))


def complaints_by_borough_month(spark: SparkSession, root: str) -> DataFrame:
    return A.by_borough_month(_cleaned(spark, root))


def avg_processing_by_borough(spark: SparkSession, root: str) -> DataFrame:
    return A.avg_processing_by_borough(_cleaned(spark, root))


def heat_by_month(spark: SparkSession, root: str) -> DataFrame:
    return A.by_month(_cleaned(spark, root), A.HEAT)


def heat_by_hour(spark: SparkSession, root: str) -> DataFrame:
    return A.by_hour(_cleaned(spark, root), A.HEAT)


def noise_by_month(spark: SparkSession, root: str) -> DataFrame:
    return A.by_month(_cleaned(spark, root), A.NOISE)


def noise_by_hour(spark: SparkSession, root: str) -> DataFrame:
    return A.by_hour(_cleaned(spark, root), A.NOISE)


def noise_by_descriptor(spark: SparkSession, root: str) -> DataFrame:
    return A.noise_by_descriptor(_cleaned(spark, root))


def heat_by_borough(spark: SparkSession, root: str) -> DataFrame:
    return A.heat_by_borough(_cleaned(spark, root))


def rental_units_by_borough(spark: SparkSession, root: str) -> DataFrame:
    return A.rental_units_by_borough(_housing(spark, root))


def housing_units_by_borough(spark: SparkSession, root: str) -> DataFrame:
    return A.housing_units_by_borough(_housing(spark, root))


def heat_vs_rental_share(spark: SparkSession, root: str) -> DataFrame:
    return A.heat_vs_rental_share(A.heat_by_borough(_cleaned(spark, root)), _housing(spark, root))


def request_housing_report(spark: SparkSession, root: str) -> DataFrame:
    """The whole request and housing analysis as one long table.

    Cleans both tables once and registers them as views.  One pass over the
    cleaned requests counts them by every column that a chart groups by; the
    charts are sums over that small table.  The result has one row per
    ``(report, bucket)`` with the bucket's label columns and its measures,
    so a dashboard can pick any chart by ``report``.
    """
    raw = _raw(spark, root)
    requests = write_clean_requests(spark, raw, new_work_path(spark, "report_requests"))
    housing = clean_housing(spark, root)
    path = new_work_path(spark, "report_summary")
    A.request_summary(requests).write.parquet(path)
    summary = spark.read.parquet(path)

    def counts(*keys: str, kind: str | None = None) -> DataFrame:
        return A.summed_counts(summary, keys, kind)

    def rows(report: str, df: DataFrame, borough=None, bucket=None, label=None,
             value="count", value2=None) -> DataFrame:
        def col(c):
            return (F.col(c) if isinstance(c, str) else c) if c is not None else F.lit(None)
        return df.select(
            F.lit(report).alias("report"),
            col(borough).cast("string").alias("borough"),
            col(bucket).cast("int").alias("bucket"),
            col(label).cast("string").alias("label"),
            col(value).cast("double").alias("value"),
            col(value2).cast("double").alias("value2"))

    parts = [
        rows("top_complaint_types", A.top_complaint_types(counts("complaint_type")), label="complaint_type"),
        rows("complaints_by_borough_type", counts("borough", "complaint_type"),
             borough="borough", label="complaint_type"),
        rows("top_complaints_per_borough", A.top_complaints_per_borough(counts("borough", "complaint_type")),
             borough="borough", bucket="rank", label="complaint_type"),
        rows("complaints_by_month", counts("created_month"), bucket="created_month"),
        rows("complaints_by_borough_month", counts("borough", "created_month"),
             borough="borough", bucket="created_month"),
        rows("avg_processing_by_borough",
             summary.groupBy("borough").agg((F.sum("days") / F.sum("count")).alias("avg_days")),
             borough="borough", value="avg_days"),
        rows("heat_by_month", counts("created_month", kind=A.HEAT), bucket="created_month"),
        rows("heat_by_hour", counts(A.HOUR, kind=A.HEAT), bucket=A.HOUR),
        rows("noise_by_month", counts("created_month", kind=A.NOISE), bucket="created_month"),
        rows("noise_by_hour", counts(A.HOUR, kind=A.NOISE), bucket=A.HOUR),
        rows("noise_by_descriptor", counts("descriptor", kind=A.NOISE), label="descriptor"),
        rows("heat_by_borough", counts("borough", kind=A.HEAT), borough="borough"),
        rows("rental_units_by_borough", A.rental_units_by_borough(housing),
             borough="borough", value="rental"),
        rows("housing_units_by_borough", A.housing_units_by_borough(housing),
             borough="borough", value="rental", value2="total"),
        rows("heat_vs_rental_share", A.heat_vs_rental_share(counts("borough", kind=A.HEAT), housing),
             borough="borough", value="rental_pct", value2="heat_pct"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


#: Distance in metres within which a heat complaint counts for a building.
NEAR = 250


def heat_complaints_near_housing(spark: SparkSession, root: str) -> DataFrame:
    """Heat complaints within 250 metres of every building of a housing project."""
    keys = ["building_id", "project_id"]
    buildings = _housing(spark, root).select(*keys, "latitude", "longitude").dropDuplicates(keys)
    heat = _cleaned(spark, root).where(F.col("complaint_type") == A.HEAT)
    return count_nearby(buildings, keys, heat, NEAR).withColumnRenamed("n", "n_heat")


def request_backlog_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Requests created, closed and still open per agency at the end of every hour."""
    return backlog_by_hour(_raw(spark, root))


# -- Reference SQL (DuckDB dialect, tables registered as views by name) -------
# Each statement computes the same result as the job of the same name; the
# tests run both and compare.

_PARSED_SQL = r"""
WITH p AS (
  SELECT *,
    CASE WHEN regexp_full_match(created_date, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2} (AM|PM)')
         THEN try_strptime(created_date, '%m/%d/%Y %I:%M:%S %p') END AS c_ts,
    CASE WHEN regexp_full_match(closed_date, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2} (AM|PM)')
         THEN try_strptime(closed_date, '%m/%d/%Y %I:%M:%S %p') END AS x_ts
  FROM service_requests WHERE created_date IS NOT NULL),
timed AS (
  SELECT *, (epoch(x_ts) - epoch(c_ts)) / 86400.0 AS processing_time FROM p
  WHERE (epoch(x_ts) - epoch(c_ts)) > 0),
zipped AS (SELECT * FROM timed WHERE length(incident_zip) = 5),
cleaned AS (SELECT * FROM zipped WHERE borough IS NOT NULL AND borough <> 'Unspecified')
"""

DISTINCT_ZIP_COUNT_SQL = _PARSED_SQL + """
SELECT CAST(count(DISTINCT incident_zip) + max(CASE WHEN incident_zip IS NULL THEN 1 ELSE 0 END)
            AS BIGINT) AS n_zips FROM timed"""

DISTINCT_BOROUGHS_SQL = _PARSED_SQL + """
SELECT DISTINCT 'before' AS stage, borough FROM zipped
UNION ALL
SELECT DISTINCT 'after' AS stage, borough FROM cleaned"""

UNSPECIFIED_BOROUGH_TYPES_SQL = _PARSED_SQL + """
SELECT DISTINCT complaint_type FROM zipped WHERE borough = 'Unspecified'"""

TOP_COMPLAINT_TYPES_SQL = _PARSED_SQL + """
SELECT complaint_type, count(*) AS count FROM cleaned GROUP BY complaint_type
ORDER BY count DESC, complaint_type LIMIT 25"""

COMPLAINTS_BY_BOROUGH_TYPE_SQL = _PARSED_SQL + """
SELECT borough, complaint_type, count(*) AS count FROM cleaned GROUP BY ALL"""

TOP_COMPLAINTS_PER_BOROUGH_SQL = _PARSED_SQL + """
SELECT borough, CAST(rank AS INTEGER) AS rank, complaint_type, count FROM (
  SELECT *, row_number() OVER (PARTITION BY borough ORDER BY count DESC, complaint_type) AS rank
  FROM (SELECT borough, complaint_type, count(*) AS count FROM cleaned GROUP BY 1, 2))
WHERE rank <= 3"""

COMPLAINTS_BY_MONTH_SQL = _PARSED_SQL + """
SELECT CAST(month(c_ts) AS INTEGER) AS created_month, count(*) AS count FROM cleaned GROUP BY 1"""

COMPLAINTS_BY_BOROUGH_MONTH_SQL = _PARSED_SQL + """
SELECT borough, CAST(month(c_ts) AS INTEGER) AS created_month, count(*) AS count
FROM cleaned GROUP BY 1, 2"""

AVG_PROCESSING_BY_BOROUGH_SQL = _PARSED_SQL + """
SELECT borough, avg(processing_time) AS avg_days FROM cleaned GROUP BY 1"""


def _by(bucket: str, name: str, complaint: str) -> str:
    return _PARSED_SQL + f"""
SELECT {bucket} AS {name}, count(*) AS count FROM cleaned
WHERE complaint_type = '{complaint}' GROUP BY 1"""


HEAT_BY_MONTH_SQL = _by("CAST(month(c_ts) AS INTEGER)", "created_month", "HEAT/HOT WATER")
HEAT_BY_HOUR_SQL = _by("CAST(hour(c_ts) AS INTEGER)", "hour", "HEAT/HOT WATER")
NOISE_BY_MONTH_SQL = _by("CAST(month(c_ts) AS INTEGER)", "created_month", "Noise - Residential")
NOISE_BY_HOUR_SQL = _by("CAST(hour(c_ts) AS INTEGER)", "hour", "Noise - Residential")
NOISE_BY_DESCRIPTOR_SQL = _by("descriptor", "descriptor", "Noise - Residential")
HEAT_BY_BOROUGH_SQL = _by("borough", "borough", "HEAT/HOT WATER")

RENTAL_UNITS_BY_BOROUGH_SQL = """
SELECT borough, CAST(sum(counted_rental_units) AS BIGINT) AS rental
FROM housing_buildings GROUP BY 1"""

HOUSING_UNITS_BY_BOROUGH_SQL = """
SELECT borough, CAST(sum(counted_rental_units) AS BIGINT) AS rental,
       CAST(sum(total_units) AS BIGINT) AS total
FROM housing_buildings GROUP BY 1"""

HEAT_VS_RENTAL_SHARE_SQL = _PARSED_SQL + r""",
r AS (SELECT upper(regexp_replace(borough, '^\s+|\s+$', '', 'g')) AS borough,
             sum(counted_rental_units) AS rental FROM housing_buildings GROUP BY 1),
h AS (SELECT upper(regexp_replace(borough, '^\s+|\s+$', '', 'g')) AS borough,
             count(*) AS heat FROM cleaned WHERE complaint_type = 'HEAT/HOT WATER' GROUP BY 1),
b AS (SELECT coalesce(r.borough, h.borough) AS borough, coalesce(rental, 0) AS rental,
             coalesce(heat, 0) AS heat FROM r FULL OUTER JOIN h ON r.borough = h.borough)
SELECT borough,
       CASE WHEN sum(rental) OVER () = 0 THEN NULL
            ELSE 100.0 * rental / sum(rental) OVER () END AS rental_pct,
       CASE WHEN sum(heat) OVER () = 0 THEN NULL
            ELSE 100.0 * heat / sum(heat) OVER () END AS heat_pct
FROM b"""

_STAGE_COLUMNS = """unique_key, created_date, closed_date, agency, complaint_type, descriptor,
       incident_zip, city, borough, latitude, longitude"""

_STAGE_PARSED = """unique_key, c_ts AS created_date, x_ts AS closed_date, agency, complaint_type,
       descriptor, incident_zip, city, borough, latitude, longitude,
       CAST(day(c_ts) AS INTEGER) AS created_day, CAST(month(c_ts) AS INTEGER) AS created_month,
       CAST(year(c_ts) AS INTEGER) AS created_year"""

PRUNE_REQUEST_COLUMNS_SQL = f"SELECT {_STAGE_COLUMNS} FROM service_requests"

REQUIRE_CREATED_DATE_SQL = (f"SELECT {_STAGE_COLUMNS} FROM service_requests "
                            "WHERE created_date IS NOT NULL")

PARSE_REQUEST_TIMESTAMPS_SQL = _PARSED_SQL + f"""
SELECT {_STAGE_PARSED}, (epoch(x_ts) - epoch(c_ts)) / 86400.0 AS processing_time FROM p"""

KEEP_POSITIVE_DURATION_SQL = _PARSED_SQL + f"""
SELECT {_STAGE_PARSED}, processing_time FROM timed"""

KEEP_VALID_ZIP_SQL = _PARSED_SQL + f"""
SELECT {_STAGE_PARSED}, processing_time FROM zipped"""

CLEAN_REQUESTS_SQL = _PARSED_SQL + """
SELECT unique_key, c_ts AS created_date, x_ts AS closed_date, agency, complaint_type,
       descriptor, incident_zip, city, borough, latitude, longitude,
       CAST(day(c_ts) AS INTEGER) AS created_day, CAST(month(c_ts) AS INTEGER) AS created_month,
       CAST(year(c_ts) AS INTEGER) AS created_year, processing_time
FROM cleaned"""

CLEAN_HOUSING_SQL = """
SELECT project_id, project_name, project_start_date, project_completion_date, borough,
       latitude, longitude, counted_rental_units, counted_homeownership_units,
       all_counted_units, total_units FROM housing_buildings"""

HEAT_COMPLAINTS_NEAR_HOUSING_SQL = _PARSED_SQL + r""",
b AS (SELECT DISTINCT building_id, project_id, radians(latitude) AS lat, radians(longitude) AS lon
      FROM housing_buildings WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180),
h AS (SELECT radians(TRY_CAST(latitude AS DOUBLE)) AS lat, radians(TRY_CAST(longitude AS DOUBLE)) AS lon
      FROM cleaned WHERE complaint_type = 'HEAT/HOT WATER'
      AND TRY_CAST(latitude AS DOUBLE) BETWEEN -90 AND 90 AND TRY_CAST(longitude AS DOUBLE) BETWEEN -180 AND 180)
SELECT building_id, project_id, count(h.lat) AS n_heat
FROM b LEFT JOIN h ON 2 * 6371000 * asin(sqrt(least(1, sin((b.lat - h.lat) / 2) ** 2
     + cos(b.lat) * cos(h.lat) * sin((b.lon - h.lon) / 2) ** 2))) <= 250
GROUP BY building_id, project_id"""

REQUEST_BACKLOG_BY_HOUR_SQL = _PARSED_SQL + """,
v AS (SELECT * FROM p WHERE c_ts IS NOT NULL AND (x_ts IS NULL OR x_ts > c_ts)),
e AS (SELECT agency, date_trunc('hour', c_ts) AS hour, 1 AS c, 0 AS x FROM v
      UNION ALL SELECT agency, date_trunc('hour', x_ts), 0, 1 FROM v WHERE x_ts IS NOT NULL),
g AS (SELECT agency, hour, CAST(sum(c) AS BIGINT) AS n_created, CAST(sum(x) AS BIGINT) AS n_closed FROM e GROUP BY ALL)
SELECT *, CAST(sum(n_created - n_closed) OVER (PARTITION BY agency ORDER BY hour) AS BIGINT) AS n_open FROM g"""
