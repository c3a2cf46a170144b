"""Service requests as a stream.

``clean_requests_stream`` applies the same cleaning as the batch job to a
streaming source and appends the cleaned rows to a parquet table.  The
file sink and the checkpoint together give exactly-once output: after a
stop or an executor loss the query restarts from the checkpoint, and a
batch that was not committed is written again under the same batch id, so
no row is lost or repeated.

``heat_counts_by_day_stream`` keeps a running count of heat complaints per
creation date.  The count is a stateful aggregation whose state lives in
the checkpoint; no watermark is set, so requests created long ago still
count whenever they arrive.  The state holds one row per calendar date, so
it stays small however long the stream runs.  Every micro-batch writes the
complete, current counts as a version of their own, and ``latest_heat_counts``
reads the newest one that is whole: readers never see a table half written.

The latest version of every request and its deadlines are kept in tables that
merge their batches as they add up (``streaming.merged``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from colscope.operators import cleaning as C
from colscope.operators.overdue import merged_deadlines, overdue, request_deadlines
from colscope.session import new_work_path, read_table
from colscope.streaming.merged import MergedBatches, located

#: Folder name of a version of the heat counts, before its batch number.
VERSION = "version-"


def file_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream the parquet files of ``path`` with the batch table's schema.

    ``path`` is a folder of files that keeps receiving new ones, or a single
    file, which is then streamed from its folder through a file-name filter.
    A micro-batch takes all new files unless ``files_per_batch`` limits them.
    """
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    folder, _, name = path.rstrip("/").rpartition("/")
    found, files = located(spark, path)
    if files.getFileStatus(found).isFile():
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def clean_requests_stream(stream: DataFrame, out_path: str, checkpoint: str,
                          available_now: bool = True) -> StreamingQuery:
    """Start appending cleaned requests from ``stream`` to ``out_path``."""
    writer = (C.clean_requests(stream).writeStream.format("parquet")
              .option("path", out_path).option("checkpointLocation", checkpoint)
              .outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def heat_counts_by_day(requests: DataFrame) -> DataFrame:
    """``(created_on, n)``: cleaned heat complaints per creation date."""
    cleaned = C.clean_requests(requests).where(F.col("complaint_type") == C.HEAT)
    day = F.to_date(F.col("created_date").cast("timestamp_ntz")).alias("created_on")
    return cleaned.groupBy(day).agg(F.count(F.lit(1)).cast("long").alias("n"))


def heat_counts_by_day_stream(stream: DataFrame, out_path: str, checkpoint: str,
                              available_now: bool = True) -> StreamingQuery:
    """Start maintaining the per-day heat counts in the table ``out_path``."""
    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_path}/{VERSION}{batch_id}")

    writer = (heat_counts_by_day(stream).writeStream.outputMode("complete")
              .option("checkpointLocation", checkpoint).foreachBatch(publish))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def latest_heat_counts(spark: SparkSession, out_path: str) -> DataFrame:
    """The newest counts in ``out_path`` whose writing was finished."""
    found, files = located(spark, out_path)
    names = [f.getPath().getName() for f in files.listStatus(found)]
    versions = sorted((int(n.removeprefix(VERSION)) for n in names if n.startswith(VERSION)), reverse=True)
    whole = next(v for v in versions
                 if files.exists(located(spark, f"{out_path}/{VERSION}{v}/_SUCCESS")[0]))
    return spark.read.parquet(f"{out_path}/{VERSION}{whole}")


def _latest(rows: DataFrame) -> DataFrame:
    return C.latest_versions(rows.drop(C.VERSION_TIME))


def latest_requests_stream(stream: DataFrame, out_path: str, checkpoint: str,
                           available_now: bool = True) -> StreamingQuery:
    """Start keeping the latest version of every request in the table ``out_path``."""
    table = MergedBatches(stream.sparkSession, out_path, _latest)
    # the batch gets the columns of the table, whose merge fills in the time
    rows = stream.drop(C.VERSION_TIME).withColumn(C.VERSION_TIME, F.lit(None).cast("timestamp"))
    writer = rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(table.add)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def latest_requests(spark: SparkSession, out_path: str) -> DataFrame:
    """One row per request from the table that ``latest_requests_stream`` keeps.

    A late arrival never replaces a newer version.
    """
    return MergedBatches(spark, out_path, _latest).read()


def overdue_requests_stream(stream: DataFrame, out_path: str, checkpoint: str,
                            available_now: bool = True) -> StreamingQuery:
    """Start keeping when every request was due and closed in the table ``out_path``.

    Requests closed in time stay in it: a later version may bring another due
    time, and an old alarm has to go when a closing in time arrives late.
    """
    table = MergedBatches(stream.sparkSession, out_path, merged_deadlines)
    writer = (stream.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda batch, batch_id: table.add(merged_deadlines(request_deadlines(batch)), batch_id)))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def overdue_requests(spark: SparkSession, out_path: str) -> DataFrame:
    """The requests that are overdue by what ``overdue_requests_stream`` has read so far."""
    return overdue(MergedBatches(spark, out_path, merged_deadlines).read())


def _source_path(root: str) -> str:
    return f"{root.rstrip('/')}/service_requests.parquet"


def streaming_clean_requests(spark: SparkSession, root: str) -> DataFrame:
    """Run the cleaning stream over the request files until caught up, then
    return the appended table."""
    base = new_work_path(spark, "stream_clean_requests")
    query = clean_requests_stream(file_stream(spark, _source_path(root)),
                                  f"{base}/table", f"{base}/checkpoint")
    query.awaitTermination()
    return spark.read.schema(C.clean_requests(read_table(spark, root, "service_requests"))
                             .schema).parquet(f"{base}/table")


def streaming_heat_counts_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Run the heat-count stream until caught up, then return the counts."""
    base = new_work_path(spark, "stream_heat_by_day")
    query = heat_counts_by_day_stream(file_stream(spark, _source_path(root)),
                                      f"{base}/table", f"{base}/checkpoint")
    query.awaitTermination()
    return latest_heat_counts(spark, f"{base}/table")


def streaming_latest_requests(spark: SparkSession, root: str) -> DataFrame:
    """Run the latest-version stream until caught up, then return its table."""
    base = new_work_path(spark, "stream_latest_requests")
    query = latest_requests_stream(file_stream(spark, _source_path(root)),
                                   f"{base}/table", f"{base}/checkpoint")
    query.awaitTermination()
    return latest_requests(spark, f"{base}/table")


def streaming_overdue_requests(spark: SparkSession, root: str) -> DataFrame:
    """Run the deadline stream until caught up, then return the overdue requests."""
    base = new_work_path(spark, "stream_overdue_requests")
    overdue_requests_stream(file_stream(spark, _source_path(root)), f"{base}/table", f"{base}/checkpoint").awaitTermination()
    return overdue_requests(spark, f"{base}/table")
