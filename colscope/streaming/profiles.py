"""Column profiles that follow their datasets: every update reads the new lines only."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from colscope.operators.partial_profile import column_profiles, merged_states, profile_state
from colscope.session import new_work_path
from colscope.streaming.merged import MergedBatches
from colscope.streaming.requests import file_stream


def column_profiles_stream(lines: DataFrame, out_path: str, checkpoint: str,
                           available_now: bool = True) -> StreamingQuery:
    """Start keeping the state of every dataset column in the table ``out_path``."""
    table = MergedBatches(lines.sparkSession, out_path, merged_states)
    writer = (lines.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda batch, batch_id: table.add(profile_state(batch), batch_id)))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_profiles(spark: SparkSession, out_path: str) -> DataFrame:
    """Profiles of all lines that ``column_profiles_stream`` has read so far."""
    return column_profiles(MergedBatches(spark, out_path, merged_states).read())


def incremental_column_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Run the profile stream over the dataset lines until caught up, then return the profiles."""
    base = new_work_path(spark, "stream_profiles")
    column_profiles_stream(file_stream(spark, f"{root.rstrip('/')}/dataset_lines.parquet"),
                           f"{base}/table", f"{base}/checkpoint").awaitTermination()
    return current_profiles(spark, f"{base}/table")
