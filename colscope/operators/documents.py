"""Assembly of column profiles into one document per dataset.

Each statistic comes from its own operator in ``operators.profile``, keyed
by ``(dataset key, column position)``; the pieces meet in joins on that key
(one row per column on every side, so the joins stay small next to the
value counts) and are nested with ``collect_list`` over bounded groups: at
most five frequent values, four data types and one entry per column of a
dataset.  No group ever holds data rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from colscope.functions import types as T
from colscope.operators import profile as P


def _nested(df: DataFrame, keys: Sequence[str], order: str, item, name: str) -> DataFrame:
    """Collect ``item`` per key into an array ordered by ``order``."""
    return (df.groupBy(*keys)
            .agg(F.sort_array(F.collect_list(F.struct(F.col(order).alias("_o"),
                                                      item.alias("_v")))).alias("_a"))
            .select(*keys, F.transform("_a", lambda x: x["_v"]).alias(name)))


def _entry(type_name: str, count, max_value=None, min_value=None, mean=None, stddev=None,
           shortest=None, longest=None, average_length=None):
    def c(x, t):
        return F.lit(None).cast(t) if x is None else x.cast(t)
    return F.struct(
        F.lit(type_name).alias("type"), c(count, "long").alias("count"),
        c(max_value, "string").alias("max_value"), c(min_value, "string").alias("min_value"),
        c(mean, "double").alias("mean"), c(stddev, "double").alias("stddev"),
        c(shortest, "array<string>").alias("shortest_values"),
        c(longest, "array<string>").alias("longest_values"),
        c(average_length, "double").alias("average_length"))


def column_profiles(typed_all: DataFrame, keys: Sequence[str], k: int = 5) -> DataFrame:
    """One row per column: counts, key test, frequent values and type stats.

    ``typed_all`` holds every value of every column with its ``freq`` and
    ``data_type`` (NULL for NULL and blank cells).  All counts and numbers
    come from ``profile.column_statistics`` (two aggregation passes); the
    three top-k lists are pre-limited per map task before their shuffles.
    """
    keys = list(keys)
    stats = P.column_statistics(typed_all, keys)
    typed = typed_all.where(F.col("data_type").isNotNull())
    freq = _nested(P.frequent_values(typed_all, keys, k), keys, "rank", F.col("value"),
                   "frequent_values")
    short = _nested(P.shortest_values(typed, keys, k), keys, "rank", F.col("value"), "_s")
    long_ = _nested(P.longest_values(typed, keys, k), keys, "rank", F.col("value"), "_l")
    entries = F.array(
        _entry(T.INTEGER, F.col("int_count"), F.col("int_max"), F.col("int_min"),
               F.col("int_mean"), F.col("int_stddev")),
        _entry(T.REAL, F.col("real_count"), F.col("real_max"), F.col("real_min"),
               F.when(F.col("real_max").isNotNull(), F.col("real_mean")),
               F.col("real_stddev")),
        _entry(T.DATETIME, F.col("date_count"), F.col("date_max"), F.col("date_min")),
        _entry(T.TEXT, F.col("text_count"), shortest=F.col("_s"), longest=F.col("_l"),
               average_length=F.col("text_avg_length")))
    present = F.filter(entries, lambda e: e["count"].isNotNull())
    return (stats.join(freq, keys, "left").join(short, keys, "left").join(long_, keys, "left")
            .select(*keys,
                    F.col("n_non_empty").alias("number_non_empty_cells"),
                    F.col("n_empty").alias("number_empty_cells"),
                    F.col("n_distinct").alias("number_distinct_values"),
                    "is_key",
                    F.coalesce("frequent_values", F.array().cast("array<string>"))
                    .alias("frequent_values"),
                    present.alias("data_types")))


_DT = ("type:string,count:bigint,max_value:string,min_value:string,mean:double,"
       "stddev:double,shortest_values:array<string>,longest_values:array<string>,"
       "average_length:double")


def dataset_documents(profiles: DataFrame, columns: DataFrame, dataset_key: str,
                      position: str) -> DataFrame:
    """Nest column profiles into ``(dataset_name, columns)`` documents.

    ``columns`` lists every column ``(dataset_key, position, column_name)``,
    so columns without any cell still appear, with zero counts and no types.
    """
    keys = [dataset_key, position]
    rows = columns.join(profiles, keys, "left").select(
        *keys, "column_name",
        F.coalesce("number_non_empty_cells", F.lit(0)).cast("long").alias("number_non_empty_cells"),
        F.coalesce("number_empty_cells", F.lit(0)).cast("long").alias("number_empty_cells"),
        F.coalesce("number_distinct_values", F.lit(0)).cast("long").alias("number_distinct_values"),
        F.coalesce("is_key", F.lit(True)).alias("is_key"),
        F.coalesce("frequent_values", F.array().cast("array<string>")).alias("frequent_values"),
        F.coalesce("data_types", F.array().cast(f"array<struct<{_DT}>>")).alias("data_types"))
    entry = F.struct("column_name", "number_non_empty_cells", "number_empty_cells",
                     "number_distinct_values", "is_key", "frequent_values", "data_types")
    return (_nested(rows, [dataset_key], position, entry, "columns")
            .withColumnRenamed(dataset_key, "dataset_name"))


def profile_type_sets(profiles: DataFrame) -> DataFrame:
    """``(dataset_name, column_pos, types)`` from profile documents; columns
    without typed cells are skipped."""
    cols = profiles.select("dataset_name", F.posexplode("columns").alias("column_pos", "c"))
    return (cols.select("dataset_name", "column_pos",
                        F.transform(F.col("c")["data_types"], lambda d: d["type"]).alias("types"))
            .where(F.size("types") > 0))
