"""Approximate one-pass profiles of the wide request table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from colscope.functions.timestamps import parse_request_time
from colscope.operators import sketches as SK
from colscope.session import read_table


def approx_distinct_counts(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct values of every request column, in one pass."""
    return SK.approx_distinct_counts(read_table(spark, root, "service_requests"))


def approx_frequent_values(spark: SparkSession, root: str) -> DataFrame:
    """Heavy hitters (at least 1% of a column's cells) of every text column."""
    df = read_table(spark, root, "service_requests")
    text = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
    return SK.approx_frequent_values(df, text)


_LONG = r"^[+-]?[0-9]+\z"
_DOUBLE = r"^[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"
_INTEGER, _DECIMAL, _TIME, _OTHER = 1, 2, 4, 8


def infer_column_types(df: DataFrame) -> DataFrame:
    """``(column_name, inferred_type, n_values)`` for every text column.

    Mirrors what a schema-inferring reader decides, over the non-NULL,
    non-empty values: ``long`` if all are 64-bit integers, else ``double``
    if all are decimal numbers, else ``timestamp`` if all are 12-hour
    request times, else ``string``.  Each cell becomes one bit for the first
    test it passes; the bits that occur in a column decide its type.  Cells are
    unpivoted, so two aggregates serve any number of columns.
    """
    text = [name for name, kind in df.dtypes if kind == "string"]
    cells = (df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").alias("v")) for c in text])).alias("c"))
        .select("c.*"))
    v = F.col("v")
    bit = (F.when(v.isNull() | (v == ""), None)
           .when(v.rlike(_LONG) & v.try_cast("long").isNotNull(), _INTEGER)
           .when(v.rlike(_DOUBLE), _DECIMAL)
           .when(parse_request_time(v).isNotNull(), _TIME)
           .otherwise(_OTHER))
    found = (cells.select("column_name", bit.alias("bit")).groupBy("column_name")
             .agg(F.bit_or("bit").alias("bits"), F.count("bit").alias("n_values")))
    inferred = (F.when(F.col("bits") == _INTEGER, "long")
                .when(F.col("bits").isin(_DECIMAL, _INTEGER | _DECIMAL), "double")
                .when(F.col("bits") == _TIME, "timestamp").otherwise("string"))
    columns = df.sparkSession.createDataFrame([(c,) for c in text], "column_name string")
    return columns.join(found, "column_name", "left").select(
        "column_name", inferred.alias("inferred_type"), F.coalesce("n_values", F.lit(0)).alias("n_values"))


def with_inferred_types(df: DataFrame) -> DataFrame:
    """``df`` with every text column cast to the type that ``infer_column_types`` finds.

    Empty text is NULL in a column that is not text.  Only the names of the
    types come to the driver, one for each column.
    """
    kinds = {r.column_name: r.inferred_type for r in infer_column_types(df).collect()}

    def typed(name: str) -> Column:
        c, kind = F.col(f"`{name}`"), kinds.get(name, "string")
        if kind == "timestamp":
            c = parse_request_time(c)
        elif kind != "string":
            c = F.nullif(c, F.lit("")).cast(kind)
        return c.alias(name)

    return df.select(*map(typed, df.columns))


def request_column_types(spark: SparkSession, root: str) -> DataFrame:
    return infer_column_types(read_table(spark, root, "service_requests"))


def typed_requests(spark: SparkSession, root: str) -> DataFrame:
    """The request table with the column types that its values have, one row per row."""
    return with_inferred_types(read_table(spark, root, "service_requests"))
