"""Column profiles as partial states that can be merged.

A state has one row per dataset column and one, at position -1, that counts the
dataset's lines.  The name comes from the header line, whenever that arrives; counts add up,
distinct values are sketched and moments are combined exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from colscope.functions import types as T
from colscope.sources import lines as L

#: Sketches of 2**14 registers: distinct counts are off by less than one percent as a rule.
SKETCH_SIZE = 14
WHOLE_LINES = -1
_COUNTS = ["n_lines", "n_non_empty", "n_numbers"]


def profile_state(lines: DataFrame) -> DataFrame:
    """The state of any set of raw lines."""
    parts = (L.clean_lines(lines).where((F.col("line_no") == 0) | (F.col("line") != ""))
             .select("dataset_id", (F.col("line_no") == 0).alias("is_header"), L.fields(F.col("line")).alias("fields")))
    line = F.array(F.struct(F.lit(WHOLE_LINES).alias("column_pos"), F.lit(None).cast("string").alias("value")))
    cells = F.transform("fields", lambda v, i: F.struct(i.cast("int").alias("column_pos"), v.alias("value")))
    filled = F.when(F.col("is_header"), cells).otherwise(F.concat(line, F.filter(cells, lambda c: c["value"] != "")))
    value = F.when(~F.col("is_header"), F.col("c.value"))
    number = F.when(T.is_real_text(T.trimmed(value)), T.number_value(value))
    rows = parts.select("is_header", "dataset_id", F.explode(filled).alias("c")).select(
        "dataset_id", "c.column_pos", F.when(F.col("is_header"), F.col("c.value")).alias("column_name"),
        value.alias("value"), F.when(T.is_finite(number), number).alias("x"), "is_header")
    return rows.groupBy("dataset_id", "column_pos").agg(
        F.max("column_name").alias("column_name"),
        F.count(F.when(~F.col("is_header") & (F.col("column_pos") == WHOLE_LINES), 1)).alias("n_lines"),
        F.count(F.when(F.col("value") != "null", 1)).alias("n_non_empty"),
        F.hll_sketch_agg("value", SKETCH_SIZE).alias("distinct"),
        F.count("x").alias("n_numbers"), F.min("x").alias("min_value"), F.max("x").alias("max_value"),
        F.avg("x").alias("mean"), (F.var_pop("x") * F.count("x")).alias("squares"))


def _combined(a: Column, b: Column) -> Column:
    """Count, mean and squared deviations of two sets of numbers together."""
    n = a["n"] + b["n"]
    apart = b["mean"] - a["mean"]
    return F.when(a["n"] == 0, b).otherwise(F.struct(
        n.alias("n"), (a["mean"] + apart * b["n"] / n).alias("mean"),
        (a["squares"] + b["squares"] + apart * apart * a["n"] * b["n"] / n).alias("squares")))


def merged_states(states: DataFrame) -> DataFrame:
    """One state from several: a column has one row in each."""
    moments = F.collect_list(F.when(F.col("n_numbers") > 0, F.struct(F.col("n_numbers").alias("n"), "mean", "squares")))
    none = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0.0).alias("mean"), F.lit(0.0).alias("squares"))
    return (states.groupBy("dataset_id", "column_pos")
            .agg(F.max("column_name").alias("column_name"), *[F.sum(c).alias(c) for c in _COUNTS],
                 F.hll_union_agg("distinct").alias("distinct"), F.min("min_value").alias("min_value"),
                 F.max("max_value").alias("max_value"), F.aggregate(moments, none, _combined).alias("m"))
            .withColumn("mean", F.when(F.col("n_numbers") > 0, F.col("m.mean")))
            .withColumn("squares", F.when(F.col("n_numbers") > 0, F.col("m.squares"))).select(states.columns))


def column_profiles(state: DataFrame) -> DataFrame:
    """The profile of every header column from a merged state."""
    lines = state.where(F.col("column_pos") == WHOLE_LINES).select("dataset_id", F.col("n_lines").alias("all_lines"))
    return (state.where(F.col("column_name").isNotNull()).join(lines, "dataset_id", "left")
            .select("dataset_id", "column_pos", "column_name", "n_non_empty",
                    (F.coalesce("all_lines", F.lit(0)) - F.col("n_non_empty")).alias("n_empty"),
                    F.hll_sketch_estimate("distinct").alias("n_distinct"), "n_numbers", "min_value", "max_value", "mean",
                    F.when(F.col("n_numbers") > 1, F.sqrt(F.col("squares") / (F.col("n_numbers") - 1))).alias("stddev")))
