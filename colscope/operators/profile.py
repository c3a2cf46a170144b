"""Column profiling over value/frequency frames.

Every operator here takes a *value-count frame*: one row per distinct
``(key..., value)`` with ``freq``, the number of cells of that column holding
``value`` (``value`` NULL stands for empty cells).  The key columns name the
profiled column - ``extract_name`` for column extracts, ``(dataset_id,
column_pos)`` for raw datasets, ``column_name`` for a wide table.  Working on
value counts means a hot column is already collapsed to its distinct values
before anything is shuffled by column, and repeated cells cost nothing.

All results are keyed by the key columns, so independent operators can be
joined back together (see ``operators.documents``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from colscope.functions import types as T
from colscope.session import stored

NULL_TOKENS = ("null",)

#: Parts that the values of one column are spread over when they meet the column's means.
SALTS = 64


def _is_empty(value: Column, null_tokens: Sequence[str] = NULL_TOKENS) -> Column:
    return value.isNull() | value.isin(*null_tokens)


def value_counts(cells: DataFrame, keys: Sequence[str], value: str = "value") -> DataFrame:
    """Collapse a cell table (one row per cell) into a value-count frame."""
    return (cells.groupBy(*keys, F.col(value).alias("value"))
            .agg(F.count(F.lit(1)).alias("freq")))


def completeness(vc: DataFrame, keys: Sequence[str],
                 null_tokens: Sequence[str] = NULL_TOKENS) -> DataFrame:
    """Filled, empty and distinct counts plus the key test, in one aggregation.

    ``n_empty`` counts NULL cells and cells exactly equal to a null token;
    ``n_distinct`` counts distinct non-NULL values (null tokens included);
    ``is_key`` holds when no value - NULL counted as one value - repeats.
    """
    empty = _is_empty(F.col("value"), null_tokens)
    return vc.groupBy(*keys).agg(
        F.sum(F.when(~empty, F.col("freq")).otherwise(0)).cast("long").alias("n_non_empty"),
        F.sum(F.when(empty, F.col("freq")).otherwise(0)).cast("long").alias("n_empty"),
        F.count("value").cast("long").alias("n_distinct"),
        (F.max("freq") <= 1).alias("is_key"),
        F.sum("freq").cast("long").alias("n_cells"),
    )


def non_empty_counts(vc: DataFrame, keys: Sequence[str]) -> DataFrame:
    return completeness(vc, keys).select(*keys, "n_non_empty")


def empty_counts(vc: DataFrame, keys: Sequence[str]) -> DataFrame:
    return completeness(vc, keys).select(*keys, "n_empty")


def distinct_counts(vc: DataFrame, keys: Sequence[str]) -> DataFrame:
    return completeness(vc, keys).select(*keys, "n_distinct")


def candidate_keys(vc: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Columns in which every value (NULL counted as one) occurs once."""
    return vc.groupBy(*keys).agg(F.max("freq").alias("m")).where("m <= 1").select(*keys)


def top_k(df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int,
          rank_name: str = "rank") -> DataFrame:
    """Rows ranked 1..k within each key by ``order``.

    Written as ``row_number() <= k`` so Catalyst plans a ``WindowGroupLimit``
    that keeps at most k rows per key and partition *before* the shuffle; a
    hot key therefore never moves more than k rows per map task.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn(rank_name, F.row_number().over(w))
            .where(F.col(rank_name) <= k))


def frequent_values(vc: DataFrame, keys: Sequence[str], k: int = 5,
                    count_name: str = "freq") -> DataFrame:
    """The k most frequent non-NULL values per column; ties by value."""
    ranked = top_k(vc.where(F.col("value").isNotNull()), keys,
                   [F.col("freq").desc(), F.col("value").asc()], k)
    return ranked.select(*keys, F.col("rank").cast("int").alias("rank"), "value",
                         F.col("freq").cast("long").alias(count_name))


def typed_values(vc: DataFrame) -> DataFrame:
    """The value-count frame with each typed value's ``data_type``.

    Blank and NULL cells (which have no type) are dropped with a cheap test
    that may run below the aggregation that built ``vc``.  The type itself
    is decided once per distinct value: its expression also reads ``freq``
    (positive for every counted value), an output of that aggregation, so no
    filter on ``data_type`` can be pushed beneath it to run once per cell.
    """
    present = vc.where(F.col("value").isNotNull() & (T.trimmed(F.col("value")) != ""))
    per_value = F.when(F.col("freq") > 0, T.data_type(F.col("value")))
    return present.withColumn("data_type", per_value)


def type_counts(typed: DataFrame, keys: Sequence[str]) -> DataFrame:
    return (typed.groupBy(*keys, "data_type")
            .agg(F.sum("freq").cast("long").alias("n")))


def _with_column_row(rows: DataFrame, per_column: DataFrame, keys: Sequence[str],
                     value: str) -> DataFrame:
    """``rows`` joined with the one row that ``per_column`` has for each column.

    The values of a column are spread over ``SALTS`` parts and its row is
    repeated for each part.  So a column with most of the values is not one
    task's, and the aggregation that follows combines each part before it
    shuffles by column.
    """
    parts = F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))
    salted = rows.withColumn("_salt", F.pmod(F.xxhash64(value), F.lit(SALTS)).cast("int"))
    return salted.join(per_column.withColumn("_salt", parts), [*keys, "_salt"]).drop("_salt")


def _weighted_moments(rows: DataFrame, keys: Sequence[str], x: str,
                      extra: Sequence[Column] = ()) -> DataFrame:
    """Weighted count, mean and sample standard deviation of ``x`` per key.

    Two passes in doubles: the mean first (with any ``extra`` aggregates),
    then the squared deviations from it, which keeps precision for large
    identifiers where the sum-of-squares shortcut would cancel.
    """
    extra_names = [f"_e{i}" for i in range(len(extra))]
    first = rows.groupBy(*keys).agg(
        F.sum("freq").alias("_n"),
        F.try_divide(F.sum(F.col("freq") * F.col(x)), F.sum("freq")).alias("mean"),
        *[e.alias(n) for e, n in zip(extra, extra_names)])
    return (_with_column_row(rows.select(*keys, "freq", x), first, keys, x)
            .groupBy(*keys)
            .agg(F.first("_n").alias("_n"), F.first("mean").alias("mean"),
                 *[F.first(n).alias(n) for n in extra_names],
                 F.sum(F.col("freq") * (F.col(x) - F.col("mean")) ** 2).alias("_ss"))
            .withColumn("stddev", F.when(F.col("_n") > 1,
                                         F.sqrt(F.col("_ss") / (F.col("_n") - 1)))))


def integer_stats(typed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count, 64-bit max/min, weighted mean and sample stddev of integers."""
    ints = (typed.where(F.col("data_type") == T.INTEGER)
            .select(*keys, "freq",
                    T.integer_value(F.col("value")).alias("iv"),
                    T.number_value(F.col("value")).alias("x")))
    m = _weighted_moments(ints, keys, "x", [F.max("iv"), F.min("iv")])
    return m.select(*keys, F.col("_n").cast("long").alias("count"),
                    F.col("_e0").alias("max_value"), F.col("_e1").alias("min_value"),
                    "mean", "stddev")


def real_stats(typed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count of real cells; max/min/mean/stddev over the finite ones."""
    reals = (typed.where(F.col("data_type") == T.REAL)
             .select(*keys, "freq", T.number_value(F.col("value")).alias("x")))
    # Non-finite cells count but carry no weight in the moments.
    fin = T.is_finite(F.col("x"))
    weighted = reals.select(*keys, F.when(fin, F.col("freq")).otherwise(0).alias("freq"),
                            F.when(fin, F.col("x")).otherwise(0.0).alias("x"),
                            F.col("freq").alias("_all"), fin.alias("_fin"))
    m = _weighted_moments(weighted, keys, "x", [
        F.sum("_all"),
        F.max(F.when(F.col("_fin"), F.col("x"))),
        F.min(F.when(F.col("_fin"), F.col("x")))])
    has = F.col("_n") > 0
    return m.select(*keys, F.col("_e0").cast("long").alias("count"),
                    F.col("_e1").alias("max_value"), F.col("_e2").alias("min_value"),
                    F.when(has, F.col("mean")).alias("mean"),
                    F.when(has, F.col("stddev")).alias("stddev"))


def datetime_stats(typed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count and chronological earliest/latest of date and time cells."""
    dates = (typed.where(F.col("data_type") == T.DATETIME)
             .select(*keys, "freq", T.datetime_value(F.col("value")).alias("ts")))
    return dates.groupBy(*keys).agg(
        F.sum("freq").cast("long").alias("count"),
        F.min("ts").alias("min_value"), F.max("ts").alias("max_value"))


def _text(typed: DataFrame) -> DataFrame:
    return typed.where(F.col("data_type") == T.TEXT)


def shortest_values(typed: DataFrame, keys: Sequence[str], k: int = 5) -> DataFrame:
    ranked = top_k(_text(typed), keys, [F.length("value").asc(), F.col("value").asc()], k)
    return ranked.select(*keys, F.col("rank").cast("int").alias("rank"), "value")


def longest_values(typed: DataFrame, keys: Sequence[str], k: int = 5) -> DataFrame:
    ranked = top_k(_text(typed), keys, [F.length("value").desc(), F.col("value").asc()], k)
    return ranked.select(*keys, F.col("rank").cast("int").alias("rank"), "value")


def average_text_length(typed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Mean length (code points, untrimmed) of text cells, repeats included."""
    return _text(typed).groupBy(*keys).agg(
        F.sum("freq").cast("long").alias("count"),
        F.try_divide(F.sum(F.length("value") * F.col("freq")), F.sum("freq")).cast("double")
        .alias("average_length"))


def type_sets(typed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The types each column holds, each once, in profile order."""
    order = F.array(*[F.lit(t) for t in T.TYPE_ORDER])
    ranks = (typed.groupBy(*keys)
             .agg(F.array_sort(F.collect_set(F.array_position(order, F.col("data_type"))))
                  .alias("_r")))
    return ranks.select(*keys, F.transform("_r", lambda r: F.element_at(order, r.cast("int")))
                        .alias("types"))


def column_statistics(typed_all: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Completeness and the statistics of every data type, one row per column.

    ``typed_all`` is a value-count frame with ``data_type`` for every value
    (NULL for NULL and blank cells).  The individual operators above each
    aggregate once; a profile needs all of them, so here they are folded
    into two passes over the typed values: one conditional aggregation
    (counts, key test, 64-bit extremes, first moments, earliest and latest
    dates, text lengths) and one more for the squared deviations from the
    means.  Output columns: ``n_non_empty, n_empty, n_distinct, is_key``,
    then ``int_*``, ``real_*``, ``date_*`` and ``text_*`` statistics, with a
    type's count NULL when the column holds none of it.
    """
    keys = list(keys)
    v, f, dt = F.col("value"), F.col("freq"), F.col("data_type")
    is_int, is_real = dt == T.INTEGER, dt == T.REAL
    is_date, is_text = dt == T.DATETIME, dt == T.TEXT
    x = T.number_value(v)
    # Every value is parsed once; both passes read the results.
    rows = stored(typed_all.select(
        *keys, "freq", "data_type", v.isNotNull().alias("_given"), _is_empty(v).alias("_empty"),
        F.when(is_int | is_real, x).alias("_x"),
        F.when(is_int, T.integer_value(v)).alias("_int"),
        F.when(is_date, T.datetime_value(v)).alias("_date"),
        F.when(is_text, F.length(v)).alias("_length")), "parsed_values")
    real_fin = is_real & T.is_finite(F.col("_x"))
    rows = rows.withColumns({"_xi": F.when(is_int, F.col("_x")), "_xr": F.when(real_fin, F.col("_x"))})
    empty = F.col("_empty")
    first = rows.groupBy(*keys).agg(
        F.sum(F.when(~empty, f).otherwise(0)).cast("long").alias("n_non_empty"),
        F.sum(F.when(empty, f).otherwise(0)).cast("long").alias("n_empty"),
        F.count(F.when(F.col("_given"), 1)).cast("long").alias("n_distinct"),
        (F.max("freq") <= 1).alias("is_key"),
        F.sum(F.when(is_int, f)).cast("long").alias("int_count"),
        F.max("_int").alias("int_max"),
        F.min("_int").alias("int_min"),
        F.try_divide(F.sum(F.when(is_int, f * F.col("_xi"))),
                     F.sum(F.when(is_int, f))).alias("int_mean"),
        F.sum(F.when(is_real, f)).cast("long").alias("real_count"),
        F.sum(F.when(real_fin, f)).alias("_real_n"),
        F.max("_xr").alias("real_max"), F.min("_xr").alias("real_min"),
        F.try_divide(F.sum(F.when(real_fin, f * F.col("_xr"))),
                     F.sum(F.when(real_fin, f))).alias("real_mean"),
        F.sum(F.when(is_date, f)).cast("long").alias("date_count"),
        F.min("_date").alias("date_min"),
        F.max("_date").alias("date_max"),
        F.sum(F.when(is_text, f)).cast("long").alias("text_count"),
        F.try_divide(F.sum(F.col("_length") * f),
                     F.sum(F.when(is_text, f))).cast("double").alias("text_avg_length"))
    # One row per column, needed for the second pass and for the result.
    first = stored(first, "column_statistics")
    # Second pass: squared deviations of the numeric cells from their means.
    numeric = rows.where(F.col("_xi").isNotNull() | F.col("_xr").isNotNull())
    spread = (_with_column_row(numeric, first.select(*keys, "int_mean", "real_mean"), keys, "_x")
              .groupBy(*keys).agg(
                  F.sum(f * (F.col("_xi") - F.col("int_mean")) ** 2).alias("_int_ss"),
                  F.sum(f * (F.col("_xr") - F.col("real_mean")) ** 2).alias("_real_ss")))
    out = first.join(spread, keys, "left")
    int_sd = F.when(F.col("int_count") > 1,
                    F.sqrt(F.col("_int_ss") / (F.col("int_count") - 1)))
    real_sd = F.when(F.col("_real_n") > 1,
                     F.sqrt(F.col("_real_ss") / (F.col("_real_n") - 1)))
    return out.withColumn("int_stddev", int_sd).withColumn("real_stddev", real_sd).drop(
        "_int_ss", "_real_ss", "_real_n")
