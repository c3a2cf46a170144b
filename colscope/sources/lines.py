"""Raw tab-separated datasets stored as numbered lines.

``dataset_lines(dataset_id, line_no, line)`` holds every dataset of a
catalog: line 0 is the header, the other lines are data rows.  Each line
first loses one trailing carriage return, then splits at every tab; field i
is the cell of header column i.  Missing and empty fields are NULL cells,
surplus fields are ignored and empty data lines are skipped.

The header of each dataset is joined to its lines by ``dataset_id``.  ``with_header`` measures
the headers first and broadcasts them or spreads the lines of each dataset, so
one huge dataset never lands in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CELL_KEY = ["dataset_id", "column_pos"]


def strip_cr(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(line, r"\r\z", "")


def fields(line: Column) -> Column:
    """All tab-separated fields, trailing empty ones included."""
    return F.split(line, "\t", -1)


def clean_lines(lines: DataFrame) -> DataFrame:
    return lines.select("dataset_id", F.col("line_no").cast("long").alias("line_no"),
                        strip_cr(F.col("line")).alias("line"))


#: Largest measured header table (bytes of its text) joined by broadcast.
MAX_BROADCAST_HEADER_BYTES = 64 << 20
#: Parts that the lines of one dataset are spread over where the headers are larger.
SALTS = 64


def with_header(rows: DataFrame, side: DataFrame, text_bytes: Column, how: str = "inner") -> DataFrame:
    """``rows`` (with ``line_no``) joined with the one row ``side`` has per dataset.

    The planner cannot estimate how few header rows a filter on the line
    number leaves, and adaptive execution would only switch to a broadcast
    after the raw lines were shuffled.  So the side is measured first - one
    global aggregate returning a single row - and broadcast when its text
    stays under ``MAX_BROADCAST_HEADER_BYTES``.  Otherwise both are shuffled, the
    lines of a dataset spread over ``SALTS`` parts with a copy of its header
    each, so no dataset is one task's.
    """
    row = side.agg(F.count(F.lit(1)).alias("n"), F.sum(text_bytes).alias("b")).first()
    if (row["b"] or 0) + 32 * row["n"] <= MAX_BROADCAST_HEADER_BYTES:
        return rows.join(F.broadcast(side), "dataset_id", how)
    parts = side.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    salted = rows.withColumn("_salt", F.pmod(F.col("line_no"), F.lit(SALTS)).cast("int"))
    return salted.join(parts, ["dataset_id", "_salt"], how).drop("_salt")


def headers(lines: DataFrame) -> DataFrame:
    """One row per dataset: its header fields (line 0)."""
    return (clean_lines(lines).where(F.col("line_no") == 0)
            .select("dataset_id", fields(F.col("line")).alias("header")))


def header_columns(lines: DataFrame) -> DataFrame:
    """One row per header column: ``(dataset_id, column_pos, column_name)``."""
    return headers(lines).select(
        "dataset_id", F.posexplode("header").alias("column_pos", "column_name")
    ).withColumn("column_pos", F.col("column_pos").cast("int"))


def data_rows(lines: DataFrame) -> DataFrame:
    """Non-empty data lines with their split fields."""
    return (clean_lines(lines).where((F.col("line_no") > 0) & (F.col("line") != ""))
            .select("dataset_id", "line_no", fields(F.col("line")).alias("fields")))


def _cell(fields: Column, i: Column) -> Column:
    """Field ``i`` of a line, NULL when it is absent or empty."""
    return F.nullif(F.get(fields, i), F.lit(""))


def read_tsv_dataset(lines: DataFrame) -> DataFrame:
    """One row per cell: ``(dataset_id, row_no, column_pos, column_name, value)``.

    Every non-empty data line gives one row per header column; a field that
    is absent or empty is NULL, and the text is otherwise unchanged.  The
    cells of a line are built in one pass over its fields and then
    exploded, so a line costs time linear in its width.
    """
    text = F.aggregate(F.transform("header", lambda x: F.octet_length(x) + 1),
                       F.lit(0), lambda acc, n: acc + n)
    rows = with_header(data_rows(lines), headers(lines), F.length("dataset_id") + text)
    cells = F.transform("header", lambda name, i: F.struct(
        i.cast("int").alias("column_pos"), name.alias("column_name"),
        _cell(F.col("fields"), i).alias("value")))
    return (rows.select("dataset_id", F.col("line_no").alias("row_no"),
                        F.explode(cells).alias("c"))
            .select("dataset_id", "row_no", "c.column_pos", "c.column_name", "c.value"))


def header_widths(lines: DataFrame) -> DataFrame:
    """``(dataset_id, n_columns)``: fields in each dataset's header."""
    return headers(lines).select("dataset_id", F.size("header").alias("n_columns"))


def cell_value_counts(lines: DataFrame) -> DataFrame:
    """Value-count frame of every dataset column, keyed by ``CELL_KEY``.

    Only the header widths meet the lines (one small row per dataset); each
    line's cells are cut out in one pass and counted with a partial
    aggregation before the shuffle, so a very large dataset is collapsed to
    its distinct values on the map side.
    """
    rows = with_header(data_rows(lines), header_widths(lines), F.length("dataset_id"))
    values = F.transform(F.sequence(F.lit(0), F.col("n_columns") - 1),
                         lambda i: _cell(F.col("fields"), i))
    cells = rows.select("dataset_id", F.posexplode(values).alias("column_pos", "value"))
    return (cells.groupBy("dataset_id", F.col("column_pos").cast("int").alias("column_pos"),
                          "value")
            .agg(F.count(F.lit(1)).alias("freq")))


def malformed_line_report(lines: DataFrame) -> DataFrame:
    """Per dataset: header width and counts of short, long and blank lines.

    A reader that pads short lines and truncates long ones hides these; the
    report makes them visible before profiling.
    """
    clean = clean_lines(lines).withColumn("_n", F.size(fields(F.col("line"))))
    width = clean.where(F.col("line_no") == 0).select(
        "dataset_id", F.col("_n").cast("int").alias("n_columns"))
    body = with_header(clean, width, F.length("dataset_id"), "left")
    data = F.col("line_no") > 0
    blank = data & (F.col("line") == "")
    filled = data & (F.col("line") != "")
    return body.groupBy("dataset_id").agg(
        F.first("n_columns", ignorenulls=True).alias("n_columns"),
        F.count(F.when(filled, 1)).cast("long").alias("n_rows"),
        F.count(F.when(filled & (F.col("_n") < F.col("n_columns")), 1)).cast("long").alias("n_short"),
        F.count(F.when(filled & (F.col("_n") > F.col("n_columns")), 1)).cast("long").alias("n_long"),
        F.count(F.when(blank, 1)).cast("long").alias("n_blank"),
    ).select("dataset_id", "n_columns", "n_rows", "n_short", "n_long", "n_blank")
